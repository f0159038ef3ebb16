"""Quality filtering by weak supervision.

Single rules are noisy, and demanding that a text passes all of them loses good
ones.  Here each rule votes good, votes bad or abstains.  Expectation-maximisation
over the corpus estimates how each rule votes on good and on bad texts, and a text
is kept by its posterior probability of being good.  Texts are measured by column
expressions; the estimation sees only how often each combination of votes occurs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathflow.llm.fingerprints import bound
from pathflow.llm.mixing import WHITE_SPACE
from pathflow.sources.sinks import checkpoint_dir

SYMBOLS = "#*$%&|<>"
# A measure and the bounds up to which it speaks for, and from which against, a text.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.2, 0.5),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.5),
    "capitals": ("n_capitals / word_chars", 0.2, 0.5),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.2),
    "long_words": ("word_chars / n_words", 10.0, 14.0),
    "few_letters": ("1 - n_letters / word_chars", 0.2, 0.4),
}


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def repeated_window_words(tokens: Column) -> Column:
    """Words of an array that lie in a 3-word window occurring more than once in it.

    Windows are told apart by 64-bit hashes, sorted so that equal ones meet; the
    positions found are then merged, so a text of any length takes n log n steps.
    """

    def positions(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(placed, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, i: (
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))), lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.get(at, i + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(w: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(bound(grams, lambda g: F.when(
            F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(bound(positions(g), covered))))

    return bound(tokens, count)


def measures(text: Column) -> Column:
    """A struct of counts that the rules and reports use; null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def of(w: Column) -> Column:
        joined = F.array_join(w, "")
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("_l"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(joined, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(joined, r"[^!]+", "")).cast("long").alias("n_exclamations"),
            F.length(F.regexp_replace(joined, r"[^\p{L}]+", "")).cast("long").alias("n_letters"))

    return bound(words(text), of)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` and the measures of each text, as columns."""
    # Filters on the counts can't pass a generated column, else they would measure texts anew.
    counts = docs.select(*keep, F.explode(F.array(measures(F.col("text")))).alias("_m"))
    return counts.select("*", "_m.*", F.col("_m._l.n").cast("long").alias("n_lines"),
                         (F.col("_m._l.n") - F.col("_m._l.d")).cast("long").alias("n_dup_lines")).drop("_m", "_l")


def unfit() -> Column:
    """Too short, or mostly repeated passages: texts that no vote can save."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 to abstain; all abstain on texts without words."""
    return {name: F.when(F.col("n_words") == 0, 0).when(F.expr(value) <= good, 1).when(F.expr(value) >= bad, -1)
            .otherwise(0)
            for name, (value, good, bad) in RULES.items()}


def estimate(patterns: list[tuple[tuple[int, ...], int]], trust: float = 0.1, rounds: int = 50) -> tuple[float, list]:
    """How good texts and bad texts get voted on, from counts of vote combinations.

    Returns the share of good texts and, for each rule, the probabilities of each
    vote given good and given bad.  ``trust`` is the weight, as a share of all texts,
    of the expectation that a rule is right nine times in ten when it votes.
    """
    total = sum(n for _, n in patterns) or 1
    n_rules = len(patterns[0][0]) if patterns else len(RULES)
    expected = {True: {1: 0.9, 0: 0.09, -1: 0.01}, False: {1: 0.5, 0: 0.1, -1: 0.4}}
    share, rates = 0.9, [{y: dict(e) for y, e in expected.items()} for _ in range(n_rules)]
    for _ in range(rounds):
        good = 0.0
        sums = [{y: {v: trust * total * e[v] for v in e} for y, e in expected.items()} for _ in range(n_rules)]
        for pattern, n in patterns:
            p = posterior(pattern, share, rates)
            good += n * p
            for r, v in enumerate(pattern):
                sums[r][True][v] += n * p
                sums[r][False][v] += n * (1 - p)
        share = (good + 0.9 * trust * total) / ((1 + trust) * total)
        rates = [{y: {v: s / sum(by.values()) for v, s in by.items()} for y, by in rule.items()} for rule in sums]
    return share, rates


def posterior(pattern: tuple[int, ...], share: float, rates: list) -> float:
    odds = math.log(share / (1 - share)) + sum(
        math.log(rates[r][True][v] / rates[r][False][v]) for r, v in enumerate(pattern))
    return 1 / (1 + math.exp(-odds))


def learn_rules(counts: DataFrame) -> Column:
    """The probability that a text is good, as a column over measures, learnt from ``counts``."""
    cast = votes()
    names = list(cast)
    # At most 3 ** rules rows, however many texts there are.
    rows = counts.where(~unfit()).groupBy(*[v.alias(k) for k, v in cast.items()]).count().collect()
    share, rates = estimate([(tuple(row[k] for k in names), row["count"]) for row in rows])
    odds = F.lit(math.log(share / (1 - share)))
    for rule, vote in zip(rates, cast.values()):
        gain = {v: math.log(rule[True][v] / rule[False][v]) for v in (1, 0, -1)}
        odds = odds + F.when(vote == 1, gain[1]).when(vote == -1, gain[-1]).otherwise(gain[0])
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of each text, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Null and empty texts have no words and fail.  Every row is judged by itself, so
    repeated rows are judged alike; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    counts = measured(docs, [F.col("doc_id")]).checkpoint()
    quality = learn_rules(counts)
    return counts.select("doc_id", *COUNTS, unfit().alias("base_failed"), quality.alias("quality"),
                         (~unfit() & (quality >= 0.5)).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` keeps, with all their columns.

    Texts are measured twice, which costs less than moving them to join the verdicts.
    """
    quality = learn_rules(measured(docs.select("text"), []))
    rows = measured(docs.select(F.struct("*").alias("doc"), "text"), [F.col("doc")])
    return rows.where(~unfit() & (quality >= 0.5)).select("doc.*")
