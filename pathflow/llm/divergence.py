"""How the sources of a language differ from each other, and by which terms.

A term is a run of letters.  Each group of one language and source, and each language as a
whole, gives every term a share of a billion by its count there plus one.  Two shares
``p`` and ``q`` differ by ``(p - q)² / q``, rounded down.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.llm.words import byte_texts
from pathflow.sources.sinks import checkpoint_dir

HELD = 400_000  # terms that a task holds before it hands them on
LOT = 500_000  # rows whose skyband is found together
CELLS = 1 << 20  # shares compared at once
PART = 1 << 22  # shares in one part of a language's terms
# Bytes outside letters become blanks, and A-Z turn into a-z.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: partial counts, and one row with an empty term for each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in seen.items():
                found = having[lang, source]
                names = pa.array([b"", *terms], pa.binary()).cast(pa.string())
                numbers = [pa.array([0, *x], pa.int64()) for x in (terms.values(), map(found.__getitem__, terms))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x] * len(names), pa.string()) for x in (lang, source)] + [names, *numbers],
                    ["lang", "source", "term", "n", "docs"])

        seen, having, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            groups = zip(*(batch.column(c).to_pylist() for c in ("lang", "source")))
            for group, text in zip(groups, byte_texts(batch.column("text"))):
                terms, before = text.translate(LETTERS).split(), len(seen[group])
                seen[group].update(terms)
                having[group].update(set(terms))
                held += len(seen[group]) - before
                if held > HELD:
                    yield from rows()
                    seen.clear(), having.clear()
                    held = 0
        yield from rows()

    texts = docs.select(F.col("text").cast("string"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                                        for c in ("lang", "source")))
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def common_terms(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """``lang, source, term, n, lang_n, leads`` for terms in at least ``least_docs`` documents of the language.

    ``leads`` is 1 on one row of each term of a language.  The groups' rows with an empty term stay.
    """
    term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (counts.withColumn("nth", F.row_number().over(term.orderBy("source")))
            .withColumn("lang_n", F.sum("n").over(term)).withColumn("lang_docs", F.sum("docs").over(term))
            .where((F.col("lang_docs") >= least_docs) | (F.col("term") == ""))
            .select("lang", "source", "term", "n", "lang_n",
                    ((F.col("nth") == 1) & (F.col("term") != "")).cast("long").alias("leads")))


def share(n: str, size: str) -> Column:
    """One more than the share that ``n + 1`` has of ``size`` and all ``terms``, in billionths."""
    return F.expr(f"1 + cast(1000000000 as decimal(10)) * cast({n} + 1 as decimal(18)) div ({size} + terms)")


def skyband(more: np.ndarray, less: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions that fewer than ``k`` others dominate: by no less of ``more``, no more of ``less``, an earlier ``order``."""
    at = np.lexsort((order, less, -more))
    if len(at) <= k:
        return at
    # Of those equal in the first two, only the first k can stay.
    new = np.append(True, (np.diff(more[at]) != 0) | (np.diff(less[at]) != 0))
    start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    at = at[np.arange(len(at)) - start < k]
    less, order = less[at], order[at]
    stay = np.empty(0, np.int64)
    for first in range(0, len(at), 256):
        block = np.arange(first, min(first + 256, len(at)))
        # Whoever k others dominate is dominated by k that stay, so the ones that went needn't be asked.
        asked = np.append(stay, block)
        beaten = (less[asked] <= less[block, None]) & (order[asked] <= order[block, None]) & (asked < block[:, None])
        stay = np.append(stay, block[beaten.sum(axis=1) < k])
    return at[stay]


def leading_terms(common: DataFrame, k: int) -> DataFrame:
    """Rows of ``common`` among which are each group's ``k`` most overrepresented terms.

    A term ranks behind all that dominate it, so every part of the table hands on its skyband only.
    """

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def band(lot: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(lot).combine_chunks()
            order = np.empty(len(table), np.int64)
            order[table.column("term").combine_chunks().cast(pa.binary()).to_pandas().argsort()] = np.arange(len(table))
            n, lang_n = (table[c].to_numpy() for c in ("n", "lang_n"))
            groups = table.select(["lang", "source"]).to_pandas().groupby(["lang", "source"]).indices.values()
            found = [at[skyband(n[at], lang_n[at], order[at], k)] for at in groups]
            yield from table.take(np.concatenate(found)).to_batches()

        lot, size = [], 0
        for batch in batches:
            lot.append(batch)
            size += len(batch)
            if size > LOT:
                yield from band(lot)
                lot, size = [], 0
        if size:
            yield from band(lot)

    terms = common.where("n > 0").select("lang", "source", "term", "n", "lang_n")
    return terms.mapInArrow(retain, terms.schema)


def pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: how far each source is from each other one of its language, over all terms.

    ``shares`` has each source's share ``p`` of the terms it uses, and ``groups`` the share
    ``unused`` of any other.  A language's terms are dealt to parts of bounded size.
    """

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        is_group = rows["term"].is_null().to_numpy()
        known, used = rows.filter(is_group), rows.filter(~is_group)
        sources, unused = known["source"].to_pylist(), known["p"].to_numpy()
        at = {s: i for i, s in enumerate(sources)}
        source = np.array([at[s] for s in used["source"].to_pylist()], np.int64)
        encoded = used["term"].combine_chunks().dictionary_encode()
        term, p = np.asarray(encoded.indices).astype(np.int64), used["p"].to_numpy()
        order = np.argsort(term, kind="stable")
        term, source, p = term[order], source[order], p[order]
        sums, step = np.zeros((len(at), len(at)), np.int64), max(CELLS // max(len(at), 1), 1)
        for first in range(0, len(encoded.dictionary), step):
            some = slice(*np.searchsorted(term, [first, first + step]))
            table = np.tile(unused, (min(step, len(encoded.dictionary) - first), 1))
            table[term[some] - first, source[some]] = p[some]
            for i in range(len(at)):
                apart = table[:, i, None] - table
                sums[i] += ((apart * apart).view(np.uint64) // table.view(np.uint64)).sum(axis=0).astype(np.int64)
        i, j = np.nonzero(~np.eye(len(at), dtype=bool))
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(i), pa.string()), "source": names.take(pa.array(i)),
                         "item": names.take(pa.array(j)), "value": sums[i, j]})

    parts = groups.groupBy("lang").agg(F.ceil(F.max("terms") * F.count("*") / PART).alias("parts"))
    dealt = groups.join(parts, "lang").withColumn("parts", F.greatest("parts", F.lit(1)))
    rows = shares.join(parts, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.greatest("parts", F.lit(1))).alias("part"), "source", "term", "p")
    names = dealt.select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source",
                         F.lit(None).cast("string").alias("term"), F.col("unused").alias("p"))
    found = rows.unionByName(names).groupBy("lang", "part").applyInArrow(
        compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, k: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur together.

    Part ``pair`` ranks the language's other sources by their distance from this one.  Part
    ``term`` ranks the ``k`` terms that the source uses most beyond its language.  Equal
    values are ordered by item.  A null text, language or source counts as empty; repeated
    rows count each time; other columns are ignored.  A language without a term in
    ``least_docs`` documents has distances of 0, and an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    common = common_terms(docs, least_docs).checkpoint()
    sizes = common.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.sum("leads").alias("leads"))
    whole = Window.partitionBy("lang")
    groups = sizes.select("lang", "source", "size", F.sum("size").over(whole).alias("lang_size"),
                          F.sum("leads").over(whole).alias("terms")).checkpoint()

    distances = pair_sums(
        common.where("term <> ''").join(groups, ["lang", "source"]).select("lang", "source", "term", share("n", "size").alias("p")),
        groups.withColumn("unused", F.when(F.col("size") + F.col("terms") > 0, share("0", "size")).otherwise(1)))
    above = (leading_terms(common, k).join(groups, ["lang", "source"])
             .select("lang", "source", "term", share("n", "size").alias("p"), share("lang_n", "lang_size").alias("q"))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
              for part, found in (("pair", distances), ("term", above))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= k))
