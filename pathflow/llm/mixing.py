"""Mixing sources to target weights.

A mix repeats or thins documents so that each source contributes its share of the
words.  Only totals per source are aggregated; the decision for a document then
needs its source's repetition rate and its own id, so reruns agree and no
document waits for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathflow.sources.sinks import checkpoint_dir

# Source tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 100_000
WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE)), " ")
    return F.size(F.array_remove(words, "")).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, by code point with null last, the ``weights`` in turn.

    The ranges of a sorted table count their rows first, so no task sees all sources.
    """
    ranged = sources.repartitionByRange(F.col("source").isNull(), "source").sortWithinPartitions(
        F.col("source").isNull(), "source")
    numbered = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    sizes = sorted(numbered.groupBy(part.alias("part")).count().collect())  # one row for each partition
    before, starts = 0, []
    for row in sizes:
        starts.append((row["part"], before))
        before += row["count"]
    starts = F.broadcast(sources.sparkSession.createDataFrame(starts, "_part long, _before long"))
    rank = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    return numbered.join(starts, part == F.col("_part")).select(*sources.columns, weight.alias("weight"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``source, size``.

    Targets share the total size by weight.  A source takes at most ``most`` times
    its size; what it can't take goes to the others by weight, until all fit.
    """
    checkpoint_dir(sized.sparkSession)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cyclic_weights(totals, weights)
    cap = F.col("source_size") * most
    sources = sources.withColumn("_full_at", cap / F.col("weight")).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight
    while True:
        full = F.col("_full_at") <= level
        taken, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0.0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
    target = F.when(F.col("_full_at") <= level, cap).otherwise(F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size")))
        .otherwise(0.0))


def mix_rates(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source_targets`` of documents, measured in words."""
    return source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights, most)


def copies(seed: Column) -> Column:
    """``floor(rate)``, and one more with the rest as probability, drawn from the document's ``number`` and ``seed``."""
    rate = F.col("mix.rate")
    draw = F.shiftrightunsigned(F.xxhash64(seed, "number"), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``doc``, a struct with the row as it is, its ``number`` for draws, and ``mix``, the row of its source.

    The number comes from the document's id, or from its text where that is null.
    """
    sources = sources.select(F.struct("*").alias("mix")).checkpoint()
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    number = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    return docs.select(F.struct("*").alias("doc"), number.alias("number")).join(
        sources, F.col("doc.source").eqNullSafe(F.col("mix.source")))


def with_copies(docs: DataFrame, targets: DataFrame, size: Column, seed: int = 17, draws: int = 64) -> DataFrame:
    """``doc``, a struct with the row as it is, ``mix``, its source's ``targets``, and ``copies``.

    A document is taken ``floor(rate)`` times, and once more with the rest as
    probability, drawn from its id and a seed.  A null id draws by its text.  In a small
    source one draw can miss the target by far, so each source uses the one of ``draws``
    seeds, from ``seed`` on, that brings the sum of ``size`` nearest to it.
    """
    tried = with_source(docs.select("doc_id", "source", "text", size.alias("size")), targets).select(
        "mix", "number", F.col("doc.size").alias("size"), F.explode(F.sequence(F.lit(seed), F.lit(seed + draws - 1))).alias("seed"))
    totals = tried.groupBy("mix", "seed").agg(F.sum(F.col("size") * copies(F.col("seed"))).alias("taken"))
    distance = F.struct(F.abs(F.col("taken") - F.col("mix.target")), "seed")
    sources = totals.groupBy("mix").agg(F.min_by("seed", distance).alias("seed")).select("mix.*", "seed")
    return with_source(docs, sources).withColumn("copies", copies(F.col("mix.seed")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document's row as often as it is taken, all columns kept.

    Documents without words have no size and follow their source's rate; a source
    without any word is left out, and an empty table gives an empty mix.  Repeated rows draw alike.
    """
    taken = with_copies(docs, mix_rates(docs, weights, most), word_count(F.col("text")), seed)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
