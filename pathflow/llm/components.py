"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.llm.joins import SMALL
from pathflow.sources.sinks import checkpoint_dir

PART = 100_000  # links in a partition, so that few links aren't spread over very many files
LEAST_PARTS = 8


def least_neighbours(pairs: DataFrame, links: int) -> DataFrame:
    """``a, m`` with the smallest ``b`` of each ``a``; sent to every task if there are few links."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).coalesce(max(LEAST_PARTS, links // PART))
    return F.broadcast(least) if links <= SMALL else least


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's smallest node.

    Each turn points the larger neighbours of every node, then its smaller ones, at
    the smallest node in sight.  Trees flatten to stars in a few turns, and a node
    with very many links is only ever aggregated or joined, never held in one task.
    No links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while (state := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        parts = max(LEAST_PARTS, state[0] // PART)
        edges = edges.coalesce(parts)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = least_neighbours(both, state[0]).withColumn("m", F.least("a", "m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = least_neighbours(larger, state[0])
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(least.withColumnRenamed("m", "b")).distinct().coalesce(parts).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
