"""Transitions, edge counts and synthetic lanes of the flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathflow.functions.labels import label, label_step
from pathflow.operators.policies import MARKER, PATH_KEY

EDGE_COLUMNS = ["source", "target", "cnt"]


def transitions(paths: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One transition per path row: target ``pos_name``, source the previous label.

    The first row's source is ``0_start``, or ``0_out_of_range`` when the path
    starts with a marker.  The result keeps the path key and ``pos``.
    """
    key = list(key or PATH_KEY)
    w = Window.partitionBy(*key).orderBy("pos")
    prev = F.lag("name").over(w)
    root = F.when(F.col("marker"), F.lit("0_" + MARKER)).otherwise(F.lit("0_start"))
    source = F.when(F.col("pos") == 1, root).otherwise(label(F.col("pos") - 1, prev))
    return paths.select(*key, "pos", source.alias("source"),
                        label("pos", "name").alias("target"))


def count_edges(trans: DataFrame, depth: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Count transitions per ``(source, target)`` with target step <= ``depth``.

    ``cnt`` counts transitions, i.e. sessions taking the edge.  ``by`` adds
    grouping columns in front (for example a date or a segment).
    """
    by = list(by or [])
    if depth is not None:
        trans = trans.where(F.col("pos") <= depth)
    return trans.groupBy(*by, "source", "target").agg(F.count(F.lit(1)).alias("cnt"))


def lane(spark: SparkSession, name: str, depth: int) -> DataFrame:
    """``depth`` synthetic edges ``(k-1)_name -> k_name`` with ``cnt = 1``.

    Lanes are not observations: they keep a marker's column visible in the
    diagram and appear even for empty input.
    """
    k = F.col("id")
    return spark.range(1, depth + 1).select(
        label(k - 1, F.lit(name)).alias("source"), label(k, F.lit(name)).alias("target"),
        F.lit(1).cast("long").alias("cnt"))


def out_of_range_lane(edges: DataFrame, depth: int) -> DataFrame:
    """Drop the observed edges leaving ``0_out_of_range`` and add the marker lane."""
    kept = edges.where(F.col("source") != "0_" + MARKER)
    return kept.unionByName(lane(edges.sparkSession, MARKER, depth))


def end_of_path_lane(edges: DataFrame, depth: int) -> DataFrame:
    """Add the drop-off lane."""
    return edges.unionByName(lane(edges.sparkSession, "end_of_path", depth))


def sort_edges(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Order by source step (numerically), then source and target."""
    by = list(by or [])
    return edges.orderBy(*by, label_step("source"), "source", "target")
