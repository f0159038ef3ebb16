"""Chart tables of a flow diagram: nodes and links derived from an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathflow.functions.labels import label_name, label_step


def flow_nodes(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Nodes ``node_id, label, step, name, inflow, outflow, value``.

    Every label that appears as a source or target is a node; ``value`` is the
    larger of inflow and outflow.  Ids count from 0 in ``(step, name)`` order.
    The id needs one global ordering, which is cheap because it runs on the
    aggregated nodes (bounded by depth times distinct names), not on events.
    ``by`` names columns that tell several diagrams apart, each with ids of its own.
    """
    by = list(by or [])
    ends = edges.select(
        *by, F.explode(F.array(
            F.struct(F.col("source").alias("label"), F.lit(0).cast("bigint").alias("inflow"),
                     F.col("cnt").alias("outflow")),
            F.struct(F.col("target").alias("label"), F.col("cnt").alias("inflow"),
                     F.lit(0).cast("bigint").alias("outflow")))).alias("e")).select(*by, "e.*")
    nodes = ends.groupBy(*by, "label").agg(F.sum("inflow").cast("bigint").alias("inflow"),
                                      F.sum("outflow").cast("bigint").alias("outflow"))
    nodes = nodes.select(*by, "label", label_step("label").alias("step"), label_name("label").alias("name"),
                         "inflow", "outflow", F.greatest("inflow", "outflow").alias("value"))
    w = Window.partitionBy(*by).orderBy("step", "name")
    return nodes.select(*by, (F.row_number().over(w) - 1).cast("bigint").alias("node_id"), "label", "step",
                        "name", "inflow", "outflow", "value")


def flow_links(edges: DataFrame, nodes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Links ``source_id, target_id, cnt, color_key``; the colour key is the target label."""
    by = list(by or [])
    ids = nodes.select(*by, "label", "node_id")
    return (edges.join(ids.withColumnRenamed("label", "source").withColumnRenamed("node_id", "source_id"),
                       [*by, "source"], "inner")
            .join(ids.withColumnRenamed("label", "target").withColumnRenamed("node_id", "target_id"),
                  [*by, "target"], "inner")
            .select(*by, "source_id", "target_id", "cnt", F.col("target").alias("color_key")))
