"""Paths: numbering, funnel completion and drop-off markers.

Path rows carry ``device_id, session_id, session`` (the path key), ``pos`` (1..n
in the path), ``name`` and ``marker`` (a synthetic ``out_of_range`` row).

A report only looks at the first ``depth`` steps of a path.  ``first_steps``
therefore numbers each path with ``row_number`` and keeps ``pos <= depth``;
Spark plans this as a group limit that already trims every path to ``depth``
rows on the map side, before the shuffle, so one very long session costs no
more than a short one downstream.  Funnel completion and drop-off markers only
add rows after the last one, so when a path is cut at ``depth`` they could only
land beyond it and the trimmed rows are all that is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathflow.operators.policies import MARKER, PATH_KEY

END_OF_PATH = "end_of_path"
# The default checkout funnel, in stage order.
DEFAULT_FUNNEL = ("start", "screen_view", "select_content", "view_cart", "add_to_cart",
                  "begin_checkout", "purchase")


def first_steps(rows: DataFrame, depth: int | None, key: list[str] | None = None) -> DataFrame:
    """Number each path's rows 1..n by ``step`` and keep the first ``depth`` (all when None).

    ``key`` identifies a path (default: the session key); a daily report, for
    example, adds the date to it.
    """
    key = list(key or PATH_KEY)
    w = Window.partitionBy(*key).orderBy("step")
    numbered = rows.withColumn("pos", F.row_number().over(w))
    if depth is not None:
        numbered = numbered.where(F.col("pos") <= depth)
    return numbered.select(*key, "pos", "name", "marker")


def last_events(paths: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The last row of every path: ``pos`` as ``n`` and its ``name`` as ``last_name``."""
    return paths.groupBy(*(key or PATH_KEY)).agg(
        F.max("pos").alias("n"), F.max_by("name", "pos").alias("last_name"))


def complete_funnel(paths: DataFrame, funnel: Sequence[str] = DEFAULT_FUNNEL,
                    depth: int | None = None) -> DataFrame:
    """Append the remaining funnel stages after each path's last row.

    When the last row's name is exactly stage i, stages i+1.. follow it at
    consecutive positions.  Nothing is added after the final stage or after a
    name outside the funnel.  Only the last row matters, not the furthest stage.
    """
    funnel = list(funnel)
    if len(set(funnel)) != len(funnel) or not funnel:
        raise ValueError("funnel must be a non-empty list of distinct names")
    stages = F.array(*[F.lit(s) for s in funnel])
    last = last_events(paths).withColumn("i", F.array_position(stages, F.col("last_name")))
    rest = last.where(F.col("i") > 0).select(
        *PATH_KEY, "n", F.posexplode(F.slice(stages, F.col("i").cast("int") + 1, len(funnel))))
    added = rest.select(*PATH_KEY, (F.col("n") + 1 + F.col("pos")).cast("int").alias("pos"),
                        F.col("col").alias("name"), F.lit(False).alias("marker"))
    if depth is not None:
        added = added.where(F.col("pos") <= depth)
    return paths.unionByName(added)


def append_end_of_path(paths: DataFrame, depth: int | None = None) -> DataFrame:
    """Add one ``end_of_path`` row after each path's last row.

    Paths whose last name is exactly ``out_of_range`` get none.
    """
    last = last_events(paths)
    ends = last.where(F.col("last_name") != MARKER).select(
        *PATH_KEY, (F.col("n") + 1).cast("int").alias("pos"), F.lit(END_OF_PATH).alias("name"),
        F.lit(False).alias("marker"))
    if depth is not None:
        ends = ends.where(F.col("pos") <= depth)
    return paths.unionByName(ends)
