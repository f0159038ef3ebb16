"""Funnel reach: how many sessions pass the stages of a funnel in order.

A session reaches stage s when its rows, in order, contain stages 1..s as a
subsequence.  Greedy matching is optimal for subsequences: each row moves a session
on if it is named like the next stage.  Some rows in a row are a function, too, from the
stages passed before them to those passed after them.  So a session is cut into parts of
bounded length, each gives its function, and the functions are applied one after another.
All funnels share one read of the sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathflow.operators.policies import PATH_KEY

PART = 10_000  # rows of a session that are matched together


def funnel_definitions(funnel_stages: DataFrame) -> dict[str, list[tuple[int, str]]]:
    """Named funnels from the stage table (a small configuration table)."""
    rows = (funnel_stages.select("funnel_name", "stage_no", "event_name").distinct()
            .orderBy("funnel_name", "stage_no").collect())
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["funnel_name"], []).append((int(r["stage_no"]), r["event_name"]))
    return out


def passed_after(names: Column, stages: Column) -> Column:
    """For 0, 1, ... stages passed before the rows called ``names``, how many are passed after them."""
    start = F.sequence(F.lit(0), F.size(stages))
    return F.aggregate(names, start, lambda passed, name: F.transform(
        passed, lambda n: F.when(F.get(stages, n) == name, n + 1).otherwise(n)))


def stages_passed(sessions: DataFrame, funnels: dict[str, list[str]]) -> DataFrame:
    """``funnel_name, device_id, session_id, session, passed`` for sessions with a row named like some stage."""
    known = F.array(*[F.struct(F.lit(name).alias("funnel_name"), F.array(*map(F.lit, stages)).alias("stages"))
                      for name, stages in funnels.items()])
    rows = sessions.where(F.col("event_name").isin(sorted({s for stages in funnels.values() for s in stages})))
    parts = rows.groupBy(*PATH_KEY, F.floor(F.col("seq") / PART).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("step", "event_name"))).alias("rows"))
    moves = parts.select(*PATH_KEY, "part", F.col("rows.event_name").alias("names"), F.inline(known)).select(
        "funnel_name", *PATH_KEY, "part", passed_after(F.col("names"), F.col("stages")).alias("after"))
    return moves.groupBy("funnel_name", *PATH_KEY).agg(F.sort_array(F.collect_list(F.struct("part", "after"))).alias("parts")) \
        .select("funnel_name", *PATH_KEY, F.aggregate(
            "parts", F.lit(0), lambda passed, part: F.get(part["after"], passed)).alias("passed"))


def funnel_stage_reach(sessions: DataFrame, funnel_stages: DataFrame) -> DataFrame:
    """Sessions reaching each stage of every funnel, one row per stage."""
    funnels = funnel_definitions(funnel_stages)
    stages = sessions.sparkSession.createDataFrame(
        [(name, i, no, stage) for name, defined in funnels.items() for i, (no, stage) in enumerate(defined, 1)],
        "funnel_name string, place int, stage_no int, event_name string")
    if not funnels:
        return stages.select("funnel_name", "stage_no", "event_name", F.lit(0).cast("bigint").alias("sessions"))
    passed = stages_passed(sessions, {name: [stage for _, stage in defined] for name, defined in funnels.items()})
    counts = passed.where("passed > 0").groupBy("funnel_name", "passed").agg(F.count(F.lit(1)).alias("n"))
    reached = stages.join(counts, (stages["funnel_name"] == counts["funnel_name"]) & (F.col("passed") >= F.col("place")), "left")
    return reached.groupBy(stages["funnel_name"], "stage_no", "event_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("sessions")).orderBy("funnel_name", "stage_no")
