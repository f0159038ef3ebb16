"""Many requested flow reports in one plan.

Runs are rows of a table.  Session rows meet the runs whose threshold and period they fit,
and from there on ``run_id`` is part of every key.  So the plan has one branch for each
mode, not for each run, and sessions are stored and read the same number of times however
many runs there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathflow.functions.labels import label
from pathflow.operators.edges import count_edges, transitions
from pathflow.operators.graph import flow_links, flow_nodes
from pathflow.operators.paths import END_OF_PATH, first_steps, last_events
from pathflow.operators.policies import MARKER, PATH_KEY
from pathflow.operators.sessionize import JOURNEY

RUN_KEY = ["run_id", *PATH_KEY]
RUN_SCHEMA = ("run_id bigint, gap_hours bigint, lower date, first_day date, last_day date, mode string, depth int, "
              "end_of_path boolean, funnel array<string>")


def run_table(spark: SparkSession, valid: list[dict]) -> DataFrame:
    """The settings of valid runs as a small table; empty periods have no first and last day."""
    rows = [(v["run_id"], v["gap"], s.period.lower, s.period.first_day, s.period.last_day, s.mode, int(s.depth),
             s.end_of_path, list(s.funnel)) for v in valid for s in [v["settings"]]]
    return F.broadcast(spark.createDataFrame(rows, RUN_SCHEMA))


def sessions_by_gap(sessions: DataFrame, gaps: list[int], asked: Column | None = None) -> DataFrame:
    """Session rows once for each threshold, or each in the array ``asked``, numbered by it."""
    cuts = F.array(*[F.struct(F.lit(gap).cast("bigint").alias("gap_hours"),
                              F.col(f"session_{gap}" if i else "session").alias("session"),
                              ((F.col("step") == 1) | (F.col("gap") > gap)).alias("new_session"))
                     for i, gap in enumerate(gaps)])
    if asked is not None:
        cuts = F.filter(cuts, lambda cut: F.array_contains(asked, cut["gap_hours"]))
    rows = sessions.select("device_id", "session_id", "step", "event_name", "event_date", F.explode(cuts).alias("cut"))
    return rows.select("device_id", "session_id", "step", "event_name", "event_date", "cut.*")


def rows_beside(sessions: DataFrame, gaps: list[int], asked: DataFrame) -> DataFrame:
    """``sessions_by_gap`` for the journeys in ``asked`` alone, each by the thresholds it has there.

    So session rows are shuffled once to find their journeys, not once for each threshold.
    """
    found = asked.groupBy(*JOURNEY).agg(F.collect_set("gap_hours").alias("asked"))
    rows = sessions.join(found, JOURNEY)
    return sessions_by_gap(rows, gaps, F.col("asked"))


def run_rows(sessions: DataFrame, gaps: list[int], runs: DataFrame) -> DataFrame:
    """Path rows of all runs by their modes, as the functions in ``operators.policies`` give them for one."""
    cut = sessions_by_gap(sessions, gaps)

    def of(*modes: str) -> DataFrame:
        return runs.where(F.col("mode").isin(*modes))

    def rows(found: DataFrame, name: str | Column = "event_name", marker: bool = False) -> DataFrame:
        name = F.col(name) if isinstance(name, str) else name
        return found.select(*RUN_KEY, "step", name.alias("name"), F.lit(marker).alias("marker"))

    within = F.col("event_date").between(F.col("first_day"), F.col("last_day"))
    inside = cut.join(runs, "gap_hours").where(within)

    starts = cut.where("new_session").join(of("keep_entire"), "gap_hours").where(
        F.col("event_date").between(F.col("lower"), F.col("last_day"))).select(*RUN_KEY)
    started = inside.where("mode = 'keep_entire'").join(starts, RUN_KEY, "left_semi")

    touched = cut.join(of("keep"), "gap_hours").where(within).select("gap_hours", *RUN_KEY).distinct()
    touching = rows_beside(sessions, gaps, touched).join(touched, ["gap_hours", *PATH_KEY])

    # A session's rows inside the period are steps f to l; only the ones next to them can be markers.
    bounds = cut.join(of("generate"), "gap_hours").where(within).groupBy("gap_hours", *RUN_KEY).agg(
        F.min("step").alias("f"), F.max("step").alias("l"))
    asked = bounds.select("gap_hours", *RUN_KEY, "f", "l", F.explode(F.array(F.col("f") - 1, F.col("l") + 1, F.col("l") + 2)).alias("step"))
    # The row before counts if it has one before it, the row after if it has one after it.
    beside = (rows_beside(sessions, gaps, bounds).where("not new_session").join(asked, ["gap_hours", *PATH_KEY, "step"])
              .groupBy(*RUN_KEY, "f", "l").agg(F.collect_set("step").alias("steps")))
    markers = beside.select(*RUN_KEY, F.explode(F.concat(
        F.when(F.array_contains("steps", F.col("f") - 1), F.array(F.col("f") - 1)).otherwise(F.array().cast("array<int>")),
        F.when(F.array_contains("steps", F.col("l") + 2), F.array(F.col("l") + 1)).otherwise(F.array().cast("array<int>")))).alias("step"))

    return reduce(DataFrame.unionByName, [
        rows(inside.where("mode in ('delete', 'generate', 'generate_ALL')")), rows(started), rows(touching),
        rows(markers, F.lit(MARKER), marker=True)])


def added_steps(paths: DataFrame, runs: DataFrame) -> DataFrame:
    """What runs add after a path's last row: the rest of their funnel, then a drop-off marker.

    In a funnel that repeats a name, a last row of that name stands at the earliest such stage.
    """
    last = last_events(paths, RUN_KEY).join(runs, "run_id")
    stage = F.when(F.col("mode") == "generate_ALL", F.array_position("funnel", F.col("last_name"))).otherwise(0).cast("int")
    none = F.array().cast("array<string>")
    rest = F.when(F.col("stage") > 0, F.slice("funnel", F.col("stage") + 1, F.size("funnel"))).otherwise(none)
    ends = F.when(F.size("rest") > 0, F.element_at("funnel", -1)).otherwise(F.col("last_name"))
    marker = F.when(F.col("end_of_path") & (ends != MARKER), F.array(F.lit(END_OF_PATH))).otherwise(none)
    steps = last.withColumn("stage", stage).withColumn("rest", rest).select(
        *RUN_KEY, "n", F.posexplode(F.concat("rest", marker)).alias("i", "name"))
    return steps.select(*RUN_KEY, (F.col("n") + F.col("i") + 1).cast("int").alias("pos"), "name", F.lit(False).alias("marker"))


def run_edges(sessions: DataFrame, valid: list[dict]) -> DataFrame:
    """``run_id, source, target, cnt``: the edges of all valid runs, lanes included.

    ``sessions`` comes from ``sessionize`` with ``run_gaps(valid)`` as thresholds.  An
    observed edge that equals a lane's forms one edge with it.
    """
    spark = sessions.sparkSession
    runs = run_table(spark, valid)
    if not valid:
        return spark.createDataFrame([], "run_id bigint, source string, target string, cnt bigint")
    rows = run_rows(sessions, run_gaps(valid), runs)
    deepest = max(v["settings"].depth for v in valid)
    depths = runs.select("run_id", "depth", (F.col("mode") == "generate").alias("marked"), "end_of_path")
    paths = first_steps(rows, deepest, key=RUN_KEY)
    paths = paths.unionByName(added_steps(paths, runs)).join(F.broadcast(depths), "run_id").where("pos <= depth")
    edges = count_edges(transitions(paths, key=RUN_KEY), by=["run_id"])

    # A marker's first edge is part of its lane.
    observed = edges.join(F.broadcast(depths), "run_id").where(~F.col("marked") | (F.col("source") != "0_" + MARKER))
    names = F.array_compact(F.array(F.when(F.col("marked"), F.lit(MARKER)), F.when(F.col("end_of_path"), F.lit(END_OF_PATH))))
    lanes = depths.select("run_id", "depth", F.explode(names).alias("name")).select(
        "run_id", "name", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("k"))
    lanes = lanes.select("run_id", label(F.col("k") - 1, "name").alias("source"), label("k", "name").alias("target"),
                         F.lit(1).cast("bigint").alias("cnt"))
    return observed.select(*lanes.columns).unionByName(lanes).groupBy("run_id", "source", "target").agg(
        F.sum("cnt").alias("cnt"))


def run_gaps(valid: list[dict]) -> list[int]:
    """The distinct thresholds of the runs, ascending."""
    return sorted({v["gap"] for v in valid})


def run_charts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node and link tables of all runs, with ``run_id``; node ids count from 0 in each."""
    nodes = flow_nodes(edges, by=["run_id"])
    return nodes, flow_links(edges, nodes, by=["run_id"])
