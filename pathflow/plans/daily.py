"""Flow reports of single days, and how late data changes those that were published already.

The report of a date is published after its rows had some days to arrive.  A late row
changes only the paths of its own journey on its own date: a day's paths are cut by gaps
between rows of that day.  So the published edges are today's edges, less those of the
journey-days with a late row, plus those that the same journey-days had without it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.operators.edges import count_edges, transitions
from pathflow.operators.paths import first_steps
from pathflow.operators.policies import PATH_KEY
from pathflow.operators.sessionize import sessionize
from pathflow.plans.reports import utc_wall_clock


def daily_edges(sessions: DataFrame, depth: int = 10) -> DataFrame:
    """One single-day ``delete`` edge list per date, in one job (the date joins the path key)."""
    key = PATH_KEY + ["event_date"]
    rows = sessions.select(*key, "step", F.col("event_name").alias("name"), F.lit(False).alias("marker"))
    trans = transitions(first_steps(rows, depth, key=key), key=key)
    return count_edges(trans, depth, by=["event_date"])


def restated_edges(clean: DataFrame, gap_hours: int = 12, depth: int = 10, days: int = 2) -> DataFrame:
    """``event_date, source, target, cnt_published, cnt_final, diff`` for every date and edge.

    ``clean`` also has ``received_at``.  A date's edges are published ``days`` days after the
    date begins, in UTC, from the rows received before; a row without a receive time
    arrives later.  Edges that are in one list only have a count of 0 in the other.
    """
    published = F.date_add(F.to_date("event_time"), days).cast("timestamp_ntz")
    in_time = F.coalesce(utc_wall_clock("received_at") < published, F.lit(False))
    sessions = sessionize(clean.withColumn("in_time", in_time), gap_hours, carry=["in_time"])
    day = ["device_id", "session_id", "event_date"]
    # Few journeys get late rows; their days alone are cut anew.
    restated = sessions.join(sessions.where("not in_time").select(*day).distinct(), day, "left_semi")
    before = sessionize(restated.where("in_time"), gap_hours)
    lists = [daily_edges(rows, depth).select(
        "event_date", "source", "target", (F.col("cnt") * in_published).alias("cnt_published"), (F.col("cnt") * in_final).alias("cnt_final"))
        for rows, in_published, in_final in ((sessions, 1, 1), (restated, -1, 0), (before, 1, 0))]
    edges = reduce(DataFrame.unionByName, lists).groupBy("event_date", "source", "target").agg(
        F.sum("cnt_published").alias("cnt_published"), F.sum("cnt_final").alias("cnt_final"))
    return edges.withColumn("diff", F.col("cnt_final") - F.col("cnt_published"))
