"""Incremental upkeep of the sessions table and the daily reports built on it.

The sessions table grows by merges.  A batch of new events touches some journeys, and
only those are written:

1. The stored rows of the touched journeys are read.  Rows are kept in order of a hash
   bucket of the journey key, so a batch that touches few journeys reads few rows.
2. The touched journeys are sessionized again from their stored rows plus the
   new ones.  Stored rows carry the id of the batch that delivered them, and a
   batch's own earlier rows are left out, so merging a batch twice gives the
   same table as merging it once.
3. The journeys are added whole, under the number of the merge, and the table notes the
   batch in the same step (``sources.versions``).  A job that stops before leaves the table
   as it was.  Readers take each journey from the latest merge that has it.
4. Daily reports (edges, activity) are counts that add up over journeys.  So a merge changes
   them by what the touched journeys count for now, less what they did before; no other
   journey is read.  Each report notes its merged batches too.

Daily activity doesn't need the sessions table: sessions are cut by the hours of events alone.
So it keeps a smaller table of the same kind, with one row for each hour of a journey.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathflow.functions.hours import hour_index
from pathflow.operators.sessionize import SESSION_COLUMNS, sessionize
from pathflow.plans.daily import daily_edges
from pathflow.plans.reports import sessions_per_day
from pathflow.sources.sinks import stored
from pathflow.sources.versions import VersionedTable

BUCKET = "journey_bucket"
BATCH = "batch_id"
MERGE = "merge"
ROWS_A_TASK = 50_000
JOURNEY = ["device_id", "session_id"]
CLEAN_COLUMNS = ["event_id", "device_id", "session_id", "event_name", "event_time"]


def journey_bucket(buckets: int):
    return F.pmod(F.xxhash64("device_id", "session_id"), F.lit(buckets)).cast("int")


def latest_merges(rows: DataFrame) -> DataFrame:
    """Rows of journeys as their latest merge left them."""
    # Every merge has one first step of each of its journeys; few journeys are in several merges.
    again = rows.where("step = 1").groupBy(*JOURNEY).agg(F.max(MERGE).alias("_latest"), F.count(F.lit(1)).alias("_merges"))
    again = again.where("_merges > 1").drop("_merges")
    return rows.join(again, JOURNEY, "left").where(F.col("_latest").isNull() | (F.col(MERGE) == F.col("_latest"))).select(*rows.columns)


class SessionsTable(VersionedTable):
    """The maintained sessions table, in slices by merge; its notes are the ids of merged batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MERGE)

    def read(self, slices=None) -> DataFrame:
        return latest_merges(super().read(slices))

    def of_journeys(self, keys: DataFrame, buckets: list) -> DataFrame:
        """The current rows of the journeys ``keys``, which lie in ``buckets``."""
        found = self.all_merges().where(F.col(BUCKET).isin(buckets))
        return latest_merges(stored(found.join(keys, JOURNEY, "left_semi")))  # one pass over the table

    def all_merges(self) -> DataFrame:
        """The rows of journeys as every merge left them."""
        return super().read()

    def next_merge(self) -> int:
        return max(map(int, self.state["slice"]), default=0) + 1


def sessions_table(spark: SparkSession, table_dir: str) -> SessionsTable:
    return SessionsTable(spark, table_dir)


@dataclass(frozen=True)
class Merge:
    """What merging a batch changed: the touched journeys without its rows (``before``) and with them.

    ``others`` has all rows of earlier batches; a row may be there once for each merge of its journey.
    """

    batch_id: str
    before: DataFrame
    after: DataFrame
    others: DataFrame

    def dates(self) -> list:
        """The dates on which the touched journeys have rows."""
        return [r[0] for r in self.after.select("event_date").distinct().collect()]


def merge_journeys(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: str,
                   gap_hours: int = 12, buckets: int = 64) -> Merge | None:
    """Merge clean rows of one batch into the sessions table at ``table_dir``; None if there are none to merge."""
    table = sessions_table(spark, table_dir)
    rows = new = batch.select(*CLEAN_COLUMNS).withColumn(BATCH, F.lit(batch_id))
    before = others = None
    if table.exists:
        keys = new.select(*JOURNEY).distinct()
        touched = [r[0] for r in keys.select(journey_bucket(buckets)).distinct().collect()]
        if not touched:
            table.add_note(batch_id)
            return None
        others = table.all_merges().where(F.col(BATCH) != batch_id)
        before = table.of_journeys(keys, touched).where(F.col(BATCH) != batch_id)
        rows = before.select(*CLEAN_COLUMNS, BATCH).unionByName(new)
        if batch_id in table.notes:  # then the stored rows are numbered with the batch's among them
            before = sessionize(before, gap_hours)
    # A task for few rows costs more than the rows do.
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    after = sessionize(rows, gap_hours, carry=[BATCH], num_partitions=min(usual, 1 + rows.count() // ROWS_A_TASK)).select(
        *SESSION_COLUMNS, "seq", "new_session", BATCH, journey_bucket(buckets).alias(BUCKET), F.lit(table.next_merge()).alias(MERGE))
    table.replace(after, [], note=batch_id, order_by=[BUCKET])
    nothing = after.where(F.lit(False))
    return Merge(batch_id, nothing if before is None else before, after, nothing if others is None else others)


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: str,
                gap_hours: int = 12, buckets: int = 64) -> list:
    """Merge clean rows of one batch into the sessions table at ``table_dir``.

    Returns the dates on which the touched journeys have rows (empty when the
    batch is empty).
    """
    merge = merge_journeys(spark, table_dir, batch, batch_id, gap_hours, buckets)
    return merge.dates() if merge else []


def change_report(report: VersionedTable, merge: Merge, changes: DataFrame) -> None:
    """Add the numbers in ``changes`` to those of a report in daily slices; the other columns are its key."""
    dates = merge.dates()
    rows = report.read(dates).unionByName(changes) if report.exists else changes
    counts = [c for c, kind in rows.dtypes if kind == "bigint"]
    rows = rows.groupBy(*[c for c in rows.columns if c not in counts]).agg(*[F.sum(c).alias(c) for c in counts])
    # A path that late rows changed may have been the only one with an edge.
    report.replace(rows.where(F.greatest(*counts, F.lit(0)) > 0), dates, note=merge.batch_id)


def refresh_daily(spark: SparkSession, table_dir: str, merge: Merge | None, out_dir: str, name: str,
                  build: Callable[[DataFrame], DataFrame], changes: Callable[[Merge], DataFrame]) -> None:
    """Bring a report in daily slices up to date with a merge into the sessions table.

    ``build`` maps sessions rows to report rows.  ``changes`` gives rows of the same columns,
    whose numbers are added to those of the report.
    """
    report = VersionedTable(spark, os.path.join(out_dir, name), "event_date")
    if not report.exists:
        report.replace(build(sessions_table(spark, table_dir).read()), [], note=merge and merge.batch_id)
    elif merge and merge.batch_id not in report.notes:
        change_report(report, merge, changes(merge))


def edge_changes(merge: Merge) -> DataFrame:
    """What a merge adds to the daily edge lists."""
    return daily_edges(merge.after).unionByName(daily_edges(merge.before).withColumn("cnt", -F.col("cnt")))


DAILY = {"edges_daily": (daily_edges, edge_changes)}


def journey_hours(rows: DataFrame) -> DataFrame:
    """One row for each hour in which a journey has events, and the number of these ``events``.

    It stands at the first of their times, so these rows begin the same sessions as all events.
    """
    hours = rows.groupBy(*JOURNEY, hour_index("event_time").alias("_hour")).agg(
        F.min("event_id").alias("event_id"), F.min("event_time").alias("event_time"), F.count(F.lit(1)).alias("events"))
    return hours.select("event_id", *JOURNEY, F.lit("").alias("event_name"), "event_time", "events")


def activity_changes(merge: Merge, hours: DataFrame) -> DataFrame:
    """What a batch adds to the daily activity; ``hours`` are its ``journey_hours``."""
    day, none = ["event_date", "device_id"], F.lit(0).cast("bigint")
    hours = hours.withColumn("event_date", F.to_date("event_time"))
    # A device may have other journeys on a date, so it counts only if no earlier row has it there.
    known = merge.others.where(F.col("event_date").isin(merge.dates())).select(*day).distinct()
    new = hours.select(*day).distinct().join(known, day, "left_anti")
    parts = [hours.select("event_date", "events", none.alias("devices"), none.alias("sessions_started")),
             new.select("event_date", none.alias("events"), F.lit(1).cast("bigint").alias("devices"), none.alias("sessions_started"))]
    parts += [rows.where("new_session").select("event_date", none.alias("events"), none.alias("devices"),
                                               F.lit(sign).cast("bigint").alias("sessions_started"))
              for rows, sign in ((merge.after, 1), (merge.before, -1))]
    return reduce(DataFrame.unionByName, parts)


def refresh_activity(spark: SparkSession, clean: DataFrame, batch_id: str, out_dir: str,
                     gap_hours: int = 12, buckets: int = 64) -> None:
    """Bring the daily activity up to date with the clean rows of a batch."""
    report = VersionedTable(spark, os.path.join(out_dir, "sessions_per_day"), "event_date")
    table, sessions = os.path.join(out_dir, "journey_hours"), sessions_table(spark, os.path.join(out_dir, "sessions"))
    if sessions.exists and not sessions_table(spark, table).exists:  # sessions were kept before the activity was
        earlier = sessionize(sessions.read().where(F.col(BATCH) != batch_id), gap_hours)
        if not report.exists:
            report.replace(sessions_per_day(earlier), [])
        merge_journeys(spark, table, journey_hours(earlier), "earlier", gap_hours, buckets)
    hours = stored(journey_hours(clean))
    merge = merge_journeys(spark, table, hours, batch_id, gap_hours, buckets)
    if merge and batch_id not in report.notes:
        change_report(report, merge, activity_changes(merge, hours))


def add_event_dates(spark: SparkSession, clean: DataFrame, out_dir: str) -> None:
    """Add the dates of clean rows to the list of event dates.  Rows never leave, so no date does."""
    table = VersionedTable(spark, os.path.join(out_dir, "event_dates"), "event_date")
    found = clean.select(F.to_date("event_time").alias("event_date")).distinct()
    table.replace(found.join(table.read(), "event_date", "left_anti") if table.exists else found, [])
