"""Structured Streaming jobs that keep the event tables current as exports arrive.

Events are read with the file source from a folder where each export lands as
new Parquet files; Spark processes them oldest first and records progress in
the query's checkpoint, so a stopped job resumes where it left off.  Each
micro-batch is handled by ``EventUpkeep``: every write it makes is keyed by the
micro-batch id (a partition of its own, or a merge that leaves out the batch's
earlier rows), so a batch replayed after a failure overwrites rather than
duplicates its output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathflow.sources.clean import clean_rows, quarantine_rows, tag_events
from pathflow.sources.versions import VersionedTable
from pathflow.streaming.incremental import DAILY, add_event_dates, merge_journeys, refresh_activity, refresh_daily, sessions_table

OUTPUTS = ("clean", "sessions", "edges_daily", "sessions_per_day", "event_dates")
READ_ONCE = (("event_dates",), ("sessions_per_day",))  # outputs that need no copy of a batch's rows


def event_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the raw export files of ``source_dir``, oldest first."""
    schema = spark.read.parquet(source_dir).schema
    return (spark.readStream.format("parquet").schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).load(source_dir))


class EventUpkeep:
    """``foreachBatch`` handler: validate, merge into sessions, refresh daily tables."""

    def __init__(self, out_dir: str, outputs=OUTPUTS, gap_hours: int = 12, buckets: int = 64):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        self.out_dir, self.outputs = out_dir, tuple(outputs)
        self.gap_hours, self.buckets = gap_hours, buckets

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bid = f"{batch_id:010d}"
        # The micro-batch is bounded by the trigger; keeping its parsed rows lets
        # every output below reuse one parse.  Only the quarantine needs all columns.
        tagged = tag_events(batch)
        kept = tagged if "clean" in self.outputs else clean_rows(tagged)
        if self.outputs not in READ_ONCE:
            kept = kept.persist()
        try:
            if "clean" in self.outputs:
                self._write(spark, bid, clean_rows(kept), quarantine_rows(kept, batch.columns))
            else:
                self._write(spark, bid, kept, None)
        finally:
            kept.unpersist()

    def _write(self, spark, bid: str, clean: DataFrame, quarantine: DataFrame | None) -> None:
        if "clean" in self.outputs:
            for name, df in (("clean", clean), ("quarantine", quarantine)):
                (df.withColumn("batch_id", F.lit(bid)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
                 .parquet(self.path(name)))
        if "event_dates" in self.outputs:
            add_event_dates(spark, clean, self.out_dir)
        if "sessions_per_day" in self.outputs:
            refresh_activity(spark, clean, bid, self.out_dir, self.gap_hours, self.buckets)
        daily = [o for o in DAILY if o in self.outputs]
        if "sessions" not in self.outputs and not daily:
            return
        table = self.path("sessions")
        merge = merge_journeys(spark, table, clean, bid, self.gap_hours, self.buckets)
        for name in daily:
            refresh_daily(spark, table, merge, self.out_dir, name, *DAILY[name])


def run_upkeep(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
               outputs=OUTPUTS, files_per_trigger: int = 1, gap_hours: int = 12,
               until_caught_up: bool = True):
    """Start the upkeep stream; with ``until_caught_up`` process what is there and stop."""
    writer = (event_stream(spark, source_dir, files_per_trigger).writeStream
              .foreachBatch(EventUpkeep(out_dir, outputs, gap_hours))
              .option("checkpointLocation", checkpoint))
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current content of one maintained table."""
    path = os.path.join(out_dir, name)
    if name in ("clean", "quarantine"):
        return spark.read.parquet(path)
    return (sessions_table(spark, path) if name == "sessions" else VersionedTable(spark, path, "event_date")).read()
