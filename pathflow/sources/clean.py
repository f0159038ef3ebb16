"""Validation and de-duplication of raw event exports.

A raw row is usable when its journey key (``device_id``, ``session_id``), its
``event_name`` and its time are present and the time text parses
(``pathflow.functions.times``).  Usable rows become the clean table; the others
go to a quarantine table with a reason, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathflow.functions.times import parse_event_time, time_form

# Columns that must be present for an event to take part in path analysis.
REQUIRED_COLUMNS = ["device_id", "session_id", "event_name", "event_datetime"]

CLEAN_COLUMNS = ["event_id", "device_id", "session_id", "event_name", "event_time"]

ROWS_A_TASK = 500_000  # raw rows that a task sorts at once, about 150 MB


def _reason(time_col: Column) -> Column:
    """Why a raw row is rejected, or NULL when it is valid."""
    return (F.when(F.col("device_id").isNull(), F.lit("device_id is null"))
            .when(F.col("session_id").isNull(), F.lit("session_id is null"))
            .when(F.col("event_name").isNull(), F.lit("event_name is null"))
            .when(F.col("event_datetime").isNull(), F.lit("event_datetime is null"))
            .when(time_col.isNull(), F.lit("event_datetime unreadable")))


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer would otherwise copy an aliased expression into every filter
    and projection that refers to it, and the time parser is the costliest
    expression of the ingestion.  Produced by a generator, the values are
    computed in one place and later operators read them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def clean_events(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid rows with their parsed ``event_time``; repeats are kept.

    ``keep`` names extra raw columns to carry along (for example
    ``received_at``); only the columns selected here are read from storage.
    The NULL checks on the key columns reach the Parquet scan as pushed filters.
    """
    extra = [c for c in (keep or []) if c not in CLEAN_COLUMNS]
    present = raw.where(F.col("device_id").isNotNull() & F.col("session_id").isNotNull()
                        & F.col("event_name").isNotNull() & F.col("event_datetime").isNotNull())
    parsed = _evaluate_once(present.select("event_id", "device_id", "session_id", "event_name",
                                           "event_datetime", *extra),
                            event_time=parse_event_time("event_datetime"))
    return parsed.where(F.col("event_time").isNotNull()).select(*CLEAN_COLUMNS, *extra)


def tag_events(raw: DataFrame) -> DataFrame:
    """Every raw column plus ``event_time`` (parsed, NULL when unreadable),
    ``reason`` (NULL when the row is valid) and ``outcome`` (``clean`` or
    ``quarantine``).

    The time is parsed once per row, so one write of this frame, partitioned by
    ``outcome``, stores the clean table and the quarantine in a single pass over
    the raw data.
    """
    parsed = _evaluate_once(raw, _event_time=parse_event_time("event_datetime"))
    tagged = parsed.withColumn("_reason", _reason(F.col("_event_time")))
    return tagged.select(*raw.columns, F.col("_event_time").alias("event_time"),
                         F.col("_reason").alias("reason"),
                         F.when(F.col("_reason").isNull(), F.lit("clean"))
                         .otherwise(F.lit("quarantine")).alias("outcome"))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """The clean table's columns of the valid rows of ``tag_events`` output."""
    return tagged.where(F.col("outcome") == "clean").select(*CLEAN_COLUMNS)


def quarantine_rows(tagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """The rejected rows of ``tag_events`` output: every original column and ``reason``."""
    return tagged.where(F.col("outcome") == "quarantine").select(*raw_columns, "reason")


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean, quarantine).

    The quarantine keeps every original column plus ``reason``.  Both outputs
    are derived from one projection of the same scan (``tag_events``); persist
    or write that projection once to parse each time once.
    """
    tagged = tag_events(raw)
    return clean_rows(tagged), quarantine_rows(tagged, raw.columns)


def _frequent_ids(raw: DataFrame, rows: int, least: int) -> list:
    """The event ids with at least ``least`` of the ``rows`` rows."""
    if rows < least:
        return []
    # The first pass names all of them, but perhaps others too.
    maybe = raw.stat.freqItems(["event_id"], max(least / rows, 1e-4)).first()[0]
    counts = raw.where(F.col("event_id").isin(maybe)).groupBy("event_id").count()
    return [r[0] for r in counts.where(F.col("count") >= least).collect()]


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery received first.

    Ties on ``received_at`` go to the smallest row by the remaining columns,
    NULLs first and text by code point.  Rows are sorted by id to compare them, which
    takes memory, so they are dealt to tasks of a bounded number of rows before.  An id
    delivered very often is dealt to many tasks, whose first deliveries are compared again.
    """
    order = ["received_at", "device_id", "session_id", "event_name", "event_datetime",
             "event_json", "os_name", "app_version_name"]
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = raw.count()
    tasks = max(usual, rows // ROWS_A_TASK)
    frequent, key = _frequent_ids(raw, rows, ROWS_A_TASK), ["event_id"]
    if frequent:
        part = F.monotonically_increasing_id() % tasks
        raw, key = raw.withColumn("_part", F.when(F.col("event_id").isin(frequent), part).otherwise(0)), ["event_id", "_part"]
    # Without a number, small tables get fewer tasks.
    dealt = raw.repartition(tasks, *key) if tasks > usual else raw.repartition(*key)
    first = dealt.groupBy(*key).agg(F.min(F.struct(*order)).alias("r"))
    if frequent:
        first = first.groupBy("event_id").agg(F.min("r").alias("r"))
    return first.select("event_id", *[F.col("r." + c).alias(c) for c in order[1:]],
                        F.col("r.received_at").alias("received_at"))


def time_form_profile(raw: DataFrame) -> DataFrame:
    """Rows per text form of ``event_datetime``; forms whose value fails to parse count as unreadable."""
    form = time_form("event_datetime")
    parsed = parse_event_time("event_datetime")
    effective = (F.when(form == "null", form)
                 .when(parsed.isNull(), F.lit("unreadable"))
                 .otherwise(form))
    return (raw.select(effective.alias("form")).groupBy("form")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("form"))
