"""Period policies: which rows of which sessions make up a report's paths.

Each policy takes the sessions frame (``operators.sessionize``) and a
``Period`` and returns path rows ``device_id, session_id, session, step, name,
marker``.  A path is one session's surviving rows in step order.

The policies need facts about whole sessions.  When a session started and on which
dates the rows around a row fall stands on every row, put there by the sessionizer.
Only ``keep`` asks for more: the sessions in the period are joined with ``left_semi``,
which adaptive execution turns into a broadcast when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.functions.periods import Period

PATH_KEY = ["device_id", "session_id", "session"]
MARKER = "out_of_range"
MODES = ("delete", "keep", "keep_entire", "generate", "generate_ALL")


def flag_period(sessions: DataFrame, period: Period) -> DataFrame:
    """Add ``in_period``: the row's date lies inside the period."""
    return sessions.withColumn("in_period", period.contains("event_date"))


def _path_rows(df: DataFrame, marker: bool = False) -> DataFrame:
    return df.select(*PATH_KEY, "step", F.col("event_name").alias("name"),
                     F.lit(marker).alias("marker"))


def in_period_rows(sessions: DataFrame, period: Period) -> DataFrame:
    return sessions.where(period.contains("event_date"))


def clip_to_period(sessions: DataFrame, period: Period) -> DataFrame:
    """Mode ``delete``: every in-period row, whatever its session did outside."""
    return _path_rows(in_period_rows(sessions, period))


def overlapping_sessions(sessions: DataFrame, period: Period) -> DataFrame:
    """Mode ``keep``: all rows of every session with at least one in-period row."""
    touched = in_period_rows(sessions, period).select(*PATH_KEY).distinct()
    return _path_rows(sessions.join(touched, PATH_KEY, "left_semi"))


def started_sessions(sessions: DataFrame, period: Period) -> DataFrame:
    """Mode ``keep_entire``: in-period rows of sessions with no row dated before ``lower``.

    Rows are in time order, so a session has no row before ``lower`` exactly when
    its first row is dated on or after ``lower``.
    """
    return _path_rows(in_period_rows(sessions, period).where(F.col("started_on") >= F.lit(period.lower)))


def mark_out_of_range(sessions: DataFrame, period: Period) -> DataFrame:
    """Mode ``generate``: in-period rows plus ``out_of_range`` markers where the period cut a session.

    An out-of-period row becomes a marker when its previous or next row in the
    session is in the period and it is neither the session's first nor its last
    row.
    """
    inside = period.contains("event_date")
    between = F.col("previous_on").isNotNull() & F.col("next_on").isNotNull()
    beside = between & (period.contains("previous_on") | period.contains("next_on"))
    return sessions.where(inside | beside).select(
        *PATH_KEY, "step", F.when(inside, F.col("event_name")).otherwise(F.lit(MARKER)).alias("name"), (~inside).alias("marker"))


def policy_rows(sessions: DataFrame, period: Period, mode: str) -> DataFrame:
    """Path rows for one of the five modes (``generate_ALL`` starts from ``delete``)."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    if mode in ("delete", "generate_ALL"):
        return clip_to_period(sessions, period)
    if mode == "keep":
        return overlapping_sessions(sessions, period)
    if mode == "keep_entire":
        return started_sessions(sessions, period)
    return mark_out_of_range(sessions, period)
