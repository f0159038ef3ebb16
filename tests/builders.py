"""Small event tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = "event_id bigint, device_id string, session_id bigint, event_name string, event_datetime string"


def raw_events(spark: SparkSession, rows):
    """Raw rows ``(event_id, device_id, session_id, event_name, event_datetime)``."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


def clean_frame(spark: SparkSession, rows):
    """Clean rows ``(event_id, device_id, session_id, event_name, 'yyyy-MM-dd HH:mm:ss')``."""
    parsed = [(i, d, s, n, dt.datetime.fromisoformat(t)) for i, d, s, n, t in rows]
    return spark.createDataFrame(
        parsed, "event_id bigint, device_id string, session_id bigint, event_name string, event_time timestamp_ntz")


# The five-mode table: one day (2024-10-31), 12-hour gap, ten steps, checkout funnel.
MODES_TABLE = [
    (1, "d1", 1, "screen_view", "2024-10-31 09:00:00"),
    (2, "d1", 1, "select_content", "2024-10-31 09:05:00"),
    (3, "d1", 1, "add_to_cart", "2024-10-31 09:10:00"),
    (4, "d2", 1, "start", "2024-10-30 22:00:00"),
    (5, "d2", 1, "screen_view", "2024-10-30 23:00:00"),
    (6, "d2", 1, "begin_checkout", "2024-10-31 01:00:00"),
    (7, "d3", 1, "screen_view", "2024-10-30 23:30:00"),
    (8, "d3", 1, "purchase", "2024-10-31 00:30:00"),
    (9, "d4", 1, "screen_view", "2024-10-31 22:00:00"),
    (10, "d4", 1, "search", "2024-10-31 23:00:00"),
    (11, "d4", 1, "view_cart", "2024-11-01 01:00:00"),
    (12, "d4", 1, "purchase", "2024-11-01 02:00:00"),
    (13, "d5", 1, "screen_view", "2024-10-29 10:00:00"),
    (14, "d6", 1, "purchase", "2024-10-31 00:59:00"),
    (15, "d6", 1, "search", "2024-10-31 13:00:00"),
]
