"""Reading the event table and its companions.

Readers select only the columns a job needs, so Parquet scans read just those
column chunks (``ReadSchema`` in the plan) and filters applied later are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the raw event export that path analysis uses.
EVENT_COLUMNS = ["event_id", "device_id", "session_id", "event_name", "event_datetime"]


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read ``<base>/<name>.<fmt>`` (a file or a folder of files) and keep ``columns``."""
    path = os.path.join(base, f"{name}.{fmt}") if base else name
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def read_events(spark: SparkSession, base: str, columns: list[str] | None = None,
                name: str = "app_events") -> DataFrame:
    """Read the raw event export, by default just the columns path analysis needs."""
    return read_table(spark, base, name, columns or EVENT_COLUMNS)


def read_jdbc_events(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None,
                     properties: dict | None = None) -> DataFrame:
    """Read the event table from a database over JDBC.

    With ``partition_column`` and bounds, Spark opens ``num_partitions`` parallel
    range queries instead of pulling the table through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    return df.select(*(columns or EVENT_COLUMNS))
