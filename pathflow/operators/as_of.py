"""As-of join: each row with the latest version of its key that was in force at the row's time.

A window over the key would put all rows and versions of one device in one task.  Instead
rows and versions are sorted together and cut into ranges of similar size, wherever that
falls.  Each range carries the latest version forward by itself; what a range inherits from
earlier ones follows from its ends alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathflow.sources.sinks import checkpoint_dir

# Executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill ``version`` from the latest one before it with the same ``key``, and mark the ends of the partition."""
    held, first = None, True  # the latest batch, until it is known whether another follows
    for batch in batches:
        if not len(batch):
            continue
        # The row before this batch goes in front, so that its version carries over.
        rows = batch if held is None else pa.concat_batches([held.slice(len(held) - 1), batch])
        key, index = rows.column("key").to_numpy(zero_copy_only=False), np.arange(len(rows))
        begins = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), index, 0))
        latest = np.maximum.accumulate(np.where(rows.column("version").is_valid().to_numpy(zero_copy_only=False), index, -1))
        version = rows.column("version").take(pa.array(latest, mask=latest < begins))
        filled = rows.set_column(rows.schema.get_field_index("version"), rows.schema.field("version"), version)
        if held is not None:
            yield with_ends(held, first, False)
            filled, first = filled.slice(1), False
        held = filled
    if held is not None:
        yield with_ends(held, first, True)


def with_ends(batch: pa.RecordBatch, first: bool, last: bool) -> pa.RecordBatch:
    index = np.arange(len(batch))
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array((index == 0) & first), pa.array((index == len(batch) - 1) & last)],
        [*batch.schema.names, "is_first", "is_last"])


def inherited(ends: list[Row]) -> list[tuple[int, int]]:
    """For each partition whose first key has an earlier version, the partition at whose end that one stands."""
    found, giver, key = [], None, None
    firsts = {r["part"]: r["key"] for r in ends if r["is_first"]}
    for last in sorted((r for r in ends if r["is_last"]), key=lambda r: r["part"]):
        part = last["part"]
        continues = giver is not None and firsts[part] == key
        if continues:
            found.append((part, giver))
        if last["known"]:
            giver = part
        elif not (continues and last["key"] == key):
            giver = None
        key = last["key"]
    return found


def latest_version(rows: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` with ``version``: the row of ``versions`` with the same ``key`` and the greatest ``at`` not after theirs.

    ``version`` is a struct of all columns of ``versions``, its NULLs included, and NULL
    where there is none.  Every row appears once.  ``key`` is text and never NULL.
    Versions equal in ``key`` and ``at`` must be copies.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    row, version = F.struct(*rows.columns), F.struct(*versions.columns)
    row_type, version_type = (df.select(s.alias("s")).schema[0].dataType for df, s in ((rows, row), (versions, version)))
    both = rows.select(F.col(key).alias("key"), F.col(at).alias("at"), row.alias("row"), F.lit(None).cast(version_type).alias("version")) \
        .unionByName(versions.select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(None).cast(row_type).alias("row"),
                                     version.alias("version")))
    # At equal times versions come first.
    order = ["key", "at", F.col("row").isNotNull()]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (both.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                   .select("key", "row", "version", F.spark_partition_id().alias("part")))
    marks = [T.StructField(name, T.BooleanType()) for name in ("is_first", "is_last")]
    carried = sorted_rows.mapInArrow(carry_forward, T.StructType([*sorted_rows.schema, *marks])).checkpoint()

    # Two rows for each partition at most.
    ends = carried.where("is_first or is_last").select(
        "part", "key", "is_first", "is_last", F.col("version").isNotNull().alias("known")).collect()
    givers = spark.createDataFrame(inherited(ends), "part int, giver int")
    given = carried.where("is_last").select(F.col("part").alias("giver"), "key", F.col("version").alias("given"))
    given = F.broadcast(given.join(F.broadcast(givers), "giver").drop("giver"))
    return (carried.where("row is not null").join(given, ["part", "key"], "left")
            .select("row.*", F.coalesce("version", "given").alias("version")))
