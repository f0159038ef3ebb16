"""Step numbering and sessionization of journeys.

A journey is all events of one ``(device_id, session_id)``.  Its events are
numbered 1..n by ``(event_time, event_id, event_name)``; ``gap`` is the number of
hour boundaries crossed since the previous event (0 at step 1) and a new session
starts at step 1 and at every event whose gap exceeds the threshold.

Why not a plain window?  ``row_number``/``lag``/running ``sum`` over
``Window.partitionBy(device_id, session_id)`` puts each journey in one task, and
adaptive execution does not split windows.  One automated device can own a large
share of all events, so that task would have to sort and hold it alone.  Instead
the numbering is a distributed prefix scan:

1. Range-partition the events on the full sort key.  Spark samples the key to
   pick the boundaries, so a hot journey is cut into many partitions of similar
   size, and each partition is sorted.
2. In every partition, a vectorized pass (Arrow batches, numpy) numbers rows,
   measures gaps and counts session starts *locally*, as if each partition
   started a new journey.  The result is checkpointed to the shared checkpoint
   folder, which fixes partition contents and survives executor loss.
3. The first and last row of each partition, which the pass has marked, are
   read: two rows per partition, so their number is bounded by the partition
   count, not by the data.  The carry of each partition, i.e. how many
   rows, which hour and which session number its first journey inherits from
   earlier partitions, follows by a running pass over those few rows, as does the
   hour at which its last journey goes on in the next partition.
4. The carries are broadcast (again two rows per partition at most) and added to
   the rows of each partition's first and last journey.

There is one range shuffle of the event rows; everything else is narrow or
works on partition summaries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathflow.functions.hours import hour_index
from pathflow.sources.sinks import checkpoint_dir

# Total order of events inside a journey; rows equal in all of these are interchangeable.
ORDER_COLUMNS = ["device_id", "session_id", "event_time", "event_id", "event_name"]
JOURNEY = ["device_id", "session_id"]
SESSION_COLUMNS = ["device_id", "session_id", "step", "event_id", "event_name", "event_time",
                   "event_date", "gap", "session"]

# The partition scan runs in Python workers; ship its code with the task so that
# executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Stands for the hour of a next row that a session doesn't have.
NONE = np.iinfo(np.int64).min


def _session_col(j: int) -> str:
    return f"_ls{j}"


def _local_scan(thresholds: Sequence[int]):
    """Build the per-partition scan over sorted Arrow batches.

    Input columns pass through untouched, so times of any year survive.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # (device_id, session_id, hour, step, [session per threshold], position, hour at which the session began)
        prev = None
        held = None  # the latest batch, until it is known whether another follows
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            dev = batch.column("device_id").to_numpy(zero_copy_only=False)
            sid = batch.column("session_id").to_numpy()
            hour = batch.column("_hour").to_numpy()
            same = np.empty(n, dtype=bool)
            same[1:] = (dev[1:] == dev[:-1]) & (sid[1:] == sid[:-1])
            same[0] = prev is not None and prev[0] == dev[0] and prev[1] == sid[0]
            prev_hour = np.empty(n, dtype=np.int64)
            prev_hour[1:] = hour[:-1]
            prev_hour[0] = prev[2] if same[0] else hour[0]
            gap = np.where(same, hour - prev_hour, 0)
            idx = np.arange(n)
            start = np.maximum.accumulate(np.where(same, 0, idx))
            continuing = (start == 0) & same[0]
            step = idx - start + 1
            if same[0]:
                step = step + np.where(continuing, prev[3], 0)
            sessions = []
            for h in thresholds:
                flag = (gap > h).astype(np.int64)
                cs = np.cumsum(flag)
                within = cs - (cs[start] - flag[start])
                sessions.append(np.where(
                    continuing, (prev[4][len(sessions)] if same[0] else 0) + within, 1 + within))
            # Position inside the session: rows since the latest session start.
            last_start = np.maximum.accumulate(np.where(~same | (gap > thresholds[0]), idx, -1))
            position = np.where(last_start < 0, (prev[5] if same[0] else 0) + idx + 1, idx - last_start + 1)
            began = np.where(last_start < 0, prev[6] if same[0] else 0, hour[last_start])
            goes_on = same & (gap <= thresholds[0])
            following = np.append(np.where(goes_on[1:], hour[1:], NONE), NONE)
            if held is not None:
                if goes_on[0]:
                    held[1][4][-1] = hour[0]
                yield _with_columns(*held, last=False)
            held = batch, [step, gap, position, began, following, *sessions], prev is None
            prev = (dev[-1], int(sid[-1]), int(hour[-1]), int(step[-1]), [int(s[-1]) for s in sessions],
                    int(position[-1]), int(began[-1]))
        if held is not None:
            yield _with_columns(*held, last=True)

    return scan


def _with_columns(batch: pa.RecordBatch, counters: list[np.ndarray], first: bool, last: bool) -> pa.RecordBatch:
    """The batch with its counters; ``_first`` and ``_last`` mark the ends of the partition."""
    idx = np.arange(batch.num_rows)
    ends = [pa.array((idx == 0) & first), pa.array((idx == len(idx) - 1) & last)]
    names = ["_lstep", "_lgap", "_lpos", "_lbegan", "_lnext", *map(_session_col, range(len(counters) - 5)), "_first", "_last"]
    return pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, pa.int64()) for c in counters], *ends],
                                      [*batch.schema.names, *names])


def _carries(summary: list, thresholds: Sequence[int]) -> list[tuple]:
    """What each partition's first journey inherits and where its last one goes on, from the partition summaries."""
    out, following = {}, {}
    # (device_id, session_id, rows so far, hour of last row, [session of last row], position of last row,
    #  hour at which the last row's session began)
    state, before = None, None
    for r in sorted(summary, key=lambda x: x["_pid"]):
        first, last = r["first"], r["last"]
        key_first = (first["device_id"], first["session_id"])
        key_last = (last["device_id"], last["session_id"])
        carry = state if state is not None and state[:2] == key_first else None
        if carry is not None:
            gap = first["_hour"] - carry[3]
            out[r["_pid"], *key_first] = (carry[2], carry[3], gap, carry[5], carry[6], *carry[4])
            if gap <= thresholds[0]:
                following[before, *key_first] = first["_hour"]
        last_sessions = [last[_session_col(j)] for j in range(len(thresholds))]
        if carry is not None and key_first == key_last:
            boundary_gap = first["_hour"] - carry[3]
            sessions = [carry[4][j] + (1 if boundary_gap > h else 0) + last_sessions[j] - 1
                        for j, h in enumerate(thresholds)]
            rows = carry[2] + last["_lstep"]
            continues = boundary_gap <= thresholds[0] and last_sessions[0] == 1
            pos = carry[5] + last["_lpos"] if continues else last["_lpos"]
            began = carry[6] if continues else last["_lbegan"]
        else:
            sessions, rows, pos, began = last_sessions, last["_lstep"], last["_lpos"], last["_lbegan"]
        state, before = (key_last[0], key_last[1], rows, last["_hour"], sessions, pos, began), r["_pid"]
    nothing = (None,) * (5 + len(thresholds))
    return [(*key, following.get(key), *out.get(key, nothing)) for key in {**out, **following}]


def _hour_date(hour: Column) -> Column:
    """The date on which an ``hour_index`` lies."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int"))


def sessionize(clean: DataFrame, gap_hours: int = 12, extra_thresholds: Sequence[int] = (),
               carry: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Number journey events and cut them into sessions.

    ``clean`` needs ``device_id, session_id, event_time, event_id, event_name``
    with no NULL key, name or time (see ``sources.clean_events``).  Returns those
    columns plus ``step`` (INT, 1..n per journey), ``event_date``, ``gap`` (hour
    boundaries since the previous event, 0 at step 1), ``session`` (1, 2, ... per
    journey), ``seq`` (INT, position of the row in its session from 1),
    ``new_session`` (the row starts a session), ``started_on`` (date of the
    session's first row) and ``previous_on`` and ``next_on`` (dates of the rows
    around it in the session, NULL at its ends).  For each ``h`` in
    ``extra_thresholds`` a column ``session_<h>`` numbers sessions for that
    threshold in the same pass.  ``carry`` names extra input columns to keep.

    ``num_partitions`` sets how many ranges the events are cut into; by default
    ``spark.sql.shuffle.partitions``.  The job checkpoints once, to the folder
    named by ``spark.checkpoint.dir``.
    """
    if gap_hours < 0:
        raise ValueError("gap_hours must be >= 0")
    spark = clean.sparkSession
    checkpoint_dir(spark)
    thresholds = [int(gap_hours)] + [int(h) for h in extra_thresholds]
    n_parts = int(num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    carry = [c for c in carry if c not in ORDER_COLUMNS]

    # Range partitioning samples its input in a job of its own and then shuffles
    # it; keeping the parsed, projected rows lets both passes read them once.
    keyed = clean.select(*ORDER_COLUMNS, *carry, hour_index("event_time").alias("_hour")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (keyed.repartitionByRange(n_parts, *ORDER_COLUMNS)
              .sortWithinPartitions(*ORDER_COLUMNS)
              .withColumn("_pid", F.spark_partition_id()))
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField("_lstep", T.LongType()), T.StructField("_lgap", T.LongType())]
        + [T.StructField(c, T.LongType()) for c in ("_lpos", "_lbegan", "_lnext")]
        + [T.StructField(_session_col(j), T.LongType()) for j in range(len(thresholds))]
        + [T.StructField("_first", T.BooleanType()), T.StructField("_last", T.BooleanType())])
    local = ranged.mapInArrow(_local_scan(thresholds), out_schema).checkpoint(eager=True)
    keyed.unpersist()

    # Two rows per partition at most.
    ends = local.where("_first or _last").select(
        "_pid", "_first", "_last", "device_id", "session_id", "_hour", "_lstep", "_lpos", "_lbegan",
        *[_session_col(j) for j in range(len(thresholds))]).collect()
    firsts = {r["_pid"]: r for r in ends if r["_first"]}
    carries = _carries([{"_pid": r["_pid"], "first": firsts[r["_pid"]], "last": r} for r in ends if r["_last"]],
                       thresholds)

    carry_schema = T.StructType(
        [T.StructField("_pid", T.IntegerType()), T.StructField("device_id", T.StringType()),
         T.StructField("session_id", T.LongType()), T.StructField("_c_next", T.LongType()),
         T.StructField("_c_step", T.LongType()),
         T.StructField("_c_hour", T.LongType()), T.StructField("_c_gap", T.LongType()),
         T.StructField("_c_pos", T.LongType()), T.StructField("_c_began", T.LongType())]
        + [T.StructField(f"_c_s{j}", T.LongType()) for j in range(len(thresholds))])
    # At most two rows per partition: a bounded broadcast.
    offsets = spark.createDataFrame(carries, carry_schema)
    fixed = local.join(F.broadcast(offsets), on=["_pid", "device_id", "session_id"], how="left")

    has = F.col("_c_step").isNotNull()
    step = (F.col("_lstep") + F.coalesce(F.col("_c_step"), F.lit(0))).cast("int")
    gap = F.when(has & (F.col("_lstep") == 1), F.col("_hour") - F.col("_c_hour")).otherwise(F.col("_lgap"))

    def session_at(j: int, h: int):
        boundary = (F.col("_c_gap") > h).cast("long")
        return F.when(has, F.col(f"_c_s{j}") + boundary + F.col(_session_col(j)) - 1) \
            .otherwise(F.col(_session_col(j)))

    continues = has & (F.col("_c_gap") <= thresholds[0]) & (F.col(_session_col(0)) == 1)
    seq = F.when(continues, F.col("_c_pos") + F.col("_lpos")).otherwise(F.col("_lpos")).cast("int")
    began = F.when(continues, F.col("_c_began")).otherwise(F.col("_lbegan"))
    following = F.when(F.col("_last"), F.col("_c_next")).when(F.col("_lnext") != int(NONE), F.col("_lnext"))
    extra = [session_at(j + 1, h).alias(f"session_{h}") for j, h in enumerate(thresholds[1:])]
    return fixed.select(
        "device_id", "session_id", step.alias("step"), "event_id", "event_name", "event_time",
        F.to_date("event_time").alias("event_date"), gap.alias("gap"),
        session_at(0, thresholds[0]).alias("session"), seq.alias("seq"), *extra, *carry,
        ((step == 1) | (gap > thresholds[0])).alias("new_session"), _hour_date(began).alias("started_on"),
        F.when(seq > 1, _hour_date(F.col("_hour") - gap)).alias("previous_on"), _hour_date(following).alias("next_on"))


def sessions_table(sessions: DataFrame) -> DataFrame:
    """The published columns of the sessions table."""
    return sessions.select(*SESSION_COLUMNS)
