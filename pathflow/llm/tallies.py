"""Counting into a fixed number of cells over a whole corpus.

Sketches and models need counts whose number doesn't grow with the corpus.  Every
task counts its rows into one array; the arrays are added up in pieces, first
within groups of tasks and then over all, so no task adds up more than its share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECE = 1 << 16  # cells
GROUPS = 64


def tally(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """How often ``cells`` names each number below ``size`` over all batches of ``rows``."""

    def batch(sums: dict[int, np.ndarray], group: int) -> pa.RecordBatch:
        small = [s.astype(np.min_scalar_type(int(s.max(initial=0)))) for s in sums.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([group] * len(sums), pa.int32()),
             pa.array([s.dtype.str for s in small], pa.string()), pa.array([s.tobytes() for s in small], pa.binary())],
            ["piece", "task_group", "kind", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for rows_ in batches:
            found = cells(rows_)
            if len(found):
                total += np.bincount(found, minlength=size)
        if total.any():
            pieces = {i: total[i * PIECE:(i + 1) * PIECE] for i in range(-(-size // PIECE))}
            yield batch(pieces, TaskContext.get().partitionId() % GROUPS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows_ in batches:
            for row in rows_.select(["piece", "kind", "counts"]).to_pylist():
                counts = np.frombuffer(row["counts"], row["kind"])
                sums[row["piece"]] = sums.get(row["piece"], 0) + counts.astype(np.int64)
        if sums:
            yield batch(sums, 0)

    schema = "piece int, task_group int, kind string, counts binary"
    added = rows.mapInArrow(count, schema)
    for keys in (["piece", "task_group"], ["piece"]):
        added = added.repartition(*keys).mapInArrow(add, schema)
    total = np.zeros(size, np.int64)
    for row in added.collect():  # one row for each piece
        counts = np.frombuffer(row["counts"], row["kind"])
        total[row["piece"] * PIECE:row["piece"] * PIECE + len(counts)] += counts.astype(np.int64)
    return total
