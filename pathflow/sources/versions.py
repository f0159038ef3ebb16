"""Tables that change by slices and are never half written.

A table is cut into slices by the values of one column.  Replacing slices writes new files
beside the old ones and then a new state: a small table that names the folder of every
slice.  Readers use the newest complete state, so a job that stops before its state is
complete changes nothing, and one that reads meanwhile keeps the files it began with.
A table has one writer at a time.  Files of former states stay until their owner deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE = "_slice"


class VersionedTable:
    """The table below the folder ``path``, in slices by the column ``slice_by``, which has no NULL."""

    def __init__(self, spark: SparkSession, path: str, slice_by: str):
        self.spark, self.path, self.slice_by = spark, path, slice_by

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``; none if it doesn't exist."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()] if fs.exists(folder) else []

    def _is_complete(self, folder: str) -> bool:
        """Spark puts this mark when all files of a table are in place."""
        jvm = self.spark.sparkContext._jvm
        mark = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        return mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)

    @cached_property
    def state(self) -> dict[str, dict[str, str]]:
        """``slice``: the folder of each slice; ``note``: the notes of all changes; ``schema``: the table's."""
        found: dict[str, dict[str, str]] = {"slice": {}, "note": {}, "schema": {}}
        for number in sorted(self._folders(f"{self.path}/state"), reverse=True):
            if self._is_complete(f"{self.path}/state/{number}"):
                for kind, name, value in self.spark.read.parquet(f"{self.path}/state/{number}").collect():
                    found[kind][name] = value
                break
        return found

    @property
    def exists(self) -> bool:
        return bool(self.state["schema"])

    @property
    def notes(self) -> set[str]:
        return set(self.state["note"])

    def read(self, slices: Iterable | None = None) -> DataFrame:
        """The table, or only the named slices of it."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        wanted = None if slices is None else {str(s) for s in slices}
        folders = [f"{self.path}/data/{folder}" for name, folder in self.state["slice"].items() if wanted is None or name in wanted]
        schema = T.StructType.fromJson(json.loads(self.state["schema"][""]))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, slices: Iterable, note: str | None = None, order_by: Iterable[str] = ()) -> None:
        """Put ``rows`` in place of the named slices, to which they must belong, and add a note.

        Files are in the order of ``order_by``, so that readers who filter by it skip most of a file.
        """
        folder = uuid.uuid4().hex
        # Few files for each slice, but several tasks for a large one.
        rebalanced = rows.withColumn(SLICE, F.col(self.slice_by).cast("string")).hint("rebalance", SLICE, *order_by)
        if order_by:
            rebalanced = rebalanced.sortWithinPartitions(SLICE, *order_by)
        rebalanced.write.partitionBy(SLICE).parquet(f"{self.path}/data/{folder}")
        written = {name.split("=", 1)[1]: f"{folder}/{name}" for name in self._folders(f"{self.path}/data/{folder}")
                   if name.startswith(f"{SLICE}=")}
        gone = {str(s) for s in slices}
        self._switch({"slice": {k: v for k, v in self.state["slice"].items() if k not in gone} | written,
                      "note": self.state["note"] | ({note: ""} if note else {}), "schema": {"": rows.schema.json()}})

    def add_note(self, note: str) -> None:
        """Record a change that left the rows as they are."""
        self._switch(self.state | {"note": self.state["note"] | {note: ""}})

    def _switch(self, state: dict[str, dict[str, str]]) -> None:
        number = max([int(n) for n in self._folders(f"{self.path}/state")], default=0) + 1
        rows = [(kind, name, value) for kind, entries in state.items() for name, value in entries.items()]
        self.spark.createDataFrame(rows, "kind string, name string, value string").coalesce(1).write.parquet(
            f"{self.path}/state/{number:012d}")
        self.state = state
