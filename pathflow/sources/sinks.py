"""Writing result tables and choosing where intermediate data is kept."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None, open_files: int = 0) -> None:
    """Write ``df`` with executors in parallel; optionally partition the folder layout.

    Tasks sort their rows by partition, which takes memory for all of them.  Where there are
    at most ``open_files`` partitions, a task keeps a file open for each instead.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(open_files or before))
    try:
        writer.save(path)
    finally:
        conf.set(OPEN_FILES, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as configured for the cluster.

    Jobs that cut lineage write there so that a lost executor never forces a
    recomputation from the raw scan.  The folder comes from the context's
    checkpoint directory or from ``spark.checkpoint.dir``.  Only a session on a
    ``local`` master, where every task shares one machine, gets a fresh folder of
    its own when neither is set; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="run-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """``df``, written below the checkpoint folder and read back.

    Unlike after a checkpoint, the optimizer then knows its true size.  Loops that join
    their own results need that: estimates would square in every round.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
