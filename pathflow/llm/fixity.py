"""Fixity audit of web archives with hash trees.

Archives hold records one after another.  Each record is hashed, and ordered runs
of records, hence offset ranges, are hashed together level by level up to one root
for each archive.  Two replicas are equal where their roots are; below a differing
root only branches that differ are followed, so the work after hashing grows with
the damage and not with the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.sources.sinks import checkpoint_dir


def warc_record(page_id: Column, url: Column, html: Column) -> Column:
    """A WARC 1.1 ``resource`` record as bytes; a missing address or page is written as empty."""
    body = F.encode(F.coalesce(html, F.lit("")), "utf-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), page_id.cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8"))


def archive_pages(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """``archive, position, page_id, record``: pages as WARC records, filed by runs of page ids.

    Every run of ``per_archive`` ids is an archive, so its records are few however
    the ids are spread.  Repeated rows are filed one after another, ordered by content.
    """
    record = warc_record(F.coalesce("page_id", F.lit(-1)), F.col("url"), F.col("html"))
    return pages.select(F.floor(F.coalesce("page_id", F.lit(-1)) / per_archive).alias("archive"), "page_id",
                        record.alias("record"))


def leaves(records: DataFrame) -> DataFrame:
    """``archive, level, node, start, size, hash, page_id`` of each record, in order of page id and content."""
    hashed = records.select("archive", "page_id", F.octet_length("record").cast("long").alias("size"),
                            F.sha2("record", 256).alias("hash"))
    order = Window.partitionBy("archive").orderBy("page_id", "hash")
    return hashed.select(
        "archive", F.lit(0).alias("level"), (F.row_number().over(order) - 1).cast("long").alias("node"),
        (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("start"),
        "size", "hash", "page_id")


def hash_tree(records: DataFrame, fanout: int = 16, levels: int = 3) -> DataFrame:
    """All nodes of the archives' trees; a node's parent is ``node div fanout``, one level up.

    The top level joins whatever is left into one root, so an archive may hold any
    number of records.  Returns ``archive, level, node, start, size, hash, page_id``.
    """
    checkpoint_dir(records.sparkSession)
    level = leaves(records)
    tree = level
    for height in range(1, levels + 1):
        parent = F.lit(0).cast("long") if height == levels else F.floor(F.col("node") / fanout)
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        level = level.groupBy("archive", parent.alias("parent")).agg(
            F.min("start").alias("start"), F.sum("size").alias("size"), children.alias("children")).select(
            "archive", F.lit(height).alias("level"), F.col("parent").alias("node"), "start", "size",
            F.sha2(F.array_join(F.transform("children", lambda c: c["hash"]), ""), 256).alias("hash"),
            F.lit(None).cast("long").alias("page_id"))
        tree = tree.unionByName(level)
    return tree.checkpoint()


def audit(ours: DataFrame, theirs: DataFrame, fanout: int = 16, levels: int = 3) -> DataFrame:
    """Records in which two replicas' trees differ.

    Returns ``archive, node, start, size, hash, page_id`` of this replica, the
    ``other_`` ones of its counterpart, and ``state``: ``changed``, ``missing``
    (only in the other replica) or ``extra`` (only in this one).  A lost record
    shifts those behind it in its archive, so differing leaves are matched by page
    and content at the end.  Empty or equal replicas give no rows.
    """
    keys = ["archive", "level", "node"]
    other = theirs.select(*keys, *[F.col(c).alias(f"other_{c}") for c in ("start", "size", "hash", "page_id")])
    differs = ~F.col("hash").eqNullSafe(F.col("other_hash"))
    suspects = (ours.where(F.col("level") == levels).join(other.where(F.col("level") == levels), keys, "full")
                .where(differs).select("archive", "node"))
    for height in range(levels - 1, -1, -1):
        parent = F.lit(0).cast("long") if height == levels - 1 else F.floor(F.col("node") / fanout)
        sides = []
        for side in (ours, other):
            below = side.where(F.col("level") == height).withColumn("parent", parent)
            sides.append(below.join(suspects.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
                         .drop("parent"))
        pairs = sides[0].join(sides[1], keys, "full").where(differs)
        suspects = pairs.select("archive", "node")
    mine = pairs.where(F.col("hash").isNotNull()).select("archive", "node", "start", "size", "hash", "page_id")
    its = pairs.where(F.col("other_hash").isNotNull()).select(
        "archive", "other_start", "other_size", "other_hash", "other_page_id")
    mine = mine.withColumn("_nth", F.row_number().over(Window.partitionBy("archive", "page_id").orderBy("hash")))
    its = its.withColumn("_other", F.row_number().over(
        Window.partitionBy("archive", "other_page_id").orderBy("other_hash"))).withColumnRenamed("archive", "_archive")
    same = ((F.col("archive") == F.col("_archive")) & F.col("page_id").eqNullSafe(F.col("other_page_id"))
            & (F.col("_nth") == F.col("_other")))
    state = (F.when(F.col("hash").isNull(), "missing").when(F.col("other_hash").isNull(), "extra")
             .otherwise("changed"))
    return (mine.join(its, same, "full").where(differs)
            .withColumn("archive", F.coalesce("archive", "_archive")).withColumn("state", state)
            .drop("_archive", "_nth", "_other"))
