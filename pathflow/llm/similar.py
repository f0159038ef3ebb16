"""Joining documents whose sets of word n-grams overlap.

Two sets with a Jaccard similarity of at least ``t`` share at least ``t`` times the
larger one.  Ordered alike, rarest first, they must then share ``m`` n-grams among
their first ``size - ceil(t * size) + m``.  Documents whose prefix would meet many
others take a greater ``m``: a few more n-grams to look up, but far fewer pairs to
compare.  How many others an n-gram meets is estimated from counts over all texts.

Documents that share a prefix n-gram form families around one of them, unless they share
too few to be similar to any other.  Within families, prefixes tell which documents may be
similar; groups of these get their whole texts compared.  Both steps use matrix products, in
tiles if a group is large, and hand on one link for each document, to the first that it is
connected with.  Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.llm.components import components
from pathflow.llm.joins import measured
from pathflow.llm.tallies import tally
from pathflow.llm.words import HELD_WORDS, byte_texts
from pathflow.sources.sinks import checkpoint_dir

CELLS = 1 << 21
MATCHES = 32  # the most n-grams that a prefix may ask for
LOOKUP = 1.0  # cost of one more n-gram in a prefix, in comparisons
TILE = 512  # documents
LIST = 10_000  # documents that look up one n-gram, before they are dealt to several tasks
COLUMNS = 8192  # n-grams in one matrix product


class Shingler(dict):
    """Hashed sets of ``width`` consecutive words; remembers the hashes of words."""

    def __init__(self, width: int):
        super().__init__()
        self.width = width

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        """The set in ascending order; fewer words than ``width`` count as one n-gram."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = max(len(words) - self.width + 1, 1)
        rolled = np.zeros(n, np.uint64)
        for i in range(min(self.width, len(words))):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        rolled = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        rolled.sort()
        return rolled[np.append(True, rolled[1:] != rolled[:-1])]


def cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - 21)).astype(np.int64)


def others_met(counts: np.ndarray) -> np.ndarray:
    """From n-grams per cell, how many other documents an n-gram of the cell may meet.

    Cells hold several n-grams, so up to some excess over the mean nothing tells them apart.
    """
    chance = counts.mean()
    return np.maximum(counts - chance - 4 * np.sqrt(chance), np.sqrt(chance)).astype(np.float32)


def prefix(grams: np.ndarray, others: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The n-grams to look a document up by, and how many of them a similar one shares at least."""
    met = others[cell(grams)]
    order = np.argsort(met, kind="stable")
    shared = -(-len(grams) * percent // 100)
    lengths = len(grams) - shared + np.arange(1, min(MATCHES, shared) + 1)
    candidates = np.cumsum(met[order])[lengths - 1] / np.arange(1, len(lengths) + 1)
    matches = int(np.argmin(candidates + LOOKUP * lengths)) + 1
    return grams[order[:lengths[matches - 1]]], matches


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = [len(s) for s in sets]
    grams, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, often = np.repeat(np.arange(len(sets)), sizes), times > 1
    column = np.cumsum(often) - 1
    keep = often[place]
    rows, columns = rows[keep], column[place[keep]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), COLUMNS):
        part = (columns >= start) & (columns < start + COLUMNS)
        has = np.zeros((len(sets), min(COLUMNS, int(often.sum()) - start)), np.float32)
        has[rows[part], columns[part] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)


def candidates(prefixes: list[np.ndarray], sizes: np.ndarray, matches: np.ndarray, percent: int) -> np.ndarray:
    """Pairs whose prefixes and sizes allow them to be similar."""
    near = overlaps(prefixes) >= np.minimum.outer(matches, matches)
    return near & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    sizes, common = np.array([len(s) for s in sets]), overlaps(sets)
    return 100 * common >= percent * (np.add.outer(sizes, sizes) - common)


def stars(alike: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node with the smallest one that the pairs connect it to, unless that is itself."""
    ends: tuple[list, list] = ([], [])
    left = np.ones(len(alike), bool)
    for first in np.argsort(nodes):
        edge = [first] if left[first] else []
        left[first] = False
        while edge:
            reached = np.flatnonzero(alike[edge.pop()] & left)
            left[reached] = False
            ends[0].extend([first] * len(reached))
            ends[1].extend(reached.tolist())
            edge += reached.tolist()
    return nodes[np.array(ends[1], np.int64)], nodes[np.array(ends[0], np.int64)]


def linked_members(members: DataFrame, rows: DataFrame, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links ``a, b`` that connect the alike nodes of each group in ``members`` (``family, node``).

    ``rows`` has what ``alike`` needs of each node.  Groups above ``TILE`` nodes are first
    compared within parts, dealt out in two ways.  That connects most of a large group; only
    what is still apart from its largest component is then compared with all its nodes.
    """

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        a, b = stars(alike(table), nodes) if len(nodes) > 1 else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def links(tiles: DataFrame) -> DataFrame:
        placed = measured(tiles.select("family", "node", F.explode("tiles").alias("tile")))
        return rows.join(placed, "node").groupBy("family", "tile").applyInArrow(compare, "a long, b long").checkpoint()

    def part(deal: Column, parts: str) -> Column:
        return F.pmod(F.xxhash64(deal, "node"), F.col(parts))

    def count(what: Column) -> Column:
        return F.ceil(F.sum(what) / TILE)

    sizes = members.groupBy("family").agg(count(F.lit(1)).alias("parts"), F.count(F.lit(1)).alias("size"))
    sizes = sizes.where("size > 1").drop("size")
    members = members.join(sizes, "family").checkpoint()
    deals = F.sequence(F.lit(0), F.when(F.col("parts") > 1, 1).otherwise(0))
    near = links(members.withColumn("tiles", F.transform(
        deals, lambda d: F.struct(d.cast("long").alias("i"), part(d, "parts").alias("j")))))

    large = members.where("parts > 1")
    if large.isEmpty():
        return near
    large = large.join(components(near), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = large.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", "count").alias("main"))
    large = large.join(main, "family").withColumn("apart", F.col("root") != F.col("main"))
    blocks = large.groupBy("family").agg(count(F.col("apart").cast("int")).alias("blocks")).where("blocks > 0")

    def tiles(n: str, tile: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), tile)

    with_all = tiles("blocks", lambda i: F.struct(i.alias("i"), part(F.lit(0), "parts").alias("j")))
    own = tiles("parts", lambda j: F.struct(part(F.lit(1), "blocks").alias("i"), j.alias("j")))
    far = links(large.join(blocks, "family").withColumn(
        "tiles", F.when(F.col("apart"), F.array_union(with_all, own)).otherwise(with_all)))
    return near.unionByName(far)


def least_shared(asked: Column) -> Column:
    """How many n-grams of its prefix a document shares at least with any similar one; 0 if it has none.

    ``asked`` has for each n-gram that others look up, too, the fewest matches that a document
    with it asks for.  Similar documents share as many n-grams as one of them asks for, so
    there are as many that ask for no more.
    """
    return F.array_position(F.transform(F.array_sort(asked), lambda matches, i: matches <= i + 1), True)


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """``doc_id, node, n_shingles`` of every row, and ``node, root`` of nodes that link with others.

    A node stands for all rows with one text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)

    def cells(batch: pa.RecordBatch) -> np.ndarray:
        grams = Shingler(width)
        return np.concatenate([np.empty(0, np.int64), *[cell(grams.of(t)) for t in byte_texts(batch.column(0))]])

    met = others_met(tally(docs.select("text"), cells, CELLS))
    lists = np.where(met > LIST, np.ceil(met / LIST), 0).astype(np.int32)
    shared = spark.sparkContext.broadcast((met, lists))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, (met, lists) = Shingler(width), shared.value
        for batch in batches:
            sets = [grams.of(t) for t in byte_texts(batch.column("text"))]
            found = [prefix(s, met, percent) if len(s) else (s, 0) for s in sets]
            # Frequent n-grams have several lists, which take documents in turn; others have list -1.
            parts = [np.where(n > 0, i % np.maximum(n, 1), -1) for i, n in enumerate(lists[cell(p)] for p, _ in found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([p.view(np.int64) for p, _ in found], pa.list_(pa.int64())),
                 pa.array([m for _, m in found], pa.int64()), pa.array(parts, pa.list_(pa.int32()))],
                ["doc_id", "node", "n_shingles", "prefix", "matches", "parts"])

    rows = docs.select("doc_id", text_key().alias("node"), "text").mapInArrow(
        look_up, "doc_id long, node long, n_shingles long, prefix array<long>, matches long, parts array<int>").checkpoint()
    # One shuffle brings those who look up an n-gram together and names them after the first.
    together = Window.partitionBy("gram", "part")
    postings = rows.select("node", "n_shingles", "matches", F.explode(F.arrays_zip("prefix", "parts")).alias("p")).select(
        "node", "n_shingles", "matches", F.col("p.prefix").alias("gram"), F.col("p.parts").alias("part"))
    postings = postings.select(
        "*", F.min("node").over(together).alias("family"), F.max("node").over(together).alias("last"),
        F.min("matches").over(together).alias("asked"), F.count(F.lit(1)).over(together).alias("often")).where(
        "family < last or part >= 0").distinct().checkpoint()
    frequent = measured(postings.where("part >= 0").groupBy("gram").agg(
        F.min("family").alias("family"), F.max("last").alias("last"), F.min("asked").alias("asked"),
        F.sum("often").alias("often")).where("family < last"))
    postings = postings.where("part < 0").unionByName(
        postings.where("part >= 0").drop(*frequent.columns[1:]).join(frequent, "gram"), allowMissingColumns=True)
    # N-grams that no other document looks up can't be shared.  In a large corpus most documents share
    # some by chance.  Those with too few leave here.  Of the others' n-grams, the most frequent need no
    # family: similar documents share ``least`` or more, so they meet at the rarest of these.
    looked_up = postings.repartition("node").groupBy("node").agg(
        F.array_sort(F.collect_set(F.struct("often", "gram", "family", "asked"))).alias("shared"), *[
            F.first(c).alias(c) for c in ("n_shingles", "matches")])
    looked_up = looked_up.withColumn("least", least_shared(F.col("shared.asked"))).where("least > 0").select(
        "node", F.col("shared.gram").alias("prefix"), "n_shingles", "matches", F.array_distinct(
            F.slice("shared.family", 1, F.size("shared") - F.col("least").cast("int") + 1)).alias("families")).checkpoint()
    families = looked_up.select(F.explode("families").alias("family"), "node")

    def may_be_similar(table: pa.Table) -> np.ndarray:
        prefixes = [p.values.to_numpy() for p in table.column("prefix")]
        return candidates(prefixes, *(table.column(c).to_numpy() for c in ("n_shingles", "matches")), percent)

    groups = components(linked_members(families, looked_up.drop("families"), may_be_similar))
    groups = groups.select(F.col("root").alias("family"), "node").checkpoint()
    # One row gives a node its text.  Only rows that repeat id and text need a shuffle for that.
    first = F.min(F.struct("doc_id", "times"))
    chosen = measured(rows.join(measured(groups.select("node")), "node", "left_semi").groupBy("node", "doc_id").agg(
        F.count(F.lit(1)).alias("times")).groupBy("node").agg(first.alias("first")).select("node", "first.*"))
    texts = docs.select("doc_id", text_key().alias("_node"), "text").join(
        chosen.withColumnRenamed("doc_id", "_id"),
        (F.col("_node") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select("node", "text", "times")
    texts = texts.where("times = 1").unionByName(texts.where("times > 1").dropDuplicates(["node"]))

    def are_similar(table: pa.Table) -> np.ndarray:
        grams = Shingler(width)
        return similar([grams.of(t) for t in byte_texts(table.column("text"))], percent)

    return rows.drop("prefix", "matches", "parts"), components(
        linked_members(groups, texts, are_similar))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link where their sets of ``width`` consecutive words, A-Z folded, have a
    Jaccard similarity of ``percent`` or more.  ``component_id`` is the smallest id that
    can be reached over links.  A text with fewer words has them all as one n-gram; null
    texts and texts without words have none and link with nothing.  Rows that repeat an
    id or a text stay rows; null ids never name a component that has others.
    """
    rows, roots = similar_texts(docs, width, percent)
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    some = F.col("n_shingles") > 0
    groups = rows.where(some).groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("_size")).where("_size > 1").drop("_size")
    return rows.join(groups, "root", "left").select(
        "doc_id", "n_shingles", F.when(some, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one row left of each group of similar ones.

    It is the one with the smallest id; null ids come last.  Texts without words all stay.
    """
    rows, roots = similar_texts(docs, width, percent)
    order = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "node")
    rows = (rows.where("n_shingles > 0").join(roots, "node", "left")
            .groupBy(F.coalesce("root", "node").alias("root"), "doc_id", "node").agg(F.count(F.lit(1)).alias("times"))
            .checkpoint())
    first = rows.groupBy("root").agg(F.min(order).alias("first"), F.sum("times").alias("size")).where("size > 1")
    # Rows that go, and with ``times`` those of which one stays.
    found = rows.join(first, "root").select(
        F.col("doc_id").alias("_id"), F.col("node").alias("_node"), (order == F.col("first")).alias("_stays"), "times")
    found = measured(found.where("not _stays or times > 1").drop("times"))
    marked = docs.select(F.struct("*").alias("doc"), text_key().alias("node")).join(
        found, (F.col("node") == F.col("_node")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")), "left")
    repeated = marked.where("_stays").dropDuplicates(["node", "_id"])
    return marked.where("_stays is null").unionByName(repeated).select("doc.*")
