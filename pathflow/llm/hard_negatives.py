"""Hard negatives: for an anchor and one of its like, other-labelled rows that score close below it.

Scores are exact integer inner products, found by the method of the Four Russians.  A block
of anchors has, for every eight dimensions, a table of the sums of all 256 subsets of its
components.  A candidate's components are cut into bit planes, eight dimensions to a byte,
and each byte looks up its subset's sum; doubling and adding over the planes gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.llm.sending import to_workers
from pathflow.sources.sinks import checkpoint_dir

BLOCK = 8192  # anchors sent to the tasks together, some MB
ANCHORS, ROWS = 64, 2048  # scored together
LARGEST = 1 << 28  # of a component, so that scores over up to 128 dimensions fit 64 bits


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component; null for a vector with a null, endless or undefined one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = F.transform(vector, lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return F.when(sound, limited)


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest one, ``width`` and a multiple of eight."""
    lengths = np.asarray(column.value_lengths())
    width = -(-max(int(lengths.max(initial=0)), width) // 8) * 8
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return rows


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Eight dimensions x subset of them x anchor: the sums of the anchors' components."""
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        # The first dimension is a byte's highest bit.
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, 7 - bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Plane x eight dimensions x row: two's complement bits of the components, the sign's plane last."""
    most = int(np.abs(rows).max(initial=0))
    planes = [np.packbits((rows >> bit & 1).astype(np.uint8), axis=1).T for bit in range(most.bit_length() + 1)]
    return np.ascontiguousarray(planes)


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Row x anchor."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for i, plane in enumerate(planes[::-1]):
        total *= 2
        for table, subsets in zip(sums, plane):
            np.take(table, subsets, axis=0, out=found, mode="clip")
            if i:
                total += found
            else:
                total -= found
    return total


@dataclass
class Search:
    """What to find for each anchor: the ``k`` best rows within each of its bands of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray  # anchor x band
    most: np.ndarray
    same_label: bool
    k: int


class Best:
    """The best rows met so far for each band of each anchor; ties go to the smaller id."""

    def __init__(self, search: Search):
        self.search, self.least = search, search.least.copy()
        self.bands, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        s = self.search
        width = max(rows.shape[1], s.vectors.shape[1])
        rows, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, s.vectors))
        planes = bit_planes(rows)
        largest = width * int(np.abs(vectors).max(initial=0)) << len(planes)
        kind = np.int32 if largest < 2**31 else np.int64
        found = []
        for start in range(0, len(s.ids), ANCHORS):
            part = slice(start, start + ANCHORS)
            same = labels[:, None] == s.labels[part]
            fits = same & (ids[:, None] != s.ids[part]) if s.same_label else ~same
            if not fits.any():
                continue
            scores = inner_products(subset_sums(vectors[part], kind), planes)
            for band in range(s.least.shape[1]):
                row, anchor = np.nonzero(fits & (scores >= self.least[part, band]) & (scores <= s.most[part, band]))
                found.append(((anchor + start) * s.least.shape[1] + band, scores[row, anchor], ids[row]))
        if found:
            self.keep(*(np.concatenate(x) for x in zip(*found)))

    def keep(self, bands: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        bands, scores, ids = (np.concatenate(x) for x in (
            (self.bands, bands), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores.astype(np.int64), bands))
        bands = bands[order]
        place = np.arange(len(bands)) - np.searchsorted(bands, bands)
        order, bands, place = (x[place < self.search.k] for x in (order, bands, place))
        self.bands, self.scores, self.ids = bands, scores[order].astype(np.int64), ids[order]
        last = place == self.search.k - 1  # later rows must be as good as this one
        self.least.reshape(-1)[bands[last]] = self.scores[last]


def best_rows(vectors: DataFrame, search: Search) -> DataFrame:
    """``anchor, band, place, id, score``: the best rows for each band of each anchor, numbered from 1."""
    shared = to_workers(vectors.sparkSession, search)
    bands = search.least.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            best.add(np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), matrix(batch.column("vector")))
        anchor, band = np.divmod(best.bands, bands)
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (anchor, band, best.ids, best.scores)],
                                         ["anchor", "band", "id", "score"])

    found = vectors.select("vec_id", "label", "vector").mapInArrow(find, "anchor long, band long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= search.k)


def mine_block(vectors: DataFrame, anchors: pa.Table, positives: int, negatives: int,
               least: int, most: int) -> DataFrame:
    """Hard negatives of the anchors in one block."""
    ids, labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    components = matrix(anchors["vector"].combine_chunks())
    everything = np.full((len(ids), 1), np.iinfo(np.int64).max)
    near = best_rows(vectors, Search(ids, labels, components, -everything, everything, True, positives)).toArrow()

    anchor, place, near_ids, near_scores = (near[c].to_numpy() for c in ("anchor", "place", "id", "score"))
    floors, ceilings = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
    floors[anchor, place - 1] = -(-least * near_scores // 100)
    ceilings[anchor, place - 1] = most * near_scores // 100
    found = best_rows(vectors, Search(ids, labels, components, floors, ceilings, False, negatives))

    pairs = vectors.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "band": place.astype(np.int64) - 1, "anchor_id": ids[anchor],
        "positive_id": near_ids, "positive_score": near_scores}))
    return found.join(F.broadcast(pairs), ["anchor", "band"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label`` and ``vector``, whole numbers from ``whole_components``;
    rows with a null in one of them take no part, and other columns are ignored.  An
    anchor's positives are the best ``positives`` other rows of its label.  For each of them
    come the best ``negatives`` rows of other labels that score ``least`` to ``most``
    percent of it.  Equal scores are ordered by id.  Missing components count as zero.
    Every row counts, also where it repeats another; rows with an anchor's own id
    are none of its positives.  An empty table gives an empty result.

    Anchors meet all rows block by block, in two passes: one finds the positives, the other
    the negatives.  Tasks return only the best rows of their part.
    """
    checkpoint_dir(rows.sparkSession)
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna()
    anchors = vectors.where(is_anchor).checkpoint()
    blocks = max(-(-anchors.count() // BLOCK), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [mine_block(vectors, anchors.where(block == i).toArrow(), positives, negatives, least, most)
             for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)
