"""Toxicity scores from the nearest labelled examples.

Examples and texts are vectors over all their terms.  A term weighs its TF-IDF times
its relevance, which rises with the number of toxic examples that have it per clean one
(tf.rf), so that likeness is likeness in what matters and no term is left out.  The
nearest examples by cosine are found exactly, by an inverted index with block maxima:
similar examples stand in blocks, and a text is compared only with blocks in which the
greatest part of each term leaves room for one of the nearest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.llm.joins import measured
from pathflow.llm.sending import to_workers
from pathflow.llm.words import HELD_WORDS, byte_texts
from pathflow.sources.sinks import checkpoint_dir

BLOCK = 256  # texts
TILE = 32  # examples whose greatest parts are known
FIRST = 8  # blocks that are worked out for every text
FREQUENT = 1024  # terms whose parts stand in a matrix
ROUNDING = 2e-5  # more than sums of one cosine in different orders differ by
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def term(word: bytes) -> str:
    """A word in lower case without the punctuation around it."""
    return EDGES.sub("", word.decode(errors="replace").lower())


class Terms(dict):
    """Hashes of the terms that words spell; 0 for words without one."""

    def __missing__(self, word: bytes) -> int:
        spelled = term(word)
        number = xxhash.xxh3_64_intdigest(spelled.encode()) - 2**63 if spelled else 0
        if len(self) < HELD_WORDS:
            self[word] = number
        return number

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and how often it has them."""
        words = text.split()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.unique(found[found != 0], return_counts=True)


@dataclass
class Examples:
    """Unit vectors of labelled examples, as posting lists in the order of ``terms``.

    Examples that share terms stand together, in blocks of ``TILE``.
    """

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # of the terms
    unseen: float  # weight of any other term
    starts: np.ndarray  # of each term's postings, and their end
    postings: np.ndarray  # the example ``having`` the term, and the term's ``value`` in its vector
    toxic: np.ndarray
    ids: np.ndarray
    rate: float  # of toxic examples

    @cached_property
    def frequent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Frequent terms: their parts by block, term and example, their greatest parts by term and block,
        and each term's row in these or -1."""
        matrix, rows = frequent_parts(self.starts, self.postings, len(self.ids))
        tiles = np.ascontiguousarray(matrix.reshape(len(matrix), -1, TILE).transpose(1, 0, 2))
        return tiles, np.ascontiguousarray(tiles.max(axis=2).T), rows

    def vector(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known ones of a text's terms, as positions, and their parts in its unit vector."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        parts = unit(np.where(known, self.weights[at], self.unseen) * (1 + np.log(times)))
        return at[known], parts[known]

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` examples of greatest cosine above 0, ties by id, and these cosines, for the terms and counts of each text.

        Short posting lists are summed.  With the greatest parts of the frequent terms they bound
        the cosines in each block, and only blocks that may hold one of the ``k`` are worked out.
        """
        tiles, peaks, rows = self.frequent
        whole = self.postings.view(np.int64)  # which numpy copies faster than pairs
        dense = np.zeros((len(texts), len(peaks)), np.float32)
        likes = np.zeros((len(texts), len(tiles) * TILE), np.float32)
        for i, counts in enumerate(texts):
            at, parts = self.vector(*counts)
            many = rows[at] >= 0
            dense[i, rows[at[many]]] = parts[many]
            at, parts = at[~many], parts[~many]
            starts, ends = self.starts[at], self.starts[at + 1]
            if len(at):
                lists = np.concatenate([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]).view(self.postings.dtype)
                likes[i] = np.bincount(lists["having"], lists["value"] * np.repeat(parts, ends - starts), likes.shape[1])
        likes = likes.reshape(len(texts), -1, TILE)
        bounds = dense @ peaks + likes.max(axis=2)
        found = np.zeros_like(likes)

        def work_out(hopeful: np.ndarray) -> None:
            for tile in np.flatnonzero(hopeful.any(axis=0)):
                here = np.flatnonzero(hopeful[:, tile])
                found[here, tile] = likes[here, tile] + dense[here] @ tiles[tile]

        # The most promising blocks come first, as their examples set the bar for the others.
        best = np.argsort(-bounds, axis=1)[:, :-(-k // TILE) + FIRST]
        hopeful = np.zeros(bounds.shape, bool)
        np.put_along_axis(hopeful, best, True, axis=1)
        work_out(hopeful)
        firsts = np.take_along_axis(found, best[:, :, None], axis=1).reshape(len(texts), -1)
        bar = np.partition(firsts, -k)[:, -k] - ROUNDING if firsts.shape[1] > k else np.zeros(len(texts))
        work_out((bounds >= bar[:, None]) & ~hopeful)
        for cosines, least in zip(found.reshape(len(texts), -1), bar):
            near = np.flatnonzero(cosines > max(0, least))
            cosine = cosines[near].round(5)  # so that equal examples tie, whatever the order of summing
            first = np.lexsort((self.toxic[near], self.ids[near], -cosine))[:k]
            yield near[first], cosine[first]


def frequent_parts(starts: np.ndarray, postings: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The matrix of the most frequent terms by examples, filled up to whole blocks, and each term's row in it or -1."""
    many = np.argsort(-np.diff(starts), kind="stable")[:FREQUENT]
    rows = np.full(len(starts) - 1, -1)
    rows[many] = np.arange(len(many))
    matrix = np.zeros((len(many), -(-n // TILE) * TILE), np.float32)
    for row, i in enumerate(many):
        found = postings[starts[i]:starts[i + 1]]
        matrix[row, found["having"]] = found["value"]
    return matrix, rows


def alike_together(vectors: np.ndarray) -> np.ndarray:
    """An order of ``vectors`` in which blocks hold similar ones.

    They are halved again and again, each time across the direction in which they differ most.
    """
    done, parts = [], [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= TILE:
            done.append(part)
            continue
        spread = vectors[part]
        spread -= spread.mean(axis=0)
        along = spread[np.argmax((spread ** 2).sum(axis=1))]
        for _ in range(4):
            along = unit((spread @ along) @ spread)
        part = part[np.argsort(spread @ along, kind="stable")]
        half = -(-len(part) // TILE) // 2 * TILE
        parts += [part[half:], part[:half]]
    return np.concatenate(done) if done else np.empty(0, np.int64)


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(np.sqrt((vector ** 2).sum()), 1e-12)


def learn_examples(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Examples:
    """Weigh the terms of labelled texts by the label ``toxic`` and index the texts by all of them.

    At most ``most`` labelled rows are used, picked by a hash of their ids.
    """
    checkpoint_dir(docs.sparkSession)
    picked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    examples = docs.select("doc_id", "text").join(measured(picked), "doc_id").select("doc_id", "toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            rows = [terms.counts(t) for t in byte_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                 pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "terms", "times"])

    rows = examples.mapInArrow(count, "doc_id long, toxic int, terms array<long>, times array<int>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    ids, toxic = rows["doc_id"].to_numpy(), (rows["toxic"].to_numpy() > 0).astype(float)
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    terms, times = (pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "times"))
    del rows

    # Postings in the order of their terms; there are some millions, so copies are kept few.
    order = np.argsort(terms, kind="stable")
    terms, having = terms[order], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
    values = 1 + np.log(times[order], dtype=np.float32)
    del times, order
    starts = np.flatnonzero(np.append(terms[:-1] != terms[1:], True)) + 1 if len(terms) else np.empty(0, np.int64)
    terms, starts = terms[starts - 1], np.append(0, starts)
    n = np.diff(starts)
    n_toxic = np.diff(np.append(0, np.cumsum(toxic[having], dtype=np.int32))[starts])
    weights = (np.log((1 + len(ids)) / (1 + n)) + 1) * np.log2(2 + n_toxic / np.maximum(n - n_toxic, 1))
    values *= np.repeat(weights.astype(np.float32), n)
    values /= np.sqrt(np.bincount(having, values ** 2, len(ids))).astype(np.float32)[having]
    postings = np.empty(len(having), [("having", np.int32), ("value", np.float32)])
    postings["having"], postings["value"] = having, values
    del having, values
    order = alike_together(frequent_parts(starts, postings, len(ids))[0].T[:len(ids)])
    postings["having"] = np.argsort(order)[postings["having"]]
    return Examples(terms, weights, float(np.log(1 + len(ids)) + 1), starts, postings, toxic[order], ids[order],
                    (float(toxic.sum()) + 0.1) / (len(ids) + 1))


def toxicity(docs: DataFrame, examples: Examples, k: int = 15) -> DataFrame:
    """``doc_id, score, evidence``: probability of being toxic, and the ids of the nearest examples.

    The ``k`` nearest vote by the odds of their cosine, so that an equal text outvotes
    vaguely similar ones, along with one vote for the rate among all examples.  Texts
    that share no term with an example, null and empty ones included, get that rate and
    no evidence.  Other columns are ignored.
    """
    shared = to_workers(docs.sparkSession, examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, terms = shared.value, Terms()
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            scores, evidence = [], []
            texts = [terms.counts(t) for t in byte_texts(batch.column("text"))]
            none = np.empty(0, np.int64)
            for near, cosine in x.nearest(texts, k) if len(x.terms) else [(none, none)] * len(texts):
                votes = cosine / (1.01 - cosine)
                scores.append(float((votes @ x.toxic[near] + x.rate) / (votes.sum() + 1)))
                evidence.append(x.ids[near])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")
