"""Text quality learnt from labelled documents through subword embeddings.

A word's features are itself and its character n-grams, and one more if it repeats the word
before.  Each is hashed to a vector, a text is the mean of its features' vectors, and a softmax over that mean gives the probability
of each class.  Vectors and output weights are trained together by stochastic gradient
descent.  As the mean is a sum over words, a distinct word needs scoring only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.llm.joins import measured
from pathflow.llm.sending import to_workers
from pathflow.llm.words import WordSums, byte_texts, cut_at_blanks
from pathflow.sources.sinks import checkpoint_dir

BITS = 16  # of a feature's hash
LENGTHS = (1, 2, 3, 4)  # of character n-grams; both ends of a word count as characters
REPEATED = 1 << BITS  # the feature of a word that equals the one before
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words, and whose they are.  Letter case and punctuation count."""
    text = " " + " ".join(w.decode(errors="replace") for w in words) + " "
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Only the blanks put in above part words; each one ends a word and begins the next.
    sizes = np.fromiter((len(w.decode(errors="replace")) for w in words), np.int64, len(words))
    ends = np.append(0, np.cumsum(sizes + 1))
    owner = np.repeat(np.arange(len(words) + 1), np.append(sizes + 1, 1))
    position = np.arange(len(codes))
    left = np.append(ends[1:], len(codes))[owner] - position  # characters up to the word's end, that end not counted
    hashes, found = np.zeros(len(codes), np.uint64), []
    for n in range(1, max(LENGTHS) + 1):
        last = len(codes) - n + 1
        hashes = (hashes[:last] * np.uint64(0x1F0001) + codes[n - 1:] + np.uint64(1)) * FACTOR
        if n in LENGTHS:
            inside = np.flatnonzero((left[:last] >= n - 1) & (owner[:last] < len(words)) & ((n > 1) | (codes[:last] != 32)))
            found.append((hashes[inside] ^ np.uint64(n), owner[inside]))
    # The whole word, as the sum over its characters and their places.
    place = (position - ends[owner]).astype(np.uint64)
    spelled = np.add.reduceat(((codes + np.uint64(7)) * FACTOR ** (place % np.uint64(61) + np.uint64(1)))[:ends[-1]], ends[:-1]) \
        if words else np.empty(0, np.uint64)
    found.append((spelled * FACTOR, np.arange(len(words))))
    hashed = np.concatenate([h for h, _ in found]) * FACTOR >> np.uint64(64 - BITS)
    return hashed.astype(np.int64), np.concatenate([o for _, o in found])


@dataclass
class QualityModel:
    values: np.ndarray  # each feature's part in the log odds of good quality
    bias: float

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """From each text's summed values and number of features."""
        value, size, repeated = sums.T
        odds = self.bias + (value + repeated * self.values[REPEATED]) / np.maximum(size + repeated, 1)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 16, epochs: int = 8,
          rate: float = 0.5) -> QualityModel:
    """Gradient descent over texts of ``(features, shares)`` with labels 0 and 1, one text at a time."""
    draw = np.random.default_rng(11)
    vectors = draw.uniform(-1 / size, 1 / size, (REPEATED + 1, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in draw.permutation(len(texts)):
            found, shares = texts[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[found]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= now * np.outer(mean, error).astype(np.float32)
            bias -= now * 0.1 * error
            # Shares are small; their largest one sets the scale of the step.
            vectors[found] -= np.outer(shares * (now / shares.max()), back).astype(np.float32)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """Train on labelled texts: the column ``quality`` of ``labels`` is 1 for good ones and 0 for others.

    At most ``most`` labelled rows are used, picked by a hash of their ids.  Rows without a
    label or an id and texts without a word don't count.  Without any, all texts score 0.5.
    """
    checkpoint_dir(docs.sparkSession)
    picked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", (F.col("quality") > 0).cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    texts = docs.select("doc_id", "text").join(measured(picked), "doc_id").select("doc_id", "quality", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = [], []
            for text in byte_texts(batch.column("text")):
                total = np.zeros(REPEATED + 1)
                for piece in cut_at_blanks(text):
                    words = piece.split()
                    total += np.bincount(features(words)[0], minlength=REPEATED + 1)
                    total[REPEATED] += sum(map(eq, words, words[1:]))
                index = np.flatnonzero(total)
                found.append(index.astype(np.int32))
                times.append(total[index].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.float32()))], ["doc_id", "quality", "features", "times"])

    # Not as pandas, which would hold every number as an object.
    rows = texts.mapInArrow(gather, "doc_id long, quality int, features array<int>, times array<float>").where(
        F.size("features") > 0).toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    if not len(rows):
        return QualityModel(np.zeros(REPEATED + 1, np.float32), 0.0)
    found, times, labels = (rows[c].to_numpy() for c in ("features", "times", "quality"))
    return train([(f, t / t.sum()) for f, t in zip(found, times)], labels)


def text_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the text is good.

    Null and empty texts get what the model holds for no features at all.  Only the text
    decides, so repeated rows score alike.  Other columns are ignored.
    """
    shared = to_workers(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value

        def values(words: list[bytes]) -> np.ndarray:
            found, owner = features(words)
            return np.array([np.bincount(owner, w, len(words)) for w in (m.values[found], None)]).T

        sums = WordSums(values, 2)
        for batch in batches:
            scores = m.probabilities(sums.of(byte_texts(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
