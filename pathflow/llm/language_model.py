"""Scoring texts with a log-bilinear language model.

The model predicts a word's symbol from the symbol before it.  Frequent words are
symbols of their own; all other words share a fixed number of classes by their ending,
within which a word counts by its smoothed frequency.  So probabilities are normalised
over every word there is, while the neural part keeps its size.

Training is noise-contrastive: tell the corpus's pairs of symbols from pairs whose
second symbol is noise.  All training texts are counted into one table of pairs, so
each step uses the exact expectation over data and noise instead of drawing samples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.llm.tallies import tally
from pathflow.llm.words import RareWords, WordIds, byte_texts, document_sums, word_counts
from pathflow.sources.sinks import checkpoint_dir

SYMBOLS = 2048
OWN = 1400  # the end of a text (0) and frequent words; the rest are classes
NOISE = 8.0  # noise pairs for each pair of the corpus


def word_class(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % (SYMBOLS - OWN)


@dataclass
class LanguageModel:
    """What scoring needs; ``counts`` has every training word and how often it occurs."""

    counts: DataFrame
    words: list[bytes]  # the most frequent ones, in order
    logs: np.ndarray  # of their counts plus one
    class_logs: np.ndarray  # of each symbol's smoothed size; 0 for words of their own
    before: np.ndarray  # symbol x dimension
    after: np.ndarray
    bias: np.ndarray
    n_tokens: int
    n_words: int
    n_ends: int


class Symbols(WordIds):
    """Numbers words and knows their symbols."""

    def __init__(self, known: list[bytes]):
        super().__init__(known)
        self.symbols = np.empty(0, np.int64)

    def symbols_of(self, numbers: list[np.ndarray]) -> Iterator[np.ndarray]:
        """The symbols of each text, its end before and after them."""
        start = len(self.symbols)
        new = [i + 1 if i < min(self.known, OWN - 1) else word_class(w) for i, w in enumerate(self.words[start:], start)]
        self.symbols = np.concatenate([self.symbols, np.array(new, np.int64)])
        for n in numbers:
            yield np.concatenate([[0], self.symbols[n], [0]])


def contrast(pairs: np.ndarray, dimensions: int = 40, steps: int = 160, rate: float = 0.05,
             prior: float = 20.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors before and after, and biases, from a table of how often pairs occur."""
    total = pairs.sum()
    noise = (pairs.sum(axis=0) + 1.0) / (total + len(pairs))
    data = (pairs / max(total, 1)).astype(np.float32)
    drawn = (NOISE * np.outer(pairs.sum(axis=1) / max(total, 1), noise)).astype(np.float32)
    random = np.random.default_rng(11)
    weights = [random.normal(0, 0.1, (len(pairs), dimensions)).astype(np.float32) for _ in range(2)]
    weights.append(np.zeros(len(pairs), np.float32))  # of the bias, from the noise's log probability
    scale = np.maximum(drawn.sum(axis=1, keepdims=True) / NOISE, 1e-7), np.maximum(noise[:, None], 1e-7)
    small = np.float32(prior / max(total, 1))
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        before, after, bias = weights
        true = 1 / (1 + NOISE * np.exp(-np.clip(before @ after.T + bias, -30, 30)))
        slope = data - true * (data + drawn)
        gradients = [(slope @ after - small * before) / scale[0], (slope.T @ before - small * after) / scale[1],
                     slope.sum(axis=0) / scale[1][:, 0]]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for i, g in enumerate(gradients):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.02 * (g * g - second[i])
            mean, square = first[i] / (1 - 0.9 ** step), second[i] / (1 - 0.98 ** step)
            weights[i] = (weights[i] + pace * mean / (np.sqrt(square) + 1e-4)).astype(np.float32)
    return weights[0], weights[1], weights[2] + np.log(noise).astype(np.float32)


def log_probabilities(before: np.ndarray, after: np.ndarray, bias: np.ndarray, batch: int = 256) -> np.ndarray:
    """Log10 probability of every symbol after every symbol."""
    table = np.empty((len(before), len(after)), np.float32)
    for i in range(0, len(before), batch):
        scores = before[i:i + batch] @ after.T + bias
        scores -= scores.max(axis=1, keepdims=True)
        table[i:i + batch] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
    return table


def learn(texts: DataFrame, frequent: int = 100_000) -> LanguageModel:
    """Train on all rows of the single column of ``texts``.

    Words are told apart with A-Z folded.  ``frequent`` bounds the words whose counts are
    broadcast; all are kept in the model's table.  No rows give a model that knows no word.
    """
    spark = texts.sparkSession
    checkpoint_dir(spark)
    counts = word_counts(texts, lower=True).checkpoint()
    n_words, n_tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    words = [w.encode() for w in top["word"]]
    known = spark.sparkContext.broadcast(words[:OWN - 1])

    def pairs(batch: pa.RecordBatch) -> np.ndarray:
        ids = Symbols(known.value)
        found = [ids.of(t.lower().split()) for t in byte_texts(batch.column(0))]
        return np.concatenate([np.empty(0, np.int64), *[s[:-1] * SYMBOLS + s[1:] for s in ids.symbols_of(found)]])

    def classes(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([word_class(w) for w in byte_texts(batch.column(0)) if w not in own], np.int64)

    own = set(words[:OWN - 1])
    table = tally(texts, pairs, SYMBOLS ** 2).reshape(SYMBOLS, SYMBOLS)
    sizes = tally(counts.select("word"), classes, SYMBOLS) + table.sum(axis=0) + 1
    sizes[:OWN] = 1
    n_ends = int(table[:, 0].sum())
    return LanguageModel(counts, words, np.log10(top["n"].to_numpy(float) + 1), np.log10(sizes),
                         *contrast(table), int(n_tokens) + n_ends, int(n_words) + (n_ends > 0), n_ends)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every document.

    A text's tokens are its words and one end; null is as empty.  ``score`` is its log10
    probability by the model, ``base_score`` by smoothed word frequencies alone.  Every
    row counts, repeated ones too.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.logs, model.class_logs, model.before, model.after, model.bias))
    end, n_ends = float(np.log10(model.n_ends + 1)), float(model.n_ends > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, class_logs, *layers = shared.value
        table = log_probabilities(*layers) - class_logs.astype(np.float32)
        ids, out = Symbols(known), RareWords()
        for batch in batches:
            if ids.is_full():
                ids = Symbols(known)
            texts = byte_texts(batch.column(1))
            found = [ids.of(t.lower().split()) for t in texts]
            for doc_id, text, numbers, symbols in zip(batch.column(0).to_pylist(), texts, found, ids.symbols_of(found)):
                settled = numbers[numbers < len(known)]
                rare, times = np.unique(numbers[numbers >= len(known)], return_counts=True)
                # Words of their own have no share within a class.
                neural = table[symbols[:-1], symbols[1:]].sum(dtype=float) - logs[settled[settled < OWN - 1]].sum()
                out.add(doc_id, text, [float(logs[settled].sum()) + end, len(settled) + n_ends, len(numbers) + 1.0,
                                       float(neural) - end],
                        [(ids.words[i], n, [0.0] * 4) for i, n in zip(rare.tolist(), times.tolist())])
            yield out.batch()

    sums = document_sums(docs, scan, model.counts.select("word", "n"), [F.log10(F.col("n") + 1), F.lit(1.0)],
                         ["logs", "n_known", "n_tokens", "neural"])
    whole = float(np.log10(model.n_tokens + model.n_words + 1))
    return sums.select(
        "doc_id", F.round("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
        (F.col("logs") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("logs") + F.col("neural")).alias("score"))
