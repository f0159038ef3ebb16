"""Packing documents into training sequences of equal length.

Documents are tokenized and cut where they exceed a sequence.  How many pieces there
are of each length decides how to combine them: a linear program chooses patterns
of lengths that fill sequences, and a knapsack proposes new patterns by the program's
prices (column generation).  The program only sees counts per length, so its size is
fixed.  Lengths are rounded up for it; lest that waste room, short pieces are first put
together in bundles that count as one piece.  The patterns are then dealt out: the n-th piece of a length takes the n-th
place that the patterns hold for that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pathflow.llm.sending import to_workers
from pathflow.llm.token_counts import read_tokenizer
from pathflow.llm.words import WordIds, byte_texts
from pathflow.sources.sinks import checkpoint_dir

CLASSES = 256  # lengths that patterns tell apart
AT_ONCE = 1000  # words in one call of the tokenizer, whose results take much memory
GAP = 1e-3  # the program stops this close to its optimum


def knapsack(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The dearest filling of a sequence, given a price for each length class from 1."""
    best, last = np.zeros(len(prices) + 1), np.zeros(len(prices) + 1, np.int64)
    for room in range(1, len(best)):
        values = best[room - 1::-1] + prices[:room] if room > 1 else prices[:1]
        i = int(np.argmax(values))
        best[room], last[room] = max((values[i], i + 1), (best[room - 1], 0))
    pattern, room = np.zeros(len(prices), np.int64), len(prices)
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return float(best[-1]), pattern


def cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use them, for ``demand`` pieces of each length class.

    Class ``i`` fills ``i + 1`` parts of a sequence that has as many parts as there are
    classes.  Fractions of patterns are rounded down; what is left is filled greedily.
    """
    used = np.flatnonzero(demand)
    fits = len(demand) // (used + 1)
    basis = np.zeros((len(demand), len(used)), np.int64)
    basis[used, np.arange(len(used))] = fits
    inverse, times = np.diag(1 / fits), demand[used] / fits
    prices = np.full(len(demand), -1.0)
    while len(used):
        prices[used] = inverse.sum(axis=0)
        value, pattern = knapsack(prices)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern[used]
        ratios = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(ratios))
        times = np.maximum(times - ratios[leaves] * change, 0)
        times[leaves] = ratios[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        basis[:, leaves] = pattern
    plan, left = [], demand.astype(np.int64)
    for column, n in zip(basis.T, np.floor(times + 1e-6).astype(np.int64)):
        n = min([n, *(left[column > 0] // column[column > 0])])
        if n > 0:
            plan.append((column.copy(), int(n)))
            left = left - n * column
    while left.any():
        pattern, room = np.zeros_like(left), len(left)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, n))
        left = left - n * pattern
    return plan


class Places:
    """Where the n-th piece of a length class goes."""

    def __init__(self, plan: list[tuple[np.ndarray, int]]):
        first = 0
        found: dict[int, list[tuple[int, int, int]]] = {}
        for pattern, n in plan:
            for i in np.flatnonzero(pattern):
                found.setdefault(int(i), []).append((int(pattern[i]), n, first))
            first += n
        self.by_class = {}
        for i, places in found.items():
            each, n, sequence = map(np.array, zip(*places))
            self.by_class[i] = (np.cumsum(each * n) - each * n, each, sequence)

    def of(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        sequences = np.zeros(len(classes), np.int64)
        for i in np.unique(classes):
            mine = classes == i
            starts, each, first = self.by_class[int(i)]
            k = np.searchsorted(starts, ranks[mine], side="right") - 1
            sequences[mine] = first[k] + (ranks[mine] - starts[k]) // each[k]
        return sequences


class Encoder:
    """Token ids of texts, with each distinct word encoded once."""

    def __init__(self, content: str):
        self.content = content
        self.forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def forget(self) -> None:
        self.words, self.ids, self.ends = WordIds([]), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def tokenize(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words as one text, and how many of them each word has."""
        decoded = [w.decode() for w in words]
        starts = np.cumsum([0, *[len(w) + 1 for w in decoded[:-1]]])
        encoded = self.tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        begins = np.fromiter((begin for begin, _ in encoded.offsets), np.int64, len(encoded))
        lengths = np.bincount(np.searchsorted(starts, begins, side="right") - 1, minlength=len(words))
        return np.array(encoded.ids, np.uint32), lengths

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if self.words.is_full():
            self.forget()
        found = [self.words.of(t.split()) for t in texts]
        new = self.words.words[len(self.ends) - 1:]
        if new:
            ids, lengths = zip(*[self.tokenize(new[i:i + AT_ONCE]) for i in range(0, len(new), AT_ONCE)])
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])
        for words in found:
            starts, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
            shift = starts - np.cumsum(sizes) + sizes
            yield self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class Bundles:
    """Numbers pieces by length class; short ones share a number until their bundle is full."""

    def __init__(self, length: int):
        self.unit, self.short, self.full = -(-length // CLASSES), length // 16, length // 4
        self.seen, self.open, self.size = np.zeros(CLASSES, np.int64), [], 0

    def add(self, piece: tuple, size: int) -> Iterator[tuple]:
        """Pieces that got their class and number, which come behind their own values."""
        if size > self.short:
            yield from self.close([piece], size)
            return
        if self.size + size > self.full:
            yield from self.flush()
        self.open.append(piece)
        self.size += size

    def flush(self) -> Iterator[tuple]:
        if self.open:
            yield from self.close(self.open, self.size)
            self.open, self.size = [], 0

    def close(self, pieces: list[tuple], size: int) -> Iterator[tuple]:
        size_class = -(-size // self.unit) - 1
        number = int(self.seen[size_class])
        self.seen[size_class] += 1
        return ((*piece, size_class, number) for piece in pieces)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
         with_ids: bool = False) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    A document is its token ids and then ``end_id``; null texts are as empty ones.
    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if
    wanted, the piece's ``ids``.  Documents that fit stay whole, longer ones are cut
    into full sequences and a rest.  Every row is packed, repeated ones too; other
    columns are ignored.  No rows give no pieces.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    encoder = to_workers(spark, Encoder(read_tokenizer(tokenizer_file)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bundles = encoder.value, Bundles(length)
        task = TaskContext.get().partitionId()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            *columns, ids, size_class, nth = zip(*rows) if rows else [()] * 8
            numbers = [pa.array(c, pa.int64()) for c in (*columns, size_class, nth, [task] * len(rows))]
            return pa.RecordBatch.from_arrays(numbers + [pa.array(ids, pa.list_(pa.int64()))] * with_ids, names)

        for batch in batches:
            rows: list[tuple] = []
            texts = batch.column("text")
            encoded = (ids for i in range(0, len(texts), 1000) for ids in words.encode(byte_texts(texts[i:i + 1000])))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows += bundles.add((doc_id, start, len(piece), zlib.crc32(piece), len(ids), piece if with_ids else None), len(piece))
            yield table(rows)
        yield table(list(bundles.flush()))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "nth", "task"] + ["ids"] * with_ids
    schema = ", ".join(f"{n} {'array<long>' if n == 'ids' else 'long'}" for n in names)
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema).checkpoint()

    counts = pieces.groupBy("size_class", "task").agg((F.max("nth") + 1).alias("n"))
    before = F.sum("n").over(Window.partitionBy("size_class").orderBy("task")) - F.col("n")
    counts = counts.select("size_class", "task", "n", before.alias("before")).checkpoint()
    demand = np.zeros(CLASSES, np.int64)
    for row in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect():
        demand[row["size_class"]] = row["n"]
    places = to_workers(spark, Places(cutting_stock(demand)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.of(*(batch.column(c).to_numpy() for c in ("size_class", "rank")))
            yield batch.append_column("sequence_id", pa.array(found, pa.int64()))

    ranked = pieces.join(counts.drop("n"), ["size_class", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    ranked = ranked.drop("task", "nth", "before")
    schema = ", ".join(f"{n} {t}" for n, t in [*((f.name, f.dataType.simpleString()) for f in ranked.schema),
                                               ("sequence_id", "long")])
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank", "doc_id", "start")
    offset = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return ranked.mapInArrow(place, schema).withColumn("offset", offset).select(
        *names[:5], "sequence_id", "offset", *names[8:])
