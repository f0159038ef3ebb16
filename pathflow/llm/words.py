"""Counting words over a corpus and summing per-word values over documents.

Word-based models need two passes: one that learns something about each distinct
word, and one that adds those values up per document.  The vocabulary grows with
the corpus, so it is never broadcast whole.  The most frequent words (a fixed
number) are, and settle most of every text inside the scan; the remaining words
are joined to the vocabulary through a shuffle, where no key is hot any more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct words that a task holds before it hands them on.
HELD_WORDS = 500_000
BLANK = re.compile(rb"[\t-\r ]")


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null is empty.  ``bytes.split()`` then cuts at the ASCII white space only."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_counts(texts: DataFrame, lower: bool = False,
                cutter: Callable[[], Callable[[bytes], list[str]]] | None = None) -> DataFrame:
    """``word, n`` for every distinct word of the single column of ``texts``; ``lower`` folds A-Z.

    ``cutter`` makes a function that cuts words into parts, which are then counted instead.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            found = seen
            if cut:
                found = Counter()
                for word, n in seen.items():
                    for part in cut(word):
                        found[part] += n
            words = pa.array(list(found), pa.string() if cut else pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        cut = cutter and cutter()
        for batch in batches:
            for text in byte_texts(batch.column(0)):
                seen.update((text.lower() if lower else text).split())
                if len(seen) > HELD_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the greatest ``n``, at most ``most`` of them and all that have such an ``n``."""
    level = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some hundred
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)


class WordIds(dict):
    """Numbers words as they are met, after those it starts with."""

    def __init__(self, known: list[bytes]):
        super().__init__(zip(known, range(len(known))))
        self.known, self.words = len(known), list(known)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def is_full(self) -> bool:
        return len(self.words) > self.known + HELD_WORDS


class WordSums:
    """Sums over the words of texts of values that each distinct word needs computing for once.

    ``values`` gives a row of ``width`` numbers for each of a list of words.  Texts are cut
    at white space and summed piece by piece, and words are forgotten when they fill
    ``HELD_BYTES``, so that neither long texts nor many words need much memory.
    """

    HELD_BYTES = 48 << 20
    PIECE = 1 << 18  # bytes of text whose words are held together
    WORD = 200  # bytes that a word takes besides its letters

    def __init__(self, values: Callable[[list[bytes]], np.ndarray], width: int):
        self.values, self.width = values, width
        self.forget()

    def forget(self) -> None:
        self.ids, self.known, self.held = WordIds([]), np.zeros((0, self.width), np.float32), 0

    def of(self, texts: list[bytes]) -> np.ndarray:
        """A row of sums for each text, and last how many of its words repeat the one before."""
        sums, pieces, size = np.zeros((len(texts), self.width + 1)), [], 0
        for i, text in enumerate(texts):
            for piece in cut_at_blanks(text, self.PIECE):
                pieces.append((i, self.ids.of(piece.split())))
                size += len(piece)
                if size >= self.PIECE:
                    self.add(pieces, sums)
                    pieces, size = [], 0
        self.add(pieces, sums)
        return sums

    def add(self, pieces: list[tuple[int, np.ndarray]], sums: np.ndarray) -> None:
        new = self.ids.words[len(self.known):]
        if new:
            self.known = np.concatenate([self.known, self.values(new)], dtype=np.float32)
            self.held += sum(map(len, new)) + len(new) * (self.WORD + 4 * self.width)
        for i, words in pieces:
            sums[i, :-1] += self.known[words].sum(axis=0, dtype=np.float64)
            sums[i, -1] += np.count_nonzero(words[1:] == words[:-1])
        if self.held > self.HELD_BYTES:
            self.forget()


def cut_at_blanks(text: bytes, size: int = WordSums.PIECE) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that cut no word."""
    start = 0
    while len(text) - start > size:
        blank = BLANK.search(text, start + size)
        if not blank:
            break
        yield text[start:blank.start()]
        start = blank.end()
    yield text[start:] if start else text


class RareWords:
    """Rows for the words of a document that only the full vocabulary can value.

    Each document also gets one row with what is known of it already.  That row's
    ``word`` starts with a blank, which no word has, so it meets no vocabulary
    entry and spreads evenly over the shuffle.
    """

    SCHEMA = "doc_id long, digest long, word string, times long, own array<double>"

    def __init__(self) -> None:
        self.rows: tuple[list, ...] = ([], [], [], [], [])

    def add(self, doc_id: int | None, text: bytes, own: list[float],
            rare: list[tuple[bytes, int, list[float]]]) -> None:
        digest = xxhash.xxh3_64_intdigest(text) - 2**63
        for word, times, values in [(b" %d" % digest, 1, own), *rare]:
            for column, value in zip(self.rows, (doc_id, digest, word, times, values)):
                column.append(value)

    def batch(self) -> pa.RecordBatch:
        ids, digests, words, times, own = self.rows
        self.rows = ([], [], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(digests, pa.int64()), pa.array(words, pa.binary()).cast(pa.string()),
             pa.array(times, pa.int64()), pa.array(own, pa.list_(pa.float64()))],
            ["doc_id", "digest", "word", "times", "own"])


def document_sums(docs: DataFrame, scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                  vocabulary: DataFrame, values: list[Column], names: list[str]) -> DataFrame:
    """One row per document, repeated ones too: ``doc_id`` and the sums called ``names``.

    ``scan`` turns documents into ``RareWords`` rows.  A row adds its ``own``
    numbers; where its word is in ``vocabulary``, the first ``len(values)`` of them
    are replaced by ``values``, taken ``times`` times.
    """
    rows = docs.select("doc_id", "text").mapInArrow(scan, RareWords.SCHEMA)
    joined = rows.join(vocabulary.withColumn("_found", F.lit(True)), "word", "left")
    sums = []
    for i, name in enumerate(names):
        own = F.col("own")[i]
        term = F.when(F.col("_found"), values[i] * F.col("times")).otherwise(own) if i < len(values) else own
        sums.append(F.sum(term).alias(name))
    # Equal rows of a document repeat all its rows; the blank-led one tells how often.
    copies = F.sum(F.col("word").startswith(" ").cast("long"))
    found = joined.groupBy("doc_id", "digest").agg(*sums, copies.alias("_copies")).select(
        "doc_id", *[(F.col(n) / F.col("_copies")).alias(n) for n in names], "_copies")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")
