"""Fingerprints of documents that tell equality and locate edits.

A text is cut into passages: paragraphs, cut further at sentence ends and where a
sentence gets very long.  Runs of passages form sections, and the hashes of both
form a hash tree.  The root tells whether texts are equal; where it differs, the
sections and passages that differ show where.  Everything here is a column
expression; only ``edits``, which aligns passages, runs Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PASSAGE = r"[^.!?\n]{1,64}[.!?\n]*|[.!?\n]+"
SECTION = 16  # passages
DIGITS = 8  # of a passage's or section's hash


def fingerprint(text: Column) -> Column:
    """``root/sections/passages`` as hexadecimal hashes; null is as empty text.

    The tree is built from whole hashes; those of sections and passages are then shortened.
    """

    def tree(passages: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(passages), F.lit(1)), F.lit(SECTION))
        sections = F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(passages, i, SECTION), ""), 256))
        return F.concat(F.lit(""), bound(sections, lambda s: F.concat_ws(
            "/", F.sha2(F.array_join(s, ""), 256), F.array_join(F.transform(s, lambda x: x.substr(1, DIGITS)), ""),
            F.array_join(F.transform(passages, lambda p: p.substr(1, DIGITS)), ""))))

    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)),
                         lambda p: F.sha2(p, 256))
    return bound(hashes, tree)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def passages(print_: Column) -> Column:
    """The passage hashes of a fingerprint."""
    return F.regexp_extract_all(F.substring_index(print_, "/", -1), F.lit("." * DIGITS), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of passages, 0 to 1, that two fingerprints have in common; 1 only for equal texts."""

    def dice(x: Column, y: Column) -> Column:
        both = F.size(F.array_intersect(x, y)) * 2.0
        return F.least(F.lit(0.999), both / F.greatest(F.size(x) + F.size(y), F.lit(1)))

    distinct = [F.array_distinct(passages(p)) for p in (a, b)]
    return F.when(a == b, 1.0).otherwise(bound(F.struct(distinct[0].alias("x"), distinct[1].alias("y")),
                                               lambda s: dice(s["x"], s["y"])))


def changed_passages(a: Column, b: Column) -> Column:
    """Positions from 0 of the passages of ``b`` that ``a`` lacks; empty where the roots are equal.

    Deleted, repeated and moved passages are not among them; ``edits`` has those too.
    """
    return F.when(a == b, F.array().cast("array<int>")).otherwise(bound(
        F.struct(passages(a).alias("x"), passages(b).alias("y")), lambda s: F.filter(
            F.transform(s["y"], lambda p, i: F.when(~F.array_contains(s["x"], p), i)), lambda i: i.isNotNull())))


def edits(prints: DataFrame, a: str, b: str) -> DataFrame:
    """What turns the text of the fingerprint in column ``a`` into that in ``b``; no rows only for equal texts.

    Each edit is a row with the other columns of ``prints`` and ``edit, a_passage,
    b_passage``, positions from 0: ``deleted`` passages are in ``a``, ``inserted`` ones in
    ``b``, and ``moved`` ones in both but out of order.  Null fingerprints have no edits.
    """
    others = [c for c in prints.columns if c not in (a, b)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *edit) for i, pair in enumerate(zip(batch.column(a).to_pylist(), batch.column(b).to_pylist()))
                     if None not in pair for edit in find_edits(*pair)]
            rows, kinds, *places = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.select(others).take(pa.array(rows, pa.int64())).columns, pa.array(kinds, pa.string()),
                 *(pa.array(p, pa.int32()) for p in places)], [*others, "edit", "a_passage", "b_passage"])

    schema = StructType([*(prints.schema[c] for c in others), StructField("edit", StringType()),
                         StructField("a_passage", IntegerType()), StructField("b_passage", IntegerType())])
    return prints.mapInArrow(compare, schema)


def find_edits(a: str, b: str) -> list[tuple[str, int | None, int | None]]:
    """Descend from the roots to the sections that differ, and align the passages from there."""
    (root, *a_parts), (other, *b_parts) = a.split("/"), b.split("/")
    if root == other:
        return []
    (a_sections, x), (b_sections, y) = ([np.frombuffer(bytes.fromhex(p), ">u4") for p in parts]
                                        for parts in (a_parts, b_parts))
    start = SECTION * shared_start(a_sections, b_sections)
    end = SECTION * shared_start(a_sections[::-1], b_sections[::-1]) if len(x) == len(y) else 0
    stop = SECTION * len(a_sections) - end if end else None
    kept = aligned(x[start:stop], y[start:stop])
    gone, new = (sorted({*range(start, min(len(side), stop or len(side)))} - {start + pair[i] for pair in kept})
                 for i, side in enumerate((x, y)))
    places: dict[int, list[int]] = {}
    for i in reversed(gone):
        places.setdefault(int(x[i]), []).append(i)
    found = [("moved", places[int(y[j])].pop(), j) if places.get(int(y[j])) else ("inserted", None, j) for j in new]
    found = [("deleted", i, None) for i in sorted(i for left in places.values() for i in left)] + found
    if not found:
        # Different passages may share a shortened hash; their sections still tell them apart.
        n = min(len(a_sections), len(b_sections))
        changed = [i for s in np.flatnonzero(a_sections[:n] != b_sections[:n]).tolist() or range(n)
                   for i in range(SECTION * s, min(SECTION * (s + 1), len(x)))]
        found = [("deleted", i, None) for i in changed] + [("inserted", None, i) for i in changed]
    return found


def shared_start(x: np.ndarray, y: np.ndarray) -> int:
    """How many entries are equal before the first that differ."""
    n = min(len(x), len(y))
    return int(np.append(x[:n] != y[:n], True).argmax())


def aligned(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence, found in linear space by halving ``x``."""
    head = shared_start(x, y)
    tail = shared_start(x[head:][::-1], y[head:][::-1])
    found = [(i, i) for i in range(head)]
    inner, other = x[head:len(x) - tail], y[head:len(y) - tail]
    if len(inner) == 1:
        found += [(head, head + int(j)) for j in np.flatnonzero(other == inner[0])[:1]]
    elif len(inner) and len(other):
        half = len(inner) // 2
        cut = int((common(inner[:half], other) + common(inner[half:][::-1], other[::-1])[::-1]).argmax())
        found += [(head + i, head + j) for i, j in aligned(inner[:half], other[:cut])]
        found += [(head + half + i, head + cut + j) for i, j in aligned(inner[half:], other[cut:])]
    return found + [(len(x) - i, len(y) - i) for i in range(tail, 0, -1)]


def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``x`` and each start of ``y``."""
    best = np.zeros(len(y) + 1, np.int64)
    for entry in x:
        best[1:] = np.maximum.accumulate(np.where(y == entry, best[:-1] + 1, best[1:]))
    return best
