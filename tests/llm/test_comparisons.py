"""Negative mining, quality scores and source differences against brute force on small made-up tables."""

import math
import os
import pickle
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathflow.llm import divergence, hard_negatives, packing, quality_classifier
from pathflow.llm.sending import WithClass
from pathflow.llm.words import WordSums


def mined_by_brute_force(rows, is_anchor, positives, negatives, least, most):
    found = []
    sound = [(i, label, [min(max(math.floor(256 * x), -2**28), 2**28) for x in v]) for i, v, label in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, a in sound:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in sound)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and least * -score <= 100 * -s[0] <= most * -score]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("size, scale, block", [(12, 1.0, 8192), (64, 0.2, 7), (3, 5000.0, 8192)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size, scale, block):
    """Invented vectors with ties, repeated rows, nulls, endless components and unequal lengths."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(size)
    rows = [(i, [rng.choice([-1, 0, 0.5, 1, rng.gauss(0, 1)]) * scale for _ in range(size)], rng.choice([1, 1, 1, 2, 3]))
            for i in range(300)]
    rows += [(400 + i, *rows[i][1:]) for i in range(40)] + [rows[5], rows[10]]
    rows += [(500, None, 1), (501, rows[0][1], None), (None, rows[0][1], 1), (502, [None] * size, 1), (510, [], 1),
             (503, [math.nan] * size, 2), (504, [math.inf] * size, 2), (505, [1.0], 2), (520, [0.0] * size, 9)]
    made = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, v array<double>, label int, score string")
    made = made.withColumn("vector", hard_negatives.whole_components(F.col("v"))).repartition(3)
    found = hard_negatives.hard_negatives(made, F.col("vec_id") % 10 == 0, 3, 4).collect()
    want = mined_by_brute_force(rows, lambda i: i % 10 == 0, 3, 4, 30, 90)
    assert len(want) > 50 and sorted(map(tuple, found)) == want
    assert hard_negatives.hard_negatives(made.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def differences_by_brute_force(rows, k):
    groups, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in terms.items() if n >= 3] for lang, terms in having.items()}

    def shares(counts, terms):
        size = sum(counts[t] for t in terms) + len(terms)
        return {t: 1 + 10**9 * (counts[t] + 1) // size for t in terms}

    found = []
    for (lang, source), counts in groups.items():
        terms, p = kept[lang], shares(counts, kept[lang])
        others = {s: shares(c, terms) for (other, s), c in groups.items() if other == lang and s != source}
        q = shares(sum((c for (other, _), c in groups.items() if other == lang), Counter()), terms)
        pairs = {s: sum((p[t] - r[t]) ** 2 // r[t] for t in terms) for s, r in others.items()}
        above = {t: (p[t] - q[t]) ** 2 // q[t] for t in terms if counts[t] and p[t] > q[t]}
        for part, values, most in (("pair", pairs, None), ("term", above, k)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            found += [(lang, source, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("k, lot, cells", [(200, 500_000, 1 << 20), (5, 50, 64)])
def test_source_differences_equal_brute_force(spark, monkeypatch, k, lot, cells):
    """Invented texts with nulls, letters outside ASCII, repeated rows and sources without a term."""
    monkeypatch.setattr(divergence, "LOT", lot)
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "PART", cells)
    rng = random.Random(k)
    words = [a + b for a in ("the", "É", "über", "x", "Ab") for b in ("", "s", "ing", " z", "你", "Q", "qq")]
    rows = [(" ".join(rng.choice(words[i % 9:]) + rng.choice(["", "1", ", ", "-"]) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None])) for i in range(150)]
    rows += [(None, "en", "none"), ("12 !", "fr", "a"), ("rare", "fr", "b"), ("", "xx", "alone"), rows[0], rows[0],
             ("long " * 30_000, "en", "a")]
    made = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = divergence.source_divergence(made.repartition(3), k=k).collect()
    assert sorted(map(tuple, found)) == differences_by_brute_force(rows, k)
    assert divergence.source_divergence(made.limit(0)).count() == 0


def test_skyband_keeps_what_fewer_than_k_dominate():
    draw = np.random.default_rng(1)
    for k in (1, 3, 20):
        more, less, order = draw.integers(0, 30, 900), draw.integers(0, 40, 900), draw.permutation(900)
        no_worse = (more >= more[:, None]) & (less <= less[:, None]) & (order < order[:, None])
        want = np.flatnonzero(no_worse.sum(axis=1) < k)
        assert sorted(divergence.skyband(more, less, order, k)) == want.tolist()


def test_word_features_depend_on_the_word_alone():
    words = ["ab".encode(), "Ünï!".encode(), b"", b"ab", b"ba"]
    found, owner = quality_classifier.features(words)
    of = [sorted(found[owner == i]) for i in range(5)]
    assert len(of[0]) == 2 + 3 + 2 + 1 + 1  # n-grams of " ab " with 1 to 4 characters, and the word
    assert of[0] == of[3] == sorted(quality_classifier.features([b"ab"])[0]) != of[4]


def test_word_sums_do_not_depend_on_their_memory(monkeypatch):
    texts = [b"a bb ccc", b"", b"bb " * 500, b" \n", b"x" * 300, b"a\tbb\x0bccc dddd"]

    def lengths(words):
        return np.array([[len(w), 1] for w in words], np.float32).reshape(-1, 2)

    want = [[sum(map(len, t.split())), len(t.split())] for t in texts]
    found = WordSums(lengths, 2).of(texts)
    assert found[:, :2].tolist() == want and found[:, 2].tolist() == [0, 0, 499, 0, 0, 0]
    monkeypatch.setattr(WordSums, "PIECE", 16)
    monkeypatch.setattr(WordSums, "HELD_BYTES", 10)
    assert WordSums(lengths, 2).of(texts)[:, :2].tolist() == want


def test_quality_is_learnt_from_characters(spark):
    """The labels are made up: shouted texts are bad."""
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["some", "words", "of", "a", "text"]) + str(rng.randint(0, 99)) for _ in range(40)) for _ in range(300)]
    rows = [(i, t.upper() if i % 4 == 0 else t, int(i % 4 > 0)) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(None, 1), (5, None), (7000, 1)], "doc_id long, quality int")
    docs = made.drop("quality")
    model = quality_classifier.learn_quality(docs, made.where("doc_id < 200").select("doc_id", "quality").union(odd))
    found = quality_classifier.text_quality(made.where("doc_id >= 200"), model).collect()
    assert len(found) == 100 and all((r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in found)
    blank = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 0), (None, " \n", 0)], "doc_id long, text string, score int")
    assert len({r["score"] for r in quality_classifier.text_quality(blank, model).collect()}) == 1
    none = quality_classifier.learn_quality(docs.limit(0), odd.limit(0))
    assert {r["score"] for r in quality_classifier.text_quality(blank, none).collect()} == {0.5}
    assert quality_classifier.text_quality(docs.limit(0), none).count() == 0


def test_objects_reach_processes_without_this_package(tmp_path):
    encoder = packing.Encoder("{}")
    encoder.words.of([b"word"])
    sent = pickle.dumps([WithClass(quality_classifier.QualityModel(np.ones(3), 0.5)), WithClass(encoder)])
    (tmp_path / "sent").write_bytes(sent)
    read = "import pickle; m, e = pickle.load(open('sent', 'rb')); print(m.bias, e.words.words)"
    alone = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    found = subprocess.run([sys.executable, "-c", read], cwd=tmp_path, env=alone, capture_output=True, text=True)
    assert found.stdout == "0.5 [b'word']\n", found.stderr
