"""Corpus operators against brute force on small made-up tables with odd rows."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathflow.llm import (components, fingerprints, fixity, language, language_model, mixing, packing, quality, similar,
                          token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, node long, size string, word string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "Gamma", "delta!", "eps", "zeta", "eta", "theta", "x1"]) + str(rng.randint(0, 40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, exact copies, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(3)
    found = []
    for i in range(40):
        text = sentence(rng, 80)
        found.append((i, text, "en" if i % 2 else "de", f"s{i % 3}"))
        words = text.split()
        words[i] = "edited"
        found.append((100 + i, " ".join(words), None, None))
    found += [(200, found[0][1], "en", "s0"), found[4], (None, found[2][1], None, "s1"), (201, None, "en", None),
              (202, "", None, "s2"), (203, " \n\t", None, "s2"), (204, "two words", "en", "s9"),
              (205, "Two  WORDS", "en", "s9"), (206, sentence(rng, 9000), "de", "s1"), (207, "é ß 你好 <|endoftext|>", "de", "s1")]
    return [(*r, 1, "clash", "clash") for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def groups_by_brute_force(rows, width, percent):
    sets, group = [shingles(r[1], width) for r in rows], list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    return sets, group


@pytest.mark.parametrize("tile", [512, 8])
def test_similar_groups_equal_brute_force(docs, rows, tile, monkeypatch):
    monkeypatch.setattr(similar, "TILE", tile)
    if tile < 512:  # deal every n-gram's documents to several tasks, too
        monkeypatch.setattr(similar, "LIST", 0.01)
    sets, group = groups_by_brute_force(rows, 4, 85)
    want = []
    for i, r in enumerate(rows):
        ids = [x[0] for x, g in zip(rows, group) if g == group[i] and x[0] is not None]
        want.append((r[0], len(sets[i]), min(ids, default=None)))
    assert sorted(map(tuple, similar.similar_groups(docs, 4, 85).collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("most", [10_000, 0.01])
def test_ngrams_shared_by_chance_bring_no_texts_together(spark, most, monkeypatch):
    """As in a large corpus, prefixes ask for many matches; one phrase stands in all of these invented texts."""
    rng, found, compared = random.Random(5), [], []
    phrase = [f"common{i}" for i in range(12)]
    for i in range(30):
        words = [f"w{rng.randint(0, 10**9)}" for _ in range(100)]
        found.append((i, " ".join(phrase + words)))
        for j in range(i % 3 * 2):  # ever fewer words in common with the first
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(100)] = f"edited{rng.randint(0, 10**9)}"
            found.append((100 * (j + 1) + i, " ".join(phrase + words)))
    monkeypatch.setattr(similar, "others_met", lambda counts: np.full(len(counts), 1000, np.float32))
    monkeypatch.setattr(similar, "LIST", most)
    link = similar.linked_members
    monkeypatch.setattr(similar, "linked_members", lambda members, *rest: compared.append(members) or link(members, *rest))
    docs = spark.createDataFrame(found, "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in similar.similar_groups(docs).collect()}
    _, group = groups_by_brute_force(found, 5, 80)
    assert groups == {r[0]: min(x[0] for x, h in zip(found, group) if h == g) for r, g in zip(found, group)}
    assert 30 < len(set(groups.values())) < len(found)
    members = compared[0].groupBy("family").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    assert members.select(F.explode("nodes")).distinct().count() <= sum(r[0] % 100 % 3 > 0 for r in found)
    assert members.agg(F.max(F.size("nodes"))).first()[0] <= 5


def test_one_of_each_keeps_one_row_per_group(docs, rows):
    sets, group = groups_by_brute_force(rows, 5, 80)
    kept = similar.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_packing_keeps_every_token_once(docs, rows, tokenizer):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer).encode
    pieces = packing.pack(docs, tokenizer, length=512, with_ids=True).collect()
    joined = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        joined.setdefault(p["doc_id"], []).extend(p["ids"])
    once = {r[0]: encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    for doc_id in {206, 207, 201, 1}:
        assert joined[doc_id] == once[doc_id]
    assert sum(p["length"] for p in pieces) == sum(len(once[r[0]]) for r in rows)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 512


@pytest.mark.parametrize("words", [1, 16, 33, 99])
def test_short_texts_are_packed_with_little_padding(spark, tokenizer, words):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the "), words).alias("text")).coalesce(2)
    pieces = packing.pack(docs, tokenizer)
    tokens, used = pieces.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert tokens == 12_000 * (words + 1) and used <= 1.03 * tokens / 4096 + 3
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n <> end or n > 4096").count() == 0


def test_patterns_meet_demand_and_nearly_fill_sequences():
    demand = np.random.default_rng(1).integers(0, 900, 64) * (np.arange(64) < 30)
    plan = packing.cutting_stock(demand)
    assert (sum(n * p for p, n in plan) == demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (demand @ np.arange(1, 65)) / 64 + 5
    assert packing.cutting_stock(np.zeros(64, int)) == []


def test_token_counts_equal_the_tokenizer(docs, rows, tokenizer):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer).encode
    want = [(r[0], len((r[1] or "").encode()), len(encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    found = [tuple(r)[:3] for r in token_counts.token_counts(docs, tokenizer, frequent=5).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_language_model_is_normalised_and_beats_word_frequencies(docs, spark):
    rng = random.Random(5)
    texts = [(i, " ".join(f"{'ab'[i % 2]}{rng.randint(0, 60)}" for _ in range(60))) for i in range(400)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.learn(made.where("doc_id % 7 <> 2").select("text"))
    sums = (10.0 ** language_model.log_probabilities(model.before, model.after, model.bias)).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)
    held = language_model.score(made.where("doc_id % 7 = 2"), model).collect()
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 10 * len(held)
    unseen = language_model.score(docs, model).where("doc_id = 201").first()
    assert (unseen["n_tokens"], unseen["n_known"]) == (1, 1)
    assert language_model.score(docs, model).count() == docs.count()


def test_mix_reaches_targets_and_repeats_itself(docs):
    targets = mixing.mix_rates(docs).collect()
    assert sum(t["target"] for t in targets) == pytest.approx(sum(t["source_size"] for t in targets))
    assert all(t["target"] <= 3 * t["source_size"] + 1e-6 for t in targets)
    first, second = (sorted(map(repr, mixing.mix(docs).collect())) for _ in range(2))
    assert first == second


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    made = [(i, "word " * rng.randint(1, 90), f"s{i % 9}") for i in range(450)] + [(450, None, "s1"), (None, "no id", "s1")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    taken = Counter()
    for row in mixing.mix(docs).collect():
        taken[row["source"]] += len((row["text"] or "").split())
    targets = mixing.mix_rates(docs).collect()
    assert len(targets) == 9
    assert max(abs(taken[t["source"]] / t["target"] - 1) for t in targets) <= 0.03


def test_null_texts_have_no_words_in_any_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            made = spark.createDataFrame([(None,), ("",), (" a\tb\n",)], "text string")
            assert [r[0] for r in made.select(mixing.word_count(made["text"])).collect()] == [0, 0, 2]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_quality_counts_equal_brute_force(docs, rows):
    want = set()
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 999 else None
        want.add((r[0], len(words), sum(map(len, words)), None if hit is None else len(hit)))
    found = {(r["doc_id"], r["n_words"], r["word_chars"], None if r["n_words"] > 998 else r["n_repeat_words"])
             for r in quality.judge(docs).collect()}
    assert found == want
    assert quality.good_documents(docs).columns == docs.columns


def test_word_grams_stay_inside_words():
    words = [b"ab", b"12", "Öx-y".encode(), b"", b"ab"]
    grams, owner = language.word_grams(words)
    of = [sorted(grams[owner == i]) for i in range(5)]
    assert [len(x) for x in of] == [8, 0, 11, 0, 8]  # " ab ": 3 + 3 + 2
    assert of[0] == of[4] == sorted(language.word_grams([b"ab"])[0])


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice([["der", "und", "nicht", "schön"], ["the", "and", "with", "have"]][i % 2])
                          for _ in range(30)), ["de", "en"][i % 2]) for i in range(80)]
    model = language.learn_languages(spark.createDataFrame(texts[:60], "doc_id long, text string, lang string"))
    found = language.with_language(spark.createDataFrame(texts[60:], "doc_id long, text string, lang string"), model)
    assert found.where("lang = lang_pred").count() == 20
    assert {r["lang_pred"] for r in language.with_language(docs, model).where("doc_id in (201, 202, 203)").collect()} == {"und"}


def test_toxic_words_are_learnt(spark):
    """The insult is a made-up word."""
    rng = random.Random(4)
    texts = [(i, sentence(rng, 30) + (" grumblefot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    made = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(made.select("doc_id", "text"), made.where("doc_id < 200").select("doc_id", "toxic"))
    found = toxicity.toxicity(made.where("doc_id >= 200"), examples).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found)


def test_copies_of_toxic_examples_are_toxic_whatever_their_words(spark):
    """The labels are made up: no word is tied to them."""
    rng = random.Random(5)
    texts = [(i, sentence(rng, 30), int(i % 10 == 0)) for i in range(100)]
    made = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(made.select("doc_id", "text"), made.select("doc_id", "toxic"))
    copies = spark.createDataFrame([(1000 + i, t) for i, t, _ in texts] + [(2000, "unheard"), (2001, None)],
                                   "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.toxicity(copies, examples).collect()}
    for i, _, toxic in texts:
        assert found[1000 + i]["evidence"][0] == i and (found[1000 + i]["score"] >= 0.5) == toxic
    assert found[2000]["evidence"] == found[2001]["evidence"] == [] and 0 < found[2000]["score"] < 0.2


@pytest.mark.parametrize("tile, frequent", [(4, 30), (32, 1024), (7, 1)])
def test_nearest_examples_equal_brute_force(spark, monkeypatch, tile, frequent):
    """The labels are made up.  Some texts repeat, so that there are ties."""
    for name, value in {"TILE": tile, "FREQUENT": frequent, "FIRST": 1}.items():
        monkeypatch.setattr(toxicity, name, value)
    rng = random.Random(6)
    texts = [sentence(rng, rng.choice([1, 12, 60])) for _ in range(150)]
    texts += texts[:20]
    made = spark.createDataFrame([(i, t, int(i % 7 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(made.select("doc_id", "text"), made.select("doc_id", "toxic"))

    counts = [Counter(map(toxicity.term, t.encode().split())) for t in texts]
    having, toxic = Counter(w for c in counts for w in c), Counter(w for c in counts[::7] for w in c)

    def vector(found):
        parts = {w: (1 + math.log(n)) * (math.log((1 + len(texts)) / (1 + having[w])) + 1)
                 * math.log2(2 + toxic[w] / max(having[w] - toxic[w], 1)) for w, n in found.items()}
        length = math.sqrt(sum(p * p for p in parts.values()))
        return {w: p / length for w, p in parts.items()}

    vectors = [vector(c) for c in counts]
    asked = texts[:40] + [sentence(rng, 25) for _ in range(40)] + ["", "unheard"]
    terms = toxicity.Terms()
    for text, (near, cosines) in zip(asked, examples.nearest([terms.counts(t.encode()) for t in asked], 5), strict=True):
        own = vector(Counter(map(toxicity.term, text.encode().split())))
        likes = [round(sum(p * v.get(w, 0) for w, p in own.items()), 5) for v in vectors]
        best = sorted((i for i in range(len(texts)) if likes[i] > 0), key=lambda i: (-likes[i], i))[:5]
        assert cosines == pytest.approx([likes[i] for i in best], abs=3e-5)
        assert all(likes[i] == pytest.approx(c, abs=3e-5) for i, c in zip(examples.ids[near], cosines))


def test_fingerprints_tell_equality_and_locate_edits(spark):
    text = "One is here. Two is there.\nThree is gone. Four stays."
    made = spark.createDataFrame([(text, text.replace("gone", "back")), (text, text), (None, "")], "a string, b string")
    a, b = (fingerprints.fingerprint(made[c]) for c in "ab")
    found = made.select(fingerprints.likeness(a, b), fingerprints.changed_passages(a, b)).collect()
    assert found[0][0] == 0.75 and found[0][1] == [2]
    assert [tuple(r) for r in found[1:]] == [(1.0, []), (1.0, [])]


def test_texts_whose_shortened_hashes_agree_are_told_apart(spark):
    """The SHA-256 hashes of these two passages begin alike."""
    made = spark.createDataFrame([("Item 2343", "Item 99551")], "a string, b string")
    prints = made.select(*(fingerprints.fingerprint(made[c]).alias(c) for c in "ab"))
    a, b = prints.first()
    assert a != b and a.split("/")[2] == b.split("/")[2]
    assert prints.select(fingerprints.likeness(prints.a, prints.b)).first()[0] < 1
    assert [tuple(r) for r in fingerprints.edits(prints, "a", "b").collect()] == [("deleted", 0, None), ("inserted", None, 0)]


def test_edits_have_deleted_repeated_and_moved_passages(spark):
    said = [f"Passage {i}." for i in range(40)]
    changed = {"deleted": said[:20] + said[21:], "inserted": said + said[5:6], "moved": said[:3] + said[4:30] + said[3:4] + said[30:],
               "both": ["New."] + said[:39], "same": said}
    made = spark.createDataFrame([(k, "".join(said), "".join(v)) for k, v in changed.items()], "k string, a string, b string")
    prints = made.select("k", *(fingerprints.fingerprint(made[c]).alias(c) for c in "ab"))
    found = {k: [] for k in changed}
    for k, *edit in fingerprints.edits(prints, "a", "b").collect():
        found[k].append(tuple(edit))
    assert found == {"deleted": [("deleted", 20, None)], "inserted": [("inserted", None, 40)], "moved": [("moved", 3, 29)],
                     "both": [("deleted", 39, None), ("inserted", None, 0)], "same": []}


def test_edits_rebuild_the_other_text():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(60))] for _ in range(2))
        b = rng.choice([b, a[:20] + b[:3] + a[23:], a[:rng.randrange(60)]])
        prints = []
        for side in (a, b):
            parts = [side[i:i + 16] for i in range(0, len(side), 16)] or [[]]
            sections = "".join(f"{hash(tuple(p)) % 2**32:08x}" for p in parts)
            prints.append("/".join([sections, sections, "".join(f"{p:08x}" for p in side)]))
        edits = fingerprints.find_edits(*prints)
        gone, new = {e[1] for e in edits} - {None}, {e[2] for e in edits} - {None}
        assert [p for i, p in enumerate(a) if i not in gone] == [p for i, p in enumerate(b) if i not in new]
        assert all(a[i] == b[j] for edit, i, j in edits if edit == "moved") and bool(edits) == (a != b)


def test_audit_finds_exactly_the_damage(spark):
    """The replica's damage is made up here."""
    pages = [(i, f"http://host/{i}", f"<p>{i}</p>") for i in range(2500)] + [(None, None, None), (7, "http://host/7", "<p>7</p>")]
    ours = fixity.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    worse = [(i, u, h + "!" if i == 1203 else h) for i, u, h in pages if i != 40]
    theirs = fixity.archive_pages(spark.createDataFrame(worse, "page_id long, url string, html string"))
    found = fixity.audit(fixity.hash_tree(ours), fixity.hash_tree(theirs)).collect()
    assert {(r["page_id"], r["state"]) for r in found} == {(1203, "changed"), (40, "extra")}
    assert fixity.audit(fixity.hash_tree(ours), fixity.hash_tree(ours)).count() == 0


def test_empty_tables_give_empty_results(spark, empty, tokenizer):
    model = language_model.learn(empty.select("text"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (similar.similar_groups(empty), similar.one_of_each(empty), packing.pack(empty, tokenizer),
                  token_counts.token_counts(empty, tokenizer), language_model.score(empty, model), mixing.mix(empty),
                  quality.judge(empty), language.with_language(empty, language.learn_languages(empty)),
                  toxicity.toxicity(empty, toxicity.learn_examples(empty, labels))):
        assert found.count() == 0
