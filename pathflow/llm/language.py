"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights, trained by
follow-the-regularised-leader with an elastic net and calibrated by a temperature.
A text's weights are shares of its n-grams, so its score is the mean over its words
of a value that each distinct word needs computing for once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathflow.llm.joins import measured
from pathflow.llm.sending import to_workers
from pathflow.llm.words import WordSums, byte_texts, cut_at_blanks
from pathflow.sources.sinks import checkpoint_dir

UNKNOWN = "und"
GRAMS = 1 << 15
SCALE = 10.0  # brings shares of n-grams to vectors of about unit length


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of the words' letters with a blank on either side, and whose they are.

    Words without letters have none.
    """
    text = " " + " ".join(w.decode(errors="replace") for w in words).lower() + " "
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    some, place = np.unique(codes, return_inverse=True)
    blank, letter = codes == 32, np.array([chr(c).isalpha() for c in some.tolist()], bool)[place]
    owner = np.cumsum(blank) - 1  # a blank leads its word
    keep = blank | letter
    codes, blank, owner = codes[keep].astype(np.uint64), blank[keep], owner[keep]
    follows = np.append(~blank[1:], False)  # a letter comes next
    inside = follows | ~blank
    found = [codes, codes[:-1] * np.uint64(0x1F0001) + codes[1:]]
    found.append(found[1][:-1] * np.uint64(0x1F0001) + codes[2:])
    # A longer n-gram stays in its word: only its ends may be blanks.
    valid = [inside, inside[:-1] & (follows | ~blank)[:-1], inside[:-2] & ~blank[1:-1]]
    grams = np.concatenate([(f[v] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15) for f, v in zip(found, valid)])
    return grams.astype(np.int64), np.concatenate([owner[:len(v)][v] for v in valid])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram x language, the inverse document frequency included
    bias: np.ndarray
    temperature: float

    def probabilities(self, sums: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """From each text's summed weights and number of n-grams."""
        return softmax((self.bias + SCALE * sums / np.maximum(grams, 1)[:, None]) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int,
                      alpha: float = 0.5, l1: float = 0.02, l2: float = 0.1,
                      epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over sparse rows of ``(indices, values)``; returns weights and bias."""
    z, n = np.zeros((GRAMS + 1, n_labels)), np.zeros((GRAMS + 1, n_labels))

    def at(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            index, value = rows[k]
            index, value = np.append(index, GRAMS), np.append(value, 1.0)  # the last one is the bias
            w = at(index)
            error = softmax((value @ w)[None])[0]
            error[labels[k]] -= 1
            gradient = value[:, None] * error
            grown = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / alpha * w
            n[index] = grown
    weights = at(np.arange(GRAMS + 1))
    return weights[:-1], weights[-1]


def learn_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Train on up to ``per_language`` texts of each language, picked by a hash of their ids.

    ``labelled`` has ``doc_id, text, lang``; rows without a language or a letter don't count.
    """
    checkpoint_dir(labelled.sparkSession)
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
              .withColumn("_nth", F.row_number().over(draw)).where(F.col("_nth") <= per_language).drop("_nth"))
    texts = labelled.select("doc_id", "text").join(measured(picked), "doc_id").select("lang", "doc_id", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text in byte_texts(batch.column("text")):
                total = sum(np.bincount(word_grams(piece.split())[0], minlength=GRAMS) for piece in cut_at_blanks(text))
                index = np.flatnonzero(total)
                found.append(index.astype(np.int32))
                counts.append(total[index].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("doc_id"), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.float32()))], ["lang", "doc_id", "grams", "times"])

    rows = texts.mapInArrow(gather, "lang string, doc_id long, grams array<int>, times array<float>").toPandas()
    rows = rows[rows["grams"].map(len) > 0].sort_values(["doc_id", "lang"]).reset_index(drop=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0)), np.zeros(0), 1.0)
    grams, times = ([np.array(x) for x in rows[c]] for c in ("grams", "times"))
    found = np.bincount(np.concatenate(grams), minlength=GRAMS)
    idf = np.log((1 + len(rows)) / (1 + found)) + 0.1
    data = [(g, SCALE * idf[g] * t / t.sum()) for g, t in zip(grams, times)]
    labels = rows["lang"].map(languages.index).to_numpy()
    held = np.arange(len(data)) % 5 == 4
    fit = [i for i in range(len(data)) if not held[i]] or [0]
    weights, bias = follow_the_leader([data[i] for i in fit], labels[fit], len(languages))
    temperature = 1.0
    if held.any():
        logits = np.array([bias + v @ weights[g] for (g, v), h in zip(data, held) if h])
        loss = {t: -np.log(softmax(logits / t)[np.arange(held.sum()), labels[held]] + 1e-12).mean()
                for t in np.geomspace(0.05, 5, 60)}
        temperature = float(min(loss, key=loss.get))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, which replace columns of these names.

    The score is the probability of the language.  Texts that are null or have no
    letter get ``und`` with score 0, as does every text where no language was learnt.
    Only the text decides, so repeated rows are judged alike.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = to_workers(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value

        def values(words: list[bytes]) -> np.ndarray:
            grams, owner = word_grams(words)
            return np.array([np.bincount(owner, w, len(words)) for w in (*m.weights.T[:, grams], np.ones(len(grams)))]).T

        words = WordSums(values, len(m.languages) + 1)
        for batch in batches:
            sums = words.of(byte_texts(batch.column("text")))[:, :-1]
            letters = sums[:, -1] > 0
            if m.languages:
                p = m.probabilities(sums[:, :-1], sums[:, -1])
                best, score = p.argmax(axis=1), np.where(letters, p.max(axis=1), 0.0)
                names = [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            else:
                names, score = [UNKNOWN] * len(found), np.zeros(len(found))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    return docs.mapInArrow(predict, schema)


def recognised(least: float = 0.5) -> Column:
    """Whether a row of ``with_language`` has a language that is at least this likely."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least)
