"""Ready jobs over a folder with ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.

Each takes a session and the folder and returns the operator's findings for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathflow.llm import (divergence, hard_negatives, language, language_model, mixing, packing, quality,
                          quality_classifier, similar, token_counts, toxicity)

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def remainder(parts: int) -> Column:
    """Splits documents by their ids; those without an id fall into part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes; sources weigh 1, 2, 3 in turn."""
    sized = documents(spark, folder).select("doc_id", "source", "text", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.with_copies(sized, mixing.source_targets(sized.select("source", "size")), F.col("size"))
    return taken.select("doc.doc_id", "doc.size", "mix.source_size", "mix.target",
                        (F.col("doc.size") * F.col("copies")).alias("taken"), "copies")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts by a model that learns from six sevenths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = remainder(7) == 2
    model = language_model.learn(docs.where(~held_out).select("text"))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long")
        .alias("train_tokens"), "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text, the probability that it is good, and whether it is kept."""
    return quality.judge(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 4-word shingles."""
    return similar.similar_groups(documents(spark, folder), width=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text by a model that learns from three quarters of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = remainder(4) == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds 2048 tokens."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, by examples from four fifths of the labelled ones."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = remainder(5) == 0
    examples = toxicity.learn_examples(docs, labels.where(~held_out))
    return toxicity.toxicity(docs, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence")


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for each hundredth vector; every seventh counts to the next label."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", label.alias("label"), hard_negatives.whole_components(F.col("embedding")).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is good, learnt from four fifths of the labelled ones."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = remainder(5) == 0
    model = quality_classifier.learn_quality(docs, labels.where(~held_out))
    return quality_classifier.text_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that mark them."""
    return divergence.source_divergence(documents(spark, folder))
