"""Token counts of documents without writing out their tokens.

A tokenizer cuts a text into pre-tokens, such as the letters or the punctuation of a word,
and each of those into tokens.  So each distinct pre-token of the corpus is tokenized once,
and a document's count is the sum over its pre-token frequencies.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pathflow.llm.words import RareWords, WordIds, byte_texts, document_sums, frequent_words, word_counts
from pathflow.sources.sinks import checkpoint_dir

HELD = 200_000  # words that a task remembers


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content; refuses tokenizers that see white space or add tokens per text."""
    with open(path, encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("one two\n\n three", "one", "two", "three")]
    if ids[0] != ids[1] + ids[2] + ids[3]:
        raise ValueError(f"{path} doesn't treat words apart from each other")
    return content


class PreTokens:
    """Cuts words into the tokenizer's pre-tokens, and counts the tokens of those."""

    WHOLE = "\t"  # leads words that aren't cut; no pre-token has one

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.normalizer, self.cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content.strip().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, filter(None, added))) or r"(?!)")

    def cut(self, word: bytes) -> list[str]:
        text = word.decode()
        # Words with an added token in them are left to the tokenizer as they are.
        if self.cutter is None or self.added.search(text.lower()):
            return [self.WHOLE + text]
        return [p for p, _ in self.cutter.pre_tokenize_str(self.normalizer.normalize_str(text) if self.normalizer else text)]

    def count(self, part: str) -> int:
        if part.startswith(self.WHOLE):
            return len(self.tokenizer.encode(part[1:], add_special_tokens=False))
        return len(self.tokenizer.model.tokenize(part))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, frequent: int = 100_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    A null text counts as empty: 0 bytes and 0 tokens.  Every row gives
    one, also if it repeats another's id, text or both.  Other columns
    of ``docs`` are ignored.  ``frequent`` bounds the pre-tokens whose counts are broadcast.
    """
    checkpoint_dir(docs.sparkSession)
    content = read_tokenizer(tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PreTokens(content).count
        for batch in batches:
            yield batch.append_column("pieces", pa.array(map(count, batch.column("word").to_pylist()), pa.int64()))

    vocabulary = word_counts(docs.select("text"), cutter=lambda: PreTokens(content).cut).mapInArrow(
        tokenize, "word string, n long, pieces long").checkpoint()
    top = frequent_words(vocabulary, frequent).select("word", "pieces").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), top["pieces"].to_pylist())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cut, out = shared.value, PreTokens(content).cut, RareWords()
        ids, settled, rare = WordIds([]), [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                if len(settled) > HELD:
                    ids, settled, rare = WordIds([]), [], []
                found = list(map(ids.__getitem__, text.split()))
                for word in ids.words[len(settled):]:
                    parts = cut(word)
                    settled.append(sum(known.get(p, 0) for p in parts))
                    rare.append([p for p in parts if p not in known] or None)
                left = Counter(p for i in found if rare[i] for p in rare[i])
                out.add(doc_id, text, [float(sum(map(settled.__getitem__, found))), float(len(text))],
                        [(p.encode(), n, None) for p, n in left.items()])
            yield out.batch()

    sums = document_sums(docs, scan, vocabulary.select("word", "pieces"), [F.col("pieces")], ["n_tokens", "n_bytes"])
    return sums.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
                       F.col("n_tokens").cast("long").alias("n_tokens"),
                       (F.col("n_tokens") > limit).alias("over_limit"))
