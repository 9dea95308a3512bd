"""Token counts of texts under a piece tokenizer, without shuffling any word.

The pieces of the tokenizer never run across the start of a word, so a text's
count is the sum over its space-separated words.  A table of the most frequent
words and their lengths is broadcast; each worker encodes the other words it
meets and keeps their lengths in a bounded cache.

Edge cases: a null or empty text has no token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces


@cache
def tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    """Load a tokenizer once per process, after checking that words can be counted alone."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(processor.get_piece_size()):
        if SPACE in processor.id_to_piece(i).lstrip(SPACE):
            raise ValueError(f"{path} has pieces that span words")
    return processor


def units(text: str) -> list[str]:
    """Parts of a text that are encoded independently.

    The tokenizer puts one space before whatever it encodes, so a part comes
    without its first space.  Runs of spaces stay with the word that they precede.
    """
    text = text.replace(SPACE, " ")
    if "  " not in text and not text.startswith(" "):
        return text.split(" ") if text else []
    return [part[1:] for part in re.findall(" +[^ ]*", " " + text)]


class Lengths(dict):
    """Token counts by word: the shared frequent words, then what this worker met."""

    def __init__(self, path: str, frequent: dict[str, int], limit: int = 500_000):
        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit
        self.encode = tokenizer(path).encode

    def __missing__(self, word: str) -> int:
        # Nothing after a space is still one token, the space.
        n = len(self.encode(word)) if word else 1
        if len(word) <= 64:
            if len(self) >= self.limit + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def frequent_lengths(docs: DataFrame, model_path: str, table_size: int, sample_rows: int) -> dict[str, int]:
    """The most frequent words of some texts with their token counts.

    Only speed depends on which texts are looked at, so about ``sample_rows`` will do.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                found.update(w for w in units(text or "") if len(w) <= 64)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    share = min(1.0, sample_rows / max(docs.count(), 1))
    top = (docs.select("text").sample(share, seed=1).mapInArrow(count, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(table_size))
    words = [r["word"] for r in top.collect()]
    return {w: len(ids) if w else 1 for w, ids in zip(words, tokenizer(model_path).encode(words))}


def count_tokens(docs: DataFrame, model_path: str, table_size: int = 50_000,
                 sample_rows: int = 5_000) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text in ``docs``."""
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_lengths(docs, model_path, table_size, sample_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = Lengths(model_path, frequent.value).__getitem__
        for batch in batches:
            totals = [sum(map(length, units(text.as_py() or ""))) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
                       ).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
