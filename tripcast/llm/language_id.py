"""The language of a text, from piece probabilities summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  The
probability of a word is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's is the product over its words.  Each
distinct word of a batch is worked out once, thousands side by side.

Words are runs of letters, lower-cased, with a mark where they begin.  Of a word of
any length the pass keeps only the last positions that a piece can span.

Edge cases: a null text, or one without a letter, is ``und`` with score 0.  A tie
goes to the alphabetically first language.  Without any labelled text every text
is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import ALPHANUMERIC, small_batches, split_words

STRETCH = 32         # bytes of a word between two roundings to scale; a longer word also weighs as one per stretch
UNKNOWN = 1e-7       # probability of a byte that no piece covers
BLOCK = 4_096        # words worked out side by side
UNDETERMINED = "und"

LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False
"""Bytes of words made of ASCII letters and all non-ASCII characters."""

_FACTOR = 0x100000001B3


def vocabulary(model_path: str) -> list[bytes]:
    """Pieces that can occur in lower-cased words; a space marks a word's beginning."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size())
              if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)))
    pieces = {p.replace("▁", " ").encode() for p in pieces if p == p.lower()}
    return sorted(p for p in pieces if LETTERS[list(p.lstrip(b" "))].all() and p.count(b" ") <= 1)


class PieceTable:
    """Looks up all byte runs of one length at once."""

    def __init__(self, pieces: list[bytes], chances: np.ndarray):
        self.by_length = {}
        for length in sorted({len(p) for p in pieces}):
            rows = [i for i, p in enumerate(pieces) if len(p) == length]
            keys = np.zeros(len(rows), dtype=np.uint64)
            data = np.frombuffer(b"".join(pieces[i] for i in rows), dtype=np.uint8).reshape(-1, length)
            for k in range(length):
                keys = keys * np.uint64(_FACTOR) + data[:, k] + np.uint64(1)
            order = np.argsort(keys)
            # One more row, of zeros, for what is no piece.
            self.by_length[length] = keys[order], np.vstack([chances[rows][order], np.zeros(chances.shape[1])])
        self.languages = chances.shape[1]
        self.longest = max(self.by_length, default=1)

    def word_chances(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in each language (words x languages)."""
        out = np.empty((len(start), self.languages))
        size = end - start + 1   # with the mark before the word
        order = np.argsort(-size, kind="stable")
        for low in range(0, len(order), BLOCK):
            rows = order[low:low + BLOCK]
            out[rows] = self._forward(data, start[rows] - 1, size[rows])
        return out

    def _forward(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The same for words from the longest to the shortest; the mark stands at ``start``."""
        logs = np.zeros((len(start), self.languages))
        back = self.longest
        # Probabilities of the last ``back`` positions, in proportion to the newest.
        carried = np.zeros((back, len(start), self.languages))
        carried[-1] = 1
        for done in range(0, int(size[0]), STRETCH):
            step = min(STRETCH, int(size[0]) - done)
            n = np.searchsorted(-size, -done - np.arange(step), side="left")   # words that reach each position
            found = self._pieces_at(data, start[:n[0]], done, step)
            reached = np.zeros((back + step, n[0], self.languages))
            reached[:back] = carried[:, :n[0]]
            for k in range(step):
                total = reached[back + k - 1, :n[k]] * UNKNOWN
                for length, (low, where, some) in found.items():
                    if k >= low and some[k - low]:
                        total += reached[back + k - length, :n[k]] * self.by_length[length][1][where[:n[k], k - low]]
                reached[back + k, :n[k]] = total
            last = reached[back - 1 + np.minimum(size[:n[0]] - done, step), np.arange(n[0])]
            logs[:n[0]] += np.log(last)
            carried = reached[-back:] / last
        return logs

    def _pieces_at(self, data: np.ndarray, start: np.ndarray, done: int, step: int) -> dict:
        """Which piece of each length ends at each of the ``step`` positions after ``done``.

        Per length: the first position that it can end at, the pieces' rows in
        ``by_length`` from there on, and whether there is any at a position.
        """
        at = start[:, None] + np.arange(done - self.longest, done + step)
        letters = data[np.clip(at, 0, len(data) - 1)]
        letters[at == start[:, None]] = 32
        letters = letters.astype(np.uint64) + np.uint64(1)
        runs = np.zeros((len(start), step), dtype=np.uint64)   # hash of the bytes before each position
        found, power = {}, 1
        for length in range(1, min(self.longest, done + step) + 1):
            low = max(0, length - 1 - done)
            first = self.longest + 1 - length
            runs[:, low:] += letters[:, first + low:first + step] * np.uint64(power)
            power = power * _FACTOR % 2**64
            if length in self.by_length:
                keys, _ = self.by_length[length]
                where = np.searchsorted(keys, runs[:, low:])
                where[where == len(keys)] = 0
                hit = keys[where] == runs[:, low:]
                found[length] = low, np.where(hit, where, len(keys)).astype(np.int32), hit.any(axis=0)
        return found


def learn_chances(labelled: DataFrame, model_path: str, pieces: list[bytes]) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of every piece in each, from ``text`` and ``lang``.

    Words are cut by the vocabulary's own tokenizer and their pieces counted;
    pieces that a language never shows share a small part of its probability.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], LETTERS)
            languages = batch["lang"].to_pylist()
            raw = words.data.tobytes()
            for i, language in enumerate(languages):
                a, b = words.first[i], words.first[i + 1]
                listed = [raw[s:e].decode(errors="ignore") for s, e in zip(words.start[a:b], words.end[a:b])]
                ids, n = np.unique([p for w in processor.encode(listed) for p in w], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(ids), pa.string()), pa.array(ids.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "piece", "n"])

    rows = (labelled.select("lang", F.lower("text").alias("text")).mapInArrow(count, "lang string, piece long, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r["lang"] for r in rows})
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    at = {p: i for i, p in enumerate(pieces)}
    counts = np.full((len(pieces), len(languages)), 0.01)
    for r in rows:
        piece = processor.id_to_piece(r["piece"]).replace("▁", " ").encode()
        if piece in at:
            counts[at[piece], languages.index(r["lang"])] += r["n"]
    return languages, counts / counts.sum(axis=0)


def identify_languages(docs: DataFrame, labelled: Column, model_path: str, per_language: int = 1_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every text in ``docs``.

    Learns from rows of ``docs`` for which ``labelled`` holds and ``lang`` is given:
    about ``per_language`` texts of each language, picked by a hash of their id.
    The score is how clearly an average word, or stretch of a long one, speaks for the language.
    """
    spark = docs.sparkSession
    learn = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in learn.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    unsure = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    if not sizes:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *unsure)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    picked = learn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    pieces = vocabulary(model_path)
    languages, chances = learn_chances(picked, model_path, pieces)
    if not languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *unsure)
    shared = spark.sparkContext.broadcast(PieceTable(pieces, chances))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in small_batches(batches, "text", 3 << 20):
            words = split_words(batch["text"], LETTERS)
            _, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            known = table.word_chances(words.data, words.start[sample], words.end[sample])
            best, clear = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            some = words.counts > 0
            if some.any():
                first = words.first[:-1][some]
                sums = np.column_stack([np.add.reduceat(column[which], first) for column in known.T])
                mean = sums / np.add.reduceat(-(-(words.end - words.start) // STRETCH), first)[:, None]
                weight = np.exp(mean - mean.max(axis=1, keepdims=True))
                best[some] = sums.argmax(axis=1)
                clear[some] = weight.max(axis=1) / weight.sum(axis=1)
            named = [languages[b] if b >= 0 and ok else UNDETERMINED for b, ok in zip(best, batch["lettered"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(named), pa.array(np.where([n != UNDETERMINED for n in named], clear, 0.0))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
                       ).mapInArrow(score, "doc_id long, lang_pred string, score double")
