"""Byte-level BPE token ids of texts, and back.

Most texts are encoded where they are read.  A long text is dealt out: its
overlapping chunks are split into pre-tokens in parallel, neighbouring chunks are
stitched at the first boundary on which both agree (from there on they agree for
good) and that doesn't follow white space (which is split differently at a piece's
end), and the pieces between stitches are encoded in parallel.  Decoding joins
the bytes that the ids stand for.

Token ids travel as bytes, four per id, lowest first.

Edge cases: a null or empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import small_batches

# How texts are split before pairs of bytes are merged; belongs to the published ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OVERLAP = 256   # characters that neighbouring chunks share on either side of their border
MARGIN = 8      # boundaries this close to a chunk's end may depend on what follows


@cache
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """Read a rank file once per process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))


def boundaries(text: str, begin: int, whole_end: bool) -> list[int]:
    """Where pre-tokens begin, but not after white space, in a stretch of text that starts at ``begin``."""
    last = len(text) if whole_end else len(text) - MARGIN
    return [begin + m.start() for m in _splitter().finditer(text)
            if m.start() <= last and not text[max(0, m.start() - 1)].isspace()]


def stitches(seams: list[tuple[set[int], set[int]]]) -> list[int]:
    """Cut positions of a text, given the boundaries of both chunks around each border.

    Without a common boundary the rest of the text stays one piece.
    """
    cuts = []
    for before, after in seams:
        common = before & after
        if not common:
            break
        cuts.append(min(common))
    return cuts


def _encode(batches: Iterator[pa.RecordBatch], ranks_path: str, keys: list[str]) -> Iterator[pa.RecordBatch]:
    encode = encoding(ranks_path).encode_to_numpy
    for batch in small_batches(batches, "text", 1 << 20):
        ids = [encode(text.as_py() or "", disallowed_special=()).astype("<u4").tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(ids, pa.binary())], names=[*keys, "ids"])


def encode_texts(docs: DataFrame, ranks_path: str, chunk: int = 1 << 16) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; texts over ``chunk`` characters are dealt out."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~is_long).mapInArrow(lambda b: _encode(b, ranks_path, ["doc_id"]), "doc_id long, ids binary")

    # Equal long texts are encoded once.
    named = docs.where(is_long).withColumn("name", F.sha2("text", 256))
    texts = named.groupBy("name").agg(F.first("text").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist()):
                for i, at in enumerate(range(0, len(text), chunk)):
                    begin = max(0, at - OVERLAP)
                    yield pa.RecordBatch.from_pydict(
                        {"name": [name], "part": [i], "begin": [begin], "last": [at + chunk >= len(text)],
                         "text": [text[begin:at + chunk + OVERLAP]]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, i, begin, last, text in zip(*(batch[c].to_pylist() for c in ("name", "part", "begin", "last", "text"))):
                starts = np.array(boundaries(text, begin, last), dtype=np.int64)
                for border, side in ((i, "after"), (i + 1, "before")):
                    near = starts[np.abs(starts - border * chunk) < OVERLAP]
                    if border and not (last and side == "before"):
                        yield pa.RecordBatch.from_pydict(
                            {"name": [name], "border": [border], "side": [side], "starts": [near.tolist()]},
                            schema=pa.schema([("name", pa.string()), ("border", pa.int64()), ("side", pa.string()),
                                              ("starts", pa.list_(pa.int64()))]))

    seams = (texts.mapInArrow(cut, "name string, part long, begin long, last boolean, text string")
             .repartition("name", "part").mapInArrow(split, "name string, border long, side string, starts array<long>")
             .groupBy("name", "border").agg(F.first(F.when(F.col("side") == "before", F.col("starts")), True).alias("before"),
                                            F.first(F.when(F.col("side") == "after", F.col("starts")), True).alias("after"))
             .groupBy("name").agg(F.sort_array(F.collect_list(F.struct("border", "before", "after"))).alias("seams")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, borders in zip(*(batch[c].to_pylist() for c in ("name", "text", "seams"))):
                cuts = [0, *stitches([(set(s["before"]), set(s["after"])) for s in borders]), len(text)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield pa.RecordBatch.from_pydict({"name": [name], "part": [i], "text": [text[a:b]]})

    encoded = (texts.join(seams, "name").mapInArrow(pieces, "name string, part long, text string")
               .repartition("name", "part")
               .mapInArrow(lambda b: _encode(b, ranks_path, ["name", "part"]), "name string, part long, ids binary")
               .groupBy("name").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts")))

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"".join(part["ids"] for part in parts) for parts in batch["parts"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(ids, pa.binary())], names=["name", "ids"])

    long = named.select("doc_id", "name").join(encoded.mapInArrow(join_parts, "name string, ids binary"), "name")
    return short.unionByName(long.select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids stay null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = encoding(ranks_path).decode_bytes
        for batch in small_batches(batches, "ids", 1 << 20):
            texts = [None if ids is None else join(np.frombuffer(ids, "<u4").tolist()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
