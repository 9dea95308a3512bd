"""Verdicts on urls from lists of hosts and paths, by exact Bloom filter cascades.

The first filter of a cascade holds the listed keys.  The keys of the corpus that
pass it by mistake go into a second filter, the listed keys that pass that one by
mistake into a third, and so on until no mistake is left.  Over all keys of the
corpus, membership is then exact, and a cascade takes a few bits per listed key,
growing only with the logarithm of the corpus.

A rule is a host and the beginning of a path, written together (``example.com/en/``).
It fits its host and all subdomains.  Of all rules that fit, the longest decides;
of two equally long ones, that with the longer host.

Edge cases: a null url, or one without ``://``, has an empty host and path and fits
no rule.  Keys are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import mix


class Bloom:
    """A Bloom filter over 64-bit hashes."""

    def __init__(self, hashes: np.ndarray, wrong: float, seed: int):
        n = max(len(hashes), 1)
        self.size = max(64, math.ceil(-n * math.log(wrong) / math.log(2) ** 2))
        self.probes = max(1, round(self.size / n * math.log(2)))
        self.seed = seed
        bits = np.zeros(self.size, dtype=bool)
        for at in self._positions(hashes):
            bits[at] = True
        self.bits = np.packbits(bits)

    def _positions(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for probe in range(self.probes):
            salt = np.uint64((self.seed * 64 + probe + 1) * 0x9E3779B97F4A7C15 % 2**64)
            yield mix(hashes ^ salt) % np.uint64(self.size)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for at in self._positions(hashes):
            found &= (self.bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        return found


@dataclass
class Cascade:
    """Filters in turn for listed keys and for the mistakes of the filter before."""

    levels: list[Bloom] = field(default_factory=list)

    def close(self, listed: np.ndarray, mistaken: np.ndarray) -> Cascade:
        """Add levels until the first filter's mistakes are all told from the listed keys."""
        inside, outside = mistaken, listed
        while len(inside):
            if len(self.levels) > 100:
                raise ValueError("a listed key and another key of the corpus have the same hash")
            level = Bloom(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = outside[level.holds(outside)], inside
        return self

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        answer = np.zeros(len(hashes), dtype=bool)
        left = np.arange(len(hashes))
        for depth, level in enumerate(self.levels):
            passed = level.holds(hashes[left])
            answer[left[~passed]] = depth % 2 == 1
            left = left[passed]
        answer[left] = len(self.levels) % 2 == 1
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _keys(rules: list[str]) -> Column:
    """What a url could be listed as, longest first: endings of its host by beginnings of its path.

    Only lengths that occur among the rules are made.
    """
    parts = [(r[:r.index("/")], r[r.index("/"):]) if "/" in r else (r, "") for r in rules]
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in parts})
    labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    made = [F.when((labels >= n) & (F.length("path") >= size) & (F.col("host") != ""),
                   F.struct((F.length(ending := F.substring_index("host", ".", -n)) + size).alias("size"),
                            F.length(ending).alias("host_size"),
                            F.concat(ending, F.substring("path", 1, size)).alias("key")))
            for n, size in shapes]
    return F.transform(F.reverse(F.array_sort(F.array_compact(F.array(*made)))), lambda k: k["key"])


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    ``rule`` is the listed key that decides, or null, and then the verdict is ``otherwise``.
    """
    if both := set(allow) & set(block):
        raise ValueError(f"listed twice: {sorted(both)}")
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    if not allow and not block:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    urls = urls.withColumn("keys", _keys(allow + block))
    urls = urls.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    sides = [np.array([r[0] for r in spark.createDataFrame([(k,) for k in side], "k string")
                       .select(F.xxhash64("k")).collect()], dtype=np.int64).view(np.uint64) for side in (allow, block)]

    # A first filter errs about as often over the whole corpus as there are listed keys.
    corpus = max(urls.select(F.sum(F.size("keys"))).first()[0] or 0, 1)
    cascades = [Cascade([Bloom(side, min(0.5, max(len(side), 1) / corpus), 0)]) for side in sides]
    first = spark.sparkContext.broadcast(cascades)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.unique(np.asarray(batch["hashes"].flatten()).view(np.uint64))
            for side, cascade in enumerate(first.value):
                found = hashes[cascade.holds(hashes)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), side)), pa.array(found.view(np.int64))],
                                                 names=["side", "hash"])

    passed = urls.select("hashes").mapInArrow(passing, "side long, hash long").distinct().toArrow()
    side_of, hashes = np.asarray(passed["side"]), np.asarray(passed["hash"]).view(np.uint64)
    for side, cascade in enumerate(cascades):
        cascade.close(sides[side], np.setdiff1d(hashes[side_of == side], sides[side]))
    whole = spark.sparkContext.broadcast(cascades)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["hashes"]
            hashes = np.asarray(lists.flatten()).view(np.uint64)
            allowed, blocked = (cascade.holds(hashes) for cascade in whole.value)
            row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            place = np.arange(len(hashes)) - np.searchsorted(row, row)
            listed = np.flatnonzero(allowed | blocked)[::-1]  # the longest key comes first, so it is set last
            at, verdict = np.zeros(len(lists), np.int64), np.zeros(len(lists), np.int64)
            at[row[listed]] = place[listed] + 1
            verdict[row[listed]] = np.where(allowed[listed], 1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("page_id", "host", "path", "keys")), pa.array(at), pa.array(verdict)],
                names=["page_id", "host", "path", "keys", "at", "listed"])

    judged = urls.mapInArrow(decide, "page_id long, host string, path string, keys array<string>, at long, listed long")
    return judged.select(
        "page_id", "host", "path", F.when(F.col("at") > 0, F.try_element_at("keys", F.col("at").cast("int"))).alias("rule"),
        F.when(F.col("listed") == 1, "allow").when(F.col("listed") == 2, "block").otherwise(otherwise).alias("verdict"))
