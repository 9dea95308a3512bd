"""Log-probabilities of texts under a weighted back-off automaton of one to three words.

Every run of one or two words seen in training is a state.  An arc leads from a state
over a word that has followed it; its weight is the word's smoothed log-probability
there.  If there is no such arc, the failure arc leads to the state without the first
word, at the price of the mass that the longer state keeps for words unseen after it.
A text is read once from left to right: the state is carried from word to word and the
weights are added up.  All texts of a chunk advance together.

The automaton has every run of the training texts, however rare, and fits in no single
place.  Texts are dealt into chunks and runs onto shelves, by hash.  A chunk asks for
the counts of the runs that it reaches, once each, and builds the part of the automaton
that it needs.  What a chunk asks of one shelf is one row.  There are never more rows
than runs asked for, so they grow with the input, and a run that all texts share is one
entry per chunk.  Long texts are cut into pieces that begin with the two words before.

Words end at ASCII white space, with A-Z lower-cased, and every text closes with
an end token.  Runs are told apart by hashes of as many bits as keep mistakes near one
in a million at any size of the corpus.  The probability space is every training word
plus one event "unseen word".

Edge cases: a null text is an empty one (just the end token).  Every row is scored
by itself, also if rows share an id or have none.  With no training text every
token has probability 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import NOT_SPACE, mix, small_batches, split_words

END = np.uint64(0x656E64)   # stands for the end of a text among the word hashes
CHUNK = 4 << 20             # bytes of text looked up together
PIECE = 8 << 10             # bytes of text from which it is cut
WIDTH = 3                   # words in the longest run
MOST_PARTITIONS = 20_000
BREAK = re.compile(rb"[ \t-\r](?=[^ \t-\r])")   # where a word begins after white space


@dataclass
class Tokens:
    """Word hashes of consecutive pieces of text, with an end token where a text ends."""

    words: np.ndarray
    first: np.ndarray      # pieces + 1 entries: where each piece's tokens begin
    scored: np.ndarray     # False for words repeated from the piece before

    @property
    def before(self) -> np.ndarray:
        """How many tokens precede each one in its piece."""
        return np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))


def _tokens(pieces: pa.Table) -> Tokens:
    words = split_words(pieces["text"].combine_chunks(), NOT_SPACE)
    ends = pieces["ends"].to_numpy(zero_copy_only=False)
    first = words.first + np.concatenate(([0], np.cumsum(ends)))
    out = Tokens(np.insert(words.hashes(), words.first[1:][ends], END), first, np.empty(0))
    out.scored = out.before >= np.repeat(pieces["known"].to_numpy(), np.diff(first))
    return out


def cut_text(text: bytes, size: int) -> Iterator[tuple[bytes, int]]:
    """Pieces of about ``size`` bytes, each led by the last words before it, and the number of these."""
    known: list[bytes] = []
    at = 0
    while at < len(text):
        found = BREAK.search(text, at + size - 1)
        end = found.end() if found else len(text)
        yield b" ".join([*known, text[at:end]]), len(known)
        known = [*known, *text[at:end].rsplit(None, WIDTH - 1)][1 - WIDTH:]
        at = end


def _pieces(docs: DataFrame, size: int) -> DataFrame:
    """Rows with a number each, long texts as several rows with ``known`` leading words and ``ends`` on the last."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text, learn in zip(*(c.to_pylist() for c in batch.columns)):
                parts, known = zip(*cut_text(text.encode(), size))
                n = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * n, pa.int64()), pa.array([doc_id] * n, pa.int64()), pa.array([learn] * n), pa.array(parts, pa.binary()).cast(pa.string()),
                     pa.array(known, pa.int32()), pa.array([i == n - 1 for i in range(n)])], names=["row", "doc_id", "learn", "text", "known", "ends"])

    numbered = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text", "learn")
    long = F.coalesce(F.octet_length("text") > size, F.lit(False))
    whole = numbered.where(~long).select(F.lit(None).cast("long").alias("row"), "doc_id", "learn", "text", F.lit(0).alias("known"), F.lit(True).alias("ends"))
    return whole.unionByName(numbered.where(long).mapInArrow(
        cut, "row long, doc_id long, learn boolean, text string, known int, ends boolean"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", CHUNK):
        words = split_words(batch["text"], NOT_SPACE)
        keys, counts = np.unique(np.append(words.hashes(), np.full(batch.num_rows, END)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])


@dataclass
class Runs:
    """Distinct runs of a chunk, sorted by key."""

    keys: np.ndarray
    at: np.ndarray         # per width and token, the run that ends there; a shorter one where the piece is too short
    example: np.ndarray    # per run, the first place in ``at`` that names it

    @classmethod
    def of(cls, tokens: Tokens, bits: int) -> Runs:
        keys = [mix(tokens.words)]
        for width in range(1, WIDTH):
            longer = keys[-1].copy()
            longer[1:] = mix(keys[-1][:-1] * np.uint64(0xD6E8FEB86659FD93) + tokens.words[1:])
            keys.append(np.where(tokens.before >= width, longer, keys[-1]))
        distinct, example, at = np.unique(np.concatenate(keys) >> np.uint64(64 - bits), return_index=True, return_inverse=True)
        return cls(distinct, at.astype(np.int32).reshape(WIDTH, -1), example)

    def counts(self, tokens: Tokens, learn: np.ndarray) -> np.ndarray:
        """How often each run ends in the chunk's training texts."""
        counted = np.repeat(learn, np.diff(tokens.first)) & tokens.scored
        return sum(np.bincount(self.at[width][counted & (tokens.before >= width)], minlength=len(self.keys)) for width in range(WIDTH))


def _pack(values: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs: their number of bytes, then all lowest bytes, and so on."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros(((len(packed) - 1) // packed[0], 8), dtype=np.uint8)
    out[:, :packed[0]] = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1).T
    return out.view("<i8").ravel()


def _ask(chunk: pa.Table, shelves: int, bits: int) -> pa.Table:
    """A chunk's runs and their counts in its training texts, one row per shelf."""
    tokens = _tokens(chunk)
    runs = Runs.of(tokens, bits)
    own = runs.counts(tokens, chunk["learn"].to_numpy())
    shelf = (runs.keys >> np.uint64(bits - 32)) * np.uint64(shelves) >> np.uint64(32)
    edges = np.searchsorted(shelf, np.arange(shelves + 1, dtype=np.uint64)).tolist()
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    return pa.table({"shelf": pa.array([i for i, _, _ in spans], pa.int32()),
                     "chunk": pa.array([chunk["chunk"][0].as_py()] * len(spans), pa.int32()),
                     "least": pa.array([int(runs.keys[a]) for _, a, _ in spans], pa.int64()),
                     "steps": pa.array([_pack(np.diff(runs.keys[a:b])) for _, a, b in spans], pa.binary()),
                     "counts": pa.array([_pack(own[a:b]) for _, a, b in spans], pa.binary())})


def _answer(shelf: pa.Table) -> pa.Table:
    """Counts in all other chunks, in the order in which each chunk asked."""
    keys = [np.cumsum(np.append(least, _unpack(steps.as_py()))) for least, steps in zip(shelf["least"].to_pylist(), shelf["steps"])]
    ends = np.cumsum([len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=-1))
    counts = np.concatenate([_unpack(n.as_py()) for n in shelf["counts"]])
    keys[order] = np.repeat(np.add.reduceat(counts[order], new), np.diff(new, append=len(order)))   # now sums
    answers = np.split(keys - counts, ends[:-1])
    return pa.table({"chunk": shelf["chunk"], "shelf": shelf["shelf"],
                     "counts": pa.array([_pack(a) for a in answers], pa.binary())})


@dataclass
class Automaton:
    """The part of the model that a chunk reaches; a state or arc has the number of its run."""

    exists: np.ndarray     # whether training has the run
    arc: np.ndarray        # log10 probability of a run's last word after the others
    failure: np.ndarray    # log10 of the mass that a run, as a state, leaves to words unseen after it
    unseen: float          # log10 probability of a word that training doesn't have

    @classmethod
    def of(cls, runs: Runs, seen: np.ndarray, total: int, types: int, off: float, prior: float) -> Automaton:
        width, place = np.divmod(runs.example, runs.at.shape[1])
        chance = np.where(seen > 0, seen - off, off * types) / total if total else np.ones(len(seen))
        for w in range(1, WIDTH):       # shorter runs first: longer ones build on them
            run = np.flatnonzero((width == w) & (seen > 0))
            context, shorter = runs.at[w - 1][place[run] - 1], runs.at[w - 1][place[run]]
            chance[run] = (seen[run] + prior * chance[shorter]) / (seen[context] + prior)
        return cls(seen > 0, np.log10(chance), np.log10(prior / (seen + prior)), np.log10(off * types / total) if total else 0.0)

    def traverse(self, tokens: Tokens, at: np.ndarray) -> np.ndarray:
        """Log10 probability of every piece, all of them read side by side from left to right."""
        sizes = np.diff(tokens.first)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = tokens.first[:-1][order], sizes[order]
        score = np.zeros(len(order))
        depth = np.zeros(len(order), dtype=np.int64)      # words in the state; 0 is the root
        state = np.zeros(len(order), dtype=np.int64)
        going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for step, n in enumerate(going.tolist()):
            here = first[:n] + step
            d, s, sum_ = depth[:n], state[:n], np.zeros(n)
            stuck = np.flatnonzero(~self.exists[at[d, here]] & (d > 0))
            while len(stuck):                             # failure arcs, until an arc leads on or at the root
                sum_[stuck] += self.failure[s[stuck]]
                d[stuck] -= 1
                s[stuck] = at[np.maximum(d[stuck] - 1, 0), here[stuck] - 1]
                stuck = stuck[~self.exists[at[d[stuck], here[stuck]]] & (d[stuck] > 0)]
            arc = at[d, here]
            known = self.exists[arc]
            sum_ += np.where(known, self.arc[arc], self.unseen)
            score[:n] += np.where(tokens.scored[here], sum_, 0.0)
            d[:] = np.where(known, np.minimum(d + 1, WIDTH - 1), 0)
            s[:] = at[np.maximum(d - 1, 0), here]
        out = np.empty(len(order))
        out[order] = score
        return out


def score_texts(docs: DataFrame, training: Column, prior: float = 20.0, chunk: int = CHUNK, piece: int = PIECE) -> DataFrame:
    """Score every text with a model of the texts for which ``training`` holds.

    ``docs`` needs ``doc_id`` and ``text``.  After a context seen n times, the
    estimate from the shorter context weighs as much as ``prior`` further sightings.
    Returns per document ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one
    single words) and ``score`` (log10 probability under the model).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("learn"))
    words = docs.where("learn").select("text").mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    total, types, ones, twos = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # Discount of single words, by how many were seen once and twice; unseen words share it.
    off = min(max(ones / (ones + 2 * twos), 0.1), 0.9) if ones else 0.5
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, shelves = 1 + size // chunk, 1 + size // (2 * chunk)
    bits = min(max(40, 20 + size.bit_length()), 62)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _tokens(texts)
        runs = Runs.of(tokens, bits)
        others = np.concatenate([_unpack(n) for n in answers.sort_by("shelf")["counts"].to_pylist()])
        seen = others + runs.counts(tokens, texts["learn"].to_numpy())
        model = Automaton.of(runs, seen, total, types, off, prior)
        single = seen[runs.at[0]]
        sums = [np.add.reduceat(np.where(tokens.scored, x, 0), tokens.first[:-1]) for x in
                (np.ones(len(single), np.int64), (single > 0).astype(np.int64), np.log10((single + 1.0) / (total + types + 1)))]
        return pa.table([texts["row"], texts["doc_id"], *map(pa.array, sums), pa.array(model.traverse(tokens, runs.at))],
                        names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    dealt = (_pieces(docs, piece).withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))
             .repartition(min(chunks, MOST_PARTITIONS), "chunk"))
    asked = dealt.groupBy("chunk").applyInArrow(
        lambda t: _ask(t, shelves, bits), "shelf int, chunk int, least long, steps binary, counts binary")
    answered = asked.groupBy("shelf").applyInArrow(_answer, "chunk int, shelf int, counts binary")
    parts = dealt.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    # Only texts that were cut have a row number; the others get one of their own.
    alone = F.coalesce("row", -1 - F.monotonically_increasing_id())
    return parts.groupBy(alone.alias("row"), "doc_id").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known")), F.lit(total).cast("long").alias("train_tokens"),
        *(F.sum(c).alias(c) for c in ("base_score", "score"))).drop("row")
