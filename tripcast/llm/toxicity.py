"""Toxicity of texts by abusive terms, misspelled ones included, and their context.

The lexicon is learnt from labelled texts: words, and beginnings of words, that
keep turning up in toxic texts and not in others.  It is stored as a trie, and
Levenshtein automata run over the trie find terms within one edit.  Each distinct
word of a batch is matched once.  The words around a match tell whether a term is
quoted or reported rather than used, and a small logistic model turns the counts
into a score.

Edge cases: null and empty texts have no match and get the score of a text without
one.  Without labelled texts of both kinds nothing is learnt and every text gets
that score from the model's starting weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.groups import settled
from tripcast.llm.language_id import LETTERS
from tripcast.llm.word_arrays import Words, mix, small_batches, split_words

SHORTEST_STEM = 5       # letters in a beginning that stands for all its endings
FUZZY_FROM = 5          # letters from which a whole word is also found with one edit
LONGEST_TERM = 64       # letters in the longest term that is listed; texts may have longer words
WINDOW = 6              # words on either side that make up a match's context
NO_MATCH, FUZZY, EXACT = 0, 1, 2

# Words that announce speech about a term instead of its use.
REPORTING = ("said says called calls word words term terms quote quoted slur insult insults "
             "wrote writes dijo palabra disait mot sagte wort").split()
QUOTES = [q.encode() for q in '" “ ” « » „ ‘ ’'.split()]

# Weights before any label is seen: a constant, then used terms, misspelled ones, quoted ones.
PRIOR = np.array([-3.0, 3.0, 2.0, 0.5])


@dataclass
class Lexicon:
    """A trie of terms, walked by automata that allow edits.

    A state of the automaton is a set of (node, edits so far); states and their
    transitions are made when first needed and kept.
    """

    terms: dict[str, bool]                  # term: whether it is only a beginning
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: list[tuple[bool, int] | None] = field(default_factory=lambda: [None])
    allowed: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        for term, is_stem in sorted(self.terms.items()):
            edits = int(not is_stem and len(term) >= FUZZY_FROM)
            node = 0
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            self.ends[node] = (is_stem, edits)
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._close({(0, 0)})

    def _close(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached when the text leaves out a letter of a term."""
        for node, edits in list(states):
            for child in self.children[node].values():
                if edits < self.allowed[child]:
                    states.add((child, edits + 1))
        return frozenset(states)

    def _move(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            if edits < self.allowed[node]:
                after.add((node, edits + 1))                     # a letter too many
            for other, child in self.children[node].items():
                if other == letter:
                    after.add((child, edits))
                elif edits < self.allowed[child]:
                    after.add((child, edits + 1))                # another letter
        return self._close(after)

    def match(self, word: str) -> int:
        """EXACT for a listed word or beginning, FUZZY for one edit away, else NO_MATCH."""
        states, moves, ends = self.start, self.moves, self.ends
        for letter in word:
            key = states, letter
            after = moves.get(key)
            if after is None:
                if len(moves) > 200_000:
                    moves.clear()
                after = moves[key] = self._move(states, letter)
            if not after:
                return NO_MATCH
            states = after
            if any(edits == 0 and ends[node] and ends[node][0] for node, edits in states):
                return EXACT
        reached = [edits for node, edits in states if ends[node] and edits <= ends[node][1] and not ends[node][0]]
        return NO_MATCH if not reached else EXACT if min(reached) == 0 else FUZZY


def _sampled(docs: DataFrame, labels: DataFrame, training: Column, rows: int) -> DataFrame:
    """Labelled training texts: at most about ``rows``, picked by a hash of their id."""
    usable = labels.where(training & F.col("toxic").isNotNull()).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(usable.count(), 1))
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(picked), "doc_id")


def learn_lexicon(sample: DataFrame, doubt: float = 0.01) -> dict[str, bool]:
    """Terms that only toxic texts use, too many of them for chance; maps to "only a beginning".

    Each text gives one context per word, the word with the one before it, always
    picked alike: copies of a text count once.  A beginning is listed if several
    endings follow it; otherwise the whole word is.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], LETTERS)
            hashes = words.hashes()
            before = np.concatenate(([np.uint64(0)], hashes[:-1]))
            pair = mix(hashes + before * np.uint64(3))
            text = words.text_of()
            order = np.lexsort((pair, hashes, text))
            first = np.ones(len(order), dtype=bool)
            first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
            one = order[first]
            toxic = np.asarray(batch["toxic"])[text]
            raw = words.data.tobytes()
            # Of a longer word only its beginnings can be listed, so one more letter than the longest is enough.
            listed = [raw[a:min(b, a + 4 * LONGEST_TERM + 4)].decode(errors="ignore")[:LONGEST_TERM + 1]
                      for a, b in zip(words.start[one].tolist(), words.end[one].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(listed, pa.string()), pa.array(pair[one].view(np.int64)), pa.array(toxic[one].astype(np.int64))],
                names=["word", "context", "toxic"])

    seen = settled(sample.select(F.lower("text").alias("text"), "toxic")
                   .mapInArrow(contexts, "word string, context long, toxic long")
                   .groupBy("word", "context").agg(F.min("toxic").alias("toxic"))
                   .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    # Beginnings of at least three letters, and the whole word with a closing mark.
    sizes = F.when(F.length("word") >= 3, F.sequence(F.lit(3), F.least(F.length("word"), F.lit(LONGEST_TERM)) + 1)).otherwise(F.array())
    starts = (seen.select("toxic", "n", F.explode(F.transform(
                  sizes, lambda k: F.substring(F.concat("word", F.lit("$")), F.lit(1), k))).alias("start"))
              .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    totals = seen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}
    least = math.log(doubt / (10 * totals[2])) / math.log(totals[0] / totals[1])
    rows = starts.where((F.col("toxic") >= least) & (F.col("toxic") >= 0.98 * F.col("n"))).collect()
    return chosen_terms({r["start"]: r["toxic"] for r in rows})


def chosen_terms(starts: dict[str, int]) -> dict[str, bool]:
    """From beginnings with their counts, the ones to list: the longest that still has most of the count."""
    terms: dict[str, bool] = {}
    heavier = {s[:-1] for s, n in starts.items() if n >= 0.8 * starts.get(s[:-1], math.inf)}
    for start in sorted(starts, key=len):
        if start in heavier or any(start[:k] in terms and terms[start[:k]] for k in range(3, len(start))):
            continue
        if start.endswith("$"):
            terms[start[:-1]] = False
        elif len(start) >= SHORTEST_STEM - 1:
            terms[start] = True
    return terms


def _features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Per text: 1, and the logarithms of used, misspelled and quoted or reported terms."""
    words = split_words(texts, LETTERS)
    _, one, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    raw, match = words.data.tobytes(), lexicon.match
    kinds = np.array([match(raw[a:b].decode(errors="ignore"))
                      for a, b in zip(words.start[one].tolist(), words.end[one].tolist())], dtype=np.int8)
    kind = kinds[which] if len(which) else np.empty(0, np.int8)
    hits = np.flatnonzero(kind)
    text = np.searchsorted(words.first, hits, side="right") - 1
    counts = np.zeros((len(texts), 3))
    for hit, t in zip(hits.tolist(), text.tolist()):
        counts[t, 2 if _reported(words, raw, hit, t) else int(kind[hit] == FUZZY)] += 1
    return np.column_stack([np.ones(len(texts)), np.log1p(counts)])


def _reported(words: Words, raw: bytes, hit: int, text: int) -> bool:
    """Whether a term stands between quotation marks, or next to words about speech."""
    low, high = max(hit - WINDOW, words.first[text]), min(hit + WINDOW + 1, words.first[text + 1])
    before = raw[words.start[low]:words.start[hit]]
    after = raw[words.end[hit]:words.end[high - 1]] + raw[words.end[high - 1]:words.end[high - 1] + 4]
    if any(q in before for q in QUOTES) and any(q in after for q in QUOTES):
        return True
    near = range(max(hit - 2, low), hit)
    return any(raw[words.start[w]:words.end[w]].decode(errors="ignore") in REPORTING for w in near)


def fit_weights(features: np.ndarray, toxic: np.ndarray, hold: float = 1.0) -> np.ndarray:
    """Logistic weights, held near ``PRIOR`` where the labels say little."""
    weights = PRIOR.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - hold * (weights - PRIOR)
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + hold * np.eye(len(PRIOR))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """What was learnt from labelled texts: abusive terms and the weights of the findings."""

    terms: dict
    weights: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 10_000) -> ToxicityModel:
    """Learn from texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Only rows for which ``training`` holds count, at most about ``sample_rows`` of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = _sampled(docs, labels, training, sample_rows)
    lexicon = Lexicon(learn_lexicon(sample))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon.terms)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(shared.value)
        for batch in small_batches(batches, "text"):
            features = _features(batch["text"], known)
            yield pa.RecordBatch.from_arrays([batch["toxic"], *map(pa.array, features.T)], names=["toxic", *"abcd"])

    rows = (sample.select("toxic", F.lower("text").alias("text"))
            .mapInArrow(measure, "toxic int, a double, b double, c double, d double").toArrow())
    weights = PRIOR
    if len(set(rows["toxic"].to_pylist())) == 2:
        weights = fit_weights(np.column_stack([rows[c] for c in "abcd"]), np.asarray(rows["toxic"]))
    return ToxicityModel(lexicon.terms, weights)


def rate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = Lexicon(shared.value.terms), shared.value.weights
        for batch in small_batches(batches, "text"):
            chance = 1 / (1 + np.exp(-_features(batch["text"], known) @ weights))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 10_000) -> DataFrame:
    """Learn from the labelled texts of ``docs`` and rate all of them."""
    return rate_texts(docs, learn_toxicity(docs, labels, training, sample_rows))
