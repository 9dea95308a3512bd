"""Licence notices in texts, found by an exact set-similarity join.

Passages of a text and notice templates are sets of words.  A passage is a window of
words, whatever the line breaks; windows overlap, so that every notice lies within one,
and they are short, so that words scattered over a page don't add up.  A passage gives notice if it contains at least a
given share of a template's words.  The words of a template
are ordered by how rare they are in the corpus: a passage that reaches the share
has to hold one of the first few, so only passages with such a word are joined with the
template.  Candidates too short, or whose words from the shared one on are too few,
are dropped before the sets are intersected.

Short phrases that name a licence are also located word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Everything is expressed in DataFrame functions.

Edge cases: a null text is an empty one and has no words, places or labels.  Rows
that share an id share the labels found by the join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary wording of licence notices.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
}


def word_list(text: Column) -> Column:
    """All words of a text in order."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, BETWEEN), lambda w: w != "")


def _any_word(words: list[str]) -> str:
    """A pattern that finds texts with at least one of some words, in any ASCII case."""
    edge = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    return f"(?i)(?<!{edge})(?:{'|'.join(sorted(words))})(?!{edge})"


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions at which a phrase's words stand one after the other."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & (F.get(words, i + k) == part)
        return F.coalesce(same, F.lit(False))

    return F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull() & here(i))


def ordered_templates(docs: DataFrame, templates: dict[str, str], share: float) -> list[tuple[str, list[str], int]]:
    """Each template's words from rare to common in the corpus, and how many a passage must hold."""
    vocabulary = sorted({w for text in templates.values() for w in text.split()})
    seen = (docs.select(F.explode(F.array_intersect(word_list(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).collect())
    count = {r["word"]: r["n"] for r in seen}
    ordered = []
    for label, text in templates.items():
        words = sorted(set(text.split()), key=lambda w: (count.get(w, 0), w))
        ordered.append((label, words, math.ceil(share * len(words) - 1e-9)))
    return ordered


def matching_passages(docs: DataFrame, templates: dict[str, str], share: float) -> DataFrame:
    """``doc_id``, ``label`` and ``contained`` of every passage and template that reach ``share``."""
    ordered = ordered_templates(docs, templates, share)
    rank = {w: i for i, w in enumerate(dict.fromkeys(w for _, words, _ in ordered for w in words))}
    first = {w for _, words, need in ordered for w in words[:len(words) - need + 1]}
    prefixes = docs.sparkSession.createDataFrame(
        [(w, place, label, words, need) for label, words, need in ordered
         for place, w in enumerate(words[:len(words) - need + 1])],
        "word string, place int, label string, template array<string>, need int")
    vocabulary = F.array(*map(F.lit, rank))
    docs = docs.where(F.col("text").rlike(_any_word(sorted(first))))
    # Any run of words half as long again as the longest template lies within one window.
    longest = max(len(text.split()) for text in templates.values())
    passages = (docs.select("doc_id", word_list(F.col("text")).alias("all"))
                .select("doc_id", F.explode(F.transform(
                    F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.lit(max(longest // 2, 1))),
                    lambda i: F.slice("all", i, 2 * longest))).alias("window"))
                .where(F.arrays_overlap("window", F.array(*map(F.lit, sorted(first)))))
                .select("doc_id", F.array_intersect("window", vocabulary).alias("words")))
    held = F.array_intersect("template", "words")
    return (passages.select("doc_id", "words", F.explode("words").alias("word")).join(F.broadcast(prefixes), "word")
            .where(F.size("words") >= F.col("need"))
            # The shared word is the passage's first of this template, and enough of the template is left from it on.
            .where(F.get(held, F.lit(0)) == F.col("word"))
            .where(F.size("template") - F.col("place") >= F.col("need"))
            .select("doc_id", "label", (F.size(held) / F.size("template")).alias("contained"), F.size(held).alias("n"), "need")
            .where(F.col("n") >= F.col("need")).select("doc_id", "label", "contained"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  share: float = 0.9) -> DataFrame:
    """Licence phrases and notices of every text.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the
    number, smallest and largest position of phrases; ``base_labels`` of the
    phrases; ``labels``, with those of notices; and ``score``: 1 with a phrase, else
    the largest share of a template that a passage holds, else 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    notices = matching_passages(docs, templates, share).groupBy("doc_id").agg(
        F.collect_set("label").alias("notices"), F.max("contained").alias("contained"))

    firsts = sorted({p.split()[0] for p in phrases})
    words = F.when(F.col("text").rlike(_any_word(firsts)), word_list(F.col("text"))).otherwise(F.array().cast("array<string>"))
    places = F.array(*(F.struct(F.lit(label).alias("label"), phrase_places(F.col("words"), phrase).alias("at"))
                       for phrase, label in phrases.items()))
    base = (docs.select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"), words.alias("words"))
            .select("doc_id", "n_words", F.filter(places, lambda p: F.size(p["at"]) > 0).alias("found"))
            .select("doc_id", "n_words", F.flatten(F.transform("found", lambda p: p["at"])).alias("at"),
                    F.array_sort(F.array_distinct(F.transform("found", lambda p: p["label"]))).alias("base")))
    return base.join(notices, "doc_id", "left").select(
        "doc_id", "n_words", F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"), F.array_max("at").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))
