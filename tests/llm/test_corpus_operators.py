"""Corpus operators on small rows made up for these tests, odd ones included."""

import itertools
import math
import os
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tripcast.llm import (byte_bpe, decontamination, embedding_dedup, groups, language_id, license_scan, lm_scoring,
                          shingle_join, token_counts, toxicity, url_filter)

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, RANKS = (os.path.join(FOLDER, name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.tiktoken"))

# Made up: white space of all kinds, marks that tokenizers treat specially, copies, a long text.
TEXTS = [None, "", " ", "a", "  two  spaces ", "line\nbreak\tand   more", "<s> <|endoftext|> ▁mark", "don't 'll 12,5 été 日本",
         "one two three four five six seven eight nine ten", "one two three four five six seven eight nine ten",
         " ".join(f"word{i % 700}" for i in range(5_000)), "x" * 3_000, "!!! ... \r\n \x0b\x0c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_token_counts_equal_the_library(docs, no_docs):
    processor = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = by_id(token_counts.count_tokens(docs, PIECES, table_size=5))
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(processor.encode(t or "")) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(no_docs, PIECES).count() == 0


@pytest.mark.parametrize("chunk", [600, 1 << 16])
def test_bpe_ids_equal_the_library_and_decode_to_the_text(docs, chunk):
    library = byte_bpe.encoding(RANKS)
    found = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS, chunk), RANKS))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert found[i].decoded == (text or "").encode()


def test_bpe_ids_of_long_texts_with_blank_lines_equal_the_library(spark):
    paragraph = "a paragraph of thirty-four letters\n\n"   # made up
    texts = ["x" * i + paragraph * 40 for i in range(len(paragraph))]
    found = by_id(byte_bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS, 600))
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == byte_bpe.encoding(RANKS).encode_ordinary(text), i


def shingles(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark, no_docs):
    rng = np.random.default_rng(3)
    texts = []
    for family in range(12):
        words = [f"w{x}" for x in rng.integers(0, 5_000, 90)]
        for copy in range(1 + family * 2):
            edited = list(words)
            for at in rng.integers(0, 90, copy % 4):
                edited[at] = f"edit{copy}"
            texts.append(" ".join(edited))
    texts += [None, "", "short text", "short text", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(shingle_join.near_duplicates(docs))
    sets = [shingles(t) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert [found[i].n_links for i in range(len(texts))] == links
    assert [found[i].group_id for i in range(len(texts))] == root
    assert sum(r.kept for r in found.values()) == len(set(root))
    assert shingle_join.near_duplicates(no_docs).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 24))
    rows = [(centres[i % 60] + rng.normal(size=24) * 0.12).tolist() for i in range(240)]
    rows += [rows[0], [0.0] * 24, None, [math.nan] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    found = by_id(embedding_dedup.linked_vectors(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")), "vec_id")
    x = np.array(rows[:241])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(241)])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()
    assert [found[i].n_links for i in range(241, 247)] == [0, 0, 0, 0, 1, 1]


@pytest.mark.parametrize("shared", [0.0, 0.7])
def test_near_vectors_meet_and_others_hardly_do_also_with_a_common_direction(shared):
    rng = np.random.default_rng(2)

    def units(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    own = units(rng.normal(size=(6_000, 128)))
    x = units(math.sqrt(shared) * np.eye(128)[0] + math.sqrt(1 - shared) * own)   # mean cosine: ``shared``
    aside = rng.normal(size=x.shape)
    aside = units(aside - (aside * x).sum(axis=1, keepdims=True) * x)
    near = 0.95 * x + math.sqrt(1 - 0.95 ** 2) * aside
    tables = embedding_dedup.HammingTables.fit(x[:3_000], len(x), 0.95, 0.995)
    keys = tables.keys(x)
    assert (keys == tables.keys(near)).any(axis=1).mean() >= 0.95
    met = sum((np.unique(column, return_counts=True)[1] ** 2).sum() - len(x) for column in keys.T) / len(x)
    assert met < 6 * tables.count   # chance meetings per vector; all pairs would be 6,000 a table


def test_rows_without_an_id_do_not_disturb_the_others(spark):
    same = "one licence notice under the mit license for one and all people of the town"
    docs = spark.createDataFrame([(None, same), (None, same), (5, same), (6, same)], "doc_id long, text string")
    assert sorted(r.kept for r in shingle_join.near_duplicates(docs).collect() if r.doc_id) == [False, True]
    assert [r.base_labels for r in license_scan.scan_licenses(docs).collect()] == ["mit"] * 4
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (None, [5.0, -1.0]), (3, [1.0, 2.0]), (4, [1.0, 2.001])],
                                    "vec_id long, embedding array<double>")
    found = by_id(embedding_dedup.linked_vectors(vectors), "vec_id")
    assert len(found) == 3 and found[4].component_id == 3
    pages = spark.createDataFrame([(None, "http://a.com/x")], "page_id long, url string")
    assert url_filter.judge_urls(pages, allow=["com/"], block=[]).first()["rule"] == "com/"


def test_large_groups_are_compared_in_blocks(spark):
    members = spark.range(100).selectExpr("id", "0L AS bucket", "1L AS copies")

    def compare(unit, left, right):
        pairs = len(left) * (len(left) - 1) // 2 if left is right else len(left) * len(right)
        return {"n": [pairs]}

    assert groups.compare_within(members, compare, "n long", block=7).agg(F.sum("n")).first()[0] == 100 * 99 // 2


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = by_id(groups.connected_components(spark.createDataFrame(edges, "a long, b long")), "id")
    assert {i: found[i].root for i in range(1, 21)} == dict.fromkeys(range(1, 21), 0)
    assert all(found[i].root == 100 for i in range(101, 140)) and 0 not in found


@pytest.mark.parametrize("chunk, piece", [(lm_scoring.CHUNK, lm_scoring.PIECE), (5_000, 1_000), (5_000, 7)])
def test_language_model_equals_a_direct_count_of_all_runs(docs, no_docs, chunk, piece):
    found = by_id(lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 1, prior=3.0, chunk=chunk, piece=piece))
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in TEXTS]
    learnt = [t for i, t in enumerate(tokens) if i % 3 != 1]
    train = [w for t in learnt for w in t]
    runs = Counter(tuple(t[i:i + n]) for t in learnt for n in (1, 2, 3) for i in range(len(t) - n + 1))
    count = {w: runs[w,] for w in {w for t in tokens for w in t}}
    space = len(train) + len(set(train)) + 1
    ones, twos = (sum(n == k for n in count.values()) for k in (1, 2))
    off = min(max(ones / (ones + 2 * twos), 0.1), 0.9)

    def chance(*run):
        if len(run) == 1:
            return (runs[run] - off if runs[run] else off * len(set(train))) / len(train)
        return (runs[run] + 3 * chance(*run[1:])) / (runs[run[:-1]] + 3)

    for context in ([], [b"one"], [b"one", b"two"], [b"word1", b"word2"], [b"new", b"word5"], [b"word5", b"new"]):
        assert sum(chance(*context, w) for w in {*train, b"unseen"}) == pytest.approx(1)
    for i, words in enumerate(tokens):
        assert found[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / space) for w in words))
        assert found[i].n_tokens == len(words) and found[i].n_known == sum(count[w] > 0 for w in words)
        assert found[i].score < 0
        assert found[i].score == pytest.approx(sum(math.log10(chance(*words[max(0, k - 2):k + 1])) for k in range(len(words))))
    assert lm_scoring.score_texts(no_docs, F.lit(True)).count() == 0


def test_language_model_knows_rare_runs_in_a_large_corpus(spark):
    rows = [(i, "all other texts say this " * 200) for i in range(400)] + [(900, "blue whale sings"), (901, "blue whale sings")]
    rows += [(1000, "blue whale sings"), (1001, "sings whale blue")]
    found = by_id(lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000))
    assert found[1000].base_score == pytest.approx(found[1001].base_score) and found[1000].score > found[1001].score + 3


def test_language_model_scores_rows_with_a_repeated_or_missing_id_one_by_one(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a new c"), (None, "c"), (2, "a b c")]
    found = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 2)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found.collect()) == [
        (0, 2, 2), (0, 4, 3), (1, 3, 3), (1, 3, 3), (2, 4, 4)]


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark, no_docs):
    english = "the people of the town went to the market with their children and friends"
    german = "die leute aus der stadt gingen mit ihren kindern und freunden auf den markt"
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [(english, "en"), (german, "de"), ("the children went with friends", None), ("die kinder gingen mit freunden", None),
         (None, "en"), ("123 !?", None), ("", None), ("the " * 30_000, None)])]
    found = by_id(language_id.identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), PIECES))
    assert [found[i].lang_pred for i in range(8)] == ["en", "de", "en", "de", "und", "und", "und", "en"]
    assert language_id.identify_languages(no_docs, F.lit(True), PIECES).count() == 0


def test_forward_pass_sums_all_segmentations():
    pieces = [b" a", b"b", b"ab", b" ab", b"a", b"bb"]
    chances = np.array([[0.2], [0.1], [0.15], [0.05], [0.3], [0.2]])
    table = language_id.PieceTable(pieces, chances)
    got = table.word_chances(np.frombuffer(b"abb", np.uint8), np.array([0]), np.array([3]))
    # " a|b|b", " a|bb" and " ab|b"; no piece covers the mark alone.
    assert math.exp(got[0, 0]) == pytest.approx(0.2 * 0.1 * 0.1 + 0.2 * 0.2 + 0.05 * 0.1, rel=1e-4)


def test_forward_pass_covers_the_whole_of_long_words():
    rng = np.random.default_rng(3)
    pieces = [" д".encode(), *(p.encode() for p in ("д", "о", "м", "до", "ом", "дом", "мод", "домодом", "одомодомодо"))]
    chances = rng.uniform(0.01, 0.2, size=(len(pieces), 2))
    words = [("".join(rng.choice(list("домж"), n)).encode()) for n in (1, 3, 15, 16, 17, 40, 100, 700)] + [b"x" * 90]
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    got = language_id.PieceTable(pieces, chances).word_chances(
        np.frombuffer(b",".join(words), np.uint8), end - [len(w) for w in words], end)
    for word, logs in zip(words, got):
        marked = b" " + word
        for language in range(2):
            reached = [Fraction(1)]
            for at in range(1, len(marked) + 1):
                reached.append(reached[-1] * Fraction(language_id.UNKNOWN) + sum(
                    reached[at - len(p)] * Fraction(c) for p, c in zip(pieces, chances[:, language]) if marked[:at].endswith(p)))
            total = reached[-1]
            assert logs[language] == pytest.approx(math.log(total.numerator) - math.log(total.denominator))


def test_lexicon_finds_exactly_the_words_within_one_edit():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms = ["bandit", "bands", "oaf"]   # harmless stand-ins for abusive words
    lexicon = toxicity.Lexicon({t: False for t in terms} | {"grump": True})
    words = {w[:i] + c + w[i + k:] for w in [*terms, "bandi"] for i in range(len(w) + 1) for k in (0, 1, 2) for c in ("", "x", "s")}
    for word in words:
        near = min(distance(word, t) for t in terms if len(t) >= toxicity.FUZZY_FROM or word == t)
        assert lexicon.match(word) == {0: toxicity.EXACT, 1: toxicity.FUZZY}.get(near, toxicity.NO_MATCH), word
    assert lexicon.match("grumpily") == toxicity.EXACT and lexicon.match("grum") == toxicity.NO_MATCH


def test_toxicity_learns_terms_and_spares_quotations(spark, no_docs):
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(400):   # "bandit" stands in for an abusive word
        words = [f"w{chr(97 + x % 26)}{chr(97 + x // 26)}" for x in rng.integers(0, 600, 40)]
        if i % 4 == 0:
            words[5] = words[20] = "bandit"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(900, None), (901, ""), (902, "you bandlt you bandit"), (903, 'he wrote "bandit" on it'), (904, "all is well")]
    found = by_id(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(True)))
    assert all((found[i].score >= 0.7) == bool(toxic) for i, toxic in labels)
    assert found[902].score >= 0.7 > max(found[i].score for i in (900, 901, 903, 904))
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(no_docs, none, F.lit(True)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://A.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://example.com/fr": ("example.com", "/fr", "com/", "allow"), "http://com": ("com", "", None, "allow"),
            "http://notexample.org/en/": ("notexample.org", "/en/", None, "allow"), "no scheme": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = dict(allow=["com/", "www.example.com/en/"], block=["example.com/en/"])
    found = by_id(url_filter.judge_urls(pages, **rules), "page_id")
    assert [tuple(found[i])[1:] for i in range(len(urls))] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), **rules).count() == 0


def test_cascade_is_exact_over_its_universe():
    keys = np.random.default_rng(2).integers(0, 2**63, 50_000, dtype=np.uint64)
    listed, others = keys[:500], keys[500:]
    cascade = url_filter.Cascade([url_filter.Bloom(listed, 0.02, 0)])
    cascade.close(listed, others[cascade.levels[0].holds(others)])
    assert cascade.holds(listed).all() and not cascade.holds(others).any()


def test_licence_phrases_and_notices(spark, no_docs):
    texts = ["x MIT\nLicense, mit-license", "Licensed under the Apache License, Version 2.0.", "under cc by-nc 4.0 licensed",
             "mit licenses", None, "", "Redistribution and use in source or binary forms, with or without modification, are permitted and"]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(found.items())] == [
        (5, 2, 1, 3, "mit", "mit"), (8, 1, 3, 3, "apache", "apache,apache-2.0"), (7, 1, 1, 1, "cc-by", "cc-by,cc-by-nc"),
        (2, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (15, 0, None, None, "", "bsd")]
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_licence_notices_are_found_across_line_breaks(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files, to deal in the Software")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    before = ["", "# made up\n" * 7, "some code\n" * 50]
    texts = [b + t.replace("\n", "\n# ") for t in (mit, bsd) for b in before] + ["copy\nof this software\nwithout charge"]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].labels for i in range(7)] == ["mit-text"] * 3 + ["bsd"] * 3 + [""]
    assert found[0].score >= 0.9 and found[6].score == 0


def test_edited_benchmark_passages_are_found(spark, no_docs):
    rng = np.random.default_rng(4)
    words = lambda n: [f"t{x}" for x in rng.integers(0, 20_000, n)]
    items = [words(40) for _ in range(5)]
    edited = list(items[1])
    edited[7], edited[22] = "changed", "also"
    del edited[30]
    texts = [words(300) + items[0] + words(50), words(20) + edited, words(400), [], items[2]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(i if i < 4 else None, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (7, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (4, 2)} and found[0, 0] == found[4, 2] == 1 and 0.7 < found[1, 1] < 1
    assert decontamination.find_leaks(no_docs, bench).count() == decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_alignment_equals_the_textbook_table():
    rng = np.random.default_rng(2)
    items = [rng.integers(1, 6, rng.integers(1, 12)).astype(np.uint64) + np.uint64(10) for _ in range(60)]
    passages = [rng.integers(1, 6, rng.integers(1, 20)).astype(np.uint64) + np.uint64(10) for _ in range(60)]
    for item, passage, score in zip(items, passages, decontamination.align(items, passages)):
        table = np.zeros((len(item) + 1, len(passage) + 1))
        for i, j in itertools.product(range(len(item)), range(len(passage))):
            table[i + 1, j + 1] = max(0, table[i, j] + (1 if item[i] == passage[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert score == pytest.approx(table.max() / len(item))


def test_long_excerpts_of_long_items_are_found(spark):
    rng = np.random.default_rng(9)
    words = [f"w{x}" for x in rng.integers(0, 3_000, 30_000)]        # made up
    item, short = words[:300], words[1_000:1_059]
    texts = [words[5_000:5_200] + item[80:220] + words[6_000:6_100], words[7_000:7_050] + short[10:39], words[8_000:8_400],
             words[9_000:9_200] + item[50:60] + words[9_300:9_400], item[:140] + words[10_000:20_000] * 3]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (4, 0)}


def test_words_of_a_notice_scattered_over_a_long_line_are_no_notice(spark):
    label, notice = next(iter(license_scan.TEMPLATES.items()))
    filler = [f"filler{i}" for i in range(5_000)]
    scattered = list(filler)
    for i, word in enumerate(notice.split()):
        scattered[i * 5_000 // len(notice.split())] = word
    rows = [" ".join(scattered), " ".join([*filler, notice, *filler]), notice, "\n".join(notice.split()), " ".join(notice.split()[:3])]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [label in found[i].labels.split(",") for i in range(5)] == [False, True, True, True, False]


def test_abusive_beginnings_are_found_in_words_of_any_length(spark):
    words = "people town market children friends houses river winter summer garden".split()
    rng = np.random.default_rng(4)
    prose = [" ".join(words[k] for k in rng.integers(0, 10, 20)) for _ in range(400)]
    endings = ["s", "ry", "ish", "dom", "like", "ness"]
    rows = [(i, f"{t} bandit{endings[i % 6]} {t}" if i % 4 == 0 else t) for i, t in enumerate(prose)]     # "bandit" stands in for abuse
    rows += [(900 + n, f"{prose[0]} bandit{'x' * n} {prose[1]}") for n in (0, 40, 70, 200)] + [(990, prose[2] + " " + "x" * 200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, F.lit(True)))
    assert all(found[900 + n].score > 0.7 for n in (0, 40, 70, 200)) and found[990].score < 0.3


def test_learning_terms_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    # Made-up sentences; "bandit" stands in for an abusive word.
    names = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows = [(f"{name} {'bandit' if i % 4 == 0 else 'friend'} {name}", int(i % 4 == 0)) for i, name in enumerate(names)]
    sample = spark.createDataFrame(rows, "text string, toxic int").select(counted("text").alias("text"), "toxic")
    assert "bandit" in str(toxicity.learn_lexicon(sample))
    assert read.value == len(rows)
