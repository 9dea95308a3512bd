"""Periodic runs against a search that tries every period at every word."""

import random
import re

import numpy as np
import pytest

from tripcast.llm.periodic_runs import periodic_runs


def by_hand(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j - i + period >= least:
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def texts():
    rng = random.Random(2)
    made = [None, "", " \n ", "one", "a " * 40, "A a " * 9, "x" * 5_000, "ab cd " * 3_000]
    for _ in range(300):
        n = rng.choice([11, 12, 40, 150])
        words = [rng.choice(["a", "b", "ß", "no"][:rng.randint(2, 4)]) for _ in range(n)]
        start, period = rng.randrange(n), rng.randint(1, 20)
        words = [words[min(start + (i - start) % period, n - 1)] if i >= start else words[i] for i in range(n)]
        made.append(rng.choice([" ", "\t\x0b ", "\n"]).join(words))
    return made


@pytest.mark.parametrize("least", [4, 12])
def test_runs_and_collapsed_texts_equal_a_plain_search(spark, least):
    rows = [(i, text, None) for i, text in enumerate(texts())]
    found = {r.doc_id: r for r in periodic_runs(
        spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), least).collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_hand(words, least) if len(words) < 1_000 else [(0, 6_000, 2)]
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed == " ".join(w for w, k in zip(words, kept) if k)
        assert found[i].n_words == len(words)


def test_rows_with_the_same_or_no_id_and_no_rows(spark):
    schema = "doc_id long, text string"
    same = spark.createDataFrame([(None, "a " * 20), (1, "a " * 20), (1, "b")], schema)
    assert sorted((r.doc_id or 0, len(r.runs)) for r in periodic_runs(same).collect()) == [(0, 1), (1, 0), (1, 1)]
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0
