"""The quality classifier on made-up prose and junk."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripcast.llm import queries, quality

WORDS = "the people of this town went to market with their children while many old houses near that river were sold".split()
LABELS, DOCS = "doc_id long, quality int, text string", "doc_id long, text string, quality string"


def made_up(rng, good, n):
    words = [WORDS[i] for i in rng.integers(0, len(WORDS), n)]
    if good:
        return " ".join(words).capitalize() + "."
    junk = int(rng.integers(3))
    return " ".join([f"{w}$$#" for w in words] if junk == 0 else [w.upper() + "!!" for w in words] if junk == 1 else [words[0]] * n)


def test_statistics_by_hand():
    rows = quality.statistics(pa.array([None, "", "Ab ab ab\n12 %% é", "ab"]))
    assert rows.shape == (4, len(quality.STATISTICS)) and not rows[:2].any()
    named = dict(zip(quality.STATISTICS, rows[2]))
    assert named["words"] == pytest.approx(np.log(7)) and named["bytes_per_word"] == 2
    assert named["capitals"] == pytest.approx(1 / 6) and named["digits"] == named["symbols"] == named["other_scripts"] == pytest.approx(2 / 12)
    assert named["words_per_line"] == 3 and named["distinct_words"] == pytest.approx(5 / 6)
    assert named["same_as_last"] == pytest.approx(1 / 6) and named["without_letters"] == pytest.approx(2 / 6)
    assert dict(zip(quality.STATISTICS, rows[3]))["distinct_words"] == 1


def test_flattened_trees_equal_a_walk_per_row():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3_000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(int)   # no single statistic tells them apart
    trees = quality.fit_trees(rows[:2_000], labels[:2_000], np.ones(2_000), trees=20, depth=3)
    margins = trees.margins(rows)
    for row, margin in zip(rows[:50], margins):
        total = trees.start
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert margin == pytest.approx(total)
    assert ((margins[2_000:] > 0) == labels[2_000:]).mean() > 0.97


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = {i: made_up(rng, i % 4 > 0, int(rng.integers(5, 80))) for i in range(600)}
    spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (1_000, None, "x"), (1_001, "", "x")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*((i, int(i % 4 > 0), "y") for i in texts), (0, None, "y"), (1, 1, "y")], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_quality(spark, str(tmp_path)).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held_out = [r.predicted == (r.doc_id % 4 > 0) for r in found if r.held_out and r.doc_id < 600]
    assert len(held_out) > 80 and np.mean(held_out) > 0.97


def test_without_labels_and_without_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (1, None, None), (None, "", None)], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert [r.score for r in quality.score_quality(docs, none, F.lit(True)).collect()] == [0.5] * 3
    one = spark.createDataFrame([(1, 1, "")], LABELS)
    assert {r.score for r in quality.score_quality(docs, one, F.lit(True)).collect()} == {1.0}
    assert quality.score_quality(docs.limit(0), one, F.lit(True)).count() == 0
