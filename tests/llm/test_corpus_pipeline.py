"""The corpus pipeline on a small made-up corpus with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = ("the people of this town went to market with their children and friends while many old houses near "
           "that river were sold because nobody could find enough work there after winter").split()
GERMAN = ("die leute aus der stadt gingen mit ihren kindern und freunden auf den markt weil viele alte haus am "
          "fluss verkauft wurden und niemand dort nach dem winter genug arbeit finden konnte").split()


def prose(rng, words, n):
    return " ".join(words[i] for i in rng.integers(0, len(words), n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of tables, and the ids that each stage should drop."""
    rng = np.random.default_rng(8)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(rng, (ENGLISH, GERMAN)[i % 2], 60) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:   # "bandit" stands in for an abusive word
        texts[i] = f"you bandit {texts[i]} bandit"
    items = {i: prose(rng, ENGLISH, 12) + f" riddle{i} answer{i} " + prose(rng, ENGLISH, 12) for i in range(3)}
    texts[301] = texts[1]                                              # an exact copy
    texts[303] = texts[3] + " finally"                                 # a near copy
    texts[304] = f"{prose(rng, ENGLISH, 30)} {items[1]} {prose(rng, ENGLISH, 30)}"
    texts |= {305: None, 306: "", 307: "12 345 !?", 308: prose(rng, ENGLISH, 30_000)}
    texts[None] = prose(rng, GERMAN, 60)                               # a row without an id
    rows = [(i, t, ("en", "de")[i % 2] if i in range(200) else None, None, None) for i, t in texts.items()]
    rows.append(rows[7])                                               # a repeated row
    rows += [(401, f"you bandit {prose(rng, ENGLISH, 60)} bandit", None, None, None),   # one id, a toxic and a clean text
             (401, prose(rng, ENGLISH, 60), None, None, None)]
    rows.append((None, f"you bandit {prose(rng, GERMAN, 60)} bandit", None, None, None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, None, int(i in toxic)) for i in range(200)] + [(None, 1, 1), (4, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([*items.items(), (9, None), (None, "")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder, texts, [{305, 306, 307}, toxic, {301, 303}, {304}]


def test_each_stage_drops_what_it_should_and_no_more(spark, corpus):
    folder, texts, dropped = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), set(texts)
    left.add(401)
    columns = docs.columns
    for (_, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        docs = stage(spark, docs, folder).checkpoint()
        left -= gone
        assert docs.columns == columns and {r.doc_id for r in docs.select("doc_id").collect()} == left
    assert docs.count() == len(left)   # the repeated row is gone, too, and so are toxic texts with a shared or no id
    assert docs.where(F.col("text").contains("bandit")).isEmpty()
    encoded = {r.doc_id: r for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()}
    assert {i: r.text for i, r in encoded.items() if i != 401} == {i: texts[i] for i in left - {401}}
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in encoded.values())


def test_empty_tables_pass_through_the_whole_pipeline(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_decoding_shares_no_task_with_encoding(spark, corpus):
    """A task with both would hold two Python processes."""
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    plan = corpus_pipeline.token_ids(spark, docs, corpus[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
