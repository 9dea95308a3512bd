"""From raw documents to token ids for language-model training.

Each stage takes ``(spark, docs, data_dir)``, works on all the documents that the
stage before it kept, and returns those it keeps with their columns; the last one
returns token ids.  :func:`run` writes every stage's result to the shared folder,
so that a lost executor costs no more than the stage at hand.

Edge cases: texts that are null, empty or without a letter have no language and go
in the first stage.  Every row is judged by its own text, also if it shares its id
with others or has none; of rows with the same id and text one is left by the search
for copies.  Without labels no text is toxic, without benchmark items none is leaked,
and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import byte_bpe, decontamination, language_id, shingle_join, toxicity
from tripcast.llm.groups import settled
from tripcast.session import fresh_dir

CLEAREST_LANGUAGE = 0.5   # a text whose average word leaves the language more open is rejected
TOXIC_FROM = 0.7
BROADCAST_KEYS = 1_000_000   # 8 MB of keys


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a 64-bit hash of id and text as ``doc_id``: ids may repeat or be missing."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose key isn't among the rejected ones.

    As long as these are few, they are broadcast and no text is shuffled.
    """
    rejected = settled(rejected.select(F.col("doc_id").alias("rejected_key")).distinct())
    if rejected.count() <= BROADCAST_KEYS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("rejected_key"), "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that labelled documents have."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = language_id.identify_languages(_keyed(docs), F.lit(True), model)
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNDETERMINED)
                                      | (F.col("score") < CLEAREST_LANGUAGE)))


def without_abuse(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels, F.lit(True))
    return _without(docs, toxicity.rate_texts(_keyed(docs), model).where(F.col("score") >= TOXIC_FROM))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    keyed = _keyed(docs)
    linked = settled(shingle_join.near_duplicates(keyed).where("n_links > 0").select("doc_id", "group_id"))
    ids = docs.select(F.col("doc_id").alias("own"), F.xxhash64("doc_id", "text").alias("doc_id"))
    chosen = (linked.join(ids, "doc_id").groupBy("group_id")
              .agg(F.min(F.struct(F.col("own").isNull(), "own", "doc_id")).alias("first")).select("first.doc_id"))
    kept = _without(docs, linked.join(chosen, "doc_id", "left_anti"))
    repeated = settled(keyed.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.withColumnRenamed("doc_id", "key"),
                      F.xxhash64(kept["doc_id"], kept["text"]) == F.col("key"), "left_semi")
    return _without(kept, repeated).unionByName(again.dropDuplicates(["doc_id", "text"]))


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return _without(docs, decontamination.find_leaks(_keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (four bytes each), with the text that they decode to.

    The ids are written before they are decoded: in one go each task would hold two Python
    processes, and an executor keeps them, with their memory, for all later stages.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(settled(byte_bpe.encode_texts(docs, ranks)), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", known_languages),
    ("toxicity", without_abuse),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_leaks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        out = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
