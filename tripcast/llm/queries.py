"""The operators of this package over the stored tables.

Each function takes the session and the folder of tables and returns one row per
document, vector or page (:func:`leaked_benchmark_passages`: per passage found).
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import (byte_bpe, decontamination, embedding_dedup, language_id, license_scan, lm_scoring,
                          quality, shingle_join, token_counts, toxicity, url_filter)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(parts: int) -> Column:
    """A document's fold: a checksum of its id, so folds never change with the data."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    scores = lm_scoring.score_texts(docs, remainder(7) != 2)
    return scores.select("doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors at a cosine of 0.95 or more."""
    return embedding_dedup.linked_vectors(_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_ids(ids, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all documents whose five-word shingles are 0.8 similar or more."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url by host and path rules."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), allow=["com/", "www.example.com/en/"],
                                 block=["example.com/en/", "net/es/", "net/fr/"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, remainder(5) != 0, _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them are held out of training."""
    found = toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                                    remainder(3) != 1)
    return found.select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of a fifth of them are held out of training."""
    found = quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), remainder(5) != 0)
    return found.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, word for word or edited, with the item."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
