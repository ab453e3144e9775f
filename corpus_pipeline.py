"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the other tables. Its result is written to shared storage and read again
before the next stage starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm import byte_bpe, leaks, near_duplicates, passages, quality
from tallyfs.llm.tables import stored
from tallyfs.session import scratch_path
from tallyfs.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below 0.5; none if no document has a label."""
    network = quality.fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    score = max(docs.columns, key=len) + "_score"  # longer than all names, so none of them
    return quality.score_quality(docs, network, score=score).where(F.col(score) >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave passages that documents share in one of them."""
    return passages.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document's whole text, their number, and a digest of what they decode to."""
    ranks = byte_bpe.load_ranks()
    ids = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks).drop("text")
    # stored in between, as a task that encodes and decodes at once takes two Python workers, which then stay in memory
    decoded = byte_bpe.decode_ids(stored(ids, scratch_path(spark, "token-ids")), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns doc_id, ids, n_tokens and text_sha256."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
