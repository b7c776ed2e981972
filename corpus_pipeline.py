"""Prepares a text corpus for training: from raw documents to token ids.

Bad documents go, then runs of lines that stand earlier in the corpus, then
near duplicates; what is left is mixed to target weights and encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm import bpe, jobs
from finlens.llm.line_dedup import drop_repeated_lines
from finlens.llm.mixing import count_words, cycled_weights, mix_sources
from finlens.llm.near_dedup import near_duplicates
from finlens.llm.quality import score_quality
from finlens.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    rejected = score_quality(docs, jobs.table(spark, sf_dir, "labels")).filter("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated runs of lines out of the texts; documents of which nothing is left go."""
    cleaned = drop_repeated_lines(docs, counts=("_lines", "_dropped")).filter("_dropped = 0 OR trim(BOTH ' \t\r\n' FROM text) <> ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80% of its runs of five words."""
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources share the corpus by their weights; each repeat is a row."""
    mixed = mix_sources(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), cycled_weights(docs))
    taken = mixed.filter("copies > 0").select("doc_id", F.sequence(F.lit(1), "copies").alias("_copies"))
    return docs.join(taken, "doc_id").withColumn("_copy", F.explode("_copies")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with offsets for decoding passages."""
    encoded = bpe.encode(docs, jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "offsets")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's rows are written before the next one reads them."""
    target = run_folder(spark, "corpus-pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
