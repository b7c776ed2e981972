"""Corpus jobs: each reads the tables of a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm import bpe, sentencepiece_bpe, token_files
from finlens.llm.exact_dedup import exact_duplicates
from finlens.llm.licenses import license_notices
from finlens.llm.line_dedup import drop_repeated_lines
from finlens.llm.mixing import count_words, cycled_weights, mix_sources
from finlens.llm.near_dedup import near_duplicates
from finlens.llm.quality import score_quality
from finlens.llm.secret_scan import KINDS, find_secrets
from finlens.llm.vector_dedup import near_duplicate_vectors
from finlens.session import run_folder


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents with a multilingual byte-level BPE, decodes the ids, and gives digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(table(spark, folder, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents with a SentencePiece model, decodes the ids, and gives digests of both."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = sentencepiece_bpe.encode(table(spark, folder, "documents"), model)
    return sentencepiece_bpe.decode(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and reports what the files hold."""
    target = run_folder(spark, "token-files")
    token_files.write(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), 2, target)
    return token_files.read(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest id."""
    return exact_duplicates(table(spark, folder, "documents"), keep=F.max)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "lines", "lines_dropped", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents so that sources share the corpus size by weights 1, 2, 3 in turn."""
    documents = table(spark, folder, "documents")
    mixed = mix_sources(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), cycled_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def vector_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links all embeddings of equal label with a cosine of 0.93 or more and keeps one of each component."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), 0.93)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links all documents that share 80% of their word pairs and keeps one of each component."""
    return near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Labels all documents with the licenses they name or quote."""
    return license_notices(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the text quality of all documents and marks those to keep."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Finds secrets in all documents and gives their places."""
    found = find_secrets(table(spark, folder, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = written(of(*KINDS))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), written("spans").alias("spans"))
