"""Exact duplicates: documents whose whole texts are equal."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm.scratch import stored


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and no other letter; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    documents: DataFrame, keep: Callable[[Column], Column] = F.min, hashed: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """Which document stays for each text.

    Documents are grouped by a 128-bit hash together with the text itself, so
    rows of one group are equal byte for byte; copies meet in partial
    aggregates, and no group is gathered in one place. Returns one row per row
    of ``documents``: ``doc_id``, ``keep_id`` (the smallest id of its group, or
    what ``keep`` picks), ``group_size``, ``kept`` and ``text_sha256``. Letter
    case of A-Z does not count; a null text equals an empty one. Rows repeated
    with the same id count one by one and are kept or dropped together. Other
    columns are ignored.
    """
    normal = ascii_lower(F.col("text"))
    rows = documents.select("doc_id", normal.alias("content")).withColumn("hash", hashed(F.col("content")))
    groups = stored(
        rows.groupBy("hash", "content").agg(keep(F.col("doc_id")).alias("keep_id"), F.count("*").alias("group_size")).drop("content")
    )
    keys = rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    shared = groups.groupBy("hash").count().filter("count > 1").select("hash")
    if shared.isEmpty():
        found = keys.join(groups, "hash")
    else:
        # Different texts with one hash: those rows find their group by the text of the document that stays.
        clear = keys.join(groups.join(shared, "hash", "left_anti"), "hash")
        kept_texts = rows.withColumnRenamed("doc_id", "keep_id").distinct().join(groups.join(shared, "hash", "left_semi"), ["hash", "keep_id"])
        told_apart = rows.join(kept_texts, ["hash", "content"]).withColumn("text_sha256", F.sha2("content", 256))
        found = clear.unionByName(told_apart.drop("content"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
