"""Readers for the warehouse feeds stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.sources.schemas import feed_schema


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``root`` with its declared schema.

    The scan is lazy; Catalyst prunes it to the columns a plan uses and pushes
    filters down to the Parquet row groups.
    """
    return spark.read.schema(feed_schema(name)).parquet(feed_path(root, name))
