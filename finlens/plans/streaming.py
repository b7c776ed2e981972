"""Streaming ingest jobs, run over everything available and then stopped."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from finlens.session import output_root
from finlens.streaming import ingest


def _source_folder(spark: SparkSession, job: str, root: str) -> str:
    """Progress and tables of one job for one source folder."""
    return f"{output_root(spark)}/{job}/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def streaming_price_ingest(spark: SparkSession, root: str, out: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the price feed as a stream; returns the latest price per company and day.

    The table and checkpoint live under ``out``; running again continues
    from the checkpoint, so rows already ingested are not counted twice.
    """
    out = out or _source_folder(spark, "streaming_price_ingest", root)
    query = ingest.start_price_ingest(ingest.stream_feed(spark, root, "stock_prices", files_per_trigger),
                                      f"{out}/latest_prices", f"{out}/_checkpoint")
    query.awaitTermination()
    return ingest.current_prices(spark, f"{out}/latest_prices")


def streaming_journal_ingest(spark: SparkSession, root: str, out: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the journal as a stream: deduplicated rows, then per-payee daily payment totals."""
    out = out or _source_folder(spark, "streaming_journal_ingest", root)
    ingest.use_rocksdb_state(spark)
    dedup = ingest.start_journal_dedup(ingest.stream_feed(spark, root, "journal_entries", files_per_trigger),
                                       f"{out}/journal_clean", f"{out}/_checkpoint_dedup")
    dedup.awaitTermination()
    clean = spark.readStream.schema(spark.read.parquet(f"{out}/journal_clean").schema).parquet(f"{out}/journal_clean")
    totals = ingest.start_payee_totals(clean, f"{out}/payee_daily", f"{out}/_checkpoint_totals")
    totals.awaitTermination()
    return ingest.current_payee_totals(spark, f"{out}/payee_daily")
