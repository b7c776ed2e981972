"""Streaming ingest: the result does not depend on arrival order, batching or restarts."""

from __future__ import annotations

import os

from oracle import duck_result, mismatches
from pyspark.sql import functions as F

from finlens.plans import streaming
from finlens.streaming import ingest, ingest_sql


def _split_feed(spark, data_root, name, folder, parts):
    """Write the feed as ``parts`` files in a shuffled row order under ``folder/<name>.parquet/``."""
    df = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    shuffled = df.orderBy(F.xxhash64(df.columns[0]))
    shuffled.repartitionByRange(parts, F.xxhash64(df.columns[0])).write.parquet(f"{folder}/{name}.parquet")


def test_price_ingest_is_order_and_batch_independent(spark, data_root, tmp_path):
    feed = str(tmp_path / "feed")
    _split_feed(spark, data_root, "stock_prices", feed, 6)
    got = streaming.streaming_price_ingest(spark, feed, out=str(tmp_path / "out"), files_per_trigger=1).toPandas()
    expected = duck_result(ingest_sql.STREAMING_PRICE_INGEST, f"{data_root}/sf0.01")
    assert mismatches(got, expected, key=["company_key", "date_key"]) == []


def test_journal_ingest_survives_restart_without_double_counting(spark, data_root, tmp_path):
    feed = str(tmp_path / "feed")
    _split_feed(spark, data_root, "journal_entries", feed, 5)
    out = str(tmp_path / "out")
    streaming.streaming_journal_ingest(spark, feed, out=out, files_per_trigger=2)
    # A second run resumes from the saved progress: nothing new arrives, nothing is counted twice.
    again = streaming.streaming_journal_ingest(spark, feed, out=out, files_per_trigger=2).toPandas()
    expected = duck_result(ingest_sql.STREAMING_JOURNAL_INGEST, f"{data_root}/sf0.01")
    assert mismatches(again, expected, key=["vendor_id", "transaction_date"]) == []
    clean = spark.read.parquet(os.path.join(out, "journal_clean"))
    assert clean.count() == clean.select("transaction_key").distinct().count()


def test_unfinished_attempt_is_ignored(spark, tmp_path):
    table = str(tmp_path / "prices")
    whole = spark.range(10).selectExpr("id AS company_key", "1 AS date_key")
    whole.write.parquet(f"{table}/updates/batch_id=0/attempt=a")
    whole.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/updates/batch_id=0/attempt=z")
    assert ingest.read_log(spark, table).count() == 10
