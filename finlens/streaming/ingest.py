"""Structured Streaming ingest of price deliveries and journal entries.

Both jobs keep a table that is updated once per micro-batch, merge-on-read:
``foreachBatch`` aggregates the batch's rows to one partial row per key
(latest delivery and delivery count, or payment count and total) and writes
it to ``<table>/updates/batch_id=<n>/attempt=<id>``. A batch replayed
after a restart (the checkpoint makes Spark replay exactly the batches it
had not committed) writes a second attempt of the same rows; readers keep
one attempt per batch, so nothing is counted twice and nothing is deleted. The current table merges the partials per key
(the latest of the latest deliveries, the sum of the counts), so it does
not depend on the order or batching in which rows arrive, and no streaming
state grows with the keys. Only the journal de-duplication keeps state:
every transaction key seen, in RocksDB.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finlens.sources.schemas import feed_schema
from finlens.sources.versions import finished_folders

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_feed(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read feed ``name`` under ``root`` as a stream with its declared schema.

    A feed stored as one Parquet file is picked out of ``root`` with a glob
    filter; a feed stored as a folder of files is read as that folder, and
    new files dropped into it arrive as new batches.
    """
    reader = spark.readStream.schema(feed_schema(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpoints incrementally) unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_partials(table: str, partial):
    """A ``foreachBatch`` function writing ``partial(batch)`` as a new attempt of the batch's log folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.parquet(f"{table}/updates/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The update log of ``table`` with one complete attempt per batch (attempts of a batch hold the same rows).

    Spark marks an attempt with ``_SUCCESS`` once all its files are committed;
    one that was stopped before has no mark and is ignored.
    """
    base = f"{table}/updates"
    chosen: dict[str, str] = {}
    for folder in finished_folders(spark, f"{base}/batch_id=*/attempt=*"):
        batch, attempt = folder.split("/")[-2:]
        chosen[batch] = attempt
    paths = [f"{base}/{b}/{a}" for b, a in sorted(chosen.items())]
    return spark.read.option("basePath", base).parquet(*paths).drop("attempt")


def _start(stream: DataFrame, table: str, checkpoint: str, partial, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write_partials(table, partial)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------
# Prices

PRICE_KEY = ["company_key", "date_key"]


def price_partials(batch: DataFrame) -> DataFrame:
    """Per company and day in one batch: the latest delivery (created_at, then key) and the delivery count."""
    return batch.groupBy(*PRICE_KEY).agg(
        F.max(F.struct("created_at", "stock_price_key", "close_price")).alias("latest"),
        F.count(F.lit(1)).alias("deliveries"))


def start_price_ingest(prices: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the price ingest into ``table``; ``available_now`` processes what exists and stops."""
    return _start(prices, table, checkpoint, price_partials, available_now)


def current_prices(spark: SparkSession, table: str) -> DataFrame:
    """One row per company and day: the latest delivery over all batches and the number of deliveries."""
    merged = read_log(spark, table).groupBy(*PRICE_KEY).agg(
        F.max("latest").alias("latest"), F.sum("deliveries").alias("deliveries"))
    return merged.select(*PRICE_KEY, F.col("latest.stock_price_key").alias("stock_price_key"),
                         F.col("latest.close_price").alias("close_price"), "deliveries")


# --------------------------------------------------------------------------
# Journal


def start_journal_dedup(journal: DataFrame, clean_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write journal rows to ``clean_path``, dropping any row whose transaction_key was seen before.

    The file sink commits each batch atomically through its metadata log,
    so a restart neither loses nor repeats rows. Seen keys live in the
    state store for the life of the stream, so a copy is caught however
    late it comes.
    """
    writer = (journal.dropDuplicates(["transaction_key"]).writeStream.format("parquet")
              .option("path", clean_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PAYEE_DAY = ["vendor_id", "transaction_date"]


def payee_partials(batch: DataFrame) -> DataFrame:
    """Per payee (NULL is a payee) and date in one batch: unreversed payment count and total."""
    return (batch.filter((F.col("transaction_type") == "PAYMENT") & (F.col("is_reversed") == F.lit(False)))
            .groupBy(*PAYEE_DAY)
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("payment_total")))


def start_payee_totals(clean: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(clean, table, checkpoint, payee_partials, available_now)


def current_payee_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, table).groupBy(*PAYEE_DAY).agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("payment_total").cast("decimal(30,4)").alias("payment_total"))
