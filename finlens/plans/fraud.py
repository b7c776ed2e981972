"""Jobs over the payment journal, including the nightly forensic run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators import fraud as fr
from finlens.plans.feeds import Feeds
from finlens.session import output_root
from finlens.sources.versions import write_version


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return fr.duplicate_payments(Feeds(spark, root).journal)


def expense_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return fr.expense_anomalies(Feeds(spark, root).journal)


def vendor_risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    journal = Feeds(spark, root).journal
    return fr.vendor_risk_scorecard(fr.duplicate_payments(journal), fr.expense_anomalies(journal), journal)


def split_payments(spark: SparkSession, root: str) -> DataFrame:
    return fr.split_payments(Feeds(spark, root).journal)


def benford_first_digit(spark: SparkSession, root: str) -> DataFrame:
    return fr.benford_first_digit(Feeds(spark, root).journal)


LEDGER_COLUMNS = [
    "transaction_key", "transaction_id", "company_key", "transaction_date", "transaction_type", "debit_account",
    "amount", "currency", "vendor_id", "vendor_name", "created_by", "approved_by", "is_system_generated",
    "is_reversed",
]


def ledger_fraud_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly forensic job: duplicate payments, expense anomalies and payee scorecard.

    The journal is scanned once: its needed columns are persisted (memory,
    spilling to disk; lost blocks are recomputed from the scan) and the
    duplicate and anomaly tables are written from that copy at the same time. The scorecard is built from the two
    written tables. Each table is written as a new version, so a rerun
    replaces the previous night's output without deleting it. Returns one row per table with its row count and
    the number of CRITICAL rows.
    """
    out = out or f"{output_root(spark)}/ledger_fraud_run"
    journal = Feeds(spark, root).journal.select(*LEDGER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    # Spark takes these rows wherever duplicate_payments works out the payments of this journal, which it does three times.
    payments = fr.unique_payments(journal).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        payments.count()  # fills both copies before parallel jobs need them, which would each start to read the journal
        with ThreadPoolExecutor(max_workers=2) as pool:
            dups_write = pool.submit(write_version, fr.duplicate_payments(journal), f"{out}/duplicate_payments")
            anomalies_write = pool.submit(write_version, fr.expense_anomalies(journal), f"{out}/expense_anomalies")
            paths = {"duplicate_payments": dups_write.result(), "expense_anomalies": anomalies_write.result()}
        dups = spark.read.parquet(paths["duplicate_payments"])
        anomalies = spark.read.parquet(paths["expense_anomalies"])
        paths["vendor_risk_scorecard"] = write_version(fr.vendor_risk_scorecard(dups, anomalies, journal),
                                                       f"{out}/vendor_risk_scorecard")
    finally:
        payments.unpersist()
        journal.unpersist()

    def summary(name: str, level_col: str) -> DataFrame:
        return spark.read.parquet(paths[name]).agg(
            F.lit(name).alias("output_table"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(level_col) == "CRITICAL").alias("critical_count"))

    return (summary("duplicate_payments", "risk_level")
            .unionByName(summary("expense_anomalies", "risk_level"))
            .unionByName(summary("vendor_risk_scorecard", "risk_tier")))
