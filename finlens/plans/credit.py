"""Jobs over the loan book."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators import credit as cr
from finlens.operators import credit_models as cm
from finlens.plans.feeds import Feeds
from finlens.session import output_root
from finlens.sources.versions import write_version


def credit_risk_dashboard(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cr.credit_risk_dashboard(f.facilities, f.borrowers)


def credit_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cr.credit_risk_summary(f.facilities, f.borrowers)


def expected_loss_rollup(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cr.expected_loss_rollup(f.facilities, f.borrowers)


def amortisation_schedules(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cr.amortisation_schedules(f.facilities)


def loan_provisions(spark: SparkSession, root: str, as_of: str | dt.date = "2026-01-01") -> DataFrame:
    f = Feeds(spark, root)
    return cm.loan_provisions(f.facilities, f.borrowers, as_of)


def economic_capital(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cm.economic_capital(f.facilities, f.borrowers)


def pd_model_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly scoring: writes the scored loan book as a new version and appends the run to a log."""
    f = Feeds(spark, root)
    out = out or f"{output_root(spark)}/pd_model_run"
    scores = spark.read.parquet(write_version(cm.default_scores(f.facilities, f.borrowers), f"{out}/scores"))
    scores.agg(
        F.lit(uuid.uuid4().hex).alias("run_id"), F.current_timestamp().alias("run_time"), F.count("*").alias("facilities"),
        F.count_if("in_default").alias("defaults"), F.avg("model_pd_pct").alias("mean_pd_pct"),
        F.sum("model_expected_loss").alias("expected_loss")).coalesce(1).write.mode("append").parquet(f"{out}/run_log")
    return scores
