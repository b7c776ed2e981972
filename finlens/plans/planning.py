"""Jobs over the ledger actuals and budget plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.operators import planning as pl
from finlens.plans.feeds import Feeds
from finlens.session import output_root
from finlens.sources.versions import write_version


def actuals_close_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly close: write the closed actuals table (final rows supersede preliminary ones).

    The table is rebuilt from the whole feed as a new version, so loading the
    same feed again, or after a stop, yields the same current table.
    """
    out = out or f"{output_root(spark)}/actuals_close_load/closed_actuals"
    return spark.read.parquet(write_version(pl.closed_actuals(Feeds(spark, root).actuals), out))


def budget_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return pl.budget_unpivot(Feeds(spark, root).budgets)


def budget_variance(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return pl.budget_variance(f.actuals, f.budgets)


def monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return pl.monthly_pnl(f.actuals, f.budgets)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return pl.forecast_accuracy(pl.monthly_pnl(f.actuals, f.budgets))


def monthly_actuals_pivot(spark: SparkSession, root: str) -> DataFrame:
    return pl.monthly_actuals_pivot(Feeds(spark, root).actuals)
