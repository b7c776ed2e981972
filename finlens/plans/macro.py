"""Macro indicator and exchange-rate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators import macro
from finlens.operators.companies import latest_per_key
from finlens.plans.feeds import Feeds


def _codes(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.upper(F.trim(name)) for name in names})


def fx_trends(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-rate trends per currency pair and day, on the latest non-zero delivery of each day."""
    return macro.fx_trends(macro.daily_rates(Feeds(spark, root).read("fx_rates")))


def economic_context(spark: SparkSession, root: str) -> DataFrame:
    """Change, rolling mean and regime of each macro series, on the latest revision of each date."""
    series = ["country_code", "indicator_code"]
    observed = _codes(Feeds(spark, root).read("economic_indicators"), *series)
    latest = latest_per_key(observed, [*series, "date_key"], [F.col("created_at").desc(), F.col("econ_key").desc()])
    dated = latest.select(*series, F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("obs_date"), "indicator_value")
    return macro.economic_context(dated)
