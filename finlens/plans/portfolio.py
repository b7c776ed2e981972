"""Jobs over the portfolio holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.operators import portfolio as pf
from finlens.plans.feeds import Feeds


def time_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    return pf.time_weighted_return(Feeds(spark, root).read("portfolio_holdings"))


def portfolio_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return pf.portfolio_value_at_risk(f.read("portfolio_holdings"), f.prices, f.companies)
