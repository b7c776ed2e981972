"""ESG jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.operators import esg as eg
from finlens.plans.feeds import Feeds


def esg_intensity(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return eg.esg_intensity(f.esg, f.income, f.companies)


def esg_scores(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return eg.esg_scores(f.esg, f.income, f.companies)
