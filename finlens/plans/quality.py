"""Data-quality jobs over a warehouse folder."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators import quality as qa
from finlens.plans.feeds import Feeds
from finlens.session import output_root
from finlens.sources.schemas import FEEDS

RULE_TABLES = ["income_statements", "balance_sheets", "stock_prices", "companies", "gl_actuals", "loan_facilities",
               "esg_reports"]
FRESHNESS_TABLES = ["companies", "income_statements", "balance_sheets", "cash_flows", "stock_prices", "borrowers",
                    "loan_facilities", "journal_entries", "gl_actuals", "budget_plans", "esg_reports"]


def warehouse_validation(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return qa.warehouse_validation(f.balance, f.income, f.companies, f.facilities)


def run_rules(tables: Mapping[str, DataFrame], rules: Sequence[qa.Rule], as_of: str | dt.date, out: str) -> DataFrame:
    """Run rules and append their results, stamped with the run time, to the table at ``out``; returns this run's.

    All rules run together. If that fails on some value, each runs on its
    own, and only those that fail again are reported as ERROR.
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex

    def append(results: DataFrame) -> None:
        (results.withColumns({"run_id": F.lit(run_id), "as_of": F.lit(str(as_of)).cast("date"),
                              "run_time": F.current_timestamp().cast("timestamp_ntz")})
         .coalesce(1).write.mode("append").parquet(out))

    try:
        append(qa.dq_rule_run(tables, rules))
    except PySparkException:
        for rule in rules:
            if not rule.active:
                continue
            try:
                append(qa.dq_rule_run(tables, [rule]))
            except PySparkException:
                append(spark.createDataFrame([(rule.name, -1, "ERROR")], qa.RULE_RESULT_SCHEMA))
    return (spark.read.parquet(out).filter(F.col("run_id") == run_id)
            .select("rule_name", "violations", "status"))


def dq_rule_run(spark: SparkSession, root: str, as_of: str | dt.date = "2026-01-01",
                out: str | None = None) -> DataFrame:
    """Run the default rules over the feeds and append the results to a results table."""
    f = Feeds(spark, root)
    out = out or f"{output_root(spark)}/dq_rule_run/results"
    return run_rules({t: f.read(t) for t in RULE_TABLES}, qa.default_rules(as_of), as_of, out)


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return qa.table_freshness({t: f.read(t) for t in FRESHNESS_TABLES}, {"companies": "updated_at"})


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return qa.constraint_check({t: f.read(t) for t in FEEDS})
