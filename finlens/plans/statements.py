"""Jobs over the financial statements: ratios, trends, rankings, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.operators import scorecards as sc
from finlens.operators import statements as st
from finlens.plans.feeds import Feeds


def statement_measures(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.statement_measures(f.income, f.balance, f.cash, f.companies)


def financial_summary(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.financial_summary(f.income, f.balance, f.cash, f.companies, f.industries)


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.financial_ratios(f.income, f.balance, f.cash, f.companies)


def financial_trends(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.financial_trends(f.income, f.balance, f.cash, f.companies)


def ranking_engine(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.ranking_engine(f.income, f.balance, f.cash, f.companies)


def dupont_roe(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.dupont_roe(f.income, f.balance, f.companies)


def roic_vs_wacc(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.roic_vs_wacc(f.income, f.balance, f.companies)


def working_capital(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.working_capital(f.income, f.balance, f.companies)


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.revenue_trend(f.income, f.companies)


def consistent_growers(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.consistent_growers(f.income, f.companies)


def margin_improvers(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.margin_improvers(f.income, f.companies)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.revenue_bridge(f.income, f.companies)


def metric_pivot(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.metric_pivot(f.income, f.companies)


def top_years(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.top_years(f.income, f.companies)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.iqr_outliers(f.income, f.companies)


def revenue_growth_index(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return st.revenue_growth_index(f.income, f.companies)


def executive_scorecard(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return sc.executive_scorecard(f.income, f.balance, f.cash, f.companies)


def kpi_traffic_lights(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return sc.kpi_traffic_lights(f.income, f.balance, f.cash, f.companies)


def sensitivity_grid(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return sc.sensitivity_grid(f.income, f.balance, f.companies)


def stress_test(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return sc.stress_test(f.income, f.balance, f.cash, f.companies)


def dcf_matrix(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return sc.dcf_matrix(f.cash, f.companies)
