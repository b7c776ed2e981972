"""Cross-domain report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.operators import reports as rp
from finlens.plans.feeds import Feeds


def enterprise_360(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return rp.enterprise_360(f.income, f.balance, f.cash, f.companies, f.esg, f.facilities, f.borrowers)


def company_360(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return rp.company_360(f.income, f.balance, f.cash, f.companies, f.prices, f.facilities, f.borrowers, f.journal,
                          f.esg, f.read("portfolio_holdings"))


def monthly_close_pack(spark: SparkSession, root: str, year: int = 2025, month: int = 12) -> DataFrame:
    f = Feeds(spark, root)
    return rp.monthly_close_pack(f.actuals, f.budgets, f.income, f.balance, f.cash, f.companies, f.facilities,
                                 f.borrowers, year, month)


def role_masked_table(spark: SparkSession, root: str, role: rp.Role = rp.CREDIT_OFFICER) -> DataFrame:
    """The borrower table as a credit officer may see it (names masked)."""
    return rp.role_masked_table(Feeds(spark, root).borrowers, "credit", role)
