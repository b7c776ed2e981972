"""Lazy access to the feeds of one warehouse folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from finlens.sources.tables import read_feed


class Feeds:
    """Feeds under ``root``, each read on first use with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    @cached_property
    def industries(self) -> DataFrame:
        return self.read("industries")

    @cached_property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @cached_property
    def income(self) -> DataFrame:
        return self.read("income_statements")

    @cached_property
    def balance(self) -> DataFrame:
        return self.read("balance_sheets")

    @cached_property
    def cash(self) -> DataFrame:
        return self.read("cash_flows")

    @cached_property
    def prices(self) -> DataFrame:
        return self.read("stock_prices")

    @cached_property
    def borrowers(self) -> DataFrame:
        return self.read("borrowers")

    @cached_property
    def facilities(self) -> DataFrame:
        return self.read("loan_facilities")

    @cached_property
    def journal(self) -> DataFrame:
        return self.read("journal_entries")

    @cached_property
    def actuals(self) -> DataFrame:
        return self.read("gl_actuals")

    @cached_property
    def budgets(self) -> DataFrame:
        return self.read("budget_plans")

    @cached_property
    def esg(self) -> DataFrame:
        return self.read("esg_reports")
