"""Jobs over the daily price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators import market as mk
from finlens.operators import valuation
from finlens.plans.feeds import Feeds
from finlens.session import output_root
from finlens.sources.months import month_checksums, month_of, read_manifest, read_months, replace_months


PRICE_FACT_SCHEMA = (
    "company_key bigint, trade_date date, stock_price_key bigint, close_price decimal(14,4), adj_close_price decimal(14,4), replaced bigint"
)


def price_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily price load: latest delivery per company and day into the price fact.

    Rows for unknown companies go to a reject table. Both tables are kept by
    month (see ``finlens.sources.months``): a correction rewrites its month
    alone, a rerun over the same feed nothing, and a stopped load leaves the
    tables as they were.
    """
    f = Feeds(spark, root)
    table = f"{out or f'{output_root(spark)}/price_load'}/prices"
    known = f.companies.select("company_key", F.lit(True).alias("known")).distinct()
    used = ["company_key", "date_key", "stock_price_key", "created_at", "close_price", "adj_close_price"]
    checksums = month_checksums(f.prices.select(*used).join(known, "company_key", "left"), [*used, "known"])
    loaded = read_manifest(spark, table)
    changed = [month for month, checksum in checksums.items() if month not in loaded or loaded[month][0] != checksum]
    if changed or loaded.keys() != checksums.keys():
        bounds = (min(changed, default=0) * 100, max(changed, default=0) * 100 + 99)
        rows = f.prices.filter(F.col("date_key").between(*bounds)).filter(month_of("date_key").isin(changed))
        fact = mk.price_fact(rows, f.companies)
        _, rejects = mk.known_company(rows, f.companies)
        replace_months(spark, table, {
            "fact": fact.withColumn("month", F.year("trade_date") * 100 + F.month("trade_date")),
            "rejects": rejects.withColumn("month", month_of("date_key"))}, checksums, changed)
    return read_months(spark, table, "fact", PRICE_FACT_SCHEMA)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return mk.technical_indicators(f.prices, f.companies)


def momentum_rsi(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return mk.momentum_rsi(f.prices, f.companies)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return mk.correlation_matrix(f.prices, f.companies)


def compound_growth(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return mk.compound_growth(f.prices, f.companies)


def stock_returns(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return mk.stock_returns(f.prices, f.companies)


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return valuation.valuation_history(f.prices, f.income, f.balance, f.companies)
