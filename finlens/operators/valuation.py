"""Valuation multiples on every trading day, from the statements that were public on that day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import dbl, nz
from finlens.operators.companies import company_versions
from finlens.operators.market import latest_prices


def _published(statements: DataFrame, versions: DataFrame, key: str, figures: dict[str, Column], name: str) -> DataFrame:
    """Annual statements as events of their filing day: which counts more first, then the figures."""
    rows = statements.filter("period_type = 'ANNUAL' AND filing_date IS NOT NULL").join(versions, "company_key")
    figures = [column.alias(figure) for figure, column in figures.items()]
    return rows.select("company_id", F.col("filing_date").alias("day"), F.struct("fiscal_year", "filing_date", key, *figures).alias(name))


def valuation_history(prices: DataFrame, income: DataFrame, balance: DataFrame, companies: DataFrame) -> DataFrame:
    """Price to earnings, sales and book value, and enterprise value to EBITDA, per company and trading day.

    A statement counts from its filing day on. Of those public, the latest
    fiscal year counts, then its latest filing; income and balance are chosen
    apart. So later filings and restatements change no earlier day. A
    multiple is null without a market value, a statement it needs, or a
    divisor above 0.

    Prices and filings of a company are one series by date, in which the best
    statement so far is a running maximum: one pass instead of a join over
    date ranges.
    """
    versions = company_versions(companies)
    earnings = _published(income, versions, "income_stmt_key", {
        "net_income": dbl("net_income"), "revenue": dbl("total_revenue"),
        "ebitda": dbl(nz("operating_income") + nz("depreciation_amortization"))}, "income")
    assets = _published(balance, versions, "balance_sheet_key", {
        "equity": dbl("total_equity"),
        "net_debt": dbl(nz("short_term_debt") + nz("long_term_debt") - nz("cash_equivalents") - nz("short_term_investments"))}, "balance")
    traded = latest_prices(prices, companies).join(versions, "company_key").select(
        "company_id", F.col("trade_date").alias("day"), "company_key", dbl("market_cap_m").alias("cap"))
    series = traded.unionByName(earnings, allowMissingColumns=True).unionByName(assets, allowMissingColumns=True)
    # Rows of the same day are peers, so a filing counts on its own day.
    so_far = Window.partitionBy("company_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = series.withColumns({name: F.max(name).over(so_far) for name in ("income", "balance")}).filter("company_key IS NOT NULL")

    def multiple(value: Column, divisor: str) -> Column:
        return F.when(F.col(divisor) > 0, value / F.col(divisor))

    return known.select(
        "company_key", F.col("day").alias("trade_date"), F.col("income.fiscal_year").alias("statement_year"),
        multiple(F.col("cap"), "income.net_income").alias("price_earnings"), multiple(F.col("cap"), "income.revenue").alias("price_sales"),
        multiple(F.col("cap"), "balance.equity").alias("price_book"),
        multiple(F.col("cap") + F.col("balance.net_debt"), "income.ebitda").alias("ev_to_ebitda"))
