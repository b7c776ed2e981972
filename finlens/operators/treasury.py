"""Treasury: liquidity against debt maturities and covenants, cash positions in US dollars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.functions import nz, ratio, rnd
from finlens.operators.companies import company_versions, latest_per_key
from finlens.operators.statements import annual_base

# Liquidity status by cash over short-term debt, after covenant breaches.
CRITICAL_CASH_COVER = 0.5
TIGHT_CASH_COVER = 1.0


def liquidity_dashboard(debt: DataFrame, balance: DataFrame, income: DataFrame, companies: DataFrame,
                        as_of: str | dt.date) -> DataFrame:
    """Per company: active debt totals, maturities and breaches with the latest balance sheet.

    ``debt`` has company_key, facility_id, limit_amount, drawn_amount,
    maturity_date, is_active and covenant_breach, in the statements' units.
    Debt due within 365 days of ``as_of`` includes overdue debt. The
    balance sheet and EBITDA are those of the company's latest balance
    sheet year. Status: COVENANT BREACH, then CRITICAL below 0.5 and TIGHT
    below 1 of cash over short-term debt, else ADEQUATE.
    """
    day = F.lit(str(as_of)).cast("date")
    active = debt.filter(F.col("is_active")).join(company_versions(companies), "company_key")
    due_soon = F.col("maturity_date") <= F.date_add(day, 365)
    d = active.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("limit_amount").alias("total_limit"), F.sum("drawn_amount").alias("total_drawn"),
        F.sum(F.col("limit_amount") - F.col("drawn_amount")).alias("undrawn"),
        F.sum(F.when(due_soon, F.col("drawn_amount")).otherwise(0)).alias("due_within_year"),
        F.sum(F.when(~due_soon, F.col("drawn_amount")).otherwise(0)).alias("due_later"),
        F.min("maturity_date").alias("nearest_maturity"),
        F.count_if(F.coalesce(F.col("covenant_breach"), F.lit(False))).alias("covenant_breaches"))
    bal = latest_per_key(annual_base(balance, companies, "balance"), ["company_id"], [F.col("fiscal_year").desc()])
    inc = annual_base(income, companies, "income").select(
        "company_id", "fiscal_year", (nz("operating_income") + nz("depreciation_amortization")).alias("ebitda"))
    b = bal.join(inc, ["company_id", "fiscal_year"], "left").select(
        "company_id", F.col("fiscal_year").alias("balance_year"),
        (nz("cash_equivalents") + nz("short_term_investments")).alias("liquid_assets"),
        nz("short_term_debt").alias("short_term_debt"),
        (nz("short_term_debt") + nz("long_term_debt") - nz("cash_equivalents") - nz("short_term_investments"))
        .alias("net_debt"), "ebitda")
    j = d.join(b, "company_id", "left")
    cash_cover = ratio("liquid_assets", "short_term_debt")
    status = (F.when(F.col("covenant_breaches") > 0, "COVENANT BREACH")
              .when(cash_cover < CRITICAL_CASH_COVER, "CRITICAL")
              .when(cash_cover < TIGHT_CASH_COVER, "TIGHT")
              .otherwise("ADEQUATE"))
    return j.select(
        "company_id", "facilities", "total_limit", "total_drawn", "undrawn", "due_within_year", "due_later",
        "nearest_maturity", "covenant_breaches", "balance_year", "liquid_assets",
        (F.col("liquid_assets") + nz("undrawn")).alias("liquidity_headroom"),
        rnd(ratio("net_debt", "ebitda"), 2).alias("net_debt_to_ebitda"),
        rnd(cash_cover, 2).alias("cash_to_st_debt"), status.alias("liquidity_status"))


def cash_positions_usd(positions: DataFrame) -> DataFrame:
    """Each account's daily closing balance in US dollars at the row's rate; null for another currency without a rate."""
    return positions.withColumn(
        "closing_balance_usd",
        (F.col("closing_balance") * F.coalesce(F.col("fx_rate_to_usd"), F.when(F.upper(F.trim("currency")) == "USD", F.lit(1)))).cast("decimal(30,4)"))
