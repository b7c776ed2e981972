"""Cross-domain reports: one row per company-year (or company and cost centre).

Every domain is aggregated to the company grain *before* it is joined to
the scorecard, so each join is one-to-one on company keys and no domain's
raw rows (prices, ledger, loans) are multiplied by the scorecard's years.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.functions import dbl, ratio, rnd
from finlens.operators import credit as cr
from finlens.operators import esg as eg
from finlens.operators import fraud as fr
from finlens.operators import market as mk
from finlens.operators import planning as pl
from finlens.operators import portfolio as pf
from finlens.operators import scorecards as sc
from finlens.operators import statements as st
from finlens.operators.companies import company_versions, current_companies, latest_per_key, normalise_name
from finlens.operators.names import substring_matches


def _credit_by_borrower(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per borrower: facility count, outstanding and expected loss (stored PD and LGD)."""
    el = F.when(F.col("pd_pct").isNotNull() & F.col("lgd_pct").isNotNull(), cr.expected_loss())
    return (cr.loan_book(facilities, borrowers)
            .groupBy("borrower_key")
            .agg(F.count(F.lit(1)).alias("facility_count"),
                 F.sum("outstanding_balance").cast("decimal(30,4)").alias("total_outstanding"),
                 F.sum(el).alias("total_expected_loss")))


def _total_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("company_id").agg(
        F.sum("facility_count").cast("bigint").alias("facility_count"),
        F.sum("total_outstanding").cast("decimal(30,4)").alias("total_outstanding"),
        F.sum("total_expected_loss").alias("total_expected_loss"))


def credit_by_equal_name(companies: DataFrame, facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Credit totals per company over borrowers whose normalised name equals its current name."""
    names = current_companies(companies).select("company_id", normalise_name("company_name").alias("_name"))
    b = borrowers.select("borrower_key", normalise_name("borrower_name").alias("_name"))
    per_borrower = _credit_by_borrower(facilities, borrowers).join(b, "borrower_key")
    return _total_matches(names.join(per_borrower, "_name"))


def credit_by_name_substring(companies: DataFrame, facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Credit totals per company over borrowers whose normalised name contains its current name."""
    names = current_companies(companies).select("company_id", normalise_name("company_name").alias("_company"))
    b = borrowers.select("borrower_key", normalise_name("borrower_name").alias("_borrower"))
    pairs = substring_matches(names, "_company", b, "_borrower").select("company_id", "borrower_key")
    return _total_matches(pairs.join(_credit_by_borrower(facilities, borrowers), "borrower_key"))


def enterprise_360(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame, esg: DataFrame,
                   facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Scorecard per company-year with same-year emissions and credit of the equally named borrower."""
    score = sc.executive_scorecard(income, balance, cash, companies).select(*st.CY, "performance_band")
    emissions = eg.esg_intensity(esg, income, companies).select(
        "company_id", F.col("report_year").alias("fiscal_year"), "total_emissions")
    credit = credit_by_equal_name(companies, facilities, borrowers)
    return (score.join(emissions, st.CY, "left").join(credit, "company_id", "left")
            .select(*st.CY, "performance_band", "total_emissions",
                    F.coalesce("facility_count", F.lit(0)).cast("bigint").alias("facility_count"),
                    "total_outstanding", "total_expected_loss"))


def latest_market_data(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company_id: the latest trading day's close and market cap."""
    p = (mk.latest_prices(prices, companies).select("company_key", "trade_date", "close_price", "market_cap_m")
         .join(company_versions(companies), "company_key"))
    return latest_per_key(p, ["company_id"], [F.col("trade_date").desc(), F.col("company_key").desc()]).select(
        "company_id", F.col("trade_date").alias("price_date"), F.col("close_price").alias("latest_close"),
        F.col("market_cap_m").alias("latest_market_cap_m"))


def fraud_signals(journal: DataFrame, companies: DataFrame, min_score: int = 20) -> DataFrame:
    """Per company_id: count and maximum of expense anomaly scores of at least ``min_score``."""
    keys = fr.unique_entries(journal.select("transaction_key", "company_key"))
    scored = fr.expense_anomalies(journal).filter(F.col("anomaly_score") >= min_score)
    return (scored.join(keys, "transaction_key").join(company_versions(companies), "company_key")
            .groupBy("company_id").agg(F.count(F.lit(1)).alias("fraud_flags"),
                                       F.max("anomaly_score").alias("max_fraud_score")))


def holdings_by_company(holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company_id: value held across portfolios on each portfolio's last day, and mean return on cost."""
    return pf.last_day_positions(holdings).join(company_versions(companies), "company_key").groupBy("company_id").agg(
        F.sum("market_value").alias("holdings_value"), F.avg("return_pct").alias("avg_position_return_pct"))


def company_360(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame, prices: DataFrame,
                facilities: DataFrame, borrowers: DataFrame, journal: DataFrame, esg: DataFrame,
                holdings: DataFrame) -> DataFrame:
    """Every scorecard year with market, holdings, credit, fraud and ESG context.

    Credit covers every borrower whose normalised name contains the
    company's current name, totalled per company (several borrowers add
    up). ESG is taken from the latest report year in the whole table,
    holdings from each portfolio's last day.
    """
    score = sc.executive_scorecard(income, balance, cash, companies)
    ticker = current_companies(companies).select("company_id", "ticker_symbol", "company_name")
    esg_rows = eg.esg_reports_by_company(esg, companies)
    latest_year = esg_rows.agg(F.max("report_year").alias("report_year"))
    esg_latest = eg.esg_scores(esg, income, companies).join(latest_year, "report_year").select(
        "company_id", F.col("report_year").alias("esg_year"), "composite_score", "esg_rating")
    return (score.join(ticker, "company_id", "left")
            .join(latest_market_data(prices, companies), "company_id", "left")
            .join(credit_by_name_substring(companies, facilities, borrowers), "company_id", "left")
            .join(fraud_signals(journal, companies), "company_id", "left")
            .join(esg_latest, "company_id", "left")
            .join(holdings_by_company(holdings, companies), "company_id", "left")
            .select(*st.CY, "ticker_symbol", "company_name", "green_count", "performance_band", "price_date", "latest_close",
                    "latest_market_cap_m",
                    F.coalesce("facility_count", F.lit(0)).cast("bigint").alias("facility_count"), "total_outstanding",
                    "total_expected_loss", F.coalesce("fraud_flags", F.lit(0)).cast("bigint").alias("fraud_flags"),
                    "max_fraud_score", "esg_year", "composite_score", "esg_rating", "holdings_value", "avg_position_return_pct"))


def monthly_close_pack(actuals: DataFrame, budgets: DataFrame, income: DataFrame, balance: DataFrame,
                       cash: DataFrame, companies: DataFrame, facilities: DataFrame, borrowers: DataFrame,
                       year: int, month: int) -> DataFrame:
    """Month-end pack per company and cost centre for one fiscal month.

    The month's revenue against budget (from the monthly P&L), the
    company's latest balance sheet and latest ratios, and the credit
    exposure of borrowers whose name contains the company's name.
    """
    pnl = pl.monthly_pnl(actuals, budgets).filter((F.col("fiscal_year") == year) & (F.col("fiscal_month") == month))
    month = pnl.join(company_versions(companies), "company_key").select(
        "company_id", "company_key", "cost_center_code", "fiscal_year", "fiscal_month", "actual_revenue",
        "budget_revenue", "revenue_variance",
        rnd(ratio(100 * dbl("revenue_variance"), "budget_revenue"), 1).alias("variance_pct"), "ebit")
    bal = latest_per_key(st.annual_base(balance, companies, "balance"), ["company_id"],
                         [F.col("fiscal_year").desc()]).select(
        "company_id", F.col("fiscal_year").alias("balance_year"), "total_assets", "total_liabilities",
        "total_equity", "cash_equivalents")
    trends = st.with_trends(st.ratio_frame(income, balance, cash, companies))
    ratios = latest_per_key(trends, ["company_id"], [F.col("fiscal_year").desc()]).select(
        "company_id", F.col("fiscal_year").alias("ratio_year"), "net_margin_pct", "roe_pct", "current_ratio",
        "net_debt_to_ebitda", "revenue_growth_pct")
    credit = credit_by_name_substring(companies, facilities, borrowers)
    return (month.join(bal, "company_id", "left").join(ratios, "company_id", "left")
            .join(credit, "company_id", "left")
            .withColumn("facility_count", F.coalesce("facility_count", F.lit(0)).cast("bigint")))


# --------------------------------------------------------------------------
# Role-based extracts

# Columns of the feeds that name a person or a business partner.
PERSONAL_COLUMNS = frozenset({"borrower_name", "vendor_name", "created_by", "approved_by"})


@dataclass(frozen=True)
class Role:
    """The subject areas a role may read, and whether it sees who is behind the rows."""

    subjects: frozenset[str]
    sees_names: bool = False


CREDIT_OFFICER = Role(frozenset({"credit"}))


def role_masked_table(df: DataFrame, subject: str, role: Role,
                      personal_columns: Collection[str] = PERSONAL_COLUMNS) -> DataFrame:
    """Rows of ``df`` as ``role`` may see them: none outside its subjects, personal columns null unless it sees names.

    A way to produce extracts for a role, not a security boundary.
    """
    if subject not in role.subjects:
        return df.limit(0)
    if role.sees_names:
        return df
    hidden = {f.name: F.lit(None).cast(f.dataType) for f in df.schema if f.name in personal_columns}
    return df.withColumns(hidden) if hidden else df
