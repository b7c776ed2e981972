"""Financial statement analytics at company-year grain.

All operators start from the annual statement *bases*: one row per
``company_id`` and ``fiscal_year`` per statement, where exact re-deliveries
count once, a restatement (later ``filing_date``, then higher key) replaces
the original, and the row's ``company_key`` is resolved through any version
of the company dimension. Rows whose key matches no company drop out.

Plan shape: statements are hash-partitioned on ``company_id`` once. The
(company, year) de-duplication, the folding of several statements into one
company-year row (an aggregate, not a join) and the company-history windows
all run on that partitioning; sector-year ranks add one shuffle on
(sector, year). All grains here are company-years, so no window ever holds
raw ledger or price rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import dbl, nz, nz_sql, ratio, ratio_sql, rnd, rnd_sql
from finlens.operators.companies import company_versions, current_companies, latest_per_key

STATEMENT_KEYS = {
    "income": "income_stmt_key",
    "balance": "balance_sheet_key",
    "cash": "cash_flow_key",
}

INCOME_MEASURES = [
    "total_revenue", "product_revenue", "service_revenue", "cost_of_revenue", "research_development",
    "selling_general_admin", "depreciation_amortization", "total_operating_expenses", "operating_income",
    "interest_expense", "interest_income", "ebt", "income_tax_expense", "net_income", "eps_basic",
    "eps_diluted", "shares_basic_m",
]
BALANCE_MEASURES = [
    "cash_equivalents", "short_term_investments", "accounts_receivable_net", "inventories",
    "prepaid_other_current", "total_current_assets", "ppe_net", "intangible_assets_net", "goodwill",
    "long_term_investments", "total_non_current_assets", "total_assets", "accounts_payable",
    "short_term_debt", "accrued_liabilities", "total_current_liabilities", "long_term_debt",
    "total_non_current_liabilities", "total_liabilities", "total_equity", "total_liabilities_equity",
]
CASH_MEASURES = [
    "net_income_cf", "depreciation_amortization_cf", "stock_compensation_cf", "changes_working_capital",
    "cash_from_operations", "capital_expenditures", "acquisitions_net", "cash_from_investing",
    "debt_repayment", "common_stock_repurchased", "dividends_paid", "cash_from_financing",
    "net_change_in_cash", "cash_beginning", "cash_ending",
]
MEASURES = {"income": INCOME_MEASURES, "balance": BALANCE_MEASURES, "cash": CASH_MEASURES}

CY = ["company_id", "fiscal_year"]


def _annual_rows(statement: DataFrame, companies: DataFrame, kind: str) -> DataFrame:
    """ANNUAL rows of statement ``kind`` with the company key resolved to ``company_id``."""
    key = STATEMENT_KEYS[kind]
    return (
        statement.filter(F.col("period_type") == "ANNUAL")
        .select("company_key", "fiscal_year", key, "filing_date", *MEASURES[kind])
        .join(company_versions(companies), "company_key")
        .drop("company_key")
    )


def _latest_filing(key: str) -> list[Column]:
    return [F.col("filing_date").desc_nulls_last(), F.col(key).desc()]


def annual_base(statement: DataFrame, companies: DataFrame, kind: str) -> DataFrame:
    """One ANNUAL row per company_id and fiscal_year for statement ``kind``.

    ``kind`` is ``income``, ``balance`` or ``cash``. Keeps the statement key,
    the filing date and all measures. The rows are hash-partitioned on
    ``company_id`` alone: that one shuffle serves the (company, year)
    de-duplication and every company-history window after it.
    """
    rows = _annual_rows(statement, companies, kind).repartition("company_id")
    return latest_per_key(rows, CY, _latest_filing(STATEMENT_KEYS[kind]))


def statement_years(companies: DataFrame, **statements: DataFrame) -> DataFrame:
    """One row per company_id and fiscal_year present in any of the given statements.

    Keyword arguments name statements by kind (``income=``, ``balance=``,
    ``cash=``). Each statement is reduced as ``annual_base`` does; their
    measures sit side by side (NULL where that statement is missing) with a
    ``has_<kind>`` flag each. The statements are stacked and shuffled once
    on ``company_id``, de-duplicated per kind and folded into one row per
    company-year by a hash aggregate on that same partitioning (the kinds'
    measure columns are disjoint), so no join between statements re-shuffles
    them.
    """
    stacked = None
    for kind, df in statements.items():
        key = STATEMENT_KEYS[kind]
        rows = _annual_rows(df, companies, kind).selectExpr(
            *CY, f"'{kind}' AS _kind", f"{key} AS _key", "filing_date", f"true AS has_{kind}", *MEASURES[kind])
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    latest = latest_per_key(stacked.repartition("company_id"), [*CY, "_kind"], _latest_filing("_key"))
    # Each kind's columns are NULL on the other kinds' rows, so max() picks the one value.
    flags = [f"has_{kind}" for kind in statements]
    measures = [c for kind in statements for c in MEASURES[kind]]
    merged = latest.groupBy(*CY).agg({c: "max" for c in flags + measures})
    return merged.selectExpr(*CY, *[f"coalesce(`max({c})`, false) AS {c}" for c in flags],
                             *[f"`max({c})` AS {c}" for c in measures])


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach the current version's sector code (NULL without a current version)."""
    sector = current_companies(companies).select("company_id", "gics_sector_code")
    return df.join(sector, "company_id", "left")


def _company_window(frame: tuple[int, int] | None = None):
    w = Window.partitionBy("company_id").orderBy("fiscal_year")
    return w.rowsBetween(*frame) if frame else w


def statement_measures(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Gross profit, net debt, working capital and free cash flow per company-year.

    A company-year appears when any of the three statements has it; a measure
    whose statement is missing is NULL, and NULL inputs count as zero.
    """
    y = statement_years(companies, income=income, balance=balance, cash=cash)
    return y.select(
        *CY,
        F.when(F.col("has_income"), nz("total_revenue") - nz("cost_of_revenue")).alias("gross_profit"),
        F.when(F.col("has_balance"), nz("short_term_debt") + nz("long_term_debt") - nz("cash_equivalents")
               - nz("short_term_investments")).alias("net_debt"),
        F.when(F.col("has_balance"), nz("total_current_assets") - nz("total_current_liabilities"))
        .alias("working_capital"),
        F.when(F.col("has_cash"), nz("cash_from_operations") + nz("capital_expenditures")).alias("free_cash_flow"),
    )


# --------------------------------------------------------------------------
# Ratios, trends and rankings


def ratio_inputs(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Company-years with an income statement and a balance sheet (cash flow optional).

    Every measure is NULL-filled with zero, as the ratio definitions require,
    and EBITDA, net debt and free cash flow are derived.
    """
    joined = statement_years(companies, income=income, balance=balance, cash=cash).filter(
        F.col("has_income") & F.col("has_balance"))
    filled = INCOME_MEASURES + BALANCE_MEASURES + ["cash_from_operations", "capital_expenditures"]
    z = nz_sql
    return joined.selectExpr(
        *CY, *[f"{z(c)} AS {c}" for c in filled],
        f"{z('operating_income')} + {z('depreciation_amortization')} AS ebitda",
        f"{z('short_term_debt')} + {z('long_term_debt')} - {z('cash_equivalents')} - {z('short_term_investments')}"
        " AS net_debt",
        f"{z('cash_from_operations')} + {z('capital_expenditures')} AS free_cash_flow",
    )


RATIO_COLUMNS = [
    "gross_margin_pct", "ebitda_margin_pct", "operating_margin_pct", "net_margin_pct", "roa_pct", "roe_pct",
    "roic_pct", "current_ratio", "quick_ratio", "cash_ratio", "debt_to_equity", "debt_to_assets",
    "interest_coverage", "net_debt_to_ebitda", "asset_turnover", "receivables_turnover", "dso_days",
    "dpo_days", "fcf_margin_pct", "fcf_to_net_income",
]


_COMPANY_ORDER = "PARTITION BY company_id ORDER BY fiscal_year"


def _pct_sql(num: str, den: str, places: int = 2) -> str:
    return rnd_sql(f"{ratio_sql(num, den)} * 100", places)


def with_ratios(base: DataFrame) -> DataFrame:
    """Add the twenty ratio columns to ``ratio_inputs`` rows (inputs are already NULL-filled).

    ROA and ROE divide by the mean of this and the company's previous row's
    assets and equity. Interest coverage takes zero interest as 1.
    """
    mean2 = "avg(CAST({} AS DOUBLE)) OVER (" + _COMPANY_ORDER + " ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)"
    cover = "CASE WHEN abs(interest_expense) = 0 THEN 1 ELSE abs(interest_expense) END"
    exprs = {
        "gross_margin_pct": _pct_sql("total_revenue - cost_of_revenue", "total_revenue"),
        "ebitda_margin_pct": _pct_sql("ebitda", "total_revenue"),
        "operating_margin_pct": _pct_sql("operating_income", "total_revenue"),
        "net_margin_pct": _pct_sql("net_income", "total_revenue"),
        "roa_pct": _pct_sql("net_income", mean2.format("total_assets")),
        "roe_pct": _pct_sql("net_income", mean2.format("total_equity")),
        "roic_pct": _pct_sql("CAST(net_income AS DOUBLE) + 0.79 * CAST(interest_expense AS DOUBLE)",
                             "total_equity + short_term_debt + long_term_debt"),
        "current_ratio": rnd_sql(ratio_sql("total_current_assets", "total_current_liabilities"), 3),
        "quick_ratio": rnd_sql(ratio_sql("total_current_assets - inventories", "total_current_liabilities"), 3),
        "cash_ratio": rnd_sql(ratio_sql("cash_equivalents", "total_current_liabilities"), 3),
        "debt_to_equity": rnd_sql(ratio_sql("total_liabilities", "total_equity"), 3),
        "debt_to_assets": rnd_sql(ratio_sql("total_liabilities", "total_assets"), 3),
        "interest_coverage": rnd_sql(ratio_sql("ebitda", cover), 2),
        "net_debt_to_ebitda": rnd_sql(ratio_sql("net_debt", "ebitda"), 2),
        "asset_turnover": rnd_sql(ratio_sql("total_revenue", "total_assets"), 3),
        "receivables_turnover": rnd_sql(ratio_sql("total_revenue", "accounts_receivable_net"), 3),
        "dso_days": rnd_sql(ratio_sql("365 * CAST(accounts_receivable_net AS DOUBLE)", "total_revenue"), 1),
        "dpo_days": rnd_sql(ratio_sql("365 * CAST(accounts_payable AS DOUBLE)", "total_revenue"), 1),
        "fcf_margin_pct": _pct_sql("free_cash_flow", "total_revenue"),
        "fcf_to_net_income": rnd_sql(ratio_sql("free_cash_flow", "net_income"), 3),
    }
    return base.selectExpr("*", *[f"{e} AS {name}" for name, e in exprs.items()])


def ratio_frame(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """``ratio_inputs`` with ratios and the current sector code attached."""
    return with_sector(with_ratios(ratio_inputs(income, balance, cash, companies)), companies)


def financial_ratios(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Twenty profitability, liquidity, leverage, efficiency and cash ratios per company-year."""
    return with_ratios(ratio_inputs(income, balance, cash, companies)).select(*CY, *RATIO_COLUMNS)


def _growth_sql(c: str, places: int = 2) -> str:
    prev = f"lag({c}) OVER ({_COMPANY_ORDER})"
    return rnd_sql(f"{ratio_sql(f'CAST({c} AS DOUBLE) - CAST({prev} AS DOUBLE)', f'abs({prev})')} * 100", places)


def _cagr_sql(c: str, rows_back: int, places: int) -> str:
    growth_ratio = ratio_sql(c, f"lag({c}, {rows_back}) OVER ({_COMPANY_ORDER})")
    return f"CASE WHEN {growth_ratio} > 0 THEN {rnd_sql(f'(pow({growth_ratio}, 1.0 / 3.0) - 1) * 100', places)} END"


def with_trends(ratios: DataFrame) -> DataFrame:
    """Add growth, CAGR, rolling margin, sector-year ranks and cumulative FCF.

    "Previous" is the company's previous row, even across missing years.
    """
    sector_year = "PARTITION BY gics_sector_code, fiscal_year"
    exprs = {
        "revenue_growth_pct": _growth_sql("total_revenue"),
        "net_income_growth_pct": _growth_sql("net_income"),
        "ebitda_growth_pct": _growth_sql("ebitda"),
        "eps_growth_pct": _growth_sql("eps_diluted"),
        "revenue_cagr_3y_pct": _cagr_sql("total_revenue", 3, 2),
        "net_margin_3y_avg": rnd_sql(
            f"avg(net_margin_pct) OVER ({_COMPANY_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)", 2),
        "roe_rank": f"rank() OVER ({sector_year} ORDER BY roe_pct DESC NULLS LAST)",
        "net_margin_pct_rank": rnd_sql(
            f"percent_rank() OVER ({sector_year} ORDER BY net_margin_pct ASC NULLS FIRST)", 4),
        "cumulative_fcf_m": f"sum({rnd_sql('CAST(free_cash_flow AS DOUBLE) / 1e6', 2)}) OVER "
                            f"({_COMPANY_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
    }
    return ratios.selectExpr("*", *[f"{e} AS {name}" for name, e in exprs.items()])


TREND_COLUMNS = [
    "revenue_growth_pct", "net_income_growth_pct", "ebitda_growth_pct", "eps_growth_pct",
    "revenue_cagr_3y_pct", "net_margin_3y_avg", "roe_rank", "net_margin_pct_rank", "cumulative_fcf_m",
]


def financial_trends(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Growth, 3-year CAGR, rolling margin, sector-year ROE rank and margin percentile, cumulative FCF."""
    return with_trends(ratio_frame(income, balance, cash, companies)).select(*CY, *TREND_COLUMNS)


def ranking_engine(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Sector-year, year and company-history rankings for every company-year.

    Ties in ``ntile`` and ``row_number`` are broken by company_id; NULL
    metrics sort last in descending orders and first in ascending ones.
    """
    r = ratio_frame(income, balance, cash, companies)
    sy = "PARTITION BY gics_sector_code, fiscal_year"
    yr = "PARTITION BY fiscal_year"
    whole = f"{_COMPANY_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    exprs = {
        "ebitda_margin_rank": f"rank() OVER ({sy} ORDER BY ebitda_margin_pct DESC NULLS LAST)",
        "ebitda_margin_quintile": f"ntile(5) OVER ({sy} ORDER BY ebitda_margin_pct DESC NULLS LAST, company_id)",
        "roe_dense_rank": f"dense_rank() OVER ({sy} ORDER BY roe_pct DESC NULLS LAST)",
        "roe_cume_dist": f"cume_dist() OVER ({sy} ORDER BY roe_pct ASC NULLS FIRST)",
        "net_margin_percentile": rnd_sql(
            f"percent_rank() OVER ({sy} ORDER BY net_margin_pct ASC NULLS FIRST) * 100", 1),
        "revenue_share_pct": rnd_sql(ratio_sql("total_revenue", f"sum(total_revenue) OVER ({sy})") + " * 100", 2),
        "revenue_row_number": f"row_number() OVER ({yr} ORDER BY total_revenue DESC NULLS LAST, company_id)",
        "roe_quartile": f"ntile(4) OVER ({yr} ORDER BY roe_pct DESC NULLS LAST, company_id)",
        "prev_revenue": f"lag(total_revenue) OVER ({_COMPANY_ORDER})",
        "next_revenue": f"lead(total_revenue) OVER ({_COMPANY_ORDER})",
        "first_revenue": f"first(total_revenue) OVER ({whole})",
        "last_revenue": f"last(total_revenue) OVER ({whole})",
        "running_net_income": f"CAST(sum(net_income) OVER ({_COMPANY_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND "
                              "CURRENT ROW) AS DECIMAL(30,4))",
        "ebitda_margin_3y_avg": rnd_sql(
            f"avg(ebitda_margin_pct) OVER ({_COMPANY_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)", 2),
        "roe_stddev_5y": rnd_sql(
            f"stddev_samp(roe_pct) OVER ({_COMPANY_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)", 2),
    }
    return r.selectExpr(*CY, *[f"{e} AS {name}" for name, e in exprs.items()])


def financial_summary(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame,
                      industries: DataFrame) -> DataFrame:
    """Company-year summary with sector, country and currency; money in millions; EPS."""
    years = statement_years(companies, income=income, balance=balance, cash=cash).filter(
        F.col("has_income") & F.col("has_balance") & F.col("has_cash"))
    current = current_companies(companies).select(
        "company_id", "ticker_symbol", F.upper(F.trim("country_code")).alias("country_code"),
        "reporting_currency", "industry_key")
    sectors = industries.select("industry_key", "gics_sector_name")

    def millions(c: Column | str) -> Column:
        return rnd(dbl(c) / 1e6, 2)

    return (
        years.join(current, "company_id")
        .join(sectors, "industry_key")
        .select(
            "company_id", "ticker_symbol", "fiscal_year", "gics_sector_name", "country_code",
            "reporting_currency",
            millions("total_revenue").alias("revenue_m"),
            millions("net_income").alias("net_income_m"),
            millions("total_assets").alias("total_assets_m"),
            millions("total_equity").alias("total_equity_m"),
            millions(nz("cash_from_operations") + nz("capital_expenditures")).alias("fcf_m"),
            millions(nz("short_term_debt") + nz("long_term_debt") - nz("cash_equivalents")
                     - nz("short_term_investments")).alias("net_debt_m"),
            rnd("eps_diluted", 4).alias("eps"),
        )
    )


# --------------------------------------------------------------------------
# Income and balance sheet (no cash flow)


def income_balance(income: DataFrame, balance: DataFrame, companies: DataFrame) -> DataFrame:
    """Company-years having both an annual income statement and balance sheet."""
    return statement_years(companies, income=income, balance=balance).filter(
        F.col("has_income") & F.col("has_balance"))


def dupont_roe(income: DataFrame, balance: DataFrame, companies: DataFrame) -> DataFrame:
    """Three-factor DuPont decomposition of ROE on closing balances."""
    b = income_balance(income, balance, companies)
    nm = ratio("net_income", "total_revenue")
    at = ratio("total_revenue", "total_assets")
    em = ratio("total_assets", "total_equity")
    return b.select(
        *CY,
        nm.alias("net_margin"), at.alias("asset_turnover"), em.alias("equity_multiplier"),
        rnd(nm * at * em * 100, 2).alias("dupont_roe_pct"),
    )


def roic_vs_wacc(income: DataFrame, balance: DataFrame, companies: DataFrame, wacc_pct: float = 8.0) -> DataFrame:
    """After-tax ROIC against a cost of capital; each step uses the previous rounded result."""
    b = income_balance(income, balance, companies)
    tax_rate = rnd(ratio(F.abs(dbl("income_tax_expense")), "operating_income"), 2)
    nopat = rnd(dbl("operating_income") * (1 - F.col("tax_rate")), 2)
    capital = rnd(dbl(nz("total_equity") + nz("short_term_debt") + nz("long_term_debt")), 2)
    roic = rnd(ratio("nopat", "invested_capital") * 100, 2)
    wacc = F.lit(float(wacc_pct))
    return (
        b.withColumn("tax_rate", tax_rate)
        .withColumns({"nopat": nopat, "invested_capital": capital})
        .withColumn("roic_pct", roic)
        .select(
            *CY, "nopat", "invested_capital", "roic_pct",
            rnd(F.col("roic_pct") - wacc, 2).alias("spread_pct"),
            F.when(F.col("roic_pct") > wacc, "VALUE CREATING")
            .when(F.col("roic_pct") > 0, "VALUE NEUTRAL")
            .otherwise("VALUE DESTROYING").alias("value_status"),
        )
    )


def working_capital(income: DataFrame, balance: DataFrame, companies: DataFrame) -> DataFrame:
    """Days sales, inventory and payables outstanding, cash cycle and working capital share."""
    b = income_balance(income, balance, companies)
    dso = ratio(365 * dbl(nz("accounts_receivable_net")), "total_revenue")
    dio = ratio(365 * dbl(nz("inventories")), "cost_of_revenue")
    dpo = ratio(365 * dbl(nz("accounts_payable")), "cost_of_revenue")
    wc = nz("total_current_assets") - nz("total_current_liabilities")
    out = b.select(
        *CY,
        rnd(dso, 1).alias("dso"), rnd(dio, 1).alias("dio"), rnd(dpo, 1).alias("dpo"),
        rnd(dso + dio - dpo, 1).alias("cash_cycle"),
        wc.alias("working_capital"),
        rnd(ratio(100 * dbl(wc), "total_revenue"), 2).alias("wc_pct_revenue"),
    )
    return out.withColumn(
        "cycle_change", rnd(F.col("cash_cycle") - F.lag("cash_cycle").over(_company_window()), 1))


# --------------------------------------------------------------------------
# Income statement only


def income_base(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Annual income base rows (see ``annual_base``)."""
    return annual_base(income, companies, "income")


def revenue_trend(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Revenue growth, CAGR, rolling mean, sector rank and share, cumulative revenue.

    NULL revenue ranks last and counts as 0 in sums.
    """
    b = with_sector(income_base(income, companies), companies)
    sy = "PARTITION BY gics_sector_code, fiscal_year"
    exprs = {
        "revenue_growth_pct": _growth_sql("total_revenue", 1),
        "cagr_3y_pct": _cagr_sql("total_revenue", 3, 1),
        "revenue_3y_avg": rnd_sql(
            f"avg(CAST(total_revenue AS DOUBLE)) OVER ({_COMPANY_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)", 2),
        "sector_rank": f"rank() OVER ({sy} ORDER BY total_revenue DESC NULLS LAST)",
        "sector_percentile": rnd_sql(f"percent_rank() OVER ({sy} ORDER BY total_revenue ASC NULLS LAST) * 100", 0),
        "gap_to_leader": f"max(total_revenue) OVER ({sy}) - total_revenue",
        "sector_share_pct": rnd_sql(ratio_sql("100 * CAST(total_revenue AS DOUBLE)",
                                              f"sum({nz_sql('total_revenue')}) OVER ({sy})"), 2),
        "cumulative_revenue": f"CAST(sum({nz_sql('total_revenue')}) OVER ({_COMPANY_ORDER} ROWS BETWEEN "
                              "UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,4))",
    }
    return b.selectExpr(*CY, "total_revenue", *[f"{e} AS {name}" for name, e in exprs.items()])


def _three_year_runs(df: DataFrame, value: str) -> DataFrame:
    """Rows starting a run of three consecutive fiscal years with strictly rising ``value``."""
    w = _company_window()
    return (
        df.withColumns({
            "_y2": F.lead("fiscal_year", 1).over(w), "_y3": F.lead("fiscal_year", 2).over(w),
            "_v2": F.lead(value, 1).over(w), "_v3": F.lead(value, 2).over(w),
        })
        .filter(
            (F.col("_y2") == F.col("fiscal_year") + 1) & (F.col("_y3") == F.col("fiscal_year") + 2)
            & (F.col("_v2") > F.col(value)) & (F.col("_v3") > F.col("_v2"))
        )
    )


def consistent_growers(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Every run of three consecutive fiscal years with strictly rising revenue."""
    runs = _three_year_runs(income_base(income, companies), "total_revenue")
    return runs.select(
        "company_id", F.col("fiscal_year").alias("start_year"),
        F.col("total_revenue").alias("revenue_y1"), F.col("_v2").alias("revenue_y2"),
        F.col("_v3").alias("revenue_y3"),
        rnd(ratio(100 * (dbl("_v2") - dbl("total_revenue")), "total_revenue"), 1).alias("growth_1_pct"),
        rnd(ratio(100 * (dbl("_v3") - dbl("_v2")), "_v2"), 1).alias("growth_2_pct"),
    )


def margin_improvers(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Every run of three consecutive fiscal years with strictly rising rounded net margin."""
    b = income_base(income, companies).withColumn(
        "net_margin_pct", rnd(ratio(100 * dbl("net_income"), "total_revenue"), 2))
    runs = _three_year_runs(b, "net_margin_pct")
    return runs.select(
        "company_id", F.col("fiscal_year").alias("start_year"),
        F.col("net_margin_pct").alias("margin_y1"), F.col("_v2").alias("margin_y2"),
        F.col("_v3").alias("margin_y3"),
        rnd(F.col("_v2") - F.col("net_margin_pct"), 2).alias("delta_1"),
        rnd(F.col("_v3") - F.col("_v2"), 2).alias("delta_2"),
    )


def revenue_bridge(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Each fiscal year against exactly the previous one: levels and deltas."""
    w = _company_window()
    items = {"total_revenue": "total_delta", "service_revenue": "service_delta",
             "product_revenue": "product_delta", "operating_income": "ebit_delta"}
    b = income_base(income, companies).select(
        *CY, *items, F.lag("fiscal_year").over(w).alias("_prev_year"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in items])
    out = b.filter(F.col("_prev_year") == F.col("fiscal_year") - 1)
    cols = [*CY]
    for c, delta in items.items():
        cols += [F.col(c), (F.col(c) - F.col(f"_prev_{c}")).alias(delta)]
    cols.append(rnd(ratio(100 * dbl(F.col("total_revenue") - F.col("_prev_total_revenue")),
                          F.abs(dbl("_prev_total_revenue"))), 1).alias("revenue_growth_pct"))
    return out.select(*cols)


PIVOT_METRICS = ["REVENUE", "GROSS_PROFIT", "EBIT", "NET_INCOME", "EPS"]


def metric_pivot(income: DataFrame, companies: DataFrame, years: list[int] | range = range(2021, 2026)) -> DataFrame:
    """Five income metrics as rows with one ``FY<year>`` column per year."""
    years = [int(y) for y in years]
    b = income_base(income, companies).filter(F.col("fiscal_year").isin(years))
    long = b.select(
        *CY,
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), dbl(value).alias("value"))
            for name, value in [
                ("REVENUE", F.col("total_revenue")),
                ("GROSS_PROFIT", nz("total_revenue") - nz("cost_of_revenue")),
                ("EBIT", F.col("operating_income")),
                ("NET_INCOME", F.col("net_income")),
                ("EPS", F.col("eps_diluted")),
            ]
        ])).alias("m"),
    ).select(*CY, "m.metric", "m.value")
    wide = long.groupBy("company_id", "metric").pivot("fiscal_year", years).agg(F.max("value"))
    return wide.select("company_id", "metric", *[F.col(str(y)).alias(f"FY{y}") for y in years])


def top_years(income: DataFrame, companies: DataFrame, n: int = 2) -> DataFrame:
    """Each company's ``n`` best fiscal years by net income."""
    b = income_base(income, companies).filter(F.col("net_income").isNotNull())
    w = Window.partitionBy("company_id").orderBy(F.col("net_income").desc(), F.col("fiscal_year").desc())
    return (
        b.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("company_id", "position", "fiscal_year", "net_income",
                rnd(ratio(100 * dbl("net_income"), "total_revenue"), 1).alias("net_margin_pct"))
    )


def exact_quartiles(df: DataFrame, by: list[str], value: str, probs=(0.25, 0.75)) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group.

    Uses a sorted window (spillable) instead of collecting each group's values
    into one aggregation buffer. Returns ``by`` plus ``q<pct>`` columns.
    """
    w = Window.partitionBy(*by)
    ranked = df.filter(F.col(value).isNotNull()).select(
        *by, value,
        (F.row_number().over(w.orderBy(value)) - 1).alias("_i"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    aggs = []
    for p in probs:
        pos = F.lit(p) * (F.col("_n") - 1)
        tag = f"{int(round(p * 100))}"
        aggs += [
            F.max(F.when(F.col("_i") == F.floor(pos), F.col(value))).alias(f"_lo{tag}"),
            F.max(F.when(F.col("_i") == F.ceil(pos), F.col(value))).alias(f"_hi{tag}"),
            F.max(pos - F.floor(pos)).alias(f"_f{tag}"),
        ]
    g = ranked.groupBy(*by).agg(*aggs)
    return g.select(*by, *[
        (F.col(f"_lo{t}") + F.col(f"_f{t}") * (F.col(f"_hi{t}") - F.col(f"_lo{t}"))).alias(f"q{t}")
        for t in [f"{int(round(p * 100))}" for p in probs]
    ])


def iqr_outliers(income: DataFrame, companies: DataFrame, k: float = 1.5) -> DataFrame:
    """Company-years whose net margin lies outside the sector-year interquartile fences."""
    b = with_sector(income_base(income, companies), companies).select(
        *CY, "gics_sector_code", (ratio(100 * dbl("net_income"), "total_revenue")).alias("margin"),
    ).filter(F.col("margin").isNotNull())
    by = ["gics_sector_code", "fiscal_year"]
    q = exact_quartiles(b, by, "margin")
    iqr = F.col("q75") - F.col("q25")
    fences = q.select(*by, "q25", "q75", iqr.alias("iqr"), (F.col("q25") - k * iqr).alias("lower"),
                      (F.col("q75") + k * iqr).alias("upper"))
    return b.join(fences, by, "left").select(
        *CY, "gics_sector_code",
        rnd("margin", 2).alias("net_margin_pct"),
        rnd("q25", 2).alias("q1"), rnd("q75", 2).alias("q3"), rnd("iqr", 2).alias("iqr"),
        rnd("lower", 2).alias("lower_fence"), rnd("upper", 2).alias("upper_fence"),
        F.when((F.col("margin") < F.col("lower")) | (F.col("margin") > F.col("upper")), "OUTLIER")
        .otherwise("NORMAL").alias("status"),
    )


def revenue_growth_index(income: DataFrame, companies: DataFrame, initial: float = 10000.0,
                         max_years: int = 10) -> DataFrame:
    """Compound a stake by yearly revenue growth from the table's earliest year, stopping at a gap."""
    b = income_base(income, companies).select(*CY, "total_revenue")
    # The table's earliest year: a one-row global aggregate, broadcast and attached to every row.
    first_year = F.broadcast(b.agg(F.min("fiscal_year").alias("_first_year")))
    w = _company_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    idx = (
        b.crossJoin(first_year)
        .withColumn("year_index", (F.row_number().over(w) - 1).cast("int"))
        .filter((F.col("fiscal_year") == F.col("_first_year") + F.col("year_index"))
                & (F.col("year_index") < max_years))
    )
    growth = ratio(dbl("total_revenue") - dbl(F.lag("total_revenue").over(w)), F.lag("total_revenue").over(w))
    step = idx.withColumn("_factor", F.when(F.col("year_index") == 0, F.lit(1.0)).otherwise(1 + growth))
    value = F.when(
        F.sum(F.when(F.col("_factor").isNull(), 1).otherwise(0)).over(running) == 0,
        F.lit(float(initial)) * F.product("_factor").over(running),
    )
    return step.select(*CY, "year_index", rnd(value, 2).alias("value"))
