"""Scorecards, shock scenarios and valuation grids at company-year grain.

Scenario grids are expanded with ``explode`` over a fixed literal array, so
each company-year fans out to a bounded number of rows inside the same stage:
no join, no shuffle and nothing broadcast that grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.functions import dbl, nz, ratio, rnd, rnd_sql
from finlens.operators.companies import latest_per_key
from finlens.operators.statements import (
    CY,
    annual_base,
    income_balance,
    ratio_frame,
    ratio_inputs,
    with_ratios,
    with_trends,
)

# Traffic-light limits: (metric, GREEN limit, AMBER limit, higher is better).
SCORECARD_LIMITS = [
    ("revenue_status", "revenue_growth_pct", 10.0, 0.0, True),
    ("ebitda_status", "ebitda_margin_pct", 20.0, 10.0, True),
    ("leverage_status", "net_debt_to_ebitda", 2.0, 3.5, False),
    ("roe_status", "roe_pct", 15.0, 5.0, True),
    ("fcf_status", "fcf_margin_pct", 10.0, 0.0, True),
]
STATUS_COLUMNS = [name for name, *_ in SCORECARD_LIMITS]


def _greens_sql(cols: Sequence[str]) -> str:
    return " + ".join(f"CASE WHEN {c} = 'GREEN' THEN 1 ELSE 0 END" for c in cols)


def _status_sql(metric: str, green: float, amber: float, higher_is_better: bool) -> str:
    """GREEN / AMBER / RED traffic light; a NULL metric is RED (as ``status_light``)."""
    op = ">=" if higher_is_better else "<="
    return f"CASE WHEN {metric} {op} {green} THEN 'GREEN' WHEN {metric} {op} {amber} THEN 'AMBER' ELSE 'RED' END"


def scorecard_frame(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Ratios and trends with the five traffic-light statuses attached."""
    t = with_trends(ratio_frame(income, balance, cash, companies))
    return t.selectExpr("*", *[f"{_status_sql(metric, green, amber, higher)} AS {name}"
                               for name, metric, green, amber, higher in SCORECARD_LIMITS])


PERFORMANCE_BAND_SQL = ("CASE WHEN green_count >= 4 THEN 'STRONG PERFORMER' "
                        "WHEN green_count >= 2 THEN 'ADEQUATE PERFORMER' ELSE 'UNDERPERFORMER' END")


def executive_scorecard(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """Five traffic-light statuses per company-year and an overall performance band."""
    s = scorecard_frame(income, balance, cash, companies).selectExpr(
        *CY, *STATUS_COLUMNS, f"CAST({_greens_sql(STATUS_COLUMNS)} AS INT) AS green_count")
    return s.selectExpr("*", f"{PERFORMANCE_BAND_SQL} AS performance_band")


def kpi_traffic_lights(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame) -> DataFrame:
    """The five statuses with a green count whose cash test is positive FCF in millions."""
    fcf_positive = f"CASE WHEN {rnd_sql('CAST(free_cash_flow AS DOUBLE) / 1e6', 2)} > 0 THEN 1 ELSE 0 END"
    return scorecard_frame(income, balance, cash, companies).selectExpr(
        *CY, *STATUS_COLUMNS,
        f"CAST({_greens_sql(STATUS_COLUMNS[:4])} + {fcf_positive} AS INT) AS kpi_green_count")


# Shock scenarios: (name, EBITDA shock in basis points, interest-cost shock in basis points).
SENSITIVITY_SCENARIOS = [
    ("BASE", 0, 0),
    ("MILD_DOWNTURN", -500, 50),
    ("SEVERE_DOWNTURN", -1500, 150),
    ("MILD_UPSIDE", 300, -25),
    ("STRONG_UPSIDE", 800, -75),
]


def sensitivity_grid(income: DataFrame, balance: DataFrame, companies: DataFrame, year: int = 2024,
                     scenarios: Sequence[tuple[str, int, int]] = SENSITIVITY_SCENARIOS) -> DataFrame:
    """Leverage and interest coverage per company under EBITDA and interest-cost shocks."""
    b = income_balance(income, balance, companies).filter(F.col("fiscal_year") == year)
    grid = F.array(*[
        F.struct(F.lit(n).alias("scenario"), F.lit(e).cast("int").alias("ebitda_bps"),
                 F.lit(r).cast("int").alias("rate_bps"))
        for n, e, r in scenarios
    ])
    ebitda = dbl(nz("operating_income") + nz("depreciation_amortization"))
    net_debt = dbl(nz("short_term_debt") + nz("long_term_debt") - nz("cash_equivalents") - nz("short_term_investments"))
    x = b.select("company_id", ebitda.alias("_ebitda"), F.abs(dbl(nz("interest_expense"))).alias("_interest"),
                 net_debt.alias("_net_debt"), F.explode(grid).alias("s"))
    shocked = x.select(
        "company_id", "s.scenario", "s.ebitda_bps", "s.rate_bps",
        (F.col("_ebitda") * (1 + F.col("s.ebitda_bps") / 10000.0)).alias("shocked_ebitda"),
        (F.col("_interest") * (1 + F.col("s.rate_bps") / 10000.0)).alias("shocked_interest"),
        "_net_debt",
    )
    return shocked.select(
        "company_id", "scenario", "ebitda_bps", "rate_bps", "shocked_ebitda", "shocked_interest",
        rnd(ratio("_net_debt", "shocked_ebitda"), 2).alias("leverage"),
        rnd(ratio("shocked_ebitda", "shocked_interest"), 2).alias("coverage"),
    )


def stress_test(income: DataFrame, balance: DataFrame, cash: DataFrame, companies: DataFrame,
                revenue_shock: float = -0.2, margin_shock_pts: float = -5.0, rate_shock: float = 0.5) -> DataFrame:
    """A BASE and a STRESSED row per company-year under revenue, margin and rate shocks."""
    r = with_ratios(ratio_inputs(income, balance, cash, companies))
    cases = F.array(
        F.struct(F.lit("BASE").alias("case_name"), F.lit(0.0).alias("rev"), F.lit(0.0).alias("margin"),
                 F.lit(0.0).alias("rate")),
        F.struct(F.lit("STRESSED").alias("case_name"), F.lit(float(revenue_shock)).alias("rev"),
                 F.lit(float(margin_shock_pts)).alias("margin"), F.lit(float(rate_shock)).alias("rate")),
    )
    x = r.select(*CY, dbl("total_revenue").alias("_rev"), "ebitda_margin_pct",
                 F.abs(dbl("interest_expense")).alias("_interest"), dbl("net_debt").alias("_net_debt"),
                 F.explode(cases).alias("c"))
    s = x.select(
        *CY, "c.case_name",
        (F.col("_rev") * (1 + F.col("c.rev"))).alias("revenue"),
        (F.col("ebitda_margin_pct") + F.col("c.margin")).alias("ebitda_margin"),
        (F.col("_interest") * (1 + F.col("c.rate"))).alias("interest"),
        "_net_debt",
    ).withColumn("ebitda", F.col("revenue") * F.col("ebitda_margin") / 100)
    return s.select(
        *CY, "case_name", "revenue", "ebitda_margin", "ebitda", "interest",
        (F.col("ebitda") - F.col("interest")).alias("net_income"),
        rnd(ratio("ebitda", "interest"), 2).alias("coverage"),
        rnd(ratio("_net_debt", "ebitda"), 2).alias("leverage"),
    )


# Valuation grid: (discount rate %, terminal growth %).
DCF_RATES = [(7.0, 3.0), (9.0, 3.0), (11.0, 3.0), (13.0, 2.0), (15.0, 1.0)]


def dcf_matrix(cash: DataFrame, companies: DataFrame, rates: Sequence[tuple[float, float]] = DCF_RATES,
               horizon: int = 5) -> DataFrame:
    """Terminal-value enterprise value per company from its latest positive free cash flow."""
    cf = annual_base(cash, companies, "cash").select(
        *CY, dbl(nz("cash_from_operations") + nz("capital_expenditures")).alias("fcf"))
    latest = latest_per_key(cf.filter(F.col("fcf") > 0), ["company_id"], [F.col("fiscal_year").desc()])
    grid = F.array(*[F.struct(F.lit(float(w)).alias("wacc_pct"), F.lit(float(g)).alias("growth_pct"))
                     for w, g in rates])
    x = latest.select("company_id", F.col("fiscal_year").alias("base_year"), F.col("fcf").alias("base_fcf"),
                      F.explode(grid).alias("r"))
    wacc = F.col("r.wacc_pct") / 100
    g = F.col("r.growth_pct") / 100
    tv = ratio(F.col("base_fcf") * (1 + g), wacc - g)
    return x.select(
        "company_id", "r.wacc_pct", "r.growth_pct", "base_year", "base_fcf",
        tv.alias("terminal_value"),
        ratio(tv, F.pow(1 + wacc, F.lit(float(horizon)))).alias("enterprise_value"),
    )
