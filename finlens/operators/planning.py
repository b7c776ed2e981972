"""Planning and budgeting: ledger close, budget months, variance and P&L.

Grain is company x cost centre x account x month. A NULL cost centre is a
value of its own throughout: windows group it like any other centre and
joins match it null-safely. A NULL company or account matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import dbl, nz, ratio, rnd
from finlens.operators.companies import latest_per_key

ACTUAL_KEY = ["company_key", "cost_center_code", "account_code", "fiscal_year", "fiscal_month"]
PLAN_KEY = ["company_key", "cost_center_code", "account_code", "fiscal_year"]
MONTH_COLUMNS = ["budget_jan", "budget_feb", "budget_mar", "budget_apr", "budget_may", "budget_jun",
                 "budget_jul", "budget_aug", "budget_sep", "budget_oct", "budget_nov", "budget_dec"]

# Chart of accounts: account codes by type.
REVENUE_ACCOUNTS = ["4010", "4020", "7020"]
EXPENSE_ACCOUNTS = ["5000", "6010", "6020", "6030", "7010"]


def account_type(code: Column | str = "account_code") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return (F.when(c.isin(REVENUE_ACCOUNTS), "REVENUE").when(c.isin(EXPENSE_ACCOUNTS), "EXPENSE").otherwise("OTHER"))


# Key columns on which NULL is a value of its own (an unassigned cost centre).
NULL_AS_VALUE = ("cost_center_code",)


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on ``keys``; NULL matches NULL only on the ``NULL_AS_VALUE`` columns."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in NULL_AS_VALUE else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def join_on_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` (see ``key_match``), keeping one copy of each key column."""
    l, r = left.alias("_l"), right.alias("_r")
    joined = l.join(r, key_match(l, r, keys), how)
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *rest)


def closed_actuals(actuals: DataFrame) -> DataFrame:
    """One row per business key: the final row supersedes preliminary ones.

    The latest ``gl_close_date`` wins, then a final row over a preliminary
    one, then the highest ``actual_key``. ``superseded`` counts the others.
    """
    w = Window.partitionBy(*ACTUAL_KEY)
    ranked = actuals.withColumn("superseded", F.count(F.lit(1)).over(w) - 1).withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("gl_close_date").desc_nulls_last(),
                                             F.col("is_preliminary").asc_nulls_last(), F.col("actual_key").desc())))
    return ranked.filter(F.col("_rn") == 1).select(
        *ACTUAL_KEY, "actual_key", "actual_amount", "is_preliminary", F.col("superseded").cast("bigint"))


def latest_plans(budgets: DataFrame, version: str = "ORIGINAL") -> DataFrame:
    """One plan of ``version`` per company, centre, account and year (latest submission)."""
    return latest_per_key(budgets.filter(F.col("budget_version") == version), PLAN_KEY,
                          [F.col("created_at").desc_nulls_last(), F.col("budget_key").desc()])


def budget_unpivot(budgets: DataFrame, version: str = "ORIGINAL") -> DataFrame:
    """Twelve month rows per plan with the annual total (NULL if any month is NULL)."""
    plans = latest_plans(budgets, version)
    annual = None
    for c in MONTH_COLUMNS:
        annual = F.col(c) if annual is None else annual + F.col(c)
    months = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("fiscal_month"), F.col(c).alias("budget_amount"))
        for i, c in enumerate(MONTH_COLUMNS)]))
    return plans.select(
        "budget_key", *PLAN_KEY, annual.cast("decimal(22,4)").alias("budget_annual"), months.alias("m"),
    ).select("budget_key", *PLAN_KEY, F.col("m.fiscal_month").cast("int").alias("fiscal_month"),
             F.col("m.budget_amount").alias("budget_amount"), "budget_annual")


def budget_variance(actuals: DataFrame, budgets: DataFrame) -> DataFrame:
    """Closed actuals against the original budget month, with direction and year-to-date totals."""
    a = closed_actuals(actuals)
    b = budget_unpivot(budgets).select(*ACTUAL_KEY, "budget_amount").withColumn(
        "fiscal_month", F.col("fiscal_month").cast("smallint"))
    j = join_on_key(a, b, ACTUAL_KEY)
    budget = nz("budget_amount").cast("decimal(18,4)")
    atype = account_type()
    variance = F.col("actual_amount") - budget
    direction = (F.when(atype == "OTHER", "N/A")
                 .when(((atype == "EXPENSE") & (F.col("actual_amount") < budget))
                       | ((atype == "REVENUE") & (F.col("actual_amount") > budget)), "FAVORABLE")
                 .otherwise("UNFAVORABLE"))
    ytd = (Window.partitionBy("company_key", "account_code", "fiscal_year").orderBy("fiscal_month")
           .rangeBetween(Window.unboundedPreceding, 0))
    return j.select(
        *ACTUAL_KEY, F.col("actual_amount").alias("actual"), budget.alias("budget"),
        variance.cast("decimal(21,4)").alias("variance"),
        rnd(ratio(100 * dbl(variance), F.abs(budget)), 1).alias("variance_pct"),
        direction.alias("direction"),
        F.sum("actual_amount").over(ytd).cast("decimal(30,4)").alias("ytd_actual"),
        F.sum(budget).over(ytd).cast("decimal(30,4)").alias("ytd_budget"),
    )


PNL_KEY = ["company_key", "cost_center_code", "fiscal_year", "fiscal_month"]


def _by_type(amount: str) -> list[Column]:
    atype = account_type()
    return [
        F.sum(F.when(atype == "REVENUE", F.col(amount)).otherwise(0)).cast("decimal(30,4)").alias("revenue"),
        F.sum(F.when(atype == "EXPENSE", F.col(amount)).otherwise(0)).cast("decimal(30,4)").alias("expense"),
    ]


def monthly_pnl(actuals: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly P&L per company and cost centre against the original budget."""
    act = closed_actuals(actuals).groupBy(*PNL_KEY).agg(*_by_type("actual_amount")) \
        .withColumnsRenamed({"revenue": "actual_revenue", "expense": "actual_expense"})
    bud = (budget_unpivot(budgets).withColumn("fiscal_month", F.col("fiscal_month").cast("smallint"))
           .groupBy(*PNL_KEY).agg(*_by_type("budget_amount"))
           .withColumnsRenamed({"revenue": "budget_revenue", "expense": "budget_expense"}))
    j = join_on_key(act, bud, PNL_KEY)
    centre = Window.partitionBy("company_key", "cost_center_code").orderBy("fiscal_year", "fiscal_month")
    ytd = (Window.partitionBy("company_key", "cost_center_code", "fiscal_year").orderBy("fiscal_month")
           .rowsBetween(Window.unboundedPreceding, 0))
    return j.select(
        *PNL_KEY, "actual_revenue", "actual_expense",
        nz("budget_revenue").cast("decimal(30,4)").alias("budget_revenue"),
        nz("budget_expense").cast("decimal(30,4)").alias("budget_expense"),
        (F.col("actual_revenue") - F.col("actual_expense")).cast("decimal(31,4)").alias("ebit"),
        F.lag("actual_revenue", 12).over(centre).alias("revenue_12_back"),
        F.sum("actual_revenue").over(ytd).cast("decimal(30,4)").alias("ytd_revenue"),
        (F.col("actual_revenue") - nz("budget_revenue")).cast("decimal(31,4)").alias("revenue_variance"),
    )


def forecast_accuracy(pnl: DataFrame) -> DataFrame:
    """Budget forecast accuracy per company, centre and month from ``monthly_pnl`` rows."""
    centre = Window.partitionBy("company_key", "cost_center_code").orderBy("fiscal_year", "fiscal_month")
    ytd = (Window.partitionBy("company_key", "cost_center_code", "fiscal_year").orderBy("fiscal_month")
           .rowsBetween(Window.unboundedPreceding, 0))
    abs_error = ratio(100 * F.abs(dbl("revenue_variance")), "budget_revenue")
    return pnl.withColumn("_abs_error", abs_error).select(
        *PNL_KEY,
        rnd(ratio(100 * dbl("revenue_variance"), "budget_revenue"), 1).alias("variance_pct"),
        rnd("_abs_error", 1).alias("abs_error_pct"),
        rnd(F.avg("_abs_error").over(centre.rowsBetween(-2, 0)), 1).alias("error_3m_avg"),
        F.sum("revenue_variance").over(ytd).cast("decimal(31,4)").alias("ytd_variance"),
        F.when(F.col("revenue_variance") >= 0, "FAVORABLE").otherwise("UNFAVORABLE").alias("direction"),
    )


def monthly_actuals_pivot(actuals: DataFrame, year: int = 2024) -> DataFrame:
    """Twelve monthly actual columns and a year total per company, centre and account."""
    a = closed_actuals(actuals).filter(F.col("fiscal_year") == year)
    months = list(range(1, 13))
    wide = a.groupBy("company_key", "cost_center_code", "account_code").pivot("fiscal_month", months).agg(
        F.sum("actual_amount"))
    cells = [nz(F.col(str(m))).cast("decimal(20,4)").alias(f"m{m:02d}") for m in months]
    total = None
    for m in months:
        total = nz(F.col(str(m))) if total is None else total + nz(F.col(str(m)))
    return wide.select("company_key", "cost_center_code", "account_code", *cells,
                       total.cast("decimal(30,4)").alias("year_total"))
