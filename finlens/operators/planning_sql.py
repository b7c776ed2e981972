"""DuckDB SQL stating what the ledger close, budget and variance queries return."""

from __future__ import annotations

from finlens.operators.sql_parts import div, r

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_CLOSED = """closed AS (
  SELECT company_key, cost_center_code, account_code, fiscal_year, fiscal_month, actual_key, actual_amount,
    is_preliminary, superseded
  FROM (SELECT *,
          count(*) OVER (PARTITION BY company_key, cost_center_code, account_code, fiscal_year, fiscal_month) - 1
            AS superseded,
          row_number() OVER (PARTITION BY company_key, cost_center_code, account_code, fiscal_year, fiscal_month
                             ORDER BY gl_close_date DESC NULLS LAST, is_preliminary ASC NULLS LAST,
                                      actual_key DESC) AS rn
        FROM gl_actuals) t
  WHERE rn = 1)"""

_PLANS = """plans AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_key, cost_center_code, account_code, fiscal_year
                                              ORDER BY created_at DESC NULLS LAST, budget_key DESC) AS rn
                 FROM budget_plans WHERE budget_version = 'ORIGINAL') t
  WHERE rn = 1),
months AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT budget_key, company_key, cost_center_code, account_code, fiscal_year, {i + 1} AS fiscal_month, "
    f"budget_{m} AS budget_amount, " + " + ".join(f"budget_{x}" for x in _MONTHS) + " AS budget_annual FROM plans"
    for i, m in enumerate(_MONTHS)) + ")"

_TYPE = ("CASE WHEN account_code IN ('4010', '4020', '7020') THEN 'REVENUE' "
         "WHEN account_code IN ('5000', '6010', '6020', '6030', '7010') THEN 'EXPENSE' ELSE 'OTHER' END")

ACTUALS_CLOSE_LOAD = f"""WITH {_CLOSED}
SELECT * FROM closed
"""

BUDGET_UNPIVOT = f"""WITH {_PLANS}
SELECT budget_key, company_key, cost_center_code, account_code, fiscal_year, fiscal_month::INTEGER AS fiscal_month,
  budget_amount, budget_annual
FROM months
"""

BUDGET_VARIANCE = f"""WITH {_CLOSED}, {_PLANS},
j AS (SELECT c.*, coalesce(m.budget_amount, 0) AS budget, {_TYPE.replace('account_code', 'c.account_code')} AS atype
      FROM closed c LEFT JOIN months m
        ON m.company_key = c.company_key AND m.cost_center_code IS NOT DISTINCT FROM c.cost_center_code
       AND m.account_code = c.account_code AND m.fiscal_year = c.fiscal_year AND m.fiscal_month = c.fiscal_month)
SELECT company_key, cost_center_code, account_code, fiscal_year, fiscal_month, actual_amount AS actual, budget,
  actual_amount - budget AS variance, {r(div('100 * (actual_amount - budget)', 'abs(budget)'), 1)} AS variance_pct,
  CASE WHEN atype = 'OTHER' THEN 'N/A'
       WHEN (atype = 'EXPENSE' AND actual_amount < budget) OR (atype = 'REVENUE' AND actual_amount > budget)
       THEN 'FAVORABLE' ELSE 'UNFAVORABLE' END AS direction,
  sum(actual_amount) OVER (PARTITION BY company_key, account_code, fiscal_year ORDER BY fiscal_month
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_actual,
  sum(budget) OVER (PARTITION BY company_key, account_code, fiscal_year ORDER BY fiscal_month
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_budget
FROM j
"""

_PNL = f"""{_CLOSED}, {_PLANS},
act AS (
  SELECT company_key, cost_center_code, fiscal_year, fiscal_month,
    sum(CASE WHEN {_TYPE} = 'REVENUE' THEN actual_amount ELSE 0 END) AS actual_revenue,
    sum(CASE WHEN {_TYPE} = 'EXPENSE' THEN actual_amount ELSE 0 END) AS actual_expense
  FROM closed GROUP BY company_key, cost_center_code, fiscal_year, fiscal_month),
bud AS (
  SELECT company_key, cost_center_code, fiscal_year, fiscal_month,
    sum(CASE WHEN {_TYPE} = 'REVENUE' THEN budget_amount END) AS budget_revenue,
    sum(CASE WHEN {_TYPE} = 'EXPENSE' THEN budget_amount END) AS budget_expense
  FROM months GROUP BY company_key, cost_center_code, fiscal_year, fiscal_month),
pnl AS (
  SELECT a.company_key, a.cost_center_code, a.fiscal_year, a.fiscal_month, a.actual_revenue, a.actual_expense,
    coalesce(b.budget_revenue, 0) AS budget_revenue, coalesce(b.budget_expense, 0) AS budget_expense,
    a.actual_revenue - a.actual_expense AS ebit,
    lag(a.actual_revenue, 12) OVER (PARTITION BY a.company_key, a.cost_center_code
                                    ORDER BY a.fiscal_year, a.fiscal_month) AS revenue_12_back,
    sum(a.actual_revenue) OVER (PARTITION BY a.company_key, a.cost_center_code, a.fiscal_year
                                ORDER BY a.fiscal_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS ytd_revenue,
    a.actual_revenue - coalesce(b.budget_revenue, 0) AS revenue_variance
  FROM act a LEFT JOIN bud b
    ON b.company_key = a.company_key AND b.cost_center_code IS NOT DISTINCT FROM a.cost_center_code
   AND b.fiscal_year = a.fiscal_year AND b.fiscal_month = a.fiscal_month)"""

MONTHLY_PNL = f"""WITH {_PNL}
SELECT * FROM pnl
"""

FORECAST_ACCURACY = f"""WITH {_PNL},
e AS (SELECT *, {div('100 * abs(revenue_variance)', 'budget_revenue')} AS abs_err FROM pnl)
SELECT company_key, cost_center_code, fiscal_year, fiscal_month,
  {r(div('100 * revenue_variance', 'budget_revenue'), 1)} AS variance_pct, {r('abs_err', 1)} AS abs_error_pct,
  {r('avg(abs_err) OVER (PARTITION BY company_key, cost_center_code ORDER BY fiscal_year, fiscal_month ROWS 2 PRECEDING)', 1)}
    AS error_3m_avg,
  sum(revenue_variance) OVER (PARTITION BY company_key, cost_center_code, fiscal_year ORDER BY fiscal_month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_variance,
  CASE WHEN revenue_variance >= 0 THEN 'FAVORABLE' ELSE 'UNFAVORABLE' END AS direction
FROM e
"""

MONTHLY_ACTUALS_PIVOT = f"""WITH {_CLOSED}
SELECT company_key, cost_center_code, account_code,
""" + ",\n".join(
    f"  coalesce(sum(actual_amount) FILTER (WHERE fiscal_month = {m}), 0) AS m{m:02d}" for m in range(1, 13)
) + """,
  sum(actual_amount) AS year_total
FROM closed WHERE fiscal_year = 2024
GROUP BY company_key, cost_center_code, account_code
"""
