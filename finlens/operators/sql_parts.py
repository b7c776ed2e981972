"""Shared fragments of the DuckDB SQL that states what the statement queries return.

The SQL is an independent formulation of each query (row numbering and
self-joins where the library uses windows or folds), used by the tests to
check the Spark results over the same Parquet tables.
"""

from __future__ import annotations


def r(expr: str, places: int) -> str:
    """Round half away from zero on the decimal value, as Spark's ``round`` does on doubles."""
    return f"round(CAST(({expr}) AS DECIMAL(38,12)), {places})::DOUBLE"


def div(num: str, den: str) -> str:
    """num / den as doubles, NULL on a zero or NULL divisor."""
    return f"(({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0))"


def base(table: str, key: str, alias: str) -> str:
    """One ANNUAL row per company_id and fiscal_year: copies once, latest filing, then highest key."""
    return f"""{alias} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT v.company_id, s.*,
           row_number() OVER (PARTITION BY v.company_id, s.fiscal_year
                              ORDER BY s.filing_date DESC NULLS LAST, s.{key} DESC) AS _rn
    FROM (SELECT DISTINCT * FROM {table}) s
    JOIN (SELECT company_key AS ck, company_id FROM companies) v ON s.company_key = v.ck
    WHERE s.period_type = 'ANNUAL') t
  WHERE _rn = 1)"""


INC = base("income_statements", "income_stmt_key", "inc")
BAL = base("balance_sheets", "balance_sheet_key", "bal")
CF = base("cash_flows", "cash_flow_key", "cf")

CURRENT = """cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY company_key DESC) AS _rn
    FROM companies WHERE is_current) t
  WHERE _rn = 1)"""

# Company-years with income and balance sheet, cash flow optional; every measure NULL-filled with 0.
RATIO_INPUTS = f"""{INC},
{BAL},
{CF},
{CURRENT},
ri AS (
  SELECT i.company_id, i.fiscal_year, cu.gics_sector_code,
    coalesce(i.total_revenue, 0)::DOUBLE AS rev,
    coalesce(i.cost_of_revenue, 0)::DOUBLE AS cost,
    coalesce(i.operating_income, 0)::DOUBLE AS opi,
    coalesce(i.depreciation_amortization, 0)::DOUBLE AS da,
    coalesce(i.net_income, 0)::DOUBLE AS ni,
    coalesce(i.interest_expense, 0)::DOUBLE AS intexp,
    coalesce(i.eps_diluted, 0)::DOUBLE AS eps,
    coalesce(b.total_assets, 0)::DOUBLE AS ta,
    coalesce(b.total_equity, 0)::DOUBLE AS te,
    coalesce(b.total_liabilities, 0)::DOUBLE AS tl,
    coalesce(b.total_current_assets, 0)::DOUBLE AS tca,
    coalesce(b.total_current_liabilities, 0)::DOUBLE AS tcl,
    coalesce(b.inventories, 0)::DOUBLE AS inv,
    coalesce(b.cash_equivalents, 0)::DOUBLE AS cash,
    coalesce(b.short_term_investments, 0)::DOUBLE AS sti,
    coalesce(b.short_term_debt, 0)::DOUBLE AS std,
    coalesce(b.long_term_debt, 0)::DOUBLE AS ltd,
    coalesce(b.accounts_receivable_net, 0)::DOUBLE AS ar,
    coalesce(b.accounts_payable, 0)::DOUBLE AS ap,
    (coalesce(c.cash_from_operations, 0) + coalesce(c.capital_expenditures, 0))::DOUBLE AS fcf
  FROM inc i
  JOIN bal b ON b.company_id = i.company_id AND b.fiscal_year = i.fiscal_year
  LEFT JOIN cf c ON c.company_id = i.company_id AND c.fiscal_year = i.fiscal_year
  LEFT JOIN cur cu ON cu.company_id = i.company_id),
prevrow AS (
  SELECT a.*, p.ta AS prev_ta, p.te AS prev_te
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year) AS pos FROM ri) a
  LEFT JOIN (SELECT company_id, ta, te, row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year) AS pos
             FROM ri) p
    ON p.company_id = a.company_id AND p.pos = a.pos - 1),
ratios AS (
  SELECT *,
    {r(div('100 * (rev - cost)', 'rev'), 2)} AS gross_margin_pct,
    {r(div('100 * (opi + da)', 'rev'), 2)} AS ebitda_margin_pct,
    {r(div('100 * opi', 'rev'), 2)} AS operating_margin_pct,
    {r(div('100 * ni', 'rev'), 2)} AS net_margin_pct,
    {r(div('100 * ni', 'CASE WHEN prev_ta IS NULL THEN ta ELSE (ta + prev_ta) / 2 END'), 2)} AS roa_pct,
    {r(div('100 * ni', 'CASE WHEN prev_te IS NULL THEN te ELSE (te + prev_te) / 2 END'), 2)} AS roe_pct,
    {r(div('100 * (ni + 0.79 * intexp)', 'te + std + ltd'), 2)} AS roic_pct,
    {r(div('tca', 'tcl'), 3)} AS current_ratio,
    {r(div('tca - inv', 'tcl'), 3)} AS quick_ratio,
    {r(div('cash', 'tcl'), 3)} AS cash_ratio,
    {r(div('tl', 'te'), 3)} AS debt_to_equity,
    {r(div('tl', 'ta'), 3)} AS debt_to_assets,
    {r(div('opi + da', 'CASE WHEN abs(intexp) = 0 THEN 1 ELSE abs(intexp) END'), 2)} AS interest_coverage,
    {r(div('std + ltd - cash - sti', 'opi + da'), 2)} AS net_debt_to_ebitda,
    {r(div('rev', 'ta'), 3)} AS asset_turnover,
    {r(div('rev', 'ar'), 3)} AS receivables_turnover,
    {r(div('365 * ar', 'rev'), 1)} AS dso_days,
    {r(div('365 * ap', 'rev'), 1)} AS dpo_days,
    {r(div('100 * fcf', 'rev'), 2)} AS fcf_margin_pct,
    {r(div('fcf', 'ni'), 3)} AS fcf_to_net_income
  FROM prevrow)"""

RATIO_COLUMNS = (
    "gross_margin_pct, ebitda_margin_pct, operating_margin_pct, net_margin_pct, roa_pct, roe_pct, roic_pct, "
    "current_ratio, quick_ratio, cash_ratio, debt_to_equity, debt_to_assets, interest_coverage, "
    "net_debt_to_ebitda, asset_turnover, receivables_turnover, dso_days, dpo_days, fcf_margin_pct, "
    "fcf_to_net_income"
)


def growth(col: str, places: int) -> str:
    prev = f"lag({col}) OVER (PARTITION BY company_id ORDER BY fiscal_year)"
    return r(div(f"100 * ({col} - {prev})", f"abs({prev})"), places)


def cagr(col: str, places: int) -> str:
    back = f"lag({col}, 3) OVER (PARTITION BY company_id ORDER BY fiscal_year)"
    q = div(col, back)
    return f"CASE WHEN {q} > 0 THEN {r(f'100 * (pow({q}, 1.0 / 3) - 1)', places)} END"


# Ratios plus trends (growth, CAGR, rolling margin, sector-year ranks, cumulative FCF).
TRENDS = f"""{RATIO_INPUTS},
trends AS (
  SELECT *,
    {growth('rev', 2)} AS revenue_growth_pct,
    {growth('ni', 2)} AS net_income_growth_pct,
    {growth('(opi + da)', 2)} AS ebitda_growth_pct,
    {growth('eps', 2)} AS eps_growth_pct,
    {cagr('rev', 2)} AS revenue_cagr_3y_pct,
    {r('avg(net_margin_pct) OVER (PARTITION BY company_id ORDER BY fiscal_year ROWS 2 PRECEDING)', 2)}
      AS net_margin_3y_avg,
    rank() OVER (PARTITION BY gics_sector_code, fiscal_year ORDER BY roe_pct DESC NULLS LAST)::INTEGER AS roe_rank,
    {r('percent_rank() OVER (PARTITION BY gics_sector_code, fiscal_year ORDER BY net_margin_pct ASC NULLS FIRST)', 4)}
      AS net_margin_pct_rank,
    sum({r('fcf / 1e6', 2)}) OVER (PARTITION BY company_id ORDER BY fiscal_year
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_fcf_m
  FROM ratios)"""


def status(metric: str, green: float, amber: float, higher: bool) -> str:
    op = ">=" if higher else "<="
    return (f"CASE WHEN {metric} {op} {green} THEN 'GREEN' WHEN {metric} {op} {amber} THEN 'AMBER' "
            f"ELSE 'RED' END")


SCORECARD = f"""{TRENDS},
score AS (
  SELECT *,
    {status('revenue_growth_pct', 10, 0, True)} AS revenue_status,
    {status('ebitda_margin_pct', 20, 10, True)} AS ebitda_status,
    {status('net_debt_to_ebitda', 2, 3.5, False)} AS leverage_status,
    {status('roe_pct', 15, 5, True)} AS roe_status,
    {status('fcf_margin_pct', 10, 0, True)} AS fcf_status
  FROM trends),
score2 AS (
  SELECT *,
    ((revenue_status = 'GREEN')::INTEGER + (ebitda_status = 'GREEN')::INTEGER
     + (leverage_status = 'GREEN')::INTEGER + (roe_status = 'GREEN')::INTEGER
     + (fcf_status = 'GREEN')::INTEGER) AS green_count
  FROM score)"""
