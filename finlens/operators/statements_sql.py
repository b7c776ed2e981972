"""DuckDB SQL stating what each statement, scorecard and scenario query returns.

Written in a different shape from the Spark code (self-joins on row
positions and years, a recursive index) so the tests compare two
independent formulations over the same tables.
"""

from __future__ import annotations

from finlens.operators.sql_parts import BAL, CF, CURRENT, INC, RATIO_COLUMNS, RATIO_INPUTS, SCORECARD, TRENDS, div, r

STATEMENT_MEASURES = f"""WITH {INC}, {BAL}, {CF}
SELECT company_id, fiscal_year,
  CASE WHEN i.income_stmt_key IS NOT NULL
       THEN coalesce(i.total_revenue, 0) - coalesce(i.cost_of_revenue, 0) END AS gross_profit,
  CASE WHEN b.balance_sheet_key IS NOT NULL
       THEN coalesce(b.short_term_debt, 0) + coalesce(b.long_term_debt, 0) - coalesce(b.cash_equivalents, 0)
            - coalesce(b.short_term_investments, 0) END AS net_debt,
  CASE WHEN b.balance_sheet_key IS NOT NULL
       THEN coalesce(b.total_current_assets, 0) - coalesce(b.total_current_liabilities, 0) END AS working_capital,
  CASE WHEN c.cash_flow_key IS NOT NULL
       THEN coalesce(c.cash_from_operations, 0) + coalesce(c.capital_expenditures, 0) END AS free_cash_flow
FROM inc i FULL JOIN bal b USING (company_id, fiscal_year) FULL JOIN cf c USING (company_id, fiscal_year)
"""

FINANCIAL_SUMMARY = f"""WITH {INC}, {BAL}, {CF}, {CURRENT}
SELECT i.company_id, cu.ticker_symbol, i.fiscal_year, ind.gics_sector_name,
  upper(trim(cu.country_code)) AS country_code, cu.reporting_currency,
  {r('i.total_revenue / 1e6', 2)} AS revenue_m,
  {r('i.net_income / 1e6', 2)} AS net_income_m,
  {r('b.total_assets / 1e6', 2)} AS total_assets_m,
  {r('b.total_equity / 1e6', 2)} AS total_equity_m,
  {r('(coalesce(c.cash_from_operations, 0) + coalesce(c.capital_expenditures, 0)) / 1e6', 2)} AS fcf_m,
  {r('(coalesce(b.short_term_debt, 0) + coalesce(b.long_term_debt, 0) - coalesce(b.cash_equivalents, 0)'
     ' - coalesce(b.short_term_investments, 0)) / 1e6', 2)} AS net_debt_m,
  {r('i.eps_diluted', 4)} AS eps
FROM inc i
JOIN bal b ON b.company_id = i.company_id AND b.fiscal_year = i.fiscal_year
JOIN cf c ON c.company_id = i.company_id AND c.fiscal_year = i.fiscal_year
JOIN cur cu ON cu.company_id = i.company_id
JOIN industries ind ON ind.industry_key = cu.industry_key
"""

FINANCIAL_RATIOS = f"""WITH {RATIO_INPUTS}
SELECT company_id, fiscal_year, {RATIO_COLUMNS} FROM ratios
"""

FINANCIAL_TRENDS = f"""WITH {TRENDS}
SELECT company_id, fiscal_year, revenue_growth_pct, net_income_growth_pct, ebitda_growth_pct, eps_growth_pct,
  revenue_cagr_3y_pct, net_margin_3y_avg, roe_rank, net_margin_pct_rank, cumulative_fcf_m
FROM trends
"""

_INCOME_BALANCE = f"""{INC}, {BAL},
ib AS (SELECT i.*, b.* EXCLUDE (company_id, fiscal_year, company_key, period_type, date_key, filing_date,
                                created_at, data_source)
       FROM inc i JOIN bal b ON b.company_id = i.company_id AND b.fiscal_year = i.fiscal_year)"""

DUPONT_ROE = f"""WITH {_INCOME_BALANCE}
SELECT company_id, fiscal_year,
  {div('net_income', 'total_revenue')} AS net_margin,
  {div('total_revenue', 'total_assets')} AS asset_turnover,
  {div('total_assets', 'total_equity')} AS equity_multiplier,
  {r(div('net_income', 'total_revenue') + ' * ' + div('total_revenue', 'total_assets') + ' * '
     + div('total_assets', 'total_equity') + ' * 100', 2)} AS dupont_roe_pct
FROM ib
"""

ROIC_VS_WACC = f"""WITH {_INCOME_BALANCE},
s1 AS (SELECT company_id, fiscal_year, operating_income::DOUBLE AS ebit,
         {r(div('abs(income_tax_expense)', 'operating_income'), 2)} AS tax_rate,
         {r('coalesce(total_equity, 0) + coalesce(short_term_debt, 0) + coalesce(long_term_debt, 0)', 2)}
           AS invested_capital
       FROM ib),
s2 AS (SELECT *, {r('ebit * (1 - tax_rate)', 2)} AS nopat FROM s1),
s3 AS (SELECT *, {r(div('100 * nopat', 'invested_capital'), 2)} AS roic_pct FROM s2)
SELECT company_id, fiscal_year, nopat, invested_capital, roic_pct, {r('roic_pct - 8', 2)} AS spread_pct,
  CASE WHEN roic_pct > 8 THEN 'VALUE CREATING' WHEN roic_pct > 0 THEN 'VALUE NEUTRAL'
       ELSE 'VALUE DESTROYING' END AS value_status
FROM s3
"""

WORKING_CAPITAL = f"""WITH {_INCOME_BALANCE},
d AS (SELECT company_id, fiscal_year,
        {div('365 * coalesce(accounts_receivable_net, 0)', 'total_revenue')} AS dso_u,
        {div('365 * coalesce(inventories, 0)', 'cost_of_revenue')} AS dio_u,
        {div('365 * coalesce(accounts_payable, 0)', 'cost_of_revenue')} AS dpo_u,
        coalesce(total_current_assets, 0) - coalesce(total_current_liabilities, 0) AS working_capital,
        total_revenue,
        row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year) AS pos
      FROM ib),
e AS (SELECT *, {r('dso_u + dio_u - dpo_u', 1)} AS cash_cycle FROM d)
SELECT e.company_id, e.fiscal_year, {r('e.dso_u', 1)} AS dso, {r('e.dio_u', 1)} AS dio, {r('e.dpo_u', 1)} AS dpo,
  e.cash_cycle, e.working_capital, {r(div('100 * e.working_capital', 'e.total_revenue'), 2)} AS wc_pct_revenue,
  {r('e.cash_cycle - p.cash_cycle', 1)} AS cycle_change
FROM e LEFT JOIN e p ON p.company_id = e.company_id AND p.pos = e.pos - 1
"""

RANKING_ENGINE = f"""WITH {RATIO_INPUTS}
SELECT company_id, fiscal_year,
  rank() OVER (PARTITION BY gics_sector_code, fiscal_year ORDER BY ebitda_margin_pct DESC NULLS LAST)::INTEGER
    AS ebitda_margin_rank,
  ntile(5) OVER (PARTITION BY gics_sector_code, fiscal_year
                 ORDER BY ebitda_margin_pct DESC NULLS LAST, company_id)::INTEGER AS ebitda_margin_quintile,
  dense_rank() OVER (PARTITION BY gics_sector_code, fiscal_year ORDER BY roe_pct DESC NULLS LAST)::INTEGER
    AS roe_dense_rank,
  cume_dist() OVER (PARTITION BY gics_sector_code, fiscal_year ORDER BY roe_pct ASC NULLS FIRST) AS roe_cume_dist,
  {r('100 * percent_rank() OVER (PARTITION BY gics_sector_code, fiscal_year ORDER BY net_margin_pct ASC NULLS FIRST)', 1)}
    AS net_margin_percentile,
  {r(div('100 * rev', 'sum(rev) OVER (PARTITION BY gics_sector_code, fiscal_year)'), 2)} AS revenue_share_pct,
  row_number() OVER (PARTITION BY fiscal_year ORDER BY rev DESC NULLS LAST, company_id)::INTEGER
    AS revenue_row_number,
  ntile(4) OVER (PARTITION BY fiscal_year ORDER BY roe_pct DESC NULLS LAST, company_id)::INTEGER AS roe_quartile,
  lag(rev) OVER (PARTITION BY company_id ORDER BY fiscal_year) AS prev_revenue,
  lead(rev) OVER (PARTITION BY company_id ORDER BY fiscal_year) AS next_revenue,
  first_value(rev) OVER (PARTITION BY company_id ORDER BY fiscal_year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_revenue,
  last_value(rev) OVER (PARTITION BY company_id ORDER BY fiscal_year
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_revenue,
  sum(ni) OVER (PARTITION BY company_id ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS running_net_income,
  {r('avg(ebitda_margin_pct) OVER (PARTITION BY company_id ORDER BY fiscal_year ROWS 2 PRECEDING)', 2)}
    AS ebitda_margin_3y_avg,
  {r('stddev_samp(roe_pct) OVER (PARTITION BY company_id ORDER BY fiscal_year ROWS 4 PRECEDING)', 2)}
    AS roe_stddev_5y
FROM ratios
"""

_INCOME_SECTOR = f"""{INC}, {CURRENT},
s AS (SELECT i.*, cu.gics_sector_code FROM inc i LEFT JOIN cur cu ON cu.company_id = i.company_id)"""

REVENUE_TREND = f"""WITH {_INCOME_SECTOR},
p AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year) AS pos FROM s)
SELECT a.company_id, a.fiscal_year, a.total_revenue,
  {r(div('100 * (a.total_revenue - b.total_revenue)', 'abs(b.total_revenue)'), 1)} AS revenue_growth_pct,
  CASE WHEN {div('a.total_revenue', 'c.total_revenue')} > 0
       THEN {r('100 * (pow(' + div('a.total_revenue', 'c.total_revenue') + ', 1.0 / 3) - 1)', 1)} END AS cagr_3y_pct,
  {r('avg(a.total_revenue::DOUBLE) OVER (PARTITION BY a.company_id ORDER BY a.fiscal_year ROWS 2 PRECEDING)', 2)}
    AS revenue_3y_avg,
  rank() OVER (PARTITION BY a.gics_sector_code, a.fiscal_year ORDER BY a.total_revenue DESC NULLS LAST)::INTEGER
    AS sector_rank,
  {r('100 * percent_rank() OVER (PARTITION BY a.gics_sector_code, a.fiscal_year ORDER BY a.total_revenue ASC NULLS LAST)', 0)}
    AS sector_percentile,
  max(a.total_revenue) OVER (PARTITION BY a.gics_sector_code, a.fiscal_year) - a.total_revenue AS gap_to_leader,
  {r(div('100 * a.total_revenue', 'sum(coalesce(a.total_revenue, 0)) OVER (PARTITION BY a.gics_sector_code, a.fiscal_year)'), 2)}
    AS sector_share_pct,
  sum(coalesce(a.total_revenue, 0)) OVER (PARTITION BY a.company_id ORDER BY a.fiscal_year
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM p a
LEFT JOIN p b ON b.company_id = a.company_id AND b.pos = a.pos - 1
LEFT JOIN p c ON c.company_id = a.company_id AND c.pos = a.pos - 3
"""

CONSISTENT_GROWERS = f"""WITH {INC}
SELECT a.company_id, a.fiscal_year AS start_year, a.total_revenue AS revenue_y1, b.total_revenue AS revenue_y2,
  c.total_revenue AS revenue_y3,
  {r(div('100 * (b.total_revenue - a.total_revenue)', 'a.total_revenue'), 1)} AS growth_1_pct,
  {r(div('100 * (c.total_revenue - b.total_revenue)', 'b.total_revenue'), 1)} AS growth_2_pct
FROM inc a
JOIN inc b ON b.company_id = a.company_id AND b.fiscal_year = a.fiscal_year + 1
JOIN inc c ON c.company_id = a.company_id AND c.fiscal_year = a.fiscal_year + 2
WHERE b.total_revenue > a.total_revenue AND c.total_revenue > b.total_revenue
"""

MARGIN_IMPROVERS = f"""WITH {INC},
m AS (SELECT company_id, fiscal_year, {r(div('100 * net_income', 'total_revenue'), 2)} AS nm FROM inc)
SELECT a.company_id, a.fiscal_year AS start_year, a.nm AS margin_y1, b.nm AS margin_y2, c.nm AS margin_y3,
  {r('b.nm - a.nm', 2)} AS delta_1, {r('c.nm - b.nm', 2)} AS delta_2
FROM m a
JOIN m b ON b.company_id = a.company_id AND b.fiscal_year = a.fiscal_year + 1
JOIN m c ON c.company_id = a.company_id AND c.fiscal_year = a.fiscal_year + 2
WHERE b.nm > a.nm AND c.nm > b.nm
"""

REVENUE_BRIDGE = f"""WITH {INC}
SELECT a.company_id, a.fiscal_year,
  a.total_revenue, a.total_revenue - b.total_revenue AS total_delta,
  a.service_revenue, a.service_revenue - b.service_revenue AS service_delta,
  a.product_revenue, a.product_revenue - b.product_revenue AS product_delta,
  a.operating_income, a.operating_income - b.operating_income AS ebit_delta,
  {r(div('100 * (a.total_revenue - b.total_revenue)', 'abs(b.total_revenue)'), 1)} AS revenue_growth_pct
FROM inc a JOIN inc b ON b.company_id = a.company_id AND b.fiscal_year = a.fiscal_year - 1
"""

METRIC_PIVOT = f"""WITH {INC},
y AS (SELECT * FROM inc WHERE fiscal_year BETWEEN 2021 AND 2025),
m AS (
  SELECT company_id, fiscal_year, 'REVENUE' AS metric, total_revenue::DOUBLE AS v FROM y
  UNION ALL SELECT company_id, fiscal_year, 'GROSS_PROFIT',
    (coalesce(total_revenue, 0) - coalesce(cost_of_revenue, 0))::DOUBLE FROM y
  UNION ALL SELECT company_id, fiscal_year, 'EBIT', operating_income::DOUBLE FROM y
  UNION ALL SELECT company_id, fiscal_year, 'NET_INCOME', net_income::DOUBLE FROM y
  UNION ALL SELECT company_id, fiscal_year, 'EPS', eps_diluted::DOUBLE FROM y)
SELECT company_id, metric,
  max(CASE WHEN fiscal_year = 2021 THEN v END) AS FY2021,
  max(CASE WHEN fiscal_year = 2022 THEN v END) AS FY2022,
  max(CASE WHEN fiscal_year = 2023 THEN v END) AS FY2023,
  max(CASE WHEN fiscal_year = 2024 THEN v END) AS FY2024,
  max(CASE WHEN fiscal_year = 2025 THEN v END) AS FY2025
FROM m GROUP BY company_id, metric
"""

TOP_YEARS = f"""WITH {INC},
ranked AS (
  SELECT company_id, fiscal_year, net_income, total_revenue,
    row_number() OVER (PARTITION BY company_id ORDER BY net_income DESC, fiscal_year DESC) AS position
  FROM inc WHERE net_income IS NOT NULL)
SELECT company_id, position::INTEGER AS position, fiscal_year, net_income,
  {r(div('100 * net_income', 'total_revenue'), 1)} AS net_margin_pct
FROM ranked WHERE position <= 2
"""

IQR_OUTLIERS = f"""WITH {_INCOME_SECTOR},
m AS (SELECT company_id, fiscal_year, gics_sector_code, {div('100 * net_income', 'total_revenue')} AS nm
      FROM s WHERE {div('100 * net_income', 'total_revenue')} IS NOT NULL),
q AS (SELECT gics_sector_code, fiscal_year, quantile_cont(nm, 0.25) AS q1, quantile_cont(nm, 0.75) AS q3
      FROM m GROUP BY gics_sector_code, fiscal_year),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT m.company_id, m.fiscal_year, m.gics_sector_code, {r('m.nm', 2)} AS net_margin_pct,
  {r('f.q1', 2)} AS q1, {r('f.q3', 2)} AS q3, {r('f.iqr', 2)} AS iqr, {r('f.lo', 2)} AS lower_fence,
  {r('f.hi', 2)} AS upper_fence,
  CASE WHEN m.nm < f.lo OR m.nm > f.hi THEN 'OUTLIER' ELSE 'NORMAL' END AS status
FROM m JOIN f ON f.gics_sector_code IS NOT DISTINCT FROM m.gics_sector_code AND f.fiscal_year = m.fiscal_year
"""

REVENUE_GROWTH_INDEX = f"""WITH RECURSIVE {INC},
fy AS (SELECT min(fiscal_year) AS y0 FROM inc),
idx(company_id, fiscal_year, year_index, rev, v) AS (
  SELECT i.company_id, i.fiscal_year, 0, i.total_revenue::DOUBLE, 10000.0::DOUBLE
  FROM inc i, fy WHERE i.fiscal_year = fy.y0
  UNION ALL
  SELECT i.company_id, i.fiscal_year, x.year_index + 1, i.total_revenue::DOUBLE,
    x.v * (1 + (i.total_revenue::DOUBLE - x.rev) / NULLIF(x.rev, 0))
  FROM idx x JOIN inc i ON i.company_id = x.company_id AND i.fiscal_year = x.fiscal_year + 1
  WHERE x.year_index + 1 < 10)
SELECT company_id, fiscal_year, year_index::INTEGER AS year_index, {r('v', 2)} AS value FROM idx
"""

EXECUTIVE_SCORECARD = f"""WITH {SCORECARD}
SELECT company_id, fiscal_year, revenue_status, ebitda_status, leverage_status, roe_status, fcf_status,
  green_count::INTEGER AS green_count,
  CASE WHEN green_count >= 4 THEN 'STRONG PERFORMER' WHEN green_count >= 2 THEN 'ADEQUATE PERFORMER'
       ELSE 'UNDERPERFORMER' END AS performance_band
FROM score2
"""

KPI_TRAFFIC_LIGHTS = f"""WITH {SCORECARD}
SELECT company_id, fiscal_year, revenue_status, ebitda_status, leverage_status, roe_status, fcf_status,
  ((revenue_status = 'GREEN')::INTEGER + (ebitda_status = 'GREEN')::INTEGER + (leverage_status = 'GREEN')::INTEGER
   + (roe_status = 'GREEN')::INTEGER + ({r('fcf / 1e6', 2)} > 0)::INTEGER)::INTEGER AS kpi_green_count
FROM score2
"""

SENSITIVITY_GRID = f"""WITH {_INCOME_BALANCE},
sc(scenario, ebitda_bps, rate_bps) AS (VALUES ('BASE', 0, 0), ('MILD_DOWNTURN', -500, 50),
  ('SEVERE_DOWNTURN', -1500, 150), ('MILD_UPSIDE', 300, -25), ('STRONG_UPSIDE', 800, -75)),
x AS (SELECT ib.company_id, sc.scenario, sc.ebitda_bps, sc.rate_bps,
        (coalesce(operating_income, 0) + coalesce(depreciation_amortization, 0))::DOUBLE
          * (1 + sc.ebitda_bps / 10000.0) AS shocked_ebitda,
        abs(coalesce(interest_expense, 0))::DOUBLE * (1 + sc.rate_bps / 10000.0) AS shocked_interest,
        (coalesce(short_term_debt, 0) + coalesce(long_term_debt, 0) - coalesce(cash_equivalents, 0)
         - coalesce(short_term_investments, 0))::DOUBLE AS nd
      FROM ib CROSS JOIN sc WHERE ib.fiscal_year = 2024)
SELECT company_id, scenario, ebitda_bps::INTEGER AS ebitda_bps, rate_bps::INTEGER AS rate_bps, shocked_ebitda,
  shocked_interest, {r(div('nd', 'shocked_ebitda'), 2)} AS leverage,
  {r(div('shocked_ebitda', 'shocked_interest'), 2)} AS coverage
FROM x
"""

STRESS_TEST = f"""WITH {RATIO_INPUTS},
cases(case_name, rs, ms, xs) AS (VALUES ('BASE', 0.0, 0.0, 0.0), ('STRESSED', -0.2, -5.0, 0.5)),
x AS (SELECT company_id, fiscal_year, case_name, rev * (1 + rs) AS revenue, ebitda_margin_pct + ms AS ebitda_margin,
        abs(intexp) * (1 + xs) AS interest, std + ltd - cash - sti AS nd
      FROM ratios CROSS JOIN cases),
y AS (SELECT *, revenue * ebitda_margin / 100 AS ebitda FROM x)
SELECT company_id, fiscal_year, case_name, revenue, ebitda_margin, ebitda, interest, ebitda - interest AS net_income,
  {r(div('ebitda', 'interest'), 2)} AS coverage, {r(div('nd', 'ebitda'), 2)} AS leverage
FROM y
"""

DCF_MATRIX = f"""WITH {CF},
f AS (SELECT company_id, fiscal_year,
        (coalesce(cash_from_operations, 0) + coalesce(capital_expenditures, 0))::DOUBLE AS fcf FROM cf),
latest AS (SELECT f.company_id, f.fiscal_year AS base_year, f.fcf AS base_fcf FROM f
           WHERE f.fcf > 0 AND f.fiscal_year = (SELECT max(g.fiscal_year) FROM f g
                                                WHERE g.company_id = f.company_id AND g.fcf > 0)),
rates(wacc_pct, growth_pct) AS (VALUES (7.0, 3.0), (9.0, 3.0), (11.0, 3.0), (13.0, 2.0), (15.0, 1.0))
SELECT company_id, wacc_pct::DOUBLE AS wacc_pct, growth_pct::DOUBLE AS growth_pct, base_year, base_fcf,
  base_fcf * (1 + growth_pct / 100) / (wacc_pct / 100 - growth_pct / 100) AS terminal_value,
  base_fcf * (1 + growth_pct / 100) / (wacc_pct / 100 - growth_pct / 100) / pow(1 + wacc_pct / 100, 5)
    AS enterprise_value
FROM latest CROSS JOIN rates
"""
