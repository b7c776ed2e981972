"""DuckDB SQL stating what the ESG intensity and enterprise report queries return."""

from __future__ import annotations

from finlens.operators.sql_parts import INC, SCORECARD, div, r

_ESG = """esg AS (
  SELECT * FROM (
    SELECT v.company_id, s.*,
      row_number() OVER (PARTITION BY v.company_id, s.report_year
                         ORDER BY CASE s.data_source WHEN 'ANNUAL_REPORT' THEN 0 WHEN 'THIRD_PARTY' THEN 1 ELSE 2 END,
                                  s.esg_key DESC) AS rn
    FROM esg_reports s JOIN (SELECT company_key AS ck, company_id FROM companies) v ON v.ck = s.company_key) t
  WHERE rn = 1),
intensity AS (
  SELECT e.company_id, e.report_year, e.data_source,
    coalesce(e.scope1_emissions_tco2e, 0) + coalesce(e.scope2_emissions_tco2e, 0)
      + coalesce(e.scope3_emissions_tco2e, 0) AS total_emissions,
    e.energy_consumption_gwh, i.total_revenue
  FROM esg e LEFT JOIN inc i ON i.company_id = e.company_id AND i.fiscal_year = e.report_year)"""

ESG_INTENSITY = f"""WITH {INC}, {_ESG}
SELECT company_id, report_year, data_source, total_emissions,
  {r(div('total_emissions', 'total_revenue'), 2)} AS carbon_intensity,
  {r(div('energy_consumption_gwh', 'total_revenue'), 4)} AS energy_intensity
FROM intensity
"""

_NORMAL = "lower(trim(regexp_replace({}, '\\s+', ' ', 'g')))"

ENTERPRISE_360 = f"""WITH {SCORECARD}, {_ESG},
el AS (
  SELECT {_NORMAL.format('b.borrower_name')} AS nm, count(*) AS facility_count,
    sum(f.outstanding_balance) AS total_outstanding,
    sum(CASE WHEN f.pd_pct IS NOT NULL AND f.lgd_pct IS NOT NULL
             THEN f.pd_pct::DOUBLE / 100 * f.lgd_pct::DOUBLE / 100
                  * (f.outstanding_balance::DOUBLE + 0.75 * (f.commitment_usd - f.outstanding_balance)::DOUBLE) END)
      AS total_expected_loss
  FROM loan_facilities f JOIN borrowers b ON b.borrower_key = f.borrower_key
  GROUP BY {_NORMAL.format('b.borrower_name')}),
credit AS (
  SELECT cu.company_id, sum(el.facility_count) AS facility_count, sum(el.total_outstanding) AS total_outstanding,
    sum(el.total_expected_loss) AS total_expected_loss
  FROM cur cu JOIN el ON el.nm = {_NORMAL.format('cu.company_name')} GROUP BY cu.company_id)
SELECT s.company_id, s.fiscal_year,
  CASE WHEN s.green_count >= 4 THEN 'STRONG PERFORMER' WHEN s.green_count >= 2 THEN 'ADEQUATE PERFORMER'
       ELSE 'UNDERPERFORMER' END AS performance_band,
  x.total_emissions, coalesce(c.facility_count, 0) AS facility_count, c.total_outstanding, c.total_expected_loss
FROM score2 s
LEFT JOIN intensity x ON x.company_id = s.company_id AND x.report_year = s.fiscal_year
LEFT JOIN credit c ON c.company_id = s.company_id
"""
