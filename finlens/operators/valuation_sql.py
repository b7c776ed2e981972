"""DuckDB SQL stating what the valuation history returns."""

from __future__ import annotations


def _public(table: str, key: str, name: str) -> str:
    """The statement that counts on each price's day, by a join over all filings up to it."""
    return f"""{name} AS (
  SELECT * FROM (
    SELECT p.company_key AS ck, p.date_key AS dk, s.*,
      row_number() OVER (PARTITION BY p.company_key, p.date_key ORDER BY s.fiscal_year DESC, s.filing_date DESC, s.{key} DESC) AS best
    FROM prices p JOIN companies v ON v.company_id = p.company_id JOIN {table} s ON s.company_key = v.company_key
    WHERE s.period_type = 'ANNUAL' AND s.filing_date <= p.day) t
  WHERE best = 1)"""


VALUATION_HISTORY = f"""WITH prices AS (
  SELECT company_key, company_id, date_key, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day, market_cap_m::DOUBLE AS cap
  FROM (SELECT p.*, c.company_id, row_number() OVER (PARTITION BY company_key, date_key ORDER BY p.created_at DESC, stock_price_key DESC) AS rn
        FROM stock_prices p JOIN companies c USING (company_key)) t
  WHERE rn = 1),
{_public("income_statements", "income_stmt_key", "inc")},
{_public("balance_sheets", "balance_sheet_key", "bal")}
SELECT p.company_key, p.day AS trade_date, inc.fiscal_year AS statement_year,
  CASE WHEN net_income > 0 THEN cap / net_income::DOUBLE END AS price_earnings,
  CASE WHEN total_revenue > 0 THEN cap / total_revenue::DOUBLE END AS price_sales,
  CASE WHEN total_equity > 0 THEN cap / total_equity::DOUBLE END AS price_book,
  CASE WHEN coalesce(operating_income, 0) + coalesce(depreciation_amortization, 0) > 0 AND bal.ck IS NOT NULL
       THEN (cap + (coalesce(short_term_debt, 0) + coalesce(long_term_debt, 0) - coalesce(cash_equivalents, 0)
                    - coalesce(short_term_investments, 0))::DOUBLE)
            / (coalesce(operating_income, 0) + coalesce(depreciation_amortization, 0))::DOUBLE END AS ev_to_ebitda
FROM prices p
LEFT JOIN inc ON inc.ck = p.company_key AND inc.dk = p.date_key
LEFT JOIN bal ON bal.ck = p.company_key AND bal.dk = p.date_key
"""
