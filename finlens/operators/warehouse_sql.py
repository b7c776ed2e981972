"""DuckDB SQL stating what the warehouse maintenance queries return."""

from __future__ import annotations

FK_BACKFILL = """WITH low AS (
  SELECT trim(gics_sector_code) AS sector, min(industry_key) AS fill FROM industries GROUP BY trim(gics_sector_code))
SELECT c.company_key, c.company_id, c.gics_sector_code, coalesce(c.industry_key, low.fill)::INTEGER AS industry_key,
  (c.industry_key IS NULL AND low.fill IS NOT NULL) AS backfilled
FROM companies c LEFT JOIN low ON low.sector = trim(c.gics_sector_code)
"""


def _state(day: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id
                                              ORDER BY scd_start_date DESC, company_key DESC) AS rn
                 FROM companies
                 WHERE scd_start_date <= DATE '{day}' AND (scd_end_date IS NULL OR scd_end_date >= DATE '{day}')) t
  WHERE rn = 1)"""


CHANGE_AUDIT = f"""WITH {_state('2022-01-01', 'b')}, {_state('2025-01-01', 'a')}
SELECT coalesce(b.company_id, a.company_id) AS company_id,
  CASE WHEN b.company_id IS NULL THEN 'INSERT' WHEN a.company_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
  b.ticker_symbol AS old_ticker, a.ticker_symbol AS new_ticker, b.company_name AS old_name, a.company_name AS new_name
FROM b FULL JOIN a ON a.company_id = b.company_id
WHERE b.company_id IS NULL OR a.company_id IS NULL OR b.ticker_symbol IS DISTINCT FROM a.ticker_symbol
   OR b.company_name IS DISTINCT FROM a.company_name
"""

FACT_KEY_LOOKUP = """WITH cur AS (SELECT company_id, max(company_key) AS ck FROM companies WHERE is_current GROUP BY company_id)
SELECT i.income_stmt_key, i.company_key, cur.ck AS current_company_key, v.company_id,
  CASE WHEN cur.ck IS NOT NULL THEN 'LOADED' ELSE 'REJECTED' END AS status
FROM income_statements i
LEFT JOIN companies v ON v.company_key = i.company_key
LEFT JOIN cur ON cur.company_id = v.company_id
"""

INCREMENTAL_LOAD = """WITH x AS (
  SELECT v.company_id, i.* FROM income_statements i JOIN companies v ON v.company_key = i.company_key),
y AS (SELECT *, row_number() OVER (PARTITION BY company_id, period_type, fiscal_year, fiscal_quarter
                                   ORDER BY filing_date DESC NULLS LAST, income_stmt_key DESC) AS rn FROM x)
SELECT company_id, period_type, fiscal_year, fiscal_quarter, income_stmt_key, total_revenue, net_income
FROM y WHERE rn = 1
"""

_INGEST = {
    "companies": None, "income_statements": ("companies", "company_key"),
    "balance_sheets": ("companies", "company_key"), "cash_flows": ("companies", "company_key"),
    "stock_prices": ("companies", "company_key"), "borrowers": None,
    "loan_facilities": ("borrowers", "borrower_key"), "journal_entries": ("companies", "company_key"),
    "gl_actuals": ("companies", "company_key"), "budget_plans": ("companies", "company_key"),
    "esg_reports": ("companies", "company_key"),
}


def _ingest_row(table: str, parent) -> str:
    orphans = "0" if parent is None else (
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE d.{parent[1]} IS NOT NULL "
        f"AND d.{parent[1]} NOT IN (SELECT {parent[1]} FROM {parent[0]} WHERE {parent[1]} IS NOT NULL))")
    return (f"SELECT '{table}' AS table_name, rows_read, rows_read - distinct_rows AS exact_copies, orphans, "
            f"distinct_rows - orphans AS loaded FROM (SELECT (SELECT count(*) FROM {table}) AS rows_read, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows, {orphans} AS orphans) t")


RAW_FEED_INGEST = "\nUNION ALL\n".join(_ingest_row(t, p) for t, p in _INGEST.items()) + "\n"
