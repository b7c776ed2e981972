"""DuckDB SQL stating what the data-quality queries return."""

from __future__ import annotations

from finlens.operators.quality import WAREHOUSE_CONSTRAINTS


def _check(name: str, count_sql: str, ok: str) -> str:
    return (f"SELECT '{name}' AS check_name, CASE WHEN {ok} THEN 'PASS' ELSE 'FAIL' END AS status, "
            f"n AS issue_count FROM ({count_sql}) t")


WAREHOUSE_VALIDATION = "\nUNION ALL\n".join([
    _check("BALANCE_EQUATION",
           "SELECT count(*) FILTER (WHERE abs(total_assets - (total_liabilities + total_equity)) > 1) AS n "
           "FROM balance_sheets", "n = 0"),
    _check("NEGATIVE_REVENUE", "SELECT count(*) FILTER (WHERE total_revenue < 0) AS n FROM income_statements",
           "n = 0"),
    _check("INCOME_ROWS", "SELECT count(*) AS n FROM income_statements", "n > 0"),
    _check("BALANCE_ROWS", "SELECT count(*) AS n FROM balance_sheets", "n > 0"),
    _check("CURRENT_COMPANIES", "SELECT count(*) FILTER (WHERE is_current) AS n FROM companies", "n >= 5"),
    _check("FACILITIES", "SELECT count(*) AS n FROM loan_facilities", "n >= 5"),
    _check("CALENDAR_DAYS",
           "SELECT count(*) AS n FROM range(DATE '2010-01-01', DATE '2031-01-01', INTERVAL 1 DAY)", "n >= 7600"),
]) + "\n"


def _rule(name: str, count_sql: str) -> str:
    return (f"SELECT '{name}' AS rule_name, n AS violations, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status "
            f"FROM ({count_sql}) t")


DQ_RULE_RUN = "\nUNION ALL\n".join([
    _rule("NULL_REVENUE", "SELECT count(*) AS n FROM income_statements WHERE total_revenue IS NULL"),
    _rule("NEGATIVE_REVENUE", "SELECT count(*) AS n FROM income_statements WHERE total_revenue < 0"),
    _rule("BALANCE_EQUATION",
          "SELECT count(*) AS n FROM balance_sheets WHERE abs(total_assets - (total_liabilities + total_equity)) > 1"),
    _rule("NONPOSITIVE_PRICE", "SELECT count(*) AS n FROM stock_prices WHERE close_price <= 0"),
    _rule("FUTURE_PRICE_DATE", "SELECT count(*) AS n FROM stock_prices WHERE date_key > 20260101"),
    _rule("DUPLICATE_CURRENT_TICKER",
          "SELECT count(*) AS n FROM (SELECT ticker_symbol FROM companies WHERE is_current "
          "GROUP BY ticker_symbol HAVING count(*) > 1) d"),
    _rule("FUTURE_ACTUALS_YEAR", "SELECT count(*) AS n FROM gl_actuals WHERE fiscal_year > 2026"),
    _rule("PD_RANGE", "SELECT count(*) AS n FROM loan_facilities WHERE pd_pct < 0 OR pd_pct > 100"),
    _rule("LGD_RANGE", "SELECT count(*) AS n FROM loan_facilities WHERE lgd_pct < 0 OR lgd_pct > 100"),
    _rule("RENEWABLES_RANGE",
          "SELECT count(*) AS n FROM esg_reports WHERE renewable_energy_pct < 0 OR renewable_energy_pct > 100"),
]) + "\n"

_FRESHNESS_TABLES = ["companies", "income_statements", "balance_sheets", "cash_flows", "stock_prices", "borrowers",
                     "loan_facilities", "journal_entries", "gl_actuals", "budget_plans", "esg_reports"]

TABLE_FRESHNESS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"max({'updated_at' if t == 'companies' else 'created_at'}) AS last_loaded FROM {t}"
    for t in _FRESHNESS_TABLES) + "\n"


def _constraint_rows() -> list[str]:
    rows = []
    for table, c in WAREHOUSE_CONSTRAINTS.items():
        for col in c.not_null:
            rows.append(f"SELECT '{table}', 'NOT NULL', '{col}', count(*) FILTER (WHERE {col} IS NULL) FROM {table}")
        for kind, cols in [("PRIMARY KEY", c.primary_key)] + [("UNIQUE", u) for u in c.unique]:
            keys = ", ".join(cols)
            rows.append(f"SELECT '{table}', '{kind}', '{','.join(cols)}', "
                        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table}) d)")
        for col, parent, parent_col in c.foreign_keys:
            rows.append(f"SELECT '{table}', 'FOREIGN KEY', '{col}', count(*) FROM {table} "
                        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {parent_col} FROM {parent} "
                        f"WHERE {parent_col} IS NOT NULL)")
    return rows


CONSTRAINT_CHECK = ("SELECT * FROM (\n" + "\nUNION ALL\n".join(_constraint_rows())
                    + "\n) t(table_name, constraint_type, column_name, violations)\n")
