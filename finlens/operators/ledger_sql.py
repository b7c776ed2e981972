"""DuckDB SQL stating what the trial balance returns."""

from __future__ import annotations

TRIAL_BALANCE_USD = """WITH rates AS (
  SELECT quote, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS rate_date, spot_rate
  FROM (SELECT *, upper(trim(quote_currency)) AS quote,
          row_number() OVER (PARTITION BY upper(trim(quote_currency)), date_key ORDER BY created_at DESC, fx_rate_key DESC) AS rn
        FROM fx_rates WHERE upper(trim(base_currency)) = 'USD' AND spot_rate > 0) t
  WHERE rn = 1),
entries AS (
  SELECT DISTINCT transaction_key, company_key, debit_account, credit_account, amount,
    coalesce(posting_date, transaction_date) AS entry_date, coalesce(upper(trim(currency)), 'USD') AS currency
  FROM journal_entries WHERE is_reversed IS DISTINCT FROM true),
posted AS (
  SELECT e.*, CASE WHEN currency = 'USD' THEN amount ELSE round((amount::DOUBLE / spot_rate::DOUBLE)::DECIMAL(38,10), 4) END::DECIMAL(28,4) AS usd,
    (year(entry_date) * 100 + month(entry_date))::INTEGER AS month
  FROM entries e ASOF LEFT JOIN rates r ON e.currency = r.quote AND e.entry_date >= r.rate_date),
sides AS (
  SELECT company_key, debit_account AS account_code, month, usd AS debit, 0 AS credit FROM posted
  WHERE usd IS NOT NULL AND company_key IS NOT NULL AND debit_account IS NOT NULL AND credit_account IS NOT NULL
  UNION ALL
  SELECT company_key, credit_account, month, 0, usd FROM posted
  WHERE usd IS NOT NULL AND company_key IS NOT NULL AND debit_account IS NOT NULL AND credit_account IS NOT NULL)
SELECT company_key, account_code, month, sum(debit) AS debits, sum(credit) AS credits,
  sum(sum(debit) - sum(credit)) OVER (PARTITION BY company_key, account_code ORDER BY month) AS closing_balance
FROM sides GROUP BY company_key, account_code, month
"""
