"""DuckDB SQL stating what the portfolio return and risk queries return."""

from __future__ import annotations

from finlens.operators.sql_parts import r

TIME_WEIGHTED_RETURN = f"""WITH held AS (
  SELECT portfolio_id, company_key, date_key, shares_held AS shares, market_price AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id, company_key, date_key ORDER BY created_at DESC, holding_key DESC) AS rn
        FROM portfolio_holdings) t WHERE rn = 1),
days AS (
  SELECT portfolio_id, date_key, sum(shares * price)::DOUBLE AS value,
    lag(date_key) OVER (PARTITION BY portfolio_id ORDER BY date_key) AS before
  FROM held GROUP BY portfolio_id, date_key),
growth AS (
  SELECT d.portfolio_id, d.date_key, any_value(d.value) AS value,
    coalesce(sum(b.shares * t.price)::DOUBLE / nullif(sum(b.shares * b.price), 0)::DOUBLE, 1) AS growth
  FROM days d
  LEFT JOIN held b ON b.portfolio_id = d.portfolio_id AND b.date_key = d.before
    AND EXISTS (SELECT 1 FROM held x WHERE x.portfolio_id = d.portfolio_id AND x.company_key = b.company_key AND x.date_key = d.date_key)
  LEFT JOIN held t ON t.portfolio_id = d.portfolio_id AND t.date_key = d.date_key AND t.company_key = b.company_key
  GROUP BY d.portfolio_id, d.date_key),
months AS (
  SELECT portfolio_id, date_key // 100 AS month, count(*) AS trading_days, arg_max(value, date_key) AS end_value, product(growth) AS growth
  FROM growth GROUP BY portfolio_id, date_key // 100)
SELECT portfolio_id, month::INTEGER AS month, trading_days, end_value, {r("100 * (growth - 1)", 4)} AS month_return_pct,
  {r("100 * (product(growth) OVER (PARTITION BY portfolio_id ORDER BY month) - 1)", 4)} AS total_return_pct
FROM months
"""

PORTFOLIO_VALUE_AT_RISK = """WITH held AS (
  SELECT portfolio_id, company_key, date_key, (shares_held * market_price)::DOUBLE AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id, company_key, date_key ORDER BY created_at DESC, holding_key DESC) AS rn,
          max(date_key) OVER (PARTITION BY portfolio_id) AS last_key FROM portfolio_holdings) t
  WHERE rn = 1 AND date_key = last_key),
closes AS (
  SELECT company_id, date_key, close_price::DOUBLE AS close
  FROM (SELECT c.company_id, p.*, row_number() OVER (PARTITION BY c.company_id, date_key ORDER BY created_at DESC, stock_price_key DESC) AS rn
        FROM stock_prices p JOIN companies c USING (company_key) WHERE close_price > 0) t
  WHERE rn = 1),
returns AS (SELECT *, close / lag(close) OVER (PARTITION BY company_id ORDER BY date_key) - 1 AS change FROM closes),
days AS (SELECT DISTINCT date_key FROM closes WHERE date_key > (SELECT min(date_key) FROM closes)),
books AS (SELECT portfolio_id, date_key AS last_key, sum(value) AS portfolio_value FROM held GROUP BY ALL),
losses AS (
  SELECT b.portfolio_id, d.date_key, -sum(coalesce(h.value * r.change, 0)) AS loss
  FROM books b JOIN days d ON d.date_key <= b.last_key
  JOIN (SELECT portfolio_id, value, company_id FROM held LEFT JOIN companies USING (company_key)) h ON h.portfolio_id = b.portfolio_id
  LEFT JOIN returns r ON r.company_id = h.company_id AND r.date_key = d.date_key
  GROUP BY b.portfolio_id, d.date_key),
placed AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY loss) AS place, count(*) OVER (PARTITION BY portfolio_id) AS n FROM losses),
risk AS (
  SELECT portfolio_id, c AS confidence_pct, any_value(n) AS scenarios, min(loss) FILTER (WHERE 100 * place >= c * n) AS value_at_risk,
    avg(loss) FILTER (WHERE 100 * place >= c * n) AS expected_shortfall
  FROM placed, (VALUES (95), (99)) v(c) GROUP BY portfolio_id, c)
SELECT b.portfolio_id, c AS confidence_pct, strptime(last_key::VARCHAR, '%Y%m%d')::DATE AS last_day, portfolio_value,
  coalesce(scenarios, 0) AS scenarios, value_at_risk, expected_shortfall
FROM books b CROSS JOIN (VALUES (95), (99)) v(c) LEFT JOIN risk r ON r.portfolio_id = b.portfolio_id AND r.confidence_pct = c
"""
