"""DuckDB SQL stating what the price queries return (pairwise correlation as a self-join on dates)."""

from __future__ import annotations

from finlens.operators.sql_parts import CURRENT, div, r

_PRICES = """kept AS (
  SELECT s.*, count(*) OVER (PARTITION BY s.company_key, s.date_key) - 1 AS replaced,
    row_number() OVER (PARTITION BY s.company_key, s.date_key
                       ORDER BY s.created_at DESC NULLS LAST, s.stock_price_key DESC) AS rn
  FROM stock_prices s WHERE s.company_key IN (SELECT company_key FROM companies)),
px AS (
  SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS trade_date,
    coalesce(adj_close_price, close_price)::DOUBLE AS p
  FROM kept WHERE rn = 1)"""

PRICE_LOAD = f"""WITH {_PRICES}
SELECT company_key, trade_date, stock_price_key, close_price, adj_close_price, replaced FROM px
"""


def _w(frame: str = "") -> str:
    return f"OVER (PARTITION BY company_key ORDER BY trade_date {frame})"


def _rows(n: int) -> str:
    return _w(f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")


TECHNICAL_INDICATORS = f"""WITH {_PRICES},
a AS (
  SELECT company_key, trade_date, p,
    {r(div('100 * (p - lag(p) ' + _w() + ')', 'lag(p) ' + _w()), 4)} AS return_pct,
    avg(p) {_rows(5)} AS ma5, avg(p) {_rows(20)} AS ma20, avg(p) {_rows(50)} AS ma50, avg(p) {_rows(200)} AS ma200,
    coalesce(stddev_samp(p) {_rows(20)}, 0) AS sd20
  FROM px),
b AS (SELECT *, stddev_samp(return_pct) {_rows(21)} AS vol FROM a)
SELECT company_key, trade_date, return_pct, {r('ma5', 4)} AS ma_5, {r('ma20', 4)} AS ma_20, {r('ma50', 4)} AS ma_50,
  {r('ma200', 4)} AS ma_200, {r('ma20 + 2 * sd20', 4)} AS bb_upper, {r('ma20 - 2 * sd20', 4)} AS bb_lower,
  {r('vol * sqrt(252)', 4)} AS volatility_21,
  CASE WHEN p > ma20 AND ma20 > ma50 AND ma50 > ma200 THEN 'STRONG UPTREND'
       WHEN p < ma20 AND ma20 < ma50 AND ma50 < ma200 THEN 'STRONG DOWNTREND'
       WHEN p > ma50 THEN 'MODERATE UPTREND' WHEN p < ma50 THEN 'MODERATE DOWNTREND' ELSE 'SIDEWAYS' END AS trend,
  CASE WHEN p > ma20 + 2 * sd20 THEN 'ABOVE UPPER BAND' WHEN p < ma20 - 2 * sd20 THEN 'BELOW LOWER BAND'
       ELSE 'WITHIN BANDS' END AS band_signal
FROM b
"""

MOMENTUM_RSI = f"""WITH {_PRICES},
a AS (
  SELECT company_key, trade_date, p, volume,
    max(p) {_rows(252)} AS high_252, min(p) {_rows(252)} AS low_252,
    avg(volume::DOUBLE) {_rows(20)} AS vol20,
    lag(p, 21) {_w()} AS b21, lag(p, 63) {_w()} AS b63, lag(p, 252) {_w()} AS b252,
    p - lag(p) {_w()} AS chg
  FROM px),
b AS (
  SELECT *, avg(CASE WHEN chg > 0 THEN chg ELSE 0 END) {_rows(14)} AS ag,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0 END) {_rows(14)} AS al
  FROM a),
c AS (SELECT *, CASE WHEN ag <> 0 AND al <> 0 THEN 100 - 100 / (1 + ag / al) END AS rsi FROM b)
SELECT company_key, trade_date, high_252, low_252, {r(div('p - low_252', 'high_252 - low_252'), 4)} AS range_position,
  {r(div('volume', 'vol20'), 4)} AS volume_ratio,
  {r('100 * (' + div('p', 'b21') + ' - 1)', 4)} AS momentum_21,
  {r('100 * (' + div('p', 'b63') + ' - 1)', 4)} AS momentum_63,
  {r('100 * (' + div('p', 'b252') + ' - 1)', 4)} AS momentum_252,
  {r('rsi', 2)} AS rsi_14,
  CASE WHEN rsi > 70 THEN 'OVERBOUGHT' WHEN rsi < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_signal
FROM c
"""

CORRELATION_MATRIX = f"""WITH {_PRICES},
rr AS (SELECT company_key, trade_date, {div('p - lag(p) ' + _w(), 'lag(p) ' + _w())} AS ret
       FROM px WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
x AS (SELECT a.company_key AS ca, b.company_key AS cb, a.ret AS ra, b.ret AS rb
      FROM rr a JOIN rr b ON a.trade_date = b.trade_date AND a.company_key < b.company_key
      WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL)
SELECT ca AS company_a, cb AS company_b,
  {r(div('covar_samp(ra, rb)', 'stddev_samp(ra) * stddev_samp(rb)'), 4)} AS correlation, count(*) AS observations
FROM x GROUP BY ca, cb HAVING count(*) >= 20
"""

COMPOUND_GROWTH = f"""WITH {_PRICES},
a AS (SELECT company_key, trade_date,
        coalesce({r(div('100 * (p - lag(p) ' + _w() + ')', 'lag(p) ' + _w()), 4)}, 0) AS return_pct
      FROM px WHERE trade_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'),
b AS (SELECT *, 10000 * product(1 + return_pct / 100)
                  {_w('ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')} AS v FROM a)
SELECT company_key, trade_date, return_pct, {r('v', 2)} AS value, {r('100 * (v / 10000 - 1)', 2)} AS cumulative_pct
FROM b
"""

STOCK_RETURNS = f"""WITH {_PRICES}, {CURRENT},
s AS (SELECT px.company_key, px.trade_date, px.close_price, px.market_cap_m, cu.gics_sector_code,
        100 * ({div('px.close_price', 'lag(px.close_price) OVER (PARTITION BY px.company_key ORDER BY px.trade_date)')} - 1)
          AS daily,
        {div('px.close_price', 'first_value(px.close_price) OVER (PARTITION BY px.company_key ORDER BY px.trade_date)')}
          AS growth,
        min(px.close_price) OVER (PARTITION BY px.company_key) AS low_all,
        max(px.close_price) OVER (PARTITION BY px.company_key) AS high_all
      FROM px JOIN companies v ON v.company_key = px.company_key
      LEFT JOIN cur cu ON cu.company_id = v.company_id),
t AS (SELECT *, avg(daily) OVER (PARTITION BY gics_sector_code, trade_date) AS sector_mean FROM s)
SELECT company_key, trade_date, {r('daily', 2)} AS daily_return_pct, {r('100 * (growth - 1)', 1)} AS since_first_pct,
  {r('10000 * growth', 2)} AS value_of_10k, low_all, high_all,
  {r(div('100 * (close_price - low_all)', 'high_all - low_all'), 1)} AS range_position_pct,
  {r('daily - sector_mean', 2)} AS excess_return_pct, {r('market_cap_m / 1000', 2)} AS market_cap_bn
FROM t
"""
