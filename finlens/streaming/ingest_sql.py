"""DuckDB SQL stating what the streaming ingest tables hold once the whole feed has arrived."""

from __future__ import annotations

STREAMING_PRICE_INGEST = """SELECT company_key, date_key,
  arg_max(stock_price_key, (created_at, stock_price_key)) AS stock_price_key,
  arg_max(close_price, (created_at, stock_price_key)) AS close_price,
  count(*) AS deliveries
FROM stock_prices GROUP BY company_key, date_key
"""

STREAMING_JOURNAL_INGEST = """SELECT vendor_id, transaction_date, count(*) AS payment_count,
  sum(amount) AS payment_total
FROM (SELECT DISTINCT * FROM journal_entries)
WHERE transaction_type = 'PAYMENT' AND is_reversed = false
GROUP BY vendor_id, transaction_date
"""
