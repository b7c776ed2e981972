"""DuckDB SQL stating what the journal forensics queries return (plain windows over payees)."""

from __future__ import annotations

_DUPLICATES = """pay AS (
  SELECT *, upper(trim(currency)) AS ccy FROM (SELECT DISTINCT * FROM journal_entries)
  WHERE transaction_type = 'PAYMENT' AND is_reversed = false AND vendor_id IS NOT NULL),
dw AS (
  SELECT transaction_key, transaction_id, vendor_id, amount,
    count(*) OVER (PARTITION BY vendor_id, amount, ccy ORDER BY transaction_date, transaction_key
                   ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS dup_count,
    lag(transaction_id) OVER (PARTITION BY vendor_id ORDER BY transaction_date, transaction_key)
      AS prev_transaction_id,
    date_diff('day', lag(transaction_date) OVER (PARTITION BY vendor_id ORDER BY transaction_date, transaction_key),
              transaction_date)::INTEGER AS gap_days
  FROM pay),
dups AS (
  SELECT transaction_key, transaction_id, vendor_id, amount, dup_count, prev_transaction_id, gap_days,
    CASE WHEN dup_count >= 3 AND gap_days <= 7 THEN 'CRITICAL' WHEN gap_days <= 14 THEN 'HIGH'
         WHEN gap_days <= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    amount * (dup_count - 1) AS potential_loss
  FROM dw WHERE dup_count > 1)"""

_ANOMALIES = """exp AS (
  SELECT * FROM (SELECT DISTINCT * FROM journal_entries)
  WHERE is_system_generated = false AND debit_account IN ('5000', '6010', '6020', '6030', '7010')),
vend AS (SELECT vendor_id, count(*) AS vendor_txn_count, sum(amount) AS vendor_total
         FROM exp WHERE vendor_id IS NOT NULL GROUP BY vendor_id),
scored AS (
  SELECT transaction_key, vendor_id, amount,
    (CASE WHEN amount % 1 = 0 THEN 10 ELSE 0 END)
    + (CASE WHEN amount BETWEEN 4900 AND 5000 THEN 20 ELSE 0 END)
    + (CASE WHEN amount BETWEEN 9900 AND 10000 THEN 15 ELSE 0 END)
    + (CASE WHEN amount BETWEEN 24900 AND 25000 THEN 15 ELSE 0 END)
    + (CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 15 ELSE 0 END)
    + (CASE WHEN month(transaction_date) IN (3, 6, 9, 12) AND day(transaction_date) >= 28 THEN 10 ELSE 0 END)
    + (CASE WHEN lower(trim(approved_by)) = lower(trim(created_by)) THEN 30 ELSE 0 END)
    + (CASE WHEN approved_by IS NULL AND amount > 5000 THEN 25 ELSE 0 END) AS anomaly_score
  FROM exp),
anoms AS (
  SELECT s.transaction_key, s.vendor_id, s.amount, s.anomaly_score::INTEGER AS anomaly_score,
    CASE WHEN anomaly_score >= 60 THEN 'CRITICAL' WHEN anomaly_score >= 40 THEN 'HIGH'
         WHEN anomaly_score >= 20 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    v.vendor_txn_count, v.vendor_total
  FROM scored s LEFT JOIN vend v ON v.vendor_id = s.vendor_id
  WHERE s.anomaly_score > 0)"""

_SCORECARD = """d AS (SELECT vendor_id, count(*) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')) AS high_dups
      FROM dups GROUP BY vendor_id),
a AS (SELECT vendor_id, sum(anomaly_score) // count(*) AS avg_score,
        count(*) FILTER (WHERE anomaly_score >= 20) AS flagged
      FROM anoms WHERE vendor_id IS NOT NULL GROUP BY vendor_id),
names AS (
  SELECT vendor_id, vendor_name FROM (
    SELECT vendor_id, trim(vendor_name) AS vendor_name,
      row_number() OVER (PARTITION BY vendor_id ORDER BY count(*) DESC, trim(vendor_name)) AS rn
    FROM journal_entries WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL
    GROUP BY vendor_id, trim(vendor_name)) t WHERE rn = 1),
card AS (
  SELECT vendor_id, n.vendor_name, coalesce(high_dups, 0) AS high_dups, coalesce(avg_score, 0) AS avg_score,
    coalesce(flagged, 0) AS flagged,
    (15 * coalesce(high_dups, 0) + 0.5 * coalesce(avg_score, 0) + 5 * coalesce(flagged, 0))::DOUBLE AS risk_score
  FROM d FULL JOIN a USING (vendor_id) LEFT JOIN names n USING (vendor_id)),
tiers AS (
  SELECT *, CASE WHEN risk_score >= 80 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
                 WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier FROM card)"""

DUPLICATE_PAYMENTS = f"""WITH {_DUPLICATES}
SELECT * FROM dups
"""

EXPENSE_ANOMALIES = f"""WITH {_ANOMALIES}
SELECT * FROM anoms
"""

VENDOR_RISK_SCORECARD = f"""WITH {_DUPLICATES}, {_ANOMALIES}, {_SCORECARD}
SELECT vendor_id, vendor_name, high_dups, avg_score, flagged, risk_score, risk_tier FROM tiers
"""

LEDGER_FRAUD_RUN = f"""WITH {_DUPLICATES}, {_ANOMALIES}, {_SCORECARD}
SELECT 'duplicate_payments' AS output_table, count(*) AS row_count,
  count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_count FROM dups
UNION ALL
SELECT 'expense_anomalies', count(*), count(*) FILTER (WHERE risk_level = 'CRITICAL') FROM anoms
UNION ALL
SELECT 'vendor_risk_scorecard', count(*), count(*) FILTER (WHERE risk_tier = 'CRITICAL') FROM tiers
"""

BENFORD_FIRST_DIGIT = """WITH p AS (
  SELECT * FROM (SELECT DISTINCT * FROM journal_entries)
  WHERE transaction_type = 'PAYMENT' AND amount >= 1 AND company_key IS NOT NULL),
d AS (SELECT company_key, CAST(left(CAST(floor(amount) AS VARCHAR), 1) AS INTEGER) AS digit FROM p),
t AS (SELECT company_key, count(*) AS n FROM d GROUP BY company_key),
g AS (SELECT t.company_key, t.n, r.digit FROM t CROSS JOIN (SELECT range AS digit FROM range(1, 10)) r)
SELECT g.company_key, g.digit::INTEGER AS digit, count(d.digit) AS digit_count,
  count(d.digit) / g.n AS observed_share, log10(1 + 1 / g.digit) AS expected_share,
  count(d.digit) / g.n - log10(1 + 1 / g.digit) AS deviation
FROM g LEFT JOIN d ON d.company_key = g.company_key AND d.digit = g.digit
GROUP BY g.company_key, g.digit, g.n
"""

SPLIT_PAYMENTS = """WITH pay AS (
  SELECT DISTINCT transaction_key, company_key, vendor_id, upper(trim(currency)) AS currency, transaction_date, amount,
    lower(trim(created_by)) AS creator, approved_by
  FROM journal_entries
  WHERE transaction_type = 'PAYMENT' AND is_reversed IS DISTINCT FROM true AND vendor_id IS NOT NULL AND amount > 0),
below AS (SELECT p.*, approval_limit FROM pay p, (VALUES (5000), (10000), (25000)) l(approval_limit) WHERE amount < approval_limit),
marked AS (
  SELECT *, coalesce(transaction_date - lag(transaction_date) OVER w > 1, true)::INTEGER AS opens FROM below
  WINDOW w AS (PARTITION BY company_key, vendor_id, currency, approval_limit ORDER BY transaction_date, transaction_key)),
runs AS (
  SELECT *, sum(opens) OVER (PARTITION BY company_key, vendor_id, currency, approval_limit ORDER BY transaction_date, transaction_key) AS run
  FROM marked)
SELECT company_key, vendor_id, currency, approval_limit, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  count(*) AS payment_count, sum(amount) AS total_amount, count(DISTINCT creator) AS creators,
  count(*) FILTER (WHERE approved_by IS NULL) AS unapproved_count
FROM runs GROUP BY company_key, vendor_id, currency, approval_limit, run
HAVING count(*) >= 2 AND sum(amount) >= approval_limit
"""
