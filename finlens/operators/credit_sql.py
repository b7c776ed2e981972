"""DuckDB SQL stating what the loan-book queries return (the schedule as a recursive CTE)."""

from __future__ import annotations

from finlens.operators.sql_parts import div, r

_BOOK = """book AS (
  SELECT f.*, b.borrower_id, b.borrower_type, b.internal_rating
  FROM loan_facilities f JOIN borrowers b ON b.borrower_key = f.borrower_key)"""

_EL = ("(pd_pct::DOUBLE / 100 * lgd_pct::DOUBLE / 100 * (outstanding_balance::DOUBLE "
       "+ 0.75 * (commitment_usd - outstanding_balance)::DOUBLE))")

CREDIT_RISK_DASHBOARD = f"""WITH {_BOOK},
x AS (
  SELECT facility_key, borrower_id, internal_rating, facility_status, days_past_due,
    coalesce(pd_pct::DOUBLE, CASE internal_rating WHEN 'AAA' THEN 0.003 WHEN 'AA' THEN 0.025 WHEN 'A' THEN 0.1
      WHEN 'BBB' THEN 0.35 WHEN 'BB' THEN 1.85 WHEN 'B' THEN 8.0 WHEN 'CCC' THEN 22.0 WHEN 'D' THEN 100.0 END)
      AS pd_used,
    coalesce(lgd_pct::DOUBLE, 45.0) AS lgd_used,
    commitment_usd - outstanding_balance AS undrawn,
    CASE WHEN facility_type = 'REVOLVER'
         THEN outstanding_balance::DOUBLE + 0.75 * (commitment_usd - outstanding_balance)::DOUBLE
         ELSE outstanding_balance::DOUBLE END AS exposure,
    {_EL} AS expected_loss
  FROM book)
SELECT facility_key, borrower_id, internal_rating, pd_used, lgd_used, undrawn, exposure, expected_loss,
  CASE WHEN facility_status = 'DEFAULT' THEN 'STAGE 3'
       WHEN days_past_due BETWEEN 30 AND 89 OR pd_used > 1 THEN 'STAGE 2' ELSE 'STAGE 1' END AS stage,
  CASE WHEN pd_used < 0.5 THEN 'LOW' WHEN pd_used < 2 THEN 'MODERATE' WHEN pd_used < 7 THEN 'ELEVATED'
       WHEN pd_used < 20 THEN 'HIGH' ELSE 'VERY HIGH' END AS risk_band
FROM x
"""

CREDIT_RISK_SUMMARY = f"""WITH {_BOOK}
SELECT internal_rating, facility_status, count(*) AS facility_count, sum(commitment_usd) AS total_commitment,
  sum(outstanding_balance) AS total_outstanding, avg(pd_pct::DOUBLE) AS avg_pd_pct, avg(lgd_pct::DOUBLE) AS avg_lgd_pct,
  sum(CASE WHEN pd_pct IS NOT NULL AND lgd_pct IS NOT NULL THEN {_EL} END) AS total_expected_loss,
  count(*) FILTER (WHERE days_past_due > 0) AS past_due_count
FROM book GROUP BY internal_rating, facility_status
"""

EXPECTED_LOSS_ROLLUP = f"""WITH {_BOOK},
s AS (SELECT *, coalesce(facility_status = 'DEFAULT', false) AS is_default,
        coalesce(days_past_due BETWEEN 30 AND 89, false) AS late FROM book),
g AS (
  SELECT grouping(internal_rating, borrower_type) AS gid, internal_rating, borrower_type,
    count(*) AS facility_count, sum(commitment_usd) AS commitment, sum(outstanding_balance) AS outstanding,
    sum(commitment_usd - outstanding_balance) AS undrawn, avg(pd_pct::DOUBLE) AS avg_pd_pct,
    avg(lgd_pct::DOUBLE) AS avg_lgd_pct,
    sum(CASE WHEN pd_pct IS NOT NULL AND lgd_pct IS NOT NULL THEN {_EL} END) AS expected_loss,
    count(*) FILTER (WHERE NOT is_default AND NOT late) AS stage1_count,
    count(*) FILTER (WHERE NOT is_default AND late) AS stage2_count,
    count(*) FILTER (WHERE is_default) AS stage3_count,
    min(pd_pct::DOUBLE) AS min_pd, max(pd_pct::DOUBLE) AS max_pd
  FROM s GROUP BY ROLLUP (internal_rating, borrower_type))
SELECT CASE gid WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'RATING' ELSE 'TOTAL' END AS level, internal_rating, borrower_type,
  facility_count, commitment, outstanding, undrawn, avg_pd_pct, avg_lgd_pct, expected_loss,
  {r(div('100 * expected_loss', 'outstanding'), 2)} AS el_pct_outstanding, stage1_count, stage2_count,
  stage3_count, min_pd, max_pd
FROM g
"""


def _r4(x: str) -> str:
    return r(x, 4)


AMORTISATION_SCHEDULES = f"""WITH RECURSIVE loans AS (
  SELECT facility_key, origination_date AS orig, outstanding_balance::DOUBLE AS p,
    interest_rate_pct::DOUBLE / 100 / 12 AS rate,
    ((year(maturity_date) - year(origination_date)) * 12 + month(maturity_date) - month(origination_date)
     - CASE WHEN (origination_date + to_months((year(maturity_date) - year(origination_date)) * 12
                  + month(maturity_date) - month(origination_date)))::DATE > maturity_date THEN 1 ELSE 0 END) AS n
  FROM loan_facilities WHERE facility_type = 'TERM_LOAN' AND outstanding_balance > 0),
terms AS (
  SELECT *, CASE WHEN rate = 0 THEN {_r4('p / n')}
                 ELSE {_r4('p * rate / (1 - pow(1 + rate, -n))')} END AS pmt
  FROM loans WHERE n >= 1),
sched(facility_key, period, orig, n, rate, pmt, opening, interest, principal, closing, cum) AS (
  SELECT facility_key, 1, orig, n, rate, pmt, p, {_r4('p * rate')}, {_r4('pmt - ' + _r4('p * rate'))},
    {_r4('p - ' + _r4('pmt - ' + _r4('p * rate')))}, {_r4('p * rate')}
  FROM terms
  UNION ALL
  SELECT facility_key, period + 1, orig, n, rate, pmt, closing, {_r4('closing * rate')},
    {_r4('pmt - ' + _r4('closing * rate'))},
    greatest({_r4('closing - ' + _r4('pmt - ' + _r4('closing * rate')))}, 0),
    {_r4('cum + ' + _r4('closing * rate'))}
  FROM sched WHERE period < n AND closing > 0.01)
SELECT facility_key, period::INTEGER AS period, (orig + to_months(period))::DATE AS payment_date,
  opening AS opening_balance, pmt AS payment, interest, principal, closing AS closing_balance,
  cum AS cumulative_interest
FROM sched
"""

LOAN_PROVISIONS = f"""WITH dashboard AS ({CREDIT_RISK_DASHBOARD}),
x AS (
  SELECT d.facility_key, d.stage, d.exposure, f.facility_type, CASE WHEN pd_used IS NOT NULL THEN greatest(least(pd_used / 100, 1), 0) END AS p, lgd_used / 100 AS l,
    greatest(1, date_sub('month', DATE '2026-01-01', f.maturity_date)) AS n, f.interest_rate_pct::DOUBLE / 1200 AS r
  FROM dashboard d JOIN loan_facilities f USING (facility_key)),
h AS (SELECT *, CASE stage WHEN 'STAGE 1' THEN least(12, n) WHEN 'STAGE 2' THEN n ELSE 0 END::INTEGER AS horizon_months FROM x),
months AS (
  SELECT facility_key, sum(
    CASE WHEN facility_type <> 'TERM_LOAN' THEN 1 WHEN r = 0 THEN (n - k + 1)::DOUBLE / n
         ELSE (pow(1 + r, n) - pow(1 + r, k - 1)) / (pow(1 + r, n) - 1) END
    * (pow(1 - p, (k - 1)::DOUBLE / 12) - pow(1 - p, k::DOUBLE / 12)) / pow(1 + r, k)) AS expected
  FROM h, range(1, 1000) m(k) WHERE k <= horizon_months GROUP BY facility_key)
SELECT facility_key, stage, horizon_months, exposure, l * exposure * CASE WHEN stage = 'STAGE 3' THEN 1 ELSE expected END AS provision
FROM h LEFT JOIN months USING (facility_key)
"""
