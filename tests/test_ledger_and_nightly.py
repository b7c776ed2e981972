"""Posting, portfolio returns and the nightly run on small rows. Entries, rates and holdings are made up."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from finlens.operators import ledger as lg
from finlens.operators import macro
from finlens.operators import portfolio as pf
from finlens.plans import nightly
from finlens.plans.feeds import Feeds


def test_entries_take_the_rate_of_their_day(spark):
    rates = macro.daily_rates(spark.sql("""
        SELECT key AS fx_rate_key, base AS base_currency, quote AS quote_currency, date_key, CAST(rate AS DECIMAL(18,8)) AS spot_rate, created_at
        FROM VALUES (1L, 'usd ', 'KES', 20240102, 100, DATE'2024-01-02'), (2L, 'USD', 'kes', 20240102, 125, DATE'2024-01-09'),
                    (3L, 'USD', 'KES', 20240105, 0, DATE'2024-01-05'), (4L, 'GBP', 'USD', 20240102, 1.25, DATE'2024-01-02'),
                    (5L, 'USD', 'EUR', 20240110, 0.8, DATE'2024-01-10') AS t(key, base, quote, date_key, rate, created_at)"""))
    journal = spark.sql("""
        SELECT key AS transaction_key, concat('T', key) AS transaction_id, company AS company_key, day AS transaction_date, posted AS posting_date,
               debit AS debit_account, '1110' AS credit_account, CAST(amount AS DECIMAL(20,4)) AS amount, currency, reversed AS is_reversed
        FROM VALUES (1L, 7L, DATE'2024-01-31', NULL, '5000', 10, 'USD', false), (2L, 7L, DATE'2024-01-01', DATE'2024-01-06', '5000', 1000, ' kes', NULL),
                    (2L, 7L, DATE'2024-01-01', DATE'2024-01-06', '5000', 1000, ' kes', NULL), (3L, 7L, DATE'2024-02-01', NULL, '5000', -3, NULL, false),
                    (4L, 7L, DATE'2024-01-01', NULL, '5000', 1000, 'KES', false), (5L, 7L, DATE'2024-01-03', NULL, '5000', 5, 'GBP', false),
                    (6L, NULL, DATE'2024-01-03', NULL, '5000', 5, 'USD', false), (7L, 7L, DATE'2024-01-03', NULL, NULL, 5, 'USD', false),
                    (8L, 7L, DATE'2024-03-01', NULL, '6010', 1, 'EUR', false), (9L, 7L, DATE'2024-03-01', NULL, '6010', 1, 'USD', true)
             AS t(key, company, day, posted, debit, amount, currency, reversed)""")
    entries = lg.entries_in_dollars(journal, rates)
    rejected = {(r["transaction_key"], r["reason"]) for r in lg.rejected_entries(entries).collect()}
    assert rejected == {(4, "NO RATE"), (5, "NO RATE"), (6, "NO COMPANY"), (7, "NO DEBIT ACCOUNT")}
    balances = {(r["account_code"], r["month"]): (float(r["debits"]), float(r["credits"]), float(r["closing_balance"]))
                for r in lg.trial_balance(entries).collect()}
    assert balances == {
        ("5000", 202401): (18.0, 0.0, 18.0), ("1110", 202401): (0.0, 18.0, -18.0), ("5000", 202402): (-3.0, 0.0, 15.0),
        ("1110", 202402): (0.0, -3.0, -15.0), ("6010", 202403): (1.25, 0.0, 1.25), ("1110", 202403): (0.0, 1.25, -16.25)}


def test_no_rates_and_no_entries(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.001")
    rates = macro.daily_rates(f.read("fx_rates"))
    in_dollars = lg.entries_in_dollars(f.journal, rates.limit(0))
    assert in_dollars.filter("currency = 'USD' AND reason = 'NO RATE'").count() == 0
    assert in_dollars.filter("currency <> 'USD' AND amount_usd IS NOT NULL").count() == 0
    assert in_dollars.filter("reason IS NULL").count() > 0
    assert lg.trial_balance(lg.entries_in_dollars(f.journal.limit(0), rates)).count() == 0


def test_debits_equal_credits(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.01")
    entries = lg.entries_in_dollars(f.journal, macro.daily_rates(f.read("fx_rates")))
    totals = lg.trial_balance(entries).groupBy("company_key", "month").agg(F.sum("debits").alias("d"), F.sum("credits").alias("c"))
    assert totals.count() > 0
    assert totals.filter("d <> c").count() == 0


def _holdings(spark, rows):
    data = [(i, "P", company, day, str(shares), "1", str(price), None, created) for i, (company, day, shares, price, created) in enumerate(rows)]
    return spark.createDataFrame(data, "holding_key bigint, portfolio_id string, company_key bigint, date_key int, shares_held string, avg_cost_basis string, "
                                       "market_price string, portfolio_weight_pct string, created_at int").withColumns({
        "shares_held": F.col("shares_held").cast("decimal(18,6)"), "market_price": F.col("market_price").cast("decimal(14,4)")})


def test_purchases_do_not_change_the_return(spark):
    rows = [(1, 20240130, 10, 100, 1), (2, 20240130, 10, 50, 1),
            (1, 20240131, 10, 110, 1), (2, 20240131, 5, 50, 1), (2, 20240131, 20, 50, 2),  # a correction counts
            (1, 20240205, 1, 110, 1), (2, 20240205, 20, 55, 1), (3, 20240205, 99, 7, 1),  # a gap of days, and a purchase
            (4, 20240206, 10, 10, 1),  # nothing carries over
            (4, 20240207, 10, 0, 1), (4, 20240208, 10, 5, 1)]  # worthless, then no divisor
    found = [tuple(r)[1:] for r in pf.time_weighted_return(_holdings(spark, rows)).orderBy("month").collect()]
    # January: 1,500 becomes 1,600. 5 February: 10 x 110 + 20 x 50 = 2,100 becomes 2,200.
    assert found == [(202401, 2, 2100.0, 6.6667, 6.6667), (202402, 4, 50.0, -100.0, -100.0)]
    more = rows[:5] + [(1, 20240205, 500, 110, 1), (2, 20240205, 1, 55, 1)]
    fewer = rows[:5] + [(1, 20240205, 1, 110, 1), (2, 20240205, 20, 55, 1)]
    returns = [pf.time_weighted_return(_holdings(spark, r)).drop("end_value").orderBy("month").collect() for r in (more, fewer)]
    assert returns[0] == returns[1]
    assert returns[0][1]["total_return_pct"] == pytest.approx(100 * (1600 / 1500 * 2200 / 2100 - 1), abs=1e-4)
