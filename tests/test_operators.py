"""Operators on small rows built here, checked against brute force or stated values.

Names, payees and people below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from finlens.functions import rnd
from finlens.operators import credit, fraud, macro, operations, quality, reports
from finlens.operators.calendar import calendar_dimension
from finlens.operators.names import substring_matches
from finlens.plans.quality import run_rules

D = Decimal


def test_rounding_is_half_away_from_zero_on_decimal_ties(spark):
    df = spark.createDataFrame([(10.095,), (-10.095,), ((10.09 + 10.10 + 10.095) / 3,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [10.10, -10.10, 10.10, 2.68, None]


# --------------------------------------------------------------------------
# Duplicate payments: month-bucketed plan against a direct per-group scan

JOURNAL_SCHEMA = (
    "transaction_key bigint, transaction_id string, company_key bigint, transaction_date date, posting_date date, "
    "transaction_type string, debit_account string, credit_account string, amount decimal(20,4), currency string, "
    "vendor_id string, vendor_name string, description string, reference_number string, cost_center string, "
    "created_by string, approved_by string, approval_date date, is_system_generated boolean, "
    "is_reversed boolean, reversal_ref string, created_at timestamp_ntz"
)


def _journal_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    key = 0
    start = dt.date(2024, 1, 1)
    # One hot payee with long runs of the same amount across many months, plus a few others.
    for vendor, n in [("PY-HOT", 400), ("PY-A", 60), ("PY-B", 25), (None, 20)]:
        for _ in range(n):
            key += 1
            amount = D(rng.choice(["100.00", "100.00", "250.50", "999.99", "5000.00"]))
            currency = rng.choice(["USD", "usd ", "EUR", None])
            rows.append(Row(
                transaction_key=key, transaction_id=f"T{key:05d}", company_key=rng.choice([1, 2, None]),
                transaction_date=start + dt.timedelta(days=rng.randrange(0, 200)), posting_date=None,
                transaction_type=rng.choice(["PAYMENT"] * 5 + ["JOURNAL"]), debit_account="5000",
                credit_account="2110", amount=amount, currency=currency, vendor_id=vendor, vendor_name=None,
                description=None, reference_number=None, cost_center=None, created_by="clerk",
                approved_by=rng.choice(["boss", "clerk", None]), approval_date=None,
                is_system_generated=rng.choice([False, True]), is_reversed=rng.choice([False] * 9 + [True]),
                reversal_ref=None, created_at=None))
    rows += rows[:5]  # re-delivered copies
    return rows


def _brute_duplicates(rows):
    seen, pay = set(), []
    for r in rows:
        if r.transaction_key in seen:
            continue
        seen.add(r.transaction_key)
        if r.transaction_type == "PAYMENT" and r.is_reversed is False and r.vendor_id is not None:
            pay.append(r)
    out = {}
    by_vendor = {}
    for r in pay:
        by_vendor.setdefault(r.vendor_id, []).append(r)
    for vendor_rows in by_vendor.values():
        vendor_rows.sort(key=lambda r: (r.transaction_date, r.transaction_key))
        groups = {}
        for i, r in enumerate(vendor_rows):
            g = (r.amount, r.currency.strip().upper() if r.currency is not None else None)
            groups.setdefault(g, []).append(r)
            count = min(len(groups[g]), 31)
            prev = vendor_rows[i - 1] if i else None
            gap = (r.transaction_date - prev.transaction_date).days if prev else None
            if count > 1:
                out[r.transaction_key] = (count, prev.transaction_id if prev else None, gap)
    return out


def test_duplicate_payments_match_direct_scan(spark):
    rows = _journal_rows()
    journal = spark.createDataFrame(rows, JOURNAL_SCHEMA).repartition(5)
    got = {r.transaction_key: (r.dup_count, r.prev_transaction_id, r.gap_days)
           for r in fraud.duplicate_payments(journal).collect()}
    assert got == _brute_duplicates(rows)
    assert max(v[0] for v in got.values()) == 31


def test_anomaly_points_cover_each_flag(spark):
    rows = [  # (amount, date, created_by, approved_by) -> points
        (D("5000.00"), dt.date(2024, 3, 30), "ann", " ANN", 10 + 20 + 15 + 10 + 30),  # Saturday, quarter end
        (D("9950.25"), dt.date(2024, 6, 4), "ann", None, 15 + 25),
        (D("24999.99"), dt.date(2024, 7, 29), "ann", "bob", 15),
        (D("12.34"), dt.date(2024, 7, 30), "ann", "bob", 0),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "amount decimal(20,4), d date, c string, a string")
    got = [r[0] for r in df.select(fraud.anomaly_points(F.col("amount"), F.col("d"), F.col("c"), F.col("a"))).collect()]
    assert got == [r[4] for r in rows]


# --------------------------------------------------------------------------
# Name matching


def test_substring_matches_equal_brute_force(spark):
    rng = random.Random(3)
    alphabet = "abc de"
    needles = [("n%d" % i, "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6)))) for i in range(40)]
    needles.append(("empty", ""))
    hay = [("h%d" % i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 15)))) for i in range(60)]
    n = spark.createDataFrame(needles, "nid string, needle string")
    h = spark.createDataFrame(hay, "hid string, hay string")
    got = {(r.nid, r.hid) for r in substring_matches(n, "needle", h, "hay").collect()}
    expected = {(a, b) for a, x in needles for b, y in hay if x and x in y}
    assert got == expected


# --------------------------------------------------------------------------
# Amortisation

LOAN_SCHEMA = ("facility_key bigint, facility_type string, outstanding_balance decimal(20,4), "
               "interest_rate_pct decimal(8,4), origination_date date, maturity_date date")


def test_schedule_repays_principal_and_handles_edge_terms(spark):
    loans = spark.createDataFrame([
        (1, "TERM_LOAN", D("120000"), D("6.0000"), dt.date(2024, 1, 31), dt.date(2026, 1, 31)),
        (2, "TERM_LOAN", D("1200"), D("0.0000"), dt.date(2024, 1, 15), dt.date(2025, 1, 15)),
        (3, "TERM_LOAN", D("5000"), D("5.0000"), dt.date(2024, 1, 15), dt.date(2024, 2, 10)),  # under a month
        (4, "REVOLVER", D("5000"), D("5.0000"), dt.date(2024, 1, 15), dt.date(2026, 2, 10)),
        (5, "TERM_LOAN", D("0"), D("5.0000"), dt.date(2024, 1, 15), dt.date(2026, 2, 10)),
    ], LOAN_SCHEMA)
    rows = credit.amortisation_schedules(loans).orderBy("facility_key", "period").collect()
    first = [r for r in rows if r.facility_key == 1]
    assert len(first) == 24
    assert first[0].payment_date == dt.date(2024, 2, 29)
    assert abs(sum(r.principal for r in first) - D("120000")) <= D("0.05")
    assert first[-1].closing_balance <= D("0.01")
    zero = [r for r in rows if r.facility_key == 2]
    assert len(zero) == 12 and all(r.payment == D("100.0000") and r.interest == 0 for r in zero)
    assert {r.facility_key for r in rows} == {1, 2}


def test_repayment_measures_sign_and_unpaid(spark):
    df = spark.createDataFrame([
        (dt.date(2024, 1, 31), dt.date(2024, 2, 3), D("10"), D("2"), None),
        (dt.date(2024, 2, 29), dt.date(2024, 2, 27), D("10"), None, D("1")),
        (dt.date(2024, 3, 31), None, None, None, None),
    ], "due_date date, paid_date date, principal_paid decimal(20,4), interest_paid decimal(20,4), "
       "fees_paid decimal(20,4)")
    got = [(r.total_paid, r.days_late) for r in credit.repayment_measures(df).collect()]
    assert got == [(D("12"), 3), (D("11"), -2), (D("0"), None)]


# --------------------------------------------------------------------------
# Versioned dimension

DIM_SCHEMA = ("company_key bigint, company_id string, ticker_symbol string, company_name string, "
              "market_cap_usd_m decimal(20,4), scd_start_date date, scd_end_date date, is_current boolean")


# --------------------------------------------------------------------------
# Quality, calendar, governance, monitoring, macro


def test_calendar_covers_range_with_fixed_flags(spark):
    cal = calendar_dimension(spark, "2010-01-01", "2030-12-31")
    assert cal.count() == 7670
    assert cal.filter("is_quarter_end").count() == 84
    row = cal.filter("date_key = 20240407").first()
    assert (row.day_of_week, row.day_name, row.week_of_year, row.fiscal_year, row.fiscal_period) == (
        1, "Sunday", 15, 2025, 1)


def test_rule_run_isolates_a_broken_rule(spark):
    t = spark.createDataFrame([(1, -5.0), (2, None), (3, 7.0)], "k int, v double")
    rules = [quality.Rule("NEG", "t", "v < 0"), quality.Rule("BROKEN", "t", "no_such_column > 0"),
             quality.Rule("MISSING_TABLE", "nope", "v > 0"), quality.Rule("DUP", "t", "v IS NULL OR v = v",
                                                                          kind="duplicates")]
    got = {r.rule_name: (r.violations, r.status) for r in quality.dq_rule_run({"t": t}, rules).collect()}
    assert got == {"NEG": (1, "FAIL"), "BROKEN": (-1, "ERROR"), "MISSING_TABLE": (-1, "ERROR"), "DUP": (1, "FAIL")}


def test_rule_that_fails_on_a_value_leaves_the_others(spark, tmp_path):
    # The text "x" is made up to break the second rule while it runs.
    t = spark.createDataFrame([(-5, "1"), (7, "x")], "v int, s string")
    rules = [quality.Rule("NEG", "t", "v < 0"), quality.Rule("BREAKS", "t", "cast(s AS int) > 5"),
             quality.Rule("DUP", "t", "s", kind="duplicates")]
    got = {tuple(r) for r in run_rules({"t": t}, rules, "2026-01-01", str(tmp_path / "results")).collect()}
    assert got == {("NEG", 1, "FAIL"), ("BREAKS", -1, "ERROR"), ("DUP", 0, "PASS")}


def test_role_masking(spark):
    # Made-up borrower records for the test.
    df = spark.createDataFrame([(1, "Jane Roe Ltd", "A")], "borrower_key int, borrower_name string, rating string")
    assert reports.role_masked_table(df, "ledger", reports.CREDIT_OFFICER).count() == 0
    assert reports.role_masked_table(df, "credit", reports.CREDIT_OFFICER).first() == (1, None, "A")
    auditor = reports.Role(frozenset({"credit", "ledger"}), sees_names=True)
    assert reports.role_masked_table(df, "credit", auditor).first() == (1, "Jane Roe Ltd", "A")


def test_pipeline_monitor_labels(spark):
    jobs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "job_id int, job_name string")
    runs = spark.createDataFrame([
        (1, dt.datetime(2026, 1, 1, 0, 59), dt.datetime(2026, 1, 1, 1, 0, 30), "SUCCESS", 10),
        (2, dt.datetime(2025, 12, 30, 1, 0), dt.datetime(2025, 12, 30, 1, 5), "SUCCESS", 10),
        (3, dt.datetime(2025, 12, 31, 23, 0), dt.datetime(2025, 12, 31, 23, 1), "FAILED", 0),
        (3, dt.datetime(2025, 12, 20, 23, 0), dt.datetime(2025, 12, 20, 23, 1), "SUCCESS", 5),
    ], "job_id int, run_start timestamp_ntz, run_end timestamp_ntz, run_status string, records_loaded int")
    got = {r.job_id: (r.pipeline_health, r.runs_last_7d, r.failures_last_7d, r.last_run_seconds)
           for r in operations.pipeline_monitor(jobs, runs, "2026-01-01 06:00:00").collect()}
    assert got == {1: ("HEALTHY", 1, 0, 90), 2: ("STALE", 1, 0, 300), 3: ("FAILED", 1, 1, 60),
                   4: ("NOT YET RUN", 0, 0, None)}


def test_economic_context_and_fx_labels(spark):
    ind = spark.createDataFrame([
        ("US", "GDP_GROWTH", dt.date(2024, 1, 1), 3.5), ("US", "GDP_GROWTH", dt.date(2024, 4, 1), -0.5),
        ("US", "CPI_INFLATION", dt.date(2024, 1, 1), 2.5), ("US", "FED_FUNDS_RATE", dt.date(2024, 1, 1), 4.5),
        ("US", "OTHER", dt.date(2024, 1, 1), 1.0),
    ], "country_code string, indicator_code string, obs_date date, indicator_value double")
    got = {(r.indicator_code, r.obs_date): (r.regime, r.change_pts) for r in macro.economic_context(ind).collect()}
    assert got[("GDP_GROWTH", dt.date(2024, 4, 1))] == ("RECESSION", -4.0)
    assert got[("GDP_GROWTH", dt.date(2024, 1, 1))] == ("EXPANSION", None)
    assert got[("CPI_INFLATION", dt.date(2024, 1, 1))][0] == "STABLE"
    assert got[("FED_FUNDS_RATE", dt.date(2024, 1, 1))][0] == "RESTRICTIVE"
    assert got[("OTHER", dt.date(2024, 1, 1))][0] == "N/A"
    fx = spark.createDataFrame([
        ("USD", "KES", dt.date(2024, 1, 1), 129.0), ("USD", "KES", dt.date(2024, 1, 2), 131.0),
        ("USD", "GBP", dt.date(2024, 1, 1), 0.81),
    ], "base_currency string, quote_currency string, rate_date date, spot_rate double")
    rows = {(r.quote_currency, r.rate_date): r for r in macro.fx_trends(fx).collect()}
    assert rows[("KES", dt.date(2024, 1, 2))].strength == "KES WEAK"
    assert rows[("KES", dt.date(2024, 1, 2))].change_pct == 1.55
    assert rows[("GBP", dt.date(2024, 1, 1))].strength == "NORMAL RANGE"


@pytest.mark.parametrize("how", ["executive_scorecard", "duplicate_payments", "technical_indicators"])
def test_plans_have_no_python_rows_or_cartesian_products(spark, data_root, how):
    from finlens.plans import fraud as fraud_jobs
    from finlens.plans import market, statements

    job = {"executive_scorecard": statements.executive_scorecard,
           "duplicate_payments": fraud_jobs.duplicate_payments,
           "technical_indicators": market.technical_indicators}[how]
    plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


ESG_SCHEMA = (
    "esg_key bigint, company_key bigint, report_year smallint, data_source string, "
    "scope1_emissions_tco2e decimal(16,2), scope2_emissions_tco2e decimal(16,2), scope3_emissions_tco2e decimal(16,2), "
    "energy_consumption_gwh decimal(14,4), renewable_energy_pct decimal(8,4), waste_recycled_pct decimal(8,4), "
    "total_employees int, female_employees_pct decimal(8,4), female_mgmt_pct decimal(8,4), "
    "employee_turnover_pct decimal(8,4), training_hours_per_emp decimal(10,2), board_size smallint, "
    "independent_directors_pct decimal(8,4), female_board_pct decimal(8,4), ceo_pay_ratio decimal(10,2), "
    "has_esg_committee boolean, has_climate_targets boolean, net_zero_target_year smallint, created_at timestamp_ntz"
)


def test_esg_scores_for_lone_companies_and_missing_flags(spark):
    from finlens.operators import esg

    # Made-up companies, each alone in its sector.
    companies = spark.createDataFrame([
        (1, "C1", "10", True), (2, "C2", "20", True),
    ], "company_key bigint, company_id string, gics_sector_code string, is_current boolean")
    reports = spark.createDataFrame([
        (1, 1, 2024, "ANNUAL_REPORT", D("10"), D("5"), None, D("2"), D("30"), D("40"), 100, D("50"), D("30"),
         D("10"), D("20"), 9, D("60"), D("30"), D("100"), True, False, None, None),
        (2, 2, 2024, "THIRD_PARTY", D("10"), D("5"), None, D("2"), D("30"), D("40"), 100, D("50"), D("30"),
         D("10"), D("20"), 9, D("60"), D("30"), D("100"), None, True, None, None),
    ], ESG_SCHEMA)
    income = spark.createDataFrame([], "income_stmt_key bigint, company_key bigint, period_type string, "
                                       "fiscal_year smallint, filing_date date, total_revenue decimal(20,4)")
    income = income.select(*income.columns, *[F.lit(None).cast("decimal(20,4)").alias(c) for c in [
        "product_revenue", "service_revenue", "cost_of_revenue", "research_development", "selling_general_admin",
        "depreciation_amortization", "total_operating_expenses", "operating_income", "interest_expense",
        "interest_income", "ebt", "income_tax_expense", "net_income", "eps_basic", "eps_diluted",
        "shares_basic_m"]])
    got = {r.company_id: r for r in esg.esg_scores(reports, income, companies).collect()}
    lone = got["C1"]
    assert (lone.environmental_score, lone.social_score, lone.governance_score) == (40.0, 30.0, 35.0)
    assert lone.composite_score == 35.5 and lone.esg_rating == "BB"
    assert got["C2"].governance_score is None and got["C2"].esg_rating == "B"


def test_missing_indicator_values_have_no_regime(spark):
    rows = [("US", "GDP_GROWTH", "2024-01-01", 3.1), ("US", "GDP_GROWTH", "2024-04-01", None), ("US", "POLICY_RATE", "2024-01-01", None)]
    out = macro.economic_context(spark.createDataFrame(rows, "country_code string, indicator_code string, obs_date string, indicator_value double"))
    assert sorted((r.indicator_code, r.obs_date, r.regime) for r in out.collect()) == [
        ("GDP_GROWTH", "2024-01-01", "EXPANSION"), ("GDP_GROWTH", "2024-04-01", "N/A"), ("POLICY_RATE", "2024-01-01", "N/A")]
