"""Plan checks over the library's jobs: nothing funnels rows into one task or pairs all rows.

A ``SinglePartition`` exchange is allowed only above a partial aggregate (a
global count or maximum, one row per task), and a broadcast nested-loop join
only when its broadcast side is a global aggregate (one row attached to every
row). Row-at-a-time Python and Cartesian products must not appear at all.
"""

from __future__ import annotations

import re

import pytest

from finlens.plans import credit, esg, fraud, market, planning, quality, reports, statements

JOBS = {
    **{n: getattr(statements, n) for n in [
        "statement_measures", "financial_summary", "financial_ratios", "financial_trends", "dupont_roe",
        "roic_vs_wacc", "working_capital", "ranking_engine", "revenue_trend", "consistent_growers",
        "margin_improvers", "revenue_bridge", "metric_pivot", "top_years", "iqr_outliers", "revenue_growth_index",
        "executive_scorecard", "kpi_traffic_lights", "sensitivity_grid", "stress_test", "dcf_matrix"]},
    **{n: getattr(credit, n) for n in [
        "credit_risk_dashboard", "credit_risk_summary", "expected_loss_rollup", "amortisation_schedules"]},
    **{n: getattr(fraud, n) for n in [
        "duplicate_payments", "expense_anomalies", "vendor_risk_scorecard", "benford_first_digit"]},
    **{n: getattr(market, n) for n in [
        "technical_indicators", "momentum_rsi", "correlation_matrix", "compound_growth", "stock_returns"]},
    **{n: getattr(planning, n) for n in [
        "budget_unpivot", "budget_variance", "monthly_pnl", "forecast_accuracy", "monthly_actuals_pivot"]},
    "esg_intensity": esg.esg_intensity,
    "esg_scores": esg.esg_scores,
    "warehouse_validation": quality.warehouse_validation,
    "table_freshness": quality.table_freshness,
    "constraint_check": quality.constraint_check,
    "enterprise_360": reports.enterprise_360,
    "company_360": reports.company_360,
    "monthly_close_pack": reports.monthly_close_pack,
}

FORBIDDEN = ("BatchEvalPython", "CartesianProduct")


def _build_side(lines: list[str], i: int) -> list[str]:
    """Lines of the right-hand (broadcast) child of the join on line ``i``."""
    depth = len(lines[i]) - len(lines[i].lstrip(" :|+-"))
    for j in range(i + 1, len(lines)):
        line = lines[j]
        if len(line) - len(line.lstrip(" :|+-")) == depth + 3 and line.lstrip(" :|").startswith("+-"):
            return lines[j:j + 3]
    return []


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_keeps_work_distributed(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.01")
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    for node in FORBIDDEN:
        assert not any(node in line for line in lines), node
    for i, line in enumerate(lines):
        if "BroadcastNestedLoopJoin" in line:
            side = _build_side(lines, i)
            assert any("HashAggregate(keys=[]" in s for s in side), f"nested-loop join over: {side}"
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert "partial_" in child, f"single-task exchange above: {child.strip()[:120]}"


@pytest.mark.parametrize(("job", "scans"), [
    (fraud.duplicate_payments, 1),
    (quality.constraint_check, 12),  # one for each table with constraints
])
def test_tables_are_read_once(spark, data_root, job, scans):
    df = job(spark, f"{data_root}/sf0.01")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == scans
