"""Warehouse data-quality checks: fixed validations, rule runs, freshness, constraints.

Every check is a count over a whole table. Checks on the same table are
evaluated together in one aggregate (``count_if`` per check), so each table
is scanned once per run however many rules it has, and the result of each
aggregate is one row: nothing proportional to the data reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.operators.calendar import calendar_dimension


def _pass_fail(ok: Column) -> Column:
    return F.when(ok, "PASS").otherwise("FAIL")


def _unbalanced() -> Column:
    """Balance sheets whose assets differ from liabilities plus equity by more than 1 (nulls never fail)."""
    return F.abs(F.col("total_assets") - (F.col("total_liabilities") + F.col("total_equity"))) > 1


def warehouse_validation(balance: DataFrame, income: DataFrame, companies: DataFrame, facilities: DataFrame,
                         calendar_start: str = "2010-01-01", calendar_end: str = "2030-12-31") -> DataFrame:
    """Seven pass-or-fail checks with their counts, over stored rows (copies included)."""
    spark = balance.sparkSession
    bal = balance.agg(F.count_if(_unbalanced()).alias("unbalanced"), F.count(F.lit(1)).alias("rows"))
    inc = income.agg(F.count_if(F.col("total_revenue") < 0).alias("negative"), F.count(F.lit(1)).alias("rows"))
    cur = companies.agg(F.count_if(F.col("is_current")).alias("n"))
    fac = facilities.agg(F.count(F.lit(1)).alias("n"))
    cal = calendar_dimension(spark, calendar_start, calendar_end).agg(F.count(F.lit(1)).alias("n"))

    def row(df: DataFrame, name: str, count: Column, ok: Column) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), _pass_fail(ok).alias("status"),
                         count.cast("bigint").alias("issue_count"))

    return (
        row(bal, "BALANCE_EQUATION", F.col("unbalanced"), F.col("unbalanced") == 0)
        .unionByName(row(inc, "NEGATIVE_REVENUE", F.col("negative"), F.col("negative") == 0))
        .unionByName(row(inc, "INCOME_ROWS", F.col("rows"), F.col("rows") > 0))
        .unionByName(row(bal, "BALANCE_ROWS", F.col("rows"), F.col("rows") > 0))
        .unionByName(row(cur, "CURRENT_COMPANIES", F.col("n"), F.col("n") >= 5))
        .unionByName(row(fac, "FACILITIES", F.col("n"), F.col("n") >= 5))
        .unionByName(row(cal, "CALENDAR_DAYS", F.col("n"), F.col("n") >= 7600))
    )


# --------------------------------------------------------------------------
# Rule runs


@dataclass(frozen=True)
class Rule:
    """One data-quality rule.

    ``kind`` is ``count_if`` (violations = rows where ``condition`` holds) or
    ``duplicates`` (violations = values of ``condition``, a column
    expression, held by more than one row passing ``where``).
    """

    name: str
    table: str
    condition: str
    kind: str = "count_if"
    where: str | None = None
    active: bool = True


def default_rules(as_of: str | dt.date = "2026-01-01") -> list[Rule]:
    """The ten default rules; ``as_of`` replaces the clock for the timeliness rules."""
    as_of = str(as_of)
    return [
        Rule("NULL_REVENUE", "income_statements", "total_revenue IS NULL"),
        Rule("NEGATIVE_REVENUE", "income_statements", "total_revenue < 0"),
        Rule("BALANCE_EQUATION", "balance_sheets",
             "abs(total_assets - (total_liabilities + total_equity)) > 1"),
        Rule("NONPOSITIVE_PRICE", "stock_prices", "close_price <= 0"),
        Rule("FUTURE_PRICE_DATE", "stock_prices", f"date_key > {str(as_of).replace('-', '')}"),
        Rule("DUPLICATE_CURRENT_TICKER", "companies", "ticker_symbol", kind="duplicates", where="is_current"),
        Rule("FUTURE_ACTUALS_YEAR", "gl_actuals", f"fiscal_year > year(DATE'{as_of}')"),
        Rule("PD_RANGE", "loan_facilities", "pd_pct NOT BETWEEN 0 AND 100"),
        Rule("LGD_RANGE", "loan_facilities", "lgd_pct NOT BETWEEN 0 AND 100"),
        Rule("RENEWABLES_RANGE", "esg_reports", "renewable_energy_pct NOT BETWEEN 0 AND 100"),
    ]


RULE_RESULT_SCHEMA = "rule_name string, violations bigint, status string"


def _analyses(df: DataFrame, rule: Rule) -> bool:
    """True when the rule's expressions resolve against ``df`` (no data is read)."""
    try:
        if rule.where:
            df = df.filter(F.expr(rule.where))
        df.select(F.expr(rule.condition)).schema
        return True
    except AnalysisException:
        return False


def _result(name: str, violations: Column) -> Column:
    return F.struct(
        F.lit(name).alias("rule_name"), violations.cast("bigint").alias("violations"),
        F.when(violations < 0, "ERROR").when(violations == 0, "PASS").otherwise("FAIL").alias("status"))


def dq_rule_run(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Violations and PASS, FAIL or ERROR per active rule.

    A rule whose table is missing or whose expression does not resolve is
    reported as ERROR with -1 violations; the others still run. All
    ``count_if`` rules of one table share one aggregate.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    errors: list[str] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if not rule.active:
            continue
        df = tables.get(rule.table)
        if df is None or not _analyses(df, rule):
            errors.append(rule.name)
        elif rule.kind == "duplicates":
            src = df.filter(F.expr(rule.where)) if rule.where else df
            held = src.groupBy(F.expr(rule.condition).alias("_v")).count().filter(F.col("count") > 1)
            parts.append(held.agg(_result(rule.name, F.count(F.lit(1))).alias("r")))
        else:
            by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        agg = tables[table].agg(*[
            _result(r.name, F.count_if(F.coalesce(F.expr(r.condition), F.lit(False)))).alias(f"r{i}")
            for i, r in enumerate(table_rules)])
        parts.append(agg.select(F.explode(F.array(*[f"r{i}" for i in range(len(table_rules))])).alias("r")))
    if errors:
        parts.append(spark.createDataFrame([(n, -1, "ERROR") for n in errors], RULE_RESULT_SCHEMA)
                     .select(F.struct("rule_name", "violations", "status").alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.*")


# --------------------------------------------------------------------------
# Freshness


def table_freshness(tables: Mapping[str, DataFrame], load_time: Mapping[str, str] | None = None) -> DataFrame:
    """Row count and latest load time per table.

    The load time column is ``created_at`` unless ``load_time`` names another
    one for the table.
    """
    load_time = dict(load_time or {})
    out = None
    for name, df in tables.items():
        col = load_time.get(name, "created_at")
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.max(F.col(col)).cast("timestamp_ntz").alias("last_loaded"))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Declared constraints


@dataclass(frozen=True)
class Constraints:
    """Declared constraints of one table.

    ``primary_key`` and each entry of ``unique`` are column lists;
    ``foreign_keys`` maps a column to ``(parent table, parent column)``.
    """

    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()


_TO_COMPANY = ("company_key", "companies", "company_key")

# The warehouse's declared constraints per table.
WAREHOUSE_CONSTRAINTS: dict[str, Constraints] = {
    "industries": Constraints(("industry_key",), ("gics_sector_code", "gics_sector_name")),
    "companies": Constraints(
        ("company_key",), ("company_id", "ticker_symbol", "company_name", "scd_start_date", "is_current"),
        foreign_keys=(("industry_key", "industries", "industry_key"),)),
    "income_statements": Constraints(
        ("income_stmt_key",), ("company_key", "date_key", "period_type", "fiscal_year"), foreign_keys=(_TO_COMPANY,)),
    "balance_sheets": Constraints(
        ("balance_sheet_key",), ("company_key", "date_key", "period_type", "fiscal_year"),
        foreign_keys=(_TO_COMPANY,)),
    "cash_flows": Constraints(
        ("cash_flow_key",), ("company_key", "date_key", "period_type", "fiscal_year"), foreign_keys=(_TO_COMPANY,)),
    "stock_prices": Constraints(
        ("stock_price_key",), ("company_key", "date_key", "close_price"), unique=(("company_key", "date_key"),),
        foreign_keys=(_TO_COMPANY,)),
    "borrowers": Constraints(("borrower_key",), ("borrower_id", "borrower_type", "borrower_name")),
    "loan_facilities": Constraints(
        ("facility_key",),
        ("facility_id", "borrower_key", "facility_type", "commitment_usd", "outstanding_balance",
         "interest_rate_pct", "origination_date", "maturity_date"),
        foreign_keys=(("borrower_key", "borrowers", "borrower_key"),)),
    "journal_entries": Constraints(
        ("transaction_key",), ("transaction_id", "transaction_date", "transaction_type", "amount", "created_by"),
        foreign_keys=(_TO_COMPANY,)),
    "gl_actuals": Constraints(("actual_key",), ("fiscal_year", "fiscal_month", "actual_amount"),
                              foreign_keys=(_TO_COMPANY,)),
    "budget_plans": Constraints(("budget_key",), ("fiscal_year", "budget_version"), foreign_keys=(_TO_COMPANY,)),
    "esg_reports": Constraints(
        ("esg_key",), ("company_key", "report_year"), unique=(("company_key", "report_year", "data_source"),),
        foreign_keys=(_TO_COMPANY,)),
}


@dataclass(frozen=True)
class _Check:
    """One constraint to count: rows of ``table`` that enter ``group`` with the values of ``columns`` as key.

    A foreign key shares its group with the parent's primary key, which has slot 0.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    group: int
    slot: int = 0


def _checks(constraints: Mapping[str, Constraints]) -> list[_Check]:
    checks: list[_Check] = []
    parents: dict[tuple[str, str], int] = {}
    for table, c in constraints.items():
        parents[table, ",".join(c.primary_key)] = len(checks)
        for kind, columns in [("PRIMARY KEY", c.primary_key), *(("UNIQUE", u) for u in c.unique), *(("NOT NULL", (n,)) for n in c.not_null)]:
            checks.append(_Check(table, kind, tuple(columns), len(checks)))
    children: dict[int, int] = {}
    for table, c in constraints.items():
        for column, parent, parent_column in c.foreign_keys:
            group = parents[parent, parent_column]
            children[group] = children.get(group, 0) + 1
            checks.append(_Check(table, "FOREIGN KEY", (column,), group, children[group]))
    return checks


def _entry(check: _Check) -> str:
    """What a row adds to its check, as SQL: group, key and slot, or null if it does not count."""
    first = check.columns[0]
    values = ", ".join(f"coalesce('=' || CAST({c} AS STRING), '-')" for c in check.columns)
    key = "''" if check.kind == "NOT NULL" else f"concat_ws(',', {values})"
    entry = f"named_struct('group', {check.group}, 'key', {key}, 'slot', {check.slot})"
    counts = {"NOT NULL": f"{first} IS NULL", "FOREIGN KEY": f"{first} IS NOT NULL"}.get(check.kind)
    return f"IF({counts}, {entry}, NULL)" if counts else entry


def constraint_check(tables: Mapping[str, DataFrame],
                     constraints: Mapping[str, Constraints] = WAREHOUSE_CONSTRAINTS) -> DataFrame:
    """Violations of every declared primary key, unique, not-null and foreign-key constraint.

    Each table is read once. Its rows name the keys they hold, and one
    aggregate over all tables counts every key's rows, those of the table it
    belongs to apart from those that refer to it. So repeated keys (null is a
    value), missing parents and nulls are found together. Foreign keys need
    their parent table's primary key among ``constraints``.
    """
    checks = _checks(constraints)
    slots = range(1 + max(check.slot for check in checks))
    entries = None
    for table in constraints:
        named = ", ".join(_entry(check) for check in checks if check.table == table)
        part = tables[table].selectExpr(f"inline(array_compact(array({named})))")
        entries = part if entries is None else entries.unionByName(part)
    keys = entries.groupBy("group", "key").agg(*[F.count_if(F.col("slot") == s).alias(f"n{s}") for s in slots])
    nulls = [check.group for check in checks if check.kind == "NOT NULL"]
    own = F.when(F.col("group").isin(nulls), F.col("n0")).otherwise(F.greatest(F.col("n0") - 1, F.lit(0)))
    found = keys.groupBy("group").agg(
        F.sum(own).alias("v0"), *[F.sum(F.when(F.col("n0") == 0, F.col(f"n{s}"))).alias(f"v{s}") for s in slots[1:]])
    by_slot = F.posexplode(F.array(*[f"v{s}" for s in slots])).alias("slot", "violations")
    declared = found.sparkSession.createDataFrame(
        [(c.table, c.kind, ",".join(c.columns), c.group, c.slot) for c in checks],
        "table_name string, constraint_type string, column_name string, group int, slot int")
    return declared.join(found.select("group", by_slot), ["group", "slot"], "left").select(
        "table_name", "constraint_type", "column_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
