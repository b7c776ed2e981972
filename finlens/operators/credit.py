"""Credit risk on the loan book: exposure, expected loss, staging, amortisation.

All operators work at facility grain. Borrowers are joined on their key with
a plain equi-join, so adaptive execution broadcasts them while small and
falls back to a sort-merge join when the borrower table grows. The master
scale is a literal map expression, not a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.functions import band, dbl, ratio, rnd, rnd_bounded

# PD master scale: rating -> midpoint probability of default in percent.
PD_MIDPOINTS = {"AAA": 0.003, "AA": 0.025, "A": 0.1, "BBB": 0.35, "BB": 1.85, "B": 8.0, "CCC": 22.0, "D": 100.0}
DEFAULT_LGD_PCT = 45.0
REVOLVER_DRAW_FACTOR = 0.75

# Risk bands by PD in percent, tested in order; NULL is VERY HIGH.
RISK_BANDS = [("<", 0.5, "LOW"), ("<", 2.0, "MODERATE"), ("<", 7.0, "ELEVATED"), ("<", 20.0, "HIGH")]


def pd_midpoint(rating: Column) -> Column:
    pairs = []
    for code, pd in PD_MIDPOINTS.items():
        pairs += [F.lit(code), F.lit(pd)]
    return F.try_element_at(F.create_map(*pairs), rating)


def loan_book(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Facilities with their borrower's id, type and rating (inner join)."""
    b = borrowers.select("borrower_key", "borrower_id", "borrower_type", "borrower_name", "internal_rating")
    return facilities.join(b, "borrower_key")


def expected_loss(pd_pct: Column | str = "pd_pct", lgd_pct: Column | str = "lgd_pct") -> Column:
    """PD% x LGD% x (drawn + 75% of undrawn) on the stored PD and LGD; NULL if either is missing."""
    drawn = dbl("outstanding_balance")
    undrawn = dbl(F.col("commitment_usd") - F.col("outstanding_balance"))
    return dbl(pd_pct) / 100 * (dbl(lgd_pct) / 100) * (drawn + REVOLVER_DRAW_FACTOR * undrawn)


def credit_risk_dashboard(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per facility: PD/LGD with fallbacks, exposure, expected loss, impairment stage, risk band."""
    book = loan_book(facilities, borrowers)
    pd_used = F.coalesce(dbl("pd_pct"), pd_midpoint(F.col("internal_rating")))
    lgd_used = F.coalesce(dbl("lgd_pct"), F.lit(DEFAULT_LGD_PCT))
    undrawn = F.col("commitment_usd") - F.col("outstanding_balance")
    exposure = F.when(F.col("facility_type") == "REVOLVER",
                      dbl("outstanding_balance") + REVOLVER_DRAW_FACTOR * dbl(undrawn)).otherwise(dbl("outstanding_balance"))
    x = book.select(
        "facility_key", "borrower_id", "internal_rating", "facility_status", "days_past_due",
        pd_used.alias("pd_used"), lgd_used.alias("lgd_used"), undrawn.alias("undrawn"),
        exposure.alias("exposure"), expected_loss().alias("expected_loss"),
    )
    stage = (F.when(F.col("facility_status") == "DEFAULT", "STAGE 3")
             .when(F.col("days_past_due").between(30, 89) | (F.col("pd_used") > 1), "STAGE 2")
             .otherwise("STAGE 1"))
    return x.select(
        "facility_key", "borrower_id", "internal_rating", "pd_used", "lgd_used", "undrawn", "exposure",
        "expected_loss", stage.alias("stage"), band("pd_used", RISK_BANDS, "VERY HIGH").alias("risk_band"),
    )


def _book_aggregates() -> list[Column]:
    el = F.when(F.col("pd_pct").isNotNull() & F.col("lgd_pct").isNotNull(), expected_loss())
    return [
        F.count(F.lit(1)).alias("facility_count"),
        F.sum("commitment_usd").alias("total_commitment"),
        F.sum("outstanding_balance").alias("total_outstanding"),
        F.avg(dbl("pd_pct")).alias("avg_pd_pct"),
        F.avg(dbl("lgd_pct")).alias("avg_lgd_pct"),
        F.sum(el).alias("total_expected_loss"),
    ]


def credit_risk_summary(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loan book totals per borrower rating and facility status."""
    return (
        loan_book(facilities, borrowers)
        .groupBy("internal_rating", "facility_status")
        .agg(*_book_aggregates(), F.count_if(F.col("days_past_due") > 0).alias("past_due_count"))
    )


def expected_loss_rollup(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Expected-loss rollup by rating and borrower type, with rating subtotals and a total."""
    is_default = F.coalesce(F.col("facility_status") == "DEFAULT", F.lit(False))
    late = F.coalesce(F.col("days_past_due").between(30, 89), F.lit(False))
    g = (
        loan_book(facilities, borrowers)
        .rollup("internal_rating", "borrower_type")
        .agg(
            F.grouping_id().alias("_gid"),
            *_book_aggregates(),
            F.sum(F.col("commitment_usd") - F.col("outstanding_balance")).alias("undrawn"),
            F.count_if(~is_default & ~late).alias("stage1_count"),
            F.count_if(~is_default & late).alias("stage2_count"),
            F.count_if(is_default).alias("stage3_count"),
            F.min(dbl("pd_pct")).alias("min_pd"),
            F.max(dbl("pd_pct")).alias("max_pd"),
        )
    )
    level = F.when(F.col("_gid") == 0, "DETAIL").when(F.col("_gid") == 1, "RATING").otherwise("TOTAL")
    return g.select(
        level.alias("level"), "internal_rating", "borrower_type", "facility_count",
        F.col("total_commitment").alias("commitment"), F.col("total_outstanding").alias("outstanding"),
        F.col("undrawn").cast("decimal(30,4)").alias("undrawn"), "avg_pd_pct", "avg_lgd_pct",
        F.col("total_expected_loss").alias("expected_loss"),
        rnd(ratio(100 * F.col("total_expected_loss"), "total_outstanding"), 2).alias("el_pct_outstanding"),
        "stage1_count", "stage2_count", "stage3_count", "min_pd", "max_pd",
    )


# --------------------------------------------------------------------------
# Amortisation

_SCHEDULE_ROW = (
    "struct<period:int,payment_date:date,opening_balance:double,payment:double,interest:double,"
    "principal:double,closing_balance:double,cumulative_interest:double>"
)


def whole_months(start: Column, end: Column) -> Column:
    """Largest k with start + k months <= end (month-end dates clamp as add_months does)."""
    boundary = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (boundary - F.when(F.add_months(start, boundary) > end, 1).otherwise(0)).cast("int")


def amortisation_schedules(facilities: DataFrame) -> DataFrame:
    """Monthly level-payment schedule for every term loan with a balance.

    Every step is rounded to four places, so the schedule is a fold over the
    months rather than a closed form: ``aggregate(sequence(1, n))`` carries
    the balance and appends one row per month until the balance reaches
    0.01 or the term ends; ``inline`` turns the array into rows. Each loan is
    one row's work, so the job parallelises over loans with no shuffle.
    """
    loans = facilities.filter((F.col("facility_type") == "TERM_LOAN") & (F.col("outstanding_balance") > 0))
    terms = loans.select(
        "facility_key", "origination_date",
        whole_months(F.col("origination_date"), F.col("maturity_date")).alias("n"),
        (dbl("interest_rate_pct") / 100 / 12).alias("r"),
        dbl("outstanding_balance").alias("p"),
    ).filter(F.col("n") >= 1)
    r, p, n = F.col("r"), F.col("p"), F.col("n")
    annuity = F.try_divide(p * r, 1 - F.pow(1 + r, -dbl(n)))
    x = terms.withColumn("pmt", rnd(F.when(r == 0, F.try_divide(p, n)).otherwise(annuity), 4))

    init = F.struct(
        F.col("p").alias("balance"), F.lit(0.0).alias("cum"), F.lit(False).alias("done"),
        F.array().cast(f"array<{_SCHEDULE_ROW}>").alias("rows"),
    )

    def step(acc: Column, k: Column) -> Column:
        opening = acc["balance"]
        interest = rnd_bounded(opening * F.col("r"), 4)
        principal = rnd_bounded(F.col("pmt") - interest, 4)
        raw_closing = rnd_bounded(opening - principal, 4)
        closing = F.when(k > 1, F.greatest(raw_closing, F.lit(0.0))).otherwise(raw_closing)
        cum = rnd_bounded(acc["cum"] + interest, 4)
        row = F.struct(
            k.cast("int").alias("period"), F.add_months(F.col("origination_date"), k).alias("payment_date"),
            opening.alias("opening_balance"), F.col("pmt").alias("payment"), interest.alias("interest"),
            principal.alias("principal"), closing.alias("closing_balance"), cum.alias("cumulative_interest"),
        )
        advanced = F.struct(
            closing.alias("balance"), cum.alias("cum"), (closing <= 0.01).alias("done"),
            F.array_append(acc["rows"], row).alias("rows"),
        )
        return F.when(acc["done"], acc).otherwise(advanced)

    schedule = x.select("facility_key", F.aggregate(F.sequence(F.lit(1), F.col("n")), init, step)["rows"].alias("rows"))
    rows = schedule.select("facility_key", F.inline("rows"))
    money = "decimal(20,4)"
    return rows.select(
        "facility_key", "period", "payment_date",
        F.col("opening_balance").cast(money).alias("opening_balance"),
        F.col("payment").cast(money).alias("payment"),
        F.col("interest").cast(money).alias("interest"),
        F.col("principal").cast(money).alias("principal"),
        F.col("closing_balance").cast(money).alias("closing_balance"),
        F.col("cumulative_interest").cast("decimal(24,4)").alias("cumulative_interest"),
    )


def repayment_measures(repayments: DataFrame) -> DataFrame:
    """Per instalment: total paid and signed days late.

    ``repayments`` has due_date, paid_date, principal_paid, interest_paid
    and fees_paid. Total paid counts missing parts as 0; days late is
    negative when paid early and NULL while unpaid.
    """
    paid = (F.coalesce(F.col("principal_paid"), F.lit(0)) + F.coalesce(F.col("interest_paid"), F.lit(0))
            + F.coalesce(F.col("fees_paid"), F.lit(0)))
    return repayments.withColumns({
        "total_paid": paid.cast("decimal(22,4)"),
        "days_late": F.when(F.col("paid_date").isNotNull(), F.datediff("paid_date", "due_date")),
    })
