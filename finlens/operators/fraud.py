"""Forensic analytics over the general-ledger journal.

The journal is the largest feed and is skewed: one payee can hold a large
share of all payments, and most journals and accruals have no payee. No
operator here therefore partitions raw journal rows by payee alone.
Per-payee orderings (previous payment, repeats of a payment) are computed in
day buckets of the payee's history, and the bucket boundaries are stitched
together from a small per-bucket aggregate (one row per payee-day); per-payee totals are
hash aggregates with map-side combining, joined back to the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import band, dbl

EXPENSE_ACCOUNTS = ["5000", "6010", "6020", "6030", "7010"]
# A repeat counts when it is among this many preceding payments of its group.
REPEAT_LOOKBACK_ROWS = 30


def unique_entries(journal: DataFrame) -> DataFrame:
    """Journal rows with re-delivered copies counted once.

    A copy repeats its transaction_key and every value, so callers first
    filter and keep only the columns they need (transaction_key among them)
    and the copies are then dropped with ``distinct``: a hash aggregate over
    those columns, shuffling only them.
    """
    return journal.distinct()


def unique_payments(journal: DataFrame) -> DataFrame:
    """Unreversed payments to a payee, copies counted once."""
    return unique_entries(
        journal.filter((F.col("transaction_type") == "PAYMENT") & (F.col("is_reversed") == F.lit(False))
                       & F.col("vendor_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_date").isNotNull())
        .select("transaction_key", "transaction_id", "vendor_id", "amount", "transaction_date",
                F.upper(F.trim("currency")).alias("ccy"))
    )


def duplicate_payments(journal: DataFrame, lookback_rows: int = REPEAT_LOOKBACK_ROWS) -> DataFrame:
    """Repeated unreversed payments to one payee for the same amount and currency.

    ``dup_count`` counts the rows of the (payee, amount, currency) group among
    this row and the ``lookback_rows`` preceding rows of the group, in
    (transaction_date, transaction_key) order; rows with a count above 1 are
    returned with the payee's previous payment (any amount) and the gap.
    """
    pay = unique_payments(journal).withColumn("bucket", F.col("transaction_date"))
    order = [F.col("transaction_date"), F.col("transaction_key")]
    in_bucket = Window.partitionBy("vendor_id", "bucket").orderBy(*order)
    in_group_bucket = Window.partitionBy("vendor_id", "bucket", "amount", "ccy").orderBy(*order)
    local = pay.withColumns({
        "_prev": F.lag(F.struct("transaction_date", "transaction_id")).over(in_bucket),
        "_rn": F.row_number().over(in_group_bucket),
    })

    # Last payment of each payee-day, and the one before it in payee order. A maximum alone would not need copies
    # dropped; with the count it does, like the other branches, and all three share one scan and shuffle of the journal.
    bucket_last = (
        pay.groupBy("vendor_id", "bucket")
        .agg(F.max(F.struct("transaction_date", "transaction_key", "transaction_id")).alias("_last"), F.count("*").alias("_rows"))
        .filter("_rows > 0")
        .withColumn("_prev_bucket_last", F.lag("_last").over(Window.partitionBy("vendor_id").orderBy("bucket")))
        .select("vendor_id", "bucket", "_prev_bucket_last")
    )
    # Rows of each (payee, amount, currency) group on earlier days.
    group_before = (
        pay.groupBy("vendor_id", "amount", "ccy", "bucket").count()
        .withColumn("_before", F.coalesce(F.sum("count").over(
            Window.partitionBy("vendor_id", "amount", "ccy").orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("count")
    )
    g = group_before.alias("g")
    joined = (
        local.join(bucket_last, ["vendor_id", "bucket"], "left")
        .alias("l")
        .join(g, (F.col("l.vendor_id") == F.col("g.vendor_id")) & (F.col("l.bucket") == F.col("g.bucket"))
              & (F.col("l.amount") == F.col("g.amount")) & F.col("l.ccy").eqNullSafe(F.col("g.ccy")), "left")
        .select("l.*", "g._before")
    )
    prev = F.coalesce(F.col("_prev"), F.struct(
        F.col("_prev_bucket_last.transaction_date").alias("transaction_date"),
        F.col("_prev_bucket_last.transaction_id").alias("transaction_id")))
    dup_count = F.least(F.col("_before") + F.col("_rn"), F.lit(lookback_rows + 1)).cast("bigint")
    x = joined.select(
        "transaction_key", "transaction_id", "vendor_id", "amount", dup_count.alias("dup_count"),
        prev["transaction_id"].alias("prev_transaction_id"),
        F.datediff("transaction_date", prev["transaction_date"]).alias("gap_days"),
    ).filter(F.col("dup_count") > 1)
    risk = (F.when((F.col("dup_count") >= 3) & (F.col("gap_days") <= 7), "CRITICAL")
            .when(F.col("gap_days") <= 14, "HIGH")
            .when(F.col("gap_days") <= 30, "MEDIUM")
            .otherwise("LOW"))
    return x.select(
        "transaction_key", "transaction_id", "vendor_id", "amount", "dup_count", "prev_transaction_id",
        "gap_days", risk.alias("risk_level"),
        (F.col("amount") * (F.col("dup_count") - 1)).cast("decimal(30,4)").alias("potential_loss"),
    )


APPROVAL_LIMITS = (5000, 10000, 25000)


def split_payments(journal: DataFrame, limits: Sequence[int] = APPROVAL_LIMITS, max_gap_days: int = 1) -> DataFrame:
    """Runs of payments to one payee that each stay under an approval limit and together reach it.

    Per company, payee and currency (null is a value of its own), payments at
    most ``max_gap_days`` apart form a run, for each limit among the payments
    below it. Payments are first added up per day, so a busy payee reaches
    the search for runs as one row a day. Copies count once, reversed
    payments not at all.
    """
    pay = unique_entries(
        journal.filter((F.col("transaction_type") == "PAYMENT") & ~F.coalesce(F.col("is_reversed"), F.lit(False))
                       & F.col("vendor_id").isNotNull() & (F.col("amount") > 0) & (F.col("amount") < max(limits)))
        .select("transaction_key", "company_key", "vendor_id", F.upper(F.trim("currency")).alias("currency"), "transaction_date",
                "amount", F.lower(F.trim("created_by")).alias("creator"), F.col("approved_by").isNull().alias("unapproved")))
    payee = ["company_key", "vendor_id", "currency", "approval_limit"]
    above = F.filter(F.array(*[F.lit(limit) for limit in sorted(limits)]), lambda limit: limit > F.col("amount"))
    days = pay.withColumn("approval_limit", F.explode(above)).groupBy(*payee, "transaction_date").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount"), F.collect_set("creator").alias("creators"),
        F.count_if("unapproved").alias("unapproved"))
    history = Window.partitionBy(*payee).orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(history))
    starts = days.withColumn("start", F.when(F.coalesce(gap > max_gap_days, F.lit(True)), F.col("transaction_date")))
    runs = starts.withColumn("first_date", F.last("start", ignorenulls=True).over(history)).groupBy(*payee, "first_date").agg(
        F.max("transaction_date").alias("last_date"), F.sum("payments").alias("payment_count"),
        F.sum("amount").cast("decimal(30,4)").alias("total_amount"),
        F.size(F.array_distinct(F.flatten(F.collect_list("creators")))).cast("bigint").alias("creators"),
        F.sum("unapproved").alias("unapproved_count"))
    return runs.filter((F.col("payment_count") >= 2) & (F.col("total_amount") >= F.col("approval_limit")))


def anomaly_points(amount: Column, txn_date: Column, created_by: Column, approved_by: Column) -> Column:
    """Red-flag points of one manual expense debit (0 when nothing is flagged)."""
    def pts(test: Column, points: int) -> Column:
        return F.when(test, F.lit(points)).otherwise(F.lit(0))

    month = F.month(txn_date)
    same_person = F.lower(F.trim(approved_by)) == F.lower(F.trim(created_by))
    return (
        pts(amount % 1 == 0, 10)
        + pts(amount.between(4900, 5000), 20)
        + pts(amount.between(9900, 10000), 15)
        + pts(amount.between(24900, 25000), 15)
        + pts(F.dayofweek(txn_date).isin(1, 7), 15)
        + pts(month.isin(3, 6, 9, 12) & (F.dayofmonth(txn_date) >= 28), 10)
        + pts(F.coalesce(same_person, F.lit(False)), 30)
        + pts(approved_by.isNull() & (amount > 5000), 25)
    ).cast("int")


# Risk level by anomaly score, tested in order.
ANOMALY_LEVELS = [(">=", 60, "CRITICAL"), (">=", 40, "HIGH"), (">=", 20, "MEDIUM")]


def expense_anomalies(journal: DataFrame) -> DataFrame:
    """Score manual expense debits on amount, timing and approval red flags."""
    rows = unique_entries(
        journal.filter((F.col("is_system_generated") == F.lit(False)) & F.col("debit_account").isin(EXPENSE_ACCOUNTS))
        .select("transaction_key", "vendor_id", "amount", "transaction_date", "created_by", "approved_by")
    )
    per_vendor = rows.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("vendor_txn_count"), F.sum("amount").cast("decimal(30,4)").alias("vendor_total"))
    scored = rows.withColumn("anomaly_score", anomaly_points(
        F.col("amount"), F.col("transaction_date"), F.col("created_by"), F.col("approved_by"),
    )).filter(F.col("anomaly_score") > 0)
    # Rows without a payee match no total; a key of their own spreads them over all tasks.
    own_key = F.concat(F.lit("no payee "), F.xxhash64("transaction_key").cast("string"))
    payee = F.when(F.col("vendor_id").isNull(), own_key).otherwise(F.col("vendor_id"))
    return scored.withColumn("_payee", payee).join(per_vendor.withColumnRenamed("vendor_id", "_payee"), "_payee", "left").select(
        "transaction_key", "vendor_id", "amount", "anomaly_score",
        band("anomaly_score", ANOMALY_LEVELS, "LOW").alias("risk_level"),
        "vendor_txn_count", "vendor_total",
    )


# Payee tier by risk score, tested in order.
VENDOR_TIERS = [(">=", 80, "CRITICAL"), (">=", 50, "HIGH"), (">=", 25, "MEDIUM")]


def payee_names(journal: DataFrame) -> DataFrame:
    """Most frequent trimmed payee name per vendor_id (ties to the smallest name)."""
    counts = (
        journal.filter(F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull())
        .groupBy("vendor_id", F.trim("vendor_name").alias("vendor_name")).count()
    )
    w = Window.partitionBy("vendor_id").orderBy(F.col("count").desc(), F.col("vendor_name"))
    return counts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("vendor_id", "vendor_name")


def vendor_risk_scorecard(duplicates: DataFrame, anomalies: DataFrame, journal: DataFrame) -> DataFrame:
    """Per payee risk score from high-risk duplicates and expense anomaly scores."""
    d = duplicates.groupBy("vendor_id").agg(
        F.count_if(F.col("risk_level").isin("HIGH", "CRITICAL")).alias("high_dups"))
    a = anomalies.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        (F.sum("anomaly_score") / F.count(F.lit(1))).cast("bigint").alias("avg_score"),
        F.count_if(F.col("anomaly_score") >= 20).alias("flagged"))
    both = d.join(a, "vendor_id", "full_outer").select(
        "vendor_id",
        F.coalesce("high_dups", F.lit(0)).cast("bigint").alias("high_dups"),
        F.coalesce("avg_score", F.lit(0)).cast("bigint").alias("avg_score"),
        F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
    )
    score = 15.0 * F.col("high_dups") + 0.5 * F.col("avg_score") + 5.0 * F.col("flagged")
    return both.join(payee_names(journal), "vendor_id", "left").select(
        "vendor_id", "vendor_name", "high_dups", "avg_score", "flagged", dbl(score).alias("risk_score"),
        band(score, VENDOR_TIERS, "LOW").alias("risk_tier"),
    )


def benford_first_digit(journal: DataFrame) -> DataFrame:
    """First-digit distribution of payment amounts per company against Benford's law.

    One hash aggregate per company with nine conditional counts, then the
    nine digits are unpacked with ``explode``, so digits with no payments
    still appear with a zero count.
    """
    pay = unique_entries(
        journal.filter((F.col("transaction_type") == "PAYMENT") & (F.col("amount") >= 1)
                       & F.col("company_key").isNotNull())
        .select("transaction_key", "company_key", "amount")
    ).select("company_key", F.substring(F.floor("amount").cast("string"), 1, 1).cast("int").alias("digit"))
    per_company = pay.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("digit") == d).alias(f"_d{d}") for d in range(1, 10)],
    )
    digits = F.explode(F.array(*[
        F.struct(F.lit(d).alias("digit"), F.col(f"_d{d}").alias("digit_count")) for d in range(1, 10)]))
    x = per_company.select("company_key", "_total", digits.alias("d")).select(
        "company_key", "d.digit", "d.digit_count", "_total")
    expected = F.log10(1 + 1 / F.col("digit").cast("double"))
    observed = F.col("digit_count") / F.col("_total")
    return x.select(
        "company_key", F.col("digit").cast("int").alias("digit"), "digit_count",
        observed.alias("observed_share"), expected.alias("expected_share"),
        (observed - expected).alias("deviation"),
    )
