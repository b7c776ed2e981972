"""Forward-looking credit risk: impairment provisions, economic capital and learned default probabilities."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.functions import dbl
from finlens.operators.credit import PD_MIDPOINTS, credit_risk_dashboard, whole_months


def _share(percent: str) -> Column:
    """A percentage as a fraction held within 0 and 1; null stays null."""
    return F.when(F.col(percent).isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(percent) / 100)))


# --------------------------------------------------------------------------
# Provisions


def loan_provisions(facilities: DataFrame, borrowers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Impairment provision per facility: the expected loss of the next months, discounted at the loan's own rate.

    The horizon is twelve months in stage 1 and the months left to maturity
    in stage 2; loans in default (stage 3) are provided for in full. Term
    loans are repaid in equal monthly payments, so later defaults lose less;
    other facilities stay drawn. Without a default probability there is no
    provision outside stage 3.
    """
    terms = facilities.select("facility_key", "facility_type", "maturity_date", (dbl("interest_rate_pct") / 1200).alias("r"))
    left = F.greatest(whole_months(F.lit(str(as_of)).cast("date"), F.col("maturity_date")), F.lit(1))
    horizon = F.when(F.col("stage") == "STAGE 1", F.least(F.lit(12), F.col("n"))).when(F.col("stage") == "STAGE 2", F.col("n")).otherwise(0)
    loans = credit_risk_dashboard(facilities, borrowers).join(terms, "facility_key").withColumn("n", left).select(
        "facility_key", "facility_type", "stage", "exposure", "r", "n", horizon.cast("int").alias("horizon_months"),
        _share("pd_used").alias("p"), (F.col("lgd_used") / 100).alias("l"))

    def month_loss(k: Column) -> Column:
        growth = F.pow(1 + F.col("r"), F.col("n"))
        owed = F.when(F.col("facility_type") != "TERM_LOAN", 1.0).when(F.col("r") == 0, (F.col("n") - k + 1) / F.col("n")).otherwise(
            F.try_divide(growth - F.pow(1 + F.col("r"), k - 1), growth - 1))
        defaults = F.pow(1 - F.col("p"), (k - 1) / 12) - F.pow(1 - F.col("p"), k / 12)
        return owed * defaults / F.pow(1 + F.col("r"), k)

    months = F.sequence(F.lit(1), F.greatest(F.col("horizon_months"), F.lit(1)))
    expected = F.aggregate(months, F.lit(0.0), lambda total, k: total + month_loss(k))
    return loans.select(
        "facility_key", "stage", "horizon_months", "exposure",
        (F.col("l") * F.col("exposure") * F.when(F.col("stage") == "STAGE 3", 1.0).otherwise(expected)).alias("provision"))


# --------------------------------------------------------------------------
# Economic capital

# Share of a borrower's fortune that the economy decides.
SYSTEMIC_SHARE = 0.15
SCENARIOS = 1 << 17
SCENARIOS_PER_ROW = 1 << 12
CONFIDENCES = (95.0, 99.0, 99.9)


@functools.cache
def _economies() -> np.ndarray:
    """States of the economy, spread evenly over their distribution."""
    normal = NormalDist()
    return np.array([normal.inv_cdf((i + 0.5) / SCENARIOS) for i in range(SCENARIOS)])


def borrower_defaults(borrower_key: int, probability: float) -> np.ndarray:
    """In which scenarios a borrower defaults. The borrower's own luck depends on its key alone, so every run agrees."""
    if not 0 < probability < 1:
        return np.full(SCENARIOS, probability >= 1)
    limit = (NormalDist().inv_cdf(probability) - np.sqrt(SYSTEMIC_SHARE) * _economies()) / np.sqrt(1 - SYSTEMIC_SHARE)
    return np.random.default_rng([borrower_key & 0xFFFFFFFFFFFFFFFF, 815]).standard_normal(SCENARIOS) < limit


def _scenario_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the losses of all borrowers of a task by type; amounts are whole cents, so their order does not matter."""
    totals: dict[str | None, np.ndarray] = {}
    for batch in batches:
        for key, kind, probability, loss in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            total = totals.setdefault(kind, np.zeros(SCENARIOS, np.int64))
            total[borrower_defaults(key, probability)] += round(100 * loss)
    for kind, total in totals.items():
        parts = total.reshape(-1, SCENARIOS_PER_ROW)
        yield pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(parts), pa.string()), pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(pa.int64()))],
            names=["borrower_type", "part", "cents"])


def _add_up(rows: pa.Table) -> pa.Table:
    """One row for the same scenarios and borrower type of all tasks."""
    total = rows["cents"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
    return pa.table({"borrower_type": rows["borrower_type"][:1], "part": rows["part"][:1], "cents": pa.array([total], pa.list_(pa.int64()))})


def economic_capital(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One-year losses of the loan book that are not exceeded with 95, 99 and 99.9% confidence, per borrower type and in all.

    A borrower defaults when a mix of the shared economy and its own luck,
    both standard normal, falls below the quantile of its default
    probability, the highest of its facilities. It then loses the unrecovered
    share of all of them. Losses are simulated in 131,072 scenarios; each task
    sends one total per scenario and borrower type.
    """
    keys = facilities.select("facility_key", "borrower_key")
    per_borrower = (
        credit_risk_dashboard(facilities, borrowers).filter("pd_used IS NOT NULL").join(keys, "facility_key").groupBy("borrower_key")
        .agg(F.max(_share("pd_used")).alias("p"), F.sum((F.col("lgd_used") / 100 * F.col("exposure")).cast("decimal(38,6)")).alias("loss"))
        .join(borrowers.select("borrower_key", "borrower_type"), "borrower_key"))
    books = F.explode(F.array(F.struct("borrower_type", F.lit(False).alias("whole")), F.struct(F.lit(None).cast("string").alias("borrower_type"), F.lit(True).alias("whole"))))
    expected = per_borrower.select("p", "loss", books.alias("book")).groupBy("book").agg(
        F.sum((F.col("p") * dbl("loss")).cast("decimal(38,6)")).cast("double").alias("expected_loss"))

    totals = "borrower_type string, part int, cents array<bigint>"
    losses = per_borrower.select("borrower_key", "borrower_type", "p", dbl("loss")).mapInArrow(_scenario_losses, totals)
    losses = losses.groupBy("borrower_type", "part").applyInArrow(_add_up, totals)
    scenarios = losses.select(books.alias("book"), "part", F.posexplode("cents").alias("place", "cents")).groupBy("book", "part", "place").agg(F.sum("cents").alias("cents"))
    # One book's losses in order, as many as there are scenarios; each quantile is one of them.
    ranked = F.sort_array(F.collect_list("cents"))
    places = F.explode(F.array(*[F.struct(F.lit(c).alias("confidence"), F.lit(int(np.ceil(c * SCENARIOS / 100))).alias("rank")) for c in CONFIDENCES]))
    quantiles = scenarios.groupBy("book").agg(ranked.alias("ranked")).select("book", "ranked", places.alias("q")).select(
        "book", F.col("q.confidence").cast("decimal(4,1)").alias("confidence_pct"), (F.element_at("ranked", F.col("q.rank")) / 100).alias("loss_quantile"))
    return quantiles.join(expected, "book").select(
        "book.borrower_type", "confidence_pct", "expected_loss", "loss_quantile", (F.col("loss_quantile") - F.col("expected_loss")).alias("economic_capital"))


# --------------------------------------------------------------------------
# Learned default probabilities

FOLDS = 3
# How far one standard deviation of a feature is expected to move the log odds; few loans leave scores near the mean.
EXPECTED_EFFECT = 0.2


def default_features(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """What is known of a facility besides its outcome, as numbers; a missing value counts as 0 and is flagged."""
    own = borrowers.select("borrower_key", "internal_rating", "credit_score", "annual_revenue_usd", "ebitda_usd")
    book = facilities.join(own, "borrower_key")
    scale = F.create_map(*[F.lit(x) for i, code in enumerate(PD_MIDPOINTS) for x in (code, float(i))])
    rating = F.try_element_at(scale, F.regexp_replace(F.upper(F.trim("internal_rating")), "[+-]$", ""))
    size = F.log10(1 + F.greatest(dbl("annual_revenue_usd"), F.lit(0.0)))
    numbers = {
        "rating": rating - 3, "score": (dbl("credit_score") - 650) / 100, "rate": dbl("interest_rate_pct") / 10, "revenue": size - 7,
        "margin": F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(dbl("ebitda_usd"), dbl("annual_revenue_usd")))),
        "drawn": F.greatest(F.lit(0.0), F.least(F.lit(2.0), F.try_divide(dbl("outstanding_balance"), dbl("commitment_usd")))),
        "secured": F.col("is_secured").cast("double")}
    flags = {f"{name}_missing": F.col(name).isNull().cast("double") for name in ("rating", "score")}
    kinds = {f"is_{kind.lower()}": (F.col("facility_type") == kind).cast("double") for kind in ("TERM_LOAN", "REVOLVER", "BRIDGE")}
    columns = [*numbers, *flags, *kinds]
    rows = book.withColumns(numbers).withColumns(flags | kinds).fillna(0.0, columns)
    return VectorAssembler(inputCols=columns, outputCol="features").transform(
        rows.withColumn("in_default", F.col("facility_status") == "DEFAULT")).select("facility_key", "borrower_key", "in_default", "features")


def default_scores(facilities: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Learned chance of default, in percent, and the loss expected from it, per facility.

    Borrowers are dealt into three parts; each part is scored by a logistic
    regression on the other two, so no score draws on the borrower's own
    outcome. Facilities without a status are scored but not learned from. If
    there is nothing to learn from, the score is 0. Scores are rounded to six
    places, which hides the order in which sums were taken.
    """
    rows = default_features(facilities, borrowers).withColumn("fold", F.pmod(F.xxhash64("borrower_key"), F.lit(FOLDS)))
    known = rows.filter("in_default IS NOT NULL").withColumn("label", dbl("in_default"))
    scored = None
    for fold in range(FOLDS):
        part, learned = rows.filter(F.col("fold") == fold), known.filter(F.col("fold") != fold)
        count = learned.count()
        if not count:
            part = part.withColumn("chance", F.lit(0.0))
        else:
            model = LogisticRegression(regParam=1 / (count * EXPECTED_EFFECT**2), maxIter=20).fit(learned)
            part = model.transform(part).withColumn("chance", vector_to_array("probability")[1])
        part = part.select("facility_key", "in_default", F.round(100 * F.col("chance"), 6).alias("model_pd_pct"))
        scored = part if scored is None else scored.unionByName(part)
    loss = credit_risk_dashboard(facilities, borrowers).select("facility_key", (F.col("lgd_used") / 100 * F.col("exposure")).alias("loss"))
    return scored.join(loss, "facility_key").select("facility_key", "in_default", "model_pd_pct", (F.col("model_pd_pct") / 100 * F.col("loss")).alias("model_expected_loss"))
