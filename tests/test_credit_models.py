"""Economic capital against exact distributions, and learned default probabilities. Loans and borrowers are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from finlens.operators import credit_models as cm

FACILITIES = (
    "facility_key bigint, borrower_key bigint, facility_type string, facility_status string, days_past_due smallint, commitment_usd decimal(20,4), "
    "outstanding_balance decimal(20,4), interest_rate_pct decimal(8,4), maturity_date date, is_secured boolean, pd_pct decimal(10,6), lgd_pct decimal(10,6)"
)
BORROWERS = "borrower_key bigint, borrower_id string, borrower_name string, borrower_type string, internal_rating string, credit_score smallint, annual_revenue_usd decimal(20,4), ebitda_usd decimal(20,4)"


def _facilities(spark, rows):
    """Rows of key, borrower, status, balance, PD and LGD in percent."""
    full = [(key, who, "TERM_LOAN", status, 0, balance, balance, "5", dt.date(2030, 1, 1), True, pd, lgd) for key, who, status, balance, pd, lgd in rows]
    text = spark.createDataFrame(full, "a bigint, b bigint, c string, d string, e int, f int, g int, h string, i date, j boolean, k double, l double")
    names = [part.split() for part in FACILITIES.split(", ")]
    return text.select(*[F.col(old).cast(kind).alias(name) for old, (name, kind) in zip(text.columns, names, strict=True)])


def _borrowers(spark, rows):
    """Rows of key, type, rating and score."""
    full = [(key, f"B{key}", f"Borrower {key}", kind, rating, score) for key, kind, rating, score in rows]
    frame = spark.createDataFrame(full, "borrower_key bigint, borrower_id string, borrower_name string, borrower_type string, internal_rating string, credit_score int")
    return frame.withColumns({c: F.lit(None).cast("decimal(20,4)") for c in ("annual_revenue_usd", "ebitda_usd")})


def exact_quantile(book: list[tuple[float, float]], share: float) -> float:
    """The loss quantile by all combinations of defaults, over a fine grid of the economy."""
    normal, grid, chances = NormalDist(), 4000, {}
    for i in range(grid):
        z = normal.inv_cdf((i + 0.5) / grid)
        given = [normal.cdf((normal.inv_cdf(p) - math.sqrt(0.15) * z) / math.sqrt(0.85)) for p, _ in book]
        for outcome in itertools.product((0, 1), repeat=len(book)):
            chance = math.prod(p if hit else 1 - p for p, hit in zip(given, outcome, strict=True)) / grid
            loss = sum(amount for (_, amount), hit in zip(book, outcome, strict=True) if hit)
            chances[loss] = chances.get(loss, 0) + chance
    total = 0.0
    for loss in sorted(chances):
        total += chances[loss]
        if total >= share:
            return loss
    return max(chances)


def test_capital_lies_between_exact_quantiles(spark):
    facilities = _facilities(spark, [(1, 1, "CURRENT", 1000, 3.0, 50.0), (2, 1, "CURRENT", 100, 2.0, 50.0), (3, 2, "CURRENT", 700, 6.0, 100.0),
                                     (4, 3, "CURRENT", 90, 20.0, 50.0), (5, 4, "CURRENT", 60, 45.0, 100.0), (6, 5, "CURRENT", 5000, None, 50.0)])
    borrowers = _borrowers(spark, [(1, "CORPORATE", "A", 1), (2, "CORPORATE", "A", 1), (3, "SME", "A", 1), (4, "SME", "A", 1), (5, "SME", "unrated", 1)])
    found = {(r["borrower_type"], float(r["confidence_pct"])): r for r in cm.economic_capital(facilities, borrowers).collect()}
    books = {"CORPORATE": [(0.03, 550), (0.06, 700)], "SME": [(0.2, 45), (0.45, 60)]}
    books[None] = books["CORPORATE"] + books["SME"]
    assert len(found) == 9
    for (kind, confidence), row in found.items():
        slack = {95.0: 0.5, 99.0: 0.15, 99.9: 0.05}[confidence]
        low, high = (exact_quantile(books[kind], (confidence + side * slack) / 100) for side in (-1, 1))
        assert low <= row["loss_quantile"] <= high
        assert row["expected_loss"] == pytest.approx(sum(p * loss for p, loss in books[kind]))
        assert row["economic_capital"] == pytest.approx(row["loss_quantile"] - row["expected_loss"])


def test_scores_follow_the_rating_and_not_the_own_outcome(spark):
    rng = random.Random(11)
    chance = {"AA": 0.01, "BBB": 0.05, "CCC": 0.5, None: 0.05}
    who = [(key, "SME", rng.choice(list(chance)), rng.choice([500, 700, None])) for key in range(600)]
    rows = [(key, key // 2, "DEFAULT" if rng.random() < chance[who[key // 2][2]] else rng.choice(["CURRENT"] * 20 + [None]), 100, None, None) for key in range(1200)]
    borrowers = _borrowers(spark, who)
    scores = cm.default_scores(_facilities(spark, rows), borrowers).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r["model_pd_pct"] <= 100 and r["model_expected_loss"] is not None for r in scores)
    known = [(r["in_default"], r["model_pd_pct"] / 100) for r in scores if r["in_default"] is not None]
    rate = sum(bad for bad, _ in known) / len(known)
    assert sum(p for _, p in known) / len(known) == pytest.approx(rate, rel=0.2)
    loss = -sum(math.log(p if bad else 1 - p) for bad, p in known) / len(known)
    assert loss < -0.9 * (rate * math.log(rate) + (1 - rate) * math.log(1 - rate))

    changed = [(*row[:2], "DEFAULT", *row[3:]) if row[1] == 7 else row for row in reversed(rows)]
    again = {r["facility_key"]: r["model_pd_pct"] for r in cm.default_scores(_facilities(spark, changed), borrowers).collect()}
    assert [again[key] for key in (14, 15)] == [r["model_pd_pct"] for r in sorted(scores, key=lambda r: r["facility_key"])[14:16]]


def test_empty_books(spark):
    facilities, borrowers = _facilities(spark, []), _borrowers(spark, [(1, "SME", "A", 1)])
    assert cm.economic_capital(facilities, borrowers).count() == 0
    assert cm.default_scores(facilities, borrowers).count() == 0
