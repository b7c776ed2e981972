"""Macro indicator and exchange-rate trends per series.

Each series (country and indicator, or currency pair) is one window
partition ordered by date, so the work splits by series.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import dbl, ratio, rnd
from finlens.operators.companies import latest_per_key


def _regime(code, value):
    return (F.when(value.isNull(), "N/A")
            .when(code == "GDP_GROWTH",
                   F.when(value >= 3, "EXPANSION").when(value >= 0, "SLOW").otherwise("RECESSION"))
            .when(code == "CPI_INFLATION",
                  F.when(value <= 2.5, "STABLE").when(value <= 5, "ELEVATED").otherwise("HIGH INFLATION"))
            .when(code.isin("FED_FUNDS_RATE", "POLICY_RATE"),
                  F.when(value <= 2, "ACCOMMODATIVE").when(value <= 4, "NEUTRAL").otherwise("RESTRICTIVE"))
            .otherwise("N/A"))


def economic_context(indicators: DataFrame) -> DataFrame:
    """Per country, indicator and date: change in points, 3-row mean and a regime label.

    ``indicators`` has country_code, indicator_code, obs_date and
    indicator_value. Regimes: GDP_GROWTH (EXPANSION >= 3, SLOW >= 0, else
    RECESSION), CPI_INFLATION (STABLE <= 2.5, ELEVATED <= 5, else HIGH
    INFLATION), FED_FUNDS_RATE and POLICY_RATE (ACCOMMODATIVE <= 2, NEUTRAL <= 4, else
    RESTRICTIVE); other codes and missing values N/A.
    """
    w = Window.partitionBy("country_code", "indicator_code").orderBy("obs_date")
    v = dbl("indicator_value")
    return indicators.withColumns({
        "change_pts": rnd(v - F.lag(v).over(w), 2),
        "rolling_3_avg": rnd(F.avg(v).over(w.rowsBetween(-2, 0)), 2),
        "regime": _regime(F.col("indicator_code"), F.col("indicator_value")),
    })


# Strength labels: quote currency -> rate above which the label applies (rates are units per base unit).
FX_THRESHOLDS: Mapping[str, tuple[float, str]] = {
    "KES": (130.0, "KES WEAK"),
    "GBP": (0.82, "GBP STRONG"),
    "EUR": (0.92, "EUR STRONG"),
}


def daily_rates(deliveries: DataFrame) -> DataFrame:
    """One rate per currency pair and day: the last delivered one above 0. Codes are trimmed and in capitals."""
    pair = ["base_currency", "quote_currency"]
    rates = deliveries.withColumns({name: F.upper(F.trim(name)) for name in pair}).filter("spot_rate > 0")
    daily = latest_per_key(rates, [*pair, "date_key"], [F.col("created_at").desc(), F.col("fx_rate_key").desc()])
    return daily.select(*pair, F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("rate_date"), "spot_rate")


def fx_trends(rates: DataFrame, thresholds: Mapping[str, tuple[float, str]] = FX_THRESHOLDS) -> DataFrame:
    """Per currency pair and date: previous rate, change %, 5-row mean and a strength label.

    ``rates`` has base_currency, quote_currency, rate_date and spot_rate.
    """
    w = Window.partitionBy("base_currency", "quote_currency").orderBy("rate_date")
    prev = F.lag("spot_rate").over(w)
    label = None
    for ccy, (limit, text) in thresholds.items():
        test = (F.col("quote_currency") == ccy) & (F.col("spot_rate") > limit)
        label = F.when(test, text) if label is None else label.when(test, text)
    label = label.otherwise("NORMAL RANGE") if label is not None else F.lit("NORMAL RANGE")
    return rates.withColumns({
        "prev_rate": prev,
        "change_pct": rnd(ratio(100 * (dbl("spot_rate") - dbl(prev)), prev), 2),
        "rolling_5_avg": F.avg(dbl("spot_rate")).over(w.rowsBetween(-4, 0)),
        "strength": label,
    })
