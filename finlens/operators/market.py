"""Market time series: price load, technical indicators, returns, correlation.

Per-company series are windows partitioned by company and ordered by date;
every indicator of one operator shares that partitioning and order, so the
whole set costs one shuffle and one sort. A company's series is bounded by
its trading days, so no window partition grows with the number of companies.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import dbl, ratio, ratio_sql, rnd, rnd_sql
from finlens.operators.companies import company_versions, current_companies


def trade_date(date_key: Column | str = "date_key") -> Column:
    """yyyymmdd integer key to a date."""
    c = F.col(date_key) if isinstance(date_key, str) else date_key
    return F.to_date(c.cast("string"), "yyyyMMdd")


def known_company(prices: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split price rows into those whose company_key matches any company version and the rejects."""
    keys = company_versions(companies).select("company_key")
    return prices.join(keys, "company_key", "left_semi"), prices.join(keys, "company_key", "left_anti")


def latest_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per company and trading day: the latest delivery (created_at, then key) wins.

    ``replaced`` counts the other deliveries of the same pair.
    """
    known, _ = known_company(prices, companies)
    # Partition by company alone: it groups each (company, day) for the dedupe and
    # already serves every per-company series window downstream, so a whole
    # indicator set needs this one shuffle of the price rows.
    known = known.repartition("company_key")
    w = Window.partitionBy("company_key", "date_key")
    ranked = known.withColumn("replaced", F.count(F.lit(1)).over(w) - 1).withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("created_at").desc_nulls_last(), F.col("stock_price_key").desc())))
    return ranked.filter(F.col("_rn") == 1).drop("_rn").withColumn("trade_date", trade_date())


def price_fact(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """The loaded price fact: one row per company and trading day."""
    return latest_prices(prices, companies).select(
        "company_key", "trade_date", "stock_price_key", "close_price", "adj_close_price",
        F.col("replaced").cast("bigint").alias("replaced"))


def _series(frame: tuple[int, int] | None = None):
    w = Window.partitionBy("company_key").orderBy("trade_date")
    return w.rowsBetween(*frame) if frame else w


def _trailing(n: int):
    return _series((-(n - 1), 0))


def adjusted_price() -> Column:
    return dbl(F.coalesce(F.col("adj_close_price"), F.col("close_price")))


SERIES = "PARTITION BY company_key ORDER BY trade_date"


def _trailing_sql(n: int) -> str:
    """Window of this and the previous ``n - 1`` rows of the company's series (partial at the start)."""
    return f"OVER ({SERIES} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


ADJUSTED_PRICE_SQL = "CAST(coalesce(adj_close_price, close_price) AS DOUBLE) AS p"


def technical_indicators(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return, moving averages, Bollinger bands, volatility and trend and band signals per day.

    All windows share one partitioning (company) and order (date); the
    projections are SQL text, one call each.
    """
    prev = f"lag(p) OVER ({SERIES})"
    s = latest_prices(prices, companies).selectExpr("company_key", "trade_date", ADJUSTED_PRICE_SQL).selectExpr(
        "*", f"{rnd_sql(ratio_sql(f'p - {prev}', prev) + ' * 100', 4)} AS return_pct",
        *[f"avg(p) {_trailing_sql(n)} AS _ma{n}" for n in (5, 20, 50, 200)],
        f"coalesce(stddev_samp(p) {_trailing_sql(20)}, 0.0) AS _sd20",
    ).selectExpr("*", f"stddev_samp(return_pct) {_trailing_sql(21)} AS _vol")
    upper, lower = "(_ma20 + 2 * _sd20)", "(_ma20 - 2 * _sd20)"
    trend = ("CASE WHEN p > _ma20 AND _ma20 > _ma50 AND _ma50 > _ma200 THEN 'STRONG UPTREND' "
             "WHEN p < _ma20 AND _ma20 < _ma50 AND _ma50 < _ma200 THEN 'STRONG DOWNTREND' "
             "WHEN p > _ma50 THEN 'MODERATE UPTREND' WHEN p < _ma50 THEN 'MODERATE DOWNTREND' ELSE 'SIDEWAYS' END")
    signal = (f"CASE WHEN p > {upper} THEN 'ABOVE UPPER BAND' WHEN p < {lower} THEN 'BELOW LOWER BAND' "
              "ELSE 'WITHIN BANDS' END")
    return s.selectExpr(
        "company_key", "trade_date", "return_pct",
        *[f"{rnd_sql(f'_ma{n}', 4)} AS ma_{n}" for n in (5, 20, 50, 200)],
        f"{rnd_sql(upper, 4)} AS bb_upper", f"{rnd_sql(lower, 4)} AS bb_lower",
        f"{rnd_sql(f'_vol * {math.sqrt(252)!r}', 4)} AS volatility_21",
        f"{trend} AS trend", f"{signal} AS band_signal",
    )


def _momentum_sql(rows_back: int) -> str:
    """Percent change of the price against the row ``rows_back`` earlier, rounded to 4 places."""
    return rnd_sql(f"({ratio_sql('p', f'_back{rows_back}')} - 1) * 100", 4)


def momentum_rsi(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """252-day range position, volume ratio, momentum and 14-day RSI per company and day.

    Gains and losses use 0 on the first day; RSI is NULL (NEUTRAL) when either
    mean over 14 rows is 0.
    """
    change = f"(p - lag(p) OVER ({SERIES}))"
    s = latest_prices(prices, companies).selectExpr(
        "company_key", "trade_date", "volume", ADJUSTED_PRICE_SQL
    ).selectExpr(
        "*", f"max(p) {_trailing_sql(252)} AS high_252", f"min(p) {_trailing_sql(252)} AS low_252",
        f"avg(CAST(volume AS DOUBLE)) {_trailing_sql(20)} AS _vol20",
        *[f"lag(p, {n}) OVER ({SERIES}) AS _back{n}" for n in (21, 63, 252)],
        f"greatest({change}, 0.0) AS _gain", f"greatest(-{change}, 0.0) AS _loss",
    ).selectExpr(
        "*", f"avg(_gain) {_trailing_sql(14)} AS _avg_gain", f"avg(_loss) {_trailing_sql(14)} AS _avg_loss",
    ).selectExpr(
        "*", "CASE WHEN _avg_gain <> 0 AND _avg_loss <> 0 "
             "THEN 100 - try_divide(100, 1 + try_divide(_avg_gain, _avg_loss)) END AS _rsi")
    return s.selectExpr(
        "company_key", "trade_date", "high_252", "low_252",
        f"{rnd_sql(ratio_sql('p - low_252', 'high_252 - low_252'), 4)} AS range_position",
        f"{rnd_sql(ratio_sql('volume', '_vol20'), 4)} AS volume_ratio",
        *[f"{_momentum_sql(n)} AS momentum_{n}" for n in (21, 63, 252)],
        f"{rnd_sql('_rsi', 2)} AS rsi_14",
        "CASE WHEN _rsi > 70 THEN 'OVERBOUGHT' WHEN _rsi < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_signal",
    )


def _prices_between(prices: DataFrame, companies: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The latest prices of a date range; the range is put on the stored day number, so that it reaches the files."""
    first, last = (int(str(day).replace("-", "")) for day in (start, end))
    in_range = prices.filter(F.col("date_key").between(first, last))
    return latest_prices(in_range, companies).filter(F.col("trade_date").isNotNull())


def compound_growth(prices: DataFrame, companies: DataFrame, start: str = "2023-01-01", end: str = "2025-12-31",
                    initial: float = 10000.0) -> DataFrame:
    """Growth of an investment per company over a date range, compounding returns rounded to 4 places."""
    s = _prices_between(prices, companies, start, end).select(
        "company_key", "trade_date", adjusted_price().alias("p"))
    prev = F.lag("p").over(_series())
    s = s.withColumn("return_pct", F.coalesce(rnd(ratio(F.col("p") - prev, prev) * 100, 4), F.lit(0.0)))
    value = F.lit(float(initial)) * F.product(1 + F.col("return_pct") / 100).over(
        _series((Window.unboundedPreceding, 0)))
    s = s.withColumn("_value", value)
    return s.select(
        "company_key", "trade_date", "return_pct", rnd("_value", 2).alias("value"),
        rnd((F.col("_value") / float(initial) - 1) * 100, 2).alias("cumulative_pct"),
    )


def stock_returns(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily and since-first returns, range position and excess over the sector's daily mean."""
    versions = companies.select("company_key", "company_id")
    sector = current_companies(companies).select("company_id", "gics_sector_code")
    s = (latest_prices(prices, companies).select("company_key", "trade_date", "close_price", "market_cap_m")
         .join(versions, "company_key").join(sector, "company_id", "left"))
    whole = Window.partitionBy("company_key")
    prev = F.lag("close_price").over(_series())
    first = F.first("close_price").over(_series((Window.unboundedPreceding, Window.unboundedFollowing)))
    s = s.withColumns({
        "_daily": (ratio("close_price", prev) - 1) * 100,
        "_growth": ratio("close_price", first),
        "low_all": F.min("close_price").over(whole),
        "high_all": F.max("close_price").over(whole),
    })
    sector_day = s.groupBy("gics_sector_code", "trade_date").agg(F.avg("_daily").alias("_sector_mean"))
    s = s.join(sector_day, [s["gics_sector_code"].eqNullSafe(sector_day["gics_sector_code"]),
                            s["trade_date"] == sector_day["trade_date"]], "left").drop(sector_day["gics_sector_code"]) \
        .drop(sector_day["trade_date"])
    return s.select(
        "company_key", "trade_date",
        rnd("_daily", 2).alias("daily_return_pct"),
        rnd((F.col("_growth") - 1) * 100, 1).alias("since_first_pct"),
        rnd(F.col("_growth") * 10000, 2).alias("value_of_10k"),
        "low_all", "high_all",
        rnd(ratio(100 * dbl(F.col("close_price") - F.col("low_all")), F.col("high_all") - F.col("low_all")), 1)
        .alias("range_position_pct"),
        rnd(F.col("_daily") - F.col("_sector_mean"), 2).alias("excess_return_pct"),
        rnd(dbl("market_cap_m") / 1000, 2).alias("market_cap_bn"),
    )


# --------------------------------------------------------------------------
# Correlation

CORRELATION_SCHEMA = "company_a bigint, company_b bigint, correlation double, observations bigint"


def _block_pair_correlations(min_obs: int):
    """Pairwise correlations of the return vectors of one block pair, in numpy."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        same_block = bool(pdf["b_lo"].iloc[0] == pdf["b_hi"].iloc[0])
        lo = pdf[pdf["side"] == 0]
        hi = lo if same_block else pdf[pdf["side"] == 1]
        if lo.empty or hi.empty:
            return pd.DataFrame({"company_a": [], "company_b": [], "correlation": [], "observations": []})
        width = 1 + int(max(max((max(d) for d in side["days"] if len(d)), default=0) for side in (lo, hi)))

        def dense(side: pd.DataFrame):
            x = np.full((len(side), width), np.nan)
            for i, (days, vals) in enumerate(zip(side["days"], side["returns"])):
                x[i, np.asarray(days, dtype=np.int64)] = np.asarray(vals, dtype=float)
            w = (~np.isnan(x)).astype(float)
            return np.nan_to_num(x), w

        xa, wa = dense(lo)
        xb, wb = dense(hi)
        n = wa @ wb.T
        sa = xa @ wb.T
        sb = wa @ xb.T
        sab = xa @ xb.T
        saa = (xa * xa) @ wb.T
        sbb = wa @ (xb * xb).T
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = (sab - sa * sb / n) / (n - 1)
            var_a = (saa - sa * sa / n) / (n - 1)
            var_b = (sbb - sb * sb / n) / (n - 1)
            corr = cov / np.sqrt(var_a * var_b)
        # A constant series has zero deviation; cancellation can leave a tiny residue instead.
        flat_a = var_a <= 1e-12 * saa / np.maximum(n - 1, 1)
        flat_b = var_b <= 1e-12 * sbb / np.maximum(n - 1, 1)
        corr[flat_a | flat_b] = np.nan
        ka = lo["company_key"].to_numpy()
        kb = hi["company_key"].to_numpy()
        ia, ib = np.nonzero(n >= min_obs)
        a, b = ka[ia], kb[ib]
        keep = a != b
        if same_block:
            keep &= a < b
        a, b, ia, ib = a[keep], b[keep], ia[keep], ib[keep]
        values = corr[ia, ib]
        return pd.DataFrame({
            "company_a": np.minimum(a, b), "company_b": np.maximum(a, b),
            "correlation": np.where(np.isnan(values), None, values),
            "observations": n[ia, ib].astype(np.int64),
        })

    return run


def correlation_matrix(prices: DataFrame, companies: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31",
                       min_obs: int = 20, companies_per_block: int = 256) -> DataFrame:
    """Pearson correlation of daily returns for every pair of companies over a date range.

    Returns are taken after the range filter. Each company's returns become
    one vector indexed by day in the range, companies are hashed into blocks,
    and every pair of blocks is one task that computes all its pairs' masked
    co-moments with matrix products. No per-day pair rows are ever formed;
    block size bounds each task's memory (companies_per_block x days).
    """
    s = _prices_between(prices, companies, start, end).select(
        "company_key", "trade_date", adjusted_price().alias("p"))
    prev = F.lag("p").over(_series())
    rets = s.select("company_key", F.datediff("trade_date", F.lit(start).cast("date")).alias("day"),
                    ratio(F.col("p") - prev, prev).alias("ret")).filter(F.col("ret").isNotNull())
    vectors = rets.groupBy("company_key").agg(F.sort_array(F.collect_list(F.struct("day", "ret"))).alias("v"))
    blocks = max(1, math.ceil(companies.count() / companies_per_block))
    tagged = vectors.select(
        "company_key", F.col("v.day").alias("days"), F.col("v.ret").alias("returns"),
        F.pmod(F.xxhash64("company_key"), F.lit(blocks)).alias("block"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    paired = tagged.select(
        "company_key", "days", "returns",
        F.least("block", "other").alias("b_lo"), F.greatest("block", "other").alias("b_hi"),
        F.when(F.col("block") == F.least("block", "other"), 0).otherwise(1).alias("side"),
    ).filter((F.col("b_lo") != F.col("b_hi")) | (F.col("side") == 0))
    pairs = paired.groupBy("b_lo", "b_hi").applyInPandas(_block_pair_correlations(min_obs), CORRELATION_SCHEMA)
    return pairs.withColumn("correlation", rnd("correlation", 4))
