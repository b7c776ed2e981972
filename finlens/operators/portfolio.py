"""Portfolio analytics: position performance, sector attribution, summaries, trades, Brinson.

Holdings are one row per portfolio, company and as-of date with a quantity,
an average cost and the stored portfolio weight. Every aggregate is per
portfolio and day (or per portfolio, day and sector), so a window never
holds more than one portfolio-day's positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlens.functions import band, dbl, ratio, rnd
from finlens.operators.companies import company_versions, current_companies, latest_per_key
from finlens.operators.market import trade_date

PORTFOLIO_DAY = ["portfolio_id", "as_of_date"]

# Portfolio band by total return in percent, tested in order.
RETURN_BANDS = [(">=", 20, "STRONG GAIN"), (">=", 0, "GAIN"), (">=", -10, "MODERATE LOSS")]


def portfolio_performance(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per position and day: value, cost, unrealised gain, return and contribution, with portfolio totals.

    ``prices`` has ``company_key``, ``trade_date`` and ``close_price`` (one
    row per company and day). Contribution is the stored weight times the
    position return; the portfolio return is the sum of the rounded
    contributions.
    """
    px = prices.select("company_key", F.col("trade_date").alias("as_of_date"), "close_price")
    pos = holdings.join(px, ["company_key", "as_of_date"])
    value = F.col("quantity") * F.col("close_price")
    cost = F.col("quantity") * F.col("avg_cost")
    pos = pos.select(
        *PORTFOLIO_DAY, "company_key", "quantity", "avg_cost", "close_price", "weight_pct",
        value.cast("decimal(30,4)").alias("market_value"), cost.cast("decimal(30,4)").alias("cost_basis"),
        (value - cost).cast("decimal(30,4)").alias("unrealised_gain"),
        rnd(ratio(100 * dbl(value - cost), cost), 2).alias("return_pct"),
    ).withColumn("contribution_pct", rnd(dbl("weight_pct") * F.col("return_pct") / 100, 2))
    day = Window.partitionBy(*PORTFOLIO_DAY)
    total_return = rnd(F.sum("contribution_pct").over(day), 2)
    return pos.withColumns({
        "portfolio_value": F.sum("market_value").over(day),
        "portfolio_cost": F.sum("cost_basis").over(day),
        "portfolio_return_pct": total_return,
    }).withColumn("performance_band", band("portfolio_return_pct", RETURN_BANDS, "SIGNIFICANT LOSS"))


def with_sector(positions: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach the current version's sector to positions keyed by any company version."""
    sector = current_companies(companies).select("company_id", "gics_sector_code")
    return positions.join(company_versions(companies), "company_key", "left").join(sector, "company_id", "left")


def portfolio_attribution(performance: DataFrame, companies: DataFrame) -> DataFrame:
    """Per portfolio, day and sector: weight, value-weighted return, contribution and its rank."""
    s = with_sector(performance, companies).groupBy(*PORTFOLIO_DAY, "gics_sector_code").agg(
        F.sum("market_value").alias("sector_value"),
        F.sum(dbl("market_value") * F.col("return_pct")).alias("_weighted"),
        F.count(F.lit(1)).alias("positions"))
    day = Window.partitionBy(*PORTFOLIO_DAY)
    s = s.withColumns({
        "weight_pct": rnd(ratio(100 * dbl("sector_value"), F.sum("sector_value").over(day)), 2),
        "sector_return_pct": rnd(ratio("_weighted", "sector_value"), 2),
    }).withColumn("contribution_pct", rnd(F.col("weight_pct") * F.col("sector_return_pct") / 100, 2))
    return s.select(
        *PORTFOLIO_DAY, "gics_sector_code", "positions", "sector_value", "weight_pct", "sector_return_pct",
        "contribution_pct",
        F.rank().over(day.orderBy(F.col("contribution_pct").desc_nulls_last())).alias("contribution_rank"))


def portfolio_summary(performance: DataFrame) -> DataFrame:
    """Per portfolio and day: value, cost, gain, return and the number of distinct holdings."""
    g = performance.groupBy(*PORTFOLIO_DAY).agg(
        F.sum("market_value").alias("total_value"), F.sum("cost_basis").alias("total_cost"),
        F.count_distinct("company_key").alias("holdings"))
    gain = F.col("total_value") - F.col("total_cost")
    return g.select(*PORTFOLIO_DAY, "total_value", "total_cost", gain.alias("unrealised_gain"),
                    rnd(ratio(100 * dbl(gain), "total_cost"), 2).alias("return_pct"), "holdings")


def latest_positions(holdings: DataFrame) -> DataFrame:
    """The row that counts for each portfolio, company and day: the last delivered, then the highest key.

    Rows are dealt by portfolio and company, which also serves the history of a position.
    """
    return latest_per_key(holdings.repartition("portfolio_id", "company_key"), ["portfolio_id", "company_key", "date_key"],
                          [F.col("created_at").desc_nulls_last(), F.col("holding_key").desc()])


def last_day_positions(holdings: DataFrame) -> DataFrame:
    """Value and return on cost of every position on its portfolio's last day, at the table's own prices."""
    last = holdings.groupBy("portfolio_id").agg(F.max("date_key").alias("date_key"))
    positions = latest_positions(holdings.join(last, ["portfolio_id", "date_key"]))
    return positions.select(
        "portfolio_id", "company_key", (F.col("shares_held") * F.col("market_price")).cast("decimal(30,4)").alias("market_value"),
        rnd(ratio(100 * dbl(F.col("market_price") - F.col("avg_cost_basis")), "avg_cost_basis"), 2).alias("return_pct"))


def time_weighted_return(holdings: DataFrame) -> DataFrame:
    """Monthly and since-inception return of every portfolio, free of the effect of purchases and sales.

    A day's return is that of the shares held the day before, over the
    companies held on both days: what is bought or sold in between has no
    part in it. The day before is the portfolio's previous day with rows,
    however long ago. The first day, a day on which nothing carries over and
    one after worthless holdings return 0. Daily returns are chained.
    """
    held = latest_positions(holdings).select("portfolio_id", "company_key", "date_key", "shares_held", "market_price")
    position = Window.partitionBy("portfolio_id", "company_key").orderBy("date_key")
    held = held.withColumn("before", F.lag(F.struct("date_key", "shares_held", "market_price")).over(position))
    # A position carries over if its previous row is of the portfolio's previous day, which its latest previous row shows.
    shares = F.col("before.shares_held")
    by_gap = held.groupBy("portfolio_id", "date_key", F.col("before.date_key").alias("held_on")).agg(
        F.sum(F.col("shares_held") * F.col("market_price")).alias("value"),
        F.sum(shares * F.col("market_price")).alias("now"), F.sum(shares * F.col("before.market_price")).alias("then"))
    days = by_gap.groupBy("portfolio_id", "date_key").agg(
        F.sum("value").alias("value"), F.collect_list(F.struct("held_on", "now", "then")).alias("gaps"))
    previous = F.lag("date_key").over(Window.partitionBy("portfolio_id").orderBy("date_key"))
    carried = F.get(F.filter("gaps", lambda g: g["held_on"] == F.col("previous")), F.lit(0))
    growth = F.coalesce(ratio(carried["now"], carried["then"]), F.lit(1.0))
    daily = days.withColumn("previous", previous).select("portfolio_id", "date_key", "value", growth.alias("growth"))
    months = daily.groupBy("portfolio_id", F.floor(F.col("date_key") / 100).cast("int").alias("month")).agg(
        F.count("*").alias("trading_days"), F.max_by(dbl("value"), "date_key").alias("end_value"), F.product("growth").alias("growth"))
    so_far = F.product("growth").over(Window.partitionBy("portfolio_id").orderBy("month"))
    return months.select("portfolio_id", "month", "trading_days", "end_value", rnd(100 * (F.col("growth") - 1), 4).alias("month_return_pct"),
                         rnd(100 * (so_far - 1), 4).alias("total_return_pct"))


def portfolio_value_at_risk(holdings: DataFrame, prices: DataFrame, companies: DataFrame,
                            confidences: Sequence[int] = (95, 99)) -> DataFrame:
    """One-day value at risk and expected shortfall of every portfolio's last positions, by replaying past market days.

    Each day of the price table up to the portfolio's last one, but the
    table's first, is a scenario: positions gain or lose as their company did
    since its previous price, and nothing without a price or for an unknown
    company. The value at risk is the smallest loss that the given percentage
    of scenarios stay within; the shortfall is the mean loss from there up.
    Both are null without scenarios and negative if even bad days gain.
    """
    versions = company_versions(companies)
    last = holdings.groupBy("portfolio_id").agg(F.max("date_key").alias("date_key"))
    positions = latest_positions(holdings.join(last, ["portfolio_id", "date_key"])).join(versions, "company_key", "left").select(
        "portfolio_id", "company_id", trade_date().alias("last_day"), dbl(F.col("shares_held") * F.col("market_price")).alias("value"))
    held = positions.groupBy("portfolio_id", "last_day", "company_id").agg(F.sum("value").alias("value"))

    closes = latest_per_key(prices.filter("close_price > 0").join(versions, "company_key"), ["company_id", "date_key"],
                            [F.col("created_at").desc_nulls_last(), F.col("stock_price_key").desc()])
    before = F.lag("close_price").over(Window.partitionBy("company_id").orderBy("date_key"))
    returns = closes.select("company_id", trade_date().alias("day"), (ratio("close_price", before) - 1).alias("change"))
    # One row with the market's days, which grow with the calendar alone.
    days = returns.agg(F.sort_array(F.collect_set("day")).alias("days"))
    portfolios = held.groupBy("portfolio_id", "last_day").agg(F.sum("value").alias("portfolio_value")).crossJoin(days)
    counted = F.filter(F.slice("days", 2, F.greatest(F.size("days"), F.lit(1))), lambda day: day <= F.col("last_day"))
    quiet = portfolios.select("portfolio_id", F.explode(counted).alias("day"), F.lit(0.0).alias("loss"))
    moved = held.join(returns.filter("change IS NOT NULL"), "company_id").filter("day <= last_day").select(
        "portfolio_id", "day", (-F.col("value") * F.col("change")).alias("loss"))
    losses = quiet.unionByName(moved).groupBy("portfolio_id", "day").agg(F.sum("loss").alias("loss"))
    ranked = losses.groupBy("portfolio_id").agg(F.sort_array(F.collect_list("loss")).alias("losses"))

    found = portfolios.drop("days").join(ranked, "portfolio_id", "left").withColumn(
        "confidence_pct", F.explode(F.array(*[F.lit(c) for c in confidences]))).withColumn(
        "scenarios", F.coalesce(F.size("losses"), F.lit(0)).cast("bigint"))
    place = F.ceil(F.col("confidence_pct") * F.col("scenarios") / 100).cast("int") - 1
    found = found.withColumn("value_at_risk", F.get("losses", place))
    worst = F.filter("losses", lambda loss: loss >= F.col("value_at_risk"))
    return found.select(
        "portfolio_id", "confidence_pct", "last_day", "portfolio_value", "scenarios", "value_at_risk",
        F.try_divide(F.aggregate(worst, F.lit(0.0), lambda total, loss: total + loss), F.size(worst)).alias("expected_shortfall"))


def trade_settlement(trades: DataFrame, days: int = 2) -> DataFrame:
    """Net amount after commission and a settlement date ``days`` calendar days after the trade."""
    return trades.withColumns({
        "net_amount": (F.col("gross_amount") - F.coalesce(F.col("commission"), F.lit(0))).cast("decimal(30,4)"),
        "settlement_date": F.date_add("trade_date", days),
    })


def period_returns(prices: DataFrame) -> DataFrame:
    """Per company and day in ``prices`` but its last: the return until its next day there, as a fraction."""
    w = Window.partitionBy("company_key").orderBy("trade_date")
    following = F.lead("close_price").over(w)
    return prices.select("company_key", "trade_date", (ratio(following, "close_price") - 1).alias("period_return")) \
        .filter(F.col("period_return").isNotNull())


def _sector_weights(positions: DataFrame, returns: DataFrame, companies: DataFrame, owner: str) -> DataFrame:
    p = with_sector(positions, companies).join(
        returns.withColumnRenamed("trade_date", "as_of_date"), ["company_key", "as_of_date"], "left")
    g = p.groupBy(owner, "as_of_date", "gics_sector_code").agg(
        F.sum(dbl("market_value")).alias("_value"),
        F.sum(dbl("market_value") * F.col("period_return")).alias("_weighted"),
        F.sum(F.when(F.col("period_return").isNotNull(), dbl("market_value"))).alias("_priced"))
    total = F.sum("_value").over(Window.partitionBy(owner, "as_of_date"))
    return g.select(owner, "as_of_date", "gics_sector_code", ratio("_value", total).alias("w"),
                    ratio("_weighted", "_priced").alias("r"))


def brinson_attribution(positions: DataFrame, benchmark: DataFrame, returns: DataFrame,
                        companies: DataFrame) -> DataFrame:
    """Allocation, selection and interaction effects of each portfolio against its benchmark by sector.

    ``positions`` has portfolio_id, benchmark_id, as_of_date, company_key and
    market_value; ``benchmark`` has benchmark_id, as_of_date, company_key
    and market_value; ``returns`` has company_key, trade_date and
    period_return, the return of the period that begins on that day. Weights
    are value shares within the portfolio (or benchmark) on the day, sector
    returns value-weighted returns of the period. Allocation = (wp - wb) x rb, selection = wb x (rp - rb),
    interaction = (wp - wb) x (rp - rb), all in percent; a sector missing
    on one side has weight 0 and the other side's return there, so it has no selection effect. Only days on which the portfolio holds
    positions are attributed.
    """
    links = positions.select("portfolio_id", "benchmark_id", "as_of_date").distinct()
    port = _sector_weights(positions, returns, companies, "portfolio_id").withColumnsRenamed({"w": "wp", "r": "rp"})
    bench = (_sector_weights(benchmark, returns, companies, "benchmark_id")
             .withColumnsRenamed({"w": "wb", "r": "rb"}).join(links, ["benchmark_id", "as_of_date"]))
    keys = ["portfolio_id", "as_of_date", "gics_sector_code"]
    j = port.alias("p").join(
        bench.alias("b"),
        [F.col("p.portfolio_id") == F.col("b.portfolio_id"), F.col("p.as_of_date") == F.col("b.as_of_date"),
         F.col("p.gics_sector_code").eqNullSafe(F.col("b.gics_sector_code"))], "full_outer")
    j = j.select(*[F.coalesce(F.col(f"p.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
                 F.coalesce("wp", F.lit(0.0)).alias("wp"), F.coalesce("wb", F.lit(0.0)).alias("wb"),
                 F.coalesce("rp", "rb", F.lit(0.0)).alias("rp"), F.coalesce("rb", "rp", F.lit(0.0)).alias("rb"))
    active_w = F.col("wp") - F.col("wb")
    return j.select(
        *keys, rnd(100 * F.col("wp"), 4).alias("portfolio_weight_pct"),
        rnd(100 * F.col("wb"), 4).alias("benchmark_weight_pct"),
        rnd(100 * F.col("rp"), 4).alias("portfolio_return_pct"),
        rnd(100 * F.col("rb"), 4).alias("benchmark_return_pct"),
        rnd(100 * active_w * F.col("rb"), 6).alias("allocation_effect"),
        rnd(100 * F.col("wb") * (F.col("rp") - F.col("rb")), 6).alias("selection_effect"),
        rnd(100 * active_w * (F.col("rp") - F.col("rb")), 6).alias("interaction_effect"),
    )
