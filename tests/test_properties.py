"""Properties of the load and maintenance jobs over the 0.01 scale tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from finlens.plans import market, statements
from finlens.plans.feeds import Feeds
from finlens.sources.months import read_manifest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_correction_rewrites_one_month(spark, data_root, tmp_path):
    source, root, out = f"{data_root}/sf0.001", str(tmp_path / "feeds"), str(tmp_path / "out")
    f = Feeds(spark, source)
    f.companies.write.parquet(f"{root}/companies.parquet")
    f.prices.write.parquet(f"{root}/stock_prices.parquet")
    before = _rows(market.price_load(spark, root, out=out))
    first = read_manifest(spark, f"{out}/prices")
    assert _rows(market.price_load(spark, root, out=out)) == before
    assert read_manifest(spark, f"{out}/prices") == first

    corrected = f.prices.join(f.companies, "company_key", "left_semi").filter("date_key BETWEEN 20220301 AND 20220331").orderBy("stock_price_key").limit(1)
    row = corrected.withColumns({"stock_price_key": F.lit(10**12), "close_price": F.lit(123).cast("decimal(14,4)"), "created_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    row.select(f.prices.columns).write.mode("append").parquet(f"{root}/stock_prices.parquet")
    after = market.price_load(spark, root, out=out)
    second = read_manifest(spark, f"{out}/prices")
    assert [month for month in second if second[month] != first[month]] == [202203]
    assert after.filter("stock_price_key = 1000000000000 AND close_price = 123 AND replaced > 0").count() == 1
    assert after.count() == len(before)
    assert len(set(before) - set(_rows(after))) == 1


def test_results_do_not_depend_on_partitioning(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.01")
    from finlens.operators import scorecards

    base = scorecards.executive_scorecard(f.income, f.balance, f.cash, f.companies)
    shuffled = scorecards.executive_scorecard(f.income.repartition(13), f.balance.repartition(3),
                                              f.cash.repartition(7), f.companies.repartition(5))
    assert _rows(base) == _rows(shuffled)
    assert statements.executive_scorecard(spark, f"{data_root}/sf0.01").count() == base.count()
