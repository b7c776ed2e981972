"""Posting jobs over the payment journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlens.operators import ledger as lg
from finlens.operators.macro import daily_rates
from finlens.plans.feeds import Feeds
from finlens.session import output_root
from finlens.sources.versions import write_version


def trial_balance_usd(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Posts the whole journal to monthly account balances in dollars.

    Writes the balances and the entries that could not be posted, with the
    reason, as new versions of two tables; returns the balances.
    """
    f = Feeds(spark, root)
    out = out or f"{output_root(spark)}/trial_balance_usd"
    entries = lg.entries_in_dollars(f.journal, daily_rates(f.read("fx_rates")))
    write_version(lg.rejected_entries(entries), f"{out}/rejected_entries")
    return spark.read.parquet(write_version(lg.trial_balance(entries), f"{out}/balances"))
