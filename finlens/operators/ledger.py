"""Double-entry posting of the journal to account balances in US dollars.

Entries take the exchange rate of their day, or of the latest day before it
that has one. The rates are first spread over all calendar days, so the
journal meets them in an equality join; that table grows with days and
currencies, not with the journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dollar_rates(rates: DataFrame) -> DataFrame:
    """Units of each ``currency`` for one dollar on every ``day`` from its first rate to the last day of the table.

    ``rates`` has base_currency, quote_currency, rate_date and spot_rate, one
    row per pair and date. Days without a rate above 0 take the one before.
    """
    quoted = rates.filter("base_currency = 'USD' AND spot_rate > 0").select(
        F.col("quote_currency").alias("currency"), "rate_date", "spot_rate")
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = quoted.withColumn("following", following).crossJoin(last_rate_day(rates))
    until = F.coalesce(F.date_sub("following", 1), "last_rate_day")
    return spans.select("currency", F.explode(F.sequence("rate_date", until)).alias("day"), "spot_rate")


def last_rate_day(rates: DataFrame) -> DataFrame:
    return rates.filter("base_currency = 'USD' AND spot_rate > 0").agg(F.max("rate_date").alias("last_rate_day"))


def entries_in_dollars(journal: DataFrame, rates: DataFrame) -> DataFrame:
    """Entries that were not reversed, with their amount in dollars and why they cannot be posted, if so.

    The date is the posting date, else the transaction date; no currency means
    dollars. Foreign amounts are divided by the day's rate and rounded half
    away from zero to four places. ``reason`` is the first of NO COMPANY, NO
    DEBIT ACCOUNT, NO CREDIT ACCOUNT and NO RATE that holds. Copies are kept.
    """
    day = F.coalesce("posting_date", "transaction_date")
    entries = journal.filter(~F.coalesce(F.col("is_reversed"), F.lit(False))).select(
        "transaction_key", "transaction_id", "company_key", day.alias("entry_date"), "debit_account", "credit_account", "amount",
        F.coalesce(F.upper(F.trim("currency")), F.lit("USD")).alias("currency"))
    dated = entries.crossJoin(last_rate_day(rates)).withColumn("day", F.least("entry_date", "last_rate_day"))
    rated = dated.join(dollar_rates(rates), ["currency", "day"], "left")
    dollars = F.when(F.col("currency") == "USD", F.col("amount")).otherwise(F.round(F.col("amount") / F.col("spot_rate"), 4))
    reason = (F.when(F.col("company_key").isNull(), "NO COMPANY")
              .when(F.col("debit_account").isNull(), "NO DEBIT ACCOUNT")
              .when(F.col("credit_account").isNull(), "NO CREDIT ACCOUNT")
              .when(F.col("amount_usd").isNull(), "NO RATE"))
    return (rated.withColumn("amount_usd", dollars.cast("decimal(28,4)")).withColumn("reason", reason)
            .select(*entries.columns, "amount_usd", "reason"))


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries that cannot be posted, copies once."""
    return entries.filter("reason IS NOT NULL").distinct()


def trial_balance(entries: DataFrame) -> DataFrame:
    """Debits, credits and closing balance per company, account and month (yyyymm), copies posted once."""
    posted = entries.filter("reason IS NULL").select(
        "transaction_key", "company_key", "debit_account", "credit_account", "amount_usd",
        (F.year("entry_date") * 100 + F.month("entry_date")).alias("month")).distinct()
    sides = F.explode(F.array(
        F.struct(F.col("debit_account").alias("account_code"), F.col("amount_usd").alias("debit"), F.lit(0).cast("decimal(28,4)").alias("credit")),
        F.struct(F.col("credit_account").alias("account_code"), F.lit(0).cast("decimal(28,4)").alias("debit"), F.col("amount_usd").alias("credit"))))
    months = posted.select("company_key", "month", sides.alias("side")).groupBy(
        "company_key", F.col("side.account_code").alias("account_code"), "month").agg(
        F.sum("side.debit").cast("decimal(30,4)").alias("debits"), F.sum("side.credit").cast("decimal(30,4)").alias("credits"))
    account = Window.partitionBy("company_key", "account_code").orderBy("month")
    return months.withColumn("closing_balance", F.sum(F.col("debits") - F.col("credits")).over(account).cast("decimal(31,4)"))
