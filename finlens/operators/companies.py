"""Company dimension helpers: version resolution and current attributes.

The company dimension is versioned (type 2): one ``company_id`` has several
``company_key`` rows over time and at most one should be current. Facts carry
whichever key was current when they were loaded, so every fact is resolved
through *any* version to its durable ``company_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def company_versions(companies: DataFrame) -> DataFrame:
    """``company_key -> company_id`` for every version."""
    return companies.select("company_key", "company_id")


def current_companies(companies: DataFrame) -> DataFrame:
    """One row per ``company_id``: its current version (highest key if several)."""
    w = Window.partitionBy("company_id").orderBy(F.col("company_key").desc())
    return (
        companies.filter(F.col("is_current"))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (a list of sort columns).

    Spark plans the ``row_number() = 1`` filter as a window group limit, so
    each task drops losing rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def normalise_name(c) -> F.Column:
    """Trim, collapse inner white space and lower-case a person or company name."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
