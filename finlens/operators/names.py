"""Exact substring matching between two name columns without a cross join.

``contains(haystack, needle)`` over all pairs of two tables is a nested-loop
join whose cost is the product of their sizes. Here every haystack names its
substrings, but only those as long as some needle, and an equality join on
the whole substring finds the needles. Every joined pair is a match, however
many needles begin alike; a haystack gives at most one row for each of its
characters and each length that needles have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def substring_matches(needles: DataFrame, needle_col: str, haystacks: DataFrame, haystack_col: str) -> DataFrame:
    """All (needle row, haystack row) pairs where the haystack string contains the needle string.

    Both inputs keep all their columns (names must not clash). Empty or
    NULL needles match nothing. Repeated haystack rows count once.
    """
    found = needles.filter(F.length(needle_col) > 0)
    # One row: names have few different lengths, whatever their number.
    lengths = found.agg(F.collect_set(F.length(needle_col)).alias("_lengths"))
    starts = haystacks.filter(F.length(haystack_col) > 0).crossJoin(lengths).withColumn(
        "_start", F.explode(F.sequence(F.lit(1), F.length(haystack_col))))
    fitting = F.filter("_lengths", lambda n: n <= F.length(haystack_col) - F.col("_start") + 1)
    parts = starts.withColumn("_length", F.explode(fitting)).withColumn("_part", F.substring(F.col(haystack_col), F.col("_start"), F.col("_length")))
    parts = parts.select(*haystacks.columns, "_part").distinct()
    return parts.join(found, parts["_part"] == found[needle_col]).drop("_part")
