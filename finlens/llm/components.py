"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.scratch import stored

# Links in a partition, about. Every partition leaves files in each shuffle, however few links it has.
PARTITION_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node of ``links`` (``a``, ``b``).

    Links are rewritten until each node hangs on its component's smallest one:
    in turn, every node's larger neighbours, then its smaller ones, move to the
    smallest neighbour it has. The number of rounds grows with the logarithm of
    the number of nodes. Neighbourhoods are only ever aggregated and joined,
    never gathered, so a node may have any number of links. Links with null
    are left out; a link of a node with itself gives a component of one.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(links["a"].isNotNull() & links["b"].isNotNull())
    pairs = stored(pairs.distinct())
    parts = pairs.count() // PARTITION_LINKS + 1
    selves = pairs.filter("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    pairs, before = pairs.filter("high > low").coalesce(parts), None
    while True:
        both = pairs.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")), F.struct(F.col("low").alias("node"), F.col("high").alias("other"))))).select("col.*")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        moved = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        lowest = moved.groupBy("high").agg(F.min("low").alias("root"))
        hung = moved.join(lowest, "high").select(F.when(F.col("low") > F.col("root"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("root").alias("low"))
        # Links that have become equal stay: there are never more than at first, and telling them apart takes a shuffle.
        pairs = stored(hung.coalesce(parts))
        # Rewriting keeps the components; when the links no longer change, every one leads to a root.
        state = pairs.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots).union(selves).groupBy("node").agg(F.min("component").alias("component"))
