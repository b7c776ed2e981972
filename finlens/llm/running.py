"""Running totals over a whole table in a given order, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.scratch import stored


def running_total(rows: DataFrame, order: list[Column], value: str, name: str, within: str | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and with each row, of all rows or of each value of ``within``.

    Rows are range-partitioned and stored, so that every later step sees the
    same partitions; each row then adds its place in its partition to the sums
    of the partitions before. ``order`` should leave no ties.
    """
    keys = [within] if within else []
    placed = stored(rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    sums = placed.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_part", *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("_inside", F.sum(value).over(inside)).join(sums, ["_part", *keys]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside")
