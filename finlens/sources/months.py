"""Tables kept by month: a load rewrites only the months whose source rows changed.

Every load writes its months to a folder of its own and then publishes a
manifest that names the folder of each month. Readers follow the newest
manifest, so they see all of a load or nothing, and months that did not
change keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.sources.versions import finished_folders, read_current, write_version

MANIFEST_SCHEMA = "month int, checksum string, folder string"


def month_of(date_key: str) -> Column:
    """yyyymmdd to yyyymm."""
    return F.floor(F.col(date_key) / 100).cast("int")


def month_checksums(rows: DataFrame, columns: list[str], date_key: str = "date_key") -> dict[int, str]:
    """Per month, what changes when a row with these values is added, taken away or altered. There are few months."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    marks = rows.groupBy(month_of(date_key).alias("month")).agg(F.concat_ws("/", F.count("*"), total).alias("checksum"))
    return {row["month"]: row["checksum"] for row in marks.collect() if row["month"] is not None}


def read_manifest(spark: SparkSession, table: str) -> dict[int, tuple[str, str]]:
    """Checksum and folder of every month of the newest finished load."""
    if not finished_folders(spark, f"{table}/manifest/version=*"):
        return {}
    return {row["month"]: (row["checksum"], row["folder"]) for row in read_current(spark, f"{table}/manifest").collect()}


def replace_months(spark: SparkSession, table: str, parts: dict[str, DataFrame], checksums: dict[int, str], changed: list[int]) -> None:
    """Writes the ``changed`` months of all ``parts`` (rows with a ``month`` column) and publishes them together."""
    folder = f"{table}/load-{uuid.uuid4().hex[:12]}"
    if changed:
        for name, rows in parts.items():
            rows.hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/{name}")
    kept = read_manifest(spark, table)
    entries = [(month, checksum, folder if month in changed else kept[month][1]) for month, checksum in sorted(checksums.items())]
    write_version(spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1), f"{table}/manifest")


def read_months(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    """All months of one part of the table."""
    manifest = read_manifest(spark, table)
    found = None
    for folder in sorted({folder for _, folder in manifest.values()}):
        months = [month for month, (_, where) in manifest.items() if where == folder]
        rows = spark.read.schema(f"{schema}, month int").parquet(f"{folder}/{part}").filter(F.col("month").isin(months)).drop("month")
        found = rows if found is None else found.unionByName(rows)
    return spark.createDataFrame([], schema) if found is None else found
