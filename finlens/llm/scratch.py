"""Folders for data between the steps of one run, on storage that all executors share."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from finlens.session import run_folder


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder, removed with what this run wrote in it when the block ends."""
    folder = run_folder(spark, f"{name}-scratch")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """The rows read back from a reliable checkpoint, so that later jobs neither repeat the work nor depend on executors."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or run_folder(spark, "checkpoints"))
    return df.checkpoint()
