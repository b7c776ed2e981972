"""Spark session and storage locations used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Setting that names where jobs write their output tables.
OUTPUT_DIR_CONF = "spark.finlens.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "finlens") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("FINLENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Taken from ``spark.finlens.output.dir`` when set, else a ``finlens``
    folder under the cluster's ``spark.checkpoint.dir``. A local session may
    set neither and writes under ``spark.sql.warehouse.dir``; on a cluster
    that folder can be one machine's own, so there it is an error.
    """
    conf = spark.conf
    explicit = conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/finlens"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/finlens"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
