"""Load-job monitoring from a run log.

The run log is aggregated once per job (latest run, recent runs and
failures) and joined to the job list, so the cost is one pass over the log
however many jobs there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A successful job is healthy while its last start is at most this many hour boundaries old.
HEALTHY_HOURS = 25
RECENT_DAYS = 7


def _boundaries(unit: str, start: Column, end: Column) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 is one hour)."""
    return F.timestamp_diff(unit, F.date_trunc(unit, start), F.date_trunc(unit, end))


def pipeline_monitor(jobs: DataFrame, runs: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per job: last run and its duration, runs and failures in the last seven days, and a health label.

    ``jobs`` has job_id and job_name; ``runs`` has job_id, run_start,
    run_end, run_status and records_loaded. A job with no run is PENDING.
    Health: PENDING is NOT YET RUN; SUCCESS is HEALTHY within 25 hour
    boundaries of ``as_of`` and STALE after; FAILED is FAILED; anything
    else UNKNOWN.
    """
    now = F.lit(str(as_of)).cast("timestamp_ntz")
    since = now - F.expr(f"INTERVAL {RECENT_DAYS} DAYS")
    per_job = runs.groupBy("job_id").agg(
        F.max(F.struct("run_start", "run_end", "run_status", "records_loaded")).alias("last"),
        F.count_if((F.col("run_start") >= since) & (F.col("run_start") <= now)).alias("runs_last_7d"),
        F.count_if((F.col("run_start") >= since) & (F.col("run_start") <= now)
                   & (F.col("run_status") == "FAILED")).alias("failures_last_7d"))
    j = jobs.join(per_job, "job_id", "left")
    status = F.coalesce(F.col("last.run_status"), F.lit("PENDING"))
    age_hours = _boundaries("HOUR", F.col("last.run_start"), now)
    health = (F.when(status == "PENDING", "NOT YET RUN")
              .when((status == "SUCCESS") & (age_hours <= HEALTHY_HOURS), "HEALTHY")
              .when(status == "SUCCESS", "STALE")
              .when(status == "FAILED", "FAILED")
              .otherwise("UNKNOWN"))
    return j.select(
        *jobs.columns,
        F.col("last.run_start").alias("last_run_start"), F.col("last.run_end").alias("last_run_end"),
        status.alias("last_run_status"), F.col("last.records_loaded").alias("records_loaded"),
        _boundaries("SECOND", F.col("last.run_start"), F.col("last.run_end")).alias("last_run_seconds"),
        health.alias("pipeline_health"),
        F.coalesce("runs_last_7d", F.lit(0)).alias("runs_last_7d"),
        F.coalesce("failures_last_7d", F.lit(0)).alias("failures_last_7d"),
    )
