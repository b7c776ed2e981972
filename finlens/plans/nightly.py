"""Nightly run of the warehouse: loads, then the reports that use them.

Every job publishes one table, a new version of it, and only once all its
rows are written. A job that fails leaves its table as it was and fails the
jobs that need it; the others go on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators import credit as cr
from finlens.operators import fraud as fr
from finlens.operators import market as mk
from finlens.operators import planning as pl
from finlens.operators import warehouse as wh
from finlens.plans import macro, quality, reports
from finlens.plans.feeds import Feeds
from finlens.plans.warehouse import STATEMENT_COLUMNS
from finlens.session import output_root
from finlens.sources.versions import read_current, write_version

LOG_SCHEMA = (
    "run_id string, job_name string, started_at timestamp, ended_at timestamp, records_loaded bigint, records_rejected bigint, "
    "status string, error string"
)


@dataclass(frozen=True)
class Job:
    """What one table is made of.

    ``rows`` gets the feeds and the run's output folder, where it can read
    the tables of the jobs that it ``needs``. ``rejects`` gives stored rows
    that the job had to leave out.
    """

    name: str
    rows: Callable[[Feeds, str], DataFrame]
    rejects: Callable[[Feeds], DataFrame] | None = None
    needs: list[str] = field(default_factory=list)


def _unmatched(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    return rows.join(parents.select(key), key, "left_anti")


def _scorecard(f: Feeds, out: str) -> DataFrame:
    return fr.vendor_risk_scorecard(fr.duplicate_payments(f.journal), read_current(f.spark, f"{out}/expense_anomalies"), f.journal)


JOBS = [
    Job("incremental_load", lambda f, out: wh.new_statement_rows(f.income, None, f.companies).select(*STATEMENT_COLUMNS),
        lambda f: _unmatched(f.income, f.companies, "company_key")),
    Job("price_load", lambda f, out: mk.price_fact(f.prices, f.companies), lambda f: _unmatched(f.prices, f.companies, "company_key")),
    Job("fx_trends", lambda f, out: macro.fx_trends(f.spark, f.root)),
    Job("actuals_close_load", lambda f, out: pl.closed_actuals(f.actuals)),
    Job("credit_risk_dashboard", lambda f, out: cr.credit_risk_dashboard(f.facilities, f.borrowers),
        lambda f: _unmatched(f.facilities, f.borrowers, "borrower_key")),
    Job("expense_anomalies", lambda f, out: fr.expense_anomalies(f.journal)),
    Job("vendor_risk_scorecard", _scorecard, needs=["expense_anomalies"]),
    Job("company_360", lambda f, out: reports.company_360(f.spark, f.root)),
    Job("dq_rule_run", lambda f, out: quality.dq_rule_run(f.spark, f.root, out=f"{out}/quality_results")),
]


def _publish(job: Job, feeds: Feeds, out: str) -> tuple[int, int]:
    """Writes the job's rejected rows, then its table; returns how many rows each has."""
    spark, rejected = feeds.spark, 0
    if job.rejects:
        rows = job.rejects(feeds)
        kept = rows.select(F.lit(job.name).alias("job_name"), F.to_json(F.struct(*rows.columns)).alias("row_json"))
        rejected = spark.read.parquet(write_version(kept, f"{out}/rejected_rows/{job.name}")).count()
    return spark.read.parquet(write_version(job.rows(feeds, out), f"{out}/{job.name}")).count(), rejected


def nightly_warehouse_run(spark: SparkSession, root: str, out: str | None = None, jobs: list[Job] | None = None,
                          parallel_jobs: int = 3) -> DataFrame:
    """Runs all jobs over the feeds of ``root`` and reports one row per job.

    Tables are written under ``out``, each as a new version that
    ``read_current`` finds once it is complete. Every job's start, end,
    counts, status and error are appended to ``run_log`` there when it ends.
    Running again over the same feeds gives the same tables and report.
    ``jobs`` must stand after those that they need.
    """
    feeds, run_id = Feeds(spark, root), uuid.uuid4().hex
    out = out or f"{output_root(spark)}/nightly_warehouse_run"
    running: dict[str, Future] = {}
    log_lock = Lock()  # appends to one folder must not overlap

    def run(job: Job) -> tuple[str, int | None, int | None, str]:
        started, error, loaded, rejected = dt.datetime.now(dt.timezone.utc), None, None, None
        try:
            failed = [name for name in job.needs if running[name].result()[3] != "SUCCESS"]
            if failed:
                raise RuntimeError(f"needs {', '.join(failed)}")
            loaded, rejected = _publish(job, feeds, out)
        except Exception as problem:  # whatever stops one job must not stop the others
            error = f"{type(problem).__name__}: {problem}"
        status = "FAILED" if error else "SUCCESS"
        entry = (run_id, job.name, started, dt.datetime.now(dt.timezone.utc), loaded, rejected, status, error)
        with log_lock:
            spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/run_log")
        return job.name, loaded, rejected, status

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for job in jobs or JOBS:
            running[job.name] = pool.submit(run, job)
    return spark.createDataFrame([result.result() for result in running.values()],
                                 "job_name string, records_loaded bigint, records_rejected bigint, status string")
