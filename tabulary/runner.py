"""Run jobs sequentially by name and report the status of each.

Every load is idempotent, so an interrupted run can be recovered by rerunning the same jobs.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from tabulary.jobs import JOBS, SCHEDULED, Job
from tabulary.operators.reshape import nested_literal
from tabulary.plans.delivery import deliver
from tabulary.runtime import observe_metrics
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

log = logging.getLogger(__name__)

# Jobs whose source data arrives automatically.
OPEN_DATA_JOBS = (
    "mirror_sync",
    "cpi_state_refresh",
    "cpi_national_refresh",
    "cpi_core_refresh",
    "ppi_refresh",
    "gdp_quarterly",
)


class JobResult(NamedTuple):
    """The result of a job: ok, failed or not_run. Row counts are only set on success."""

    job: str
    position: int
    status: str
    result_rows: int | None = None
    changed_rows: int | None = None


def select_jobs(names: Sequence[str] = ()) -> list[Job]:
    """Return the named jobs in order, or all scheduled jobs by default. Raise on unknown names."""
    jobs_by_name = {job.name: job for job in JOBS}
    if unknown := [name for name in names if name not in jobs_by_name]:
        raise ValueError(f"Unknown jobs: {', '.join(unknown)}")
    return [jobs_by_name[name] for name in names] or [
        job for job in JOBS if job.kind == SCHEDULED
    ]


def run_jobs(
    jobs: Sequence[Job],
    data_dir: str,
    warehouse: Warehouse,
    keep_going: bool = False,
    **settings,
) -> list[JobResult]:
    """Run and publish ``jobs``, stopping at the first failure unless ``keep_going`` is set.

    Each job receives only the ``settings`` it accepts. The CSV tables of successful jobs are then
    delivered together; if delivery fails, the jobs that produced them are marked as failed.
    """
    spark = warehouse.spark
    results = _run_each(
        jobs, lambda job: job.run(spark, data_dir, warehouse, **settings), keep_going
    )
    successful_jobs = [
        job for job, result in zip(jobs, results) if result.status == "ok"
    ]
    if deliveries := {
        job.name: job.delivers for job in successful_jobs if job.delivers
    }:
        try:
            deliver(list(deliveries.values()), Sources(spark, data_dir), warehouse)
        except Exception:
            log.exception("The delivery of CSV tables failed")
            return [
                JobResult(*result[:2], "failed") if result.job in deliveries else result
                for result in results
            ]
    return results


def export_jobs(
    jobs: Sequence[Job], data_dir: str, warehouse: Warehouse
) -> list[JobResult]:
    """Save each job's result as CSV under the run date, without modifying published tables."""

    def export(job: Job) -> DataFrame:
        trial_warehouse = Warehouse.trial(warehouse.spark, warehouse.run_date)
        result = job.run(warehouse.spark, data_dir, trial_warehouse)
        json_columns = {
            name: to_json(name)
            for name, dtype in result.dtypes
            if dtype.startswith("array")
        }
        warehouse.snapshot(job.name, result.withColumns(json_columns))
        return result

    return _run_each(jobs, export, keep_going=True)


def _run_each(
    jobs: Sequence[Job], run_job: Callable[[Job], DataFrame], keep_going: bool
) -> list[JobResult]:
    results, stopped = [], False
    for position, job in enumerate(jobs, start=1):
        if stopped:
            results.append(JobResult(job.name, position, "not_run"))
            continue
        try:
            change_flags = run_job(job).selectExpr(f"{job.changed} AS changed")
            change_flags, get_counts = observe_metrics(
                change_flags, "count(*)", "count_if(changed)"
            )
            change_flags.write.save(format="noop", mode="append")
            results.append(JobResult(job.name, position, "ok", *get_counts()))
        except Exception:
            log.exception("%s failed", job.name)
            results.append(JobResult(job.name, position, "failed"))
            stopped = not keep_going
    return results


def refresh_all_datasets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the open-data refresh: the mirror, the four price indexes and the quarterly accounts.

    Returns one row per job with its status and row counts.
    """
    results = run_jobs(
        select_jobs(OPEN_DATA_JOBS), data_dir, warehouse or Warehouse.trial(spark)
    )
    schema = "job:string, position:int, status:string, result_rows:bigint, changed_rows:bigint"
    summary = nested_literal(
        [result._asdict() for result in results], f"array<struct<{schema}>>"
    )
    return spark.tvf.inline(summary)
