"""Spark session setup, scratch space on shared storage, and concurrent execution of actions."""

import re
import sys
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tabulary.storage import Storage

# Performance tuning only; these settings do not affect job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for each column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share readers, so a scheduled run repeatedly reuses the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing a hundred segments on the driver is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# A task can group or sort this many narrow rows in a few hundred megabytes.
TASK_ROWS = 1_000_000

_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default settings, overridden by ``settings``."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tabulary").config(map=merged).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then uses ``spark.local.dir``.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        default_dir = spark._jvm.System.getProperty("java.io.tmpdir")
        folder = context.getConf().get("spark.local.dir", default_dir).split(",")[0]
    return folder.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for data that need not outlive the application."""
    return f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads it back.

    Unlike a cache, this survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, tuple]:
    """Materialize ``rows`` and return the result with the values of the given SQL aggregates."""
    observed, get_metrics = observe_metrics(rows, *agg_exprs)
    return materialize(observed), get_metrics()


def observe_metrics(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, Callable[[], tuple]]:
    """Return ``rows`` with SQL aggregates attached, and a function to fetch them after a write.

    The write tasks compute the metrics, so no extra Spark job is needed.
    """
    observation = Observation()
    metrics = (F.expr(expr).alias(f"total{n}") for n, expr in enumerate(agg_exprs))
    return rows.observe(observation, *metrics), lambda: tuple(observation.get.values())


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*nulls).filter("false")


def repartition_across_cores(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores, for small rows that are costly to process, such as paths."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *by)


def repartition_by_size(rows: DataFrame, count: int, *by: str) -> DataFrame:
    """Repartition about ``count`` rows across all cores, adding partitions to keep tasks small."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * (1 + count // (cores * TASK_ROWS)), *by)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` within a ``with`` block, reading them back in ``spark`` if given."""
    spark = spark or rows.sparkSession
    parent = _scratch_folder(spark)
    with Storage(spark, parent).passing_folder(parent, "batch") as path:
        rows.write.parquet(path, "append")
        yield spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    All actions are attempted. Returns their results in order, or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[name])


def _scratch_folder(spark: SparkSession) -> str:
    """Return this application's directory for intermediate tables, creating it on first use."""
    with _scratch_lock:
        parent = shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _scratch_folders:
            _scratch_folders[key] = Storage(spark, parent).new_scratch_folder(parent)
        return _scratch_folders[key]
