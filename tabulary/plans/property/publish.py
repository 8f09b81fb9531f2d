"""Publish the property tables, with a row count check to prevent data loss."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, when

from tabulary.functions.text import escape_formula
from tabulary.operators.reshape import project, union_by_name
from tabulary.plans.property.build import BuildResult, build, build_all
from tabulary.plans.property.tables import (
    LAUNCHES,
    PRICES,
    SALES,
    TABLES,
    UNSOLD,
    PropertyTable,
)
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

MAX_SHRINK_PERCENT = 10


def publish(
    build_results: Sequence[BuildResult],
    warehouse: Warehouse,
    max_shrink_percent: float = MAX_SHRINK_PERCENT,
) -> DataFrame:
    """Overwrite each built table's live tab and return the ``outcome`` per office and dataset.

    If any of an office's tables failed validation, all are ``blocked``, so that its dashboards stay
    consistent with each other. A table that would lose over ``max_shrink_percent`` of its rows is
    ``refused``. The others are ``written``. Every write is attempted before any failure is raised.
    """
    outcomes_df = materialize(
        _plan_publish(build_results, warehouse, max_shrink_percent)
    )

    def write_table(result: BuildResult) -> None:
        table = result.table
        escaped = {name: escape_formula(name) for name in table.columns("string")}
        accepted_df = outcomes_df.filter(
            f"dataset = '{table.name}' AND outcome = 'written'"
        )
        output_df = result.drafts.withColumns(escaped)
        result.live_tab(warehouse).replace_offices(
            output_df, accepted_df.select("office_id")
        )

    refused_df = outcomes_df.filter("outcome = 'refused'").selectExpr(
        "office_id",
        "dataset",
        "'would shrink' AS reason",
        "concat(live_rows, ' rows to ', new_rows) AS example",
    )
    failures_df = union_by_name(
        refused_df, *(result.failures for result in build_results)
    )
    report_name = "_".join(
        ["property", *(result.table.name for result in build_results), "failures"]
    )
    run_concurrently(
        warehouse.spark,
        *(partial(write_table, result) for result in build_results),
        lambda: warehouse.report(report_name, failures_df, logging.ERROR),
    )
    return outcomes_df


def _live_rows(result: BuildResult, warehouse: Warehouse) -> DataFrame:
    live_df = result.live_tab(warehouse).lines().filter("line_no != 0")
    return project(live_df, "office_id", dataset=lit(result.table.name), live=lit(1))


def _plan_publish(
    build_results: Sequence[BuildResult],
    warehouse: Warehouse,
    max_shrink_percent: float,
) -> DataFrame:
    """Return each dataset's row counts and outcome, for offices with any of the datasets' tabs."""
    count_exprs = (
        f"struct('{name}' AS dataset, count_if(dataset = '{name}' AND live = 1) AS live_rows,"
        f" if(any(dataset = '{name}' AND reason IS NOT NULL), 0, count_if(draft_of = '{name}'))"
        " AS new_rows)"
        for name in (result.table.name for result in build_results)
    )
    dfs = []
    for result in build_results:
        drafts_df = project(result.drafts, "office_id", draft_of=lit(result.table.name))
        tabs_df = project(
            result.sources.table("tab_rows"), "office_id", has_tab=lit(True)
        )
        dfs += [drafts_df, tabs_df, result.failures, _live_rows(result, warehouse)]
    exceeds_shrink_limit = expr(
        f"100 * new_rows < {100 - max_shrink_percent} * live_rows"
    )
    outcome = (
        when(col("any_failed"), "blocked")
        .when(exceeds_shrink_limit, "refused")
        .otherwise("written")
    )
    return (
        union_by_name(*dfs)
        .groupBy("office_id")
        .agg(
            expr("any(has_tab) AS has_tab"),
            array(*map(expr, count_exprs)).alias("counts"),
        )
        .filter("has_tab")
        .selectExpr(
            "office_id",
            "inline(counts)",
            "array_min(counts.new_rows) = 0 AS any_failed",
        )
        .withColumn("outcome", outcome)
        .drop("any_failed")
    )


def _publish_single_table(
    table: PropertyTable,
    sources: Sources,
    warehouse: Warehouse | None,
    max_shrink_percent: float,
) -> DataFrame:
    result = build(table, sources)
    publish([result], warehouse or Warehouse.trial(sources.spark), max_shrink_percent)
    return result.rows


def property_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_shrink_percent: float = MAX_SHRINK_PERCENT,
) -> DataFrame:
    """Publish sales with their legacy history, using only the latest release for each quarter."""
    return _publish_single_table(
        SALES, Sources(spark, data_dir), warehouse, max_shrink_percent
    )


def house_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_shrink_percent: float = MAX_SHRINK_PERCENT,
) -> DataFrame:
    """Publish six house price statistics per state and year, with their legacy history."""
    return _publish_single_table(
        PRICES, Sources(spark, data_dir), warehouse, max_shrink_percent
    )


def property_unsold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_shrink_percent: float = MAX_SHRINK_PERCENT,
) -> DataFrame:
    """Publish unsold homes per quarter with legacy history, deduplicating identical releases."""
    return _publish_single_table(
        UNSOLD, Sources(spark, data_dir), warehouse, max_shrink_percent
    )


def property_launches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_shrink_percent: float = MAX_SHRINK_PERCENT,
) -> DataFrame:
    """Publish new launches and their sales, keeping the latest release or legacy row per key."""
    return _publish_single_table(
        LAUNCHES, Sources(spark, data_dir), warehouse, max_shrink_percent
    )


def property_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_shrink_percent: float = MAX_SHRINK_PERCENT,
) -> DataFrame:
    """Validate all four tables, then publish them and return the outcomes and final row counts."""
    warehouse = warehouse or Warehouse.trial(spark)
    build_results = build_all(TABLES, Sources(spark, data_dir))
    outcomes_df = publish(build_results, warehouse, max_shrink_percent)
    published_df = union_by_name(
        *(_live_rows(result, warehouse) for result in build_results)
    )
    outcome_exprs = (
        F.max(name).alias(name) for name in ("live_rows", "new_rows", "outcome")
    )
    grouped = union_by_name(outcomes_df, published_df).groupBy("office_id", "dataset")
    return grouped.agg(*outcome_exprs, count("live").alias("rows_after")).filter(
        "outcome IS NOT NULL"
    )
