"""Read the property releases as published, and validate their source folders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from tabulary.operators.joins import join_null_safe, with_group_totals
from tabulary.operators.layout import get_valid_rows, with_validation_status
from tabulary.operators.quality import compare_duplicate_files
from tabulary.operators.reshape import project, union_by_name
from tabulary.plans.property.readers import LAUNCH_MEASURES
from tabulary.plans.property.tables import (
    HALF_YEAR_RELEASE,
    LAUNCHES,
    PRICES,
    SALES,
    TABLES,
    UNSOLD,
    PropertyTable,
)
from tabulary.runtime import run_concurrently, materialize
from tabulary.sources import Sources


def with_copy_count(workbooks: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``copies``: the number of workbooks with the same keys and release, or 0 if undated."""
    copy_count = count("release").alias("copies")
    return with_group_totals(workbooks, [*keys, "release"], ["file_id"], copy_count)


def compare_duplicate_releases(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Flag, per office and release, whether duplicate workbooks have identical rows (``same``)."""
    duplicates = workbooks.filter("copies > 1").select("file_id", "copies")
    return compare_duplicate_files(
        rows.join(duplicates, "file_id").drop("file_id"), ["office_id", "release"]
    )


def _release_rows(table: PropertyTable, sources: Sources) -> DataFrame:
    dated_workbooks = (
        table.workbooks(sources).drop("name").filter("release IS NOT NULL")
    )
    return get_valid_rows(table.read(sources, dated_workbooks))


def sales_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and value by price band, quarter and sector, from every valid release."""
    return _release_rows(SALES, Sources(spark, data_dir)).select(
        "file_id",
        "price_range",
        "date",
        "sector",
        "office_id",
        "release",
        "number",
        "value_rm",
    )


def house_price_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six house price statistics per state and year, from every valid release."""
    return _release_rows(PRICES, Sources(spark, data_dir)).select(
        "file_id", "office_id", "year", "state", "measure", "house_price"
    )


def unsold_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home state's unsold homes by status, band and type, from every valid release."""
    measures = ("units_launched", "units_unsold", "unsold_value")
    return _release_rows(UNSOLD, Sources(spark, data_dir)).select(
        "file_id", "status", "price_range", "type", "office_id", "date", *measures
    )


def launch_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launches and sales by launch quarter, district, type and band, per valid release."""
    return _release_rows(LAUNCHES, Sources(spark, data_dir)).select(
        "file_id", *LAUNCHES.key[1:], "office_id", "release", *LAUNCH_MEASURES
    )


def check_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each property workbook's period, and reject undated filenames and duplicate releases.

    Unsold homes releases can be filed twice, so their duplicates pass as ``identical`` if they
    contain the same rows.
    """
    sources = Sources(spark, data_dir)
    all_workbooks = union_by_name(
        *(t.workbooks(sources).withColumn("folder", lit(t.folder)) for t in TABLES)
    )
    workbooks = materialize(with_copy_count(all_workbooks, ["office_id", "folder"]))
    duplicates = workbooks.filter(
        (col("folder") == UNSOLD.folder) & (col("copies") > 1)
    )
    rows = get_valid_rows(
        UNSOLD.read(sources, duplicates.select("file_id", "office_id", "release"))
    )
    comparison = compare_duplicate_releases(rows, duplicates).withColumn(
        "folder", lit(UNSOLD.folder)
    )
    is_half_year_release = col("name") == HALF_YEAR_RELEASE
    status = (
        when(
            expr("copies = 0"),
            when(is_half_year_release, "skipped").otherwise("undated"),
        )
        .when(expr("copies = 1"), "ok")
        .when(col("same"), "identical")
        .otherwise("duplicate")
    )
    return project(
        join_null_safe(
            workbooks, comparison, ["office_id", "folder", "release"], "left"
        ),
        "file_id",
        "office_id",
        "folder",
        "name",
        period="release",
        copies="copies",
        verdict=status,
    )


def check_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the layout of every dated release and report the reason for any failure.

    Validation uses the same readers as the publishing jobs, so their results are always consistent.
    """
    sources = Sources(spark, data_dir)

    def validate_workbooks(table: PropertyTable) -> DataFrame:
        dated_workbooks = (
            table.workbooks(sources).drop("name").filter("release IS NOT NULL")
        )
        validated = with_validation_status(
            dated_workbooks, table.read(sources, dated_workbooks)
        )
        return materialize(validated.withColumn("folder", lit(table.folder)))

    folder_results = run_concurrently(
        spark, *(partial(validate_workbooks, table) for table in TABLES)
    )
    return union_by_name(*folder_results).select(
        "file_id", "office_id", "folder", "verdict", "detail"
    )
