"""Export tables for downstream users and tools while preserving cell values."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    map_from_entries,
    struct,
)

from tabulary.functions.dates import parse_date
from tabulary.functions.numbers import format_plain_decimal
from tabulary.functions.text import FORMULA_START, escape_formula
from tabulary.operators import grid
from tabulary.operators.reshape import nested_literal, union_by_name
from tabulary.plans.prices import PRICE_INDEXES, PriceIndex
from tabulary.plans.trade import commodity
from tabulary.runtime import run_concurrently
from tabulary.sinks import Warehouse
from tabulary.sinks.history import get_current_sources
from tabulary.sources import Sources

log = logging.getLogger(__name__)


def csv_lossless_rewrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Round-trip the published trade table through CSV twice and return the second copy.

    All cells are read as strings, which preserves values such as ``01``, ``NA`` and ``4.1E+07``
    that a spreadsheet or schema inference would alter.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    df = get_current_sources(spark, data_dir, warehouse).table(commodity.TABLE)
    for name in ("trade_export", "trade_export_rewritten"):
        export_table = warehouse.table(name, "csv")
        export_table.replace(df)
        df = export_table.read(df.schema).fillna("")
    return df


def sheet_safe_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each sheet as equal-length rows of strings, escaped to prevent formula injection."""
    field = coalesce(escape_formula("text"), format_plain_decimal("num"))
    return (
        Sources(spark, data_dir)
        .table("sheet_cells")
        .repartition("file_id", "sheet_idx")
        .withColumn("field", field)
        .groupBy("file_id", "sheet_idx", "r")
        .agg(
            map_from_entries(collect_list(struct("c", "field"))).alias("cells"),
            F.max("c").alias("last_column"),
            count_if(col("text").rlike(FORMULA_START)).alias("escaped"),
        )
        .withColumn("last_column", F.max("last_column").over(grid.sheet_window()))
        .selectExpr(
            "file_id",
            "sheet_idx",
            "r",
            "transform(sequence(0, last_column), c -> coalesce(cells[c], '')) AS fields",
            "int(escaped) AS escaped",
        )
    )


def export_price_copies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write CSV snapshots of the four price indexes and summarize the snapshots of all run dates.

    Nothing is published. A rerun overwrites only the snapshots for its run date. A failed index is
    reported and does not block the others. The summary is computed from the written files.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    feed = Sources(spark, data_dir).feed("price_feed")

    def write_snapshot(index: PriceIndex) -> dict | None:
        try:
            warehouse.snapshot(index.name, index.dated_copy(feed))
        except Exception as error:
            log.exception("%s could not be saved", index.name)
            return {"job": index.name, "error": str(error)}
        return None

    def read_snapshots(index: PriceIndex) -> DataFrame:
        schema_df = feed.select("office_id", *index.delivered).withColumn(
            "date", lit("")
        )
        return warehouse.snapshots(index.name, schema_df.schema).withColumn(
            "job", lit(index.name)
        )

    results = run_concurrently(
        spark, *(partial(write_snapshot, index) for index in PRICE_INDEXES)
    )
    failures = nested_literal(
        list(filter(None, results)), "array<struct<job:string, error:string>>"
    )
    warehouse.report(
        "export_price_copies_failed_jobs", spark.tvf.inline(failures), logging.ERROR
    )
    return (
        union_by_name(*map(read_snapshots, PRICE_INDEXES))
        .withColumn("date", parse_date("date"))
        .groupBy("run_date", "job", "office_id")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("index")).alias("blank_indexes"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
