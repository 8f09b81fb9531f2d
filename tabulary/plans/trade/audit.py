"""Check the published commodity table for data quality issues, and its exports for schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    ln,
    median,
    regr_intercept,
    regr_slope,
    transform,
    when,
    xxhash64,
)

from tabulary.functions.numbers import numbers_match, total
from tabulary.functions.text import snake_case
from tabulary.operators import grid
from tabulary.operators.joins import with_group_totals
from tabulary.operators.quality import find_duplicate_keys
from tabulary.operators.reshape import union_by_name
from tabulary.plans.trade import commodity
from tabulary.runtime import materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import get_current_sources
from tabulary.sources import Sources

# A month is low-volume if its row count is below this fraction of its state's median.
LOW_VOLUME_RATIO = 0.5

# The minimum months needed to fit a trend, and the deviation factor that marks an outlier.
MIN_TREND_MONTHS = 3
OUTLIER_FACTOR = 2

_SERIES_KEY = ("office_id", "state", "type_of_trade")
_SERIES_MONTH_KEY = ("office_id", "state", "month", "type_of_trade")


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each office's export files by the names and order of their label columns.

    A new signature reveals a change in the portal's schema before a column is silently missed.
    """
    sources = Sources(spark, data_dir)
    cells = commodity.read_export_cells(sources, sources.files(commodity.FOLDER))
    # Collapse rows past the limit into one empty cell, so a sheet with only those can be selected.
    row_limit = commodity.HEADER_SEARCH_ROWS
    placeholders = {"r": row_limit, "c": 0, "text": "NULL", "num": "NULL"}
    masked_columns = {
        name: expr(f"if(r < {row_limit}, {name}, {default})")
        for name, default in placeholders.items()
    }
    rows = grid.select_preferred_sheet(
        grid.group_cells_into_rows(cells.withColumns(masked_columns).distinct())
    )
    header_names = transform(
        grid.find_matching_columns(isnotnull), lambda c: snake_case(grid.text_at(c))
    )
    label_headers = F.filter("names", lambda name: ~name.rlike("^$|import|export"))
    return (
        rows.withColumn("header_row", commodity.find_header_row())
        .filter("r = header_row")
        .withColumn("names", header_names)
        .filter("size(names) > 0")
        .groupBy("office_id", array_join(label_headers, "|").alias("signature"))
        .agg(
            count("*").alias("files"),
            F.min("name").alias("first_file"),
            F.max("name").alias("last_file"),
        )
    )


def trade_damage_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect corruption caused by saving the table from a spreadsheet, per state and month.

    ``thin`` flags truncated months, ``short_codes`` reports codes missing their leading zero, and
    ``wiped`` flags months where only one trade direction has a non-zero total.
    """
    monthly_metrics = commodity.sum_by_month(
        get_current_sources(spark, data_dir, warehouse).table(commodity.TABLE),
        ["office_id", "state"],
        **commodity.QUALITY_METRICS,
    )
    # Each state's window partition holds only one row per calendar month.
    dated_count = expr("if(month IS NULL, NULL, row_count)")
    median_count = median(dated_count).over(Window.partitionBy("office_id", "state"))
    return monthly_metrics.withColumns(
        {
            "wiped": expr("(imports_total = 0) != (exports_total = 0)"),
            "thin": coalesce(dated_count < median_count * LOW_VOLUME_RATIO, lit(False)),
        }
    )


def trade_reconcile_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile published counts and totals with the latest exports by state, month and direction."""
    sources = get_current_sources(spark, data_dir, warehouse)
    source_metrics = commodity.get_latest_figures(sources).selectExpr(
        *_SERIES_MONTH_KEY, "1L AS source_rows", "trade_values AS source_total"
    )
    live_metrics = commodity.sum_by_month(
        sources.table(commodity.TABLE),
        _SERIES_KEY,
        live_rows="1",
        live_total="trade_values",
    )
    metric_columns = ("source_rows", "live_rows", "source_total", "live_total")
    is_match = expr("live_rows = source_rows") & numbers_match(
        "live_total", "source_total"
    )
    status = when(expr("live_rows = 0"), "not_loaded").when(is_match, "match")
    return (
        union_by_name(source_metrics, live_metrics)
        .groupBy(*_SERIES_MONTH_KEY)
        .agg(*(total(metric).alias(metric) for metric in metric_columns))
        .filter("source_rows > 0")
        .withColumn("verdict", status.otherwise("differs"))
    )


def check_unique_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report every published row with a duplicate key, and whether the duplicates' values conflict.

    Only a hash of each key is shuffled for the whole table. The few rows with a duplicate hash are
    then compared on the full key.
    """
    trade_lines = get_current_sources(spark, data_dir, warehouse).table(commodity.TABLE)
    hashed = trade_lines.withColumn("key_hash", xxhash64(*commodity.KEY))
    duplicate_hashes = materialize(find_duplicate_keys(hashed, ["key_hash"]))
    candidates = materialize(
        hashed.join(duplicate_hashes, "key_hash", "left_semi").select(
            trade_lines.columns
        )
    )
    return with_group_totals(
        candidates,
        commodity.KEY,
        ["line_no"],
        count("*").alias("copies"),
        F.min("line_no").alias("first_line"),
        expr("min(trade_values) != max(trade_values) AS conflicting"),
        having="copies > 1",
    )


def trade_month_outliers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag outlier months in each series, for use when there is no export to reconcile against.

    The trend for each state and direction is a least-squares linear fit of log totals over time.
    """
    trade_lines = get_current_sources(spark, data_dir, warehouse).table(commodity.TABLE)
    monthly_totals = commodity.sum_by_month(
        trade_lines, _SERIES_KEY, total="greatest(trade_values, 0)"
    )
    # Each window partition holds only one row per calendar month. The log of a zero total is null.
    series_window = Window.partitionBy(*_SERIES_KEY)
    log_total = ln("total")
    month_index = expr("12 * year(month) + month(month)")
    intercept, slope = (
        fit(log_total, month_index).over(series_window)
        for fit in (regr_intercept, regr_slope)
    )
    has_trend = count(log_total).over(series_window) >= MIN_TREND_MONTHS
    outlier_condition = (
        f"total * {OUTLIER_FACTOR} < expected OR total > expected * {OUTLIER_FACTOR}"
    )
    return (
        monthly_totals.filter("month IS NOT NULL")
        .withColumn("expected", when(has_trend, exp(intercept + slope * month_index)))
        .withColumn("suspect", expr(f"({outlier_condition}) IS TRUE"))
    )
