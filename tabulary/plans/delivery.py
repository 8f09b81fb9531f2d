"""Export the five dashboard tables as CSV: the four price indexes and commodity trade."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    lit,
    transform,
    when,
    zeroifnull,
)

from tabulary.functions.dates import parse_month
from tabulary.functions.numbers import to_number, total
from tabulary.functions.text import null_to_empty
from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import nested_literal, project, union_by_name
from tabulary.plans.prices import PRICE_INDEXES, refresh_index
from tabulary.plans.trade.commodity import trade_by_commodity
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.csv_tables import TABLE_KEY, CsvTables
from tabulary.sinks.history import (
    INHERITED,
    TRADE_TABLE,
    HistoryTable,
    PublishedTab,
    PublishedTradeTable,
    is_in_segment,
)
from tabulary.sources import Sources
from tabulary.sources.schemas import column_names

TRADE_COLUMNS = column_names(TRADE_TABLE)[2:]
DEFAULT_HEADERS = {index.tab: index.delivered for index in PRICE_INDEXES}
DATASETS = (*DEFAULT_HEADERS, TRADE_TABLE)


def deliver(
    datasets: Sequence[str],
    sources: Sources,
    warehouse: Warehouse,
    may_shrink: bool = False,
) -> DataFrame:
    """Sync the CSV files of ``datasets`` with the warehouse; see ``CsvTables.deliver``.

    Reads incrementally if the table versions show only appends since the last delivery.
    """
    files = CsvTables(warehouse, datasets)
    tables = _get_histories(datasets, sources, warehouse)
    lines = _to_delivery_lines({table.name: table.lines() for table in tables}, sources)
    appended = {
        table.name: table.lines_since(files.delivered_versions.get(table.name))
        for table in tables
    }
    is_append_only = all(df is not None for df in appended.values())
    new_lines = _to_delivery_lines(appended, sources) if is_append_only else None
    return files.deliver(
        lines, new_lines, {table.name: table.version() for table in tables}, may_shrink
    )


def check_delivered_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Check whether each delivered CSV file has been truncated, modified, appended to or deleted.

    See ``CsvTables.verify``. Read-only, except that a trial run first delivers the given tables.
    """
    sources = Sources(spark, data_dir)
    if warehouse is None:
        deliver(datasets, sources, warehouse := Warehouse.trial(spark))

    def read_published_lines(dataset: str, version: int | None) -> DataFrame:
        (table,) = _get_histories([dataset], sources, warehouse)
        return _to_delivery_lines({dataset: table.lines_at(version)}, sources)

    return CsvTables(warehouse, datasets).verify(read_published_lines)


def deliver_published_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new months to the five dashboard CSV tables and return a summary of the files.

    ``action`` indicates whether an office's table was created, appended to or already up to date.
    All statistics are computed by reading back the delivered files.
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    sources = sources.narrowed_to(*DEFAULT_HEADERS)
    run_concurrently(
        spark,
        partial(trade_by_commodity, spark, data_dir, warehouse),
        *(partial(refresh_index, index, sources, warehouse) for index in PRICE_INDEXES),
    )
    previous_delivery = deliver(DATASETS, sources, warehouse)
    inherited = union_by_name(
        sources.table("tab_rows").selectExpr(
            "*", "tab AS dataset", "line_no != 0 AS is_row"
        ),
        sources.table(TRADE_TABLE).selectExpr(
            "*", f"'{TRADE_TABLE}' AS dataset", "true AS is_row"
        ),
    )
    inherited_counts = inherited.groupBy(*TABLE_KEY).agg(
        count_if("is_row").alias("inherited_rows")
    )
    prev_count = coalesce("held_rows", "inherited_rows")
    added_count = col("row_count") - zeroifnull(prev_count)
    action = (
        when(prev_count.isNull(), "created")
        .when(added_count > 0, "appended")
        .otherwise("current")
    )
    summary = _summarize_files(CsvTables(warehouse, DATASETS), previous_delivery)
    return (
        summary.join(previous_delivery, TABLE_KEY)
        .join(inherited_counts, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            action.alias("action"),
            "header",
            added_count.alias("appended_rows"),
            *summary.drop(*TABLE_KEY, "header").columns,
        )
    )


def _get_histories(
    datasets: Sequence[str], sources: Sources, warehouse: Warehouse
) -> list[HistoryTable]:
    return [
        (
            PublishedTradeTable(warehouse, sources)
            if name == TRADE_TABLE
            else PublishedTab(warehouse, sources, name, {})
        )
        for name in datasets
    ]


def _to_delivery_lines(tables: Mapping[str, DataFrame], sources: Sources) -> DataFrame:
    """Convert the lines of the given datasets to their CSV delivery format."""
    tabs = [name for name in tables if name != TRADE_TABLE]
    lines = (
        [_tab_lines(union_by_name(*map(tables.get, tabs)), sources.tab_lines(*tabs))]
        if tabs
        else []
    )
    if TRADE_TABLE in tables:
        lines.append(_trade_lines(tables[TRADE_TABLE]))
    return union_by_name(*lines)


def _tab_lines(lines: DataFrame, inherited: DataFrame) -> DataFrame:
    """Align tab lines with the headers that dashboards expect, even if a load has added columns."""
    inherited_headers = inherited.filter("line_no = 0").withColumnRenamed(
        "fields", "known"
    )
    current_headers = lines.selectExpr(
        "office_id", "tab", "if(line_no = 0, fields, NULL) AS own"
    )
    default_header = element_at(
        nested_literal(DEFAULT_HEADERS, "map<string, array<string>>"), col("tab")
    )
    headers = materialize(
        union_by_name(inherited_headers, current_headers.distinct())
        .groupBy("office_id", "tab")
        .agg(
            coalesce(F.max("known"), default_header).alias("known"),
            F.max("own").alias("own"),
        )
    )
    aligned_fields = expr(
        "transform(known, name -> get(fields, int(array_position(own, name)) - 1))"
    )
    rows = join_skewed(
        lines.filter("line_no != 0"), headers, ["office_id", "tab"], ["line_no"]
    )
    fields = when(is_in_segment(INHERITED), col("fields")).otherwise(aligned_fields)
    return union_by_name(
        project(rows, "office_id", "line_no", dataset="tab", fields=fields),
        project(headers, "office_id", dataset="tab", fields="known"),
    )


def _trade_lines(df: DataFrame) -> DataFrame:
    df = df.withColumn("dataset", lit(TRADE_TABLE))
    return union_by_name(
        project(df, *TABLE_KEY, "line_no", fields=array(*TRADE_COLUMNS)),
        project(
            df.select(*TABLE_KEY).distinct(), *TABLE_KEY, fields=lit(TRADE_COLUMNS)
        ),
    )


def _summarize_files(files: CsvTables, tables: DataFrame) -> DataFrame:
    header_rows = materialize(files.headers(tables))
    is_trade = col("dataset") == TRADE_TABLE
    month_col = when(is_trade, "month").otherwise("date")
    value_col = when(is_trade, "trade_values").otherwise("index")
    rows = files.read_columns(header_rows, {"month": month_col, "value": value_col})
    # Aggregate first so that only the few distinct date strings are parsed.
    stats = (
        rows.withColumn("value", to_number("value"))
        .groupBy(*TABLE_KEY, "month")
        .agg(
            *map(
                expr,
                ["count(*) AS lines", "count(value) AS numbers", "sum(value) AS value"],
            )
        )
        .withColumn("month", parse_month("month"))
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("lines").alias("row_count"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            total("value").alias("value_total"),
            F.sum(expr("lines - numbers")).alias("missing_values"),
        )
    )
    headers = project(
        header_rows, *TABLE_KEY, header=transform("fields", null_to_empty)
    )
    metric_columns = ["row_count", "value_total", "missing_values"]
    return headers.join(stats, TABLE_KEY, "left").fillna(0, metric_columns)
