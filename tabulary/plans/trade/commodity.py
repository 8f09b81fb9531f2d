"""Monthly trade by commodity chapter and partner country: the largest published table.

The inputs are CSV or workbook exports from a query portal, which overlap and revise each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    date_format,
    lit,
    lower,
    make_date,
    map_values,
    regexp_replace,
    size,
    transform,
    transform_values,
    upper,
    zeroifnull,
)

from tabulary.functions.dates import MONTH_ABBREVIATIONS, parse_month
from tabulary.functions.labels import normalise_chapter_code, classify
from tabulary.functions.names import is_csv, is_workbook
from tabulary.functions.numbers import to_number, total
from tabulary.functions.text import extract, snake_case, trim
from tabulary.operators import grid
from tabulary.operators.hierarchy import resolve_rename_chains
from tabulary.operators.joins import join_skewed, recode
from tabulary.operators.loads import (
    compare_with_history,
    format_dates_like_history,
    mark_replaced,
    months_to_append,
)
from tabulary.operators.reshape import project, make_struct, union_by_name
from tabulary.operators.revisions import FILE_ORDER, deduplicate_keep_last
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import TRADE_TABLE, PublishedTradeTable, get_current_sources
from tabulary.sources import Sources
from tabulary.sources.csv_files import csv_cells

FOLDER = "trade_commodity"
TABLE = TRADE_TABLE
KEY = ("office_id", "state", "type_of_trade", "hs", "country", "month")
PRECEDENCE = (*FILE_ORDER, "c", "r")

# The header is the first of an export's top rows that contains both of these labels.
HEADER_CELLS = ("state", "chapter")
HEADER_SEARCH_ROWS = 8
DIRECTIONS = (("import", "imports"), ("export", "exports"))

# Label of the regional total row, which covers several states, with non-letters removed.
REGION_TOTAL = "PENMSIA"

IMPORTS = "if(type_of_trade = 'imports', trade_values, NULL)"
EXPORTS = "if(type_of_trade = 'exports', trade_values, NULL)"

# Monthly sums that reveal corruption caused by saving the table from a spreadsheet.
QUALITY_METRICS = {
    "row_count": "1",
    "short_codes": "int(length(hs) = 1 AND hs BETWEEN '0' AND '9')",
    "bad_values": "int(trade_values IS NULL)",
    "imports_total": IMPORTS,
    "exports_total": EXPORTS,
}

# Action name recorded in the table history for a repair.
REBUILD = "rebuild"

_FILE_COLUMNS = ("file_id", "office_id", "name")
_MONTH_PATTERNS = [
    (f"(?<![a-z]){name}", n) for n, name in enumerate(MONTH_ABBREVIATIONS, start=1)
]


def filter_export_files(files: DataFrame) -> DataFrame:
    """Return the metadata of the workbooks and CSV files in ``files``."""
    return files.filter(is_workbook("name") | is_csv("name")).select(*_FILE_COLUMNS)


def read_export_cells(sources: Sources, files: DataFrame) -> DataFrame:
    """Read the cells of the workbooks and CSV files in ``files``."""
    workbooks = files.filter(is_workbook("name")).select(*_FILE_COLUMNS)
    # Rebalance first: parsing a file costs far more than shuffling it.
    csv_files = (
        files.filter(is_csv("name"))
        .select(*_FILE_COLUMNS, "content")
        .hint("rebalance", "file_id")
    )
    return union_by_name(sources.cells(workbooks, FOLDER), csv_cells(csv_files))


def find_header_row() -> Column:
    """Return the index of the sheet's header row, defaulting to 0 if no row matches."""
    labels = transform(map_values("texts"), lambda text: lower(trim(text)))
    missing_labels = array_except(lit(list(HEADER_CELLS)), labels)
    return zeroifnull(
        grid.first_in_sheet(
            (F.col("r") < HEADER_SEARCH_ROWS) & (size(missing_labels) == 0)
        )
    )


def read_exports(sources: Sources, files: DataFrame) -> DataFrame:
    """Unpivot each export in ``files`` to one row per state row and value column."""
    rows = grid.select_preferred_sheet(
        grid.group_cells_into_rows(read_export_cells(sources, files))
    )
    rows = rows.withColumn("header_row", find_header_row())
    rows = rows.withColumn(
        "layout", grid.first_in_sheet(F.expr("r = header_row"), _parse_header_layout())
    )
    labelled = rows.filter("r > header_row").withColumns(
        {
            "state": grid.text_at("layout.state"),
            "hs": normalise_chapter_code(grid.text_at("layout.chapter")),
            "country": grid.text_at("layout.country"),
        }
    )
    is_state = ~regexp_replace(upper("state"), "[^A-Z]+", "").isin("", REGION_TOTAL)
    recoded = recode(
        labelled.filter(is_state), "country", sources.vocabulary("country")
    )
    unpivoted = recoded.selectExpr("*", "inline(layout.values)")
    return project(
        unpivoted, "file_id", "name", "r", "c", *KEY, trade_values=grid.number_at("c")
    )


def _parse_header_layout() -> Column:
    """Parse a header row into label column indexes and each value column's direction and month."""

    def find_column(pattern: str) -> Column:
        return grid.find_first_column(lambda text: snake_case(text).rlike(pattern))

    def parse_value_column(index: Column, name: Column) -> Column:
        year = extract(name, "20[0-9]{2}", 0).cast("int")
        month = make_date(year, classify(name, _MONTH_PATTERNS), lit(1))
        return make_struct(
            c=index, type_of_trade=classify(name, DIRECTIONS), month=month
        )

    names = transform_values("texts", lambda _, text: snake_case(text))
    columns = map_values(transform_values(names, parse_value_column))
    return make_struct(
        state=find_column("state"),
        chapter=coalesce(find_column("^chapter$"), find_column("^(?!.*desc).*chapter")),
        country=coalesce(find_column("country"), find_column("partner")),
        values=F.filter(
            columns, lambda col: col.type_of_trade.isNotNull() & col.month.isNotNull()
        ),
    )


def get_latest_figures(sources: Sources) -> DataFrame:
    """Deduplicate the inbox by key, keeping the latest export's row even if its value is null."""
    return deduplicate_keep_last(
        read_exports(sources, sources.files(FOLDER)), KEY, PRECEDENCE
    )


def cast_trade_lines(df: DataFrame) -> DataFrame:
    """Parse ``month`` to the first day of the month and ``trade_values`` to a number."""
    return df.withColumns(
        {"month": parse_month("month"), "trade_values": to_number("trade_values")}
    )


def sum_by_month(df: DataFrame, keys: Sequence[str], **figures: str) -> DataFrame:
    """Sum SQL expressions over published rows by ``keys`` and ``month``; null sums become 0.

    ``trade_values`` is cast to a number before the expressions are evaluated. Rows are
    pre-aggregated by the raw month string to avoid parsing a date for every row.
    """
    numeric_df = df.withColumn("trade_values", to_number("trade_values"))
    sums = (F.sum(F.expr(expr)).alias(name) for name, expr in figures.items())
    return (
        numeric_df.groupBy(*keys, "month")
        .agg(*sums)
        .groupBy(*keys, parse_month("month").alias("month"))
        .agg(*(total(name).alias(name) for name in figures))
    )


def commodity_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every export, skipping title rows, and unpivot its month and direction columns."""
    sources = Sources(spark, data_dir)
    return read_exports(sources, sources.files(FOLDER)).drop("name")


def trade_by_commodity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the months missing from the published table, and return the table.

    Also writes dated CSV and Parquet snapshots of the inbox data. Exports that yield no rows are
    reported and skipped.
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    files = sources.files(FOLDER)
    table = PublishedTradeTable(warehouse, sources)
    releases, _ = run_concurrently(
        spark, lambda: materialize(read_exports(sources, files)), table.adopt
    )
    deduplicated = deduplicate_keep_last(releases, KEY, PRECEDENCE).select(
        *KEY, "trade_values"
    )
    incoming = warehouse.snapshot("trade_by_commodity", deduplicated, "parquet")
    csv_rows = incoming.withColumn("month", date_format("month", "yyyy/MM/dd"))
    skipped_files = filter_export_files(files).join(releases, "file_id", "left_anti")
    run_concurrently(
        spark,
        lambda: table.append(months_to_append(incoming, table.rows(), "month")),
        lambda: warehouse.snapshot("trade_by_commodity", csv_rows),
        lambda: warehouse.report("trade_by_commodity_skipped_files", skipped_files),
    )
    values = to_number("trade_values")
    return project(table.rows(), *KEY, trade_values=values, appended=table.is_new())


def trade_repair_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild each state and month covered by a new export, and return the table.

    Appends never modify an existing month, so use this to repair a corrupted one. All existing rows
    of a rebuilt month are deleted, including those missing from the export.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    incoming = materialize(get_latest_figures(sources).select(*KEY, "trade_values"))
    table = PublishedTradeTable(warehouse, sources)
    existing = table.rows()
    rebuild_keys = incoming.selectExpr("office_id", "state", "month AS period")
    marked = mark_replaced(
        existing.withColumn("period", parse_month("month")),
        rebuild_keys,
        rebuild_keys.columns,
    )
    rows = format_dates_like_history(
        compare_with_history(incoming, existing, "month"), "month"
    )
    table.upsert(marked, rows, action=REBUILD)
    return project(
        cast_trade_lines(table.rows()), *KEY, "trade_values", rebuilt=table.is_new()
    )


def revise_trade_figures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest values into a typed copy of the trade table, and return this run's changes.

    Appends never apply revised values, and repairs drop rows missing from an export. This copy
    takes every value in the exports and keeps all other rows. The result lists every row added to
    or removed from the copy, with a signed count in ``copies``.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    sources = get_current_sources(spark, data_dir, warehouse)
    published = cast_trade_lines(sources.table(TABLE)).drop("line_no")
    schema = published.schema.toNullable()
    table = warehouse.keyed_table(
        "revised_trade", schema, parted_by=["office_id"], keys=KEY
    )
    table.create(published)
    previous_version = table.versions.current.number
    table.upsert(get_latest_figures(sources).fillna(""), KEY)
    return table.changes(previous_version)


def harmonise_trade_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the trade history with current country names and zero-padded chapter codes.

    Country renames are resolved transitively. A country whose rename chain contains a cycle keeps
    its name and is flagged as ``cyclic``.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    sources = get_current_sources(spark, data_dir, warehouse)
    chains = resolve_rename_chains(sources.vocabulary("country")).withColumnRenamed(
        "code", "country"
    )
    history = join_skewed(
        sources.table(TABLE), chains, ["country"], by=["line_no"], how="left"
    )
    rows = project(
        cast_trade_lines(history),
        "office_id",
        "line_no",
        "state",
        "type_of_trade",
        hs=normalise_chapter_code("hs"),
        country=F.expr("if(NOT cyclic, label, country)"),
        month="month",
        trade_values="trade_values",
        renames=F.expr("if(NOT cyclic, int(steps), 0)"),
        cyclic=F.expr("cyclic IS TRUE"),
    )
    return warehouse.publish("harmonised_trade", rows)
