"""GDP per capita by state, from annual editions that revise previously published years."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    exists,
    expr,
    lit,
    lower,
    map_values,
    replace,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
)

from tabulary.functions.dates import year_status
from tabulary.functions.labels import classify
from tabulary.functions.numbers import to_int, to_number
from tabulary.functions.text import is_filled, trim, remove_whitespace
from tabulary.operators import grid
from tabulary.operators.joins import join_null_safe
from tabulary.operators.loads import mark_replaced
from tabulary.operators.numbering import number_rows
from tabulary.operators.reshape import project, make_struct
from tabulary.operators.revisions import FILE_ORDER, deduplicate_keep_last
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import INHERITED, PublishedTab, is_in_segment
from tabulary.sources import Sources

FOLDER = "gdp_states"
TAB = "live_gdp_capita"
TAB_COLUMNS = {
    "state": "State",
    "year": "Year",
    "gdp_per_capita": "GDP per capita (RM)",
    "national": "GDP per capita (National)",
    "status": "Data status",
    "updated_as_of": "Updated as of",
}
KEY = ("office_id", "state", "year")

# Editions are ranked by the latest year they cover, regardless of arrival order.
PRECEDENCE = ("edition", *FILE_ORDER, "r", "c")

# Table 44 (A23 in newer editions) usually shares a sheet with the preceding table.
CANDIDATE_SHEETS = r"(?U)4\s*4|[Aa]\s*2\s*3"
SHEET_PREFERENCE = (("43.*44|44.*43|443|a22.*a23|a23.*a22", 1), ("44|a23", 2))
MARKER_WORDS = ("JADUAL", "TABLE")
MARKER_NUMBERS = ("44", "A23")
TITLE = "(?i)per [ck]apita"

# A year header may have a status suffix and trailing apostrophes that mark it as revised.
REVISION_MARKS = "'\N{RIGHT SINGLE QUOTATION MARK}"
YEAR_HEADER = rf"^20[0-9]{{2}}[ep]?[{REVISION_MARKS}]*\z"
MIN_YEARS = 3
HEADER_SEARCH_ROWS = 12


def read_editions(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Return one row per value in each workbook's per-capita table, tagged with its ``edition``.

    A workbook produces no rows if the table cannot be found.
    """
    sheet_priority = classify(lower(remove_whitespace("sheet")), SHEET_PREFERENCE)
    states = sources.table("office_states").selectExpr("office_id", "state AS label")
    cells = sources.cells(workbooks, FOLDER, sheets=CANDIDATE_SHEETS)
    flagged = grid.flag_known_names(
        cells.withColumn("text", trim("text")), col("text"), states
    )
    rows = grid.select_preferred_sheet(
        grid.group_cells_into_rows(flagged), sheet_priority
    )
    rows = _with_national_row(_rows_below_year_header(rows))
    state_rows = rows.filter("is_state AND (national IS NULL OR r < national.r)")
    gdp_df = project(
        state_rows.selectExpr("*", "inline(header.years)"),
        *workbooks.columns,
        "r",
        "c",
        "year",
        "status",
        state=replace(grid.text_at("state_column"), lit("W.P."), lit("WP")),
        gdp_per_capita=grid.number_at("c"),
        national=try_element_at("national.numbers", "c"),
    ).filter("gdp_per_capita IS NOT NULL")
    return gdp_df.withColumn("edition", F.max("year").over(grid.file_window()))


def _rows_below_year_header(rows: DataFrame) -> DataFrame:
    """Return the rows below the table's year header, with the parsed header in ``header``."""

    def parse_year(column: Column) -> Column:
        text = btrim(grid.text_at(column), lit(REVISION_MARKS))
        return make_struct(
            c=column, year=substring(text, 1, 4).cast("int"), status=year_status(text)
        )

    is_marker = upper(grid.text_at(1)).isin(*MARKER_WORDS)
    is_marker &= upper(grid.text_at(2)).isin(*MARKER_NUMBERS)
    is_title = exists(map_values("texts"), lambda text: text.rlike(TITLE))
    rows = rows.withColumns(
        {
            "start": coalesce(
                grid.first_in_sheet(is_marker), grid.first_in_sheet(is_title)
            ),
            "years": grid.find_matching_columns(lambda text: text.rlike(YEAR_HEADER)),
        }
    )
    is_header = expr(
        f"r >= start AND r < start + {HEADER_SEARCH_ROWS} AND size(years) >= {MIN_YEARS}"
    )
    header = grid.first_in_sheet(
        is_header, make_struct(r="r", years=transform("years", parse_year))
    )
    return rows.withColumn("header", header).filter("r > header.r")


def _with_national_row(rows: DataFrame) -> DataFrame:
    """Locate the state column and the unlabelled national row that ends the table."""
    left_of_years = expr("array_min(filter(named, c -> c < header.years[0].c))")
    rows = rows.withColumn(
        "state_column", F.min(left_of_years).over(grid.sheet_window())
    )
    rows = rows.withColumn("is_state", expr("array_contains(named, state_column)"))
    rows = rows.withColumn("first_state", grid.first_in_sheet(col("is_state")))
    is_national = ~is_filled(grid.text_at("state_column")) & expr(
        "r > first_state AND exists(header.years.c, c -> texts[c] IS NOT NULL)"
    )
    return rows.withColumn(
        "national", grid.first_in_sheet(is_national, struct("r", "numbers"))
    )


def upsert_figures(tab: PublishedTab, latest: DataFrame, as_of: int) -> None:
    """Upsert ``latest``, replacing all rows with a matching key and preserving the other history.

    Rows identical to those written by an earlier load are skipped.
    """
    updates = latest.withColumn("updated_as_of", lit(as_of)).select(
        "office_id", *TAB_COLUMNS
    )
    if tab.has_loads():
        loaded = cast_figures(tab.rows().filter(~is_in_segment(INHERITED))).select(
            updates.columns
        )
        updates = materialize(
            join_null_safe(updates, loaded, updates.columns, "left_anti")
        )
    tab.upsert(mark_replaced(tab.rows(), updates, KEY), updates)


def cast_figures(tab_rows: DataFrame) -> DataFrame:
    """Cast the published tab's year and GDP columns to numeric types."""
    year_casts = {column: to_int(column) for column in ("year", "updated_as_of")}
    gdp_casts = {column: to_number(column) for column in ("gdp_per_capita", "national")}
    return tab_rows.withColumns(year_casts | gdp_casts)


def gdp_per_capita_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the per-capita table from every edition in long format, supporting both layouts."""
    sources = Sources(spark, data_dir)
    gdp_df = read_editions(sources, sources.workbooks(FOLDER))
    return gdp_df.select(
        "file_id", "r", "c", *KEY, "gdp_per_capita", "national", "status"
    )


def gdp_per_capita(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest edition's value for each state and year, and return the published tab.

    Valid workbooks are loaded first. Workbooks that produced no rows are then reported as failures
    for their office, so that layout changes do not go unnoticed. ``upserted`` flags the rows from
    the editions, including those that were already up to date.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    workbooks = sources.workbooks(FOLDER)
    tab = PublishedTab(warehouse, sources, TAB, TAB_COLUMNS)
    gdp_df, _ = run_concurrently(
        spark, lambda: materialize(read_editions(sources, workbooks)), tab.adopt
    )
    upsert_figures(
        tab, deduplicate_keep_last(gdp_df, KEY, PRECEDENCE), warehouse.run_date.year
    )
    failed_workbooks = workbooks.join(gdp_df, "file_id", "left_anti")
    warehouse.report("gdp_per_capita_failed_workbooks", failed_workbooks, logging.ERROR)
    published = cast_figures(mark_replaced(tab.rows(), gdp_df, KEY))
    return project(published, "office_id", *TAB_COLUMNS, upserted="is_replaced")


def gdp_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history per state and year; the current version is the published one."""
    sources = Sources(spark, data_dir)
    gdp_df = read_editions(sources, sources.workbooks(FOLDER))
    deduplicated = materialize(
        deduplicate_keep_last(gdp_df, ["file_id", "state", "year"], ["r", "c"])
    )
    versions = number_rows(deduplicated, KEY, ["edition", *FILE_ORDER])
    previous = versions.selectExpr(
        *KEY, "position + 1 AS position", "gdp_per_capita AS previous"
    )
    version_counts = deduplicated.groupBy(*KEY).count()
    latest = version_counts.selectExpr(*KEY, "count AS position", "true AS is_last")
    return (
        versions.join(previous, [*KEY, "position"], "left")
        .join(latest, [*KEY, "position"], "left")
        .selectExpr(
            *KEY,
            "int(position) AS version",
            "file_id",
            "edition",
            "gdp_per_capita",
            "status",
            "previous",
            "gdp_per_capita - previous AS revision",
            "is_last IS NOT NULL AS is_current",
        )
    )
