"""Monthly trade by border point, from an inbox of workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    make_date,
    substring,
    upper,
    when,
)

from tabulary.functions.labels import classify
from tabulary.functions.names import month_from_filename
from tabulary.functions.numbers import ABSOLUTE_TOLERANCE, to_number, total
from tabulary.functions.text import extract, title_case, trim, remove_whitespace
from tabulary.operators import grid
from tabulary.operators.joins import recode
from tabulary.operators.loads import months_to_append
from tabulary.operators.months import (
    build_month_prefix_lookup,
    extract_months_from_filenames,
)
from tabulary.operators.reshape import project, unpivot_groups
from tabulary.operators.revisions import FILE_ORDER, first_by, keep_latest_release
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import PublishedTab
from tabulary.sources import Sources

FOLDER = "trade_points"
TAB = "live_trade_points"
TAB_COLUMNS = {
    "state": "State",
    "date": "Date",
    "type_of_trade": "Type of trade",
    "point": "Exit-entry point",
    "value": "Value (RM mil)",
    "updated_as_of": "Updated as of",
}

# Prefer table 12, then table 14 (used by older releases), then fall back to the first sheet.
SHEET_PREFERENCE = (("12", 1), ("14", 2), ("", 3))

# The headings of each direction's block of columns, whose first column is the current month.
BLOCK_HEADINGS = {"Export": ("EKSPORT", "EXPORTS"), "Import": ("IMPORT", "IMPORTS")}
HEADING_ROWS = 10
PERIOD_ROWS = 12

# Values are rounded to two decimals, so each may be off by half a unit in the last place.
ROUNDING_TOLERANCE_PER_VALUE = 0.005


def read_releases(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Return one row per border point and direction for each workbook with a known month.

    State rows are subtotals and are dropped, unless the state has no border points.
    """
    points = _read_labelled_rows(sources, workbooks).filter(
        "has_figure AND is_subtotal IS NOT TRUE"
    )
    points = points.drop("is_subtotal", "has_figure", "is_entered")
    return recode(points, "point", sources.vocabulary("point"))


def _read_labelled_rows(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Read all labelled rows from the first state row onwards, unpivoted by trade direction."""
    months = sources.month_names()
    preference = classify(remove_whitespace("sheet"), SHEET_PREFERENCE)
    cells = sources.cells(workbooks, FOLDER)
    rows = grid.select_preferred_sheet(
        grid.group_cells_into_rows(cells, clean=trim), preference
    )
    rows = rows.withColumns({name: _block_column(name) for name in BLOCK_HEADINGS})
    header_text = when(col("r") < PERIOD_ROWS, grid.text_at("Export"))
    rows = grid.join_label_lookup(
        rows, lower(substring(header_text, 1, 3)), build_month_prefix_lookup(months)
    )
    rows = rows.join(
        extract_months_from_filenames(workbooks, months), "file_id", "left"
    )
    date_parts = (extract(header_text, r"^20[0-9]{2}\z", 0).cast("int"), col("month"))
    header_month = make_date(
        *(grid.last_in_sheet(lit(True), part) for part in date_parts), lit(1)
    )
    labelled = project(
        rows,
        *workbooks.columns,
        "sheet_idx",
        "r",
        date=coalesce(header_month, month_from_filename("name", col("spelt_month"))),
        point=grid.text_at(0),
        is_entered=isnotnull(coalesce(*map(grid.text_at, BLOCK_HEADINGS))),
        **{name: grid.number_at(name) for name in BLOCK_HEADINGS},
    ).filter("point != '' AND date IS NOT NULL")

    states = (
        sources.table("office_states")
        .groupBy("office_id", upper("state").alias("label"))
        .agg(bool_or("has_points").alias("is_subtotal"))
    )
    points = (
        grid.join_label_lookup(labelled, upper("point"), states)
        .withColumn(
            "state", grid.fill_down(expr("if(is_subtotal IS NULL, NULL, point)"))
        )
        .filter("state IS NOT NULL")
        .withColumn("has_figure", isnotnull(coalesce(*BLOCK_HEADINGS)))
        .withColumns({"state": title_case("state"), "point": title_case("point")})
    )
    flag_columns = ("is_subtotal", "has_figure", "is_entered")
    return unpivot_groups(
        points,
        [*workbooks.columns, "r", "date", "state", "point", *flag_columns],
        [{"type_of_trade": lit(name), "value": name} for name in BLOCK_HEADINGS],
    )


def _block_column(direction: str) -> Column:
    heading_index = grid.find_first_column(
        lambda text: upper(text).isin(*BLOCK_HEADINGS[direction])
    )
    return grid.first_in_sheet(col("r") < HEADING_ROWS, heading_index)


def trade_point_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each monthly cross-tab into rows per state, border point and direction."""
    sources = Sources(spark, data_dir)
    rows = read_releases(sources, sources.workbooks(FOLDER))
    return rows.select(
        "file_id", "r", "type_of_trade", "office_id", "date", "state", "point", "value"
    )


def trade_point_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's border points against the subtotal row that the load drops.

    The ``verdict`` is ``ok`` if their sum matches, and ``incomplete`` if it is lower and some
    values are suppressed (counted in ``null_points``). Otherwise it is ``mismatch``: a row was
    lost, or an unknown state's points were assigned to the preceding state.
    """
    sources = Sources(spark, data_dir)
    tolerance = ROUNDING_TOLERANCE_PER_VALUE * (col("points") + 1) + ABSOLUTE_TOLERANCE
    shortfall = col("subtotal") - col("points_sum")
    verdict = (
        when(F.abs(shortfall) <= tolerance, "ok")
        .when((shortfall > 0) & (col("null_points") > 0), "incomplete")
        .otherwise("mismatch")
    )
    return (
        _read_labelled_rows(sources, sources.workbooks(FOLDER))
        .filter("is_entered")
        .withColumn("point_value", expr("if(is_subtotal, NULL, value)"))
        .groupBy("file_id", "office_id", "date", "state", "type_of_trade")
        .agg(
            first_by(expr("if(is_subtotal, value, NULL)"), "r").alias("subtotal"),
            count("point_value").alias("points"),
            expr("count_if(is_subtotal IS NOT TRUE AND value IS NULL) AS null_points"),
            total("point_value").alias("points_sum"),
        )
        .filter("subtotal IS NOT NULL")
        .withColumn("verdict", verdict)
    )


def trade_by_point(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the months missing from the published tab, and return the tab.

    If several workbooks cover the same month, only the latest is used. Workbooks that yield no rows
    are reported and skipped.
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    workbooks = sources.workbooks(FOLDER)
    tab = PublishedTab(warehouse, sources, TAB, TAB_COLUMNS)
    releases, _ = run_concurrently(
        spark, lambda: materialize(read_releases(sources, workbooks)), tab.adopt
    )
    incoming = (
        keep_latest_release(releases, ["office_id", "date"], FILE_ORDER)
        .withColumn("updated_as_of", lit(warehouse.run_date))
        .select("office_id", *TAB_COLUMNS)
    )
    skipped_files = workbooks.join(releases, "file_id", "left_anti")
    run_concurrently(
        spark,
        lambda: tab.append(months_to_append(incoming, tab.rows(), "date")),
        lambda: warehouse.report("trade_by_point_skipped_files", skipped_files),
    )
    published = tab.rows().withColumn("value", to_number("value"))
    return project(published, "office_id", *TAB_COLUMNS, appended=tab.is_new())
