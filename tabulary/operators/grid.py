"""Find tables in hand-formatted sheets, across any number of workbooks in one query plan.

``group_cells_into_rows`` shuffles the cells once, by file, and aggregates them into one record per
sheet row with two maps keyed by column number: ``texts`` and ``numbers``. Layouts are then parsed
with expressions over those maps and windows within a file, which need no further shuffle.

Data is partitioned by file rather than by office, so a large office does not cause skew. The file
format bounds the data a task processes: 16,384 cells per row and 1,048,576 rows per sheet, and
windows spill to disk.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    first,
    get,
    isnotnull,
    last,
    lit,
    map_filter,
    map_keys,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tabulary.functions import ColumnOrName, as_column
from tabulary.functions.numbers import nan_to_null, format_plain_decimal, to_number
from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import make_struct

_SHEET_KEY = ("file_id", "sheet_idx")


def group_cells_into_rows(
    cells: DataFrame, clean: Callable[[ColumnOrName], Column] = as_column
) -> DataFrame:
    """Aggregate cells (``c``, ``text``, ``num``) into rows (``texts``, ``numbers``).

    Each cell is parsed as both text and number, because years are entered as numbers and figures as
    text. ``clean`` is applied to each text. Cells from ``flag_known_names`` also produce ``named``,
    the row's columns that contain a known name. All other columns are kept as row or file metadata.
    """
    cell = make_struct(
        c="c",
        text=coalesce(clean("text"), format_plain_decimal("num")),
        number=coalesce(nan_to_null("num"), to_number("text")),
    )
    aggregations = [expr("collect_list(_cell) AS _cells")]
    if "is_name" in cells.columns:
        aggregations.append(expr("collect_list(c) FILTER (WHERE is_name) AS named"))
    metadata_columns = cells.drop(
        *_SHEET_KEY, "r", "c", "text", "num", "is_name"
    ).columns
    return (
        cells.repartition("file_id")
        .withColumn("_cell", cell)
        .groupBy(*_SHEET_KEY, "r", *metadata_columns)
        .agg(*aggregations)
        .selectExpr(
            "* EXCEPT (_cells)",
            "map_from_arrays(_cells.c, _cells.text) AS texts",
            "map_from_arrays(_cells.c, _cells.number) AS numbers",
        )
    )


def join_label_lookup(df: DataFrame, label: Column, lookup: DataFrame) -> DataFrame:
    """Left-join cells or sheet rows to ``lookup`` on ``label``, and on ``office_id`` if it has one.

    An office can have any number of labels, so they are joined rather than collected into a list.
    To avoid skew, frequent labels are salted by file and null labels are distributed by file alone.
    """
    join_keys = [name for name in ("office_id", "label") if name in lookup.columns]
    keyed_df = df.withColumns(
        {"label": label, "_file": when(label.isNull(), col("file_id"))}
    )
    keyed_lookup = lookup.selectExpr("*", "bigint(NULL) AS _file")
    return join_skewed(
        keyed_df, keyed_lookup, [*join_keys, "_file"], ["file_id"], "left"
    ).drop("label", "_file")


def flag_known_names(cells: DataFrame, label: Column, names: DataFrame) -> DataFrame:
    """Set ``is_name`` on cells whose ``label`` is among their office's ``names``."""
    return join_label_lookup(
        cells, label, names.distinct().withColumn("is_name", lit(True))
    )


def text_at(column: ColumnOrName | int) -> Column:
    """Return the text in the given sheet column of the current row, or null."""
    return try_element_at("texts", lit(column) if isinstance(column, int) else column)


def number_at(column: ColumnOrName | int) -> Column:
    """Return the number in the given sheet column of the current row, or null."""
    return try_element_at("numbers", lit(column) if isinstance(column, int) else column)


def has_number(columns: ColumnOrName) -> Column:
    """Check whether the current row has a number in any column of the ``columns`` array."""
    return exists(columns, lambda column: isnotnull(number_at(column)))


def find_matching_columns(
    predicate: Callable[[Column], Column], texts: ColumnOrName = "texts"
) -> Column:
    """Return the row's column numbers whose text matches ``predicate``, left to right."""
    return sort_array(map_keys(map_filter(texts, lambda _, text: predicate(text))))


def find_first_column(
    predicate: Callable[[Column], Column], texts: ColumnOrName = "texts"
) -> Column:
    """Return the row's first column number whose text matches ``predicate``, or null."""
    return get(find_matching_columns(predicate, texts), 0)


def file_window() -> WindowSpec:
    """Return a window partitioned by file."""
    return Window.partitionBy("file_id")


def sheet_window(*group_columns: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by sheet and any additional ``group_columns``."""
    return Window.partitionBy(*_SHEET_KEY, *group_columns)


def first_in_sheet(condition: Column, value: ColumnOrName = "r") -> Column:
    """Return, on every row of a sheet, its first non-null ``value`` where ``condition`` holds.

    ``value`` is only evaluated on matching rows, so it can be an expensive expression.
    """
    matched_value = when(condition, as_column(value))
    return first(matched_value, ignorenulls=True).over(
        _ordered_sheet_window(Window.unboundedFollowing)
    )


def last_in_sheet(condition: Column, value: ColumnOrName) -> Column:
    """Return the sheet's last non-null ``value`` where ``condition`` holds."""
    matched_value = when(condition, as_column(value))
    return last(matched_value, ignorenulls=True).over(
        _ordered_sheet_window(Window.unboundedFollowing)
    )


def fill_down(value: ColumnOrName) -> Column:
    """Forward-fill with the nearest non-null value at or above the current row."""
    return last(value, ignorenulls=True).over(_ordered_sheet_window(Window.currentRow))


def fill_down_from_heading(is_heading: Column, value: ColumnOrName) -> Column:
    """Forward-fill ``value`` from each heading row. A heading with a null value resets the fill."""
    return fill_down(when(is_heading, array(value)))[0]


def select_preferred_sheet(
    rows: DataFrame, preference: Column | None = None
) -> DataFrame:
    """Keep one sheet per file: the first among those with the lowest non-null ``preference``."""
    preference = lit(0) if preference is None else preference
    rank = when(isnotnull(preference), struct(preference, "sheet_idx"))
    preferred_sheet = min_by("sheet_idx", rank).over(file_window())
    return (
        rows.withColumn("_chosen", preferred_sheet)
        .filter("sheet_idx = _chosen")
        .drop("_chosen")
    )


def label_by_position(
    rows: DataFrame, group_column: str, label_column: str
) -> DataFrame:
    """Assign labels by row position within each group, for tables that list each label only once.

    Adds ``labels``, the sheet's distinct non-null ``label_column`` values in row order. Row *i* of
    each group then gets the *i*-th label in ``label_column``. ``uneven`` flags the rows of a group
    that does not have exactly one row per label. Rows with a null group get no label.
    """
    label = col(label_column)
    has_group = isnotnull(group_column)
    is_first = row_number().over(sheet_window(label_column).orderBy("r")) == 1
    position = row_number().over(sheet_window(group_column).orderBy("r"))
    group_size = count(group_column).over(sheet_window(group_column))
    return (
        rows.withColumn(label_column, when(is_first, label))
        .withColumn(
            "labels",
            collect_list(label_column).over(
                _ordered_sheet_window(Window.unboundedFollowing)
            ),
        )
        .withColumns(
            {
                label_column: when(has_group, try_element_at("labels", position)),
                "uneven": has_group & (group_size != size("labels")),
            }
        )
    )


def _ordered_sheet_window(frame_end: int) -> WindowSpec:
    return sheet_window().orderBy("r").rowsBetween(Window.unboundedPreceding, frame_end)
