"""Read tabs: tables with a header row whose columns vary by office."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_overlap,
    coalesce,
    nullifzero,
    sort_array,
    transform,
    zeroifnull,
)

from tabulary.functions import ColumnOrName
from tabulary.functions.text import is_filled
from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import project, make_struct

TAB_KEY = ("office_id", "tab")

# A column's header name, or its accepted aliases in order of preference.
Header = str | tuple[str, ...]


def find_column_position(header_fields: ColumnOrName, header: Header) -> Column:
    """Return the 1-based position of a column's first occurrence in the header, or 0 if absent."""
    if isinstance(header, str):
        return array_position(header_fields, header)
    return zeroifnull(
        coalesce(*(nullifzero(array_position(header_fields, name)) for name in header))
    )


def find_missing_headers(header_fields: ColumnOrName, required: Column) -> Column:
    """Return the sorted required columns missing from a header row, or all of them if it is null.

    ``required`` holds an array of accepted aliases per column, with the canonical name first.
    """
    missing = F.filter(
        required,
        lambda aliases: ~arrays_overlap(aliases, header_fields).eqNullSafe(True),
    )
    return sort_array(transform(missing, lambda aliases: aliases[0]))


def select_fields_by_header(
    lines: DataFrame, columns: Mapping[str, Header]
) -> DataFrame:
    """Return the data rows of ``lines``, with a string column for each entry of ``columns``.

    Column positions are resolved from each office's own header. Missing columns, missing fields
    and empty strings all become null.
    """
    positions = {
        f"_{name}_at": find_column_position("fields", header)
        for name, header in columns.items()
    }
    headers = project(lines.filter("line_no = 0"), *TAB_KEY, **positions)
    rows = join_skewed(
        lines.filter("line_no != 0"), headers, TAB_KEY, by=["line_no"], how="left"
    )
    field_exprs = (
        f"nullif(get(fields, int(_{name}_at) - 1), '') AS `{name}`" for name in columns
    )
    return rows.selectExpr(*lines.columns, *field_exprs)


def unpivot_fields(lines: DataFrame) -> DataFrame:
    """Unpivot tabs whose columns are not known in advance.

    Return one row per line and distinct non-blank header name, with the ``column_name`` and its
    ``field`` value. Header rows are kept with a null field so that columns without data still
    appear.
    """

    def locate_column(name: Column) -> Column:
        return make_struct(
            column_name=name, position=array_position("fields", name).cast("int") - 1
        )

    columns = transform(array_distinct(F.filter("fields", is_filled)), locate_column)
    headers = project(lines.filter("line_no = 0"), *TAB_KEY, columns=columns)
    field_expr = "if(line_no = 0, NULL, get(fields, position)) AS field"
    return (
        join_skewed(lines, headers, TAB_KEY, by=["line_no"])
        .selectExpr("*", "inline_outer(columns)")
        .filter("column_name IS NOT NULL")
        .selectExpr(*TAB_KEY, "line_no", "column_name", field_expr)
    )
