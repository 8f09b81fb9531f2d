"""Strict layout validation: a workbook that violates any rule produces no data.

Readers record each violation in the ``fault`` column of the offending row. ``pivot_and_validate``
then validates each workbook in the same pass that pivots its values, avoiding a second scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    format_string,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tabulary.operators import grid
from tabulary.operators.reshape import project, make_struct

# Failure types in priority order, most fundamental first. Only the first that applies is reported.
FAILURE_TYPES = ("sheet", "anchor", "structure")


def layout_error(failure_type: str, condition: Column | str, detail: str) -> Column:
    """Return an error struct for sheet rows where ``condition`` is true, and null otherwise."""
    return when(
        expr(condition) if isinstance(condition, str) else condition,
        make_struct(
            rank=lit(FAILURE_TYPES.index(failure_type)),
            detail=format_string("%s (sheet '%s')", lit(detail), "sheet"),
        ),
    )


def has_invalid_sheet_roles(role_col: str, roles: Sequence[str]) -> Column:
    """Flag every row of a workbook unless it has exactly one sheet for each of ``roles``."""
    sheets = collect_set(struct(role_col, "sheet_idx")).over(grid.file_window())
    return sort_array(sheets[role_col]) != lit(sorted(roles))


def pivot_and_validate(
    df: DataFrame,
    file_columns: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot a reader's output and validate each workbook.

    ``df`` has a ``measure`` and a ``value`` where ``is_figure`` is true, and may have a ``fault``
    on any row. A duplicate measure for a key is also an error. The result has one row per key of
    each valid workbook, with a column per measure and occurrence counts in ``given``, plus one
    status row per workbook. Separate them with ``get_valid_rows`` and ``with_validation_status``.
    """
    keyed = df.withColumns(
        {
            "is_figure": expr("is_figure IS TRUE"),
            **{
                name: expr(f"if(is_figure, {name}, NULL)")
                for name in (*keys, "measure")
            },
        }
    )
    counts = ", ".join(f"count_if(measure = '{name}') AS {name}" for name in measures)
    pivoted = keyed.groupBy(*file_columns, "is_figure", *keys).agg(
        *(
            expr(f"max(value) FILTER (WHERE measure = '{name}') AS {name}")
            for name in measures
        ),
        expr(f"struct({counts}) AS given"),
        F.min("fault").alias("fault"),
        F.min("sheet").alias("sheet"),
    )
    has_duplicates = " OR ".join(f"given.{name} > 1" for name in measures)
    duplicate_error = layout_error(
        "structure", has_duplicates, "a figure is given twice"
    )
    return (
        pivoted.withColumn(
            "fault", F.min(coalesce("fault", duplicate_error)).over(grid.file_window())
        )
        .filter("NOT is_figure OR fault IS NULL")
        .drop("sheet")
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the data rows of workbooks that passed validation."""
    return validated.filter("is_figure").drop("is_figure", "fault", "given")


def with_validation_status(workbooks: DataFrame, validated: DataFrame) -> DataFrame:
    """Add a ``verdict`` ("ok" or a failure type) and human-readable ``detail`` to ``workbooks``."""
    results = validated.filter("NOT is_figure").selectExpr(
        "file_id", "fault", "true AS was_read"
    )
    status = coalesce(get(lit(list(FAILURE_TYPES)), col("fault.rank")), lit("ok"))
    return project(
        workbooks.join(results, "file_id", "left"),
        *workbooks.columns,
        verdict=when(col("was_read"), status).otherwise(FAILURE_TYPES[0]),
        detail=expr(
            "if(was_read, coalesce(fault.detail, ''), 'none of the needed sheets')"
        ),
    )
