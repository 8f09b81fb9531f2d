"""Determine which rows a history-preserving load appends and retains. Sinks handle the writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_format,
    expr,
    isnull,
    lit,
    min_by,
    when,
)

from tabulary.functions.dates import DAY_FIRST_FORMAT, ISO_DATE, ISO_FORMAT, parse_month
from tabulary.functions.text import null_to_empty
from tabulary.operators.joins import join_null_safe, join_skewed
from tabulary.operators.reshape import project


def compare_with_history(
    incoming: DataFrame, existing: DataFrame, date_col: str, default: str = ISO_FORMAT
) -> DataFrame:
    """Compare incoming rows with the existing rows of the same office.

    ``date_col`` is a date in ``incoming`` and a string in ``existing``. Adds ``is_unseen``, true if
    no existing row is in the same calendar month, and ``date_text``, the date formatted like the
    first existing row (ISO, otherwise day-first). Offices without history use format ``default``.
    """
    # Parse only the few distinct date strings. Their cardinality is bounded by the date range.
    distinct_dates = existing.groupBy("office_id", date_col).agg(
        F.min("line_no").alias("line_no")
    )
    is_iso = null_to_empty(date_col).rlike(f"^{ISO_DATE}")
    history_summary = distinct_dates.groupBy("office_id").agg(
        collect_set(parse_month(date_col)).alias("_months"),
        min_by(is_iso, "line_no").alias("_iso"),
    )
    formatted_date = (
        when(isnull("_iso"), date_format(date_col, default))
        .when(col("_iso"), date_format(date_col, ISO_FORMAT))
        .otherwise(date_format(date_col, DAY_FIRST_FORMAT))
    )
    return project(
        join_skewed(
            incoming, history_summary, ["office_id"], by=incoming.columns, how="left"
        ),
        *incoming.columns,
        is_unseen=expr(
            f"array_contains(_months, trunc({date_col}, 'month')) IS NOT TRUE"
        ),
        date_text=formatted_date,
    )


def format_dates_like_history(compared: DataFrame, date_col: str) -> DataFrame:
    """Replace ``date_col`` with ``date_text`` in ``compare_with_history`` output before writing.

    Rows are first sorted by office and date within each partition, which needs no shuffle.
    """
    sorted_df = compared.sortWithinPartitions("office_id", date_col)
    return sorted_df.drop(date_col, "is_unseen").withColumnRenamed(
        "date_text", date_col
    )


def months_to_append(
    incoming: DataFrame, existing: DataFrame, date_col: str, default: str = ISO_FORMAT
) -> DataFrame:
    """Return incoming rows for months not yet loaded, using the existing table's date format.

    Missing historical months are backfilled. Existing months are always skipped, even if they are
    incomplete or have been revised.
    """
    new_rows = compare_with_history(incoming, existing, date_col, default).filter(
        "is_unseen"
    )
    return format_dates_like_history(new_rows, date_col)


def mark_replaced(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_replaced`` to existing rows: true if an incoming key matches, compared as strings."""
    string_keys = {f"_{key}_text": col(key).cast("string") for key in keys}
    incoming_keys = project(incoming, **string_keys, is_replaced=lit(True)).distinct()
    marked = join_null_safe(
        existing.withColumns(string_keys), incoming_keys, list(string_keys), "left"
    )
    return marked.drop(*string_keys).fillna({"is_replaced": False})
