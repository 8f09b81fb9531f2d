"""Compare a published table with the table that would replace it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    equal_null,
    expr,
    isnull,
    min_by,
    size,
    struct,
    when,
)

from tabulary.functions.numbers import numbers_match
from tabulary.operators.reshape import project, union_by_name


def values_match(
    column: str, dtype: str, live: str = "live", new: str = "new"
) -> Column:
    """Compare a field of two structs: doubles within tolerance, others by null-safe equality."""
    compare = numbers_match if dtype == "double" else equal_null
    return compare(f"{live}.{column}", f"{new}.{column}")


def diff_tables(
    live_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one diff row per key in either table, using null-safe key matching.

    ``live_df`` has the columns of ``new_df`` plus ``line_no``. Duplicate keys resolve to the first
    row in ``live_df`` and to the row with the greatest values in ``new_df``. The result has the
    non-key columns in ``live`` and ``new`` structs, the counts ``live_copies`` and ``new_copies``,
    the names of the ``changed_columns``, and ``change``: added, removed, changed or same.

    Uses a union and one aggregation instead of a join, so duplicate keys are combined map-side.
    """
    value_dtypes = dict(new_df.drop(*keys).dtypes)
    value_struct = struct(*value_dtypes)
    paired = (
        union_by_name(
            project(live_df, *keys, "line_no", live=value_struct),
            project(new_df, *keys, new=value_struct),
        )
        .groupBy(*keys)
        .agg(
            count("live").alias("live_copies"),
            count("new").alias("new_copies"),
            min_by("live", "line_no").alias("live"),
            F.max("new").alias("new"),
        )
    )
    in_both = expr("live IS NOT NULL AND new IS NOT NULL")
    changed = (
        when(in_both & ~values_match(name, dtype), name)
        for name, dtype in value_dtypes.items()
    )
    return paired.withColumn(
        "changed_columns", array_compact(array(*changed))
    ).withColumn(
        "change",
        when(isnull("live"), "added")
        .when(isnull("new"), "removed")
        .when(size("changed_columns") > 0, "changed")
        .otherwise("same"),
    )
