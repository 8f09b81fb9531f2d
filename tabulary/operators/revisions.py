"""Deduplicate overlapping releases.

There are three strategies, and they are not interchangeable: keep one whole row per key
(``deduplicate_keep_last``), keep all rows of the latest release (``keep_latest_release``), or take
each value from the best-ranked row where it is non-null (``first_by``, ``last_by``). All three
aggregate map-side before the shuffle, so heavily duplicated keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, max_by, min_by, struct, when

from tabulary.functions import ColumnOrName
from tabulary.operators.joins import join_null_safe

# The latest file has the greatest name, with file ID as the tiebreaker. Arrival time is ignored.
FILE_ORDER = ("name", "file_id")


def first_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the first non-null value, sorted by ``order_by``."""
    return min_by(value, _rank_if_present(value, order_by))


def last_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the last non-null value, sorted by ``order_by``."""
    return max_by(value, _rank_if_present(value, order_by))


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep exactly one row per key, the last by ``order_by``. Null keys also form groups."""
    value_columns = [column for column in df.columns if column not in keys]
    last_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_winner.*")


def keep_latest_release(
    df: DataFrame, keys: Sequence[str], release_cols: Sequence[str]
) -> DataFrame:
    """Keep all rows of each key's latest release. A null release is kept only if there is no other.

    Reads ``df`` twice, so materialize an expensive input first.
    """
    latest = deduplicate_keep_last(df.select(*keys, *release_cols), keys, release_cols)
    return join_null_safe(df, latest, [*keys, *release_cols], "left_semi")


def _rank_if_present(value: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    # Avoid a struct for a single sort column: Spark can only hash-aggregate fixed-width buffers.
    sort_key = coalesce(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return when(isnotnull(value), sort_key)
