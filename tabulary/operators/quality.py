"""Data quality checks. Results are returned as rows so a failing office does not block others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    collect_set,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
    make_ym_interval,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tabulary.functions import ColumnOrName


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Nulls compare as equal."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def find_period_gaps(periods: ColumnOrName, months: Column, start: Column) -> Column:
    """Return the periods missing from an array between ``start`` and its latest period.

    Periods are represented by their first day and are ``months`` apart. A null ``start`` defaults
    to the earliest period in the array. Returns null if the range is empty.
    """
    first = coalesce(start, array_min(periods))
    latest = array_max(periods)
    expected = when(
        first <= latest, sequence(first, latest, make_ym_interval(months=months))
    )
    return array_except(expected, periods)


def find_missing_periods(
    df: DataFrame, keys: Sequence[str], months: Column, start: Column
) -> DataFrame:
    """Return one row per missing ``period`` in each series.

    ``months`` and ``start`` may depend on ``keys``. A series with only null periods produces one
    row with a null period.
    """
    # The size of the collected set is bounded by the date range, regardless of row count.
    series = df.groupBy(*keys).agg(collect_set("period").alias("seen"))
    missing = explode_outer(find_period_gaps("seen", months, start)).alias("period")
    gaps = series.select(*keys, "seen", missing)
    return gaps.filter("period IS NOT NULL OR size(seen) = 0").drop("seen")


def compare_duplicate_files(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``same`` for each group of duplicate files: whether all contain identical rows.

    Each row must be unique within its file, omit file identifiers, and carry the group's file
    count in ``copies``. The files then match if every distinct row occurs that many times.
    """
    row_counts = df.groupBy(*df.columns).count()
    return row_counts.groupBy(*keys).agg(expr("every(count = copies) AS same"))


def compute_fingerprints(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` and a 128-bit ``fingerprint`` of the multiset of rows per ``key``.

    Row hashes are summed, which is order-independent and allows map-side aggregation. Each hash is
    split into 32-bit halves so the sums do not overflow.
    """
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_inputs = [*columns, *map(isnull, columns)]
    hash_parts = []
    for seed in (1, 2):
        hashed = xxhash64(lit(seed), *hash_inputs)
        hash_parts += [shiftright(hashed, 32), hashed.bitwiseAND(0xFFFFFFFF)]
    return df.groupBy(key).agg(
        count("*").alias("row_count"),
        array(*map(F.sum, hash_parts)).alias("fingerprint"),
    )
