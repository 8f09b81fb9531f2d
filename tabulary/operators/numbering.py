"""Assign row numbers within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tabulary.operators.joins import join_null_safe
from tabulary.runtime import materialize

MAX_WINDOW_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key, sorted by ``order_by``.

    Uses a plain window if no group exceeds ``max_window_rows``. Otherwise rows are range
    partitioned, numbered per partition, and offset by the row counts of preceding partitions.
    Reads ``df`` more than once, so materialize an expensive input first.
    """
    if df.groupBy(*keys).count().filter(col("count") > max_window_rows).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("position", row_number.cast("bigint"))

    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    counts = partitioned.groupBy(*keys, "_range").count()
    offsets = counts.select(
        *keys, "_range", (running_total - col("count")).alias("_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return (
        join_null_safe(partitioned, offsets, [*keys, "_range"])
        .withColumn("position", col("_offset") + row_number)
        .drop("_range", "_offset")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies the limit map-side, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")
