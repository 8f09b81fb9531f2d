"""Distributed prefix sums for datasets too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tabulary.llm.corpus import stored


def offsets_by_block(
    df: DataFrame,
    group: Column,
    block: Column,
    order_cols: Sequence[str],
    size_col: str,
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows in the same group.

    ``block`` must be non-decreasing when sorted by ``order_cols``. One window sums within each
    block and another over the block totals, so no window partition holds all of a group's rows.
    """

    def exclusive_prefix_sum(keys: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - col(size_col)

    keys = ["_group", "_block"]
    df = df.withColumns({"_group": group, "_block": block})
    block_totals = df.groupBy(*keys).agg(F.sum(size_col).alias(size_col))
    block_offsets = block_totals.select(
        *keys, exclusive_prefix_sum(["_group"], ["_block"]).alias("_base")
    )
    return (
        df.withColumn("offset", exclusive_prefix_sum(keys, order_cols))
        .join(block_offsets, keys)
        .withColumn("offset", col("_base") + col("offset"))
        .drop(*keys, "_base")
    )


def offsets(df: DataFrame, order_cols: Sequence[str], size_col: str) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over all preceding rows. Scans ``df`` twice."""
    # Range boundaries are sampled, so materialize the partitioning before two branches read it.
    partitioned = df.repartitionByRange(*order_cols)
    ranges = stored(partitioned.withColumn("_range", spark_partition_id()))
    return offsets_by_block(ranges, lit(0), col("_range"), order_cols, size_col).drop(
        "_range"
    )
