"""Segmented tables, where each partition (segment) stores one bucket of a load's rows."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, spark_partition_id

from tabulary.functions import ColumnOrName
from tabulary.operators.joins import estimated_bytes, hashable_columns, join_skewed
from tabulary.runtime import materialize, no_rows
from tabulary.sinks.dataset import Dataset

LOAD_PREFIX = "load-"

BUCKET_BYTES = 256 * 1024 * 1024
FEWEST_BUCKETS, MOST_BUCKETS = 4, 1024

# Compact small segments up to MERGED_BYTES once that would eliminate more than SPARE_SEGMENTS.
MERGED_BYTES = 32 * 1024 * 1024
SPARE_SEGMENTS = 64

_LOAD_SEGMENT_PATTERN = re.compile("(.+-)[0-9]{6,}-")


class SegmentedTable:
    """A plain Parquet directory, for tables that any batch or streaming reader must be able to read.

    Each change appends segments and rewrites only those with deleted rows. Tasks are assigned to
    segments round-robin, which balances their sizes even when the data is skewed by office and
    preserves row locality. ``filed_by`` lists subpartition columns for partition pruning.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, filed_by: Sequence[str] = ()
    ):
        self._dataset = Dataset(
            spark, path, partition="_segment", inner=filed_by
        ).for_writing()
        self._empty = no_rows(spark, f"{schema}, _segment string")

    def rows(self) -> DataFrame:
        """Return the table's current rows."""
        return self._held().drop("_segment")

    def change(
        self, add: DataFrame | None = None, remove: DataFrame | None = None
    ) -> None:
        """Delete existing rows that match ``remove`` on all of its columns, and append ``add``."""
        output_df, affected_segments = self._empty, []
        if add is not None:
            columns = [
                col(name).cast(dtype)
                for name, dtype in output_df.drop("_segment").dtypes
            ]
            add = materialize(add.select(columns))
            prefix = lit(get_next_segment_prefix(self._dataset))
            bucket = compute_bucket([], add, spark_partition_id().cast("bigint"))
            output_df = add.withColumn("_segment", concat_ws("-", prefix, bucket))
        if remove is not None and self._dataset.partitions():
            existing_df = self._held()
            deleted_df = join_skewed(
                existing_df, remove, remove.columns, ["_segment"], "left_semi"
            )
            affected_segments = list_segments(deleted_df, "_segment")
            affected_df = existing_df.filter(col("_segment").isin(affected_segments))
            retained_df = join_skewed(
                affected_df,
                remove,
                remove.columns,
                hashable_columns(existing_df),
                "left_anti",
            )
            output_df = output_df.unionByName(retained_df)
        self._dataset.replace_partitions(output_df, also=affected_segments)

    def _held(self) -> DataFrame:
        if not self._dataset.exists():
            return self._empty
        return self._dataset.read(self._empty.schema).select(self._empty.columns)


def compute_bucket(
    keys: Sequence[ColumnOrName], table: DataFrame, offset: Column | int = 0
) -> Column:
    """Return the hash bucket of ``keys`` shifted by ``offset``, with the bucket count sized to ``table``.

    The bucket count may vary between loads, since segments are located by their contents.
    """
    num_buckets = min(
        max(estimated_bytes(table) // BUCKET_BYTES, FEWEST_BUCKETS), MOST_BUCKETS
    )
    return pmod(F.hash(lit(0), *keys) + offset, num_buckets)


def get_next_segment_prefix(dataset: Dataset, kind: str = LOAD_PREFIX) -> str:
    """Return the segment name prefix for the next load."""
    matches = (re.match(f"{kind}([0-9]+)", name) for name in dataset.partitions())
    return (
        f"{kind}{max((int(match[1]) for match in matches if match), default=0) + 1:06}"
    )


def plan_compaction(
    segments: Iterable[str], get_size: Callable[[str], int]
) -> dict[str, list[str]]:
    """Group small segments of the same kind for compaction; return no groups if the gain is small.

    Each group is named after its last segment, so later loads still get higher numbers.
    """
    kinds = {
        name: match[1]
        for name in sorted(segments)
        if (match := _LOAD_SEGMENT_PATTERN.match(name))
    }
    if len(kinds) <= SPARE_SEGMENTS:
        return {}
    groups, remaining_bytes = [], 0
    for name, kind in kinds.items():
        if (size := get_size(name)) > MERGED_BYTES // 2:
            continue
        if not groups or size > remaining_bytes or kind != kinds[groups[-1][0]]:
            groups.append([])
            remaining_bytes = MERGED_BYTES
        groups[-1].append(name)
        remaining_bytes -= size
    should_compact = sum(map(len, groups)) - len(groups) > SPARE_SEGMENTS
    return {group[-1]: group for group in groups if should_compact and len(group) > 1}


def list_segments(rows: DataFrame, column: str) -> list[str]:
    """Collect the distinct segments in ``rows``. The table's partition count bounds the result."""
    return [row[0] for row in rows.select(column).distinct().collect()]
