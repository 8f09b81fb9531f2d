"""Data-skipping index for key lookups, with a min/max range and a Bloom filter per file.

Each row has a numeric clustering key (``spot``): the high half hashes the table's partition columns
and the low half hashes the row's key. Files are range-partitioned by this value. Rows of the same
partition are therefore colocated, and a partition of any size is still split into files that each
cover a small range of its keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StringType

from tabulary.functions import quoted
from tabulary.functions.text import empty_to_null
from tabulary.sinks.segments import list_segments
from tabulary.sinks.versions import Version, VersionLog

KEY_BITS = 32
_KEY_MASK = (1 << KEY_BITS) - 1

# Blocked Bloom filter: each key sets a few bits in a single word. The false positive rate is about
# 1 in 200 for a file with a million keys.
FILTER_WORDS = 1 << 18
BITS_PER_KEY = 6


def normalize_key_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Normalize ``columns`` for key comparison by converting empty strings to null."""
    is_string = {
        name: isinstance(df.schema[name].dataType, StringType) for name in columns
    }
    return [
        (empty_to_null if is_string[name] else col)(quoted(name)) for name in columns
    ]


@dataclass(frozen=True)
class KeyIndex:
    """Index for a table with optional partition columns (``parted_by``) and optional ``keys``."""

    parted_by: Sequence[str] = ()
    keys: Sequence[str] = ()

    def spot(self, df: DataFrame) -> Column:
        """Return the clustering key that determines which file a row is written to."""
        low_bits = _hash_keys(df, self.keys, seed=1).bitwiseAND(_KEY_MASK)
        return shiftleft(self._high(df), KEY_BITS) + low_bits

    def ranges(self, df: DataFrame, part_column: str) -> dict[str, dict]:
        """Return each part's row count (``rows``) and clustering key range (``low``, ``high``)."""
        clustering_key = self.spot(df)
        part_stats = (
            df.groupBy(part_column)
            .agg(count("*"), F.min(clustering_key), F.max(clustering_key))
            .collect()
        )
        # Without keys, cover the full key hash range: keys defined later could hash anywhere in it.
        widening_mask = 0 if self.keys else _KEY_MASK
        return {
            name: {
                "rows": row_count,
                "low": low & ~widening_mask,
                "high": high | widening_mask,
            }
            for name, row_count, low, high in part_stats
        }

    def filters(self, df: DataFrame, part_column: str) -> DataFrame:
        """Build each part's Bloom filter, with one row per non-zero word."""
        bit_masks = df.select(
            col(part_column).alias("_part"), *self._marks(df)
        ).repartition("_part")
        return bit_masks.groupBy("_part", "_word").agg(bit_or("_mark").alias("_bits"))

    def candidates(
        self, lookup_df: DataFrame, version_log: VersionLog, version: Version
    ) -> list[str]:
        """Return the parts that may contain a row matching ``lookup_df`` on its columns.

        Parts are first pruned by range without reading any files. Bloom filters are read only for
        the remaining parts.
        """
        lookup_columns = set(lookup_df.columns)
        has_full_key = self.keys and lookup_columns.issuperset(
            [*self.parted_by, *self.keys]
        )
        if len(version.parts) < 2 or not (
            has_full_key or self.parted_by and lookup_columns >= {*self.parted_by}
        ):
            return list(version.parts)
        if not has_full_key:
            partition_hashes = lookup_df.select(
                self._high(lookup_df).alias("_spot")
            ).distinct()
            return list_segments(
                _join_on_ranges(partition_hashes, version, KEY_BITS), "_part"
            )
        probes = lookup_df.select(
            self.spot(lookup_df).alias("_spot"), *self._marks(lookup_df)
        )
        probes = _join_on_ranges(probes, version, 0)
        if not (parts_in_range := list_segments(probes, "_part")):
            return []
        filter_words = version_log.bitmaps(version, "filter", parts_in_range)
        filter_hits = probes.join(filter_words, ["_part", "_word"]).filter(
            "_bits & _mark = _mark"
        )
        parts_without_filter = [
            name for name in parts_in_range if "filter" not in version.parts[name]
        ]
        return parts_without_filter + list_segments(filter_hits, "_part")

    def _high(self, df: DataFrame) -> Column:
        return shiftrightunsigned(_hash_keys(df, self.parted_by, seed=0), KEY_BITS + 2)

    def _marks(self, df: DataFrame) -> tuple[Column, Column]:
        """Return the Bloom filter word index (``_word``) and bit mask (``_mark``) for each key."""
        key_hash = _hash_keys(df, self.keys, seed=2)
        bit_mask = lit(0)
        for i in range(BITS_PER_KEY):
            bit_position = (
                shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            )
            bit_mask = bit_mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit_position)
            )
        return pmod(key_hash, FILTER_WORDS).alias("_word"), bit_mask.alias("_mark")


def _hash_keys(df: DataFrame, columns: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *normalize_key_columns(df, columns))


def _join_on_ranges(probes: DataFrame, version: Version, shift_bits: int) -> DataFrame:
    """Join each probe to every ``_part`` whose range contains its ``_spot``.

    Range bounds are first shifted right by ``shift_bits``. Binning turns the range join into an
    equi-join: each range uses a power-of-two bin size at least as large as itself, so it overlaps
    at most two bins, and each probe looks up its own bin at every bin size.
    """
    range_bins = []
    for name, part in version.parts.items():
        low, high = part["low"] >> shift_bits, part["high"] >> shift_bits
        bin_bits = (high - low).bit_length()
        range_bins += [
            (name, bin_bits, bin_id, low, high)
            for bin_id in {low >> bin_bits, high >> bin_bits}
        ]
    column_names = ("_part", "_grid", "_cell", "_low", "_high")
    ranges = probes.sparkSession.createDataFrame(
        pa.table(list(zip(*range_bins)), column_names)
    )
    return (
        probes.withColumn(
            "_grid", explode(lit(sorted({range_bin[1] for range_bin in range_bins})))
        )
        .withColumn("_cell", expr("shiftright(_spot, _grid)"))
        .join(ranges, ["_grid", "_cell"])
        .filter("_spot BETWEEN _low AND _high")
    )
