"""Append, upsert and delete on any typed table, at a cost proportional to the changed data.

Each change prunes files with the key index and reads only the key columns of the remaining files.
Deleted rows are recorded in a deletion vector, a bitmap of row positions, leaving the file intact.
A file is rewritten once enough of its rows are deleted, or when small files accumulate. Each change
commits a new version.
"""

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    expr,
    lit,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabulary.functions import quoted
from tabulary.functions.dates import parse_month
from tabulary.operators.joins import hashable_columns, join_skewed, with_group_totals
from tabulary.runtime import run_concurrently, materialize, materialize_observed
from tabulary.sinks.dataset import write_folder
from tabulary.sinks.key_index import KeyIndex, normalize_key_columns
from tabulary.sinks.versions import ROW, Version, VersionLog

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# A file is rewritten when more than MAX_DELETED_RATIO of its rows are deleted. Files below
# SMALL_FILE_RATIO of the target row count are compacted once there are MAX_SMALL_FILES of them.
MAX_DELETED_RATIO = 0.25
SMALL_FILE_RATIO = 0.25
MAX_SMALL_FILES = 8

_SEGMENT, _KEY = "_segment", "_key"


class LoadResult(NamedTuple):
    """A load's retained and added row counts, and the columns missing from its input."""

    kept: int
    delivered: int
    lacking: list[str]


class Table:
    """A Parquet table, identified by ``path``, that each load updates atomically.

    The first load creates the table with ``schema``, or with the input's schema if none is given.
    Plain Parquet files at ``path`` are imported as its initial rows. Later input is cast to this
    schema: missing columns become null and extra columns are dropped. Read the table with ``rows``,
    since no copy is served at ``path``.

    Files contain about ``file_rows`` rows and are indexed by ``keys``, which default to the first
    upsert's keys. Rows are clustered by ``parted_by``; use only key columns there, or upserts have
    to scan the keys of every file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        parted_by: Sequence[str] = (),
        keys: Sequence[str] = (),
        file_rows: int = ROWS_PER_FILE,
        day: date | None = None,
    ):
        self.versions = VersionLog(spark, path, day or date.today())
        self._spark, self._file_rows = spark, file_rows
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._index = KeyIndex(parted_by, keys)
        if (current := self.versions.current).number:
            self._schema = StructType.fromJson(current.schema)[:-1]
            self._index = KeyIndex(
                current.notes["parted_by"], current.notes["keys"] or keys
            )
        elif self.versions.storage.children(path):
            self.create(spark.read.parquet(path).drop(_SEGMENT))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.current.number)

    def count(self) -> int:
        """Return the current row count from the manifest."""
        return sum(map(_count_live_rows, self.versions.current.parts.values()))

    def rows(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest). The DataFrame is valid until that version expires."""
        return self._read(self.versions.get(version)).drop(_SEGMENT)

    def changes(self, since: int) -> DataFrame:
        """Return the rows added or removed since a version, with a signed count in ``copies``."""
        return self.versions.changes(since, ignoring=[_SEGMENT])

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows matching ``lookup_df`` on all of its columns, scanning only candidate files."""
        return self._matches(lookup_df)[0].drop(_SEGMENT, ROW)

    def append_months(
        self,
        df: DataFrame,
        date_column: str,
        group_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> LoadResult:
        """Append rows whose calendar month is not yet in the table for their ``group_by`` group.

        Null dates count as a separate month. If ``df`` contains several batches, identified and
        ordered by the ``order_by`` columns, each month comes from the first batch that contains it.
        """
        new_df, missing_columns = self._conformed(df, order_by)
        date_expr = col(quoted(date_column))
        group_columns = list(map(quoted, group_by))
        is_string = isinstance(new_df.schema[date_column].dataType, StringType)
        month = (
            parse_month(date_expr)
            if is_string
            else trunc(date_expr.cast("date"), "month")
        )
        key = _build_key_struct([*map(col, group_columns), month])
        existing_df = self._read(
            self.versions.current, self._candidates(new_df.select(group_columns))
        )
        new_df = _select_delivery_per_key(new_df.withColumn(_KEY, key), F.min)
        existing_months_df = existing_df.select(key.alias(_KEY)).distinct()
        new_df = join_skewed(
            new_df, existing_months_df, [_KEY], hashable_columns(new_df), "left_anti"
        )
        return LoadResult(*self._commit("append", new_df.drop(_KEY)), missing_columns)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> LoadResult:
        """Upsert ``df``, replacing all existing rows with matching keys. Null matches null and ''.

        Whole rows are replaced, and duplicate keys within a batch are preserved. If ``df`` contains
        several batches, identified and ordered by ``order_by``, each key comes from its latest batch.
        """
        self._index = replace(self._index, keys=self._index.keys or keys)
        new_df, missing_columns = self._conformed(df, order_by)
        new_df = _select_delivery_per_key(
            new_df.withColumn(
                _KEY, _build_key_struct(normalize_key_columns(new_df, keys))
            ),
            F.max,
        )
        key_columns = list(map(quoted, keys))
        return LoadResult(
            *self._commit(
                "upsert",
                new_df.drop(_KEY),
                lambda batch_df: batch_df.select(key_columns),
            ),
            missing_columns,
        )

    def change(
        self,
        add: DataFrame | None = None,
        remove: DataFrame | None = None,
        action: str = "change",
    ) -> LoadResult:
        """Delete existing rows that match ``remove`` on all of its columns, and append ``add``."""
        new_df, missing_columns = (
            (None, []) if add is None else self._conformed(add, ())
        )
        return LoadResult(
            *self._commit(action, new_df, lambda _: remove), missing_columns
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, which may be empty. Do nothing if the table exists."""
        if not self.exists():
            self.change(df, action="create")

    def compact(self) -> None:
        """Rewrite the table into full-size, non-overlapping files, purging deleted rows."""
        self._commit("compact", None, choose=list)

    def _commit(
        self,
        action: str,
        new_df: DataFrame | None,
        get_deletes: Callable[[DataFrame], DataFrame | None] = lambda new_df: None,
        choose: Callable[[dict], list[str]] | None = None,
    ) -> tuple[int, int]:
        """Delete rows matching ``get_deletes(new_df)``, append ``new_df`` and rewrite selected files.

        Return the retained and added row counts. No version is committed if nothing changes.
        """
        current, added_count = self.versions.current, 0
        if new_df is not None:
            new_df, (added_count,) = materialize_observed(new_df, "count(*)")
        with self.versions.writing() as write_dir:
            version = replace(
                current,
                parts=current.parts | self._mark_dead(get_deletes(new_df), write_dir),
            )
            parts = {
                name: part
                for name, part in version.parts.items()
                if _count_live_rows(part)
            }
            has_changed = added_count or version.parts != current.parts
            files_to_rewrite = (
                choose(parts) if choose else self._worn(parts) if has_changed else []
            )
            if row_count := added_count + sum(
                _count_live_rows(parts.pop(name)) for name in files_to_rewrite
            ):
                df = self._read(version, files_to_rewrite).drop(_SEGMENT)
                df = materialize(df) if files_to_rewrite else df
                parts |= self._write(
                    df if new_df is None else df.union(new_df), row_count, write_dir
                )
            if parts != current.parts or action == "create":
                schema = self._stored_schema().jsonValue()
                version = Version(
                    schema=schema, partition=_SEGMENT, notes=asdict(self._index)
                )
                self.versions.commit(replace(version, parts=parts), action, row_count)
        return self.count() - added_count, added_count

    def _mark_dead(
        self, deletes_df: DataFrame | None, write_dir: str
    ) -> dict[str, dict]:
        """Write deletion vectors for the affected files and return their updated manifest entries."""
        if deletes_df is None or not self.count():
            return {}
        current, (matched_df, files) = self.versions.current, self._matches(deletes_df)
        if not files:
            return {}
        bits_df = matched_df.selectExpr(
            _SEGMENT, f"{ROW} DIV 64", f"shiftleft(1L, int({ROW} % 64))"
        )
        vectors_df = (
            self.versions.bitmaps(current, "vector", files)
            .union(bits_df)
            .groupBy("_part", "_word")
        )
        vectors_df = vectors_df.agg(bit_or("_bits").alias("_bits"))
        vectors_df.write.parquet(f"{write_dir}/vectors")
        stored_df = self._spark.read.schema(vectors_df.schema).parquet(
            f"{write_dir}/vectors"
        )
        vector_path = f"{posixpath.basename(write_dir)}/vectors"
        return {
            name: current.parts[name] | {"dead": deleted_count, "vector": vector_path}
            for name, deleted_count in stored_df.groupBy("_part")
            .agg(F.sum(bit_count("_bits")))
            .collect()
            if deleted_count > current.parts[name].get("dead", 0)
        }

    def _worn(self, parts: dict[str, dict]) -> list[str]:
        """Return the files that need compaction."""
        live_counts = {name: _count_live_rows(part) for name, part in parts.items()}
        small_files = [
            name
            for name in parts
            if live_counts[name] < SMALL_FILE_RATIO * self._file_rows
        ]
        delete_heavy_files = [
            name
            for name in parts
            if live_counts[name] < (1 - MAX_DELETED_RATIO) * parts[name]["rows"]
        ]
        return sorted(
            {
                *delete_heavy_files,
                *(small_files if len(small_files) >= MAX_SMALL_FILES else ()),
            }
        )

    def _write(self, df: DataFrame, row_count: int, write_dir: str) -> dict[str, dict]:
        """Write range-partitioned files and their key filters, and return their manifest entries."""
        # The row hash allows a key with more rows than fit in one file to be split across ranges.
        range_columns = self._index.spot(df), xxhash64(*hashable_columns(df))
        num_files = -(-row_count // self._file_rows)
        partitioned_df = (
            df.repartitionByRange(num_files, *range_columns)
            if num_files > 1
            else df.coalesce(1)
        )
        segment = concat_ws(
            "-", lit(f"v{self.versions.current.number}"), spark_partition_id()
        )
        write_folder(
            partitioned_df.withColumn(_SEGMENT, segment), write_dir, "parquet", _SEGMENT
        )
        parts = self.versions.parts_in(write_dir, _SEGMENT)
        written_df = self._read(Version(partition=_SEGMENT, parts=parts))

        def write_filters() -> None:
            filters_df = self._index.filters(written_df, _SEGMENT).withColumn(
                "of", col("_part")
            )
            filters_df.write.parquet(f"{write_dir}/filters", partitionBy="of")
            for name, part in parts.items():
                part["filter"] = f"{posixpath.basename(write_dir)}/filters/of={name}"

        filter_tasks = [write_filters] if self._index.keys else []
        file_stats, *_ = run_concurrently(
            self._spark,
            partial(self._index.ranges, written_df, _SEGMENT),
            *filter_tasks,
        )
        return {name: part | file_stats[name] for name, part in parts.items()}

    def _matches(self, lookup_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the matching rows with their row indexes, and the candidate files scanned."""
        key_columns = lookup_df.columns
        lookup_df = lookup_df.select(
            [col(quoted(c)).cast(self._schema[c].dataType) for c in key_columns]
        )
        files = self._candidates(lookup_df)
        key = _build_key_struct(normalize_key_columns(lookup_df, key_columns))
        existing_df = self._read(
            self.versions.current, files, numbered=True
        ).withColumn(_KEY, key)
        keys_df = lookup_df.select(key.alias(_KEY)).distinct()
        if not (self._index.keys and set(key_columns).issuperset(self._index.keys)):
            return (
                join_skewed(existing_df, keys_df, [_KEY], [ROW], "left_semi").drop(
                    _KEY
                ),
                files,
            )
        # Full keys are nearly unique, so avoid replicating them for every salt. The hash speeds up
        # the sort and gives both sides a shuffle that adaptive query execution can split.
        join_condition = expr(
            f"xxhash64({_KEY}) = xxhash64(_wanted) AND {_KEY} = _wanted"
        )
        return (
            existing_df.join(keys_df.toDF("_wanted"), join_condition, "left_semi").drop(
                _KEY
            ),
            files,
        )

    def _candidates(self, lookup_df: DataFrame) -> list[str]:
        return self._index.candidates(lookup_df, self.versions, self.versions.current)

    def _read(
        self,
        version: Version,
        files: Sequence[str] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        return self.versions.read(version, self._stored_schema(), files, numbered)

    def _stored_schema(self) -> StructType:
        return StructType([*self._schema, StructField(_SEGMENT, StringType())])

    def _conformed(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return ``df`` cast to the table schema (plus ``_delivery`` if ordered) and its missing columns."""
        self._schema = self._schema or df.schema.toNullable()
        if missing_columns := [
            name for name in self._schema.names if name not in df.columns
        ]:
            log.warning(
                "%s: the new rows lack %s",
                self.versions.address,
                ", ".join(missing_columns),
            )
        df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        columns = [
            col(quoted(field.name)).cast(field.dataType) for field in self._schema
        ]
        batch_columns = (
            [struct(*map(quoted, order_by)).alias("_delivery")] if order_by else []
        )
        return df.select(*columns, *batch_columns), missing_columns


def _count_live_rows(part: dict) -> int:
    return part["rows"] - part.get("dead", 0)


def _select_delivery_per_key(
    df: DataFrame, choose: Callable[[str], Column]
) -> DataFrame:
    """For each key, keep the rows of the batch selected by the aggregate function ``choose``."""
    if "_delivery" not in df.columns:
        return df
    selected_batch = choose("_delivery").alias("_chosen")
    annotated_df = with_group_totals(df, [_KEY], hashable_columns(df), selected_batch)
    return annotated_df.filter("_delivery = _chosen").drop("_delivery", "_chosen")


def _build_key_struct(columns: Sequence[Column]) -> Column:
    return struct(*(column.alias(f"part{i}") for i, column in enumerate(columns)))
