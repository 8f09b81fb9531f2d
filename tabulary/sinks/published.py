"""A versioned table whose latest version is also served as a plain directory at a stable path.

The library reads versions through their manifests, which gives its readers atomic commits and
snapshot isolation. The serving path is for external readers. It is updated by renames after every
commit, and if that is interrupted, the next writer completes the sync. Its files are hard links
where the file system supports them; otherwise Spark copies the changed partitions.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays
from pyspark.sql.types import StructType

from tabulary.operators.joins import join_null_safe
from tabulary.runtime import materialize_observed
from tabulary.sinks.dataset import Dataset, write_folder
from tabulary.sinks.versions import Version, VersionLog

COMPACT = "compact"

_ROW_POSITION = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"


class TableShrinkError(Exception):
    """A write was staged but not published because it would reduce the table's row count."""


class RetainedData(NamedTuple):
    """Data left in partitions after a delete: ``rows`` to rewrite and ``spared`` files to reuse."""

    rows: DataFrame
    spared: dict[str, list[str]]


class PublishedTable:
    """A snapshot of the table at ``path``, taken at construction, plus this instance's commits.

    The table may be partitioned by one column, in which case writes replace whole partitions or
    individual files. A write raises ``WriteConflictError`` if another writer has committed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: date,
        file_format: str = "parquet",
        partition: str | None = None,
    ):
        self.spark, self.path = spark, path
        self.file_format = file_format
        self.partition = partition
        self.versions = VersionLog(spark, path, day)
        self._storage = self.versions.storage

    def for_writing(self) -> "PublishedTable":
        """Sync the serving path, importing any unversioned data there as the first version."""
        if self._is_plain():
            self.replace(self.read(), "adopt")
        # An interrupted swap of the whole directory may have left the serving path missing.
        self._serve(
            bool(self.versions.current.partition) and self._storage.exists(self.path)
        )
        return self

    def exists(self) -> bool:
        """Return whether anything has been published at this path."""
        return bool(self.versions.current.number) or self._is_plain()

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions."""
        return sorted(self.versions.current.parts)

    def read(
        self, schema: StructType | str | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a version (default: latest). The DataFrame is valid until that version expires."""
        if version is None and self._is_plain():
            return Dataset(self.spark, self.path, self.file_format).read(schema)
        return self.versions.read(self.versions.get(version), schema)

    def added_since(
        self, version: int, ignoring: Collection[str] = ()
    ) -> list[str] | None:
        """Return the partitions added since ``version``, or None if any of its partitions changed.

        Compacting that version's partitions with each other does not count as a change.
        """
        previous, current_parts = (
            self.versions.manifest(version),
            self.versions.current.parts,
        )
        base_parts = previous.parts
        for number in range(version + 1, self.versions.current.number + 1):
            manifest = self.versions.manifest(number)
            for name, sources in (
                manifest.notes.items() if manifest.action == COMPACT else ()
            ):
                if all(
                    base_parts.get(source) == previous.parts[source]
                    for source in sources
                ):
                    other_parts = {
                        key: base_parts[key] for key in base_parts.keys() - set(sources)
                    }
                    base_parts = other_parts | {name: manifest.parts[name]}
            previous = manifest
        if any(
            current_parts.get(name) != part
            for name, part in base_parts.items()
            if name not in ignoring
        ):
            return None
        return sorted(current_parts.keys() - base_parts.keys())

    def size_of(self, partition: str) -> int:
        """Return the total size of a partition's files in bytes."""
        paths = self.versions.paths(self.versions.current, "data", [partition])
        return sum(map(self._storage.size, paths))

    def replace(self, rows: DataFrame, action: str = "publish", **notes: int) -> None:
        """Overwrite the table with ``rows``, recording ``notes`` in the version's manifest."""
        with self.versions.writing() as write_dir:
            staged = replace(self._staged(rows, write_dir), notes=notes)
            self.versions.commit(staged, action, staged.written_rows)
        self._serve()

    def replace_unless_empty(
        self, rows: DataFrame, carry_over: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the table unless ``rows`` is empty, and return the rows as written.

        If the table exists, ``carry_over`` receives the staged rows and returns additional rows to
        publish with them. This lets it depend on ``rows`` without recomputing them.
        """
        with self.versions.writing() as write_dir:
            staged = self._staged(rows, write_dir)
            if not (row_count := staged.written_rows):
                return rows.limit(0)
            staged_df = self.versions.read(staged)
            if self.exists():
                with self._storage.passing_folder(
                    self.versions.folder, "staging"
                ) as staging_dir:
                    row_count += write_folder(
                        carry_over(staged_df), staging_dir, self.file_format
                    )
                    for name in self._storage.children(staging_dir):
                        if name.startswith("part-"):
                            self._storage.move(
                                f"{staging_dir}/{name}", f"{write_dir}/{name}"
                            )
            self.versions.commit(staged, "publish", row_count)
        self._serve()
        return staged_df

    def without(
        self, deletes_df: DataFrame, schema: StructType | str | None = None
    ) -> RetainedData:
        """Plan the deletion of rows that match ``deletes_df`` on all of its columns.

        These must include the partition column. Files with no matches are not rewritten, so a
        small change stays cheap regardless of partition size. Only file names are collected to the
        driver.
        """
        current = self.versions.current
        keys = deletes_df.columns
        deletes_df, (partitions,) = materialize_observed(
            deletes_df, f"collect_set({self.partition})"
        )
        files = {
            name: self.versions.data_files(current.parts[name]) for name in partitions
        }
        affected_files = {
            (name, basename(file)) for name in partitions for file in files[name]
        }
        if len(affected_files) > len(partitions):
            file_keys_df = self.versions.read(current, schema, partitions).select(
                *keys, "_metadata.file_name"
            )
            matched_df = join_null_safe(file_keys_df, deletes_df, keys, "left_semi")
            affected_files = set(
                matched_df.select(self.partition, "file_name").distinct().collect()
            )
        untouched_files, parts = {}, {}
        for name, paths in files.items():
            untouched_files[name] = [
                file for file in paths if (name, basename(file)) not in affected_files
            ]
            parts[name] = {
                "files": [
                    file for file in paths if (name, basename(file)) in affected_files
                ]
            }
        affected_df = self.versions.read(replace(current, parts=parts), schema)
        return RetainedData(
            join_null_safe(affected_df, deletes_df, keys, "left_anti"), untouched_files
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        also: Collection[str] = (),
        may_shrink: bool = True,
        companions: Collection[str] = (),
        action: str = "load",
        spared: Mapping[str, list[str]] | None = None,
    ) -> None:
        """Add or overwrite the partitions present in ``rows``, leaving the others untouched.

        Partitions in ``also`` are overwritten even if that leaves them empty. Partitions in
        ``companions`` are only committed if another partition changes or the table is new.
        An overwritten partition retains its ``spared`` files alongside its new rows.
        """
        current = self.versions.current
        with self.versions.writing() as write_dir:
            staged = self._staged(rows, write_dir)
            changed = {*staged.parts, *also}.difference(companions)
            if current.number and not changed:
                return
            if not may_shrink and (overwritten := changed.intersection(current.parts)):
                lost_count = (
                    self.versions.read(current, parts=overwritten).count()
                    - staged.written_rows
                )
                if lost_count > 0:
                    raise TableShrinkError(f"{self.path} would lose {lost_count} rows")
            retained_parts = {
                name: current.parts[name] for name in current.parts.keys() - set(also)
            }
            patched_parts = {
                name: staged.parts.get(name, {}) | {"files": files}
                for name, files in (spared or {}).items()
                if files
            }
            merged = replace(
                staged, parts=retained_parts | staged.parts | patched_parts
            )
            self.versions.commit(merged, action, staged.written_rows)
        self._serve(by_partition=True)

    def merge_partitions(
        self, plan: Mapping[str, list[str]], order_by: Sequence[str] = ()
    ) -> None:
        """Compact each list of source partitions into one single-file partition sorted by ``order_by``.

        Each list is processed by a single task, so its partitions must be small.
        """
        current = self.versions.current
        key = self.partition
        targets = {source: name for name, sources in plan.items() for source in sources}
        target_map = map_from_arrays(lit(list(targets)), lit(list(targets.values())))
        df = self.versions.read(current, parts=targets).withColumn(
            key, target_map[col(key)]
        )
        with self.versions.writing() as write_dir:
            staged = self._staged(
                df.repartition(key).sortWithinPartitions(key, *order_by), write_dir
            )
            retained_parts = {
                name: part
                for name, part in current.parts.items()
                if name not in targets
            }
            merged = replace(
                current, parts=retained_parts | staged.parts, notes=dict(plan)
            )
            self.versions.commit(merged, COMPACT, staged.written_rows)
        self._serve(by_partition=True)

    def restore(self, version: int, action: str = "restore") -> None:
        """Republish a retained version as a new one, without reading or modifying its files."""
        self.versions.commit(self.versions.get(version), action)
        self._serve()

    def _is_plain(self) -> bool:
        return not self.versions.current.number and self._storage.exists(self.path)

    def _staged(self, rows: DataFrame, write_dir: str) -> Version:
        row_count = write_folder(rows, write_dir, self.file_format, self.partition)
        return Version(
            written_rows=row_count,
            file_format=self.file_format,
            schema=rows.schema.jsonValue(),
            partition=self.partition,
            is_served=True,
            parts=self.versions.parts_in(write_dir, self.partition),
        )

    def _serve(self, by_partition: bool = False) -> None:
        """Sync the serving path to the current version. Safe to retry after any interruption."""
        versions = self.versions
        current = self.versions.current
        if not current.is_served or versions.has_mark(current.number, "served"):
            return
        previous = versions.manifest(current.number - 1)
        partitions = current.parts.keys() | previous.parts.keys()
        changed = {
            name
            for name in partitions
            if current.parts.get(name) != previous.parts.get(name)
        }
        is_previous_served = versions.has_mark(previous.number, "served")
        is_full_sync = not (by_partition and is_previous_served)
        parts_to_sync = partitions if is_full_sync else changed
        subdirs = (
            [""]
            if is_full_sync
            else [f"/{current.partition}={name}" for name in sorted(changed)]
        )
        superseded_paths = versions.paths(
            previous, "data", parts_to_sync & previous.parts.keys()
        )
        # This run owns the superseded copies only if it also wrote the original files.
        is_owned = is_previous_served and all(
            map(self._storage.is_own, superseded_paths)
        )
        backup_dir = self._storage.fresh_name(
            f"{versions.folder}/superseded-", is_owned
        )
        with self._storage.passing_folder(versions.folder, "staging") as staging_dir:
            self._copy(current, parts_to_sync & current.parts.keys(), staging_dir)
            for subdir in subdirs:
                self._storage.swap(
                    staging_dir + subdir, self.path + subdir, backup_dir + subdir
                )
        versions.mark(current.number, "served")

    def _copy(self, version: Version, parts: Collection[str], target_dir: str) -> None:
        def try_hard_link(name: str) -> bool:
            subdir = f"/{version.partition}={name}" if version.partition else ""
            sources = self.versions.paths(version, "data", [name])
            return all(
                self._storage.link(source, target_dir + subdir) for source in sources
            )

        if unlinked := [name for name in parts if not try_hard_link(name)]:
            df = self.versions.read(version, parts=unlinked)
            if not version.partition:
                df = (
                    df.withColumn("_order", expr(_ROW_POSITION))
                    .sort("_order")
                    .drop("_order")
                )
            write_folder(df, target_dir, version.file_format, version.partition)
