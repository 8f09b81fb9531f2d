"""Table versioning with immutable data directories and a log of numbered manifests.

Under ``_versions/<table>``, Spark writes each change to a new subdirectory of ``data``. A manifest
in ``log`` lists the directories that make up the next version, sharing unchanged ones with the
previous version. As a result, a change costs only what it writes, DataFrames are isolated from
later commits, and a restore only adds a manifest. A single atomic rename commits a manifest under
its version number, so only one concurrent writer can succeed.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tabulary.functions import quoted
from tabulary.operators.reshape import union_by_name
from tabulary.runtime import no_rows
from tabulary.sinks.dataset import read_folders
from tabulary.storage import Storage

WRITE, ROW = "_write", "_row"

# Deletion vectors and key filters are sparse bitmaps: only non-zero 64-bit words are stored.
BITMAP_SCHEMA = "_part string, _word bigint, _bits bigint"


class WriteConflictError(Exception):
    """Another writer committed after this one read the table. Nothing was changed."""


class VersionUnavailableError(LookupError):
    """The version has expired or never existed."""


@dataclass(frozen=True)
class Version:
    """The manifest of a table version.

    ``parts`` has one entry per value of the ``partition`` column, or a single entry '' for an
    unpartitioned table. An entry's string values are directories: ``data``, and optionally
    ``vector`` (deletion vector) and ``filter`` (key filter). Its ``files`` list references data
    files reused from earlier writes. ``is_served`` is true if the table path serves a plain copy.
    """

    number: int = 0
    action: str = ""
    day: str = ""
    written_rows: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    partition: str | None = None
    is_served: bool = False
    parts: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders(self) -> set[str]:
        """Return every directory this version references, even if only for a single file."""
        parts = self.parts.values()
        part_dirs = {
            value for part in parts for value in part.values() if isinstance(value, str)
        }
        return part_dirs | {
            posixpath.dirname(file) for part in parts for file in part.get("files", ())
        }


class ExpirationResult(NamedTuple):
    """All expired version numbers, and the unreferenced directories removed or left in place."""

    versions: list[int]
    removed: list[str]
    left: list[str]


class VersionLog:
    """The commit log of the table at ``table_path``. New versions are dated ``day``.

    ``current`` is the latest version at construction time, or this instance's last commit.
    If the table has no versions, it is an empty version 0.
    """

    def __init__(self, spark: SparkSession, table_path: str, day: date):
        parent, name = posixpath.split(table_path)
        self.spark = spark
        self.address = table_path
        self.folder = f"{parent}/_versions/{name}"
        self.storage = Storage(spark, table_path)
        self._day, self._data = day, f"{self.folder}/data"
        self._is_offered = False
        self.current = self.manifest(self._newest())

    def manifest(self, number: int) -> Version:
        """Load a version's manifest, even if the version has expired."""
        if not number:
            return Version()
        return Version(**json.loads(self.storage.claimed_text(self._entry(number))))

    def get(self, number: int | None = None) -> Version:
        """Return a version that is still readable (default: current)."""
        if number is None:
            return self.current
        if not self.storage.exists(self._entry(number)) or self.has_mark(
            number, "expired"
        ):
            raise VersionUnavailableError(
                f"{self.address} has no version {number} any more, or not yet"
            )
        return self.manifest(number)

    def listing(self) -> list[dict]:
        """List every version with the date it was superseded and its status: current, kept or expired."""
        entries, replaced_on = [], None
        for number in range(self.current.number, 0, -1):
            version = self.manifest(number)
            status = "expired" if self.has_mark(number, "expired") else "kept"
            entries.append(
                {
                    "version": number,
                    "action": version.action,
                    "published_on": date.fromisoformat(version.day),
                    "replaced_on": replaced_on,
                    "written_rows": version.written_rows,
                    "status": status if replaced_on else "current",
                }
            )
            replaced_on = entries[-1]["published_on"]
        return entries[::-1]

    def read(
        self,
        version: Version,
        schema: StructType | str | None = None,
        parts: Collection[str] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read a version or some of its partitions. ``numbered`` adds each row's index in its file."""
        if not (schema or version.schema):
            raise VersionUnavailableError(
                f"Nothing has been published at {self.address}"
            )
        schema = schema or StructType.fromJson(version.schema)
        names = list(version.parts if parts is None else parts)

        def scan(selected_parts: list[str], with_row_index: bool) -> DataFrame:
            paths = self.paths(version, "data", selected_parts)
            df = no_rows(self.spark, schema)
            row_index = lit(0).cast("bigint")
            if paths:
                df = read_folders(
                    self.spark, paths, version.file_format, schema, self._data
                )
                row_index = col("_metadata.row_index")
            return (df.withColumn(ROW, row_index) if with_row_index else df).drop(WRITE)

        df = scan(
            [name for name in names if "vector" not in version.parts[name]], numbered
        )
        if not (
            parts_with_deletes := [
                name for name in names if "vector" in version.parts[name]
            ]
        ):
            return df
        vectors_df = self.bitmaps(version, "vector", parts_with_deletes)
        live_df = scan(parts_with_deletes, True).join(
            vectors_df, _is_deleted(version), "left_anti"
        )
        return df.union(live_df if numbered else live_df.drop(ROW))

    def changes(
        self,
        from_version: int,
        to_version: int | None = None,
        ignoring: Sequence[str] = (),
    ) -> DataFrame:
        """Diff two versions. ``copies`` counts the rows added (positive) or removed (negative).

        Only changed partitions are read. For files shared by both versions, only rows deleted in
        exactly one version are compared.
        """
        before = self.get(from_version)
        after = self.get(to_version)
        diff_dfs = []
        for version, other, sign in ((before, after, -1), (after, before, 1)):
            diff_dfs.append(
                self._only_in(version, other).drop(*ignoring).withColumn(ROW, lit(sign))
            )
        df = union_by_name(*diff_dfs)
        grouped = df.groupBy(*map(quoted, df.drop(ROW).columns))
        return grouped.agg(F.sum(ROW).alias("copies")).filter("copies != 0")

    def _only_in(self, version: Version, other: Version) -> DataFrame:
        """Return the rows in ``version`` but not in ``other``, compared by file and row index."""
        changed_parts = [
            name
            for name, part in version.parts.items()
            if other.parts.get(name) != part
        ]
        shared_parts = {
            name
            for name in other.parts.keys() & changed_parts
            if self.paths(version, "data", [name]) == self.paths(other, "data", [name])
        }
        df = self.read(
            version, parts=[name for name in changed_parts if name not in shared_parts]
        )
        if not (
            parts_with_deletes := sorted(
                name for name in shared_parts if "vector" in other.parts[name]
            )
        ):
            return df
        vectors_df = self.bitmaps(other, "vector", parts_with_deletes)
        indexed_df = self.read(version, parts=parts_with_deletes, numbered=True)
        return union_by_name(
            df, indexed_df.join(vectors_df, _is_deleted(version), "left_semi").drop(ROW)
        )

    def bitmaps(self, version: Version, kind: str, parts: Collection[str]) -> DataFrame:
        """Read the ``vector`` or ``filter`` bitmaps for ``parts``, where present."""
        if not (paths := self.paths(version, kind, parts)):
            return no_rows(self.spark, BITMAP_SCHEMA)
        bitmaps_df = self.spark.read.schema(BITMAP_SCHEMA).parquet(*paths)
        return bitmaps_df.filter(col("_part").isin(list(parts)))

    def paths(self, version: Version, kind: str, parts: Collection[str]) -> list[str]:
        """Return the paths of the given kind for ``parts``. ``data`` includes their ``files``."""
        relative_paths = {version.parts[name].get(kind) for name in parts} - {None}
        if kind == "data":
            relative_paths.update(
                *(version.parts[name].get("files", ()) for name in parts)
            )
        return [f"{self._data}/{path}" for path in sorted(relative_paths)]

    def data_files(self, part: dict[str, Any]) -> list[str]:
        """List all data files of a partition as relative paths, as in a manifest's ``files``."""
        names = (
            self.storage.children(f"{self._data}/{part['data']}")
            if "data" in part
            else []
        )
        written_files = (
            f"{part['data']}/{name}" for name in names if name.startswith("part-")
        )
        return [*part.get("files", ()), *written_files]

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a new data directory for the next version, removing it unless the block commits."""
        write_dir, self._is_offered = (
            self.storage.fresh_name(f"{self._data}/{WRITE}=w"),
            False,
        )
        try:
            yield write_dir
        finally:
            if not self._is_offered:
                self.storage.remove_if_own(write_dir)

    def parts_in(self, write_dir: str, partition: str | None) -> dict[str, dict]:
        """Return manifest entries for the partitions written to a directory from ``writing``."""
        name = posixpath.basename(write_dir)
        if not partition:
            return {"": {"data": name}}
        children = (child for child in self.storage.children(write_dir) if "=" in child)
        return {
            child.partition("=")[2]: {"data": f"{name}/{child}"} for child in children
        }

    def commit(self, version: Version, action: str, written_rows: int = 0) -> None:
        """Commit ``version`` as the successor of ``current``; fail if another writer committed first."""
        commit_info = {"number": self.current.number + 1, "day": self._day.isoformat()}
        version = replace(
            version, action=action, written_rows=written_rows, **commit_info
        )
        # An interrupted rename may still have succeeded, so the data must not be cleaned up.
        self._is_offered = True
        if not self.storage.claim(
            self._entry(version.number), json.dumps(asdict(version))
        ):
            self._is_offered = False
            raise WriteConflictError(
                f"{self.address}: another writer has made version {version.number}"
            )
        self.current = version

    def expire(self, cutoff_date: date) -> ExpirationResult:
        """Expire the versions superseded before ``cutoff_date``. They remain in the history.

        Versions are marked first, so an interruption leaves all other versions intact. Directories
        referenced only by expired versions are removed if this run created them. The library never
        deletes data from earlier runs: it is reported in ``left`` for storage retention to clean up.
        """
        expired_versions = []
        for entry in self.listing():
            if (
                entry["status"] == "expired"
                or (entry["replaced_on"] or date.max) < cutoff_date
            ):
                self.mark(entry["version"], "expired")
                expired_versions.append(entry["version"])
        unreferenced_dirs = set().union(
            *(self.manifest(number).folders() for number in expired_versions)
        )
        for number in set(range(1, self._newest() + 1)).difference(expired_versions):
            unreferenced_dirs -= self.manifest(number).folders()
        backup_dirs = [
            name for name in self.storage.children(self.folder) if "superseded-" in name
        ]
        paths = (
            f"{self.folder}/{d}"
            for d in (*sorted(f"data/{d}" for d in unreferenced_dirs), *backup_dirs)
        )
        result = ExpirationResult(expired_versions, [], [])
        for path in filter(self.storage.exists, paths):
            (
                result.removed if self.storage.remove_if_own(path) else result.left
            ).append(path)
        return result

    def mark(self, number: int, marker: str) -> None:
        """Write a permanent marker for a version."""
        self.storage.claim(f"{self._entry(number)}/{marker}")

    def has_mark(self, number: int, marker: str) -> bool:
        """Return whether a version has the given marker."""
        return self.storage.exists(f"{self._entry(number)}/{marker}")

    def _entry(self, number: int) -> str:
        return f"{self.folder}/log/{number:08}"

    def _newest(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a listing."""

        def is_unused(number: int) -> bool:
            return not self.storage.exists(self._entry(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )


def _is_deleted(version: Version) -> Column:
    """Build the join condition that matches a row index to a set bit in its deletion vector."""
    return expr(
        f"_part = {version.partition} AND _word = {ROW} DIV 64"
        f" AND getbit(_bits, int({ROW} % 64)) > 0"
    )
