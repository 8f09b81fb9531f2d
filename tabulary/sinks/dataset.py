"""A plain Parquet or CSV directory at a stable path, updated only through renames.

Used for reports, dated snapshots and input tables. Spark's ``overwrite`` mode deletes before it
writes, so a failed job loses the data and a job cannot read the table it replaces. Instead, rows
are written to a staging directory. One rename marks them as pending, and further renames swap them
in and archive the superseded data. The first rename is the commit point: if a swap is interrupted,
readers use the pending directory and the next writer completes the swap. This assumes a single
writer per dataset and a file system with atomic renames.
"""

import posixpath
import uuid
from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabulary.runtime import observe_metrics
from tabulary.storage import Storage

# Standard CSV that round-trips losslessly: quotes are doubled and whitespace is not trimmed.
# An explicit line separator stops the reader from normalizing line breaks inside fields.
_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_WRITE_OPTIONS = {"csv": {**_CSV, "maxRecordsPerFile": 2_000_000}}
_READ_OPTIONS = {"csv": {**_CSV, "multiLine": True, "mode": "FAILFAST"}}


def read_folders(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType | str | None,
    base_path: str | None = None,
) -> DataFrame:
    """Read data written by ``write_folder``. Partition discovery starts at ``base_path``."""
    options = _READ_OPTIONS.get(file_format, {}) | (
        {"basePath": base_path} if base_path else {}
    )
    return spark.read.load(paths, file_format, schema, **options)


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | Sequence[str] | None = None,
) -> int:
    """Append ``rows`` to a directory and return the row count observed during the write."""
    observed_df, get_metrics = observe_metrics(rows, "count(*)")
    observed_df.write.save(
        path, file_format, "append", partition_by, **_WRITE_OPTIONS.get(file_format, {})
    )
    return get_metrics()[0]


class Dataset:
    """A dataset stored at ``path``, optionally partitioned by one column.

    A partition is the unit of replacement, and may be subpartitioned by the ``inner`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition: str | None = None,
        inner: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition = partition
        self._filed_by = [partition, *inner] if partition else None
        self._storage = Storage(spark, path)
        parent, name = posixpath.split(path)
        self._versions = f"{parent}/_versions/{name}"
        self._next_table = f"{self._versions}/next-table"
        self._next_partitions = f"{self._versions}/next-partitions"

    def for_writing(self) -> "Dataset":
        """Complete any interrupted swap, so that subsequent reads use stable paths."""
        self._swap_in()
        return self

    def exists(self) -> bool:
        """Return whether anything has been committed to this dataset."""
        return self._storage.exists(self._committed())

    def partitions(self) -> list[str]:
        """Return the committed partition values in sorted order."""
        folders = (self._committed(), self._next_partitions)
        return sorted(
            {value for folder in folders for value in self._partitions_in(folder)}
        )

    def read(self, schema: StructType | str | None) -> DataFrame:
        """Read the latest committed rows. The DataFrame is valid until they are replaced."""
        committed_df = self._load(self._committed(), schema)
        pending_partitions = [
            name
            for name in self._storage.children(self._next_partitions)
            if "=" in name
        ]
        if not pending_partitions:
            return committed_df
        columns, _, values = zip(*(name.partition("=") for name in pending_partitions))
        pending_df = self._load(self._next_partitions, committed_df.schema)
        return committed_df.filter(
            ~col(columns[0]).cast("string").isin(*values)
        ).unionByName(pending_df)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the entire dataset with ``rows`` and return the row count."""
        with self._storage.passing_folder(self._versions, "staging") as staging_dir:
            row_count = write_folder(
                rows, staging_dir, self.file_format, self._filed_by
            )
            self._commit(staging_dir, self._next_table)
        return row_count

    def replace_partitions(self, rows: DataFrame, also: Collection[str] = ()) -> None:
        """Add or overwrite the partitions present in ``rows``, leaving the others untouched.

        Partitions listed in ``also`` are overwritten even if that leaves them empty.
        """
        with self._storage.passing_folder(self._versions, "staging") as staging_dir:
            write_folder(rows, staging_dir, self.file_format, self._filed_by)
            for value in also:
                self._storage.make_folder(f"{staging_dir}/{self.partition}={value}")
            if not self.exists():
                self._commit(staging_dir, self._next_table)
            elif self._partitions_in(staging_dir):
                self._commit(staging_dir, self._next_partitions)

    def _committed(self) -> str:
        return self._next_table if self._storage.exists(self._next_table) else self.path

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self._storage.children(folder)
            if "=" in name
        ]

    def _load(self, path: str, schema: StructType | str | None) -> DataFrame:
        return read_folders(self.spark, path, self.file_format, schema)

    def _commit(self, staging_dir: str, pending_dir: str) -> None:
        self._swap_in()
        self._storage.move(staging_dir, pending_dir)
        self._swap_in()

    def _swap_in(self) -> None:
        """Move any pending table or partitions into place. Safe to retry from any point."""
        swap_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        archive_dir = f"{self._versions}/superseded-{swap_id}"
        if self._storage.exists(self._next_table):
            self._storage.swap(self._next_table, self.path, archive_dir)
        if self._storage.exists(self._next_partitions):
            folders = (self._next_partitions, self.path, archive_dir)
            for name in self._storage.children(self._next_partitions):
                if "=" in name:
                    self._storage.swap(*(f"{folder}/{name}" for folder in folders))
            self._storage.move(self._next_partitions, f"{archive_dir}/_commit")
