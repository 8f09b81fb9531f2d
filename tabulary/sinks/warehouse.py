"""Output locations for a run's published tables, snapshots and reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import DateType, StructField, StructType

from tabulary.operators.joins import join_skewed
from tabulary.runtime import scratch_path
from tabulary.sinks.dataset import Dataset
from tabulary.sinks.published import PublishedTable
from tabulary.sinks.table import Table
from tabulary.sinks.versions import ExpirationResult
from tabulary.storage import Storage

log = logging.getLogger(__name__)

# Trial runs use a fixed date so that their results are comparable across days.
TRIAL_RUN_DATE = date(2025, 7, 1)


@dataclass
class Warehouse:
    """An output directory on shared storage, scoped to one run date.

    Jobs stamp their rows with ``run_date`` and never read the system clock. ``errors`` holds the
    number of findings in each report that this run logged at error level or above.
    """

    spark: SparkSession
    root: str
    run_date: date
    errors: dict[str, int] = field(default_factory=dict)

    @classmethod
    def trial(cls, spark: SparkSession, run_date: date = TRIAL_RUN_DATE) -> "Warehouse":
        """Create an empty warehouse, deleted on application exit, for jobs run without one."""
        return cls(spark, scratch_path(spark), run_date)

    def table(
        self, name: str, file_format: str = "parquet", partition: str | None = None
    ) -> PublishedTable:
        """Open the table ``published/<name>`` for writing."""
        path = self._address(name)
        return PublishedTable(
            self.spark, path, self.run_date, file_format, partition
        ).for_writing()

    def keyed_table(
        self, name: str, schema: StructType | str, **index: Sequence[str]
    ) -> Table:
        """Open the table ``published/<name>`` for row-level updates."""
        return Table(
            self.spark, self._address(name), schema, day=self.run_date, **index
        )

    def reader(self, name: str) -> PublishedTable:
        """Open a published table and its versions for reading.

        Reads have no side effects, even after an interrupted run.
        """
        return PublishedTable(self.spark, self._address(name), self.run_date)

    def committed_tables(self) -> dict[str, PublishedTable]:
        """Return a ``reader`` for each table published so far, keyed by table name."""
        storage = Storage(self.spark, self.root)
        folder = f"{self.root}/published"
        names = {*storage.children(folder), *storage.children(f"{folder}/_versions")}
        tables = {name: self.reader(name) for name in sorted(names - {"_versions"})}
        return {name: table for name, table in tables.items() if table.exists()}

    def publish(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the published rows of each office in ``df`` and read back this run's rows.

        Offices without new rows keep their existing ones, so a missing source never empties a
        dashboard. Nothing is written if ``df`` is empty. ``order`` sorts each office's rows across
        the output files.
        """
        table = self.table(name, file_format)

        def sort_rows(rows: DataFrame) -> DataFrame:
            return (
                rows.orderBy("office_id", *map(asc_nulls_last, order))
                if order
                else rows
            )

        def get_retained_rows(new_df: DataFrame) -> DataFrame:
            existing = table.read(df.schema)
            offices = new_df.select("office_id").distinct()
            return sort_rows(
                join_skewed(
                    existing, offices, ["office_id"], existing.columns, "left_anti"
                )
            )

        return table.replace_unless_empty(sort_rows(df), carry_over=get_retained_rows)

    def snapshot(self, name: str, df: DataFrame, file_format: str = "csv") -> DataFrame:
        """Write and return the run date's snapshot. A rerun overwrites only that partition."""
        path = f"{self._snapshots(name, file_format)}/run_date={self.run_date}"
        dataset = Dataset(self.spark, path, file_format)
        dataset.replace(df)
        return dataset.read(df.schema)

    def snapshots(
        self, name: str, schema: StructType, file_format: str = "csv"
    ) -> DataFrame:
        """Read all snapshots, including the ``run_date`` partition column."""
        full_schema = StructType([*schema, StructField("run_date", DateType())])
        dataset = Dataset(self.spark, self._snapshots(name, file_format), file_format)
        return (
            dataset.read(full_schema)
            if dataset.exists()
            else self.spark.createDataFrame([], full_schema)
        )

    def report(
        self, name: str, findings: DataFrame, level: int = logging.WARNING
    ) -> DataFrame:
        """Write findings with ``count_report`` and read them back."""
        self.count_report(name, findings, level)
        return self._report(name).read(findings.schema)

    def count_report(
        self, name: str, findings: DataFrame, level: int = logging.WARNING
    ) -> int:
        """Write findings to a table under the run date, then log and return their count.

        There can be as many findings as inputs, so they are not logged individually.
        """
        report = self._report(name)
        if count := report.replace(findings):
            log.log(level, "%s: %d findings in %s", name, count, report.path)
            if level >= logging.ERROR:
                self.errors[name] = count
        return count

    def report_expiry(self, name: str, result: ExpirationResult) -> None:
        """Report the unreferenced folders that version expiration did not delete."""
        if result.left:
            folders = self.spark.createDataFrame(zip(result.left), "folder string")
            self.count_report(f"{name}_expired_folders", folders)

    def _address(self, name: str) -> str:
        return f"{self.root}/published/{name}"

    def _report(self, name: str) -> Dataset:
        return Dataset(self.spark, f"{self.root}/reports/{self.run_date}/{name}")

    def _snapshots(self, name: str, file_format: str) -> str:
        return f"{self.root}/snapshots/{file_format}/{name}"
