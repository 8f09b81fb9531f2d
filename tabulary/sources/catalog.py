"""Catalog of the input tables in a data directory and the views shared across jobs."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tabulary.functions.names import is_workbook
from tabulary.functions.numbers import nan_to_null
from tabulary.operators.joins import prefilter_by_bitmap, build_pushdown_filter
from tabulary.runtime import materialize
from tabulary.sources.schemas import SCHEMAS, column_names
from tabulary.sources.tabs import Header, select_fields_by_header
from tabulary.storage import Storage

# Vocabularies are broadcast if the whole lookup table is within this size, and shuffled otherwise.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def filter_workbooks(files: DataFrame) -> DataFrame:
    """Return the file ID, office ID and name of each stored file that is a workbook."""
    return files.filter(is_workbook("name")).select("file_id", "office_id", "name")


class Sources:
    """Reads input tables from ``<root>/<table>.parquet``, either a single file or a directory.

    ``overrides`` maps table names to DataFrames to use instead of the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._overrides = overrides or {}

    def path(self, name: str) -> str:
        """Return the storage path of an input table."""
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared columns."""
        df = self._stored(name)
        return df if df.columns == column_names(name) else df.select(column_names(name))

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(self.spark, self.root, {**self._overrides, **tables})

    def feed(self, name: str) -> DataFrame:
        """Read a publisher's typed feed, converting NaN to null."""
        df = self.table(name)
        double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
        return df.withColumns(
            {column: nan_to_null(column) for column in double_columns}
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream that picks up Parquet files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a directory or a glob, and a table may be a single file.
        return reader.parquet(self.path("{" + name + "}"))

    def tab_lines(self, *tabs: str) -> DataFrame:
        """Return the header and data rows of the given tabs for all offices."""
        return self.table("tab_rows").filter(col("tab").isin(*tabs))

    def narrowed_to(self, *tabs: str) -> "Sources":
        """Return a copy of these sources with only the given tabs, materialized in one scan.

        All tabs share one table, so jobs that read their tabs repeatedly should call this first.
        """
        return self.with_tables(tab_rows=materialize(self.tab_lines(*tabs)))

    def for_files(self, files: DataFrame) -> "Sources":
        """Return a copy of these sources with a filter for ``files`` pushed into the cell scan."""
        cells = self._stored("sheet_cells").filter(
            build_pushdown_filter(files, "file_id")
        )
        return self.with_tables(sheet_cells=cells)

    def tab(self, *tabs: str, **columns: Header) -> DataFrame:
        """Return the data rows of the given tabs, with a string column per ``column=header``."""
        return select_fields_by_header(self.tab_lines(*tabs), columns)

    def files(self, *folders: str) -> DataFrame:
        """Return all files in the given folders."""
        return self.table("stored_files").filter(col("folder").isin(*folders))

    def workbooks(self, *folders: str) -> DataFrame:
        """Return the workbooks in the given folders, excluding lock files and other file types."""
        return filter_workbooks(self.files(*folders))

    def cells(
        self, files: DataFrame, *folders: str, sheets: str | None = None
    ) -> DataFrame:
        """Join ``files`` to their cells, taking ``office_id`` from the file.

        Cells are filtered before the join. The ``folders`` containing the files prune partitions
        if the table is partitioned by folder, ``sheets`` is a regex on the sheet name, and a
        bitmap filter on ``file_id`` removes most of the remaining unmatched cells.
        """
        cells = self._stored("sheet_cells")
        if folders and "folder" in cells.columns:
            cells = cells.filter(col("folder").cast("string").isin(*folders))
        cells = cells.select(column_names("sheet_cells")).drop("office_id")
        filtered_cells = cells.filter(col("sheet").rlike(sheets)) if sheets else cells
        return prefilter_by_bitmap(filtered_cells, files, "file_id").join(
            files, "file_id"
        )

    def home_states(self) -> DataFrame:
        """Return each office's ``home_state``, taking the minimum if several are marked as home."""
        home_rows = self.table("office_states").filter("home")
        return home_rows.groupBy("office_id").agg(F.min("state").alias("home_state"))

    def vocabulary(self, name: str) -> DataFrame:
        """Return one vocabulary as a lookup table of ``code`` and ``label``."""
        return self.vocabularies(name).drop("vocabulary")

    def vocabularies(self, *names: str) -> DataFrame:
        """Return the given vocabularies, with a broadcast hint if the lookup table is small."""
        entries = self.table("lookups").filter(col("vocabulary").isin(*names))
        return broadcast(entries) if self._lookups_are_small else entries

    def month_names(self) -> DataFrame:
        """Map each lowercase ``month_name`` to its ``month``. The lowest ``rank`` takes precedence.

        Local names rank before English ones, and then earlier months before later ones.
        """
        return (
            self.vocabularies("month_local", "month_english")
            .filter(col("label").isin([str(month) for month in range(1, 13)]))
            .selectExpr(
                "code AS month_name",
                "try_cast(label AS int) AS month",
                "try_cast(label AS int) + if(vocabulary = 'month_local', 0, 12) AS rank",
            )
        )

    def _stored(self, name: str) -> DataFrame:
        """Return an input table or its override, including any partition columns."""
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def _lookups_are_small(self) -> bool:
        path = self.path("lookups")
        return Storage(self.spark, path).size(path) <= MAX_BROADCAST_BYTES
