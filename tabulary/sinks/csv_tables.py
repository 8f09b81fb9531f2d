"""Publish each office's tables as CSV files at stable paths for dashboards.

Each table is a single file, ``csv/<office_id>/<dataset>.csv``, regardless of size, and is updated
with one atomic rename. Users open these files, and a spreadsheet can truncate or modify one on
save. A ledger therefore records the offset, row count and checksum of every delivered block, and
each delivery first validates the live files against it. An intact file keeps its existing bytes and
only its new rows are rendered. Any other file is compared row by row, then repaired or skipped.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from tabulary.functions.csv import parse_csv_field, format_csv_record
from tabulary.operators.joins import join_skewed
from tabulary.operators.numbering import number_rows
from tabulary.operators.reshape import nested_literal, project, union_by_name
from tabulary.runtime import materialize, materialize_observed
from tabulary.sinks.csv_blocks import BlockFiles, line_range_width
from tabulary.sinks.warehouse import Warehouse
from tabulary.sources.csv_splits import scan_csv, scan_headers, scan_records
from tabulary.storage import Storage

TABLE_KEY = ["office_id", "dataset"]

_LEDGER_SCHEMA = (
    "office_id bigint, dataset string, offset bigint, length bigint, checksum string, "
    "rows bigint, last_line bigint, digest bigint, version int"
)
_IS_NEW = "line_no IS NOT NULL AND (line_no <= held_last) IS NOT TRUE"

# The write action for each table. 'doubt' marks an existing file that failed validation, which is
# repaired unless it has more rows than the table.
_WRITE_ACTION_EXPR = """CASE WHEN NOT is_intact THEN if(size IS NULL, 'rewrite', 'doubt')
                WHEN is_revised THEN 'rewrite'
                WHEN new_rows > 0 THEN 'append' END"""
_ROWS_TO_WRITE_EXPR = (
    "nvl(sum(if(step = 'append', new_rows, nvl2(step, table_rows, 0))), 0)"
)
_FILE_STATUS_EXPR = """CASE WHEN size IS NULL THEN 'missing'
                   WHEN changed_rows > 0 THEN 'edited'
                   WHEN file_rows < published_rows THEN 'cut'
                   WHEN file_rows > published_rows THEN 'extended'
                   ELSE 'intact' END"""


class DeliveryFailed(OSError):
    """Some files could not be written and were left unchanged. All others were delivered."""


class CsvTables:
    """Writes, verifies and reads the CSV files of the given ``datasets``.

    Tables are passed as lines with ``office_id``, ``dataset``, ``line_no`` and ``fields`` columns.
    ``line_no`` is unique within a table and null for the header.
    """

    def __init__(self, warehouse: Warehouse, datasets: Sequence[str]):
        self._warehouse = warehouse
        self._storage = Storage(warehouse.spark, warehouse.root)
        self._files = BlockFiles(self._storage, warehouse.root)
        self._ledger = warehouse.reader("csv_ledger")
        self._datasets = datasets

    @property
    def delivered_versions(self) -> Mapping[str, int]:
        """The delivered version of each dataset whose last delivery succeeded for every file."""
        return self._ledger.versions.current.notes

    def deliver(
        self,
        lines: DataFrame,
        recent: DataFrame | None = None,
        versions: Mapping[str, int] | None = None,
        may_shrink: bool = False,
    ) -> DataFrame:
        """Sync the files with ``lines`` and return each table's previous ``held_rows``, or null.

        Pass ``recent`` only if the tables have been append-only since ``delivered_versions``. It
        contains the lines added since then, and ``lines`` is then read only to repair a file.
        ``versions`` maps each dataset to the version being delivered.

        A file with more rows than its table is not overwritten, unless ``may_shrink`` is set and
        the table still exists. An externally modified file is backed up under ``csv_replaced``
        before it is repaired. Both cases are reported.
        """
        plan, (suspect_count, pending_count, row_count) = materialize_observed(
            self._plan(lines, recent),
            "count_if(step = 'doubt')",
            "count(step)",
            _ROWS_TO_WRITE_EXPR,
        )
        if suspect_count:
            suspect_files = plan.filter("step = 'doubt'")
            comparison = self._compare(
                _join_lines_to_tables(
                    lines, suspect_files.select(TABLE_KEY), "left_semi"
                ),
                suspect_files,
            )
            plan = materialize(
                plan.join(comparison.select(*TABLE_KEY, "file_rows"), TABLE_KEY, "left")
            )
        else:
            plan = plan.withColumn("file_rows", lit(None).cast("bigint"))
        if pending_count:
            would_shrink = expr("(table_rows < greatest(file_rows, held_rows)) IS TRUE")
            validated_plan = plan.withColumn(
                "is_refused", would_shrink & (plan.is_gone | lit(not may_shrink))
            )
            self._carry_out(
                validated_plan.filter("step IS NOT NULL"),
                lines,
                recent,
                row_count,
                versions or {},
            )
        return plan.selectExpr(
            *TABLE_KEY, "coalesce(held_rows, file_rows) AS held_rows"
        )

    def verify(
        self, get_published_lines: Callable[[str, int | None], DataFrame]
    ) -> DataFrame:
        """Compare each file with the data that was delivered to it, without modifying anything.

        Rows are compared as exact text by 1-based position, excluding the header. The result has
        ``published_rows``, ``file_rows``, ``changed_rows`` (among positions present in both), the
        position of the ``first_difference``, and a ``verdict``: missing, edited, cut, extended or
        intact.

        Every byte is read, but only files with a checksum mismatch are parsed. For those,
        ``get_published_lines`` is called with the dataset and the version last written to them.
        """
        table_states = materialize(self._with_file_state(self._held()))
        intact_results = table_states.filter("is_intact").selectExpr(
            *TABLE_KEY,
            "held_rows AS published_rows",
            "held_rows AS file_rows",
            "0L AS changed_rows",
            "bigint(NULL) AS first_difference",
            "'intact' AS verdict",
        )
        suspect_files = table_states.filter("NOT is_intact")
        expected_dfs = []
        for dataset, version in (
            suspect_files.select("dataset", "version").distinct().collect()
        ):
            version_files = suspect_files.filter(
                (table_states.dataset == dataset)
                & table_states.version.eqNullSafe(version)
            )
            expected_dfs.append(
                _join_lines_to_tables(
                    get_published_lines(dataset, version),
                    version_files.select(TABLE_KEY),
                    "left_semi",
                )
            )
        return (
            intact_results.union(
                self._compare(union_by_name(*expected_dfs), suspect_files)
            )
            if expected_dfs
            else intact_results
        )

    def read(self, tables: DataFrame) -> DataFrame:
        """Read the current lines from the files of ``tables``. The header is line 0."""
        return self._lines_in(self._located(tables))

    def headers(self, tables: DataFrame) -> DataFrame:
        """Return ``path``, ``size`` and header ``fields`` for each table with a non-empty file."""
        return scan_headers(self._located(tables), self._warehouse.root)

    def read_columns(
        self, headers: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Read the data rows of the files in ``headers``, selecting ``columns`` by header name.

        Missing columns and empty fields are read as null. Column positions are attached to each
        file before the scan, so the rows need no join or shuffle.
        """
        positions = {
            f"_{name}_at": array_position("fields", header_name)
            for name, header_name in columns.items()
        }
        files = project(headers, *TABLE_KEY, "path", "size", **positions)
        fields = {name: parse_csv_field("_record", f"_{name}_at") for name in columns}
        return project(
            scan_records(files, self._warehouse.root).filter("r > 0"),
            *TABLE_KEY,
            **fields,
        )

    def _located(self, tables: DataFrame) -> DataFrame:
        table_paths = union_by_name(
            tables.select(TABLE_KEY), self._blocks.limit(0)
        ).withColumn("path", _path())
        return self._files.inspect(table_paths).select(*TABLE_KEY, "path", "size")

    @property
    def _blocks(self) -> DataFrame:
        return self._ledger.read(_LEDGER_SCHEMA).filter(
            col("dataset").isin(*self._datasets)
        )

    def _held(self) -> DataFrame:
        """Aggregate the ledger's blocks into one summary row per table."""
        return self._blocks.groupBy(*TABLE_KEY).agg(
            F.sum("rows").alias("held_rows"),
            F.sum("length").alias("held_size"),
            F.max("last_line").alias("held_last"),
            bit_xor("digest").alias("held_digest"),
            F.max("version").alias("version"),
        )

    def _plan(self, lines: DataFrame, recent: DataFrame | None) -> DataFrame:
        """Return each table's ``table_rows``, file state and write action (``step``)."""
        ledger_stats = self._held()
        incoming_lines = _join_lines_to_tables(
            lines if recent is None else recent,
            ledger_stats.select(*TABLE_KEY, "held_last"),
            "left",
        )
        # The first delivery has no digest to compare against, so it can skip reading the fields.
        needs_digest = ~expr(_IS_NEW) & lit(self._ledger.exists())
        incoming_stats = incoming_lines.groupBy(*TABLE_KEY).agg(
            count("line_no").alias("table_rows"),
            count_if(expr(_IS_NEW)).alias("new_rows"),
            bit_xor(when(needs_digest, _line_hash())).alias("digest"),
            line_range_width(),
        )
        if recent is None:
            change_exprs = (
                "digest IS DISTINCT FROM held_digest",
                "new_rows IS NULL",
                "nvl(table_rows, 0)",
            )
        else:
            change_exprs = "false", "false", "nvl(held_rows, 0) + nvl(new_rows, 0)"
        change_columns = dict(
            zip(("is_revised", "is_gone", "table_rows"), map(expr, change_exprs))
        )
        tables = incoming_stats.join(ledger_stats, TABLE_KEY, "full")
        return self._with_file_state(tables.withColumns(change_columns)).withColumn(
            "step", expr(_WRITE_ACTION_EXPR)
        )

    def _with_file_state(self, tables: DataFrame) -> DataFrame:
        """Add the ``path``, ``size`` and ``is_intact`` flag of each table's file."""
        tables = tables.withColumn("path", _path())
        blocks = self._blocks.select(*TABLE_KEY, "offset", "length", "checksum")
        is_intact = expr("every(matches AND size <=> held_size)").alias("is_intact")
        checked_blocks = self._files.inspect(tables.join(blocks, TABLE_KEY, "left"))
        return checked_blocks.groupBy(tables.columns).agg(
            F.max("size").alias("size"), is_intact
        )

    def _lines_in(self, files: DataFrame) -> DataFrame:
        records = scan_csv(
            files.select(*TABLE_KEY, "path", "size"), self._warehouse.root
        )
        return records.selectExpr(*TABLE_KEY, "r AS line_no", "fields")

    def _compare(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Summarize, per table, how the rows in ``files`` differ from the expected ``lines``."""
        expected = lines.filter("line_no IS NOT NULL")
        expected = materialize(
            project(
                expected, *TABLE_KEY, "line_no", published=format_csv_record("fields")
            )
        )
        actual = self._lines_in(files).filter("line_no > 0")
        actual = project(
            actual, *TABLE_KEY, position="line_no", found=format_csv_record("fields")
        )
        is_mismatch = ~col("published").eqNullSafe(col("found"))
        counts = (
            number_rows(expected, TABLE_KEY, ["line_no"])
            .join(actual, [*TABLE_KEY, "position"], "full")
            .groupBy(*TABLE_KEY)
            .agg(
                count("published").alias("published_rows"),
                count("found").alias("file_rows"),
                count_if(expr("published != found")).alias("changed_rows"),
                F.min(when(is_mismatch, col("position"))).alias("first_difference"),
            )
        )
        file_stats = files.join(counts, TABLE_KEY, "left").fillna(
            0, counts.columns[:-1]
        )
        return file_stats.selectExpr(*counts.columns, f"{_FILE_STATUS_EXPR} AS verdict")

    def _carry_out(
        self,
        plan: DataFrame,
        lines: DataFrame,
        recent: DataFrame | None,
        row_count: int,
        versions: Mapping,
    ) -> None:
        """Write the planned files, update the ledger, and report failures and repairs."""
        warehouse = self._warehouse
        accepted = plan.filter("NOT is_refused")
        blocks, (block_count, error_count) = self._write(
            accepted, lines, recent, row_count
        )
        failures = union_by_name(
            blocks.filter("error IS NOT NULL").select(*TABLE_KEY, "error"),
            plan.filter("is_refused").selectExpr(
                *TABLE_KEY, "'would lose rows' AS error"
            ),
        )
        is_complete = not warehouse.count_report(
            "csv_delivery_failures", failures, logging.ERROR
        )
        if block_count:
            version = nested_literal(versions, "map<string, int>")[col("dataset")]
            new_entries = blocks.filter("error IS NULL").withColumn("version", version)
            existing_entries = self._ledger.read(_LEDGER_SCHEMA)
            ledger = existing_entries.join(new_entries, TABLE_KEY, "left_anti").union(
                new_entries.select(existing_entries.columns)
            )
            other_versions = {
                dataset: number
                for dataset, number in self.delivered_versions.items()
                if dataset not in self._datasets
            }
            self._ledger.replace(
                ledger, **other_versions, **(versions if is_complete else {})
            )
            repaired = accepted.filter(
                "NOT is_intact AND coalesce(size, held_rows) IS NOT NULL"
            )
            warehouse.report(
                "csv_repairs", repaired.select(*TABLE_KEY, "held_rows", "file_rows")
            )
        if error_count:
            raise DeliveryFailed(f"{error_count} CSV tables could not be written")

    def _write(
        self,
        plan: DataFrame,
        lines: DataFrame,
        recent: DataFrame | None,
        row_count: int,
    ) -> tuple[DataFrame, tuple[int, int]]:
        """Write the files in ``plan`` and return their blocks, with the block and error counts."""
        # Materializing this separately keeps its size estimate broadcastable at much larger scale.
        actions = materialize(plan.select(*TABLE_KEY, "step", "held_last", "width"))
        is_append = col("step") == "append"
        if recent is None:
            output_lines = _join_lines_to_tables(lines, actions).filter(
                ~is_append | expr(_IS_NEW)
            )
        else:
            output_lines = _join_lines_to_tables(
                recent, actions.filter(is_append)
            ).filter(_IS_NEW)
            if not (rewrites := actions.filter(~is_append)).isEmpty():
                # Recompute the widths, since the plan only covered these tables' recent lines.
                rewrite_lines = _join_lines_to_tables(lines, rewrites.drop("width"))
                widths = materialize(
                    rewrite_lines.groupBy(*TABLE_KEY).agg(line_range_width())
                )
                output_lines = output_lines.unionByName(
                    _join_lines_to_tables(rewrite_lines, widths)
                )
        record = format_csv_record("fields")
        output_lines = project(
            output_lines,
            "line_no",
            "width",
            path=_path(),
            digest=_line_hash(),
            record=record,
        )
        reused_blocks = self._blocks.join(
            plan.filter(is_append), TABLE_KEY, "left_semi"
        )
        reused_blocks = reused_blocks.withColumns(
            {"path": _path(), "holder": _path()}
        ).drop(*TABLE_KEY)
        backup_dir = f"csv_replaced/{self._warehouse.run_date}-{uuid.uuid4().hex[:8]}"
        backup_path = when(col("step") == "doubt", _path(backup_dir))
        with self._storage.passing_folder(
            self._warehouse.root, "_csv-staging"
        ) as staging_dir:
            staging_name = staging_dir.rpartition("/")[2]
            blocks = union_by_name(
                materialize(self._files.render(output_lines, row_count, staging_name)),
                reused_blocks,
            )
            blocks = blocks.join(project(plan, "path", keep_as=backup_path), "path")
            written_blocks = self._files.join(blocks, staging_name).join(
                plan.select(*TABLE_KEY, "path"), "path"
            )
            return materialize_observed(written_blocks, "count(length)", "count(error)")


def _join_lines_to_tables(
    lines: DataFrame, tables: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_skewed(lines, tables, TABLE_KEY, ["line_no"], how)


def _path(folder: str = "csv") -> Column:
    return concat(concat_ws("/", lit(folder), *TABLE_KEY), lit(".csv"))


def _line_hash() -> Column:
    """Hash a line so that changes to delivered rows can be detected without rendering them."""
    return xxhash64("line_no", array_join("fields", "\x1f", ""))
