"""Published tables that retain history no longer available from their source.

Each table is seeded from the output of legacy tooling, provided as an input (the inherited rows),
and is stored in the warehouse from its first load onward. It is partitioned by ``segment``: the
inherited rows and each load or streaming batch get their own segments, bucketed by office. An
append therefore writes only its own rows, an upsert rewrites only files with replaced rows, and a
no-op load writes nothing. Small segments are compacted periodically, so the segment count scales
with table size rather than with the number of loads. Existing rows are never parsed and
reserialized, which preserves their exact text.

New line numbers start after the office's last line and may have gaps. Consecutive numbering would
force an office's entire load through a single task.
"""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tabulary.functions import ColumnOrName
from tabulary.functions.numbers import format_plain_decimal
from tabulary.functions.text import extract, is_filled, null_to_empty
from tabulary.operators.joins import join_skewed
from tabulary.operators.quality import compute_fingerprints
from tabulary.operators.reshape import project, union_by_name
from tabulary.runtime import materialize, materialize_observed
from tabulary.sinks.dataset import Dataset
from tabulary.sinks.published import PublishedTable
from tabulary.sinks.segments import (
    LOAD_PREFIX,
    compute_bucket,
    plan_compaction,
    get_next_segment_prefix,
    list_segments,
)
from tabulary.sinks.warehouse import Warehouse
from tabulary.sources import Sources
from tabulary.sources.schemas import SCHEMAS
from tabulary.sources.tabs import select_fields_by_header

PUBLISHED_TAB_PREFIX = "live_"
TRADE_TABLE = "live_trade"

# Segment name prefixes. Batch loads use LOAD_PREFIX.
INHERITED = "inherited"
HEADERS = "headers"
STREAMED = "stream-"

# An office's inherited lines roll over to the next bucket after this many lines, to avoid skewed
# buckets.
STRETCH_LINES = 1 << 20


def is_in_segment(kind: str) -> Column:
    """Return a predicate for lines whose segment name starts with ``kind``."""
    return col("segment").startswith(kind)


class HistoryTable(ABC):
    """A published table that supports appends and upserts."""

    def __init__(self, warehouse: Warehouse, name: str, inherited: DataFrame):
        self.name = name
        self._dataset = warehouse.table(name, partition="segment")
        self._bucket = compute_bucket(["office_id"], inherited)
        salted_bucket = compute_bucket(
            ["office_id"], inherited, expr(f"line_no DIV {STRETCH_LINES}")
        )
        self._inherited = inherited.withColumn(
            "segment", self._inherited_segment(salted_bucket)
        )
        self._first_new_load = self._next_segment(LOAD_PREFIX)
        self._outlines = f"{warehouse.root}/streams/outlines/{name}"
        self._closed_outline: DataFrame | None = None

    def lines(self) -> DataFrame:
        """Return all current lines of the table, each with its ``segment``."""
        if self._dataset.exists():
            return self._dataset.read(self._inherited.schema)
        return self._inherited

    def rows(self) -> DataFrame:
        """Return the data rows, with a string column for each of the job's columns."""
        return self.rows_of(self.lines())

    @abstractmethod
    def rows_of(self, lines: DataFrame) -> DataFrame:
        """Extract the data rows from a subset of the table's lines, which must include headers."""

    def outline(self) -> DataFrame:
        """Return the lines needed to plan a load: all lines, unless ``condense`` was called."""
        if self._closed_outline is None:
            return self.lines()
        is_header_or_streamed = is_in_segment(HEADERS) | is_in_segment(STREAMED)
        return union_by_name(
            self._closed_outline, self.lines().filter(is_header_or_streamed)
        )

    def condense(self, column: str) -> None:
        """Replace the inherited and batch-loaded lines in ``outline`` with a persisted summary.

        The summary has each office's first, last and widest line per value of ``column``. It is
        cached under a digest of the source file paths, so later runs reuse it until those change.
        """
        segment_prefixes = (f"/segment={INHERITED}", f"/segment={LOAD_PREFIX}")
        files = [
            path
            for path in self.lines().inputFiles()
            if any(prefix in path for prefix in segment_prefixes)
        ]
        digest = hashlib.sha256(
            "\n".join([column, *sorted(files)]).encode()
        ).hexdigest()
        summary = Dataset(
            self._dataset.spark, f"{self._outlines}/{digest}"
        ).for_writing()
        if not summary.exists():
            rows = self.rows().filter(
                is_in_segment(INHERITED) | is_in_segment(LOAD_PREFIX)
            )
            order_exprs = [
                "-line_no",
                "line_no",
                *(["size(fields)"] if "fields" in rows.columns else []),
            ]
            boundary_aggs = [
                max_by(struct(*self._inherited.columns), expr(order_expr))
                for order_expr in order_exprs
            ]
            boundary_lines = rows.groupBy("office_id", column).agg(
                array(*boundary_aggs).alias("ends")
            )
            summary.replace(boundary_lines.select(inline(array_distinct("ends"))))
        self._closed_outline = summary.read(self._inherited.schema)

    def version(self) -> int:
        """Return the current version number, or 0 if the table is not in the warehouse yet."""
        return self._dataset.versions.current.number

    def lines_at(self, version: int | None) -> DataFrame:
        """Return the lines as of ``version``, or the oldest retained version if it has expired."""
        if not version:
            return self._inherited
        log_entries = self._dataset.versions.listing()[version - 1 :]
        retained_version = next(
            entry["version"] for entry in log_entries if entry["status"] != "expired"
        )
        return self._dataset.read(self._inherited.schema, retained_version)

    def lines_since(self, version: int | None) -> DataFrame | None:
        """Return lines added since ``version`` plus all headers, or None if other lines changed."""
        added_segments = (
            self._dataset.added_since(version, ignoring=[HEADERS]) if version else None
        )
        if added_segments is None:
            return None
        return self.lines().filter(col("segment").isin(HEADERS, *added_segments))

    def has_loads(self) -> bool:
        """Return whether any batch or streaming load has added lines to the inherited ones."""
        return any(
            name.startswith((LOAD_PREFIX, STREAMED))
            for name in self._dataset.partitions()
        )

    def is_new(self) -> Column:
        """Return a predicate for lines loaded since this instance was created."""
        return is_in_segment(LOAD_PREFIX) & (col("segment") >= self._first_new_load)

    def adopt(self) -> None:
        """Copy the inherited table into the warehouse if it is not there yet.

        ``append`` does this automatically. Calling it earlier lets later steps avoid scanning the
        larger input table.
        """
        if not self._dataset.exists():
            self._dataset.replace(self._inherited)

    def append(self, rows: DataFrame) -> None:
        """Append rows after each office's last line. Rejected if the table would shrink."""
        self.adopt()
        lines = self._as_lines(self._in_new_segment(rows), self.outline())
        self._dataset.replace_partitions(
            lines, may_shrink=False, companions=[HEADERS], action="append"
        )
        self._merge_small_segments()

    def upsert(
        self,
        held: DataFrame,
        rows: DataFrame,
        kind: str = LOAD_PREFIX,
        offices: Column | None = None,
        restored_lines: DataFrame | None = None,
        action: str = "upsert",
    ) -> None:
        """Insert ``rows`` and delete the existing rows flagged ``is_replaced`` in ``held``.

        Only files with deleted rows are rewritten. Once the table is in the warehouse, ``held``
        may omit unchanged rows. New rows go to segments prefixed with ``kind``: one per office
        bucket, or one per value of their ``part`` column if present.

        ``offices`` is a predicate on ``office_id`` that all ``rows`` must satisfy. Other offices'
        rows are then read only from segments with deleted rows. Those in a rewritten file are
        moved to separate files, which later upserts for these offices can skip.
        ``restored_lines`` are previously removed lines to reinsert unchanged.
        """
        replaced = held.filter("is_replaced")
        outline = self.outline()
        if offices is not None:
            is_header = is_in_segment(HEADERS)
            replaced = replaced.filter(offices)
            outline = union_by_name(
                outline.filter(is_header), outline.filter(~is_header & offices)
            )
        retained_lines = held.filter("NOT is_replaced").select(self._inherited.columns)
        untouched_files = {}
        if self._dataset.exists():
            delete_keys = replaced.select("segment", "office_id", "line_no")
            retained_lines, untouched_files = self._dataset.without(
                delete_keys, self._inherited.schema
            )
            if offices is not None:
                retained_lines = retained_lines.filter(offices).union(
                    retained_lines.filter(~offices.eqNullSafe(True))
                )
        lines = self._as_lines(self._in_new_segment(rows, kind), outline)
        if restored_lines is not None:
            lines = union_by_name(
                lines, self._in_new_segment(restored_lines, f"{INHERITED}-again-")
            )
        self._dataset.replace_partitions(
            union_by_name(retained_lines, lines),
            also=untouched_files,
            companions=[HEADERS],
            action=action,
            spared=untouched_files,
        )
        self._merge_small_segments()

    def _merge_small_segments(self) -> None:
        """Compact small segments, except this instance's loads: ``is_new`` needs their names."""
        segments = self._dataset.partitions()
        eligible_segments = [
            name
            for name in segments
            if not (name.startswith(LOAD_PREFIX) and name >= self._first_new_load)
        ]
        if compaction_plan := plan_compaction(eligible_segments, self._dataset.size_of):
            self._dataset.merge_partitions(compaction_plan, ["office_id", "line_no"])

    @abstractmethod
    def _as_lines(self, rows: DataFrame, outline: DataFrame) -> DataFrame:
        """Convert new rows with a ``segment`` into lines numbered after those in ``outline``."""

    @abstractmethod
    def _inherited_segment(self, bucket: Column) -> Column:
        """Return the segment name for an inherited line."""

    def _next_segment(self, kind: str) -> str:
        return get_next_segment_prefix(self._dataset, kind)

    def _in_new_segment(self, rows: DataFrame, kind: str = LOAD_PREFIX) -> DataFrame:
        suffix_column = "part" if "part" in rows.columns else self._bucket
        return rows.withColumn(
            "segment", concat_ws("-", lit(self._next_segment(kind)), suffix_column)
        )


class PublishedTab(HistoryTable):
    """A published tab in which each office has its own header and column order.

    ``columns`` maps the job's column names to the tab's headers.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        name: str,
        columns: Mapping[str, str],
    ):
        super().__init__(warehouse, name, sources.tab_lines(name))
        self.columns = columns

    def rows_of(self, lines: DataFrame) -> DataFrame:
        """Extract the data rows from ``lines``, selecting the job's columns by header name."""
        return select_fields_by_header(lines, self.columns)

    def unfilled_columns(self, rows: DataFrame) -> DataFrame:
        """Return the columns, per office, that appending ``rows`` would leave blank."""
        provided_headers = lit(list(self._delivered(rows).values()))
        missing_header = explode(
            array_except(F.filter("fields", is_filled), provided_headers)
        )
        return project(
            self.lines().filter("line_no = 0"),
            "office_id",
            "tab",
            column_name=missing_header,
        )

    def replace_offices(self, rows: DataFrame, offices: DataFrame) -> None:
        """Overwrite ``offices`` with their ``rows`` and the job's header, leaving others unchanged.

        Offices whose stored rows already match are not rewritten.
        """

        def filter_by_office(
            lines: DataFrame, office_ids: DataFrame, how: str = "left_semi"
        ) -> DataFrame:
            return join_skewed(lines, office_ids, ["office_id"], lines.columns, how)

        def fingerprint_offices(lines: DataFrame) -> DataFrame:
            flagged_lines = lines.withColumn("is_header", col("line_no") == 0)
            return compute_fingerprints(
                flagged_lines, "office_id", ["is_header", "fields"]
            )

        sorted_rows = filter_by_office(rows, offices).sortWithinPartitions(
            "office_id", *self.columns
        )
        fields = array(*(_format_as_text(rows, column) for column in self.columns))
        headers = self._header_lines(offices, lit(list(self.columns.values())))
        data_lines = self._lines(
            _with_offsets(self._in_new_segment(sorted_rows)), "_offset", fields
        )
        new_lines = union_by_name(headers, data_lines)
        existing_lines = self.lines()
        affected_segments = []
        if self._dataset.exists():
            offices = materialize(
                fingerprint_offices(new_lines)
                .subtract(fingerprint_offices(existing_lines))
                .select("office_id")
            )
            affected_segments = list_segments(
                filter_by_office(union_by_name(existing_lines, headers), offices),
                "segment",
            )
            new_lines = filter_by_office(new_lines, offices)
            existing_lines = existing_lines.filter(
                col("segment").isin(affected_segments)
            )
        self._dataset.replace_partitions(
            union_by_name(
                filter_by_office(existing_lines, offices, "left_anti"), new_lines
            ),
            also=affected_segments,
        )

    def _inherited_segment(self, bucket: Column) -> Column:
        bucket_segment = concat_ws("-", lit(INHERITED), bucket)
        return when(col("line_no") == 0, HEADERS).otherwise(bucket_segment)

    def _as_lines(self, rows: DataFrame, outline: DataFrame) -> DataFrame:
        """Return every office's header line, plus ``rows`` in each office's column order."""
        column_headers = self._delivered(rows)
        header_names = lit(list(column_headers.values()))
        cell_values = array(
            *(_format_as_text(rows, column) for column in column_headers)
        )
        new_rows = _with_offsets(rows.withColumn("texts", cell_values))
        new_rows = new_rows.select("office_id", "segment", "_offset", "texts")
        new_rows, (row_count,) = materialize_observed(new_rows, "count(*)")
        if not row_count:
            return self._inherited.limit(0)
        layouts = self._layouts(new_rows, header_names, outline)
        rows_with_layout = join_skewed(new_rows, layouts, ["office_id"], by=["_offset"])
        rows_with_cell_map = rows_with_layout.withColumn(
            "texts", map_from_arrays(header_names, "texts")
        )
        fields = expr("transform(header, name -> coalesce(texts[name], ''))")
        return union_by_name(
            self._header_lines(layouts, "header"),
            self._lines(
                rows_with_cell_map, expr("greatest(last_line, 0) + _offset"), fields
            ),
        )

    def _layouts(
        self, new: DataFrame, header_names: Column, outline: DataFrame
    ) -> DataFrame:
        """Return each office's ``header`` and ``last_line``.

        For offices with new rows, missing ``header_names`` are appended after all existing fields.
        This way no incoming column is dropped, and an office without the tab gets the job's header.
        """
        layouts = (
            union_by_name(outline, new.select("office_id"))
            .groupBy("office_id")
            .agg(
                expr(
                    "coalesce(max(fields) FILTER (WHERE line_no = 0), array()) AS header"
                ),
                expr("coalesce(max(array_size(fields)), 0) AS width"),
                expr("max(line_no) AS last_line"),
                expr("any(line_no IS NULL) AS has_new_rows"),
            )
        )
        missing_headers = array_except(header_names, "header")
        padding = expr("array_repeat('', width - size(header))")
        needs_new_columns = col("has_new_rows") & (size(missing_headers) > 0)
        extended_header = when(
            needs_new_columns, concat("header", padding, missing_headers)
        )
        return layouts.withColumn("header", coalesce(extended_header, "header"))

    def _delivered(self, rows: DataFrame) -> dict[str, str]:
        return {
            name: header
            for name, header in self.columns.items()
            if name in rows.columns
        }

    def _header_lines(self, offices: DataFrame, fields: ColumnOrName) -> DataFrame:
        return self._lines(offices.withColumn("segment", lit(HEADERS)), lit(0), fields)

    def _lines(
        self, rows: DataFrame, line_no: ColumnOrName, fields: ColumnOrName
    ) -> DataFrame:
        tab = lit(self.name)
        return project(
            rows, "office_id", "segment", tab=tab, line_no=line_no, fields=fields
        )


class PublishedTradeTable(HistoryTable):
    """The published commodity trade table, which has the same string columns for every office.

    The table is large, so inherited rows are also partitioned by year to limit what a repair
    rewrites.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources):
        inherited = sources.table(TRADE_TABLE)
        super().__init__(warehouse, TRADE_TABLE, inherited)
        self._text_columns = inherited.drop("office_id", "line_no").columns

    def rows_of(self, lines: DataFrame) -> DataFrame:
        """Return ``lines`` unchanged, since this table has no header lines."""
        return lines

    def _inherited_segment(self, bucket: Column) -> Column:
        year = extract("month", "(?:19|20)[0-9]{2}", 0)
        return concat_ws("-", lit(INHERITED), year, bucket)

    def _as_lines(self, rows: DataFrame, outline: DataFrame) -> DataFrame:
        last_lines = outline.groupBy("office_id").agg(
            F.max("line_no").alias("last_line")
        )
        rows_with_offsets = _with_offsets(
            join_skewed(rows, last_lines, ["office_id"], rows.columns, "left")
        )
        text_columns = {
            column: _format_as_text(rows, column) for column in self._text_columns
        }
        line_no = expr("greatest(last_line, 0) + _offset")
        return project(
            rows_with_offsets, "office_id", "segment", line_no=line_no, **text_columns
        )


def get_current_sources(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Sources:
    """Return the input sources, overriding each published table with its warehouse copy, if any."""
    sources = Sources(spark, data_dir)
    overrides = {}

    def read_committed(table: PublishedTable, schema_name: str) -> DataFrame:
        return table.read(f"{SCHEMAS[schema_name]}, segment string").drop("segment")

    for name, table in warehouse.committed_tables().items() if warehouse else ():
        if name == TRADE_TABLE:
            overrides[name] = read_committed(table, name)
        elif name.startswith(PUBLISHED_TAB_PREFIX):
            other_tabs = overrides.get("tab_rows", sources.table("tab_rows")).filter(
                col("tab") != name
            )
            overrides["tab_rows"] = union_by_name(
                other_tabs, read_committed(table, "tab_rows")
            )
    return Sources(spark, data_dir, overrides)


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add ``_offset``, each new row's line number relative to its office's last line."""
    return rows.withColumn("_offset", monotonically_increasing_id() + 1)


def _format_as_text(rows: DataFrame, column: str) -> Column:
    """Format a column as published cell text: plain decimals, ISO dates and '' for null."""
    is_double = rows.schema[column].dataType.simpleString() == "double"
    return null_to_empty(
        format_plain_decimal(column) if is_double else col(column).cast("string")
    )
