"""Ingest file drops into the input tables, loading each file once and tracking every drop's status.

The drop directory has the following layout, all parts of which are optional::

    lookups.csv
    <office_id>/office_states.csv
    <office_id>/live_trade.csv
    <office_id>/tabs/<tab>.csv
    <office_id>/price_feed/<dataset>.parquet
    <office_id>/gdp_feed/<basis>-<side>.parquet
    <office_id>/population_feed/<area_level>.parquet
    <office_id>/household_feed/<topic>-<area_level>.parquet
    <office_id>/bed_feed/*.parquet
    <office_id>/bed_versions/*.parquet
    <office_id>/<any other folder>/<name>

Files in the ``landed`` folder are named by their percent-encoded URL.

Versions of a file share the same office, folder and name. The latest readable version is loaded,
so a corrupt version never replaces a valid one. The ``drop_ledger`` table records the status of
each drop. It is written last, and each run first deletes any rows already written for its new
drops, so ingestion is idempotent and an interrupted run can safely be retried.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring_index,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tabulary.functions.names import is_parquet
from tabulary.functions.text import extract
from tabulary.operators.joins import prefilter_by_bitmap, with_group_totals
from tabulary.operators.numbering import number_rows
from tabulary.operators.reshape import project, union_by_name
from tabulary.plans import labour, mirror
from tabulary.runtime import run_concurrently, materialize, materialize_observed
from tabulary.sinks import Table, Warehouse
from tabulary.sinks.dataset import Dataset
from tabulary.sinks.segments import SegmentedTable
from tabulary.sources import Sources
from tabulary.sources.drops import (
    DROP_ORDER,
    FEED_LABELS,
    open_feeds,
    stored_columns,
    tab_lines,
    with_target,
)
from tabulary.sources.folders import list_folder, read_files, scan_csv_tables
from tabulary.sources.parquet_files import parse_parquet_files
from tabulary.sources.schemas import SCHEMAS, column_names, get_column_types
from tabulary.sources.xlsx import parse_workbooks

TARGETS = ("sheet_cells", "tab_rows", *FEED_LABELS)
FILE_KEY = ["office_id", "folder", "name"]

# Jobs for these folders read the raw bytes, so file content is retained even after parsing.
UNPARSED_FOLDERS = (labour.FOLDER, *mirror.FOLDERS)

_LEDGER_SCHEMA = (
    "drop_id bigint, office_id bigint, folder string, name string, dropped_at timestamp_ntz, "
    "target string, digest string, status string, is_listed boolean"
)
_DROP_PATH_PATTERN = "(?s)^([0-9]+)/([^/]+)/(.+)"

# Path patterns for the tables that are maintained manually as CSV.
_MANUAL_TABLE_PATTERNS = {
    "lookups": r"^lookups\.csv$",
    "office_states": r"^[0-9]+/office_states\.csv$",
    "live_trade": r"^[0-9]+/live_trade\.csv$",
}


def ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build input tables from ``dropped_files`` and return an audit record for every drop.

    Tables are written to the warehouse's ``inputs`` directory, which other jobs can use as their
    data directory. Unreadable files are reported without failing the run.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    drops = Sources(spark, data_dir).table("dropped_files")
    audit_df = materialize(ingest_drops(drops, f"{warehouse.root}/inputs"))
    warehouse.report(
        "ingest_unreadable_files", audit_df.filter("status = 'failed'"), logging.ERROR
    )
    return audit_df.drop("folder", "name")


def ingest_folder(spark: SparkSession, drop_dir: str, data_dir: str) -> DataFrame:
    """Update all input tables from ``drop_dir`` and return audit records for all drops to date."""
    sources = Sources(spark, data_dir)
    listing = list_folder(spark, drop_dir)
    drops = record_drops(listing, drop_dir, sources)
    run_concurrently(
        spark,
        partial(_append_bed_versions, drops, sources),
        *(
            partial(_replace_if_changed, name, listing, drop_dir, sources)
            for name in _MANUAL_TABLE_PATTERNS
        ),
    )
    return ingest_drops(drops, data_dir)


def record_drops(listing: DataFrame, drop_dir: str, sources: Sources) -> DataFrame:
    """Append new and changed files in ``listing`` to ``dropped_files``, and return that table.

    A file counts as a new drop when its size or modification time differs from the last recorded
    version, and is ordered after that version even if its modification time is older. Unchanged
    files are not read. The table is append-only, so a streaming reader sees each drop once.
    """
    schema = f"{SCHEMAS['dropped_files']}, modified_at timestamp_ntz, size bigint"
    drops_table = SegmentedTable(sources.spark, sources.path("dropped_files"), schema)
    folder = extract("path", _DROP_PATH_PATTERN, 2)
    name = extract("path", _DROP_PATH_PATTERN, 3)
    files = project(
        listing,
        "path",
        "modified_at",
        "size",
        office_id=_office_id_from_path(),
        folder=folder,
        name=coalesce(when(folder == mirror.LANDED, try_url_decode(name)), name),
    ).dropna()
    existing = drops_table.rows()
    metadata = struct(
        "dropped_at", coalesce("modified_at", "dropped_at").alias("time"), "size"
    )
    changed = files.join(
        existing.groupBy(*FILE_KEY).agg(F.max(metadata).alias("last")), FILE_KEY, "left"
    )
    changed = changed.filter(
        "modified_at IS DISTINCT FROM last.time OR size != last.size"
    )
    dropped_at = expr("greatest(modified_at, last.dropped_at + INTERVAL 1 MICROSECOND)")
    new_drops = read_files(
        changed.withColumn("dropped_at", dropped_at).drop("last"), drop_dir
    )
    max_id = existing.agg(F.max("drop_id")).first()[0] or 0
    drops_table.change(
        add=new_drops.withColumn("drop_id", max_id + 1 + monotonically_increasing_id())
    )
    return sources.table("dropped_files")


def ingest_drops(drops: DataFrame, data_dir: str) -> DataFrame:
    """Incrementally load ``drops`` into the tables in ``data_dir``.

    Returns every drop with its ``target`` and ``status``: ``repeat`` (duplicate of the previous
    version), ``stored`` (no target table), ``failed``, ``replaced`` (superseded), or ``loaded``.
    The ``row_count``, ``characters`` and ``total`` metrics are computed from the target tables.
    """
    spark = drops.sparkSession
    sources = Sources(spark, data_dir)
    tables = {name: _table(name, sources) for name in (*TARGETS, "stored_files")}
    ledger = Table(
        spark,
        sources.path("drop_ledger"),
        _LEDGER_SCHEMA,
        parted_by=["office_id"],
        keys=FILE_KEY,
    )
    new_drops = drops.select("drop_id", *FILE_KEY).join(
        ledger.rows(), "drop_id", "left_anti"
    )
    new_drops, (count,) = materialize_observed(new_drops, "count(*)")
    if count or not ledger.exists():
        # Recompute statuses only for files that have a new drop.
        versions = _versions(
            drops, new_drops, ledger.matching(new_drops.select(FILE_KEY))
        )
        ledger.upsert(_load(drops, versions, tables), FILE_KEY)
    row_metrics = union_by_name(
        *(_row_metrics(name, tables[name].rows()) for name in TARGETS)
    )
    drop_metrics = row_metrics.groupBy("drop_id").agg(
        F.count("*").alias("row_count"),
        *(F.sum(c).alias(c) for c in ("characters", "total")),
    )
    entries = ledger.rows().select("drop_id", *FILE_KEY, "target", "status")
    return entries.join(drop_metrics, "drop_id", "left").fillna(0, drop_metrics.columns)


def _table(name: str, sources: Sources) -> SegmentedTable:
    """Return a table that tracks each row's drop in ``file_id`` if present, else in ``drop_id``."""
    schema = SCHEMAS[name] + (
        "" if "file_id" in column_names(name) else ", drop_id bigint"
    )
    partition_cols = ["folder"] if name == "sheet_cells" else []
    schema += ", folder string" if partition_cols else ""
    return SegmentedTable(sources.spark, sources.path(name), schema, partition_cols)


def _versions(
    drops: DataFrame, new_drops: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Number each file's versions by ``position``, and flag duplicates and drops to parse."""
    hashed = prefilter_by_bitmap(drops, new_drops, "drop_id").withColumn(
        "digest", sha2("content", 256)
    )
    incoming = with_target(
        hashed.drop("content").join(new_drops, "drop_id", "left_semi")
    )
    existing = ledger_entries.withColumnsRenamed(
        {"status": "was", "is_listed": "was_listed"}
    )
    versions = number_rows(
        materialize(union_by_name(existing, incoming)), FILE_KEY, DROP_ORDER
    )
    previous = versions.selectExpr(
        *FILE_KEY, "position + 1 AS position", "digest AS digest_before"
    )
    needs_parsing = (
        "target IS NOT NULL AND NOT is_repeat AND coalesce(was, 'repeat') = 'repeat'"
    )
    return materialize(
        versions.join(previous, [*FILE_KEY, "position"], "left")
        .withColumn("is_repeat", expr("(digest = digest_before) IS TRUE"))
        .withColumn("must_open", expr(needs_parsing))
    )


def _load(
    drops: DataFrame, versions: DataFrame, tables: dict[str, SegmentedTable]
) -> DataFrame:
    """Parse pending drops, update the tables, and return the updated ledger entries."""

    def with_content(df: DataFrame) -> DataFrame:
        contents = prefilter_by_bitmap(
            drops.select("drop_id", "content"), df, "drop_id"
        )
        return contents.join(df, "drop_id")

    pending = versions.filter("must_open").select(*DROP_ORDER, *FILE_KEY, "target")
    rows_by_target, failed_ids = _parse_files(with_content(pending))
    entries = materialize(_add_drop_status(versions, failed_ids))
    loaded_ids = entries.filter("must_open AND status = 'loaded'").select("drop_id")
    uncommitted_ids = entries.filter("was IS NULL OR must_open").select("drop_id")
    superseded_ids = entries.filter("was = 'loaded' AND status != 'loaded'").select(
        "drop_id"
    )
    changed_entries = entries.filter(
        "status IS DISTINCT FROM was OR is_listed != was_listed"
    )

    def get_new_rows(name: str) -> DataFrame:
        new_rows = rows_by_target[name].join(loaded_ids, "drop_id", "left_semi")
        return new_rows.withColumn("file_id", col("drop_id"))

    def load_files() -> None:
        # The write order ensures that a workbook in stored_files always has its sheet_cells rows.
        omit_content = (col("status") == "loaded") & ~col("folder").isin(
            *UNPARSED_FOLDERS
        )
        files = project(
            with_content(changed_entries.filter("is_listed")),
            *FILE_KEY,
            file_id="drop_id",
            modified_at="dropped_at",
            content=when(~omit_content, col("content")),
        )
        tables["sheet_cells"].change(
            get_new_rows("sheet_cells"), uncommitted_ids.toDF("file_id")
        )
        tables["stored_files"].change(
            files, changed_entries.select("drop_id").toDF("file_id")
        )
        if not superseded_ids.isEmpty():
            tables["sheet_cells"].change(remove=superseded_ids.toDF("file_id"))

    other_loads = (
        partial(
            tables[n].change, get_new_rows(n), uncommitted_ids.union(superseded_ids)
        )
        for n in TARGETS[1:]
    )
    run_concurrently(drops.sparkSession, load_files, *other_loads)
    return entries


def _parse_files(files: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the parsed rows by target table, and the drop ids of files that failed to parse."""
    target = col("target")
    tabs = files.filter(target == "tab_rows")
    parsed_dfs = (
        parse_workbooks(files.filter(target == "sheet_cells").drop("name", "target")),
        tab_lines(tabs),
        open_feeds(files.filter(target.isin(*FEED_LABELS)), *FEED_LABELS),
    )
    cells, lines, feeds = run_concurrently(
        files.sparkSession, *(partial(materialize, df) for df in parsed_dfs)
    )
    rows = {"sheet_cells": cells.filter("NOT failed"), "tab_rows": lines}
    rows |= {
        name: feeds.filter((target == name) & (col("line_no") > 0))
        for name in FEED_LABELS
    }
    failed_dfs = (
        cells.filter("failed"),
        tabs.select("drop_id").join(
            lines.filter("line_no = 0"), "drop_id", "left_anti"
        ),
        feeds.filter("line_no = 0 AND found IS NULL"),
    )
    return rows, union_by_name(*(df.select("drop_id") for df in failed_dfs))


def _add_drop_status(versions: DataFrame, failed_ids: DataFrame) -> DataFrame:
    """Add each drop's ``status``, and flag each file's current version with ``is_listed``."""
    initial_status = (
        when(col("is_repeat"), "repeat")
        .when(isnull("target"), "stored")
        .when(expr("is_unreadable OR was = 'failed'"), "failed")
    )
    flagged = versions.join(
        failed_ids.withColumn("is_unreadable", lit(True)), "drop_id", "left"
    )
    current_position = expr(
        "coalesce(max(position) FILTER (WHERE verdict IS NULL), max(position))"
    )
    classified = flagged.withColumn("verdict", initial_status)
    return (
        with_group_totals(
            classified, FILE_KEY, ["drop_id"], current_position.alias("standing")
        )
        .withColumn("is_listed", expr("position = standing"))
        .withColumn(
            "status", expr("coalesce(verdict, if(is_listed, 'loaded', 'replaced'))")
        )
    )


def _row_metrics(name: str, rows: DataFrame) -> DataFrame:
    """Return each row's drop id, and the total text length and numeric sum of its source values."""

    def finite_or_null(column: str) -> Column:
        return when(F.abs(col(column).cast("double")) < float("inf"), col(column))

    if name == "tab_rows":
        rows, dtypes = rows.withColumn("text", array_join("fields", "")), {
            "text": "string"
        }
    elif name == "sheet_cells":
        rows = rows.withColumnRenamed("file_id", "drop_id")
        dtypes = {"text": "string", "num": "double"}
    else:
        dtypes = stored_columns(name)
    lengths = (length(c) for c, dtype in dtypes.items() if dtype == "string")
    numbers = (
        finite_or_null(c)
        for c, dtype in dtypes.items()
        if dtype in ("bigint", "double")
    )
    return project(
        rows,
        "drop_id",
        characters=sum(map(zeroifnull, lengths), lit(0).cast("bigint")),
        total=sum(map(zeroifnull, numbers), lit(0.0)),
    )


def _append_bed_versions(drops: DataFrame, sources: Sources) -> None:
    """Append new hospital file versions to their streaming source, deduplicating by ``sha``."""
    name = "bed_versions"
    table = SegmentedTable(sources.spark, sources.path(name), SCHEMAS[name])
    files = drops.filter((col("folder") == name) & is_parquet("name"))
    dtypes = {
        c: dtype for c, dtype in get_column_types(name).items() if c != "office_id"
    }
    rows = parse_parquet_files(
        project(files, "office_id", "content", target="folder"), {name: dtypes}, ["sha"]
    )
    new_rows = rows.filter("line_no > 0").join(table.rows(), "sha", "left_anti")
    table.change(add=new_rows.dropDuplicates(["sha"]))


def _office_id_from_path() -> Column:
    return substring_index("path", "/", 1).try_cast("bigint")


def _replace_if_changed(
    name: str, listing: DataFrame, drop_dir: str, sources: Sources
) -> None:
    schema = StructType.fromDDL(SCHEMAS[name])
    table = Dataset(sources.spark, sources.path(name)).for_writing()
    files = listing.filter(col("path").rlike(_MANUAL_TABLE_PATTERNS[name]))
    if table.exists() and files.isEmpty():
        return
    rows = scan_csv_tables(
        project(files, "path", "size", office_id=_office_id_from_path()),
        drop_dir,
        schema,
    )
    rows = rows.fillna("") if name == "live_trade" else rows
    if table.exists():
        existing = table.read(schema)
        if rows.exceptAll(existing).union(existing.exceptAll(rows)).isEmpty():
            return
    table.replace(rows)
