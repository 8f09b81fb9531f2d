"""Stream raw file drops into the published tables, retracting rows from superseded versions.

Keyed state tracks the active version of each file and converts drops into change events: the new
active version and a retraction of the previous one. The inboxes then publish only affected rows.
"""

import logging
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    make_date,
    sha2,
    split,
    when,
)
from pyspark.sql.streaming.state import GroupState

from tabulary.functions.dates import parse_month
from tabulary.functions.names import is_workbook
from tabulary.functions.numbers import to_int, to_number, total
from tabulary.ingest import FILE_KEY, record_drops
from tabulary.operators.reshape import project, union_by_name
from tabulary.runtime import (
    run_concurrently,
    materialized,
    pickle_module_by_value,
    repartition_across_cores,
)
from tabulary.sinks import Warehouse
from tabulary.sinks.history import STREAMED, HistoryTable, is_in_segment
from tabulary.sources import Sources
from tabulary.sources.drops import DROP_ORDER
from tabulary.sources.folders import list_folder
from tabulary.sources.xlsx import is_readable, parse_workbooks
from tabulary.streaming.arrivals import run_until_caught_up
from tabulary.streaming.revisions import EditionInbox
from tabulary.streaming.trade import BorderInbox, CommodityInbox

INBOXES = (EditionInbox, BorderInbox, CommodityInbox)
FOLDERS = [inbox.folder for inbox in INBOXES]

_CHANGE_SCHEMA = "office_id long, folder string, name string, change string, file_id long, content binary"
_STATE_SCHEMA = "dropped_at string, drop_id long, file_id long, digest string"


def stream_publish_drops(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish new drops to the GDP per capita table and both trade tables, and summarize them.

    Drops come from the ``dropped_files`` table, or from the ``<office_id>/<inbox>`` folders under
    ``drop_dir``. The final tables are the same as if only the active versions had been dropped.
    The result counts, per period, the pre-existing rows (``held_rows``) and the rows loaded from
    drops (``loaded_rows``).
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    factories = (
        partial(cls, sources, warehouse, f"{cls.folder}_drop_claims") for cls in INBOXES
    )
    editions, border, commodities = inboxes = run_concurrently(spark, *factories)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        def filter_changes(change_type: str) -> DataFrame:
            return changes.where(col("change") == change_type).drop("change")

        workbooks = (
            filter_changes("stands").where(is_workbook("name")).drop("folder", "name")
        )
        changed_folders = {
            row.folder
            for row in filter_changes("stands").select("folder").distinct().collect()
        }
        unreadable = filter_changes("unreadable").drop("content")
        report_name = f"stream_unreadable_drops/batch={batch_id}"
        with materialized(parse_workbooks(workbooks)) as cells:
            batch_sources = sources.with_tables(sheet_cells=cells)
            tasks = [partial(warehouse.report, report_name, unreadable, logging.ERROR)]
            for inbox in (
                inbox for inbox in inboxes if inbox.folder in changed_folders
            ):
                in_folder = col("folder") == inbox.folder
                files = filter_changes("stands").where(in_folder), filter_changes(
                    "retracted"
                ).where(in_folder)
                tasks.append(partial(inbox.load, batch_sources, *files, batch_id))
            run_concurrently(spark, *tasks)

    drop_source = _sync_drop_journal(drop_dir, warehouse) if drop_dir else sources
    drops = drop_source.stream("dropped_files", files_per_batch).where(
        col("folder").isin(FOLDERS)
    )
    run_until_caught_up(track_file_changes(drops), process_batch, "drops", warehouse)

    year = to_int("year")
    year_start = when(year.between(1900, 2100), make_date(year, lit(1), lit(1)))
    metrics = union_by_name(
        _select_metric_values(editions.table, year_start, "gdp_per_capita"),
        _select_metric_values(border.table, parse_month("date"), "value"),
        _select_metric_values(commodities.table, parse_month("month"), "trade_values"),
    )
    return metrics.groupBy("office_id", "dataset", "period").agg(
        count_if(~col("is_loaded")).alias("held_rows"),
        count_if("is_loaded").alias("loaded_rows"),
        total("value").alias("value_total"),
        count_if(isnull("value")).alias("missing_values"),
    )


def track_file_changes(drops: DataFrame) -> DataFrame:
    """Convert a stream of drops into events marking a ``file_id`` active, retracted or unreadable.

    Versions of a file share an office, folder and name. The latest in drop order is active
    (``stands``) regardless of arrival order, except that an unreadable workbook never supersedes
    another version. A version with the same content as the active one emits no event.
    """
    for module in (__name__, is_readable.__module__):
        pickle_module_by_value(module)
    enriched = repartition_across_cores(drops, "drop_id").withColumns(
        {
            "dropped_at": col("dropped_at").cast("string"),
            "digest": coalesce(sha2("content", 256), lit("")),
            "is_workbook": is_workbook("name"),
        }
    )
    prefiltered = enriched.mapInArrow(
        _prefilter_drops, f"{enriched.schema.toDDL()}, is_unreadable boolean"
    )
    # Unreadable drops need no state, so each gets its own group even if the file name repeats.
    subgroup_key = expr("if(is_unreadable, string(drop_id), '')")
    groups = prefiltered.withColumn("lane", subgroup_key).groupBy(*FILE_KEY, "lane")
    return groups.applyInPandasWithState(
        _update_file_state, _CHANGE_SCHEMA, _STATE_SCHEMA, "append", "NoTimeout"
    )


def _prefilter_drops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag unreadable drops, and deduplicate the rest to the latest per file in each batch."""
    for batch in batches:
        batch = batch.sort_by([(column, "ascending") for column in DROP_ORDER])
        unreadable_indices, latest_indices = [], {}
        for i, drop in enumerate(batch.to_pylist()):
            if drop["is_workbook"] and not is_readable(drop["content"]):
                unreadable_indices.append(i)
            else:
                latest_indices[tuple(map(drop.get, FILE_KEY))] = i
        flags = pa.array(
            [True] * len(unreadable_indices) + [False] * len(latest_indices), pa.bool_()
        )
        selected = batch.take(
            pa.array([*unreadable_indices, *latest_indices.values()], pa.int64())
        )
        yield selected.append_column("is_unreadable", flags)


def _update_file_state(
    key: tuple, drops: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    *file_key, subgroup_key = key
    latest = max(
        (drop for pdf in drops for drop in pdf.itertuples()),
        key=lambda drop: (drop.dropped_at, drop.drop_id),
    )
    sort_key, changes = (latest.dropped_at, latest.drop_id), []
    *previous_sort_key, active_file_id, active_digest = state.getOption or (
        "",
        0,
        None,
        None,
    )
    if subgroup_key:
        changes.append(("unreadable", latest.drop_id, None))
    elif sort_key > tuple(previous_sort_key):
        if latest.digest != active_digest:
            changes += [("retracted", active_file_id, None)] if state.exists else []
            changes.append(("stands", active_file_id := latest.drop_id, latest.content))
        state.update((*sort_key, active_file_id, latest.digest))
    if changes:
        rows = [(*file_key, *change) for change in changes]
        yield pd.DataFrame(rows, columns=[*FILE_KEY, "change", "file_id", "content"])


def _sync_drop_journal(drop_dir: str, warehouse: Warehouse) -> Sources:
    """Update and return the journal, whose ``dropped_files`` holds every inbox drop seen so far.

    Spark tasks list the directory tree and copy new files into the journal. Stream offsets refer to
    the journal, so a replayed batch reads the same bytes even if the folder has since changed.
    """
    journal = Sources(warehouse.spark, f"{warehouse.root}/streams/journal")
    in_inbox = get(split("path", "/"), 1).isin(FOLDERS)
    record_drops(
        list_folder(warehouse.spark, drop_dir).where(in_inbox), drop_dir, journal
    )
    return journal


def _select_metric_values(
    table: HistoryTable, period: Column, value_col: str
) -> DataFrame:
    return project(
        table.rows(),
        "office_id",
        dataset=lit(table.name),
        period=period,
        value=to_number(value_col),
        is_loaded=is_in_segment(STREAMED),
    )
