"""Append monthly trade data to the published tables as files arrive.

A month added by a stream stays open: when another file for it arrives, the month is overwritten
with its highest-precedence rows, so it can be delivered in parts. Months loaded any other way are
closed. Each batch looks them up in a small stored summary, so its cost does not grow with history.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulary.functions.dates import parse_month
from tabulary.operators.loads import (
    compare_with_history,
    format_dates_like_history,
    mark_replaced,
)
from tabulary.operators.reshape import project
from tabulary.operators.revisions import FILE_ORDER
from tabulary.plans.trade import commodity, points
from tabulary.runtime import run_concurrently, materialized
from tabulary.sinks import Warehouse
from tabulary.sinks.history import (
    STREAMED,
    HistoryTable,
    PublishedTab,
    PublishedTradeTable,
    is_in_segment,
)
from tabulary.sources import Sources
from tabulary.sources.catalog import filter_workbooks
from tabulary.streaming.arrivals import Inbox
from tabulary.streaming.claims import CandidateTable


class MonthlyInbox(Inbox):
    """Loads the open months of ``table``. ``month`` is the name of its date column."""

    month: str
    report: str

    def __init__(
        self, warehouse: Warehouse, table: HistoryTable, candidates: CandidateTable
    ):
        self.warehouse = warehouse
        self.table = table
        self.claims = candidates
        table.adopt()

    @abstractmethod
    def read(self, sources: Sources, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the files expected to contain data, and their parsed rows."""

    def load(
        self,
        sources: Sources,
        files: DataFrame,
        retracted_files: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Replace the open months affected by the files, and report files that produced no rows."""
        eligible, rows = self.read(sources, files)
        self.table.condense(self.month)
        with materialized(self._against_closed(rows)) as parsed:
            new_rows = parsed.filter("is_unseen")
            skipped = eligible.join(parsed, "file_id", "left_anti")
            run_concurrently(
                sources.spark,
                lambda: self.claims.revise(
                    new_rows, retracted_files, self._publish, self._still_open
                ),
                lambda: self.warehouse.report(
                    f"{self.report}/batch={batch_id}", skipped
                ),
            )

    def _against_closed(self, df: DataFrame) -> DataFrame:
        closed_months = self.table.rows_of(self.table.outline()).filter(
            ~is_in_segment(STREAMED)
        )
        return compare_with_history(df, closed_months, self.month)

    def _still_open(self, months: DataFrame) -> DataFrame:
        return self._against_closed(months).filter("is_unseen").select(months.columns)

    def _publish(self, changes: DataFrame) -> None:
        months = project(changes, "office_id", period=self.month)
        streamed = self.table.rows_of(self.table.outline()).filter(
            is_in_segment(STREAMED)
        )
        streamed = streamed.withColumn("period", parse_month(self.month))
        upserts = format_dates_like_history(
            changes.filter("file_id IS NOT NULL"), self.month
        )
        self.table.upsert(
            mark_replaced(streamed, months, months.columns), upserts, STREAMED
        )


class CommodityInbox(MonthlyInbox):
    """Loads commodity exports, taking each row of a month from the latest export containing it."""

    folder, month, report = commodity.FOLDER, "month", "stream_commodity_skipped_files"

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        candidates_name: str = "commodity_claims",
    ):
        schema = (
            "office_id bigint, state string, type_of_trade string, hs string, country string, "
            "month date, trade_values double, "
            "date_text string, name string, file_id bigint, c int, r int"
        )
        merge_args = commodity.KEY, commodity.PRECEDENCE, ["office_id", self.month]
        table = PublishedTradeTable(warehouse, sources)
        super().__init__(
            warehouse,
            table,
            CandidateTable(warehouse, candidates_name, schema, *merge_args),
        )

    def read(self, sources: Sources, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the workbooks and CSV files, and their parsed rows."""
        rows = commodity.read_exports(sources.for_files(files), files)
        return commodity.filter_export_files(files), rows


class BorderInbox(MonthlyInbox):
    """Loads border trade workbooks, taking each month entirely from its latest workbook."""

    folder, month, report = points.FOLDER, "date", "stream_points_skipped_files"

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        candidates_name: str = "border_claims",
    ):
        schema = (
            "office_id bigint, date date, state string, point string, type_of_trade string, "
            "value double, file_id bigint, updated_as_of date, date_text string, name string"
        )
        keys = ["office_id", self.month]
        tab = PublishedTab(warehouse, sources, points.TAB, points.TAB_COLUMNS)
        super().__init__(
            warehouse,
            tab,
            CandidateTable(warehouse, candidates_name, schema, keys, FILE_ORDER, keys),
        )

    def read(self, sources: Sources, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the workbooks, and their rows with ``updated_as_of`` set to the run date."""
        workbooks = filter_workbooks(files)
        rows = points.read_releases(sources.for_files(workbooks), workbooks)
        return workbooks, rows.withColumn("updated_as_of", lit(self.warehouse.run_date))


def stream_append_commodity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new commodity exports into the published table, and return all rows streamed so far."""
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    inbox = CommodityInbox(sources, warehouse)
    inbox.follow(sources, warehouse, files_per_batch)
    return inbox.claims.winners().drop("date_text", *commodity.PRECEDENCE)


def stream_append_points(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new border trade workbooks into the published tab, and return all rows streamed so far.

    Each month is taken entirely from its latest workbook, identified by ``file_id``.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    inbox = BorderInbox(sources, warehouse)
    inbox.follow(sources, warehouse, files_per_batch)
    return inbox.claims.winners().drop("updated_as_of", "date_text", "name")
