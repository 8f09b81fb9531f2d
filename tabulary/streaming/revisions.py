"""Apply editions and releases as revisions. Late-arriving data never overwrites a newer release."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulary.operators.joins import join_null_safe, build_pushdown_filter
from tabulary.operators.layout import get_valid_rows, with_validation_status
from tabulary.operators.loads import mark_replaced
from tabulary.operators.reshape import union_by_name
from tabulary.operators.revisions import FILE_ORDER
from tabulary.plans.gdp import per_capita
from tabulary.plans.gdp.per_capita import KEY
from tabulary.plans.property.tables import SALES
from tabulary.runtime import run_concurrently, materialized
from tabulary.sinks import Warehouse
from tabulary.sinks.history import STREAMED, PublishedTab, is_in_segment
from tabulary.sources import Sources
from tabulary.sources.catalog import filter_workbooks
from tabulary.sources.schemas import SCHEMAS, column_names
from tabulary.streaming.arrivals import Inbox
from tabulary.streaming.claims import CandidateTable


class EditionInbox(Inbox):
    """Loads GDP per capita editions, which supersede existing rows for the same state and year.

    Superseded rows are archived in a separate table and restored once no edition covers them.
    """

    folder = per_capita.FOLDER

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        candidates_name: str = "edition_claims",
    ):
        schema = (
            "office_id bigint, state string, year int, gdp_per_capita double, national double, "
            "status string, edition int, name string, file_id bigint, r int, c int"
        )
        self.warehouse = warehouse
        self.claims = CandidateTable(
            warehouse, candidates_name, schema, KEY, per_capita.PRECEDENCE, unit=KEY
        )
        self.table = PublishedTab(
            warehouse, sources, per_capita.TAB, per_capita.TAB_COLUMNS
        )
        self.table.adopt()
        archive_schema = f"{SCHEMAS['tab_rows']}, state string, year string"
        self._displaced = warehouse.keyed_table(
            "displaced_gdp_capita", archive_schema, parted_by=KEY[:1]
        )

    def load(
        self,
        sources: Sources,
        files: DataFrame,
        retracted_files: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Upsert the rows affected by the files, and report workbooks that produced no rows."""
        workbooks = filter_workbooks(files)
        report_name = f"stream_gdp_failed_workbooks/batch={batch_id}"
        parsed = per_capita.read_editions(sources.for_files(workbooks), workbooks)
        with materialized(parsed) as new_rows:
            self.claims.revise(new_rows, retracted_files, self._publish)
            failed_workbooks = workbooks.join(new_rows, "file_id", "left_anti")
            self.warehouse.report(report_name, failed_workbooks, logging.ERROR)

    def _publish(self, changes: DataFrame) -> None:
        upserts = changes.filter("file_id IS NOT NULL")
        office_filter = build_pushdown_filter(changes, "office_id")
        existing = mark_replaced(self.table.rows(), changes, KEY)
        # Archive superseded rows before replacing them, so an interrupted run cannot lose them.
        self._displaced.upsert(
            existing.filter(
                office_filter & existing.is_replaced & ~is_in_segment(STREAMED)
            ),
            KEY,
        )
        retracted_keys = changes.select(*KEY).subtract(upserts.select(*KEY))
        restored = self._displaced.matching(retracted_keys).select(
            column_names("tab_rows")
        )
        new_rows = upserts.withColumn(
            "updated_as_of", lit(self.warehouse.run_date.year)
        )
        self.table.upsert(existing, new_rows, STREAMED, office_filter, restored)


class SalesInbox(Inbox):
    """Loads property sales releases, taking each quarter entirely from its latest release."""

    folder = SALES.folder

    def __init__(self, warehouse: Warehouse):
        schema = (
            "office_id bigint, date date, price_range string, sector string, number double, "
            "value_rm double, release date"
        )
        self.warehouse = warehouse
        self._quarter = ["office_id", "date"]
        self.table = warehouse.keyed_table(
            "current_property_sales",
            schema,
            parted_by=["office_id"],
            keys=self._quarter,
        )
        merge_args = self._quarter, ["release", *FILE_ORDER], self._quarter
        candidate_schema = f"{schema}, name string, file_id bigint"
        self.claims = CandidateTable(
            warehouse, "sales_claims", candidate_schema, *merge_args
        )

    def load(
        self,
        sources: Sources,
        files: DataFrame,
        retracted_files: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Replace the quarters affected by the files, and report undated and invalid workbooks."""
        workbooks = filter_workbooks(files).withColumn(
            "release", SALES.release_of("name")
        )
        eligible = workbooks.filter(SALES.counts("release"))
        undated = workbooks.filter("release IS NULL").withColumn(
            "verdict", lit("undated")
        )
        with materialized(SALES.read(sources.for_files(eligible), eligible)) as parsed:
            rejected = union_by_name(
                with_validation_status(eligible, parsed).filter("verdict != 'ok'"),
                undated,
            )
            new_rows = get_valid_rows(parsed).filter(SALES.counts("date"))
            report_name = f"stream_sales_rejected_workbooks/batch={batch_id}"
            run_concurrently(
                sources.spark,
                lambda: self.claims.revise(new_rows, retracted_files, self._publish),
                lambda: self.warehouse.report(report_name, rejected),
            )

    def _publish(self, changes: DataFrame) -> None:
        self.table.change(
            changes.filter("file_id IS NOT NULL"), changes.select(self._quarter)
        )


def stream_upsert_gdp(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new GDP per capita editions, and return the published tab.

    ``edition`` is the last year covered by the row's source edition, or null for older history.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    inbox = EditionInbox(sources, warehouse)
    inbox.follow(sources, warehouse, files_per_batch)
    editions = inbox.claims.winners().selectExpr(
        *KEY[:2], "string(year) AS year", "edition"
    )
    published = per_capita.cast_figures(
        join_null_safe(inbox.table.rows(), editions, KEY, "left")
    )
    return published.select(*KEY, "gdp_per_capita", "national", "status", "edition")


def stream_sales_releases(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each quarter's property sales from its latest release, and return the table.

    Unlike the batch job, this tolerates gaps. Undated and invalid workbooks are reported without
    blocking the load.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    inbox = SalesInbox(warehouse)
    inbox.follow(Sources(spark, data_dir), warehouse, files_per_batch)
    return inbox.table.rows()
