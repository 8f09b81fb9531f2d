"""Incrementally load two typed feeds from file drops using the generic append and upsert loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, isnull, lit

from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Table, Warehouse
from tabulary.sinks.table import LoadResult
from tabulary.sources import Sources
from tabulary.sources.drops import DROP_ORDER, feed_drops, open_feeds, stored_columns
from tabulary.sources.schemas import SCHEMAS

SURVEY_KEY = ("office_id", "topic", "area_level", "date", "state", "district")
KEYS = {"household_feed": SURVEY_KEY}


def append_any_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each office's missing months to the hospital feed and return the stored table.

    All rows for a month come from the first file drop that contains it, identified by ``drop_id``.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    table, incoming = _load_table_and_drops(
        "bed_feed", Sources(spark, data_dir), warehouse
    )
    _report(
        "bed_feed",
        table.append_months(incoming, "date", ["office_id"], DROP_ORDER),
        warehouse,
    )
    return table.rows()


def upsert_any_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert survey file drops into the household feed and return the stored table.

    The rows for a key come from the latest file drop that contains it, identified by ``drop_id``.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    table, incoming = _load_table_and_drops(
        "household_feed", Sources(spark, data_dir), warehouse
    )
    _report("household_feed", table.upsert(incoming, SURVEY_KEY, DROP_ORDER), warehouse)
    return table.rows()


def _load_table_and_drops(
    feed: str, sources: Sources, warehouse: Warehouse
) -> tuple[Table, DataFrame]:
    """Return the feed's table, initialized from the input if needed, and the rows of all its drops.

    File drops that are unreadable or missing any of the table's columns are reported.
    """
    schema = f"{SCHEMAS[feed]}, drop_id bigint"
    table = warehouse.keyed_table(
        feed, schema, parted_by=["office_id"], keys=KEYS.get(feed, ())
    )

    def initialize_table() -> None:
        table.create(sources.feed(feed).withColumn("drop_id", lit(None)))

    def read_drops() -> DataFrame:
        parsed = materialize(
            open_feeds(feed_drops(sources.table("dropped_files"), feed), feed)
        )
        missing_columns = array_except(lit(list(stored_columns(feed))), "found").alias(
            "lacking"
        )
        files = parsed.filter("line_no = 0").select(
            "drop_id",
            "office_id",
            "name",
            isnull("found").alias("unreadable"),
            missing_columns,
        )
        warehouse.report(
            f"{feed}_flawed_drops", files.filter("unreadable OR size(lacking) > 0")
        )
        return parsed.filter("line_no > 0")

    return table, run_concurrently(sources.spark, initialize_table, read_drops)[1]


def _report(feed: str, result: LoadResult, warehouse: Warehouse) -> None:
    counts = warehouse.spark.sql(
        f"SELECT {result.kept}L AS kept, {result.delivered}L AS delivered"
    )
    warehouse.report(f"{feed}_load", counts, logging.INFO)
