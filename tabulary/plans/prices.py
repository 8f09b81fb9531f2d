"""Monthly consumer and producer price indexes.

The feed starts later than the published tables and revises their recent months, so loads are
append-only: they add new months and leave published history unchanged.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    trunc,
    when,
)

from tabulary.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT, parse_month
from tabulary.functions.numbers import numbers_match, to_number
from tabulary.functions.text import empty_to_null
from tabulary.operators.loads import months_to_append
from tabulary.operators.reshape import project, union_by_name
from tabulary.runtime import run_concurrently
from tabulary.sinks import Warehouse
from tabulary.sinks.history import PublishedTab, get_current_sources
from tabulary.sources import Sources

# Index levels, as opposed to growth rates. A file without a series column contains only levels.
LEVELS_FILTER = "series = 'abs'"
LEVELS_OR_NULL_FILTER = "series = 'abs' OR series IS NULL"


@dataclass(frozen=True)
class PriceIndex:
    """Configuration for one price feed dataset and its published tab."""

    name: str
    delivered: tuple[str, ...]
    series: str = "true"
    since: date | None = None
    date_format: str = DAY_FIRST_FORMAT
    retired: tuple[str, ...] = ()

    @property
    def tab(self) -> str:
        """The name of the published tab."""
        return f"live_{self.name}"

    def incoming(self, feed_df: DataFrame) -> DataFrame:
        """Filter the feed to this index's dataset, series and date range, dropping null dates."""
        date_filter = col("date") >= self.since if self.since else isnotnull("date")
        df = feed_df.filter((col("dataset") == self.name) & date_filter).filter(
            self.series
        )
        return df.select("office_id", *self.delivered)

    def dated_copy(self, feed_df: DataFrame) -> DataFrame:
        """Return the incoming rows for the CSV snapshot, with dates in ``date_format``."""
        return self.incoming(feed_df).withColumn(
            "date", F.date_format("date", self.date_format)
        )


_DIVISION_COLUMNS = ("date", "division", "index")
CPI_STATE = PriceIndex(
    "cpi_state", ("state", *_DIVISION_COLUMNS), date_format=ISO_FORMAT
)
CPI_NATIONAL = PriceIndex(
    "cpi_national", _DIVISION_COLUMNS, LEVELS_OR_NULL_FILTER, date(2010, 1, 1)
)
CPI_CORE = PriceIndex(
    "cpi_core", _DIVISION_COLUMNS, LEVELS_OR_NULL_FILTER, date(2018, 1, 1)
)
PPI = PriceIndex(
    "ppi", ("date", "index"), LEVELS_FILTER, retired=("series", "index_sa")
)
PRICE_INDEXES = (CPI_STATE, CPI_NATIONAL, CPI_CORE, PPI)


def refresh_index(
    index: PriceIndex, sources: Sources, warehouse: Warehouse
) -> DataFrame:
    """Append the months missing from an index's tab and return the updated tab.

    Also writes a dated CSV snapshot of the incoming rows and reports the published columns that the
    feed does not populate. ``appended`` flags the rows added by this run.
    """
    feed_df = sources.feed("price_feed")
    incoming_df = index.incoming(feed_df)
    columns = [*index.delivered, *index.retired]
    tab = PublishedTab(warehouse, sources, index.tab, dict(zip(columns, columns)))
    snapshot_df = index.dated_copy(feed_df)
    run_concurrently(
        sources.spark, tab.adopt, lambda: warehouse.snapshot(index.name, snapshot_df)
    )
    run_concurrently(
        sources.spark,
        lambda: tab.append(
            months_to_append(incoming_df, tab.rows(), "date", index.date_format)
        ),
        lambda: warehouse.report(
            f"{index.name}_unfilled_columns", tab.unfilled_columns(incoming_df)
        ),
    )
    numeric_exprs = {
        column: to_number(column) for column in columns if column.startswith("index")
    }
    return project(
        tab.rows().withColumns(numeric_exprs),
        "office_id",
        *columns,
        appended=tab.is_new(),
    )


def cpi_state_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new months of the consumer price index by state and division."""
    return refresh_index(
        CPI_STATE, Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    )


def cpi_national_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new months of the national consumer price index, from 2010 on."""
    warehouse = warehouse or Warehouse.trial(spark)
    return refresh_index(CPI_NATIONAL, Sources(spark, data_dir), warehouse)


def cpi_core_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new months of the core consumer price index, from 2018 on."""
    return refresh_index(
        CPI_CORE, Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    )


def ppi_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new months of the producer price index.

    The tab's ``series`` and ``index_sa`` columns are no longer loaded and stay blank in new rows.
    """
    df = refresh_index(
        PPI, Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    )
    return df.select("office_id", "series", "date", "index", "index_sa", "appended")


def price_unapplied_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List revised index values that append-only loads will never apply to the published tabs.

    Compares the first published row for each state, division and month with the feed's maximum
    index level for that key. Keys present on only one side do not count as revisions.
    """
    sources = get_current_sources(spark, data_dir, warehouse)
    dimension_columns = ("office_id", "state", "division")
    feed_df = project(
        sources.feed("price_feed").filter(LEVELS_OR_NULL_FILTER),
        *dimension_columns,
        "dataset",
        month=trunc("date", "month"),
        feed_index="index",
    )
    tabs_df = sources.tab(
        *(index.tab for index in PRICE_INDEXES),
        state="state",
        division="division",
        date="date",
        index="index",
    )
    published_df = project(
        tabs_df,
        *dimension_columns,
        "line_no",
        dataset=regexp_replace("tab", "^live_", ""),
        month=parse_month("date"),
        held_index=to_number("index"),
    )
    return (
        union_by_name(feed_df.dropna(subset=["month", "feed_index"]), published_df)
        .groupBy("office_id", "dataset", "state", "division", "month")
        .agg(
            min_by("held_index", "line_no").alias("held_index"),
            F.max("feed_index").alias("feed_index"),
            count("line_no").alias("held_rows"),
        )
        .filter("held_rows > 0 AND feed_index IS NOT NULL")
        .filter(~numbers_match("held_index", "feed_index"))
        .drop("held_rows")
    )


def price_load_status(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each feed month as ``loaded``, ``partial`` or ``pending`` in its published tab.

    The next refresh appends a ``pending`` month, but never backfills a ``partial`` one. Status is
    based on distinct keys, so duplicate rows do not affect it. The key is state and division, where
    the index has those columns; null and empty strings are treated as the same, valid key value.
    """
    sources = get_current_sources(spark, data_dir, warehouse)
    feed_df = sources.feed("price_feed")
    tab_names = [index.tab for index in PRICE_INDEXES]
    incoming_dfs = (
        index.incoming(feed_df).withColumns(
            {"tab": lit(index.tab), "month": trunc("date", "month")}
        )
        for index in PRICE_INDEXES
    )
    published_df = sources.tab(
        *tab_names, state="state", division="division", month="date"
    )

    def build_key_expr(name: str) -> Column:
        tabs_with_column = [
            index.tab for index in PRICE_INDEXES if name in index.delivered
        ]
        return when(col("tab").isin(tabs_with_column), empty_to_null(name))

    status = (
        when(expr("held_keys = 0"), "pending")
        .when(expr("missing_keys > 0"), "partial")
        .otherwise("loaded")
    )
    return (
        union_by_name(
            published_df.withColumn("month", parse_month("month")), *incoming_dfs
        )
        .groupBy(
            "office_id",
            "tab",
            "month",
            build_key_expr("state"),
            build_key_expr("division"),
        )
        .agg(
            expr("any(line_no IS NULL) AS offered"),
            expr("any(line_no IS NOT NULL) AS held"),
        )
        .groupBy("office_id", "tab", "month")
        .agg(
            expr("count_if(offered) AS feed_keys"),
            expr("count_if(held) AS held_keys"),
            expr("count_if(NOT held) AS missing_keys"),
        )
        .filter("feed_keys > 0")
        .withColumn("status", status)
    )
