"""Health checks that span all published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    trunc,
    when,
)

from tabulary.functions.dates import parse_sheet_date, parse_month, year_start
from tabulary.functions.names import is_workbook
from tabulary.functions.numbers import to_int
from tabulary.functions.text import empty_to_null, trim
from tabulary.operators.quality import find_missing_periods
from tabulary.operators.reshape import project, union_by_name
from tabulary.plans.gdp import per_capita
from tabulary.plans.prices import PRICE_INDEXES
from tabulary.plans.property.tables import PRICES, QUARTERLY, TABLES
from tabulary.plans.trade import commodity, points
from tabulary.plans.transport import PLAUSIBLE_YEARS
from tabulary.sinks import Warehouse
from tabulary.sinks.history import get_current_sources
from tabulary.sources import Sources
from tabulary.sources.tabs import unpivot_fields

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
SKETCH_PRECISION = 14


def check_period_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List months missing from published tables and releases missing from their source folders.

    A series that exists but has no parseable periods yields one row with a null period.
    """
    tabs = [index.tab for index in PRICE_INDEXES]
    sources = get_current_sources(spark, data_dir, warehouse).narrowed_to(*tabs)
    trade = sources.table(commodity.TABLE)
    date_strings = union_by_name(
        project(trade, "office_id", tab=lit(commodity.TABLE), date="month"),
        sources.tab(*tabs, date="date").select("office_id", "tab", "date"),
        sources.tab_lines(*tabs).filter("line_no = 0").select("office_id", "tab"),
    ).distinct()
    monthly = project(
        date_strings,
        "office_id",
        series="tab",
        period=parse_month("date"),
        months=lit(1),
    )
    releases = (
        project(
            sources.files(table.folder),
            "office_id",
            series="folder",
            period=when(is_workbook("name"), table.release_of("name")),
            months=lit(table.months),
            start=lit(table.since),
        )
        for table in TABLES
        if table.since
    )
    series_keys = ["office_id", "series", "months", "start"]
    gaps = find_missing_periods(
        union_by_name(monthly, *releases), series_keys, col("months"), col("start")
    )
    return gaps.select("office_id", "series", "period")


def check_freshness(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report which published tables lag behind their sources, and by how many periods.

    ``pending`` counts source periods after the latest published period. Besides ``stale`` and
    ``current``, a table's status can be ``ahead``, ``no_source`` or ``unpublished``.
    """
    sources = get_current_sources(spark, data_dir, warehouse)
    pending_expr = "filter(offered, period -> published_latest IS NULL OR period > published_latest)"
    status = (
        when(isnull("source_latest"), "no_source")
        .when(isnull("published_latest"), "unpublished")
        .when(expr("pending > 0"), "stale")
        .when(expr("published_latest > source_latest"), "ahead")
        .otherwise("current")
    )
    # The collected set stays small because it is bounded by the number of calendar periods.
    return (
        union_by_name(_source_periods(sources), _published_periods(sources))
        .dropna("all", subset=["offered", "published"])
        .groupBy("office_id", "dataset")
        .agg(
            collect_set("offered").alias("offered"),
            F.max("published").alias("published_latest"),
        )
        .selectExpr(
            "office_id",
            "dataset",
            "array_max(offered) AS source_latest",
            "published_latest",
            f"bigint(size({pending_expr})) AS pending",
        )
        .withColumn("status", status)
    )


def _source_periods(sources: Sources) -> DataFrame:
    """Return the source periods available to each table's load job."""
    feed = sources.feed("price_feed")
    editions = per_capita.read_editions(sources, sources.workbooks(per_capita.FOLDER))
    datasets = [
        *(
            (index.tab, index.incoming(feed), trunc("date", "month"))
            for index in PRICE_INDEXES
        ),
        (
            points.TAB,
            points.read_releases(sources, sources.workbooks(points.FOLDER)),
            "date",
        ),
        (
            commodity.TABLE,
            commodity.read_exports(sources, sources.files(commodity.FOLDER)),
            "month",
        ),
        (per_capita.TAB, editions, year_start("year")),
        *((table.live_tab, table.workbooks(sources), "release") for table in TABLES),
    ]
    return union_by_name(
        *(
            project(df, "office_id", dataset=lit(name), offered=period)
            for name, df, period in datasets
        )
    )


def _published_periods(sources: Sources) -> DataFrame:
    monthly = [index.tab for index in PRICE_INDEXES]
    yearly = [per_capita.TAB, PRICES.live_tab]
    quarterly = [table.live_tab for table in TABLES if table.months == QUARTERLY]
    tabs = sources.tab(
        *monthly, *yearly, *quarterly, points.TAB, month="date", day="Date", year="Year"
    )
    trade = project(
        sources.table(commodity.TABLE), "office_id", "month", tab=lit(commodity.TABLE)
    )
    # Date strings have low cardinality, so deduplicate before parsing.
    date_strings = union_by_name(tabs.drop("line_no", "fields"), trade).distinct()
    tab, year = col("tab"), to_int("year")
    period = (
        when(tab.isin(yearly), year_start(when(year.between(*PLAUSIBLE_YEARS), year)))
        .when(tab.isin(quarterly), trunc(parse_sheet_date("day"), "quarter"))
        .otherwise(
            parse_month(when(tab == points.TAB, col("day")).otherwise(col("month")))
        )
    )
    return project(date_strings, "office_id", dataset="tab", published=period)


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile each column of each tab across all offices.

    Distinct counts are estimated with mergeable HyperLogLog sketches to avoid shuffling raw values.
    """
    sketch = hll_sketch_agg("value", SKETCH_PRECISION)
    return (
        unpivot_fields(
            get_current_sources(spark, data_dir, warehouse).table("tab_rows")
        )
        .withColumn("value", empty_to_null(trim("field")))
        .groupBy("tab", "column_name")
        .agg(
            expr("count_if(line_no = 0) AS offices"),
            count("value").alias("filled"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )
    )
