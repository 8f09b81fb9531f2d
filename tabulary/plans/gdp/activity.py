"""State GDP by economic activity and sub-sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    regexp_replace,
    struct,
    substring,
    when,
)

from tabulary.functions.dates import year_status
from tabulary.functions.numbers import to_int, to_number, total
from tabulary.functions.text import sentence_case
from tabulary.operators.joins import recode
from tabulary.operators.reshape import project, union_by_name
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

STATE_TAB = "gdp_state_activity"
NATIONAL_TAB = "gdp_national_activity"
STATE_TOTAL_TAB = "gdp_state_total"

IMPORT_DUTIES = "Import duties"
MAIN_ACTIVITIES = (
    "Agriculture",
    "Mining and quarrying",
    "Construction",
    "Manufacturing",
    "Services",
    IMPORT_DUTIES,
)

# From this year on, all activities except these three have sub-sector rows and a subtotal.
FIRST_DETAILED_YEAR = 2015
UNDIVIDED_ACTIVITIES = ("Agriculture", "Mining and Quarrying", "Import Duties")

_HEADERS = {
    "year": "Year",
    "base_year": "Base Year",
    "state": "State",
    "activity": "Kind of Economic Activity",
    "subsector": "Sub Kind of Economic Activity",
    "gdp": "Value RM Million",
}
_KEY = ("year", "base_year", "state", "activity")


def state_subsectors(sources: Sources) -> DataFrame:
    """Read the state table, cast its numeric columns and normalize its labels."""
    df = sources.tab(STATE_TAB, **_HEADERS)
    for column in ("activity", "subsector"):
        df = recode(df, column, sources.vocabulary(column))
    return df.withColumns(
        {
            "status": year_status("year"),
            "year": to_int(substring("year", 1, 4)),
            "base_year": to_int("base_year"),
            "state": regexp_replace("state", r"^W\.P(?!\.)", "W.P."),
            "gdp": to_number("gdp"),
        }
    )


def _state_activities(sources: Sources) -> DataFrame:
    """Return each activity's published total, falling back to the sum of its sub-sectors."""
    labels = {column: sentence_case(column) for column in ("activity", "subsector")}
    activity = col("activity")
    is_total = (activity == col("subsector")) | (activity == IMPORT_DUTIES)
    published_total = min_by(struct("gdp", "status"), when(is_total, col("line_no")))
    return (
        state_subsectors(sources)
        .withColumns(labels)
        .groupBy("office_id", *_KEY)
        .agg(published_total.alias("published"), total("gdp").alias("summed"))
        .selectExpr(
            "office_id",
            *_KEY,
            "if(published IS NULL, summed, published.gdp) AS gdp",
            "if(published IS NULL, 'calculated', published.status) AS status",
        )
    )


def _national_activities(sources: Sources) -> DataFrame:
    """Aggregate half-yearly national GDP into annual totals for the main activities."""
    is_duty = col("activity").contains("Import")
    df = sources.tab(NATIONAL_TAB, **_HEADERS).withColumns(
        {
            "year": to_int("year"),
            "base_year": to_int("base_year"),
            "state": lit("National"),
            "activity": when(is_duty, IMPORT_DUTIES).otherwise(
                sentence_case("activity")
            ),
        }
    )
    main_activities = df.filter(col("activity").isin(*MAIN_ACTIVITIES))
    return main_activities.groupBy("office_id", *_KEY).agg(
        total(to_number("gdp")).alias("gdp")
    )


def _state_totals(sources: Sources) -> DataFrame:
    return project(
        sources.tab(STATE_TOTAL_TAB, **_HEADERS),
        "office_id",
        year=to_int("year"),
        base_year=to_int(substring("base_year", 1, 4)),
        state=regexp_replace("state", "^WP", "W.P."),
        activity=lit("Total"),
        gdp=to_number("gdp"),
    )


def gdp_by_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish GDP by state and activity, including national values and state totals.

    If a state has no published total for an activity, its sub-sectors are summed and the status is
    ``calculated``.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    sources = Sources(spark, data_dir).narrowed_to(
        STATE_TAB, NATIONAL_TAB, STATE_TOTAL_TAB
    )
    df = union_by_name(
        _state_activities(sources),
        _national_activities(sources),
        _state_totals(sources),
    )
    output_df = df.withColumn("updated_as_of", lit(warehouse.run_date.year))
    return warehouse.publish("gdp_by_activity", output_df, order=_KEY).drop(
        "updated_as_of"
    )


def gdp_by_subsector(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish state GDP by sub-sector, excluding subtotals to avoid double counting."""
    warehouse = warehouse or Warehouse.trial(spark)
    is_subtotal = expr(f"year >= {FIRST_DETAILED_YEAR} AND activity = subsector")
    is_subtotal &= ~col("activity").isin(*UNDIVIDED_ACTIVITIES)
    df = state_subsectors(Sources(spark, data_dir)).filter(
        ~is_subtotal.eqNullSafe(True)
    )
    as_of = lit(warehouse.run_date.year).alias("updated_as_of")
    columns = ("status", "base_year", "year", "state", "activity", "subsector", "gdp")
    return warehouse.publish(
        "gdp_by_subsector", df.select("office_id", as_of, *columns)
    )
