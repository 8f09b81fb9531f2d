"""Household income, inequality and poverty."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    min_by,
    regexp_replace,
    transform_values,
    when,
    year,
)

from tabulary.functions.numbers import to_int, to_number
from tabulary.functions.text import SPACE, is_filled, trim
from tabulary.operators import grid
from tabulary.operators.joins import join_null_safe, join_skewed
from tabulary.operators.reshape import (
    pivot_first,
    project,
    union_by_name,
    unpivot_groups,
)
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

AREA_YEAR_KEY = ("office_id", "year", "state", "district")

# The feed topic that supplies each measure.
TOPIC_BY_MEASURE = {
    "income_mean": "income",
    "income_median": "income",
    "gini": "inequality",
    "poverty_relative": "poverty",
}
EXTRA_MEASURES = (
    "median_disposable_income",
    "mean_disposable_income",
    "expenditure_median",
)

# The feed has no district data for these years, so the legacy tab is the only source.
LEGACY_YEARS = "year < 2016 OR year = 2020"

# The poverty line was revised in 2019. One sheet holds the series under the old methodology, and
# another restates 2016 under the new one.
OLD_METHOD = "Poverty Line Income 2005"
OLD_METHOD_SHEET = "10.9"
NEW_METHOD = "Poverty Line Income 2019"
RESTATED_SHEET = "1.16 & 1.17"
NEW_METHOD_YEAR, RESTATED_YEAR = 2019, 2016
NON_GEOGRAPHIC_SECTIONS = ("Kumpulan etnik/ Ethnic group", "Strata")


def _legacy_incomes(sources: Sources) -> DataFrame:
    """Read mean and median income for home state districts from the long-format legacy tab."""
    long_df = sources.tab(
        "legacy_income",
        year="Year",
        district="District",
        measure="Measure",
        income="Household income",
    ).withColumns(
        {
            "year": to_int("year"),
            "measure": lower("measure"),
            "income": to_number("income"),
        }
    )
    long_df = long_df.filter(f"district IS NOT NULL AND ({LEGACY_YEARS})")
    keys = ["office_id", "year", "district"]
    measures = ["mean", "median"]
    wide_df = pivot_first(long_df, keys, "measure", measures, "income", ["line_no"])
    return (
        join_skewed(wide_df, sources.home_states(), ["office_id"], by=keys, how="left")
        .filter("district IS DISTINCT FROM home_state")
        .selectExpr(
            *keys,
            "home_state AS state",
            "mean AS legacy_mean",
            "median AS legacy_median",
        )
    )


def _aggregate_feed_measure(measure: str, topic: str, level: str) -> Column:
    predicate = f"topic = '{topic}' AND area_level = '{level}'"
    return expr(
        f"double(max({measure}) FILTER (WHERE {predicate})) AS {level}_{measure}"
    )


def household_income(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish income, inequality, poverty and expenditure by state and district as one table.

    Topics do not cover every area and year, and state rows have a null district. A union of all
    sources followed by a single aggregation replaces a chain of null-safe outer joins.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    sources = Sources(spark, data_dir).narrowed_to("legacy_income", "income_extra")
    levels = ("state", "district")
    feed = sources.feed("household_feed").filter(col("area_level").isin(*levels))
    extra = sources.tab(
        "income_extra", **{name: name for name in (*AREA_YEAR_KEY[1:], *EXTRA_MEASURES)}
    )
    extra = extra.withColumns({name: to_number(name) for name in EXTRA_MEASURES})
    is_main_topic = col("topic").isin(*TOPIC_BY_MEASURE.values())
    area_measures = (
        union_by_name(
            feed.withColumn("year", year("date")),
            extra.withColumn("year", to_int("year")),
            _legacy_incomes(sources),
        )
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*EXTRA_MEASURES, "legacy_mean", "legacy_median")
            ),
            count("tab").alias("extra_rows"),
            _aggregate_feed_measure("expenditure_mean", "snapshot", "district"),
            *(
                _aggregate_feed_measure(*measure_topic, level)
                for measure_topic in TOPIC_BY_MEASURE.items()
                for level in levels
            ),
            *(
                bool_or(is_main_topic & (col("area_level") == level)).alias(
                    f"is_{level}"
                )
                for level in levels
            ),
        )
    )
    feed_projections = [
        {
            "source": lit(level),
            "present": f"is_{level}",
            **{measure: f"{level}_{measure}" for measure in TOPIC_BY_MEASURE},
        }
        for level in levels
    ]
    legacy_projection = {
        "source": lit("legacy"),
        "present": expr("coalesce(legacy_mean, legacy_median) IS NOT NULL"),
        "income_mean": "legacy_mean",
        "income_median": "legacy_median",
        "gini": lit(None),
        "poverty_relative": "district_poverty_relative",
    }
    df = (
        unpivot_groups(
            area_measures, area_measures.columns, [*feed_projections, legacy_projection]
        )
        .filter("present")
        .selectExpr(
            "office_id",
            "source",
            *AREA_YEAR_KEY[1:],
            *TOPIC_BY_MEASURE,
            *EXTRA_MEASURES,
            "if(extra_rows > 0, district_expenditure_mean, NULL) AS expenditure_mean",
            f"if(source = 'legacy', NULL, {warehouse.run_date.year}) AS updated_as_of",
        )
    )
    return warehouse.publish("household_income", df).drop("updated_as_of")


def _old_method_rates(cells: DataFrame) -> DataFrame:
    """Unpivot the old crosstab, with years in row 3 and indented areas under section headings."""
    label = grid.text_at(0)
    years = transform_values(
        "texts", lambda _, header: to_int(regexp_replace(header, r"[\p{P}\p{S}]", ""))
    )
    cell_range = cells.filter(col("sheet") == OLD_METHOD_SHEET).filter(
        "r BETWEEN 3 AND 29"
    )
    rows = grid.group_cells_into_rows(cell_range).withColumn(
        "years", grid.first_in_sheet(expr("r = 3"), years)
    )
    is_skipped = when(
        ~label.rlike(f"{SPACE}{{2}}"), trim(label).isin(*NON_GEOGRAPHIC_SECTIONS)
    )
    area_rows = (
        rows.filter(expr("r > 3") & is_filled(label))
        .withColumn("is_skipped", grid.fill_down(is_skipped))
        .filter("is_skipped IS NOT TRUE")
    )
    return project(
        area_rows.selectExpr("*", "explode(years) AS (c, year)").filter("c > 0"),
        "office_id",
        "year",
        state=label,
        absolute_poverty=grid.number_at("c"),
        methodology=lit(OLD_METHOD),
    ).dropna(subset=["year", "absolute_poverty"])


def _restated_rates(cells: DataFrame) -> DataFrame:
    cell_range = cells.filter(col("sheet") == RESTATED_SHEET).filter(
        "r BETWEEN 26 AND 41 AND c <= 2"
    )
    return project(
        grid.group_cells_into_rows(cell_range).filter(is_filled(grid.text_at(0))),
        "office_id",
        year=lit(RESTATED_YEAR),
        state=grid.text_at(0),
        absolute_poverty=grid.number_at(2),
        methodology=lit(NEW_METHOD),
        updated_as_of=lit(NEW_METHOD_YEAR),
    )


def _find_missing_sources(
    cells: DataFrame, feed: DataFrame, poverty_lines: DataFrame
) -> DataFrame:
    """Return the missing sources for each office that has any poverty data."""
    tables = {"household_feed": feed, "poverty_lines": poverty_lines}
    available_sources = union_by_name(
        project(cells, "office_id", source="sheet"),
        *(project(df, "office_id", source=lit(name)) for name, df in tables.items()),
    )
    offices = available_sources.groupBy("office_id").agg(
        collect_set("source").alias("seen")
    )
    missing_sources = array_except(
        lit([OLD_METHOD_SHEET, RESTATED_SHEET, *tables]), "seen"
    )
    return project(offices, "office_id", source=explode(missing_sources))


def absolute_poverty(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a single absolute poverty series from two legacy crosstabs and the feed.

    Rates under different poverty lines are not comparable, so each row includes its
    ``methodology`` and, where known, the poverty line income (``pli``).
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    cells = sources.cells(sources.workbooks("poverty").drop("name"), "poverty")
    cells = materialize(
        cells.filter(col("sheet").isin(OLD_METHOD_SHEET, RESTATED_SHEET))
    )
    feed = sources.feed("household_feed").filter("topic = 'poverty'")
    current_rates = project(
        feed.filter(f"date >= DATE '{NEW_METHOD_YEAR}-01-01'"),
        "office_id",
        year=year("date"),
        state=expr("if(area_level = 'national', 'National', state)"),
        district="district",
        absolute_poverty="poverty_absolute",
        methodology=lit(NEW_METHOD),
        updated_as_of=lit(warehouse.run_date.year),
    )
    rates = union_by_name(
        current_rates, _old_method_rates(cells), _restated_rates(cells)
    )
    join_keys = ["office_id", "year", "state"]
    poverty_lines = materialize(
        sources.tab("poverty_lines", year="year", state="state", pli="pli")
        .withColumn("year", to_int("year"))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(min_by(to_number("pli"), "line_no").alias("pli"))
    )
    df = join_null_safe(
        rates.withColumn("state", trim("state")), poverty_lines, join_keys, "left"
    )
    missing_sources = _find_missing_sources(cells, feed, poverty_lines)
    published, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("absolute_poverty", df),
        lambda: warehouse.report("absolute_poverty_absent_sources", missing_sources),
    )
    return published
