"""Population tables built from a yearly cube with pre-aggregated totals and from legacy sources.

Totals are stored as ordinary dimension members, so slices filter on them instead of summing.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    negative,
    nullif,
    regexp_replace,
    size,
    try_divide,
    when,
    year,
)

from tabulary.functions.dates import parse_date
from tabulary.functions.names import base_year, end_year_from_filename
from tabulary.functions.numbers import to_int, to_number, whole
from tabulary.functions.text import snake_case, title_case, remove_whitespace
from tabulary.operators import grid
from tabulary.operators.joins import join_skewed, recode
from tabulary.operators.reshape import (
    project,
    make_struct,
    union_by_name,
    unpivot_groups,
)
from tabulary.operators.revisions import FILE_ORDER, last_by
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

# The members that represent the total in each cube dimension.
TOTAL_MEMBERS = {
    "sex": ("both", "overall_sex"),
    "age": ("overall", "overall_age"),
    "ethnicity": ("overall", "overall_ethnicity"),
}
NON_CITIZENS = "other_noncitizen"

# The cube starts in this census year; earlier years come from legacy sources.
FIRST_CUBE_YEAR = 2020

# Values are in thousands, rounded to one decimal place, so each may be off by up to 0.05.
ROUNDING_TOLERANCE_PER_VALUE = 0.05
ROUNDING_MARGIN = 0.001

HISTORY_FOLDER = "population_history"
_HISTORY_DIMENSIONS = ("sex", "age_group", "ethnic_group")
_TERRITORY_PREFIX = r"(?U)W\.?P\.?\s*"


def is_total(dimension: str) -> Column:
    """Return true for a dimension's total member and false otherwise, including for null."""
    return col(dimension).isin(*TOTAL_MEMBERS[dimension]) & isnotnull(dimension)


def filter_cube_by_level(sources: Sources, *levels: str) -> DataFrame:
    """Return the cube rows at the given area levels, with a ``year`` column added."""
    cube = sources.feed("population_feed").filter(col("area_level").isin(*levels))
    return cube.withColumn("year", year("date"))


def get_marginal_slice(cube: DataFrame, breakdown: str | None = None) -> DataFrame:
    """Filter to non-total members of ``breakdown`` and the total of every other dimension."""
    for dimension in TOTAL_MEMBERS:
        cube = cube.filter(
            ~is_total(dimension) if dimension == breakdown else is_total(dimension)
        )
    return cube


def with_labels(cube: DataFrame, ethnicity_lookup: DataFrame) -> DataFrame:
    """Add readable ``gender``, ``ethnic`` and ``nationality`` labels."""
    labelled = cube.withColumns(
        {
            "gender": when(is_total("sex"), "Total").otherwise(title_case("sex")),
            "ethnic": col("ethnicity"),
            "nationality": when(is_total("ethnicity"), "Total")
            .when(col("ethnicity") == NON_CITIZENS, "Non-citizen")
            .otherwise("Citizen"),
        }
    )
    return recode(labelled, "ethnic", ethnicity_lookup, otherwise=title_case("ethnic"))


def _with_home_state_flag(cube: DataFrame, sources: Sources) -> DataFrame:
    """Add a ``home`` flag indicating whether the row belongs to its office's home state."""
    cell_keys = ["state", "district", "date", *TOTAL_MEMBERS]
    df = join_skewed(
        cube, sources.home_states(), ["office_id"], by=cell_keys, how="left"
    )
    return df.withColumn("home", expr("coalesce(state = home_state, false)"))


def _history_cells(sources: Sources) -> DataFrame:
    cells = sources.cells(
        sources.workbooks(HISTORY_FOLDER).drop("name"), HISTORY_FOLDER
    )
    return cells.filter("NOT contains(lower(sheet), 'metadata')")


def _find_ambiguous_workbooks(sources: Sources) -> DataFrame:
    """Return historical workbooks that do not have exactly one data sheet."""
    sheet_count = size(collect_set("sheet_idx")).alias("data_sheets")
    counts_by_file = _history_cells(sources).groupBy("file_id").agg(sheet_count)
    workbooks = sources.workbooks(HISTORY_FOLDER).join(
        counts_by_file, "file_id", "left"
    )
    return workbooks.fillna({"data_sheets": 0}).filter("data_sheets != 1")


def _historical_totals(sources: Sources) -> DataFrame:
    """Read total population from the historical workbooks for the years before the cube."""

    def find_column(name: str) -> Column:
        return grid.find_first_column(lambda text: snake_case(text) == name)

    headers = ("state", "year", "value_000_person", *_HISTORY_DIMENSIONS)
    column_indices = grid.first_in_sheet(
        expr("r = 0"), make_struct(**{name: find_column(name) for name in headers})
    )
    rows = (
        grid.group_cells_into_rows(_history_cells(sources))
        .withColumn("at", column_indices)
        .filter("r > 0")
    )
    for dimension in _HISTORY_DIMENSIONS:
        index_field = f"at.{dimension}"
        rows = rows.filter(
            isnull(index_field) | grid.text_at(index_field).ilike("%total%")
        )
    return project(
        rows,
        "office_id",
        state=grid.text_at("at.state"),
        year=whole(grid.number_at("at.year")),
        population=grid.number_at("at.value_000_person"),
    ).filter(f"year < {FIRST_CUBE_YEAR}")


def population_by_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish total population per state and year, from historical workbooks and the cube.

    If a workbook does not have exactly one data sheet, its office is reported and excluded
    entirely, since publishing the remaining data would silently truncate its series.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    ambiguous_workbooks = warehouse.report(
        "population_by_state_failed_workbooks",
        _find_ambiguous_workbooks(sources),
        logging.ERROR,
    )
    current = get_marginal_slice(filter_cube_by_level(sources, "state"))
    history = _historical_totals(sources)
    df = union_by_name(history, current.select(history.columns))
    failed_offices = ambiguous_workbooks.select("office_id").distinct()
    df = join_skewed(
        df, failed_offices, ["office_id"], by=["state", "year"], how="left_anti"
    )
    df = df.withColumn("state", regexp_replace("state", _TERRITORY_PREFIX, ""))
    return warehouse.publish("population_by_state", df, order=["state", "year"])


def population_labelled(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the labelled state cube as a CSV of all states and a separate home state table."""
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    cube = with_labels(
        filter_cube_by_level(sources, "state"), sources.vocabulary("ethnicity")
    )
    columns = (
        "state",
        "year",
        "age",
        "gender",
        "ethnic",
        "nationality",
        "population",
        "home",
    )
    as_of = lit(warehouse.run_date.year)
    df = project(
        _with_home_state_flag(cube, sources), "office_id", *columns, updated_as_of=as_of
    )
    df = materialize(df)
    run_concurrently(
        spark,
        lambda: warehouse.snapshot("population_labelled", df),
        lambda: warehouse.publish("population_labelled", df, file_format="csv"),
        lambda: warehouse.publish("population_home_state", df.filter("home")),
    )
    return df


def population_national(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the national cube, backfilled with legacy years using the same labels and units.

    Legacy counts are converted from persons to thousands, and legacy forecasts are dropped.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    columns = ("office_id", "year", "age", "gender", "ethnic", "population")
    cube = with_labels(
        filter_cube_by_level(sources, "national"), sources.vocabulary("ethnicity")
    )
    legacy = sources.tab(
        "legacy_population",
        year="Year",
        status="Status",
        age="Age",
        gender="Gender",
        ethnic="Ethnic",
        population="Population",
    ).withColumns(
        {
            "year": year(parse_date("year")),
            "age": remove_whitespace("age"),
            "population": to_number("population") / 1000,
            "status": nullif("status", lit("confirmed")),
        }
    )
    legacy = legacy.filter(
        f"year < {FIRST_CUBE_YEAR} AND status IS DISTINCT FROM 'forecast'"
    )
    current = project(cube, *columns, updated_as_of=lit(warehouse.run_date.year))
    df = union_by_name(legacy.select(*columns, "status"), current)
    return warehouse.publish("population_national", df)


def _publish_districts(
    name: str,
    cube: DataFrame,
    legacy_tab: str,
    dimension: str,
    sources: Sources,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish the home state's rows of ``cube`` by ``dimension``, including legacy years."""
    columns = ("office_id", "district", "year", dimension, "population")
    as_of = lit(warehouse.run_date.year)
    current = project(
        _with_home_state_flag(cube, sources).filter("home"),
        *columns,
        updated_as_of=as_of,
    )
    headers = {
        "year": "Year",
        "district": "District",
        "population": "Population ('000)",
    }
    legacy = (
        sources.tab(legacy_tab, **headers, **{dimension: dimension.capitalize()})
        .withColumns(
            {"year": year(parse_date("year")), "population": to_number("population")}
        )
        .filter(f"year IS DISTINCT FROM {FIRST_CUBE_YEAR}")
    )
    df = materialize(union_by_name(current, legacy.select(*columns)))
    run_concurrently(
        sources.spark,
        lambda: warehouse.snapshot(name, df),
        lambda: warehouse.publish(name, df),
    )
    return df


def district_ethnicity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the home state's district population by ethnic group, including legacy years."""
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    cube = get_marginal_slice(filter_cube_by_level(sources, "district"), "ethnicity")
    cube = with_labels(cube, sources.vocabulary("ethnicity"))
    cube = recode(cube, "ethnic", sources.vocabulary("district_ethnic"))
    return _publish_districts(
        "district_ethnicity",
        cube,
        "legacy_district_ethnic",
        "ethnic",
        sources,
        warehouse,
    )


def district_sex(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish home state district population by sex, with the state total as an extra district."""
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    cube = get_marginal_slice(
        filter_cube_by_level(sources, "district", "state"), "sex"
    ).withColumns(
        {
            "district": expr("if(area_level = 'state', state, district)"),
            "gender": title_case("sex"),
        }
    )
    return _publish_districts(
        "district_sex", cube, "legacy_district_sex", "gender", sources, warehouse
    )


def inferred_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer national population as GDP divided by GDP per capita, by year and base year.

    Each measure comes from the latest edition that has it, so one row may combine several editions.
    """
    sources = Sources(spark, data_dir)
    editions = sources.workbooks("national_accounts").withColumns(
        {"base_year": base_year("name"), "vintage": end_year_from_filename("name")}
    )
    cells = sources.cells(editions, "national_accounts")
    rows = grid.select_preferred_sheet(grid.group_cells_into_rows(cells)).withColumns(
        {
            "year": whole(grid.number_at(1)),
            "gdp": grid.number_at(2),
            "gdp_per_capita": grid.number_at(4),
            "population": try_divide(grid.number_at(2), grid.number_at(4)),
        }
    )
    precedence = ("vintage", *FILE_ORDER, negative("r"))
    value_columns = ("gdp", "gdp_per_capita", "population", "vintage")
    return (
        rows.filter("r >= 1 AND year >= 2005")
        .groupBy("office_id", "year", "base_year")
        .agg(*(last_by(column, *precedence).alias(column) for column in value_columns))
    )


def fertility_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract total fertility rates from among the age-specific ones, and keep a dated copy."""
    rates = Sources(spark, data_dir).tab(
        "fertility",
        state="Country/State",
        year="Year",
        kind="Age-specific Fertility Rate",
        rate="Fertility rate",
    )
    df = project(
        rates.filter("kind = 'Total Fertility Rate'"),
        "office_id",
        "state",
        year=to_int("year"),
        fertility_rate=to_number("rate"),
    )
    (warehouse or Warehouse.trial(spark)).snapshot("fertility_rates", df)
    return df


def population_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cube totals that differ from the sum of their members beyond the rounding tolerance.

    Cells are deduplicated and repartitioned by area and date, then rolled up to their parent
    total along each dimension, so no join is needed.
    """
    partition_keys = ["office_id", "area_level", "state", "district", "date"]
    dimensions = list(TOTAL_MEMBERS)
    normalized_members = {
        name: when(is_total(name), "total").otherwise(col(name)) for name in dimensions
    }
    cells = (
        Sources(spark, data_dir)
        .feed("population_feed")
        .dropna(subset=["date", *dimensions, "population"])
        .withColumns(normalized_members)
        .groupBy(*partition_keys, *dimensions)
        .agg(F.max("population").alias("population"))
        .repartition(*partition_keys)
    )
    rollup_projections = [
        {
            **{
                name: lit("total") if name == dimension else name for name in dimensions
            },
            "dimension": lit(dimension),
            "is_member": col(dimension) != "total",
        }
        for dimension in dimensions
    ]
    tolerance = ROUNDING_TOLERANCE_PER_VALUE * (col("members") + 1) + ROUNDING_MARGIN
    return (
        unpivot_groups(cells, [*partition_keys, "population"], rollup_projections)
        .groupBy(*partition_keys, *dimensions, "dimension")
        .agg(
            expr("max(population) FILTER (WHERE NOT is_member) AS published"),
            expr("count_if(is_member) AS members"),
            expr("sum(population) FILTER (WHERE is_member) AS members_sum"),
        )
        .filter(expr("abs(published - members_sum)") > tolerance)
    )
