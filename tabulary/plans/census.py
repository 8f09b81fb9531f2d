"""Parse hierarchical census sheets that list a state, its districts and wards in one column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    lit,
    regexp_replace,
    right,
    sort_array,
    transform,
    translate,
    when,
)

from tabulary.functions.text import empty_to_null, extract, trim
from tabulary.operators import grid
from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import project
from tabulary.operators.revisions import first_by
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

FOLDER = "census"
MEASURES = (
    "pop",
    "sex_ratio",
    "households",
    "household_size",
    "living_quarters",
    "total",
    "ethnic_group",
    "age_group",
    "dependency_ratio",
)
# Sheet name suffixes. The vocabulary "census" + suffix defines each sheet's column names.
SHEET_SUFFIXES = (".1", ".2", ".3")
FIRST_DATA_ROW = 7

# Captures the measure, optional subgroup and year from a column name such as pop_male_2020.
_COLUMN_NAME_PATTERN = r"^([^_]+)_(?:(.*)_)?([0-9]{4})\z"
_BRACKETED_NOTE_PATTERN = r"(?s)\(.{2,}\)"


def get_measure_columns(sources: Sources) -> DataFrame:
    """Return the measure, subgroup and year per sheet suffix (``ending``) and column index ``c``."""
    vocabulary = sources.vocabularies(*(f"census{suffix}" for suffix in SHEET_SUFFIXES))
    subgroup = extract("label", _COLUMN_NAME_PATTERN, 2)
    return project(
        vocabulary.filter(
            col("code").rlike(r"^[0-9]+\z") & col("label").rlike(_COLUMN_NAME_PATTERN)
        ),
        ending=right("vocabulary", lit(2)),
        c=col("code").try_cast("int"),
        measure=translate(extract("label", _COLUMN_NAME_PATTERN, 1), "-", "_"),
        subgroup=when(~subgroup.isin("total", ""), subgroup),
        year=extract("label", _COLUMN_NAME_PATTERN, 3).try_cast("int"),
    )


def read_census_sheets(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Read each census sheet into one row per area, year and subgroup, with a column per measure."""
    measure_columns = get_measure_columns(sources)
    columns_by_sheet = measure_columns.groupBy("ending").agg(
        collect_set("c").alias("figure_columns")
    )
    columns_by_measure = (
        sort_array(collect_list(when(col("measure") == name, col("c")))).alias(name)
        for name in MEASURES
    )
    column_groups = measure_columns.groupBy("ending", "year", "subgroup").agg(
        *columns_by_measure
    )

    suffix = right("sheet", lit(2))
    cells = sources.cells(workbooks, FOLDER).filter(suffix.isin(*SHEET_SUFFIXES))
    rows = _with_areas(
        cells.filter(f"r >= {FIRST_DATA_ROW}"), sources.table("office_states")
    )
    rows = join_skewed(
        rows.withColumn("ending", suffix), columns_by_sheet, ["ending"], ["file_id"]
    )
    rows = rows.withColumn("is_data", grid.has_number("figure_columns"))

    is_state = array_contains("named", 0)
    area = col("area")
    is_heading = is_state | expr("area IS NOT NULL AND NOT is_data")
    rows = rows.withColumns(
        {
            "state": grid.fill_down(when(is_state, area)),
            "district": grid.fill_down_from_heading(is_heading, when(~is_state, area)),
        }
    )
    return (
        join_skewed(rows.filter("is_data"), column_groups, ["ending"], ["file_id"])
        .groupBy(
            "file_id",
            "sheet",
            "state",
            "district",
            "area",
            "year",
            "subgroup",
            "office_id",
        )
        .agg(
            *(
                first_by(_measure_value(measure), "r").alias(measure)
                for measure in MEASURES
            )
        )
    )


def _with_areas(cells: DataFrame, office_states: DataFrame) -> DataFrame:
    """Group cells into rows and add ``area``, flagging uppercase state names in ``named``."""
    area = trim(regexp_replace("text", _BRACKETED_NOTE_PATTERN, ""))
    cleaned = cells.withColumn("text", when(expr("c = 0"), area).otherwise(col("text")))
    headings = office_states.selectExpr("office_id", "upper(state) AS label")
    rows = grid.group_cells_into_rows(
        grid.flag_known_names(cleaned, expr("if(c = 0, text, NULL)"), headings)
    )
    return rows.withColumn("area", empty_to_null(grid.text_at(0)))


def _measure_value(measure: str) -> Column:
    values = transform(measure, grid.number_at)
    return get(array_compact(values), 0)


def census_subdistrict(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish census data by ward, with state and district forward-filled from heading rows.

    State headings are uppercase state names. District headings are rows with no numeric values.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    census_df = read_census_sheets(sources, sources.workbooks(FOLDER).drop("name"))
    return warehouse.publish("census_subdistrict", census_df)
