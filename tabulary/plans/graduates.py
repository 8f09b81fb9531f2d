"""Graduate cross-tabs: a count and a share per group, under a two-row header."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    posexplode,
    transform,
    translate,
)

from tabulary.functions import as_column
from tabulary.functions.numbers import whole
from tabulary.functions.text import is_filled, sentence_case, snake_case, squish
from tabulary.operators import grid
from tabulary.operators.revisions import first_by
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

SECTOR_SHEET = "SEKTOR EKONOMI"
STATUS_SHEET = "STATUS PEKERJAAN"
GROUP_ROW = 3
FIRST_GROUP_COLUMN = 2
FIRST_DATA_ROW = 5

# The last pair of columns holds the total and has no header in the sheet.
TOTAL_GROUP = "Jumlah"


def read_cross_tab(
    sources: Sources,
    sheet: str,
    group_col: str,
    clean_sector: Callable[[Column], Column] = as_column,
) -> DataFrame:
    """Unpivot a sheet to one row per file, year, sector and ``group_col`` that has a value."""

    def parse_group_name(column: Column) -> Column:
        return sentence_case(translate(snake_case(grid.text_at(column)), "_", " "))

    cells = sources.cells(sources.workbooks("graduates").drop("name"), "graduates")
    rows = grid.group_cells_into_rows(cells.filter(col("sheet") == sheet))
    group_names = grid.first_in_sheet(
        col("r") == GROUP_ROW,
        transform(grid.find_matching_columns(is_filled), parse_group_name),
    )
    data_rows = rows.withColumn("groups", group_names).filter(f"r >= {FIRST_DATA_ROW}")
    data_rows = data_rows.withColumns(
        {
            "year": grid.fill_down_from_heading(
                grid.text_at(0).isNotNull(), whole(grid.number_at(0))
            ),
            "sector": clean_sector(grid.text_at(1)),
            "groups": array_append(coalesce("groups", array()), TOTAL_GROUP),
        }
    )
    count_column = FIRST_GROUP_COLUMN + 2 * col("pair")
    measures = {
        "graduates": grid.number_at(count_column),
        "share": grid.number_at(count_column + 1),
    }
    return (
        data_rows.dropna(subset=["year", "sector"])
        .select("*", posexplode("groups").alias("pair", group_col))
        .groupBy("file_id", "year", "sector", group_col, "office_id")
        .agg(
            *(
                first_by(value, "r", "pair").alias(name)
                for name, value in measures.items()
            )
        )
        .dropna("all", subset=list(measures))
    )


def graduates_by_sector(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish graduate counts and shares per year, employment sector and field of study."""
    warehouse = warehouse or Warehouse.trial(spark)
    df = read_cross_tab(Sources(spark, data_dir), SECTOR_SHEET, "field", squish)
    return warehouse.publish(
        "graduates_by_sector", df, order=["year", "field", "sector"]
    )


def graduates_by_status(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish graduate counts and shares per year, raw sector label and employment status."""
    warehouse = warehouse or Warehouse.trial(spark)
    df = read_cross_tab(Sources(spark, data_dir), STATUS_SHEET, "status")
    return warehouse.publish("graduates_by_status", df)
