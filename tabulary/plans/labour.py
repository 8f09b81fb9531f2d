"""Labour force workbooks: one sheet per state, with years in rows and categories in columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lower, when

from tabulary.functions.labels import classify
from tabulary.functions.names import is_workbook
from tabulary.functions.numbers import whole
from tabulary.functions.text import squish, title_case
from tabulary.operators import grid
from tabulary.operators.joins import join_null_safe
from tabulary.operators.reshape import project
from tabulary.sources import Sources
from tabulary.sources.xlsx import parse_workbooks

FOLDER = "labour"

# Each rule is (filename pattern, breakdown, header row index).
# The first matching rule wins.
LAYOUTS = (
    ("age", "age group", 4),
    ("ethnic", "ethnicity", 7),
    ("educational|certificate", "highest certificate", 5),
    ("marital", "marital status", 5),
)


def labour_force_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse binary labour force workbooks into rows by state, year and category.

    The filename determines the layout and measure; each sheet name is a state or its
    abbreviation. Corrupt files and files with unsupported breakdowns produce no rows.
    """
    sources = Sources(spark, data_dir)
    filename = lower("name")
    files = project(
        sources.files(FOLDER).filter(is_workbook("name") & isnotnull("content")),
        "file_id",
        "office_id",
        "content",
        measure=when(filename.startswith("employed"), "Employed persons").otherwise(
            "Labour force"
        ),
        strata=classify(
            filename, [(pattern, strata) for pattern, strata, _ in LAYOUTS]
        ),
        header_row=classify(filename, [(pattern, row) for pattern, _, row in LAYOUTS]),
    ).filter("strata IS NOT NULL")
    cells = parse_workbooks(files).filter(
        "NOT failed AND NOT contains(lower(sheet), 'metadata')"
    )
    rows = grid.group_cells_into_rows(cells, clean=squish)
    categories = expr("map_filter(texts, (c, text) -> c > 0 AND text != '')")
    rows = rows.withColumns(
        {
            "categories": grid.first_in_sheet(expr("r = header_row"), categories),
            "year": whole(grid.number_at(0)),
        }
    ).filter("r > header_row AND year IS NOT NULL")
    abbreviations = (
        sources.table("office_states")
        .groupBy("office_id", col("short_name").alias("sheet"))
        .agg(F.min("state").alias("state"))
    )
    return project(
        join_null_safe(rows, abbreviations, ["office_id", "sheet"], "left")
        .withColumn("state", coalesce("state", title_case("sheet")))
        .selectExpr("*", "explode(categories) AS (c, category)"),
        *("file_id", "sheet_idx", "r", "c", "office_id"),
        *("measure", "strata", "state", "year", "category"),
        value=grid.number_at("c"),
    )
