"""Data quality checks for the manually edited legacy and live property tabs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    try_element_at,
    when,
)

from tabulary.functions.dates import parse_sheet_date, classify_sheet_date
from tabulary.functions.numbers import to_number
from tabulary.functions.text import is_filled, trim
from tabulary.operators.numbering import top_n_per_key
from tabulary.operators.reshape import nested_literal, project, union_by_name
from tabulary.plans.property.tables import TABLES
from tabulary.runtime import materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import get_current_sources
from tabulary.sources.tabs import TAB_KEY, unpivot_fields, find_missing_headers

EXAMPLES_PER_COLUMN = 5

TABLE_BY_TAB = {
    tab: table for table in TABLES for tab in (table.legacy_tab, table.live_tab)
}
DATED_TABS = [tab for tab, table in TABLE_BY_TAB.items() if "date" in table.headers]


def check_table_contracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that each office's eight tabs exist and have the required columns and valid dates."""
    sources = get_current_sources(spark, data_dir, warehouse).narrowed_to(*TABLE_BY_TAB)
    lines_df = sources.tab_lines(*TABLE_BY_TAB)
    expected_tabs = explode(lit(list(TABLE_BY_TAB))).alias("tab")
    has_invalid_date = col("tab").isin(DATED_TABS) & isnull(parse_sheet_date("date"))
    counts_df = (
        sources.tab(*TABLE_BY_TAB, date="Date")
        .groupBy(*TAB_KEY)
        .agg(
            count("*").alias("row_count"), count_if(has_invalid_date).alias("bad_dates")
        )
    )
    required_headers = {
        tab: table.required_headers(tab) for tab, table in TABLE_BY_TAB.items()
    }
    required_by_tab = nested_literal(
        required_headers, "map<string, array<array<string>>>"
    )
    missing_headers = find_missing_headers(
        "fields", try_element_at(required_by_tab, "tab")
    )
    tabs_df = (
        lines_df.select("office_id")
        .distinct()
        .select("office_id", expected_tabs)
        .join(lines_df.filter("line_no = 0"), list(TAB_KEY), "left")
        .join(counts_df, list(TAB_KEY), "left")
        .fillna({"row_count": 0, "bad_dates": 0})
    )
    return project(
        tabs_df,
        *TAB_KEY,
        present=isnotnull("line_no"),
        row_count="row_count",
        missing_columns=array_join(missing_headers, "|"),
        bad_dates="bad_dates",
    ).withColumn("ok", expr("present AND missing_columns = '' AND bad_dates = 0"))


def profile_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count blanks in every column, and count and sample non-numeric values in numeric columns."""
    number_headers = {tab: table.number_headers for tab, table in TABLE_BY_TAB.items()}
    headers = try_element_at(
        nested_literal(number_headers, "map<string, array<string>>"), "tab"
    )
    unescaped = regexp_replace(trim("field"), "^'+", "")
    is_non_numeric = array_contains(headers, col("column_name")) & isnull(
        to_number(unescaped)
    )
    group_keys = [*TAB_KEY, "column_name"]
    counts_df = materialize(
        unpivot_fields(
            get_current_sources(spark, data_dir, warehouse).tab_lines(*TABLE_BY_TAB)
        )
        .withColumn("is_filled", is_filled("field"))
        .groupBy(
            *group_keys,
            when(col("is_filled") & is_non_numeric, trim("field")).alias("text"),
        )
        .agg(
            expr("count_if(line_no != 0) AS rows"),
            expr("count_if(line_no != 0 AND NOT is_filled) AS blanks"),
        )
    )
    examples_df = top_n_per_key(
        counts_df.filter("text IS NOT NULL"), group_keys, ["text"], EXAMPLES_PER_COLUMN
    )
    return (
        union_by_name(counts_df, project(examples_df, *group_keys, example="text"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("blanks").alias("blanks"),
            expr("sum(if(text IS NULL, 0, rows)) AS non_numeric"),
            array_join(sort_array(collect_list("example")), "|").alias("examples"),
        )
    )


def normalise_sheet_dates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse each row's date (serial number, month label or ISO) and report invalid values."""
    raw_df = get_current_sources(spark, data_dir, warehouse).tab(
        *DATED_TABS, raw="Date"
    )
    parsed_df = materialize(
        project(
            raw_df,
            *TAB_KEY,
            "line_no",
            "raw",
            form=classify_sheet_date("raw"),
            date=parse_sheet_date("raw"),
        )
    )
    violations_df = parsed_df.filter("form IN ('out_of_range', 'unreadable')").drop(
        "date"
    )
    (warehouse or Warehouse.trial(spark)).report("sheet_date_violations", violations_df)
    return parsed_df
