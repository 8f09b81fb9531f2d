"""Preview changes to the property tables without publishing them."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
    to_json,
    when,
)

from tabulary.functions.dates import parse_sheet_date
from tabulary.functions.labels import normalise_house_type, key_text
from tabulary.functions.numbers import numbers_match, to_number
from tabulary.functions.text import null_to_empty, trim, unescape_formula
from tabulary.operators.diff import diff_tables
from tabulary.operators.joins import join_null_safe, join_skewed
from tabulary.operators.numbering import top_n_per_key
from tabulary.operators.reshape import project, union_by_name, unpivot_groups
from tabulary.plans.property.build import BuildResult, build, build_all
from tabulary.plans.property.tables import SALES, TABLES, UNSOLD, PropertyTable
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import LOAD_PREFIX, PublishedTab, is_in_segment
from tabulary.sources import Sources

EXAMPLES_PER_CHANGE = 8

_COUNT_COLUMNS = (
    "live_rows",
    "new_rows",
    "removed",
    "added",
    "dupes_removed",
    "values_changed",
)


def normalize_for_diff(
    result: BuildResult,
    warehouse: Warehouse,
    normalize_text: Callable[[Column], Column] = key_text,
) -> tuple[DataFrame, DataFrame]:
    """Return the live and new rows, normalized for comparison, for offices that have new rows.

    A spreadsheet turns dates into serials and years into decimals, which must not count as changes.
    """
    get_columns = result.table.columns
    text_exprs = {
        name: normalize_text(col(name).cast("string"))
        for name in get_columns("string", "int")
    }
    date_exprs = {name: parse_sheet_date(name) for name in get_columns("date")}
    numeric_exprs = {name: to_number(name) for name in get_columns("double")}
    offices_df = result.rows.select("office_id").distinct()
    live_df = _unescape_text_columns(result.live_tab(warehouse), get_columns("string"))
    live_df = join_skewed(
        live_df, offices_df, ["office_id"], by=["line_no"], how="left_semi"
    )
    new_df = result.rows.withColumns(text_exprs)
    return (
        live_df.withColumns(text_exprs | date_exprs | numeric_exprs).select(
            "line_no", *new_df.columns
        ),
        new_df,
    )


def _unescape_text_columns(tab: PublishedTab, columns: list[str]) -> DataFrame:
    """Read the tab, stripping formula-escaping apostrophes that publishing added to ``columns``."""
    is_escaped = is_in_segment(LOAD_PREFIX)
    unescaped = {
        name: when(is_escaped, unescape_formula(name)).otherwise(col(name))
        for name in columns
    }
    return tab.rows().withColumns(unescaped)


def _diff_against_live(result: BuildResult, warehouse: Warehouse) -> DataFrame:
    """Return one diff row per key, in a schema shared by all four tables."""
    table = result.table
    is_changed = col("change") != "same"
    return project(
        diff_tables(*normalize_for_diff(result, warehouse), table.key),
        "office_id",
        "change",
        dataset=lit(table.name),
        period=col("date" if "date" in table.key else "year").cast("string"),
        example=when(is_changed, to_json(struct(*table.key[1:], "live", "new"))),
        live_rows="live_copies",
        new_rows="new_copies",
        removed=expr("if(new IS NULL, live_copies, 0)"),
        added=expr("if(live IS NULL, new_copies, 0)"),
        dupes_removed=expr("if(new IS NULL, 0, greatest(live_copies - 1, 0))"),
        values_changed=size("changed_columns"),
    )


def _count_differences(diff_df: DataFrame, *group_keys: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return diff_df.groupBy("office_id", "dataset", *group_keys).agg(*sum_exprs)


def _sample_changes(diff_df: DataFrame) -> DataFrame:
    group_keys = ["office_id", "dataset", "change"]
    changes_df = diff_df.filter("change != 'same'").select(*group_keys, "example")
    return top_n_per_key(changes_df, group_keys, ["example"], EXAMPLES_PER_CHANGE)


def _diff_all_tables(sources: Sources, warehouse: Warehouse) -> DataFrame:
    def build_and_diff(table: PropertyTable) -> DataFrame:
        return materialize(_diff_against_live(build(table, sources), warehouse))

    return union_by_name(
        *run_concurrently(
            sources.spark, *(partial(build_and_diff, table) for table in TABLES)
        )
    )


def property_preview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the rows and cells that publishing would remove, add and change in each table.

    Also writes reports with the counts by period and a few examples of each change type.
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    diff_df = _diff_all_tables(sources, warehouse)
    by_period_df = _count_differences(diff_df, "period")
    examples_df = _sample_changes(diff_df)
    run_concurrently(
        spark,
        lambda: warehouse.report(
            "property_preview_by_period", by_period_df, logging.INFO
        ),
        lambda: warehouse.report(
            "property_preview_examples", examples_df, logging.INFO
        ),
    )
    return _count_differences(diff_df)


def property_changes_by_period(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the preview counts by period, to distinguish new quarters from revised history."""
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    return _count_differences(_diff_all_tables(sources, warehouse), "period")


def property_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each validation failure that blocks an office's table build, with an example."""
    build_results = build_all(TABLES, Sources(spark, data_dir))
    return union_by_name(*(result.failures for result in build_results))


def diff_changed_cells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List every cell in which the rebuilt sales table differs from the published one."""
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    key_columns = ["office_id", "date", "sector", "price_range", "updated_as_of"]
    diff_df = diff_tables(
        *normalize_for_diff(build(SALES, sources), warehouse), key_columns
    )
    column_groups = [
        {
            "column_name": lit(field.header),
            "live_value": f"live.{field.name}",
            "new_value": f"new.{field.name}",
            "differs": array_contains("changed_columns", field.name),
        }
        for field in SALES.fields
        if not field.key
    ]
    return (
        unpivot_groups(diff_df, [*key_columns, "change", "live_copies"], column_groups)
        .filter("differs OR change IN ('added', 'removed')")
        .select(
            *key_columns,
            "column_name",
            "change",
            "live_value",
            "new_value",
            "live_copies",
        )
    )


def _trim_or_empty(text: Column) -> Column:
    return trim(null_to_empty(text))


def detect_relabels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count pairs of removed and added unsold-home rows that match after normalizing the type.

    ``identical`` counts the pairs whose numeric values also match.
    """
    sources = Sources(spark, data_dir)
    warehouse = warehouse or Warehouse.trial(spark)
    join_keys = UNSOLD.key
    numeric_columns = UNSOLD.columns("double")
    live_df, new_df = normalize_for_diff(
        build(UNSOLD, sources), warehouse, _trim_or_empty
    )
    live_df = materialize(live_df)
    removed_df = join_null_safe(
        live_df, new_df.select(join_keys), join_keys, "left_anti"
    )
    added_df = join_null_safe(
        new_df, live_df.select(join_keys).distinct(), join_keys, "left_anti"
    )
    pairs_df = join_null_safe(
        removed_df.withColumns(
            {"old_type": col("type"), "type": normalise_house_type("type")}
        ),
        added_df.withColumnsRenamed({name: f"new_{name}" for name in numeric_columns}),
        join_keys,
    )
    all_match = reduce(
        and_, (numbers_match(name, f"new_{name}") for name in numeric_columns)
    )
    return pairs_df.groupBy("office_id", "old_type", col("type").alias("new_type")).agg(
        count("*").alias("pairs"), count_if(all_match).alias("identical")
    )
