"""Build a property table from its releases and legacy tab, and collect validation failures.

These tables are fully overwritten, so an incomplete build would delete published data. An office
that fails any check therefore produces no rows. Other offices are not affected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    to_json,
    trunc,
    when,
)

from tabulary.functions.dates import parse_sheet_date
from tabulary.functions.names import quarter_from_filename
from tabulary.functions.numbers import to_int, to_number
from tabulary.functions.text import is_filled
from tabulary.operators.joins import join_skewed
from tabulary.operators.layout import get_valid_rows, with_validation_status
from tabulary.operators.quality import find_period_gaps, find_duplicate_keys
from tabulary.operators.reshape import nested_literal, project, union_by_name
from tabulary.operators.revisions import keep_latest_release
from tabulary.plans.property.releases import compare_duplicate_releases, with_copy_count
from tabulary.plans.property.tables import (
    HALF_YEAR_RELEASE,
    LAUNCHES,
    SALES,
    PropertyTable,
)
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import PublishedTab
from tabulary.sources import Sources
from tabulary.sources.tabs import find_missing_headers

# Maps sector names in the legacy sales tab to their current names.
LEGACY_SECTORS = {"Development land": "Development"}


@dataclass(frozen=True)
class BuildResult:
    """A table's ``rows`` for offices that passed validation, and ``failures`` for the rest.

    ``drafts`` contains the rows of all offices, valid or not. ``sources`` holds the inputs,
    filtered to the table's legacy and live tabs.
    """

    table: PropertyTable
    sources: Sources
    rows: DataFrame
    failures: DataFrame
    drafts: DataFrame

    def live_tab(self, warehouse: Warehouse) -> PublishedTab:
        """Return the tab that the table is published to."""
        return PublishedTab(
            warehouse, self.sources, self.table.live_tab, self.table.headers
        )


def build_all(tables: Sequence[PropertyTable], sources: Sources) -> list[BuildResult]:
    """Build several tables concurrently, scanning the cells and the tabs once each."""
    folders = [table.folder for table in tables]
    tab_names = [tab for table in tables for tab in (table.legacy_tab, table.live_tab)]
    cells_df, filtered_sources = run_concurrently(
        sources.spark,
        lambda: materialize(
            sources.cells(sources.workbooks(*folders).drop("name"), *folders)
        ),
        lambda: sources.narrowed_to(*tab_names),
    )
    inputs = filtered_sources.with_tables(sheet_cells=cells_df)
    return run_concurrently(
        sources.spark, *(partial(_build, table, inputs) for table in tables)
    )


def build(table: PropertyTable, sources: Sources) -> BuildResult:
    """Read, combine and validate one table for all offices."""
    return _build(table, sources.narrowed_to(table.legacy_tab, table.live_tab))


def _build(table: PropertyTable, inputs: Sources) -> BuildResult:
    sources = inputs.with_tables(
        tab_rows=inputs.tab_lines(table.legacy_tab, table.live_tab)
    )
    workbooks_df = table.workbooks(sources).drop("name").filter(table.counts("release"))
    parsed_df, legacy_df = run_concurrently(
        sources.spark,
        lambda: materialize(table.read(sources, workbooks_df)),
        lambda: materialize(_legacy_rows(table, sources)),
    )
    releases_df = get_valid_rows(parsed_df).filter(table.counts("date"))
    combined_df = materialize(_combine(table, releases_df, legacy_df))
    key_json = to_json(struct(*table.key))
    metadata_df = union_by_name(
        _collect_release_metadata(table, sources, parsed_df, releases_df),
        _collect_legacy_metadata(table, sources, legacy_df),
        project(
            find_duplicate_keys(combined_df, table.key), "office_id", repeated=key_json
        ),
    )
    failures_df = materialize(_find_validation_failures(table, metadata_df))
    valid_df = join_skewed(
        combined_df,
        failures_df.select("office_id"),
        ["office_id"],
        table.key,
        "left_anti",
    )
    return BuildResult(table, sources, valid_df, failures_df, combined_df)


def _legacy_rows(table: PropertyTable, sources: Sources) -> DataFrame:
    """Cast the legacy tab to the table's schema. ``is_undated`` flags missing or invalid dates."""
    df = sources.tab(
        table.legacy_tab, **{field.name: field.headers for field in table.fields}
    )
    double_exprs = {name: to_number(name) for name in table.columns("double")}
    int_exprs = {name: to_int(name) for name in table.columns("int")}
    df = df.drop("tab", "fields").withColumns(
        double_exprs | int_exprs | {"is_undated": lit(False)}
    )
    if "date" not in table.headers:
        return df
    df = df.withColumn("date", parse_sheet_date("date"))
    if table is LAUNCHES:
        as_of = quarter_from_filename("updated_as_of")
        is_undated = isnull("date") | (is_filled("updated_as_of") & isnull(as_of))
        return df.withColumns({"updated_as_of": as_of, "is_undated": is_undated})
    df = df.withColumns(
        {"date": trunc("date", "quarter"), "is_undated": isnull("date")}
    )
    return df.replace(LEGACY_SECTORS, subset=["sector"]) if table is SALES else df


def _combine(
    table: PropertyTable, releases_df: DataFrame, legacy_df: DataFrame
) -> DataFrame:
    if table is LAUNCHES:
        # A later release covers only some of a quarter's launches, so keep the latest per key.
        candidates_df = union_by_name(
            releases_df.withColumn("updated_as_of", col("release")), legacy_df
        )
        df = keep_latest_release(candidates_df, table.key, ["updated_as_of"])
    else:
        df = union_by_name(
            keep_latest_release(
                releases_df, ["office_id", "date"], ["release", "file_id"]
            ),
            legacy_df,
        )
    return df.select("office_id", *table.headers)


def _collect_release_metadata(
    table: PropertyTable, sources: Sources, parsed_df: DataFrame, releases_df: DataFrame
) -> DataFrame:
    """Return validation metadata for each workbook, and the periods that the releases cover."""
    workbooks_df = table.workbooks(sources)
    filename = col("name")
    has_invalid_layout = table.counts("release") & (col("verdict") != "ok")
    file_status_df = project(
        with_validation_status(workbooks_df, parsed_df),
        "office_id",
        undated=when(isnull("release") & (filename != HALF_YEAR_RELEASE), filename),
        broken=when(has_invalid_layout, concat_ws(": ", filename, "detail")),
    )
    if table.accepts_copies:
        conflicts_df = compare_duplicate_releases(
            releases_df, with_copy_count(workbooks_df, ["office_id"])
        ).filter("NOT same")
    else:
        conflicts_df = find_duplicate_keys(workbooks_df, ["office_id", "release"])
    return union_by_name(
        file_status_df,
        conflicts_df.selectExpr("office_id", "release AS contested"),
        releases_df.selectExpr("office_id", "date AS period"),
    )


def _collect_legacy_metadata(
    table: PropertyTable, sources: Sources, legacy_df: DataFrame
) -> DataFrame:
    """Return the legacy header and undated line numbers. Includes offices with only a live tab."""
    header_expr = (
        f"if(tab = '{table.legacy_tab}' AND line_no = 0, fields, NULL) AS header"
    )
    return union_by_name(
        sources.table("tab_rows").selectExpr("office_id", header_expr),
        legacy_df.filter("is_undated").selectExpr(
            "office_id", "line_no AS undated_line"
        ),
    )


def _find_validation_failures(
    table: PropertyTable, metadata_df: DataFrame
) -> DataFrame:
    """Return one row per office and failed check, with the ``reason`` and an ``example``."""
    example_columns = metadata_df.drop("office_id", "period").columns
    offices_df = metadata_df.groupBy("office_id").agg(
        collect_set("period").alias("periods"),
        *(F.min(name).alias(name) for name in example_columns),
    )
    gaps = find_period_gaps("periods", lit(table.months), lit(table.since))
    required_headers = nested_literal(
        table.required_headers(table.legacy_tab), "array<array<string>>"
    )
    checks = {
        "undated workbook": col("undated"),
        "rival workbooks for one period": col("contested"),
        "broken layout": col("broken"),
        "no release rows": when(size("periods") == 0, table.folder),
        "missing period": get(gaps, 0),
        "legacy tab or column missing": get(
            find_missing_headers("header", required_headers), 0
        ),
        "legacy line without a readable date": col("undated_line"),
        "repeated key": col("repeated"),
    }
    example_by_reason = map_from_arrays(
        lit(list(checks)),
        array(*(example.cast("string") for example in checks.values())),
    )
    dataset = lit(table.name).alias("dataset")
    results_df = offices_df.select(
        "office_id", dataset, explode(example_by_reason).alias("reason", "example")
    )
    return results_df.filter("example IS NOT NULL")
