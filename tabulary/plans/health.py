"""Hospitals: facilities, admissions and bed utilization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    transform,
    when,
    year,
)

from tabulary.functions.csv import parse_csv_fields, split_csv_records
from tabulary.functions.dates import ISO_DATE
from tabulary.functions.labels import classify
from tabulary.functions.numbers import to_int, to_long, to_number, total
from tabulary.functions.text import extract
from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import (
    project,
    make_struct,
    union_by_name,
    unpivot_groups,
)
from tabulary.operators.revisions import first_by
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

SECTOR_TABS = ("hospitals_public", "hospitals_private")
EXTRA_TAB = "hospitals_extra"
NULL_MARKERS = ("-", "N/A")

# Header patterns that identify a column's measure and sector. The first matching rule applies.
MEASURE_RULES = (("[Bb]eds", "beds"), ("[Hh]ospitals", "facilities"))
SECTOR_RULES = (("Government|public", "Public"), ("[Pp]rivate", "Private"))

# Columns to select from the hospital CSV, mapped to their parsers.
BED_COLUMNS = {
    "hospital": col,
    "state": col,
    "beds_nonicu": to_long,
    "util_nonicu": to_number,
    "beds_icu": to_long,
    "util_icu": to_number,
    "vent": to_long,
}


def bed_admissions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the daily hospital feed unchanged and return total admissions by state and year."""
    feed = Sources(spark, data_dir).table("bed_feed")
    (warehouse or Warehouse.trial(spark)).publish("bed_use", feed)
    return (
        feed.dropna(subset=["state", "date"])
        .groupBy("office_id", "state", year("date").alias("year"))
        .agg(total("admitted").alias("total_admitted"))
    )


def public_hospital_use(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the public hospital rows from the hospital utilization table.

    The table is maintained manually, so the job never writes to it. Offices whose table is empty
    or has no sector column are reported.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    sources = Sources(spark, data_dir).narrowed_to("hospital_use")
    checks = (
        sources.tab_lines("hospital_use")
        .groupBy("office_id")
        .agg(
            expr("any(line_no != 0) AS has_rows"),
            expr(
                "count_if(line_no = 0 AND array_contains(fields, 'Sector')) > 0 AS has_sector"
            ),
        )
    )
    warehouse.report(
        "hospital_use_unusable", checks.filter("NOT (has_rows AND has_sector)")
    )
    df = sources.tab(
        "hospital_use",
        year="Year",
        state="State",
        sector="Sector",
        subsector="Sub-sector",
        admissions="Admissions",
        outpatients="Outpatients",
    )
    state = col("state")
    return project(
        df.filter("sector = 'Public' AND subsector = 'Hospital'"),
        "office_id",
        year=to_int("year"),
        state=when(~state.isin(*NULL_MARKERS), state),
        admissions=to_long("admissions"),
        outpatients=to_long("outpatients"),
    )


def _classify_columns(headers: DataFrame) -> DataFrame:
    """Classify ``columns`` by the measure and sector in their header, per office and tab."""

    def classify_headers(this_tab: str, other_tab: str) -> Column:
        def parse_header(name: Column, position: Column) -> Column:
            # A header shared by both tabs does not identify the sector, so infer it from the tab.
            suffix = when(array_contains(other_tab, name), f"_{this_tab}").otherwise("")
            header = concat(name, suffix)
            measure = classify(header, MEASURE_RULES)
            sector = classify(header, SECTOR_RULES)
            return make_struct(position=position, measure=measure, sector=sector)

        return transform(this_tab, parse_header)

    office_headers = headers.groupBy("office_id").agg(
        expr("max(fields) FILTER (WHERE tab = 'hospitals_public') AS public"),
        expr("max(fields) FILTER (WHERE tab = 'hospitals_private') AS private"),
    )
    tabs = [
        {
            "tab": lit(f"hospitals_{this_tab}"),
            "columns": classify_headers(this_tab, other_tab),
        }
        for this_tab, other_tab in (("public", "private"), ("private", "public"))
    ]
    return unpivot_groups(office_headers, ["office_id"], tabs)


def _merge_facilities(sources: Sources) -> DataFrame:
    """Return beds and facilities per sector for the years and states present in both tabs."""
    keys = ["office_id", "year", "state"]
    lines = sources.tab_lines(*SECTOR_TABS)
    df = sources.tab(*SECTOR_TABS, year="Year", state="State").withColumn(
        "year", to_int("year")
    )
    column_metadata = _classify_columns(lines.filter("line_no = 0"))
    cells = (
        join_skewed(
            df.dropna(subset=keys),
            column_metadata,
            ["office_id", "tab"],
            by=["line_no"],
        )
        .selectExpr(
            "*", "tab = 'hospitals_private' AS is_private", "inline_outer(columns)"
        )
        .withColumn("value", to_number(get("fields", "position")))
    )

    def first_value(sector: str, measure: str) -> Column:
        is_match = (col("sector") == sector) & (col("measure") == measure)
        value = first_by(
            when(is_match, col("value")), "is_private", "position", "line_no"
        )
        return value.alias(f"{sector}_{measure}")

    sectors = [sector for _, sector in SECTOR_RULES]
    measures = [measure for _, measure in MEASURE_RULES]
    merged = cells.groupBy(*keys).agg(
        expr("any(is_private) AND any(NOT is_private) AS in_both"),
        *(first_value(sector, measure) for sector in sectors for measure in measures),
    )
    by_sector = [
        {
            "sector": lit(sector),
            **{measure: f"{sector}_{measure}" for measure in measures},
        }
        for sector in sectors
    ]
    return unpivot_groups(merged.filter("in_both"), keys, by_sector).dropna(
        "all", subset=measures
    )


def health_facilities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish beds and facilities per year, state and sector.

    The public and private tables have no fixed column names, so columns are classified by header
    keywords. Rows from a third, manually maintained table are appended as is.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    sources = Sources(spark, data_dir).narrowed_to(*SECTOR_TABS, EXTRA_TAB)
    extra = sources.tab(
        EXTRA_TAB,
        year="Year",
        state="State",
        sector="Sector",
        beds="Number of beds",
        facilities="Number of facilities",
    ).withColumns(
        {
            "year": to_int("year"),
            "beds": to_number("beds"),
            "facilities": to_number("facilities"),
        }
    )
    merged = _merge_facilities(sources)
    return warehouse.publish(
        "health_facilities", union_by_name(merged, extra.select(merged.columns))
    )


def build_bed_series(versions: DataFrame) -> DataFrame:
    """Parse each CSV version into rows, dated by the first ISO date in the version's message.

    Columns are resolved by name because their order varies between versions. The transformation
    is stateless and needs no shuffle, so it supports both batch and streaming input.
    """
    header = parse_csv_fields(get("records", 0))
    return (
        versions.withColumns(
            {"date": _version_date(), "records": split_csv_records("csv_text")}
        )
        .filter("date IS NOT NULL")
        .withColumn("header", header)
        .selectExpr("*", "explode(slice(records, 2, array_size(records))) AS record")
        .withColumn("fields", parse_csv_fields("record"))
        .selectExpr(
            "sha",
            "office_id",
            "date",
            *(
                f"get(fields, int(array_position(header, '{name}')) - 1) AS {name}"
                for name in BED_COLUMNS
            ),
        )
        .withColumns({name: parse(name) for name, parse in BED_COLUMNS.items()})
    )


def find_unreadable_versions(versions: DataFrame) -> DataFrame:
    """Return the versions skipped for having no content or no date, with the ``reason``."""
    reason = when(expr("coalesce(csv_text, '') = ''"), "no content").when(
        isnull(_version_date()), "no date in its message"
    )
    return project(versions, "office_id", "sha", reason=reason).filter(
        "reason IS NOT NULL"
    )


def _version_date() -> Column:
    return extract("message", ISO_DATE, 0)


def bed_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the bed utilization time series from every saved version of the hospital CSV.

    The publisher overwrites the file daily, so its versions are the only source of history.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    versions = Sources(spark, data_dir).table("bed_versions")
    df = materialize(build_bed_series(versions))
    run_concurrently(
        spark,
        lambda: warehouse.report(
            "bed_history_skipped_versions", find_unreadable_versions(versions)
        ),
        lambda: warehouse.snapshot("bed_history", df),
        lambda: warehouse.publish("bed_history", df, file_format="csv"),
    )
    return df
