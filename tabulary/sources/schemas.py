"""Input table schemas. Every read uses an explicit schema; nothing is inferred."""

SCHEMAS = {
    # One row per office and state.
    "office_states": (
        "office_id bigint, state string, short_name string, home boolean, has_points boolean"
    ),
    # Vocabularies shared by all offices; one row per vocabulary and code.
    "lookups": "vocabulary string, code string, label string",
    # One row per file in an office's folders. Workbooks parsed into sheet_cells have no content.
    "stored_files": (
        "file_id bigint, office_id bigint, folder string, name string, "
        "modified_at timestamp_ntz, content binary"
    ),
    # One row per non-empty cell of a parsed workbook; indices are 0-based.
    "sheet_cells": (
        "file_id bigint, office_id bigint, sheet string, sheet_idx int, r int, c int, "
        "text string, num double"
    ),
    # One row per line of a tab (a table with a header row); line 0 is the header.
    "tab_rows": "office_id bigint, tab string, line_no bigint, fields array<string>",
    # The published commodity trade table, with all data columns stored as strings.
    "live_trade": (
        "office_id bigint, line_no bigint, state string, type_of_trade string, hs string, "
        "country string, month string, trade_values string"
    ),
    # Monthly price indexes.
    "price_feed": (
        "office_id bigint, dataset string, state string, date date, division string, "
        "series string, index double, index_sa double"
    ),
    # Quarterly accounts: the union of one file per price basis and side.
    "gdp_feed": (
        "office_id bigint, basis string, side string, line_no bigint, date date, type string, "
        "sector string, series string, value double"
    ),
    # Yearly population in thousands, as a cube that includes rollup totals.
    "population_feed": (
        "office_id bigint, area_level string, state string, district string, date date, "
        "sex string, age string, ethnicity string, population double"
    ),
    # Household income, inequality, poverty and spending: the union of one file per topic and level.
    "household_feed": (
        "office_id bigint, topic string, area_level string, date date, state string, "
        "district string, income_mean bigint, income_median bigint, gini double, "
        "poverty_absolute double, poverty_relative double, expenditure_mean bigint"
    ),
    # Daily hospital utilization by state.
    "bed_feed": (
        "office_id bigint, state string, date date, beds bigint, admitted bigint, "
        "discharged bigint"
    ),
    # Full version history of each office's hospital CSV.
    "bed_versions": (
        "sha string, office_id bigint, committed_at timestamp_ntz, message string, csv_text string"
    ),
    # One row per file upload to an office's folders, with its unparsed content.
    "dropped_files": (
        "drop_id bigint, office_id bigint, folder string, name string, "
        "dropped_at timestamp_ntz, content binary"
    ),
}


def get_column_types(table: str) -> dict[str, str]:
    """Map an input table's column names to their types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(", "))


def column_names(table: str) -> list[str]:
    """Return an input table's column names, in schema order."""
    return list(get_column_types(table))
