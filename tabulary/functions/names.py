"""Extract the file type, reporting period and data vintage from file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_date,
    regexp_extract_all,
    regexp_replace,
    rlike,
    startswith,
    try_element_at,
    when,
)

from tabulary.functions import ColumnOrName
from tabulary.functions.dates import quarter_start
from tabulary.functions.text import SPACE, extract

_QUARTER = (
    rf"(?<![0-9])[0-9]{{4}}{SPACE}*[Qq][1-4]|[Qq][1-4]{SPACE}*[0-9]{{4}}(?![0-9])"
)
_YEAR = "(20[0-9]{2})"
_MONTH = "(0[1-9]|1[0-2])"
_YEAR_THEN_MONTH = f"{_YEAR}[-_ ]?{_MONTH}(?![0-9])"
_MONTH_THEN_YEAR = f"(?<![0-9]){_MONTH}[-_ ]{_YEAR}"


def is_workbook(name: ColumnOrName) -> Column:
    """Check for ``.xlsx`` or ``.xls`` (case-insensitive), excluding ``~$`` editor lock files."""
    return rlike(name, lit(r"(?is)^(?!~\$).*\.xlsx?\z"))


def is_csv(name: ColumnOrName) -> Column:
    """Check for a ``.csv`` extension (case-insensitive), excluding lock files."""
    return rlike(name, lit(r"(?is)^(?!~\$).*\.csv\z"))


def is_parquet(name: ColumnOrName) -> Column:
    """Check for a ``.parquet`` extension (case-insensitive), excluding lock files."""
    return rlike(name, lit(r"(?is)^(?!~\$).*\.parquet\z"))


def file_stem(name: ColumnOrName) -> Column:
    """Return the file name without its final extension."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def file_kind(name: ColumnOrName) -> Column:
    """Classify a file name as lock, workbook, csv or other."""
    return (
        when(startswith(name, lit("~$")), "lock")
        .when(is_workbook(name), "workbook")
        .when(is_csv(name), "csv")
        .otherwise("other")
    )


def quarter_from_filename(name: ColumnOrName) -> Column:
    """Return the start date of the leftmost quarter formatted like ``2019Q4`` or ``q1 2023``."""
    quarter_label = extract(name, _QUARTER, 0)
    year = regexp_replace(quarter_label, f"[Qq][1-4]|{SPACE}", "")
    return quarter_start(year, extract(quarter_label, "[Qq]([1-4])"))


def year_from_filename(name: ColumnOrName) -> Column:
    """Extract the last ``20dd`` year that is not adjacent to another digit."""
    years = regexp_extract_all(name, lit(f"(?<![0-9]){_YEAR}(?![0-9])"))
    return try_element_at(years, lit(-1)).cast("int")


def month_from_filename(name: ColumnOrName, fallback_month: Column) -> Column:
    """Return the start date of a month like ``2024_10``, ``09-2024`` or ``Disember 2024``.

    ``fallback_month`` is the number of the month spelled out in the file name, if any.
    """
    stem = file_stem(name)

    def make_month_start(year: Column, month: Column) -> Column:
        return make_date(year.cast("int"), month.cast("int"), lit(1))

    return coalesce(
        make_month_start(
            extract(stem, _YEAR_THEN_MONTH, 1), extract(stem, _YEAR_THEN_MONTH, 2)
        ),
        make_month_start(
            extract(stem, _MONTH_THEN_YEAR, 2), extract(stem, _MONTH_THEN_YEAR, 1)
        ),
        make_month_start(extract(stem, _YEAR), fallback_month),
    )


def base_year(name: ColumnOrName) -> Column:
    """Extract the base year of a price series, formatted like ``(2015=100)``."""
    return extract(name, r"\(([0-9]{4})=100\)").cast("int")


def end_year_from_filename(name: ColumnOrName) -> Column:
    """Extract the end year of the first year range, formatted like ``2009-2012``."""
    return extract(name, "[0-9]{4}-([0-9]{4})").cast("int")
