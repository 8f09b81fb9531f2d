"""Parse manually entered dates and periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    date_add,
    isnotnull,
    lit,
    lower,
    make_date,
    map_from_arrays,
    pmod,
    regexp_replace,
    right,
    substring,
    to_date,
    trunc,
    try_element_at,
    when,
)

from tabulary.functions import ColumnOrName, as_column
from tabulary.functions.numbers import to_number
from tabulary.functions.text import SPACE, extract, is_filled, trim

ISO_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
MONTH_ABBREVIATIONS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# Epoch for spreadsheet serial dates. Only serials for 1990 to 2100 are accepted, so that a bare
# year or an unrelated number is not parsed as a date.
SERIAL_EPOCH = "1899-12-30"
SERIAL_RANGE = (32874, 73051)

# Two-digit years at or above the pivot are 19xx; those below it are 20xx.
CENTURY_PIVOT = 69

# Maps a year's suffix to the status of that year's data.
YEAR_STATUS = {"e": "estimate", "p": "preliminary"}

# The calendar has no year 0, although Spark would accept it.
_YEAR = "(?!0000)[0-9]{4}"
_PLAIN_ISO = rf"^(?!0000){ISO_DATE}\z"
_YEAR_FIRST = rf"^{SPACE}*+({_YEAR})([-/])([0-9]{{2}})\2([0-9]{{2}}){SPACE}*+\z"
_DAY_FIRST = rf"^{SPACE}*+([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}){SPACE}*+\z"
_MONTH_LABEL = rf"(?i)^(?:{'|'.join(MONTH_ABBREVIATIONS)})-[0-9]{{2}}\z"
_CELL_QUARTER = rf"[Qq]([1-4]){SPACE}*([0-9]{{4}})"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy/MM/dd`` or day-first ``d/M/yyyy``; otherwise return null."""
    text = as_column(text)
    return (
        when(text.rlike(_PLAIN_ISO), text)
        .when(text.rlike(_DAY_FIRST), regexp_replace(text, _DAY_FIRST, "$3-$2-$1"))
        .when(text.rlike(_YEAR_FIRST), regexp_replace(text, _YEAR_FIRST, "$1-$3-$4"))
        .try_cast("date")
    )


def parse_month(text: ColumnOrName) -> Column:
    """Parse a date string and truncate it to the first day of the month."""
    return trunc(parse_date(text), "month")


def parse_sheet_date(text: ColumnOrName) -> Column:
    """Parse a spreadsheet date exported as a serial number, ``Sep-20`` or ``yyyy-MM-dd``."""
    return coalesce(
        _parse_serial_date(text), _parse_month_label(text), _parse_iso_date(text)
    )


def classify_sheet_date(text: ColumnOrName) -> Column:
    """Classify a spreadsheet date as serial, month, iso, blank, out_of_range or unreadable."""
    return (
        when(~is_filled(text), "blank")
        .when(isnotnull(_parse_serial_date(text)), "serial")
        .when(isnotnull(to_number(text)), "out_of_range")
        .when(trim(text).rlike(_MONTH_LABEL), "month")
        .when(isnotnull(_parse_iso_date(text)), "iso")
        .otherwise("unreadable")
    )


def quarter_start(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Return the first day of a year's quarter (1-4). Both columns may hold numeric strings."""
    year = as_column(year).try_cast("int")
    quarter = as_column(quarter).try_cast("int")
    return make_date(when(year > 0, year), quarter * 3 - 2, lit(1))


def year_start(year: ColumnOrName) -> Column:
    """Return January 1 of the given year."""
    return make_date(year, lit(1), lit(1))


def extract_quarter(text: ColumnOrName) -> Column:
    """Extract the quarter start date from a label such as ``Launched in Q1 2023``."""
    return quarter_start(
        extract(text, _CELL_QUARTER, 2), extract(text, _CELL_QUARTER, 1)
    )


def year_status(text: ColumnOrName) -> Column:
    """Return a year's status: estimate (``2024e``), preliminary (``2025p``) or null if final."""
    statuses = map_from_arrays(lit(list(YEAR_STATUS)), lit(list(YEAR_STATUS.values())))
    return try_element_at(statuses, right(text, lit(1)))


def _parse_serial_date(text: ColumnOrName) -> Column:
    serial = to_number(text)
    days = when(serial.between(*SERIAL_RANGE), serial.try_cast("int"))
    return date_add(to_date(lit(SERIAL_EPOCH)), days)


def _parse_month_label(text: ColumnOrName) -> Column:
    text = trim(text)
    month = array_position(lit(MONTH_ABBREVIATIONS), lower(substring(text, 1, 3)))
    year_offset = pmod(substring(text, 5, 2).try_cast("int") - CENTURY_PIVOT, 100)
    first_day = make_date(
        year_offset + (1900 + CENTURY_PIVOT), month.cast("int"), lit(1)
    )
    return when(text.rlike(_MONTH_LABEL), first_day)


def _parse_iso_date(text: ColumnOrName) -> Column:
    text = trim(text)
    return when(text.rlike(_PLAIN_ISO), text).try_cast("date")
