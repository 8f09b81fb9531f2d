"""Schemas, keys and source folders of the four property tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tabulary.functions.dates import year_start
from tabulary.functions.names import quarter_from_filename, year_from_filename
from tabulary.plans.property import readers
from tabulary.sources import Sources

QUARTERLY, YEARLY = 3, 12

# The first periods sourced from releases; earlier periods come from the legacy tabs.
FIRST_QUARTER = date(2021, 4, 1)
FIRST_YEAR = date(2020, 1, 1)

# The only half-year release. Its name has no quarter, which is not an error.
HALF_YEAR_RELEASE = "2020 H1.xls"


@dataclass(frozen=True)
class Field:
    """A column definition: its DataFrame name, its header in the tabs, and its Spark type."""

    name: str
    header: str
    kind: str = "string"
    key: bool = False
    optional: bool = False
    legacy_header: str | None = None

    @property
    def headers(self) -> tuple[str, ...]:
        """The accepted headers for this column in the legacy tab."""
        return (
            (self.header, self.legacy_header) if self.legacy_header else (self.header,)
        )


@dataclass(frozen=True)
class PropertyTable:
    """A table built from a folder of releases and a legacy tab, and published to a live tab."""

    name: str
    folder: str
    read: Callable[[Sources, DataFrame], DataFrame]
    fields: tuple[Field, ...]
    months: int = QUARTERLY
    since: date | None = FIRST_QUARTER
    accepts_copies: bool = False

    @property
    def legacy_tab(self) -> str:
        """The tab with historical data from before the first release."""
        return f"legacy_{self.name}"

    @property
    def live_tab(self) -> str:
        """The tab in which the table is published."""
        return f"live_{self.name}"

    @property
    def headers(self) -> dict[str, str]:
        """The published header of each column, in published order."""
        return {field.name: field.header for field in self.fields}

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return ["office_id", *(field.name for field in self.fields if field.key)]

    @property
    def number_headers(self) -> list[str]:
        """The accepted headers for the table's numeric measure columns."""
        return [
            header
            for field in self.fields
            if field.kind == "double"
            for header in field.headers
        ]

    def columns(self, *data_types: str) -> list[str]:
        """Return the names of the columns with the given data types."""
        return [field.name for field in self.fields if field.kind in data_types]

    def required_headers(self, tab: str) -> list[tuple[str, ...]]:
        """Return the accepted headers for each required column of the legacy or live tab."""
        required = [field for field in self.fields if not field.optional]
        return [
            field.headers if tab == self.legacy_tab else (field.header,)
            for field in required
        ]

    def release_of(self, filename_col: str) -> Column:
        """Parse the period start date from a filename, or return null if it has none."""
        return (
            year_start(year_from_filename(filename_col))
            if self.months == YEARLY
            else quarter_from_filename(filename_col)
        )

    def counts(self, period_col: str) -> Column:
        """Return a predicate matching the periods sourced from releases."""
        return col(period_col) >= self.since if self.since else isnotnull(period_col)

    def workbooks(self, sources: Sources) -> DataFrame:
        """Return the folder's workbooks with a nullable ``release`` parsed from each filename."""
        return sources.workbooks(self.folder).withColumn(
            "release", self.release_of("name")
        )


_DATE = Field("date", "Date", "date", key=True)
_PRICE_RANGE = Field("price_range", "Price range", key=True)
_AS_OF = Field("updated_as_of", "Updated as of", key=True)

SALES = PropertyTable(
    "sales",
    readers.SALES_FOLDER,
    readers.read_sales,
    (
        _DATE,
        Field("sector", "Sub-sector", key=True),
        _AS_OF,
        _PRICE_RANGE,
        Field("number", "Number", "double"),
        Field("value_rm", "Value (RM)", "double"),
    ),
)
PRICES = PropertyTable(
    "prices",
    readers.PRICES_FOLDER,
    readers.read_prices,
    (
        _AS_OF,
        Field("year", "Year", "int", key=True),
        Field("state", "State", key=True),
        Field("measure", "Measure", key=True),
        Field(
            "house_price",
            "House price",
            "double",
            legacy_header="House price (RM/unit)",
        ),
    ),
    months=YEARLY,
    since=FIRST_YEAR,
)
UNSOLD = PropertyTable(
    "unsold",
    readers.STATUS_FOLDER,
    readers.read_unsold,
    (
        _DATE,
        Field("status", "Status of property", key=True),
        _PRICE_RANGE,
        Field("type", "Type", key=True),
        Field("units_launched", "Number of units launched", "double"),
        Field("units_unsold", "Number of unsold units", "double"),
        Field("unsold_value", "Unsold value (RM mil)", "double"),
    ),
    accepts_copies=True,
)
LAUNCHES = PropertyTable(
    "launches",
    readers.LAUNCHES_FOLDER,
    readers.read_launches,
    (
        _DATE,
        Field("district", "District", key=True),
        Field("type", "Property type", key=True),
        _PRICE_RANGE,
        Field("launched", "Newly launches", "double"),
        Field("sold_w3", "Sold units (W3)", "double"),
        Field("sold_w6", "Sold units (W6)", "double"),
        Field("sold_w9", "Sold units (W9)", "double"),
        Field("sold_w12", "Sold units (W12)", "double", optional=True),
        Field("updated_as_of", "Updated as of", "date"),
        Field("data_status", "Data status"),
    ),
    since=None,
)
TABLES = (SALES, PRICES, UNSOLD, LAUNCHES)
