"""Parse, compare and format numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    equal_null,
    format_string,
    lit,
    nanvl,
    regexp_replace,
    rint,
    rpad,
    substring_index,
    when,
)

from tabulary.functions import ColumnOrName, as_column
from tabulary.functions.text import SPACE, trim

_ANY_DECIMAL = (
    rf"^{SPACE}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{SPACE}*+\z"
)
# Fast path: nearly all numbers match this pattern and need no trimming or overflow check.
_SIMPLE_DECIMAL = r"^-?[0-9]{1,30}+(?:\.[0-9]++)?\z"

# Two values are considered equal within the combined absolute and relative tolerance.
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-9

# Doubles represent every integer up to this limit exactly, and have no fractional part beyond it.
_MAX_EXACT_INTEGER = float(2**53)
_PLAIN_NOTATION_RANGE = (0.001, 9_999_999.0)
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double; placeholders such as ``-`` or ``n.a`` become null.

    The regex check runs first because a plain cast also accepts ``NaN``, ``1d`` and ``0x1p3``, and
    incurs the cost of a Java exception for every string that it rejects.
    """
    text = as_column(text)
    value = trim(text).try_cast("double")
    is_finite = text.rlike(_ANY_DECIMAL) & (F.abs(value) < math.inf)
    return when(text.rlike(_SIMPLE_DECIMAL), text.cast("double")).when(is_finite, value)


def whole(number: ColumnOrName, dtype: str = "int") -> Column:
    """Cast a double to an integer type. Return null if it has a fractional part or overflows."""
    number = as_column(number)
    return when(rint(number) == number, number.try_cast(dtype))


def to_int(text: ColumnOrName) -> Column:
    """Parse an integer such as ``2020`` or ``2020.0`` as an int."""
    return whole(to_number(text))


def to_long(text: ColumnOrName) -> Column:
    """Parse an integer as a bigint. Plain digits skip the cast to double to preserve precision."""
    text = as_column(text)
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")).otherwise(
        whole(to_number(text), "bigint")
    )


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(number), lit(0))


def numbers_match(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return true if both values are null or they are equal within floating-point tolerance."""
    old, new = as_column(old), as_column(new)
    is_close = F.abs(old - new) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(new)
    return coalesce(is_close, equal_null(old, new))


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a number as the shortest round-trip string without scientific notation.

    For example, ``2020`` or ``0.0000005``. Infinities become ``inf`` and ``-inf``, and NaN null.
    """
    number = as_column(number)
    magnitude = F.abs(number)
    regular_text = (
        when(rint(number) == number, number.try_cast("bigint").cast("string"))
        .when(magnitude.between(*_PLAIN_NOTATION_RANGE), number.cast("string"))
        .otherwise(call_function("format_number", number, lit(_FULL_PRECISION_FORMAT)))
    )
    large_text = when(magnitude < math.inf, _format_large_double(magnitude)).when(
        magnitude == math.inf, "inf"
    )
    sign = when(number < 0, "-").otherwise("")
    return when(magnitude < _MAX_EXACT_INTEGER, regular_text).otherwise(
        concat(sign, large_text)
    )


def _format_large_double(magnitude: Column) -> Column:
    """Format a large double without scientific notation.

    Java 17 prints unnecessary digits in this range, so try the lowest precision first.
    """
    digits_15, digits_16, digits_17 = (
        format_string(f"%.{places}e", magnitude) for places in (14, 15, 16)
    )
    scientific = (
        when(digits_15.try_cast("double") == magnitude, digits_15)
        .when(digits_16.try_cast("double") == magnitude, digits_16)
        .otherwise(digits_17)
    )
    width = substring_index(scientific, "+", -1).try_cast("int") + 1
    return rpad(regexp_replace(scientific, r"\.|e.*", ""), width, "0")
