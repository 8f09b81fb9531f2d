"""Normalise labels and codes whose spelling varies between releases."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, rlike, when

from tabulary.functions import ColumnOrName
from tabulary.functions.text import (
    null_to_empty,
    sentence_case,
    normalise_spacing,
    trim,
)

# Corrections for misspelled house types, as (pattern, replacement).
HOUSE_TYPE_FIXES = (
    (r"(?U)\b([Dd])etach(?:eded)?\b", "$1etached"),
    (r"(?U)\bterraced\b", "terrace"),
    ("Low cost", "Low-cost"),
)
CURRENCY = "RM"


def classify(text: ColumnOrName, rules: Sequence[tuple[str, object]]) -> Column:
    """Return the value of the first ``(pattern, value)`` rule that matches anywhere, or null."""
    matches = (when(rlike(text, lit(pattern)), value) for pattern, value in rules)
    return coalesce(*matches, lit(None))


def normalise_chapter_code(text: ColumnOrName) -> Column:
    """Strip non-digits from a commodity chapter code and zero-pad it to at least two digits.

    For example, ``="5"`` becomes ``05``. Text without digits is unchanged.
    """
    digits = regexp_replace(text, "[^0-9]+", "")
    padded = regexp_replace(digits, "^.$", "0$0")
    needs_cleanup = rlike(text, lit(r"^(?![0-9]{2,}+\z)[^0-9]*+[0-9]"))
    return coalesce(when(needs_cleanup, padded), text)


def normalise_house_type(text: ColumnOrName) -> Column:
    """Normalise a house type: ``2 - 3 Storey Terraced`` becomes ``2-3 storey terrace``."""
    label = sentence_case(normalise_spacing(text))
    for pattern, replacement in HOUSE_TYPE_FIXES:
        label = regexp_replace(label, pattern, replacement)
    return label


def normalise_price_band(text: ColumnOrName) -> Column:
    """Strip the currency and normalise spacing: ``RM1 - RM100,000`` becomes ``1-100,000``."""
    return normalise_spacing(replace(text, lit(CURRENCY)))


def key_text(text: ColumnOrName) -> Column:
    """Normalise a key so that it still matches after a spreadsheet round trip.

    Trims whitespace, replaces null with an empty string, and converts ``2021.0`` to ``2021``.
    """
    return regexp_replace(trim(null_to_empty(text)), r"^([0-9]+)\.0\z", "$1")
