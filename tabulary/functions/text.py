"""Unicode-aware whitespace and case normalisation.

Spark's ``trim`` only removes ASCII spaces, and ``initcap`` treats nothing else as a word boundary.
Spreadsheets often contain non-breaking spaces, line breaks and hyphenated names, so jobs use these
helpers instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substr,
    substring,
    upper,
)

from tabulary.functions import ColumnOrName

# The characters with Unicode's White_Space property, and the same set as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Spreadsheets evaluate text that starts with one of these characters as a formula.
_FORMULA_SIGNS = r"[=+\-@]"
FORMULA_START = f"^{_FORMULA_SIGNS}"


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: ColumnOrName) -> Column:
    """Return true if the text contains a non-whitespace character; false for null."""
    return coalesce(rlike(text, lit(f"[^{SPACE}]")), lit(False))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def squish(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def normalise_spacing(text: ColumnOrName) -> Column:
    """Trim and collapse whitespace, then remove spaces around hyphens and slashes."""
    return regexp_replace(squish(text), " ?([-/]) ?", "$1")


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, f"{SPACE}+", "")


def title_case(text: ColumnOrName) -> Column:
    """Title-case text with non-letters as word boundaries: ``LAIN-LAIN`` becomes ``Lain-Lain``."""
    # Temporarily insert a space after each non-letter so that initcap starts a new word there.
    spaced = regexp_replace(text, r"(\P{L})", "$1 ")
    return regexp_replace(initcap(spaced), r"(\P{L}) ", "$1")


def sentence_case(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def snake_case(text: ColumnOrName) -> Column:
    """Convert a header to lowercase words joined by underscores."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null if none (``regexp_extract`` returns '')."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def escape_formula(text: ColumnOrName) -> Column:
    """Prepend an apostrophe to text that a spreadsheet would evaluate as a formula."""
    return regexp_replace(text, FORMULA_START, "'$0")


def unescape_formula(text: ColumnOrName) -> Column:
    """Remove the apostrophe added by ``escape_formula``."""
    return regexp_replace(text, f"^'(?={_FORMULA_SIGNS})", "")
