"""Parse and format CSV stored in a column.

Spark's CSV reader requires a fixed column count and ``from_csv`` parses a single record. Stored
exports have title rows, varying column positions and quoted line breaks, so they are parsed with
column expressions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    concat,
    concat_ws,
    contains,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from tabulary.functions import ColumnOrName, as_column

# Quoting only applies if a field starts with a quote. Possessive quantifiers keep matching linear
# and stop Java's regex engine from recursing once per character of a long field.
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_QUOTED_FIELD = f'(?s)^"({_QUOTED_CONTENT})"?+(.*)'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SPECIAL_CHARS = '",\r\n'


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode UTF-8 bytes and strip leading byte-order marks. Return null for invalid UTF-8."""
    text = try_validate_utf8(as_column(content).cast("string"))
    return regexp_replace(text, f"^{_BYTE_ORDER_MARK}+", "")


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV bytes or text into raw records, skipping empty lines."""
    return regexp_extract_all(decode_utf8(content), lit(_RECORD), 0)


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Parse a record into an array of unquoted fields. Empty fields become null."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    plain = transform(split(record, ","), lambda field: when(field != "", field))
    return when(contains(record, lit('"')), transform(fields, _unquote)).otherwise(
        plain
    )


def parse_csv_field(record: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range.

    Follows the same rules as ``parse_csv_fields``, but only unquotes the requested field.
    """
    record = as_column(record)
    position = as_column(position).cast("int")
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    unquoted = get(transform(F.slice(fields, position, lit(1)), _unquote), 0)
    # Append a comma so that a position past the last field yields an empty string.
    prefix = call_function(
        "substring_index", concat(record, lit(",")), lit(","), position
    )
    plain = substring_index(prefix, ",", -1)
    field = when(contains(record, lit('"')), unquoted).otherwise(plain)
    return nullif(when(position > 0, field), lit(""))


def format_csv_record(fields: ColumnOrName) -> Column:
    """Join fields into a CSV record, quoting as needed. Nulls are written as empty fields."""
    needs_quotes = _contains_any(
        concat_ws("", fields), _SPECIAL_CHARS + _BYTE_ORDER_MARK
    )
    escaped = when(needs_quotes, transform(fields, _quote)).otherwise(as_column(fields))
    # Quote an empty record, since the parser would skip an empty line.
    is_empty = (array_size(fields) < 2) & (array_join(fields, "") == "")
    return concat(array_join(escaped, ",", ""), when(is_empty, '""').otherwise(""))


def _contains_any(text: Column, characters: str) -> Column:
    """Check for any of the characters with a byte search, avoiding a regex's decoding overhead."""
    return reduce(or_, (contains(text, lit(character)) for character in characters))


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    needs_quotes = _contains_any(field, _SPECIAL_CHARS) | field.startswith(
        _BYTE_ORDER_MARK
    )
    return when(needs_quotes, quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    content, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    return (
        when(field.isin("", '"', '""'), None)
        .when(
            field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
        )
        .otherwise(field)
    )
