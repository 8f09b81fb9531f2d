"""DuckDB SQL fragments that mirror the library's rules for parsing values and tabs.

The ``*_sql`` modules next to the jobs use these to build a reference implementation of each job on
a second engine. They are used only for parity tests; no job depends on them.
"""

_SPACE = r"[\t-\r\x{85}\p{Z}]"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def number(text: str) -> str:
    """Return SQL that parses a finite ASCII decimal as a double, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    extracted = f"regexp_extract({text}, '^{_SPACE}*({pattern}){_SPACE}*$', 1)"
    return f"nullif(nullif(try_cast({extracted} AS double), 'inf'::double), '-inf'::double)"


def integer(text: str, data_type: str = "int") -> str:
    """Return SQL that parses an integer as ``data_type``, or null if invalid or out of range."""
    return f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({number(text)} AS {data_type}) END"


def text_month(text: str) -> str:
    """Return SQL that parses a date string to the first day of its month, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}"
    is_date = (
        f"regexp_full_match({trim(text)}, '{pattern}') AND {text} NOT LIKE '%0000%'"
    )
    year_first = f"try_strptime({trim(text)}, ['%Y-%m-%d', '%Y/%m/%d'])"
    day_first = f"try_strptime({trim(text)}, '%d/%m/%Y')"
    parsed_date = rf"if(regexp_matches({text}, '/\d{{4}}'), {day_first}, {year_first})"
    return f"CASE WHEN {is_date} THEN date_trunc('month', {parsed_date})::date END"


def field(header: str) -> str:
    """Return SQL that looks up a field by header name in a row from ``tab``."""
    return f"nullif(fields[list_position(header, '{header}')], '')"


def tab(*names: str) -> str:
    """Return a subquery for the data rows of the named tabs, each with its office's ``header``."""
    return f"""(
        SELECT lines.*, top.fields AS header
        FROM tab_rows lines
        LEFT JOIN (FROM tab_rows WHERE line_no = 0) top USING (office_id, tab)
        WHERE lines.line_no != 0 AND lines.tab IN ({", ".join(map(repr, names))})
    )"""


def recode(vocabulary: str, code: str) -> str:
    """Return SQL that maps a code to its vocabulary label, falling back to the code itself."""
    label = f"SELECT label FROM lookups WHERE vocabulary = '{vocabulary}' AND lookups.code = {code}"
    return f"coalesce(({label}), {code})"
