"""Scalar parsing and normalization helpers. Functions marked ``@optional`` propagate None."""

import calendar
import math
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import wraps

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"
MONTHS = [name.lower() for name in calendar.month_abbr[1:]]


def optional(function):
    @wraps(function)
    def wrapper(value, *args):
        return None if value is None else function(value, *args)

    return wrapper


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first(values):
    return next((value for value in values if value is not None), None)


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def sum_non_null(values):
    return math.fsum(value for value in values if value is not None)


def close(old, new):
    if old is None or new is None:
        return old is new
    return abs(old - new) <= 1e-6 + 1e-9 * abs(new)


@optional
def trim(text):
    return text.strip(WHITESPACE_CHARS)


@optional
def squish(text):
    return re.sub(f"{WHITESPACE_PATTERN}+", " ", trim(text))


def normalize_text(text):
    return squish(text or "").lower()


@optional
def tighten(text):
    return re.sub(" *([-/]) *", r"\1", squish(text))


@optional
def title(text):
    return "".join(
        char.lower() if prev_char.isalpha() else char.title()
        for prev_char, char in zip(" " + text, text)
    )


@optional
def sentence(text):
    return "".join(
        char.lower() if idx else char.upper() for idx, char in enumerate(text)
    )


@optional
def snake(text):
    return "_".join(re.findall("[a-z0-9]+", text.lower()))


@optional
def number(text):
    text = trim(text)
    if not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


@optional
def whole(value, bits=32):
    is_valid_int = value.is_integer() and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    return int(value) if is_valid_int else None


def parse_integer(text, bits=32):
    return whole(number(text), bits)


@optional
def decimal(value):
    if not math.isfinite(value):
        return None if math.isnan(value) else str(value)
    return format(Decimal(repr(value + 0.0)).normalize(), "f")


def day(year, month, day_of_month=1):
    try:
        return date(int(year), int(month), int(day_of_month))
    except ValueError:
        return None


def add_months(start, months):
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return day(year, month + 1)


def period_range(start, end, step):
    while start and start <= end:
        yield start
        start = add_months(start, step)


@optional
def text_date(text):
    if match := re.fullmatch(r"(\d{4})([-/])(\d\d)\2(\d\d)", trim(text), re.A):
        return day(match[1], match[3], match[4])
    if match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", trim(text), re.A):
        return day(*reversed(match.groups()))
    return None


@optional
def month_of(when):
    return when.replace(day=1)


@optional
def year_of(when):
    return when.year


def text_month(text):
    return month_of(text_date(text))


def parse_sheet_date_and_format(text):
    text = trim(text)
    if not text:
        return None, "blank"
    if (serial := number(text)) is not None:
        if 32874 <= serial <= 73051:
            return date(1899, 12, 30) + timedelta(int(serial)), "serial"
        return None, "out_of_range"
    if (match := re.fullmatch(r"(\w{3})-(\d\d)", text, re.A)) and match[
        1
    ].lower() in MONTHS:
        century = "19" if int(match[2]) >= 69 else "20"
        return day(century + match[2], MONTHS.index(match[1].lower()) + 1), "month"
    if "-" in text and text_date(text):
        return text_date(text), "iso"
    return None, "unreadable"


def sheet_date(text):
    return parse_sheet_date_and_format(text)[0]


def quarter_start(year, quarter):
    return day(year, int(quarter) * 3 - 2)


@optional
def cell_quarter(text):
    match = re.search(f"q([1-4]){WHITESPACE_PATTERN}*([0-9]{{4}})", text.lower())
    return match and quarter_start(match[2], match[1])


@optional
def name_quarter(name):
    name = name.lower()
    for idx in range(len(name)):
        match = re.match(f"([0-9]{{4}}){WHITESPACE_PATTERN}*q([1-4])", name[idx:])
        if match and not (idx and name[idx - 1] in "0123456789"):
            return quarter_start(match[1], match[2])
        if match := re.match(
            f"q([1-4]){WHITESPACE_PATTERN}*([0-9]{{4}})(?![0-9])", name[idx:]
        ):
            return quarter_start(match[2], match[1])
    return None


def year_from_name(name):
    years = [
        digits
        for digits in re.findall("[0-9]+", name)
        if len(digits) == 4 and digits.startswith("20")
    ]
    return int(years[-1]) if years else None


def month_from_name(name, month_names):
    stem = name.lower().rsplit(".", 1)[0]
    for pattern in (
        "(?P<year>20[0-9][0-9])[ _-]?(?P<month>0[1-9]|1[012])(?![0-9])",
        "(?<![0-9])(?P<month>0[1-9]|1[012])[ _-](?P<year>20[0-9][0-9])",
    ):
        if match := re.search(pattern, stem):
            return day(**match.groupdict())
    year = re.search("20[0-9][0-9]", stem)
    month = first(month for month_name, month in month_names if month_name in stem)
    return day(year[0], month) if year and month else None


def extract_integer(name, pattern):
    match = re.search(pattern, name, re.A)
    return match and int(match[1])


@optional
def chapter(text):
    digits = "".join(char for char in text if char in "0123456789")
    return digits.rjust(2, "0") if digits else text


@optional
def house_type(text):
    words = re.split(r"(\W+)", sentence(tighten(text)))
    for idx, word in enumerate(words):
        if word.lower() in ("detach", "detacheded"):
            words[idx] = word[0] + "etached"
        elif word == "terraced":
            words[idx] = "terrace"
    return "".join(words).replace("Low cost", "Low-cost")


def parse_csv_records(text):
    """Parse CSV character by character, skipping empty lines and reading empty fields as None."""
    text = text.lstrip("\N{ZERO WIDTH NO-BREAK SPACE}")
    records = []
    fields = []
    field = ""
    state = "start"
    for char in [*text, None]:
        if state == "quoted" and char is not None:
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", field + '"' * (state == "closed")
        elif char in (",", "\r", "\n", None):
            if char == "," or fields or state != "start":
                fields.append(field or None)
            if char != "," and fields:
                records.append(fields)
                fields = []
            state, field = "start", ""
        else:
            state, field = "plain", field + char
    return records
