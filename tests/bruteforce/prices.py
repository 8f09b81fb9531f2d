"""Brute-force references for the price index jobs."""

import re
from collections import defaultdict
from datetime import date

from tests.bruteforce import values as v

ISO, DAY_FIRST = "%Y-%m-%d", "%d/%m/%Y"
DATASET_FILTERS = {
    "cpi_state": lambda row: True,
    "cpi_national": lambda row: row.date.year >= 2010 and row.series in ("abs", None),
    "cpi_core": lambda row: row.date.year >= 2018 and row.series in ("abs", None),
    "ppi": lambda row: row.series == "abs",
}


def make_new_date_formatter(held, default=ISO):
    """Build a date formatter from existing (office, date text) pairs, given in line order.

    It uses the format of the office's first row and returns None for months already loaded.
    """
    loaded_months = {(office, v.text_month(text)) for office, text in held}
    formats = {}
    for office, text in held:
        is_iso = re.match(r"\d{4}-\d\d-\d\d", text or "", re.A)
        formats.setdefault(office, ISO if is_iso else DAY_FIRST)

    def format_new_date(office, row_date):
        is_loaded = (office, v.month_of(row_date)) in loaded_months
        return None if is_loaded else row_date.strftime(formats.get(office, default))

    return format_new_date


def incoming(t, dataset):
    return [
        r
        for r in t["price_feed"]
        if r.dataset == dataset and r.date and DATASET_FILTERS[dataset](r)
    ]


def _refresh(t, dataset, columns, default):
    live = t.tab(f"live_{dataset}")
    for line in live:
        fields = (
            v.number(line[name]) if "index" in name else line[name] for name in columns
        )
        yield line.office, *fields, False
    format_new_date = make_new_date_formatter(
        [(line.office, line["date"]) for line in live], default
    )
    for row in incoming(t, dataset):
        if text := format_new_date(row.office_id, row.date):
            fields = {**vars(row), "date": text, "series": None, "index_sa": None}
            yield row.office_id, *(fields[name] for name in columns), True


def cpi_state_refresh(t):
    return _refresh(t, "cpi_state", ["state", "date", "division", "index"], ISO)


def cpi_national_refresh(t):
    return _refresh(t, "cpi_national", ["date", "division", "index"], DAY_FIRST)


def cpi_core_refresh(t):
    return _refresh(t, "cpi_core", ["date", "division", "index"], DAY_FIRST)


def ppi_refresh(t):
    return _refresh(t, "ppi", ["series", "date", "index", "index_sa"], DAY_FIRST)


def price_unapplied_revisions(t):
    valid_rows = [r for r in t["price_feed"] if r.date and r.index is not None]
    feed = v.group_by(
        (row for row in valid_rows if row.series in ("abs", None)),
        lambda r: (r.office_id, r.dataset, r.state, r.division, v.month_of(r.date)),
    )
    live = {}
    for dataset in {key[1] for key in feed}:
        for line in t.tab(f"live_{dataset}"):
            key = (
                line.office,
                dataset,
                line["state"],
                line["division"],
                v.text_month(line["date"]),
            )
            live.setdefault(key, v.number(line["index"]))
    for key in feed.keys() & live.keys():
        revised = max(row.index for row in feed[key])
        if not v.close(live[key], revised):
            yield *key, live[key], revised


def export_price_copies(t):
    for dataset in DATASET_FILTERS:
        for office, rows in v.group_by(
            incoming(t, dataset), lambda row: row.office_id
        ).items():
            dates = [row.date for row in rows]
            null_count = sum(row.index is None for row in rows)
            yield date(2025, 7, 1), dataset, office, len(rows), null_count, min(
                dates
            ), max(dates)


def price_load_status(t):
    for dataset in DATASET_FILTERS:
        tab = f"live_{dataset}"
        key_cols = {"cpi_state": ["state", "division"], "ppi": []}.get(
            dataset, ["division"]
        )
        live, feed = defaultdict(set), defaultdict(set)
        for line in t.tab(tab):
            live[line.office, tab, v.text_month(line["date"])].add(
                tuple(line[n] for n in key_cols)
            )
        for row in incoming(t, dataset):
            key = tuple(getattr(row, name) or None for name in key_cols)
            feed[row.office_id, tab, v.month_of(row.date)].add(key)
        for month_key, keys in feed.items():
            missing = len(keys - live[month_key])
            status = (
                "pending" if not live[month_key] else "partial" if missing else "loaded"
            )
            yield *month_key, len(keys), len(live[month_key]), missing, status
