"""Brute-force references for file-by-file ingestion and jobs that span all published tables."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests.bruteforce import accounts, files, housing, prices, trade
from tests.bruteforce import values as v
from tests.bruteforce.tables import Tables, is_csv, is_workbook

LEVELS = ("national", "state", "district")
TOPICS = ("income", "inequality", "poverty", "snapshot")
STEMS = {
    "price_feed": list(prices.DATASET_FILTERS),
    "gdp_feed": [
        f"{a}-{b}" for a in ("nominal", "real", "real_sa") for b in ("demand", "supply")
    ],
    "population_feed": LEVELS,
    "household_feed": [f"{topic}-{level}" for topic in TOPICS for level in LEVELS],
    "bed_feed": None,
}
# Each feed's string, double and integer columns.
COLUMNS = {
    "price_feed": ("state division series", "index index_sa", ""),
    "gdp_feed": ("type sector series", "value", ""),
    "population_feed": ("state district sex age ethnicity", "population", ""),
    "household_feed": (
        "state district",
        "gini poverty_absolute poverty_relative",
        "income_mean income_median expenditure_mean",
    ),
    "bed_feed": ("state", "", "beds admitted discharged"),
}


def _stem(drop):
    return drop.name.rpartition(".")[0]


def _target(drop):
    if is_workbook(drop):
        return "sheet_cells"
    if is_csv(drop) and drop.folder == "tabs":
        return "tab_rows"
    is_parquet = drop.name.lower().endswith(".parquet") and not drop.name.startswith(
        "~$"
    )
    if (
        is_parquet
        and drop.folder in STEMS
        and _stem(drop) in (STEMS[drop.folder] or [_stem(drop)])
    ):
        return drop.folder
    return None


def _sorted_drops(t, target=None):
    drops = sorted(t["dropped_files"], key=lambda drop: (drop.dropped_at, drop.drop_id))
    return [drop for drop in drops if target in (None, _target(drop))]


def _read_feed_rows(drop):
    """Return a dict per row of the feed columns present, or None for an invalid file or schema."""
    try:
        table = pq.ParquetFile(pa.BufferReader(drop.content or b"")).read()
    except (pa.ArrowInvalid, OSError):
        return None
    type_groups = zip(COLUMNS[drop.folder], ("string", "double", "int"))
    expected_types = {
        name: dtype for names, dtype in type_groups for name in names.split()
    }
    expected_types["date"] = ("date", "timestamp[us]")
    fields = [field for field in table.schema if field.name in expected_types]
    types_match = all(
        str(field.type).startswith(expected_types[field.name]) for field in fields
    )
    if "date" not in table.column_names or not types_match:
        return None

    def normalize_value(value):
        is_nan = isinstance(value, float) and math.isnan(value)
        return (
            value.date() if isinstance(value, datetime) else None if is_nan else value
        )

    return [
        {f.name: normalize_value(row[f.name]) for f in fields}
        for row in table.to_pylist()
    ]


def _read_target_values(drop):
    """Return the values of each row to load into the target, or None if the file is unreadable."""
    if _target(drop) == "sheet_cells":
        cells = files._try_parse_workbook(drop)
        return cells and [(cell.text, cell.num) for cell in cells]
    if _target(drop) == "tab_rows":
        try:
            return v.parse_csv_records((drop.content or b"").decode()) or None
        except UnicodeDecodeError:
            return None
    rows = _read_feed_rows(drop)
    return rows and [row.values() for row in rows]


def ingest(t):
    for versions in v.group_by(
        _sorted_drops(t), lambda d: (d.office_id, d.folder, d.name)
    ).values():
        statuses, loaded_id, prev_content = {}, None, None
        for drop in versions:
            if drop.content is not None and drop.content == prev_content:
                statuses[drop.drop_id] = "repeat"
            elif not _target(drop):
                statuses[drop.drop_id] = "stored"
            elif _read_target_values(drop) is None:
                statuses[drop.drop_id] = "failed"
            else:
                statuses |= {loaded_id: "replaced", drop.drop_id: "loaded"}
                loaded_id = drop.drop_id
            prev_content = drop.content
        for drop in versions:
            rows = _read_target_values(drop) if drop.drop_id == loaded_id else []
            values = [value for row in rows for value in row]
            char_count = sum(len(value) for value in values if isinstance(value, str))
            total = sum(
                x for x in values if isinstance(x, int | float) and math.isfinite(x)
            )
            metrics = len(rows), char_count, float(total)
            yield drop.drop_id, drop.office_id, _target(drop), statuses[
                drop.drop_id
            ], *metrics


def scan_gdp_family(t):
    feeds_by_office = defaultdict(dict)
    for drop in _sorted_drops(t, "gdp_feed"):
        if (rows := _read_feed_rows(drop)) is not None:
            feeds_by_office[drop.office_id][_stem(drop)] = drop.drop_id, rows
    for office, feeds in feeds_by_office.items():
        for stem, (drop_id, rows) in feeds.items() if len(feeds) == 6 else ():
            for line_no, row in enumerate(rows, start=1):
                fields = (
                    row.get("type", row.get("sector")),
                    row.get("series"),
                    row.get("value"),
                )
                yield office, *stem.split("-"), line_no, drop_id, row["date"], *fields


def append_any_table(t):
    table = v.group_by(map(vars, t["bed_feed"]), lambda row: row["office_id"])
    for drop in _sorted_drops(t, "bed_feed"):
        loaded = {v.month_of(row["date"]) for row in table[drop.office_id]}
        new = (
            row
            for row in _read_feed_rows(drop) or ()
            if v.month_of(row["date"]) not in loaded
        )
        table[drop.office_id] += [row | {"drop_id": drop.drop_id} for row in new]
    columns = "state date beds admitted discharged drop_id".split()
    return (
        (office, *map(row.get, columns))
        for office, rows in table.items()
        for row in rows
    )


def upsert_any_table(t):
    columns = (
        """office_id topic area_level date state district income_mean income_median gini
        poverty_absolute poverty_relative expenditure_mean drop_id""".split()
    )

    def merge_key(row):
        return tuple(
            None if row.get(name) == "" else row.get(name) for name in columns[:6]
        )

    table = v.group_by(map(vars, t["household_feed"]), merge_key)
    for drop in _sorted_drops(t, "household_feed"):
        labels = dict(
            zip(columns, [drop.office_id, *_stem(drop).split("-")]),
            drop_id=drop.drop_id,
        )
        table.update(
            v.group_by((row | labels for row in _read_feed_rows(drop) or ()), merge_key)
        )
    return (tuple(map(row.get, columns)) for rows in table.values() for row in rows)


def table_version_history(t):
    tables = defaultdict(list)
    for key, lines in v.group_by(
        t["tab_rows"], lambda line: (line.office_id, line.tab)
    ).items():
        rows = [line.fields for line in lines if line.line_no]
        tables[key].append((None, None, t.headers.get(key, []), rows))
    for drop in _sorted_drops(t, "tab_rows"):
        if records := _read_target_values(drop):
            version = drop.drop_id, drop.dropped_at.date(), records[0], records[1:]
            tables[drop.office_id, _stem(drop)].append(version)

    def count_projected_rows(names, header, rows):
        indices = [header.index(name) if name in header else math.inf for name in names]
        return Counter(
            tuple(r[i] or None if i < len(r) else None for i in indices) for r in rows
        )

    for key, versions in tables.items():
        previous = ([], [])
        end_dates = [*(day for _, day, *_ in versions[1:]), None]
        for version_no, (drop_id, _, header, rows) in enumerate(
            versions, versions[0][0] is not None
        ):
            names, replaced_on = list(
                filter(None, header + previous[0])
            ), end_dates.pop(0)
            new = count_projected_rows(names, header, rows)
            old = count_projected_rows(names, *previous)
            status = (
                "expired" if replaced_on and replaced_on < date(2025, 4, 15) else "kept"
            )
            char_count = sum(
                len(field or "") for line in (header, *rows) for field in line
            )
            retention = status if replaced_on else "current", (
                None if status == "expired" else char_count
            )
            counts = len(rows), (new - old).total(), (old - new).total()
            yield *key, version_no, drop_id, replaced_on, *counts, *retention
            previous = header, rows


class _FinalInbox(Tables):
    """Tables whose stored files contain only the current version of each dropped file."""

    def __init__(self, t):
        super().__init__(t.folder)
        loaded_ids = {row[0] for row in ingest(t) if row[3] == "loaded"}
        self._own = {"stored_files": [], "sheet_cells": []}
        for versions in v.group_by(
            _sorted_drops(t), lambda d: (d.office_id, d.folder, d.name)
        ).values():
            drop = next(
                (drop for drop in versions if drop.drop_id in loaded_ids), versions[-1]
            )
            self._own["stored_files"].append(
                SimpleNamespace(**vars(drop), file_id=drop.drop_id)
            )
            for cell in is_workbook(drop) and files._try_parse_workbook(drop) or ():
                self._own["sheet_cells"].append(
                    SimpleNamespace(**vars(cell), file_id=drop.drop_id)
                )

    def __getitem__(self, name):
        return self._own[name] if name in self._own else super().__getitem__(name)


def stream_publish_drops(t):
    inbox, rows = _FinalInbox(t), []
    for office, _, year, value, *_, edition in accounts.stream_upsert_gdp(inbox):
        period = date(year, 1, 1) if year and 1900 <= year <= 2100 else None
        rows.append((office, "live_gdp_capita", period, edition is not None, value))
    for line in t.tab("live_trade_points"):
        value = v.number(line["Value (RM mil)"])
        rows.append(
            (line.office, "live_trade_points", v.text_month(line["Date"]), False, value)
        )
    for office, month, *_, value, _ in trade.stream_append_points(inbox):
        rows.append((office, "live_trade_points", month, True, value))
    rows += [
        (r.office_id, "live_trade", r.period, False, r.value)
        for r in trade._live_trade_rows(t)
    ]
    for office, *_, month, value in trade.stream_append_commodity(inbox):
        rows.append((office, "live_trade", month, True, value))
    for key, group in v.group_by(rows, lambda row: row[:3]).items():
        *_, loaded, values = zip(*group)
        yield *key, loaded.count(False), loaded.count(True), v.sum_non_null(
            values
        ), values.count(None)


def _csv_tables(t):
    """Yield each table's name, default header, existing headers and rows, and rows to append."""
    for dataset in prices.DATASET_FILTERS:
        tab, base_columns = f"live_{dataset}", ["date", "division", "index"]
        default_header = columns = (
            ["state", *base_columns] if dataset == "cpi_state" else base_columns
        )
        if dataset == "ppi":
            default_header, columns = ["date", "index"], ["series", "date", "index"]
        headers = {
            office: names for (office, name), names in t.headers.items() if name == tab
        }
        refreshed = getattr(prices, f"{dataset}_refresh")(t)
        new = [(row[0], dict(zip(columns, row[1:]))) for row in refreshed if row[-1]]
        yield tab, default_header, headers, [
            (line.office, line.fields) for line in t.tab(tab)
        ], new
    default_header = "state type_of_trade hs country month trade_values".split()
    existing = [
        (row.office_id, [getattr(row, name) for name in default_header])
        for row in t["live_trade"]
    ]
    new = [
        (row[0], dict(zip(default_header, row[1:])))
        for row in trade.trade_by_commodity(t)
        if row[-1]
    ]
    yield "live_trade", default_header, {}, existing, new


def deliver_published_csv(t):
    for name, default_header, headers, existing, new in _csv_tables(t):
        existing, new = (
            v.group_by(rows, lambda row: row[0]) for rows in (existing, new)
        )
        for office in {*headers, *existing, *new}:
            header = [column or "" for column in headers.get(office, default_header)]
            rows = [
                dict(reversed(list(zip(header, fields))))
                for _, fields in existing[office]
            ]
            rows += [
                {column: str(row.get(column)) for column in header}
                for _, row in new[office]
            ]
            date_col, value_col = (
                ("month", "trade_values") if name == "live_trade" else ("date", "index")
            )
            months = list(
                filter(None, (v.text_month(row.get(date_col)) for row in rows))
            )
            numbers = [v.number(row.get(value_col)) for row in rows]
            table_exists = office in headers or existing[office]
            action = (
                ("appended" if new[office] else "current")
                if table_exists
                else "created"
            )
            month_range = min(months, default=None), max(months, default=None)
            metrics = float(sum(filter(None, numbers))), numbers.count(None)
            yield office, name, action, header, len(new[office]), len(
                rows
            ), *month_range, *metrics


def check_delivered_csv(t):
    for office, name, action, _, appended, row_count, *_ in deliver_published_csv(t):
        if action != "created":
            yield office, name, row_count - appended, row_count - appended, 0, None, "intact"


def check_freshness(t):
    source = defaultdict(set)
    published = defaultdict(set)

    def parse_year(text):
        year = v.parse_integer(text)
        return date(year, 1, 1) if year and 1900 <= year <= 2100 else None

    def parse_quarter(text):
        parsed = v.sheet_date(text)
        return parsed and date(parsed.year, parsed.month - (parsed.month - 1) % 3, 1)

    def collect_periods(tab, column, parse, periods):
        for office, period in periods:
            source[office, tab].add(period)
        for line in t.tab(tab):
            published[line.office, tab].add(parse(line[column]))

    for name in prices.DATASET_FILTERS:
        months = (
            (row.office_id, v.month_of(row.date)) for row in prices.incoming(t, name)
        )
        collect_periods(f"live_{name}", "date", v.text_month, months)
    collect_periods(
        "live_trade_points",
        "Date",
        v.text_month,
        (row[3:5] for row in trade.trade_point_releases(t)),
    )
    collect_periods(
        "live_trade", None, None, ((key[0], key[-1]) for key in trade._latest_values(t))
    )
    for row in t["live_trade"]:
        published[row.office_id, "live_trade"].add(v.text_month(row.month))
    years = (
        (row[3], date(row[5], 1, 1)) for row in accounts.gdp_per_capita_editions(t)
    )
    collect_periods("live_gdp_capita", "Year", parse_year, years)
    releases = list(housing.check_releases(t))
    for name in ("sales", "prices", "unsold", "launches"):
        folder = "property_status" if name == "unsold" else f"property_{name}"
        periods = ((row[1], row[4]) for row in releases if row[2] == folder)
        collect_periods(
            f"live_{name}",
            *(("Year", parse_year) if name == "prices" else ("Date", parse_quarter)),
            periods,
        )
    for key in {*source, *published}:
        source_max, live_max = (
            max(filter(None, side[key]), default=None) for side in (source, published)
        )
        pending = sum(
            not live_max or period > live_max for period in filter(None, source[key])
        )
        if source_max and live_max:
            status = (
                "stale" if pending else "ahead" if live_max > source_max else "current"
            )
            yield *key, source_max, live_max, pending, status
        elif source_max or live_max:
            yield *key, source_max, live_max, pending, (
                "unpublished" if source_max else "no_source"
            )
