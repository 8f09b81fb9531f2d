"""Brute-force references for building, publishing and validating the property tables."""

import re
from collections import Counter
from datetime import date
from functools import cache
from itertools import product
from types import SimpleNamespace

from tests.bruteforce import releases
from tests.bruteforce import values as v
from tests.bruteforce.tables import later

START_DATE = date(2021, 4, 1)
FOLDERS = {
    "sales": "property_sales",
    "prices": "property_prices",
    "unsold": "property_status",
    "launches": "property_launches",
}
KEY_COLUMNS = {
    "sales": ["Date", "Sub-sector", "Updated as of", "Price range"],
    "prices": ["Updated as of", "Year", "State", "Measure"],
    "unsold": ["Date", "Status of property", "Price range", "Type"],
    "launches": ["Date", "District", "Property type", "Price range"],
}
NUMERIC_COLUMNS = {
    "sales": ["Number", "Value (RM)"],
    "prices": ["House price"],
    "unsold": [
        "Number of units launched",
        "Number of unsold units",
        "Unsold value (RM mil)",
    ],
    "launches": ["Newly launches", *(f"Sold units (W{n})" for n in (3, 6, 9, 12))],
}
COLUMNS = {name: KEY_COLUMNS[name] + NUMERIC_COLUMNS[name] for name in FOLDERS}
COLUMNS["launches"] += ["Updated as of", "Data status"]
LEGACY_PRICE_HEADER = "House price (RM/unit)"
TABS = {f"{prefix}_{name}": name for name in FOLDERS for prefix in ("legacy", "live")}


@cache
def filed(t, dataset):
    """Return the dataset's workbooks, each with its period, layout verdict and parsed rows."""
    parsed = []
    for file in t.workbooks(FOLDERS[dataset]):
        year = v.year_from_name(file.name)
        period = (
            year and date(year, 1, 1)
            if dataset == "prices"
            else v.name_quarter(file.name)
        )
        try:
            verdict, rows = "ok", getattr(releases, dataset)(t, file)
        except releases.LayoutError as error:
            verdict, rows = error.args[0], []
        parsed.append(
            SimpleNamespace(**vars(file), period=period, verdict=verdict, rows=rows)
        )
    return parsed


def _dated_releases(t, dataset):
    return [file for file in filed(t, dataset) if file.period]


def sales_releases(t):
    for f in _dated_releases(t, "sales"):
        yield from (
            (f.file_id, *row[:3], f.office_id, f.period, *row[3:]) for row in f.rows
        )


def house_price_releases(t):
    for f in _dated_releases(t, "prices"):
        yield from ((f.file_id, f.office_id, f.period.year, *row) for row in f.rows)


def unsold_releases(t):
    for f in _dated_releases(t, "unsold"):
        yield from (
            (f.file_id, *row[:3], f.office_id, f.period, *row[3:]) for row in f.rows
        )


def launch_releases(t):
    for f in _dated_releases(t, "launches"):
        yield from (
            (f.file_id, *row[:4], f.office_id, f.period, *row[4:]) for row in f.rows
        )


def check_layouts(t):
    return (
        (f.file_id, f.office_id, f.folder, f.verdict)
        for d in FOLDERS
        for f in _dated_releases(t, d)
    )


def _have_same_rows(files):
    return all(Counter(file.rows) == Counter(files[0].rows) for file in files)


def check_releases(t):
    for dataset in FOLDERS:
        groups = v.group_by(
            filed(t, dataset), lambda file: (file.office_id, file.period)
        )
        for (_, period), files in groups.items():
            are_identical = (
                dataset == "unsold" and files[0].rows and _have_same_rows(files)
            )
            verdict = (
                "ok"
                if len(files) == 1
                else "identical" if are_identical else "duplicate"
            )
            for f in files:
                undated_result = 0, "skipped" if f.name == "2020 H1.xls" else "undated"
                result = (len(files), verdict) if period else undated_result
                yield f.file_id, f.office_id, f.folder, f.name, period, *result


def _latest_sales(files):
    quarters = {}
    for file in sorted(files, key=lambda file: (file.period, later(file))):
        for quarter, rows in v.group_by(file.rows, lambda row: row[1]).items():
            if min(quarter, file.period) >= START_DATE:
                quarters[file.office_id, quarter] = [(file, *row) for row in rows]
    return [row for rows in quarters.values() for row in rows]


def stream_sales_releases(t):
    for file, band, quarter, *rest in _latest_sales(_dated_releases(t, "sales")):
        yield file.office_id, quarter, band, *rest, file.period


def _release_rows(dataset, files):
    """Yield (reporting period, row) pairs from one office's releases."""
    if dataset == "sales":
        for _, band, quarter, sector, *figures in _latest_sales(files):
            yield quarter, (quarter, sector, None, band, *figures)
        return
    for period, file in {file.period: file for file in files}.items():
        for row in file.rows:
            yield {
                "prices": (period, (None, period.year, *row)),
                "unsold": (period, (period, *row)),
                "launches": (row[0], (*row, period, None)),
            }[dataset]


def _parse_legacy_row(dataset, line):
    row = {name: line[name] for name in COLUMNS[dataset]}
    if dataset == "prices":
        row["Year"] = v.parse_integer(row["Year"])
        row["House price"] = line[
            "House price" if "House price" in line.header else LEGACY_PRICE_HEADER
        ]
    else:
        parsed = releases.require(v.sheet_date(row["Date"]))
        row["Date"] = (
            parsed
            if dataset == "launches"
            else v.quarter_start(parsed.year, (parsed.month + 2) // 3)
        )
    if row.get("Sub-sector") == "Development land":
        row["Sub-sector"] = "Development"
    if dataset == "launches":
        text = v.trim(row["Updated as of"])
        row["Updated as of"] = releases.require(v.name_quarter(text)) if text else None
    return tuple(
        v.number(x) if name in NUMERIC_COLUMNS[dataset] else x
        for name, x in row.items()
    )


def _missing_columns(t, office, tab):
    header = {*t.headers.get((office, tab), ()), "Sold units (W12)"}
    if tab == "legacy_prices" and LEGACY_PRICE_HEADER in header:
        header.add("House price")
    return sorted(set(COLUMNS[TABS[tab]]) - header)


def _office_rows(t, dataset, office, files, legacy):
    require = releases.require
    start = {"prices": date(2020, 1, 1), "launches": date.min}.get(dataset, START_DATE)
    require(all(file.period or file.name == "2020 H1.xls" for file in files))
    for period, group in v.group_by(files, lambda file: file.period).items():
        if period and len(group) > 1:
            require(dataset == "unsold" and (period < start or _have_same_rows(group)))
    files = [file for file in files if file.period and file.period >= start]
    require(all(file.verdict == "ok" for file in files))
    periods, rows = zip(*require(list(_release_rows(dataset, files))))
    start = min(periods) if dataset == "launches" else start
    require(
        set(v.period_range(start, max(periods), 12 if dataset == "prices" else 3))
        <= set(periods)
    )
    require(not _missing_columns(t, office, f"legacy_{dataset}"))
    all_rows = [*rows, *(_parse_legacy_row(dataset, line) for line in legacy)]
    for group in v.group_by(all_rows, lambda row: row[:4]).values():
        if dataset == "launches":
            group = [
                row for row in group if row[-2] == v.greatest(r[-2] for r in group)
            ]
        yield releases.only(group)


@cache
def built(t, dataset):
    """Build the dataset's rows by office, skipping offices that fail validation."""
    legacy = v.group_by(t.tab(f"legacy_{dataset}"), lambda line: line.office)
    rows_by_office = {}
    for office, files in v.group_by(
        filed(t, dataset), lambda file: file.office_id
    ).items():
        try:
            rows_by_office[office] = list(
                _office_rows(t, dataset, office, files, legacy[office])
            )
        except releases.LayoutError:
            pass
    return rows_by_office


def _table(t, dataset):
    return [
        (office, *row) for office, rows in built(t, dataset).items() for row in rows
    ]


def property_sales(t):
    return _table(t, "sales")


def house_prices(t):
    return _table(t, "prices")


def property_unsold(t):
    return _table(t, "unsold")


def property_launches(t):
    return _table(t, "launches")


def _offices(t):
    return {line.office_id for line in t["tab_rows"] if line.tab in TABS}


@cache
def _lines(t, tab):
    return v.group_by(t.tab(tab), lambda line: line.office)


def property_publish(t):
    for office in _offices(t):
        new_counts = {
            dataset: len(built(t, dataset).get(office, ())) for dataset in FOLDERS
        }
        for dataset, n_new in new_counts.items():
            n_live = len(_lines(t, f"live_{dataset}")[office])
            outcome = "refused" if 10 * n_new < 9 * n_live else "written"
            outcome = outcome if all(new_counts.values()) else "blocked"
            yield office, dataset, n_live, n_new, outcome, (
                n_new if outcome == "written" else n_live
            )


def _to_text(value):
    return v.trim("" if value is None else str(value))


def _normalize_key(value):
    return re.sub(r"\A([0-9]+)\.0\Z", r"\1", _to_text(value))


def live_and_new_rows(t, dataset, as_text=_normalize_key):
    """Yield each valid office's live and new rows by key, with the highest-priority row first."""
    date_cols = ("Date", "Updated as of") if dataset == "launches" else ("Date",)
    parsers = dict.fromkeys(date_cols, v.sheet_date) | dict.fromkeys(
        NUMERIC_COLUMNS[dataset], v.number
    )
    names = COLUMNS[dataset]
    for office, rows in built(t, dataset).items():
        lines = _lines(t, f"live_{dataset}")[office]
        live = [
            tuple(parsers.get(name, as_text)(line[name]) for name in names)
            for line in lines
        ]
        new = [
            tuple(x if n in parsers else as_text(x) for n, x in zip(names, row))
            for row in rows
        ]
        new.sort(key=lambda row: [(x is not None, x) for x in row[4:]], reverse=True)
        yield office, *(
            dict(v.group_by(side, lambda row: row[:4])) for side in (live, new)
        )


def _values_match(old, new):
    return v.close(old, new) if isinstance(v.first([old, new]), float) else old == new


def change_counts(live, new):
    matched = live.keys() & new.keys()
    return (
        sum(map(len, live.values())),
        sum(map(len, new.values())),
        sum(len(live[key]) for key in live.keys() - matched),
        sum(len(new[key]) for key in new.keys() - matched),
        sum(len(live[key]) - 1 for key in matched),
        sum(
            not _values_match(*pair)
            for key in matched
            for pair in zip(live[key][0], new[key][0])
        ),
    )


def property_preview(t):
    for dataset in FOLDERS:
        for office, live, new in live_and_new_rows(t, dataset):
            yield office, dataset, *change_counts(live, new)


def property_changes_by_period(t):
    for dataset in FOLDERS:
        period_idx = 1 if dataset == "prices" else 0
        for office, *sides in live_and_new_rows(t, dataset):
            for period in {key[period_idx] for side in sides for key in side}:
                filtered = (
                    {k: x for k, x in side.items() if k[period_idx] == period}
                    for side in sides
                )
                yield office, dataset, period and str(period), *change_counts(*filtered)


def diff_changed_cells(t):
    for office, live, new in live_and_new_rows(t, "sales"):
        for key in live.keys() | new.keys():
            change = (
                "added"
                if key not in live
                else "removed" if key not in new else "changed"
            )
            for idx, name in enumerate(NUMERIC_COLUMNS["sales"], start=4):
                old_value = live[key][0][idx] if key in live else None
                pair = old_value, new[key][0][idx] if key in new else None
                if change != "changed" or not v.close(*pair):
                    cell_key = office, key[0], key[1], key[3], key[2], name
                    yield *cell_key, change, *pair, len(live.get(key, ()))


def detect_relabels(t):
    for office, live, new in live_and_new_rows(t, "unsold", _to_text):
        pairs = []
        for key in live.keys() - new.keys():
            normalized_key = *key[:3], v.house_type(key[3])
            added = new.get(normalized_key, ()) if normalized_key not in live else ()
            for before, after in product(live[key], added):
                pairs.append(
                    (
                        key[3],
                        normalized_key[3],
                        all(map(v.close, before[4:], after[4:])),
                    )
                )
        for labels, group in v.group_by(pairs, lambda pair: pair[:2]).items():
            yield office, *labels, len(group), sum(pair[2] for pair in group)


def check_table_contracts(t):
    for office in _offices(t):
        for tab, dataset in TABS.items():
            lines, missing = _lines(t, tab)[office], _missing_columns(t, office, tab)
            bad_dates = sum(
                dataset != "prices" and not v.sheet_date(line["Date"]) for line in lines
            )
            summary = (
                (office, tab) in t.headers,
                len(lines),
                "|".join(missing),
                bad_dates,
            )
            yield office, tab, *summary, not (missing or bad_dates)


def profile_columns(t):
    for (office, tab), header in t.headers.items():
        for name in set(filter(v.trim, header)) if tab in TABS else ():
            fields = [v.trim(line[name]) for line in _lines(t, tab)[office]]
            is_numeric = (
                "House price" if name == LEGACY_PRICE_HEADER else name
            ) in NUMERIC_COLUMNS[TABS[tab]]
            invalid = [
                x
                for x in fields
                if is_numeric and x and v.number(x.lstrip("'")) is None
            ]
            counts = len(fields), sum(not field for field in fields), len(invalid)
            yield office, tab, name, *counts, "|".join(sorted(set(invalid))[:5])


def normalise_sheet_dates(t):
    for tab, dataset in TABS.items():
        for line in t.tab(tab) if dataset != "prices" else ():
            parsed, date_format = v.parse_sheet_date_and_format(line["Date"])
            yield line.office, tab, line.no, line["Date"], date_format, parsed
