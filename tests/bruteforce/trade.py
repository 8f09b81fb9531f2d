"""Trade by border point and by commodity."""

import math
import re
import statistics
from collections import Counter, defaultdict
from types import SimpleNamespace

from tests.bruteforce import values as v
from tests.bruteforce.prices import make_new_date_formatter
from tests.bruteforce.tables import Sheet, is_csv, is_workbook, later


def _point_rows(t, file, subtotals=False, withheld=False):
    sheets = t.sheets(file)
    sheet = v.first(
        s
        for n in ("12", "14", "")
        for s in sheets
        if n in re.sub(v.WHITESPACE_PATTERN, "", s.name)
    )
    if not sheet:
        return
    columns = {}
    for direction, keywords in (
        ("Export", ("eksport", "exports")),
        ("Import", ("import", "imports")),
    ):
        position = sheet.find(
            lambda text, keywords=keywords: v.trim(text).lower() in keywords
        )
        columns[direction] = position[1] if position and position[0] < 10 else None
    headers = [
        v.trim(sheet.text(r, columns["Export"]) or "").lower()
        for r in reversed(range(12))
    ]
    month = v.first(
        n for text in headers for name, n in t.month_names if text.startswith(name[:3])
    )
    year = v.first(text for text in headers if re.fullmatch("20[0-9][0-9]", text))
    period = (
        v.day(year, month)
        if year and month
        else v.month_from_name(file.name, t.month_names)
    )
    states = {s.state.upper(): s for s in t.states[file.office_id]}
    state = None
    for r in sheet.rows if period else ():
        label = v.trim(sheet.text(r, 0) or "")
        matched_state = states.get(label.upper())
        state = v.title(label) if matched_state else state
        amounts = {direction: sheet.number(r, c) for direction, c in columns.items()}
        include_row = (
            label
            and state
            and bool(matched_state and matched_state.has_points) == subtotals
        )
        cell_values = (
            [sheet.text(r, c) for c in columns.values()]
            if withheld
            else amounts.values()
        )
        if include_row and v.first(cell_values) is not None:
            for direction, value in amounts.items():
                yield r, direction, period, state, t.recode(
                    "point", v.title(label)
                ), value


def trade_point_releases(t):
    for file in t.workbooks("trade_points"):
        for r, direction, *rest in _point_rows(t, file):
            yield file.file_id, r, direction, file.office_id, *rest


def trade_point_subtotals(t):
    def group_values(file, subtotals):
        rows = _point_rows(t, file, subtotals, withheld=True)
        groups = v.group_by(rows, lambda row: (row[2], row[3], row[1]))
        return {key: [row[-1] for row in group] for key, group in groups.items()}

    for file in t.workbooks("trade_points"):
        point_values = group_values(file, subtotals=False)
        for key, subtotals in group_values(file, subtotals=True).items():
            if (reported := v.first(subtotals)) is None:
                continue
            non_null = [
                value for value in point_values.get(key, []) if value is not None
            ]
            computed = v.sum_non_null(non_null)
            null_count = point_values.get(key, []).count(None)
            status = "incomplete" if null_count and computed < reported else "mismatch"
            if abs(reported - computed) <= 0.005 * (len(non_null) + 1) + 1e-6:
                status = "ok"
            yield file.file_id, file.office_id, *key, reported, len(
                non_null
            ), null_count, computed, status


def _new_points(t):
    format_new_date = make_new_date_formatter(
        [(line.office, line["Date"]) for line in t.tab("live_trade_points")]
    )
    latest_releases = {}
    for file in sorted(t.workbooks("trade_points"), key=later):
        if rows := list(_point_rows(t, file)):
            latest_releases[file.office_id, rows[0][2]] = file, rows
    for key, (file, rows) in latest_releases.items():
        if date_text := format_new_date(*key):
            yield from ((file, date_text, *row[1:]) for row in rows)


def trade_by_point(t):
    for line in t.tab("live_trade_points"):
        labels = (
            line[name]
            for name in ("State", "Date", "Type of trade", "Exit-entry point")
        )
        yield line.office, *labels, v.number(line["Value (RM mil)"]), line[
            "Updated as of"
        ], False
    for file, date_text, direction, _, state, point, value in _new_points(t):
        yield file.office_id, state, date_text, direction, point, value, "2025-07-01", True


def stream_append_points(t):
    for file, _, direction, period, state, point, value in _new_points(t):
        yield file.office_id, period, state, point, direction, value, file.file_id


def _parse_csv_sheet(content):
    try:
        records = v.parse_csv_records((content or b"").decode())
    except UnicodeDecodeError:
        return None
    cells = [
        SimpleNamespace(sheet="", sheet_idx=0, r=r, c=c, text=text, num=None)
        for r, record in enumerate(records)
        for c, text in enumerate(record)
    ]
    return Sheet(cells) if cells else None


def _read_exports(t):
    """Yield (file, sheet, header row index, snake_case header) for each readable export file."""
    for file in t.files("trade_commodity"):
        sheet = v.first(t.sheets(file)) if is_workbook(file) else None
        sheet = _parse_csv_sheet(file.content) if is_csv(file) else sheet
        if sheet:
            row_texts = [
                {v.trim(text).lower() for text in sheet.texts(r).values()}
                for r in range(8)
            ]
            header_row = v.first(
                [r for r in range(8) if {"state", "chapter"} <= row_texts[r]] + [0]
            )
            yield file, sheet, header_row, {
                c: v.snake(text) for c, text in sheet.texts(header_row).items()
            }


def _commodity_values(t):
    for file, sheet, header_row, header in _read_exports(t):

        def find_columns(keyword, header=header):
            return [c for c, name in header.items() if keyword in name]

        chapter_cols = [
            c for c in find_columns("chapter") if c not in find_columns("desc")
        ]
        state_col = v.first(find_columns("state"))
        country_col = v.first(find_columns("country") + find_columns("partner"))
        chapter_col = v.first(
            [c for c in chapter_cols if header[c] == "chapter"] + chapter_cols
        )
        for c, name in header.items():
            direction = v.first(
                f"{word}s" for word in ("import", "export") if word in name
            )
            year = re.search("20[0-9][0-9]", name)
            prefixes = {w[:3] for w in re.findall("[a-z]+", name)}
            month = v.first(
                n for n, abbr in enumerate(v.MONTHS, start=1) if abbr in prefixes
            )
            for r in sheet.below(header_row) if direction and year and month else ():
                state = sheet.text(r, state_col)
                if re.sub("[^A-Z]", "", (state or "").upper()) not in ("", "PENMSIA"):
                    hs = v.chapter(sheet.text(r, chapter_col))
                    country = t.recode("country", sheet.text(r, country_col))
                    key = (
                        file.office_id,
                        state,
                        direction,
                        hs,
                        country,
                        v.day(year[0], month),
                    )
                    yield file, r, c, key, sheet.number(r, c)


def commodity_releases(t):
    return (
        (file.file_id, r, c, *key, value)
        for file, r, c, key, value in _commodity_values(t)
    )


def _latest_values(t):
    sorted_rows = sorted(
        _commodity_values(t), key=lambda row: (later(row[0]), row[2], row[1])
    )
    return {key: value for *_, key, value in sorted_rows}


def _labels(row):
    return row.office_id, row.state, row.type_of_trade, row.hs, row.country


def _fill_null_labels(labels):
    return ("" if label is None else label for label in labels)


def _live_trade_rows(t):
    for row in t["live_trade"]:
        row.period, row.value = v.text_month(row.month), v.number(row.trade_values)
    return sorted(t["live_trade"], key=lambda row: row.line_no)


def dated_trade(t):
    return [row for row in _live_trade_rows(t) if row.period]


def _new_commodity_values(t):
    format_new_date = make_new_date_formatter(
        [(row.office_id, row.month) for row in _live_trade_rows(t)]
    )
    for key, value in _latest_values(t).items():
        if date_text := format_new_date(key[0], key[-1]):
            yield key, date_text, value


def trade_by_commodity(t):
    yield from (
        (*_labels(row), row.month, row.value, False) for row in _live_trade_rows(t)
    )
    for key, date_text, value in _new_commodity_values(t):
        yield *_fill_null_labels(key[:5]), date_text, value, True


def stream_append_commodity(t):
    return ((*key, value) for key, _, value in _new_commodity_values(t))


def trade_repair_months(t):
    latest_values = _latest_values(t)
    yield from (
        (*_fill_null_labels(key), value, True) for key, value in latest_values.items()
    )
    rebuilt_keys = {(key[0], key[1], key[-1]) for key in latest_values}
    for row in _live_trade_rows(t):
        if (row.office_id, row.state, row.period) not in rebuilt_keys:
            yield *_labels(row), row.period, row.value, False


def revise_trade_figures(t):
    count_deltas = Counter(
        (*_fill_null_labels(key), value) for key, value in _latest_values(t).items()
    )
    source_keys = {row[:-1] for row in count_deltas}
    live_rows = ((*_labels(row), row.period, row.value) for row in _live_trade_rows(t))
    count_deltas.subtract(row for row in live_rows if row[:-1] in source_keys)
    return ((*row, delta) for row, delta in count_deltas.items() if delta)


def trade_by_version(t):
    audit_by_month = v.group_by(trade_damage_audit(t), lambda row: (row[0], row[2]))
    for (office, month), rows in v.group_by(
        _live_trade_rows(t), lambda row: (row.office_id, row.period)
    ).items():
        totals = map(sum, zip(*(row[3:8] for row in audit_by_month[office, month])))
        char_count = sum(len("".join(_labels(row)[1:])) for row in rows)
        yield office, 1, month, "publish", *totals, char_count


def export_header_drift(t):
    files_by_header = defaultdict(list)
    for file, _, _, header in _read_exports(t):
        if header:
            dimension_cols = (
                n
                for n in header.values()
                if n and "import" not in n and "export" not in n
            )
            files_by_header[file.office_id, "|".join(dimension_cols)].append(file.name)
    return (
        (*key, len(names), min(names), max(names))
        for key, names in files_by_header.items()
    )


def trade_damage_audit(t):
    for state_key, lines in v.group_by(
        _live_trade_rows(t), lambda row: (row.office_id, row.state)
    ).items():
        rows_by_month = v.group_by(lines, lambda row: row.period)
        row_counts = [len(rows) for month, rows in rows_by_month.items() if month]
        for month, rows in rows_by_month.items():
            unpadded_hs_count = sum(bool(re.fullmatch("[0-9]", row.hs)) for row in rows)
            counts = (
                len(rows),
                unpadded_hs_count,
                sum(row.value is None for row in rows),
            )
            totals = [
                v.sum_non_null(
                    row.value for row in rows if row.type_of_trade == direction
                )
                for direction in ("imports", "exports")
            ]
            has_low_row_count = (
                bool(month) and len(rows) < statistics.median(row_counts) / 2
            )
            yield *state_key, month, *counts, *totals, totals.count(
                0
            ) == 1, has_low_row_count


def trade_reconcile_months(t):
    live = v.group_by(
        _live_trade_rows(t), lambda r: (r.office_id, r.state, r.period, r.type_of_trade)
    )
    source = v.group_by(
        _latest_values(t).items(), lambda row: (*row[0][:2], row[0][5], row[0][2])
    )
    for key, rows in source.items():
        counts = len(rows), len(live[key])
        source_sum = v.sum_non_null(value for _, value in rows)
        live_sum = v.sum_non_null(row.value for row in live[key])
        status = (
            "match"
            if counts[0] == counts[1] and v.close(live_sum, source_sum)
            else "differs"
        )
        yield *key, *counts, source_sum, live_sum, status if live[key] else "not_loaded"


def check_unique_keys(t):
    for key, rows in v.group_by(
        _live_trade_rows(t), lambda row: (*_labels(row), row.month)
    ).items():
        duplicate_stats = (
            len(rows),
            rows[0].line_no,
            len({row.trade_values for row in rows}) > 1,
        )
        for row in rows if len(rows) > 1 else ():
            yield row.office_id, row.line_no, *key[
                1:
            ], row.trade_values, *duplicate_stats


def country_rename_candidates(t):
    aliases = t.vocabulary("country")
    rows_with_country = (row for row in dated_trade(t) if v.trim(row.country))
    for office, lines in v.group_by(
        rows_with_country, lambda row: row.office_id
    ).items():
        countries = v.group_by(lines, lambda row: row.country)
        months = {
            name: [row.period for row in rows] for name, rows in countries.items()
        }
        chapters = {
            name: {re.sub(r"\A([0-9])\Z", r"0\1", row.hs) for row in rows}
            for name, rows in countries.items()
        }
        for old in countries:
            cutover_month = v.add_months(max(months[old]), 1)
            for new in (
                name for name in countries if min(months[name]) == cutover_month
            ):
                shared_count = len(chapters[old] & chapters[new])
                similarity = shared_count / len(chapters[old] | chapters[new])
                if similarity >= 0.5:
                    is_known_alias = aliases.get(old) == new or aliases.get(new) == old
                    yield office, old, new, cutover_month, shared_count, similarity, is_known_alias


def trade_balance_cube(t):
    sums = defaultdict(lambda: {"exports": 0.0, "imports": 0.0})
    for row in dated_trade(t):
        hs = v.chapter(row.hs)
        country = t.recode("country", row.country)
        grains = {
            "hs_country": (hs, country),
            "hs": (hs, None),
            "country": (None, country),
        }
        for grain, members in {**grains, "total": (None, None)}.items():
            if row.type_of_trade in ("exports", "imports"):
                key = row.office_id, row.period.year, grain, *members
                sums[key][row.type_of_trade] += row.value or 0
    return ((*key, *s.values(), s["exports"] - s["imports"]) for key, s in sums.items())


def top_trading_partners(t):
    rows_with_country = (row for row in dated_trade(t) if v.trim(row.country))
    groups = v.group_by(
        rows_with_country,
        lambda row: (row.office_id, row.period.year, row.type_of_trade),
    )
    for key, lines in groups.items():
        countries = v.group_by(lines, lambda row: t.recode("country", row.country))
        totals = {
            name: v.sum_non_null(row.value for row in rows)
            for name, rows in countries.items()
        }
        totals = {name: total for name, total in totals.items() if total > 0}
        for rank, name in enumerate(
            sorted(totals, key=lambda n: (-totals[n], n))[:5], start=1
        ):
            yield *key, rank, name, totals[name], totals[name] / sum(totals.values())


def harmonise_trade_history(t):
    renames = t.vocabulary("country")
    for row in _live_trade_rows(t):
        chain = [row.country]
        while renames.get(chain[-1]) is not None and chain[-1] not in chain[:-1]:
            chain.append(renames[chain[-1]])
        has_cycle = chain[-1] in chain[:-1]
        chain = chain[:1] if has_cycle else chain
        labels = row.state, row.type_of_trade, v.chapter(row.hs), chain[-1]
        yield row.office_id, row.line_no, *labels, row.period, row.value, len(
            chain
        ) - 1, has_cycle


def trade_month_outliers(t):
    for key, lines in v.group_by(dated_trade(t), lambda row: _labels(row)[:3]).items():
        totals = {
            month: v.sum_non_null(max(row.value or 0, 0) for row in rows)
            for month, rows in v.group_by(lines, lambda row: row.period).items()
        }
        points = [
            (12 * m.year + m.month, math.log(total))
            for m, total in totals.items()
            if total
        ]
        fit = statistics.linear_regression(*zip(*points)) if len(points) >= 3 else None
        for month, total in totals.items():
            trend = fit and math.exp(
                fit.intercept + fit.slope * (12 * month.year + month.month)
            )
            yield *key, month, total, trend, bool(
                fit
            ) and not trend / 2 <= total <= trend * 2
