"""Reference implementations of the national and state accounts jobs."""

import re
from types import SimpleNamespace

from tests.bruteforce import values as v
from tests.bruteforce.tables import later

BASES = ("nominal", "real", "real_sa")
STATUS = {"e": "estimate", "p": "preliminary"}
ACTIVITY = "Kind of Economic Activity"
VALUE = "Value RM Million"


def _gdp_levels(t):
    for row in sorted(t["gdp_feed"], key=lambda row: (row.side, row.line_no)):
        row.code = v.first([row.type, row.sector])
        if row.series == "abs" and None not in (row.date, row.code, row.value):
            yield row


def gdp_quarterly(t):
    labels = t.vocabulary("gdp_code")
    for key, rows in v.group_by(
        _gdp_levels(t), lambda r: (r.office_id, r.date, r.code)
    ).items():
        office, date, code = key
        bases = [v.first(r.value for r in rows if r.basis == b) for b in BASES]
        if code in t.vocabulary("gdp_no_sa"):
            bases[2] = None
        levels = [
            None if code.startswith("p") else code[:2],
            code[:4] if len(code) > 2 else None,
            code if len(code) > 4 else None,
        ]
        names = [
            labels.get(c) if c and c.count(".") == n else None
            for n, c in enumerate(levels)
        ]
        yield office, f"{date:%d/%m/%Y}", code, *bases, *levels, *names, labels.get(
            code
        )


def complete_gdp_hierarchy(t):
    trees = v.group_by(_gdp_levels(t), lambda r: (r.office_id, r.basis, r.side, r.date))
    for key, rows in trees.items():
        published = {row.code: row.value for row in reversed(rows)}
        paths = {tuple(code.split(".")) for code in published}
        paths = {path[:depth] for path in paths for depth in range(1, len(path) + 1)}
        values = {}
        for path in sorted(paths, key=len, reverse=True):
            code = ".".join(path)
            children = [value for child, value in values.items() if child[:-1] == path]
            child_total = v.sum_non_null(children) if children else None
            values[path] = published.get(code, child_total)
            status = "published" if code in published else "calculated"
            mismatch = bool(children) and abs(values[path] - child_total) > 0.15
            yield *key, code, values[path], child_total, status, mismatch


def _find_edition_sheet(sheets):
    names = [
        (re.sub(v.WHITESPACE_PATTERN, "", sheet.name.lower()), sheet)
        for sheet in sheets
    ]
    table_id_pairs = (("43", "44"), ("a22", "a23"))
    return v.first(
        [
            sheet
            for name, sheet in names
            if any(a in name and b in name for a, b in table_id_pairs)
        ]
        + [sheet for name, sheet in names if any(b in name for _, b in table_id_pairs)]
    )


def _parse_edition(sheet, states):
    def get_text(r, c):
        return v.trim(sheet.text(r, c) or "")

    def get_year_headers(r):
        apostrophes = "'\N{RIGHT SINGLE QUOTATION MARK}"
        stripped = {c: get_text(r, c).rstrip(apostrophes) for c in sheet.texts(r)}
        return {
            c: text
            for c, text in stripped.items()
            if re.fullmatch("20[0-9][0-9][ep]?", text)
        }

    caption_rows = [
        r for r in sheet.rows if get_text(r, 1).lower() in ("jadual", "table")
    ]
    title_cell = sheet.find(lambda text: re.search("per [ck]apita", text.lower()))
    matching_rows = [r for r in caption_rows if get_text(r, 2).lower() in ("44", "a23")]
    start_row = v.first([*matching_rows, title_cell and title_cell[0]])
    if start_row is None:
        return
    header_row = v.first(
        r for r in range(start_row, start_row + 12) if len(get_year_headers(r)) >= 3
    )
    if header_row is None:
        return
    body = sheet.below(header_row)
    state_col = v.first(
        c
        for c in range(min(get_year_headers(header_row)))
        if any(get_text(r, c) in states for r in body)
    )
    state_rows, national_row = [], None
    for r in body if state_col is not None else ():
        if get_text(r, state_col) in states:
            state_rows.append(r)
        elif (
            state_rows
            and not get_text(r, state_col)
            and get_year_headers(header_row).keys() & sheet.texts(r).keys()
        ):
            national_row = r
            break
    for r in state_rows:
        for c, header in get_year_headers(header_row).items():
            if sheet.number(r, c) is not None:
                yield SimpleNamespace(
                    r=r,
                    c=c,
                    state=get_text(r, state_col).replace("W.P.", "WP"),
                    year=int(header[:4]),
                    figures=(
                        sheet.number(r, c),
                        sheet.number(national_row, c),
                        STATUS.get(header[4:]),
                    ),
                )


def _read_editions(t):
    for file in t.workbooks("gdp_states"):
        if sheet := _find_edition_sheet(t.sheets(file)):
            rows = list(
                _parse_edition(
                    sheet, {state.state for state in t.states[file.office_id]}
                )
            )
            for row in rows:
                row.file, row.edition = file, max(other.year for other in rows)
                row.key = file.office_id, row.state, row.year
                yield row


def gdp_per_capita_editions(t):
    return (
        (row.file.file_id, row.r, row.c, *row.key, *row.figures)
        for row in _read_editions(t)
    )


def _versions(t):
    ranked = sorted(
        _read_editions(t), key=lambda row: (row.edition, later(row.file), row.r, row.c)
    )
    return v.group_by(ranked, lambda row: row.key)


def _unrevised_history(t, versions):
    revised_keys = {(office, state, str(year)) for office, state, year in versions}
    for row in t.tab("live_gdp_capita"):
        if (row.office, row["State"], row["Year"]) not in revised_keys:
            values = (
                v.number(row[f"GDP per capita ({unit})"]) for unit in ("RM", "National")
            )
            key = row.office, row["State"], v.parse_integer(row["Year"])
            yield (*key, *values, row["Data status"]), v.parse_integer(
                row["Updated as of"]
            )


def gdp_per_capita(t):
    versions = _versions(t)
    yield from ((*key, *rows[-1].figures, 2025, True) for key, rows in versions.items())
    yield from ((*row, as_of, False) for row, as_of in _unrevised_history(t, versions))


def stream_upsert_gdp(t):
    versions = _versions(t)
    yield from (
        (*key, *rows[-1].figures, rows[-1].edition) for key, rows in versions.items()
    )
    yield from ((*row, None) for row, _ in _unrevised_history(t, versions))


def gdp_revision_history(t):
    for key, rows in _versions(t).items():
        rows, previous = list({row.file.file_id: row for row in rows}.values()), None
        for version, row in enumerate(rows, start=1):
            value, _, status = row.figures
            change = None if previous is None else value - previous
            lineage = version, row.file.file_id, row.edition
            yield *key, *lineage, value, status, previous, change, row is rows[-1]
            previous = value


def _subsectors(t):
    for row in t.tab("gdp_state_activity"):
        year, state = row["Year"] or "", row["State"]
        if state and state.startswith("W.P") and state[3:4] != ".":
            state = "W.P." + state[3:]
        yield SimpleNamespace(
            office=row.office,
            status=STATUS.get(year[-1:]),
            base=v.parse_integer(row["Base Year"]),
            year=v.parse_integer(year[:4]),
            state=state,
            activity=t.recode("activity", row[ACTIVITY]),
            subsector=t.recode("subsector", row[f"Sub {ACTIVITY}"]),
            gdp=v.number(row[VALUE]),
        )


def gdp_by_subsector(t):
    leaf_activities = (None, "Agriculture", "Mining and Quarrying", "Import Duties")
    for r in _subsectors(t):
        if (
            (r.year or 0) < 2015
            or r.activity != r.subsector
            or r.activity in leaf_activities
        ):
            yield r.office, 2025, r.status, r.base, r.year, r.state, r.activity, r.subsector, r.gdp


def gdp_by_activity(t):
    groups = v.group_by(
        _subsectors(t),
        lambda r: (r.office, r.year, r.base, r.state, v.sentence(r.activity)),
    )
    for key, rows in groups.items():
        name = key[-1]
        totals = [
            r
            for r in rows
            if name and name in ("Import duties", v.sentence(r.subsector))
        ]
        if totals:
            yield *key, totals[0].gdp, totals[0].status
        else:
            yield *key, v.sum_non_null(r.gdp for r in rows), "calculated"

    def get_national_key(row):
        name = (
            "Import duties"
            if "Import" in (row[ACTIVITY] or "")
            else v.sentence(row[ACTIVITY])
        )
        return (
            row.office,
            v.parse_integer(row["Year"]),
            v.parse_integer(row["Base Year"]),
            "National",
            name,
        )

    main_activities = "Agriculture,Mining and quarrying,Construction,Manufacturing,Services,Import duties"
    for key, national_rows in v.group_by(
        t.tab("gdp_national_activity"), get_national_key
    ).items():
        if key[-1] in main_activities.split(","):
            yield *key, v.sum_non_null(
                v.number(row[VALUE]) for row in national_rows
            ), None
    for row in t.tab("gdp_state_total"):
        years = v.parse_integer(row["Year"]), v.parse_integer(
            (row["Base Year"] or "")[:4]
        )
        state = row["State"] and re.sub("^WP", "W.P.", row["State"])
        yield row.office, *years, state, "Total", v.number(row[VALUE]), None


def inferred_population(t):
    candidates = []
    for file in t.workbooks("national_accounts"):
        base_year = v.extract_integer(file.name, r"\((\d{4})=100\)")
        vintage = v.extract_integer(file.name, r"\d{4}-(\d{4})")
        for sheet in t.sheets(file)[:1]:
            for r in sheet.below(0):
                year = v.whole(sheet.number(r, 1))
                gdp = sheet.number(r, 2)
                per_capita = sheet.number(r, 4)
                population = (
                    gdp / per_capita if per_capita and gdp is not None else None
                )
                rank = -1 if vintage is None else vintage, later(file), -r
                if (year or 0) >= 2005:
                    candidates.append(
                        (
                            rank,
                            (file.office_id, year, base_year),
                            (gdp, per_capita, population, vintage),
                        )
                    )
    for key, rows in v.group_by(
        sorted(candidates, reverse=True), lambda row: row[1]
    ).items():
        yield *key, *map(v.first, zip(*(row[2] for row in rows)))
