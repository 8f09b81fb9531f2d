"""Brute-force references for inbox checks, workbook parsing, mirror sync and exports."""

import hashlib
import html
import io
import lzma
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date
from types import SimpleNamespace

from tests.bruteforce import accounts, prices, trade
from tests.bruteforce import values as v
from tests.bruteforce.tables import is_csv, is_workbook, later, build_sheets


def inbox_catalog(t):
    folders = v.group_by(t["stored_files"], lambda file: (file.office_id, file.folder))
    for (_, folder), files in folders.items():
        if folder in ("manifest", "landed", "mirror"):
            continue
        for position, file in enumerate(sorted(files, key=later), start=1):
            name = file.name
            kinds = {
                "lock": name[:2] == "~$",
                "workbook": is_workbook(file),
                "csv": is_csv(file),
            }
            yield (
                *(file.file_id, file.office_id, folder, name, position),
                v.first(
                    [kind for kind, matches in kinds.items() if matches] + ["other"]
                ),
                *(
                    v.name_quarter(name),
                    v.month_from_name(name, t.month_names),
                    v.year_from_name(name),
                ),
                *(
                    v.extract_integer(name, r"\((\d{4})=100\)"),
                    v.extract_integer(name, r"\d{4}-(\d{4})"),
                ),
            )


def audit_inbox(t):
    readers = (
        accounts.gdp_per_capita_editions,
        trade.trade_point_releases,
        trade.commodity_releases,
    )
    counts = Counter(row[0] for reader in readers for row in reader(t))
    for file in t.files("gdp_states", "trade_points", "trade_commodity"):
        is_supported = is_workbook(file) or (
            is_csv(file) and file.folder == "trade_commodity"
        )
        verdict = (
            "parsed"
            if counts[file.file_id]
            else "no_rows" if is_supported else "ignored"
        )
        yield file.file_id, file.office_id, file.folder, file.name, counts[
            file.file_id
        ], verdict


def identical_workbooks(t):
    def content_key(file):
        cells = Counter(
            (x.sheet, x.r, x.c, x.text, x.num) for x in t.cells[file.file_id]
        )
        return file.office_id, file.folder, frozenset(cells.items())

    workbooks = (
        file
        for file in t["stored_files"]
        if is_workbook(file) and t.cells[file.file_id]
    )
    for duplicates in v.group_by(workbooks, content_key).values():
        summary = len(duplicates), min(duplicates, key=later).file_id
        for file in duplicates:
            yield file.file_id, file.office_id, file.folder, len(
                t.cells[file.file_id]
            ), *summary


def check_period_gaps(t):
    seen = defaultdict(set)
    schedules = defaultdict(lambda: (None, 1))
    for row in t["live_trade"]:
        seen[row.office_id, "live_trade"].add(v.text_month(row.month))
    for tab in (f"live_{dataset}" for dataset in prices.DATASET_FILTERS):
        seen.update({key: set() for key in t.headers if key[1] == tab})
        for line in t.tab(tab):
            seen[line.office, tab].add(v.text_month(line["date"]))
    for file in t.files("property_sales", "property_status", "property_prices"):
        if file.folder == "property_prices":
            schedules[file.folder] = date(2020, 1, 1), 12
            period = v.day(v.year_from_name(file.name) or 0, 1)
        else:
            schedules[file.folder] = date(2021, 4, 1), 3
            period = v.name_quarter(file.name)
        seen[file.office_id, file.folder].add(period if is_workbook(file) else None)
    for key, periods in seen.items():
        (start, step), periods = schedules[key[1]], periods - {None}
        expected = (
            v.period_range(start or min(periods), max(periods), step)
            if periods
            else [None]
        )
        yield from ((*key, period) for period in expected if period not in periods)


def mirror_sync(t):
    stored = sorted(
        t.files("landed", "mirror"), key=lambda f: (f.modified_at, f.file_id)
    )
    contents = {
        (file.office_id, file.folder, file.name): file.content for file in stored
    }
    for file in t.files("manifest"):
        lines = filter(v.trim, (file.content or b"").decode("utf-8-sig").split("\n"))
        header, *entries = [list(map(v.trim, line.split("\t"))) for line in lines] or [
            []
        ]
        for entry_no, fields in enumerate(entries, start=1):
            record = defaultdict(str, reversed(list(zip(header, fields))))
            host, url = record["source1"], record["source2"]
            url = url if host in ("", "NA") else f"https://storage.{host}.example/{url}"
            name = url.split("/")[-1]
            target = f"{record['destination'].rstrip('/')}/{name}"
            source = contents.get((file.office_id, "landed", url))
            actions = {
                "missing": source is None,
                "held": name in ("ppi.csv", "lfs_qtr_state.csv"),
                "unchanged": source == contents.get((file.office_id, "mirror", target)),
                "publish": True,
            }
            action = v.first(action for action, matches in actions.items() if matches)
            digest = None if source is None else hashlib.md5(source).hexdigest()
            yield file.file_id, entry_no, file.office_id, url, target, action, digest


def mirror_inventory(t):
    ref_counts = Counter()
    for _, _, office, url, target, *_ in mirror_sync(t):
        ref_counts.update([(office, "landed", url), (office, "mirror", target)])
    stored = sorted(
        t.files("landed", "mirror"), key=lambda f: (f.modified_at, f.file_id)
    )
    for key, files in v.group_by(
        stored, lambda f: (f.office_id, f.folder, f.name)
    ).items():
        for file in files:
            status = "current" if file is files[-1] else "superseded"
            yield file.file_id, *key, ref_counts[key], (
                status if ref_counts[key] else "orphan"
            )


def refresh_all_datasets(t):
    entries = list(mirror_sync(t))
    yield "mirror_sync", 1, "ok", len(entries), sum(
        row[5] == "publish" for row in entries
    )
    for position, dataset in enumerate(prices.DATASET_FILTERS, start=2):
        rows = list(getattr(prices, f"{dataset}_refresh")(t))
        yield f"{dataset}_refresh", position, "ok", len(rows), sum(
            row[-1] for row in rows
        )
    count = len(list(accounts.gdp_quarterly(t)))
    yield "gdp_quarterly", 6, "ok", count, count


def csv_lossless_rewrite(t):
    columns = (
        "office_id line_no state type_of_trade hs country month trade_values".split()
    )
    return (
        tuple(getattr(row, column) for column in columns) for row in t["live_trade"]
    )


def sheet_safe_export(t):
    for sheet, cells in v.group_by(
        t["sheet_cells"], lambda x: (x.file_id, x.sheet_idx)
    ).items():
        width = max(cell.c for cell in cells) + 1
        for r, row in v.group_by(cells, lambda cell: cell.r).items():
            fields, escaped_count = [""] * width, 0
            for cell in row:
                is_formula = (cell.text or "").startswith(("=", "+", "-", "@"))
                fields[cell.c] = "'" * is_formula + v.first(
                    [cell.text, v.decimal(cell.num), ""]
                )
                escaped_count += is_formula
            yield *sheet, r, fields, escaped_count


def _find_elements(name, xml):
    """Yield the attributes and inner XML of each ``name`` element. Handles simple XML only."""
    for match in re.finditer(rf"<{name}(\s[^>]*?)?(?:/>|>(.*?)</{name}>)", xml, re.S):
        pairs = re.findall(r'([\w:]+)="([^"]*)"', match[1] or "")
        yield {key: html.unescape(value) for key, value in pairs}, match[2] or ""


def _join_element_text(name, xml):
    return html.unescape("".join(inner for _, inner in _find_elements(name, xml)))


def _parse_xlsx_cells(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rels = _find_elements("Relationship", parts["xl/_rels/workbook.xml.rels"])
    targets = {rel["Id"]: "xl/" + rel["Target"].removeprefix("/xl/") for rel, _ in rels}
    shared_strings = [
        _join_element_text("t", item)
        for _, item in _find_elements("si", parts.get("xl/sharedStrings.xml", ""))
    ]
    for index, (sheet, _) in enumerate(
        _find_elements("sheet", parts["xl/workbook.xml"])
    ):
        for cell, inner in _find_elements("c", parts[targets[sheet["r:id"]]]):
            cell_type = cell.get("t", "n")
            value = _join_element_text("v", inner) or _join_element_text("t", inner)
            c = 0
            if value and cell_type in ("s", "b"):
                value = (shared_strings if cell_type == "s" else ["FALSE", "TRUE"])[
                    int(value)
                ]
            for letter in cell["r"].rstrip("0123456789"):
                c = c * 26 + ord(letter) - ord("A") + 1
            if value:
                yield SimpleNamespace(
                    sheet=sheet["name"],
                    sheet_idx=index,
                    r=v.extract_integer(cell["r"], r"(\d+)") - 1,
                    c=c - 1,
                    text=None if cell_type == "n" else value,
                    num=float(value) if cell_type == "n" else None,
                )


def _try_parse_workbook(file):
    try:
        return list(_parse_xlsx_cells(file.content))
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, KeyError):
        return None


def scan_workbook_cells(t):
    for file in t["stored_files"]:
        if is_workbook(file) and file.content is not None:
            cells = _try_parse_workbook(file)
            if cells is None:
                yield file.file_id, None, None, None, file.office_id, None, None, None, True
            for cell in cells or ():
                cell_key = file.file_id, cell.sheet_idx, cell.r, cell.c
                yield *cell_key, file.office_id, cell.sheet, cell.text, cell.num, False


def labour_force_tables(t):
    layouts = {
        "age": ("age group", 4),
        "ethnic": ("ethnicity", 7),
        "educational": ("highest certificate", 5),
        "certificate": ("highest certificate", 5),
        "marital": ("marital status", 5),
    }
    for file in t.workbooks("labour"):
        name = file.name.lower()
        strata, header_row = v.first(
            [x for word, x in layouts.items() if word in name] + [(None, None)]
        )
        measure = "Employed persons" if name.startswith("employed") else "Labour force"
        for sheet in build_sheets(
            strata and file.content and _try_parse_workbook(file) or []
        ):
            states = [
                s.state for s in t.states[file.office_id] if s.short_name == sheet.name
            ]
            labels = (
                file.office_id,
                measure,
                strata,
                min(states, default=v.title(sheet.name)),
            )
            for r in (
                sheet.below(header_row) if "metadata" not in sheet.name.lower() else ()
            ):
                year = v.whole(sheet.number(r, 0))
                for c, header in sheet.texts(header_row).items():
                    if c and year is not None and v.trim(header):
                        cell_key = file.file_id, sheet.index, r, c
                        yield *cell_key, *labels, year, v.squish(header), sheet.number(
                            r, c
                        )
