"""In-memory input tables with lookups by tab, folder and sheet."""

import math
from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.bruteforce import values as v


class Sheet:
    """A worksheet's cells, indexed by row and column."""

    def __init__(self, cells):
        self.name = cells[0].sheet
        self.index = cells[0].sheet_idx
        self._cells = {(cell.r, cell.c): cell for cell in cells}
        self._columns = defaultdict(list)
        for r, c in sorted(self._cells):
            self._columns[r].append(c)
        self.rows = list(self._columns)

    def text(self, r, c):
        cell = self._cells.get((r, c))
        return cell and (v.decimal(cell.num) if cell.text is None else cell.text)

    def number(self, r, c):
        cell = self._cells.get((r, c))
        return cell and (v.number(cell.text) if cell.num is None else cell.num)

    def texts(self, r):
        """Return the row's non-null text values keyed by column index, in column order."""
        return {
            c: self.text(r, c)
            for c in self._columns.get(r, ())
            if self.text(r, c) is not None
        }

    def find(self, predicate):
        """Return the (row, column) of the first cell whose text matches the predicate, or None."""
        return v.first(
            (r, c)
            for r in self.rows
            for c, text in self.texts(r).items()
            if predicate(text)
        )

    def below(self, header_row):
        return [r for r in self.rows if r > header_row]


def build_sheets(cells):
    by_index = v.group_by(cells, lambda cell: cell.sheet_idx)
    return [Sheet(by_index[index]) for index in sorted(by_index)]


class Line:
    """A tab row whose fields can be accessed by column name."""

    def __init__(self, line, header):
        self.office = line.office_id
        self.tab = line.tab
        self.no = line.line_no
        self.fields, self.header = line.fields, header

    def at(self, position):
        return (self.fields[position] or None) if position < len(self.fields) else None

    def __getitem__(self, name):
        return self.at(self.header.index(name)) if name in self.header else None


def is_workbook(file):
    return file.name.lower().endswith((".xlsx", ".xls")) and not file.name.startswith(
        "~$"
    )


def is_csv(file):
    return file.name.lower().endswith(".csv") and not file.name.startswith("~$")


def later(file):
    return file.name, file.file_id


class Tables:
    """Lazily load and cache the Parquet tables in a data directory."""

    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getitem__(self, name):
        def nan_to_none(value):
            return None if isinstance(value, float) and math.isnan(value) else value

        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            SimpleNamespace(**{k: nan_to_none(value) for k, value in row.items()})
            for row in rows
        ]

    @cached_property
    def headers(self):
        header_lines = (line for line in self["tab_rows"] if line.line_no == 0)
        return {(line.office_id, line.tab): line.fields for line in header_lines}

    @cache
    def tab(self, name):
        """Return the tab's data rows for all offices, sorted by line number."""
        lines = [
            line for line in self["tab_rows"] if line.tab == name and line.line_no != 0
        ]
        lines.sort(key=lambda line: line.line_no)
        return [
            Line(line, self.headers.get((line.office_id, name), [])) for line in lines
        ]

    @cache
    def vocabulary(self, name):
        return {
            entry.code: entry.label
            for entry in self["lookups"]
            if entry.vocabulary == name
        }

    def recode(self, name, code):
        return v.first([self.vocabulary(name).get(code), code])

    @cached_property
    def month_names(self):
        return [
            (name, month)
            for vocabulary in ("month_local", "month_english")
            for month in range(1, 13)
            for name, label in sorted(self.vocabulary(vocabulary).items())
            if label == str(month)
        ]

    @cached_property
    def states(self):
        return v.group_by(self["office_states"], lambda state: state.office_id)

    def home(self, office):
        return min(
            (state.state for state in self.states[office] if state.home), default=None
        )

    def files(self, *folders):
        return [file for file in self["stored_files"] if file.folder in folders]

    def workbooks(self, *folders):
        return list(filter(is_workbook, self.files(*folders)))

    @cached_property
    def cells(self):
        return v.group_by(self["sheet_cells"], lambda cell: cell.file_id)

    def sheets(self, file):
        return build_sheets(self.cells[file.file_id])
