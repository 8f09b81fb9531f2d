"""Helpers for building small input tables in tests."""

import io
import zipfile
from collections import defaultdict
from datetime import datetime
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from tabulary.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class InputBuilder:
    """Buffers rows and appends them to each table as a new Parquet part file."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._rows = defaultdict(list)
        self._ids = count(1)

    def add(self, table, office_id=1, **columns):
        self._rows[table].append({"office_id": office_id, **columns})

    def tab(self, name, *lines, office_id=1):
        """Add a tab from its header and rows, each a list of fields or a pipe-delimited string."""
        for line_no, line in enumerate(lines):
            fields = line.split("|") if isinstance(line, str) else line
            self.add("tab_rows", office_id, tab=name, line_no=line_no, fields=fields)

    def vocabulary(self, name, entries):
        for code, label in entries.items():
            self.add("lookups", vocabulary=name, code=str(code), label=label)

    def states(self, home_state, *other_states, without_points=(), office_id=1):
        for state in (home_state, *other_states):
            flags = {
                "home": state == home_state,
                "has_points": state not in without_points,
            }
            self.add("office_states", office_id, state=state, **flags)

    def trade(self, *lines, office_id=1):
        columns = ("state", "type_of_trade", "hs", "country", "month", "trade_values")
        for line in lines:
            fields = dict(
                zip(columns, line.split("|") if isinstance(line, str) else line)
            )
            self.add("live_trade", office_id, line_no=next(self._ids), **fields)

    def file(self, folder, name, content=None, office_id=1):
        file_id = next(self._ids)
        metadata = {"folder": folder, "name": name, "modified_at": datetime(2025, 1, 1)}
        self.add(
            "stored_files", office_id, file_id=file_id, content=content, **metadata
        )
        return file_id

    def drop(self, folder, name, content, day=1, office_id=1):
        """Add a ``dropped_files`` row. A dict of columns is serialized as Parquet."""
        drop_id = next(self._ids)
        content = parquet_bytes(content) if isinstance(content, dict) else content
        metadata = {
            "folder": folder,
            "name": name,
            "dropped_at": datetime(2025, 1, day),
        }
        self.add(
            "dropped_files", office_id, drop_id=drop_id, content=content, **metadata
        )
        return drop_id

    def workbook(self, folder, name, sheets, office_id=1):
        """Add a parsed workbook from a mapping of sheet name to rows. None leaves a cell empty."""
        file_id = self.file(folder, name, office_id=office_id)
        for sheet_idx, (sheet, rows) in enumerate(sheets.items()):
            for r, c, value in _cells(rows):
                content = (
                    {"text": value} if isinstance(value, str) else {"num": float(value)}
                )
                position = {"sheet": sheet, "sheet_idx": sheet_idx, "r": r, "c": c}
                self.add(
                    "sheet_cells", office_id, file_id=file_id, **position, **content
                )
        return file_id

    def write(self):
        """Flush the rows added since the last call and return the data directory."""
        for name, ddl in SCHEMAS.items():
            table_dir = self.folder / f"{name}.parquet"
            if self._rows[name] or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                fields = map(str.split, ddl.split(", "))
                schema = pa.schema(
                    [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
                )
                table = pa.Table.from_pylist(self._rows.pop(name), schema)
                pq.write_table(table, table_dir / f"part-{next(self._ids):05}.parquet")
        return str(self.folder)


def drop(folder, path, content):
    """Write a file to disk under ``folder``. A dict of columns is serialized as Parquet."""
    target = folder / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(parquet_bytes(content) if isinstance(content, dict) else content)


def parquet_bytes(columns):
    """Serialize a mapping of column name to values as Parquet bytes."""
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue().to_pybytes()


def _cells(rows):
    for r, row in enumerate(rows):
        yield from ((r, c, value) for c, value in enumerate(row) if value is not None)


def sheet_xml(rows):
    """Render rows as worksheet ``row`` elements. Supports at most 26 columns."""
    xml = defaultdict(str)
    for r, c, value in _cells(rows):
        content = f"><v>{value}</v>"
        if isinstance(value, str):
            content = f't="inlineStr"><is><t>{escape(value)}</t></is>'
        xml[r] += f'<c r="{chr(65 + c)}{r + 1}" {content}</c>'
    return "".join(f'<row r="{r + 1}">{cells}</row>' for r, cells in xml.items())


def xlsx_bytes(sheets, shared_strings="", compression=zipfile.ZIP_DEFLATED):
    """Build an XLSX file from each sheet's row XML and the shared strings XML."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rels = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    parts = {"xl/strings.xml": f"<sst {main_ns}>{shared_strings}</sst>"}
    sheet_elements = ""
    for number, (name, rows) in zip(count(len(sheets), -1), sheets.items()):
        sheet_elements += f'<sheet name={quoteattr(name)} r:id="n{number}"/>'
        rels += f'<Relationship Id="n{number}" Type="{rels_ns}/worksheet" Target="{number}.xml"/>'
        parts[f"xl/{number}.xml"] = (
            f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>"
        )
    sheet_list = f"<sheets>{sheet_elements}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {main_ns} xmlns:r="{rels_ns}">{sheet_list}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
