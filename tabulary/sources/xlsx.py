"""Parse ``.xlsx`` workbooks into the cell table.

Spark has no reader for the format, so each task unzips the files in its partition with the standard
library. Only values are read: dates become serial day numbers and formulas yield cached results.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from tabulary.functions.dates import SERIAL_EPOCH
from tabulary.runtime import pickle_module_by_value

_CELL_SCHEMA = pa.schema(
    [
        ("sheet", pa.string()),
        ("sheet_idx", pa.int32()),
        ("r", pa.int32()),
        ("c", pa.int32()),
        ("text", pa.string()),
        ("num", pa.float64()),
        ("failed", pa.bool_()),
    ]
)
_CELLS_PER_BATCH = 50_000
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})([1-9][0-9]{0,6})")

# Exceptions raised by a corrupt archive, malformed XML or a missing part.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into one row per non-empty cell, keeping its other columns.

    A corrupt or incomplete workbook yields exactly one row, with ``failed`` set to true.
    """
    pickle_module_by_value(__name__)
    metadata_fields = [
        StructField(field.name, field.dataType)
        for field in files.drop("content").schema
    ]
    # Rebalance: parsing costs far more than shuffling, and workbooks tend to be stored together.
    rebalanced = files.hint("rebalance", *(field.name for field in metadata_fields))
    return rebalanced.mapInArrow(
        _parse_batches, StructType([*metadata_fields, *from_arrow_schema(_CELL_SCHEMA)])
    )


def is_readable(content: bytes | None) -> bool:
    """Return whether ``parse_workbooks`` can read a file. Intended for use inside a task."""
    return not any(failed for *_, failed in _parse_workbook(content)[:1])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        cells = (
            (file_index, *cell)
            for file_index, content in enumerate(batch["content"])
            for cell in _parse_workbook(content.as_py())
        )
        while chunk := list(islice(cells, _CELLS_PER_BATCH)):
            file_indices, *columns = zip(*chunk)
            parsed = metadata.take(list(file_indices))
            for field, values in zip(_CELL_SCHEMA, columns):
                parsed = parsed.append_column(field, pa.array(values, field.type))
            yield parsed


def _parse_workbook(content: bytes) -> list[tuple]:
    """Return all of a workbook's cells, or a single failure row if it is corrupt.

    Parsing is eager because corruption may only surface in the last sheet.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheets, shared_strings = _read_workbook_metadata(archive)
            return [
                (name, index, r, c, text, num, False)
                for index, (name, part) in enumerate(sheets)
                for (r, c), (text, num) in _read_sheet_values(
                    archive, part, shared_strings
                ).items()
            ]
    except _CORRUPT_FILE_ERRORS:
        return [(None, None, None, None, None, None, True)]


def _read_workbook_metadata(
    archive: zipfile.ZipFile,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return each sheet's name and part path in workbook order, and the shared strings."""
    workbook_part = dict(_read_relationships(archive, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_part)
    sheets = []
    for sheet in _iter_elements(archive, workbook_part, "sheet"):
        attributes = {
            _strip_namespace(key): value for key, value in sheet.attrib.items()
        }
        sheets.append((attributes["name"], relationships[attributes["id"]][1]))
    if not sheets:
        raise ValueError("Not a spreadsheet")
    strings_part = dict(relationships.values()).get("sharedStrings")
    return sheets, (
        [_extract_text(item) for item in _iter_elements(archive, strings_part, "si")]
        if strings_part
        else []
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as (type, target path), keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(archive, rels_path, "Relationship")
    }


def _read_sheet_values(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> dict:
    """Return a sheet's (text, number) values, keyed by (row, column).

    A row or cell without an explicit address follows the previous one.
    """
    values = {}
    r = -1
    for row in _iter_elements(archive, part, "row"):
        r = _parse_cell_address("A" + row.get("r", str(r + 2)))[0]
        c = -1
        for cell in row.iterfind("{*}c"):
            r, c = _parse_cell_address(cell.get("r")) if cell.get("r") else (r, c + 1)
            text, num = _parse_cell_value(cell, shared_strings)
            if text or num is not None:
                values[r, c] = (text, num)
    return values


def _parse_cell_address(address: str) -> tuple[int, int]:
    match = _CELL_ADDRESS_PATTERN.fullmatch(address)
    if not match:
        raise ValueError(f"Bad cell address {address!r}")
    column = sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(match[1][::-1])
    )
    return int(match[2]) - 1, column - 1


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, float | None]:
    cell_type = cell.get("t", "n")
    children = {_strip_namespace(child.tag): child for child in cell}
    if "is" in children:
        return _extract_text(children["is"]), None
    raw_value = children["v"].text if "v" in children else None
    if not raw_value:
        return None, None
    if cell_type == "n":
        return None, float(raw_value)
    if cell_type == "d":
        timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
        return None, (timestamp - datetime.fromisoformat(SERIAL_EPOCH)) / timedelta(
            days=1
        )
    if cell_type == "s":
        return shared_strings[int(raw_value)], None
    if cell_type == "b":
        return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE", None
    return raw_value, None


def _extract_text(item: ElementTree.Element) -> str:
    """Return a plain string or concatenated rich-text runs, excluding phonetic guides."""
    text_elements = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(element.text or "" for element in text_elements)


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements that match ``tag`` in any namespace, clearing each after use."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
