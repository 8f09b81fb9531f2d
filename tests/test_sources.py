"""Tests for reading tabs, workbooks and landing folders."""

import os
import zipfile

import pytest

from tabulary.operators.joins import recode
from tabulary.sources import Sources, catalog
from tabulary.sources.folders import scan_workbook_folder
from tests.compare import assert_same_rows
from tests.inputs import drop, sheet_xml, xlsx_bytes


def test_columns_are_resolved_from_each_office_header(spark, inputs):
    inputs.tab("t", "A|B|A", "1|2|3", "4")
    inputs.tab("t", "B|A ", "|6", office_id=2)
    inputs.add("tab_rows", 3, tab="t", line_no=1, fields=["no header"])
    df = Sources(spark, inputs.write()).tab("t", a="A", b=("Absent", "B"))
    expected = [(1, "1", "2"), (1, "4", None), (2, None, None), (3, None, None)]
    assert_same_rows(df.select("office_id", "a", "b").collect(), expected)


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (10, False)])
def test_only_small_vocabularies_are_broadcast(
    spark, inputs, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(catalog, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs.vocabulary("country", {"OLD": "NEW", "UNLABELLED": None})
    inputs.trade("s|t|1|OLD|m|1", "s|t|1|UNLABELLED|m|1")
    sources = Sources(session, inputs.write())
    df = recode(sources.table("live_trade"), "country", sources.vocabulary("country"))
    assert {row.country for row in df.collect()} == {"NEW", "UNLABELLED"}
    assert (
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_workbook_folder_scan_reads_all_cell_types(spark, tmp_path):
    strings_xml = (
        '<si><r><t xml:space="preserve"> a &amp; </t></r><r><t>b</t></r><rPh><t>x</t></rPh></si>'
        "<si><t/></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"/>'
        '<c r="AB2" t="b"><v>0</v></c><c><f>1+1</f><v>2</v></c></row>'
        '<row><c t="e"><v>#DIV/0!</v></c><c t="str"><f>A1</f><v>cached</v></c>'
        '<c t="d"><v>2020-09-30T12:00:00</v></c></row>'
    )
    content = xlsx_bytes(
        {"R&D": rows_xml, "Second": sheet_xml([[None, "inline", 1e-3]])}, strings_xml
    )
    for name in ("2024 Q1/book one.XLSX", "~$book.xlsx", "book.zip"):
        drop(tmp_path, name, content)
    cells = scan_workbook_folder(spark, tmp_path).collect()
    assert {cell.path for cell in cells} == {"2024 Q1/book one.XLSX"}
    assert [cell[1:] for cell in cells] == [
        ("R&D", 0, 1, 0, " a & b", None, False),
        ("R&D", 0, 1, 27, "FALSE", None, False),
        ("R&D", 0, 1, 28, None, 2, False),
        ("R&D", 0, 2, 0, "#DIV/0!", None, False),
        ("R&D", 0, 2, 1, "cached", None, False),
        ("R&D", 0, 2, 2, None, 44104.5, False),
        ("Second", 1, 0, 1, "inline", None, False),
        ("Second", 1, 0, 2, None, 0.001, False),
    ]


def test_corrupt_workbook_yields_one_failed_row_without_aborting_scan(spark, tmp_path):
    valid_sheet = sheet_xml([["kept"]])
    # These are synthetic test files, corrupted on purpose.
    lzma_bytes = xlsx_bytes({"A": valid_sheet}, compression=zipfile.ZIP_LZMA)
    corrupt_files = {
        "lzma.xlsx": lzma_bytes[:53] + b"\xff" * 20 + lzma_bytes[73:],
        "empty.xlsx": b"",
        "cut.xlsx": xlsx_bytes({"A": valid_sheet})[:-40],
        ".text.xls": b"not a workbook",
        "late.xlsx": xlsx_bytes({"A": valid_sheet, "B": "<row><c>"}),
        "index.xlsx": xlsx_bytes({"A": '<row><c t="s"><v>7</v></c></row>'}),
        "no sheets.xlsx": xlsx_bytes({}),
    }
    for name, content in {
        **corrupt_files,
        "_good.xlsx": xlsx_bytes({"A": valid_sheet}),
    }.items():
        drop(tmp_path, name, content)
    cells = scan_workbook_folder(spark, tmp_path).collect()
    assert_same_rows(
        ((os.path.basename(cell.path), cell.text, cell.failed) for cell in cells),
        [
            ("_good.xlsx", "kept", False),
            *((name, None, True) for name in corrupt_files),
        ],
    )
