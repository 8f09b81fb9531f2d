"""Tests for the property tables: layout validation, pre-publish checks and the preview."""

from datetime import date
from pathlib import Path

from tabulary.plans.property import preview, publish, releases
from tabulary.plans.property.tables import SALES, TABLES
from tests import layouts
from tests.compare import get_file_mtimes, read_published_lines, read_report

SALES_HEADER = "|".join(SALES.headers.values())


def add_valid_office(inputs, office_id=1):
    layouts.describe_office(inputs, office_id)
    inputs.workbook(
        "property_sales", "2021 Q2.xls", layouts.sales("Q2 2021"), office_id
    )
    inputs.workbook("property_prices", "2020.xlsx", layouts.house_prices(), office_id)
    inputs.workbook("property_status", "Q2 2021.xlsx", layouts.unsold(), office_id)
    inputs.workbook("property_launches", "2021Q3.xlsx", layouts.launches(), office_id)
    for table in TABLES:
        inputs.tab(table.legacy_tab, list(table.headers.values()), office_id=office_id)


def changed(sheets, sheet, row_index, col_index, value):
    sheets[sheet][row_index][col_index] = value
    return sheets


def test_layout_check_reports_each_rule_violation(spark, inputs):
    def sales_case(*cell_edit):
        return "property_sales", changed(
            layouts.sales("Q1 2021", "Q2 2021"), " 6.3 ", *cell_edit
        )

    def unsold_case(*cell_edit):
        return "property_status", changed(layouts.unsold(), "TABLE 6", *cell_edit)

    def launches_case(*cell_edit):
        return "property_launches", changed(layouts.launches(), "ALPHA", *cell_edit)

    cases = [
        (*sales_case(0, 0, "Another title"), "ok", ""),
        ("property_sales", {}, "sheet", "none"),
        (
            "property_sales",
            layouts.sales("Q1 2021") | {"6.3b": [["x"]]},
            "sheet",
            "exactly one",
        ),
        (*sales_case(1, 1, "Band"), "anchor", "Price Range"),
        (*sales_case(1, 4, "Residents"), "structure", "sector"),
        (*sales_case(6, 1, "Sum"), "structure", "Total"),
        (*sales_case(2, 1, None), "structure", "before any price band"),
        (*sales_case(5, 1, "Extra"), "structure", "too few"),
        (*sales_case(3, 2, "Spring"), "structure", "quarter label"),
        (*sales_case(3, 2, "Q1 2021 P"), "structure", "twice"),
        (*unsold_case(0, 1, "Band"), "structure", "does not follow"),
        (*unsold_case(3, 0, "Sold"), "structure", "row label"),
        (*unsold_case(5, 0, "OMEGA"), "structure", "home state"),
        (*unsold_case(0, 3, "Semi-Detached"), "structure", "twice"),
        (*launches_case(0, 0, "Area"), "anchor", "State & District"),
        (*launches_case(0, 5, "Houseboat"), "structure", "headers"),
        (*launches_case(11, 0, "Launched in Q2 2021"), "structure", "twice"),
        (
            "property_prices",
            {"Keseluruhan": [["Region", 1]]},
            "anchor",
            "Country/State",
        ),
    ]
    layouts.describe_office(inputs)
    file_ids = [
        inputs.workbook(folder, "2021 Q2.xls", sheets) for folder, sheets, *_ in cases
    ]
    results = {
        row.file_id: row
        for row in releases.check_layouts(spark, inputs.write()).collect()
    }
    for file_id, (*_, expected_verdict, expected_detail) in zip(file_ids, cases):
        assert results[file_id].verdict == expected_verdict
        assert expected_detail in results[file_id].detail


def test_failed_validation_blocks_only_the_affected_office(spark, inputs, warehouse):
    def add_office(office_id, *legacy_lines, **workbooks):
        inputs.tab("legacy_sales", *legacy_lines, office_id=office_id)
        inputs.tab("live_sales", "Date", "untouched", office_id=office_id)
        for name, sheets in workbooks.items():
            inputs.workbook("property_sales", f"{name}.xls", sheets, office_id)

    q2 = layouts.sales("Q1 2021", "Q2 2021")
    q3 = layouts.sales("Q2 2021", "Q3 2021", bands=["=Only"], figure=2.5e-6)
    add_office(
        1, SALES_HEADER, "Feb-20|Development land|2020|Old|1|2", Q22021=q2, Q32021=q3
    )
    inputs.workbook("property_sales", "2020 H1.xls", {})
    inputs.workbook("property_sales", "2019 Q1.xls", {})
    add_office(2, SALES_HEADER, Q22021=q2, notes={})
    add_office(3, SALES_HEADER, Q22021=q2, q22021=q2)
    add_office(4, SALES_HEADER, Q22021=q2, Q32021={})
    add_office(5, SALES_HEADER)
    add_office(6, SALES_HEADER, Q42021=layouts.sales("Q2 2021", "Q4 2021"))
    add_office(7, SALES_HEADER.replace("Number", "Count"), Q22021=q2)
    add_office(8, SALES_HEADER, "2020|Total|2020|Old|1|2", Q22021=q2)
    add_office(9, SALES_HEADER, "2021-05-05|Total||Low|1|2", Q22021=q2)

    rows = publish.property_sales(spark, inputs.write(), warehouse).collect()
    assert {
        (row.office_id, row.date, row.price_range, row.value_rm) for row in rows
    } == {
        (1, date(2020, 1, 1), "Old", 2),
        (1, date(2021, 4, 1), "=Only", 2),
        (1, date(2021, 7, 1), "=Only", 2),
    }
    lines = read_published_lines(warehouse, "live_sales")
    assert lines[0] == SALES_HEADER
    assert "2020-01-01|Development|2020|Old|1|2" in lines
    assert "2021-04-01|Total||'=Only|0.0000025|2" in lines
    assert read_published_lines(warehouse, "live_sales", 9) == ["Date", "untouched"]
    assert read_report(warehouse, "property_sales_failures", "office_id", "reason") == [
        (2, "undated workbook"),
        (3, "rival workbooks for one period"),
        (4, "broken layout"),
        (5, "no release rows"),
        (6, "missing period"),
        (7, "legacy tab or column missing"),
        (8, "legacy line without a readable date"),
        (9, "repeated key"),
    ]


def test_failed_validation_blocks_all_tables_but_shrink_guard_blocks_one(
    spark, inputs, warehouse
):
    for office_id, live_rows in ((1, 15), (2, 16), (3, 1)):
        add_valid_office(inputs, office_id)
        inputs.tab("live_sales", "Date", *["old"] * live_rows, office_id=office_id)
    inputs.workbook("property_status", "copy Q2 2021.xlsx", layouts.unsold())
    inputs.workbook(
        "property_status", "copy Q2 2021.xlsx", layouts.unsold(units=6), office_id=3
    )
    rows = publish.property_publish(spark, inputs.write(), warehouse).collect()
    outcomes = {(row.office_id, row.dataset): row[2:] for row in rows}
    assert outcomes[1, "sales"] == (15, 14, "written", 14)
    assert outcomes[2, "sales"] == (16, 14, "refused", 16)
    assert outcomes[2, "prices"] == (0, 5, "written", 5)
    assert outcomes[3, "sales"] == (1, 14, "blocked", 1)
    assert outcomes[3, "unsold"] == (0, 0, "blocked", 0)
    assert "|2020|Gamma-Delta|Mean|3" in read_published_lines(warehouse, "live_prices")
    assert "2021-04-01|Overhang|1-9|Semi-detached|9|5|" in read_published_lines(
        warehouse, "live_unsold"
    )
    expected_launch_line = "2021-04-01|North-East|Type A|9 or less|10|4||||2021-07-01|"
    assert expected_launch_line in read_published_lines(warehouse, "live_launches")


def test_preview_writes_reports_without_publishing(spark, inputs, warehouse):
    add_valid_office(inputs)
    inputs.tab(
        "live_sales",
        SALES_HEADER,
        "44287|Total|| Low|1.0000001|5",
        "Apr-21|Total||Low|7|7",
        "2020-01-01|Total|2020.0|Gone|1|1",
    )
    rows = preview.property_preview(spark, inputs.write(), warehouse).collect()
    assert (1, "sales", 3, 14, 1, 13, 1, 1) in rows
    by_period = read_report(
        warehouse, "property_preview_by_period", "dataset", "period", "removed"
    )
    assert ("sales", "2020-01-01", 1) in by_period
    examples = read_report(warehouse, "property_preview_examples", "dataset", "change")
    counts = [
        examples.count(("sales", change)) for change in ("added", "removed", "changed")
    ]
    assert counts == [8, 1, 1]
    assert not Path(warehouse.root, "published").exists()


def test_diff_is_empty_after_publishing(spark, inputs, warehouse):
    add_valid_office(inputs)
    data_dir = inputs.write()
    publish.property_sales(spark, data_dir, warehouse)
    assert any(
        "'+High" in line for line in read_published_lines(warehouse, "live_sales")
    )
    assert preview.diff_changed_cells(spark, data_dir, warehouse).isEmpty()


def test_shrink_threshold_is_configurable_and_unchanged_office_is_not_rewritten(
    spark, inputs, warehouse
):
    for office_id, live_rows in ((1, 1), (2, 20)):
        add_valid_office(inputs, office_id)
        inputs.tab("live_sales", "Date", *["old"] * live_rows, office_id=office_id)
    data_dir, states = inputs.write(), []
    for percent in (10, 10, 30):
        publish.property_sales(spark, data_dir, warehouse, max_shrink_percent=percent)
        counts = [
            len(read_published_lines(warehouse, "live_sales", office)) - 1
            for office in (1, 2)
        ]
        states.append(
            (
                counts,
                get_file_mtimes(warehouse.root, "published/live_sales/*/*.parquet"),
            )
        )
    assert states[0] == states[1] and [states[0][0], states[2][0]] == [
        [14, 20],
        [14, 14],
    ]
    assert {file for file in states[0][1] if "load-" in file[0].parent.name} < states[
        2
    ][1]
