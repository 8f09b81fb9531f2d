"""Test the output and idempotency of history-preserving loads."""

import random
from datetime import date
from pathlib import Path

import pytest

from tabulary.plans import exports, prices
from tabulary.plans.gdp.per_capita import gdp_per_capita
from tabulary.plans.health import bed_history, public_hospital_use
from tabulary.plans.mirror import mirror_sync
from tabulary.plans.population import population_by_state
from tabulary.plans.trade import audit, commodity, points
from tabulary.sinks.published import TableShrinkError
from tabulary.sinks.history import PublishedTradeTable
from tabulary.sources import Sources
from tests import layouts
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    read_published_lines,
    read_report,
)


def add_ppi_feed(inputs, *months, office_id=1):
    for month in months:
        values = {"series": "abs", "index": 1e7 + month, "index_sa": 1.0}
        inputs.add(
            "price_feed", office_id, dataset="ppi", date=date(2024, month, 1), **values
        )


def test_new_months_are_appended_in_per_office_layout(spark, inputs, warehouse):
    existing_lines = ["index|note|date|series", "01.50|NA|2024-02-15|abs", "null||soon"]
    inputs.tab("live_ppi", *existing_lines)
    inputs.tab("live_ppi", "date", "1/1/2024|stray", office_id=2)
    for office_id in (1, 2, 3):
        add_ppi_feed(inputs, 1, 2, office_id=office_id)
    data_dir = inputs.write()

    for expected_new in (4, 0):
        rows = prices.ppi_refresh(spark, data_dir, warehouse).collect()
        assert sum(row.appended for row in rows) == expected_new
        assert read_published_lines(warehouse, "live_ppi") == [
            *existing_lines,
            "10000001||2024-01-01|",
        ]
        assert read_published_lines(warehouse, "live_ppi", 2) == [
            "date||index",
            "1/1/2024|stray",
            "01/02/2024||10000002",
        ]
        assert read_published_lines(warehouse, "live_ppi", 3) == [
            "date|index",
            "01/01/2024|10000001",
            "01/02/2024|10000002",
        ]
    unfilled_columns = read_report(
        warehouse, "ppi_unfilled_columns", "office_id", "column_name"
    )
    assert unfilled_columns == [(1, "note"), (1, "series")]
    assert (
        spark.read.csv(f"{warehouse.root}/snapshots/csv/ppi", header=True).count() == 6
    )


def test_incremental_append_does_not_rewrite_existing_files(spark, inputs, warehouse):
    def get_segment_mtimes():
        paths = Path(warehouse.root).glob("published/live_ppi/segment=[il]*/*.parquet")
        return {(path, path.stat().st_mtime_ns) for path in paths}

    inputs.tab("live_ppi", "date|index", "01/01/2024|1")
    add_ppi_feed(inputs, 1, 1, 2)
    prices.ppi_refresh(spark, inputs.write(), warehouse)
    mtimes_before = get_segment_mtimes()
    add_ppi_feed(inputs, 3)
    data_dir = inputs.write()
    statuses = (
        prices.price_load_status(spark, data_dir, warehouse).orderBy("month").collect()
    )
    assert [row.status for row in statuses] == ["loaded", "loaded", "pending"]
    rows = prices.ppi_refresh(spark, data_dir, warehouse).collect()
    assert [row.date for row in rows if row.appended] == ["01/03/2024"]
    assert mtimes_before and mtimes_before < get_segment_mtimes()


def test_append_that_would_lose_existing_rows_is_rejected(
    spark, inputs, warehouse, monkeypatch
):
    inputs.trade("A|imports|01|X|1/1/2024|1", "A|imports|02|X|1/1/2024|2")
    table = PublishedTradeTable(warehouse, Sources(spark, inputs.write()))
    new_df = (
        spark.read.parquet(f"{inputs.folder}/live_trade.parquet")
        .drop("line_no")
        .limit(1)
    )
    table.append(new_df)
    table.append(new_df)
    assert table.rows().filter(table.is_new()).count() == 2
    monkeypatch.setattr(table, "_next_segment", lambda kind: "inherited-2024")
    with pytest.raises(TableShrinkError):
        table.append(new_df)
    assert table.rows().select("line_no").distinct().count() == 4


def test_border_trade_uses_latest_file_and_reports_skipped_files(
    spark, inputs, warehouse
):
    layouts.describe_office(inputs)
    inputs.workbook("trade_points", "b.xlsx", layouts.border_trade(port=12))
    inputs.workbook("trade_points", "a.xlsx", layouts.border_trade(port=11))
    inputs.workbook("trade_points", "undated.xlsx", layouts.border_trade(month=None))
    inputs.workbook("trade_points", "~$z.xlsx", layouts.border_trade(port=13))
    points.trade_by_point(spark, inputs.write(), warehouse)
    assert sorted(read_published_lines(warehouse, points.TAB)[1:]) == [
        "Alpha|2024-08-01|Export|Others|12|2025-07-01",
        "Alpha|2024-08-01|Import|Others||2025-07-01",
        "Beta|2024-08-01|Export|Beta|3|2025-07-01",
        "Beta|2024-08-01|Import|Beta|4|2025-07-01",
    ]
    assert read_report(warehouse, "trade_by_point_skipped_files", "name") == [
        ("undated.xlsx",)
    ]


def test_corrupted_month_is_unchanged_by_append_and_fixed_by_repair(
    spark, inputs, warehouse
):
    def get_verdicts():
        rows = (
            audit.trade_reconcile_months(spark, data_dir, warehouse)
            .orderBy("month")
            .collect()
        )
        return [row.verdict for row in rows]

    inputs.trade("A|imports|5|NA|1/1/2024|4.1E+07", "A|imports|01| null|1/1/1999|")
    inputs.file(
        "trade_commodity", "a.csv", layouts.commodity_csv("Jan 2024", 'A,x,="5",NA,7')
    )
    inputs.file(
        "trade_commodity", "b.csv", layouts.commodity_csv("Feb 2024", "A,x,5,,8")
    )
    inputs.file("trade_commodity", "latin.csv", b"\xe9")
    data_dir = inputs.write()
    assert get_verdicts() == ["differs", "not_loaded"]

    for expected_new in ([(1, "A", "imports", "05", "", "01/02/2024", 8, True)], []):
        result_df = commodity.trade_by_commodity(spark, data_dir, warehouse)
        assert result_df.filter("appended").collect() == expected_new
    assert read_report(warehouse, "trade_by_commodity_skipped_files", "name") == [
        ("latin.csv",)
    ]
    assert get_verdicts() == ["differs", "match"]

    table_path = Path(warehouse.root, "published/live_trade")
    (other_year_file,) = table_path.glob("*1999-*/*.parquet")
    for _ in range(2):
        commodity.trade_repair_months(spark, data_dir, warehouse)
    assert other_year_file.exists()
    published_df = spark.read.parquet(str(table_path))
    assert_same_rows(
        published_df.select("hs", "country", "month", "trade_values").collect(),
        [
            ("01", " null", "1/1/1999", ""),
            ("05", "NA", "01/01/2024", "7"),
            ("05", "", "01/02/2024", "8"),
        ],
    )


def test_latest_edition_is_upserted_before_invalid_workbooks_are_reported(
    spark, inputs, warehouse
):
    header = "Year|State|GDP per capita (RM)|GDP per capita (National)|Data status|Updated as of"
    layouts.describe_office(inputs)
    inputs.tab(
        "live_gdp_capita",
        header,
        "2005|WP Alpha|01",
        "2022|WP Alpha|1",
        "2022|WP Alpha|2",
    )
    inputs.workbook("gdp_states", "a newer.xlsx", layouts.per_capita(2024, 200))
    inputs.workbook("gdp_states", "b older.xlsx", layouts.per_capita(2022, 100))
    inputs.workbook("gdp_states", "changed.xlsx", {"Sheet": [["nothing"]]})
    data_dir = inputs.write()
    for _ in range(2):
        assert (
            gdp_per_capita(spark, data_dir, warehouse).filter("upserted").count() == 3
        )
        assert sorted(read_published_lines(warehouse, "live_gdp_capita")) == [
            "2005|WP Alpha|01",
            "2020|WP Alpha|100|7||2025",
            "2022|WP Alpha|200|7||2025",
            "2024|WP Alpha|202|9|preliminary|2025",
            header,
        ]
    assert read_report(warehouse, "gdp_per_capita_failed_workbooks", "name") == [
        ("changed.xlsx",)
    ]
    assert warehouse.errors == {"gdp_per_capita_failed_workbooks": 1}


def test_mirror_copies_only_changed_files_and_rejects_path_traversal(
    spark, inputs, warehouse
):
    names = ["new.csv", "same.csv", "resized.csv", "ppi.csv", "absent.csv"]
    manifest_lines = [
        "destination\t source2\tsource1",
        *(f"raw//\t{name}\tdata" for name in names),
    ]
    manifest_lines.append("../../outside\tnew.csv\tdata")
    inputs.file("manifest", "sources.tsv", "\r\n\n".join(manifest_lines).encode())
    for name in names[:-1]:
        inputs.file(
            "landed",
            f"https://storage.data.example/{name}",
            b"\x00\xff" + name.encode(),
        )
    inputs.file("mirror", "raw/same.csv", b"\x00\xffsame.csv")
    inputs.file("mirror", "raw/resized.csv", b"\x00\xffRESIZED.csv")
    data_dir = inputs.write()

    def sync():
        entries = mirror_sync(spark, data_dir, warehouse).orderBy("entry").collect()
        paths = Path(warehouse.root).rglob("*.csv")
        return [row.action for row in entries], {
            path: path.stat().st_mtime_ns for path in paths
        }

    actions, mtimes = sync()
    assert actions == ["publish", "unchanged", "publish", "held", "missing", "publish"]
    assert {
        str(path.relative_to(warehouse.root)): path.read_bytes() for path in mtimes
    } == {
        "mirror/1/raw/new.csv": b"\x00\xffnew.csv",
        "mirror/1/raw/resized.csv": b"\x00\xffresized.csv",
    }
    assert read_report(warehouse, "mirror_sync_failed_files", "target") == [
        ("../../outside/new.csv",)
    ]
    assert sync() == (["unchanged"] * 3 + ["held", "missing", "publish"], mtimes)
    assert ("unchanged", 3) in read_report(
        warehouse, "mirror_sync_actions", "action", "entries"
    )


def test_csv_rewrite_is_lossless(spark, inputs):
    rng = random.Random(3)
    fragments = [
        *',"\\\r\n\t #é\0',
        "\r\n",
        "NA",
        "null",
        "01",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(6)]
        for _ in range(3000)
    ]
    records.append(["x" * 2_000_000, "", "", "", "", ""])
    inputs.trade(*records)
    rows = exports.csv_lossless_rewrite(spark, inputs.write()).collect()
    assert [list(row[2:]) for row in sorted(rows)] == records


def test_monthly_load_status_uses_distinct_keys_not_row_counts(spark, inputs):
    existing_lines = ["1/1/2024|01", "1/2/2024|01", "1/2/2024|01", "1/3/2024|"]
    inputs.tab("live_cpi_core", "date|division", *existing_lines)
    for month, division in (
        (1, "01"),
        (1, "01"),
        (2, "01"),
        (2, "02"),
        (3, None),
        (4, "01"),
    ):
        inputs.add(
            "price_feed",
            dataset="cpi_core",
            date=date(2024, month, 1),
            division=division,
        )
    rows = prices.price_load_status(spark, inputs.write()).orderBy("month").collect()
    expected = [("loaded", 0), ("partial", 1), ("loaded", 0), ("pending", 1)]
    assert [(row.status, row.missing_keys) for row in rows] == expected


def test_subtotal_check_distinguishes_suppressed_value_from_missing_row(spark, inputs):
    layouts.describe_office(inputs)
    suppressed = layouts.border_trade()
    missing_row = layouts.border_trade()
    suppressed["JAD 1 2"][4:5] = [
        ["ALPHA", None, 15, 1, 20],
        ["  QUIET", None, "-", 1, "-"],
    ]
    missing_row["JAD 1 2"][4:6] = [
        ["ALPHA", None, 15, 1, 20],
        ["  LAIN-LAIN", None, 10, 1, 20],
    ]
    file_ids = [
        inputs.workbook("trade_points", "a.xlsx", sheets)
        for sheets in (suppressed, missing_row)
    ]
    result_df = points.trade_point_subtotals(spark, inputs.write())
    assert sorted(
        result_df.select("file_id", "type_of_trade", "null_points", "verdict").collect()
    ) == [
        (file_ids[0], "Export", 1, "incomplete"),
        (file_ids[0], "Import", 2, "incomplete"),
        (file_ids[1], "Export", 0, "mismatch"),
        (file_ids[1], "Import", 0, "ok"),
    ]


def test_rerun_is_noop_and_upsert_rewrites_only_affected_bucket(
    spark, inputs, warehouse
):
    def run_load():
        gdp_per_capita(spark, inputs.write(), warehouse)
        return get_file_mtimes(warehouse.root, "published/**/*.parquet")

    for office_id in range(1, 9):
        layouts.describe_office(inputs, office_id)
        inputs.workbook(
            "gdp_states", "a.xlsx", layouts.per_capita(2022, 100), office_id
        )
    initial_mtimes = run_load()
    assert run_load() == initial_mtimes
    inputs.workbook("gdp_states", "b.xlsx", layouts.per_capita(2024, 200))
    rewritten = {path.parent.name for path, _ in initial_mtimes - run_load()} - {
        "segment=headers"
    }
    assert (
        len(rewritten) == 1 < len({path.parent.name for path, _ in initial_mtimes}) - 2
    )


def test_mirror_respects_force_and_held_files_options(spark, inputs, warehouse):
    inputs.file(
        "manifest",
        "m.tsv",
        b"source1\tsource2\tdestination\nNA\tppi.csv\tr\nNA\ta.csv\tr",
    )
    for name in ("ppi.csv", "a.csv"):
        inputs.file("landed", name, b"same")
        inputs.file("mirror", f"r/{name}", b"same")
    result_df = mirror_sync(
        spark, inputs.write(), warehouse, held_files=["a.csv"], force=True
    )
    assert dict(result_df.select("url", "action").collect()) == {
        "ppi.csv": "publish",
        "a.csv": "held",
    }
    assert [
        path.name for path, _ in get_file_mtimes(warehouse.root, "mirror/**/*")
    ] == ["ppi.csv"]


def test_unusable_sources_are_reported_without_failing_the_job(
    spark, inputs, warehouse
):
    inputs.tab("hospital_use", "Year|Sector")
    inputs.tab("hospital_use", "Year", "2020", office_id=2)
    inputs.add("bed_versions", sha="undated", message="tidy up", csv_text="hospital\nA")
    inputs.workbook(
        "population_history", "two.xlsx", {"A": [["state"]], "B": [["state"]]}
    )
    totals = {"sex": "both", "age": "overall", "ethnicity": "overall"}
    inputs.add("population_feed", area_level="state", state="Alpha", **totals)
    data_dir = inputs.write()
    for job in (public_hospital_use, bed_history, population_by_state):
        assert job(spark, data_dir, warehouse).isEmpty()
    assert read_report(warehouse, "hospital_use_unusable", "office_id") == [(1,), (2,)]
    assert read_report(warehouse, "bed_history_skipped_versions", "sha") == [
        ("undated",)
    ]
    assert read_report(
        warehouse, "population_by_state_failed_workbooks", "data_sheets"
    ) == [(2,)]
