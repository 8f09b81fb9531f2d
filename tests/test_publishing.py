"""Tests for job outputs: tables, sort order, update years, snapshots and delivered CSV files."""

import csv
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tabulary import runner
from tabulary.plans import prices
from tabulary.plans.delivery import deliver
from tabulary.plans.exports import export_price_copies
from tabulary.plans.transport import DATASETS
from tabulary.runtime import run_concurrently
from tabulary.sinks import Warehouse
from tabulary.sources import Sources
from tabulary.storage import Storage
from tests import bruteforce, small_office
from tests.compare import assert_same_rows, get_file_mtimes, read_report
from tests.inputs import InputBuilder

RUN_DATE = date(2031, 5, 6)

TABLES = (
    """mirror_ledger csv_ledger live_cpi_state live_cpi_national live_cpi_core live_ppi
    gdp_quarterly live_gdp_capita gdp_by_activity gdp_by_subsector population_by_state
    population_labelled population_home_state population_national district_ethnicity district_sex
    census_subdistrict bed_use health_facilities bed_history graduates_by_sector graduates_by_status
    household_income absolute_poverty literacy_rates decision_makers live_trade_points live_trade
""".split()
)
CSV_COPIES = """cpi_state cpi_national cpi_core ppi gdp_quarterly population_labelled
    district_ethnicity district_sex fertility_rates bed_history trade_by_commodity""".split()
STAMPED_TABLES = (
    """gdp_by_activity gdp_by_subsector household_income population_home_state
    population_national district_ethnicity district_sex""".split()
)
SORT_KEYS = {
    "population_by_state": ["state", "year"],
    "graduates_by_sector": ["year", "field", "sector"],
    "gdp_by_activity": ["year", "base_year", "state", "activity"],
}


def read_published_rows(warehouse, table):
    """Return the rows of a published Parquet table in file order."""
    paths = sorted(Path(warehouse.root, "published", table).rglob("*.parquet"))
    return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory):
    return small_office.build(InputBuilder(tmp_path_factory.mktemp("office")))


@pytest.fixture(scope="module")
def refreshed(spark, office_dir, tmp_path_factory):
    """Return a warehouse populated by running every scheduled job."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")), RUN_DATE)
    other_jobs = [
        job for job in runner.select_jobs() if job.name not in runner.OPEN_DATA_JOBS
    ]
    job_funcs = [runner.refresh_all_datasets, *(job.run for job in other_jobs)]
    run_concurrently(
        spark, *(partial(func, spark, office_dir, warehouse) for func in job_funcs)
    )
    return warehouse


def test_jobs_write_tables_and_snapshots_but_skip_empty_tables(refreshed, office_dir):
    transport_datasets = [
        name for name in DATASETS if bruteforce.Tables(office_dir).tab(name)
    ]
    assert 0 < len(transport_datasets) < len(DATASETS)
    assert set(refreshed.committed_tables()) == {
        *TABLES,
        *(f"transport_{name}" for name in transport_datasets),
    }
    for name in transport_datasets:
        assert {
            row["dataset"]
            for row in read_published_rows(refreshed, f"transport_{name}")
        } == {name}
    snapshot_files = Path(refreshed.root).glob(
        f"snapshots/*/*/run_date={RUN_DATE}/part-*"
    )
    expected = {
        ("parquet", "trade_by_commodity"),
        *(("csv", name) for name in CSV_COPIES),
    }
    assert {path.parts[-4:-2] for path in snapshot_files} == expected


@pytest.mark.parametrize("table", STAMPED_TABLES)
def test_updated_as_of_matches_run_year(refreshed, table):
    assert {row["updated_as_of"] for row in read_published_rows(refreshed, table)} - {
        None
    } == {RUN_DATE.year}


@pytest.mark.parametrize("table", SORT_KEYS)
def test_published_tables_are_sorted(spark, sample_dir, warehouse, table):
    runner.run_jobs(runner.select_jobs([table]), sample_dir, warehouse)
    columns = ["office_id", *SORT_KEYS[table]]
    sort_keys = [
        [(row[name] is None, row[name]) for name in columns]
        for row in read_published_rows(warehouse, table)
    ]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)


def test_refresh_retried_after_each_job_fails_matches_uninterrupted_run(
    spark, office_dir, refreshed, warehouse, monkeypatch
):
    def read_outputs(wh):
        connection, tables = duckdb.connect(), {}
        for index in prices.PRICE_INDEXES:
            tables[index.tab] = [
                (r["office_id"], *r["fields"])
                for r in read_published_rows(wh, index.tab)
            ]
        accounts_glob = f"{wh.root}/published/gdp_quarterly/*.csv"
        tables["accounts"] = connection.read_csv(
            accounts_glob, all_varchar=True
        ).fetchall()
        for path, _ in get_file_mtimes(wh.root, "csv/**/*") | get_file_mtimes(
            wh.root, "mirror/**/*"
        ):
            tables[path.relative_to(wh.root)] = [
                (line,) for line in path.read_bytes().splitlines()
            ]
        return tables

    original_move = Storage.move
    fail_points = [
        "mirror_ledger",
        *(index.tab for index in prices.PRICE_INDEXES),
        "gdp_quarterly",
    ]

    def move_or_fail(self, source, target):
        if (
            fail_points
            and f"/published/{fail_points[0]}" in target
            and ("live_" not in target or "load-" in target)
        ):
            raise OSError(f"stopped while writing {fail_points.pop(0)}")
        original_move(self, source, target)

    monkeypatch.setattr(Storage, "move", move_or_fail)
    for attempt in range(7):
        outcomes_df = runner.refresh_all_datasets(
            spark, office_dir, replace(warehouse, run_date=RUN_DATE)
        )
        expected_statuses = ["ok"] * attempt + ["failed"] + ["not_run"] * 5
        assert [row.status for row in outcomes_df.collect()] == expected_statuses[:6]
    actual = read_outputs(warehouse)
    expected = read_outputs(refreshed)
    assert actual.keys() == expected.keys()
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def test_failed_export_does_not_block_others_or_remove_earlier_snapshots(
    spark, office_dir, warehouse, monkeypatch
):
    def failing_dated_copy(index, feed):
        df = original(index, feed)
        failing_df = df.withColumn("date", raise_error("lost").cast("string"))
        return failing_df if index is prices.PPI else df

    original = prices.PriceIndex.dated_copy
    earlier = replace(warehouse, run_date=date(2025, 6, 24))
    monkeypatch.setattr(prices.PriceIndex, "dated_copy", failing_dated_copy)
    export_price_copies(spark, office_dir, earlier)
    mtimes_before = get_file_mtimes(warehouse.root)
    rows = (
        export_price_copies(spark, office_dir, warehouse)
        .select("job", "run_date")
        .collect()
    )
    run_dates = (earlier.run_date, warehouse.run_date)
    assert_same_rows(
        rows,
        [(index.name, day) for index in prices.PRICE_INDEXES[:3] for day in run_dates],
    )
    assert (
        mtimes_before < get_file_mtimes(warehouse.root)
        and not warehouse.committed_tables()
    )
    assert read_report(warehouse, "export_price_copies_failed_jobs", "job") == [
        ("ppi",)
    ]


def test_scheduled_run_appends_to_csv_using_existing_header(spark, inputs, warehouse):
    def run_refresh(*months):
        for month in months:
            inputs.add(
                "price_feed",
                dataset="ppi",
                series="abs",
                date=date(2024, month, 1),
                index=5.0,
            )
        runner.run_jobs(runner.select_jobs(["ppi_refresh"]), inputs.write(), warehouse)
        return get_file_mtimes(warehouse.root, "[cp]*/**/*")

    def read_csv(name):
        with Path(warehouse.root, "csv", name).open(
            newline="", encoding="utf-8"
        ) as file:
            return list(csv.reader(file))

    existing_rows = [["note", "date"], ['é,"b"\nc', "01/01/2024"], ["01"]]
    inputs.tab("live_ppi", *existing_rows)
    inputs.tab("live_ppi", "date|index", "1/1/2020|NA", office_id=2)
    mtimes = run_refresh(2)
    assert read_csv("1/live_ppi.csv") == [*existing_rows, ["", "01/02/2024"]]
    assert run_refresh() == mtimes
    assert [
        path.parent.name for path, _ in mtimes - run_refresh(3) if path.suffix == ".csv"
    ] == ["1"]
    assert read_csv("1/live_ppi.csv") == [
        *existing_rows,
        ["", "01/02/2024"],
        ["", "01/03/2024"],
    ]

    table = warehouse.table("live_ppi", partition="segment")
    csv_mtimes = get_file_mtimes(warehouse.root, "csv/**/*")
    table.replace(table.read(None).filter("office_id = 2 OR line_no < 2"))
    deliver(["live_ppi"], Sources(spark, inputs.write()), warehouse)
    assert read_report(warehouse, "csv_delivery_failures", "*") == [
        (1, "live_ppi", "would lose rows")
    ]
    assert get_file_mtimes(warehouse.root, "csv/**/*") == csv_mtimes
