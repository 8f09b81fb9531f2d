"""Tests for job scan and shuffle volumes, measured with Spark task metrics."""

from collections import defaultdict

import pytest

from tabulary import runtime
from tabulary.operators import joins, voting
from tabulary.plans.census import read_census_sheets
from tabulary.plans.gdp.per_capita import gdp_per_capita_editions
from tabulary.plans.inbox import misfiled_workbooks
from tabulary.plans.trade.points import trade_point_releases
from tabulary.sources import Sources
from tabulary.streaming.revisions import stream_upsert_gdp
from tabulary.streaming.trade import stream_append_commodity
from tests import layouts


def test_cells_from_other_folders_are_not_shuffled(shuffling, inputs, tasks_of):
    layouts.describe_office(inputs)
    inputs.workbook("trade_points", "a.xlsx", layouts.border_trade())
    for n in range(100):
        inputs.workbook("elsewhere", f"{n}.xlsx", {"JAD 12": [["x"] * 10] * 20})
    tasks = tasks_of(trade_point_releases(shuffling, inputs.write()).collect)
    assert (
        0
        < sum(m["Shuffle Write Metrics"]["Shuffle Records Written"] for _, m in tasks)
        < 500
    )


@pytest.mark.parametrize(
    ("folder", "sheet"), [("census", "7.1"), ("gdp_states", "Jad 44")]
)
def test_frequent_label_does_not_cause_shuffle_skew(
    shuffling, inputs, tasks_of, folder, sheet
):
    layouts.describe_office(inputs)
    inputs.vocabulary("census.1", {1: "pop_2020"})
    for n in range(200):
        inputs.workbook(folder, f"{n}.xlsx", {sheet: [[]] * 7 + [["-"] * 2] * 50})
    sources = Sources(shuffling, inputs.write())
    if folder == "census":
        df = read_census_sheets(sources, sources.workbooks(folder))
    else:
        df = gdp_per_capita_editions(shuffling, sources.root)
    reads_by_stage = defaultdict(list)
    for stage, metrics in tasks_of(df.collect):
        reads_by_stage[stage].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    large_stages = [reads for reads in reads_by_stage.values() if sum(reads) >= 10_000]
    assert large_stages and all(max(reads) < 0.3 * sum(reads) for reads in large_stages)


def test_incremental_batch_does_not_rescan_initial_history(
    spark, inputs, warehouse, tasks_of
):
    def ingest_and_count_reads(month):
        inputs.file(
            "trade_commodity", "a.csv", layouts.commodity_csv(month, "A,x,1,X,9")
        )
        data_dir = inputs.write()
        tasks = tasks_of(lambda: stream_append_commodity(spark, data_dir, warehouse))
        return sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)

    inputs.trade(*["A|imports|1|HELD|1/1/2024|1"] * 5000)
    assert (
        ingest_and_count_reads("Feb 2024") > 5000
        and ingest_and_count_reads("Mar 2024") < 200
    )


def test_incremental_upsert_does_not_scan_other_offices_or_files(
    spark, inputs, warehouse, tasks_of
):
    def ingest_and_count_reads(year):
        inputs.workbook("gdp_states", f"{year}.xlsx", layouts.per_capita(year, 200))
        data_dir = inputs.write()
        tasks = tasks_of(lambda: stream_upsert_gdp(spark, data_dir, warehouse))
        return sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)

    layouts.describe_office(inputs)
    inputs.tab("live_gdp_capita", "State|Year", *["Elsewhere|2005"] * 5000, office_id=2)
    inputs.workbook("elsewhere", "large.xlsx", {"Jad 44": [["x"] * 10] * 500})
    assert ingest_and_count_reads(2022) > 10_000 and ingest_and_count_reads(2024) < 500


@pytest.mark.parametrize(
    ("keys", "passing"),
    [
        ([], []),
        ([2, 5, 5], [2, 5]),
        ([2, None], [2, None]),
        ([1, 2, 4], [1, 2, 3, 4, None]),
    ],
    ids=["none", "few", "null", "many"],
)
def test_pushdown_filter_retains_all_requested_keys(spark, monkeypatch, keys, passing):
    def make_df(values):
        return spark.createDataFrame(
            [(value,) for value in values], "key long"
        ).coalesce(1)

    monkeypatch.setattr(joins, "LISTED_KEYS", 2)
    result_df = make_df([*range(7), None]).filter(
        joins.build_pushdown_filter(make_df(keys), "key")
    )
    assert [row.key for row in result_df.collect()] == passing


def test_more_workbooks_increase_task_count_not_task_size(
    shuffling, inputs, tasks_of, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_ROWS", 500, raising=False)
    monkeypatch.setattr(voting, "BROADCAST_COUNTS", 80, raising=False)
    shuffling.conf.set("spark.sql.shuffle.partitions", 2)
    for n in range(200):
        words = [f"note{k}" for k in range(40)] + [
            f"kind{n % 2}x{k}" for k in range(10)
        ]
        inputs.workbook("ab"[n % 2] if n else "b", f"{n}.xlsx", {"1": [words]})
    data_dir, rows = inputs.write(), []
    tasks = tasks_of(
        lambda: rows.extend(misfiled_workbooks(shuffling, data_dir).collect())
    )
    assert max(m["Shuffle Read Metrics"]["Total Records Read"] for _, m in tasks) < 2000
    expected = [("a", "a", False)] * 99 + [("b", "a", True)] + [("b", "b", False)] * 100
    assert sorted(row[2:] for row in rows) == expected
