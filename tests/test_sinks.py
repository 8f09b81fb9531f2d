"""Tests for read consistency of published tables after failed writes, crashes and reruns."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tabulary.runtime import run_concurrently, materialize, shared_folder
from tabulary.sinks.published import TableShrinkError
from tabulary.sinks.history import PublishedTab, get_current_sources
from tabulary.sources import Sources
from tabulary.storage import Storage
from tests.compare import assert_same_rows, get_file_mtimes

SCHEMA = "office_id bigint, part string"


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing `except Exception` handlers."""


def make_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def fail_at_move(monkeypatch, move_number, error):
    original_move, calls = Storage.move, []

    def move_or_fail(self, source, target):
        calls.append(source)
        if len(calls) == move_number:
            raise error
        original_move(self, source, target)

    monkeypatch.setattr(Storage, "move", move_or_fail)


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    table = warehouse.table("t", partition="part")
    table.replace(make_df(spark, (1, "old")))
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('lost'), 'x') AS part"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert spark.read.parquet(table.path).collect() == [(1, "old")]


def test_shrink_guard_compares_replaced_and_incoming_row_counts(spark, warehouse):
    table = warehouse.table("t", partition="part")
    existing_rows = [(1, "a"), (1, "b"), (2, "b")]
    table.replace(make_df(spark, *existing_rows))
    with pytest.raises(TableShrinkError):
        table.replace_partitions(make_df(spark, (3, "b")), may_shrink=False)
    assert_same_rows(table.read(SCHEMA).collect(), existing_rows)
    table.replace_partitions(make_df(spark, (3, "a")), may_shrink=False)
    assert_same_rows(table.read(SCHEMA).collect(), [(3, "a"), *existing_rows[1:]])


def test_failed_rename_rolls_back_to_previous_version(spark, warehouse, monkeypatch):
    table = warehouse.table("t")
    table.replace(make_df(spark, (1, "old")))
    fail_at_move(monkeypatch, 3, OSError)
    with pytest.raises(OSError):
        table.replace(make_df(spark, (1, "new")))
    assert spark.read.parquet(table.path).collect() == [(1, "old")]


@pytest.mark.parametrize("move", range(1, 6))
def test_write_is_atomic_on_crash_at_any_rename(spark, warehouse, monkeypatch, move):
    before = [(1, "a"), (1, "b")]
    after = [(1, "a"), (2, "b"), (2, "c")]
    warehouse.table("t", partition="part").replace(make_df(spark, *before))
    fail_at_move(monkeypatch, move, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        warehouse.table("t", partition="part").replace_partitions(
            make_df(spark, *after[1:])
        )
    mtimes_after_crash = get_file_mtimes(warehouse.root)
    committed_rows = warehouse.committed_tables()["t"].read(SCHEMA).collect()
    assert get_file_mtimes(warehouse.root) == mtimes_after_crash
    for rows in (committed_rows, warehouse.table("t").read(SCHEMA).collect()):
        assert_same_rows(rows, before if move == 1 else after)


@pytest.mark.parametrize("move", range(1, 4))
def test_readers_do_not_fall_back_to_source_tab_after_crash(
    spark, inputs, warehouse, monkeypatch, move
):
    inputs.tab("live_t", "A", "inherited")
    data_dir = inputs.write()
    lines_df = PublishedTab(warehouse, Sources(spark, data_dir), "live_t", {}).lines()
    warehouse.table("live_t", partition="segment").replace(
        lines_df.withColumn("fields", lit(["old"]))
    )
    fail_at_move(monkeypatch, move, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        warehouse.table("live_t", partition="segment").replace(
            lines_df.withColumn("fields", lit(["new"]))
        )
    visible_lines = (
        get_current_sources(spark, data_dir, warehouse).tab_lines("live_t").collect()
    )
    assert [line.fields for line in visible_lines] == [
        ["old" if move == 1 else "new"]
    ] * 2


def test_table_can_be_overwritten_from_itself_and_retains_previous_version(
    spark, warehouse
):
    table = warehouse.table("t")
    table.replace(make_df(spark, (1, "old")))
    table.replace(table.read(SCHEMA).selectExpr("office_id + 1 AS office_id", "part"))
    assert table.read(SCHEMA).collect() == [(2, "old")]
    (superseded_path,) = Path(warehouse.root).glob("published/_versions/t/superseded-*")
    assert spark.read.parquet(str(superseded_path)).collect() == [(1, "old")]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publish_preserves_offices_without_new_rows(spark, warehouse, file_format):
    warehouse.publish(
        "t", make_df(spark, (1, "a"), (2, "b"), (2, "c")), file_format=file_format
    )
    result_df = warehouse.publish(
        "t", make_df(spark, (2, None), (2, "d")), ["part"], file_format
    )
    assert result_df.collect() == [(2, "d"), (2, None)]
    mtimes = get_file_mtimes(warehouse.root)
    for name in ("t", "never"):
        assert (
            warehouse.publish(name, make_df(spark), ["part"], file_format).collect()
            == []
        )
    assert get_file_mtimes(warehouse.root) == mtimes and list(
        warehouse.committed_tables()
    ) == ["t"]
    published_df = warehouse.table("t", file_format).read(SCHEMA)
    assert_same_rows(published_df.collect(), [(1, "a"), (2, "d"), (2, None)])


def test_rerun_overwrites_only_the_snapshot_for_its_run_date(spark, warehouse):
    earlier = replace(warehouse, run_date=date(2025, 6, 24))
    for run_warehouse, part in (
        (earlier, "first"),
        (warehouse, "second"),
        (warehouse, "third"),
    ):
        run_warehouse.snapshot("t", make_df(spark, (1, part)))
    rows = warehouse.snapshots("t", make_df(spark).schema).collect()
    assert_same_rows(
        rows, [(1, "first", earlier.run_date), (1, "third", warehouse.run_date)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(make_df(spark, (1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_attempts_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
