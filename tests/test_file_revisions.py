"""Test that upserts rewrite only affected files and that compaction limits the file count."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, collect_list, expr, lit

from tabulary.sinks import history, segments
from tabulary.sinks.history import TRADE_TABLE, PublishedTradeTable
from tabulary.sources import Sources
from tabulary.storage import Storage
from tests.compare import get_file_mtimes, read_published_lines

FILE_ROWS = 50
TRADE_VALUE_COLUMNS = ["office_id", "country", "trade_values"]


@pytest.fixture
def warehouse(warehouse):
    """Return a warehouse with a low `maxRecordsPerFile`, so small tables span many files."""
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", FILE_ROWS)
    return replace(warehouse, spark=session)


def seed_trade_table(warehouse, inputs, row_counts):
    """Create the trade table with the given row count per office, using `line_no` as `country`."""
    defaults = {
        "state": "A",
        "type_of_trade": "imports",
        "hs": "01",
        "month": "1/1/2024",
    }
    for office_id, num_rows in row_counts.items():
        for n in range(1, num_rows + 1):
            inputs.add(
                "live_trade",
                office_id,
                line_no=n,
                country=str(n),
                trade_values="0",
                **defaults,
            )
    table = PublishedTradeTable(warehouse, Sources(warehouse.spark, inputs.write()))
    table.adopt()
    return table


def revise(table, condition, value, office_filter=None):
    """Set `trade_values` on rows matching `condition`, or delete them if `value` is None."""
    existing_df = table.rows().withColumn("is_replaced", expr(condition))
    updates_df = existing_df.filter(
        existing_df.is_replaced & lit(value is not None)
    ).drop("segment", "line_no")
    table.upsert(
        existing_df,
        updates_df.withColumn("trade_values", lit(value)),
        offices=office_filter,
    )


def figures(df):
    return sorted(map(tuple, df.select(TRADE_VALUE_COLUMNS).collect()))


def read_published_parquet(warehouse):
    return figures(
        warehouse.spark.read.parquet(f"{warehouse.root}/published/{TRADE_TABLE}")
    )


def last_written_row_count(warehouse):
    return warehouse.reader(TRADE_TABLE).versions.current.written_rows


def test_single_key_upsert_in_skewed_office_rewrites_one_file(warehouse, inputs):
    table = seed_trade_table(warehouse, inputs, {1: 2000, 2: 30, 3: 30})
    before = figures(table.rows())
    revise(table, "office_id = 1 AND country = '777'", "9")
    assert last_written_row_count(warehouse) <= FILE_ROWS
    after = sorted({*before, (1, "777", "9")} - {(1, "777", "0")})
    assert figures(table.rows()) == read_published_parquet(warehouse) == after
    changes_df = (
        warehouse.reader(TRADE_TABLE)
        .versions.changes(1)
        .select(*TRADE_VALUE_COLUMNS, "copies")
    )
    assert sorted(changes_df.collect()) == [(1, "777", "0", -1), (1, "777", "9", 1)]
    warehouse.table(TRADE_TABLE).restore(1)
    assert read_published_parquet(warehouse) == before


@pytest.mark.parametrize("has_links", [True, False], ids=["linked", "copied"])
def test_repeated_upserts_match_dict_model_and_survive_version_expiry(
    warehouse, inputs, monkeypatch, has_links
):
    if not has_links:
        monkeypatch.setattr(Storage, "link", lambda *_: False)
    table = seed_trade_table(warehouse, inputs, {1: 400, 2: 60})
    rng = random.Random(5)
    expected = {row[:2]: row[2] for row in figures(table.rows())}
    for length, value in ((1, "a"), (130, None), (70, "b"), (0, "c"), (200, "d")):
        start = rng.randrange(1, 200)
        revise(table, f"int(country) BETWEEN {start} AND {start + length - 1}", value)
        expected |= {
            key: value for key in expected if start <= int(key[1]) < start + length
        }
        expected = {key: current for key, current in expected.items() if current}
        assert read_published_parquet(warehouse) == sorted(
            (*key, current) for key, current in expected.items()
        )
    assert warehouse.table(TRADE_TABLE).versions.expire(date.max).versions
    assert figures(warehouse.reader(TRADE_TABLE).read()) == read_published_parquet(
        warehouse
    )


def test_fully_deleted_file_is_dropped_without_rewrite(warehouse, inputs):
    table = seed_trade_table(warehouse, inputs, {1: 200})
    files_df = table.rows().groupBy("_metadata.file_path").agg(collect_list("line_no"))
    deleted_line_nos = files_df.first()[1]
    revise(table, f"line_no IN ({', '.join(map(str, deleted_line_nos))})", None)
    assert last_written_row_count(warehouse) == 0
    remaining = sorted(
        (1, str(n), "0") for n in range(1, 201) if n not in deleted_line_nos
    )
    assert figures(table.rows()) == read_published_parquet(warehouse) == remaining


def test_first_upsert_splits_file_shared_by_offices(warehouse, inputs):
    table = seed_trade_table(warehouse, inputs, dict.fromkeys(range(1, 31), 3))
    written_counts = []
    for country in (1, 2):
        revise(
            table,
            f"office_id = 1 AND country = '{country}'",
            "9",
            col("office_id") == 1,
        )
        written_counts.append(last_written_row_count(warehouse))
    assert written_counts[0] > 3 and written_counts[1] == 2
    assert [row for row in read_published_parquet(warehouse) if row[2] != "0"] == [
        (1, "1", "9"),
        (1, "2", "9"),
    ]
    assert table.rows().count() == 90


def test_skewed_office_is_spread_across_segments(warehouse, inputs, monkeypatch):
    monkeypatch.setattr(history, "STRETCH_LINES", 100)
    df = seed_trade_table(warehouse, inputs, {1: 1600, 2: 99}).rows()
    assert (
        max(num_rows for _, num_rows in df.groupBy("segment").count().collect()) < 500
    )
    assert df.filter("office_id = 2").select("segment").distinct().count() == 1


def test_removing_file_from_single_office_table_rewrites_one_segment(spark, tmp_path):
    schema = "office_id bigint, file_id bigint"
    table = segments.SegmentedTable(spark, str(tmp_path / "cells"), schema)
    table.change(
        spark.range(0, 800, 1, 8).selectExpr("1 AS office_id", "id DIV 10 AS file_id")
    )
    mtimes_before = get_file_mtimes(tmp_path, "cells/*/*.parquet")
    table.change(remove=spark.sql("SELECT 33L AS file_id"))
    rewritten = mtimes_before - get_file_mtimes(tmp_path, "cells/*/*.parquet")
    assert len({path.parent for path, _ in rewritten}) == 1 and len(rewritten) < len(
        mtimes_before
    )
    assert table.rows().selectExpr("count(*)", "count_if(file_id = 33)").first() == (
        790,
        0,
    )


def test_compaction_merges_small_segments_of_same_kind_up_to_size_limit(monkeypatch):
    monkeypatch.setattr(segments, "MERGED_BYTES", 10)
    load_sizes = {
        f"load-{n:06}-0": size for n, size in enumerate([4, 9, 4, 4, 1, 1], 1)
    }
    sizes = {
        **load_sizes,
        "stream-000001-0": 1,
        "stream-000001-1": 1,
        "inherited-0": 1,
        "headers": 1,
    }
    a, _, b, c, d, e, f, g, *_ = sizes
    monkeypatch.setattr(segments, "SPARE_SEGMENTS", 3)
    assert segments.plan_compaction(sizes, sizes.get) == {
        b: [a, b],
        e: [c, d, e],
        g: [f, g],
    }
    monkeypatch.setattr(segments, "SPARE_SEGMENTS", 4)
    assert segments.plan_compaction(sizes, sizes.get) == {}


def test_compaction_limits_file_count_and_tracks_new_rows_per_load(
    warehouse, inputs, monkeypatch
):
    monkeypatch.setattr(segments, "SPARE_SEGMENTS", 2)
    seed_df = (
        seed_trade_table(warehouse, inputs, {1: 1, 2: 1})
        .rows()
        .drop("segment", "line_no")
    )
    expected, sources = figures(seed_df), Sources(warehouse.spark, inputs.write())
    for load_id in map(str, range(1, 9)):
        table = PublishedTradeTable(warehouse, sources)
        previous_version = table.version()
        new_rows = [(1, "1", load_id), (2, "1", load_id)]
        table.append(seed_df.withColumn("trade_values", lit(load_id)))
        assert figures(table.rows().filter(table.is_new())) == new_rows
        assert figures(table.lines_since(previous_version)) == new_rows
        assert len(table.rows().inputFiles()) <= 7
        expected += new_rows
    assert read_published_parquet(warehouse) == sorted(expected)
    assert figures(table.lines_since(1)) == sorted(expected[2:])
    assert table.lines_since(2) is None
    revise(table, "trade_values = '2'", None)
    assert read_published_parquet(warehouse) == sorted(
        row for row in expected if row[2] != "2"
    )


def test_compacted_tab_preserves_header_and_row_order(warehouse, inputs, monkeypatch):
    monkeypatch.setattr(segments, "SPARE_SEGMENTS", 1)
    inputs.tab("live_counts", "Note|N", "held|0")
    sources = Sources(warehouse.spark, inputs.write())
    tab = history.PublishedTab(warehouse, sources, "live_counts", {"n": "N"})
    for n in range(1, 5):
        existing_df = tab.rows().withColumn("is_replaced", expr(f"{n} = 4 AND n = '2'"))
        new_df = warehouse.spark.sql(f"SELECT 1L AS office_id, {n} AS n")
        tab.upsert(existing_df, new_df, history.STREAMED)
    assert read_published_lines(warehouse, "live_counts") == [
        "Note|N",
        "held|0",
        "|1",
        "|3",
        "|4",
    ]
    assert len(warehouse.reader("live_counts").partitions()) == 4
