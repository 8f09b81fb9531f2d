"""Tests for appends and upserts on a user-managed table."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tabulary.sinks import Table
from tabulary.sinks.table import MAX_SMALL_FILES
from tests.compare import assert_same_rows, get_file_mtimes


def test_appends_only_new_months_and_conforms_to_table_schema(spark, tmp_path, caplog):
    path = str(tmp_path / "visits")
    initial_df = spark.createDataFrame(
        [(date(2024, 1, 9), 1, "x")], "`seen.on` date, n long, note string"
    )
    assert Table(spark, path).append_months(initial_df, "seen.on") == (0, 1, [])
    rows = [
        (5, datetime(2024, month, 15) if month else None, True)
        for month in (1, 2, 2, None)
    ]
    batch_df = spark.createDataFrame(rows, "n int, `seen.on` timestamp, extra boolean")
    assert Table(spark, path).append_months(batch_df, "seen.on") == (1, 3, ["note"])
    assert "lack note" in caplog.text
    mtimes_before = get_file_mtimes(tmp_path)
    assert Table(spark, path).append_months(batch_df, "seen.on").delivered == 0
    assert get_file_mtimes(tmp_path) == mtimes_before
    result_df = Table(spark, path).rows()
    assert result_df.dtypes == initial_df.dtypes
    appended_rows = [(date(2024, 2, 15), 5, None)] * 2 + [(None, 5, None)]
    assert_same_rows(result_df.collect(), initial_df.collect() + appended_rows)


def test_upsert_atomically_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "t"), "key string, a int, b int", parted_by=["key"]
    )
    existing = [
        ("kept", 1, 1),
        ("kept", 1, 1),
        ("", 2, 2),
        ("twice", 3, 3),
        ("twice", 4, 4),
    ]
    table.upsert(spark.createDataFrame(existing, ["key", "a", "b"]), ["key"])
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(1).selectExpr("'kept' AS key", "int(raise_error('lost')) AS a"),
            ["key"],
        )
    assert_same_rows(table.rows().collect(), existing)
    batch_df = spark.createDataFrame(
        [(None, 5), (None, 6), ("twice", None)], "key string, a int"
    )
    assert table.upsert(batch_df, ["key"]) == (2, 3, ["b"])
    assert_same_rows(
        table.rows().collect(),
        [*existing[:2], (None, 5, None), (None, 6, None), ("twice", None, None)],
    )


def offices(spark, num_rows):
    """Build a skewed DataFrame in which office 1 has about half of the rows."""
    return spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, 1, id % 50) AS office", "id", "0 AS value"
    )


def make_revision_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(office, id, value)"
    )


@pytest.fixture
def filed(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), parted_by=["office"], file_rows=1000)
    table.upsert(offices(spark, 20_000), ["office", "id"])
    return table


def test_single_key_upsert_in_skewed_office_reads_one_file_and_rewrites_none(
    spark, tmp_path, filed, tasks_of
):
    mtimes_before = get_file_mtimes(tmp_path)
    before_df = filed.rows()
    tasks = tasks_of(
        lambda: filed.upsert(make_revision_df(spark, (1, 4242, 7)), ["office", "id"])
    )
    assert sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks) < 3000
    assert (
        sum(metrics["Output Metrics"]["Records Written"] for _, metrics in tasks) < 10
    )
    assert (
        mtimes_before < get_file_mtimes(tmp_path)
        and filed.versions.current.written_rows == 1
    )
    matched_df = filed.matching(
        make_revision_df(spark, (1, 4242, 0), (1, 5, 0)).drop("value")
    )
    assert matched_df.collect() == [(1, 4242, 7)]
    assert sum("_segment=" in path for path in matched_df.inputFiles()) == 2
    totals = [
        df.selectExpr("count(*)", "sum(value)").first()
        for df in (before_df, filed.rows())
    ]
    assert (
        totals == [(20_000, 0), (20_000, 7)] and filed.rows(version=1).count() == 20_000
    )


def test_small_office_rows_are_clustered_in_few_files(spark, filed):
    matched_df = filed.matching(spark.sql("SELECT 7 AS office"))
    assert matched_df.count() == 400 and len(matched_df.inputFiles()) <= 2


def test_files_with_many_deletes_are_rewritten_and_compaction_purges_deleted_rows(
    spark, filed
):
    def get_deleted_ratios():
        return [
            part.get("dead", 0) / part["rows"]
            for part in filed.versions.current.parts.values()
        ]

    predicate = "id % 10 = 3 OR id % 4 = 0"
    assert (
        filed.change(remove=offices(spark, 20_000).filter(predicate).select("id")).kept
        == 13_000
    )
    assert 0 < max(get_deleted_ratios()) <= 0.25
    filed.compact()
    assert get_deleted_ratios() == [0] * 13
    expected_df = offices(spark, 20_000).filter(f"NOT ({predicate})")
    assert_same_rows(filed.rows().collect(), expected_df.collect())


def test_key_exceeding_target_file_size_is_split_across_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), keys=["office"], file_rows=1000)
    table.change(offices(spark, 10_000))
    assert max(part["rows"] for part in table.versions.current.parts.values()) < 1500
    assert table.upsert(make_revision_df(spark, (1, 0, 0)), ["office"]) == (4800, 1, [])


def test_random_upserts_match_reference_dict_and_keep_file_count_bounded(
    spark, tmp_path
):
    rng, expected = random.Random(5), {}
    for batch in range(20):
        table = Table(spark, str(tmp_path / "t"), parted_by=["office"], file_rows=100)
        keys = {
            (rng.randrange(3), rng.randrange(150)) for _ in range(8 if batch else 300)
        }
        expected |= dict.fromkeys(keys, batch)
        result = table.upsert(
            make_revision_df(spark, *((*key, batch) for key in keys)), ["office", "id"]
        )
        assert result.kept + result.delivered == len(expected)
        assert len(table.versions.current.parts) <= MAX_SMALL_FILES + 5
    assert_same_rows(
        table.rows().collect(), [(*key, batch) for key, batch in expected.items()]
    )


def test_existing_parquet_files_become_initial_table_data(spark, tmp_path):
    offices(spark, 3).write.parquet(path := str(tmp_path / "t"))
    assert Table(spark, path).upsert(make_revision_df(spark, (1, 2, 9)), ["id"]) == (
        2,
        1,
        [],
    )
    assert_same_rows(
        Table(spark, path).rows().collect(), [(1, 0, 0), (1, 1, 0), (1, 2, 9)]
    )


def count_shuffled_records(tasks):
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for _, metrics in tasks
    )


def test_large_upsert_avoids_shuffle_amplification(shuffling, tmp_path, tasks_of):
    table = Table(shuffling, str(tmp_path / "t"), keys=["id"])
    table.create(shuffling.range(10_000).selectExpr("nullif(id, 0) AS id", "0 AS n"))
    updates_df = shuffling.range(2000).selectExpr("nullif(id, 0) AS id", "1 AS n")
    assert (
        count_shuffled_records(tasks_of(lambda: table.upsert(updates_df, ["id"])))
        < 20_000
    )
    assert_same_rows(
        table.rows().collect(), [(n or None, int(n < 2000)) for n in range(10_000)]
    )


def test_change_feed_compares_only_deleted_or_restored_rows_per_file(
    spark, tmp_path, tasks_of
):
    table = Table(spark, str(tmp_path / "t"), keys=["id"])
    table.create(spark.range(10_000).selectExpr("id", "0 AS n"))
    for rows in ([(1, 1), (2, 0)], [(3, 1)]):
        table.upsert(spark.createDataFrame(rows, "id long, n int"), ["id"])
    assert count_shuffled_records(tasks_of(table.changes(1).collect)) < 100
    first_changes, second_changes = ([(n, 0, -1), (n, 1, 1)] for n in (1, 3))
    assert_same_rows(table.changes(1).collect(), first_changes + second_changes)
    assert_same_rows(table.changes(2).collect(), second_changes)
    reverse_changes_df = table.versions.changes(3, 2, ignoring=["_segment"])
    assert_same_rows(reverse_changes_df.collect(), [(3, 0, 1), (3, 1, -1)])
