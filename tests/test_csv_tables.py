"""Test CSV delivery: single-file output, integrity checks before each delivery, and repair."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tabulary import runner
from tabulary.plans.delivery import check_delivered_csv, deliver
from tabulary.runtime import materialize
from tabulary.sinks import csv_blocks
from tabulary.sinks.csv_tables import CsvTables, DeliveryFailed
from tabulary.sinks.published import PublishedTable
from tests.compare import assert_same_rows, get_file_mtimes, read_report


def lines(spark, num_rows, offices=1):
    """Build a header and `num_rows` data rows per office, each row with an embedded newline."""
    return spark.range(offices * (num_rows + 1)).selectExpr(
        f"id % {offices} AS office_id",
        "'t' AS dataset",
        f"nullif(id DIV {offices}, 0) AS line_no",
        "if(line_no IS NULL, array('n', 'text'), array('0' || line_no, 'a\\nb')) AS fields",
    )


def text(num_rows):
    return "n,text\n" + "".join(f'0{n},"a\nb"\n' for n in range(1, num_rows + 1))


def address(warehouse, office_id=0, dataset="t"):
    return Path(warehouse.root, "csv", str(office_id), f"{dataset}.csv")


def tables(warehouse):
    return CsvTables(warehouse, ["t"])


def test_large_table_is_serialized_in_parallel_to_one_file(shuffling, warehouse):
    warehouse.spark = shuffling
    tables(warehouse).deliver(lines(shuffling, 300_000))
    assert [path for path, _ in get_file_mtimes(warehouse.root, "*csv*/**/*")] == [
        address(warehouse)
    ]
    assert address(warehouse).read_text() == text(300_000)
    assert (
        warehouse.reader("csv_ledger").read().selectExpr("max(rows)").first()[0]
        <= 10_000
    )


def test_external_changes_are_detected_and_repaired_unless_rows_would_be_lost(
    spark, warehouse
):
    tables(warehouse).deliver(lines(spark, 5, offices=7))
    # Synthetic files, deliberately corrupted except for the first.
    contents = [
        text(5),
        text(2),
        text(9),
        text(5).replace("03", "30"),
        "",
        text(5)[:-4],
    ]
    for office_id, content in enumerate(contents[1:], 1):
        address(warehouse, office_id).write_text(content)
    address(warehouse, 6).unlink()
    mtimes_before = get_file_mtimes(warehouse.root)
    verdicts_df = tables(warehouse).verify(lambda *_: lines(spark, 5, offices=7))
    assert [row[2:] for row in sorted(verdicts_df.collect())] == [
        (5, 5, 0, None, "intact"),
        (5, 2, 0, 3, "cut"),
        (5, 9, 0, 6, "extended"),
        (5, 5, 1, 3, "edited"),
        (5, 0, 0, 1, "cut"),
        (5, 5, 1, 5, "edited"),
        (5, 0, 0, 1, "missing"),
    ]
    assert get_file_mtimes(warehouse.root) == mtimes_before

    updated_df = lines(spark, 6, offices=7)
    tables(warehouse).deliver(
        updated_df, recent=updated_df.filter("line_no = 6"), versions={"t": 2}
    )
    actual = [address(warehouse, office_id).read_text() for office_id in range(7)]
    assert actual == [text(9 if office_id == 2 else 6) for office_id in range(7)]
    assert read_report(warehouse, "csv_delivery_failures", "*") == [
        (2, "t", "would lose rows")
    ]
    assert read_report(warehouse, "csv_repairs", "office_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    backups = sorted(Path(warehouse.root).glob("csv_replaced/*/*/t.csv"))
    assert [backup.read_text() for backup in backups] == [
        contents[n] for n in (1, 3, 4, 5)
    ]
    assert tables(warehouse).delivered_versions == {}


def test_files_missing_from_ledger_are_validated_by_content(spark, warehouse):
    for office_id, num_rows in enumerate((500, 100)):
        address(warehouse, office_id).parent.mkdir(parents=True)
        address(warehouse, office_id).write_text(text(num_rows))
    mtimes_before = get_file_mtimes(warehouse.root)
    row_counts_df = tables(warehouse).deliver(lines(spark, 100, offices=2))
    assert sorted(row_counts_df.collect()) == [(0, "t", 500), (1, "t", 100)]
    assert get_file_mtimes(warehouse.root, "csv*/**/*") == mtimes_before
    assert warehouse.errors == {"csv_delivery_failures": 1}


def test_orphaned_file_is_retained_and_invalidates_delivered_versions(spark, warehouse):
    sink = tables(warehouse)
    sink.deliver(lines(spark, 3, offices=2), versions={"t": 1})
    assert sink.delivered_versions == {"t": 1}
    sink.deliver(lines(spark, 2), versions={"t": 2}, may_shrink=True)
    assert [address(warehouse, office_id).read_text() for office_id in (0, 1)] == [
        text(2),
        text(3),
    ]
    assert read_report(warehouse, "csv_delivery_failures", "office_id") == [(1,)]
    assert sink.delivered_versions == {}


def test_failure_before_ledger_commit_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    def fail_write(*_, **__):
        raise OSError("stopped")

    tables(warehouse).deliver(lines(spark, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PublishedTable, "replace", fail_write)
        tables(warehouse).deliver(lines(spark, 3))
    assert address(warehouse).read_text() == text(3)
    tables(warehouse).deliver(lines(spark, 4))
    assert address(warehouse).read_text() == text(4)


def test_unwritable_file_fails_job_without_blocking_other_files(
    spark, inputs, warehouse
):
    address(warehouse, 1).mkdir(parents=True)
    with pytest.raises(DeliveryFailed):
        tables(warehouse).deliver(lines(spark, 2, offices=2))
    assert address(warehouse, 0).read_text() == text(2)
    inputs.tab("live_ppi", "date|index", "1/1/2020|1")
    address(warehouse, 1, "live_ppi").mkdir()
    (outcome,) = runner.run_jobs(
        runner.select_jobs(["ppi_refresh"]), inputs.write(), warehouse
    )
    assert outcome.status == "failed"


def test_delivery_scans_input_once_to_plan_and_once_to_serialize(
    spark, warehouse, tasks_of
):
    materialized_df = materialize(lines(spark, 20_000))
    tasks = tasks_of(lambda: tables(warehouse).deliver(materialized_df))
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks) < 41_000
    )
    assert address(warehouse).read_text() == text(20_000)


def test_sparse_line_numbers_preserve_order_with_bounded_block_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "STRETCH_LINES", 10)
    monkeypatch.setattr(csv_blocks, "MOST_STRETCHES", 20)
    sparse_df = lines(spark, 1000).withColumn(
        "line_no", expr("(line_no - 500) * 10000000000000000")
    )
    tables(warehouse).deliver(sparse_df)
    assert address(warehouse).read_text() == text(1000)
    address(warehouse).write_text(text(3))
    tables(warehouse).deliver(sparse_df, recent=sparse_df.limit(0))
    assert address(warehouse).read_text() == text(1000)
    assert 15 < warehouse.reader("csv_ledger").read().count() < 25


def test_read_columns_matches_full_read_without_shuffling_rows(
    spark, warehouse, tasks_of
):
    # Synthetic files, deliberately malformed.
    rng = random.Random(0)
    fragments = [*'",,,\n\né1', '""', "\r\n"]
    long_header = "\n" * 600 + '"' + "x\n" * 600 + '",b,a\n'
    headers = ["a,b\n", '\ufeffb,x,"a",a\r\n', "x,,a\n", long_header]
    contents = [
        "",
        "\n\n",
        "a,b",
        *(header + "".join(rng.choices(fragments, k=4000)) for header in headers),
    ]
    for office_id, content in enumerate(contents):
        address(warehouse, office_id).parent.mkdir(parents=True)
        address(warehouse, office_id).write_bytes(content.encode())
    sink = tables(warehouse)
    requested_df = lines(spark, 0, offices=len(contents) + 1)
    all_rows = sink.read(requested_df).collect()
    headers_df = materialize(sink.headers(requested_df))
    columns_by_office = {
        row.office_id: row.fields for row in all_rows if row.line_no == 0
    }
    assert dict(headers_df.select("office_id", "fields").collect()) == columns_by_office

    def get_field(row, name):
        return next(
            (
                value
                for column, value in zip(columns_by_office[row[0]], row.fields)
                if column == name
            ),
            None,
        )

    projected_df = sink.read_columns(headers_df, {"a": lit("a"), "b": lit("b")})
    actual = []
    tasks = tasks_of(lambda: actual.extend(projected_df.collect()))
    assert (
        sum(m["Shuffle Write Metrics"]["Shuffle Records Written"] for _, m in tasks)
        < 20
    )
    expected = [
        (*row[:2], get_field(row, "a"), get_field(row, "b"))
        for row in all_rows
        if row.line_no
    ]
    assert_same_rows(actual, expected)
