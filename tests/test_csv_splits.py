"""Test that a CSV file yields the same records wherever its input splits fall."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulary.sources.csv_splits import find_record_bounds, scan_csv
from tabulary.sources.folders import list_folder
from tests.bruteforce.values import parse_csv_records
from tests.inputs import drop

CSV_FRAGMENTS = [*'"",,\r\n\né', '""', "\r\n", "x" * 9]


def scan_rows(spark, folder, split_bytes):
    df = scan_csv(
        list_folder(spark, folder).select("path", "size"), folder, split_bytes
    )
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


@settings(deadline=None, max_examples=500)
@given(st.text('a",\r\n'))
def test_record_bounds_match_csv_module_at_every_line_split(text):
    def parse(chunk):
        return list(filter(None, csv.reader(io.StringIO(chunk, newline=""))))

    data = text.encode()
    starts, stops, ends_in_quotes = find_record_bounds(data, 0)
    assert [parse(text[a:b]) for a, b in zip(starts, stops)] == [
        [row] for row in parse(text)
    ]
    for offset in (n + 1 for n, char in enumerate(text) if char in "\r\n"):
        head_starts, _, state = find_record_bounds(data[:offset], 0)
        tail_starts, _, state = find_record_bounds(data[offset:], state)
        assert ([*head_starts, *(tail_starts + offset)], state) == (
            list(starts),
            ends_in_quotes,
        )


@pytest.mark.parametrize("split_bytes", [1, 7, 10**6])
def test_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    texts = ["".join(rng.choices(CSV_FRAGMENTS, k=n)) for n in range(40)]
    texts += [
        '\N{ZERO WIDTH NO-BREAK SPACE}"a\nb",c\n',
        'a,="05"\n"never closed\n\nx\n',
    ]
    for n, text in enumerate(texts):
        drop(tmp_path, f"{n:02}.csv", text.encode())
    assert scan_rows(spark, tmp_path, split_bytes) == [
        (f"{n:02}.csv", row_index, fields)
        for n, text in enumerate(texts)
        for row_index, fields in enumerate(parse_csv_records(text))
    ]


def test_large_file_is_read_in_parallel_and_preserves_row_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [[str(n), "".join(rng.choices(CSV_FRAGMENTS, k=6))] for n in range(20_000)]
    rows[777][1] = "a field of many lines, longer than any split\n" * 2000
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    df = scan_csv(list_folder(spark, tmp_path), tmp_path, split_bytes=10_000)
    actual = sorted(
        df.selectExpr("r", "fields", "spark_partition_id() AS task").collect()
    )
    assert [(row.r, row.fields) for row in actual] == list(enumerate(rows))
    assert len({row.task for row in actual}) > spark.sparkContext.defaultParallelism / 2
