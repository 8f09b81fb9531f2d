"""Helpers for comparing tables as multisets of rows and reading pipeline output."""

import math
from collections import Counter
from pathlib import Path


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows in any order, with a tolerance for floats."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    if len(unexpected) == len(missing):
        mismatches = [
            pair for pair in zip(unexpected, missing) if not _rows_match(*pair)
        ]
        unexpected, missing = [pair[0] for pair in mismatches], [
            pair[1] for pair in mismatches
        ]
    assert not (unexpected or missing), (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} lacking rows, such as {missing[:3]}"
    )


def _to_hashable(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _rows_match(left, right):
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def read_published_lines(warehouse, tab, office_id=1):
    """Return an office's published tab as ordered, pipe-delimited lines, including the header."""
    lines = warehouse.spark.read.parquet(f"{warehouse.root}/published/{tab}").collect()
    lines = sorted(
        (line.line_no, line.fields) for line in lines if line.office_id == office_id
    )
    assert len({line_no for line_no, _ in lines}) == len(lines)
    return ["|".join(fields) for _, fields in lines]


def read_report(warehouse, name, *columns):
    """Return the selected columns of a report as a sorted list of row tuples."""
    report_df = warehouse.spark.read.parquet(
        f"{warehouse.root}/reports/{warehouse.run_date}/{name}"
    )
    return sorted(map(tuple, report_df.select(*columns).collect()))


def get_file_mtimes(folder, pattern="**/*"):
    """Return (path, modification time in ns) pairs for files matching a glob pattern."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(folder).glob(pattern)
        if path.is_file()
    }
