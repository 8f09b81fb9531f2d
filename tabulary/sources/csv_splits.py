"""Read multiline CSV files of any size in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. Here, a first pass summarises each split for both possible
initial quote states: whether it ends inside quotes, and how many records start in it. A running
aggregate over these summaries gives each split its actual quote state and the index of its first
record. A second pass extracts the records, which Spark parses into fields. No file content is
shuffled, and a single-split file is read only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, last, make_valid_utf8, when

from tabulary.functions.csv import parse_csv_fields
from tabulary.runtime import pickle_module_by_value, repartition_across_cores
from tabulary.storage import Storage

SPLIT_BYTES = 16 * 1024 * 1024

_RECORDS_PER_BATCH = 50_000
_HEADER_BYTES = 256
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def scan_csv(
    files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per CSV record, with its 0-based index ``r`` in the file and its ``fields``.

    ``files`` must have one row per ``path``, relative to ``folder``, with its ``size``. Other
    columns are passed through. Empty lines are skipped, empty fields are null, and a quote only
    opens a quoted field at the start of that field. Invalid UTF-8 is replaced with U+FFFD. Each
    record must fit in a task's memory.
    """
    records = scan_records(files, folder, split_bytes)
    return records.withColumn("fields", parse_csv_fields("_record")).drop("_record")


def scan_headers(files: DataFrame, folder: str) -> DataFrame:
    """Read only the first record of each file into ``fields``, dropping files with no records."""
    pickle_module_by_value(__name__)
    uri = Storage(files.sparkSession, str(folder)).uri(str(folder))
    headers = repartition_across_cores(files.filter("size > 0"), "path").mapInArrow(
        partial(_read_first_records, uri), f"{files.schema.toDDL()}, _record binary"
    )
    fields = parse_csv_fields(make_valid_utf8(col("_record").cast("string")))
    return (
        headers.filter("_record IS NOT NULL")
        .withColumn("fields", fields)
        .drop("_record")
    )


def scan_records(
    files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like ``scan_csv``, but return the raw ``_record`` text instead of parsed fields."""
    pickle_module_by_value(__name__)
    uri = Storage(files.sparkSession, str(folder)).uri(str(folder))
    metadata_ddl = files.schema.toDDL()
    non_final_splits = files.filter(col("size") > split_bytes).withColumn(
        "_start",
        expr(f"explode(sequence(0L, size - {split_bytes + 1}, {split_bytes}))"),
    )
    summaries = repartition_across_cores(non_final_splits, "path", "_start").mapInArrow(
        partial(_summarise_splits, uri, split_bytes),
        f"{metadata_ddl}, _start long, _ends_inside array<long>, _records array<long>",
    )
    first_splits = files.filter("size > 0").selectExpr(
        "*", "0L AS _start", "0L AS _inside", "0L AS r"
    )
    later_splits = _resolve_split_states(summaries, split_bytes).select(
        first_splits.columns
    )
    records = repartition_across_cores(
        first_splits.union(later_splits), "path", "_start"
    ).mapInArrow(
        partial(_extract_records, uri, split_bytes),
        f"{files.drop('size').schema.toDDL()}, r long, _record binary",
    )
    return records.withColumn("_record", make_valid_utf8(col("_record").cast("string")))


def find_record_bounds(
    lines: bytes, starts_in_quotes: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the records' start offsets, their stop offsets and the final quote state.

    ``lines`` must hold whole lines, and only records that begin in them are included. A final state
    of 1 means that the last record continues beyond ``lines``.

    Only odd-length runs of quotes affect the state. At the start of a field, a run toggles it.
    Anywhere else, a run resets it to unquoted: it either closes a quoted field or is literal text.
    """
    codes = np.frombuffer(lines, np.uint8)
    quotes = np.flatnonzero(codes == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    is_toggle = (odd_runs == 0) | np.isin(codes[odd_runs - 1], (_COMMA, _CR, _LF))
    run_numbers = np.arange(1, len(odd_runs) + 1)
    last_reset = np.maximum.accumulate(
        np.where(is_toggle, -starts_in_quotes, run_numbers)
    )
    in_quotes = np.r_[starts_in_quotes, (run_numbers - last_reset) % 2]
    breaks = np.flatnonzero((codes == _LF) | (codes == _CR))
    breaks = breaks[in_quotes[np.searchsorted(odd_runs, breaks)] == 0]
    starts = np.r_[0, breaks + 1][starts_in_quotes:]
    stops = np.r_[breaks, len(codes)][starts_in_quotes:]
    return starts[stops > starts], stops[stops > starts], int(in_quotes[-1])


def _resolve_split_states(summaries: DataFrame, split_bytes: int) -> DataFrame:
    """For each summary, compute the next split's quote state ``_inside`` and first index ``r``.

    A split preserves the state, toggles it, or resets it to a value independent of its initial
    state. The current state is therefore the state after the last reset, with all later toggles
    applied.
    """
    window = Window.partitionBy("path").orderBy("_start")
    end_if_unquoted, end_if_quoted = (col("_ends_inside")[state] for state in (0, 1))
    reset_state = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted + col("_flips")
    )
    return (
        summaries.withColumn(
            "_flips", count_if(end_if_unquoted > end_if_quoted).over(window)
        )
        .withColumn("_settled", last(reset_state, ignorenulls=True).over(window))
        .withColumn("_inside", expr("(coalesce(_settled, 0) + _flips) % 2"))
        .withColumn("_before", lag("_inside", default=0).over(window))
        .withColumn("r", F.sum(expr("_records[int(_before)]")).over(window))
        .withColumn("_start", col("_start") + split_bytes)
    )


def _summarise_splits(
    uri: str, split_bytes: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for split, file, start in _open_splits(uri, batches):
        lines = _read_split_lines(file, start, split_bytes)
        results = [find_record_bounds(lines, state) for state in (0, 1)]
        split = split.append_column(
            "_ends_inside", pa.array([[result[2] for result in results]])
        )
        yield split.append_column(
            "_records", pa.array([[len(result[0]) for result in results]])
        )


def _extract_records(
    uri: str, split_bytes: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for split, file, start in _open_splits(uri, batches):
        lines = _read_split_lines(file, start, split_bytes)
        state = split["_inside"][0].as_py()
        starts, stops, incomplete = find_record_bounds(lines, state)
        while (
            incomplete
            and len(starts)
            and (chunk := _read_whole_lines(file, len(lines) - starts[-1]))
        ):
            lines += chunk
            stops[-1] = starts[-1] + find_record_bounds(lines[starts[-1] :], 0)[1][0]
            incomplete = stops[-1] == len(lines)
        metadata = split.drop_columns(["size", "_start", "_inside", "r"])
        for offset in range(0, len(starts), _RECORDS_PER_BATCH):
            bounds = np.column_stack([starts, stops])[
                offset : offset + _RECORDS_PER_BATCH
            ].ravel()
            buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(lines)]
            records_and_separators = pa.Array.from_buffers(
                pa.binary(), len(bounds) - 1, buffers
            )
            indices = np.arange(len(bounds) // 2)
            yield (
                metadata.take(np.zeros_like(indices))
                .append_column("r", pa.array(split["r"][0].as_py() + offset + indices))
                .append_column("_record", records_and_separators.take(2 * indices))
            )


def _read_first_records(uri: str, batches: Iterator) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def read_first_record(path: str) -> bytes | None:
        with filesystem.open_input_file(f"{root}/{path}") as file:
            lines = _read_split_lines(file, 0, _HEADER_BYTES)
            while True:
                starts, stops, incomplete = find_record_bounds(lines, 0)
                if len(starts) > incomplete or not (
                    chunk := _read_whole_lines(file, len(lines) + 1)
                ):
                    return lines[starts[0] : stops[0]] if len(starts) else None
                lines += chunk

    for batch in batches:
        records = list(map(read_first_record, batch["path"].to_pylist()))
        yield batch.append_column("_record", pa.array(records, pa.binary()))


def _open_splits(
    uri: str, batches: Iterator
) -> Iterator[tuple[pa.RecordBatch, pa.NativeFile, int]]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for split in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        with filesystem.open_input_file(f"{root}/{split['path'][0].as_py()}") as file:
            yield split, file, split["_start"][0].as_py()


def _read_split_lines(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read the lines that start within a split, leaving the file positioned at their end."""
    file.seek(max(start - 1, 0))
    if start:
        skipped_bytes = _find_line_end(file.read(size))
        if not skipped_bytes:
            return b""
        file.seek(start - 1 + skipped_bytes)
        return _read_whole_lines(file, size + 1 - skipped_bytes)
    lines = _read_whole_lines(file, size)
    while lines.startswith(_BYTE_ORDER_MARK):
        lines = lines.removeprefix(_BYTE_ORDER_MARK)
    return lines


def _read_whole_lines(file: pa.NativeFile, size: int) -> bytes:
    """Read the next ``size`` bytes, then continue to the end of the current line."""
    chunks = [file.read(size)]
    while chunks[-1] and chunks[-1][-1] not in (_CR, _LF):
        lookahead = file.read(1 << 16)
        chunks.append(lookahead[: _find_line_end(lookahead) or None])
        file.seek(file.tell() - len(lookahead) + len(chunks[-1]))
    return b"".join(chunks)


def _find_line_end(data: bytes) -> int:
    """Return the offset just past the first line break, or 0 if there is none."""
    return min(
        (index + 1 for code in (_CR, _LF) if (index := data.find(code)) >= 0), default=0
    )
