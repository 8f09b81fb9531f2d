"""Parse Parquet files stored in a binary column, each with its own schema.

Spark's reader requires paths and one schema, and fails on the first corrupt or incompatible file.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabulary.runtime import pickle_module_by_value

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ROWS_PER_BATCH = 50_000


def parse_parquet_files(
    files: DataFrame, layouts: Mapping[str, Mapping[str, str]], required: Sequence[str]
) -> DataFrame:
    """Parse each file's ``content`` into rows with a 1-based ``line_no``, keeping other columns.

    ``layouts`` maps each value of the ``target`` column to its expected column names and types.
    Missing columns and NaN become null. Every file also yields a line 0, whose ``found`` lists the
    expected columns present. If a file is corrupt, lacks a ``required`` column or has a type
    mismatch in an expected column, ``found`` is null and the file yields no data rows.
    """
    pickle_module_by_value(__name__)
    column_types = {
        name: dtype for layout in layouts.values() for name, dtype in layout.items()
    }
    metadata_schema = files.drop("content").schema.toNullable()
    data_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    readers = {
        target: partial(_read, layout, required) for target, layout in layouts.items()
    }
    return files.hint("rebalance", *metadata_schema.names).mapInArrow(
        partial(_parse_batches, readers, column_types),
        f"{metadata_schema.toDDL()}, line_no bigint, found array<string>, {data_ddl}",
    )


def _parse_batches(
    readers: Mapping[str, Callable], wanted: Mapping[str, str], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        tables = []
        buffered_rows = 0
        for file_index, (target, content) in enumerate(
            zip(batch["target"], batch["content"])
        ):
            columns, row_count = readers[target.as_py()](content.as_py() or b"")
            found_columns = [None if columns is None else list(columns)] + [
                None
            ] * row_count
            parsed = (
                pa.table(metadata.take(pa.repeat(file_index, row_count + 1)))
                .append_column("line_no", pa.array(range(row_count + 1), pa.int64()))
                .append_column("found", pa.array(found_columns, pa.list_(pa.string())))
            )
            for name, dtype in wanted.items():
                values = (columns or {}).get(
                    name, pa.nulls(row_count, _ARROW_TYPES[dtype])
                )
                parsed = parsed.append_column(
                    name, pa.concat_arrays([pa.nulls(1, values.type), values])
                )
            tables.append(parsed)
            buffered_rows += row_count + 1
            if buffered_rows >= _ROWS_PER_BATCH or file_index == len(batch) - 1:
                yield from pa.concat_tables(tables).combine_chunks().to_batches(
                    _ROWS_PER_BATCH
                )
                tables, buffered_rows = [], 0


def _read(
    layout: Mapping[str, str], required: Sequence[str], content: bytes
) -> tuple[dict[str, pa.Array] | None, int]:
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        names = [name for name in layout if name in file.schema_arrow.names]
        if not set(required) <= set(names):
            return None, 0
        table = file.read(names, use_threads=False)
        return {
            name: _cast_array(table[name].combine_chunks(), layout[name])
            for name in names
        }, len(table)
    except (pa.ArrowException, KeyError, OSError, TypeError, ValueError):
        return None, 0


def _cast_array(values: pa.Array, dtype: str) -> pa.Array:
    """Cast an array to ``dtype``, allowing integer widening and naive timestamps as dates."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    is_timestamp_ntz = pa.types.is_timestamp(values.type) and values.type.tz is None
    is_compatible = {
        "string": values.type in (pa.string(), pa.large_string(), pa.string_view()),
        "bigint": pa.types.is_integer(values.type),
        "double": values.type == pa.float64(),
        "date": pa.types.is_date(values.type) or is_timestamp_ntz,
        "timestamp_ntz": is_timestamp_ntz,
    }
    if not is_compatible[dtype]:
        raise TypeError(f"{values.type} is no {dtype}")
    values = values.cast(_ARROW_TYPES[dtype], safe=not is_timestamp_ntz)
    return pc.if_else(pc.is_nan(values), None, values) if dtype == "double" else values
