"""Utilities for running Python over size-bounded Arrow batches, plus shared byte helpers."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, limiting batches to ``BATCH_BYTES`` unless the session sets a limit.

    Spark's default suits narrow rows, but text expands tenfold once it is split into words.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(process_partition, schema)


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and memory their allocators retain counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class Shared:
    """A broadcast variable with a per-worker cache of derived objects, reused across tasks.

    Spark evicts both the data and the cache as soon as the worker runs a task from another job.
    """

    def __init__(self, spark: SparkSession, data: Any):
        self._broadcast = spark.sparkContext.broadcast((data, {}))

    @property
    def value(self) -> Any:
        """The broadcast data."""
        return self._broadcast.value[0]

    def built(self, factory: Callable[[Any], Any]) -> Any:
        """Return ``factory(data)``, computed on first use and cached on this worker."""
        data, cache = self._broadcast.value
        if factory.__qualname__ not in cache:
            cache[factory.__qualname__] = factory(data)
        return cache[factory.__qualname__]


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded batches. Only the first field, a byte string, may be large."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[0]) + 16 * len(row)
        if size >= BATCH_BYTES:
            yield build_batch(buffer)
            buffer, size = [], 0
    if buffer:
        yield build_batch(buffer)


def long_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an ``array<long>`` column from arrays of signed or unsigned 64-bit integers."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(arrays), np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def common_prefix_length(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the length of the common prefix, assuming the first ``start`` bytes match."""
    end = min(len(a), len(b))
    a, b = a[start:end], b[start:end]
    if a == b:
        return end
    return end - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8
