"""Data-parallel training of the text CNN on a corpus of any size, using parameter averaging.

Texts are split into shards (the ``lot`` column) that each fit in a task. In each epoch, every shard
starts from the same weights and trains on all its texts, then Spark averages the updates. The
driver holds only the model. Shards are assigned by key, so the result is independent of the cluster
and the file layout.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64

from tabulary.llm.batches import Batches, Shared, map_batches
from tabulary.llm.corpus import stored
from tabulary.llm.terms import split_terms
from tabulary.llm.text_cnn import (
    BUCKET_BITS,
    DIMENSIONS,
    Network,
    Texts,
    train_rmsprop,
    warm_start,
)

EPOCHS = 4

# Small datasets get extra passes until training reaches this many steps.
MIN_STEPS = 600

# If a label is too rare to give each shard this many texts, its texts are replicated across shards.
MIN_SHARD_TEXTS = 128

# Fixed-point scale for weight updates. Integer sums do not depend on summation order.
_PARTS = 1 << 16

# Updates are shuffled as one record per shard and block of this many weight table rows. A shard
# updates more rows in a larger corpus, but the number of blocks stays constant.
BLOCK_ROWS = 1 << 12
_BLOCK_SCHEMA = "block long, offsets array<int>, changes array<int>"


def assign_shards(
    examples: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return the examples with their shard id in ``lot``, and the number of shards.

    The shard count keeps the average shard within both limits, before rare labels are replicated.
    """
    label_stats = (
        examples.groupBy("label").agg(count("*"), F.sum("size")).sort("label").collect()
    )
    _, counts, sizes = np.array(label_stats).T
    n_shards = int(max(-(-counts.sum() // max_documents), -(-sizes.sum() // max_bytes)))
    label_splits = np.maximum(counts // MIN_SHARD_TEXTS, -(-sizes // max_bytes))
    label_splits = np.maximum(label_splits, -(-counts // max_documents)).clip(
        1, n_shards
    )
    stride = lit(label_splits.tolist())[col("label")]
    first = pmod(xxhash64("key"), stride).cast("int")
    return (
        examples.withColumn("lot", explode(sequence(first, lit(n_shards - 1), stride))),
        n_shards,
    )


def train(examples: DataFrame, max_documents: int, max_bytes: int) -> Network:
    """Train a network on all ``examples``, which must be materialized and contain both labels.

    Each row has a hashed ``key``, a ``label`` of 0 or 1, text bytes in ``data`` and their ``size``.
    """
    weights = warm_start(
        tally(examples, (2, 1 << BUCKET_BITS), _add_doc_frequencies)
    ).table()
    sharded, n_shards = assign_shards(examples, max_documents, max_bytes)
    shards = (
        sharded.select("lot", "key", "label", "data")
        .repartitionById(n_shards, "lot")
        .groupBy("lot")
    )
    for epoch in range(EPOCHS):
        copy_weights = share(examples.sparkSession, weights)
        train_fn = partial(
            _train_shard, copy_weights, epoch, MIN_STEPS // (EPOCHS * n_shards)
        )
        blocks = shards.applyInArrow(lambda lot: train_fn(lot), _BLOCK_SCHEMA).groupBy(
            "block"
        )
        averaged = stored(
            blocks.applyInArrow(
                _average_updates, "rows array<long>, means array<float>"
            )
        )
        for batch in averaged.toArrow().to_batches():
            rows, means = (column.flatten().to_numpy() for column in batch.columns)
            weights[rows] += means.reshape(-1, DIMENSIONS)
    return Network.of(weights)


def tally(
    examples: DataFrame,
    shape: tuple[int, int],
    add: Callable[[np.ndarray, Texts, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum counts over all examples. ``add`` accumulates each batch into a task-local array."""

    def count_partition(batches: Batches) -> Batches:
        local_counts = np.zeros(shape, np.int64)
        for batch in batches:
            add(local_counts, extract_texts(batch), batch)
        cells = np.flatnonzero(local_counts)
        yield pa.record_batch({"cell": cells, "count": local_counts.take(cells)})

    sums = (
        map_batches(examples, count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    counts = np.zeros(shape, np.int64)
    counts.put(*(column.to_numpy() for column in sums.toArrow().columns))
    return counts


def extract_texts(rows: pa.RecordBatch | pa.Table) -> Texts:
    """Tokenize the ``data`` column into ``Texts``."""
    return Texts.of(split_terms(rows["data"].to_pylist()))


def share(spark: SparkSession, table: np.ndarray) -> Callable[[], np.ndarray]:
    """Broadcast a table's nonzero rows and return a function that builds a dense local copy."""
    rows = np.flatnonzero(table.any(axis=1))
    shape = table.shape
    dtype = table.dtype
    broadcast = Shared(spark, (rows.astype(np.int32), table[rows]))

    def copy_table() -> np.ndarray:
        dense, (indices, values) = np.zeros(shape, dtype), broadcast.value
        dense[indices] = values
        return dense

    return copy_table


def _add_doc_frequencies(
    holders: np.ndarray, texts: Texts, batch: pa.RecordBatch
) -> None:
    for words, label in zip(texts.each(), batch["label"].to_numpy()):
        holders[label, texts.buckets[:, words]] += 1


def _train_shard(
    start: Callable[[], np.ndarray], epoch: int, steps: int, lot: pa.Table
) -> pa.Table:
    """Train one epoch on a shard and return the updated rows' offsets and deltas, by block."""
    weights, lot = start(), lot.sort_by("key")
    rng = np.random.default_rng([epoch, lot["lot"][0].as_py()])
    progress = epoch / EPOCHS, (epoch + 1) / EPOCHS
    train_rmsprop(
        Network.of(weights),
        extract_texts(lot),
        lot["label"].to_numpy(),
        steps,
        progress,
        rng,
    )
    weights -= start()
    rows = np.flatnonzero(weights.any(axis=1))
    blocks, block_starts = np.unique(rows // BLOCK_ROWS, return_index=True)
    bounds = np.r_[block_starts, len(rows)]
    deltas = np.rint(weights[rows] * _PARTS).ravel()
    return pa.table(
        {
            "block": blocks,
            "offsets": pa.ListArray.from_arrays(
                bounds, pa.array(rows % BLOCK_ROWS, pa.int32())
            ),
            "changes": pa.ListArray.from_arrays(
                bounds * DIMENSIONS, pa.array(deltas, pa.int32())
            ),
        }
    )


def _average_updates(batches: Batches) -> Batches:
    """Average the deltas of each updated row in a block over the shards that updated it.

    Only running totals are kept, so memory use is independent of the number of shards.
    """
    sums = np.zeros((BLOCK_ROWS, DIMENSIONS), np.int64)
    counts = np.zeros(BLOCK_ROWS, np.int64)
    for batch in batches:
        first_row = batch["block"][0].as_py() * BLOCK_ROWS
        offsets, deltas = (
            batch[name].flatten().to_numpy() for name in ("offsets", "changes")
        )
        np.add.at(sums, offsets, deltas.reshape(-1, DIMENSIONS).astype(np.int64))
        counts += np.bincount(offsets, minlength=BLOCK_ROWS)
    updated = np.flatnonzero(counts)
    means = (sums[updated] / counts[updated, None] / _PARTS).astype(np.float32)
    yield pa.record_batch({"rows": [first_row + updated], "means": [means.ravel()]})
