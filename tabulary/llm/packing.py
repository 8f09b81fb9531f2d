"""Best-fit packing of documents into training sequences, with duplicate and source constraints.

Pieces are assigned to fixed-size pools in hash order, so each pool reflects the corpus's length and
source distribution, and no source or duplicate cluster can skew pool sizes.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tabulary.llm.batches import Batches, long_lists, map_batches, mix64
from tabulary.llm.corpus import doc_id, source_or_null, text_bytes
from tabulary.llm.near_dedup import SHINGLE_WORDS, shingle_hashes
from tabulary.llm.offsets import offsets
from tabulary.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tabulary.runtime import materialize

CAPACITY = 2048
POOL_PIECES = 4096

# Long texts that share 75% of their shingles match on some LSH band with at least 99% probability.
BANDS, BAND_HASHES = 12, 3

_MINHASH_BIN_STARTS = np.arange(BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(
    2**64 // (BANDS * BAND_HASHES)
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    max_per_source: int | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Count each document's tokens, including one EOS token, and ``pack`` the documents.

    The same pass computes ``band_keys``, which separate exact and near duplicates without a join.
    Alternatively, ``cluster`` can name a cluster id column, such as the one from ``with_cluster``.
    A null or empty text takes one token. If there is no ``source`` column, all sources are null.
    """
    cluster_cols = [col(cluster).alias("cluster")] if cluster else []
    texts = docs.select(doc_id(), source_or_null(docs), *cluster_cols, text_bytes())

    def prepare_items(batches: Batches) -> Batches:
        for batch in batches:
            counts = [
                len(ids) // TOKEN_ID_DTYPE.itemsize + 1
                for ids in encoder.encode(batch["data"])
            ]
            batch = batch.append_column("n_tokens", pa.array(counts, pa.int64()))
            if not cluster:
                keys = band_keys(batch["data"].to_pylist())
                batch = batch.append_column("cluster", long_lists(keys))
            yield batch.drop_columns("data")

    added_ddl = "n_tokens long" if cluster else "n_tokens long, cluster array<long>"
    items = map_batches(
        texts, prepare_items, f"{texts.drop('data').schema.toDDL()}, {added_ddl}"
    )
    return pack(items, capacity, max_per_source)


def band_keys(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's cluster keys, one per LSH band of a MinHash sketch of its word shingles.

    Uses one-permutation hashing: the sketch takes the first hash at or after each bin boundary.
    Identical texts share all keys, as do texts with no words.
    """
    sketches = np.zeros((len(texts), len(_MINHASH_BIN_STARTS)), np.uint64)
    for sketch, data in zip(sketches, texts):
        if len(hashes := shingle_hashes(data, SHINGLE_WORDS)):
            hashes.take(
                hashes.searchsorted(_MINHASH_BIN_STARTS), mode="wrap", out=sketch
            )
    keys = np.arange(BANDS, dtype=np.uint64)
    for offset in range(BAND_HASHES):
        keys = mix64(keys) + sketches[:, offset::BAND_HASHES]
    return keys


def pack(
    items: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack items (``doc_id``, ``source``, ``cluster``, ``n_tokens``) into bins of ``capacity``.

    Returns one row per piece: ``doc_id``, ``source``, ``token_start`` within the document,
    ``n_tokens``, ``bin_id``, ``bin_offset`` and the bin's utilization ``bin_fill``. Only items
    longer than a bin are split, into full-bin pieces and a remainder.

    A bin holds at most one piece per cluster; ``cluster`` may be a scalar or an array. It also
    holds at most ``max_per_source`` pieces per source. The default is one, raised only for sources
    so large that bins would otherwise be underfilled. A null source or cluster is unconstrained.
    Duplicate rows are each packed, ties are broken in hash order, and items with no tokens
    produce no pieces.
    """
    is_array = dict(items.dtypes)["cluster"].startswith("array")
    clusters = array_compact("cluster" if is_array else array("cluster"))
    token_starts = sequence(lit(0), col("n_tokens").cast("bigint") - 1, lit(capacity))
    pieces = (
        items.filter("n_tokens > 0")
        .select(
            doc_id(),
            col("source").cast("string"),
            coalesce(clusters, array()).alias("cluster"),
            "n_tokens",
            explode(token_starts).alias("token_start"),
        )
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("token_start"), lit(capacity))
        )
        .withColumn("lot", xxhash64("*"))
        .withColumns({"serial": monotonically_increasing_id(), "one": lit(1)})
    )
    numbered = offsets(materialize(pieces), ["lot", "serial"], "one")
    pooled = numbered.withColumn("pool", expr(f"`offset` DIV {pool_pieces}"))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = _sort_by_difficulty(_drop_singleton_clusters(pool), capacity)
        sizes = pool["n_tokens"].to_pylist()
        sources = pool["source"].to_pylist()
        limits = source_limits(sizes, sources, capacity)
        if max_per_source:
            limits = dict.fromkeys(limits, max_per_source)
        bins, bin_offsets = zip(
            *best_fit(sizes, sources, pool["cluster"].to_pylist(), capacity, limits)
        )
        first_bin = pool["pool"][0].as_py() * pool_pieces
        return (
            pool.select(["doc_id", "source", "token_start", "n_tokens"])
            .append_column(
                "bin_id", pa.array([first_bin + n for n in bins], pa.int64())
            )
            .append_column("bin_offset", pa.array(bin_offsets, pa.int64()))
            .append_column(
                "bin_fill", pa.array(np.bincount(bins, sizes).take(bins) / capacity)
            )
        )

    return pooled.groupBy("pool").applyInArrow(
        pack_pool,
        "doc_id long, source string, token_start long, n_tokens long, bin_id long, bin_offset long,"
        " bin_fill double",
    )


def source_limits(sizes: Sequence[int], sources: Sequence, capacity: int) -> dict:
    """Return the maximum number of pieces per bin for each source.

    A source's pieces are spread over the bins filled by all other sources, so a sole source is
    effectively unlimited. Full-bin pieces never share a bin and are not counted.
    """
    pieces, tokens = Counter(), Counter()
    for size, source in zip(sizes, sources):
        pieces[source] += size < capacity
        tokens[source] += size % capacity
    total = tokens.total()
    return {
        s: max(ceil(n * capacity / max(total - tokens[s], 1)), 1)
        for s, n in pieces.items()
    }


def best_fit(
    sizes: Sequence[int],
    sources: Sequence,
    clusters: Sequence[Collection],
    capacity: int,
    limits: Mapping,
) -> list[tuple[int, int]]:
    """Assign each piece in order to the tightest eligible bin and return (bin, offset) pairs.

    Open bins are sorted by remaining capacity. Each has a bitmap of the sources that have reached
    their limit and another of the clusters it holds. The search starts at the first bin with
    enough space and skips bins that conflict on either bitmap.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    piece_counts: dict[tuple[int, int], int] = {}
    placements, num_bins = [], 0
    source_masks = _to_bitmaps(
        [[] if source is None else [source] for source in sources]
    )
    for size, source, source_mask, cluster_mask in zip(
        sizes, sources, source_masks, _to_bitmaps(clusters)
    ):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, full_sources, bin_clusters = open_bins[i]
            if not (full_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            full_sources = 0
            bin_clusters = 0
            num_bins += 1
        placements.append((bin_id, capacity - remaining))
        piece_counts[bin_id, source_mask] = (
            piece_counts.get((bin_id, source_mask), 0) + 1
        )
        if piece_counts[bin_id, source_mask] >= limits[source]:
            full_sources |= source_mask
        if remaining > size:
            insort(
                open_bins,
                (remaining - size, bin_id, full_sources, bin_clusters | cluster_mask),
            )
    return placements


def _drop_singleton_clusters(pool: pa.Table) -> pa.Table:
    """Drop cluster keys that occur only once in the pool, which is nearly all of them."""
    cluster_lists = pool["cluster"].combine_chunks()
    codes = cluster_lists.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    bounds = np.r_[0, is_shared.cumsum()][
        np.r_[0, cluster_lists.value_lengths().to_numpy().cumsum()]
    ]
    shared_clusters = pa.ListArray.from_arrays(
        bounds.astype(np.int32), codes[is_shared]
    )
    return pool.drop_columns("cluster").append_column("cluster", shared_clusters)


def _sort_by_difficulty(pool: pa.Table, capacity: int) -> pa.Table:
    """Sort pieces by fraction of a bin used plus fraction of the pool in conflict, descending.

    Sorted by length alone, a large source's short pieces would come last and need a bin each.
    """
    difficulty = pool["n_tokens"].to_numpy() / capacity
    for groups in (list(zip(pool["source"].to_pylist())), pool["cluster"].to_pylist()):
        counts = Counter(
            value for group in groups for value in group if value is not None
        )
        difficulty += [
            max((counts[value] for value in group), default=0) / len(pool)
            for group in groups
        ]
    return pool.take(np.lexsort((pool["offset"].to_numpy(), -difficulty)))


def _to_bitmaps(groups: Sequence[Collection]) -> list[int]:
    """Encode each group of values as a bitmap, with one bit per distinct value."""
    bit_index = {
        value: n for n, value in enumerate(dict.fromkeys(chain.from_iterable(groups)))
    }
    return [sum({1 << bit_index[value] for value in group}) for group in groups]
