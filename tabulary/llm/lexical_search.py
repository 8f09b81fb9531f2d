"""Rank documents for many queries using integer BM25 and pipelined term partitioning.

Each term is assigned to one stage. Queries (items) pass through the stages in batches (bundles).
Each query has a sparse accumulator of the documents matched so far and their partial scores. A
stage cogroups the query batches with the postings of its terms and adds their score contributions
(Moffat, Webber, Zobel and Baeza-Yates, 2007). There is no pruning, so the ranking is exact.

Rare terms are processed first, so accumulators are small when shuffled and only grow large in the
last stage, which emits just its top documents. Postings and accumulators use the same document
shards, so group sizes stay bounded even for a term that occurs in every document.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabulary.llm.batches import Batches, Shared, map_batches
from tabulary.llm.corpus import doc_id, stored, text_bytes, text_or_empty
from tabulary.llm.terms import split_terms, extract_terms
from tabulary.operators.numbering import top_n_per_key
from tabulary.runtime import materialize

TOP_K = 20

# BM25's saturation k1 in tenths, and its length normalisation b in percent.
K1_TENTHS = 12
B_PERCENT = 25

# Relative document frequency thresholds. A term's stage is the number of thresholds it exceeds.
STAGE_SHARES = (1 / 64, 1 / 16)

# Limits on cogroup size. A shard is flushed once it reaches this many documents or postings.
SHARD_DOCUMENTS = 8192
SHARD_POSTINGS = 1 << 20
QUERY_BATCH_SIZE = 256

# Size of the bitmap filter that excludes most non-query terms from the index.
FILTER_BITS = 1 << 23

_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.binary(),
        "places": pa.binary(),
        "counts": pa.binary(),
        "holders": pa.int64(),
        "occurrences": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_INDEX_SCHEMA = (
    "shard long, term binary, places binary, counts binary, holders long, occurrences long,"
    " doc_ids array<long>"
)
_ITEM_KEY = ["item_id", "wording"]
_GROUP_KEY = ["shard", "bundle"]


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP_K,
    docs_per_shard: int = SHARD_DOCUMENTS,
    query_batch_size: int = QUERY_BATCH_SIZE,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each query (``item_id``, ``text``).

    Output columns are ``item_id``, one-based ``rank``, ``doc_id`` and ``score``. Ties are broken by
    ascending id, nulls last. Terms are weighted by their frequency in the query. Null texts and
    texts without terms never match and are excluded from the corpus statistics. Duplicate rows in
    ``docs`` count as separate documents. Duplicate rows in ``queries`` are deduplicated, and
    different texts with the same id are ranked separately.
    """
    query_terms = stored(_count_query_terms(queries))
    index = materialize(_index(docs, _build_term_filter(query_terms), docs_per_shard))
    shards, postings = index.filter("term IS NULL"), index.filter("term IS NOT NULL")
    corpus = tuple(
        n or 0 for n in shards.agg(F.sum("holders"), F.sum("occurrences")).first()
    )
    n_batches = max(-(-queries.count() // query_batch_size), 1)
    staged_terms = stored(
        query_terms.join(_assign_term_stages(postings, corpus[0]), "term")
        .withColumn("weight", col("weight") * col("repeats"))
        .withColumn("bundle", pmod(F.hash(*_ITEM_KEY), n_batches))
    )
    shards = shards.withColumn("bundle", explode(sequence(lit(0), lit(n_batches - 1))))
    query_routes = staged_terms.groupBy("bundle", *_ITEM_KEY).agg(
        collect_list(struct("stage", "term", "weight")).alias("route")
    )
    query_state = query_routes.join(shards.select(_GROUP_KEY), "bundle")
    query_state = query_state.withColumns({"met": lit(b""), "sums": lit(b"")})

    for stage in range(len(STAGE_SHARES) + 1):
        terms = (
            staged_terms.filter(col("stage") == stage)
            .select("term", "bundle")
            .distinct()
        )
        lists = postings.join(terms, "term").unionByName(shards)
        # Both sides share lineage, so rename the keys on one side to avoid ambiguous columns.
        lists = lists.withColumnsRenamed({key: f"for_{key}" for key in _GROUP_KEY})
        groups = query_state.groupBy(_GROUP_KEY).cogroup(
            lists.groupBy([f"for_{key}" for key in _GROUP_KEY])
        )
        if stage < len(STAGE_SHARES):
            query_state = groups.applyInArrow(
                partial(_score_stage, stage, corpus), query_state.schema
            )
    candidates = groups.applyInArrow(
        partial(_select_top_k, stage, corpus, top),
        "item_id long, wording long, doc_id long, score long",
    )
    ranked = top_n_per_key(
        candidates, _ITEM_KEY, [desc("score"), asc_nulls_last("doc_id")], top
    )
    return ranked.selectExpr("item_id", "place AS rank", "doc_id", "score")


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Return each query's distinct terms, with their frequency in ``repeats``."""
    distinct_queries = queries.select(
        col("item_id").cast("bigint"), text_or_empty()
    ).distinct()
    term = explode(extract_terms(col("text")).cast("array<binary>")).alias("term")
    exploded = distinct_queries.select(
        "item_id", xxhash64("text").alias("wording"), term
    )
    return exploded.groupBy(*_ITEM_KEY, "term").agg(count("*").alias("repeats"))


def _build_term_filter(query_terms: DataFrame) -> Shared:
    """Broadcast a fixed-size bitmap with a bit set for the CRC32 of each query term."""
    bitmap_words = (
        query_terms.selectExpr(f"crc32(term) % {FILTER_BITS} AS bit")
        .groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    for word_index, bits in bitmap_words.collect():
        bitmap[word_index] = bits
    return Shared(query_terms.sparkSession, bitmap)


def _assign_term_stages(postings: DataFrame, n_docs: int) -> DataFrame:
    """Return the IDF ``weight`` and pipeline ``stage`` of each term with a positive weight."""
    doc_freq = F.sum("holders")
    weight = floor(1000 * ln(lit(2 * n_docs + 2) / (2 * doc_freq + 1)))
    stage = sum(
        (doc_freq > threshold * n_docs).cast("int") for threshold in STAGE_SHARES
    )
    terms = postings.groupBy("term").agg(weight.alias("weight"), stage.alias("stage"))
    return terms.filter("weight > 0")


def _index(docs: DataFrame, term_filter: Shared, docs_per_shard: int) -> DataFrame:
    """Build an inverted index: per shard, a postings row per term and a null-term metadata row."""

    def index_partition(batches: Batches) -> Batches:
        shard = _ShardIndexer(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, len(batch), docs_per_shard):
                shard.add(batch.slice(start, docs_per_shard), term_filter.value)
                if (
                    len(shard.doc_ids) >= docs_per_shard
                    or shard.postings >= SHARD_POSTINGS
                ):
                    yield shard.rows()
                    shard = _ShardIndexer(shard.number + 1)
        if shard.doc_ids:
            yield shard.rows()

    return map_batches(
        docs.select(doc_id(), text_bytes()), index_partition, _INDEX_SCHEMA
    )


class _ShardIndexer:
    """Builds one shard's inverted index. A posting is a local document index and term frequency."""

    def __init__(self, number: int):
        self.number, self.postings = number, 0
        self.doc_ids: list[int | None] = []
        self._terms: dict[bytes, int] = {}
        self._lengths: list[np.ndarray] = []
        self._triples: list[np.ndarray] = []

    def add(self, batch: pa.RecordBatch, bitmap: np.ndarray) -> None:
        terms = split_terms(batch["data"].to_pylist())
        bits = np.fromiter(map(zlib.crc32, terms.spellings), np.int64) % FILTER_BITS
        term_ids = np.full(len(bits), -1)
        for i in np.flatnonzero(bitmap[bits >> 6] >> (bits & 63) & 1).tolist():
            term_ids[i] = self._terms.setdefault(terms.spellings[i], len(self._terms))
        pairs = term_ids[terms.numbers] * len(batch) + terms.owners()
        pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        term_id, doc_idx = np.divmod(pairs, len(batch))
        self._triples.append(
            np.array([term_id, doc_idx + len(self.doc_ids), counts], np.int32)
        )
        self._lengths.append(terms.counts.astype(np.int32))
        self.doc_ids += batch["doc_id"].to_pylist()
        self.postings += len(pairs)

    def rows(self) -> pa.RecordBatch:
        triples = np.hstack(self._triples)
        lengths = np.concatenate(self._lengths)
        term_ids, doc_idx, counts = triples[:, np.argsort(triples[0], kind="stable")]
        bounds = np.searchsorted(term_ids, np.arange(len(self._terms) + 1)).tolist()
        rows = [
            (
                self.number,
                term,
                doc_idx[a:b].tobytes(),
                counts[a:b].tobytes(),
                b - a,
                None,
                None,
            )
            for term, a, b in zip(self._terms, bounds, bounds[1:])
        ]
        totals = np.count_nonzero(lengths), lengths.sum(dtype=np.int64)
        rows.append((self.number, None, None, lengths.tobytes(), *totals, self.doc_ids))
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_INDEX_ARROW_SCHEMA
        )


def _accumulate_scores(
    stage: int, corpus: tuple[int, int], bundle: pa.Table, lists: pa.Table
) -> Iterator[np.ndarray]:
    """Yield each query's document scores for the shard after adding this stage's terms."""
    n_docs, total_length = corpus
    terms, indices, counts = (
        lists[name].to_pylist() for name in ("term", "places", "counts")
    )
    lengths = np.frombuffer(counts[terms.index(None)], np.int32).astype(np.int64)
    norms = 100 - B_PERCENT + B_PERCENT * lengths * n_docs // max(total_length, 1)
    postings = {}
    for term, doc_idx, tf in zip(terms, indices, counts):
        if term is not None:
            doc_idx, tf = (
                np.frombuffer(data, np.int32).astype(int) for data in (doc_idx, tf)
            )
            postings[term] = doc_idx, 10**9 * tf // (
                1000 * tf + K1_TENTHS * norms[doc_idx]
            )
    for route, hits, sums in zip(
        *(bundle[name].to_pylist() for name in ("route", "met", "sums"))
    ):
        scores = np.zeros(len(lengths), np.int64)
        scores[np.frombuffer(hits, np.int32)] = np.frombuffer(sums, np.int64)
        for query_term in route:
            if query_term["stage"] == stage and query_term["term"] in postings:
                doc_idx, saturated_tf = postings[query_term["term"]]
                scores[doc_idx] += query_term["weight"] * saturated_tf
        yield scores


def _score_stage(
    stage: int, corpus: tuple[int, int], bundle: pa.Table, lists: pa.Table
) -> pa.Table:
    """Score one stage and return the query batch with updated accumulators."""
    hits, sums = [], []
    for scores in _accumulate_scores(stage, corpus, bundle, lists):
        doc_idx = np.flatnonzero(scores)
        hits.append(doc_idx.astype(np.int32).tobytes())
        sums.append(scores[doc_idx].tobytes())
    return (
        bundle.drop_columns(["met", "sums"])
        .append_column("met", pa.array(hits, pa.binary()))
        .append_column("sums", pa.array(sums, pa.binary()))
    )


def _select_top_k(
    stage: int, corpus: tuple[int, int], top: int, bundle: pa.Table, lists: pa.Table
) -> pa.Table:
    """Score the last stage and return each query's ``top`` documents in the shard."""
    doc_ids = lists["doc_ids"].drop_null()[0].values
    id_order = pc.sort_indices(doc_ids).to_numpy()
    results = []
    for query_idx, scores in enumerate(
        _accumulate_scores(stage, corpus, bundle, lists)
    ):
        threshold = np.partition(scores, -top)[-top] if len(scores) > top else 0
        candidates = id_order[scores[id_order] >= max(threshold, 1)]
        top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:top]]
        results += [
            (query_idx, doc_idx, scores[doc_idx]) for doc_idx in top_indices.tolist()
        ]
    query_indices, doc_indices, final_scores = (
        np.array(results, np.int64).reshape(-1, 3).T
    )
    return (
        bundle.select(_ITEM_KEY)
        .take(query_indices)
        .append_column("doc_id", doc_ids.take(doc_indices))
        .append_column("score", pa.array(final_scores))
    )
