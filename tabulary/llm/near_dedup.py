"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size yields
a single shingle containing all its words. Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, struct, xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tabulary.llm.batches import Batches, long_lists, map_batches, mix64
from tabulary.llm.corpus import (
    join_on_doc_key,
    broadcast_if_small,
    doc_id,
    doc_join_key,
    stored,
    text_bytes,
    text_or_empty,
)
from tabulary.llm.set_join import similar_components, similar_pairs
from tabulary.operators.joins import join_skewed, salts_used, with_group_totals

SHINGLE_WORDS = 5
PERCENT = 75


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    Two documents are connected when their Jaccard similarity is at least ``threshold_pct`` percent.
    ``component_id`` is the smallest id in the connected component (null only if all its ids are),
    and ``leader`` is the corresponding ``doc`` key. A text that is null or has no words has no
    shingles and matches nothing. Duplicate rows each count towards ``component_size``.
    """
    doc_digests, distinct_sets, candidates = _build_shingle_sets(
        docs, shingle_words, threshold_pct
    )
    roots = similar_components(candidates, threshold_pct, boundary)
    clusters = with_group_totals(
        distinct_sets.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        ["root"],
        ["node"],
        F.min("first").alias("leader"),
        F.sum("copies").alias("members"),
    )
    clusters = clusters.selectExpr(
        "high", "low", "leader", "members", "doc_salts AS salts_used"
    )
    return join_skewed(
        doc_digests, clusters, ["high", "low"], ["doc"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, leader.doc_id, doc_id) AS component_id",
        "coalesce(members, 1L) AS component_size",
        "doc",
        "coalesce(leader.doc, doc) AS leader",
    )


def near_duplicate_links(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold_pct: int = PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest document id. The edge list has ``set_a`` and ``set_b``; the
    mapping has ``doc_id`` and ``set_id`` for each row with shingles. The edge count is quadratic
    in cluster size, so prefer ``near_duplicates`` when only the clusters are needed.
    """
    doc_digests, distinct_sets, candidates = _build_shingle_sets(
        docs, shingle_words, threshold_pct
    )
    edges = similar_pairs(candidates, threshold_pct)
    for side in "ab":
        edges = edges.join(
            distinct_sets.selectExpr(f"node AS {side}", f"first.doc_id AS set_{side}"),
            side,
        )
    set_ids = distinct_sets.selectExpr(
        "high", "low", "first.doc_id AS set_id", "doc_salts AS salts_used"
    )
    members = join_skewed(doc_digests, set_ids, ["high", "low"], ["doc"])
    return edges.select("set_a", "set_b"), members.select("doc_id", "set_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold_pct: int = PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties arbitrarily."""
    clusters = near_duplicates(docs, shingle_words, threshold_pct)
    doc_counts = clusters.groupBy(
        "doc", (col("doc") == col("leader")).alias("leads")
    ).count()
    duplicates = stored(doc_counts.filter("NOT leads OR count > 1"))
    unique_leaders = join_on_doc_key(docs, broadcast_if_small(duplicates), "left_anti")
    repeated_leaders = join_on_doc_key(
        docs, broadcast_if_small(duplicates.filter("leads")), "left_semi"
    )
    return unique_leaders.union(repeated_leaders.dropDuplicates(["doc"])).select(
        "row.*"
    )


def with_cluster(docs: DataFrame) -> DataFrame:
    """Add a ``cluster`` column that identifies each group of near duplicates.

    The value is a hash of the group's leader, since ids may be null or duplicated. Unmatched rows
    use the hash of their text, so identical texts with no words also share a cluster.
    """
    matched = near_duplicates(docs).filter("component_size > 1")
    leaders = stored(matched.select("doc", "leader.key").distinct())
    hashed = docs.withColumn("cluster", xxhash64(text_or_empty()))
    row = col("row").withField("cluster", coalesce("key", "row.cluster"))
    return (
        join_on_doc_key(hashed, broadcast_if_small(leaders))
        .select(row.alias("row"))
        .select("row.*")
    )


def shingle_hashes(data: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles."""
    words = data.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_pct: int
) -> tuple[DataFrame, ...]:
    """Return per-row shingle set digests, the distinct sets, and the candidate sets' elements."""
    texts = docs.select(doc_id(), doc_join_key(), text_bytes())
    doc_digests = stored(_shingle_rows(texts, shingle_words, share=0).drop("elements"))
    distinct_sets = stored(
        doc_digests.filter("size > 0")
        .groupBy("high", "low", "size")
        .agg(
            F.min(struct("doc", "doc_id")).alias("first"),
            count("*").alias("copies"),
            salts_used(["doc"]).alias("doc_salts"),
        ),
        serial="node",
    )
    candidates = broadcast_if_small(
        stored(
            _filter_candidate_sets(distinct_sets, texts, shingle_words, threshold_pct)
        )
    )
    sets = _shingle_rows(
        texts.join(candidates, "doc").select("node", "data"), shingle_words, share=1
    )
    return (
        doc_digests,
        distinct_sets,
        stored(sets.drop("high", "low").dropDuplicates(["node"])),
    )


def _shingle_rows(df: DataFrame, shingle_words: int, share: float) -> DataFrame:
    """Replace ``data`` with its shingle set's ``size``, digest (``high``, ``low``) and ``elements``.

    ``elements`` includes only the hashes in the lowest ``share`` of the hash range.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = [
                shingle_hashes(data, shingle_words)
                for data in batch["data"].to_pylist()
            ]
            digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
            sampled = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            yield (
                batch.drop_columns("data")
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column("high", pa.array(digests[::2]))
                .append_column("low", pa.array(digests[1::2]))
                .append_column("elements", long_lists(sampled))
            )

    passthrough_ddl = df.drop("data").schema.toDDL()
    return map_batches(
        df,
        shingle_batches,
        f"{passthrough_ddl}, size long, high long, low long, elements array<long>",
    )


def _filter_candidate_sets(
    distinct_sets: DataFrame, texts: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Prune sets that cannot reach the threshold and return the ``doc`` and ``node`` of the rest.

    A set cannot match if more than ``100 - threshold_pct`` percent of its shingles are unique to it.
    Counting those in a slightly larger slice of the hash range, across all documents, prunes most
    sets with a third of the shuffle. The count is a lower bound, so there are no false negatives.
    """
    share = 1.4 * (100 - threshold_pct) / 100
    sampled = _shingle_rows(texts.select("doc_id", "data"), shingle_words, share)
    unique_counts = (
        sampled.select("high", explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.min("high").alias("high"), F.max("high").alias("other"))
        .filter("high = other")
        .groupBy("high")
        .agg(count("*").alias("own"))
    )
    # Counts are keyed by the high half of the digest, so sets that collide on it cannot be pruned.
    sets_per_key = count("*").over(Window.partitionBy("high"))
    return (
        distinct_sets.withColumn("namesakes", sets_per_key)
        .join(unique_counts, "high", "left")
        .filter(
            f"namesakes > 1 OR 100 * (size - coalesce(own, 0)) >= {threshold_pct} * size"
        )
        .select("first.doc", "node")
    )
