"""Build a Merkle manifest with one root for the corpus and an inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots.
Digests are lowercase hex SHA-256, and a parent hashes its children's concatenated hex digests.

Trees are evaluated by time-forward processing (Chiang et al., 1995). Nodes are visited in
post-order, and each sends its digest to its parent through a priority queue. A second sweep, in
reverse post-order, sends each child the part of the proof above it. The queue uses external memory:
trees are split into tiles of a few levels, and messages between tiles are stored in a table and
delivered by Spark's sort. Only messages within a tile use an in-memory heap, which holds a few per
level. A source never has to be collected in one place, regardless of its size.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from heapq import heappop, heappush
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    isnull,
    lit,
    octet_length,
    sha2,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabulary.llm.batches import Batches, map_batches, to_batches
from tabulary.llm.corpus import doc_id, stored
from tabulary.llm.offsets import offsets
from tabulary.operators.joins import (
    join_null_safe,
    join_skewed,
    salts_used,
    with_group_totals,
)
from tabulary.operators.reshape import union_by_name

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
TILE_LEVELS = 7

_HEX_DIGITS = 64
_LEAF_KEY = ("doc_id", "source", "leaf")
_INT_FIELDS = dict.fromkeys(("tree", "level", "place", "doc_id"), pa.int64())
_NODE_ARROW_SCHEMA = pa.schema(
    {"children": pa.string(), "digest": pa.string(), **_INT_FIELDS, "size": pa.int64()}
)
_PROOF_ARROW_SCHEMA = pa.schema(
    {"proof": pa.string(), "digest": pa.string(), **_INT_FIELDS}
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    parts = []
    for name in fields:
        value = col(name).cast("string")
        parts.append(coalesce(concat(octet_length(value), lit(":"), value), lit("-")))
    return sha2(concat(*parts), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
    tile_levels: int = TILE_LEVELS,
) -> DataFrame:
    """Build a manifest with one entry per input row.

    Columns are ``entry``, ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.
    Entries are numbered by source (byte order, nulls first), then id (nulls last), then leaf. Each
    group of ``fan_out`` consecutive nodes gets a parent, including a final partial group, until one
    node remains. ``proof`` holds the siblings ``before`` and ``after`` the path at each level up to
    the root. Duplicate rows get separate entries, null and empty values hash differently, and an
    empty corpus has no entries and no root. ``tile_levels`` does not affect the result.
    """
    source = col("source").cast("string")
    hashed = docs.select(doc_id(), source, leaf_digest(fields).alias("digest"))
    hashed = hashed.withColumns({"unnamed": isnull("doc_id"), "one": lit(1)})
    sort_keys = ["source", "unnamed", "doc_id", "digest", "serial"]
    entries = stored(offsets(stored(hashed, serial="serial"), sort_keys, "one"))
    sources = stored(
        entries.groupBy("source").agg(
            F.min("offset").alias("tree"),
            F.count("*").alias("size"),
            salts_used(["offset"]),
        )
    )
    n_sources, max_leaves = sources.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    leaves = join_skewed(entries, sources, ["source"], ["offset"])
    leaves = leaves.withColumn("place", col("offset") - col("tree"))
    source_trees = _MerkleForest(leaves, max_leaves, fan_out, tile_levels)

    # In the top-level tree, each leaf's doc_id is the id of the source tree it represents.
    subroots = source_trees.roots().selectExpr(
        "digest", "tree AS doc_id", "level", "1 AS one"
    )
    subroots = offsets(subroots, ["doc_id"], "one").withColumnRenamed("offset", "place")
    subroots = subroots.withColumns({"tree": lit(0), "size": lit(n_sources)})
    top_tree = _MerkleForest(subroots, n_sources, fan_out, tile_levels)
    root = top_tree.roots().first()
    subroot_proofs = top_tree.proofs(top_tree.roots().selectExpr("tree", "'' AS proof"))
    subroot_proofs = subroot_proofs.selectExpr(
        "doc_id AS tree", "digest AS subroot", "proof"
    )
    subroot_proofs = stored(
        subroot_proofs.join(sources.select("tree", "source"), "tree")
    )

    proofs = source_trees.proofs(subroot_proofs.select("tree", "proof"))
    return join_skewed(
        proofs, subroot_proofs.drop("proof"), ["tree"], ["place"]
    ).select(
        (col("tree") + col("place")).alias("entry"),
        "doc_id",
        "source",
        col("digest").alias("leaf"),
        "subroot",
        lit(root and root.digest).cast("string").alias("root"),
        transform(array_remove(split("proof", "/"), ""), _parse_proof_step).alias(
            "proof"
        ),
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the manifest entry, ``folded_root`` and ``verified`` for each row of ``docs``.

    Each row is rehashed and is verified if its digest and the entry's proof reproduce the root.
    When several entries share an id (including null), the row matches the first with the same leaf
    digest, falling back to the first for that id. Unmatched rows get nulls and are not verified.
    """
    rows = docs.select(doc_id(), leaf_digest(fields).alias("leaf"))
    for key in ("leaf", "doc_id"):
        first_entries = manifest.groupBy(key).agg(F.min("entry").alias(f"by_{key}"))
        rows = join_null_safe(rows, first_entries, [key], "left")
    rows = rows.selectExpr(
        "doc_id", "leaf AS found", "coalesce(by_leaf, by_doc_id) AS entry"
    )
    return (
        rows.join(manifest.drop("doc_id").hint("merge"), "entry", "left")
        .withColumn("folded_root", root_from_proof(col("found"), col("proof")))
        .withColumn("verified", expr("(folded_root = root) IS TRUE"))
        .drop("found")
    )


def find_missing_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf`` and ``copies`` for entries missing from ``docs``.

    Proof verification cannot detect deletions because it only checks existing rows. A modified row
    is reported as missing in its original form, and ``copies`` counts the missing occurrences of
    duplicate rows. Null ids and sources are treated like any other value.
    """
    rows = docs.select(
        doc_id(), col("source").cast("string"), leaf_digest(fields).alias("leaf")
    )
    return _diff_leaf_counts(rows, manifest).where("copies > 0")


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two stored manifests into ``doc_id``, ``source``, ``leaf``, ``copies`` and ``change``.

    ``copies`` is the signed change in a leaf's count. ``change`` is ``altered`` for an id with both
    additions and removals, and otherwise ``added`` or ``removed``; a null id is never altered. No
    text is read, and only sources whose subroots differ are compared leaf by leaf.
    """
    subroots = [side.select("source", "subroot").distinct() for side in (old, new)]
    subroot_counts = union_by_name(*subroots).groupBy("source", "subroot").count()
    changed = stored(subroot_counts.where("count = 1").select("source").distinct())
    old, new = (
        join_skewed(side, changed, ["source"], ["entry"], "semi") for side in (old, new)
    )
    has_both = expr("min(copies) < 0 AND max(copies) > 0 AS has_both")
    change = "if(has_both AND doc_id IS NOT NULL, 'altered', if(copies > 0, 'added', 'removed'))"
    leaves = with_group_totals(
        stored(_diff_leaf_counts(old, new)), ["doc_id"], ["leaf"], has_both
    )
    return leaves.selectExpr(*_LEAF_KEY, "copies", f"{change} AS change")


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, concatenated level by level from left to right."""
    siblings = transform(proof, lambda step: concat(step.before, step.after))
    return sha2(array_join(siblings, ""), 256)


class _MerkleForest:
    """Merkle trees over ``leaves``, each a ``digest`` at index ``place`` in a ``tree``.

    ``size`` is the tree's leaf count. A tier consists of all tiles with the same base level. Its
    nodes are materialized so that the reverse sweep can read each node's children. The top nodes of
    one tier are the input to the next.
    """

    def __init__(
        self, leaves: DataFrame, max_leaves: int, fan_out: int, tile_levels: int
    ):
        self._fan_out = fan_out
        self._tile_levels = tile_levels
        self._tiers: dict[int, DataFrame] = {}
        tier_inputs = leaves.withColumn("level", lit(0))
        for base in count(0, tile_levels):
            queue = self._by_tile(tier_inputs, base).sortWithinPartitions(
                "tree", "place"
            )
            queue = queue.select("tree", "tile", "size", "place", "digest", "doc_id")
            sweep = partial(_build_tile_nodes, fan_out, base, base + tile_levels)
            self._tiers[base] = nodes = stored(
                _run_sweep(queue, sweep, _NODE_ARROW_SCHEMA)
            )
            if fan_out ** (base + tile_levels) >= max_leaves:
                break
            tier_inputs = nodes.where(
                (col("level") == base + tile_levels) & ~self._is_root(base)
            )

    def roots(self) -> DataFrame:
        """Return the root node of each tree."""
        return union_by_name(
            *(nodes.where(self._is_root(base)) for base, nodes in self._tiers.items())
        )

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Return each leaf with its ``proof``, extended by its tree's proof in ``root_proofs``."""
        upper_proofs = []
        for base, nodes in reversed(self._tiers.items()):
            roots = nodes.where(self._is_root(base)).join(root_proofs, "tree")
            messages = union_by_name(roots, *upper_proofs).select(
                "tree", "level", "place", "proof"
            )
            end = (col("place") + 1) * self._power(col("level") - base)
            queue = self._by_tile(
                union_by_name(nodes, messages), base
            ).sortWithinPartitions("tree", end.desc(), desc("level"), isnull("proof"))
            queue = queue.select("proof", "children", "digest", *_INT_FIELDS)
            upper_proofs = [
                _run_sweep(
                    queue,
                    partial(_build_tile_proofs, self._fan_out, base),
                    _PROOF_ARROW_SCHEMA,
                )
            ]
        return upper_proofs[0]

    def _by_tile(self, rows: DataFrame, base: int) -> DataFrame:
        nodes_per_tile = self._power(base + self._tile_levels - col("level"))
        tiles = rows.withColumn(
            "tile", call_function("div", col("place"), nodes_per_tile)
        )
        return tiles.repartition("tree", "tile")

    def _is_root(self, base: int) -> Column:
        return self._power(col("level") - base) * self._fan_out**base >= col("size")

    def _power(self, exponent: Column) -> Column:
        powers = [self._fan_out**n for n in range(self._tile_levels + 1)]
        return get(lit(powers).cast("array<bigint>"), exponent.cast("int"))


def _diff_leaf_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return leaves whose counts differ, with ``copies`` as the count in ``new`` minus ``old``."""
    signed = union_by_name(
        old.selectExpr(*_LEAF_KEY, "-1 AS sign"),
        new.selectExpr(*_LEAF_KEY, "1 AS sign"),
    )
    return (
        signed.groupBy(*_LEAF_KEY)
        .agg(F.sum("sign").alias("copies"))
        .where("copies != 0")
    )


def _run_sweep(queue: DataFrame, sweep: Callable, schema: pa.Schema) -> DataFrame:
    def sweep_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return to_batches(sweep(rows), schema)

    return map_batches(queue, sweep_partition, from_arrow_schema(schema).toDDL())


def _build_tile_nodes(
    fan_out: int, base: int, top: int, arrivals: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield all tile nodes from level ``base`` to ``top``, given base-level nodes in post-order."""
    heap: list[tuple] = []

    def visit(
        tree: int,
        size: int,
        level: int,
        index: int,
        digest: str,
        children="",
        leaf_id=None,
    ):
        if level < top and fan_out**level < size:
            heappush(
                heap,
                (_post_order_key(fan_out, level + 1, index // fan_out), index, digest),
            )
        return children, digest, tree, level, index, leaf_id, size

    def visit_next_parent(tree: int, size: int) -> tuple:
        parent_key, children = heap[0][0], ""
        while heap and heap[0][0] == parent_key:
            _, index, digest = heappop(heap)
            children += digest
        digest = hashlib.sha256(children.encode()).hexdigest()
        return visit(tree, size, parent_key[1], index // fan_out, digest, children)

    for (tree, _, size), tile in groupby(arrivals, lambda row: row[:3]):
        for *_, index, digest, leaf_id in tile:
            while heap and heap[0][0] < _post_order_key(fan_out, base, index):
                yield visit_next_parent(tree, size)
            yield visit(tree, size, base, index, digest, leaf_id=leaf_id)
        while heap:
            yield visit_next_parent(tree, size)


def _build_tile_proofs(
    fan_out: int, base: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield proofs for the tiles' base-level nodes, given nodes and messages in reverse post-order.

    Each proof level is encoded as ``<left siblings>.<right siblings>/``.
    """
    heap: list[tuple] = []

    def push_proof(level: int, index: int, proof: str) -> None:
        heappush(heap, (-_post_order_key(fan_out, level, index)[0], -level, proof))

    for incoming_proof, children, digest, tree, level, index, leaf_id in rows:
        if incoming_proof is not None:
            push_proof(level, index, incoming_proof)
            continue
        suffix = heappop(heap)[-1]
        if level == base:
            yield suffix, digest, tree, level, index, leaf_id
        for child, pos in enumerate(
            range(0, len(children), _HEX_DIGITS), fan_out * index
        ):
            push_proof(
                level - 1,
                child,
                f"{children[:pos]}.{children[pos + _HEX_DIGITS :]}/{suffix}",
            )


def _post_order_key(fan_out: int, level: int, index: int) -> tuple[int, int]:
    """Return a post-order sort key: by end of leaf range, with children before their parent."""
    return (index + 1) * fan_out**level, level


def _parse_proof_step(level: Column) -> Column:
    before, after = (substring_index(level, ".", side) for side in (1, -1))
    return struct(before.alias("before"), after.alias("after"))
