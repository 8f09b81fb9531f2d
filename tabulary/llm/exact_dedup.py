"""Exact deduplication using Patricia tries keyed on the full text.

Each task first aggregates its duplicates map-side, so it sends a text to its reducer once however
often it occurs. Texts are partitioned by length and content hash. A reducer that exceeds its memory
budget spills whole subtrees to a table on shared storage, which the next pass repartitions.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    equal_null,
    expr,
    length,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from tabulary.llm.batches import Batches, common_prefix_length, map_batches, to_batches
from tabulary.llm.corpus import doc_id, text_bytes
from tabulary.runtime import materialize

TRIE_BYTES = 64 * 1024 * 1024
NODE_BYTES = 300
NUM_SALTS = 63

# Value stored in a terminal node: the minimum id, the row count, and a bitmask of the salts seen.
GroupStats = tuple[int | None, int, int]

_GROUP_SCHEMA = (
    "data binary, smallest long, copies long, salts long, text_sha256 string"
)
_GROUP_ARROW_SCHEMA = pa.schema(
    {
        "data": pa.binary(),
        "smallest": pa.int64(),
        "copies": pa.int64(),
        "salts": pa.int64(),
        "text_sha256": pa.string(),
    }
)


def exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Each group of byte-identical texts keeps its smallest id, or its largest with ``keep_largest``.
    Null and empty texts are equal. Rows with the same text and the kept id are all counted and all
    marked as kept. A null id is kept only if its group has no non-null id.
    """

    def apply_id_order(name: str):
        return bitwise_not(name) if keep_largest else col(name)

    salted = docs.select(doc_id(), text_bytes()).withColumn(
        "salt", pmod(F.hash("doc_id"), NUM_SALTS)
    )
    entries = salted.select(
        "data",
        apply_id_order("doc_id").alias("smallest"),
        lit(1).alias("copies"),
        expr("shiftleft(1L, salt)").alias("salts"),
    )
    partials = map_batches(
        entries, partial(_partial_aggregate, budget=trie_bytes), _GROUP_SCHEMA
    )
    groups = _own(partials, trie_bytes).select(
        "text_sha256",
        apply_id_order("smallest").alias("keep_id"),
        col("copies").alias("group_size"),
        expr(
            f"explode(filter(sequence(0, {NUM_SALTS - 1}), s -> getbit(salts, s) = 1)) AS salt"
        ),
    )
    members = salted.select("doc_id", "salt", sha2("data", 256).alias("text_sha256"))
    return members.join(groups, ["text_sha256", "salt"], "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        equal_null("doc_id", "keep_id").alias("kept"),
        "text_sha256",
    )


def _own(entries: DataFrame, budget: int) -> DataFrame:
    """Aggregate to one row per distinct text, reprocessing spilled entries until none remain."""
    completed, partition_args = [], []
    for attempt in count():
        shuffled = entries.repartition(
            *partition_args, length("data"), xxhash64(lit(attempt), "data")
        )
        result = materialize(
            map_batches(
                shuffled, partial(_final_aggregate, budget=budget), _GROUP_SCHEMA
            )
        )
        completed.append(result.filter("text_sha256 IS NOT NULL"))
        entries = result.filter("text_sha256 IS NULL")
        spilled_bytes = entries.agg(F.sum(length("data") + 2 * NODE_BYTES)).first()[0]
        if not spilled_bytes:
            return reduce(DataFrame.union, completed)
        partition_args = [2 * spilled_bytes // budget + 1]


def _partial_aggregate(batches: Batches, budget: int) -> Batches:
    def generate_rows() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for key, stats in _entries(batches):
            trie.add(key, stats)
            if trie.size > budget:
                yield from ((key, *stats, None) for key, stats in trie.items())
                trie = PatriciaTrie()
        yield from ((key, *stats, None) for key, stats in trie.items())

    return to_batches(generate_rows(), _GROUP_ARROW_SCHEMA)


def _final_aggregate(batches: Batches, budget: int) -> Batches:
    """Merge partial aggregates, spilling subtrees when the trie exceeds ``budget``.

    Completed groups carry a digest instead of their text; spilled entries keep the text.
    """

    def generate_rows() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for key, stats in _entries(batches):
            if not trie.add(key, stats):
                yield (key, *stats, None)
            while trie.size > budget and (spilled := trie.spill()):
                yield from ((key, *stats, None) for key, stats in spilled)
        for key, stats in trie.items():
            yield (b"", *stats, hashlib.sha256(key).hexdigest())

    return to_batches(generate_rows(), _GROUP_ARROW_SCHEMA)


def _entries(batches: Batches) -> Iterator[tuple[bytes, GroupStats]]:
    for batch in batches:
        stats = zip(
            *(batch[name].to_pylist() for name in ("smallest", "copies", "salts"))
        )
        yield from zip(batch["data"].to_pylist(), stats)


class _TrieNode:
    """A trie node and its incoming edge label. ``children`` is None for a spilled subtree."""

    __slots__ = ("edge", "children", "tally", "size")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _TrieNode] | None = {}
        self.tally: GroupStats | None = None
        self.size = len(edge) + NODE_BYTES


class PatriciaTrie:
    """A radix trie over whole byte strings that tracks the memory usage of each subtree."""

    def __init__(self):
        self._root = _TrieNode(b"")

    @property
    def size(self) -> int:
        """The approximate memory usage in bytes."""
        return self._root.size

    def add(self, key: bytes, stats: GroupStats) -> bool:
        """Merge ``stats`` into the entry for ``key``. Return False if its subtree was spilled."""
        node = self._root
        pos = 0
        path = []
        added_bytes = 0
        while node.children is not None and pos < len(key):
            path.append(node)
            child = node.children.get(key[pos])
            if child is None:
                child = _TrieNode(key[pos:])
                added_bytes = child.size
            elif not key.startswith(child.edge, pos):
                child = self._fork(
                    child,
                    common_prefix_length(child.edge, key[pos : pos + len(child.edge)]),
                )
                for ancestor in path:
                    ancestor.size += NODE_BYTES
            node.children[key[pos]] = child
            node, pos = child, pos + len(child.edge)
        if node.children is None:
            return False
        for ancestor in path:
            ancestor.size += added_bytes
        if existing := node.tally:
            ids = [value for value in (existing[0], stats[0]) if value is not None]
            stats = (
                min(ids, default=None),
                existing[1] + stats[1],
                existing[2] | stats[2],
            )
        node.tally = stats
        return True

    def spill(self) -> Iterator[tuple[bytes, GroupStats]] | None:
        """Evict the largest subtree below the first branching node and return its entries.

        At least one key is always retained, so every pass makes progress. Return None if only one
        key remains.
        """
        node, prefix, path = self._root, b"", []
        while True:
            path.append(node)
            prefix += node.edge
            unspilled = [
                child for child in node.children.values() if child.children is not None
            ]
            if not unspilled:
                return None
            if len(unspilled) > 1 or node.tally:
                break
            node = unspilled[0]
        largest = max(unspilled, key=lambda child: child.size)
        marker = node.children[largest.edge[0]] = _TrieNode(largest.edge[:1])
        marker.children = None
        for ancestor in path:
            ancestor.size -= largest.size - marker.size
        return self._walk(largest, prefix)

    def items(self) -> Iterator[tuple[bytes, GroupStats]]:
        """Iterate over the ``(key, stats)`` pairs still in memory."""
        return self._walk(self._root, b"")

    @staticmethod
    def _fork(child: _TrieNode, prefix_length: int) -> _TrieNode:
        parent = _TrieNode(child.edge[:prefix_length])
        parent.size = child.size + NODE_BYTES
        child.edge, child.size = child.edge[prefix_length:], child.size - prefix_length
        parent.children[child.edge[0]] = child
        return parent

    @staticmethod
    def _walk(root: _TrieNode, prefix: bytes) -> Iterator[tuple[bytes, GroupStats]]:
        stack = [(root, prefix)]
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.edge
            if node.tally:
                yield key, node.tally
            stack += [(child, key) for child in (node.children or {}).values()]
