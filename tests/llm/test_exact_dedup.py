import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabulary.llm.exact_dedup import (
    NODE_BYTES,
    TRIE_BYTES,
    PatriciaTrie,
    exact_duplicates,
)
from tests.llm.samples import to_multiset, edge_case_rows, table

KEYS = st.lists(st.text("abc", max_size=6).map(str.encode), max_size=60)


@given(KEYS, st.integers(2, 30))
def test_each_key_is_fully_aggregated_in_memory_or_fully_spilled(keys, max_nodes):
    trie, spilled = PatriciaTrie(), Counter()
    for index, key in enumerate(keys):
        if not trie.add(key, (-index, 1, 1)):
            spilled[key] += 1
        while trie.size > max_nodes * NODE_BYTES and (entries := trie.spill()):
            spilled.update({key: stats[1] for key, stats in entries})
    in_memory = dict(trie.items())
    assert bool(in_memory) == bool(keys) and not in_memory.keys() & spilled.keys()
    assert Counter(
        {key: stats[1] for key, stats in in_memory.items()}
    ) + spilled == Counter(keys)
    min_ids = {key: -index for index, key in enumerate(keys)}
    assert all(stats[0] == min_ids[key] for key, stats in in_memory.items())


@pytest.mark.parametrize(("choose", "trie_bytes"), [(max, TRIE_BYTES), (min, 20_000)])
def test_duplicate_groups_match_reference_with_and_without_spill(
    spark, choose, trie_bytes
):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("aA ", k=rng.randint(0, 6)))) for n in range(600)]
    rows += (
        [(1000 + n, "the same") for n in range(300)]
        + [(None, "the same")]
        + edge_case_rows()
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        ]
    assert to_multiset(
        exact_duplicates(table(spark, rows), choose is max, trie_bytes)
    ) == to_multiset(expected)
