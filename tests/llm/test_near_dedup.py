import random
from itertools import combinations

import pytest

from tabulary.llm import set_join
from tabulary.llm.components import connected_components
from tabulary.llm.near_dedup import (
    keep_one_per_group,
    near_duplicate_links,
    near_duplicates,
)
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table


def get_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return frozenset(words[n : n + 5] for n in range(max(len(words) - 4, 1)) if words)


def are_near_duplicates(a, b):
    overlap = len(a & b)
    return overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap)


def brute_force_components(rows):
    """Find connected components of near-duplicates by comparing all pairs of rows."""
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if are_near_duplicates(shingle_sets[a], shingle_sets[b]):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(group)


def make_near_duplicates():
    """Generate clusters of texts of varying length, with similarities above and below the threshold."""
    rng, texts = random.Random(11), []
    for cluster_id, size in enumerate(
        [3, 5, 7, 8, 12, 20, 30, 45, 70, 100, 160, 250] * 2
    ):
        members = [random_text(cluster_id, size).split()]
        for _ in range(40 if cluster_id in (5, 8) else 8):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 1 + size // 30)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "xyZz", k=rng.randint(0, 2)
                )
            members.append(words)
        texts += [rng.choice([" ", "\n ", "\t"]).join(words) for words in members]
    texts += [
        f"{random_text(77, 60)} {random_text(100 + n, 4 + n // 2)}" for n in range(30)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("boundary", [None, 28, 10**9])
def test_components_match_brute_force_for_any_size_boundary(spark, boundary):
    borderline_rows = [
        (700, "a b c d e f g"),
        (701, "A b c d e f g h"),
        (702, "É"),
        (703, "é"),
    ]
    rows = make_near_duplicates() + borderline_rows + edge_case_rows()
    result_df = near_duplicates(table(spark, rows), boundary=boundary).drop(
        "doc", "leader"
    )
    assert to_multiset(result_df) == to_multiset(brute_force_components(rows))


def test_finds_all_edges_between_distinct_shingle_sets(spark):
    rows, node_ids = make_near_duplicates(), {}
    for doc_id, text in rows:
        node_ids.setdefault(get_shingles(text), doc_id)
    edges_df, members_df = near_duplicate_links(table(spark, rows))
    expected = [
        (node_ids[a], node_ids[b])
        for a, b in combinations(node_ids, 2)
        if are_near_duplicates(a, b)
    ]
    assert to_multiset(map(sorted, edges_df.collect())) == to_multiset(expected)
    assert to_multiset(members_df) == to_multiset(
        (n, node_ids[get_shingles(text)]) for n, text in rows if text.split()
    )


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_verify = set_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", count_and_verify)
    rows = [(n, f"{random_text(1, 80)} end{n}") for n in range(1500)]
    docs_df = table(spark, rows + edge_case_rows())
    deduped_df = keep_one_per_group(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        {rows[0], *edge_case_rows()}
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_boundary_covers_sizes_where_posting_lists_cost_more_than_subsets(spark):
    num_candidates = 4 * set_join.SHUFFLE_COST
    entries = (
        [(1, 10, num_candidates)] * 3
        + [(2, 40, num_candidates)] * 10
        + [(3, 400, num_candidates)] * 100
    )
    entries_df = spark.createDataFrame(entries, "node long, size long, partners long")
    assert set_join.choose_size_boundary(entries_df) == 41
    assert set_join.choose_size_boundary(entries_df.filter("size = 400")) == 0


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(12).sample(range(100), 100)
    edges = [*zip(nodes, nodes[1:]), (200, 201), (201, 200), (300, 300)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(components_df) == to_multiset(
        [(201, 200), *((n, 0) for n in range(1, 100))]
    )
