import hashlib
from collections import defaultdict

import pytest

from tabulary.llm.corpus import stored
from tabulary.llm.merkle import (
    build_manifest,
    compare_manifests,
    find_missing_documents,
    verify_documents,
)
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(nodes, fan_out):
    """Build a Merkle tree level by level and return its root and each node's inclusion proof."""
    if len(nodes) == 1:
        return nodes[0], [()]
    groups = [nodes[n : n + fan_out] for n in range(0, len(nodes), fan_out)]
    root, parent_proofs = build_reference_tree(
        [digest(*group) for group in groups], fan_out
    )
    return root, [
        (("".join(group[:n]), "".join(group[n + 1 :])), *parent_proof)
        for group, parent_proof in zip(groups, parent_proofs)
        for n in range(len(group))
    ]


def build_reference_manifest(rows, fan_out=3):
    """Yield each row with its leaf hash, subroot, root and proof, in manifest order."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r[1] is not None, r[1], r[0] is None, r[0], leaf(r))
    ):
        rows_by_source[row[1]].append(row)
    trees = [
        build_reference_tree(list(map(leaf, members)), fan_out)
        for members in rows_by_source.values()
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for members, (subroot, proofs), subroot_proof in zip(
        rows_by_source.values(), trees, subroot_proofs
    ):
        for row, proof in zip(members, proofs):
            yield row, leaf(row), subroot, root, proof + subroot_proof


def corpus():
    sizes = {"hot": 100, None: 2, "": 1, "é": 9, "z": 10, "\U0001f600": 27, "￿": 3}
    sizes |= {f"small {n}": 1 + n % 4 for n in range(8)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 61 % 173 - 9, source, "xx", n, random_text(n, 5))
        for n, source in enumerate(sources)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in edge_case_rows()
    ]


@pytest.mark.parametrize(
    ("rows", "fan_out", "tile_levels"),
    [
        (corpus(), 3, 9),
        (corpus(), 3, 2),
        (corpus()[90:125], 2, 3),
        (corpus()[:1], 3, 9),
    ],
    ids=["one tier", "three tiers", "binary", "lone leaf"],
)
def test_roots_and_proofs_match_reference_trees(spark, rows, fan_out, tile_levels):
    manifest_df = build_manifest(
        table(spark, rows, SCHEMA), fan_out=fan_out, tile_levels=tile_levels
    )
    actual = [
        (*entry[:-1], tuple(map(tuple, entry.proof)))
        for entry in sorted(manifest_df.collect())
    ]
    expected = build_reference_manifest(rows, fan_out)
    assert actual == [
        (n, *row[:2], *digests) for n, (row, *digests) in enumerate(expected)
    ]


def test_only_altered_and_unknown_rows_fail_verification(shuffling):
    rows = corpus()[-30:]
    manifest_df = stored(build_manifest(table(shuffling, rows, SCHEMA)))
    # Synthetic rows, deliberately altered for this test.
    altered = [
        (*rows[0][:4], "x"),
        (9001, "odd", None, None, ""),
        (None, "odd", "", None, None),
    ]
    docs_df = table(shuffling, [*rows, *altered, (77777, *rows[0][1:])], SCHEMA)
    result_df = verify_documents(docs_df, manifest_df).selectExpr(
        "doc_id", "verified", "root IS NULL"
    )
    expected = [(row[0], row in rows, False) for row in rows + altered]
    assert to_multiset(result_df) == to_multiset([*expected, (77777, False, True)])


def test_reports_removed_added_and_altered_rows(spark):
    duplicate = (500, "z", None, None, None)
    null_id_row = (None, None, "xx", 1, "a")
    removed, edited, moved, *unchanged = corpus()[95:125]
    # Synthetic rows, deliberately altered for this test.
    changes = [
        (removed, -1, "removed"),
        (duplicate, -1, "removed"),
        (null_id_row, -1, "removed"),
        (edited, -1, "altered"),
        (moved, -1, "altered"),
        ((*edited[:4], ""), 1, "altered"),
        ((moved[0], "new", *moved[2:]), 1, "altered"),
        ((*null_id_row[:4], "b"), 2, "added"),
    ]
    old_df = table(
        spark,
        [removed, edited, moved, duplicate, duplicate, null_id_row, *unchanged],
        SCHEMA,
    )
    new_df = table(
        spark,
        [duplicate, *unchanged, *(row for row, n, _ in changes for _ in range(n))],
        SCHEMA,
    )
    old_manifest, new_manifest = (stored(build_manifest(df)) for df in (old_df, new_df))
    expected = [
        (*row[:2], leaf(row), count_delta, change)
        for row, count_delta, change in changes
    ]
    assert to_multiset(compare_manifests(old_manifest, new_manifest)) == to_multiset(
        expected
    )
    assert to_multiset(find_missing_documents(new_df, old_manifest)) == to_multiset(
        (*row[:3], 1) for row in expected[:5]
    )
    assert (
        compare_manifests(old_manifest, old_manifest).isEmpty()
        and find_missing_documents(old_df, old_manifest).isEmpty()
    )
    assert {
        row.change
        for row in compare_manifests(old_manifest, old_manifest.limit(0)).collect()
    } == {"removed"}


def test_verifying_empty_corpus_returns_no_rows(spark):
    docs_df = table(spark, [], SCHEMA)
    assert verify_documents(docs_df, stored(build_manifest(docs_df))).collect() == []
