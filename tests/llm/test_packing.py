import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulary.llm.near_dedup import shingle_hashes, with_cluster
from tabulary.llm.packing import band_keys, best_fit, pack, pack_documents
from tabulary.llm.queries import WORD_TOKENIZER, word_encoder
from tabulary.llm.tokens import tokenizer_file
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

OPTIONAL_INTS = st.none() | st.integers(0, 4)


@given(
    st.lists(st.tuples(st.integers(1, 10), OPTIONAL_INTS, OPTIONAL_INTS), min_size=1),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(pieces, max_per_source):
    bins, expected = [], []
    for size, source, cluster in pieces:
        candidates = [
            (-sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if sum(piece[0] for piece in bin_pieces) + size <= 10
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < max_per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        if not candidates:
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_offset))
    sizes, sources, clusters = zip(*pieces)
    limits = dict.fromkeys(sources, max_per_source)
    assert (
        best_fit(
            sizes,
            sources,
            [{cluster_id} - {None} for cluster_id in clusters],
            10,
            limits,
        )
        == expected
    )


def test_pack_fills_bins_without_conflicts_under_source_and_cluster_skew(spark):
    rng = random.Random(6)
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else str(n % 17),
            -1 if n % 3 == 1 else n,
            rng.randint(1, 150),
        )
        for n in range(3000)
    ]
    items_df = spark.createDataFrame(
        rows, "doc_id long, source string, cluster long, n_tokens long"
    )
    pieces = pack(items_df, 100, max_per_source=1, pool_pieces=1000).collect()
    bins = defaultdict(list)
    positions_by_doc = defaultdict(list)
    for piece in pieces:
        bins[piece.bin_id].append(piece)
        positions_by_doc[piece.doc_id] += range(
            piece.token_start, piece.token_start + piece.n_tokens
        )
    assert all(
        sorted(positions_by_doc[doc_id]) == list(range(size))
        for doc_id, _, _, size in rows
    )
    for bin_pieces in bins.values():
        offsets = sorted(
            p.bin_offset + n for p in bin_pieces for n in range(p.n_tokens)
        )
        assert offsets == list(range(len(offsets))) and len(offsets) <= 100
        assert (
            len({p.source for p in bin_pieces})
            == len({rows[p.doc_id][2] for p in bin_pieces})
            == len(bin_pieces)
        )
    assert sum(row[3] for row in rows) > 0.97 * 100 * len(bins)
    assert to_multiset(
        pack(items_df.repartition(5), 100, max_per_source=1, pool_pieces=1000)
    ) == to_multiset(pieces)


def test_packs_all_tokens_of_edge_case_rows_and_separates_duplicates(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected, actual = Counter(), Counter()
    for doc_id, text in edge_case_rows():
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    pieces = pack_documents(
        table(spark, edge_case_rows()), word_encoder(spark)
    ).collect()
    for piece in pieces:
        actual[piece.doc_id] += piece.n_tokens
    assert actual == expected
    assert len({piece.bin_id for piece in pieces if piece.doc_id == 9004}) == 2


@pytest.mark.parametrize("sources", [1, 2, 40])
def test_pack_fills_bins_regardless_of_source_cardinality(spark, sources):
    items_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        f"id % {sources} AS source",
        "id AS cluster",
        "id * 7 % 61 + 1 AS n_tokens",
    )
    bins = defaultdict(list)
    for piece in pack(items_df, capacity=100).collect():
        bins[piece.bin_id].append(piece)
    fill_ratios = [
        sum(piece.n_tokens for piece in bin_pieces) / 100
        for bin_pieces in bins.values()
    ]
    assert fill_ratios == [
        bin_pieces[0].bin_fill for bin_pieces in bins.values()
    ] and sum(fill_ratios) > 0.95 * len(bins)
    assert sources < 40 or all(
        len({p.source for p in bin_pieces}) == len(bin_pieces)
        for bin_pieces in bins.values()
    )


@pytest.mark.parametrize("words", [12, 40, 600])
def test_band_keys_match_borderline_near_duplicates_without_false_positives(words):
    matches = []
    for seed in range(300):
        all_words = random_text(seed, words + (words - 4) // 7).encode().split()
        texts = [b" ".join(all_words[:words]), b" ".join(all_words[-words:])]
        a, b = (set(shingle_hashes(text, 5)) for text in texts)
        assert 0.75 <= len(a & b) / len(a | b) < 0.78
        keys_a, keys_b, unrelated_keys = map(
            set, band_keys([*texts, random_text(seed + 300, words).encode()])
        )
        matches.append(bool(keys_a & keys_b))
        assert not keys_a & unrelated_keys
    assert sum(matches) >= 0.97 * len(matches)


def test_precomputed_clusters_replace_sketches_and_source_is_optional(spark):
    rows = [(n, f"{random_text(n // 3, 60)} end{n}") for n in range(6)]
    docs_df = with_cluster(table(spark, rows).drop("source"))
    pieces = pack_documents(docs_df, word_encoder(spark), cluster="cluster").collect()
    assert len({(piece.bin_id, piece.doc_id // 3) for piece in pieces}) == 6
    assert len({piece.bin_id for piece in pieces}) == 3
