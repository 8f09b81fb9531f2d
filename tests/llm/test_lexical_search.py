import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulary.llm import lexical_search
from tabulary.llm.lexical_search import search
from tabulary.llm.terms import TERM_PATTERN, split_terms
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table


def tokenize(text):
    return re.findall(TERM_PATTERN.encode(), (text or "").encode().lower())


def rank_documents(docs, queries, top_k):
    """Yield the top-k documents for each query using brute-force BM25 scoring."""
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    for query_id, text in set(queries):
        scores = []
        for doc_id, counts in term_freqs:
            length_norm = 75 + 25 * counts.total() * len(term_freqs) // total_terms
            score = sum(
                math.floor(
                    1000
                    * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
                for term in tokenize(text)
            )
            scores += [(-score, doc_id is None, doc_id)] if score else []
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top_k], 1):
            yield query_id, rank, doc_id, -score


def items_table(spark, rows):
    return table(spark, rows, "item_id long, text string")


@settings(deadline=None)
@given(st.lists(st.text("aZ9é日 _-\0\x7f\x80")))
def test_batch_tokenization_matches_term_regex(texts):
    batch = split_terms([text.encode() for text in texts])
    expected = [(n, term) for n, text in enumerate(texts) for term in tokenize(text)]
    assert [
        (n, batch.spellings[k]) for n, k in zip(batch.owners(), batch.numbers)
    ] == expected


@pytest.mark.parametrize(
    ("shard", "bundle", "bits"), [(8192, 256, 1 << 23), (16, 3, 64)]
)
def test_rankings_match_brute_force_scoring(spark, monkeypatch, shard, bundle, bits):
    monkeypatch.setattr(lexical_search, "FILTER_BITS", bits)
    docs = [(n * 37 % 211, f"everywhere {random_text(n, n % 40)}") for n in range(211)]
    docs += [
        (n, "Tied, tied!") for n in (*range(320, 300, -1), None)
    ] + edge_case_rows()
    docs += [(400, "padding " * 700_000 + "needle")]
    texts = [random_text(500 + n, 12) for n in range(6)]
    texts += [
        "TIED",
        "needle needle",
        "everywhere",
        "École naïve 日本語",
        "unheard",
        "",
        None,
    ]
    queries = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "tied"),
        (None, random_text(901, 9)),
    ]
    result_df = search(
        table(spark, docs), items_table(spark, queries), 7, shard, bundle
    )
    assert to_multiset(result_df) == to_multiset(rank_documents(docs, queries, 7))


def test_null_ids_rank_last_in_ties_and_inputs_without_terms_return_no_results(spark):
    docs = [(None, "a"), (2, "a"), (1, "b")]
    queries = [(1, "a")]
    result_df = search(table(spark, docs), items_table(spark, queries))
    assert to_multiset(result_df.select("rank", "doc_id")) == to_multiset(
        [(1, 2), (2, None)]
    )
    assert search(table(spark, docs), items_table(spark, [])).collect() == []
    assert (
        search(table(spark, [(1, "?!")]), items_table(spark, queries)).collect() == []
    )
