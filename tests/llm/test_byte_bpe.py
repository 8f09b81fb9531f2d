import random
import sys
import unicodedata

import numpy as np
import pytest
import regex
import tiktoken

from tabulary.llm import byte_bpe
from tabulary.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from tests.llm.samples import to_multiset, edge_case_rows, table

TEXT_FRAGMENTS = [*"aé\U0001f600'1 \n\x85\x1c!", "the", "日本", "'s", "20", "  "]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(spark, request):
    return byte_bpe.read_ranks(spark, tokenizer_file(request.param))


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks.value,
        special_tokens={},
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE
    ).tobytes()


def random_string(rng, max_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(4)
    rows = [(n, random_string(rng, 40)) for n in range(300)] + edge_case_rows()
    rows += [
        (500, "<|endoftext|>"),
        (501, "a" * 5001),
        (502, "-" * 777 + " " * 300 + "x"),
    ]
    encoded_df = byte_bpe.encode_documents(table(spark, rows), ranks)
    expected = [(doc_id, library(text), (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(byte_bpe.decode_documents(encoded_df, ranks)) == to_multiset(
        expected
    )
    assert to_multiset(byte_bpe.round_trip(table(spark, rows), ranks)) == to_multiset(
        expected
    )


def test_encoding_matches_tiktoken_for_assigned_characters(ranks, library):
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        f"a{c}'s {c}{c}1"
        for c in assigned[:1000]
        + assigned[1000::97]
        + list(filter(str.isspace, assigned))
    ]
    assert byte_bpe.Encoder(ranks.value).encode(texts) == list(map(library, texts))


def test_encoding_matches_tiktoken_for_newer_unicode_characters(ranks, library):
    unassigned = [
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Cn"
    ]
    newly_assigned = regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    texts = [f"a{c}'s {c}{c}1" for c in newly_assigned + unassigned[::997]]
    assert byte_bpe.Encoder(ranks.value).encode(texts) == list(map(library, texts))


def test_incremental_prefix_table_matches_tiktoken_at_every_length(ranks, library):
    word = "antidisestablishmentarianismaaaaaaabababab"
    prefix_table = byte_bpe.PrefixTable(ranks.value)
    for end in [*range(1, len(word) + 1), 5, 20]:
        ids = [ranks.value[token] for token in prefix_table.encode(word[:end].encode())]
        assert np.array(ids, TOKEN_ID_DTYPE).tobytes() == library(word[:end])


def test_incremental_edit_matches_full_reencoding(spark, ranks, library):
    rng, edits, expected = random.Random(5), [], []
    for doc_id in range(1500):
        text, insert = random_string(rng, 25), random_string(rng, 3)
        start, stop = sorted(rng.randint(0, len(text)) for _ in range(2))
        edits.append((doc_id, library(text), start, stop, insert))
        expected.append((doc_id, library(text[:start] + insert + text[stop:])))
    edits += [(-1, library("an app"), None, None, "le"), (None, None, 9, 2, None)]
    expected += [(-1, library("an apple")), (None, b"")]
    edits_df = spark.createDataFrame(
        edits, "doc_id long, ids binary, start int, stop int, `insert` string"
    )
    assert to_multiset(
        byte_bpe.edit_documents(edits_df.coalesce(1), ranks)
    ) == to_multiset(expected)
