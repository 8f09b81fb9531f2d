import io
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulary.llm import tokens
from tabulary.llm.token_files import pack_chunk, read_tokens, unpack_chunk, write_tokens
from tabulary.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, tokenizer_file
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=50),
    st.sampled_from([1, 8]),
)
def test_chunk_round_trip_preserves_token_ids(token_ids, plane_bits):
    stream = io.BytesIO(
        pack_chunk(np.array(token_ids, TOKEN_ID_DTYPE), plane_bits) + b"next"
    )
    assert unpack_chunk(stream).tolist() == token_ids and stream.read() == b"next"


def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100_000)
    fragments = [
        *"aZéİΣ日1 \n\t\0\x1c\x85\u0301\u0338\ufb2a.,!?$'-<|",
        "'s",
        "word",
        "</w>",
        "<|endoftext|>",
    ]
    rng = random.Random(15)
    path = tokenizer_file("word_bpe_49k.json")
    per_word_encoder = TextEncoder(spark, path, by_word=True)
    full_text_encoder = TextEncoder(spark, path)
    for batch_size in (0, 1, 2000, 2000):
        texts = [
            "".join(rng.choices(fragments, k=n % 20)).encode()
            for n in range(batch_size)
        ]
        batch = pa.array(texts, pa.binary())
        assert per_word_encoder.encode(batch) == full_text_encoder.encode(batch)


@pytest.mark.parametrize(
    ("name", "by_word", "plane_bits"),
    [("word_bpe_49k.json", True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(
    shuffling, tmp_path, name, by_word, plane_bits
):
    rows = [(n * 37 % 101, random_text(n, n)) for n in range(101)] + edge_case_rows()
    rows += [(200, "ΟΔΟΣ It's é ́x\x0b1\x1c2\x853 <|endoftext|>a İ")]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    store_dir = tmp_path / "token store"
    encoder = TextEncoder(shuffling, tokenizer_file(name), by_word)
    write_tokens(
        table(shuffling, rows),
        str(store_dir),
        encoder,
        2,
        chunk_ids=100,
        plane_bits=plane_bits,
    )

    def encode_reference(text):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        ).tobytes()

    shards = sorted((store_dir / "shards").iterdir())
    (store_dir / "shards" / "00000000-left-by-a-lost-task.bin").write_bytes(
        b"half a chunk"
    )
    actual = sorted(
        read_tokens(shuffling, str(store_dir)).collect(), key=lambda row: row.start
    )
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(
        (n, encode_reference(text)) for n, text in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        n for n, _ in rows if n is not None
    ) + [None] * 2
    token_counts = [len(row.ids) // TOKEN_ID_DTYPE.itemsize for row in actual]
    assert [row.start for row in actual] == np.cumsum([0, *token_counts[:-1]]).tolist()

    stream = io.BytesIO(b"".join(path.read_bytes() for path in shards))
    chunks = []
    while stream.tell() < stream.getbuffer().nbytes:
        chunks.append(unpack_chunk(stream))
    assert len(shards) > 5 and b"".join(chunks) == b"".join(row.ids for row in actual)
