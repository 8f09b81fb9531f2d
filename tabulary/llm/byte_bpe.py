"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. Each byte prefix therefore has exactly one valid last token:
the one compatible with the last token of the preceding bytes. A table of these tokens is extended
one byte at a time, can be truncated to any length, and yields the encoding by backtracking.

Letters and numbers are classified using ``tiktoken``'s Unicode version, so token ids match those a
model later gets from ``tiktoken``. The library is not used for anything else.
"""

import base64
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tabulary.llm.batches import Batches, Shared, common_prefix_length, map_batches
from tabulary.llm.corpus import doc_id, text_bytes
from tabulary.llm.tokens import TOKEN_ID_DTYPE, WordEncodingCache

# The pre-tokenization pattern used to train the published byte-level rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-whitespace followed by whitespace always ends a piece, regardless of the surrounding text.
_WORD_END_PATTERN = r"\S\s"

# Maximum number of entries in the token pair validity cache.
MAX_PAIRS = 500_000

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, data binary"


def read_ranks(spark: SparkSession, path: str) -> Shared:
    """Read and broadcast a rank file with one base64 token and its rank per line."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    return Shared(spark, {base64.b64decode(token): int(rank) for token, rank in lines})


def encode_documents(docs: DataFrame, ranks: Shared) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids``. Null or empty text yields no tokens.

    Special tokens are treated as ordinary text. There is no shuffle, so null and duplicate
    document ids pass through.
    """
    return map_batches(
        docs.select(doc_id(), text_bytes()),
        partial(_encode_batches, ranks),
        _ENCODED_SCHEMA,
    )


def decode_documents(encoded: DataFrame, ranks: Shared) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded bytes as ``data``. Null ``ids`` count as empty."""
    return map_batches(
        encoded.select(doc_id(), "ids"),
        partial(_decode_batches, ranks),
        _DECODED_SCHEMA,
    )


def round_trip(docs: DataFrame, ranks: Shared) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    inputs = docs.select(doc_id(), text_bytes())
    return map_batches(
        inputs,
        lambda batches: _decode_batches(ranks, _encode_batches(ranks, batches)),
        _DECODED_SCHEMA,
    )


def edit_documents(edits: DataFrame, ranks: Shared) -> DataFrame:
    """Replace characters ``start`` to ``stop`` with ``insert``, returning ``doc_id`` and ``ids``.

    Only the words touching the edit are re-encoded, and the result matches a full encoding of the
    edited text. Offsets are zero-based code point positions, clamped to the text. A null ``start``
    appends, a null ``stop`` removes nothing, and a null ``insert`` adds nothing.
    """
    columns = ("ids", "start", "stop", "insert")

    def edit_batches(batches: Batches) -> Batches:
        encoder = ranks.built(Encoder)
        vocab = ranks.built(_spellings)
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in columns))
            ids = pa.array(
                [_apply_edit(encoder, vocab, *row) for row in rows], pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_batches(edits.select(doc_id(), *columns), edit_batches, _ENCODED_SCHEMA)


class PrefixTable:
    """Dynamic programming table holding the last token of each encoded prefix of a piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._valid: dict[tuple[bytes, bytes], bool] = {}
        self._piece = b""
        self._last = [b""]

    def encode(self, piece: bytes) -> list[bytes]:
        """Tokenize a piece, reusing the entries for the prefix it shares with the previous one."""
        last = self._last
        del last[common_prefix_length(self._piece, piece) + 1 :]
        self._piece = piece
        self._append()
        tokens, end = [], len(piece)
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    def _append(self) -> None:
        """Extend the table to cover the whole piece.

        Each prefix has exactly one valid last token. Candidates are tried shortest first.
        """
        piece = self._piece
        ranks = self._ranks
        last = self._last
        cache = self._valid
        for end in range(len(last), len(piece) + 1):
            start = end
            while start:
                start -= 1
                if (token := piece[start:end]) not in ranks:
                    continue
                if (is_valid := cache.get((last[start], token))) is None:
                    if len(cache) >= MAX_PAIRS:
                        cache.clear()
                    is_valid = cache[last[start], token] = self._stay_apart(
                        last[start], token
                    )
                if is_valid:
                    last.append(token)
                    break
            else:
                raise ValueError(
                    f"The ranks have no token for the byte {piece[end - 1]}"
                )

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE-encoding ``left + right`` reproduces exactly those tokens."""
        combined = left + right
        parts = [combined[i : i + 1] for i in range(len(combined))]
        while merges := [
            (rank, i)
            for i in range(len(parts) - 1)
            if (rank := self._ranks.get(parts[i] + parts[i + 1])) is not None
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


class PreTokenizer:
    """Splits text into pieces that match ``PRETOKENIZE_PATTERN``.

    ``regex`` and ``tiktoken`` may classify a character differently if their Unicode versions
    differ. Such characters are matched using an ASCII placeholder of ``tiktoken``'s class.
    """

    def __init__(self):
        self._find = partial(
            regex.compile(PRETOKENIZE_PATTERN).findall, concurrent=False
        )
        all_chars = _from_code_points(np.r_[:0xD800, 0xE000 : sys.maxunicode + 1])
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        regex_classes, tiktoken_classes = np.full(
            (2, sys.maxunicode + 1), ord("!"), np.uint8
        )
        for pattern, placeholder in ((r"\p{L}", "a"), (r"\p{N}", "0")):
            probe = tiktoken.Encoding(
                pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
            )
            matched_chars = bytes(probe.encode_ordinary(all_chars)).decode()
            tiktoken_classes[_to_code_points(matched_chars)] = ord(placeholder)
            matched_chars = "".join(regex.findall(f"{pattern}+", all_chars))
            regex_classes[_to_code_points(matched_chars)] = ord(placeholder)
        self._stand_ins = np.where(
            regex_classes != tiktoken_classes, tiktoken_classes, 0
        )

    def pieces(self, text: str) -> list[str]:
        """Split the text into pieces that concatenate back to the original."""
        if text.isascii():
            return self._find(text)
        codes = _to_code_points(text)
        if not (overrides := self._stand_ins.take(codes)).any():
            return self._find(text)
        lengths = map(
            len, self._find(_from_code_points(np.where(overrides, overrides, codes)))
        )
        return [
            text[start:stop] for start, stop in pairwise(accumulate(lengths, initial=0))
        ]


class Encoder:
    """BPE encoder that pre-tokenizes text and caches the token ids of each piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ids = {
            token: rank.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for token, rank in ranks.items()
        }
        self._split = PreTokenizer().pieces
        self._table = PrefixTable(ranks)
        self._memo = WordEncodingCache(self._encode_pieces)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        pieces = [self._split(text) for text in texts]
        return self._memo.encode(pa.array(pieces, pa.list_(pa.string())))

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Yield each piece's token ids. Sorted input lets most of the prefix table be reused."""
        for piece in map(str.encode, pieces):
            yield self._ids.get(piece) or b"".join(
                map(self._ids.get, self._table.encode(piece))
            )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _encode_batches(ranks: Shared, batches: Batches) -> Batches:
    for batch in batches:
        texts = [data.decode(errors="replace") for data in batch["data"].to_pylist()]
        ids = pa.array(ranks.built(Encoder).encode(texts), pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(ranks: Shared, batches: Batches) -> Batches:
    vocab = ranks.built(_spellings)
    for batch in batches:
        decoded = [
            _decode_with_offsets(vocab, ids)[0] for ids in batch["ids"].to_pylist()
        ]
        yield batch.append_column("data", pa.array(decoded, pa.binary()))


def _spellings(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens_by_id[rank] = token
    return pa.array(tokens_by_id, pa.binary())


def _decode_with_offsets(
    vocab: pa.Array, ids: bytes | None
) -> tuple[bytes, np.ndarray]:
    """Return the decoded bytes and the byte offsets of the token boundaries."""
    if not ids:
        return b"", np.zeros(1, np.int32)
    tokens = vocab.take(np.frombuffer(ids, TOKEN_ID_DTYPE))
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(tokens) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def _apply_edit(
    encoder: Encoder,
    vocab: pa.Array,
    ids: bytes | None,
    start: int | None,
    stop: int | None,
    insert: str | None,
) -> bytes:
    ids = ids or b""
    data, offsets = _decode_with_offsets(vocab, ids)
    text = data.decode()
    start = len(text) if start is None else min(max(start, 0), len(text))
    stop = start if stop is None else min(max(stop, start), len(text))
    prev_boundary = regex.search(_WORD_END_PATTERN, text, regex.REVERSE, endpos=start)
    next_boundary = regex.search(_WORD_END_PATTERN, text, pos=stop)
    left = prev_boundary.start() + 1 if prev_boundary else 0
    right = next_boundary.start() + 1 if next_boundary else len(text)
    [new_ids] = encoder.encode([text[left:start] + (insert or "") + text[stop:right]])
    span = np.searchsorted(
        offsets, [len(text[:left].encode()), len(text[:right].encode())]
    )
    return (
        ids[: span[0] * TOKEN_ID_DTYPE.itemsize]
        + new_ids
        + ids[span[1] * TOKEN_ID_DTYPE.itemsize :]
    )
