"""Encode text as token ids using a ``tokenizers`` file.

Throughout the package, an ``ids`` column holds a text's tokens as little-endian unsigned 32-bit
integers in one binary value, the format that ``numpy.frombuffer`` and training loaders read.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabulary.llm.batches import Shared

TOKEN_ID_DTYPE = np.dtype("<u4")

# Once a worker's cache exceeds this size, it evicts all words that are not in the current batch.
MEMO_BYTES = 48 * 1024 * 1024

WORDS_PER_CALL = 256
PUNCTUATION = "!#$%&*,.:;?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Encodes texts word by word, calling ``encode_new`` only on cache misses.

    Words and ids are stored in two Arrow arrays, using a fifth of the memory of a dict.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]]):
        self._encode_new = encode_new
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.ListArray) -> list[bytes]:
        """Return the token ids for each list of words. Cache misses are encoded in sorted order."""
        words = texts.values.cast(pa.binary()).dictionary_encode()
        distinct = words.dictionary
        positions = pc.index_in(self._words, value_set=distinct)
        is_hit = positions.is_valid()
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        misses = misses[pc.sort_indices(distinct.take(misses))]
        new_words = [
            word.decode(errors="replace") for word in distinct.take(misses).to_pylist()
        ]
        new_ids = pa.array(self._encode_new(new_words), pa.binary())
        ids = pa.concat_arrays([self._ids.filter(is_hit), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words, self._ids = distinct, ids
        else:
            self._words = pa.concat_arrays([self._words, distinct.take(misses)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids_by_text = pa.ListArray.from_arrays(texts.offsets, ids.take(words.indices))
        return pc.binary_join(ids_by_text, b"").to_pylist()


class TextEncoder:
    """Encodes texts with a tokenizer file that is read on the driver and broadcast to executors.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and splits words both there and
    where ``PUNCTUATION`` follows a letter. Each distinct word is then tokenized once per worker,
    which is many times faster.

    No special tokens are added, but any that appear in the text get their id, as in ``tokenizers``.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        self._definition = Shared(spark, Path(path).read_bytes())
        self._by_word = by_word

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the token ids for each UTF-8 text in a batch. Call from within a Spark task."""
        backend = self._definition.built(_TokenizerBackend)
        return (backend.by_word if self._by_word else backend.whole)(texts.to_pylist())


class _TokenizerBackend:
    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordEncodingCache(self._encode_words)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def whole(self, texts: list[bytes]) -> list[bytes]:
        return [self._ids(data.decode(errors="replace")).tobytes() for data in texts]

    def by_word(self, texts: list[bytes]) -> list[bytes]:
        return self._memo.encode(
            pc.ascii_split_whitespace(_separate_punctuation(texts))
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words, batching alphabetic ones if each yields exactly one end-of-word token."""
        for offset in range(0, len(words), WORDS_PER_CALL):
            batch = words[offset : offset + WORDS_PER_CALL]
            alpha_words, ids_by_word = list(filter(str.isalpha, batch)), {}
            ids = self._ids(" ".join(alpha_words))
            ends = (
                (np.flatnonzero(self._ends_word[ids]) + 1) * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            if len(ends) == len(alpha_words):
                data = ids.tobytes()
                ids_by_word = {
                    word: data[start:end]
                    for word, start, end in zip(alpha_words, [0, *ends], ends)
                }
            yield from [
                ids_by_word.get(word) or self._ids(word).tobytes() for word in batch
            ]

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _separate_punctuation(texts: list[bytes]) -> pa.Array:
    """Insert a space where punctuation follows a letter, reducing the number of distinct words."""
    data = b"".join(texts)
    is_letter, is_punctuation = (
        np.frombuffer(
            data.translate(bytes(chr(byte) in charset for byte in range(256))), bool
        )
        for charset in (string.ascii_letters, PUNCTUATION)
    )
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    spaced = np.insert(np.frombuffer(data, np.uint8), split_points, ord(" "))
    offsets = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets + np.searchsorted(split_points, offsets)),
        pa.py_buffer(spaced),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
