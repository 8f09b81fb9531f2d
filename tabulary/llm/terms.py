"""Tokenize text into terms: runs of ASCII alphanumerics and non-ASCII text, with A-Z lowercased."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()


class Terms(NamedTuple):
    """A batch's vocabulary, each occurrence's vocabulary index, and the term count per text."""

    spellings: list[bytes]
    numbers: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each term occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def extract_terms(text: Column) -> Column:
    """Return the text's terms in order, as an array column."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(TERM_PATTERN), 0)


def split_terms(texts: Sequence[bytes]) -> Terms:
    """Tokenize UTF-8 texts in a task like ``extract_terms``, without a Python object per token."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = data != 0
    term_bounds = np.flatnonzero(in_term[1:] != in_term[:-1])
    starts = term_bounds[::2]
    offsets = np.r_[0, (term_bounds[1::2] - starts).cumsum()].astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_term])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Terms(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, text_starts)),
    )
