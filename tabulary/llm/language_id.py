"""Span-level language identification.

A word is a run of letters in a single script. The script determines its candidate languages, and
its character n-grams give it a score for each candidate. Viterbi decoding then finds the
highest-scoring label sequence, with a penalty for every language switch.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabulary.llm.batches import Batches, map_batches
from tabulary.llm.corpus import doc_id, text_bytes
from tabulary.runtime import materialize

UNDETERMINED = "und"

# Unicode blocks by script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

BUCKET_BITS = 16

# Cell budget for the model's matrix of languages by n-gram buckets, shared across all languages.
MODEL_CELLS = 1 << 24

# Per-task memory limits: languages with buffered counts, and bytes times languages scored at once.
MAX_LANGUAGES_IN_MEMORY = 64
SLICE_CELLS = 1 << 25

NUM_BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_LENGTH = 4
MIN_SCRIPT_SHARE = 0.02
SWITCH_PENALTY = 20.0

# Caps how much a single word, such as a name or an address, can penalize a candidate language.
MAX_WORD_EVIDENCE = 8.0

# Words per block in vectorized Viterbi, and speculative passes allowed from unconverged states.
BLOCK_WORDS = 512
EAGER_PASSES = 4

_SPAN_FIELDS = ("start", "stop", "lang")
_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " spans array<struct<start: long, stop: long, lang: string>>"
)


class LanguageModel(NamedTuple):
    """Per-language n-gram bucket log-probabilities and a mask of candidate scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, model_cells: int = MODEL_CELLS
) -> LanguageModel:
    """Fit a model from n-gram and script counts over all full texts with a non-null ``lang``.

    A language is a candidate for scripts that cover at least ``MIN_SCRIPT_SHARE`` of its words. If
    no language qualifies for a script, all are candidates. Any number of languages is supported:
    ``model_cells`` is divided among them to determine the number of n-gram hash buckets.
    """
    scripts_bc = labelled_docs.sparkSession.sparkContext.broadcast(script_table())

    def count_features(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}

        def flush_counts() -> Batches:
            while totals:
                language, total = totals.popitem()
                cells = np.flatnonzero(total)
                langs = pa.repeat(language, len(cells))
                yield pa.record_batch(
                    {"lang": langs, "cell": cells, "uses": total[cells]}
                )

        for batch in batches:
            texts_by_language = defaultdict(list)
            for language, data in zip(*batch.to_pydict().values()):
                texts_by_language[language].append(data)
            for language in texts_by_language:
                if len(totals) > MAX_LANGUAGES_IN_MEMORY:
                    yield from flush_counts()
                words = WordBatch(texts_by_language[language], scripts_bc.value)
                (word_ids, buckets), word_freqs = words.ngrams(), np.bincount(
                    words.kind
                )
                total = totals.setdefault(language, np.zeros(NUM_BUCKETS + NUM_SCRIPTS))
                total[:NUM_BUCKETS] += np.bincount(
                    buckets, word_freqs[word_ids], NUM_BUCKETS
                )
                total[NUM_BUCKETS:] += np.bincount(
                    words.script, word_freqs, NUM_SCRIPTS
                )
        yield from flush_counts()

    rows = labelled_docs.select(col("lang").cast("string"), text_bytes()).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        rows, count_features, "lang string, cell long, uses double"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "cell").agg(F.sum("uses").alias("uses"))
    )
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    width = min(model_cells // max(len(languages), 1) or 1, NUM_BUCKETS)
    table = np.zeros((len(languages), width + NUM_SCRIPTS))
    if languages:
        cell = expr(
            f"if(cell < {NUM_BUCKETS}, cell % {width}, cell - {NUM_BUCKETS - width})"
        )
        langs, cell, freq = counts.groupBy("lang", cell).sum("uses").toArrow().columns
        table[pc.index_in(langs, pa.array(languages)).to_numpy(), cell.to_numpy()] = (
            freq.to_numpy()
        )
    ngram_counts = table[:, :width]
    script_counts = table[:, width:]
    # Smooth with a uniform floor so that unseen n-grams do not favour any language.
    probabilities = (
        0.99 * ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + 0.01 / width
    )
    candidates = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    candidates |= ~candidates.any(axis=0)
    return LanguageModel(
        languages, np.log(probabilities).astype(np.float32), candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row.

    A span covers consecutive words in one language, from the start of the first to the end of the
    last, as zero-based code point offsets. ``lang_pred`` is the language with the most letters,
    with ties broken by name. ``score`` is its share of the letters times its probability on those
    words. Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts
    if the model is empty. There is no shuffle, so null and duplicate ids pass through.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((tuple(model), script_table()))

    def predict_partition(batches: Batches) -> Batches:
        fields, scripts = model_bc.value
        span_type = pa.struct(zip(_SPAN_FIELDS, (pa.int64(), pa.int64(), pa.string())))
        for batch in _slice_batches(batches, SLICE_CELLS // max(len(fields[0]), 1)):
            words = WordBatch(batch["data"].to_pylist(), scripts)
            langs, scores, spans = zip(
                *_predict_languages(words, LanguageModel(*fields), switch_penalty)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(langs, pa.string()),
                    "score": pa.array(scores, pa.float64()),
                    "spans": pa.array(spans, pa.list_(span_type)),
                }
            )

    return map_batches(
        docs.select(doc_id(), text_bytes()), predict_partition, _RESULT_SCHEMA
    )


def script_table() -> np.ndarray:
    """Build a code point lookup table: one-based script id for letters, -1 for marks, else 0."""
    categories = "".join(
        [unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)]
    )
    categories = np.frombuffer(categories.encode(), "S1")
    table = np.full(len(categories), NUM_SCRIPTS - 1, np.int8)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script
    table[categories != b"L"] = 0
    table[categories == b"M"] = -1
    return table


class WordBatch:
    """A batch of texts tokenized into dictionary-encoded words.

    For each word, ``text`` is the index of its text, ``start`` and ``stop`` are its offsets in that
    text, and ``kind`` is its id in the batch vocabulary. ``script`` holds the script of each
    vocabulary entry, and ``counts`` holds the number of words in each text.
    """

    def __init__(self, texts: Sequence[bytes], scripts: np.ndarray):
        decoded = [data.decode(errors="replace") for data in texts]
        code_points = _to_code_points(" ".join(["", *decoded, ""]))
        script = scripts[code_points]
        if (is_mark := script < 0).any():
            script = script[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
            ]
        bounds = np.flatnonzero(script[1:] != script[:-1]) + 1
        starts = bounds[script[bounds] > 0]
        stops = bounds[script[bounds - 1] > 0]
        text_starts = np.cumsum([1] + [len(text) + 1 for text in decoded])
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.start, self.stop = (
            starts - text_starts[self.text],
            stops - text_starts[self.text],
        )

        byte_offsets = (4 * np.r_[0, (stops - starts).cumsum()]).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(code_points[script > 0]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.kind = encoded.indices.to_numpy()
        self.script = np.zeros(len(encoded.dictionary), int)
        self.script[self.kind] = script[starts]
        self._spellings = encoded.dictionary

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash bucket of every lowercased n-gram in the vocabulary."""
        sep = "  ".encode("utf-32-le")
        padded = sep.join([b"", *self._spellings.to_pylist(), b""]).decode("utf-32-le")[
            1:-1
        ]
        code_points = _to_code_points(padded.lower())
        char_word_ids = ((code_points == ord(" ")).cumsum(dtype=np.int32) - 1) // 2
        hashes = np.zeros(len(code_points), np.uint32)
        word_ids = []
        buckets = []
        for offset in range(MAX_NGRAM_LENGTH):
            shifted = code_points[offset:]
            hashes = (hashes[: len(shifted)] + shifted) * np.uint32(0x9E3779B1)
            in_same_word = char_word_ids[: len(shifted)] == char_word_ids[offset:]
            word_ids.append(char_word_ids[offset:][in_same_word])
            buckets.append(hashes[in_same_word] >> (32 - BUCKET_BITS))
        return np.concatenate(word_ids), np.concatenate(buckets)


def viterbi(
    scores: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    block_words: int = BLOCK_WORDS,
) -> np.ndarray:
    """Return the best label for each word in concatenated texts of ``counts`` words each.

    ``scores[word_ids[i]]`` holds word i's score for each label. ``block_words`` affects only
    performance, not the result. Backtracking takes one search per span.
    """
    best_labels, can_stay = _viterbi_forward(
        scores, word_ids, counts, penalty, block_words
    )
    stay_masks = [column.tobytes() for column in can_stay.T]
    labels = np.zeros(len(word_ids), int)
    stops = counts.cumsum()
    for text_start, stop in zip((stops - counts).tolist(), stops.tolist()):
        while stop > text_start:
            label = best_labels[stop - 1]
            start = max(
                stay_masks[label].rfind(False, text_start, stop) + 1, text_start
            )
            labels[start:stop], stop = label, start
    return labels


def _viterbi_forward(
    scores: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    block_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best label so far at each word and a mask of labels within ``penalty`` of it.

    Texts are split into blocks that advance in lockstep, so each step is vectorized over the whole
    batch. A block is recomputed until its initial state matches the previous block's final state.
    No label trails the best by more than the penalty, so a wrong initial state converges quickly
    and two passes usually suffice (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    positions = np.arange(len(word_ids)) - np.repeat(counts.cumsum() - counts, counts)
    block_starts = np.flatnonzero(positions % block_words == 0)
    lengths = np.diff(block_starts, append=len(word_ids))
    is_continuation = np.append(positions[block_starts] > 0, False)
    initial_states = np.zeros((len(block_starts) + 1, scores.shape[1]), scores.dtype)
    best_labels = np.zeros(len(word_ids), int)
    can_stay = np.zeros((len(word_ids), scores.shape[1]), bool)
    stale, passes = np.arange(len(block_starts)), 0
    while len(stale):
        # If convergence is slow, defer blocks with a stale predecessor to keep the work linear.
        ready = stale if passes < EAGER_PASSES else stale[~np.isin(stale - 1, stale)]
        ready = ready[np.argsort(-lengths[ready], kind="stable")]
        active_counts = np.searchsorted(
            -lengths[ready], -np.arange(lengths[ready[0]])
        ).tolist()
        states = initial_states[ready]
        starts = block_starts[ready]
        for step, n_active in enumerate(active_counts):
            indices = starts[:n_active] + step
            path_scores = states[:n_active] + scores.take(word_ids[indices], axis=0)
            best_labels[indices] = best = path_scores.argmax(axis=1)
            path_scores -= path_scores[np.arange(n_active), best, None]
            can_stay[indices] = path_scores >= -penalty
            np.maximum(path_scores, -penalty, out=states[:n_active])
        changed = is_continuation[ready + 1] & (
            initial_states[ready + 1] != states
        ).any(axis=1)
        initial_states[ready[changed] + 1] = states[changed]
        stale = np.union1d(np.setdiff1d(stale, ready), ready[changed] + 1)
        passes = passes + 1
    return best_labels, can_stay


def _slice_batches(batches: Batches, size: int) -> Batches:
    """Split batches into slices whose texts start within ``size`` bytes of each other."""
    for batch in batches:
        lengths = pc.binary_length(batch["data"]).to_numpy()
        starts = np.unique(
            (lengths.cumsum() - lengths) // max(size, 1), return_index=True
        )[1]
        yield from (batch[a:b] for a, b in zip(starts, [*starts[1:], len(batch)]))


def _predict_languages(
    words: WordBatch, model: LanguageModel, penalty: float
) -> Iterator[tuple[str, float, list]]:
    """Yield the predicted language, score and spans for each text."""
    if not model.languages:
        yield from [(UNDETERMINED, 0.0, [])] * len(words.counts)
        return
    scores = _word_scores(words, model)
    labels = viterbi(scores, words.kind, words.counts, penalty)
    for end, count in zip(words.counts.cumsum(), words.counts):
        if not count:
            yield UNDETERMINED, 0.0, []
            continue
        text_slice = slice(end - count, end)
        label, start, stop = (
            labels[text_slice],
            words.start[text_slice],
            words.stop[text_slice],
        )
        n_letters = np.bincount(label, stop - start)
        dominant = n_letters.argmax()
        totals = scores[words.kind[text_slice][label == dominant]].sum(
            axis=0, dtype=float
        )
        probability = np.exp(totals[dominant] - np.logaddexp.reduce(totals))
        bounds = [0, *(np.flatnonzero(label[1:] != label[:-1]) + 1), count]
        spans = [
            (start[a], stop[b - 1], model.languages[label[a]])
            for a, b in zip(bounds, bounds[1:])
        ]
        yield model.languages[dominant], probability * n_letters[
            dominant
        ] / n_letters.sum(), spans


def _word_scores(words: WordBatch, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods by word id and language, relative to each word's best candidate."""
    word_ids, buckets = words.ngrams()
    buckets %= model.log_probabilities.shape[1]
    scores = np.empty((len(words.script), len(model.languages)), np.float32)
    for i, weights in enumerate(model.log_probabilities):
        scores[:, i] = (
            np.bincount(word_ids, weights[buckets], len(scores)) / MAX_NGRAM_LENGTH
        )
    excluded = ~model.candidates.T[words.script]
    scores[excluded] = -np.inf
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE)
    scores[excluded] = -np.inf
    return scores


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
