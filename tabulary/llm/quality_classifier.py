"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is either good or bad. Its emission score depends on its own features and those of the
adjacent lines, and learned transition weights couple neighbouring labels. A document's score is the
length-weighted mean of its lines' marginal probabilities of being good.

Labels are per document, so each training line inherits its document's label. On that data alone the
CRF would learn that labels never change, so some training documents are augmented by splicing in a
few lines from a document with the opposite label.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tabulary.llm.batches import Batches, map_batches
from tabulary.llm.corpus import doc_id, text_bytes
from tabulary.runtime import materialize

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_LINES = 150_000

# Fraction of training documents to augment, and the maximum number of lines spliced into each.
SPLICED_SHARE = 0.5
SPLICED_LINES = 3

# The fraction of a line's bytes in each of these classes is a feature.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]=_~^\\/@",
    bytes(range(128, 256)),
)
_KIND_OF_BYTE = bytes(
    next((n for n, kind in enumerate(_BYTE_KINDS) if byte in kind), 255)
    for byte in range(256)
)
NUM_FEATURES = len(_BYTE_KINDS) + 9


@dataclass(frozen=True)
class LineModel:
    """CRF weights for current, previous and next line features, a bias, and 2 x 2 transitions."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def evidence(self, features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
        """Return emission scores: each line's log-odds of being good, ignoring adjacent labels."""
        return (
            _add_context_features((features - self.mean) / self.scale, line_counts)
            @ self.weights[:-4]
        )

    @property
    def transitions(self) -> np.ndarray:
        """Transition log-weights, indexed by [previous label, next label]."""
        return self.weights[-4:].reshape(2, 2)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    l2_penalty: float = 3.0,
) -> LineModel:
    """Fit the CRF by penalised maximum likelihood on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Whole documents are sampled in hash order, up to ``max_documents`` and ``max_lines`` total
    lines. Null labels, null ids and conflicting labels are excluded. With no training data, the
    model assigns every line a probability of 0.5.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .select("doc_id", col("label").cast("int"), xxhash64("doc_id").alias("lot"))
        .orderBy("lot")
        .limit(max_documents)
    )

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            matrices = [line_features(data)[0] for data in batch["data"].to_pylist()]
            yield (
                batch.select(["lot", "label"])
                .append_column("lines", pa.array(map(len, matrices), pa.int64()))
                .append_column(
                    "features", pa.array([m.tobytes() for m in matrices], pa.binary())
                )
            )

    texts = docs.select(doc_id(), text_bytes()).join(
        broadcast(sampled_labels), "doc_id"
    )
    doc_features = map_batches(
        texts, extract_features, "lot long, label int, lines long, features binary"
    )
    order_cols = ("lot", "features")
    cumulative_window = Window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        materialize(doc_features.filter(col("lines").between(1, max_lines)))
        .orderBy(*order_cols)
        .limit(max_documents)
        .withColumn("so_far", F.sum("lines").over(cumulative_window))
        .filter(col("so_far") <= max_lines)
        .collect()
    )
    if not sample:
        return LineModel(
            np.zeros(NUM_FEATURES),
            np.ones(NUM_FEATURES),
            np.zeros(3 * NUM_FEATURES + 5),
        )
    matrices = [
        np.frombuffer(row.features, np.float32).reshape(-1, NUM_FEATURES)
        for row in sample
    ]
    matrices, line_labels = zip(
        *_splice_documents(matrices, np.array([row.label for row in sample]))
    )
    line_counts = np.array([len(matrix) for matrix in matrices])
    return _fit_crf(
        np.concatenate(matrices, dtype=float),
        line_counts,
        np.concatenate(line_labels),
        l2_penalty,
    )


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``line_scores`` for each input row.

    ``line_scores`` holds the marginal of each non-blank line. Null and blank texts score 0.
    There is no shuffle, so null and duplicate ids pass through.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            matrices, lengths = zip(*map(line_features, batch["data"].to_pylist()))
            line_counts, lengths = np.array([len(x) for x in lengths]), np.concatenate(
                lengths
            )
            logits = model.evidence(np.concatenate(matrices), line_counts)
            marginals = forward_backward(logits, model.transitions, line_counts)[0]
            doc_idx = np.repeat(np.arange(len(line_counts)), line_counts)
            weighted_sums = np.bincount(doc_idx, marginals * lengths, len(line_counts))
            scores = weighted_sums / np.maximum(
                np.bincount(doc_idx, lengths, len(line_counts)), 1
            )
            line_scores = pa.ListArray.from_arrays(
                np.r_[0, line_counts.cumsum()].astype(np.int32), marginals
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores.clip(0, 1),
                    "line_scores": line_scores,
                }
            )

    texts = docs.select(doc_id(), text_bytes())
    return map_batches(
        texts, score_batches, "doc_id long, score double, line_scores array<double>"
    )


def line_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per non-blank line, and the lengths of those lines."""
    rows, lengths, seen = [], [], set()
    inverse_length = 100 / (100 + len(data))
    for line in data.split(b"\n"):
        if not (words := line.split()):
            continue
        size, byte_kinds = len(line), line.translate(_KIND_OF_BYTE)
        rows.append(
            [byte_kinds.count(n) / size for n in range(len(_BYTE_KINDS))]
            + [
                log1p(size),
                log1p(size / len(words)),
                1 - len(set(words)) / len(words),
                1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
                words[0][:1].isupper(),
                words[-1].endswith(b"."),
                line in seen,
                size / len(data),
                inverse_length,
            ]
        )
        lengths.append(size)
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, NUM_FEATURES), np.array(
        lengths, float
    )


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, line_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward inference on concatenated chains with lengths ``line_counts``.

    Returns each line's marginal probability of being good, the expected transition counts, and the
    sum of the chains' log partition functions.
    """
    n_before, n_after = _line_positions(line_counts)
    emissions = np.stack([np.zeros_like(logits), logits], axis=1)
    potentials = emissions[:, None, :] + transitions * (n_before > 0)[:, None, None]
    forward = _log_prefix_products(potentials, n_before)[:, 0]
    next_potentials = (
        np.roll(potentials, -1, axis=0).transpose(0, 2, 1)
        * (n_after > 0)[:, None, None]
    )
    backward = _log_prefix_products(next_potentials[::-1], n_after[::-1])[::-1, 0]
    state_scores = forward + backward
    log_z = np.logaddexp(state_scores[:, 0], state_scores[:, 1])
    edge_ends = np.flatnonzero(n_before)
    edge_scores = (
        forward[edge_ends - 1, :, None]
        + potentials[edge_ends]
        + backward[edge_ends, None, :]
    )
    expected_counts = np.exp(edge_scores - log_z[edge_ends, None, None]).sum(axis=0)
    return (
        np.exp(state_scores[:, 1] - log_z),
        expected_counts,
        float(log_z[n_after == 0].sum()),
    )


def _log_prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the prefix products of each chain's matrices in log space.

    Uses a parallel scan with doubling block sizes, so long texts need few array operations.
    """
    products, width = matrices.copy(), 1
    while len(right_idx := np.flatnonzero(positions & width)):
        left = products[right_idx - (positions[right_idx] & (width - 1)) - 1]
        right = products[right_idx]
        products[right_idx] = np.logaddexp(
            left[:, :, :1] + right[:, :1, :], left[:, :, 1:] + right[:, 1:, :]
        )
        width *= 2
    return products


def _line_positions(line_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of lines before and after each line within its document."""
    doc_ends = np.repeat(line_counts.cumsum(), line_counts)
    line_idx = np.arange(line_counts.sum())
    return (
        line_idx - doc_ends + np.repeat(line_counts, line_counts),
        doc_ends - line_idx - 1,
    )


def _add_context_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    n_before, n_after = _line_positions(line_counts)
    prev_features = np.roll(features, 1, axis=0) * (n_before > 0)[:, None]
    next_features = np.roll(features, -1, axis=0) * (n_after > 0)[:, None]
    return np.hstack(
        [features, prev_features, next_features, np.ones((len(features), 1))]
    )


def _splice_documents(
    matrices: list[np.ndarray], labels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each document's features and line labels, randomly splicing in opposite-label lines."""
    rng = np.random.default_rng(0)
    donors = [np.flatnonzero(labels != value) for value in (0, 1)]
    for matrix, label in zip(matrices, labels):
        line_labels = np.full(len(matrix), label)
        if len(donors[label]) and rng.random() < SPLICED_SHARE:
            donor = matrices[rng.choice(donors[label])]
            position = rng.integers(len(matrix) + 1)
            lines = donor[rng.integers(len(donor)) :][: rng.integers(SPLICED_LINES) + 1]
            matrix = np.insert(matrix, position, lines, axis=0)
            line_labels = np.insert(line_labels, position, [1 - label] * len(lines))
            # Recompute the last two features, which depend on the document's total length.
            sizes = np.expm1(matrix[:, len(_BYTE_KINDS)])
            matrix[:, -2], matrix[:, -1] = sizes / sizes.sum(), 100 / (
                100 + sizes.sum()
            )
        yield matrix, line_labels


def _fit_crf(
    features: np.ndarray, line_counts: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LineModel:
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    inputs = _add_context_features((features - mean) / scale, line_counts)
    edge_ends = np.flatnonzero(_line_positions(line_counts)[0])
    observed = np.r_[
        labels @ inputs,
        np.bincount(2 * labels[edge_ends - 1] + labels[edge_ends], minlength=4),
    ]

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, transition_counts, log_z = forward_backward(
            inputs @ weights[:-4], weights[-4:].reshape(2, 2), line_counts
        )
        expected = np.r_[marginals @ inputs, transition_counts.ravel()]
        loss = log_z - observed @ weights + l2_penalty / 2 * weights @ weights
        return loss, expected - observed + l2_penalty * weights

    return LineModel(mean, scale, _minimise(loss_and_grad, np.zeros(len(observed))))


def _minimise(
    objective: Callable[[np.ndarray], Sequence], x: np.ndarray, max_iter: int = 150
) -> np.ndarray:
    """Run BFGS with backtracking on a strictly convex ``objective`` returning (loss, gradient)."""
    loss, grad = objective(x)
    identity = np.eye(len(x))
    inv_hessian = identity / max(np.linalg.norm(grad), 1)
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        if -(grad @ step) < 1e-6 * max(loss, 1):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        grad_diff = trial[1] - grad
        projection = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_diff
        )
        x, (loss, grad) = x + step, trial
    return x
