"""A word-level convolutional text classifier (Kim, 2014), implemented in NumPy.

Each word vector is the mean of hashed embeddings: one for the full word and one for each of several
short prefixes, so that words with the same stem share features. Filters of several widths are
convolved over the vectors and max-pooled per text, and a linear layer produces the logit.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tabulary.llm.batches import mix64
from tabulary.llm.terms import Terms

BUCKET_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7, 8)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Windows convolved per block. Bounds memory for texts of any length without affecting results.
BLOCK_WINDOWS = 1 << 14

BATCH_SIZE = 32
LEARNING_RATE = 0.03
WORD_DROPOUT = 0.1

# Buckets with at least this document frequency are initialized randomly, the rest with zeros.
COMMON_DOC_FREQUENCY = 30

_MAX_WIDTH = max(WIDTHS)
# All filters are stored at the maximum width; narrower filters are zero-padded.
_FILTER_WIDTHS = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
_FILTER_MASK = np.arange(_MAX_WIDTH * DIMENSIONS) < DIMENSIONS * _FILTER_WIDTHS[:, None]


class Texts(NamedTuple):
    """A flattened batch: hash buckets per distinct word, word indices, and word counts per text."""

    buckets: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, terms: Terms) -> "Texts":
        """Hash a batch's terms into embedding buckets."""
        prefixes = np.array(terms.spellings, "S8").view("<u8")
        hashes = [
            np.fromiter(
                map(xxh3_64_intdigest, terms.spellings), np.uint64, len(prefixes)
            )
        ]
        hashes += [
            mix64(mix64(prefixes & np.uint64(256**n - 1)) + np.uint64(n))
            for n in PREFIX_BYTES
        ]
        buckets = (np.array(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        return cls(buckets, terms.numbers, terms.counts)

    def chosen(self, mask: np.ndarray) -> "Texts":
        """Return the texts selected by a boolean mask."""
        return Texts(
            self.buckets, self.words[np.repeat(mask, self.counts)], self.counts[mask]
        )

    def each(self) -> list[np.ndarray]:
        """Split the word indices into one array per text."""
        return np.split(self.words, self.counts.cumsum())[:-1]


@dataclass
class Network:
    """CNN parameters: the embedding table, the filters and their biases, and the output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray) -> "Network":
        """Build a network from views of ``table``, so that training updates the table in place."""
        embeddings, dense_params = np.split(table, [1 << BUCKET_BITS])
        sizes = [_FILTER_MASK.size, len(_FILTER_MASK), len(_FILTER_MASK), 1]
        filters, *other_params, _ = np.split(dense_params.ravel(), np.cumsum(sizes))
        return cls(embeddings, filters.reshape(_FILTER_MASK.shape), *other_params)

    def table(self) -> np.ndarray:
        """Copy all parameters into one zero-padded array with ``DIMENSIONS`` columns."""
        values = np.concatenate([param.ravel() for param in vars(self).values()])
        return np.pad(values, (0, -len(values) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def logits(self, texts: Texts) -> np.ndarray:
        """Return one logit per text. A text with no words gets the intercept."""
        vectors = self._vectors(texts.buckets)
        text_indices = _padded_text_indices(texts.counts)
        words = _pad_words(texts.words, texts.counts)
        pooled = np.zeros((len(self.filters), len(texts.counts)), np.float32)
        for offset in range(0, len(words), BLOCK_WINDOWS):
            activations = self._convolve(
                vectors, words[offset : offset + BLOCK_WINDOWS + _MAX_WIDTH - 1]
            )
            block = text_indices[offset : offset + activations.shape[1]]
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            block_max = np.maximum.reduceat(activations, starts, axis=1)
            pooled[:, block[starts]] = np.maximum(pooled[:, block[starts]], block_max)
        return self.weights.astype(float) @ pooled + self.intercept

    def gradients(
        self, texts: Texts, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding rows to update and the mean log loss gradient for each parameter.

        The embedding gradient is sparse because max pooling selects one window per text and filter.
        """
        vectors = self._vectors(texts.buckets)
        words = _pad_words(texts.words, texts.counts)
        starts = np.r_[0, (texts.counts + _MAX_WIDTH).cumsum()]
        maxima = [
            self._peaks(vectors, words[:stop], start)
            for start, stop in zip(starts, starts[1:])
        ]
        max_indices, pooled = map(np.array, zip(*maxima))
        logit_grads = (sigmoid(pooled @ self.weights + self.intercept) - labels) / len(
            labels
        )
        activation_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        windows = words[max_indices[..., None] + np.arange(_MAX_WIDTH)]
        inputs = vectors[windows].reshape(*max_indices.shape, -1)
        filter_grads = np.einsum("tf,tfi->fi", activation_grads, inputs) * _FILTER_MASK
        word_grads = (activation_grads[..., None] * self.filters).reshape(
            *windows.shape, DIMENSIONS
        )
        has_grad = (windows >= 0) & word_grads.any(axis=-1)
        rows, inverse = np.unique(
            texts.buckets[:, windows[has_grad]], return_inverse=True
        )
        embedding_grads = np.zeros((len(rows), DIMENSIONS))
        np.add.at(embedding_grads, inverse, word_grads[has_grad] / len(texts.buckets))
        output_grads = [logit_grads @ pooled, logit_grads.sum(keepdims=True)]
        return rows, [
            embedding_grads,
            filter_grads,
            activation_grads.sum(axis=0),
            *output_grads,
        ]

    def _peaks(
        self, vectors: np.ndarray, words: np.ndarray, start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the index and value of each filter's maximum activation from ``start`` onward."""
        max_indices = np.full(len(self.filters), start)
        pooled = np.zeros_like(self.biases)
        for offset in range(start, len(words) - _MAX_WIDTH, BLOCK_WINDOWS):
            activations = self._convolve(
                vectors, words[offset : offset + BLOCK_WINDOWS + _MAX_WIDTH - 1]
            )
            block_argmax = activations.argmax(axis=1)
            block_max = activations[np.arange(len(block_argmax)), block_argmax]
            max_indices = np.where(
                block_max > pooled, offset + block_argmax, max_indices
            )
            pooled = np.maximum(pooled, block_max)
        return max_indices, pooled

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        """Return one vector per distinct word, plus a trailing zero vector for padding."""
        vectors = np.zeros((buckets.shape[1] + 1, DIMENSIONS), self.embeddings.dtype)
        for row in buckets:
            vectors[:-1] += self.embeddings.take(row, axis=0)
        return vectors / len(buckets)

    def _convolve(self, vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Apply each filter to every full window. Windows that start in padding yield zero."""
        embedded = vectors.take(words, axis=0)
        n = max(len(words) - _MAX_WIDTH + 1, 0)
        windows = np.hstack(
            [embedded[shift : shift + n] for shift in range(_MAX_WIDTH)]
        )
        activations = self.filters @ windows.T
        activations += self.biases[:, None]
        activations[:, np.flatnonzero(words[:n] < 0)] = 0
        return activations


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def train_rmsprop(
    network: Network,
    texts: Texts,
    labels: np.ndarray,
    min_steps: int,
    progress_range: tuple[float, float],
    rng: np.random.Generator,
) -> None:
    """Train a network in place with RMSProp on class-balanced mini-batches.

    Runs enough steps to sample every text at least once. The learning rate decays linearly over
    ``progress_range``, the start and end fractions of overall training. Word dropout prevents the
    network from memorizing a text by a single word.
    """
    sequences, params, half_batch = (
        texts.each(),
        list(vars(network).values()),
        BATCH_SIZE // 2,
    )
    mean_squares = [np.zeros(param.shape, param.dtype) for param in params]
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    steps = max(min_steps, -(-max(map(len, class_indices)) // half_batch))
    queues = [
        np.concatenate(
            [
                rng.permutation(indices)
                for _ in range(-(-steps * half_batch // len(indices)))
            ]
        )
        for indices in class_indices
    ]
    for step, progress in enumerate(
        np.linspace(*progress_range, steps, endpoint=False)
    ):
        batch_indices = np.concatenate(
            [queue[step * half_batch : (step + 1) * half_batch] for queue in queues]
        )
        inputs = [
            sequences[i][rng.random(len(sequences[i])) >= WORD_DROPOUT]
            for i in batch_indices
        ]
        distinct, words = np.unique(np.concatenate(inputs), return_inverse=True)
        batch = Texts(
            texts.buckets[:, distinct], words, np.array([len(text) for text in inputs])
        )
        rows, gradients = network.gradients(batch, labels[batch_indices])
        learning_rate = LEARNING_RATE * (1 - progress)
        for param, mean_square, gradient in zip(params, mean_squares, gradients):
            index = rows if param is network.embeddings else slice(None)
            mean_square[index] = 0.9 * mean_square[index] + 0.1 * gradient**2
            param[index] -= (
                learning_rate * gradient / (np.sqrt(mean_square[index]) + 1e-4)
            )


def warm_start(holders: np.ndarray) -> Network:
    """Initialize a network whose first embedding dimension measures association with label 1.

    ``holders`` contains document frequencies by label and bucket.

    With random initialization, the few informative words in a long text would rarely be selected by
    max pooling, and only selected words receive gradients. Common words are still initialized
    randomly so that wider filters can distinguish them.
    """
    rng = np.random.default_rng(0)
    holders = holders.astype(float)
    expected = holders[0] * holders[1].sum() / max(holders[0].sum(), 1)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    # With a million buckets, many reach twice their expected document frequency by chance.
    embeddings[:, 0] = 2 * np.log((holders[1] / (2 * expected + 2)).clip(1))
    common_buckets = np.flatnonzero(holders.sum(axis=0) >= COMMON_DOC_FREQUENCY)
    embeddings[common_buckets, 1:] = rng.normal(
        size=(len(common_buckets), DIMENSIONS - 1)
    )
    filters = rng.normal(0, 0.2, _FILTER_MASK.shape).astype(np.float32)
    filters[:, 0] += 1
    filters *= _FILTER_MASK
    weights = np.full(len(filters), 4 / len(filters), np.float32)
    return Network(
        embeddings, filters, np.zeros_like(weights), weights, np.float32([-4])
    )


def _pad_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pad each text with -1 so that no convolution window spans two texts."""
    return np.insert(words, np.repeat(counts.cumsum(), _MAX_WIDTH), -1)


def _padded_text_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts + _MAX_WIDTH)
