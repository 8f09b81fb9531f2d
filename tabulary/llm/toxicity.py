"""Score toxicity with a convolutional network and per-language decision thresholds.

Logits are distributed differently for languages with few labelled texts than for those with many.
A held-out calibration set is therefore used to estimate, per language, the logit at which a text is
50% likely to be toxic. Language is detected from the words, so a score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    isnotnull,
    length,
    lit,
    pmod,
    xxhash64,
)

from tabulary.llm.batches import Batches, Shared, map_batches
from tabulary.llm.cnn_training import share, tally, extract_texts, train
from tabulary.llm.corpus import doc_id, stored, text_bytes
from tabulary.llm.text_cnn import Network, Texts, sigmoid
from tabulary.operators.joins import prefilter_by_bitmap

# Size limits for one task's training batch. Larger datasets are split into more batches.
BATCH_DOCUMENTS = 4000
BATCH_BYTES = 10 * 1024 * 1024

# One in this many texts, selected by hash, is held out for calibration.
CALIBRATION_FOLD = 5

# Calibration logits are aggregated into a histogram with this many bins per unit.
LOGIT_STEPS = 256

# Languages below this fraction of the labelled texts share a single threshold.
MIN_LANGUAGE_SHARE = 0.01
LANGUAGE_BUCKETS = 1 << 15

# Precision of the normal prior that shrinks each language's threshold toward the global one.
THRESHOLD_PRIOR = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with per-language thresholds and log-probabilities of hashed words."""

    network: Network
    word_odds: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        thresholds = self.thresholds[detect_languages(texts, self.word_odds)]
        return sigmoid(self.network.logits(texts) - thresholds) * (texts.counts > 0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = BATCH_DOCUMENTS,
    max_bytes: int = BATCH_BYTES,
) -> ToxicityModel | None:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1), or return None if either class is missing.

    Every labelled document, regardless of length, is used for training or threshold calibration.
    ``max_documents`` and ``max_bytes`` only size the per-task training batches. Labels that are
    null, have a null id or conflict with each other are dropped. The labelled documents' ``lang``
    column, if present, is used to train language detection.
    """
    examples = _build_labelled_examples(docs, labels)
    is_holdout = pmod("key", CALIBRATION_FOLD) == 0
    class_stats = (
        examples.groupBy("label").agg(F.count("*"), every(is_holdout)).collect()
    )
    if len(class_stats) < 2:
        return None
    # Training needs both classes, so do not hold out a class that falls entirely within the fold.
    is_holdout &= ~col("label").isin(
        [label for label, _, all_held_out in class_stats if all_held_out]
    )
    word_log_probs = _fit_word_log_probs(
        examples, sum(count for _, count, _ in class_stats)
    )
    network = train(examples.filter(~is_holdout), max_documents, max_bytes)
    thresholds = _calibrate_thresholds(
        examples.filter(is_holdout), network, word_log_probs
    )
    return ToxicityModel(network, word_log_probs, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each input row; 0.5 or higher means toxic.

    Texts are never truncated. Null texts and texts with no words score 0, as do all texts if
    ``model`` is None. There is no shuffle, so null and duplicate ids pass through.
    """
    if model is None:
        return docs.select(doc_id(), lit(0.0).alias("score"))
    model_broadcast = Shared(
        docs.sparkSession, [vars(model.network), model.word_odds, model.thresholds]
    )

    def score_partition(batches: Batches) -> Batches:
        layers, *calibration = model_broadcast.value
        scorer = ToxicityModel(Network(**layers), *calibration)
        for batch in batches:
            texts = extract_texts(batch)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scorer.scores(texts)}
            )

    return map_batches(
        docs.select(doc_id(), text_bytes()),
        score_partition,
        "doc_id long, score double",
    )


def detect_languages(texts: Texts, word_log_probs: np.ndarray) -> np.ndarray:
    """Return each text's most likely language as a row index into ``word_log_probs``."""
    text_indices = np.repeat(np.arange(len(texts.counts)), texts.counts)
    buckets = (texts.buckets[0] % LANGUAGE_BUCKETS)[texts.words]
    log_likelihoods = [
        np.bincount(text_indices, row.take(buckets), len(texts.counts))
        for row in word_log_probs
    ]
    return np.argmax(log_likelihoods, axis=0)


def fit_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Find the MAP threshold by bisection, under a normal prior with mean ``prior``."""
    low, high = prior - 50, prior + 50
    while high - low > 1e-6:
        middle = (low + high) / 2
        residual = weights @ (sigmoid(logits - middle) - labels)
        low, high = (
            (middle, high)
            if residual > THRESHOLD_PRIOR * (middle - prior)
            else (low, middle)
        )
    return low


def _build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated examples with ``key``, ``label``, ``data``, ``size`` and ``lang``."""
    valid_labels = stored(
        labels.filter(col("toxic").isin(0, 1) & isnotnull("doc_id"))
        .groupBy(doc_id())
        .agg(F.min("toxic").cast("int").alias("label"), F.max("toxic").alias("highest"))
        .filter("label = highest")
    )
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    doc_texts = docs.select(
        doc_id(), text_bytes(), coalesce(lang, lit("")).alias("lang")
    )
    return stored(
        prefilter_by_bitmap(doc_texts, valid_labels, "doc_id")
        .join(valid_labels, "doc_id")
        .groupBy("doc_id", "label", "data")
        .agg(F.min("lang").alias("lang"))
        .withColumns({"key": xxhash64("doc_id", "data"), "size": length("data")})
        .drop("doc_id")
    )


def _fit_word_log_probs(examples: DataFrame, total: int) -> np.ndarray:
    """Fit smoothed log-probabilities by language and word bucket. Rare languages share a row."""
    lang_counts = examples.groupBy("lang").count()
    common_langs = sorted(
        lang_counts.filter(col("count") >= MIN_LANGUAGE_SHARE * total).collect()
    )
    lang_to_index = {lang: i for i, (lang, _) in enumerate(common_langs)}
    has_rare = sum(count for _, count in common_langs) < total

    def update_counts(counts: np.ndarray, texts: Texts, batch: pa.RecordBatch) -> None:
        rows = [
            lang_to_index.get(lang, len(lang_to_index))
            for lang in batch["lang"].to_pylist()
        ]
        buckets = texts.buckets[0, texts.words] % LANGUAGE_BUCKETS
        np.add.at(
            counts.ravel(),
            np.repeat(rows, texts.counts) * LANGUAGE_BUCKETS + buckets,
            1,
        )

    counts = tally(
        examples, (len(lang_to_index) + has_rare, LANGUAGE_BUCKETS), update_counts
    )
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
    return np.log(0.9 * frequencies + 0.1 / LANGUAGE_BUCKETS)


def _calibrate_thresholds(
    holdout: DataFrame, network: Network, word_log_probs: np.ndarray
) -> np.ndarray:
    """Fit each language's threshold using all held-out examples."""
    spark = holdout.sparkSession
    load_params = share(spark, network.table())
    log_probs_broadcast = Shared(spark, word_log_probs)

    def predict_partition(batches: Batches) -> Batches:
        local_network = Network.of(load_params())
        for batch in batches:
            texts = extract_texts(batch)
            bins = np.rint(local_network.logits(texts) * LOGIT_STEPS).astype(np.int64)
            languages = detect_languages(texts, log_probs_broadcast.value)
            yield pa.record_batch(
                {"language": languages, "step": bins, "label": batch["label"]}
            )

    predictions = map_batches(
        holdout, predict_partition, "language long, step long, label int"
    )
    histogram = predictions.groupBy(predictions.columns).count().toArrow()
    histogram = histogram.sort_by([(name, "ascending") for name in predictions.columns])
    languages, bins, labels, counts = (
        column.to_numpy() for column in histogram.columns
    )
    samples = np.array([bins / LOGIT_STEPS, labels, counts])
    global_threshold = fit_threshold(*samples, prior=0.0)
    return np.array(
        [
            fit_threshold(*samples[:, languages == i], global_threshold)
            for i in range(len(word_log_probs))
        ]
    )
