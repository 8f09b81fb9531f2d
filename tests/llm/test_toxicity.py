import random

import numpy as np
import pytest

from tabulary.llm import cnn_training, text_cnn, toxicity
from tabulary.llm.terms import split_terms
from tabulary.llm.text_cnn import DIMENSIONS, FILTERS_PER_WIDTH, WIDTHS, Network, Texts
from tabulary.llm.toxicity import (
    fit_threshold,
    fit_toxicity_model,
    detect_languages,
    score_toxicity,
)
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

LABEL_SCHEMA = "doc_id long, toxic int"

# Two synthetic languages with made-up insults. The insult in "bb" is a bigram whose words
# are non-toxic on their own.
SYLLABLES = {"aa": "ka lo mi nu pe ra", "bb": "sch ung keit ber ich"}
INSULTS = {"aa": ["grubwit"], "bb": ["du wurx"]}
HARMLESS = {"aa": [], "bb": ["du", "wurx"]}


def document(n):
    lang = "aa" if n % 2 else "bb"
    is_toxic = n % 3 == 0
    rng = random.Random(n)
    words = random_text(n, 30, SYLLABLES[lang]).split()
    for i, word in enumerate((INSULTS if is_toxic else HARMLESS)[lang]):
        words.insert(15 * i + rng.randrange(10), word)
    return n, " ".join(words), lang


def tokenize_texts(texts):
    return Texts.of(split_terms([text.encode() for text in texts]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(document, range(3000)), *((*row, None) for row in edge_case_rows())]
    labels = [(n, int(n % 3 == 0)) for n in range(3000)]
    labels += [(None, 1), (1, None), (2, 1), (9001, 0), (9004, 0), (9005, 0)]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    return fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(1)
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    filters = rng.normal(0, 0.3, (len(widths), max(WIDTHS) * DIMENSIONS))
    filters *= np.arange(filters.shape[1]) < DIMENSIONS * widths[:, None]
    embeddings = rng.normal(size=(1 << text_cnn.BUCKET_BITS, DIMENSIONS))
    return Network(
        embeddings, filters, *rng.normal(0, 0.3, (2, len(widths))), np.ones(1)
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples with a combined vocabulary of thousands of words."""
    rows = [
        (n, n % 2, data := random_text(n, 30).encode(), len(data)) for n in range(1200)
    ]
    return spark.createDataFrame(
        rows, "key long, label int, data binary, size int"
    ).coalesce(2)


def test_logits_match_naive_convolution(network, monkeypatch):
    monkeypatch.setattr(text_cnn, "BLOCK_WINDOWS", 7)
    texts = tokenize_texts(
        [
            random_text(n, n_words)
            for n, n_words in enumerate([0, 1, 40, 2, 0, 0, 11, 5])
        ]
    )
    expected = []
    for words in texts.each():
        vectors = [
            network.embeddings[texts.buckets[:, word]].mean(axis=0) for word in words
        ]
        padded = np.concatenate([*vectors, np.zeros(network.filters.shape[1])])
        pooled = np.zeros(len(network.filters))
        for offset in range(0, DIMENSIONS * len(words), DIMENSIONS):
            window = padded[offset : offset + network.filters.shape[1]]
            pooled = np.maximum(pooled, network.filters @ window + network.biases)
        expected.append(pooled @ network.weights + 1)
    np.testing.assert_allclose(network.logits(texts), expected, atol=1e-5)


def test_gradients_match_finite_differences(network):
    texts = tokenize_texts([random_text(n, 3 * n) for n in range(4)])
    labels = np.array([0, 1, 1, 0])

    def compute_perturbed_loss(param, index, delta):
        param[index] += delta
        logits = network.logits(texts)
        param[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    embedding_rows, gradients = network.gradients(texts, labels)
    for param, gradient in zip(vars(network).values(), gradients):
        index = embedding_rows if param is network.embeddings else slice(None)
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        loss_diff = compute_perturbed_loss(param, index, step) - compute_perturbed_loss(
            param, index, -step
        )
        assert loss_diff == pytest.approx(2 * (gradient * step).sum(), rel=0.02)


def test_classifies_unseen_texts_including_toxic_bigrams(spark, model):
    rows = [document(n)[:2] for n in range(4000, 4300)]
    scored = score_toxicity(table(spark, rows), model).collect()
    for group in range(6):
        correct = [
            (row.score >= 0.5) == (group % 3 == 0)
            for row in scored
            if row.doc_id % 6 == group
        ]
        assert sum(correct) >= 0.9 * len(correct)


def test_detected_languages_have_distinct_thresholds(model):
    unseen_texts = tokenize_texts([document(n)[1] for n in range(4000, 4060)])
    lang_ids = detect_languages(unseen_texts, model.word_odds)
    assert len(set(lang_ids[::2])) == len(set(lang_ids[1::2])) == 1
    assert model.thresholds[lang_ids[0]] != model.thresholds[lang_ids[1]]


def test_threshold_fits_data_or_falls_back_to_prior():
    rng = np.random.default_rng(2)
    logits = rng.normal(3, 2, 5000)
    is_toxic = rng.random(5000) < text_cnn.sigmoid(logits - 3)
    assert fit_threshold(logits, is_toxic, np.ones(5000), 0) == pytest.approx(
        3, abs=0.1
    )
    assert fit_threshold(*np.zeros((3, 0)), 1.5) == pytest.approx(1.5, abs=1e-5)


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = random_text(1, 20, SYLLABLES["aa"]) + " ka" * 1_500_000
    rows = [*edge_case_rows(), (1, long_text), (2, f"{long_text} Grubwit!")]
    scored = score_toxicity(table(spark, rows), model).collect()
    assert to_multiset((row.doc_id,) for row in scored) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    scores = dict(scored)
    assert (
        scores[9001]
        == scores[9002]
        == scores[9003]
        == 0
        <= scores[1]
        < 0.5
        < scores[2]
        <= 1
    )


def test_size_limits_set_shard_count_and_single_class_model_scores_zero(
    spark, monkeypatch
):
    training_stats = []

    def spy_train(examples_df, *limits):
        sharded_df, n_shards = cnn_training.assign_shards(examples_df, *limits)
        distinct_rows = sharded_df.select("key", "label").distinct().collect()
        training_stats.append(
            (np.bincount([row.label for row in distinct_rows]).tolist(), n_shards)
        )
        return cnn_training.train(examples_df, *limits)

    monkeypatch.setattr(toxicity, "train", spy_train)
    docs_df = table(spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(99)]).drop(
        "lang"
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(99)], LABEL_SCHEMA)
    fit_toxicity_model(docs_df, labels_df, max_documents=8, max_bytes=400)
    training_rows = docs_df.filter(
        "pmod(xxhash64(doc_id, binary(text)), 5) != 0"
    ).collect()
    n_shards = -(-sum(len(row.text) for row in training_rows) // 400)
    assert training_stats == [
        (np.bincount([row.doc_id % 2 for row in training_rows]).tolist(), n_shards)
    ]
    single_class_model = fit_toxicity_model(docs_df, labels_df.filter("toxic = 0"))
    assert {
        row.score for row in score_toxicity(docs_df, single_class_model).collect()
    } == {0}


def test_word_counts_include_all_labelled_texts(spark):
    rows = [(n, f"w{n} {'grubwit' if n % 9 == 0 else 'kalo'}") for n in range(12_000)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 9 == 0)) for n, _ in rows], LABEL_SCHEMA
    )
    model = fit_toxicity_model(table(spark, rows).drop("lang"), labels_df)
    texts = tokenize_texts([text for _, text in rows])
    n_buckets = toxicity.LANGUAGE_BUCKETS
    counts = np.bincount(texts.buckets[0, texts.words] % n_buckets, minlength=n_buckets)
    np.testing.assert_allclose(
        model.word_odds, [np.log(0.9 * counts / counts.sum() + 0.1 / n_buckets)]
    )

    calibration_rows = (
        table(spark, rows)
        .filter("pmod(xxhash64(doc_id, binary(text)), 5) = 0")
        .collect()
    )
    logits = model.network.logits(
        tokenize_texts([row.text for row in calibration_rows])
    )
    calibration_data = (
        logits,
        np.array([row.doc_id % 9 == 0 for row in calibration_rows]),
        np.ones(len(calibration_rows)),
    )
    assert model.thresholds == pytest.approx(
        [fit_threshold(*calibration_data, fit_threshold(*calibration_data, 0))],
        abs=0.01,
    )


def test_epoch_covers_every_text_in_shard(monkeypatch):
    texts = tokenize_texts([f"w{n}" for n in range(500)])
    seen_buckets = set()
    original_gradients = Network.gradients

    def spy_gradients(network, batch, labels):
        seen_buckets.update(batch.buckets[0])
        return original_gradients(network, batch, labels)

    monkeypatch.setattr(Network, "gradients", spy_gradients)
    monkeypatch.setattr(text_cnn, "WORD_DROPOUT", 0)
    initial_network = text_cnn.warm_start(np.zeros((2, 1 << text_cnn.BUCKET_BITS)))
    labels = (np.arange(500) < 3).astype(int)
    text_cnn.train_rmsprop(
        initial_network, texts, labels, 1, (0, 1), np.random.default_rng(0)
    )
    assert seen_buckets == set(texts.buckets[0])


def test_sharded_training_is_independent_of_input_partitioning(spark):
    docs_df = table(
        spark,
        list(map(document, range(15_000))),
        "doc_id long, text string, lang string",
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(15_000)], LABEL_SCHEMA
    )
    model_a, model_b = (
        fit_toxicity_model(docs_df.repartition(n_partitions), labels_df)
        for n_partitions in (2, 5)
    )
    unseen_texts = tokenize_texts([document(n)[1] for n in range(18_000, 18_600)])
    np.testing.assert_array_equal(
        model_a.scores(unseen_texts), model_b.scores(unseen_texts)
    )
    correct = (model_a.scores(unseen_texts) >= 0.5) == (np.arange(600) % 3 == 0)
    assert correct.reshape(-1, 6).mean(axis=0).min() >= 0.9


def test_each_shard_trains_in_its_own_task_with_bounded_shuffle_writes(
    examples, tasks_of, monkeypatch
):
    monkeypatch.setattr(
        cnn_training, "tally", lambda _, shape, add: np.full(shape, 100)
    )
    sharded_df, n_shards = cnn_training.assign_shards(examples, 300, 10**6)
    shard_sizes = [count for _, count in sharded_df.groupBy("lot").count().collect()]
    tasks = [
        task for _, task in tasks_of(lambda: cnn_training.train(examples, 300, 10**6))
    ]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    training_tasks = [
        (n_read, n_written)
        for n_read, n_written in zip(records_read, records_written)
        if n_read > 100 and n_written
    ]
    assert n_shards == 4
    assert max(n_written for _, n_written in training_tasks) <= 257
    assert sorted(n_read for n_read, _ in training_tasks) == sorted(
        shard_sizes * cnn_training.EPOCHS
    )


def test_parameter_row_updates_are_averaged_over_contributing_shards(
    spark, examples, monkeypatch
):
    doc_freqs = np.full((2, 1 << text_cnn.BUCKET_BITS), 100)
    epochs = cnn_training.EPOCHS
    monkeypatch.setattr(cnn_training, "tally", lambda *_: doc_freqs)
    sharded_df, n_shards = cnn_training.assign_shards(examples, 300, 10**6)
    rows = sharded_df.sort("key").collect()
    steps = cnn_training.MIN_STEPS // (epochs * n_shards)
    expected = text_cnn.warm_start(doc_freqs).table()
    for epoch in range(epochs):
        delta_sums = np.zeros(expected.shape)
        update_counts = np.zeros((len(expected), 1))
        for shard in range(n_shards):
            shard_params, shard_rows = expected.copy(), [
                row for row in rows if row.lot == shard
            ]
            texts = tokenize_texts([row.data.decode() for row in shard_rows])
            labels = np.array([row.label for row in shard_rows])
            rng = np.random.default_rng([epoch, shard])
            progress = epoch / epochs, (epoch + 1) / epochs
            text_cnn.train_rmsprop(
                Network.of(shard_params), texts, labels, steps, progress, rng
            )
            changed = (shard_params != expected).any(axis=1)
            delta_sums[changed] += np.rint(
                (shard_params[changed] - expected[changed]) * 2**16
            )
            update_counts[changed] += 1
        expected += (delta_sums / update_counts.clip(1) / 2**16).astype(np.float32)

    # Use a small Arrow batch size so the shard updates for one block span multiple batches.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    actual = cnn_training.train(session.createDataFrame(examples.toArrow()), 300, 10**6)
    np.testing.assert_array_equal(actual.table(), expected)
