from itertools import pairwise, product

import numpy as np
import pytest

from tabulary.llm.quality_classifier import (
    fit_line_model,
    forward_backward,
    score_documents,
)
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def sentence(seed, words=30):
    return random_text(seed, words).capitalize() + "."


def junk(seed, words=30):
    # Synthetic text, deliberately corrupted for the test.
    return (
        random_text(seed, words).replace(" ", "$$$ ")
        if seed % 2
        else random_text(seed, words).upper()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            "\n".join(
                (sentence if n % 4 else junk)(10 * n + k) for k in range(1 + n % 3)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    labels += [(None, 1), (1, None), (2, 0), (9001, 1), (9004, 1)]
    return fit_line_model(
        table(spark, rows + edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(7)
    line_counts = np.array([1, 7, 0, 2, 9, 4])
    emissions = 2 * rng.normal(size=line_counts.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for doc_emissions in filter(len, np.split(emissions, line_counts.cumsum())):
        paths = np.array(list(product((0, 1), repeat=len(doc_emissions))))
        weights = np.exp(
            paths @ doc_emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(emissions, transitions, line_counts),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected)


def test_classifies_unseen_documents_and_weights_scores_by_line_length(spark, model):
    rows = [(n, (sentence if n % 3 else junk)(9000 + n)) for n in range(60)]
    lines = [sentence(n, 40) for n in range(6)] + [junk(n, 20) for n in range(4)]
    docs_df = table(spark, [*rows, (99, "\n\n".join(lines))])
    scored = {row.doc_id: row for row in score_documents(docs_df, model).collect()}
    assert all((scored[n].score >= 0.5) == (n % 3 > 0) for n in range(60))
    assert [p > 0.5 for p in scored[99].line_scores] == [True] * 6 + [False] * 4
    weighted_mean = np.average(scored[99].line_scores, weights=list(map(len, lines)))
    assert scored[99].score == pytest.approx(weighted_mean)


def test_flags_junk_line_but_not_adjacent_lines(spark, model):
    lines = [
        (sentence(n), sentence(n + 1), junk(n), sentence(n + 2))
        for n in range(9000, 9100)
    ]
    texts = map("\n".join, lines)
    scored = score_documents(table(spark, list(enumerate(texts))), model).collect()
    assert (
        sum([p > 0.5 for p in row.line_scores] == [1, 1, 0, 1] for row in scored) >= 95
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (1, "x\n" * 50_000)]
    scored = score_documents(table(spark, rows), model).collect()
    assert to_multiset((row.doc_id,) for row in scored) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored if row.doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]
    assert score_documents(table(spark, [(1, None)]), model).first().score == 0


def test_score_is_neutral_without_training_labels(spark):
    docs_df = table(spark, [(1, sentence(1))])
    untrained_model = fit_line_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_documents(docs_df, untrained_model).first().score == pytest.approx(0.5)
