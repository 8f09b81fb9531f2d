import random
import re
import string
from itertools import product

import numpy as np
import pytest

from tabulary.llm.language_id import fit_language_model, identify_languages, viterbi
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

# Syllables for each synthetic test language.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to ve zu",
    "bb": "sch ung keit ber ich auf ge",
    "cc": "да но ми ку ре ство",
    "dd": "कि मा र्क तु से",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + [
        (1, None, "aa"),
        (2, "123", "wordless"),
    ]
    return fit_language_model(
        table(spark, rows, "doc_id long, text string, lang string")
    )


def test_viterbi_finds_optimal_label_sequence():
    rng = np.random.default_rng(8)
    counts = np.array([3, 0, 7, 1, 6, 7, 2])
    scores = rng.normal(size=(12, 3))
    word_ids = rng.integers(12, size=counts.sum())
    scores[0, 1] = -np.inf

    def score_path(labels, sequence):
        return scores[sequence, labels].sum() - 0.8 * np.count_nonzero(np.diff(labels))

    predicted = viterbi(scores, word_ids, counts, 0.8)
    for labels, sequence in zip(
        np.split(predicted, counts.cumsum()), np.split(word_ids, counts.cumsum())
    ):
        best = max(
            score_path(np.array(path, int), sequence)
            for path in product(range(3), repeat=len(sequence))
        )
        assert score_path(labels, sequence) == pytest.approx(best)


@pytest.mark.parametrize(
    "penalty", [0, 2, 10**6], ids=["free", "forgetful", "never forgets"]
)
@pytest.mark.parametrize("block_words", [1, 3, 16])
def test_block_size_does_not_affect_labels_even_with_ties(penalty, block_words):
    rng = np.random.default_rng(9)
    counts = np.array([0, 400, 16, 0, 17, 1, 95, 0])
    scores = -rng.integers(3, size=(20, 4)).astype(np.float32)
    scores[0, 1:] = -np.inf
    word_ids = rng.integers(20, size=counts.sum())
    expected = viterbi(scores, word_ids, counts, penalty, block_words=counts.max())
    assert (
        viterbi(scores, word_ids, counts, penalty, block_words).tolist()
        == expected.tolist()
    )


def test_spans_split_on_passages_and_script_changes_but_not_single_words(spark, model):
    sizes = [("aa", 40), ("bb", 15), ("cc", 1), ("dd", 3), ("aa", 12)]
    passages = [
        (lang, random_text(70 + size, size, SYLLABLES[lang])) for lang, size in sizes
    ]
    mixed_text = ", ".join(text for _, text in passages)
    rows = [
        (1, mixed_text),
        (2, f"{random_text(1, 20)} Schungkeit {random_text(2, 20).upper()}"),
    ]
    results = {
        row.doc_id: row
        for row in identify_languages(table(spark, rows), model).collect()
    }
    assert [
        (span.lang, mixed_text[span.start : span.stop]) for span in results[1].spans
    ] == passages
    assert results[1].lang_pred == "aa" and 0.5 < results[1].score < 0.8
    assert [span.lang for span in results[2].spans] == ["aa"] and results[
        2
    ].score > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 ½ ́ ×"), (2, "שלום"), (3, "İ")]
    results = identify_languages(table(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in results
    ) == to_multiset(expected)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in {*SYLLABLES, "und"} for row in results
    )
    assert (
        identify_languages(table(spark, [(1, None)]), model).first().lang_pred == "und"
    )


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs_df = table(spark, [(1, random_text(1, 9))])
    assert tuple(identify_languages(docs_df, fit_language_model(docs_df)).first()) == (
        1,
        "und",
        0,
        [],
    )


def test_classifies_two_thousand_languages(spark):
    def generate_text(language, seed):
        letters = "".join(random.Random(language).choices(string.ascii_lowercase, k=15))
        return random_text(seed, 20, " ".join(re.findall("...", letters)))

    rows = [(n, generate_text(n, n), f"made-up {n}") for n in range(2000)]
    large_model = fit_language_model(
        table(spark, rows, "doc_id long, text string, lang string"), 1 << 23
    )
    holdout_df = table(
        spark, [(n, generate_text(n, n + 1)) for n in range(0, 2000, 20)]
    )
    assert (
        large_model.log_probabilities.size <= 1 << 23
        and len(large_model.languages) == 2000
    )
    results = identify_languages(holdout_df, large_model).collect()
    assert [row.lang_pred for row in results] == [row[2] for row in rows[::20]]


def test_letter_count_ties_are_broken_by_language_name(spark, model):
    results = identify_languages(
        table(spark, [(1, "дано kalo"), (2, "kalo дано")]), model
    ).collect()
    assert [(row.lang_pred, len(row.spans)) for row in results] == [("aa", 2)] * 2
