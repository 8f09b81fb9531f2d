import random
from collections import Counter

import pytest

from tabulary.llm.quality_rules import (
    SIGNALS,
    fit_beta_prior,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"


def reference_signals(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "c",
        "é\U0001f600",
        "#",
        "|",
        " ",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n * 3))) for n in range(150)
    ] + edge_case_rows()
    evaluated_df = evaluate_documents(table(spark, rows))
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    assert to_multiset(
        evaluated_df.select("doc_id", *SIGNALS, "base_failed")
    ) == to_multiset(expected)
    assert evaluated_df.filter("kept AND base_failed").isEmpty()


def test_rejects_failing_host_only_with_sufficient_sample_size(spark):
    host_counts = {"spam": (90, 100), "new": (2, 3), None: (45, 50)}
    host_counts |= {f"fine{n}": (n, 40) for n in range(8)}
    rows = [
        (1000 * host_index + n, "short" if n < failures else random_text(n, 80), host)
        for host_index, (host, (failures, total)) in enumerate(host_counts.items())
        for n in range(total)
    ]
    docs_df = table(spark, rows, SCHEMA_WITH_SOURCE)
    hosts = {row.host: row for row in evaluate_documents(docs_df).collect()}
    assert [name for name, row in hosts.items() if row.host_rejected] == ["spam"]
    assert 0.8 < hosts["spam"].host_rate < 0.9 and hosts["new"].host_rate < 0.55
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if row[1] != "short" and row[2] != "spam"]
    assert to_multiset(filtered_df.select("doc_id", "text", "source")) == to_multiset(
        expected
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    counts = [
        (50, rng.binomialvariate(50, rng.betavariate(4, 16))) for _ in range(3000)
    ]
    mean, concentration = fit_beta_prior(
        spark.createDataFrame(counts, "documents long, failures long")
    )
    assert (mean, concentration) == pytest.approx((0.2, 20), rel=0.12)
