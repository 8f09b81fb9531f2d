"""Test operators on small DataFrames with nulls, duplicates and key skew."""

import random
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tabulary.operators import joins, quality, revisions
from tabulary.operators.diff import diff_tables
from tabulary.operators.hierarchy import roll_up_totals, resolve_rename_chains
from tabulary.operators.numbering import number_rows
from tabulary.operators.similarity import find_similar_sets
from tabulary.operators.voting import predict_leave_one_out
from tabulary.runtime import materialize
from tests.compare import assert_same_rows


def make_skewed_df(spark, num_rows):
    df = spark.range(num_rows, numPartitions=8)
    return df.selectExpr("id", "if(id % 3 = 0, 0, id % 997) AS key")


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_group_totals_spread_hot_key_across_partitions(shuffling):
    df = make_skewed_df(shuffling, 30_000)
    result_df = joins.with_group_totals(df, ["key"], ["id"], count("*").alias("size"))
    key_counts = Counter(row.key for row in df.collect())
    assert_same_rows(
        result_df.collect(), ((*row, key_counts[row.key]) for row in df.collect())
    )
    assert largest_partition_share(result_df) < 0.12


def test_aqe_splits_skewed_null_safe_join_with_aggregate(shuffling):
    shuffling.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = make_skewed_df(shuffling, 30_000)
    assert (
        largest_partition_share(
            joins.join_null_safe(df, df.groupBy("key").count(), ["key"])
        )
        < 0.12
    )


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_joins_match_null_keys(request, session):
    spark = request.getfixturevalue(session)
    df = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "key string, id int")
    lookup_df = materialize(
        spark.createDataFrame([(None, "none"), ("a", "one")], ["key", "label"])
    )
    joined_df = joins.join_skewed(df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(
        joined_df.collect(), [(None, 1, "none"), ("a", 2, "one"), ("b", 3, None)]
    )
    assert joins.join_null_safe(df, lookup_df, ["key"], "left_anti").collect() == [
        ("b", 3)
    ]


def test_latest_release_last_row_and_last_non_null_value_per_key(spark):
    records = [("a", 1, 1, 10), ("a", 2, 2, 20), ("a", 2, 3, None), ("a", None, 4, 40)]
    df = spark.createDataFrame(
        [*records, (None, None, 5, 50)], "key string, release int, line int, value int"
    )
    latest_release_df = revisions.keep_latest_release(df, ["key"], ["release"])
    assert {row.line for row in latest_release_df.collect()} == {2, 3, 5}
    deduplicated_df = revisions.deduplicate_keep_last(df, ["key"], ["release", "line"])
    assert_same_rows(
        deduplicated_df.select("key", "value").collect(), [("a", None), (None, 50)]
    )
    last_non_null_df = df.groupBy("key").agg(
        revisions.last_by("value", "release", "line")
    )
    assert_same_rows(last_non_null_df.collect(), [("a", 20), (None, 50)])


@pytest.mark.parametrize("max_window_rows", [10, 10_000])
def test_row_numbers_match_for_single_window_and_range_partitioning(
    shuffling, max_window_rows
):
    df = make_skewed_df(shuffling, 3_000)
    df = df.selectExpr("nullif(key, 5) AS key", "id % 7 AS name", "id")
    numbered_df = number_rows(df, ["key"], ["name", "id"], max_window_rows)
    key_counts, expected = Counter(), []
    for row in sorted(df.collect(), key=lambda row: row[1:]):
        key_counts[row.key] += 1
        expected.append((*row, key_counts[row.key]))
    assert_same_rows(numbered_df.collect(), expected)
    assert (largest_partition_share(numbered_df) < 0.2) == (max_window_rows == 10)


def test_missing_totals_roll_up_to_nearest_published_ancestor(spark):
    records = [
        (1, "e1", 99.0),
        (1, "e1.1.1.1", 1.0),
        (1, "e1.1.2", 2.0),
        (1, "e1.1.2.9", 7.0),
    ]
    totals_df = roll_up_totals(
        spark.createDataFrame(records, ["key", "code", "value"]), ["key"]
    )
    assert {
        row.code: (row.published, row.children_sum) for row in totals_df.collect()
    } == {
        "e1": (99, 3),
        "e1.1": (None, 3),
        "e1.1.1": (None, 1),
        "e1.1.1.1": (1, None),
        "e1.1.2": (2, 7),
        "e1.1.2.9": (7, None),
    }


def test_rename_chains_are_resolved_or_flagged_as_cyclic(spark):
    chain = [(f"n{step}", f"n{step + 1}") for step in range(20)]
    edge_cases = [
        ("into", "a"),
        ("a", "b"),
        ("b", "a"),
        ("self", "self"),
        ("n20", None),
    ]
    rows = resolve_rename_chains(
        spark.createDataFrame(chain + edge_cases, ["code", "label"])
    ).collect()
    assert {row.code for row in rows if row.cyclic} == {"into", "a", "b", "self"}
    resolved = [row[:3] for row in rows if not row.cyclic]
    assert_same_rows(resolved, [(f"n{step}", "n20", 20 - step) for step in range(20)])


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_find_similar_sets_matches_bruteforce_jaccard(spark, threshold):
    rng = random.Random(1)
    sets = [{0, *rng.sample(range(12), rng.randrange(9))} for _ in range(80)]
    left_df, right_df = (
        spark.createDataFrame(
            [(name % 2, name, element) for name in names for element in sets[name]],
            ["block", "name", "element"],
        )
        for names in (range(40), range(40, 80))
    )
    pairs = (
        (
            a % 2,
            a,
            b,
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in product(range(40), range(40, 80))
        if a % 2 == b % 2
    )
    expected = [pair for pair in pairs if pair[-1] >= threshold]
    assert expected
    assert_same_rows(
        find_similar_sets(left_df, right_df, ["block"], threshold).collect(), expected
    )


def test_finds_missing_periods_between_start_and_latest_period(spark):
    observed = [
        ("holed", date(2021, 10, 1)),
        ("early", date(2020, 1, 1)),
        ("unread", None),
    ]
    periods_df = spark.createDataFrame(observed, ["series", "period"])
    gaps_df = quality.find_missing_periods(
        periods_df, ["series"], lit(3), lit(date(2021, 4, 1))
    )
    expected = [
        ("holed", date(2021, 4, 1)),
        ("holed", date(2021, 7, 1)),
        ("unread", None),
    ]
    assert_same_rows(gaps_df.collect(), expected)


def test_fingerprints_ignore_row_order_but_not_duplicates_or_null_position(spark):
    x, y = ("x", None), (None, "x")
    groups = {1: [x, x, y], 2: [y, x, x], 3: [x, y, y], 4: [y]}
    rows = [(key, *row) for key, group in groups.items() for row in group]
    result_df = quality.compute_fingerprints(
        spark.createDataFrame(rows, ["key", "a", "b"]), "key", ["a", "b"]
    )
    fingerprints = {row.key: tuple(row.fingerprint) for row in result_df.collect()}
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints.values())) == 3


def test_diff_compares_first_live_row_per_key_within_tolerance(spark):
    live_rows = [("noise", 10.0, 1), ("twice", 1.0, 2), ("twice", 2.0, 3)]
    live_rows += [(None, None, 4), ("old", 1.0, 5)]
    new_rows = [("noise", 10.000001), ("twice", 2.0), (None, None), ("new", None)]
    diff_df = diff_tables(
        spark.createDataFrame(live_rows, ["key", "value", "line_no"]),
        spark.createDataFrame(new_rows, ["key", "value"]),
        ["key"],
    )
    assert {row.key: (row.change, row.live_copies) for row in diff_df.collect()} == {
        "noise": ("same", 1),
        "twice": ("changed", 2),
        None: ("same", 1),
        "old": ("removed", 1),
        "new": ("added", 0),
    }


def predictions(spark, *documents):
    labels = [(key, label) for key, (label, _) in enumerate(documents)]
    words = [(*pair, word) for pair in labels for word in documents[pair[0]][1].split()]
    predictions_df = predict_leave_one_out(
        spark.createDataFrame(labels, ["key", "label"]),
        spark.createDataFrame(words, ["key", "label", "word"]),
        "key",
    )
    return [row.predicted for row in sorted(predictions_df.collect())]


def test_leave_one_out_prediction_has_no_label_leakage(spark):
    other_documents = [("sales", "price note"), ("sales", "price"), ("sales", "band")]
    other_documents.append(("trade", "port note"))
    for label in ("sales", "trade", "unheard of"):
        assert (
            predictions(spark, (label, "port note own"), *other_documents)[0] == "trade"
        )


def test_predictions_without_shared_words_or_other_documents(spark):
    assert predictions(spark, ("a", "x"), ("b", "y")) == ["b", "a"]
    assert predictions(spark, ("a", "x")) == [None]
