"""A voting text classifier with leave-one-out prediction.

The model is a table of document frequencies per word and label. Subtracting a document's own
counts gives exactly the model trained without it, so all leave-one-out predictions need only one
aggregation and one join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    when,
)

from tabulary.operators.reshape import make_struct, union_by_name
from tabulary.runtime import materialize, materialize_observed, repartition_by_size

# Maximum total number of (word, label) counts to broadcast for the most frequent words.
BROADCAST_COUNTS = 500_000

# Votes are scaled to integers so that sums do not depend on the order of addition.
_VOTE_SCALE = 1_000_000

# A word's vote for a label is that label's share of its documents, raised to this power. This gives
# negligible weight to words spread across several labels, such as footnote text.
_VOTE_EXPONENT = 4


def predict_leave_one_out(
    documents: DataFrame, words: DataFrame, key: str
) -> DataFrame:
    """Add ``predicted``, each document's ``label`` as predicted from all other documents.

    ``words`` has one row per document ``key``, ``label`` and distinct ``word``. A document with no
    shared words falls back to the most common label among the others, or null if there are none.
    Reads ``words`` more than once, so materialize an expensive input first.
    """
    # Each word's map has one entry per label, regardless of how many documents contain the word.
    model = (
        words.groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(
            expr("map_from_entries(collect_list((label, count))) AS counts"),
            F.sum("count").alias("n"),
        )
        .filter("n > 1")
    )
    # There are n - 1 other documents; dividing by n instead down-weights rare words.
    vote = f"bigint({_VOTE_SCALE} * pow(others / n, {_VOTE_EXPONENT}))"
    predictions = (
        _with_word_counts(words.select(key, "label", "word"), model, key)
        .selectExpr(key, "label", "n", "explode(counts) AS (candidate, count)")
        .withColumn("others", expr("count - int(candidate = label)"))
        .filter("others > 0")
        .groupBy(key, "candidate")
        .agg(expr(f"sum({vote}) AS votes"))
        .groupBy(key)
        .agg(expr("min_by(candidate, (-votes, candidate)) AS predicted"))
    )
    predicted = coalesce("predicted", _most_common_other_label(documents))
    return documents.join(predictions, key, "left").withColumn("predicted", predicted)


def _with_word_counts(words: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Add each word's ``counts`` and ``n`` (or nulls), with the result partitioned by document.

    Partitioning by word would make every task aggregate votes for nearly all documents. Only rare
    words, which cannot cause skew, go through a shuffle join. Frequent words are resolved with a
    broadcast join after repartitioning by document.
    """
    model, (max_labels,) = materialize_observed(model, "coalesce(max(size(counts)), 1)")
    frequent = model.orderBy(desc("n"), "word").limit(
        max(BROADCAST_COUNTS // max_labels, 1)
    )
    frequent = broadcast(materialize(frequent))
    row_count = words.count()
    rare = repartition_by_size(
        words.join(frequent, "word", "left_anti"), row_count, "word"
    )
    rare = rare.join(
        repartition_by_size(model, row_count, "word").hint("merge"), "word"
    )
    combined = union_by_name(
        words.join(frequent, "word", "left_semi"),
        rare.withColumnsRenamed({"counts": "_counts", "n": "_n"}),
    )
    return (
        repartition_by_size(combined, row_count, key)
        .join(frequent, "word", "left")
        .withColumns(
            {"counts": coalesce("counts", "_counts"), "n": coalesce("n", "_n")}
        )
    )


def _most_common_other_label(documents: DataFrame) -> Column:
    """Return the most common label excluding the current document, always one of the top two."""
    top_labels = (
        documents.groupBy("label").count().orderBy(desc("count"), "label").take(2)
    )
    candidates = []
    for label, count in top_labels:
        other_count = count - (col("label") == label).cast("int")
        candidates.append(
            when(other_count > 0, make_struct(rank=-other_count, name=lit(label)))
        )
    return array_min(array(*candidates))["name"] if candidates else lit(None)
