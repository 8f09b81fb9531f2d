"""Roll up dot-separated code hierarchies and resolve rename chains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabulary.operators.joins import join_null_safe
from tabulary.operators.reshape import union_by_name
from tabulary.runtime import materialize


def roll_up_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row for every ancestor of a published ``code``, with the sum of its direct children.

    ``df`` has one ``value`` per combination of keys and code. The result has ``published`` (that
    value or null) and ``children_sum`` (null for a leaf). A child without its own value contributes
    the sum of its children.

    Instead of aggregating level by level, each value is added to every ancestor up to and including
    the nearest published one, which gives the same sums in one pass at any depth.
    """
    ancestors = df.filter("contains(code, '.')").selectExpr(
        *keys,
        "code AS descendant",
        "value",
        r"explode(sequence(1, regexp_count(code, r'\.'))) AS depth",
    )
    published_codes = df.selectExpr(*keys, "code", "true AS is_published")
    descendant_window = Window.partitionBy(*keys, "descendant")
    contributions = (
        join_null_safe(
            ancestors.withColumn(
                "code", expr("substring_index(descendant, '.', depth)")
            ),
            published_codes,
            [*keys, "code"],
            "left",
        )
        .withColumn(
            "nearest", F.max(expr("if(is_published, depth, 0)")).over(descendant_window)
        )
        .filter("depth >= nearest")
    )
    return (
        union_by_name(df.withColumnRenamed("value", "published"), contributions)
        .groupBy(*keys, "code")
        .agg(
            F.max("published").alias("published"), F.sum("value").alias("children_sum")
        )
    )


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Resolve each ``code`` transitively through a (code, label) mapping to its final label.

    Returns ``code``, the final ``label``, the number of ``steps``, and a ``cyclic`` flag for chains
    that never terminate. Each iteration self-joins the chains, doubling the hops covered (pointer
    jumping). If an iteration resolves no new chains, all remaining chains lead into cycles.
    """
    chains = renames.filter("label IS NOT NULL").selectExpr(
        "code", "label", "1L AS steps"
    )
    previous_count = None
    while (unresolved_count := _join_next_hop(chains).dropna().count()) not in (
        0,
        previous_count,
    ):
        chains = materialize(
            _join_next_hop(chains).selectExpr(
                "code",
                "coalesce(next_label, label) AS label",
                "steps + coalesce(next_steps, 0) AS steps",
            )
        )
        previous_count = unresolved_count
    cyclic_expr = "next_label IS NOT NULL AS cyclic"
    return _join_next_hop(chains).selectExpr(*chains.columns, cyclic_expr)


def _join_next_hop(chains: DataFrame) -> DataFrame:
    return chains.join(
        chains.toDF("label", "next_label", "next_steps"), "label", "left"
    )
