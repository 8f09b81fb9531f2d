"""Exact Jaccard set similarity join that avoids comparing all pairs.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): when all sets are sorted in the
same order, two sufficiently similar sets must share an element in their prefixes. Sorting rare
elements first keeps very frequent elements out of the candidate join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, row_number

from tabulary.operators.joins import with_group_totals
from tabulary.operators.reshape import union_by_name
from tabulary.runtime import materialize


def find_similar_sets(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Find left/right set pairs in the same block with Jaccard similarity at least ``threshold``.

    Both inputs have one row per block, set ``name`` and ``element``. The result has the blocking
    keys, ``left_name``, ``right_name``, the number of ``shared`` elements and the ``similarity``.
    """
    elements = union_by_name(
        left.selectExpr("*", "true AS is_left"),
        right.selectExpr("*", "false AS is_left"),
    )
    pair_count = expr("count_if(is_left) * count_if(NOT is_left) AS pairings")
    set_window = Window.partitionBy(*block_keys, "is_left", "name")
    ranked = with_group_totals(
        elements, [*block_keys, "element"], ["name"], pair_count
    ).withColumns(
        {
            "place": row_number().over(set_window.orderBy("pairings", "element")),
            "size": count("*").over(set_window),
        }
    )
    ranked = materialize(ranked.filter("pairings > 0"))

    def select_side(df: DataFrame, side: str) -> DataFrame:
        side_df = df.filter("is_left" if side == "left" else "NOT is_left")
        return side_df.selectExpr(
            *block_keys, "element", f"name AS {side}_name", f"size AS {side}_size"
        )

    prefixes = ranked.filter(f"place <= size - ceil({threshold} * size) + 1")
    candidates = (
        select_side(prefixes, "left")
        .join(select_side(prefixes, "right"), [*block_keys, "element"])
        .filter(
            f"least(left_size, right_size) >= {threshold} * greatest(left_size, right_size)"
        )
        .select(*block_keys, "left_name", "right_name")
        .distinct()
    )
    return (
        candidates.join(select_side(ranked, "left"), [*block_keys, "left_name"])
        .join(select_side(ranked, "right"), [*block_keys, "right_name", "element"])
        .groupBy(*block_keys, "left_name", "right_name")
        .agg(
            count("*").alias("shared"),
            expr("count(*) / (max(left_size + right_size) - count(*)) AS similarity"),
        )
        .filter(col("similarity") >= threshold)
    )
