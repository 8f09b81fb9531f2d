"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabulary.llm.corpus import stored
from tabulary.operators.joins import with_group_totals


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two long columns. The number of iterations grows with the logarithm of the
    component size, and no step collects a node's adjacency list.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = stored(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(_symmetrise_edges(edges)).filter("root > node")
        large_star = large_star.selectExpr(
            "root AS node", "least(lowest, node) AS root"
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(root = lowest, node, root)", "lowest"
        )
        edges = stored(small_star.toDF("node", "root").distinct())
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], ["root"], F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    aggregates = F.min("root").alias("lowest"), count("*").alias("n")
    nodes = _symmetrise_edges(edges).groupBy("node").agg(*aggregates)
    return nodes.filter("lowest < node AND n > 1").count() == 0
