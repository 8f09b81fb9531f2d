"""Exact, size-aware Jaccard set similarity self-join, based on Deng, Tao and Li (2018).

With elements ordered by ascending frequency, two similar sets share at least two elements of their
short prefixes. Small sets generate candidates by enumerating the two-element subsets of their
prefix. Large sets scan the inverted lists of their prefix and count matches. A cost model picks the
size boundary between the two, and every candidate pair is verified against the full sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tabulary.llm.components import connected_components
from tabulary.llm.corpus import stored
from tabulary.operators.joins import join_skewed, salts_used, with_group_totals

LONG_LIST_THRESHOLD = 12
LIST_BLOCK_SIZE = 1024

# Cost of the several shuffles each subset or entry goes through, measured in scan steps. The
# shuffles take microseconds, whereas a scan step is a single comparison inside a join.
SHUFFLE_COST = 256


def similar_pairs(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return all node pairs ``a`` > ``b`` with a Jaccard similarity of at least ``percent``.

    ``sets`` is a materialized table of distinct sets: ``node``, ``size`` and ``elements``. Sets
    smaller than ``boundary`` use subset enumeration; this affects the cost but not the result.
    """
    prefixes = stored(_build_prefix_index(sets, percent)).withColumn(
        "root", col("node")
    )
    return _heavy_light_join(prefixes, sets, percent, boundary)


def similar_components(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return the ``connected_components`` of ``similar_pairs``, skipping redundant edges.

    Each member of a long inverted list is first compared with one pivot. Sets connected this way
    are not paired again, so the cost of a large near-duplicate cluster is about linear in its size.
    """
    prefixes = stored(_build_prefix_index(sets, percent))
    clusters = connected_components(_verified(_pivot_pairs(prefixes), sets, percent))
    labelled = prefixes.join(clusters, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    edges = _heavy_light_join(stored(labelled), sets, percent, boundary)
    return connected_components(edges.union(clusters))


def _heavy_light_join(
    prefixes: DataFrame, sets: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Return all similar pairs of sets with different ``root`` values, using a heavy-light join."""
    entries = stored(_filter_candidate_entries(prefixes, percent))
    boundary = choose_size_boundary(entries) if boundary is None else boundary
    subsets = _filter_candidate_entries(
        stored(_enumerate_subsets(entries.filter(col("size") < boundary))), percent
    )
    scan_entries = entries.filter(100 * col("size") >= percent * boundary)
    subset_pairs = _generate_candidate_pairs(subsets, percent).select(
        "a", "b", lit(2).alias("hits")
    )
    scan_pairs = _generate_candidate_pairs(scan_entries, percent).filter(
        col("larger") >= boundary
    )
    candidates = (
        subset_pairs.union(scan_pairs.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("hits").alias("hits"))
        .filter("hits >= 2")
    )
    return _verified(candidates, sets, percent)


def choose_size_boundary(entries: DataFrame) -> int:
    """Return the set size below which subset enumeration is cheaper overall than list scans."""
    length = count("*")
    set_costs = entries.groupBy("node", "size").agg(
        (SHUFFLE_COST * length * (length - 1) / 2).alias("as_small"),
        (SHUFFLE_COST * length + F.sum(col("partners").cast("double"))).alias(
            "as_large"
        ),
    )
    saving = F.sum(col("as_large") - col("as_small")).alias("saving")
    # Four buckets per doubling of the set size, so at most 128 rows are collected.
    buckets = set_costs.groupBy(floor(4 * log2("size"))).agg(
        F.max("size").alias("top"), saving
    )
    boundary, total_saving, best_saving = 0, 0.0, 0.0
    for bucket in sorted(buckets.collect(), key=lambda row: row.top):
        total_saving += bucket.saving
        if total_saving > best_saving:
            boundary = bucket.top + 1
            best_saving = total_saving
    return boundary


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index on ``key``, with one entry per shared element of each set's prefix.

    ``reach`` is the maximum possible overlap if the entry is the second common element.
    Two sets can only match if each one's ``slack`` is at least ``percent`` times the other's size.
    """
    if not 50 < percent <= 100:
        raise ValueError("The threshold must be above 50 and at most 100 percent")
    elements = sets.select("node", "size", explode("elements").alias("key"))
    shared = with_group_totals(
        elements, ["key"], ["node"], count("*").alias("uses"), having="uses > 1"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), desc("key"))
    return (
        shared.withColumn(
            "reach", row_number().over(frequency_window).cast("bigint") + 1
        )
        .filter(100 * col("reach") >= percent * col("size"))
        .selectExpr(
            "key",
            "node",
            "size",
            f"{100 + percent} * reach - {percent} * size AS slack",
        )
    )


def _pivot_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each member of a long inverted list with its pivot, the member with the most slack."""
    long_lists = with_group_totals(
        prefixes,
        ["key"],
        ["node"],
        count("*").alias("length"),
        having=f"length > {LONG_LIST_THRESHOLD}",
    )
    pivot = F.max(struct("slack", "node"))["node"].alias("b")
    pairs = with_group_totals(long_lists, ["key"], ["node"], pivot).selectExpr(
        "node AS a", "b"
    )
    return pairs.filter("a != b").distinct()


def _filter_candidate_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Keep the entries that could match a set from another component in the same inverted list.

    Adds the list's ``length``, an ``outsider`` flag for entries outside the list's largest
    component, and ``partners``, the number of entries a scan would pair each one with.
    """
    component_stats = entries.groupBy("key", "root").agg(
        count("*").alias("n"),
        F.max("slack").alias("slack"),
        F.min("size").alias("size"),
        salts_used(["node"]),
    )
    list_stats = component_stats.groupBy("key").agg(
        F.sum("n").alias("length"),
        F.max("n").alias("insiders"),
        F.max(struct("n", "root"))["root"].alias("largest"),
        F.max("slack").alias("most_slack"),
        F.min("size").alias("least_size"),
        bit_or("salts_used").alias("salts_used"),
    )
    return (
        join_skewed(entries, list_stats.filter("insiders < length"), ["key"], ["node"])
        .filter(f"slack >= {percent} * least_size AND most_slack >= {percent} * size")
        .selectExpr(
            *entries.columns,
            "length",
            "root != largest AS outsider",
            "length - if(root = largest, insiders, 1) AS partners",
        )
    )


def _enumerate_subsets(entries: DataFrame) -> DataFrame:
    """Return one entry per two-element subset of a set's prefix, with the later element's slack."""
    set_cols = ["node", "size", "root"]
    sorted_prefix = sort_array(collect_list(struct("slack", "key")), asc=False)
    return (
        entries.groupBy(*set_cols)
        .agg(sorted_prefix.alias("prefix"))
        .select(*set_cols, "prefix", posexplode("prefix").alias("place", "second"))
        .select(
            *set_cols,
            "second",
            explode(F.slice("prefix.key", 1, "place")).alias("earlier"),
        )
        .select(
            xxhash64("earlier", "second.key").alias("key"), *set_cols, "second.slack"
        )
    )


def _generate_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that pass the slack filter, once per shared inverted list.

    Long lists are split into blocks, and each ``outsider`` entry is replicated to every block.
    """

    def join_columns(alias: str, block: Column) -> list[Column]:
        fields = struct("node", "size", "slack", "root", "outsider").alias(alias)
        return [col("key"), fields, block.alias("block")]

    num_blocks = ceil(col("length") / LIST_BLOCK_SIZE)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    probes = entries.filter("outsider").select(join_columns("x", all_blocks))
    postings = entries.select(join_columns("y", pmod(xxhash64("node"), num_blocks)))
    return (
        probes.join(postings, ["key", "block"])
        .filter("x.root != y.root AND (NOT y.outsider OR x.node < y.node)")
        .filter(f"x.slack >= {percent} * y.size AND y.slack >= {percent} * x.size")
        .selectExpr(
            "greatest(x.node, y.node) AS a",
            "least(x.node, y.node) AS b",
            "greatest(x.size, y.size) AS larger",
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``a``, ``b`` whose full sets meet the Jaccard similarity threshold."""
    pairs = joined = stored(pairs.select("a", "b"))
    for side, other in ("ab", "ba"):
        nodes = pairs.groupBy(side).agg(salts_used([other]))
        node_sets = nodes.join(
            sets.selectExpr(f"node AS {side}", f"elements AS set_{side}"), side
        )
        joined = join_skewed(joined, node_sets, [side], [other])
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "a", "b"
    )
