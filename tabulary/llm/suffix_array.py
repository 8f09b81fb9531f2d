"""Suffix array and longest-common-prefix (LCP) intervals, using built-in DataFrame operations.

The input is a set of concatenated symbol sequences. Each row is one symbol and the suffix that
starts with it: ``at`` is its zero-based global position and ``rest`` is the suffix length. A
symbol consists of the two longs ``high`` and ``low``.

A suffix's rank is the number of smaller suffixes, so equal suffixes share the first index of their
range in the array. Groups of equal prefixes are only aggregated and joined back with salted joins;
window functions are partitioned by sequence or by block of ranks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, shiftright

from tabulary.llm.corpus import stored
from tabulary.llm.offsets import offsets_by_block
from tabulary.operators.joins import join_skewed, salts_used, with_group_totals


def build_prefix_doubling_levels(symbols: DataFrame) -> list[DataFrame]:
    """Rank suffixes by their first 2**k symbols at each level k, until the ranks stop changing.

    A suffix is ``open`` while it has at least 2**k symbols and shares that prefix with another.
    Only open suffixes are re-ranked. A sequence is ``busy`` while it has any, and is dropped after
    the first level at which it has none.
    """
    half_bits = (symbols.count().bit_length() + 1) // 2 + 1
    seq_window = Window.partitionBy(col("at") + col("rest"))
    active = symbols.withColumn("rank", lit(0).cast("bigint"))
    keys = ["high", "low"]
    buckets = _split(active, keys, shiftright("high", 64 - half_bits))
    levels, depth = [], 1
    while True:
        ranked = join_skewed(active, buckets, ["rank", *keys], ["at"]).select(
            "at",
            "rest",
            (col("rank") + col("offset")).alias("rank"),
            ((col("size") > 1) & (col("rest") >= depth)).alias("open"),
        )
        if levels:
            ranked = ranked.union(
                levels[-1].filter("busy AND NOT open").select(ranked.columns)
            )
        next_rank = lead("rank", depth, -1).over(seq_window.orderBy("at"))
        has_open_suffix = F.max("open").over(
            seq_window.orderBy("at").rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        levels.append(
            stored(ranked.withColumns({"next": next_rank, "busy": has_open_suffix}))
        )
        active = levels[-1].filter("open")
        keys = ["next"]
        depth = 2 * depth
        buckets = stored(_split(active, keys, shiftright("next", half_bits)))
        if not buckets.agg(F.max("offset")).first()[0]:
            return levels


def suffix_ranks(levels: list[DataFrame]) -> DataFrame:
    """Return ``at``, ``rest`` and ``rank`` per suffix. Sorting by rank gives the suffix array."""
    final_ranks = [level.filter("NOT busy") for level in levels[:-1]] + levels[-1:]
    return reduce(DataFrame.union, final_ranks).select("at", "rest", "rank")


def build_lcp_intervals(levels: list[DataFrame]) -> DataFrame:
    """Build the LCP interval tree, with one row per interval and child.

    An interval starts at rank ``left`` and holds suffixes that share ``depth`` symbols, of which
    ``first`` is the earliest. A child is identified by its own earliest suffix, ``at``. The end of
    a sequence counts as a symbol too, so equal suffixes form their own interval, marked ``whole``.

    All distinct suffixes start in the root. From the highest level down, children of an interval
    that share their next 2**k symbols move into a deeper one, with the earliest also kept in the
    parent as its representative. This binary-searches all common prefix lengths at once.
    """
    suffixes = stored(
        with_group_totals(
            suffix_ranks(levels), ["rank"], ["at"], F.min("at").alias("first")
        )
    )
    children = suffixes.filter("at = first").selectExpr(
        "at", "rest", "rank", "0L AS left", "0L AS depth", "0L AS first"
    )
    for k in reversed(range(len(levels) - 1)):
        children = _descend(children, levels[k], 2**k)
    leaves = suffixes.selectExpr(
        "rank AS left", "rest AS depth", "true AS whole", "first", "at"
    )
    return children.withColumn("whole", lit(False)).select(leaves.columns).union(leaves)


def _split(suffixes: DataFrame, keys: list[str], block: Column) -> DataFrame:
    """Split each rank into buckets by ``keys``, with their ``size`` and ``offset`` in the rank."""
    buckets = suffixes.groupBy("rank", *keys).agg(
        count("*").alias("size"), salts_used(["at"])
    )
    return offsets_by_block(buckets, col("rank"), block, keys, "size")


def _descend(children: DataFrame, level: DataFrame, step: int) -> DataFrame:
    blocks = level.filter("open").selectExpr("at AS ahead", "rank AS block")
    join_cond = (col("at") + col("depth") == col("ahead")) & (
        col("depth") < col("rest")
    )
    joined = stored(children.join(blocks, join_cond, "left").drop("ahead"))
    grouped = with_group_totals(
        joined.filter("block IS NOT NULL"),
        ["left", "depth", "block"],
        ["at"],
        F.min("at").alias("earliest"),
        F.min("rank").alias("lowest"),
        count("*").alias("size"),
    )
    parent_expr = "if(at = earliest, struct(lowest AS rank, left, depth, first), NULL)"
    child_expr = (
        f"struct(rank, lowest AS left, depth + {step} AS depth, earliest AS first)"
    )
    inline_expr = (
        f"inline(array_compact(array({parent_expr}, if(size > 1, {child_expr}, NULL))))"
    )
    reassigned = grouped.selectExpr("at", "rest", inline_expr)
    return reassigned.unionByName(joined.filter("block IS NULL").drop("block"))
