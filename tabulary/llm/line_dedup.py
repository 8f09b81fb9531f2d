"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Lines are split on line feeds and compared by a 128-bit hash of their exact text. Lines without
words are ignored when comparing runs and are removed only when they fall inside a removed run.
Occurrences are ordered by ``doc_id`` (nulls last), then by line; different texts with the same id
are ordered by hash. Only built-in DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabulary.llm.corpus import (
    WORD_PATTERN,
    join_on_doc_key,
    broadcast_if_small,
    doc_id,
    map_gaps,
    doc_join_key,
    eval_once,
    stored,
    text_or_empty,
    apply_text_edits,
)
from tabulary.llm.offsets import offsets
from tabulary.llm.suffix_array import build_prefix_doubling_levels, build_lcp_intervals
from tabulary.operators.joins import with_group_totals


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Find every maximal run that also starts earlier in the corpus, even in the same document.

    Each run has a ``doc`` and a zero-based line range from ``start`` to ``stop`` (exclusive). Only
    runs with at least ``min_lines`` lines and ``min_chars`` characters are returned. Runs may
    overlap.
    """
    originals, duplicates = _dedup_segments(
        _find_candidate_segments(docs, min_lines, min_chars)
    )
    lines = _concatenate_segments(originals)
    intervals = build_lcp_intervals(
        build_prefix_doubling_levels(lines.select("at", "rest", "high", "low"))
    )
    # A suffix is a non-first child of only one LCP interval, whose depth is the length of its
    # longest earlier match. Among matches ending on the same line, the earliest contains the rest.
    runs = (
        intervals.filter("at > first AND depth > 0")
        .groupBy((col("at") + col("depth") - 1).alias("last"))
        .agg(F.min("at").alias("at"))
    )
    start_lines = lines.selectExpr(
        "at", "doc", "line AS start", "so_far - chars AS chars_before"
    )
    end_lines = lines.selectExpr("at AS last", "line + 1 AS stop", "so_far")
    return (
        runs.join(end_lines, "last")
        .join(start_lines, "at")
        .filter(
            f"last - at + 1 >= {min_lines} AND so_far - chars_before >= {min_chars}"
        )
        .select("doc", "start", "stop")
        .union(duplicates.select("doc", "start", "stop"))
    )


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 0) -> DataFrame:
    """Remove repeated runs of lines and report the result for each input row.

    Output columns are ``doc_id``, ``n_lines``, ``n_removed``, ``runs`` and ``text``. A null text is
    treated as a single empty line. Rows with the same id and text count as one document and get
    the same result.
    """
    keyed_docs = docs.select(doc_id(), doc_join_key(), text_or_empty())
    joined = keyed_docs.join(
        _runs_by_document(docs, min_lines, min_chars), "doc", "left"
    )
    n_lines = size(split("text", "\n"))
    gap_lengths = map_gaps(col("runs"), col("n_lines"), lambda _, length: length)
    n_retained = aggregate(gap_lengths, lit(0), lambda total, length: total + length)
    return joined.withColumn("n_lines", n_lines).select(
        "doc_id",
        col("n_lines").cast("bigint"),
        coalesce(col("n_lines") - n_retained, lit(0)).cast("bigint").alias("n_removed"),
        coalesce("runs", array()).alias("runs"),
        coalesce(_remove_runs(col("text")), "text").alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Remove repeated runs from the input rows, dropping rows that lose all their words."""
    joined = join_on_doc_key(docs, _runs_by_document(docs, min_lines, min_chars))
    return apply_text_edits(joined, _remove_runs(col("row.text")))


def _find_candidate_segments(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find segments of consecutive non-unique ``lines``, from ``start`` to ``stop`` (exclusive).

    A repeated run cannot contain a unique line, so only these segments need suffix sorting.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        fields = struct(
            line_number.alias("line"),
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
            F.length(line).alias("chars"),
        )
        return when(line.rlike(WORD_PATTERN), fields)

    line_structs = array_compact(
        transform(split(text_or_empty(), "\n"), build_line_struct)
    )
    texts = docs.select(explode(array(doc_join_key())).alias("doc"), "text")
    lines = stored(
        texts.select("doc", posexplode(line_structs)).select("doc", "pos", "col.*")
    )
    repeated_lines = with_group_totals(
        lines,
        ["high", "low"],
        ["doc", "pos"],
        count("*").alias("uses"),
        having="uses > 1",
    )

    window = (
        Window.partitionBy("doc")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line = struct(
        "line", "high", "low", "chars", F.sum("chars").over(window).alias("so_far")
    )
    segment_id = col("pos") - row_number().over(window)
    return stored(
        repeated_lines.repartition("doc")
        .distinct()
        .select("doc", "chars", line.alias("line"), segment_id.alias("stretch"))
        .groupBy("doc", "stretch")
        .agg(
            sort_array(collect_list("line")).alias("lines"),
            F.sum("chars").alias("chars"),
        )
        .filter(f"size(lines) >= {min_lines} AND chars >= {min_chars}")
        .selectExpr(
            "doc",
            "lines",
            "lines[0].line AS start",
            "element_at(lines, -1).line + 1 AS stop",
            "xxhash64(lines.high) AS high",
            "xxhash64(lines.low) AS low",
        )
    )


def _dedup_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split segments into the first occurrence of each line id sequence and its duplicates.

    Only first occurrences go into the suffix array. A duplicate's suffixes would sort directly
    after the original's, so each duplicate is a single run and never contains a first occurrence.
    """
    join_keys = ["doc", "start"]
    earliest = segments.groupBy("high", "low").agg(
        F.min(struct(*join_keys)).alias("first")
    )
    first_keys = earliest.select("first.*")
    df = segments.drop("high", "low")
    return df.join(first_keys, join_keys, "left_semi"), df.join(
        first_keys, join_keys, "left_anti"
    )


def _concatenate_segments(segments: DataFrame) -> DataFrame:
    """Explode segments into lines with global offset ``at`` and remaining line count ``rest``."""
    sized = segments.withColumn("size", size("lines").cast("bigint"))
    return stored(
        offsets(sized, ["doc.id", "doc.key", "start"], "size")
        .select("doc", "offset", "size", posexplode("lines"))
        .selectExpr("doc", "col.*", "`offset` + pos AS at", "size - pos AS rest")
    )


def _runs_by_document(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    runs = sort_array(collect_list(struct("start", "stop"))).alias("runs")
    by_document = stored(
        find_repeated_runs(docs, min_lines, min_chars).groupBy("doc").agg(runs)
    )
    return broadcast_if_small(by_document, 32 * size("runs"))


def _remove_runs(text: Column) -> Column:
    """Remove the lines covered by ``runs`` from the text, or return null if ``runs`` is null."""

    def join_retained_lines(lines: Column) -> Column:
        retained = map_gaps(
            col("runs"), size(lines), lambda start, n: F.slice(lines, start, n)
        )
        return array_join(flatten(retained), "\n")

    return when(
        col("runs").isNotNull(), eval_once(split(text, "\n"), join_retained_lines)
    )
