import os
import random

import pytest

from tabulary.llm.line_dedup import dedup_lines, drop_repeated_lines
from tabulary.llm.suffix_array import (
    build_prefix_doubling_levels,
    build_lcp_intervals,
    suffix_ranks,
)
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table


def remove_duplicate_runs(rows, min_lines, min_chars):
    """Deduplicate runs of lines by comparing each suffix to all earlier ones with the same first line."""
    seen_suffixes, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        line_indices = [n for n, line in enumerate(lines) if line.encode().split()]
        nonblank_lines, removed = [lines[n] for n in line_indices], set()
        for pos, line in enumerate(nonblank_lines):
            matches = [
                os.path.commonprefix([nonblank_lines[pos:], other])
                for other in seen_suffixes.get(line, [])
            ]
            run = max(matches, key=len, default=[])
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(
                    range(line_indices[pos], line_indices[pos + len(run) - 1] + 1)
                )
            seen_suffixes.setdefault(line, []).append(nonblank_lines[pos:])
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed), deduped_text)
    return [results[row] for row in rows]


def test_suffix_ranks_and_lcp_intervals_match_naive_sort(spark):
    rng = random.Random(9)
    sequences = [
        rng.choices([-(2**62), 5, 2**62], k=rng.randint(1, 14)) for _ in range(30)
    ]
    suffixes = [
        sequence[n:] for sequence in [*sequences, [5] * 9] for n in range(len(sequence))
    ]
    rows = [(pos, len(suffix), suffix[0], 0) for pos, suffix in enumerate(suffixes)]
    levels = build_prefix_doubling_levels(
        spark.createDataFrame(rows, "at long, rest long, high long, low long").coalesce(
            2
        )
    )
    sorted_suffixes = sorted(suffixes)
    assert to_multiset(suffix_ranks(levels).select("at", "rank")) == to_multiset(
        enumerate(map(sorted_suffixes.index, suffixes))
    )

    intervals = build_lcp_intervals(levels).collect()
    for left, depth, is_full_suffix, first_pos, pos in intervals:
        prefix = suffixes[pos][:depth]
        members = [
            n
            for n, suffix in enumerate(suffixes)
            if suffix[: depth + is_full_suffix] == prefix
        ]
        assert (left, first_pos) == (
            min(sorted_suffixes.index(suffixes[n]) for n in members),
            members[0],
        )
    max_lcps = [
        (
            pos,
            max(
                len(os.path.commonprefix([suffixes[pos], other]))
                for other in suffixes[:pos]
            ),
        )
        for pos in range(1, len(suffixes))
    ]
    assert to_multiset(
        (row.at, row.depth) for row in intervals if row.at > row.first
    ) == to_multiset(max_lcps)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 0), (1, 40), (3, 0)])
def test_dedup_lines_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(10)
    line_pool = [
        "",
        "  ",
        "}",
        "Yes.",
        "a short line",
        "a short line\r",
        random_text(1, 4),
        random_text(2, 12),
    ]
    rows = [
        (
            n,
            "\n".join(
                rng.choice([*line_pool, f"only {n} {k}"])
                for k in range(rng.randint(1, 12))
            ),
        )
        for n in range(80)
    ]
    rows += [(100, rows[3][1]), (None, rows[4][1]), rows[5], *edge_case_rows()]
    result_df = dedup_lines(table(spark, rows), min_lines, min_chars).drop("runs")
    assert to_multiset(result_df) == to_multiset(
        remove_duplicate_runs(rows, min_lines, min_chars)
    )


def test_preserves_schema_and_drops_fully_duplicated_documents(spark):
    footer = random_text(1, 12)
    first = random_text(2, 30)
    second = random_text(3, 30)
    rows = [
        (1, f"{first}\n{footer}"),
        (2, f"{second}\n{footer}"),
        (3, f"{first}\n\n{footer}\n"),
    ]
    docs_df = table(spark, rows + edge_case_rows())
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (*rows[0], None),
        (2, second, len(second)),
        *((*row, None) for row in edge_case_rows()),
    ]
    assert to_multiset(deduped_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
