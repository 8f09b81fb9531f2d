"""Front-coded runs of sorted strings, and a k-way merge that skips known common prefixes.

The merge uses the longest-common-prefix (LCP) loser tree of Bingmann, Eberle and Sanders (2017).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tabulary.llm.batches import common_prefix_length

# The sort key, followed by its payload: extra bytes, a document slot and a position.
Record = tuple[bytes, bytes, int, int]

_EXHAUSTED = (-1, None)


def front_code(records: list[Record]) -> bytes:
    """Sort and serialize records, omitting the prefix each string shares with the previous one."""
    header, tails, previous = [len(records)], [], b""
    for text, extra, slot, position in sorted(records):
        lcp = common_prefix_length(previous, text)
        header += (lcp, len(text) - lcp, len(extra), slot, position)
        tails += (text[lcp:], extra)
        previous = text
    return b"".join([np.array(header, "<i8").tobytes(), *tails])


def read_run(run: bytes) -> Iterator[tuple[int, Record]]:
    """Decode a run in order, yielding each record with its LCP length against the previous one."""
    count = int.from_bytes(run[:8], "little")
    header = iter(memoryview(np.frombuffer(run, "<i8", 5 * count, 8).astype(np.int64)))
    offset, text = 8 + 40 * count, b""
    for lcp, tail_len, extra_len, slot, position in zip(*[header] * 5):
        text = text[:lcp] + run[offset : offset + tail_len]
        offset += tail_len + extra_len
        yield lcp, (text, run[offset - extra_len : offset], slot, position)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Record]]],
) -> Iterator[tuple[int, Record]]:
    """Merge one or more sorted runs, yielding ``(lcp, record)`` pairs as ``read_run`` does.

    Each node stores its loser and the loser's LCP with the winner. Along the last winner's path,
    both the stored LCPs and the new candidate's are relative to the string just emitted. The string
    with the longer LCP sorts first, so bytes are only compared on a tie, starting at that offset.
    """
    num_runs = len(runs)
    heads: list[Record | None] = [None] * num_runs
    losers, lcps = [-1] * num_runs, [0] * num_runs

    def advance(leaf: int) -> tuple[int, int] | None:
        lcp, heads[leaf] = next(runs[leaf], _EXHAUSTED)
        node = (leaf + num_runs) >> 1
        while node:
            other_leaf, other_lcp = losers[node], lcps[node]
            if other_leaf < 0:
                losers[node], lcps[node] = leaf, lcp
                return None
            if other_lcp > lcp:
                losers[node], lcps[node], leaf, lcp = leaf, lcp, other_leaf, other_lcp
            elif other_lcp == lcp >= 0:
                text = heads[leaf][0]
                other_text = heads[other_leaf][0]
                pair_lcp = lcps[node] = common_prefix_length(text, other_text, lcp)
                if other_text[pair_lcp : pair_lcp + 1] < text[pair_lcp : pair_lcp + 1]:
                    losers[node], leaf = leaf, other_leaf
            node >>= 1
        return leaf, lcp

    # While building the tree, each leaf stops at the first empty node; only the last gives a winner.
    winner, lcp = [advance(leaf) for leaf in range(num_runs)][-1]
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
