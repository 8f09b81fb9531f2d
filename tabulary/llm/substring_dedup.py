"""Exact substring deduplication: remove long repeated substrings by merge-sorting suffixes.

Each window of ``min_bytes`` has an anchor (a minimizer): the position of the smallest 8-byte hash
in its leading part. Equal windows have their anchors at the same offset, so sorting only the
suffixes that start at anchors, each with the few bytes before it, finds every repeat.

1. Count anchors by a hash of the bytes that follow them. Anchors seen only once cannot match.
2. Sort the remaining suffixes in each task and shuffle them by that hash as front-coded runs.
3. Merge each partition's runs with a loser tree. The longest common prefixes (LCPs) from the merge,
   extended by the matching bytes before the anchors, give the repeats.

A hot anchor would skew its partition, so its windows are partitioned individually. Their digests
are shuffled first and only identify candidate matches. Enough windows to cover every candidate then
go through the same sort as raw bytes, so no byte is removed without a direct comparison.

With ``min_words``, that many consecutive words count as a repeat even if shorter than a window.
These passages are counted along with the anchors, and candidate duplicates are sorted in full.

With ``passage_words``, the three steps run once more, over texts in which each word is replaced by
its 64-bit hash. A window then holds a fixed number of words, regardless of their length.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lag,
    lead,
    length,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tabulary.llm.batches import (
    Batches,
    common_prefix_length,
    long_lists,
    map_batches,
    mix64,
    to_batches,
)
from tabulary.llm.corpus import (
    join_on_doc_key,
    broadcast_if_small,
    doc_id,
    map_gaps,
    doc_join_key,
    eval_once,
    stored,
    text_bytes,
    apply_text_edits,
)
from tabulary.llm.sorted_runs import Record, front_code, merge_runs, read_run
from tabulary.operators.joins import with_group_totals

MIN_BYTES = 400
HOT_ANCHOR_THRESHOLD = 1024

# Per-task memory limits: windows hashed at once, records sorted at once, anchors per partition.
BLOCK_WINDOWS = 1 << 18
RUN_RECORDS = 60_000
ANCHORS_PER_PARTITION = 20_000

_WORD_HASH_DTYPE = np.dtype("<u8")
_IS_WHITESPACE = bytes(bytes([code]).isspace() for code in range(256))
_SUFFIXES, _STRINGS, _DIGESTS, _SPANS = range(4)
_RUN_ARROW_SCHEMA = pa.schema(
    {"run": pa.binary(), "kind": pa.int32(), "part": pa.int64()}
)

_MATCH_FIELDS = ("slot", "start", "stop", "partner", "shift")

Span = tuple[int, int, int]


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte is removed if a substring of ``min_bytes`` covering it also occurs elsewhere, in the same
    text or another, so no copy is retained. Spans are maximal and use zero-based UTF-8 byte offsets.
    Nothing is removed from null, empty or short texts. Repeated rows are duplicates regardless of id.

    ``passage_words`` adds ``passages``: the maximal spans, in zero-based word offsets, covered by
    repeated sequences of that many words. All ASCII whitespace is treated as the same delimiter.
    Passages are only reported and do not affect ``spans`` or ``kept``.
    """
    texts = docs.select(doc_id(), doc_join_key(), text_bytes())
    extra_cols = []
    if passage_words is not None:
        texts = texts.join(
            _find_repeated_passages(docs, passage_words, hot_threshold), "doc", "left"
        )
        extra_cols.append(coalesce("passages", array()).alias("passages"))
    return texts.join(
        _find_repeated_spans(docs, min_bytes, hot_threshold), "doc", "left"
    ).select(
        "doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        when(col("spans").isNull(), col("data"))
        .otherwise(
            eval_once(col("data"), lambda data: _remove_spans(data, col("spans"))).cast(
                "binary"
            )
        )
        .alias("kept"),
        *extra_cols,
    )


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove repeated substrings from each row, dropping rows that have all their words removed.

    A repeat spans at least ``min_bytes`` or, if given, ``min_words`` whole words, split on ASCII
    whitespace. A character is removed when its first byte is, so the text stays valid UTF-8.
    """

    def remove_repeats(data: Column) -> Column:
        def align_to_char(pos: Column) -> Column:
            next_hex = F.hex(substring(data, pos + 1, 3))
            return pos + (length(regexp_extract(next_hex, "^([89AB].)*", 0)) / 2).cast(
                "int"
            )

        spans = transform(
            "spans",
            lambda span: struct(
                *[align_to_char(span[name]).alias(name) for name in ("start", "stop")]
            ),
        )
        return _remove_spans(data, spans)

    joined = join_on_doc_key(
        docs, _find_repeated_spans(docs, min_bytes, HOT_ANCHOR_THRESHOLD, min_words)
    )
    edited = eval_once(col("row.text").cast("binary"), remove_repeats)
    return apply_text_edits(joined, when(col("spans").isNotNull(), edited))


def find_anchors(data: bytes, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per block, each anchor's key, position, and the start and stop its windows cover."""
    search_width, key_bytes = _anchor_bounds(min_bytes)
    offsets = np.r_[0 : key_bytes - 8 : 8, key_bytes - 8]
    for block_start in range(0, len(data) - min_bytes + 1, BLOCK_WINDOWS):
        num_windows = min(BLOCK_WINDOWS, len(data) - min_bytes + 1 - block_start)
        hashes = mix64(
            np.ndarray(num_windows + min_bytes - 8, "<u8", data, block_start, strides=1)
        )
        # Pack the position into the low 32 bits, so the minimum retains it and the leftmost tie wins.
        minima = hashes[: num_windows + search_width - 1] << np.uint64(32)
        minima |= np.arange(len(minima), dtype=np.uint64)
        for bit in range(search_width.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << bit)], minima[1 << bit :])
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [num_windows]]
        )
        positions = minima[bounds[:-1]].astype(np.uint32).astype(np.int64)
        keys = mix64(
            hashes[positions[:, None] + offsets] + offsets.view(np.uint64)
        ).sum(axis=1)
        bounds += block_start
        yield keys.view(np.int64), positions + block_start, bounds[:-1], bounds[1:] + (
            min_bytes - 1
        )


def _short_passages(
    data: bytes, min_bytes: int, num_words: int | None
) -> Iterator[tuple[int, ...]]:
    """Yield the key, start and stop of each ``num_words``-word passage under ``min_bytes`` long."""
    if not num_words:
        return
    is_space = np.frombuffer((b" %b " % data).translate(_IS_WHITESPACE), bool)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    stops = word_bounds[2 * num_words - 1 :: 2]
    starts = word_bounds[: 2 * len(stops) : 2]
    is_short = stops - starts < min_bytes
    for start, stop in zip(starts[is_short].tolist(), stops[is_short].tolist()):
        yield xxh3_64_intdigest(data[start:stop]) - 2**63, start, stop


def _anchor_bounds(min_bytes: int) -> tuple[int, int]:
    """Return a window's anchor search width and the byte count guaranteed to follow the anchor."""
    search_width = 1 << ((2 * min_bytes // 3).bit_length() - 1)
    return search_width, min_bytes - search_width + 1


def _hash_words(data: bytes) -> bytes:
    return np.fromiter(map(xxh3_64_intdigest, data.split()), _WORD_HASH_DTYPE).tobytes()


def _find_repeated_passages(
    docs: DataFrame, num_words: int, hot_threshold: int
) -> DataFrame:
    """Return each ``doc`` that has repeats of ``num_words`` words, with its maximal ``passages``."""
    if num_words < 2:
        raise ValueError("A passage must be at least 2 words long")
    width = _WORD_HASH_DTYPE.itemsize
    repeats = _find_repeated_spans(
        docs, num_words * width, hot_threshold, encode=_hash_words
    )
    # Hashes of different words may share leading or trailing bytes, so only whole hashes count.
    bounds = f"int((it.start + {width - 1}) DIV {width}) AS start, int(it.stop DIV {width}) AS stop"
    return repeats.selectExpr(
        "doc", f"transform(spans, it -> struct({bounds})) AS passages"
    )


def _find_repeated_spans(
    docs: DataFrame,
    min_bytes: int,
    hot_threshold: int,
    min_words: int | None = None,
    encode: Callable[[bytes], bytes] = bytes,
) -> DataFrame:
    """Return each ``doc`` whose encoded text has repeats, with its sorted, maximal ``spans``."""
    if min_bytes < 16:
        raise ValueError("A repeat must be at least 16 bytes long")
    texts = docs.select(doc_join_key(), text_bytes())
    candidates = _find_shared_anchors(
        texts, min_bytes, hot_threshold, min_words, encode
    )
    # A hot anchor expands into many short records, costing about as much as ten regular anchors.
    load, hot_count = candidates.selectExpr(
        "sum(uses + 9 * hot_uses)", "sum(hot_uses)"
    ).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(4 * shuffle_partitions, (load or 0) // ANCHORS_PER_PARTITION)

    def sort_and_merge(selected_docs: DataFrame, build_runs: Callable) -> DataFrame:
        def sort_batches(batches: Batches) -> Batches:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            rows = (row | {"data": encode(row["data"])} for row in rows)
            return to_batches(
                build_runs(_SortedRunBuilder(min_bytes, min_words, parts), rows),
                _RUN_ARROW_SCHEMA,
            )

        # Task-local deduplication depends on row order, so sort to keep retries deterministic.
        ordered = (
            texts.join(selected_docs, "doc").drop("doc").sortWithinPartitions("slot")
        )
        runs = map_batches(
            ordered, sort_batches, "run binary, kind int, part long"
        ).groupBy("kind", "part")
        schema = ", ".join(f"{name} long" for name in _MATCH_FIELDS)
        return runs.applyInArrow(
            lambda partition: _merge_partition(partition, min_bytes), schema
        )

    selected_docs = broadcast_if_small(candidates, 8 * (size("keys") + size("hot")))
    matches = sort_and_merge(selected_docs, _SortedRunBuilder.runs)
    if hot_count:
        matches = stored(matches)
        windows = _covering_windows(matches.filter("partner >= 0"), min_bytes)
        windows = stored(windows.join(candidates.select("slot", "doc"), "slot"))
        windows = broadcast_if_small(windows, 8 * size("starts"))
        matches = matches.filter("partner < 0").union(
            sort_and_merge(windows, _SortedRunBuilder.windows)
        )

    slot_window = Window.partitionBy("slot").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        F.min("start").cast("int").alias("start"),
        F.max("stop").cast("int").alias("stop"),
    )
    slot_spans = (
        matches.withColumn("apart", col("start") > prev_max_stop)
        .withColumn("stretch", count_if("apart").over(slot_window))
        .groupBy("slot", "stretch")
        .agg(span.alias("span"))
        .groupBy("slot")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    doc_spans = stored(
        slot_spans.join(candidates.select("slot", "doc"), "slot").drop("slot")
    )
    return broadcast_if_small(doc_spans, 32 * size("spans"))


def _covering_windows(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``slot`` with the ``starts`` of the windows needed to verify all candidates.

    Where consecutive windows have consecutive matches, only the first, the last and one per window
    length are selected, along with the windows they match.
    """
    match_window = Window.partitionBy("slot", "partner", "shift").orderBy("start")
    is_inner = (
        lead("start").over(match_window) - lag("start").over(match_window)
    ).eqNullSafe(2)
    return (
        candidates.withColumn("is_inner", is_inner)
        .filter(f"NOT is_inner OR (start + shift) % {min_bytes} = 0")
        .selectExpr("stack(2, slot, start, partner, start + shift) AS (slot, start)")
        .groupBy("slot")
        .agg(sort_array(collect_set("start")).alias("starts"))
    )


def _find_shared_anchors(
    texts: DataFrame,
    min_bytes: int,
    hot_threshold: int,
    min_words: int | None,
    encode: Callable[[bytes], bytes],
) -> DataFrame:
    """Return each ``doc`` with repeated anchors, with its ``slot``, ``keys`` and ``hot`` keys.

    ``uses`` and ``hot_uses`` count the occurrences of those keys in the document.
    """

    def count_keys(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        blocks = [block[0] for block in find_anchors(data, min_bytes)]
        passages = _short_passages(data, min_bytes, min_words)
        blocks.append(np.fromiter((key for key, _, _ in passages), np.int64))
        return np.unique(np.frombuffer(b"".join(blocks), np.int64), return_counts=True)

    def count_batch_keys(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            encoded = map(encode, batch["data"].to_pylist())
            keys, counts = map(long_lists, zip(*map(count_keys, encoded)))
            yield pa.record_batch({"doc": batch["doc"], "key": keys, "times": counts})

    schema = "doc struct<id: long, key: long>, key array<long>, times array<long>"
    key_counts = stored(map_batches(texts, count_batch_keys, schema))
    shared_keys = with_group_totals(
        key_counts.select("doc", inline(arrays_zip("key", "times"))),
        ["key"],
        ["doc"],
        F.sum("times").alias("overall"),
        having="overall > 1",
    )
    is_hot = col("overall") > hot_threshold
    doc_anchors = shared_keys.groupBy("doc").agg(
        sort_array(collect_set("key")).alias("keys"),
        sort_array(collect_set(when(is_hot, col("key")))).alias("hot"),
        F.sum("times").alias("uses"),
        F.sum(col("times") * is_hot.cast("int")).alias("hot_uses"),
    )
    return stored(doc_anchors, serial="slot")


class _SortedRunBuilder:
    """Builds one task's sorted runs. Duplicates within the task are resolved and shuffled once."""

    def __init__(self, min_bytes: int, min_words: int | None, parts: int):
        self._min_bytes = min_bytes
        self._min_words = min_words
        self._parts = parts
        self._start_over()

    def runs(self, rows: Iterator[dict]) -> Iterator[tuple[bytes, int, int]]:
        for row in rows:
            data = row["data"]
            slot = row["slot"]
            shared_keys = set(row["keys"])
            hot_keys = set(row["hot"])
            for block in find_anchors(data, self._min_bytes):
                for key, pos, start, stop in zip(
                    *(column.tolist() for column in block)
                ):
                    if key not in shared_keys:
                        continue
                    if self._is_full():
                        yield from self._flush()
                    if not self._is_new(_SUFFIXES, data[start:stop], slot, start):
                        continue
                    if key in hot_keys:
                        self._add_windows(data[start:stop], slot, start)
                    else:
                        record = (data[pos:stop], data[start:pos][::-1], slot, pos)
                        self._records[_SUFFIXES, key % self._parts].append(record)
            for key, start, stop in _short_passages(
                data, self._min_bytes, self._min_words
            ):
                if key in shared_keys:
                    yield from self._add_string(data[start:stop], slot, start)
        yield from self._flush()

    def windows(self, rows: Iterator[dict]) -> Iterator[tuple[bytes, int, int]]:
        for row in rows:
            for pos in row["starts"]:
                yield from self._add_string(
                    row["data"][pos : pos + self._min_bytes], row["slot"], pos
                )
        yield from self._flush()

    def _add_windows(self, segment: bytes, slot: int, start: int) -> None:
        for offset in range(len(segment) - self._min_bytes + 1):
            window = segment[offset : offset + self._min_bytes]
            if self._is_new(_DIGESTS, window, slot, start + offset):
                self._hot_windows.append((window, segment, slot, start + offset))

    def _add_string(
        self, string: bytes, slot: int, pos: int
    ) -> Iterator[tuple[bytes, int, int]]:
        if self._is_full():
            yield from self._flush()
        if self._is_new(_STRINGS, string, slot, pos):
            partition = xxh3_64_intdigest(string) % self._parts
            self._records[_STRINGS, partition].append((string, b"", slot, pos))

    def _is_full(self) -> bool:
        return len(self._seen) + len(self._settled) // 4 >= RUN_RECORDS

    def _is_new(self, kind: int, content: bytes, slot: int, pos: int) -> bool:
        span = (slot, pos, pos + len(content))
        first_span = self._seen.setdefault((kind, content), span)
        if first_span is span:
            return True
        self._settled += (span, first_span) if first_span else (span,)
        self._seen[kind, content] = None
        return False

    def _flush(self) -> Iterator[tuple[bytes, int, int]]:
        for (kind, partition), records in self._records.items():
            yield front_code(records), kind, partition
        buffers = defaultdict(list)
        for span in _merge_spans(self._settled):
            buffers[_SPANS, hash(span) % self._parts] += span
        for window, segment, slot, pos in self._hot_windows:
            high, low = memoryview(xxh3_128_digest(window)).cast("q")
            is_unresolved = bool(
                self._seen[_DIGESTS, window] and self._seen[_SUFFIXES, segment]
            )
            buffers[_DIGESTS, low % self._parts] += (
                high,
                low,
                slot,
                pos,
                is_unresolved,
            )
        for (kind, partition), values in buffers.items():
            yield np.array(values, np.int64).tobytes(), kind, partition
        self._start_over()

    def _start_over(self) -> None:
        self._seen: dict[tuple[int, bytes], Span | None] = {}
        self._settled: list[Span] = []
        self._hot_windows: list[tuple[bytes, bytes, int, int]] = []
        self._records: dict[tuple[int, int], list[Record]] = defaultdict(list)


def _merge_partition(partition: pa.Table, min_bytes: int) -> pa.Table:
    """Return a partition's repeats. ``partner`` is set for unverified matches and -1 otherwise."""
    kind = partition["kind"][0].as_py()
    runs = partition["run"].to_pylist()
    if kind == _DIGESTS:
        matches = _find_candidate_matches(
            np.frombuffer(b"".join(runs), np.int64).reshape(-1, 5), min_bytes
        )
        return pa.table(dict(zip(_MATCH_FIELDS, matches)))
    if kind == _SPANS:
        spans = np.frombuffer(b"".join(runs), np.int64)
    else:
        merged = merge_runs([read_run(run) for run in runs])
        repeats = (
            _find_duplicate_strings(merged)
            if kind == _STRINGS
            else _find_matching_suffixes(merged, min_bytes)
        )
        spans = np.array(_merge_spans(repeats), np.int64)
    matches = np.pad(spans.reshape(-1, 3), [(0, 0), (0, 2)], constant_values=-1)
    return pa.table(dict(zip(_MATCH_FIELDS, matches.T)))


def _find_candidate_matches(windows: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """Pair each unresolved window with the first other window that has the same digest, if any."""
    high, low, slot, pos, is_unresolved = windows[np.lexsort(windows.T[::-1])].T
    indices = np.arange(len(pos))
    same_as_prev = np.r_[False, (high[1:] == high[:-1]) & (low[1:] == low[:-1]), False]
    source = np.flatnonzero(is_unresolved & (same_as_prev[:-1] | same_as_prev[1:]))
    group_starts = np.maximum.accumulate(indices * ~same_as_prev[:-1])
    target = np.where(same_as_prev[:-1], group_starts, indices + 1)[source]
    return [
        slot[source],
        pos[source],
        pos[source] + min_bytes,
        slot[target],
        pos[target] - pos[source],
    ]


def _find_matching_suffixes(
    merged: Iterator[tuple[int, Record]], min_bytes: int
) -> Iterator[Span]:
    """Yield the repeated spans among sorted suffixes.

    LCP intervals are merged from the longest common prefix down. Each keeps its suffixes sorted by
    the reversed bytes before the anchor, so a suffix's best match at any depth is one of its two
    neighbours.
    """
    key_bytes = _anchor_bounds(min_bytes)[1]
    stack: list[tuple[int, list]] = []
    for lcp, record in chain(merged, [(0, ())]):
        lcp = lcp if lcp >= key_bytes else 0
        while len(stack) > 1 and stack[-1][0] >= lcp:
            (depth, upper), (lower_lcp, lower) = stack.pop(), stack.pop()
            smaller, larger = sorted((upper, lower), key=len)
            for entry in smaller:
                index = bisect(larger, entry)
                for neighbour in larger[max(index - 1, 0) : index + 1]:
                    left_extension = common_prefix_length(entry[0], neighbour[0])
                    if left_extension + depth >= min_bytes:
                        for _, slot, pos in (entry, neighbour):
                            yield slot, pos - left_extension, pos + depth
                larger.insert(index, entry)
            stack.append((lower_lcp, larger))
        if not lcp:
            stack.clear()
        stack.append((lcp, [record[1:]]))


def _find_duplicate_strings(merged: Iterator[tuple[int, Record]]) -> Iterator[Span]:
    previous = None
    for lcp, (string, _, slot, pos) in merged:
        span = (slot, pos, pos + len(string))
        if lcp == len(string):
            yield from (previous, span)
        previous = span


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge adjacent or overlapping spans within each slot."""
    merged: list[Span] = []
    for slot, start, stop in sorted(spans):
        if not merged or slot != merged[-1][0] or start > merged[-1][2]:
            merged.append((slot, start, stop))
        elif stop > merged[-1][2]:
            merged[-1] = (slot, merged[-1][1], stop)
    return merged


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes not covered by any span. Casts between binary and string preserve bytes."""
    gaps = map_gaps(
        spans, length(data), lambda pos, n: substring(data, pos, n).cast("string")
    )
    return array_join(gaps, "")
