"""Exact substring deduplication: remove all long repeated substrings using sparse suffix arrays.

A full suffix array would take many times the size of the corpus. Instead, each *window* of
``min_length`` bytes selects an *anchor* (a minimizer): the position whose next bytes have the
lowest hash. Identical windows select the same anchor at the same *depth* (offset in the window),
and adjacent windows usually share an anchor. The windows that share an anchor form a *segment*.

1. Count anchors, keyed by the bytes that follow them. A unique anchor has no repeated windows.
2. Repartition the remaining segments by anchor key.
3. For each key, sort the suffixes that start at the anchors and the reversed prefixes that end at
   them. Two windows are identical if and only if the two longest common prefix (LCP) arrays show
   a match on both sides of the anchor.

Segments of a hot anchor (one too frequent for a single task, as in a boilerplate footer) are
searched as a separate corpus. In that pass each window is its own anchor, so only identical
windows are grouped together.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spotwatt.llm import batches as arrays
from spotwatt.llm.corpus import (
    PassthroughFrame,
    distinct_texts,
    text_digest,
    text_or_empty,
)
from spotwatt.llm.shared_keys import HashEntries, KeyBuckets, find_shared_entries
from spotwatt.llm.skew import (
    salted_join,
    sort_partitions_deterministically,
    checkpoint_and_clean_shuffle,
)
from spotwatt.llm.spans import RESULT_COLUMNS, remove_spans, merge_spans
from spotwatt.llm.suffix_sort import suffix_array
from spotwatt.scaling.shuffles import repartition_by_key

SCAN_BLOCK_BYTES = 1 << 17
SORT_ROWS = 8192
MAX_CACHED_SEGMENTS = 100_000
SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "digest": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "lead": pa.int32(),
        "segment": pa.binary(),
    }
)


@dataclass(frozen=True)
class RepeatRules:
    """Deduplication settings. Only ``min_length``, the shortest repeat in bytes, affects results.

    Anchors are keyed by their next ``anchor_bytes`` bytes and are treated as hot when they occur
    more than ``max_group`` times.
    """

    min_length: int = 200
    anchor_bytes: int = 64
    max_group: int = 30_000

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes <= self.min_length:
            raise ValueError("anchor_bytes must be from 1 to min_length")

    @property
    def n_depths(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.min_length - self.anchor_bytes + 1


class Segments(NamedTuple):
    """Runs of windows that share an anchor, stored as anchor key, anchor position and byte range."""

    key: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        """Return the segments selected by ``mask``."""
        return Segments(*(values[mask] for values in self))

    def rows(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each segment, given the texts' start offsets."""
        return np.searchsorted(offsets, self.start, "right") - 1


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove all repeated substrings of at least ``min_length`` bytes from each UTF-8 text.

    Every occurrence is removed, including the first, whether the match is in another row, in a
    duplicate row, or overlapping in the same text. Matches never cross document boundaries, so
    shorter texts are unchanged. Adds ``n_bytes``, ``n_removed``, ``n_spans``, the half-open
    ``spans``, and the remaining bytes as ``kept``, which is binary because a span boundary may
    split a multi-byte character.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    return passthrough.restore(
        remove_spans(_mark_repeats(passthrough.rows, rules)), *RESULT_COLUMNS, "kept"
    )


def _mark_repeats(df: DataFrame, rules: RepeatRules) -> DataFrame:
    """Add the ``starts`` and ``ends`` of spans that cover the repeated windows of each text."""
    df = df.withColumn("digest", text_digest())
    size = F.octet_length(text_or_empty()).alias("size")
    text_hash = F.xxhash64("text").alias("owner")
    text_stats = checkpoint_and_clean_shuffle(
        df.groupBy("digest", size, text_hash).agg(F.count("*").alias("n_rows"))
    )
    n_bytes = text_stats.agg(F.sum("size")).first()[0] or 0
    buckets = KeyBuckets.for_entries(2 * n_bytes / rules.n_depths, df)

    texts = df.select(text_hash, "doc_id", "text").where(size >= rules.min_length)
    anchors = _find_shared_anchors(texts, buckets, rules).join(text_stats, "owner")
    texts_with_anchors = distinct_texts(texts).join(anchors, "digest")
    candidates = checkpoint_and_clean_shuffle(
        texts_with_anchors.select("digest", "text", "usable", "common")
    )

    exact_duplicates = text_stats.where(
        (F.col("n_rows") > 1) & (F.col("size") >= rules.min_length)
    )
    spans = _find_repeated_spans(
        _extract_anchor_segments(candidates, "usable", buckets, rules), rules
    )
    spans = spans.union(exact_duplicates.select("digest", F.lit(0), "size"))
    if not (hot_candidates := candidates.where(F.size("common") > 0)).isEmpty():
        spans = spans.union(
            _find_repeated_spans_by_window(
                _extract_anchor_segments(hot_candidates, "common", buckets, rules),
                rules,
            )
        )
    spans_by_text = (
        spans.groupBy("digest")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
        .join(text_stats.select("digest", "n_rows"), "digest", "right")
        .where(F.col("starts").isNotNull() | (F.col("n_rows") > 1))
    )
    return salted_join(df, spans_by_text, ["digest"], "doc_id", "left").drop("digest")


def _find_shared_anchors(
    texts: DataFrame, buckets: KeyBuckets, rules: RepeatRules
) -> DataFrame:
    """Return the duplicate anchor keys per ``owner``, split into ``usable`` and ``common`` (hot).

    ``owner`` is the hash of a text. A collision only makes those texts search for extra anchors.
    """

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[HashEntries]:
        batch = batch.filter(
            np.r_[True, pc.not_equal(batch["text"][1:], batch["text"][:-1])]
        )
        data, offsets = arrays.flatten_text_bytes(batch["text"])
        for segments in _iter_segments(data, offsets, rules):
            yield HashEntries(
                segments.key, batch["owner"].to_numpy()[segments.rows(offsets)]
            )

    binary_texts = texts.select("owner", F.col("text").cast("binary"))
    is_hot = (F.col("n") > rules.max_group) & F.lit(rules.n_depths > 1)
    return (
        find_shared_entries(binary_texts, extract_anchors, buckets)
        .groupBy("owner")
        .agg(
            F.collect_set(F.when(~is_hot, F.col("key"))).alias("usable"),
            F.collect_set(F.when(is_hot, F.col("key"))).alias("common"),
        )
    )


def _extract_anchor_segments(
    candidates: DataFrame, keys_col: str, buckets: KeyBuckets, rules: RepeatRules
) -> DataFrame:
    """Extract the segments whose anchor keys are listed in ``keys_col``.

    A segment that the task has already seen is an exact duplicate. Duplicates are merged into
    spans and emitted with a null ``segment`` and a synthetic key used only for partitioning.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Maps each recently seen segment to its span, or to None once it is a known duplicate.
        seen = {}
        for segments in _iter_matching_segments(batches, keys_col, buckets, rules):
            rows, repeats = [], defaultdict(list)
            for key, span, anchor_offset, content in segments:
                if content not in seen:
                    rows.append((key, *span, anchor_offset, content))
                    seen[content] = span
                    continue
                for digest, *bounds in filter(None, (span, seen[content])):
                    repeats[digest].append(bounds)
                seen[content] = None
            for digest, bounds in repeats.items():
                for start, end in merge_spans(*np.transpose(bounds)):
                    rows.append(
                        (
                            int.from_bytes(digest[:7]) + start,
                            digest,
                            start,
                            end,
                            0,
                            None,
                        )
                    )
            yield pa.record_batch(list(zip(*rows)), schema=SEGMENT_SCHEMA)
            if len(seen) > MAX_CACHED_SEGMENTS:
                seen.clear()

    return sort_partitions_deterministically(candidates, "digest").mapInArrow(
        extract_segments, from_arrow_schema(SEGMENT_SCHEMA)
    )


def _find_repeated_spans_by_window(
    segments: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Like :func:`_find_repeated_spans`, for anchors too frequent to sort in a single task."""
    segments = checkpoint_and_clean_shuffle(segments)
    is_known_repeat = F.col("segment").isNull()
    segment_docs = segments.where(~is_known_repeat).select(
        F.xxhash64("digest", "start").alias("doc_id"),
        F.col("segment").cast("string").alias("text"),
        F.struct("digest", "start").alias("origin"),
    )
    return (
        _mark_repeats(segment_docs, replace(rules, anchor_bytes=rules.min_length))
        .select("origin.*", F.inline(F.arrays_zip("starts", "ends")))
        .selectExpr("digest", "start + starts AS start", "start + ends AS end")
        .union(segments.where(is_known_repeat).select("digest", "start", "end"))
    )


def _find_repeated_spans(segments: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` of spans covering the segments' repeated windows."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.rebatch_by_key(batches, "key", SORT_ROWS):
            is_known_repeat = table["segment"].is_null()
            yield from table.filter(is_known_repeat).select(
                ["digest", "start", "end"]
            ).to_batches()
            for candidates in (
                table.filter(pc.invert(is_known_repeat)).combine_chunks().to_batches()
            ):
                yield _find_repeats_in_batch(candidates, rules)

    partitioned = repartition_by_key(segments, "key").sortWithinPartitions("key")
    return partitioned.mapInArrow(find_spans, "digest binary, start int, end int")


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, rules: RepeatRules
) -> Iterator[Segments]:
    """Yield the segments of concatenated texts, one scan block at a time."""
    for block_start in range(0, len(data) - rules.min_length + 1, SCAN_BLOCK_BYTES):
        block = data[
            block_start : block_start + SCAN_BLOCK_BYTES + rules.min_length - 1
        ]
        ngrams = arrays.sliding_uint64(block)[: len(block) - rules.anchor_bytes + 1]
        hashes = (
            arrays.splitmix64_mix(
                ngrams & arrays.LOW_BYTE_MASKS[min(rules.anchor_bytes, 8)]
            )
            << 32
        )
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        anchors = (arrays.sliding_minimum(hashes, rules.n_depths) & 0xFFFFFFFF).view(
            np.int64
        )

        text_starts = (
            offsets[(offsets > block_start) & (offsets < block_start + len(anchors))]
            - block_start
        )
        runs = np.union1d(arrays.run_offsets(anchors), text_starts)
        start = block_start + runs[:-1]
        anchor = anchors[runs[:-1]]
        text_end = offsets[np.searchsorted(offsets, start, "right")]
        end = np.minimum(block_start + runs[1:] - 1 + rules.min_length, text_end)
        key = arrays.hash_spans(block, anchor, np.full(len(anchor), rules.anchor_bytes))
        yield Segments(key, block_start + anchor, start, end).where(
            end - start >= rules.min_length
        )


def _iter_matching_segments(
    batches: Iterator[pa.RecordBatch],
    keys_col: str,
    buckets: KeyBuckets,
    rules: RepeatRules,
) -> Iterator[Iterator[tuple]]:
    """Yield the segments whose anchor keys are listed in ``keys_col``, one scan block at a time.

    Each segment is a tuple ``(key, (digest, start, end), anchor_offset, content)``.
    """
    for batch in arrays.slice_batches_by_bytes(batches):
        data, offsets = arrays.flatten_text_bytes(batch["text"])
        content, target_keys = data.tobytes(), batch[keys_col].flatten()
        for segments in _iter_segments(data, offsets, rules):
            is_match = pc.is_in(buckets.shorten(segments.key), target_keys).to_numpy(
                zero_copy_only=False
            )
            if not is_match.any():
                continue
            key, anchor, start, end = matched = segments.where(is_match)
            rows = matched.rows(offsets)
            bounds = ((bound - offsets[rows]).tolist() for bound in (start, end))
            spans = zip(batch["digest"].take(rows).to_pylist(), *bounds)
            substrings = [content[a:b] for a, b in zip(start.tolist(), end.tolist())]
            yield zip(
                key.view(np.int64).tolist(),
                spans,
                (anchor - start).tolist(),
                substrings,
            )


def _find_repeats_in_batch(
    segments: pa.RecordBatch, rules: RepeatRules
) -> pa.RecordBatch:
    """Return the span covered by each segment's repeated windows. Input must be sorted by key.

    Every window of a segment contains its anchor, so the repeated windows form a single span.
    """
    encoded = segments["segment"].dictionary_encode()
    _, first_idx, n_copies = np.unique(
        encoded.indices.to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = arrays.flatten_text_bytes(encoded.dictionary)
    prefix_len = segments["lead"].to_numpy()[first_idx]
    suffix_len = np.diff(offsets) - prefix_len
    min_depth = np.where(n_copies > 1, rules.min_length - suffix_len, rules.n_depths)
    max_depth = np.where(n_copies > 1, prefix_len, -1)

    group_sizes = np.diff(arrays.run_offsets(segments["key"].to_numpy()[first_idx]))
    candidates = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    if len(candidates):
        group_offsets = arrays.sizes_to_offsets(group_sizes[group_sizes > 1])
        anchors, prefix_len, suffix_len = (
            values[candidates]
            for values in (offsets[:-1] + prefix_len, prefix_len, suffix_len)
        )
        forward_classes = _PrefixClasses(data, anchors, suffix_len, group_offsets)
        backward_classes = _PrefixClasses(
            data[::-1], len(data) - anchors, prefix_len, group_offsets
        )
        for depth in range(prefix_len.max() + 1):
            remaining = rules.min_length - depth
            eligible = np.flatnonzero((prefix_len >= depth) & (suffix_len >= remaining))
            window_keys = backward_classes.at(
                depth, eligible
            ) << 32 | forward_classes.at(remaining, eligible)
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            repeated = candidates[eligible[counts[inverse] > 1]]
            min_depth[repeated] = np.minimum(min_depth[repeated], depth)
            max_depth[repeated] = np.maximum(max_depth[repeated], depth)

    codes = encoded.indices.to_numpy()
    anchor = segments["start"].to_numpy() + segments["lead"].to_numpy()
    spans = {
        "digest": segments["digest"],
        "start": (anchor - max_depth[codes]).astype(np.int32),
        "end": (anchor - min_depth[codes] + rules.min_length).astype(np.int32),
    }
    return pa.record_batch(spans).filter(max_depth[codes] >= 0)


class _PrefixClasses:
    """Classifies the strings in each group by common prefix, using suffix and LCP arrays."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        group_offsets: np.ndarray,
    ) -> None:
        width = int(lengths.max()) + 1
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        symbols = np.lib.stride_tricks.sliding_window_view(padded, width)[
            starts
        ] + np.int16(1)
        symbols *= np.arange(width) < lengths[:, None]
        order, self._shared = suffix_array(symbols, group_offsets)
        self._rank = np.argsort(order)

    def at(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Return class IDs, equal for strings in a group that share their first ``length`` bytes."""
        return np.cumsum(self._shared < length)[self._rank[indices]]
