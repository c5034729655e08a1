"""Deduplicate passages using content-defined chunking.

A rolling gear hash, ``hash = 2 * hash + GEAR[byte]``, is computed over each text, and chunk
boundaries are placed at its local minima. Boundaries depend on the surrounding bytes, so a passage
produces the same chunks at any offset, and an insertion affects only nearby chunks.
Chunks are then deduplicated by their 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.llm import batches as arrays
from spotwatt.llm.corpus import PassthroughFrame
from spotwatt.llm.skew import (
    sort_partitions_deterministically,
    checkpoint_and_clean_shuffle,
)
from spotwatt.llm.spans import RESULT_COLUMNS, Span, remove_spans

# The hash is 16 bits wide, so each byte is shifted out after 16 more bytes.
GEAR_WINDOW = 16
GEAR = arrays.splitmix64_mix(
    np.arange(1, 257, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
).astype(np.uint16)
COMBINE_BATCH_BYTES = 1 << 24
MAX_WORD_BYTES = 32
MAX_ID = 2**63 - 1
CHUNK_SCHEMA = (
    "high long, low long, lane int, id long, text_hash long, start int, end int"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters and the minimum duplicate length to remove.

    A boundary has the minimum hash within ``radius`` bytes on either side, so chunks are longer
    than ``radius`` and twice as long on average. On ties, as in text with a short period, the first
    candidate more than ``radius`` after the previous boundary is used, so chunks are the same
    wherever the pattern starts. Chunks are capped at ``max_chunk`` bytes. Duplicate chunks are
    removed only if they span ``min_run`` consecutive bytes, which preserves common phrases.
    """

    radius: int = 16
    max_chunk: int = 256
    min_run: int = 120

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundary offsets for concatenated texts."""
        hashes, radius = gear_hashes(data), self.radius
        window_min = arrays.sliding_minimum(hashes, radius)
        interior = hashes[radius : len(hashes) - radius]
        is_local_min = (interior <= window_min[: len(interior)]) & (
            interior <= window_min[radius + 1 :]
        )
        ends = np.flatnonzero(is_local_min) + radius + 1
        # Drop candidates near a text boundary, where the window includes bytes of the adjacent text.
        text_idx = np.searchsorted(offsets, ends)
        bytes_before = ends - offsets[text_idx - 1]
        bytes_after = offsets[text_idx] - ends
        within_text = (bytes_before >= radius + GEAR_WINDOW) & (bytes_after >= radius)
        ends = _enforce_min_gap(ends[within_text], radius)
        return arrays.subdivide_offsets(np.sort(np.r_[ends, offsets]), self.max_chunk)

    def removable(self, text: bytes, runs: list[Span]) -> list[Span]:
        """Return runs of at least ``min_run`` bytes, trimmed to word or character boundaries."""
        long_runs = (run for run in runs if run[1] - run[0] >= self.min_run)
        spans = (
            (_find_boundary(text, start, 1), _find_boundary(text, end, -1))
            for start, end in long_runs
        )
        return [(start, end) for start, end in spans if start < end]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash after each byte, doubling the window size on each pass."""
    hashes, width = GEAR[data], 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def remove_duplicate_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove runs of duplicate chunks, both within and across documents.

    Keeps the first occurrence, ordered by ``doc_id`` with nulls last. About 1.5 chunks at each end
    of a duplicate passage are also kept. Duplicate rows are treated as one document. Adds
    ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` (half-open UTF-8 byte ranges) and
    ``clean_text`` (the remaining text, or null if ``text`` is null).
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    doc_key = {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)),
        "text_hash": F.xxhash64("text"),
    }
    keyed_docs = passthrough.rows.withColumns(doc_key)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large_batch in arrays.slice_batches_by_bytes(batches, COMBINE_BATCH_BYTES):
            chunk_batches = [
                _chunk_batch(batch, chunking)
                for batch in arrays.slice_batches_by_bytes([large_batch])
            ]
            yield _salt_local_duplicates(pa.concat_batches(chunk_batches))

    digest_window = Window.partitionBy("high", "low", "lane").orderBy(*doc_key, "start")
    duplicate_spans = (
        sort_partitions_deterministically(keyed_docs.select(*doc_key, "text"), *doc_key)
        .mapInArrow(chunk_partition, CHUNK_SCHEMA)
        .withColumn("turn", F.rank().over(digest_window))
        .where("turn > 1 or lane > 0")
        .groupBy(*doc_key)
        .agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
    )
    docs_with_spans = keyed_docs.join(
        checkpoint_and_clean_shuffle(duplicate_spans), list(doc_key), "left"
    ).drop(*doc_key)
    clean_text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    cleaned = remove_spans(docs_with_spans, chunking.removable).withColumn(
        "clean_text", clean_text
    )
    return passthrough.restore(cleaned, *RESULT_COLUMNS, "clean_text")


def _enforce_min_gap(positions: np.ndarray, gap: int) -> np.ndarray:
    """Filter sorted positions, keeping each that is more than ``gap`` after the last one kept.

    Positions with no predecessor within ``gap`` are always kept. Pointer doubling finds the rest.
    """
    keep_mask = np.r_[np.diff(positions, prepend=-gap - 1) > gap, True]
    next_idx = np.r_[
        np.searchsorted(positions, positions + gap, "right"), len(positions)
    ]
    while not keep_mask[reached := next_idx[keep_mask]].all():
        keep_mask[reached] = True
        next_idx = next_idx[next_idx]
    return positions[keep_mask[:-1]]


def _chunk_batch(batch: pa.RecordBatch, chunking: ChunkingConfig) -> pa.RecordBatch:
    data, offsets = arrays.flatten_text_bytes(batch["text"])
    boundaries = chunking.cuts(data, offsets)
    content = data.tobytes()
    edges = boundaries.tolist()
    digests = b"".join(
        [xxhash.xxh3_128_digest(content[a:b]) for a, b in zip(edges, edges[1:])]
    )
    digest_halves = np.frombuffer(digests, np.int64)
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return pa.record_batch(
        {
            "high": digest_halves[::2],
            "low": digest_halves[1::2],
            "id": batch["id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
            "start": (boundaries[:-1] - offsets[row_idx]).astype(np.int32),
            "end": (boundaries[1:] - offsets[row_idx]).astype(np.int32),
        }
    )


def _salt_local_duplicates(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Assign a positive salt (``lane``) to each chunk that duplicates an earlier one in the batch.

    Known duplicates need not be shuffled to the same partition as their copies, so lane 0 gets one
    row per digest per batch, even for hot keys. Chunks from duplicate rows are emitted once.
    """
    sort_cols = ("high", "low", "id", "text_hash", "start")
    order = pc.sort_indices(
        chunks, [(name, "ascending") for name in sort_cols]
    ).to_numpy()
    equals_previous = np.zeros((len(sort_cols), len(order)), bool)
    for flags, name in zip(equals_previous, sort_cols):
        flags[order[1:]] = np.diff(chunks[name].to_numpy()[order]) == 0
    salts = equals_previous[:2].all(axis=0) * np.arange(
        1, len(order) + 1, dtype=np.int32
    )
    return chunks.add_column(2, "lane", pa.array(salts)).filter(
        ~equals_previous.all(axis=0)
    )


def _find_boundary(text: bytes, position: int, step: int) -> int:
    """Find the nearest word start in direction ``step``, or a character start if none is nearby."""
    for offset in range(position, position + step * MAX_WORD_BYTES, step):
        if offset in (0, len(text)) or text[offset - 1 : offset].isspace():
            return offset
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position
