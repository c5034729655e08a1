"""Find duplicate keys at the scale of one key per word in a corpus.

Nearly all keys are unique, and one Spark row per key would take many times the size of the corpus.
Keys are instead shuffled as one array per bucket, storing the bucket ID and 32 bits of each key.
Keys that collide in these bits are treated as equal, so the result may contain a few false
positives but no false negatives.

For a hot key, a task sends only a partial count to the key's bucket. The entries go to a per-task
sub-bucket and get the total count from a salted join, so hot keys do not skew the buckets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.batches import (
    list_array,
    run_offsets,
    segment_sums,
    slice_batches_by_bytes,
    rebatch_by_key,
)
from spotwatt.llm.skew import (
    salted_join,
    sort_partitions_deterministically,
    checkpoint_and_clean_shuffle,
)
from spotwatt.scaling.shuffles import get_shuffle_partitions

BUCKET_ENTRIES = 2_000_000
BUFFER_ENTRIES = 1_000_000
BLOCK_ENTRIES = 8192
HOT_KEY_THRESHOLD = 8


class HashEntries(NamedTuple):
    """Unsigned 64-bit hashes, each paired with an ``owner`` ID that identifies its source."""

    key: np.ndarray
    owner: np.ndarray


@dataclass(frozen=True)
class KeyBuckets:
    """Partitions the key space into buckets that each fit in a task's memory."""

    n_buckets: int

    @classmethod
    def for_entries(cls, n_entries: float, df: DataFrame) -> "KeyBuckets":
        """Choose a bucket count for about ``n_entries``, as a multiple of the shuffle partitions."""
        n_partitions = get_shuffle_partitions(df)
        return cls(
            n_partitions * max(math.ceil(n_entries / BUCKET_ENTRIES / n_partitions), 1)
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to result keys by replacing their high 32 bits with the bucket ID."""
        return (
            ((hashes >> 32) * self.n_buckets >> 32 << 32) | hashes & 0xFFFFFFFF
        ).view(np.int64)


def find_shared_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[HashEntries]],
    buckets: KeyBuckets,
) -> DataFrame:
    """Return entries whose shortened ``key`` is duplicated, with ``owner`` and key count ``n``.

    ``texts`` must have a ``text`` column, and its first column must identify the text.
    """

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in slice_batches_by_bytes(batches)
            for chunk in extract_entries(batch)
        )
        for hashes, owners in _buffer_entries(chunks):
            yield from _build_shuffle_blocks(buckets.shorten(hashes), owners)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in rebatch_by_key(batches, "address", 1):
            yield from _count_bucket(blocks)

    bucket = F.shiftright("address", 32)
    sub_bucket = F.col("address") % (1 << 32)
    partition = (bucket + sub_bucket) % get_shuffle_partitions(texts)
    key_counts = checkpoint_and_clean_shuffle(
        sort_partitions_deterministically(texts, texts.columns[0])
        .mapInArrow(
            pack_entries,
            "address long, key array<int>, n array<int>, owner array<long>",
        )
        .repartitionById(get_shuffle_partitions(texts), partition.cast("int"))
        .sortWithinPartitions("address")
        .mapInArrow(
            count_keys, "kind string, key array<long>, n array<long>, owner array<long>"
        )
    )

    def explode_entries(kind: str, *columns: str) -> DataFrame:
        return key_counts.where(F.col("kind") == kind).select(
            F.inline(F.arrays_zip(*columns))
        )

    totals = explode_entries("total", "key", "n").withColumn("n_rows", F.col("n"))
    hot_entries = salted_join(
        explode_entries("crowd", "key", "owner"), totals, ["key"], "owner"
    )
    return explode_entries("shared", "key", "n", "owner").unionByName(hot_entries)


def _buffer_entries(chunks: Iterable[HashEntries]) -> Iterator[HashEntries]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk.key)
        if n_buffered >= BUFFER_ENTRIES:
            yield _concat_entries(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _concat_entries(buffer)


def _concat_entries(chunks: list[HashEntries]) -> HashEntries:
    return HashEntries(*map(np.concatenate, zip(*chunks)))


def _build_shuffle_blocks(
    keys: np.ndarray, owners: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group entries by ``address``, which encodes the bucket and sub-bucket.

    Sub-bucket 0 receives each hot key's partial count as a single entry with a weight above 1.
    """
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[HOT_KEY_THRESHOLD:][
            sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
        ]
    )
    is_hot = pc.is_in(keys, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    hot_idx = np.flatnonzero(is_hot)
    _, first_idx, counts = np.unique(
        keys[hot_idx], return_index=True, return_counts=True
    )
    weights = (~is_hot).astype(np.int32)
    weights[hot_idx[first_idx]] = counts

    task_sub_bucket = TaskContext.get().partitionId() + 1
    for sub_bucket, indices in (
        (0, np.flatnonzero(weights)),
        (task_sub_bucket, hot_idx),
    ):
        # Preserve owner order within each bucket so the column compresses well in the shuffle.
        indices = np.sort(keys[indices] >> 32 << 32 | indices) & 0xFFFFFFFF
        offsets = run_offsets(keys[indices] >> 32)
        columns = {"key": keys.astype(np.int32), "n": weights, "owner": owners}
        lists = {
            name: list_array(values[indices], offsets)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"address": keys[indices[offsets[:-1]]] >> 32 << 32 | sub_bucket, **lists}
        )


def _count_bucket(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(blocks[name]).to_numpy()

    bucket, sub_bucket = divmod(blocks["address"][0].as_py(), 1 << 32)
    keys = flatten_column("key").view(np.uint32).astype(np.int64)
    weights = flatten_column("n")
    totals = np.zeros(len(keys), np.int64)
    if sub_bucket:
        indices_by_kind = {"crowd": np.arange(len(keys))}
    else:
        order = np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        runs = run_offsets(keys[order])
        key_counts = segment_sums(weights[order].astype(np.int64), runs)
        totals[order] = np.repeat(key_counts, np.diff(runs))
        hot_idx = np.flatnonzero(weights > 1)
        indices_by_kind = {
            "shared": np.flatnonzero((weights == 1) & (totals > 1)),
            "total": hot_idx[np.unique(keys[hot_idx], return_index=True)[1]],
        }
    columns = {
        "key": keys | bucket << 32,
        "n": totals,
        "owner": flatten_column("owner"),
    }
    for kind, indices in indices_by_kind.items():
        offsets = np.r_[0 : len(indices) : BLOCK_ENTRIES, len(indices)]
        lists = {
            name: list_array(values[indices], offsets)
            for name, values in columns.items()
        }
        yield pa.record_batch({"kind": pa.repeat(kind, len(offsets) - 1), **lists})
