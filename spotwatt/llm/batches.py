"""Vectorised NumPy helpers for slicing, flattening and hashing Arrow batches of text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, end - start)
            start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Rebatch key-sorted rows into tables, splitting at the first key change after ``min_rows``."""
    pending, n_pending, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(np.r_[keys[0] != last_key, keys[1:] != keys[:-1]])
        start, last_key = 0, keys[-1]
        while (idx := np.searchsorted(boundaries, start + min_rows - n_pending)) < len(
            boundaries
        ):
            yield pa.Table.from_batches(
                [*pending, batch.slice(start, boundaries[idx] - start)]
            )
            pending, n_pending, start = [], 0, boundaries[idx]
        pending.append(batch.slice(start))
        n_pending += len(pending[-1])
    if pending:
        yield pa.Table.from_batches(pending)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def subdivide_offsets(offsets: np.ndarray, max_size: int) -> np.ndarray:
    """Insert an offset every ``max_size`` elements within each segment, dropping empty segments."""
    n_parts = -(-np.diff(offsets) // max_size)
    return np.r_[
        np.repeat(offsets[:-1], n_parts) + concat_ranges(n_parts) * max_size,
        offsets[-1],
    ]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, using window doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    n_blocks = (lengths + 7) >> 3
    block_offsets = concat_ranges(n_blocks) * 8
    blocks = sliding_uint64(data)[np.repeat(starts, n_blocks) + block_offsets]
    blocks &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, n_blocks) - block_offsets, 8)
    ]
    terms = splitmix64_mix(
        blocks + (block_offsets + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return splitmix64_mix(
        segment_sums(terms, sizes_to_offsets(n_blocks)) + lengths.astype(np.uint64)
    )


def find_mask_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of True in ``mask``, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Return a copy with ASCII letters lowercased."""
    return data | ((data - ord("A") < 26).view(np.uint8) << 5)


class Words:
    """The words in a batch of texts, split on ASCII whitespace, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = flatten_text_bytes(texts)
        self.data = lower_ascii(data)
        self.starts, self.lengths = find_mask_runs(
            (data != 0x20) & (data - 0x09 > 4), text_offsets
        )
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.hashes = hash_spans(self.data, self.starts, self.lengths)
