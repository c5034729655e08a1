"""Shingle sets and their parity sketches.

A sketch is an array of cells, and each shingle is XORed into the cell it hashes to. Shingles
that two sets share cancel out, so the number of cells in which their sketches differ, their Hamming
distance, is at most the size of their symmetric difference.

Sketches with 64-bit cells provide join keys. If similar sets differ in at most ``d`` cells, then by
the pigeonhole principle they match in one of any ``d + 1``. Sketches with one-bit cells are
compared directly, to prune candidates before their sets are intersected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spotwatt.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    concat_ranges,
    sizes_to_offsets,
    splitmix64_mix,
)

MIN_CELLS = 64
BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard index, in percent, for two texts to be similar."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = Words(texts)
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = np.repeat(words.offsets[:-1], n_shingles) + concat_ranges(n_shingles)
        ends = np.repeat(words.offsets[1:], n_shingles)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            word_hashes = words.hashes.take(starts + offset, mode="clip") * (
                starts + offset < ends
            )
            shingles = shingles * GOLDEN_RATIO_64 + word_hashes
        parts = np.split(splitmix64_mix(shingles), sizes_to_offsets(n_shingles)[1:-1])
        return [_distinct(part) for part in parts]

    def allows(self, difference: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check whether two sets are similar, given their symmetric difference and total size."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def bands(self, size: int) -> range:
        """Return the power-of-two size bands that can hold similar sets of at most this size."""
        min_match_size = -(-size * self.percent // 100)
        return (
            range(min_match_size.bit_length() - 1, size.bit_length())
            if size
            else range(0)
        )

    def cell_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the join keys for the cells of a set's sketch in one band.

        Under a common key ordering, the prefixes of any two similar sets overlap. Empty cells sort
        last, and get keys only if there are too few other cells to fill the prefix.
        """
        cell_idx, n_cells, prefix_len = self._layout(shingles, band)
        cells = np.zeros(n_cells, np.uint64)
        is_filled = np.zeros(n_cells, bool)
        np.bitwise_xor.at(cells, cell_idx, shingles)
        is_filled[cell_idx] = True
        selected = np.flatnonzero(is_filled)
        if len(selected) < prefix_len:
            selected = np.r_[
                selected, np.flatnonzero(~is_filled)[: prefix_len - len(selected)]
            ]
        cell_salt = (selected * 64 + band + 1).view(np.uint64)
        return splitmix64_mix(cells[selected] + cell_salt * GOLDEN_RATIO_64)

    def quotas(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the prefix length and the number of surplus :meth:`cell_keys` for each band."""
        for band in self.bands(len(shingles)):
            cell_idx, _, prefix_len = self._layout(shingles, band)
            yield prefix_len, max(
                1 + np.count_nonzero(cell_idx[1:] > cell_idx[:-1]) - prefix_len, 0
            )

    def merge_labels(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Merge the labels of similar sets, keeping the label that appears first.

        Sets that already share a label are not compared, so a group of near duplicates costs one
        intersection per member. The labels need not be sorted.
        """
        _, first_idx, groups = np.unique(labels, return_index=True, return_inverse=True)
        groups = first_idx[groups]
        filter_candidates = self._screen(sets)
        # Skip sets with the first label: all others are checked against them, in any input order.
        visited = groups == 0
        for i in np.flatnonzero(~visited):
            candidates = filter_candidates(
                i, np.flatnonzero(visited & (groups != groups[i]))
            )
            visited[i] = True
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self._overlap(sets[i], sets[j]):
                    groups[groups == max(groups[i], groups[j])] = min(
                        groups[i], groups[j]
                    )
                    candidates = candidates[groups[candidates] != groups[i]]
        return labels[groups]

    def links(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the indices of each similar pair, with its intersection and union sizes."""
        filter_candidates = self._screen(sets)
        for i in range(len(sets)):
            for j in filter_candidates(i, np.arange(i)):
                if overlap := self._overlap(sets[i], sets[j]):
                    yield j, i, *overlap

    def _layout(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int, int]:
        """Return each shingle's cell index, the band's cell count, and the set's prefix length."""
        max_size = (2 << band) - 1
        n_cells = MIN_CELLS + 9 * self._max_difference(max_size) // 4
        prefix_len = self._max_difference(min(len(shingles), max_size)) + 1
        return ((shingles >> 32) * n_cells >> 32).view(np.int64), n_cells, prefix_len

    def _screen(
        self, sets: list[np.ndarray]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters a set's candidates by Hamming distance, nearest first."""
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = bit_sketches(sets, int(BITS_PER_SHINGLE * sizes.mean()))

        def filter_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
            distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            is_close = self.allows(distance, sizes[candidates] + sizes[i])
            return candidates[is_close][np.argsort(distance[is_close], kind="stable")]

        return filter_candidates

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
        """Return intersection and union sizes of two sorted, non-empty sets; None if dissimilar."""
        n_intersection = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        n_union = len(left) + len(right) - n_intersection
        return (
            (n_intersection, n_union)
            if 100 * n_intersection >= self.percent * n_union
            else None
        )

    def _max_difference(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent


def bit_sketches(sets: list[np.ndarray], min_bits: int) -> np.ndarray:
    """Return a bitmap of 64-bit words for each set, in which every shingle flips one bit."""
    n_words = min_bits // 64 + 1
    shingles = np.concatenate(sets)
    row_offsets = np.repeat(
        np.arange(len(sets)) * n_words, [len(part) for part in sets]
    )
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    word_idx = row_offsets + ((shingles >> 32) * n_words >> 32).view(np.int64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sets), n_words)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    duplicate_idx = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_idx) if len(duplicate_idx) else values
