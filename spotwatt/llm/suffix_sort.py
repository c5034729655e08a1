"""Sort suffixes by comparing polynomial hashes of their prefixes.

Two suffixes are assumed to share their first ``k`` symbols if those prefixes have the same hash, so
a binary search finds their longest common prefix (LCP), and hence their order, in logarithmic time.
The sort is a bottom-up mergesort with all merges at each level vectorized. The result is verified
symbol by symbol, and the sort is retried with another hash if a collision caused a wrong order.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np

from spotwatt.llm.batches import concat_ranges

MERSENNE_31 = (1 << 31) - 1
FIRST_BASE = 911_382_323


class HashedSuffixes:
    """Suffixes stored as matrix rows, where 0 is the end sentinel and fills the last column."""

    def __init__(self, symbols: np.ndarray, base: int, modulus: int) -> None:
        self.width = symbols.shape[1]
        powers = np.array(
            [pow(base, i, modulus) for i in range(self.width - 1)], np.uint64
        )
        sums = symbols[:, :-1] * powers
        np.cumsum(sums, axis=1, out=sums)
        sums %= np.uint64(modulus)
        hashes = np.zeros(symbols.shape, np.uint32)
        hashes[:, 1:] = sums
        self.symbols = symbols.ravel()
        self.prefix_hashes = hashes.ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each pair of rows."""
        left = left * self.width
        right = right * self.width
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range((self.width - 1).bit_length())):
            probe = np.minimum(length + (1 << bit), self.width - 1)
            is_match = (
                self.prefix_hashes[left + probe] == self.prefix_hashes[right + probe]
            )
            np.copyto(length, probe, where=is_match)
        return length

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare rows pairwise: negative if left < right, zero if equal, otherwise positive."""
        length = self.common_extension(left, right)
        return (
            self.symbols[left * self.width + length]
            - self.symbols[right * self.width + length]
        )

    def mergesort(self, group_offsets: np.ndarray) -> np.ndarray:
        """Return the indices that sort the rows within each group."""
        sizes = np.diff(group_offsets)
        group_start = np.repeat(group_offsets[:-1], sizes)
        group_size = np.repeat(sizes, sizes)
        local_idx = concat_ranges(sizes)
        order = np.arange(group_offsets[-1])
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            run_length = 1 << level
            sibling_start = (local_idx >> level ^ 1) << level
            positions = np.flatnonzero(sibling_start < group_size)
            start = group_start[positions] + sibling_start[positions]
            end = np.minimum(
                start + run_length, group_start[positions] + group_size[positions]
            )
            n_before = self._count_before(order, positions, start, end)
            merged_positions = (
                positions - (local_idx[positions] & run_length) + n_before
            )
            order[positions] = order[
                positions[np.argsort(merged_positions, kind="stable")]
            ]
        return order

    def _count_before(
        self,
        order: np.ndarray,
        positions: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Count the rows in the sorted run ``[start, end)`` preceding each row at ``positions``."""
        low, high = start.copy(), end.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            sign = self.compare(order[middle], order[positions[active]])
            precedes = (sign < 0) | ((sign == 0) & (middle < positions[active]))
            low[active[precedes]] = middle[precedes] + 1
            high[active[~precedes]] = middle[~precedes]
        return low - start


def suffix_array(
    symbols: np.ndarray,
    group_offsets: np.ndarray,
    hash_params: Iterable[tuple[int, int]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows within each group and the exact LCP array.

    ``symbols`` is a matrix of signed integers as in :class:`HashedSuffixes`. Each LCP entry is the
    number of leading symbols a suffix shares with its predecessor, or -1 for the first suffix in a
    group. ``hash_params`` gives the ``(base, modulus)`` pairs to try.
    """
    for base, modulus in hash_params or (
        (base, MERSENNE_31) for base in count(FIRST_BASE)
    ):
        order = HashedSuffixes(symbols, base, modulus).mergesort(group_offsets)
        diffs = np.diff(symbols[order], axis=0)
        is_mismatch_or_end = (diffs != 0) | (symbols[order[1:]] == 0)
        lcp = np.r_[-1, is_mismatch_or_end.argmax(axis=1)]
        lcp[group_offsets[:-1]] = -1
        if (diffs[np.arange(len(diffs)), lcp[1:]] >= 0).all():
            return order, lcp
    raise ArithmeticError("Every hash that was tried collided")
