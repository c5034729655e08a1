"""Compute a bin packing plan from a histogram of item lengths.

Items of equal length are interchangeable, so planning needs only their histogram, whose size is
bounded by the bin capacity regardless of item count. Identical bins are processed as one group.

Uses the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990). A feasible set of items *dominates* another if the other can be partitioned
into subsets that each fit in place of one of its items. If a set containing item ``j`` dominates
all others containing ``j``, then some optimal packing includes that bin, so it can be fixed.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """``n`` identical bins, each holding the ``(length, count)`` pairs in ``content``."""

    n: int
    content: tuple[tuple[int, int], ...]
    fixed: bool = False


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the dominating bins, then pack the remaining items with best-fit decreasing."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return [*fix_dominating_bins(counts), *best_fit_decreasing(counts)]


def fix_dominating_bins(counts: np.ndarray) -> list[BinGroup]:
    """Extract dominating bins of up to three items until none remain, updating ``counts`` in place.

    Removing items only removes alternatives, so a set stays dominant while its items are available.
    """
    fixed_bins, prev_count = [], -1
    while len(fixed_bins) > prev_count:
        prev_count = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (other_lengths := _find_dominating_lengths(counts, length))
                is not None
            ):
                content = Counter([length, *other_lengths])
                n_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in content.items()
                )
                counts[list(content)] -= n_bins * np.array(list(content.values()))
                fixed_bins.append(BinGroup(n_bins, tuple(content.items()), fixed=True))
    return fixed_bins


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity.

    That bin remains the best fit for items of the same length until no more fit, so bins are
    filled in bulk.
    """
    capacity = len(counts) - 1
    bins_by_free_space = defaultdict(list)
    has_bins = np.zeros(capacity + 1, bool)

    def add_bins(free_space: int, bins: BinGroup) -> None:
        if bins.n:
            bins_by_free_space[free_space].append(bins)
            has_bins[free_space] = True

    add_bins(capacity, BinGroup(int(counts.sum()), ()))
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space = length + int(has_bins[length:].argmax())
            bins = bins_by_free_space[free_space].pop()
            has_bins[free_space] = bool(bins_by_free_space[free_space])
            per_bin = min(free_space // length, n_remaining)
            n_bins = min(bins.n, n_remaining // per_bin)
            add_bins(free_space, BinGroup(bins.n - n_bins, bins.content))
            add_bins(
                free_space - per_bin * length,
                BinGroup(n_bins, (*bins.content, (length, per_bin))),
            )
            n_remaining -= n_bins * per_bin
    return [
        bins
        for free_space in sorted(bins_by_free_space)
        for bins in bins_by_free_space[free_space]
        if bins.content
    ]


def _find_dominating_lengths(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return up to two lengths that form a dominating bin with an item of ``length``, or None."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The dominance checks need at most three items of each length.
    items = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(items):
        return ()
    largest = int(items[-1])
    n_fitting = np.count_nonzero(np.cumsum(items[:3]) <= free_space)
    if n_fitting == 1 or largest == free_space:
        return (largest,)
    if n_fitting > 2:
        return None

    # For each item, find the longest preceding item that fits in the same bin.
    pair_idx = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_idx >= 0]
    smaller = items[pair_idx[pair_idx >= 0]]
    dominated_by_largest = larger + smaller <= largest
    if dominated_by_largest.all():
        return (largest,)
    if pair_idx[-1] >= 0 and (dominated_by_largest | (smaller <= smaller[-1])).all():
        return largest, int(smaller[-1])
    return None
