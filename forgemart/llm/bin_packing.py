"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Items of equal length are interchangeable, as are identically packed bins. Running time and layout
size therefore depend on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """``per_bin`` equal items at ``offset`` in each of ``n_bins`` bins starting at ``first_bin``."""

    length: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int
    by_reduction: bool


def pack_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack all items, given as a count per length, into bins numbered from 0."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    placements, next_bin = [], 0
    for items, n_bins in fix_dominant_sets(counts):
        offset = 0
        for length, per_bin in items.items():
            placements.append(
                Placement(length, next_bin, n_bins, per_bin, offset, True)
            )
            offset += length * per_bin
        next_bin += n_bins
    return placements + list(best_fit(counts, next_bin))


def fix_dominant_sets(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield ``(items, n_bins)`` for bins of an optimal packing, removing the items from ``counts``.

    Removing items only removes alternatives, so a set stays dominant while its items are available.
    Lengths with no dominant set are retried until a pass fixes no more bins.
    """
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _dominant_partners(length, counts)) is not None
            ):
                items = Counter([length, *partners])
                n_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in items.items()
                )
                for item, per_bin in items.items():
                    counts[item] -= per_bin * n_bins
                changed = True
                yield items, n_bins


def _dominant_partners(length: int, counts: np.ndarray) -> list[int] | None:
    """Return up to two items that form a dominant feasible set with ``length``, or None."""
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == length)
    # The checks below need at most three items of each length.
    candidates = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not candidates.size:
        return []
    largest = int(candidates[-1])
    if largest == residual or candidates.size == 1 or candidates[:2].sum() > residual:
        return [largest]
    if candidates.size > 2 and candidates[:3].sum() <= residual:
        return None

    # Two items fit but three do not. Pair each item with the largest earlier one that still fits.
    pair_counts = np.minimum(
        np.searchsorted(candidates, residual - candidates, "right"),
        np.arange(candidates.size),
    )
    if (candidates + candidates[pair_counts - 1])[pair_counts > 0].max() <= largest:
        return [largest]
    if not pair_counts[-1]:
        return None
    second = int(candidates[pair_counts[-1] - 1])
    larger_items = candidates[candidates > second][:2]
    return (
        [largest, second]
        if larger_items.size < 2 or larger_items.sum() > residual
        else None
    )


def best_fit(counts: np.ndarray, next_bin: int = 0) -> Iterator[Placement]:
    """Place each item, longest first, in the fullest bin with enough residual capacity."""
    capacity = len(counts) - 1
    # Equally full bins, as (residual capacity, first bin, bin count). The last range is unused.
    bin_ranges = [(capacity, next_bin, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            residual, first_bin, n_available = bin_ranges.pop(
                bisect_left(bin_ranges, (length,))
            )
            per_bin = min(residual // length, n_remaining)
            n_bins = min(n_available, n_remaining // per_bin)
            yield Placement(
                length, first_bin, n_bins, per_bin, capacity - residual, False
            )
            n_remaining -= n_bins * per_bin
            insort(bin_ranges, (residual - per_bin * length, first_bin, n_bins))
            if n_bins < n_available:
                insort(bin_ranges, (residual, first_bin + n_bins, n_available - n_bins))
