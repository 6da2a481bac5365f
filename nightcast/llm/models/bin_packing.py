"""Bin packing on a histogram of sizes: Martello and Toth's reduction, then best fit decreasing.

Items of the same size are interchangeable, so both steps process identical bins in bulk. Running time is bounded by
the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, with ``content`` given as ``(size, copies)`` pairs in placement order."""

    content: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in ``histogram``, a mapping of size to count."""
    if not all(0 < size <= capacity for size in histogram):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return the bins guaranteed to be part of some optimal packing, and the remaining items.

    A set of items is fixed if it dominates every other feasible set containing one of its members. Removing items
    creates no new feasible sets, so the set is repeated as often as the item counts allow. Iterates until a pass fixes
    no more bins.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for size in remaining.sizes[::-1]:
            while remaining.counts[size] and (
                content := _find_dominant_set(remaining, size, capacity)
            ):
                num_bins = min(
                    remaining.counts[item_size] // copies
                    for item_size, copies in content.items()
                )
                for item_size, copies in content.items():
                    remaining.change(item_size, -copies * num_bins)
                fixed_patterns.append(
                    BinPattern(tuple(sorted(content.items(), reverse=True)), num_bins)
                )
                changed = True
    return fixed_patterns, +remaining.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place items in descending size order, each in the fullest bin that can hold it."""
    groups: list[tuple[int, BinPattern]] = []  # sorted by free space
    for size in sorted(histogram, reverse=True):
        remaining = histogram[size]
        while remaining:
            best_fit = bisect_left(groups, (size,))
            free_space, (content, num_bins) = (
                groups.pop(best_fit)
                if best_fit < len(groups)
                else (capacity, BinPattern((), remaining))
            )
            # After receiving an item, a bin remains the best fit as long as another item of this size fits.
            copies = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * size,
                    BinPattern((*content, (size, copies)), num_filled),
                ),
            )
            if content and num_filled < num_bins:
                insort(groups, (free_space, BinPattern(content, num_bins - num_filled)))
            remaining -= num_filled * copies
    return [pattern for _, pattern in groups]


class _RemainingItems:
    """Multiset of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def change(self, size: int, delta: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += delta
        if not self.counts[size]:
            self.sizes.pop(bisect_left(self.sizes, size))

    def largest_within(self, free_space: int) -> int:
        """Return the largest size that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self.sizes, free_space)
        return self.sizes[index - 1] if index else 0

    def smallest_items(self) -> Iterator[int]:
        return (size for size in self.sizes for _ in range(self.counts[size]))

    def fullest_pairs(self, free_space: int) -> Iterator[tuple[int, int]]:
        """Yield ``(partner, size)``, pairing each size with the largest item of at least that size that also fits."""
        for size in self.sizes[: bisect_right(self.sizes, free_space // 2)]:
            partner = self.largest_within(free_space - size)
            if partner > size or self.counts[size] > 1:
                yield partner, size


def _find_dominant_set(
    remaining: _RemainingItems, size: int, capacity: int
) -> Counter | None:
    remaining.change(size, -1)
    partners = _find_dominant_partners(remaining, capacity - size)
    remaining.change(size, 1)
    return None if partners is None else Counter((size, *partners))


def _find_dominant_partners(
    remaining: _RemainingItems, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if that cannot be proven."""
    largest = remaining.largest_within(free_space)
    if not largest:
        return ()
    if largest == free_space:
        return (largest,)
    smallest_three = list(islice(remaining.smallest_items(), 3))
    if len(smallest_three) == 3 and sum(smallest_three) <= free_space:
        return None
    candidate_pairs = [
        pair for pair in remaining.fullest_pairs(free_space) if sum(pair) > largest
    ]
    if not candidate_pairs:
        return (largest,)
    # The last pair has the largest second item. If it also has the largest first item, it dominates all other pairs.
    return candidate_pairs[-1] if candidate_pairs[-1][0] == largest else None
