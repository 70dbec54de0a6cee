"""Bin packing for one shard: best-fit decreasing, then a swap-based local search.

A bin is a list of item lengths. Sets of sizes are stored as integer bitsets, so finding the
nearest size takes a single shift.
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
ItemSubset = tuple[int, ...]

# Stop the local search after this many consecutive passes that do not empty a bin.
PATIENCE = 4


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the bin where it leaves the least free space."""
    bins = []
    bins_by_space = defaultdict(list)
    space_bitset = 0
    for length in sorted(lengths, reverse=True):
        if candidates := space_bitset >> length:
            free_space = length + (candidates & -candidates).bit_length() - 1
            best_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_bitset ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_space[free_space - length].append(best_bin)
        space_bitset |= 1 << (free_space - length)
    return bins


def consolidate_bins(
    bins: list[Bin], capacity: int, patience: int = PATIENCE
) -> list[Bin]:
    """Exchange items between underfull bins to reduce the bin count, and return non-empty bins.

    An exchange moves items, or swaps them one for one or two for one. It always leaves the target
    bin fuller than the source bin was, so the sum of squared loads increases and free space
    concentrates in a few bins.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    stale_passes = 0
    while (
        len(bins) > min_bins
        and stale_passes < patience
        and _run_exchange_pass(bins, capacity)
    ):
        stale_passes = stale_passes + 1 if all(bins) else 0
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from later bins. Return True if any item moved."""
    underfull = sorted((b for b in bins if sum(b) < capacity), key=sum, reverse=True)
    subset_index, improved = _SubsetIndex(), False
    for items in underfull:
        subset_index.add(items)
    for target in underfull:
        subset_index.withdraw(target)
        while target and (exchange := subset_index.best_for(target, capacity)):
            source, incoming, outgoing = exchange
            subset_index.withdraw(source)
            _move_items(incoming, source, target)
            _move_items(outgoing, target, source)
            subset_index.add(source)
            improved = True
    return improved


class _SubsetIndex:
    """Index of the item subsets available for exchange, keyed by total length."""

    def __init__(self):
        self._by_size: dict[int, dict[int, tuple[Bin, ItemSubset]]] = defaultdict(dict)
        self._sizes = 0

    def add(self, items: Bin) -> None:
        for size, subset in _subsets_by_total(items).items():
            self._by_size[size][id(items)] = items, subset
            self._sizes |= 1 << size

    def withdraw(self, items: Bin) -> None:
        for size in _subsets_by_total(items):
            del self._by_size[size][id(items)]
            if not self._by_size[size]:
                self._sizes ^= 1 << size

    def best_for(
        self, target: Bin, capacity: int
    ) -> tuple[Bin, ItemSubset, ItemSubset] | None:
        """Return the ``(source, incoming, outgoing)`` exchange that best fills ``target``."""
        load, best, best_gain = sum(target), None, 0
        free_space_mask = (2 << (capacity - load)) - 1
        for size, outgoing in {0: (), **_subsets_by_total(target)}.items():
            gain = ((self._sizes >> size) & free_space_mask).bit_length() - 1
            if gain > best_gain:
                source, incoming = next(reversed(self._by_size[size + gain].values()))
                if load + gain > sum(source):
                    best = (source, incoming, outgoing)
                    best_gain = gain
        return best


def _subsets_by_total(items: Bin) -> dict[int, ItemSubset]:
    """Map each total reachable with one or two of a bin's items to one such subset."""
    distinct = set(items)
    subsets = {a + b: (a, b) for a, b in combinations(distinct, 2)}
    if len(distinct) < len(items):
        subsets |= {2 * a: (a, a) for a in distinct if items.count(a) > 1}
    return subsets | {a: (a,) for a in distinct}


def _move_items(subset: ItemSubset, source: Bin, target: Bin) -> None:
    for length in subset:
        source.remove(length)
        target.append(length)
