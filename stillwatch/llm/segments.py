"""Partition signatures for an exact Jaccard similarity join, computed inside tasks.

Implements Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015). Sets of similar size share a *band*, whose hash function partitions each of them into
the same number of *segments*. Each segment is allocated a budget of 0, 1 or 2. By the pigeonhole
principle, if the budgets sum to more than the Hamming distance between two sets, then in some
segment the sets differ by less than its budget. A budget of 1 probes for exact segment matches, a
budget of 2 also finds segments one deletion away, and a budget of 0 lets a high-frequency segment
be skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from stillwatch.llm.arrays import is_run_start, mix, sizes_to_offsets, expand_groups
from stillwatch.llm.words import Words

# Deletion neighbours are indexed only for a band's leading segments: this many or an eighth of the
# total, whichever is larger. That leaves long documents enough cheap segments to skip boilerplate.
_MIN_DEEP_SEGMENTS = 64


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over word shingles of length ``shingle_words``, with a match threshold."""

    threshold: Fraction
    shingle_words: int

    def shingles(self, text: bytes) -> frozenset[tuple[bytes, ...]]:
        """Return the shingle set of a text.

        A text shorter than one shingle produces a single element, or none if it has no words.
        """
        words = text.lower().split()
        return frozenset(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def holds(self, a: frozenset, b: frozenset) -> bool:
        """Return whether two sets meet the similarity threshold. Empty sets never match."""
        overlap = len(a & b)
        return overlap > 0 and overlap >= self.threshold * (len(a) + len(b) - overlap)

    def hashed_shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the size of each set."""
        words = Words([text.lower() for text in texts])
        window_starts, hashes = words.windows(self.shingle_words)
        sets = np.split(hashes, np.searchsorted(window_starts, words.bounds[1:-1]))
        for text_idx in np.flatnonzero(
            (0 < words.counts) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            sets[text_idx] = mix(
                word_hashes + np.arange(len(word_hashes), dtype=np.uint64)
            ).sum(keepdims=True)
        sets = [
            sorted_hashes[is_run_start(sorted_hashes)]
            for sorted_hashes in map(np.sort, sets)
        ]
        return np.concatenate(sets), np.array([len(elements) for elements in sets])

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. A set's smaller matches are at most one band lower."""
        upper_bounds = [0]
        growth_factor = max(self.threshold**-2, Fraction(3, 2))
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(int((upper_bounds[-1] + 1) * growth_factor))
        return np.array(upper_bounds)

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set for each of the given set sizes."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares up to ``max_overlap`` elements."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return max_overlap * (numerator + denominator) // numerator - sizes

    def most_differences(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two matching sets, given their total size."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_sizes * ratio.numerator // ratio.denominator


class Segments:
    """Segment signatures for a batch of texts.

    Each text has one partitioning (*cut*) for its own band and, if needed, one for the band below.
    """

    def __init__(self, texts: list[bytes], similarity: JaccardSimilarity):
        elements, self.set_sizes = similarity.hashed_shingles(texts)
        sizes = self.set_sizes
        upper_bounds = similarity.band_tops
        own_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, similarity.smallest_partner(sizes))
        cut_text_idx, band_offset = expand_groups(
            np.where(sizes > 0, own_band - min_band + 1, 0)
        )
        band = own_band[cut_text_idx] - band_offset
        size = sizes[cut_text_idx]
        max_probe_size = similarity.largest_partner(
            upper_bounds[band], upper_bounds[band]
        )
        self._n_segments = (
            similarity.most_differences(upper_bounds[band] + max_probe_size) + 1
        )
        self._total_budget = (
            similarity.most_differences(size + np.minimum(size, upper_bounds[band])) + 1
        )
        max_match_size = similarity.largest_partner(sizes, sizes)
        self._tolerance = similarity.most_differences(sizes + max_match_size)

        self._cut, segment_number = expand_groups(self._n_segments)
        self._text, self._is_own = cut_text_idx[self._cut], band_offset[self._cut] == 0
        self._is_deep = (
            segment_number
            < np.maximum(self._n_segments // 8, _MIN_DEEP_SEGMENTS)[self._cut]
        )

        cut_idx, rank = expand_groups(size)
        elements = elements[sizes_to_offsets(sizes)[cut_text_idx][cut_idx] + rank]
        bucket = (elements >> 32).view(np.int64) * self._n_segments[cut_idx] >> 32
        segment_idx = sizes_to_offsets(self._n_segments)[cut_idx] + bucket
        # A segment's key hashes the sum of its elements, so deleting one is just a subtraction.
        sums = mix(band[self._cut] << 32 | segment_number)
        np.add.at(sums, segment_idx, elements)
        is_deletable = self._is_deep[segment_idx]
        self._deleted_from = segment_idx[is_deletable]
        self._keys = mix(sums)
        self._deletion_keys = mix(sums[self._deleted_from] - elements[is_deletable])

    def all_keys(self) -> np.ndarray:
        """Return the keys of all segments and their deletion neighbours."""
        return np.concatenate([self._keys, self._deletion_keys])

    def entries(
        self, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return inverted index entries as arrays of list key, text index, probe and index flags.

        ``get_counts`` returns the corpus frequency of each key; keys that occur once need no
        posting list. The lowest bit of a list key indicates whether it indexes whole segments or
        deletion neighbours. A text is not indexed if its unique segments already prove that it is
        too distant from every other text to match.
        """
        n_matches = get_counts(self._keys) - 1
        n_deletion_matches = get_counts(self._deletion_keys) - 1
        n_neighbours = np.bincount(
            self._deleted_from, n_deletion_matches, len(self._keys)
        )
        budget = self._allocate(n_matches, n_matches + n_neighbours.astype(np.int64))
        differences = (
            (n_matches == 0)
            * (1 + (self._is_deep & (n_neighbours == 0)))
            * self._is_own
        )
        min_distance = np.bincount(self._text, differences, len(self.set_sizes))
        is_indexed = self._is_own & (min_distance <= self._tolerance)[self._text]
        exact_idx = np.flatnonzero(n_matches)
        deletion_idx = self._deleted_from[n_deletion_matches > 0]
        keys = self._keys[exact_idx].view(np.int64) << 1
        deletion_keys = self._deletion_keys[n_deletion_matches > 0].view(np.int64) << 1
        entry_groups = [
            (keys, exact_idx, budget[exact_idx] > 0, is_indexed[exact_idx]),
            (keys | 1, exact_idx, budget[exact_idx] == 2, False),
            (deletion_keys, deletion_idx, budget[deletion_idx] == 2, False),
            (deletion_keys | 1, deletion_idx, False, is_indexed[deletion_idx]),
        ]
        columns = zip(*(np.broadcast_arrays(*group) for group in entry_groups))
        list_keys, segment_idx, probe_flags, index_flags = map(np.concatenate, columns)
        is_used = probe_flags | index_flags
        return (
            list_keys[is_used],
            self._text[segment_idx[is_used]],
            probe_flags[is_used],
            index_flags[is_used],
        )

    def _allocate(
        self, first_unit_cost: np.ndarray, second_unit_cost: np.ndarray
    ) -> np.ndarray:
        """Greedily allocate each cut's budget across its segments, cheapest units first.

        Assumes that a segment's second unit never costs less than its first.
        """
        segment_idx = np.concatenate(
            [np.arange(len(self._cut)), np.flatnonzero(self._is_deep)]
        )
        cost = np.concatenate([first_unit_cost, second_unit_cost[self._is_deep]]).clip(
            max=2**32 - 1
        )
        segment_idx = segment_idx[
            np.argsort(self._cut[segment_idx] << 32 | cost, kind="stable")
        ]
        cut_idx, rank = expand_groups(np.bincount(self._cut[segment_idx]))
        return np.bincount(
            segment_idx[rank < self._total_budget[cut_idx]], minlength=len(self._cut)
        )
