"""T-occurrence search in one shard of an inverted index.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from chainsift.llm.arrays import sizes_to_bounds, concat_ranges, find_run_bounds

# The paper's coefficient for the cost of probing a posting list relative to merging it.
_MU = 0.0085
# When even a query's shortest posting lists average more entries than this, as with near-duplicate texts, almost
# every set is in almost every list. A heap merge would skip nothing, so the entries are counted directly instead.
_DENSITY_THRESHOLD = 16
_PROBE_BATCH_SIZE = 1 << 18


class InvertedIndex:
    """Index mapping each element to a sorted posting list of the zero-based IDs of the sets containing it.

    Set i has `sizes[i]` elements, of which only `elements[bounds[i]:bounds[i + 1]]` may occur in other sets.
    """

    def __init__(
        self,
        elements: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._listed = np.diff(bounds)
        self._threshold = threshold
        order = np.argsort(elements, kind="stable")
        self._entries = np.repeat(np.arange(len(sizes)), self._listed)[order]
        self._bounds = find_run_bounds(elements[order])
        self._elements, self._lengths = elements[order[self._bounds[:-1]]], np.diff(
            self._bounds
        )
        # Composite (list ID, set ID) keys let a single binary search call probe many posting lists.
        self._keys = (
            np.repeat(np.arange(len(self._lengths)) * len(sizes), self._lengths)
            + self._entries
        )

    def search(
        self,
        elements: np.ndarray,
        query_size: int,
        groups: np.ndarray,
        is_eligible: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return one (set ID, overlap) match per group that has an eligible set meeting the Jaccard threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        required_overlaps = -(
            -numerator * (query_size + self._sizes) // (numerator + denominator)
        )
        list_ids = self._lists_by_length(elements)
        is_eligible = is_eligible & (
            required_overlaps <= np.minimum(self._listed, len(list_ids))
        )
        if not is_eligible.any():
            return []

        min_overlap = int(required_overlaps[is_eligible].min())
        n_long = min(
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
            min_overlap - 1,
        )
        short_list_ids, long_list_ids = np.split(list_ids, [len(list_ids) - n_long])
        set_ids, overlaps = self._on_short_lists(short_list_ids, min_overlap - n_long)
        is_candidate = is_eligible[set_ids] & (
            overlaps + n_long >= required_overlaps[set_ids]
        )
        set_ids = set_ids[is_candidate]
        overlaps = overlaps[is_candidate]

        # Each group needs only one match, so probe candidates in batches that start small and grow.
        results, batch_size = [], 1
        while len(set_ids):
            batch_ids = set_ids[:batch_size]
            total_overlaps = overlaps[:batch_size] + self._on_long_lists(
                long_list_ids, set_ids[:batch_size]
            )
            matches = np.flatnonzero(total_overlaps >= required_overlaps[batch_ids])
            matched_groups, first_indices = np.unique(
                groups[batch_ids[matches]], return_index=True
            )
            results += zip(
                batch_ids[matches[first_indices]].tolist(),
                total_overlaps[matches[first_indices]].tolist(),
            )
            is_pending = ~np.isin(groups[set_ids[batch_size:]], matched_groups)
            set_ids = set_ids[batch_size:][is_pending]
            overlaps = overlaps[batch_size:][is_pending]
            batch_size = min(batch_size * 4, _PROBE_BATCH_SIZE // (n_long + 1) + 1)
        return results

    def _lists_by_length(self, elements: np.ndarray) -> np.ndarray:
        list_ids = np.searchsorted(self._elements, elements)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == elements]
        return list_ids[np.argsort(self._lengths[list_ids], kind="stable")]

    def _on_short_lists(
        self, list_ids: np.ndarray, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and occurrence counts of sets found in at least `min_count` of the posting lists."""
        entries = self._entries[
            concat_ranges(self._bounds[list_ids], self._lengths[list_ids])
        ]
        if len(entries) > _DENSITY_THRESHOLD * len(list_ids):
            counts_by_set = np.bincount(entries)
            return (
                np.flatnonzero(counts_by_set >= min_count),
                counts_by_set[counts_by_set >= min_count],
            )
        merged = merge_skip(
            entries.tolist(),
            sizes_to_bounds(self._lengths[list_ids]).tolist(),
            min_count,
        )
        set_ids, counts = np.array(list(merged), np.int64).reshape(-1, 2).T
        return set_ids, counts

    def _on_long_lists(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of the posting lists contain each set."""
        keys = list_ids[:, None] * len(self._sizes) + set_ids
        return (
            self._keys.take(np.searchsorted(self._keys, keys), mode="clip") == keys
        ).sum(axis=0)


def merge_skip(
    entries: list[int], bounds: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `min_count` of the sorted, non-empty lists delimited by `bounds`."""
    heap = [(entries[start], start, stop) for start, stop in zip(bounds, bounds[1:])]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            # No value smaller than the head of the `min_count`-th list can occur in enough lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, position, stop in popped:
            if (position := bisect_left(entries, target, position, stop)) < stop:
                heapq.heappush(heap, (entries[position], position, stop))
