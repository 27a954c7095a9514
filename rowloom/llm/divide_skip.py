"""T-occurrence search over the sets within a single task.

A set shares T or more elements with a query if it occurs in at least T of the query's posting
lists. DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches", ICDE 2008) separates out the longest lists, merges the rest with a heap that skips sets
which cannot reach the remaining count, and binary searches the long lists for each candidate.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# The paper's coefficient for the cost of a probe relative to the cost of merging.
_MU = 0.0085


class InvertedIndex:
    """Posting lists for the elements that occur in two or more sets, ordered shortest first.

    All shingles of a shared passage have the same posting list, so identical lists are deduplicated
    and weighted by their shingle count. For each set, ``n_shared`` is the total weight of its lists
    and ``n_partners`` is the weighted count of the other entries in those lists.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self._n_sets = n_sets = len(sizes)
        order = np.argsort(elements, kind="stable")
        set_id_bytes = np.repeat(np.arange(n_sets, dtype=np.int32), sizes)[
            order
        ].tobytes()
        elements = elements[order]
        offsets = 4 * np.flatnonzero(
            np.concatenate(([True], elements[1:] != elements[:-1], [True]))
        )
        is_shared = np.diff(offsets) > 4
        spans = map(
            slice, offsets[:-1][is_shared].tolist(), offsets[1:][is_shared].tolist()
        )
        weights = Counter(map(set_id_bytes.__getitem__, spans))
        posting_lists = sorted(weights, key=len)

        self._lists = [memoryview(postings).cast("i") for postings in posting_lists]
        self._weights = np.array(
            [weights[postings] for postings in posting_lists], np.int64
        )
        lengths = np.array([len(postings) for postings in self._lists], np.int64)
        set_ids = np.frombuffer(b"".join(posting_lists), np.int32)
        list_ids = np.repeat(np.arange(len(posting_lists)), lengths)
        # Flatten all lists into one sorted array so that a single call can binary search many.
        self._entries = np.append(list_ids * n_sets + set_ids, np.iinfo(np.int64).max)
        self._numbers = list_ids[np.argsort(set_ids, kind="stable")]
        self._bounds = np.concatenate(
            ([0], np.bincount(set_ids, minlength=n_sets).cumsum())
        )
        self.n_shared = np.bincount(set_ids, self._weights[list_ids], n_sets)
        self.n_partners = np.bincount(
            set_ids, (self._weights * (lengths - 1))[list_ids], n_sets
        )

    def search(
        self, query_id: int, min_overlap: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates sharing at least ``min_overlap`` query elements.

        The caller may clear entries in ``candidate_mask`` between results to skip more sets.
        """
        list_ids = self._numbers[self._bounds[query_id] : self._bounds[query_id + 1]]
        if not len(list_ids):
            return
        weights = self._weights[list_ids]
        max_length = len(self._lists[list_ids[-1]])
        long_weight_limit = min(
            min_overlap - 1, min_overlap / (_MU * math.log2(max_length) + 1)
        )
        n_short = len(list_ids) - weights[::-1].cumsum().searchsorted(
            long_weight_limit, "right"
        )
        short_lists = [self._lists[list_id] for list_id in list_ids[:n_short].tolist()]
        long_starts = list_ids[n_short:] * self._n_sets
        long_weights = weights[n_short:]
        min_weight = int(min_overlap - long_weights.sum())
        for set_id, overlap in merge_skip(
            short_lists, weights[:n_short].tolist(), min_weight, candidate_mask
        ):
            probes = long_starts + set_id
            overlap += long_weights @ (
                self._entries[self._entries.searchsorted(probes)] == probes
            )
            if overlap >= min_overlap:
                yield set_id, int(overlap)


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    min_weight: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Merge ascending lists, yielding ``(set_id, weight)`` for candidates that reach ``min_weight``."""
    heap: list[tuple[int, int]] = []
    popped = list(range(len(posting_lists)))
    target = 0
    while (target := candidate_mask.find(1, target)) >= 0:
        for list_id in popped:
            postings = posting_lists[list_id]
            if (position := bisect_left(postings, target)) < len(postings):
                heappush(heap, (postings[position], list_id))
        if not heap:
            return
        min_id = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < min_weight or heap[0][0] == pivot):
            pivot, list_id = heappop(heap)
            popped.append(list_id)
            weight += weights[list_id]
        if weight < min_weight:
            return
        # No id below the pivot can reach min_weight, so advance the popped lists to the pivot.
        target = max(target, pivot)
        if min_id == pivot and candidate_mask[pivot]:
            yield pivot, weight
            target = pivot + 1


def find_similar_set_pairs(
    elements: np.ndarray,
    sizes: np.ndarray,
    is_indexed: np.ndarray,
    percent: int,
    labels: np.ndarray | None = None,
) -> list[tuple[int, int, int]]:
    """Return ``(query_id, match_id, overlap)`` for pairs with Jaccard similarity >= ``percent``.

    ``elements`` holds the concatenated sets, and at least one set in each pair must be indexed. If
    ``labels`` gives the known connected components, it is updated in place to the minimum label of
    each merged component, and sets that are already connected are not compared.
    """
    index = InvertedIndex(elements, sizes)
    is_pending, pairs = np.ones(len(sizes), bool), []
    # Query the most central set first, since it connects most of a near-duplicate cluster at once.
    for query_id in np.argsort(
        -index.n_partners / np.sqrt(sizes), kind="stable"
    ).tolist()[:-1]:
        is_pending[query_id] = False
        min_overlaps = -(-percent * (sizes + sizes[query_id]) // (100 + percent))
        can_match = np.minimum(index.n_shared, index.n_shared[query_id]) >= min_overlaps
        is_candidate = is_pending & can_match & (is_indexed | is_indexed[query_id])
        if labels is not None:
            is_candidate &= labels != labels[query_id]
        if not is_candidate.any():
            continue
        candidate_mask = bytearray(is_candidate)
        for match_id, overlap in index.search(
            query_id, int(min_overlaps[is_candidate].min()), candidate_mask
        ):
            if overlap < min_overlaps[match_id]:
                continue
            pairs.append((query_id, match_id, overlap))
            if labels is not None:
                in_component = (labels == labels[query_id]) | (
                    labels == labels[match_id]
                )
                labels[in_component] = min(labels[query_id], labels[match_id])
                np.frombuffer(candidate_mask, bool)[in_component] = False
    return pairs
