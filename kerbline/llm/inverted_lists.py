"""Task-local inverted index over one shard of token sets."""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np


def least_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum overlap a set needs with any match, which is also a match's minimum size."""
    return -(-size * threshold.numerator // threshold.denominator)


class Query(NamedTuple):
    """A query set's posting lists, shortest first, restricted to the sets that could match it.

    The postings of the ``i``-th list are ``members[starts[i] : ends[i]]`` of the index.
    """

    lists: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    size: int
    threshold: Fraction
    least_overlap: int


class InvertedIndex:
    """Maps each token to the sorted ids of the sets containing it. Sets are in ascending size order."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.sizes = sizes
        self._tokens, list_ids = np.unique(tokens, return_inverse=True)
        self._postings = np.sort(
            list_ids << 32 | np.repeat(np.arange(len(sizes)), np.diff(offsets))
        )
        self.members = self._postings & 0xFFFFFFFF

    @cached_property
    def member_list(self) -> list[int]:
        """``members`` as a Python list, for fast scalar access."""
        return self.members.tolist()

    def query(
        self, tokens: np.ndarray, size: int, threshold: Fraction, start_id: int
    ) -> Query | None:
        """Build a query over the sets from ``start_id`` onward, or return None if none can match."""
        start_id = max(
            start_id, self.sizes.searchsorted(least_overlap(size, threshold))
        )
        end_id = self.sizes.searchsorted(
            size * threshold.denominator // threshold.numerator, "right"
        )
        if start_id >= end_id:
            return None
        list_ids = np.minimum(self._tokens.searchsorted(tokens), len(self._tokens) - 1)
        list_ids = list_ids[self._tokens[list_ids] == tokens]
        starts, ends = (
            self._postings.searchsorted(list_ids << 32 | bound)
            for bound in (start_id, end_id)
        )
        order = (ends - starts).argsort(stable=True)[np.count_nonzero(ends == starts) :]
        required_overlap = int(_min_overlap(size, self.sizes[start_id], threshold))
        if len(order) < required_overlap:
            return None
        return Query(
            list_ids[order],
            starts[order],
            ends[order],
            size,
            threshold,
            required_overlap,
        )

    def verified(
        self,
        query: Query,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        num_lists_read: int,
    ) -> np.ndarray:
        """Return the candidates that meet the threshold, given their overlaps in the shortest lists.

        Candidates that cannot meet it even by appearing in every remaining posting list are pruned.
        The rest are looked up in those lists by binary search.
        """
        unread_lists = query.lists[num_lists_read:]
        deficits = (
            _min_overlap(query.size, self.sizes[candidates], query.threshold) - overlaps
        )
        candidates = candidates[deficits <= len(unread_lists)]
        deficits = deficits[deficits <= len(unread_lists)]
        lookup_keys = unread_lists[:, None] << 32 | candidates
        found = (
            self._postings.take(self._postings.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return candidates[found.sum(axis=0) >= deficits]


# Returns the ids of the indexed sets that meet a query's similarity threshold.
SearchFunction = Callable[[InvertedIndex, Query], np.ndarray]


def _min_overlap(size: int, other_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the smallest ``o`` with ``o / (size + other - o) >= threshold``, using integer math."""
    numerator, denominator = threshold.as_integer_ratio()
    return -(-(size + other_sizes) * numerator // (numerator + denominator))
