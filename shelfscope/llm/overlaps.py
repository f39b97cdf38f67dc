"""Compute exact intersection sizes between one set and many, faster when the sets are similar.

Each set is stored as a delta from the centroid, the tokens that occur in a majority of the sets.
The delta is the symmetric difference between the two. The overlap of a query with a set is the
query's overlap with the centroid, minus the centroid tokens missing from the set, plus the tokens
in both deltas. Near-duplicates have small deltas, so an inverted index over the deltas has short
posting lists, whereas an index over all tokens would list every set under every token.
"""

from collections.abc import Sequence

import numpy as np


class OverlapIndex:
    """Inverted index over one or more sets, each a non-empty array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._tokens, codes, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        self._is_central = 2 * token_counts > len(sets)
        self._centre = np.flatnonzero(self._is_central)

        in_centroid = self._is_central[codes]
        is_missing = np.ones((len(self._centre), len(sets)), dtype=bool)
        is_missing[
            self._centre.searchsorted(codes[in_centroid]), set_ids[in_centroid]
        ] = False
        self._lacking = is_missing.sum(axis=0)

        missing_positions, missing_set_ids = is_missing.nonzero()
        delta_codes = np.append(codes[~in_centroid], self._centre[missing_positions])
        self._deviants = np.append(set_ids[~in_centroid], missing_set_ids)[
            delta_codes.argsort()
        ]
        self._lengths = np.bincount(delta_codes, minlength=len(self._tokens))
        self._ends = self._lengths.cumsum()

    def overlaps(self, query: np.ndarray) -> np.ndarray:
        """Return how many of the query's distinct tokens each indexed set contains."""
        positions = self._tokens[:-1].searchsorted(query)
        query_codes = positions[self._tokens[positions] == query]
        delta_codes = np.setxor1d(query_codes, self._centre, assume_unique=True)
        posting_lengths = self._lengths[delta_codes]
        offsets = np.repeat(
            self._ends[delta_codes] - posting_lengths.cumsum(), posting_lengths
        )
        matched_set_ids = self._deviants[offsets + np.arange(len(offsets))]
        delta_overlaps = np.bincount(matched_set_ids, minlength=len(self._lacking))
        return (
            np.count_nonzero(self._is_central[query_codes])
            - self._lacking
            + delta_overlaps
        )
