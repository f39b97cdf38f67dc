"""Enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004) over the text of a single task."""

from typing import NamedTuple

import numpy as np

from shelfscope.llm.texts import is_run_start

# Seven 9-bit symbols fit in one int64. Symbol 0 is the end-of-text sentinel.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_SYMBOL_MULTIPLIERS = 1 << _SYMBOL_BITS * np.arange(_SYMBOLS_PER_KEY)


class LcpIntervalTree(NamedTuple):
    """Tree of longest common prefix (LCP) intervals, stored as parallel arrays.

    Interval ``i`` covers the suffixes in ``[first[i], end[i])``, whose LCP length is ``length[i]``.
    Interval 0 is the root. ``parent`` maps each suffix to the smallest interval containing it.
    """

    length: np.ndarray
    first: np.ndarray
    end: np.ndarray
    parent: np.ndarray


def build_enhanced_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    Symbols must be in the range 1 to 511.
    """
    keys = np.zeros(len(symbols) + 1, np.int64)
    for shift in range(min(_SYMBOLS_PER_KEY, len(symbols))):
        keys[: len(symbols) - shift] += (
            symbols[shift:] * _SYMBOL_MULTIPLIERS[-1 - shift]
        )
    suffix_array = _sort_suffixes(keys[:-1])
    return suffix_array, _compute_lcp_array(symbols, keys, suffix_array)


def build_interval_tree(lcp: np.ndarray) -> LcpIntervalTree:
    """Build the LCP interval tree in one stack-based pass.

    ``lcp[i]`` is the LCP length of suffixes ``i`` and ``i + 1``.
    """
    lengths = [0]
    starts = [0]
    ends = [len(lcp) + 1]
    stack = [0]
    enclosing = [0]
    for rank, length in enumerate([*lcp.tolist(), 0]):
        start = rank
        while length < lengths[stack[-1]]:
            closed = stack.pop()
            ends[closed], start = rank + 1, starts[closed]
        if length > lengths[stack[-1]]:
            stack.append(len(lengths))
            lengths.append(length)
            starts.append(start)
            ends.append(0)
        enclosing.append(stack[-1])
    lengths, starts, ends, enclosing = map(np.array, (lengths, starts, ends, enclosing))
    left, right = enclosing[:-1], enclosing[1:]
    parents = np.where(lengths[left] > lengths[right], left, right)
    return LcpIntervalTree(lengths, starts, ends, parents)


def _sort_suffixes(keys: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied."""
    size, depth = len(keys), _SYMBOLS_PER_KEY
    suffix_array = keys.argsort()
    keys = keys[suffix_array]
    indices = np.arange(size)
    suffixes = suffix_array
    rank = np.zeros(size + 1, np.int64)
    while len(indices):
        is_first = is_run_start(keys)
        rank[suffixes] = np.maximum.accumulate(indices * is_first) + 1
        is_tied = ~(is_first & np.append(is_first[1:], True))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * (size + 1) + rank.take(suffixes + depth, mode="clip")
        sort_order = keys.argsort(kind="stable")
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[indices] = suffixes
        depth *= 2
    return suffix_array


def _compute_lcp_array(
    symbols: np.ndarray, keys: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    A suffix is compared with its predecessor only if their preceding symbols differ. Any other
    match ends at the same position as the match of the previous suffix in text order.
    """
    size = len(suffix_array)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    left_symbols = np.concatenate([[0], symbols[:-1], [-1]], dtype=np.int16)
    irreducible = np.flatnonzero(left_symbols[:-1] != left_symbols[predecessors])
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _compute_match_lengths(
        keys, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def _compute_match_lengths(
    keys: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in doubling blocks."""
    lengths, pending, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(pending):
        offsets = lengths[pending, None] + _SYMBOLS_PER_KEY * np.arange(width)
        keys_a, keys_b = (
            keys.take(starts[pending, None] + offsets, mode="clip") for starts in (a, b)
        )
        first_mismatch = (keys_a != keys_b).argmax(axis=1)
        diff_bits = (keys_a ^ keys_b)[np.arange(len(pending)), first_mismatch]
        matched = _SYMBOLS_PER_KEY * (
            first_mismatch + 1
        ) - _SYMBOL_MULTIPLIERS.searchsorted(diff_bits, "right")
        lengths[pending] += np.where(diff_bits, matched, _SYMBOLS_PER_KEY * width)
        pending, width = pending[diff_bits == 0], 2 * width
    return lengths
