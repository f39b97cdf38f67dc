"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby

Match = tuple[int, int]


def find_matching_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the aligned runs of equal items, in order, as (start in a, start in b, length)."""
    matches = sorted(_align_sequences(a, b))
    runs = groupby(
        enumerate(matches), lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    )
    return [(*run[0][1], len(run)) for run in (list(run) for _, run in runs)]


def _align_sequences(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, a_end, j, b_end = gaps.pop()
        b_positions = _unique_item_positions(b, j, b_end)
        candidates = [
            (idx, b_positions[x])
            for x, idx in _unique_item_positions(a, i, a_end).items()
            if x in b_positions
        ]
        anchors = _longest_increasing_subsequence(candidates)
        matches += anchors
        for anchor in [*anchors, (a_end, b_end)]:
            # Extend the anchors over adjacent equal items, then align the remaining gap separately,
            # since an item that repeats in the full sequence may be unique within the gap.
            i_end, j_end = anchor
            while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
                i_end, j_end = i_end - 1, j_end - 1
                matches.append((i_end, j_end))
            while i < i_end and j < j_end and a[i] == b[j]:
                matches.append((i, j))
                i, j = i + 1, j + 1
            if anchors and i < i_end and j < j_end:
                gaps.append((i, i_end, j, j_end))
            i, j = anchor[0] + 1, anchor[1] + 1
    return matches


def _unique_item_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(items[start:end])
    return {items[idx]: idx for idx in range(start, end) if counts[items[idx]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]
