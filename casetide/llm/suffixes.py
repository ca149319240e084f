"""Build word-level suffix arrays over many texts and use them to find nearby maximal pairs.

A maximal pair is two positions with a match of ``length`` words that cannot be extended to the left
or right. If the positions are ``period <= length`` words apart, they start the first and second
periods of a maximal periodic run of ``period + length`` words.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Callable, Iterator

import numpy as np

from casetide.llm.batches import concat_ranges

# (first position, distance to the second position, match length in words)
MaximalPair = tuple[int, int, int]


def build_suffix_and_lcp_arrays(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. The last symbol must be unique.

    The result includes every suffix that shares a prefix of ``min_lcp`` symbols with another, and
    possibly a few more. Each LCP value is the length of the longest common prefix with the previous
    suffix. A suffix is excluded from further sorting once its prefix is unique, so text without
    repeats finishes in two or three rounds.
    """
    order = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    unresolved = order.copy()
    sort_keys = symbols
    ranks_by_level = []
    candidates = unresolved
    while len(unresolved):
        key_order = np.argsort(sort_keys)
        order[unresolved] = order[unresolved][key_order]
        is_group_start = np.diff(sort_keys[key_order], prepend=-1, append=-1) != 0
        rank = rank.copy()
        rank[order[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start[:-1]
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 ** len(ranks_by_level)
        ranks_by_level.append(rank)
        if prefix_length <= min_lcp:
            candidates = unresolved
        sort_keys = (
            rank[order[unresolved]].astype(np.int64) * len(symbols)
            + rank[order[unresolved] + prefix_length]
        )

    suffixes = order[candidates]
    lcp = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp[1:] += (
            rank[suffixes[:-1] + lcp[1:]] == rank[suffixes[1:] + lcp[1:]]
        ) << level
    return suffixes, lcp


class _LcpInterval:
    """The suffix positions under an LCP-interval tree node, grouped by their preceding symbol."""

    __slots__ = ("classes", "lefts")

    def __init__(self, place: int, left_symbol: int):
        self.classes = {left_symbol: [place]}
        self.lefts = {place: left_symbol}

    def partners(
        self, place: int, left_symbol: int, max_distance: int
    ) -> Iterator[int]:
        """Yield positions within ``max_distance`` of ``place`` with a different left symbol.

        Includes at least each group's nearest position on either side, if it is in range.
        """
        if len(self.classes) > 2 * max_distance:
            window = range(place - max_distance, place + max_distance + 1)
            yield from (
                other
                for other in window
                if self.lefts.get(other, left_symbol) != left_symbol
            )
            return
        for other_left_symbol, positions in self.classes.items():
            if other_left_symbol != left_symbol:
                insertion_point = bisect(positions, place)
                nearest = positions[max(insertion_point - 1, 0) : insertion_point + 1]
                yield from (
                    other for other in nearest if abs(other - place) <= max_distance
                )

    def absorb(self, other: _LcpInterval) -> None:
        self.lefts |= other.lefts
        for position, left_symbol in other.lefts.items():
            insort(self.classes.setdefault(left_symbol, []), position)


def _iter_subtree_pairs(
    positions: list[int],
    left_symbols: list[int],
    next_lcp: list[int],
    max_distance_fn: Callable[[int], int],
) -> Iterator[MaximalPair]:
    """Yield a subtree's maximal pairs bottom-up. ``next_lcp`` is each suffix's LCP with the next.

    The LCP of suffixes from different children of a node equals the node's depth. The smaller
    interval is matched against the larger and then merged into it (small-to-large merging), so each
    suffix moves at most log n times.
    """
    stack: list[tuple[int, _LcpInterval]] = []
    for position, left_symbol, next_depth in zip(positions, left_symbols, next_lcp):
        child = _LcpInterval(position, left_symbol)
        while stack and stack[-1][0] >= next_depth:
            depth, smaller = stack.pop()
            if len(smaller.lefts) > len(child.lefts):
                smaller, child = child, smaller
            for member, member_left_symbol in smaller.lefts.items():
                for partner in child.partners(
                    member, member_left_symbol, max_distance_fn(depth)
                ):
                    yield min(member, partner), abs(member - partner), depth
            child.absorb(smaller)
        stack.append((next_depth, child))


def find_nearby_maximal_pairs(
    symbols: np.ndarray, min_lcp: int, max_distance_fn: Callable[[int], int]
) -> Iterator[MaximalPair]:
    """Yield maximal pairs of length ``min_lcp`` or more, at most ``max_distance_fn(length)`` apart.

    Every pair with no third occurrence in between is included, and others may be. Pairs with the
    same first position are yielded longest first.
    """
    suffixes, lcp = build_suffix_and_lcp_arrays(symbols, min_lcp)
    left_symbols = symbols[suffixes - 1]
    subtree_starts = np.flatnonzero(lcp < min_lcp)
    # Nearly all subtrees have a single distinct left symbol, so they contain no maximal pair.
    is_left_diverse = np.minimum.reduceat(
        left_symbols, subtree_starts
    ) != np.maximum.reduceat(left_symbols, subtree_starts)
    subtree_sizes = np.diff(subtree_starts, append=len(suffixes))[is_left_diverse]
    selected_idx = concat_ranges(subtree_starts[is_left_diverse], subtree_sizes)
    positions, left_symbols, lcp = (
        values[selected_idx].tolist() for values in (suffixes, left_symbols, lcp)
    )
    start = 0
    for end in np.cumsum(subtree_sizes).tolist():
        next_lcp = [*lcp[start + 1 : end], 0]
        yield from _iter_subtree_pairs(
            positions[start:end], left_symbols[start:end], next_lcp, max_distance_fn
        )
        start = end
