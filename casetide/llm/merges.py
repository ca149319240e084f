"""BPE merging over a single linked list, driven by a bucket queue of positions keyed by rank.

A hierarchical bitmap finds the lowest non-empty bucket in a few steps, and its positions are
merged as a batch. The cost per byte is about the same whether the list holds one million-byte
pre-token or a hundred thousand words with separators between them.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# Sentinel ids: the separator between pre-tokens, and the tombstone left by a merged token.
_WALL, _ABSORBED = -1, -2
NO_RANK = np.iinfo(np.int32).max
# The queue is initially filled in batches of this many positions to keep temporary arrays small.
_FILL_BATCH_SIZE = 2**16


class PairRanks:
    """Maps two token ids to the rank of their concatenation, which is also the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs[np.iinfo(np.int64).max] = NO_RANK
        self.n_ranks = len(ranks)
        self._keys = np.array(sorted(pairs))
        self._ranks = np.array([pairs[key] for key in self._keys.tolist()], np.int32)

    def __call__(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = (np.int64(left) << 32) + right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_RANK)


class RankQueue:
    """A bucket queue of positions keyed by rank; ``pop`` drains the lowest-ranked bucket.

    Bit ``r`` of the bottom level is set if rank ``r`` has positions. A bit in a higher level is
    set if the corresponding 64-bit word of the level below is non-zero. Each bucket is a flat
    buffer of 64-bit positions, since most pushes append only one or two.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, bytearray] = {}
        self._levels = [[0] * ((n_ranks + 63) // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK``."""
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[order].astype(np.int64, copy=False).data
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()][
            : len(ranks)
        ]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank] += positions[start:end]
            elif rank != NO_RANK:
                self._buckets[rank] = bytearray(positions[start:end])
                for bitmap in self._levels:
                    bitmap[rank >> 6] |= 1 << (rank & 63)
                    rank >>= 6

    def pop(self) -> tuple[int, np.ndarray]:
        rank = 0
        for bitmap in reversed(self._levels):
            word = bitmap[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._levels:
            bitmap[index >> 6] ^= 1 << (index & 63)
            index >>= 6
            if bitmap[index]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), np.int64)


def merge(
    ids: np.ndarray, offsets: np.ndarray, get_rank: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges within each pre-token, lowest rank first and leftmost on ties.

    Takes and returns the token ids of all pre-tokens and their boundary offsets. A queued position
    is skipped as stale if an adjacent merge has since changed the rank of the pair starting there.
    """
    ids = np.insert(ids, offsets, _WALL)
    prev_pos = np.arange(-1, len(ids) - 1)
    next_pos = np.arange(1, len(ids) + 1)
    pair_rank = np.full(len(ids), NO_RANK, np.int32)
    queue = RankQueue(get_rank.n_ranks)
    for batch_start in range(0, len(ids) - 1, _FILL_BATCH_SIZE):
        starts = np.arange(
            batch_start, min(batch_start + _FILL_BATCH_SIZE, len(ids) - 1)
        )
        pair_rank[starts] = get_rank(ids[starts], ids[starts + 1])
        queue.push(pair_rank[starts], starts)
    while queue:
        rank, candidates = queue.pop()
        candidates = candidates[pair_rank[candidates] == rank]
        if not len(candidates):
            continue
        candidates.sort()
        starts = _drop_overlapping_pairs(candidates, next_pos)
        ends, lefts = next_pos[starts], prev_pos[starts]
        rights, left_ids = next_pos[ends], ids[lefts]
        adjacent = (rights[:-1] == starts[1:]).nonzero()[0]
        lefts[adjacent + 1], left_ids[adjacent + 1] = starts[adjacent], rank
        left_ranks, right_ranks = get_rank(left_ids, rank), get_rank(rank, ids[rights])

        # A merge can create a lower-ranked pair that takes priority, so requeue the remainder.
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            n_merges = creates_lower_rank.argmax() + 1
            starts, ends, lefts, rights, left_ranks, right_ranks = (
                x[:n_merges]
                for x in (starts, ends, lefts, rights, left_ranks, right_ranks)
            )
            adjacent = adjacent[adjacent < n_merges - 1]
            deferred = candidates[candidates > starts[-1]]
            queue.push(pair_rank[deferred], deferred)

        ids[starts], ids[ends] = rank, _ABSORBED
        next_pos[starts], prev_pos[rights] = rights, starts
        right_ranks[adjacent] = pair_rank[ends] = NO_RANK
        pair_rank[starts] = right_ranks
        pair_rank[lefts] = left_ranks
        queue.push(
            np.concatenate([left_ranks, right_ranks]), np.concatenate([lefts, starts])
        )

    ids = ids[ids != _ABSORBED]
    return ids[ids != _WALL], np.flatnonzero(ids == _WALL) - np.arange(len(offsets))


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each chain of overlapping pairs such as "aaaaa"."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    chain_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return starts[(indices - chain_starts) % 2 == 0]
