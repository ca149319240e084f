"""Counting pairs of frequency-ranked ids by direct addressing, for use inside tasks.

The square of all pairs is cut into tiles. Ranks follow Zipf's law, so the few tiles along the
frequent edge take most occurrences: those are counted in dense arrays, without hashing or sorting.
The many thin tiles are sorted as lists of coordinates.
"""

from __future__ import annotations

import numpy as np

SIDE_BITS = 7
_SIDE_MASK = 2**SIDE_BITS - 1
_CELL_BITS = 2 * SIDE_BITS
TILE_CELLS = 2**_CELL_BITS
# A tile is dense from this many occurrences on, so counters never outnumber them by more than two.
DENSE_TILE_THRESHOLD = TILE_CELLS // 2


class Tiling:
    """Addresses for the pairs of ``n_ids`` ids, with the cells of each tile side by side."""

    def __init__(self, n_ids: int):
        self._tiles_per_row = (n_ids >> SIDE_BITS) + 1

    def addresses(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The address of each pair."""
        tile = (left.astype(np.int64) >> SIDE_BITS) * self._tiles_per_row + (
            right >> SIDE_BITS
        )
        return (
            tile << _CELL_BITS | (left & _SIDE_MASK) << SIDE_BITS | right & _SIDE_MASK
        )

    def pairs(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inverse of ``addresses``."""
        row, column = np.divmod(addresses >> _CELL_BITS, self._tiles_per_row)
        left = row << SIDE_BITS | addresses >> SIDE_BITS & _SIDE_MASK
        return left, column << SIDE_BITS | addresses & _SIDE_MASK


def count_cells(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct addresses, those of dense tiles first, and how often each occurs."""
    tiles = addresses >> _CELL_BITS
    loads = np.bincount(tiles)
    dense_tiles = np.flatnonzero(loads >= DENSE_TILE_THRESHOLD)
    slot_of = np.full(len(loads), -1, np.int32)
    slot_of[dense_tiles] = np.arange(len(dense_tiles))
    slots = slot_of[tiles].astype(np.int64)
    is_dense = slots >= 0

    counters = np.bincount(
        slots[is_dense] << _CELL_BITS | addresses[is_dense] & (TILE_CELLS - 1)
    )
    used = np.flatnonzero(counters)
    dense = dense_tiles[used >> _CELL_BITS] << _CELL_BITS | used & (TILE_CELLS - 1)
    sparse, counts = np.unique(addresses[~is_dense], return_counts=True)
    return np.concatenate([dense, sparse]), np.concatenate([counters[used], counts])
