"""Executor-side detection of near-duplicate spans between excerpts of a few hundred words."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, compress, count
from operator import ne

import numpy as np

from casetide.llm.batches import sizes_to_offsets
from casetide.llm.minhash import MinHash


class Excerpt:
    """An excerpt's 32-bit shingle hashes, unpacked into an ordered list and a set."""

    def __init__(self, packed: bytes) -> None:
        self.shingles = memoryview(packed).cast("i").tolist()
        self.distinct = frozenset(self.shingles)

    @cached_property
    def places(self) -> dict[int, int]:
        """Map each shingle to the index of its first occurrence."""
        return dict(zip(reversed(self.shingles), reversed(range(len(self.shingles)))))


def find_repeated_spans(
    excerpt: Excerpt,
    earlier_excerpts: Iterable[Excerpt],
    seen: set[int],
    least: int,
    minhash: MinHash,
) -> Iterator[tuple[int, int]]:
    """Yield spans of at least ``least`` shingles that are similar to one in an earlier excerpt.

    ``seen`` is the union of the shingles in ``earlier_excerpts``.
    """
    shared = excerpt.distinct & seen
    uncovered, checked_overlaps = set(shared), set()
    for candidate in (
        earlier_excerpts if minhash.is_similar(len(shared), least, least) else ()
    ):
        if uncovered.isdisjoint(candidate.distinct):
            continue
        overlap = candidate.distinct & shared
        if (
            minhash.is_similar(len(overlap), least, least)
            and overlap not in checked_overlaps
        ):
            checked_overlaps.add(overlap)
            for start, end in _find_similar_spans(
                excerpt.shingles, candidate, least, minhash
            ):
                uncovered.difference_update(excerpt.shingles[start:end])
                yield start, end
        if not uncovered:
            return


def _find_matching_blocks(
    shingles: list[int], other: Excerpt
) -> list[tuple[int, int, int]]:
    """Return ``(start, other_start, size)`` for each run of shingles common to both sides."""
    is_common = bytes(map(other.places.__contains__, shingles))
    blocks = []
    cursor = 0
    while (start := is_common.find(1, cursor)) >= 0:
        other_start = other.places[shingles[start]]
        suffix = shingles[start:]
        other_suffix = other.shingles[other_start:]
        size = next(
            compress(count(), map(ne, suffix, other_suffix)),
            min(len(suffix), len(other_suffix)),
        )
        blocks.append((start, other_start, size))
        cursor = start + size
    return blocks


def _find_similar_spans(
    shingles: list[int], other: Excerpt, min_shingles: int, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield the longest span of blocks, from each matching block, whose two sides are similar."""
    blocks = _find_matching_blocks(shingles, other)
    n_consumed = 0
    cumulative_sizes = [0, *accumulate(size for _, _, size in blocks)]
    ends = [pos + size for pos, _, size in blocks]
    other_ends = [other_pos + size for _, other_pos, size in blocks]
    # Repetitive text produces many blocks that all map to a region too short to form a span.
    max_other_ends = [*accumulate(reversed(other_ends), max)][::-1]
    for first, (start, other_start, _) in enumerate(blocks):
        if max_other_ends[first] - other_start < min_shingles:
            continue
        min_last = max(bisect_left(ends, start + min_shingles), n_consumed)
        for last in reversed(range(min_last, len(blocks))):
            size, other_size = ends[last] - start, other_ends[last] - other_start
            if other_size < min_shingles:
                continue
            # Require sequence similarity as well as set similarity. Otherwise two copies of a
            # passage could form one span that includes the words between them.
            n_aligned = min(
                cumulative_sizes[last + 1] - cumulative_sizes[first], size, other_size
            )
            if minhash.is_similar(n_aligned, size, other_size) and minhash.are_similar(
                {*shingles[start : ends[last]]},
                {*other.shingles[other_start : other_ends[last]]},
            ):
                yield start, ends[last]
                n_consumed = last + 1
                break


def align_to_leader(excerpt: Excerpt, leader: Excerpt) -> list[int]:
    """Return each shingle's position in the leader.

    A shingle missing from the leader is positioned by its distance from a matched shingle.
    """
    positions = [leader.places.get(shingle) for shingle in excerpt.shingles]
    shift = next((pos - i for i, pos in enumerate(positions) if pos is not None), 0)
    for i, pos in enumerate(positions):
        if pos is None:
            positions[i] = i + shift
        else:
            shift = pos - i
    return positions


def shortening(drifts: np.ndarray) -> int:
    """Return how much closer two shingles can be in an excerpt than in the reference alignment.

    ``drifts`` holds each shingle's offset from its reference position.
    """
    return int((np.maximum.accumulate(drifts) - drifts).max(initial=0))


def prefix_filter_length(
    excerpt: Excerpt,
    assumed_shared: frozenset[int],
    shingles_by_rarity: Sequence[int],
    uncovered: frozenset[int],
    least: int,
    minhash: MinHash,
    drifts: np.ndarray | None = None,
    slack: int = 0,
) -> int:
    """Return the number of rarest shingles to use as the prefix for prefix filtering.

    A candidate excerpt must contain one of them to produce a span with an ``uncovered`` shingle.
    It is assumed to share only shingles in ``shingles_by_rarity`` and ``assumed_shared``.

    If ``drifts`` gives this excerpt's offsets from a reference alignment, the candidate's
    ``shortening`` against that reference is assumed to be at most ``slack``. Its side of a span
    then cannot be much shorter than this excerpt's, regardless of which shingles it lacks.
    """
    rank_by_shingle = dict(zip(shingles_by_rarity, count())) | dict.fromkeys(
        assumed_shared, len(shingles_by_rarity)
    )
    ranks = np.array([rank_by_shingle.get(shingle, -1) for shingle in excerpt.shingles])
    is_uncovered = np.array([shingle in uncovered for shingle in excerpt.shingles])

    def is_sufficient_prefix(prefix_length: int) -> bool:
        is_common = ranks >= prefix_length
        edges = np.flatnonzero(np.diff(is_common, prepend=False, append=False))
        starts, ends = edges[::2, None], edges[1::2]
        cumsums = sizes_to_offsets(is_common), sizes_to_offsets(
            is_common & is_uncovered
        )
        n_common, n_uncovered = (cumsum[ends] - cumsum[starts] for cumsum in cumsums)
        other_size = np.maximum(n_common, least)
        if drifts is not None and len(edges):
            runs = drifts[is_common], cumsums[0][edges[::2]]
            max_expansion = (
                np.maximum.reduceat(*runs) - np.minimum.reduceat(*runs)[:, None]
            )
            other_size = np.maximum(other_size, ends - starts - max_expansion - slack)
        could_match = minhash.is_similar(n_common, ends - starts, other_size)
        return not (could_match & (ends - starts >= least) & (n_uncovered > 0)).any()

    if is_sufficient_prefix(0):
        return 0
    return bisect_left(range(len(shingles_by_rarity)), True, key=is_sufficient_prefix)
