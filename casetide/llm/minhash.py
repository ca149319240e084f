"""MinHash signatures of word shingles, and bands tuned to find similar pairs almost surely."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

from casetide.llm.batches import sizes_to_offsets, concat_ranges
from casetide.llm.words import Spans, TokenizedTexts, mix_bits

# The chance that comparing signatures turns away a pair that is just similar enough.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9


def tune_bands(threshold: float, recall: float, n_hashes: int) -> tuple[int, int]:
    """The number and width of the widest bands that find a pair at the threshold often enough."""
    for width in range(n_hashes, 0, -1):
        for n_bands in range(1, n_hashes // width + 1):
            if 1 - (1 - threshold**width) ** n_bands >= recall:
                return n_bands, width
    raise ValueError(
        f"{n_hashes} hashes cannot give recall {recall} at similarity {threshold}"
    )


def _min_signature_matches(threshold: float, n_hashes: int) -> int:
    """The number of equal minima that a pair at the threshold all but never falls short of."""
    p = Fraction(str(threshold))
    chances = (
        math.comb(n_hashes, k) * p**k * (1 - p) ** (n_hashes - k)
        for k in range(n_hashes + 1)
    )
    return sum(total <= _SIGNATURE_FALSE_NEGATIVE_RATE for total in accumulate(chances))


class MinHash:
    """When two texts count as similar, and how such pairs are found.

    A text's set holds its distinct runs of ``shingle_words`` words; a shorter text is one
    shingle. Two texts are similar if the Jaccard index of their sets is at least ``threshold``.
    A pair right at the threshold shares a band with probability ``recall``, closer ones more
    surely.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        recall: float = 0.99999,
        n_hashes: int = 160,
        seed: int = 0,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        self.shingle_words = shingle_words
        self.n_bands, self.band_width = tune_bands(threshold, recall, n_hashes)
        self.least_agreement = _min_signature_matches(threshold, n_hashes)
        self._above, self._below = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )
        draws = np.random.default_rng(seed).integers(0, 2**64, (2, n_hashes), np.uint64)
        self._factors = draws[0] | 1
        self._offsets = draws[1]

    def is_similar(self, n_shared, size, other_size):
        """The threshold test in whole numbers, for columns and arrays alike."""
        return (
            n_shared * (self._above + self._below) >= (size + other_size) * self._above
        )

    def are_similar(self, one: set, other: set) -> bool:
        """The threshold test for two sets of shingles."""
        return self.is_similar(len(one & other), len(one), len(other))

    def shingle_sets(
        self, words: TokenizedTexts, spans: Spans
    ) -> tuple[np.ndarray, np.ndarray]:
        """The distinct 64-bit shingle hashes of all spans, and each span's bounds in them."""
        widths = np.minimum(spans.size, self.shingle_words)
        counts = np.where(spans.size > 0, spans.size - widths + 1, 0)
        shingles = words.hash_of(
            concat_ranges(spans.first, counts), np.repeat(widths, counts)
        )
        bounds = sizes_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[bounds[:-1][counts > 0]] = True
        return shingles[is_new], sizes_to_offsets(is_new)[bounds]

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A row per set: its minimum under each multiply-add-shift hash, or zeros if empty."""
        filled = np.diff(bounds) > 0
        starts = bounds[:-1][filled]
        hashed = np.empty_like(shingles)
        minima = np.zeros((len(filled), len(self._factors)), np.uint32)
        for i, (factor, offset) in enumerate(zip(self._factors, self._offsets)):
            np.multiply(shingles, factor, out=hashed)
            hashed += offset
            minima[filled, i] = np.minimum.reduceat(hashed, starts) >> 32
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """A row per signature: for each band, a hash of its number and its minima."""
        keys = mix_bits(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for i in range(self.band_width):
            keys = mix_bits(
                keys + signatures[:, i * self.n_bands : (i + 1) * self.n_bands]
            )
        return keys.view(np.int64)
