"""Vectorized tokenization, with a rolling hash that hashes any span of words in constant time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casetide.llm.batches import to_binary_array, sizes_to_offsets, flatten_binary_array

# The multiplier of the rolling hash, and the constants of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Spans(NamedTuple):
    """Word spans, each given by its text's row, its batch-wide start offset and its word count."""

    row: np.ndarray
    first: np.ndarray
    size: np.ndarray


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """A batch of texts, ASCII-lowercased and split on ASCII whitespace. Null texts have no words.

    ``hashes`` holds a 64-bit hash per word, and text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        data, text_offsets = flatten_binary_array(
            pc.binary_join_element_wise(lowercased, "", "\n")
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        encoded = to_binary_array(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )

        self.hashes = vocab_hashes[encoded.indices.to_numpy()]
        self.bounds = np.searchsorted(starts, text_offsets)
        self._line_ends = np.searchsorted(starts, np.flatnonzero(data == 0x0A))
        self._sums = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, len(starts)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(starts))

    def texts(self) -> Spans:
        """Return one span per text, including empty texts."""
        return Spans(
            np.arange(len(self.bounds) - 1), self.bounds[:-1], np.diff(self.bounds)
        )

    def lines(self, min_words: int) -> Spans:
        """Return one span per line with at least ``min_words`` words."""
        sizes = np.diff(self._line_ends, prepend=0)
        long_enough = sizes >= min_words
        return self.spans((self._line_ends - sizes)[long_enough], sizes[long_enough])

    def spans(self, start: np.ndarray, size: np.ndarray) -> Spans:
        """Build spans from start offsets and sizes (at least 1), looking up each one's text row."""
        return Spans(np.searchsorted(self.bounds, start, "right") - 1, start, size)

    def hash_of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit hash for each span of ``size`` words."""
        return mix_bits(
            (self._sums[start + size] - self._sums[start]) * self._inverses[start]
        )

    def digests(self, spans: Spans) -> list[bytes]:
        """Return a 128-bit digest per span, wide enough to make collisions negligible."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start : start + size])
            for start, size in zip(spans.first.tolist(), spans.size.tolist())
        ]
