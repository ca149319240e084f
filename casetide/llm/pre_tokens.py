"""Vectorized pre-tokenization for byte-level BPE: compute split offsets for a batch of texts."""

from __future__ import annotations

import re
import sys

import numpy as np
import tiktoken

# Pre-tokens: English contractions, runs of letters, digits or other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table that maps each code point to one of the four character classes.

    Each Unicode version adds letters, and regex engines support different versions. The classes
    are therefore derived from tiktoken itself: given a character class as its pattern, it skips
    all other characters.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        class_table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return class_table


def find_pre_token_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all ``SPLIT_PATTERN`` match boundaries in concatenated UTF-8 texts.

    A match is a run of one character class, with two exceptions. The last whitespace character
    before non-whitespace is its own match or, if it is a space, joins the following match. An
    apostrophe at the start of a match includes the letters of a contraction.
    """
    byte_classes = _classify_bytes(data, class_table)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    last_space = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    # Step back to the lead byte: a whitespace character has up to two continuation bytes.
    for _ in range(2):
        last_space -= data[last_space] >> 6 == 0b10
    is_boundary[last_space] = True

    for match in _CONTRACTION_PATTERN.finditer(data):
        start, end = match.span()
        if is_boundary[start] and not (
            is_text_start[start + 1] or is_text_start[end - 1]
        ):
            is_boundary[start + 1], is_boundary[end] = False, True
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. An invalid byte counts as one ``_OTHER`` character."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    is_non_ascii = data >= 0x80
    characters = data[is_non_ascii].tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), "<u4")
    n_bytes = np.where(
        code_points >> 8 == 0xDC,
        1,
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    byte_classes[is_non_ascii] = class_table[code_points].repeat(n_bytes)
    return byte_classes
