"""Byte-level BPE encoding and decoding from a file of merge ranks.

Each task splits a slice of texts into pre-tokens and encodes each distinct pre-token once, using
the hierarchical-bitmap rank queue in ``merges``. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from casetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    to_list_array,
    concat_ranges,
    sliced_udf,
    iter_slices,
)
from casetide.llm.merges import PairRanks, merge
from casetide.llm.pre_tokens import build_char_class_table, find_pre_token_offsets

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Larger slices deduplicate more pre-tokens and fill the queue's buckets better, but
# the linked list uses about 50 bytes of memory per byte of distinct pre-tokens.
SLICE_BYTES = 2**22
# Pre-tokenization uses many times the input size in memory, so slices are split in small chunks.
PART_BYTES = 2**18


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a local ranks file with one base64-encoded token and its rank per line.

    Defaults to ``DEFAULT_RANKS_FILE`` in the folder set by the TOKENIZER_DIR environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a file of ranks, or set TOKENIZER_DIR")
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    ).read_bytes()
    entries = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """Column functions that convert between text and token ids, matching tiktoken's output.

    Special tokens are not supported and are encoded as ordinary text. Null and empty texts encode
    to an empty array, and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    Each task receives a few megabytes of lookup tables, which depend only on the vocabulary.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count up from 0")
        self.n_ids = len(ranks)
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = PairRanks(ranks)
        self._kinds = build_char_class_table()

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        return sliced_udf(self.encode_parts, "array<int>", SLICE_BYTES)(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. A partial sequence may not decode to valid UTF-8."""
        return sliced_udf(self.decode_array, "binary")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one UDF call, returning a ``token_ids`` and ``decoded`` struct."""

        def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self.encode_parts(texts):
                decoded = self.decode_array(ids)
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded"]
                )

        return sliced_udf(
            encode_and_decode, "token_ids array<int>, decoded binary", SLICE_BYTES
        )(text)

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts. The executor-side equivalent of ``encode``."""
        return pa.chunked_array(
            self.encode_parts(texts), pa.list_(pa.int32())
        ).combine_chunks()

    def encode_parts(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the rows of ``encode_array`` in chunks, running the merge queue only once."""
        chunks = [
            self._split(texts[row_slice])
            for row_slice in iter_slices(texts, PART_BYTES)
        ]
        dictionaries = pa.chunked_array(
            [pre_tokens.dictionary for pre_tokens, _ in chunks], pa.binary()
        )
        distinct = dictionaries.combine_chunks().dictionary_encode()
        encoded = self._encode_pieces(distinct.dictionary)
        codes = distinct.indices
        for pre_tokens, text_offsets in chunks:
            ids = encoded.take(codes.take(pre_tokens.indices))
            yield to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])
            codes = codes[len(pre_tokens.dictionary) :]

    def decode_array(self, token_ids: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists. The executor-side equivalent of ``decode``."""
        data, offsets = flatten_binary_array(self._tokens.take(token_ids.flatten()))
        return to_binary_array(
            data,
            offsets[
                sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens and each text's offsets into them."""
        data, offsets = flatten_binary_array(texts)
        pre_token_offsets = find_pre_token_offsets(data, offsets, self._kinds)
        return to_binary_array(
            data, pre_token_offsets
        ).dictionary_encode(), np.searchsorted(pre_token_offsets, offsets)

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens: those in the vocabulary start as one id, the rest as single bytes."""
        data, offsets = flatten_binary_array(pre_tokens)
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        sizes = np.where(vocab_ids < 0, np.diff(offsets), 1)
        ids = self._byte_ids[data[concat_ranges(offsets[:-1], sizes)]]
        offsets = sizes_to_offsets(sizes)
        ids[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        return to_list_array(*merge(ids, offsets, self._pair_ranks))
