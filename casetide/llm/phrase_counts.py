"""Compute exact counts of all frequent phrases (n-grams) in a corpus, one length at a time.

The texts are scanned once and encoded into blocks of a few million symbols. Each phrase length
then takes three steps:

1. Each block counts its adjacent symbol pairs in tiles and hash-partitions the resulting cells
   into routes (shuffle partitions). Even the most common pair contributes only one entry per
   block, which avoids skew.
2. Each route sums its cells, ranks the frequent pairs and returns their new ids to the blocks.
3. Each block replaces frequent pairs with these ids and all other pairs with gap markers.

A phrase is thus a pair of overlapping phrases that are one word shorter, and is counted only where
both are frequent (Apriori pruning). A word is the pair of its stratum and its token. No vocabulary
is collected or broadcast: each block receives only the ids of its own symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, monotonically_increasing_id

from casetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    grouped,
    items,
    to_list_array,
    map_batches,
    map_cogroups,
    map_groups,
    iter_slices,
)
from casetide.llm.pair_tiles import Tiling, count_cells
from casetide.llm.storage import Store, scratch
from casetide.llm.words import mix_bits

# Target bytes of text per block. A single large document may exceed it.
BLOCK_BYTES = 2**23
# Approximate upper bound on the cells that a route receives across all blocks.
ROUTE_CELLS = 2**21

# Phrase boundary characters, and word separators within a phrase.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"
_GAP = -1

_WORD_BLOCK = """n_cells long, stream binary, lefts array<binary>, rights array<binary>,
    counts array<int>"""
_RANKED_BLOCK = "block long, n_cells long, stream binary, ids binary"
_CELLS = """route int, block long, cells array<long>, lefts array<{0}>, rights array<{0}>,
    counts array<int>"""
_RANKING = """block long, cells array<long>, ids array<long>, lefts array<{0}>, rights array<{0}>,
    counts array<long>"""


def count_frequent_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    keep: Store,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, list[DataFrame]]:
    """Count frequent phrases in rows with non-null binary ``stratum`` and ``text`` columns.

    Returns a DataFrame of ``n_words`` per ``stratum``, and one DataFrame per phrase length,
    starting at 1, of the phrases that occur at least ``min_count`` times. These have the columns
    ``id``, ``count``, ``left`` (id of the phrase without its last word) and ``right`` (id of the
    phrase without its first word). For single words, ``left`` is the stratum and ``right`` the token.
    """
    spark, phrase_tables = texts.sparkSession, []
    blocks = map_batches(
        texts, partial(_iter_word_blocks, block_bytes=block_bytes), _WORD_BLOCK
    )
    with ExitStack() as scratch_dirs:
        store = scratch_dirs.enter_context(scratch(spark, large_rows=True))
        blocks = store(blocks.withColumn("block", monotonically_increasing_id()))
        stratum_sizes = keep(
            blocks.select(inline(arrays_zip("lefts", "counts")))
            .groupBy(col("lefts").alias("stratum"))
            .agg(F.sum("counts").alias("n_words"))
        )
        for n_words in range(1, max_words + 1):
            # Delete the blocks for this length as soon as those for the next are written.
            with scratch_dirs.pop_all():
                ranking = store(_rank_frequent_pairs(blocks, n_words, min_count))
                phrases = inline(arrays_zip("ids", "counts", "lefts", "rights"))
                frequent_phrases = ranking.filter("block IS NULL").select(phrases)
                phrase_tables.append(
                    keep(frequent_phrases.toDF("id", "count", "left", "right"))
                )
                if n_words < max_words:
                    id_mappings = ranking.filter("block IS NOT NULL").select(
                        "block", "cells", "ids"
                    )
                    streams = blocks.drop("lefts", "rights", "counts")
                    next_blocks = map_cogroups(
                        streams, id_mappings, "block", _reencode_block, _RANKED_BLOCK
                    )
                    store = scratch_dirs.enter_context(scratch(spark, large_rows=True))
                    blocks = store(next_blocks)
    return stratum_sizes, phrase_tables


def _rank_frequent_pairs(blocks: DataFrame, n_words: int, min_count: int) -> DataFrame:
    """For each route, return a row of its frequent pairs and an id mapping per block that has any."""
    n_cells = blocks.agg(F.sum("n_cells")).first()[0] or 0
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_routes = max(n_cores, math.ceil(n_cells / ROUTE_CELLS))
    if n_words == 1:
        blocks, count_fn, key_type = blocks.drop("stream"), _count_word_cells, "binary"
    else:
        count_fn, key_type = _count_pair_cells, "long"

    def count_and_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in range(len(batch)):
                yield _partition_cells(
                    batch["block"][row].as_py(),
                    *count_fn(batch.slice(row, 1)),
                    n_routes,
                )

    cells = map_batches(blocks, count_and_partition, _CELLS.format(key_type))
    rank_fn = partial(_rank_partition, min_count=min_count, n_routes=n_routes)
    return map_groups(cells, "route", rank_fn, _RANKING.format(key_type), n_routes)


def _iter_word_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[dict]:
    parts, n_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], block_bytes // 8):
            parts.append(_tokens(batch[row_slice]))
            n_bytes += batch[row_slice].nbytes
            if n_bytes >= block_bytes:
                yield _encode_word_block(parts)
                parts, n_bytes = [], 0
    if parts:
        yield _encode_word_block(parts)


def _tokens(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the strata, tokens and per-row token counts. An empty token marks a phrase boundary."""
    lowercased = pc.ascii_lower(rows["text"].cast(pa.binary()).view(pa.string()))
    data, text_offsets = flatten_binary_array(
        pc.binary_join_element_wise(lowercased, "", "\n")
    )
    class_table = np.zeros(256, np.uint8)
    class_table[list(_SPACES)], class_table[list(_BREAKS)] = 1, 2
    byte_classes = class_table[data]
    in_word = byte_classes == 0
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    is_token_start = byte_classes == 2
    is_token_start[word_starts] = True
    starts = np.flatnonzero(is_token_start)
    sizes = np.zeros(len(starts), np.int64)
    sizes[in_word[starts]] = word_ends - word_starts
    tokens = to_binary_array(data[in_word], sizes_to_offsets(sizes))
    return rows["stratum"], tokens, np.diff(np.searchsorted(starts, text_offsets))


def _encode_word_block(parts: list[tuple[pa.Array, pa.Array, np.ndarray]]) -> dict:
    """Dictionary-encode tokenized rows into distinct words, their counts and a stream of codes."""
    strata, tokens, n_tokens = zip(*parts)
    strata, tokens = (
        pa.concat_arrays(values).dictionary_encode() for values in (strata, tokens)
    )
    stratum_codes = (
        strata.indices.to_numpy().astype(np.int64).repeat(np.concatenate(n_tokens))
    )
    token_codes = tokens.indices.to_numpy()
    vocab_size = len(tokens.dictionary)
    is_break = token_codes == tokens.dictionary.index(b"").as_py()
    words = pa.array(
        stratum_codes * vocab_size + token_codes, mask=is_break
    ).dictionary_encode()
    stream = words.indices.fill_null(_GAP).to_numpy()
    left, right = np.divmod(words.dictionary.to_numpy(), vocab_size)
    offsets = [0, len(left)]
    return {
        "n_cells": [len(left)],
        "stream": [stream.tobytes()],
        "lefts": to_list_array(strata.dictionary.take(left), offsets),
        "rights": to_list_array(tokens.dictionary.take(right), offsets),
        "counts": to_list_array(
            np.bincount(stream[~is_break]).astype(np.int32), offsets
        ),
    }


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def _count_word_cells(block: pa.RecordBatch) -> tuple[dict, np.ndarray]:
    cells = {name: items(block[name]) for name in ("lefts", "rights", "counts")}
    hashes = mix_bits(_hash_texts(cells["lefts"])) + _hash_texts(cells["rights"])
    return {"cells": np.arange(len(hashes)), **cells}, hashes


def _unpack_array(
    block: pa.RecordBatch | pa.Table, name: str, dtype: type
) -> np.ndarray:
    return np.frombuffer(block[name][0].as_buffer(), dtype)


def _find_adjacent_pairs(
    stream: np.ndarray, tiling: Tiling
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and tile addresses of all adjacent pairs of non-gap symbols."""
    positions = np.flatnonzero((stream[:-1] != _GAP) & (stream[1:] != _GAP))
    return positions, tiling.addresses(stream[positions], stream[positions + 1])


def _count_pair_cells(block: pa.RecordBatch) -> tuple[dict, np.ndarray]:
    ids = _unpack_array(block, "ids", np.int64)
    tiling = Tiling(len(ids))
    cells, counts = count_cells(
        _find_adjacent_pairs(_unpack_array(block, "stream", np.int32), tiling)[1]
    )
    lefts, rights = (ids[ranks] for ranks in tiling.pairs(cells))
    hashes = mix_bits(mix_bits(lefts.view(np.uint64)) + rights.view(np.uint64))
    return (
        dict(cells=cells, lefts=lefts, rights=rights, counts=counts.astype(np.int32)),
        hashes,
    )


def _partition_cells(
    block: int, cells: dict, hashes: np.ndarray, n_routes: int
) -> dict:
    routes, cells = grouped((hashes % n_routes).astype(np.int32), cells)
    return {"route": routes, "block": np.full(len(routes), block), **cells}


def _rank_partition(route: pa.Table, min_count: int, n_routes: int) -> Iterator[dict]:
    """Sum the pair counts in one route and assign ids to frequent pairs by descending count.

    Routes are uniform samples of all pairs, so interleaving their ranks approximates a global sort.
    """
    lefts = items(route["lefts"])
    rights = items(route["rights"])
    left, right = (
        side.dictionary_encode().indices.to_numpy() for side in (lefts, rights)
    )
    pair_codes = (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals, source_indices = np.zeros((2, pair_codes.max() + 1), np.int64)
    np.add.at(totals, pair_codes, items(route["counts"]).to_numpy().astype(np.int64))
    source_indices[pair_codes] = np.arange(len(pair_codes))

    frequent = np.flatnonzero(totals >= min_count)
    frequent = frequent[np.argsort(-totals[frequent])]
    ids = np.full(len(totals), _GAP)
    ids[frequent] = np.arange(len(frequent)) * n_routes + route["route"][0].as_py()
    frequent_pairs = {
        "ids": ids[frequent],
        "lefts": lefts.take(source_indices[frequent]),
        "rights": rights.take(source_indices[frequent]),
        "counts": totals[frequent],
    }
    yield {
        name: to_list_array(values, [0, len(frequent)])
        for name, values in frequent_pairs.items()
    }

    frequent_cells = np.flatnonzero(ids[pair_codes] != _GAP)
    source_blocks = (
        route["block"]
        .to_numpy()
        .repeat(pc.list_value_length(route["cells"]).to_numpy())
    )
    id_mappings = {
        "cells": items(route["cells"]).take(frequent_cells),
        "ids": ids[pair_codes[frequent_cells]],
    }
    blocks, id_mappings = grouped(source_blocks[frequent_cells], id_mappings)
    yield {"block": blocks, **id_mappings}


def _reencode_block(block: pa.Table, replies: pa.Table) -> Iterator[dict]:
    """Re-encode a block, replacing each frequent cell with its rank among the block's new ``ids``."""
    stream = _unpack_array(block, "stream", np.int32)
    if "ids" in block.column_names:
        positions, cells = _find_adjacent_pairs(
            stream, Tiling(len(_unpack_array(block, "ids", np.int64)))
        )
    else:
        positions = slice(None)
        cells = stream.astype(np.int64)
    ids = items(replies["ids"]).to_numpy()
    sort_order = np.argsort(ids)
    ranks = np.full_like(stream, _GAP)
    ranks[positions] = pc.index_in(
        cells, items(replies["cells"]).take(sort_order)
    ).fill_null(_GAP)

    # Drop isolated symbols, which cannot be part of a longer phrase, and collapse consecutive gaps.
    is_pair_start = (ranks != _GAP) & (np.roll(ranks, -1) != _GAP)
    ranks = ranks[is_pair_start | np.roll(is_pair_start, 1) | np.roll(is_pair_start, 2)]
    if len(ranks):
        yield {
            "block": block["block"].to_pylist(),
            "n_cells": [np.count_nonzero(is_pair_start)],
            "stream": [ranks.tobytes()],
            "ids": [ids[sort_order].tobytes()],
        }
