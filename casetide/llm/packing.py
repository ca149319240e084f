"""Pack documents into fixed-length token sequences using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Documents are assigned to
groups by a seeded hash, and a task tokenizes and packs each group one bounded pool at a time. A
pool of a few thousand rows needs barely more padding than packing the whole corpus at once would.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from casetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    to_list_array,
    map_batches,
    map_slices,
    iter_slices,
)
from casetide.llm.bpe import SLICE_BYTES, Tokenizer
from casetide.llm.columns import doc_id

# Memory overhead per segment, expressed as an equivalent number of token ids.
_SEGMENT_TOKENS = 64
# Every task deserializes the tokenizer, so amortize that cost over several groups.
_GROUPS_PER_TASK = 4
_MAX_TASKS = 2**18
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens int, n_padding int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class Segment(NamedTuple):
    """A chunk of a document's token ids that starts at ``offset`` and fits in one row."""

    group: int
    doc_id: int | None
    offset: int
    ids: np.ndarray


class CapacityTree:
    """Index of open rows by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``size`` and return ``(row, capacity)``, or None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Return item indices per row, placing items largest first into the fullest row that fits."""
    tree, rows = CapacityTree(length), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, capacity = tree.take_tightest(sizes[item]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(row, capacity - sizes[item])
    return rows


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    pool_tokens: int = 2**22,
    group_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence of ``length`` tokens.

    Each document ends with an EOS token, the first id after the vocabulary, which is also used for
    padding. A null or empty text yields only that token. Only documents longer than a sequence are
    split, and no tokens are dropped. Duplicate rows are packed once per occurrence, and a null
    doc_id is listed as null.

    ``input_ids`` and ``position_ids`` are matrix rows encoded as little-endian uint16 where the
    values fit and uint32 otherwise; see ``sequences_to_matrix``. Positions restart from 0 in each
    segment and are 0 in the padding. Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``
    and holds the tokens of ``doc_ids[i]`` starting at ``doc_offsets[i]``.

    Each group has about ``group_rows`` documents. The packing and each ``sequence_id`` depend on
    the input rows and the ``seed``, not on the input partitioning. Empty input yields no rows.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group, segments in groupby(
            _iter_segments(batches, tokenizer, length), lambda s: s.group
        ):
            next_id = group << 32
            for pool in _iter_pools(segments, pool_tokens):
                packed = _pack_pool(pool, length, padding_id=tokenizer.n_ids)
                yield {
                    "sequence_id": next_id + np.arange(len(packed["n_tokens"])),
                    **packed,
                }
                next_id += len(packed["n_tokens"])

    n_groups = max(1, math.ceil(docs.count() / group_rows))
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_groups, max(n_cores, n_groups // _GROUPS_PER_TASK), _MAX_TASKS)
    texts = (
        docs.select(doc_id(), "text")
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn("group", pmod("draw", lit(n_groups)))
        .repartitionById(n_tasks, col("group").cast("int"))
        .sortWithinPartitions("group", "draw")
    )
    return map_batches(texts, pack_partition, _SEQUENCES_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads it."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def sequences_to_matrix(
    sequences: pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode the ``input_ids`` or ``position_ids`` of a non-empty batch into a training matrix."""
    length = sequences["n_tokens"][0].as_py() + sequences["n_padding"][0].as_py()
    data, offsets = flatten_binary_array(sequences[column])
    return data.view(f"<u{offsets[1] // length}").reshape(-1, length)


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Unpack sequences into one row per segment: ``doc_id``, ``doc_offset`` and ``token_ids``."""

    def unpack_batch(batch: pa.RecordBatch) -> dict:
        ids = sequences_to_matrix(batch)
        is_token = np.arange(ids.shape[1]) < batch["n_tokens"].to_numpy()[:, None]
        deltas = np.diff(batch["cu_seqlens"].flatten().to_numpy())
        return {
            "doc_id": batch["doc_ids"].flatten(),
            "doc_offset": batch["doc_offsets"].flatten(),
            "token_ids": to_list_array(
                ids[is_token].astype(np.int32), sizes_to_offsets(deltas[deltas > 0])
            ),
        }

    schema = "doc_id long, doc_offset long, token_ids array<int>"
    return map_slices(sequences, "input_ids", unpack_batch, schema)


def _smallest_uint_dtype(max_value: int) -> str:
    return "<u2" if max_value < 2**16 else "<u4"


def _iter_segments(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, length: int
) -> Iterator[Segment]:
    eos = np.array([tokenizer.n_ids], np.int32)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            encoded = tokenizer.encode_array(batch["text"][row_slice])
            ids_per_doc = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            doc_keys = zip(
                *(batch[name][row_slice].to_pylist() for name in ("group", "doc_id"))
            )
            for doc_key, text_ids in zip(doc_keys, ids_per_doc):
                ids = np.concatenate([text_ids, eos])
                for offset in range(0, len(ids), length):
                    yield Segment(*doc_key, offset, ids[offset : offset + length])


def _iter_pools(
    segments: Iterable[Segment], pool_tokens: int
) -> Iterator[list[Segment]]:
    pool, n_tokens = [], 0
    for segment in segments:
        pool.append(segment)
        n_tokens += len(segment.ids) + _SEGMENT_TOKENS
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_pool(pool: list[Segment], length: int, padding_id: int) -> dict:
    layout = best_fit_decreasing([len(segment.ids) for segment in pool], length)
    rows = [[pool[index] for index in indices] for indices in layout]
    cu_seqlens = [
        sizes_to_offsets([len(segment.ids) for segment in row]).tolist() for row in rows
    ]
    ids = np.full((len(rows), length), padding_id, _smallest_uint_dtype(padding_id))
    positions = np.zeros((len(rows), length), _smallest_uint_dtype(length - 1))
    for i, (row, offsets) in enumerate(zip(rows, cu_seqlens)):
        for segment, start, end in zip(row, offsets, offsets[1:]):
            ids[i, start:end] = segment.ids
            positions[i, start:end] = np.arange(end - start)
    return {
        "n_tokens": [offsets[-1] for offsets in cu_seqlens],
        "n_padding": [length - offsets[-1] for offsets in cu_seqlens],
        "input_ids": _rows_to_binary(ids),
        "position_ids": _rows_to_binary(positions),
        "cu_seqlens": cu_seqlens,
        "doc_ids": [[segment.doc_id for segment in row] for row in rows],
        "doc_offsets": [[segment.offset for segment in row] for row in rows],
    }


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    )
