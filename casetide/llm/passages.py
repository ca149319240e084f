"""Remove passages that are exact or near duplicates of a passage in an earlier document.

A single scan hashes three kinds of paragraph into buckets, and collisions are then verified:

- Long lines get full MinHash bands. Similar lines are clustered, and a cluster's lines are kept
  only in its earliest document.
- Line matching misses a passage that is wrapped over short lines or embedded within a line. So
  each sliding window of ``min_words`` words also counts as a paragraph, with one band of one
  MinHash value, and is removed if it appears verbatim in an earlier document. Adjacent windows
  that share a minimum are shuffled as one run, about three rows per ``min_words`` words of text.
- Near-duplicate windows are matched by hashing their halves; see ``reworded``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_slices,
    concat_ranges,
    to_struct_list_array,
    sliced_udf,
)
from casetide.llm.columns import (
    WORD_PATTERN,
    doc_id,
    filter_cross_document_keys,
    with_lookup_columns,
    unused_name,
    join_texts,
)
from casetide.llm.minhash import MinHash
from casetide.llm.reworded import BAND, compute_bands, find_reworded_passages
from casetide.llm.similarity import SKETCH, find_first_documents, sketch_spans, text_key
from casetide.llm.storage import Store, scratch, stored
from casetide.llm.words import TokenizedTexts, sliding_minimum
from casetide.operators.joins import join_lookup

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_CUT_COLUMNS = [*_DOCUMENT_KEYS, "first", "size"]
_PARAGRAPH_SCHEMAS = {
    "lines": SKETCH,
    "windows": "first int, size int, bucket long, content long",
    "halves": BAND,
}
# Packs a row index and a 32-bit value into one composite key that sorts by row first.
_ROW_STRIDE = 2**32
# Windows compared per slice. Each temporarily needs about 100 bytes for hash tables and keys.
_WINDOWS_PER_SLICE = 2**16
_WORD_REGEX = re.compile(WORD_PATTERN)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_EDIT_TYPE = pa.struct(
    {"text": pa.binary(), "spans": pa.list_(_SPAN_TYPE), "n_words": pa.int64()}
)
_EDIT_DDL = "text binary, spans array<struct<start: int, end: int>>, n_words long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, minhash: MinHash | None = None
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller doc_id.

    A passage has at least ``min_words`` words. It can be a line that is directly or transitively
    similar to another according to ``minhash``, a verbatim run of words, or a run that is similar
    to one that ``reworded`` aligns with it. Matching ignores ASCII case and differences in
    whitespace within a passage. Duplicates within a single document are kept.

    Returns all rows and adds ``removed_spans``, the code point ranges deleted from the original
    text, and ``n_removed_words``. A text that loses all its words becomes empty. Null, empty and
    short texts and rows with a null doc_id pass through unchanged. Rows that share a doc_id are
    each edited based on their own text and are not deduplicated against each other. Empty input
    yields an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    minhash = minhash or MinHash(recall=0.999, n_hashes=96)
    docs_with_id = docs.where(col("doc_id").isNotNull())
    with scratch(docs.sparkSession) as outer_store:
        hashed = outer_store(_hash_paragraphs(docs_with_id, min_words, minhash))
        lines, windows, halves = (
            hashed.select(*_DOCUMENT_KEYS, inline(kind)) for kind in _PARAGRAPH_SCHEMAS
        )
        with scratch(docs.sparkSession) as store:
            lines = outer_store(
                _find_similar_lines(docs_with_id, lines, min_words, minhash, store)
            )
        with scratch(docs.sparkSession) as store:
            runs = outer_store(
                find_reworded_passages(docs_with_id, halves, min_words, minhash, store)
            )
        with scratch(docs.sparkSession) as store:
            windows = _find_exact_duplicate_windows(
                docs_with_id, windows, min_words, store
            )
            cuts = lines.union(runs).union(windows).groupBy(*_DOCUMENT_KEYS)
            cuts = stored(cuts.agg(collect_set(array("first", "size")).alias("cuts")))
    return _apply_cuts(docs, cuts)


def _hash_paragraphs(docs: DataFrame, min_words: int, minhash: MinHash) -> DataFrame:
    """Return one row per document, with an array column of hashes for each kind of paragraph."""
    schemas = {
        kind: to_arrow_schema(StructType.fromDDL(ddl))
        for kind, ddl in _PARAGRAPH_SCHEMAS.items()
    }

    def hash_slice(rows: pa.RecordBatch) -> dict:
        words = TokenizedTexts(rows["text"])
        lines = words.lines(min_words)
        paragraphs = {
            "lines": (lines.row, sketch_spans(words, lines, minhash)),
            "windows": _group_windows_into_runs(words, min_words),
            "halves": compute_bands(words, min_words),
        }
        columns = {
            kind: to_struct_list_array(*paragraphs[kind], schemas[kind], len(rows))
            for kind in paragraphs
        }
        return {name: rows[name] for name in _DOCUMENT_KEYS} | columns

    paragraphs_ddl = ", ".join(
        f"{kind} array<struct<{ddl}>>" for kind, ddl in _PARAGRAPH_SCHEMAS.items()
    )
    texts = docs.select(doc_id(), text_key(), "text")
    return map_slices(
        texts, "text", hash_slice, f"doc_id long, text_key int, {paragraphs_ddl}"
    )


def _find_similar_lines(
    docs: DataFrame, sketches: DataFrame, min_words: int, minhash: MinHash, store: Store
) -> DataFrame:
    get_long_lines = partial(TokenizedTexts.lines, min_words=min_words)
    first_docs = find_first_documents(docs, sketches, get_long_lines, minhash, store)
    return (
        join_lookup(sketches, first_docs, ["digest"])
        .where("doc_id > first_doc")
        .select(*_CUT_COLUMNS)
    )


def _find_exact_duplicate_windows(
    docs: DataFrame, runs: DataFrame, width: int, store: Store
) -> DataFrame:
    """Find windows of ``width`` words, or runs of them, that also occur in an earlier document.

    If all runs in a bucket have the same content, no further verification is needed. For other
    colliding runs, each window is hashed and compared individually.
    """
    all_identical = F.min("content") == F.max("content")
    colliding = store(
        filter_cross_document_keys(runs, ["bucket"], store, all_alike=all_identical)
    )
    confirmed = colliding.where("all_alike AND doc_id > first_doc")

    candidates = colliding.where("NOT all_alike").groupBy(*_DOCUMENT_KEYS)
    candidates = store(
        candidates.agg(collect_set(struct("first", "size", "bucket")).alias("runs"))
    )
    texts = join_texts(candidates, docs).where(col("text_key") == text_key())
    return confirmed.select(*_CUT_COLUMNS).union(
        _find_duplicates_within_runs(texts, width, store)
    )


def _find_duplicates_within_runs(
    texts: DataFrame, width: int, store: Store
) -> DataFrame:
    """Find the word ranges in each text's ``runs`` whose windows occur in an earlier document.

    One aggregation finds the earliest document for every distinct window. Each document is then
    joined to the list of windows that first occur in it, and all its other windows are duplicates.
    This avoids a window-level join.
    """
    windows = store(
        map_slices(
            texts,
            "text",
            partial(_expand_runs_to_windows, width=width),
            "doc_id long, text_key int, starts array<int>, buckets array<long>, hashes array<long>",
        )
    )
    originals = (
        windows.select("doc_id", inline(arrays_zip("buckets", "hashes")))
        .groupBy("buckets", "hashes")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("hashes").alias("originals"))
    )
    return map_slices(
        windows.drop("buckets").join(originals, "doc_id", "left"),
        "hashes",
        partial(_get_duplicate_ranges, width=width),
        "doc_id long, text_key int, first int, size int",
        _WINDOWS_PER_SLICE,
    )


def _group_windows_into_runs(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, dict]:
    """Group consecutive windows into runs by minimum shingle hash, which is also the bucket key."""
    shingle_size = max(1, width // 3)
    shingles = words.hash_of(
        np.arange(len(words.hashes) - shingle_size + 1), shingle_size
    )
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - width + 1, 0)
    )
    min_hashes = sliding_minimum(shingles, width - shingle_size + 1)[starts]
    is_run_start = np.isin(starts, words.bounds)
    is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
    n_windows = np.diff(np.flatnonzero(is_run_start), append=len(starts))
    runs = words.spans(starts[is_run_start], n_windows + width - 1)
    return runs.row, {
        "first": runs.first - words.bounds[runs.row],
        "size": runs.size,
        "bucket": min_hashes[is_run_start].view(np.int64),
        "content": words.hash_of(runs.first, runs.size).view(np.int64),
    }


def _expand_runs_to_windows(rows: pa.RecordBatch, width: int) -> dict:
    """Return the start, bucket and hash of every window in each text's ``runs``."""
    words = TokenizedTexts(rows["text"])
    n_runs = rows["runs"].value_lengths().to_numpy()
    first, size, bucket = (
        field.to_numpy() for field in rows["runs"].flatten().flatten()
    )
    n_windows = size - width + 1
    starts = concat_ranges(first, n_windows)
    offsets = sizes_to_offsets(n_windows)[sizes_to_offsets(n_runs)]
    hashes = words.hash_of(words.bounds[:-1].repeat(np.diff(offsets)) + starts, width)
    return {
        "doc_id": rows["doc_id"],
        "text_key": rows["text_key"],
        "starts": to_list_array(starts.astype(np.int32), offsets),
        "buckets": to_list_array(bucket.repeat(n_windows), offsets),
        "hashes": to_list_array(hashes.view(np.int64), offsets),
    }


def _get_duplicate_ranges(rows: pa.RecordBatch, width: int) -> dict:
    """Return each text's disjoint word ranges covered by windows not in its ``originals``."""
    positions = (
        _list_parent_indices(rows["starts"]) * _ROW_STRIDE
        + rows["starts"].flatten().to_numpy()
    )
    duplicates = np.sort(positions[~_is_in_row_list(rows["hashes"], rows["originals"])])
    is_boundary = (
        np.diff(duplicates, prepend=-_ROW_STRIDE, append=len(rows) * _ROW_STRIDE)
        > width
    )
    first_windows = duplicates[is_boundary[:-1]]
    last_windows = duplicates[is_boundary[1:]]
    row, first = np.divmod(first_windows, _ROW_STRIDE)
    return {
        "doc_id": rows["doc_id"].take(row),
        "text_key": rows["text_key"].take(row),
        "first": first,
        "size": last_windows + width - first_windows,
    }


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the row index of each element of a list array, treating null lists as empty."""
    return np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())


def _is_in_row_list(lists: pa.Array, lookup_lists: pa.Array) -> np.ndarray:
    """Return whether each element of ``lists`` occurs in the same row of ``lookup_lists``."""
    distinct = lookup_lists.flatten().unique()

    def encode_keys(values: pa.Array) -> np.ndarray:
        codes = pc.index_in(values.flatten(), distinct).fill_null(len(distinct))
        return _list_parent_indices(values) * _ROW_STRIDE + codes.to_numpy()

    return pc.is_in(encode_keys(lists), pa.array(encode_keys(lookup_lists))).to_numpy(
        zero_copy_only=False
    )


def _apply_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    temp_name = unused_name("edit")

    def build_edit_column(match: Column) -> dict[str, Column]:
        affected_text = when(match.isNotNull(), col("text").cast("binary"))
        return {
            temp_name: sliced_udf(_edit_texts, _EDIT_DDL)(affected_text, match["cuts"])
        }

    output_columns = {
        "text": coalesce(col(temp_name)["text"].cast("string"), col("text")),
        "removed_spans": col(temp_name)["spans"],
        "n_removed_words": col(temp_name)["n_words"],
    }
    join_keys = {"doc_id": doc_id(), "text_key": text_key()}
    return (
        with_lookup_columns(docs, join_keys, cuts, build_edit_column)
        .withColumns(output_columns)
        .drop(temp_name)
    )


def _edit_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    unchanged = {"text": None, "spans": [], "n_words": 0}
    pairs = zip(texts.to_pylist(), cuts.to_pylist())
    return pa.array(
        [
            _delete_word_ranges(text, ranges) if ranges else unchanged
            for text, ranges in pairs
        ],
        _EDIT_TYPE,
    )


def _delete_word_ranges(content: bytes, cuts: list[list[int]]) -> dict:
    """Delete word ranges. Interior ranges keep one adjacent separator, preferring line breaks."""
    text = content.decode(errors="replace")
    words = [match.span() for match in _WORD_REGEX.finditer(text)]
    spans, chunks, n_words, cursor = [], [], 0, 0
    for first, end in _merge_ranges(cuts):
        at_start, at_end = first == 0, end == len(words)
        gap_before = (0 if at_start else words[first - 1][1], words[first][0])
        gap_after = (words[end - 1][1], len(text) if at_end else words[end][0])
        if at_start or at_end:
            span = (gap_before[0], gap_after[1])
        elif text.count("\n", *gap_before) < text.count("\n", *gap_after):
            span = (gap_before[0], gap_after[0])
        else:
            span = (gap_before[1], gap_after[1])
        spans.append(span)
        chunks.append(text[cursor : span[0]])
        n_words, cursor = n_words + end - first, span[1]
    return {
        "text": "".join([*chunks, text[cursor:]]).encode(),
        "spans": spans,
        "n_words": n_words,
    }


def _merge_ranges(cuts: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge ``(first, size)`` word ranges into disjoint, end-exclusive ``[first, end]`` pairs."""
    merged: list[list[int]] = []
    for first, size in sorted(cuts):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], first + size)
        else:
            merged.append([first, first + size])
    return merged
