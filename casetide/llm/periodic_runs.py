"""Detect and collapse periodic runs (tandem repeats) of words.

Degenerate model output, spam and broken crawls produce such runs, and a model trained on them
learns to repeat itself. A run shifted by one period forms a maximal pair with itself, so runs are
read directly from the text's LCP-interval tree without extending candidates. Texts are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    expr,
    format_string,
    get,
    regexp_replace,
    sha2,
    split,
    transform,
)

from casetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    to_list_array,
    sliced_udf,
)
from casetide.llm.columns import text_or_empty, unused_name
from casetide.llm.suffixes import find_nearby_maximal_pairs

_COLLAPSE_RESULT_SCHEMA = """runs array<struct<start: long, length: long, period: long>>, n_dropped_words long,
    text binary"""


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_turns: int = 4
) -> DataFrame:
    """Collapse each periodic run in ``text`` to its first period, keeping all rows.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span with smallest period ``q`` that has at least ``min_length`` and at least ``min_turns * q``
    words. Runs may overlap and nest. A word is dropped, along with the preceding whitespace, if it
    lies within any run after that run's first ``q`` words.

    Adds ``runs`` (``start``, ``length`` and ``period``, sorted by start and then period),
    ``longest_run`` (the first on ties; null if there are no runs) and ``n_dropped_words``,
    overwriting existing columns with these names. Null and empty texts pass through unchanged,
    duplicate rows get identical results, and empty input yields an empty DataFrame. A text of
    n words needs O(n log n) memory.
    """
    if min_turns < 2:
        raise ValueError("a run has at least two turns")
    temp_name = unused_name("found")
    result = col(temp_name)
    runs = col(temp_name)["runs"]
    collapse_udf = sliced_udf(
        partial(_collapse_texts, min_length=min_length, min_turns=min_turns),
        _COLLAPSE_RESULT_SCHEMA,
    )
    longest_position = array_position(runs["length"], array_max(runs["length"])).cast(
        "int"
    )
    output_columns = {
        "text": coalesce(result["text"].cast("string"), col("text")),
        "runs": runs,
        "longest_run": get(runs, longest_position - 1),
        "n_dropped_words": result["n_dropped_words"],
    }
    return (
        docs.withColumn(temp_name, collapse_udf(col("text").cast("binary")))
        .withColumns(output_columns)
        .drop(temp_name)
    )


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Return the longest run and checksums of the runs and words for each ``collapse_runs`` row.

    ``exponent_milli`` is the longest run's repetition count times 1000, rounded down.
    """
    run_lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    normalized_text = regexp_replace(text_or_empty(), r"[\x09-\x0D]", " ")
    words = array_join(array_remove(split(normalized_text, " "), ""), " ")
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest_run.*",
        expr("1000 * longest_run.length div longest_run.period").alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(words, 256).alias("collapsed_sha256"),
    )


def _runs(symbols: np.ndarray, min_length: int, min_turns: int) -> np.ndarray:
    """Return the starts, periods and lengths of all runs, sorted in that order."""
    shortest_periods = range(1, max(min_length, 1) + 1)
    min_lcp = min(max(min_length, min_turns * q) - q for q in shortest_periods)
    pairs = find_nearby_maximal_pairs(
        symbols, min_lcp, lambda lcp: lcp // (min_turns - 1)
    )
    periods: dict[tuple[int, int], int] = {}
    for start, distance, lcp in pairs:
        if distance + lcp >= min_length:
            # Keep the smallest period: its multiples cover the same span but come later.
            periods.setdefault((start, distance + lcp), distance)
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3).T


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    is_covered = np.zeros(size, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        is_covered[start:end] = True
    return is_covered


def _collapse_texts(texts: pa.Array, min_length: int, min_turns: int) -> pa.Array:
    """Return each text's runs, dropped word count and collapsed text (null if it has no runs)."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    data, text_offsets = flatten_binary_array(
        pc.binary_join_element_wise(texts, b"", b"\n")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    words = to_binary_array(
        data[in_word], sizes_to_offsets(word_ends - word_starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(word_starts, text_offsets)

    # Give each text a disjoint symbol range so that repeats cannot cross text boundaries.
    symbol_offsets = np.arange(len(texts) + 1) * len(words.dictionary)
    symbols = (
        symbol_offsets[:-1].repeat(np.diff(word_offsets)) + words.indices.to_numpy()
    )
    start, period, length = _runs(
        np.append(symbols, symbol_offsets[-1]), min_length, min_turns
    )
    run_offsets = np.searchsorted(start, word_offsets)
    relative_start = start - word_offsets[:-1].repeat(np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )

    dropped_words = np.flatnonzero(
        _coverage_mask(start + period, start + length, len(symbols))
    )
    keep_mask = ~_coverage_mask(
        word_ends[start + period - 1], word_ends[start + length - 1], len(data)
    )
    collapsed_texts = [None] * len(texts)
    for row in np.flatnonzero(np.diff(run_offsets)).tolist():
        text_slice = slice(text_offsets[row], text_offsets[row + 1] - 1)
        collapsed_texts[row] = data[text_slice][keep_mask[text_slice]].tobytes()
    return pa.StructArray.from_arrays(
        [
            to_list_array(runs, run_offsets),
            np.diff(np.searchsorted(dropped_words, word_offsets)),
            pa.array(collapsed_texts, pa.binary()),
        ],
        ["runs", "n_dropped_words", "text"],
    )
