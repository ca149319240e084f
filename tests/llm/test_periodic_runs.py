"""Tests for LCP-interval tree run detection against a brute-force search over all periods."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide.llm import jobs, periodic_runs, suffixes
from casetide.llm.periodic_runs import collapse_runs
from tests.llm import corpus
from tests.llm.corpus import create_df, split_words
from tests.support import assert_same_rows


def brute_force_runs(
    words: list, min_length: int = 6, min_turns: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each periodic run."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_turns + 1):
        is_match = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(is_match, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts + period
        is_run = lengths >= max(min_length, min_turns * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def collapse_expected_runs(words: list, runs: list[tuple]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def brute_force_summary(doc_id: int, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    texts = "".join(f"{a},{n},{q}\n" for a, n, q in runs), " ".join(
        collapse_expected_runs(words, runs)
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *digests,
    )


def assert_collapse_matches_brute_force(
    texts: list[str], min_length: int = 6, min_turns: int = 4
) -> None:
    result = periodic_runs._collapse_texts(
        pa.array(texts, pa.string()), min_length, min_turns
    )
    for text, row in zip(texts, result.to_pylist(), strict=True):
        words = split_words(text)
        runs = brute_force_runs(words, min_length, min_turns)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        remaining = split_words(row["text"].decode()) if runs else words
        assert remaining == collapse_expected_runs(words, runs)
        assert row["n_dropped_words"] == len(words) - len(remaining)


periodic_texts = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda inner: st.builds(
        lambda parts, repeats: "".join(parts) * repeats,
        st.lists(inner, max_size=3),
        st.integers(1, 6),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(periodic_texts, min_size=1, max_size=3),
    st.integers(1, 9),
    st.integers(2, 5),
)
def test_finds_all_nested_and_overlapping_runs(texts, min_length, min_turns):
    assert_collapse_matches_brute_force(
        [" ".join(text[:600]) for text in texts], min_length, min_turns
    )


def test_highly_repetitive_texts_match_brute_force():
    fibonacci, previous = "ab", "a"
    while len(fibonacci) < 2000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(4096)]
    random_binary = random.Random(0).choices("ab", k=3000)
    distinct_left_contexts = [
        word for n in range(300) for word in [f"x{n}", *"a" * (5 + n % 4)]
    ]
    texts = [
        " ".join(words)
        for words in (fibonacci, thue_morse, random_binary, distinct_left_contexts)
    ]
    assert_collapse_matches_brute_force(texts)
    assert_collapse_matches_brute_force(texts, 2, 2)


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = suffixes.build_suffix_and_lcp_arrays(np.array(symbols), 1)
    repeated_positions = (
        i for i, symbol in enumerate(symbols) if symbols.count(symbol) > 1
    )
    assert suffix_array.tolist() == sorted(
        repeated_positions, key=lambda i: symbols[i:]
    )
    for prev_start, start, length in zip(suffix_array, suffix_array[1:], lcp[1:]):
        is_match, group = next(
            groupby(a == b for a, b in zip(symbols[prev_start:], symbols[start:]))
        )
        assert length == is_match * len(list(group))


def test_preserves_whitespace_outside_dropped_words(spark):
    text = " Intro:\n\nha ho\tha ho ha ho\nha ho ha\n\nThe  End "
    row = collapse_runs(create_df(spark, [(1, text)])).first()
    assert row.text == " Intro:\n\nha ho\n\nThe  End "
    assert (row.runs, row.longest_run, row.n_dropped_words) == (
        [(1, 9, 2)],
        (1, 9, 2),
        7,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a A a A a A a",
        "b " * 6 + "é😀 " * 6,
        "x\xa0x x x x x",
        "z " * 6,
    ]
    rows = [*enumerate(texts), (9, "z " * 6), (None, "y\n" * 7)]
    docs = corpus.add_conflicting_columns(
        create_df(spark, rows), "runs", "found", "start"
    )
    collapsed = collapse_runs(docs)
    assert {"found", "start", "odd.name"} <= set(collapsed.columns)
    assert_same_rows(
        collapsed.filter("doc_id < 6")[["doc_id", "text"]], enumerate(texts[:6])
    )
    expected = [brute_force_summary(doc_id, split_words(text)) for doc_id, text in rows]
    assert_same_rows(periodic_runs.summarize_runs(collapsed), expected)
    assert "Exchange" not in corpus.get_executed_plan(collapsed)
    assert collapse_runs(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(docs, min_turns=1)


def test_collapses_runs_in_very_long_texts(spark):
    repeat_unit = corpus.generate_text(0, 30_000)
    rows = [
        (1, "go " * 200_000),
        (2, f"first {repeat_unit} {repeat_unit} {repeat_unit} {repeat_unit} last"),
    ]
    collapsed = collapse_runs(create_df(spark, rows)).select("doc_id", "text", "runs")
    expected = [
        (1, "go ", [(0, 200_000, 1)]),
        (2, f"first {repeat_unit} last", [(1, 120_000, 30_000)]),
    ]
    assert_same_rows(collapsed, expected)


def test_job_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        brute_force_summary(row["doc_id"], split_words(row["text"])) for row in docs
    ]
    assert_same_rows(
        periodic_runs.summarize_runs(jobs.texts_without_loops(spark, sample_dir)),
        expected,
    )
