"""Tests for byte-level BPE against tiktoken, plus reference and round-trip tests for packing."""

import random
import subprocess
import sys
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark import cloudpickle

from casetide.llm import bpe, jobs, merges, packing
from casetide.llm.batches import to_binary_array, flatten_binary_array
from casetide.llm.pre_tokens import (
    SPLIT_PATTERN,
    build_char_class_table,
    find_pre_token_offsets,
)
from tests.llm import corpus
from tests.llm.corpus import create_df, generate_text
from tests.support import assert_same_rows

CHARACTER_KINDS = build_char_class_table()
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000'slLé٣1.—😀\x00",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
edge_case_texts = strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map(
    "".join
)


@settings(database=None, deadline=None, max_examples=300)
@given(strategies.lists(strategies.none() | edge_case_texts, min_size=2, max_size=6))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, true_ids, texts):
    ids = tokenizer.encode_array(pa.array(texts, pa.string())[1:])
    assert ids.to_pylist() == [true_ids(text) for text in texts[1:]]
    assert tokenizer.decode_array(ids).to_pylist() == [
        (t or "").encode() for t in texts[1:]
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(strategies.lists(edge_case_texts))
def test_pre_tokenization_matches_split_pattern(texts):
    data, row_offsets = flatten_binary_array(pa.array(texts, pa.string()))
    split_offsets = find_pre_token_offsets(data, row_offsets, CHARACTER_KINDS)
    expected = [
        pre_token for text in texts for pre_token in regex.findall(SPLIT_PATTERN, text)
    ]
    assert to_binary_array(data, split_offsets).to_pylist() == [
        pre_token.encode() for pre_token in expected
    ]


def test_invalid_utf8_round_trips(tokenizer):
    # Synthetic, deliberately corrupted text.
    invalid_utf8 = [b"a\xff b\xc2", b"\xa0x \xe2\x80", bytes(range(256))]
    assert (
        tokenizer.decode_array(
            tokenizer.encode_array(pa.array(invalid_utf8))
        ).to_pylist()
        == invalid_utf8
    )


def test_encode_parts_preserves_row_order(tokenizer, true_ids, monkeypatch):
    monkeypatch.setattr(bpe, "PART_BYTES", 200)
    texts = [
        *(generate_text(i % 7, i) for i in range(60)),
        *[None, ""] * 5,
        generate_text("last", 500),
    ]
    parts = list(tokenizer.encode_parts(pa.array(texts)))
    assert len(parts) > 10
    assert pa.concat_arrays(parts).to_pylist() == list(map(true_ids, texts))
    assert tokenizer.encode_array(pa.array([], pa.string())).to_pylist() == []


def test_encodes_very_long_pre_tokens(tokenizer, ranks, true_ids):
    pre_tokens = [
        "a" * 20_001,
        generate_text("joined", 4000).replace(" ", ""),
        "=-" * 5000,
    ]
    assert tokenizer.encode_array(pa.array(pre_tokens)).to_pylist() == list(
        map(true_ids, pre_tokens)
    )
    assert (
        tokenizer.encode_array(pa.array(["a" * 10**6]))[0].as_py()
        == [ranks[b"aaaa"]] * 250_000
    )


@pytest.mark.parametrize("seed", range(5))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"aabc", k=rng.randint(2, 5))) for _ in range(150)
    )
    ranks = {
        token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    reference = tiktoken.Encoding(
        "odd", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pre_tokens = ["".join(rng.choices("aabc", k=size)) for size in range(1, 90)]
    encoded = bpe.Tokenizer(ranks).encode_array(pa.array(pre_tokens))
    assert encoded.to_pylist() == list(map(reference.encode_ordinary, pre_tokens))


def test_rank_queue_pops_whole_buckets_in_ascending_rank_order():
    distinct_ranks = [0, 63, 64, 4096, 262_144, 299_999]
    ranks = np.random.default_rng(0).choice([*distinct_ranks, merges.NO_RANK], 100)
    queue = merges.RankQueue(300_000)
    for indices in np.split(np.arange(100), 2):
        queue.push(ranks[indices], indices)
    for expected in distinct_ranks:
        rank, positions = queue.pop()
        assert (rank, sorted(positions)) == (
            expected,
            list(np.flatnonzero(ranks == expected)),
        )
    assert not queue


def test_column_functions_handle_edge_case_rows(spark, tokenizer, true_ids):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, generate_text("long", 600_000)),
        (3, "one"),
    ]
    docs = corpus.add_conflicting_columns(create_df(spark, rows), "trip", "token_ids")
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    assert_same_rows(
        encoded.withColumn("text", tokenizer.decode("ids").cast("string")),
        [(i, true_ids(text), text or "") for i, text in rows],
    )
    assert jobs.tokenize_documents(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_digest_job_matches_reference(spark, sample_dir, true_ids):
    def build_expected_row(doc: dict) -> tuple:
        ids = true_ids(doc["text"])
        texts = " ".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_same_rows(
        jobs.token_digests(spark, sample_dir), map(build_expected_row, docs)
    )


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.integers(1, 16)), strategies.integers(16, 33))
def test_best_fit_decreasing_matches_linear_scan(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


def assert_lossless_packing(sequences, docs, length, true_ids, eos_id):
    expected = Counter()
    for doc_id, text in docs:
        ids = (*true_ids(text), eos_id)
        expected.update(
            (doc_id, i, ids[i : i + length]) for i in range(0, len(ids), length)
        )
    segments = packing.unpack_segments(sequences).collect()
    assert (
        Counter((s.doc_id, s.doc_offset, tuple(s.token_ids)) for s in segments)
        == expected
    )

    (batch,) = sequences.toArrow().combine_chunks().to_batches()
    assert len(set(batch["sequence_id"].to_pylist())) == len(batch)
    matrices = (
        packing.sequences_to_matrix(batch).tolist(),
        packing.sequences_to_matrix(batch, "position_ids").tolist(),
    )
    for ids, positions, cu_seqlens in zip(*matrices, batch["cu_seqlens"].to_pylist()):
        n_padding = length - cu_seqlens[-1]
        assert ids[cu_seqlens[-1] :] == [eos_id] * n_padding
        assert (
            positions
            == [i for a, b in pairwise(cu_seqlens) for i in range(b - a)]
            + [0] * n_padding
        )


@pytest.mark.parametrize("length", [1, 64, 70_000])
def test_packing_handles_edge_case_rows(spark, tokenizer, true_ids, length):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(i, i) for i in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (99, generate_text("long", length // 2)),
    ]
    docs = corpus.add_conflicting_columns(
        create_df(spark, rows), "input_ids", "sequence_id"
    )
    sequences = packing.pack_documents(
        docs, tokenizer, length, pool_tokens=1000, group_rows=20
    )
    repartitioned_result = packing.pack_documents(
        docs.repartition(5), tokenizer, length, 1000, 20
    )
    assert_same_rows(repartitioned_result, sequences)
    assert_lossless_packing(sequences, rows, length, true_ids, tokenizer.n_ids)
    assert packing.pack_documents(docs.limit(0), tokenizer, length).collect() == []


def test_packing_job_writes_sequences_with_low_padding(
    spark, sample_dir, output_dir, ranks, true_ids
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    sequences = jobs.packed_sequences(spark, sample_dir, output_dir)
    rows = zip(docs["doc_id"], docs["text"])
    assert_lossless_packing(sequences, rows, 2048, true_ids, len(ranks))
    written = pq.read_table(output_dir).to_pydict()
    assert sum(written["n_padding"]) < 0.01 * sum(written["n_tokens"])


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    # Build a vocabulary where a probe merges with the preceding byte unless a split separates them.
    probes = [b"a", b"1", b"'", b"\t"]
    tokens = [bytes([byte]) + probe for probe in [b"", *probes] for byte in range(256)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if code >> 11 != 0xD800 >> 11
    ]
    texts = [
        "".join(f"{c}a {c}1 {c}'s {c}\t\t!" for c in chars[i : i + 2048])
        for i in range(0, len(chars), 2048)
    ]
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        split_offsets = find_pre_token_offsets(
            data, np.array([0, len(data)]), CHARACTER_KINDS
        )
        token_ends = np.cumsum(1 + (np.array(reference.encode_ordinary(text)) > 255))
        non_ascii_ends = np.flatnonzero((data[:-1] > 127) & (data[1:] < 128)) + 1
        assert np.isin(split_offsets[1:], token_ends).all()
        assert (
            np.isin(non_ascii_ends, split_offsets)
            == np.isin(non_ascii_ends, token_ends)
        ).all()


def test_tokenizer_unpickles_without_package_installed(tokenizer):
    script = "import pickle, sys; sys.modules['casetide'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tokenizer), check=True
    )
