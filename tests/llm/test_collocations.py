"""Test collocation mining with tiled pair counts against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from casetide.llm import collocations, jobs, jobs_sql, pair_tiles, phrase_counts
from casetide.llm.collocations import mine_collocations
from tests.llm import corpus
from tests.llm.corpus import create_df
from tests.support import assert_same_rows, run_sql, settings

SCHEMA = "lang string, text string"


def brute_force_collocations(
    rows: list[tuple], min_count: int, max_words: int = 4
) -> list[tuple]:
    counts, n_words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            n_words[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = [
        key for key, count in counts.items() if count >= min_count and len(key[1]) > 1
    ]
    subsumed = {
        (lang, words[i:j])
        for lang, words in candidates
        for j in range(len(words) + 1)
        for i in range(j)
        if j - i < len(words)
        and 100 * counts[lang, words] >= 80 * counts[lang, words[i:j]]
    }
    results = []
    for lang, words in set(candidates) - subsumed:
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        min_split = min(
            (2_000_000 * counts[lang, words] // (a + b), k, a, b) for k, a, b in splits
        )
        results.append(
            (lang, " ".join(words), counts[lang, words], *min_split, n_words[lang])
        )
    return results


def generate_zipf_text(rng: random.Random, n_words: int) -> str:
    vocabulary = [
        "The",
        "of",
        ".",
        "new york",
        "as well as",
        ",",
        "É",
        *map(str, range(400)),
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(rng.choices(vocabulary, weights, k=n_words))


def test_pair_counts_are_exact_for_dense_and_sparse_tiles():
    left, right = np.random.default_rng(0).zipf(1.3, (2, 200_000)) % 5000
    tiling = pair_tiles.Tiling(5000)
    addresses = tiling.addresses(left, right)
    pairs_per_tile = np.bincount(addresses // pair_tiles.TILE_CELLS)
    assert (
        pairs_per_tile.max()
        > pair_tiles.DENSE_TILE_THRESHOLD
        > pairs_per_tile[pairs_per_tile > 0].min()
    )
    cells, counts = pair_tiles.count_cells(addresses)
    pair_counts = zip(zip(*tiling.pairs(cells)), counts)
    assert sorted(pair_counts) == sorted(Counter(zip(left, right)).items())


def test_counts_are_exact_across_multiple_blocks_and_routes(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "ROUTE_CELLS", 5000)
    rng = random.Random(1)
    rows = [
        (rng.choice(["en", "en", "de", None]), generate_zipf_text(rng, 150))
        for _ in range(400)
    ]
    with settings(spark, corpus.NO_BROADCAST_CONF):
        collocations_df = mine_collocations(
            create_df(spark, rows, SCHEMA), 3, 5, block_bytes=8000
        )
    expected = brute_force_collocations(rows, 3, 5)
    assert {phrase.count(" ") for _, phrase, *_ in expected} == {1, 2, 3, 4}
    assert_same_rows(collocations_df, expected)


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    rows = [
        (lang, text)
        for lang in ("en", "", None, "und")
        for text in corpus.EDGE_CASE_TEXTS
    ]
    rows += [
        ("en", "x\ty\x0cz w. x y?z\xa0w"),
        ("fr", "la " * 300_000),
        ("fr", "É é É é\x00 É é"),
    ]
    rows += [("de", "a b c d. " * 8 + "a b. a b. b c; b c; b c")] * 2
    docs_df = corpus.add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "stratum", "count", "phrase", "block"
    )
    assert_same_rows(mine_collocations(docs_df, 2), brute_force_collocations(rows, 2))


@pytest.mark.parametrize(
    "rows", [[], [("en", None), ("en", ". ."), ("en", "too rare")]]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert mine_collocations(create_df(spark, rows, SCHEMA)).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    count = 2**62 + 1
    prefix_count = 2**63 - 1
    suffix_count = 2**63 - 5
    schema = "count long, words array<string>, heads array<long>, tails array<long>"
    phrase_df = create_df(
        spark,
        [(count, ["a", "b"], [prefix_count, count], [count, suffix_count])],
        schema,
    )
    min_split = phrase_df.select(collocations._min_split_score()).first()[0]
    assert min_split.score == 2_000_000 * count // (prefix_count + suffix_count)


@pytest.mark.parametrize("limit", [3, 1500])
def test_breaks_ties_by_count_then_byte_order(spark, limit):
    rows = [("en", f"{word} {n}", n % 2, n % 3) for n in range(600) for word in "z😀ｚ"]
    collocations_df = create_df(
        spark, rows, "lang string, phrase string, count long, score long"
    )
    ranked_df = collocations.top_collocations_per_language(
        collocations_df, limit
    ).select(col("rank") - 1, "phrase")
    rows.sort(key=lambda row: (-row[3], -row[2], row[1].encode()))
    assert_same_rows(ranked_df, enumerate(row[1] for row in rows[:limit]))


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.TOP_COLLOCATIONS)
    actual_df = jobs.top_collocations(spark, sample_dir)
    assert expected.num_rows > 100 and actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
