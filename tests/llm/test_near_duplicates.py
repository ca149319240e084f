"""Test MinHash clustering and connected components against brute-force pairwise comparison."""

import os
import random

import pytest

from casetide.llm import jobs, jobs_sql, similarity
from casetide.llm.components import connected_components
from casetide.llm.minhash import MinHash, tune_bands
from casetide.llm.near_duplicates import drop_near_duplicates, cluster_documents
from casetide.llm.storage import scratch, stored
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, create_df, generate_text
from tests.support import assert_same_rows, run_sql, settings


def brute_force_duplicate_groups(
    docs: list[tuple], width: int, min_jaccard_pct: int
) -> list[tuple]:
    shingles = {doc_id: corpus.get_shingles(text, width) for doc_id, text in docs}
    component_ids = corpus.find_connected_components(
        shingles, corpus.find_similar_pairs(shingles, min_jaccard_pct)
    )
    return [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.NEAR_DUPLICATE_DOCUMENTS)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.near_duplicate_documents(spark, sample_dir), expected)


def test_finds_all_near_threshold_duplicates_in_large_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 12_000)
    base_text = generate_text("base", 150)
    variants = [replace_random_words(base_text, i, 2 + i % 4) for i in range(120)]
    edited_variants = [
        replace_random_words(text, f"twin{i}", 1 + i % 4)
        for i, text in enumerate(variants[:60])
    ]
    texts = [
        *variants,
        *edited_variants,
        *[variants[7]] * 90,
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
    ]
    random.Random(1).shuffle(texts)
    docs = list(enumerate(texts, start=-5))
    expected = brute_force_duplicate_groups(docs, 5, 80)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 150
    with settings(spark, corpus.NO_BROADCAST_CONF):
        assert_same_rows(cluster_documents(create_df(spark, docs)), expected)


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    long_text = generate_text("long", 200_000)
    texts = {
        1: " ".join(words[:102]),
        2: " ".join(words[:87]),
        3: " ".join(words[200:302]),
        4: " ".join(words[200:286]),
        5: "Two WORDS",
        6: "two\twords\n",
        7: "Ä b c",
        8: "ä b c",
        9: long_text,
        10: generate_text("other start", 5000) + " " + long_text,
        **{
            100 - i: " ".join(f"c{k}" for k in range(5 * i, 5 * i + 100))
            for i in range(30)
        },
    }
    result = cluster_documents(
        create_df(spark, texts.items()), MinHash(3, 0.85)
    ).collect()
    transitive_cluster = dict.fromkeys(range(71, 101), 71)
    assert {row.doc_id: row.component_id for row in result} == (
        {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 9}
        | transitive_cluster
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 80) for seed in "abc")
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, replace_random_words(b, 0, 1)),
        (None, a),
        (None, a),
        (4, None),
    ]
    rows += [(5, None), (6, c)]
    docs_df = corpus.add_conflicting_columns(
        create_df(spark, rows), "kept", "text_key", "count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, a), (2, b), (None, a), (None, a), (4, None), (5, None), (6, c)]
    assert_same_rows(deduplicated_df, [(*row, *["mine"] * 4) for row in expected])


def test_empty_input_produces_no_clusters(spark):
    assert cluster_documents(create_df(spark, [])).collect() == []


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000), 150)
    edges = [*zip(path, path[1:]), *((5000, i) for i in range(2000, 2300))]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)]
    component_ids = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_df(
        spark, [*edges, *edges[:9], (7000, 7000), (None, 7001)], "a long, b long"
    )
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_same_rows(connected_components(edges_df, stored), expected)


def test_tune_bands_meets_target_recall():
    n_bands, rows_per_band = tune_bands(0.8, 0.999, 96)
    assert (n_bands, rows_per_band) == (18, 5)
    assert (
        (1 - 0.8**rows_per_band) ** n_bands
        <= 0.001
        < (1 - 0.8**rows_per_band) ** (n_bands - 1)
    )
    with pytest.raises(ValueError, match="cannot give recall"):
        tune_bands(0.1, 0.999, 8)


def test_scratch_tables_are_deleted_on_failure_and_stored_tables_persist(spark):
    with pytest.raises(InterruptedError), scratch(spark) as store:
        temp_df = store(spark.range(3))
        persisted_df = stored(temp_df)
        raise InterruptedError
    assert not any(
        os.path.exists(path.removeprefix("file://")) for path in temp_df.inputFiles()
    )
    assert persisted_df.count() == 3
