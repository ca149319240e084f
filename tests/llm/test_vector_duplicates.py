"""Graph-based embedding clustering, checked against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from casetide.llm import jobs, vector_duplicates, vector_graph
from casetide.llm.vector_crossings import links_across_shards
from casetide.llm.vector_duplicates import GraphSettings, cluster_vectors
from tests.llm import corpus
from tests.llm.corpus import create_df
from tests.support import assert_same_rows, settings

SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Generate one random vector per input vector with exactly the given cosine similarity."""
    unit_vectors = vector_graph.normalize_rows(vectors)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = vector_graph.normalize_rows(
        orthogonal - (orthogonal * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = corpus.find_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_large_near_duplicate_cluster_is_split_with_exact_link_counts(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 32))
    cluster = generate_vectors_at_cosine(np.tile(base_vectors[0], (500, 1)), 0.99, rng)
    scaled_copies = base_vectors[1] * np.arange(1, 61)[:, None]
    chain = [base_vectors[2:3]]
    for _ in range(12):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.97, rng))
    below_threshold = generate_vectors_at_cosine(base_vectors[100:200], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:40],
                scaled_copies,
                *chain,
                below_threshold,
            ]
        )
    )
    with settings(spark, corpus.NO_BROADCAST_CONF):
        embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
        result = cluster_vectors(
            embeddings, settings=GraphSettings(shard_size=128, overlap=4)
        )
    assert_same_rows(
        result, [(*row, 1.0) for row in brute_force_duplicate_groups(vectors)]
    )


def test_link_counts_are_exact_for_overlapping_clusters_with_border_points(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(300, 24))
    centroids = [
        base_vectors[:1],
        generate_vectors_at_cosine(base_vectors[:1], 0.955, rng),
        base_vectors[1:2],
    ]
    clusters = [
        generate_vectors_at_cosine(np.tile(c, (n, 1)), 0.996, rng)
        for c, n in zip(centroids, (400, 60, 200))
    ]
    border_points = [
        generate_vectors_at_cosine(np.tile(base_vectors[1], (15, 1)), cosine, rng)
        for cosine in (0.9874, 0.97)
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, *clusters, *border_points, clusters[0][:30]])
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_vectors(
        embeddings, settings=GraphSettings(shard_size=128, overlap=4)
    )
    assert_same_rows(
        result.drop("audited_recall"), brute_force_duplicate_groups(vectors)
    )


def test_links_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    input_row_counts = []
    original_per_group = vector_duplicates._per_group

    def spy_per_group(df, *args):
        input_row_counts.append(df.count())
        return original_per_group(df, *args)

    monkeypatch.setattr(vector_duplicates, "_per_group", spy_per_group)
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(21, 16))
    vectors = np.vstack(
        [
            generate_vectors_at_cosine(np.tile(base_vectors[0], (6000, 1)), 0.995, rng),
            base_vectors[1:],
        ]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_vectors(
        embeddings, settings=GraphSettings(shard_size=64, overlap=2)
    )
    assert_same_rows(
        result.select("vec_id", "n_links", "component_id"),
        [(i, 5999, 0) if i < 6000 else (i, 0, i) for i in range(len(vectors))],
    )
    # Comparing every pair of the cluster's chunks would send each vector to about 100 tasks.
    assert sum(input_row_counts) < 3 * len(vectors)


def test_recall_audit_widens_search_when_borderline_links_are_missed(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_duplicates, "CODEBOOK_SIZE", 6)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors, 0.9501, rng)]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    with pytest.raises(RuntimeError, match="finds only"):
        cluster_vectors(
            embeddings, settings=GraphSettings(shard_size=300, overlap=1, attempts=1)
        )
    rows = cluster_vectors(
        embeddings, settings=GraphSettings(shard_size=300, overlap=2)
    ).collect()
    assert all(
        r.component_id == (r.vec_id % 1500 if r.n_links else r.vec_id) for r in rows
    )
    recall = np.mean([row.n_links for row in rows])
    assert recall > 0.94 and rows[0].audited_recall == pytest.approx(recall, abs=0.03)


def test_finds_cross_shard_pairs_through_shared_neighbours(spark, monkeypatch):
    cross_shard_links = []

    def spy_links_across_shards(*args):
        links = links_across_shards(*args)
        cross_shard_links.extend(links.collect())
        return links

    monkeypatch.setattr(
        vector_duplicates, "links_across_shards", spy_links_across_shards
    )
    rng = np.random.default_rng(7)
    base_vectors = rng.normal(size=(2000, 16))
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors, 0.9501, rng)]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_vectors(
        embeddings, settings=GraphSettings(shard_size=100, overlap=2)
    )
    expected_counts = np.array(
        [n_links for _, n_links, *_ in brute_force_duplicate_groups(vectors)]
    )
    missed_counts = expected_counts - [
        row.n_links for row in result.orderBy("vec_id").collect()
    ]
    assert missed_counts.min() == 0
    missed_within_shards = missed_counts.sum() + len(cross_shard_links)
    assert (
        missed_within_shards > 50 and len(cross_shard_links) > missed_within_shards / 3
    )


def test_cross_shard_links_are_deduplicated_and_exclude_same_shard_or_core(spark):
    nodes = create_df(
        spark,
        [
            (1, [1.0, 0.0], 1, [0, 1], [90, 91], 1),
            (2, [1.0, 0.1], 3, [2, 3], [90, 91], 2),
            (3, [1.0, 0.1], 1, [1, 2], [90], 3),
            (4, [0.0, 1.0], 1, [4, 5], [90, 92], 4),
            (5, [0.0, 1.0], 1, [6, 7], [92], 4),
            (6, [1.0, 0.0, 0.0], 1, [8, 9], [93], 6),
            (7, [1.0, 0.0], 1, [8, 9], [], 7),
        ],
        "node long, vector array<double>, n_copies long, shards array<long>, "
        "nearest array<long>, core long",
    )
    assert_same_rows(links_across_shards(nodes, 0.95), [(1, 3, 2), (2, 1, 1)])


def test_large_cluster_does_not_mask_missed_pairs_in_recall_audit(spark, monkeypatch):
    original_search = vector_duplicates._search

    def search_with_min_overlap(members, graph, threshold, search_settings):
        return original_search(members, graph, threshold, search_settings).filter(
            f"{search_settings.overlap} > 3"
        )

    monkeypatch.setattr(vector_duplicates, "_search", search_with_min_overlap)
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(11, 32))
    cluster = generate_vectors_at_cosine(np.tile(base_vectors[0], (900, 1)), 0.999, rng)
    vectors = np.vstack(
        [
            cluster,
            base_vectors[1:],
            generate_vectors_at_cosine(base_vectors[1:], 0.96, rng),
        ]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_vectors(
        embeddings, settings=GraphSettings(shard_size=128, audit_sample=64)
    )
    assert_same_rows(
        result, [(*row, 1.0) for row in brute_force_duplicate_groups(vectors)]
    )


def test_recall_audit_scans_all_vectors_when_sample_has_few_links(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(300, 32))
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors[:1], 0.96, rng)]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_vectors(
        embeddings, settings=GraphSettings(audit_sample=4, audit_block=128)
    )
    assert_same_rows(
        result, [(*row, 1.0) for row in brute_force_duplicate_groups(vectors)]
    )


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
    ]
    rows += [
        (4, [-1.0, -1.0]),
        (5, [1.0, 1.0, 0.0]),
        (6, [1.0, 1.0, 0.1]),
        (None, [1.0, 1.0]),
    ]
    embeddings = create_df(
        spark, [*rows, (7, [2.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    result = cluster_vectors(
        corpus.add_conflicting_columns(embeddings, "node", "vector", "kept")
    )
    assert_same_rows(
        result.drop("audited_recall"),
        [
            (1, 2, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ]
        + [(i, 0, i, True) for i in [4, 7, None, *range(10, 22)]],
    )
    assert cluster_vectors(create_df(spark, [], SCHEMA)).collect() == []


def test_pruning_keeps_near_neighbours_in_different_directions():
    angles = np.radians([0, 10, 20, -30, -35])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 3, 2, 1, 1, 0, vector_graph.NO_NODE]])
    neighbours = vector_graph.robust_prune(
        points, np.array([0]), candidates, degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, vector_graph.NO_NODE]]


def test_near_duplicate_vectors_job_matches_brute_force(spark, sample_dir, tmp_path):
    sample_vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    vectors = np.vstack(
        [
            sample_vectors,
            generate_vectors_at_cosine(
                sample_vectors[:40], 0.96, np.random.default_rng(6)
            ),
        ]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = jobs.near_duplicate_vectors(spark, str(tmp_path)).drop("audited_recall")
    assert_same_rows(result, brute_force_duplicate_groups(vectors))
