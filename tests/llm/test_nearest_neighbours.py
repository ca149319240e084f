"""Test k-NN graph construction and search against brute-force inner product search."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from casetide.llm import jobs, storage
from casetide.llm.nearest_neighbours import NeighbourIndex, SearchSettings
from casetide.llm.neighbour_graph import NNDescentSettings, unpack_vectors
from tests.llm import corpus
from tests.llm.corpus import create_df
from tests.support import assert_same_rows, settings

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: dict, queries: dict, k: int) -> list[tuple]:
    ids = np.array(list(rows))
    vectors = np.array(list(rows.values()), float)
    neighbours = []
    for query_id, query in queries.items():
        scores = (vectors * query).sum(1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return neighbours


def validate_and_compute_recall(result_df, rows: dict, queries: dict, k: int) -> float:
    """Assert that the result is complete, ordered and exactly scored, then return recall@k."""
    actual = sorted(result_df.collect())
    expected = brute_force_knn(rows, queries, k)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [np.dot(queries[row.query_id], rows[row.vec_id]) for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)
    pairs = {(row.query_id, row.vec_id) for row in actual}
    assert len(pairs) == len(actual)
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


@pytest.fixture(scope="module")
def rows() -> dict:
    """Generate vectors with varying norms, plus clusters of near and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.7, 1.3, (3000, 1))
    clusters = [
        base_vectors[0] + rng.normal(size=(700, 16)) / 100,
        np.tile(base_vectors[1], (1500, 1)),
    ]
    return dict(
        enumerate(rng.permutation(np.vstack([base_vectors, *clusters])).tolist())
    )


@pytest.fixture(scope="module")
def index(spark, rows) -> NeighbourIndex:
    with settings(spark, corpus.NO_BROADCAST_CONF):
        embeddings_df = create_df(spark, rows.items(), SCHEMA)
        return NeighbourIndex.build(
            embeddings_df, NNDescentSettings(degree=16), task_items=150_000
        )


def test_nn_descent_builds_high_recall_graph(index):
    nodes = index.nodes.rows.toArrow().sort_by("node")
    assert nodes["node"].to_pylist() == list(range(3700))
    vectors = unpack_vectors(nodes["vector"], np.float64)
    true_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, :8]
    recalls = [
        np.isin(true_neighbours[node], neighbours).mean()
        for node, neighbours in index.graph.collect()
    ]
    assert len(recalls) == 3700 and np.mean(recalls) > 0.9
    assert max(len(neighbours) for _, neighbours in index.graph.collect()) <= 2 * 16 + 3


def test_search_has_high_recall_for_indexed_and_unseen_queries(spark, rows, index):
    unseen_vectors = np.random.default_rng(1).normal(size=(60, 16)).tolist()
    queries = {i: rows[i] for i in range(0, len(rows), 50)} | dict(
        enumerate(unseen_vectors, 10_000)
    )
    search_settings = SearchSettings(beam=48, min_recall=0.0)
    result_df = index.search(
        create_df(spark, queries.items(), SCHEMA), 10, search_settings
    )
    recall = validate_and_compute_recall(result_df, rows, queries, 10)
    assert recall > 0.93 and result_df.first().audited_recall == pytest.approx(recall)


def test_search_widens_when_audited_recall_is_below_minimum(spark):
    rows = dict(enumerate(np.random.default_rng(2).normal(size=(400, 32)).tolist()))
    queries = {i: rows[i] for i in range(0, 400, 20)}
    index = NeighbourIndex.build(
        create_df(spark, rows.items(), SCHEMA), NNDescentSettings(8, max_rounds=1)
    )

    def measure_recall(min_recall: float) -> float:
        search_settings = SearchSettings(beam=12, entries=1, min_recall=min_recall)
        result_df = index.search(
            create_df(spark, queries.items(), SCHEMA), 10, search_settings
        )
        return validate_and_compute_recall(result_df, rows, queries, 10)

    assert measure_recall(0.0) < 0.9 <= measure_recall(0.9)


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    valid_vectors = {
        1: [1, 0, 0],
        2: [0, 1, 0],
        3: [1, 0, 0],
        4: [-2, 5, 0],
        5: [0, 0, 3],
        -6: [7, 0, 0],
    }
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    rows = [
        (i, np.trim_zeros(np.array(v, float), "b").tolist())
        for i, v in valid_vectors.items()
    ]
    rows += [
        (1, [1.0]),
        (1, None),
        (2, [-1.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = corpus.add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "node", "vector", "rank", "score"
    )
    result_df = NeighbourIndex.build(embeddings_df).search(embeddings_df, 20)
    assert_same_rows(
        result_df,
        [(*row, 1.0) for row in brute_force_knn(valid_vectors, valid_vectors, 20)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_index_has_no_other_vectors(spark, rows):
    index = NeighbourIndex.build(create_df(spark, rows, SCHEMA))
    assert index.search(create_df(spark, [(0, [1.0])], SCHEMA), 3).collect() == []
    assert index.search(create_df(spark, [], SCHEMA), 3).collect() == []


def test_job_has_high_recall_against_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    queries = {vec_id: vector for vec_id, vector in rows.items() if vec_id % 20 == 0}
    assert (
        validate_and_compute_recall(
            jobs.nearest_embeddings(spark, sample_dir), rows, queries, 20
        )
        > 0.95
    )


def test_query_plans_do_not_explode_links_or_members(spark, monkeypatch):
    rows = dict(enumerate(np.random.default_rng(3).normal(size=(300, 8)).tolist()))
    queries = {0: rows[0], 20: rows[20]}
    plans = []
    original_stored = storage.stored

    def record_plan_and_store(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_stored(df, *args)

    monkeypatch.setattr(storage, "stored", record_plan_and_store)
    index = NeighbourIndex.build(
        create_df(spark, rows.items(), SCHEMA), NNDescentSettings(max_rounds=1)
    )
    result_df = index.search(
        create_df(spark, queries.items(), SCHEMA), 10, SearchSettings(300, 300)
    )
    assert validate_and_compute_recall(result_df, rows, queries, 10) == 1
    assert plans and not re.search(r"explode\((links|members)#", "".join(plans))
