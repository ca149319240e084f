"""A robust-pruned nearest-neighbour graph over one shard's unit vectors, for use inside a task.

See Subramanya et al., "DiskANN" (2019). Searches are vectorized over a batch of queries. Adjacency
lists are stored as matrix rows, padded with -1.
"""

from __future__ import annotations

import numpy as np

from casetide.llm.batches import concat_ranges

NO_NODE = -1
_N_MEDOIDS = 16
_QUERY_BATCH_SIZE = 512
# One build pass per value: how much closer a selected neighbour must be to prune an edge.
_ALPHAS = (1.0, 1.2)
# Squared distances below this are float32 rounding noise and are treated as ties.
_TOLERANCE = 1e-5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (last axis) to each centroid."""
    return (
        (points**2).sum(-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(1)
    )


def k_means(
    points: np.ndarray, k: int, min_separation: float = 0.0, n_iter: int = 6
) -> np.ndarray:
    """Compute up to ``k`` centroids with Lloyd's algorithm, deterministic for a given point order.

    Seeds are more than ``min_separation`` apart, so a cluster narrower than that gets at most one
    seed, regardless of how many points it contains.
    """
    candidates = np.random.default_rng(0).permutation(len(points))
    seeds = []
    while len(candidates) and len(seeds) < k:
        seeds.append(candidates[0])
        distances = squared_distances(points, points[candidates[:1]])[candidates[1:], 0]
        candidates = candidates[1:][distances > min_separation**2]
    centroids = points[seeds]
    for _ in range(n_iter):
        labels = nearest_centres(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    batches = (
        squared_distances(points[idx], centroids)
        for idx in _split_query_batches(len(points))
    )
    return np.concatenate([distances.argmin(1) for distances in batches])


def pad_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_rows: int, width: int
) -> np.ndarray:
    """Return each group's first ``width`` values as a padded row. Input must be sorted by group."""
    counts = np.bincount(group_ids, minlength=n_rows)
    columns = concat_ranges(np.zeros_like(counts), counts)
    padded = np.full((n_rows, width), NO_NODE)
    in_bounds = columns < width
    padded[group_ids[in_bounds], columns[in_bounds]] = values[in_bounds]
    return padded


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build a graph with up to ``degree`` neighbours per point.

    Starting from a random graph, each pass searches for every point, prunes the visited nodes to
    get the point's new neighbours, then adds the reverse edges and prunes again.
    """
    points, n_points = points.astype(np.float32), len(points)
    medoids = _find_medoids(points)
    offsets = 1 + np.random.default_rng(0).permutation(n_points - 1)[:degree]
    graph = (np.arange(n_points)[:, None] + offsets) % n_points
    for alpha in _ALPHAS:
        pruned = []
        for nodes in _split_query_batches(n_points):
            entry_nodes = np.column_stack([nodes, np.tile(medoids, (len(nodes), 1))])
            visited = _greedy_search(points, graph, points[nodes], entry_nodes, beam)
            candidates = np.hstack([visited, graph[nodes]])
            pruned.append(robust_prune(points, nodes, candidates, degree, alpha))
        forward = np.vstack(pruned)
        bidirectional = np.hstack([forward, _reverse_graph(forward, 2 * degree)])
        graph = np.vstack(
            [
                robust_prune(points, n, bidirectional[n], degree, alpha)
                for n in _split_query_batches(n_points)
            ]
        )
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune the candidates it occludes."""
    vectors = points[candidates]
    rows = np.arange(len(nodes))

    def distances_to(targets: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * (vectors @ targets[:, :, None])[:, :, 0], _TOLERANCE)

    dists = distances_to(points[nodes])
    dists[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    selected = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        best = dists.argmin(1)
        selected[:, slot] = np.where(
            np.isfinite(dists[rows, best]), candidates[rows, best], NO_NODE
        )
        occluded = alpha * distances_to(vectors[rows, best]) < dists
        dists[occluded | (candidates == selected[:, [slot]])] = np.inf
    return selected


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-point mask of the matches found with cosine similarity >= ``threshold``.

    A greedy search from the medoids reaches the query's neighbourhood. A breadth-first search then
    follows edges in both directions while it finds points in range, so the number of matches is
    unbounded. The threshold is checked in double precision. If ``queries`` is None, the points are
    searched against each other, each with itself as an additional entry node.
    """
    is_self_search = queries is None
    queries = points if is_self_search else queries
    points_f32 = points.astype(np.float32)
    medoids = _find_medoids(points_f32)
    sources, slots = np.nonzero(graph != NO_NODE)
    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[sources, graph[sources, slots]] = adjacency[
        graph[sources, slots], sources
    ] = True
    adjacency = np.packbits(adjacency, axis=1)

    matches = np.zeros((len(queries), len(points)), bool)
    for batch in _split_query_batches(len(queries)):
        entry_nodes = np.tile(medoids, (len(batch), 1))
        entry_nodes = (
            np.column_stack([batch, entry_nodes]) if is_self_search else entry_nodes
        )
        paths = _greedy_search(
            points_f32, graph, queries[batch].astype(np.float32), entry_nodes, beam
        )
        for query_idx, path in zip(batch, paths):
            unvisited = np.ones(len(points), np.uint8)
            frontier = path[path != NO_NODE]
            while len(
                hits := frontier[points[frontier] @ queries[query_idx] >= threshold]
            ):
                matches[query_idx, hits], unvisited[frontier] = True, 0
                neighbours = np.unpackbits(
                    np.bitwise_or.reduce(adjacency[hits]), count=len(points)
                )
                frontier = np.flatnonzero(neighbours & unvisited)
    return matches


def _split_query_batches(count: int) -> list[np.ndarray]:
    return np.split(
        np.arange(count), range(_QUERY_BATCH_SIZE, count, _QUERY_BATCH_SIZE)
    )


def _find_medoids(points: np.ndarray) -> np.ndarray:
    """Return several cluster medoids; with just one, a dense cluster could trap every search."""
    return np.unique(nearest_centres(k_means(points, _N_MEDOIDS), points))


def _reverse_graph(graph: np.ndarray, width: int) -> np.ndarray:
    """Return each node's in-neighbours, ordered by the node's rank in their adjacency lists."""
    slots, sources = np.nonzero(graph.T != NO_NODE)
    targets = graph[sources, slots]
    order = np.argsort(targets, kind="stable")
    return pad_by_group(targets[order], sources[order], len(graph), width)


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the nodes each query visits in a best-first search with beam width ``beam``."""
    # The extra last column is a sentinel indexed by NO_NODE (-1).
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = entry_nodes
    path = []
    nodes = np.empty((len(queries), 0), entry_nodes.dtype)
    costs = np.empty(nodes.shape, np.float32)
    pending = np.empty(nodes.shape, bool)
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        rows = active[np.nonzero(is_new)[0]]
        new_nodes = candidates[is_new]
        seen[rows, new_nodes] = True
        new_costs = np.full(candidates.shape, np.inf, np.float32)
        new_costs[is_new] = -np.einsum(
            "ij,ij->i", points.take(new_nodes, 0), queries.take(rows, 0)
        )

        costs = np.hstack([costs, new_costs])
        best = (
            costs.argsort(1)[:, :beam]
            + costs.shape[1] * np.arange(len(active))[:, None]
        )
        pending = np.hstack([pending, is_new]).take(best)
        has_pending = pending.any(1)
        active = active[has_pending]
        pending = pending[has_pending]
        best = best[has_pending]
        nodes = np.hstack([nodes, candidates]).take(best)
        costs = costs.take(best)

        next_idx = np.arange(len(active)), pending.argmax(1)
        pending[next_idx], candidates = False, graph[nodes[next_idx]]
        path.append(np.full(len(queries), NO_NODE))
        path[-1][active] = nodes[next_idx]
    return np.column_stack(path)
