"""Build an approximate k-nearest-neighbour graph by inner product, using NN-descent.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures" (2011). The graph is initialised randomly, and each round refines it with three joins:

1. Build each node's neighbourhood: the node, its neighbours, and a bounded sample of its reverse
   neighbours. Any two members of a neighbourhood are neighbours of neighbours.
2. Each block of neighbourhoods fetches its members' vectors, deduplicated and batched into one
   response per node shard. For every member, it proposes the best candidates in the neighbourhood
   that would improve that member's neighbour list.
3. Each node keeps the best of its current neighbours and its candidates.

Neighbourhoods have a fixed size and blocks hold a fixed number of them, so hub nodes and dense
clusters cannot cause task skew.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import FloatType

from casetide.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    grouped,
    items,
    map_cogroups,
    map_slices,
    to_padded_matrix,
    lookup_indices,
    concat_ranges,
    sliced_udf,
)
from casetide.llm.columns import top_per_group
from casetide.llm.storage import Store, stored
from casetide.operators.frames import with_columns_evaluated_once

log = logging.getLogger(__name__)

_NEIGHBOURHOOD_BATCH_SIZE = 128
_CANDIDATES_SCHEMA = (
    "block int, nodes array<long>, neighbours array<long>, scores array<double>"
)
_REQUESTS_SCHEMA = "shard int, block int, nodes array<long>"
_RESPONSES_SCHEMA = "block int, nodes array<long>, worst array<double>, vectors binary"
_NEIGHBOURHOODS_SCHEMA = "node long, members array<long>, is_new array<boolean>"
_NEIGHBOUR_LISTS_SCHEMA = (
    "node long, neighbours array<long>, scores array<double>, is_new array<boolean>"
)


@dataclass(frozen=True)
class NNDescentSettings:
    """Tuning parameters for graph construction.

    Each node keeps ``degree`` neighbours and receives up to ``offers`` candidates from each
    neighbourhood it belongs to. Iteration stops once a round updates less than ``settled_share``
    of the edges, or after ``max_rounds``.
    """

    degree: int = 32
    offers: int = 3
    settled_share: float = 0.1
    max_rounds: int = 20
    seed: int = 0


@dataclass(frozen=True)
class VectorNodes:
    """Distinct vectors, stored in ``rows`` as a 0-based ``node`` id and its ``vector``.

    Vectors are shuffled in every round, so each is packed into bytes as ``n_dims`` elements of
    type ``dtype``. Each task receives at most about ``task_items`` such elements.
    """

    rows: DataFrame
    count: int
    n_dims: int
    dtype: type
    task_items: int

    @classmethod
    def pack(cls, indexed_vectors: DataFrame, task_items: int) -> VectorNodes:
        """Losslessly pack the vectors of a materialised DataFrame, zero-padding short ones."""
        count, n_dims = indexed_vectors.agg(F.count("*"), F.max(size("vector"))).first()
        is_float32 = (
            indexed_vectors.schema["vector"].dataType.elementType == FloatType()
        )
        dtype = np.float32 if is_float32 else np.float64

        def pack_vectors(vectors: pa.Array) -> pa.Array:
            matrix = to_padded_matrix(vectors, 0).astype(dtype)
            data = np.pad(matrix, [(0, 0), (0, n_dims - matrix.shape[1])]).view(
                np.uint8
            )
            return to_binary_array(
                data.ravel(), np.arange(len(data) + 1) * data.shape[1]
            )

        rows = stored(
            indexed_vectors.withColumn(
                "vector", sliced_udf(pack_vectors, "binary")("vector")
            )
        )
        return cls(rows, count, n_dims or 0, dtype, task_items)

    def n_blocks(self, n_rows: int, vectors_per_row: int) -> int:
        """Return the block count for ``n_rows`` rows that each fetch ``vectors_per_row`` vectors."""
        return self.n_tasks(n_rows * vectors_per_row * self.n_dims)

    def n_tasks(self, n_items: int) -> int:
        """Return the number of tasks over which to distribute ``n_items`` vector elements."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, math.ceil(n_items / self.task_items))

    def drawn_by(self, *seeds: Column) -> Column:
        """Return a deterministic pseudorandom node id by hashing ``seeds``."""
        return pmod(xxhash64(*seeds), lit(max(self.count, 1)))


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack one or more packed vectors into the rows of a matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return flatten_binary_array(vectors)[0].view(dtype).reshape(len(vectors), -1)


def assign_block(key_col: str, n_blocks: int) -> Column:
    """Return each row's block id, computed as ``key_col`` modulo ``n_blocks``."""
    return pmod(key_col, lit(n_blocks)).cast("int").alias("block")


def fetch_nodes_by_block(
    df: DataFrame, nodes_col: str, lookup_df: DataFrame
) -> DataFrame:
    """Return, per ``block``, the ``lookup_df`` rows whose ``node`` is in any ``nodes_col`` array."""
    requests = df.select("block", explode(nodes_col).alias("node")).distinct()
    return requests.join(lookup_df, "node")


def build_graph(
    nodes: VectorNodes, descent: NNDescentSettings, store: Store
) -> DataFrame:
    """Return each ``node`` with ``links`` to itself, its neighbours and top reverse neighbours.

    Each node also links to the next node id, which keeps the graph connected, and to a random
    node, which lets a search escape a cluster of near-duplicates.
    """
    graph = _init_random_graph(nodes, descent)
    for round_no in range(descent.max_rounds):
        graph = store(_run_descent_round(graph, nodes, descent, round_no, store))
        n_new = F.sum(size(array_remove("is_new", False)))
        update_rate = (
            graph.agg(try_divide(n_new, F.sum(size("is_new")))).first()[0] or 0.0
        )
        log.info(
            "round %d renewed %.1f%% of the edges", round_no + 1, 100 * update_rate
        )
        if update_rate < descent.settled_share:
            break
    neighbourhoods = _build_neighbourhoods(
        graph, descent.degree, nodes.n_blocks(nodes.count, 2 * descent.degree + 1)
    )
    base_links = array(
        "node", (col("node") + 1) % max(nodes.count, 1), nodes.drawn_by(col("node"))
    )
    links = array_union(base_links, coalesce("members", array())).alias("links")
    return nodes.rows.join(neighbourhoods, "node", "left").select("node", links)


def _init_random_graph(nodes: VectorNodes, descent: NNDescentSettings) -> DataFrame:
    slots = sequence(lit(1), lit(descent.degree))
    seeds = lit(descent.seed), col("node")
    random_nodes = transform(slots, lambda slot: nodes.drawn_by(*seeds, slot))
    neighbours = array_except(random_nodes, array("node"))
    return with_columns_evaluated_once(
        nodes.rows.select("node"), neighbours=neighbours
    ).select(
        "*",
        array_repeat(lit(-math.inf), size("neighbours")).alias("scores"),
        array_repeat(lit(True), size("neighbours")).alias("is_new"),
    )


def _build_neighbourhoods(graph: DataFrame, n_listers: int, n_blocks: int) -> DataFrame:
    """Return each ``node``'s ``members``: itself, its neighbours and its top reverse neighbours.

    Each node keeps its ``n_listers`` highest-scoring reverse neighbours. Reverse edges are shuffled
    as arrays per block, and each batch applies that limit before the shuffle, so it never sends a
    hub node more edges than the hub can keep.
    """
    reverse_fn = partial(_reverse_edges, n_listers=n_listers, n_blocks=n_blocks)
    reverse_edges = map_slices(
        graph, "neighbours", reverse_fn, f"{_CANDIDATES_SCHEMA}, is_new array<boolean>"
    )
    neighbour_lists = graph.drop("scores").withColumn(
        "block", assign_block("node", n_blocks)
    )
    combine_fn = partial(_add_reverse_neighbours, n_listers=n_listers)
    return map_cogroups(
        neighbour_lists,
        reverse_edges,
        "block",
        combine_fn,
        _NEIGHBOURHOODS_SCHEMA,
        n_blocks,
    )


def _edge_sources(lists: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the source node of each edge in the flattened neighbour lists."""
    return (
        lists["node"]
        .to_numpy()
        .repeat(pc.list_value_length(lists["neighbours"]).to_numpy())
    )


def _reverse_edges(lists: pa.RecordBatch, n_listers: int, n_blocks: int) -> dict:
    sources = _edge_sources(lists)
    targets, scores = (
        items(lists[name]).to_numpy() for name in ("neighbours", "scores")
    )
    top_indices = _top_k_edge_indices(targets, sources, scores, n_listers)
    edges = dict(
        nodes=targets, neighbours=sources, scores=scores, is_new=items(lists["is_new"])
    )
    edges = {name: values.take(top_indices) for name, values in edges.items()}
    blocks, edges = grouped((edges["nodes"] % n_blocks).astype(np.int32), edges)
    return {"block": blocks, **edges}


def _add_reverse_neighbours(
    lists: pa.Table, listers: pa.Table, n_listers: int
) -> Iterator[dict]:
    reverse_edges = [
        items(listers[name]).to_numpy() for name in ("nodes", "neighbours", "scores")
    ]
    top_indices = _top_k_edge_indices(*reverse_edges, n_listers)
    nodes = lists["node"].to_numpy()
    is_new_parts = (
        np.zeros(len(nodes), bool),
        items(lists["is_new"]),
        items(listers["is_new"]).take(top_indices),
    )
    member_columns = {
        "members": np.concatenate(
            [nodes, items(lists["neighbours"]), reverse_edges[1][top_indices]]
        ),
        "is_new": np.concatenate(is_new_parts),
    }
    nodes, neighbourhoods = grouped(
        np.concatenate([nodes, _edge_sources(lists), reverse_edges[0][top_indices]]),
        member_columns,
    )
    yield {"node": nodes, **neighbourhoods}


def _run_descent_round(
    graph: DataFrame,
    nodes: VectorNodes,
    descent: NNDescentSettings,
    round_no: int,
    store: Store,
) -> DataFrame:
    n_blocks = nodes.n_blocks(nodes.count, 2 * descent.degree + 1)
    seeds = lit(descent.seed), lit(round_no), col("node")
    random_scores = transform(
        "neighbours", lambda neighbour: xxhash64(*seeds, neighbour).cast("double")
    )
    neighbourhoods = store(
        _build_neighbourhoods(
            graph.withColumn("scores", random_scores), descent.degree, n_blocks
        )
    )
    neighbourhoods = neighbourhoods.select(
        assign_block("node", n_blocks), "members", "is_new"
    )
    min_score = coalesce(get("scores", descent.degree - 1), lit(-math.inf)).alias(
        "worst"
    )
    node_state = nodes.rows.join(graph, "node").select("node", "vector", min_score)
    candidate_fn = partial(
        _generate_candidates, descent=descent, n_blocks=n_blocks, dtype=nodes.dtype
    )
    requests = map_slices(
        neighbourhoods,
        "members",
        partial(_build_requests, n_blocks=n_blocks),
        _REQUESTS_SCHEMA,
    )
    shards = node_state.withColumn("shard", assign_block("node", n_blocks))
    responses = map_cogroups(
        shards, requests, "shard", _build_responses, _RESPONSES_SCHEMA, n_blocks
    )
    candidates = map_cogroups(
        neighbourhoods, responses, "block", candidate_fn, _CANDIDATES_SCHEMA, n_blocks
    )
    neighbour_lists = graph.withColumn("block", assign_block("node", n_blocks))
    merge_fn = partial(_merge_candidates, degree=descent.degree)
    return map_cogroups(
        neighbour_lists,
        candidates,
        "block",
        merge_fn,
        _NEIGHBOUR_LISTS_SCHEMA,
        n_blocks,
    )


def _build_requests(circles: pa.RecordBatch, n_blocks: int) -> dict:
    """List the neighbourhood members that each block needs from each shard."""
    members = items(circles["members"]).to_numpy()
    blocks = (
        circles["block"]
        .to_numpy()
        .repeat(circles["members"].value_lengths().to_numpy())
    )
    routing_keys, requested_nodes = grouped(
        members % n_blocks * n_blocks + blocks, {"nodes": members}
    )
    shards, blocks = (
        part.astype(np.int32) for part in np.divmod(routing_keys, n_blocks)
    )
    return {"shard": shards, "block": blocks, **requested_nodes}


def _build_responses(shard: pa.Table, requests: pa.Table) -> Iterator[dict]:
    """Yield one row per block, containing all the nodes it requested from this shard."""
    if not len(shard):
        return
    node_ids = shard["node"].to_numpy()
    min_scores = shard["worst"].to_numpy()
    vectors = unpack_vectors(shard["vector"], np.uint8)
    blocks = requests["block"].to_numpy()
    for block in np.unique(blocks).tolist():
        is_requested = np.isin(
            node_ids, items(requests["nodes"].filter(blocks == block)).to_numpy()
        )
        response = {
            "nodes": node_ids[is_requested],
            "worst": min_scores[is_requested],
            "vectors": vectors[is_requested].tobytes(),
        }
        yield {
            "block": [block],
            **{name: [values] for name, values in response.items()},
        }


def _top_k_edge_indices(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's top ``k`` edges, in descending order of score.

    For duplicate edges, the first occurrence is used.
    """
    source_codes, target_codes = (
        np.unique(node_ids, return_inverse=True)[1] for node_ids in (sources, targets)
    )
    unique_indices = np.unique(source_codes << 32 | target_codes, return_index=True)[1]
    order = unique_indices[
        np.lexsort((-scores[unique_indices], source_codes[unique_indices]))
    ]
    sizes = np.bincount(source_codes[order])
    return order[concat_ranges(np.cumsum(sizes) - sizes, np.minimum(sizes, k))]


def _generate_candidates(
    circles: pa.Table,
    fetched: pa.Table,
    descent: NNDescentSettings,
    n_blocks: int,
    dtype: type,
) -> Iterator[dict]:
    """Run the NN-descent local join on the neighbourhoods in ``circles``.

    Two members that were both in the neighbourhood in the previous round are not compared.
    """
    node_ids, min_scores = (
        items(fetched[name]).to_numpy() for name in ("nodes", "worst")
    )
    vectors = (
        flatten_binary_array(fetched["vectors"].combine_chunks())[0]
        .view(dtype)
        .reshape(len(node_ids), -1)
    )
    order = np.argsort(node_ids)
    node_ids, min_scores = node_ids[order], min_scores[order]
    # Encode each member as its index in node_ids, with the is_new flag in the lowest bit.
    encoded_members = 2 * lookup_indices(
        to_padded_matrix(circles["members"], -1), node_ids
    )
    encoded_members = np.sort(
        encoded_members + to_padded_matrix(circles["is_new"], False), axis=1
    )
    candidate_batches = []
    is_self_pair = np.eye(encoded_members.shape[1], dtype=bool)
    for batch in np.split(
        encoded_members,
        range(
            _NEIGHBOURHOOD_BATCH_SIZE, len(encoded_members), _NEIGHBOURHOOD_BATCH_SIZE
        ),
    ):
        members, is_old = batch >> 1, batch & 1 == 0
        is_padding_or_duplicate = (members < 0) | (
            np.diff(members, axis=1, append=-1) == 0
        )
        member_vectors = vectors[order[members]].astype(np.float64)
        scores = member_vectors @ member_vectors.transpose(0, 2, 1)
        already_compared = is_old[:, :, None] & is_old[:, None]
        np.putmask(
            scores,
            already_compared | is_padding_or_duplicate[:, None] | is_self_pair,
            -np.inf,
        )
        neighbourhood_indices, member_indices = np.nonzero(
            ~is_padding_or_duplicate & (scores.max(2) > min_scores[members])
        )
        scores = scores[neighbourhood_indices, member_indices]
        rows = np.arange(len(member_indices))
        for _ in range(descent.offers):
            best_indices = scores.argmax(1)
            edges = (
                members[neighbourhood_indices, member_indices],
                members[neighbourhood_indices, best_indices],
                scores[rows, best_indices],
            )
            candidate_batches.append(
                [values[edges[2] > min_scores[edges[0]]] for values in edges]
            )
            scores[rows, best_indices] = -np.inf
    sources, targets, scores = map(np.concatenate, zip(*candidate_batches))
    top_indices = _top_k_edge_indices(sources, targets, scores, descent.degree)
    candidates = {
        "nodes": node_ids[sources[top_indices]],
        "neighbours": node_ids[targets[top_indices]],
        "scores": scores[top_indices],
    }
    blocks, candidates = grouped(
        (candidates["nodes"] % n_blocks).astype(np.int32), candidates
    )
    yield {"block": blocks, **candidates}


def _merge_candidates(lists: pa.Table, offers: pa.Table, degree: int) -> Iterator[dict]:
    """Merge the candidates in ``offers`` into the neighbour lists, keeping the top ``degree``.

    Randomly initialised edges have not been scored yet and carry a score of -inf.
    """
    sources = np.concatenate([_edge_sources(lists), items(offers["nodes"])])
    targets, scores = (
        np.concatenate([items(lists[name]), items(offers[name])])
        for name in ("neighbours", "scores")
    )
    is_new = (np.arange(len(scores)) >= len(items(lists["scores"]))) | (
        scores == -np.inf
    )
    scored_first = np.argsort(scores == -np.inf, kind="stable")
    edges = (values[scored_first] for values in (sources, targets, scores))
    top_indices = scored_first[_top_k_edge_indices(*edges, degree)]
    columns = {
        "neighbours": targets[top_indices],
        "scores": scores[top_indices],
        "is_new": is_new[top_indices],
    }
    nodes, columns = grouped(sources[top_indices], columns)
    yield {"node": nodes, **columns}
