"""Approximate nearest neighbour search by inner product, using beam search on a k-NN graph.

The graph stays distributed across the cluster and all queries advance in lockstep. In each step,
a block of queries fetches the links of its best unvisited nodes, sends each query to the shards
that hold the linked vectors, and keeps the best results. A step therefore shuffles one number per
link and never the linked vectors. A sample of the queries is also answered by brute force, and
the beam is widened until recall on that sample is high enough.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from casetide.llm.batches import (
    sizes_to_offsets,
    grouped,
    items,
    to_list_array,
    map_cogroups,
    map_slices,
    to_padded_matrix,
    lookup_indices,
)
from casetide.llm.columns import seeded_sample, top_per_group
from casetide.llm.neighbour_graph import (
    NNDescentSettings,
    VectorNodes,
    assign_block,
    build_graph,
    fetch_nodes_by_block,
    unpack_vectors,
)
from casetide.llm.storage import Store, scratch, stored
from casetide.operators.frames import with_global_row_index
from casetide.operators.joins import join_lookup

log = logging.getLogger(__name__)

_BEAM_SCHEMA = "nodes array<long>, scores array<double>, visited array<boolean>, frontier array<long>"
_PROBES_SCHEMA = (
    "shard int, block int, query long, vector binary, worst double, places array<int>"
)
_HITS_SCHEMA = "block int, query long, nodes array<long>, scores array<double>"
# Approximate task memory used by one link, measured in vector elements.
_LINK_ITEMS = 4


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the beam search.

    Each query keeps its ``beam`` best nodes and visits up to ``stride`` of them per step, starting
    from ``entries`` random entry points. Recall is measured on a sample of ``audited`` queries;
    while it is below ``min_recall``, ``beam`` and ``stride`` are doubled. The search is exact once
    the beam holds every node.
    """

    beam: int = 192
    stride: int = 96
    entries: int = 16
    audited: int = 256
    min_recall: float = 0.93


@dataclass(frozen=True)
class NeighbourIndex:
    """Distinct vectors and their k-NN graph. ``members`` maps each ``vec_id`` to its ``node``."""

    nodes: VectorNodes
    graph: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        descent: NNDescentSettings = NNDescentSettings(),
        task_items: int = 2**26,
    ) -> NeighbourIndex:
        """Index every valid ``embedding`` by its ``vec_id``. Identical vectors share one node.

        Rows with a null vec_id are skipped, as are vectors that are null, empty or all zeros or
        contain a null or non-finite element. For a duplicate vec_id, the greatest valid vector is
        used. Short vectors are zero-padded. Other columns are ignored, and empty input produces an
        index that returns no results.
        """
        with scratch(embeddings.sparkSession) as store:
            distinct_vectors, members = _deduplicate_vectors(embeddings, store)
            nodes = VectorNodes.pack(distinct_vectors, task_items)
            return cls(
                nodes, stored(build_graph(nodes, descent, store)), stored(members)
            )

    def search(
        self, queries: DataFrame, k: int, settings: SearchSettings = SearchSettings()
    ) -> DataFrame:
        """Return the ``k`` nearest rows found for each query, or all rows if there are fewer.

        Queries have the same schema and validation as the embeddings, and never match their own
        vec_id. The result has ``query_id``, a 1-based ``rank``, ``vec_id``, the double-precision
        inner product as ``score``, and the search's ``audited_recall``. Ties are broken by the
        smaller vec_id.
        """
        if k < 1:
            raise ValueError("a search returns at least one neighbour")
        with scratch(queries.sparkSession) as store:
            query_vectors, query_members = _deduplicate_vectors(queries, store)
            query_vectors = query_vectors.withColumnRenamed("node", "query")
            query_members = store(query_members.toDF("query", "query_id"))
            # A query can only return a vector's k + 1 smallest vec_ids, however many it has.
            top_members = top_per_group(self.members, ["node"], [col("vec_id")], k + 1)
            resolve_hits = partial(
                _answers, firsts=store(top_members.drop("rank")), k=k
            )
            sample_members = store(
                seeded_sample(query_members, "query_id", settings.audited, 0)
            )
            sample_queries = query_vectors.join(
                sample_members, "query", "left_semi"
            ).toArrow()
            ground_truth = store(
                resolve_hits(
                    _brute_force_search(self.nodes, sample_queries, k + 1),
                    sample_members,
                )
            )

            beam, stride = max(settings.beam, k + 1), settings.stride
            beams = self._entered(query_vectors, settings.entries)
            while True:
                beams = self._walked(store(beams), beam, stride, store)
                top_hits = F.slice(arrays_zip("nodes", "scores"), 1, k + 1)
                hits = beams.select("query", inline(top_hits)).toDF(
                    "query", "node", "score"
                )
                results = store(resolve_hits(hits, query_members))
                recall = _compute_recall(results, ground_truth)
                log.info(
                    "a beam of %d finds %.1f%% of the neighbours", beam, 100 * recall
                )
                if recall >= settings.min_recall or beam >= self.nodes.count:
                    return stored(results.withColumn("audited_recall", lit(recall)))
                beam, stride = 2 * beam, 2 * stride
                beams = _reset_visited(beams, stride)

    def _entered(self, query_vectors: DataFrame, n_entries: int) -> DataFrame:
        """Initialise empty beams that start at random nodes and the query's own node, if any."""
        slots = sequence(lit(1), lit(n_entries))
        entry_points = transform(
            slots, lambda slot: self.nodes.drawn_by(col("digest"), slot)
        )
        with_own_node = query_vectors.join(
            self.nodes.rows.select("digest", "node"), "digest", "left"
        )
        return with_own_node.filter(lit(self.nodes.count > 0)).select(
            "query",
            "vector",
            F.array().cast("array<long>").alias("nodes"),
            F.array().cast("array<double>").alias("scores"),
            F.array().cast("array<boolean>").alias("visited"),
            array_compact(array_append(entry_points, col("node"))).alias("frontier"),
        )

    def _walked(
        self, beams: DataFrame, beam: int, stride: int, store: Store
    ) -> DataFrame:
        """Advance the beams until all their nodes are visited. Finished queries drop out early."""
        schema = f"query long, vector {beams.schema['vector'].dataType.simpleString()}, {_BEAM_SCHEMA}"
        max_links = self.graph.agg(F.max(size("links"))).first()[0]
        vectors = self.nodes.rows.select("node", "vector")
        score_fn = partial(_score_probes, beam=beam, dtype=self.nodes.dtype)
        advance_fn = partial(_advance_beams, beam=beam, stride=stride)
        is_active = size("frontier") > 0
        finished = [beams.filter(~is_active)]
        while n_active := beams.filter(is_active).count():
            n_items = n_active * stride * max_links * _LINK_ITEMS
            n_blocks = self.nodes.n_tasks(n_items)
            n_shards = self.nodes.n_tasks(
                n_items + self.nodes.count * self.nodes.n_dims
            )
            active_beams = beams.filter(is_active).withColumn(
                "block", assign_block("query", n_blocks)
            )
            links = fetch_nodes_by_block(active_beams, "frontier", self.graph)
            probe_fn = partial(_build_probes, beam=beam, n_shards=n_shards)
            probes = map_cogroups(
                active_beams, links, "block", probe_fn, _PROBES_SCHEMA, n_blocks
            )
            shards = vectors.withColumn("shard", assign_block("node", n_shards))
            hits = map_cogroups(
                shards, probes, "shard", score_fn, _HITS_SCHEMA, n_shards
            )
            beams = store(
                map_cogroups(active_beams, hits, "block", advance_fn, schema, n_blocks)
            )
            finished.append(beams.filter(~is_active))
        return reduce(DataFrame.union, finished)


def _deduplicate_vectors(
    embeddings: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors as nodes with a ``digest``, and each vec_id's node.

    Nodes are numbered in order of their smallest vec_id, so that breaking ties by node is
    consistent with breaking them by vec_id.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_vectors = store(
        embeddings.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .withColumn(
            "digest", F.array(xxhash64("vector"), xxhash64(size("vector"), "vector"))
        )
    )
    distinct_vectors = store(
        valid_vectors.groupBy("digest", "vector").agg(F.min("vec_id").alias("vec_id"))
    )
    distinct_vectors = store(
        with_global_row_index(distinct_vectors, ["vec_id"], "node").drop("vec_id")
    )
    return distinct_vectors, join_lookup(
        valid_vectors, distinct_vectors.drop("vector"), ["digest"]
    ).select("node", "vec_id")


def _reset_visited(beams: DataFrame, stride: int) -> DataFrame:
    """Mark every node for another visit, since a wider beam can accept links pruned earlier."""
    visited = transform("nodes", lambda _, index: index < stride)
    return beams.withColumns(
        {"visited": visited, "frontier": F.slice("nodes", 1, stride)}
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, so that scores do not depend on partitioning."""
    n_dims = min(vectors.shape[1], len(query))
    operands = (
        array[..., :n_dims].astype(np.float64, copy=False) for array in (vectors, query)
    )
    return np.einsum("ij,j->i", *operands)


def _build_probes(
    beams: pa.Table, listed: pa.Table, beam: int, n_shards: int
) -> Iterator[dict]:
    """Build one probe per query and shard for the frontier's links that are not in the beam.

    ``listed`` holds the adjacency lists of the frontier nodes. A probe's ``places`` are the row
    indices of the linked nodes within the shard.
    """
    links = to_padded_matrix(listed["links"], -1)
    frontiers = lookup_indices(
        to_padded_matrix(beams["frontier"], -1), listed["node"].to_numpy()
    )
    state = (
        beams[name].to_numpy()
        for name in ("block", "query", "vector", "nodes", "scores")
    )
    probes = []
    for frontier, block, query, vector, nodes, scores in zip(frontiers, *state):
        candidates = np.sort(links[frontier[frontier >= 0]], axis=None)
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        local_indices, shards = np.divmod(
            candidates[~np.isin(candidates, nodes)], n_shards
        )
        shards, by_shard = grouped(
            shards.astype(np.int32), {"places": local_indices.astype(np.int32)}
        )
        min_score = scores[-1] if len(scores) >= beam else -math.inf
        probes.append(
            (
                shards,
                by_shard["places"],
                block,
                query,
                vector.astype(np.float64),
                min_score,
            )
        )
    shards, local_indices, blocks, queries, vectors, min_score = zip(*probes)
    query_indices = np.arange(len(probes)).repeat(
        [len(query_shards) for query_shards in shards]
    )
    yield {
        "shard": np.concatenate(shards),
        "block": np.array(blocks)[query_indices],
        "query": np.array(queries)[query_indices],
        "vector": pa.array([vector.tobytes() for vector in vectors]).take(
            query_indices
        ),
        "worst": np.array(min_score)[query_indices],
        "places": pa.concat_arrays(local_indices),
    }


def _score_probes(
    shard: pa.Table, probes: pa.Table, beam: int, dtype: type
) -> Iterator[dict]:
    """Score each probe's candidate nodes and keep those that can enter the query's beam."""
    if not len(probes):
        return
    shard = shard.sort_by("node")
    node_ids = shard["node"].to_numpy()
    vectors = unpack_vectors(shard["vector"], dtype)
    hits = []
    for local_indices, query, min_score in zip(
        *(probes[c].to_numpy() for c in ("places", "vector", "worst"))
    ):
        scores = _inner_products(
            vectors.take(local_indices, axis=0), np.frombuffer(query)
        )
        selected = np.flatnonzero(~(scores < min_score))
        if len(selected) > beam:
            selected = selected[_best(local_indices[selected], scores[selected], beam)]
        hits.append((node_ids[local_indices[selected]], scores[selected]))
    offsets = sizes_to_offsets([len(nodes) for nodes, _ in hits])
    nodes, scores = (
        to_list_array(np.concatenate(parts), offsets) for parts in zip(*hits)
    )
    keys = {name: probes[name].combine_chunks() for name in ("block", "query")}
    yield {**keys, "nodes": nodes, "scores": scores}


def _advance_beams(
    beams: pa.Table, hits: pa.Table, beam: int, stride: int
) -> Iterator[dict]:
    """Merge each query's hits into its beam and make the best unvisited nodes the new frontier."""
    hits = hits.sort_by("query")
    hit_queries = (
        hits["query"].to_numpy().repeat(pc.list_value_length(hits["nodes"]).to_numpy())
    )
    hit_nodes, hit_scores = (
        items(hits[name]).to_numpy() for name in ("nodes", "scores")
    )
    columns = {"nodes": [], "scores": [], "visited": [], "frontier": []}
    state = (beams[name].to_numpy() for name in ("query", "nodes", "scores", "visited"))
    for query, nodes, scores, visited in zip(*state):
        hit_slice = slice(*np.searchsorted(hit_queries, [query, query + 1]))
        nodes = np.concatenate([nodes, hit_nodes[hit_slice]])
        scores = np.concatenate([scores, hit_scores[hit_slice]])
        top_indices = _best(nodes, scores, beam)
        visited = np.concatenate(
            [visited, np.zeros(hit_slice.stop - hit_slice.start, bool)]
        )[top_indices]
        frontier_indices = np.flatnonzero(~visited)[:stride]
        visited[frontier_indices] = True
        for name, values in zip(
            columns,
            (
                nodes[top_indices],
                scores[top_indices],
                visited,
                nodes[top_indices[frontier_indices]],
            ),
        ):
            columns[name].append(values)
    yield {
        **{name: beams[name].combine_chunks() for name in ("query", "vector")},
        **columns,
    }


def _best(nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, descending, with ties broken by smaller node."""
    kth = min(k, len(scores)) - 1
    candidates = np.flatnonzero(~(-scores > np.partition(-scores, kth)[kth]))
    return candidates[np.lexsort((nodes[candidates], -scores[candidates]))[:k]]


def _brute_force_search(
    nodes: VectorNodes, sample_queries: pa.Table, k: int
) -> DataFrame:
    """Return ``query``, ``node`` and ``score`` rows that include each query's exact top ``k``."""
    query_keys = sample_queries["query"].to_numpy()
    query_vectors = to_padded_matrix(sample_queries["vector"], 0)
    dtype = nodes.dtype

    def search_batch(batch: pa.RecordBatch) -> dict:
        node_ids = batch["node"].to_numpy()
        vectors = unpack_vectors(batch["vector"], dtype).astype(np.float64)
        hits = {"query": query_keys, "nodes": [], "scores": []}
        for query in query_vectors:
            scores = _inner_products(vectors, query)
            top_indices = _best(node_ids, scores, k)
            hits["nodes"].append(node_ids[top_indices])
            hits["scores"].append(scores[top_indices])
        return hits

    schema = "query long, nodes array<long>, scores array<double>"
    hits = map_slices(
        nodes.rows.select("node", "vector"), "vector", search_batch, schema
    )
    hits = hits.select("query", inline(arrays_zip("nodes", "scores")))
    return hits.toDF("query", "node", "score")


def _answers(
    hits: DataFrame, askers: DataFrame, firsts: DataFrame, k: int
) -> DataFrame:
    """Expand hits between distinct vectors into each query_id's top ``k`` rows, excluding itself.

    ``askers`` maps each distinct query to its query_ids, and ``firsts`` maps each node to its
    smallest vec_ids.
    """
    order = [col("score").desc(), col("vec_id")]
    ranked = top_per_group(join_lookup(hits, firsts, ["node"]), ["query"], order, k + 1)
    nearest = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "nearest"
    )
    without_self = F.filter("nearest", lambda row: row["vec_id"] != col("query_id"))
    return (
        join_lookup(askers, ranked.groupBy("query").agg(nearest), ["query"])
        .select("query_id", posexplode(F.slice(without_self, 1, k)))
        .select("query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    n_missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti").count()
    return 1 - n_missed / max(ground_truth.count(), 1)
