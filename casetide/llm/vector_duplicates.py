"""Find near-duplicate embeddings by approximate nearest-neighbour search on overlapping shards.

1. Deduplicate identical vectors into one node, and assign each node to the shards of its few
   nearest clusters.
2. Build a robust-pruned graph per shard, and merge each node's adjacency lists across its shards.
3. Run a range search for each node in each of its shards, over the merged edges within that shard.
   ``vector_crossings`` follows the shortest of the edges that lead into other shards.
4. Audit recall by brute force on a sample of nodes, and retry with a wider search if it is too low.
   Small groups are scored separately, since the easy links in large groups would mask their misses.

An oversized shard is split into partitions (``part``), each with its own graph that all the other
partitions search. For dense groups of near-duplicates, ``vector_cores`` derives link counts from
the group size, and the members search only the rest of the shard. Tasks aggregate link counts
locally and emit one edge per node for connected components, so only the few cross-shard pairs are
shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casetide.llm import vector_graph
from casetide.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_slices,
    matrix_to_list_array,
    sliced_udf,
)
from casetide.llm.columns import seeded_sample
from casetide.llm.components import connected_components, union_labels
from casetide.llm.storage import Store, scratch, stored
from casetide.llm.vector_cores import find_cores
from casetide.llm.vector_crossings import links_across_shards
from casetide.llm.vectors import (
    SHARD_KEYS,
    SLICE_ITEMS,
    group_by_dimension,
    to_unit_vectors,
)
from casetide.operators.joins import join_lookup

# Maximum centres per codebook. A cluster centre is the sum of one centre from each codebook.
CODEBOOK_SIZE = 512
# Initial centre spacing, in multiples of the threshold distance, to avoid splitting near-duplicates.
_SEPARATION = 1.5
# Number of audited nodes per matrix multiplication with a slice of the table.
_AUDITED_AT_ONCE = 512


@dataclass(frozen=True)
class GraphSettings:
    """Tuning parameters for the graph index and its recall audit.

    Each node belongs to ``overlap`` shards of about ``shard_size`` nodes and has up to ``degree``
    neighbours in each. ``beam`` is the search beam width, and ``exits`` is the number of nearest
    neighbours per shard used for the cross-shard search. Clusters are fitted on at most
    ``fit_sample`` nodes. While the audited recall is below ``min_recall``, the search is retried
    with double the overlap and beam, up to ``attempts`` searches in total.

    The audit starts with about ``audit_sample`` nodes and grows until it covers all nodes or
    includes ``min_audited`` nodes in small groups (those with one to ``degree`` linked nodes). Its
    cost therefore increases when small groups are rare. It processes about ``audit_block`` nodes
    per batch.
    """

    shard_size: int = 2048
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    exits: int = 4
    fit_sample: int = 16_384
    audit_sample: int = 1024
    min_recall: float = 0.95
    attempts: int = 3
    min_audited: int = 100
    audit_block: int = 16_384


def cluster_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each ``vec_id``.

    Two vectors are linked if the search finds the pair and the double-precision cosine similarity
    of their ``embedding`` arrays is at least ``threshold``. ``component_id`` is the smallest vec_id
    in the connected component, and that vector is marked as kept. ``audited_recall`` applies to the
    whole run: it is the mean recall of audited nodes in small groups or in large groups, whichever
    is lower. Raises ``RuntimeError`` if recall is still too low after all attempts. Empty input
    produces empty output.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows are deduplicated by vec_id, keeping the
    greatest valid vector. Rows with a null vec_id collapse into one row, which is kept and has a
    null component.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = array(xxhash64("vector"), xxhash64(F.size("vector"), "vector"))
    with scratch(embeddings_df.sparkSession) as store:
        vectors_df = store(
            embeddings_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max(when(is_valid, vector)).alias("vector"))
            .withColumn("digest", digest)
        )
        nodes = store(
            vectors_df.filter(col("vector").isNotNull())
            .groupBy("digest", "vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("n_copies"))
        )
        links_df, recall = _search_until_target_recall(
            nodes.drop("digest"), threshold, settings, store
        )
        components_df = connected_components(links_df.select("node", "peer"), store)
        node_results_df = (
            nodes.join(_count_links(links_df), "node", "left")
            .join(components_df, "node", "left")
            .select("digest", "node", "n_copies", "n_links", "component")
        )
        n_links = coalesce("n_links", lit(0)) + coalesce(col("n_copies") - 1, lit(0))
        component_id = coalesce("component", "node", "vec_id")
        return stored(
            join_lookup(vectors_df, node_results_df, ["digest"], "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _search_until_target_recall(
    nodes: DataFrame, threshold: float, settings: GraphSettings, store: Store
) -> tuple[DataFrame, float]:
    ground_truth_df = _sample_ground_truth(nodes, threshold, settings, store)
    retry_schedule = [
        replace(settings, overlap=settings.overlap * 2**i, beam=settings.beam * 2**i)
        for i in range(settings.attempts)
    ]
    for attempt_settings in retry_schedule:
        sharded_df = store(_with_shards(nodes, threshold, attempt_settings))
        cores_df = find_cores(sharded_df, threshold, attempt_settings.shard_size, store)
        members = _assign_shard_members(
            sharded_df, cores_df, 2 * attempt_settings.shard_size, store
        )
        graph = store(_build_merged_graph(members, attempt_settings))
        cross_shard_df = store(
            links_across_shards(
                _get_cross_shard_nodes(sharded_df, cores_df, graph), threshold
            )
        )
        links_df = (
            store(_search(members, graph, threshold, attempt_settings))
            .union(cross_shard_df)
            .union(cores_df)
        )
        audit_df = ground_truth_df.join(_count_links(links_df), "node", "left").fillna(
            0, "n_links"
        )
        recall_df = audit_df.groupBy("in_small_group").agg(
            expr("avg(n_links / n_true) AS recall")
        )
        recall = recall_df.select(coalesce(F.min("recall"), lit(1.0))).first()[0]
        if recall >= settings.min_recall:
            return links_df, recall
    raise RuntimeError(
        f"the search finds only {recall:.1%} of the links; raise overlap or beam"
    )


def _sample_ground_truth(
    nodes: DataFrame, threshold: float, settings: GraphSettings, store: Store
) -> DataFrame:
    """Compute exact link counts for random batches of nodes until the sample is large enough."""
    n_nodes = nodes.count()
    batch_size = max(settings.audit_sample, 1)
    hash_bucket = pmod(xxhash64(lit(1), "node"), lit(max(n_nodes, 1)))
    batch_dfs, n_audited, n_in_small_groups = [], 0, 0
    while not batch_dfs or (
        n_audited < n_nodes and n_in_small_groups < settings.min_audited
    ):
        batch = nodes.filter(
            hash_bucket.between(n_audited, n_audited + batch_size - 1)
        ).toArrow()
        counts_df = _exact_link_counts(nodes, batch, threshold)
        in_small_group = col("n_peers") <= settings.degree
        batch_dfs.append(store(counts_df.withColumn("in_small_group", in_small_group)))
        n_in_small_groups += batch_dfs[-1].filter("in_small_group").count()
        n_audited = n_audited + batch_size
        batch_size = min(4 * batch_size, settings.audit_block)
    return reduce(DataFrame.union, batch_dfs)


def _count_links(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _sample_nodes(nodes: DataFrame, size: int, seed: int) -> pa.Table:
    sample_df = seeded_sample(nodes.select("node", "vector"), "node", size, seed)
    return sample_df.toArrow().sort_by("node")


def _fit_codebooks(
    sample: pa.ChunkedArray, n_clusters: int, threshold: float
) -> list[np.ndarray]:
    """Fit codebooks with residual k-means: each clusters the residuals of the previous ones.

    Their total size is logarithmic in the number of clusters, so they can be sent to every task.
    """
    if not len(sample):
        return [np.zeros((1, 1), np.float32)]
    groups_by_dim = group_by_dimension(sample)
    most_common_dim = max(
        groups_by_dim, key=lambda n_dims: len(groups_by_dim[n_dims][0])
    )
    residuals = to_unit_vectors(sample, most_common_dim).astype(np.float32)
    n_codebooks = max(1, math.ceil(math.log(n_clusters, CODEBOOK_SIZE)))
    codebooks = []
    separation = _SEPARATION * math.sqrt(2 - 2 * threshold)
    for _ in range(n_codebooks):
        centres = vector_graph.k_means(
            residuals, math.ceil(n_clusters ** (1 / n_codebooks)), separation
        )
        residuals = (
            residuals - centres[vector_graph.nearest_centres(residuals, centres)]
        )
        codebooks.append(centres)
    return codebooks


def _nearest_clusters(
    vectors: pa.Array, codebooks: list[np.ndarray], count: int
) -> pa.Array:
    """Return each vector's ``count`` nearest cluster IDs, using beam search over the codebooks."""
    residuals = to_unit_vectors(vectors, codebooks[0].shape[1]).astype(np.float32)[
        :, None, :
    ]
    cluster_ids = np.zeros((len(vectors), 1), np.int64)
    row_idx = np.arange(len(vectors))[:, None]
    for centres in codebooks:
        distances = vector_graph.squared_distances(residuals, centres).reshape(
            len(vectors), -1
        )
        beam_idx, centre_idx = np.divmod(distances.argsort(1)[:, :count], len(centres))
        cluster_ids = cluster_ids[row_idx, beam_idx] * len(centres) + centre_idx
        residuals = residuals[row_idx, beam_idx] - centres[centre_idx]
    return matrix_to_list_array(cluster_ids)


def _with_shards(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Add each node's ``n_dims`` and its ``shards``, ordered nearest first."""
    n_clusters = math.ceil(nodes.count() * settings.overlap / settings.shard_size)
    sample = _sample_nodes(nodes, settings.fit_sample, 0)
    codebooks = _fit_codebooks(sample["vector"], n_clusters, threshold)
    nearest_clusters_udf = sliced_udf(
        lambda vectors: _nearest_clusters(vectors, codebooks, settings.overlap),
        "array<long>",
        SLICE_ITEMS,
    )
    return nodes.withColumns(
        {"n_dims": F.size("vector"), "shards": nearest_clusters_udf("vector")}
    )


def _assign_shard_members(
    sharded_df: DataFrame, cores_df: DataFrame, partition_size: int, store: Store
) -> DataFrame:
    """Return one row per node and ``shard``, with its partition (``part``) and ``core``, if any.

    The shard's largest core is hashed into the last ``n_inner`` partitions, and all other nodes
    into the first ``n_outer``.
    """
    members = sharded_df.join(cores_df.drop("n_links"), "node", "left")
    members = members.withColumn("shard", explode("shards"))
    core_size = when(col("core").isNotNull(), col("count")).otherwise(0).alias("n")
    shard_sizes = members.groupBy(*SHARD_KEYS, "core").count().groupBy(*SHARD_KEYS)
    shard_sizes = shard_sizes.agg(
        F.sum("count").alias("n"), F.max(struct(core_size, "core")).alias("top")
    )
    partition_counts_df = shard_sizes.select(
        *SHARD_KEYS,
        col("top.core").alias("largest"),
        ceil(col("top.n") / partition_size).alias("n_inner"),
        ceil((col("n") - col("top.n")) / partition_size).alias("n_outer"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = xxhash64("node")
    inner_partition_id = when(
        col("core") == col("largest"), n_outer + pmod(node_hash, n_inner)
    )
    partition_id = inner_partition_id.otherwise(pmod(node_hash, n_outer))
    return join_lookup(members, store(partition_counts_df), SHARD_KEYS).withColumn(
        "part", partition_id
    )


def _per_group(rows: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """Run ``applyInArrow`` with a fixed partition count so AQE can't coalesce small, slow groups."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(function, schema)
    )


def _build_merged_graph(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build a graph per outer partition and merge each node's ``neighbours`` and ``nearest``."""

    def build_partition_graph(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("node")
        unit_vectors = to_unit_vectors(
            partition["vector"], partition["n_dims"][0].as_py()
        )
        node_ids = partition["node"]
        graph = vector_graph.build_graph(unit_vectors, settings.degree, settings.beam)
        columns = {"node": node_ids}
        for name, edges in (
            ("neighbours", graph),
            ("nearest", graph[:, : settings.exits]),
        ):
            is_edge = edges != vector_graph.NO_NODE
            columns[name] = to_list_array(
                node_ids.to_numpy()[edges[is_edge]], sizes_to_offsets(is_edge.sum(1))
            )
        return pa.table(columns)

    def merge_adjacency_lists(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(name)))).alias(name)

    outer_members_df = members.filter("part < n_outer").select(
        *SHARD_KEYS, "part", "node", "vector"
    )
    schema = "node long, neighbours array<long>, nearest array<long>"
    adjacency_df = _per_group(
        outer_members_df, [*SHARD_KEYS, "part"], build_partition_graph, schema
    )
    return adjacency_df.groupBy("node").agg(
        merge_adjacency_lists("neighbours"), merge_adjacency_lists("nearest")
    )


def _get_cross_shard_nodes(
    sharded_df: DataFrame, cores_df: DataFrame, graph: DataFrame
) -> DataFrame:
    """Return the graph's nodes for the cross-shard search. ``core`` defaults to the node ID."""
    core_id = coalesce("core", "node").alias("core")
    nodes = sharded_df.join(graph, "node").join(cores_df, "node", "left")
    return nodes.select("node", "vector", "n_copies", "shards", "nearest", core_id)


def _search(
    members: DataFrame, graph: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Search within shards, returning ``node``, ``n_links`` and a connected ``peer`` per tile."""
    n_outer = col("n_outer")
    n_paired_partitions = n_outer + when(
        col("part") < n_outer, col("n_inner")
    ).otherwise(0)
    tiles_df = (
        members.join(graph.drop("nearest"), "node", "left")
        .withColumn("core", coalesce("core", "node"))
        .withColumn(
            "partner",
            explode(when(n_outer > 0, sequence(lit(0), n_paired_partitions - 1))),
        )
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("largest", "n_inner", "n_outer", "partner")
    )
    return _per_group(
        tiles_df,
        [*SHARD_KEYS, "low", "high"],
        lambda tile: _search_tile(tile.sort_by("node"), threshold, settings.beam),
        "node long, n_links long, peer long",
    )


def _search_tile(tile: pa.Table, threshold: float, beam: int) -> pa.Table:
    """Query the graph of partition ``low`` with the nodes of ``high``. The two may be the same."""
    n_dims, shard, low, high = (
        tile[name][0].as_py() for name in (*SHARD_KEYS, "low", "high")
    )
    node_ids, n_copies, partition_ids, core_ids = (
        tile[name].to_numpy() for name in ("node", "n_copies", "part", "core")
    )
    query_rows = np.flatnonzero(partition_ids == high)
    indexed_rows = np.flatnonzero(partition_ids == low)
    n_links = np.zeros(len(tile), np.int64)
    peers = node_ids.copy()
    if len(query_rows) and len(indexed_rows):
        unit_vectors = to_unit_vectors(tile["vector"], n_dims)
        graph = _build_local_graph(
            node_ids[indexed_rows],
            tile["neighbours"].take(indexed_rows).combine_chunks(),
        )
        queries = None if low == high else unit_vectors[query_rows]
        is_match = vector_graph.range_search(
            unit_vectors[indexed_rows], graph, queries, threshold, beam
        )
        is_match = np.triu(is_match | is_match.T, 1) if low == high else is_match
        is_match &= core_ids[query_rows, None] != core_ids[indexed_rows]

        # Two nodes may share several shards, so count their link only in the lowest-numbered one.
        shards = (
            tile["shards"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        for i in np.flatnonzero(is_match.any(1)):
            query_row = query_rows[i]
            matched_rows = indexed_rows[is_match[i]]
            lower_shards = shards[query_row][shards[query_row] < shard]
            matched_rows = matched_rows[
                ~(shards[matched_rows, :, None] == lower_shards).any((1, 2))
            ]
            n_links[query_row] += n_copies[matched_rows].sum()
            n_links[matched_rows] += n_copies[query_row]
            union_labels(peers, np.append(matched_rows, query_row))
    has_links = n_links > 0
    return pa.table(
        {
            "node": node_ids[has_links],
            "n_links": n_links[has_links],
            "peer": peers[has_links],
        }
    )


def _build_local_graph(nodes: np.ndarray, neighbours: pa.Array) -> np.ndarray:
    """Return the subgraph induced by the sorted ``nodes``, as padded lists of row indices."""
    neighbour_ids = neighbours.flatten().to_numpy()
    is_local = np.isin(neighbour_ids, nodes)
    src_rows = np.arange(len(nodes)).repeat(neighbours.value_lengths())[is_local]
    max_degree = np.bincount(src_rows, minlength=1).max()
    return vector_graph.pad_by_group(
        src_rows,
        np.searchsorted(nodes, neighbour_ids[is_local]),
        len(nodes),
        max_degree,
    )


def _exact_link_counts(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Count each sampled node's links (``n_true``) and linked nodes (``n_peers``) by brute force.

    Nodes without links are omitted.
    """
    sample_ids = sample["node"].to_numpy()
    queries_by_dim = {
        n: (sample_ids[row_idx], unit_vectors)
        for n, (row_idx, unit_vectors) in group_by_dimension(sample["vector"]).items()
    }

    def count_links_in_slice(rows: pa.RecordBatch) -> dict:
        node_ids = rows["node"].to_numpy()
        n_copies = rows["n_copies"].to_numpy()
        counts = {"node": [], "n_true": [], "n_peers": []}
        for n_dims, (row_idx, unit_vectors) in group_by_dimension(
            rows["vector"]
        ).items():
            query_ids, query_vectors = queries_by_dim.get(n_dims, ((), ()))
            for start in range(0, len(query_ids), _AUDITED_AT_ONCE):
                batch = slice(start, start + _AUDITED_AT_ONCE)
                is_match = (query_vectors[batch] @ unit_vectors.T >= threshold) & (
                    query_ids[batch, None] != node_ids[row_idx]
                )
                has_links = is_match.any(1)
                counts["node"] += query_ids[batch][has_links].tolist()
                counts["n_true"] += (is_match[has_links] @ n_copies[row_idx]).tolist()
                counts["n_peers"] += is_match[has_links].sum(1).tolist()
        return counts

    schema = "node long, n_true long, n_peers long"
    partial_counts_df = map_slices(
        nodes, "vector", count_links_in_slice, schema, SLICE_ITEMS
    )
    totals = (F.sum(name).alias(name) for name in ("n_true", "n_peers"))
    return partial_counts_df.groupBy("node").agg(*totals)
