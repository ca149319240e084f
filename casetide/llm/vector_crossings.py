"""Find near-duplicates across shard boundaries by following the edges of the merged graph.

Two similar vectors on opposite sides of a boundary may have no shard in common. They still share
most of their nearest neighbours, some of which belong to a shard of each. Nodes are therefore
grouped by their nearest neighbours from all shards (the ``host`` column), and pairs in a group that
share neither a shard nor a core are compared.

A node can only be a neighbour within the few size-bounded partitions it belongs to, so hub nodes do
not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, size, xxhash64

from casetide.llm.batches import map_groups, to_padded_matrix
from casetide.llm.vectors import group_by_dimension

# Target number of vector elements per task.
_ITEMS_PER_TASK = 2**22
_LINK_SCHEMA = "node long, n_links long, peer long"


def links_across_shards(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Return a ``node``, ``n_links``, ``peer`` row for each endpoint of a cross-shard link.

    ``nodes_df`` has one row per ``node``, with its ``vector``, ``n_copies``, ``shards``, ``core``
    and ``nearest`` neighbours. A link is counted once per copy of the peer. Links within a core are
    excluded because ``find_cores`` has already counted them.
    """
    n_elements = nodes_df.agg(F.sum(size("nearest") * size("vector"))).first()[0] or 0
    parallelism = nodes_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(n_elements / _ITEMS_PER_TASK))
    candidates_df = nodes_df.withColumn("host", explode("nearest")).drop("nearest")
    candidates_df = candidates_df.withColumn(
        "block", pmod(xxhash64("host"), lit(n_blocks)).cast("int")
    )
    verify_candidates = partial(_link_visiting_nodes, threshold=threshold)
    return map_groups(
        candidates_df, "block", verify_candidates, _LINK_SCHEMA, n_blocks
    ).distinct()


def _link_visiting_nodes(visits: pa.Table, threshold: float) -> Iterator[dict]:
    visits = visits.sort_by("host")
    for row_idx, unit_vectors in group_by_dimension(visits["vector"]).values():
        host_ids, node_ids, n_copies, core_ids = (
            visits[name].to_numpy()[row_idx]
            for name in ("host", "node", "n_copies", "core")
        )
        shards = to_padded_matrix(visits["shards"], -1)[row_idx]
        for left, right in _iter_same_host_pairs(host_ids):
            has_common_shard = (shards[left, :, None] == shards[right, None]).any(
                (1, 2)
            )
            is_candidate = ~has_common_shard & (core_ids[left] != core_ids[right])
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            for src, dst in (
                (left[is_match], right[is_match]),
                (right[is_match], left[is_match]),
            ):
                yield {
                    "node": node_ids[src],
                    "n_links": n_copies[dst],
                    "peer": node_ids[dst],
                }


def _iter_same_host_pairs(
    host_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs with equal values in sorted ``host_ids``, one batch per offset."""
    indices = np.arange(len(host_ids))
    n_remaining = np.searchsorted(host_ids, host_ids, "right") - indices - 1
    for offset in count(1):
        indices = indices[n_remaining[indices] >= offset]
        if not len(indices):
            return
        yield indices, indices + offset
