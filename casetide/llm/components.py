"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
minimum, which is partially aggregated before the shuffle, and a join whose skewed keys Spark
splits. The edge count never grows, and no node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from casetide.llm.storage import Store
from casetide.operators.joins import join_lookup


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest reachable node.

    The smallest node of each component is omitted from ``node``. Duplicate edges, self-loops
    and edges with a null endpoint are ignored.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    edges = store(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        join_lookup(edges, _min_parent_per_node(edges), ["node"])
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    n_roles = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        endpoints.groupBy("id")
        .agg(n_roles.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def union_labels(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the components of ``members`` under their minimum label, in place within one task."""
    member_labels = np.unique(labels[members])
    if len(member_labels) > 1:
        labels[np.isin(labels, member_labels)] = member_labels[0]
