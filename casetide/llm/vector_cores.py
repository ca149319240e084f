"""Link dense groups of near-duplicate embeddings without pairwise comparisons.

By the spherical triangle inequality, vectors within half the threshold angle of a common centre are
all linked to each other. Such a clique is called a core. Its link counts follow from its size, so a
group of near-duplicates is processed in linear time, even if it makes up a third of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, pmod, struct, xxhash64

from casetide.llm.batches import matrix_to_list_array, sliced_udf
from casetide.llm.storage import Store
from casetide.llm.vectors import (
    SHARD_KEYS,
    SLICE_ITEMS,
    group_by_dimension,
    to_unit_vectors,
)
from casetide.operators.joins import join_lookup

# Far larger than a cosine's floating-point error, so no pair below the threshold is included.
_TOLERANCE = 1e-9


def find_cores(
    sharded_df: DataFrame, threshold: float, dense_shard_size: int, store: Store
) -> DataFrame:
    """Return each core member's ``node``, its ``n_links`` within the core, and the ``core`` ID.

    The core ID is the core's smallest node ID. ``sharded_df`` contains each node's ``vector``,
    ``n_copies`` and ``shards``, ordered nearest first. Cores are detected in every shard that is
    the primary (nearest) shard of more than ``dense_shard_size`` nodes. A node joins at most one
    core: among those whose centre is close enough, the one whose shard has the most primary nodes.
    """
    primary_df = sharded_df.withColumn("shard", col("shards")[0])
    dense_shards_df = primary_df.groupBy(*SHARD_KEYS).agg(count("*").alias("crowd"))
    dense_shards_df = store(dense_shards_df.filter(col("crowd") > dense_shard_size))
    # Any point is a valid centre, so fit it on a sample of about ``dense_shard_size`` nodes.
    is_sampled = pmod(xxhash64("node"), "crowd") < dense_shard_size
    sample_df = join_lookup(primary_df, dense_shards_df, SHARD_KEYS).filter(is_sampled)
    schema = "n_dims int, shard long, crowd long, centre array<double>"
    centres_df = store(
        sample_df.groupBy(*SHARD_KEYS).applyInArrow(_median_direction, schema)
    )

    similarity = sliced_udf(_cosine_similarities, "double", SLICE_ITEMS)(
        "vector", "centre"
    )
    members_df = store(
        join_lookup(
            sharded_df.withColumn("shard", explode("shards")), centres_df, SHARD_KEYS
        )
        .filter(similarity >= math.sqrt((1 + threshold) / 2) + _TOLERANCE)
        .groupBy("node", "n_copies", "n_dims")
        .agg(F.max(struct("crowd", "shard"))["shard"].alias("shard"))
    )
    cores_df = members_df.groupBy(*SHARD_KEYS).agg(
        F.min("node").alias("core"), F.sum("n_copies").alias("n")
    )
    n_links = (col("n") - col("n_copies")).alias("n_links")
    return store(
        join_lookup(members_df, cores_df, SHARD_KEYS).select("node", n_links, "core")
    )


def _median_direction(members: pa.Table) -> pa.Table:
    """Return the normalised median of the shard's unit vectors, which is robust to outliers."""
    median = np.median(
        to_unit_vectors(members["vector"], members["n_dims"][0].as_py()), axis=0
    )
    centre = median / max(np.linalg.norm(median), _TOLERANCE)
    return members.select([*SHARD_KEYS, "crowd"])[:1].append_column(
        "centre", matrix_to_list_array(centre[None])
    )


def _cosine_similarities(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    similarities = np.zeros(len(vectors))
    for row_idx, unit_vectors in group_by_dimension(vectors).values():
        row_centres = (
            centres.take(row_idx).flatten().to_numpy().reshape(unit_vectors.shape)
        )
        similarities[row_idx] = np.einsum("ij,ij->i", unit_vectors, row_centres)
    return pa.array(similarities)
