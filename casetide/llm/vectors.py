"""Convert Arrow embedding arrays to NumPy matrices of unit vectors, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from casetide.llm.vector_graph import normalize_rows

# The columns that identify a shard; vectors of different dimensions never share a shard.
SHARD_KEYS = ["n_dims", "shard"]
# Approximate number of vector elements converted to NumPy at a time.
SLICE_ITEMS = 2**17


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and its matrix of unit vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    groups = {}
    for n_dims in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n_dims)
        values = vectors.take(rows).flatten().to_numpy().reshape(-1, n_dims)
        groups[n_dims] = rows, normalize_rows(values)
    return groups


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    result = np.zeros((len(vectors), n_dims))
    for length, (rows, points) in group_by_dimension(vectors).items():
        result[rows, :length] = points[:, :n_dims]
    return result
