"""Helpers for running NumPy code on executors over slices of Arrow batches, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate slice size in bytes or list elements. A slice may exceed it by one oversized row.
SLICE_SIZE = 2**20
_ROW_OVERHEAD = 64

Columns = Mapping[str, object]


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into row ranges of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD)
    boundaries = np.flatnonzero(np.diff(ends // size, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields mappings of column name to any sequence."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Map each slice of rows, sized by the ``size_col`` column, to any number of output rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[size_col], size)
        )

    return map_batches(df, run, schema)


def _to_arrow_table(chunks: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    """Combine column mappings into one Arrow table, filling missing columns with nulls."""
    batches = []
    for columns in chunks:
        n_rows = len(next(iter(columns.values())))
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        batches.append(pa.RecordBatch.from_pydict(null_columns | dict(columns), schema))
    _release_memory()
    return pa.Table.from_batches(batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    n_groups: int,
) -> DataFrame:
    """Apply ``func`` to each group, with one task per group.

    Groups must be of bounded size, and ``key`` must hold zero-based group ids.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    groups = df.repartitionById(n_groups, col(key)).groupBy(key)
    return groups.applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of bounded-size groups.

    If ``n_groups`` is given, ``key`` must hold zero-based group ids, and each gets its own task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    # Re-alias the columns, which are ambiguous to Spark if one side derives from the other.
    left_df, right_df = (df.toDF(*df.columns) for df in (left_df, right_df))
    if n_groups:
        left_df, right_df = (
            df.repartitionById(n_groups, col(key)) for df in (left_df, right_df)
        )
    groups = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return groups.applyInArrow(
        lambda left, right: _to_arrow_table(func(left, right), arrow_schema), schema
    )


def sliced_udf(
    func: Callable[..., pa.Array | Iterator[pa.Array]],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices sized by its first argument.

    ``func`` may return a slice's results as one array or yield them in chunks.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0], size):
                results = func(*(array[row_slice] for array in arrays))
                yield from [results] if isinstance(results, pa.Array) else results
        _release_memory()

    # Mark as nondeterministic so the optimizer does not copy the call into each filter using it.
    return arrow_udf(run, return_type).asNondeterministic()


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_binary_array``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def items(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Flatten a list array, chunked or not, into a single array of its elements."""
    return (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).flatten()


def grouped(
    keys: np.ndarray, columns: Columns
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Group columns by non-negative keys, preserving row order within each group.

    Return the sorted distinct keys and, for each column, one list of values per key.
    """
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    offsets = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-2))
    list_columns = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return keys[order[offsets[:-1]]], list_columns


def to_struct_list_array(
    row_indices: np.ndarray, columns: Columns, schema: pa.Schema, n_rows: int
) -> pa.Array:
    """Build a list of structs for each of ``n_rows`` rows from records sorted by row index."""
    records = pa.RecordBatch.from_pydict(columns, schema).to_struct_array()
    return to_list_array(records, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def to_padded_matrix(
    values: pa.Array | pa.ChunkedArray, fill_value: object
) -> np.ndarray:
    """Convert a list array to a matrix, padding shorter rows with ``fill_value``."""
    flat = items(values).to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(values).to_numpy()
    width = sizes.max(initial=0)
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width)
    matrix = np.full((len(sizes), width), fill_value, flat.dtype)
    matrix[np.arange(width) < sizes[:, None]] = flat
    return matrix


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index among the distinct values in ``value_set``, or -1 if absent."""
    indices = pc.index_in(values.ravel(), pa.array(value_set)).fill_null(-1)
    return indices.to_numpy().astype(np.int64).reshape(values.shape)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
