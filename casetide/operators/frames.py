"""DataFrame utilities for checkpointing, partitioning and distributed row numbering."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from casetide.session import get_shared_folder

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
# Count rows compress to a few bytes each, but take hundreds in a task's hash table or sort buffer.
_ROWS_PER_SHUFFLE_PARTITION = 500_000
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 2**24,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**23,
}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint to shared storage so that the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it. Generator output is
    not inlined, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, *keys) if df.rdd.getNumPartitions() < n_cores else df


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance the partitions of a heavily filtered scan to avoid writing many small files."""
    return rows.hint("rebalance")


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes and ensure enough shuffle partitions for ``n_rows``.

    Settings that already produce smaller tasks are kept. All settings are restored on exit.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    partitions_key = "spark.sql.shuffle.partitions"
    original = {name: spark.conf.get(name) for name in (*_TASK_BYTES, partitions_key)}
    overrides = {
        name: min(size, parse_bytes(original[name]))
        for name, size in _TASK_BYTES.items()
    }
    min_partitions = math.ceil(n_rows / _ROWS_PER_SHUFFLE_PARTITION)
    overrides[partitions_key] = max(int(original[partitions_key]), min_partitions)
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


def only(rows: DataFrame, column: str, values: str | Sequence[str] | None) -> DataFrame:
    """Filter to rows where ``column`` matches the given value or values; ``None`` keeps all."""
    if values is None:
        return rows
    return rows.filter(
        col(column).isin([values] if isinstance(values, str) else list(values))
    )


def with_global_row_index(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must uniquely identify each row.

    A window function would sort a whole group in one task. Instead, each task sorts and counts one
    range partition, and only the per-partition counts are collected to compute the offsets.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(name, offset + col(name).bitwiseAND(2**_ROW_BITS - 1))
