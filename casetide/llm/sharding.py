"""Seeded two-pass global shuffle of a corpus into shards. Runs entirely in the JVM.

The first pass hash-partitions the rows into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a uniformly
random permutation of all rows, which is split into shards. The texts are sent over the network
only once, unless there are duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from casetide.llm.columns import doc_id, let, text_or_empty, unused_name
from casetide.llm.storage import Store, scratch, stored
from casetide.operators.frames import with_global_row_index

# Per-row memory overhead, excluding column values. This also bounds the number of rows per bucket.
_ROW_OVERHEAD_BYTES = 256


def fisher_yates(size: Column, random_fn: Callable[[Column], Column]) -> Column:
    """Return the final index of each of ``size`` items, where step ``i`` swaps ``i`` and a random ``j <= i``.

    Spark arrays are immutable, so swapping would copy the array at every step. Instead, this tracks
    how the items move. Step ``i`` makes two moves: move ``2i + 1`` puts item ``i`` at index ``j``,
    and move ``2i`` puts the displaced item at index ``i``. An item stays at an index until the next
    move to that index, which is found by sorting. Pointer doubling then resolves each chain of
    moves to its end.
    """
    steps = sequence(lit(0).cast("long"), size - 1)

    def get_swap_index(step: Column) -> Column:
        return pmod(random_fn(step), step + 1)

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high, 32) + low

    def unpack_high(packed: Column) -> Column:
        return shiftright(packed, 32)

    def unpack_low(packed: Column) -> Column:
        return packed.bitwiseAND(2**32 - 1)

    def find_successors(moves: Column) -> Column:
        def with_successor(move: Column, i: Column) -> Column:
            next_move = get(moves, i + 1)
            successor = when(
                unpack_high(next_move) == unpack_high(move), unpack_low(next_move) - 1
            )
            return pack(unpack_low(move), coalesce(successor, unpack_low(move)))

        return transform(sort_array(transform(moves, with_successor)), unpack_low)

    def get_final_index(last_move: Column, step: Column) -> Column:
        return when(last_move % 2 == 1, get_swap_index(step)).otherwise(
            shiftright(last_move, 1)
        )

    moves_by_index = sort_array(
        concat(
            transform(steps, lambda step: pack(step, 2 * step)),
            transform(steps, lambda step: pack(get_swap_index(step), 2 * step + 1)),
        )
    )
    last_moves = aggregate(
        sequence(lit(0), ceil(log2(size))),
        let(moves_by_index, find_successors),
        lambda successors, _: transform(successors, lambda move: successors[move]),
    )
    return let(
        last_moves,
        lambda moves: transform(
            steps, lambda step: get_final_index(moves[2 * step + 1], step)
        ),
    )


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 2**26
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, returning one sorted partition per bucket.

    Slots are contiguous from 0, and shard row counts differ by at most one. The order depends only
    on the rows and the arguments, not on the input partitioning. Rows with a null text or ID get
    no special treatment. Rows with the same doc_id and text are distributed independently, so they
    neither skew a bucket nor cluster together; the only nondeterminism is which duplicate gets
    which of their slots. Each bucket holds about ``bucket_bytes`` across all columns. Empty input
    returns an empty DataFrame.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "the number of shards and the size of a bucket must be positive"
        )
    key_col, bucket_col, offset_col, total_col, permutation_col, rank_col = map(
        unused_name, ("ticket", "bucket", "start", "total", "places", "rank")
    )
    keyed_df = docs.withColumn(key_col, xxhash64(lit(seed), doc_id(), text_or_empty()))
    with scratch(docs.sparkSession) as store:
        keys_df = store(_estimate_row_sizes(keyed_df, key_col))
        n_bytes = keys_df.select(F.sum("size")).first()[0] or 0
        n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))
        bucket_id = pmod(key_col, lit(n_buckets)).cast("int")
        keyed_df, keys_df = _resolve_key_collisions(
            keyed_df, keys_df.select(key_col), store
        )
        bucket_counts = stored(keys_df.groupBy(bucket_id.alias(bucket_col)).count())

    running_window = Window.orderBy(bucket_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    permutation = fisher_yates(
        col("count"), lambda step: xxhash64(lit(seed), bucket_col, step)
    )
    permutations_df = (
        bucket_counts.withColumn(
            offset_col, F.sum("count").over(running_window) - col("count")
        )
        .withColumn(total_col, F.sum("count").over(full_window))
        .repartitionById(n_buckets, bucket_col)
        .select(bucket_col, offset_col, total_col, permutation.alias(permutation_col))
    )
    bucketed_df = (
        keyed_df.withColumn(bucket_col, bucket_id)
        .repartitionById(n_buckets, bucket_col)
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(bucket_col).orderBy(key_col)) - 1,
        )
    )

    position = col(offset_col) + col(permutation_col)[col(rank_col)]
    shard = call_function("div", position * n_shards, col(total_col))
    slot = position - call_function(
        "div", shard * col(total_col) + n_shards - 1, lit(n_shards)
    )
    # Force a sort-merge join: the permutations hold one index per corpus row, too large to broadcast.
    return (
        bucketed_df.join(permutations_df.hint("merge"), bucket_col)
        .withColumns({"shard": shard.cast("int"), "slot": slot})
        .drop(rank_col, *permutations_df.columns)
        .sortWithinPartitions("shard", "slot")
    )


def _estimate_row_sizes(df: DataFrame, key_col: str) -> DataFrame:
    """Return each row's shuffle key and estimated ``size`` in bytes, measuring values as strings."""
    names = [name if name == key_col else unused_name("value") for name in df.columns]
    values = (col(name).cast("string") for name in names if name != key_col)
    size = sum(
        (zeroifnull(octet_length(value)) for value in values), lit(_ROW_OVERHEAD_BYTES)
    )
    return df.toDF(*names).select(key_col, size.alias("size"))


def _resolve_key_collisions(
    df: DataFrame, keys_df: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Rehash colliding shuffle keys and return the updated ``df`` and ``keys_df``.

    Each colliding key is salted with its row index when sorted by the old key, so the new keys do
    not depend on the partitioning.
    """
    (key_col,), row_id_col, position_col = (
        keys_df.columns,
        unused_name("serial"),
        unused_name("position"),
    )
    duplicate_keys = (
        keys_df.groupBy(key_col).count().filter("count > 1").select(key_col)
    )
    if duplicate_keys.isEmpty():
        return df, keys_df
    duplicate_keys = stored(duplicate_keys)
    colliding_df = df.join(duplicate_keys, key_col, "left_semi")
    colliding_df = store(
        colliding_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    rehashed_df = (
        with_global_row_index(colliding_df, [key_col, row_id_col], position_col)
        .withColumn(key_col, xxhash64(key_col, position_col))
        .drop(row_id_col, position_col)
    )
    return (
        df.join(duplicate_keys, key_col, "left_anti").union(rehashed_df),
        keys_df.join(duplicate_keys, key_col, "left_anti").union(
            rehashed_df.select(key_col)
        ),
    )


def write_shards(shuffled_df: DataFrame, path: str) -> DataFrame:
    """Write the shuffled rows to a new directory and return a DataFrame that reads them back.

    Each shard is a ``shard=N`` partition. Reading its Parquet files in name order gives slot order.
    """
    shuffled_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return shuffled_df.sparkSession.read.schema(shuffled_df.schema).parquet(path)
