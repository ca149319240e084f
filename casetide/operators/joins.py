"""Skew-tolerant joins and per-key aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    struct,
    xxhash64,
)

from casetide.operators import key_filter
from casetide.operators.frames import materialize

# A key is hot if it has at least HOT_KEY_ROWS rows and is among the MAX_HOT_KEYS most frequent.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 4096


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one or a few rows per key.

    There is no broadcast hint because lookups grow with the data; Spark auto-broadcasts those under
    the size threshold. Above it, adaptive query execution (AQE) splits a hot key across tasks, but
    only if both sides come directly from a shuffle, and a lookup just aggregated by these keys
    would skip its shuffle. Adding the key hash to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Return all stored rows that share a key with the batch, plus possible false positives.

    A Bloom filter of the batch keys is applied to the scan to avoid shuffling the full history.
    The key count is estimated unless ``n_keys`` is given. If the filter would be too large to
    broadcast, all rows are returned and the caller's join shuffles them.
    """
    if n_keys is None:
        n_keys = batch.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    n_blocks = key_filter.get_num_blocks(n_keys)
    return (
        key_filter.apply_bloom_filter(stored, batch, keys, n_blocks)
        if n_blocks
        else stored
    )


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Return batch rows whose key is not in ``stored``. The batch must have few rows per key."""
    existing_keys = prefilter_by_batch_keys(
        stored.select(*keys), batch, keys, n_keys
    ).distinct()
    return batch.join(existing_keys, list(keys), "left_anti").select(*batch.columns)


def get_max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns for each key.

    Unlike a ranking window, this benefits from partial aggregation before the shuffle.
    """
    # Spark uses sort-based aggregation for structs; a leading hash makes most comparisons cheap.
    max_df = rows.groupBy(xxhash64(*keys), *keys).agg(
        F.max(struct(*order_by)).alias("_best")
    )
    return max_df.select(*keys, "_best.*")


def build_hot_key_filter(key_counts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a hot-key predicate from per-key ``n_rows`` counts, or return None if no key is hot."""
    hot_keys = key_counts.filter(col("n_rows") >= HOT_KEY_ROWS).orderBy(desc("n_rows"))
    hashes = hot_keys.limit(MAX_HOT_KEYS).select(xxhash64(*keys)).collect()
    return xxhash64(*keys).isin([row[0] for row in hashes]) if hashes else None


def skew_aware_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Left semi join ``rows`` to ``lookup`` without shuffling the rows of hot keys.

    AQE detects skew by compressed size, so it misses hot keys whose rows are nearly identical.
    Those rows use a broadcast join instead. ``lookup`` must have one row per key, and only its hot
    keys (at most ``MAX_HOT_KEYS``) are broadcast.
    """
    if is_hot is None:
        return join_lookup(rows, lookup, keys, "left_semi").select(*rows.columns)
    lookup = materialize(lookup.select(*keys))
    hot_rows = rows.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), list(keys), "left_semi"
    )
    return skew_aware_semi_join(rows.filter(~is_hot), lookup, keys, None).unionByName(
        hot_rows
    )
