"""A Bloom filter on a batch's keys, built and probed with native Spark expressions.

This is a split-block filter: each key hashes to one block and sets one bit in each of that block's
eight 64-bit lanes. Each block is a row, so a distributed aggregation builds the filter and a
broadcast join probes it in the same stage as the scan. See Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters" (2007).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from casetide.operators.frames import with_columns_evaluated_once

LANES = 8
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Cap on the number of broadcast rows, regardless of table size: a 64 MB bitset.
MAX_BLOCKS = 2**20
# Above this many keys per block, the false positive rate reaches about one third.
MAX_KEYS_PER_BLOCK = 128

_BITS = [
    f"shiftleft(1L, int(shiftright(_draw, {6 * lane}) & 63))" for lane in range(LANES)
]


def get_num_blocks(n_keys: int) -> int | None:
    """Return the block count for ``n_keys``, or None if even the largest filter is ineffective."""
    if n_keys > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return None
    return min(MAX_BLOCKS, max(1, math.ceil(n_keys / KEYS_PER_BLOCK)))


def apply_bloom_filter(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], n_blocks: int
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter on the batch's keys, without shuffling ``rows``."""
    key_hash = xxhash64(*keys)
    hash_cols = {"_block": pmod(key_hash, lit(n_blocks)), "_draw": xxhash64(key_hash)}
    lanes = (expr(f"bit_or({bit}) AS _lane{lane}") for lane, bit in enumerate(_BITS))
    blocks = (
        batch.withColumns(hash_cols).groupBy(col("_block").alias("_filled")).agg(*lanes)
    )
    bit_checks = (f"(_lane{lane} & {bit}) != 0" for lane, bit in enumerate(_BITS))
    might_contain = expr(" AND ".join(["_block = _filled", *bit_checks]))
    return (
        with_columns_evaluated_once(rows, **hash_cols)
        .join(broadcast(blocks), might_contain, "left_semi")
        .drop(*hash_cols)
    )
