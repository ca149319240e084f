"""Column expressions and joins shared by the operators. All of them run entirely in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from casetide.llm.storage import Store
from casetide.operators.joins import join_lookup, prefilter_by_batch_keys

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def doc_id() -> Column:
    """Cast ``doc_id`` to long so that its hashes do not depend on the input integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def unused_name(stem: str) -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"{stem}_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_lookup_columns(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add columns computed from the matching row.

    ``join_keys`` maps the lookup's key columns to expressions over ``df``; the join is null-safe.
    ``build_columns`` receives the matching row as a struct, or null, so the two sides' column
    names cannot collide. Spark broadcasts a small lookup, and otherwise splits skewed keys in
    ``df`` across tasks.
    """
    struct_name = unused_name("found")
    lookup_row = col(struct_name)
    left_key = struct(
        *(
            key.cast(lookup_df.schema[k].dataType).alias(k)
            for k, key in join_keys.items()
        )
    )
    right_key = struct(*(lookup_row[k].alias(k) for k in join_keys))
    joined_df = df.join(
        lookup_df.select(struct("*").alias(struct_name)), left_key == right_key, "left"
    )
    return joined_df.withColumns(dict(build_columns(lookup_row))).drop(struct_name)


def join_texts(ids_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``text`` to a materialized table of doc_ids, prefiltering to reduce the shuffle."""
    return prefilter_by_batch_keys(
        docs_df.select(doc_id(), "text"), ids_df, ["doc_id"]
    ).join(ids_df, "doc_id")


def filter_cross_document_keys(
    df: DataFrame, keys: Sequence[str], store: Store, **aggregates: Column
) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding ``first_doc`` and any aggregates.

    ``df`` should be materialized. Most keys occur in a single document, and their rows are
    filtered out before the join's shuffle.
    """
    agg_exprs = {
        "first_doc": F.min("doc_id"),
        "last_doc": F.max("doc_id"),
        **aggregates,
    }
    key_stats_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    shared_df = store(key_stats_df.filter("first_doc < last_doc").drop("last_doc"))
    return join_lookup(
        prefilter_by_batch_keys(df, shared_df, keys, shared_df.count()), shared_df, keys
    )


def seeded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, ordered by hash.

    ``df`` should be materialized and ``key`` unique. A limit alone would fetch ``size`` rows from
    every partition, so a filter on the hash first reduces the total to about twice ``size``.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Rows are first ranked within each input partition, so no task receives all of a large group.
    For small limits, Spark does this automatically before the shuffle.
    """

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates_df.withColumn("rank", rank).filter(col("rank") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        pid_col = unused_name("part")
        df = rank_and_limit(
            df.withColumn(pid_col, spark_partition_id()), *keys, pid_col
        ).drop(pid_col)
    return rank_and_limit(df, *keys)


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``is_good`` for documents labelled 1 or 0, dropping conflicts."""
    label = col(label_col).cast("double")
    return (
        labels_df.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(doc_id())
        .agg(
            (F.min(label) == 1).alias("is_good"),
            (F.min(label) == F.max(label)).alias("agree"),
        )
        .filter("agree")
        .drop("agree")
    )
