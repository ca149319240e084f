"""Prediction intervals for logged forecasts, using only the errors known at forecast time.

This uses conformal prediction: the k-th smallest of n past errors bounds the next error with
probability at least k / (n + 1), for any error distribution that does not change over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    size,
    sort_array,
    struct,
    try_element_at,
)

from casetide.operators.frames import materialize, with_global_row_index
from casetide.operators.joins import join_lookup

CONFIDENCE_LEVEL_PERCENT = 80
# The errors for each disease and horizon are sorted and split into chunks of at most this size.
ERRORS_PER_CHUNK = 1024

_GROUP_KEYS = ["disease", "horizon"]


def with_margins(
    forecasts: DataFrame, level: int = CONFIDENCE_LEVEL_PERCENT
) -> DataFrame:
    """Add ``n_errors``, ``margin`` and ``covered`` to the output of ``evaluation.by_horizon``.

    Each forecast is calibrated on all models' errors for the same disease and horizon, in weeks
    before its own model's start. The margin is null if there are too few for ``level`` (percent).
    """
    if not 0 < level < 100:
        raise ValueError("the level must lie between 0 and 100 percent")
    forecasts = materialize(forecasts)
    abs_error = F.abs(col("predicted_occurrence") - col("actual"))
    errors = forecasts.withColumn("error", abs_error).dropna(subset="error")
    starts = forecasts.groupBy(*_GROUP_KEYS).agg(collect_set("start").alias("starts"))
    return (
        join_lookup(
            forecasts,
            _compute_margins(errors, starts, level),
            [*_GROUP_KEYS, "start"],
            "left",
        )
        .fillna(0, "n_errors")
        .select(*forecasts.columns, "n_errors", "margin")
        .withColumn("covered", abs_error <= col("margin"))
    )


def _past_errors() -> Column:
    return F.filter("errors", lambda entry: entry["target_date"] < col("start"))[
        "error"
    ]


def _compute_margins(errors: DataFrame, starts: DataFrame, level: int) -> DataFrame:
    """Compute the exact k-th smallest past error for each group and start date.

    Models may be skewed towards one disease, so this avoids processing a whole group in one task
    or joining forecasts to individual errors. The number of start dates is bounded by the calendar.
    For each one, count the past errors per chunk, use a running total to locate the chunk with the
    k-th error, and read the value from that chunk only.
    """
    sort_cols = [*_GROUP_KEYS, "error", "target_date", "model_id"]
    chunks = (
        with_global_row_index(errors.select(sort_cols), sort_cols, "position")
        .groupBy(*_GROUP_KEYS, expr(f"position div {ERRORS_PER_CHUNK} AS chunk"))
        .agg(sort_array(collect_list(struct("error", "target_date"))).alias("errors"))
    )
    chunk_counts = (
        join_lookup(chunks, starts, _GROUP_KEYS)
        .withColumn("start", explode("starts"))
        .select(*_GROUP_KEYS, "start", "chunk", size(_past_errors()).alias("n_known"))
    )
    window = Window.partitionBy(*_GROUP_KEYS, "start")
    n_known = col("n_known")
    n_before = F.sum(n_known).over(window.orderBy("chunk")) - n_known
    target_chunks = (
        chunk_counts.withColumns(
            {"n_errors": F.sum(n_known).over(window), "n_before": n_before}
        )
        .withColumn("k", expr(f"({level:d} * (n_errors + 1) + 99) div 100"))
        .filter("least(k, n_errors) - n_before BETWEEN 1 AND n_known")
    )
    margin = try_element_at(_past_errors(), expr("int(k - n_before)")).alias("margin")
    joined = join_lookup(target_chunks, chunks, [*_GROUP_KEYS, "chunk"])
    return joined.select(*_GROUP_KEYS, "start", "n_errors", margin)
