"""Estimate autoregressive and moving-average terms from lagged counts with two linear regressions.

See Hannan and Rissanen, "Recursive estimation of mixed autoregressive-moving average order" (1982).
The residuals of a pure autoregression approximate the unobserved errors, and a second regression
adds the lagged residual as a regressor. Unlike ``sarima``, this method is not iterative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    when,
)

from casetide.operators import least_squares
from casetide.operators.frames import materialize
from casetide.operators.series import LAGS, series_window

MIN_ROWS = 20


def _lag_column_names(lags: Sequence[int]) -> list[str]:
    return [f"lag_{lag}" for lag in lags]


def build_design_matrix(
    lagged: DataFrame, keys: Sequence[str], lags: Sequence[int] = LAGS
) -> DataFrame:
    """Center the counts from ``series.with_lags`` on the ``level`` of their series.

    ``is_complete`` flags the rows that have every lag, and ``n_rows`` counts them per series.
    """
    key_window = Window.partitionBy(*keys)
    is_complete = col(f"lag_{max(lags)}").isNotNull()
    level = floor(avg(when(is_complete, col("cases"))).over(key_window))
    n_rows = count_if(is_complete).over(key_window)
    return lagged.withColumns({"level": level, "n_rows": n_rows}).select(
        *keys,
        "week_ending",
        "level",
        "n_rows",
        is_complete.alias("is_complete"),
        *(
            expr(f"double({name} - level) AS {name}")
            for name in ["cases", *_lag_column_names(lags)]
        ),
    )


def fit_two_stage(
    design: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int] = LAGS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit ``intercept``, ``ar`` (in lag order) and ``ma`` for each series with enough rows.

    ``design`` is the output of ``build_design_matrix``. ``sse_first`` and ``sse`` are the residual
    sums of squares of the two stages. They are summed over the rows, because deriving them from the
    normal equations would cause catastrophic cancellation.
    """
    keys, ar_terms = list(keys), _lag_column_names(lags)
    arma_terms = [*ar_terms, "last_error"]
    rows = design.filter(col("is_complete") & (col("n_rows") >= min_rows))
    n_partitions = max(design.rdd.getNumPartitions(), 1)

    def join_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
        """Join using the design matrix's partition count, so per-task sorts do not grow."""
        return rows.repartition(n_partitions, *keys).join(
            weights.repartition(n_partitions, *keys), keys
        )

    ar_weights = least_squares.fit(rows, keys, ar_terms, "cases")
    rows = materialize(
        join_weights(rows, ar_weights)
        .withColumn("error", least_squares.residual("weights", ar_terms, "cases"))
        .drop("weights")
        .withColumn("last_error", F.lag("error").over(series_window(keys)))
    )
    arma_weights = least_squares.fit(
        rows.dropna(subset="last_error"), keys, arma_terms, "cases"
    )
    arma_residual = least_squares.residual("weights", arma_terms, "cases")
    ar = F.slice("weights", 2, len(lags))
    ar_sum = aggregate(ar, lit(0.0), lambda acc, weight: acc + weight)
    return (
        join_weights(rows, arma_weights)
        .groupBy(*keys, "n_rows", "level", "weights")
        .agg(
            F.sum(F.pow("error", 2)).alias("sse_first"),
            F.sum(F.pow(arma_residual, 2)).alias("sse"),
        )
        .select(
            *keys,
            "n_rows",
            (col("weights")[0] + col("level") * (1 - ar_sum)).alias("intercept"),
            ar.alias("ar"),
            element_at("weights", -1).alias("ma"),
            "sse_first",
            "sse",
        )
    )
