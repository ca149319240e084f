"""Train a SARIMA model for each disease using its tuned orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from casetide.functions.dates import utc_timestamp
from casetide.functions.numbers import is_finite
from casetide.functions.text import name_uuid
from casetide.operators import model_store, sarima
from casetide.operators.series import BY_DISEASE, pack, training_split
from casetide.operators.tuning import holdout_scores


def build_training_plan(points: DataFrame, store_objects: DataFrame) -> DataFrame:
    """Return each disease's train/holdout split, tuned ``orders`` and readiness ``outcome``."""
    outcome = (
        when(~col("has_tuning"), "no_file")
        .when(col("orders").isNull(), "bad_params")
        .when(col("n_train") < sarima.min_required_points(), "too_short")
        .otherwise("ready")
    )
    series = training_split(pack(points, BY_DISEASE))
    return model_store.with_tuned_orders(series, store_objects).withColumn(
        "outcome", outcome
    )


def _array_tail(array_col: str, count: Column) -> Column:
    return F.slice(array_col, size(array_col) - count + 1, count)


def train(
    plan_df: DataFrame, run_id: str, now: datetime, stop_at_cutoff: bool = False
) -> DataFrame:
    """Fit and score a model per ready disease, setting ``outcome`` to ``trained`` or ``fit_failed``.

    Coefficients are estimated on the training set only. The stored ``history`` and ``residuals``
    extend through the holdout period so that forecasts start at ``last_training_date``. With
    ``stop_at_cutoff`` they end at the training cutoff, so forecasts are dated three months later
    than the period they predict.
    """
    history_col = "train" if stop_at_cutoff else "cases"
    fitted = sarima.fit(
        plan_df.filter(col("outcome") == "ready"),
        keep=["disease", "orders", "n_train", history_col, "holdout", "last_date"],
        train="train",
        steps=size("holdout"),
        outputs=["forecast", "residuals", *sarima.COEFFICIENTS],
        history=history_col,
    )
    p, d, q, seasonal_p, seasonal_d, seasonal_q, s = sarima.order_values()
    model_id = concat(lit(f"{now:%Y%m%d%H%M}-"), name_uuid(lit(run_id), col("disease")))
    return (
        fitted.withColumns({"model_id": model_id, **holdout_scores(col("forecast"))})
        .withColumns(
            {
                **sarima.order_lists(),
                "model_path": model_store.model_path(),
                "created_at": utc_timestamp(now),
                "n_test": size("holdout").cast("bigint"),
                "last_training_date": col("last_date"),
                "history": _array_tail(
                    history_col, p + d + (seasonal_p + seasonal_d) * s
                ),
                "residuals": _array_tail("residuals", q + seasonal_q * s),
                "outcome": when(is_finite(col("mse")), "trained").otherwise(
                    "fit_failed"
                ),
            }
        )
        .drop(history_col, "holdout", "forecast", "last_date")
    )
