"""Model registry tables, consistency checks and the model leaderboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count_if,
    forall,
    format_string,
    isnotnull,
    lit,
    try_divide,
    when,
)

from casetide.functions.dates import utc_timestamp
from casetide.functions.numbers import finite_or_null, is_finite
from casetide.operators import model_store
from casetide.operators.frames import with_global_row_index
from casetide.operators.joins import join_lookup

MODEL_NAME = "SARIMA Model"
METRICS = ("r2", "mae", "mse")


def format_order(order_col: str) -> Column:
    """Format an array of orders like ``(1, 0, 1, 52)``, or return null if any is missing."""
    order_text = array_join(col(order_col).cast("array<string>"), ", ")
    return when(forall(order_col, isnotnull), format_string("(%s)", order_text))


def build_run_rows(
    results: DataFrame, now: datetime, store_path: str | None = None
) -> DataFrame:
    """Build one row per model. A null ``created_at`` defaults to ``now``."""
    return results.select(
        "model_id",
        lit(MODEL_NAME).alias("name"),
        lit(store_path or model_store.MODELS_FOLDER).alias("store_path"),
        "model_path",
        col("disease").alias("disease_code"),
        coalesce("created_at", utc_timestamp(now)).alias("created_at"),
    ).distinct()


def build_metric_rows(results: DataFrame) -> DataFrame:
    """Build one row per model and metric."""
    wide = results.select(
        "model_id", *(finite_or_null(col(m)).alias(m) for m in METRICS)
    )
    return wide.distinct().unpivot("model_id", None, "metric_name", "metric_value")


def build_parameter_rows(results: DataFrame) -> DataFrame:
    """Build two rows per model: one for its order and one for its seasonal order."""
    wide = results.select(
        "model_id",
        format_order("arima_order").alias("order"),
        format_order("seasonal_order").alias("seasonal_order"),
    )
    return wide.distinct().unpivot(
        "model_id", None, "parameter_name", "parameter_value"
    )


def to_long_format(
    runs: DataFrame, metrics: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Union the three registry tables in long format, adding each model's disease."""

    def select_entries(
        rows: DataFrame, table: str, name: Column, value: Column
    ) -> DataFrame:
        return rows.select(
            "model_id",
            lit(table).alias("registry_table"),
            name.alias("entry_name"),
            value,
        )

    path, parameter = (
        col(c).alias("text_value") for c in ("model_path", "parameter_value")
    )
    return (
        select_entries(runs, "model_runs", lit("model_path"), path)
        .unionByName(
            select_entries(
                parameters, "model_parameters", col("parameter_name"), parameter
            )
        )
        .unionByName(
            select_entries(
                metrics, "model_metrics", col("metric_name"), col("metric_value")
            ),
            allowMissingColumns=True,
        )
        .join(runs.select("model_id", col("disease_code").alias("disease")), "model_id")
        .select(
            "model_id",
            "registry_table",
            "entry_name",
            "disease",
            "metric_value",
            "text_value",
        )
    )


def find_incomplete_models(
    store: DataFrame, results: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the models missing a model file, metadata, a training record or logged forecasts."""
    object_kind = when(col("is_model"), "model").otherwise("metadata")
    kind = col("kind")
    return (
        model_store.list_model_objects(store)
        .select("model_id", object_kind.alias("kind"))
        .union(results.select("model_id", lit("result")))
        .union(predictions.select("model_id", lit("prediction")))
        .groupBy("model_id")
        .agg(
            bool_or(kind == "model").alias("has_model"),
            bool_or(kind == "metadata").alias("has_metadata"),
            count_if(kind == "result").alias("n_results"),
            count_if(kind == "prediction").alias("n_predictions"),
        )
        .filter(
            "not (has_model and has_metadata and n_results > 0 and n_predictions > 0)"
        )
    )


def build_leaderboard(results: DataFrame) -> DataFrame:
    """Rank scored models by MSE within each disease, and compare each with the previous run.

    Runs may be heavily skewed toward one disease, so this avoids windows partitioned by disease.
    Instead, it compares models using two global row indexes, one ordered by MSE and one by age.
    """
    scored = results.filter(col("disease").isNotNull() & is_finite(col("mse")))
    models = scored.select("model_id", "disease", "mse").distinct()
    models = with_global_row_index(models, ["disease", "mse", "model_id"], "by_error")
    models = with_global_row_index(models, ["disease", "model_id"], "by_age")

    disease_bounds = models.groupBy("disease").agg(
        F.min("by_error").alias("disease_start"), F.max("by_age").alias("newest")
    )
    ties = models.groupBy("disease", "mse").agg(F.min("by_error").alias("tie_start"))
    previous_runs = models.select(
        "disease", (col("by_age") + 1).alias("by_age"), col("mse").alias("previous_mse")
    )
    with_previous = models.join(previous_runs, ["disease", "by_age"], "left")
    return join_lookup(
        join_lookup(with_previous, ties, ["disease", "mse"]),
        disease_bounds,
        ["disease"],
    ).select(
        "model_id",
        "disease",
        "mse",
        (col("tie_start") - col("disease_start") + 1).alias("mse_rank"),
        (col("by_age") == col("newest")).alias("is_latest"),
        "previous_mse",
        try_divide("mse", "previous_mse").alias("mse_ratio"),
    )
