"""Jobs that maintain the model registry and evaluate logged forecasts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from casetide import schemas
from casetide.operators import intervals, registry
from casetide.plans.series import load_disease_points
from casetide.sources.warehouse import Warehouse

REGISTRY_TABLES = (schemas.MODEL_RUNS, schemas.MODEL_METRICS, schemas.MODEL_PARAMETERS)


def register_models(
    warehouse: Warehouse,
    results: DataFrame,
    now: datetime,
    store_path: str | None = None,
) -> None:
    """Insert missing models into each registry table, so a rerun completes a partial write."""
    registry_dfs = (
        registry.build_run_rows(results, now, store_path),
        registry.build_metric_rows(results),
        registry.build_parameter_rows(results),
    )
    for spec, df in zip(REGISTRY_TABLES, registry_dfs):
        table = warehouse.table(spec)
        # The registry grows with every run, so use a sort-merge join instead of broadcasting it.
        table.append(df.join(table.read().hint("merge"), "model_id", "left_anti"))


def registry_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each training result once to the run, metric and parameter tables.

    Returns the full registry in long format, with six rows per model.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    register_models(
        warehouse, warehouse.read(schemas.TRAINING_RESULTS), datetime.now(UTC)
    )
    return registry.to_long_format(*map(warehouse.read, REGISTRY_TABLES))


def registry_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find models that are missing stored artifacts, a training record or logged forecasts.

    Returns one row per incomplete model, showing which exist. Artifact contents are not validated.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = (schemas.MODEL_STORE, schemas.TRAINING_RESULTS, schemas.PREDICTIONS)
    return registry.find_incomplete_models(*map(warehouse.read, tables))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each disease's models by test MSE, and show how it changed between runs.

    Only models with a disease and a finite MSE are included. Ties share a rank, and ``mse_ratio``
    compares a model with the one trained before it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return registry.build_leaderboard(warehouse.read(schemas.TRAINING_RESULTS))
