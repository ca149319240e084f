"""Weekly pipelines. After a failure, a rerun resumes from the failed stage.

If ``model_dir`` is set, the pipelines read tuned orders from that directory, write their models to
it and forecast from those files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetide import schemas
from casetide.operators import evaluation
from casetide.operators.frames import materialize
from casetide.plans.forecasting import log_run_forecasts, plan_and_train
from casetide.plans.loads import weekly_report_etl
from casetide.plans.registry import REGISTRY_TABLES
from casetide.plans.series import load_disease_points, export_training_sets
from casetide.plans.tuning import tune_models
from casetide.sources.models import ModelStore
from casetide.sources.runs import Run
from casetide.sources.warehouse import Warehouse


def _train_and_predict(
    warehouse: Warehouse, run: Run, points: DataFrame, store: ModelStore
) -> DataFrame:
    for spec in (*REGISTRY_TABLES, schemas.MODEL_STORE, schemas.PREDICTIONS):
        warehouse.table(spec)
    run.stage("train", partial(plan_and_train, warehouse, run, points, store))
    # Forecast from the stored models so that a resumed run does not need to retrain them.
    return log_run_forecasts(warehouse, run, store)


def weekly_train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_training_sets: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Initialize the registry, train a model per tuned disease and log its eight-week forecast.

    Returns the logged forecasts, each with the ID of the disease's new model.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    points = load_disease_points(warehouse, from_training_sets=from_training_sets)
    with warehouse.run(
        "weekly_train_and_predict", from_training_sets, model_dir
    ) as run:
        return _train_and_predict(
            warehouse, run, points, ModelStore(warehouse, model_dir).fill()
        )


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job_id: str | None = None,
    report_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the full weekly pipeline: load the reports, export training sets, train and forecast.

    Returns each disease's refreshed weekly totals unioned with its eight-week forecast.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    load_reports = partial(
        weekly_report_etl, spark, data_dir, warehouse.output_dir, job_id, report_dir
    )
    store = ModelStore(warehouse, model_dir).fill()
    with warehouse.run("weekly_refresh", job_id, report_dir, model_dir) as run:
        run.stage("load", load_reports)
        run.stage("export", partial(export_training_sets, warehouse))
        points = load_disease_points(warehouse, from_training_sets=True)
        forecasts = _train_and_predict(warehouse, run, points, store)

    actual_rows = points.select(
        "disease",
        "week_ending",
        lit("actual").alias("origin"),
        col("cases").alias("total_occurrences"),
    )
    forecast_rows = forecasts.select(
        "disease",
        col("target_date").alias("week_ending"),
        lit("forecast").alias("origin"),
        "predicted_occurrence",
    )
    return actual_rows.unionByName(forecast_rows, allowMissingColumns=True)


def retune_failing_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = evaluation.RETRAIN_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Retune, retrain and forecast diseases whose latest evaluable model fails the error threshold.

    This avoids waiting for the quarterly grid search. Returns the new forecasts, each with the ID
    and mean squared error of the replaced model.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    totals = materialize(load_disease_points(warehouse))
    accuracy = evaluation.model_accuracy(warehouse.read(schemas.PREDICTIONS), totals)
    failing_models = materialize(evaluation.failing_models(accuracy, threshold)).select(
        "disease", col("model_id").alias("old_model_id"), col("mse").alias("old_mse")
    )
    points = totals.join(failing_models, "disease", "left_semi")
    store = ModelStore(warehouse, model_dir).fill()
    with warehouse.run("retune_failing_models", threshold, model_dir) as run:
        run.stage("tune", partial(tune_models, warehouse, run, points, store))
        forecasts = _train_and_predict(warehouse, run, points, store)
    return forecasts.join(failing_models, "disease")
