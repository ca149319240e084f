"""Jobs that tune seasonal ARIMA orders and evaluate them on held-out weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, inline, lit

from casetide import schemas
from casetide.operators import model_store, sarima, series, tuning
from casetide.operators.frames import materialize, only
from casetide.operators.series import BY_DISEASE, BY_REGION, TRAIN_END, VALIDATION_END
from casetide.plans.series import load_disease_points
from casetide.schemas import TableSpec
from casetide.sources.models import ModelStore
from casetide.sources.runs import Run
from casetide.sources.warehouse import Warehouse

# Minimum number of training points that gives enough candidates to use the full trial budget.
MIN_BUDGETED_POINTS = 20


def tuning_tag(run: Run) -> str:
    """Return the model store tag for a run's best parameters."""
    return f"tuned_{run.id}"


def _write_tuning_results(
    warehouse: Warehouse, run: Run, results: DataFrame, store: ModelStore
) -> None:
    """Write a JSON file per disease and save the best parameters to the model store for training.

    A disease with no successful candidate keeps its existing orders.
    """
    records = model_store.build_tuning_records(results, run.id, run.started_at)
    warehouse.table(schemas.TUNING_RESULTS).append(records)
    successful_records = records.filter(col("best_params").isNotNull())
    store.add(
        model_store.serialize_tuning_records(successful_records, run.started_at),
        tuning_tag(run),
    )


def tune_models(
    warehouse: Warehouse, run: Run, points: DataFrame, store: ModelStore
) -> DataFrame:
    """Run a full grid search per disease, report failed candidates and save the best parameters."""
    split = series.tuning_split(series.pack(points, BY_DISEASE))
    results = materialize(tuning.grid_search(split, BY_DISEASE))
    failed = results.select("disease", explode("failed").alias("orders"))
    warehouse.report(
        schemas.FAILED_CANDIDATES, failed.withColumns(sarima.order_lists())
    )
    _write_tuning_results(warehouse, run, results, store)
    return results


def sarima_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
    from_training_sets: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the quarterly grid search, scoring 432 candidates per disease on its last three months.

    Each disease's result replaces the previous one and is used by the next training run. Failed
    candidates are listed in ``failed_candidates``. No parameters are selected for a series with
    fewer than ten training points. If ``model_dir`` is set, the best parameters are written there.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    points = load_disease_points(warehouse, diseases, from_training_sets)
    with warehouse.run("sarima_tuning", diseases, from_training_sets, model_dir) as run:
        results = tune_models(
            warehouse, run, points, ModelStore(warehouse, model_dir).fill()
        )
    n_valid = col("n_holdout").alias("n_valid")
    return results.select("disease", "n_train", n_valid, "orders.*", "mse", "mae", "r2")


def budgeted_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
    from_training_sets: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Tune each disease's orders with a budget of 20 trials instead of the full grid.

    Twelve trials explore the search space and eight refine the best of them. The best parameters
    are saved in the same way as for the full grid search. Returns one row per trial.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    packed = series.pack(
        load_disease_points(warehouse, diseases, from_training_sets), BY_DISEASE
    )
    eligible_series = series.tuning_split(packed).filter(
        col("n_train") >= MIN_BUDGETED_POINTS
    )
    results = materialize(tuning.budgeted_search(eligible_series, BY_DISEASE))
    with warehouse.run(
        "budgeted_tuning", diseases, from_training_sets, model_dir
    ) as run:
        _write_tuning_results(
            warehouse, run, results, ModelStore(warehouse, model_dir).fill()
        )
    is_best = (col("trial_no") == col("best_trial_no")).alias("is_best")
    trials = results.select("disease", "n_train", "best_trial_no", inline("trials"))
    return trials.select("disease", "trial_no", "n_train", "orders.*", "mse", is_best)


def _run_backtest(
    warehouse: Warehouse,
    keys: Sequence[str],
    table_specs: tuple[TableSpec, TableSpec],
    diseases: list[str] | None,
    split_dates: tuple[date, date],
) -> DataFrame:
    predictions_table, scores_table = map(warehouse.table, table_specs)
    staging = only(warehouse.read(schemas.STAGING), "disease", diseases)
    predictions = tuning.backtest(
        series.pack(series.aggregate_weekly_points(staging, keys), keys),
        keys,
        *split_dates,
    )
    target_type = predictions_table.spec.schema["predicted_incidence"].dataType
    prediction_col = coalesce(col("predicted_incidence").try_cast(target_type), lit(0))
    stored_predictions = predictions_table.replace(
        predictions.withColumn("predicted_incidence", prediction_col)
    ).read()
    scores_table.replace(tuning.score_backtest(stored_predictions, keys))
    return stored_predictions


def fixed_split_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
    train_end: date = TRAIN_END,
    validation_end: date = VALIDATION_END,
) -> DataFrame:
    """Tune, refit and test a model with yearly seasonality per disease, using fixed split dates.

    Overwrites ``disease_backtest`` and ``disease_backtest_scores`` (MSE and R2 per series).
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table_specs = schemas.DISEASE_BACKTEST, schemas.DISEASE_BACKTEST_SCORES
    return _run_backtest(
        warehouse, BY_DISEASE, table_specs, diseases, (train_end, validation_end)
    )


def regional_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
    train_end: date = TRAIN_END,
    validation_end: date = VALIDATION_END,
) -> DataFrame:
    """Tune, refit and test a model with yearly seasonality per disease and region.

    Overwrites ``regional_backtest`` and ``regional_backtest_scores`` (MSE and R2 per series).
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table_specs = schemas.REGIONAL_BACKTEST, schemas.REGIONAL_BACKTEST_SCORES
    return _run_backtest(
        warehouse, BY_REGION, table_specs, diseases, (train_end, validation_end)
    )
