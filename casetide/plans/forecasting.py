"""Jobs that fit and store seasonal ARIMA models and generate forecasts."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, when

from casetide import schemas
from casetide.functions.dates import utc_timestamp
from casetide.operators import (
    baselines,
    model_store,
    registry,
    sarima,
    series,
    training,
)
from casetide.operators.baselines import HORIZON_WEEKS
from casetide.operators.frames import materialize, only, ensure_min_parallelism
from casetide.operators.joins import anti_join_stored
from casetide.operators.series import BY_DISEASE, BY_REGION
from casetide.plans.marts import AS_OF_DATE, RECENT_MONTHS
from casetide.plans.registry import register_models
from casetide.plans.series import load_disease_points
from casetide.sources.models import ModelStore
from casetide.sources.runs import Run
from casetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default run time for publishing, used as the model id prefix.
PUBLISHED_AT = datetime(2025, 1, 5, 23, 0)


def train_models(
    warehouse: Warehouse,
    run: Run,
    plan_df: DataFrame,
    store: ModelStore,
    now: datetime | None = None,
    stop_at_cutoff: bool = False,
) -> DataFrame:
    """Train, store and register a model for each ready disease, and return the models.

    ``plan_df`` is the materialized output of ``training.build_training_plan``. A directory-backed
    store only accepts models for numeric disease codes, which are registered with their file
    paths. Retries are idempotent because model ids and write tags are derived from the run.
    """
    now = now or run.started_at
    outcome = col("outcome")
    if store.folder:
        invalid_code = (outcome == "ready") & ~model_store.is_disease_code("disease")
        plan_df = plan_df.withColumn(
            "outcome", when(invalid_code, "not_a_code").otherwise(outcome)
        )
    fitted = materialize(
        training.train(ensure_min_parallelism(plan_df), run.id, now, stop_at_cutoff)
    )
    outcomes = plan_df.select("disease", outcome).union(
        fitted.select("disease", outcome)
    )
    warehouse.report(
        schemas.UNTRAINED_DISEASES, outcomes.filter(~outcome.isin("ready", "trained"))
    )

    models = fitted.filter(outcome == "trained")
    store.add(model_store.serialize_trained_models(models, now), run.id)
    if store.folder:
        models = models.withColumn(
            "model_path", concat(lit(f"{store.folder}/"), "model_path")
        )
    results = (
        warehouse.table(schemas.TRAINING_RESULTS).append(models, tag=run.id).read()
    )
    register_models(warehouse, results, now, store.folder)
    return models


def plan_and_train(
    warehouse: Warehouse, run: Run, points: DataFrame, store: ModelStore, **options
) -> DataFrame:
    """Build a training plan from the store's current tuned orders and run ``train_models``."""
    plan_df = materialize(training.build_training_plan(points, store.tuning_results()))
    return train_models(warehouse, run, plan_df, store, **options)


def _load_run_models(warehouse: Warehouse, run: Run, store: ModelStore) -> DataFrame:
    """Load the models trained by a run from the store."""
    results_table = warehouse.table(schemas.TRAINING_RESULTS)
    objects = store.added(run.id)
    model_keys = results_table.read_tagged(run.id).select("disease", "model_id")
    return model_store.load_models(
        model_store.with_metadata(model_keys, objects), objects
    )


def _build_prediction_log_rows(
    warehouse: Warehouse, loaded_models: DataFrame, now: datetime
) -> DataFrame:
    """Report unusable models and return forecasts from the rest as prediction log rows."""
    loaded_models = materialize(loaded_models)
    warehouse.report(
        schemas.UNUSABLE_MODELS, loaded_models.filter(col("reason").isNotNull())
    )
    usable_models = loaded_models.filter(col("reason").isNull())
    keep_cols = ["disease", "model_id", "last_training_date"]
    forecasts = sarima.forecast_from_stored_models(
        usable_models, keep_cols, HORIZON_WEEKS
    )
    inference_hour = utc_timestamp(now.replace(minute=0, second=0, microsecond=0))
    return series.explode_forecasts(forecasts, "last_training_date").withColumn(
        "inference_date", inference_hour
    )


def log_run_forecasts(warehouse: Warehouse, run: Run, store: ModelStore) -> DataFrame:
    """Idempotently log forecasts from a run's stored models and return the logged rows."""
    forecasts = _build_prediction_log_rows(
        warehouse, _load_run_models(warehouse, run, store), run.started_at
    )
    logged = warehouse.table(schemas.PREDICTIONS).append(
        forecasts, run.id, extra=["horizon"]
    )
    return logged.read()[
        ["disease", "horizon", "target_date", "model_id", "predicted_occurrence"]
    ]


def log_latest_forecasts(
    warehouse: Warehouse, objects: DataFrame, now: datetime
) -> DataFrame:
    """Forecast with each disease's latest model in ``objects``, logging only new forecasts."""
    models = model_store.load_models(model_store.get_latest_models(objects), objects)
    forecasts = materialize(_build_prediction_log_rows(warehouse, models, now))
    predictions = warehouse.table(schemas.PREDICTIONS)
    dedup_keys = ["disease", "model_id", "target_date", "predicted_occurrence"]
    predictions.append(anti_join_stored(forecasts, predictions.read(), dedup_keys))
    return forecasts.select(
        "disease", "horizon", "model_id", "target_date", "predicted_occurrence"
    )


def training_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Join each disease's series to its stored tuning result and report training readiness.

    The outcome is one of ``ready``, ``no_file``, ``bad_params`` or ``too_short``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tuning_results = ModelStore(warehouse, model_dir).tuning_results()
    return training.build_training_plan(
        load_disease_points(warehouse), tuning_results
    ).select(
        "disease",
        get("dates", 0).alias("first_date"),
        "last_date",
        "n_train",
        col("n_holdout").alias("n_test"),
        "outcome",
        "orders.*",
    )


def sarima_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
    from_training_sets: bool = False,
    model_dir: str | None = None,
    stop_at_cutoff: bool = False,
) -> DataFrame:
    """Train and register a model per disease using tuned orders, scored on the last three months.

    Diseases that are not ready, or whose fit fails, are reported in ``untrained_diseases``. If
    ``model_dir`` is set, tuned orders are read from it and models are written to it.
    ``stop_at_cutoff`` excludes the three holdout months from the stored models entirely, for
    comparison with legacy logs whose forecasts were generated that way.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    points = load_disease_points(warehouse, diseases, from_training_sets)
    options = diseases, from_training_sets, model_dir, stop_at_cutoff
    with warehouse.run("sarima_training", *options) as run:
        store = ModelStore(warehouse, model_dir).fill()
        models = plan_and_train(
            warehouse, run, points, store, stop_at_cutoff=stop_at_cutoff
        )
    orders = (
        registry.format_order(name).alias(name)
        for name in ("arima_order", "seasonal_order")
    )
    return models.select(
        "disease",
        "model_id",
        *orders,
        "n_train",
        "n_test",
        "last_training_date",
        *registry.METRICS,
    )


def model_store_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_time: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Train a model per ready disease, write model and metadata files, and forecast from them.

    ``model_dir`` (default: ``model_files`` in the output directory) is seeded from ``model_store``
    on first use. Tuned orders are read from it and files are written to it. Returns each new model
    as reloaded from the store, with its eight forecasts and whether it is the disease's latest.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore.in_folder(warehouse, model_dir)
    with warehouse.run("model_store_publish", store.folder, run_time) as run:
        plan_and_train(
            warehouse, run, load_disease_points(warehouse), store, now=run_time
        )

    new_models = _load_run_models(warehouse, run, store)
    columns = new_models.drop("has_metadata", "reason").columns
    latest_ids = model_store.get_latest_model_ids(
        store.model_paths()
    ).withColumnRenamed("model_id", "newest")
    return (
        sarima.forecast_from_stored_models(new_models, columns, HORIZON_WEEKS)
        .join(latest_ids, "disease")
        .select(
            *columns,
            col("forecast").alias("forecasts"),
            "n_models",
            (col("model_id") == col("newest")).alias("is_latest"),
        )
    )


def latest_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each disease's latest stored model and its last training date.

    The latest model has the highest id. The date is null if its metadata is missing or corrupt.
    """
    store = ModelStore(Warehouse(spark, data_dir, output_dir), model_dir)
    return model_store.get_latest_models(store.read())


def latest_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Forecast eight weeks with each disease's latest stored model and log the predictions.

    Forecasts already in the log are not appended again. Models with no training date or a
    corrupt body are reported in ``unusable_models``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    objects = ModelStore(warehouse, model_dir).read()
    return log_latest_forecasts(warehouse, objects, run_time or datetime.now(UTC))


def _with_default_orders(packed: DataFrame) -> DataFrame:
    with_orders = packed.withColumn("orders", sarima.orders(*sarima.DEFAULT_ORDERS))
    return with_orders.withColumn(
        "is_long", col("n_points") >= sarima.min_required_points()
    )


def sarima_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit SARIMA (1,1,1)(1,1,1,52) to each disease with enough history and store the coefficients.

    Requires at least 169 points. Each row of ``sarima_coefficients`` also includes the sum of
    squared one-step errors for both the fitted coefficients and all-zero coefficients.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    packed = _with_default_orders(
        series.pack(load_disease_points(warehouse), BY_DISEASE)
    )
    keep_cols = ["disease", "n_points"]
    outputs = [*sarima.COEFFICIENTS, "sse_start", "sse"]
    eligible_series = ensure_min_parallelism(materialize(packed.filter("is_long")))
    fitted = sarima.fit(
        eligible_series, keep_cols, "cases", outputs=outputs, probe=True
    )
    fitted = fitted.withColumns({name: get(name, 0) for name in sarima.COEFFICIENTS})
    return warehouse.table(schemas.SARIMA_COEFFICIENTS).replace(fitted).read()


def regional_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region: str | None = None,
    weeks: int = 10,
) -> DataFrame:
    """Forecast with a separate SARIMA (1,1,1)(1,1,1,52) model per disease and region.

    Covers all regions unless ``region`` is set. Series too short for the model are reported in
    ``short_series``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging = only(warehouse.read(schemas.STAGING), "region_name", region)
    packed = series.pack(series.aggregate_weekly_points(staging, BY_REGION), BY_REGION)
    packed = _with_default_orders(materialize(packed.drop("dates")))
    warehouse.report(schemas.SHORT_SERIES, packed.filter(~col("is_long")))
    keep_cols = [*BY_REGION, "n_points", "last_date"]
    eligible_series = ensure_min_parallelism(packed.filter("is_long"))
    forecasts = series.explode_forecasts(
        sarima.fit(eligible_series, keep_cols, "cases", weeks)
    )
    return forecasts.select(
        *BY_REGION, "horizon", "n_points", "target_date", "predicted_occurrence"
    )


def recent_history_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF_DATE,
    weeks: int = 4,
    min_points: int = 12,
) -> DataFrame:
    """Forecast each disease from its last six months only and append to ``recent_forecasts``.

    Six months is too short to estimate yearly seasonality, so the model is ARIMA (1,1,0).
    Rerunning for the same as-of date supersedes that date's forecasts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    recent = series.filter_recent_months(
        warehouse.read(schemas.STAGING), as_of, RECENT_MONTHS
    )
    points = series.aggregate_weekly_points(recent)
    forecasts = baselines.ar1_without_drift(
        points, BY_DISEASE, weeks, min_points
    ).withColumns(
        {"as_of": lit(as_of), "weekly_incidence": col("forecast").try_cast("bigint")}
    )
    stored = warehouse.table(schemas.RECENT_FORECASTS).append(forecasts).read()
    if stored.isEmpty():
        log.warning("no disease has %d recent weeks as of %s", min_points, as_of)
    return stored.drop("as_of")
