"""Scheduled jobs that share a model directory: quarterly tuning and weekly backfill.

Runs are identified by their run time, so a rerun resumes without repeating completed work.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from casetide import schemas, views
from casetide.operators import loads, model_store, sarima, training
from casetide.operators.frames import rebalance_for_write, materialize
from casetide.plans.forecasting import (
    log_run_forecasts,
    log_latest_forecasts,
    train_models,
)
from casetide.plans.series import load_disease_points
from casetide.plans.tuning import tune_models, tuning_tag
from casetide.sources.models import ModelStore
from casetide.sources.runs import Run
from casetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default run time for the quarterly cycle, and time of day for weekly cycles.
QUARTER_START = datetime(2025, 1, 1)
CYCLE_RUN_TIME = time(23)


def _forecasts_by_horizon() -> Column:
    sorted_forecasts = sort_array(
        collect_list(struct("horizon", "predicted_occurrence"))
    )
    return sorted_forecasts["predicted_occurrence"].alias("forecasts")


def quarterly_model_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_time: datetime = QUARTER_START,
) -> DataFrame:
    """Tune, train and forecast for every disease with a numeric code.

    ``model_dir`` is seeded from ``model_store`` on first use. Each stage reads the files written
    by the previous one. The stages (``sarima_tuning``, ``model_store_publish`` and
    ``latest_model_forecast``) can also be run individually against the directory. Returns one row
    per disease with its training readiness before and after tuning, its orders, the new best
    candidate's MSE, its latest model and that model's eight logged forecasts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore.in_folder(warehouse, model_dir)
    run = warehouse.run_at("quarterly_model_cycle", run_time, store.folder)
    points = materialize(
        load_disease_points(warehouse).filter(model_store.is_disease_code("disease"))
    )
    pre_tuning_table = warehouse.table(schemas.OUTCOMES_BEFORE_TUNING)

    def build_plan() -> DataFrame:
        return training.build_training_plan(points, store.tuning_results())

    run.stage("survey", lambda: pre_tuning_table.replace(build_plan(), run.id))
    run.stage("tune", lambda: tune_models(warehouse, run, points, store))
    run.stage(
        "train", lambda: train_models(warehouse, run, materialize(build_plan()), store)
    )
    objects = store.read()
    forecasts = log_latest_forecasts(warehouse, objects, run.started_at)

    post_tuning_plan = training.build_training_plan(points, objects).select(
        "disease",
        col("outcome").alias("outcome_after"),
        when(col("orders").isNotNull(), array(*sarima.order_values())).alias("orders"),
    )
    return (
        pre_tuning_table.read_tagged(run.id)
        .withColumnRenamed("outcome", "outcome_before")
        .join(post_tuning_plan, "disease")
        .join(
            model_store.extract_tuning_mse(store.added(tuning_tag(run))),
            "disease",
            "left",
        )
        .join(
            model_store.get_latest_models(objects).drop("has_metadata"),
            "disease",
            "left",
        )
        .join(
            forecasts.groupBy("disease").agg(_forecasts_by_horizon()), "disease", "left"
        )
        .fillna(0, "n_models")
    )


def weekly_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Backfill pending weekly cycles in date order: load each batch, then train and forecast.

    A cycle covers the parsed rows of all jobs whose ids share a date prefix. It runs as of 23:00
    that day, so no later counts leak into its models. Invalid rows and rows from undated jobs go
    to ``rejected_rows``. Completed cycles are recorded in ``round_summaries`` and skipped on rerun.
    Returns the inserted row count and a snapshot of the series and models per cycle and disease.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore.in_folder(warehouse, model_dir)
    summaries = warehouse.table(schemas.ROUND_SUMMARIES)
    batches = warehouse.read(schemas.PARSED_BATCHES)
    warehouse.report(
        schemas.REJECTED_ROWS, loads.find_unloadable_rows(batches), covers=batches
    )
    warehouse.attach(views.WEEKLY_SERIES)
    for run_date in loads.list_job_dates(batches):
        run = warehouse.run_at(
            "weekly_catch_up", datetime.combine(run_date, CYCLE_RUN_TIME)
        )
        if not summaries.find_write(run.id):
            summaries.append(
                _run_weekly_cycle(warehouse, store, run, batches, run_date), run.id
            )
    return summaries.read()


def _run_weekly_cycle(
    warehouse: Warehouse,
    store: ModelStore,
    run: Run,
    batches: DataFrame,
    run_date: date,
) -> DataFrame:
    """Run or resume one weekly cycle and return a summary of the resulting state."""
    staging = warehouse.table(schemas.STAGING)
    batch = loads.filter_valid_rows(
        batches.filter(col("job_id").startswith(loads.format_job_id_prefix(run_date)))
    )
    inserted = staging.find_write(run.id) or staging.append(
        rebalance_for_write(loads.find_new_rows(batch, staging.read())), run.id
    )
    log.info("round of %s: %d rows added to staging", run_date, inserted.count())

    plan_df = materialize(
        training.build_training_plan(
            load_disease_points(warehouse), store.tuning_results()
        )
    )
    run.stage("train", lambda: train_models(warehouse, run, plan_df, store))
    forecasts = log_run_forecasts(warehouse, run, store)

    insert_counts = (
        inserted.read().groupBy("disease").agg(count("*").alias("n_inserted"))
    )
    total_cases = aggregate("cases", lit(0).cast("bigint"), lambda acc, x: acc + x)
    model_counts = model_store.get_latest_model_ids(store.model_paths()).drop(
        "model_id"
    )
    model_forecasts = forecasts.groupBy("disease", "model_id").agg(
        _forecasts_by_horizon()
    )
    # Use sort-merge joins: every input has one row per disease, so none is worth broadcasting
    # through the driver on each cycle.
    return (
        plan_df.withColumns(
            {"run_date": lit(run_date), "total_occurrences": total_cases}
        )
        .join(insert_counts.hint("merge"), "disease", "left")
        .join(model_counts.hint("merge"), "disease", "left")
        .join(model_forecasts.hint("merge"), "disease", "left")
        .fillna(0, ["n_inserted", "n_models"])
    )
