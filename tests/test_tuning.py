"""Tests for SARIMA order tuning and the backtests that use it."""

import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, sort_array

from casetide import plans, schemas
from casetide.operators import sarima, series, tuning
from casetide.operators.sarima import ORDER_FIELDS
from casetide.operators.series import BY_DISEASE, TRAIN_END, VALIDATION_END
from casetide.sources.warehouse import Warehouse
from tests import by_hand
from tests.awkward import BASE_TIMESTAMP
from tests.support import (
    LAST_SATURDAY,
    assert_same_rows,
    make_staging_rows,
    run_with_injected_failures,
)


def orders_of(row):
    return tuple(row[name] for name in ORDER_FIELDS)


def min_required_observations(p, d, q, seasonal_p, seasonal_d, seasonal_q, s):
    return 10 + p + d + q + (seasonal_p + seasonal_d + seasonal_q) * s


def split_train_validation(values):
    is_train = values.index < by_hand.get_cutoff_date(values)
    return values[is_train].to_numpy(), values[~is_train].to_numpy()


def forecast_by_differencing(history, steps, orders):
    """Return the forecast of a differencing-only model, or None if it has AR or MA terms."""
    p, d, q, seasonal_p, seasonal_d, seasonal_q, s = orders
    if p or q or seasonal_p or seasonal_q:
        return None
    return by_hand.forecast(steps, history, d=d, seasonal_d=seasonal_d, s=s)


def test_grids_have_432_and_64_candidates():
    assert (len(set(tuning.FULL_GRID)), len(set(tuning.YEARLY_GRID))) == (432, 64)


def test_grid_search_matches_brute_force(spark, tables):
    counts = 500 + 20 * by_hand.simulate_sarima(
        130, 5, s=12, ar=[0.5], seasonal_ar=[0.7]
    )
    data_dir = tables({schemas.STAGING: make_staging_rows("1", counts)})
    train, valid = split_train_validation(by_hand.load_series(data_dir)["1"])
    candidates = [
        (c,) for c in tuning.FULL_GRID if min_required_observations(*c) <= len(train)
    ]
    candidates_df = spark.createDataFrame(candidates, f"orders {sarima.ORDERS_TYPE}")
    fitted = sarima.fit(candidates_df, ["orders"], lit(train), len(valid)).collect()
    min_mse, orders = min(
        (by_hand.mse(valid, row.forecast), tuple(row.orders)) for row in fitted
    )

    best_model = plans.sarima_tuning(spark, data_dir).first()
    assert (orders_of(best_model), best_model.mse) == (orders, pytest.approx(min_mse))


def test_grid_search_breaks_ties_by_lowest_orders(spark, tables):
    rows = make_staging_rows("zero", [0] * 90) + make_staging_rows(
        "cycle", [3, 9, 4, 1] * 25
    )
    best_models = plans.sarima_tuning(spark, tables({schemas.STAGING: rows})).collect()
    assert {row.disease: (orders_of(row), row.mse, row.r2) for row in best_models} == {
        "zero": ((0, 0, 0, 0, 0, 0, 4), 0.0, 1.0),
        "cycle": ((0, 0, 0, 0, 1, 0, 4), 0.0, 1.0),
    }


def test_failed_candidates_are_reported_without_affecting_others(spark):
    rows = [
        ("huge", [1e200] * 12, [1e200], 12),
        ("broken", [float("nan")] * 11, [1e200], 11),
    ]
    schema = (
        "disease string, train array<double>, holdout array<double>, n_train bigint"
    )
    grid = [(0, 0, 0, 0, 0, 0, 4), (0, 1, 0, 0, 0, 0, 4), (1, 0, 0, 0, 0, 0, 4)]
    result = tuning.grid_search(spark.createDataFrame(rows, schema), BY_DISEASE, grid)
    assert_same_rows(
        result.select("disease", "orders", sort_array("failed")),
        [("huge", grid[1], [grid[0], grid[2]]), ("broken", None, grid)],
    )


def test_tuning_results_are_upserted_and_used_for_training(spark, tables, output_dir):
    data_dir = tables(
        {
            schemas.STAGING: make_staging_rows("01", [3, 9, 4, 1] * 20)
            + make_staging_rows("2", [5] * 50)
        }
    )
    plans.training_set_export(spark, data_dir, output_dir)
    plans.sarima_tuning(spark, data_dir, output_dir, from_training_sets=True)
    [json_path] = Path(output_dir).glob("tuning_results/*/disease=01/*.json")
    record = json.loads(json_path.read_text())
    assert (
        " ".join(record)
        == "disease_code model_id created_at best_params MSE MAE R_squared"
    )
    assert record["best_params"] == dict(zip("pdqPDQs", (0, 0, 0, 0, 1, 0, 4)))

    assert (
        plans.sarima_tuning(spark, data_dir, output_dir, diseases=["01"]).count() == 1
    )
    current = (
        Warehouse(spark, data_dir, output_dir).read(schemas.TUNING_RESULTS).collect()
    )
    assert sorted(row.disease for row in current) == ["01", "2"]
    assert record["model_id"] not in {row.model_id for row in current}
    training_plan = plans.training_plan(spark, data_dir, output_dir)
    assert_same_rows(
        training_plan.select("outcome", "seasonal_d", "s"), [("ready", 1, 4)] * 2
    )


def test_retunes_only_diseases_with_high_forecast_error(spark, tables, output_dir):
    cycle = [30, 90, 40, 10]
    predictions = {"1": [21.0, 21.0], "2": [20.0, float("nan")], "unstaged": [500.0]}
    data_dir = tables(
        {
            schemas.STAGING: [
                row
                for disease in "123"
                for row in make_staging_rows(disease, cycle * 20)
            ],
            schemas.PREDICTIONS: [
                (f"old {disease}", BASE_TIMESTAMP, LAST_SATURDAY, value, disease)
                for disease, values in predictions.items()
                for value in values
            ],
        }
    )
    result, _ = run_with_injected_failures(
        lambda: plans.retune_failing_models(spark, data_dir, output_dir)
    )
    [(model_id, *_)] = (
        Warehouse(spark, data_dir, output_dir).read(schemas.MODEL_RUNS).collect()
    )
    assert_same_rows(
        result.drop("target_date"),
        [
            ("1", h, model_id, float(value), "old 1", 121.0)
            for h, value in enumerate(cycle * 2, 1)
        ],
    )


def test_budgeted_tuning_runs_twenty_deterministic_trials(spark, sample_dir):
    result = plans.budgeted_tuning(spark, sample_dir)
    trials = defaultdict(list)
    for row in result.orderBy("trial_no").collect():
        trials[row.disease].append(row)
    splits = {
        key: split_train_validation(values)
        for key, values in by_hand.load_series(sample_dir).items()
    }
    assert set(trials) == {
        key for key, (train, _) in splits.items() if len(train) >= 20
    }
    for disease, rows in trials.items():
        train, valid = splits[disease]
        assert [row.trial_no for row in rows] == list(range(1, 21))
        assert len(set(map(orders_of, rows)) & set(tuning.FULL_GRID)) == 20
        best = min(rows, key=lambda row: row.mse)
        assert [row for row in rows if row.is_best] == [best]
        assert best.mse <= by_hand.mse(valid, train[-1]) * (1 + 1e-12)
        for row in rows:
            assert (
                min_required_observations(*orders_of(row)) <= row.n_train == len(train)
            )
            if (
                expected_forecast := forecast_by_differencing(
                    train, len(valid), orders_of(row)
                )
            ) is not None:
                assert row.mse == pytest.approx(by_hand.mse(valid, expected_forecast))
    assert_same_rows(plans.budgeted_tuning(spark, sample_dir), result)


def test_budgeted_tuning_runs_twenty_trials_at_minimum_series_length(spark, tables):
    rows = make_staging_rows("just enough", range(34)) + make_staging_rows(
        "too short", range(33)
    )
    result = plans.budgeted_tuning(spark, tables({schemas.STAGING: rows}))
    assert_same_rows(result.select("disease", "n_train"), [("just enough", 20)] * 20)


@pytest.mark.parametrize("by_region", [False, True])
def test_backtests_cover_test_weeks_and_are_comparable_to_naive_baseline(
    spark, sample_dir, output_dir, by_region
):
    job = plans.regional_backtest if by_region else plans.fixed_split_backtest
    rows_by_series = defaultdict(list)
    for row in job(spark, sample_dir, output_dir).orderBy("week_ending").collect():
        rows_by_series[row[:2] if by_region else row.disease].append(row)
    spec = (
        schemas.REGIONAL_BACKTEST_SCORES
        if by_region
        else schemas.DISEASE_BACKTEST_SCORES
    )
    scores = Warehouse(spark, sample_dir, output_dir).read(spec).collect()
    stored_mse = {row[:2] if by_region else row.disease: row.mse for row in scores}

    within_tolerance = []
    for key, values in by_hand.load_series(sample_dir, by_region).items():
        n_train = (values.index <= TRAIN_END).sum()
        history = values[values.index <= VALIDATION_END]
        test = values[values.index > VALIDATION_END]
        if n_train < 12 or len(history) == n_train or test.empty:
            assert key not in rows_by_series
            continue
        assert [
            (r.week_ending, r.original_incidence) for r in rows_by_series[key]
        ] == list(test.items())
        [orders] = {(*row.best_orders, 52) for row in rows_by_series[key]}
        assert (
            orders in tuning.YEARLY_GRID
            and min_required_observations(*orders) <= n_train
        )
        predicted = [row.predicted_incidence for row in rows_by_series[key]]
        assert predicted == list(map(round, predicted))
        if (
            expected_forecast := forecast_by_differencing(history, len(test), orders)
        ) is not None:
            assert predicted == list(expected_forecast)
        assert stored_mse[key] == pytest.approx(by_hand.mse(test, predicted))
        within_tolerance.append(
            by_hand.mae(test, predicted) <= 1.25 * by_hand.mae(test, history.iloc[-1])
        )
    assert len(within_tolerance) >= 15 and np.mean(within_tolerance) >= 0.5


def test_backtest_has_no_test_set_leakage(spark):
    history = np.random.default_rng(2).poisson(40, size=140).tolist()
    last_week = date(2024, 8, 24)
    rows = make_staging_rows(
        "a", history + [1] * 4, last=last_week
    ) + make_staging_rows("b", history + [900] * 4, last=last_week)
    points = series.aggregate_weekly_points(
        spark.createDataFrame(rows, schemas.STAGING.schema)
    )
    predictions = tuning.backtest(series.pack(points, BY_DISEASE), BY_DISEASE).collect()
    assert len(predictions) == 8
    assert (
        len(
            {
                (row.week_ending, row.predicted_incidence, *row.best_orders)
                for row in predictions
            }
        )
        == 4
    )
