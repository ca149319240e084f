"""Quarterly, weekly and per-stage tuning, training and forecasting on a shared model directory."""

import json
from datetime import date, datetime

import pytest

from casetide import plans, schemas
from casetide.sources.models import ModelStore
from casetide.sources.warehouse import Warehouse
from tests.awkward import BASE_TIMESTAMP, make_model_objects, make_tuning_object
from tests.support import (
    assert_same_rows,
    make_staging_rows,
    run_with_injected_failures,
)

SEASONAL_PATTERN = [5, 9, 2, 7]
RANDOM_WALK_ORDERS = (0, 1, 0, 0, 0, 0, 4)
SEASONAL_NAIVE_ORDERS = [0, 0, 0, 0, 1, 0, 4]


def contents(directory) -> dict[str, str]:
    file_paths = (path for path in directory.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_text() for path in file_paths}


@pytest.fixture
def stored_objects() -> list[tuple]:
    tuning_objects = [
        make_tuning_object(code, *RANDOM_WALK_ORDERS) for code in ("1", "3", "Pox")
    ]
    return (
        tuning_objects
        + make_model_objects("1", "2024")
        + make_model_objects("4", "2026", day="never")
    )


@pytest.fixture
def data_dir(tables, stored_objects) -> str:
    staging_rows = [
        row
        for code in ("1", "2", "4", "Pox")
        for row in make_staging_rows(code, SEASONAL_PATTERN * 8)
    ]
    staging_rows += make_staging_rows("3", [1])
    return tables({schemas.STAGING: staging_rows, schemas.MODEL_STORE: stored_objects})


def test_quarterly_cycle_recovers_from_failures(
    spark, data_dir, stored_objects, tmp_path, output_dir
):
    model_dir = tmp_path / "models"

    def run_cycle():
        return plans.quarterly_model_cycle(spark, data_dir, output_dir, str(model_dir))

    result = run_with_injected_failures(run_cycle)[0].toArrow()
    last_training_date = date(2024, 11, 23)
    expected_forecasts = [float(n) for n in SEASONAL_PATTERN * 2]
    assert_same_rows(
        result.drop("model_id"),
        [
            (
                "1",
                "ready",
                "ready",
                SEASONAL_NAIVE_ORDERS,
                0.0,
                2,
                last_training_date,
                expected_forecasts,
            ),
            (
                "2",
                "no_file",
                "ready",
                SEASONAL_NAIVE_ORDERS,
                0.0,
                1,
                last_training_date,
                expected_forecasts,
            ),
            ("3", "too_short", "too_short", RANDOM_WALK_ORDERS, None, 0, None, None),
            ("4", "no_file", "ready", SEASONAL_NAIVE_ORDERS, 0.0, 2, None, None),
        ],
    )
    files = contents(model_dir)
    changed_paths = [path for path, _, body in stored_objects if files[path] != body]
    assert (
        changed_paths == ["tuning_results/1/1_params.json"]
        and len(files) == len(stored_objects) + 8
    )

    assert_same_rows(run_cycle(), result)
    assert contents(model_dir) == files
    warehouse = Warehouse(spark, data_dir, output_dir)
    prediction_counts = (
        warehouse.read(schemas.PREDICTIONS).groupBy("disease", "inference_date").count()
    )
    assert_same_rows(
        prediction_counts, [(code, datetime(2025, 1, 1), 8) for code in "12"]
    )
    registered_paths = [
        row.model_path for row in warehouse.read(schemas.MODEL_RUNS).collect()
    ]
    assert sorted(registered_paths) == sorted(
        map(str, model_dir.glob("models/*/202501010000-*.model"))
    )
    assert_same_rows(warehouse.read(schemas.UNTRAINED_DISEASES), [("3", "too_short")])


def test_separate_sessions_share_state_only_through_model_dir(
    spark, data_dir, tmp_path
):
    model_dir = str(tmp_path / "models")
    plans.sarima_tuning(
        spark.newSession(), data_dir, diseases=["2"], model_dir=model_dir
    )
    weekly_forecasts = plans.weekly_train_and_predict(
        spark.newSession(), data_dir, model_dir=model_dir
    )
    latest_forecasts = plans.latest_model_forecast(
        spark.newSession(), str(tmp_path), model_dir=model_dir
    )
    assert_same_rows(
        latest_forecasts.select(weekly_forecasts.columns), weekly_forecasts
    )
    expected = [("1", h, 7.0) for h in range(1, 9)]
    expected += [
        ("2", h, float(n)) for h, n in enumerate(SEASONAL_PATTERN * 2, start=1)
    ]
    assert_same_rows(
        latest_forecasts.select("disease", "horizon", "predicted_occurrence"), expected
    )


def test_model_dir_is_populated_once_and_rejects_unsafe_paths(
    spark, tables, tmp_path, output_dir
):
    # Synthetic malicious paths.
    unsafe_paths = ["../escaped", "/rooted", "a//b", "_hidden", "c:d", "x" * 300]
    paths = ["kept.json", "new.gz", "a", "a/", "a/file", *unsafe_paths]
    warehouse = Warehouse(
        spark,
        tables(
            {schemas.MODEL_STORE: [(path, BASE_TIMESTAMP, "given") for path in paths]}
        ),
        output_dir,
    )
    model_dir = tmp_path / "models"
    model_dir.mkdir()
    (model_dir / "kept.json").write_text("mine")
    store = ModelStore(warehouse, str(model_dir)).fill()
    expected = {"kept.json": "mine", "new.gz": "given", "a/file": "given"}
    assert contents(model_dir) == expected and not (tmp_path / "escaped").exists()
    assert_same_rows(store.read().drop("updated_at"), expected.items())
    expected_rejections = [
        ("a", "is_folder"),
        ("a/", "is_folder"),
        *((path, "bad_name") for path in unsafe_paths),
    ]
    assert_same_rows(warehouse.read(schemas.UNFILED_OBJECTS), expected_rejections)

    (model_dir / "new.gz").unlink()
    store.fill()
    assert "new.gz" not in contents(model_dir)


def test_pending_batches_are_processed_in_order_exactly_once(
    spark, tables, tmp_path, output_dir
):
    def make_batch_row(
        job_id: str, disease: str, count: int | None, week_ending: str
    ) -> tuple:
        return job_id, BASE_TIMESTAMP, disease, "Ash", count, week_ending

    first_batch = [
        make_batch_row("20241201_a", "1", 10, "2024-11-30"),
        make_batch_row("20241201_b", "1", 20, "2024-11-30"),
        make_batch_row("20241201_b", "1", 99, "2024-11-23"),
        make_batch_row("20241301_undated", "1", 5, "2024-12-28"),
    ]
    second_batch = [
        make_batch_row("20241208_a", "1", 99, "2024-11-30"),
        make_batch_row("20241208_a", "1", 4, "2024-12-07"),
        make_batch_row("20241208_a", "2", 6, "2024-12-07"),
        make_batch_row("20241208_a", "2", None, "2024-11-30"),
    ]
    model_objects = [
        make_tuning_object("1", *RANDOM_WALK_ORDERS),
        *make_model_objects("1", "2026"),
    ]
    initial_tables = {
        schemas.STAGING: make_staging_rows("1", [1] * 30),
        schemas.MODEL_STORE: model_objects,
    }
    data_dir = tables(initial_tables | {schemas.PARSED_BATCHES: first_batch})
    model_dir = tmp_path / "models"

    def run_catch_up():
        return plans.weekly_catch_up(spark, data_dir, output_dir, str(model_dir))

    first_run_rows = run_with_injected_failures(run_catch_up)[0].collect()
    tables({schemas.PARSED_BATCHES: first_batch + second_batch})
    rows = sorted(run_catch_up().collect())
    assert rows[:1] == first_run_rows and sorted(run_catch_up().collect()) == rows
    assert [(*row[:8], row.forecasts) for row in rows] == [
        (date(2024, 12, 1), "1", 2, 31, date(2024, 11, 30), 60, "ready", 2, [30.0] * 8),
        (date(2024, 12, 8), "1", 1, 32, date(2024, 12, 7), 64, "ready", 3, [4.0] * 8),
        (date(2024, 12, 8), "2", 1, 1, date(2024, 12, 7), 6, "no_file", 0, None),
    ]
    metadata = json.loads(
        contents(model_dir)[f"models/model_for_1/{rows[0].model_id}_metadata.json"]
    )
    assert rows[0].model_id.startswith("202412012300-")
    assert metadata["last_training_date"] == "2024-11-30"

    warehouse = Warehouse(spark, data_dir, output_dir)
    prediction_counts = (
        warehouse.read(schemas.PREDICTIONS).groupBy("inference_date").count()
    )
    assert_same_rows(
        prediction_counts, [(datetime(2024, 12, day, 23), 8) for day in (1, 8)]
    )
    rejected_rows = warehouse.read(schemas.REJECTED_ROWS)
    assert_same_rows(rejected_rows[["reason"]], zip(["null", "undated_job"]))
    assert warehouse.read(schemas.MODEL_RUNS).count() == 2
    total = spark.newSession().sql("SELECT sum(total_occurrences) FROM weekly_series")
    assert total.first()[0] == 70
