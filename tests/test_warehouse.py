"""Tests for state that persists across jobs: warehouse tables, views and model files."""

import json
from datetime import date
from pathlib import Path

import pytest

from casetide import plans, schemas
from casetide.plans.loads_sql import WEEKLY_REPORT_ETL
from casetide.sources.warehouse import Warehouse
from tests import awkward, by_hand
from tests.support import (
    assert_same_rows,
    make_staging_rows,
    run_with_injected_failures,
)


def write_files(folder: Path, objects: list[tuple]) -> str:
    for path, _, body in objects:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(body)
    return str(folder)


def test_published_models_can_be_reloaded_for_forecasting(
    spark, tables, tmp_path, output_dir
):
    counts = [20 + n % 4 * 3 + n % 7 for n in range(60)]
    codes = ["1", "2", "../name"]
    objects = [awkward.make_tuning_object(code, 1, 1, 1, 1, 0, 0, 4) for code in codes]
    objects += awkward.make_model_objects("1", "2024") + awkward.make_model_objects(
        "2", "2026"
    )
    staging = [row for code in [*codes, "3"] for row in make_staging_rows(code, counts)]
    data_dir = tables({schemas.STAGING: staging, schemas.MODEL_STORE: objects})
    model_dir = tmp_path / "the é store"
    published, _ = run_with_injected_failures(
        lambda: plans.model_store_publish(spark, data_dir, output_dir, str(model_dir))
    )
    first, second = sorted(published.collect())
    assert [(m.n_models, m.is_latest) for m in (first, second)] == [
        (2, True),
        (2, False),
    ]
    assert first.model_id.startswith("202501052300-") and first.history == counts[-6:]
    model = {name: first[name] for name in published.columns[3:12]}
    assert first.forecasts == pytest.approx(list(by_hand.forecast(8, **model)))

    assert (
        len(list(model_dir.glob("models/*/*"))) == 8
        and not (tmp_path / "name").exists()
    )
    reloaded = plans.latest_models(spark, str(tmp_path), model_dir=str(model_dir))
    assert_same_rows(
        reloaded[["disease", "n_models"]], published[["disease", "n_models"]]
    )
    runs = Warehouse(spark, data_dir, output_dir).read(schemas.MODEL_RUNS)
    ((path,),) = runs.filter("disease_code = '1'").select("model_path").collect()
    metadata = json.loads(Path(path.replace(".model", "_metadata.json")).read_text())
    assert metadata == dict(
        last_training_date="2024-11-23", model_id=first[1], disease_code="1"
    )
    forecasts = plans.latest_model_forecast(
        spark.newSession(), str(tmp_path), model_dir=str(model_dir)
    )
    disease_forecasts = forecasts.filter("disease = '1'").select(
        "horizon", "predicted_occurrence"
    )
    assert_same_rows(disease_forecasts, enumerate(first.forecasts, start=1))


def test_newly_trained_model_becomes_latest_in_model_dir(spark, tables, tmp_path):
    objects = [
        awkward.make_tuning_object("1", 0, 3, 0, 0, 0, 0, 4),
        *awkward.make_model_objects("1", "2020"),
    ]
    model_dir = write_files(tmp_path / "store", objects)
    data_dir = tables(
        {schemas.STAGING: make_staging_rows("1", [n * n for n in range(40)])}
    )
    model_id = (
        plans.sarima_training(spark, data_dir, model_dir=model_dir).first().model_id
    )
    forecasts = plans.latest_model_forecast(spark, data_dir, model_dir=model_dir)
    expected = [(model_id, float(n * n)) for n in range(40, 48)]
    assert_same_rows(forecasts.select("model_id", "predicted_occurrence"), expected)


def test_empty_objects_are_counted_in_both_model_dir_and_table(spark, tables, tmp_path):
    empty_paths = ["models/model_for_1/2025.model", "tuning_results/1/1_params.json"]
    objects = awkward.make_model_objects("1", "2020") + [
        (path, awkward.BASE_TIMESTAMP, "") for path in empty_paths
    ]
    data_dir = tables(
        {schemas.STAGING: make_staging_rows("1", [1]), schemas.MODEL_STORE: objects}
    )
    for model_dir in (None, write_files(tmp_path / "store", objects)):
        latest_model = plans.latest_models(spark, data_dir, model_dir=model_dir).first()
        assert (latest_model.model_id, latest_model.n_models) == ("2025", 2)
        assert (
            plans.training_plan(spark, data_dir, None, model_dir).first().outcome
            == "bad_params"
        )
