"""Tests for listing and reading a model directory on the executors."""

from casetide.operators import model_store
from casetide.sources import folders
from casetide.sources.models import ModelStore
from casetide.sources.warehouse import Warehouse
from tests.support import assert_same_rows
from tests.test_scaling import get_executed_plan


def test_large_model_dir_is_read_with_bounded_task_count(spark, tmp_path):
    objects = {f"models/model_for_{code}/1.model": str(code) for code in range(300)}
    objects |= {"models/a b+%41/deep/er/é": "deep", "models/empty": "", "top": "top"}
    hidden_objects = dict.fromkeys(
        ["_filled", "models/.draft", "models/_old/1.model"], "hidden"
    )
    for path, body in (objects | hidden_objects).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(body)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        objects_df = folders.read_object_folder(spark, str(tmp_path)).select(
            "object_path", "body"
        )
        assert_same_rows(objects_df, objects.items())
        paths_df = folders.list_object_folder(spark, str(tmp_path), "models")
        assert_same_rows(paths_df, [(path,) for path in objects if path != "top"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= sc.defaultParallelism


def test_model_contents_are_not_broadcast_through_driver(spark, tmp_path):
    (tmp_path / "models/model_for_7").mkdir(parents=True)
    (tmp_path / "models/model_for_7/1.model").write_text("{}")
    (tmp_path / "models/model_for_7/1_metadata.json").write_text("{}")
    objects = ModelStore(Warehouse(spark, str(tmp_path)), str(tmp_path)).read()
    models = model_store.load_models(model_store.get_latest_models(objects), objects)
    assert "Broadcast" not in get_executed_plan(models)
    assert_same_rows(models.select("disease", "has_metadata"), [("7", True)])
