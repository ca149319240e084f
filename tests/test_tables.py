"""Table writes are atomic and never delete existing files."""

import dataclasses
import logging
import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from casetide import plans, schemas, streaming
from casetide.schemas import TableSpec
from casetide.session import get_shared_folder
from casetide.sources.tables import Table, count_writes_to_compact
from casetide.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_staging_rows

UNKEYED_SPEC = TableSpec("plain", "name string not null, n bigint")
KEYED_SPEC = TableSpec(
    "keyed", UNKEYED_SPEC.ddl, replace_by=("name",), folder_by="name"
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "name string, n int")


def test_append_replace_and_clear(spark, rows, output_dir):
    table = Table(spark, UNKEYED_SPEC, output_dir).create()
    assert table.read().isEmpty()
    assert table.read().dtypes == [("name", "string"), ("n", "bigint")]
    table.append(rows(("a", 1)))
    table.append(rows(("a", 1), ("b", None)))
    snapshot = table.read()
    table.replace(snapshot.distinct())
    assert_same_rows(table.read(), [("a", 1), ("b", None)])
    table.clear()
    assert table.read().isEmpty()
    assert snapshot.count() == 3


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(
    spark, rows, output_dir
):
    table = Table(spark, UNKEYED_SPEC, output_dir).create()
    table.append(rows(("a", 1)))
    with pytest.raises(Exception, match="required column plain.name holds a null"):
        table.replace(rows(("b", 2), (None, 3)))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])


def test_uncommitted_write_is_ignored_and_its_tag_is_reusable(spark, rows, output_dir):
    table = Table(spark, UNKEYED_SPEC, output_dir).create()
    table.append(rows(("lost", 1)), tag="batch_0")
    [marker] = Path(output_dir).glob("*/_SUCCESS")
    marker.unlink()
    assert table.read().isEmpty()
    for name in ("kept", "replayed"):
        assert_same_rows(
            table.append(rows((name, 1)), tag="batch_0").read(), [("kept", 1)]
        )
    assert_same_rows(table.read(), [("kept", 1)])


def test_append_replaces_existing_rows_by_key(spark, rows, tables, output_dir):
    table = Warehouse(
        spark, tables({KEYED_SPEC: [("a", 0), ("z", 0)]}), output_dir
    ).table(KEYED_SPEC)
    table.append(rows(("a", 1), ("b", 1), ("b", 2)))
    table.append(rows(("b", 3), ("b", 3)))
    expected = [("a", 1), ("b", 3), ("b", 3), ("z", 0)]
    assert_same_rows(table.read(), expected)

    obsolete_folders = table.compact()
    assert len(obsolete_folders) == 2 and all(
        Path(folder).exists() for folder in obsolete_folders
    )
    assert all("write=00000003" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), expected)


def test_rows_are_counted_during_write(spark, output_dir, caplog):
    def count_jobs(action) -> int:
        job_group = f"{output_dir}-{random.random()}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    warehouse = Warehouse(spark, "", output_dir)
    findings = spark.range(0, 1234, numPartitions=3).selectExpr(
        "string(id % 5) AS name", "id AS n"
    )
    n_baseline_jobs = count_jobs(
        lambda: findings.hint("rebalance").write.parquet(f"{output_dir}/bare")
    )
    with caplog.at_level(logging.WARNING, "casetide"):
        assert (
            count_jobs(lambda: warehouse.report(UNKEYED_SPEC, findings))
            == n_baseline_jobs
        )
    assert f"plain: {warehouse.read(UNKEYED_SPEC).count()}, listed in" in caplog.text
    keyed_table = warehouse.table(KEYED_SPEC)
    assert keyed_table.append(findings, "once").count() == 1234
    assert keyed_table.append(findings.limit(0), "once").count() == 1234
    assert (
        keyed_table.append(findings.filter("n < 0")).count()
        == keyed_table.append(keyed_table.empty()).count()
        == 0
    )


@pytest.mark.parametrize(
    "size_of", [lambda n: 100, lambda n: 7 * n % 13, lambda n: 5000 - n]
)
def test_size_tiered_compaction_keeps_read_and_write_amplification_logarithmic(size_of):
    sizes_newest_first, n_rewritten = [], 0
    for n in range(5000):
        sizes_newest_first.insert(0, size_of(n))
        if count := count_writes_to_compact(sizes_newest_first, 8):
            sizes_newest_first[:count] = [sum(sizes_newest_first[:count])]
            n_rewritten += sizes_newest_first[0]
        assert len(sizes_newest_first) <= 8 + math.log2(5000)
    assert n_rewritten <= sum(sizes_newest_first) * math.log2(5000)


def test_incremental_compaction_never_rewrites_seed_data(spark, tables, output_dir):
    table = Warehouse(spark, tables({UNKEYED_SPEC: [("seed", 0)]}), output_dir).table(
        UNKEYED_SPEC
    )
    for n in range(200):
        table.append(spark.sql(f"SELECT 'batch' AS name, {n} AS n"), f"batch_{n}")
        table.merge_newest(16)
    table.append(spark.sql("SELECT 'replayed' AS name, 3 AS n"), "batch_3")
    assert_same_rows(table.read(), [("seed", 0), *(("batch", n) for n in range(200))])
    assert table.reads_seed() and len(table.current_writes()) < 16
    assert table.read_tagged("batch_19").count() == 11

    written_names = pq.read_table(
        list(Path(output_dir).rglob("part-*")), columns=["name"]
    )["name"]
    assert (
        written_names.unique().to_pylist() == ["batch"] and len(written_names) < 4 * 200
    )
    n_folders = len(list(Path(table.folder).glob("write=*")))
    assert len(table.unneeded_folders()) == n_folders - len(table.current_writes())


def test_arbitrary_partition_values_round_trip(spark, rows, output_dir):
    names = [
        "",
        " ",
        "007",
        "a/b",
        "a=b",
        "~41",
        "%41",
        "+",
        "é§*?[x]",
        "..",
        "null",
        "1e3",
        "\n",
    ]
    values = [(name, 1) for name in [*names, "__HIVE_DEFAULT_PARTITION__", "~~"]]
    values += [
        (long_name, 1) for long_name in ("x" * 300, "x" * 301, "é" * 60, "*" * 190)
    ] * 2
    assert_same_rows(
        Table(spark, KEYED_SPEC, output_dir).create().append(rows(*values)).read(),
        values,
    )


def test_partition_filter_prunes_other_partitions(spark, rows, output_dir):
    stored = (
        Table(spark, KEYED_SPEC, output_dir)
        .create()
        .append(rows(("a b", 1), ("c", 2)))
        .read()
    )
    for path in Path(output_dir).glob("*/name=c/*.parquet"):
        path.write_text("made unreadable for this test")
    assert_same_rows(stored.filter(col("name") == "a b"), [("a b", 1)])


def test_create_rejects_schema_mismatch(spark, output_dir):
    Table(spark, UNKEYED_SPEC, output_dir).create().create()
    with pytest.raises(ValueError, match="another schema"):
        Table(spark, TableSpec("plain", "name string"), output_dir).create()


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="occurrences_staging"):
        plans.duplicate_keys(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="events"):
        streaming.stream_weekly_events(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_training_set_export_writes_one_sorted_csv_per_disease(
    spark, tables, output_dir
):
    counts = (
        make_staging_rows("0370", range(300))[::-1]
        + make_staging_rows("2", [1])
        + [("2", "Ash", 9, "NaT")]
    )
    data_dir = tables({schemas.STAGING: counts})
    exported = plans.training_set_export(spark, data_dir, output_dir)
    [csv_path] = Path(output_dir).glob("training_sets/*/disease=0370/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "week_ending,total_occurrences"
    assert lines == [
        f"{day},{count}" for _, _, count, day in make_staging_rows("0370", range(300))
    ]
    assert_same_rows(spark.table("weekly_series"), exported)

    filtered_export = plans.training_set_export(
        spark, data_dir, output_dir, diseases=["2"]
    )
    assert_same_rows(filtered_export, [("2", date(2024, 11, 23), 1)])
    warehouse = Warehouse(spark, data_dir, output_dir)
    assert_same_rows(warehouse.read(schemas.TRAINING_SETS), exported)
    assert_same_rows(warehouse.read(schemas.UNDATED_COUNTS), [("2", "NaT", 1, 9)])


def test_read_uses_table_specific_split_size(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    n_files = 10 * spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=n_files).selectExpr(
        "string(id % 7) AS disease",
        "'Ash' AS region_name",
        "id AS occurrence_count",
        "'2024-11-23' AS week_ending",
    ).write.parquet(seed_path)
    spec = dataclasses.replace(schemas.STAGING, split_bytes=20_000)
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    df = Table(spark, spec, str(tmp_path / "table"), seed_path).read()
    assert df.sparkSession is spark and df.rdd.getNumPartitions() == n_files
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
    assert_same_rows(df, spark.read.parquet(seed_path))
    plan = df.filter("disease = '3'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(disease,3)" in plan and "Union" not in plan
