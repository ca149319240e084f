"""Query plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    lit,
    spark_partition_id,
    when,
)

from casetide import plans, schemas
from casetide.operators import joins, key_filter, loads, sarima
from casetide.operators.frames import with_global_row_index
from casetide.operators.joins import (
    join_lookup,
    prefilter_by_batch_keys,
    anti_join_stored,
)
from casetide.plans.reports import read_landed_reports
from casetide.sources.warehouse import Warehouse
from tests.support import assert_same_rows, settings

# Makes small test data behave as if it were too large to broadcast or process in one task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 300_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, skewed, how):
    with settings(spark, LARGE_SCALE_CONF):
        joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        total = joined.agg(F.sum("id"), *(F.max(name) for name in joined.columns))
        assert "skew=true" in get_executed_plan(total)
        assert total.first()[0] == sum(range(300_000))


def test_small_lookup_is_broadcast(skewed):
    joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined.agg(F.sum("count")))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered = prefilter_by_batch_keys(
        spark.range(500_000), spark.range(0, 500_000, 100), ["id"]
    )
    assert filtered.where("id % 100 = 0").count() == 5000
    assert filtered.count() < 7000


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_large_batch_anti_join_avoids_shuffling_most_stored_keys(spark):
    stored = spark.range(20_000_000)
    batch = spark.range(19_900_000, 23_000_000, numPartitions=2)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with settings(spark, LARGE_SCALE_CONF | no_aqe_conf):
        count_df = (
            anti_join_stored(batch, stored.selectExpr("id + 0 * id AS id"), ["id"])
            .groupBy()
            .count()
        )
        assert count_df.collect() == [(3_000_000,)]
    # Allow for the batch, the filter blocks from its two tasks, true matches and a few false positives.
    assert (
        shuffled_rows(count_df._jdf.queryExecution().executedPlan())
        < 3_100_000 + 400_000
    )


def test_key_filter_scales_with_key_count_up_to_max_blocks(spark, monkeypatch):
    block_counts = [key_filter.get_num_blocks(n) for n in (0, 3200, 10**8, 10**9)]
    assert block_counts == [1, 100, key_filter.MAX_BLOCKS, None]
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", 2)
    for n_keys in (200, 2000):
        with settings(spark, LARGE_SCALE_CONF):
            unmatched = anti_join_stored(
                spark.range(n_keys), spark.range(0, 5000, 2), ["id"]
            )
            assert ("Broadcast" in get_executed_plan(unmatched)) == (n_keys == 200)
        assert_same_rows(unmatched, zip(range(1, n_keys, 2)))


def test_global_row_index_is_contiguous_across_partitions(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        indexed = with_global_row_index(skewed, ["key", "id"], "position")
    assert indexed.where("key = 0").select(spark_partition_id()).distinct().count() > 10
    sorted_pdf = indexed.toPandas().sort_values(["key", "id"])
    assert sorted_pdf.position.tolist() == list(range(300_000))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        trailing_plan = get_executed_plan(
            plans.trailing_six_months(spark, small_dir, disease="370")
        )
        coverage_plan = get_executed_plan(plans.report_coverage(spark, small_dir))
    assert "EqualTo(disease,370)" in trailing_plan
    assert "GreaterThanOrEqual(week_ending,2024-06-01)" in trailing_plan
    assert "body" not in coverage_plan


def test_weekly_load_pushes_down_job_and_week_filters(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    job_id = warehouse.read(schemas.REPORT_FILES).first().file_path.split("/")[0]
    batch = warehouse.read(schemas.PARSED_BATCHES).where("week_ending = '2024-11-23'")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        files_plan = get_executed_plan(read_landed_reports(warehouse, job_id))
        staging_plan = get_executed_plan(
            loads.deduplicate_new_counts(batch, warehouse.read(schemas.STAGING))
        )
    assert f"StringStartsWith(file_path,{job_id})" in files_plan
    assert re.search(
        r"occurrences_staging.*EqualTo\(week_ending,2024-11-23\)", staging_plan
    )


def test_hot_key_inserts_are_spread_across_tasks(spark, skewed):
    batch = skewed.select(
        col("key").cast("string").alias("disease"),
        lit("Ash").alias("region_name"),
        lit("2024-11-23").alias("week_ending"),
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, LARGE_SCALE_CONF | no_aqe_conf):
        new_rows = loads.find_new_rows(batch, batch.where("disease = '1'"))
        rows_pdf = new_rows.withColumn("task", spark_partition_id()).toPandas()
    assert len(rows_pdf) == 300_000 - 200
    assert rows_pdf[rows_pdf.disease == "0"].task.value_counts().max() < 100_000 / 3


def test_hot_key_rows_are_not_shuffled(spark, skewed):
    is_hot = joins.build_hot_key_filter(
        skewed.groupBy("key").agg(count("*").alias("n_rows")), ["key"]
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        matched = joins.skew_aware_semi_join(
            skewed, spark.range(2).toDF("key"), ["key"], is_hot
        )
        count_df = matched.groupBy().count()
        assert count_df.collect() == [(100_200 + 200,)]
    assert shuffled_rows(count_df._jdf.queryExecution().executedPlan()) < 200_000


@pytest.mark.parametrize("max_hot_keys", [0, 2])
def test_first_deliveries_are_independent_of_hot_key_selection(
    spark, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    copies = {"stored": 9, "hot": 7, "warm": 5, "rare": 1}
    rows = [
        (job, name, "Ash", "2024-11-23")
        for name in copies
        for job in "ab" * copies[name]
    ]
    batches = spark.createDataFrame(rows, ["job_id", *loads.COUNT_KEY]).coalesce(2)
    inserted = loads.first_deliveries(batches, batches.where("disease = 'stored'"))
    assert_same_rows(
        inserted, [row for row in rows if row[0] == "a" and row[1] != "stored"]
    )


def test_reports_are_decoded_once_and_parsed_without_python_udfs(spark, small_dir):
    plan = get_executed_plan(plans.report_measures(spark, small_dir))
    assert plan.count("ISO-8859-1") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_values_per_fit_slice_are_bounded(spark):
    series = spark.range(3000, numPartitions=1).select(
        "id", array_repeat(lit(1), 400).alias("cases")
    )

    def count_values(batch):
        return {"sse": [float(len(batch.field("cases").flatten()))] * len(batch)}

    slice_sizes = sarima._map_slices_by_shape(
        series, ["id"], ["cases"], [lit(0)], count_values, ["sse"]
    ).toPandas()
    assert sorted(slice_sizes.id) == list(range(3000))
    assert slice_sizes.sse.max() <= 2**18


def test_small_arrow_batches_are_combined_into_full_slices(spark):
    series = spark.range(3000, numPartitions=1).select(
        "id", array_repeat(lit(1), 40).alias("cases")
    )

    def count_rows(batch):
        return {"sse": [float(len(batch))] * len(batch)}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        slice_sizes = sarima._map_slices_by_shape(
            series, ["id"], ["cases"], [lit(0)], count_rows, ["sse"]
        )
        assert_same_rows(slice_sizes, [(i, 3000.0) for i in range(3000)])
