"""Partition counts in the regional series jobs scale with the input row count."""

import math
import re

import pytest

from casetide import plans, schemas
from casetide.operators import joins, series
from tests.support import assert_same_rows, make_staging_rows
from tests.test_scaling import get_executed_plan

ROWS_PER_TASK = 20


@pytest.fixture
def staging(spark, tables):
    """Return the directory of a synthetic table with one hot key, and the expected task count."""
    rows = [("1", "Elm", 3, "2024-03-09")] * 200 + [("1", "Elm", 1, "no date")]
    for i in range(spark.sparkContext.defaultParallelism):
        counts = [(i + week * week) % 17 for week in range(90)]
        rows += make_staging_rows(str(i % 3), counts, f"Region {i}")[
            i % 2 :: 1 + (i == 1)
        ]
    return tables({schemas.STAGING: rows}), math.ceil(len(rows) / ROWS_PER_TASK)


def simulate_large_input(monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)


def test_gap_fill_partitions_scale_with_row_count(spark, staging, monkeypatch):
    data_dir, n_tasks = staging
    expected = plans.series_gap_fill(spark, data_dir).toArrow()
    simulate_large_input(monkeypatch)
    filled = plans.series_gap_fill(spark, data_dir)
    assert filled.rdd.getNumPartitions() == n_tasks
    assert_same_rows(filled, expected)


def test_rolling_backtest_partitions_scale_with_row_count(spark, staging, monkeypatch):
    data_dir, n_tasks = staging
    expected = plans.rolling_origin_backtest(spark, data_dir).toArrow()
    simulate_large_input(monkeypatch)
    result = plans.rolling_origin_backtest(spark, data_dir)
    partitioning_pattern = r"hashpartitioning\(disease#\d+, region_name#\d+, (\d+)\)"
    assert str(n_tasks) == re.search(partitioning_pattern, get_executed_plan(result))[1]
    assert_same_rows(result, expected)


def test_lag_matrix_fit_partitions_scale_with_row_count(spark, staging, monkeypatch):
    data_dir, n_tasks = staging
    expected = plans.lag_matrix_fit(spark, data_dir).toArrow()
    partition_counts = []
    simulate_large_input(monkeypatch)
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        checkpointed = original_checkpoint(df)
        partition_counts.append(checkpointed.rdd.getNumPartitions())
        return checkpointed

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    assert_same_rows(plans.lag_matrix_fit(spark, data_dir), expected)
    assert expected.num_rows and partition_counts == [n_tasks, n_tasks]
