"""Detect weeks when a region's count far exceeds its baseline, and group them into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lead,
    lit,
    row_number,
    size,
    unix_date,
    when,
)

from casetide.operators.frames import materialize
from casetide.operators.joins import join_lookup
from casetide.operators.series import BY_REGION, series_window

# Baseline lookback range, in weeks. The latest weeks are skipped as they may be in the outbreak.
BASELINE_FROM, BASELINE_TO = 9, 3
MIN_BASELINE_WEEKS = 4
STDDEV_THRESHOLD = 3.0


def with_excess(
    weekly_counts: DataFrame, baseline_from: int, baseline_to: int, threshold: float
) -> DataFrame:
    """Add each week's ``excess`` over its baseline mean if above ``threshold`` standard deviations.

    Uses the baseline's sample standard deviation, with a minimum of 1. The comparison is
    cross-multiplied into whole numbers, so rounding cannot flag a count exactly at the threshold.
    """
    baseline_window = (
        Window.partitionBy(*BY_REGION)
        .orderBy(unix_date("week_ending"))
        .rangeBetween(-7 * baseline_from, -7 * baseline_to)
    )
    cases = col("cases").cast("double")
    n = size("baseline")
    sum_diff = aggregate("baseline", lit(0.0), lambda acc, x: acc + (cases - x))
    sum_sq_diff = aggregate("baseline", lit(0.0), lambda acc, x: acc + (cases - x) ** 2)
    exceeds_threshold = (n - 1) * sum_diff**2 > threshold**2 * n * (
        n * sum_sq_diff - sum_diff**2
    )
    is_outbreak = (
        (n >= MIN_BASELINE_WEEKS) & (sum_diff > threshold * n) & exceeds_threshold
    )
    with_baseline = weekly_counts.withColumn(
        "baseline", collect_list("cases").over(baseline_window)
    )
    return with_baseline.select(
        *weekly_counts.columns, when(is_outbreak, sum_diff / n).alias("excess")
    )


def find_outbreak_episodes(weeks: DataFrame) -> DataFrame:
    """Group consecutive weeks with an excess into episodes.

    An episode is open if no region has reported a later week for the disease.
    """
    is_outbreak = col("excess").isNotNull()
    is_last = lead("week_ending").over(series_window(BY_REGION)).isNull()
    # Only outbreak weeks and each series' last week are needed. Materialize them to scan just once.
    relevant_weeks = materialize(
        weeks.withColumn("is_last", is_last).filter(is_outbreak | col("is_last"))
    )
    episode_id = unix_date("week_ending") - 7 * row_number().over(
        series_window(BY_REGION)
    )
    episodes = (
        relevant_weeks.filter(is_outbreak)
        .withColumn("run", episode_id)
        .groupBy(*BY_REGION, "run")
        .agg(
            F.min("week_ending").alias("first_week"),
            F.max("week_ending").alias("last_week"),
            count("*").alias("n_weeks"),
            F.sum("cases").alias("cases"),
            F.sum("excess").alias("excess_cases"),
        )
        .drop("run")
    )
    latest_weeks = relevant_weeks.groupBy("disease").agg(
        F.max("week_ending").alias("newest")
    )
    is_open = (col("last_week") == col("newest")).alias("is_open")
    return join_lookup(episodes, latest_weeks, ["disease"]).select(
        *episodes.columns, is_open
    )
