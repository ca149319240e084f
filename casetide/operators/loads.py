"""Validation of parsed batches and strategies for loading them into staging.

Each strategy reads only the staged weeks present in its batch, and reduces both tables to one row
per key before comparing them. Strategies that insert every row of a key do not shuffle the rows of
hot keys, so a skewed key does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    median,
    row_number,
    struct,
    when,
)

from casetide.functions.dates import iso_date, parse_date_prefix
from casetide.operators.frames import materialize
from casetide.operators.joins import (
    get_max_per_key,
    build_hot_key_filter,
    prefilter_by_batch_keys,
    anti_join_stored,
    skew_aware_semi_join,
)
from casetide.schemas import COUNT_KEY

REQUIRED = (
    "job_id",
    "parsed_at",
    "disease",
    "region_name",
    "occurrence_count",
    "week_ending",
)


def _invalid_reason(required: Sequence[str]) -> Column:
    has_null = reduce(or_, (col(name).isNull() for name in required))
    return when(has_null, "null").when(
        iso_date(col("week_ending")).isNull(), "bad_date"
    )


def filter_valid_rows(
    batches: DataFrame, required: Sequence[str] = REQUIRED
) -> DataFrame:
    """Return the rows with a valid date and no nulls in the required columns."""
    return batches.filter(_invalid_reason(required).isNull())


def filter_invalid_rows(
    batches: DataFrame, required: Sequence[str] = REQUIRED
) -> DataFrame:
    """Return the rows that fail validation, with ``null`` or ``bad_date`` as the ``reason``."""
    return batches.withColumn("reason", _invalid_reason(required)).filter(
        col("reason").isNotNull()
    )


def format_job_id_prefix(day: date) -> str:
    """Return the ID prefix of the jobs that ran on ``day``."""
    return day.isoformat().replace("-", "")


def list_job_dates(batches: DataFrame) -> list[date]:
    """Return the sorted job run dates. Collects at most one row per calendar day."""
    job_dates = (
        batches.select("job_id")
        .distinct()
        .select(parse_date_prefix(col("job_id")).alias("day"))
    )
    return sorted(row.day for row in job_dates.distinct().collect() if row.day)


def find_unloadable_rows(batches: DataFrame) -> DataFrame:
    """Return the invalid rows, plus those whose job ID has no date (reason ``undated_job``)."""
    undated_reason = when(parse_date_prefix(col("job_id")).isNull(), "undated_job")
    flagged = batches.withColumn(
        "reason", coalesce(_invalid_reason(REQUIRED), undated_reason)
    )
    return flagged.filter(col("reason").isNotNull())


def filter_by_job_id(rows: DataFrame, job_id: str, description: str) -> DataFrame:
    """Return the rows of a single job. Raise if the ID is empty or the job has no rows."""
    if not job_id:
        raise ValueError("a job id is required")
    job_rows = rows.filter(col("job_id") == job_id)
    if job_rows.isEmpty():
        raise LookupError(f"job {job_id!r} has no {description}")
    return job_rows


def summarize_batches(batches: DataFrame) -> DataFrame:
    """Summarize each job: rows by validation result, and the valid rows' total and week range."""
    invalid_reason = col("flaw")
    loaded_week = when(invalid_reason.isNull(), col("week_ending").try_cast("date"))
    loaded_count = when(invalid_reason.isNull(), col("occurrence_count")).otherwise(0)
    return (
        batches.withColumn("flaw", _invalid_reason(REQUIRED))
        .groupBy("job_id")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(invalid_reason.isNull()).alias("n_loaded"),
            count_if(invalid_reason == "null").alias("n_null"),
            count_if(invalid_reason == "bad_date").alias("n_bad_date"),
            F.sum(loaded_count).alias("total_count"),
            F.min(loaded_week).alias("first_week"),
            F.max(loaded_week).alias("last_week"),
        )
    )


def cast_batch_rows(batches: DataFrame) -> DataFrame:
    """Keep the rows with a complete key, cast their dates and fill null counts with 0."""
    count = col("occurrence_count")
    return filter_valid_rows(batches, COUNT_KEY).select(
        "job_id",
        "disease",
        "region_name",
        col("week_ending").try_cast("date").alias("week_ending"),
        coalesce(count.cast("double"), lit(0.0)).alias("weekly_incidence"),
        count.isNull().alias("was_filled"),
    )


def _count_rows_per_day(batch: DataFrame, day: str) -> dict:
    """Collect row counts by date. A validated batch yields at most one entry per calendar day."""
    return dict(sorted(batch.dropna(subset=day).groupBy(day).count().collect()))


def build_batch_date_filter(batch: DataFrame, day: str = "week_ending") -> Column:
    """Build a filter on a validated batch's dates, using literals to allow data skipping."""
    return col(day).isin(list(_count_rows_per_day(batch, day)))


def unstaged(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, scanning only the matching weeks.

    ``incoming`` is expected to have few rows per key.
    """
    return _anti_join_matching_weeks(materialize(incoming), stored, keys)


def _anti_join_matching_weeks(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rows_per_week = _count_rows_per_day(incoming, "week_ending")
    matching_weeks = stored.filter(col("week_ending").isin(list(rows_per_week)))
    return anti_join_stored(incoming, matching_weeks, keys, sum(rows_per_week.values()))


def _select_min_rows_for_new_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], least: Sequence[str] = ()
) -> DataFrame:
    """For each key not in ``stored``, return the rows at its minimum in every ``least`` column."""
    min_exprs = (F.min(name).alias(name) for name in least)
    key_stats = materialize(
        batch.groupBy(*keys).agg(F.count("*").alias("n_rows"), *min_exprs)
    )
    new_keys = _anti_join_matching_weeks(key_stats, stored, keys)
    return skew_aware_semi_join(
        batch, new_keys, [*keys, *least], build_hot_key_filter(key_stats, keys)
    )


def find_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str] = COUNT_KEY
) -> DataFrame:
    """Return every batch row whose key is not in ``stored``, including duplicates."""
    return _select_min_rows_for_new_keys(batch, stored, keys)


def first_deliveries(
    batches: DataFrame, stored: DataFrame, keys: Sequence[str] = COUNT_KEY
) -> DataFrame:
    """Return each new key's rows from its earliest job, as if the jobs were loaded sequentially."""
    return _select_min_rows_for_new_keys(batches, stored, keys, least=["job_id"])


def deduplicate_new_counts(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the maximum count from each new key's earliest job, and count the dropped rows."""
    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    sort_key = struct("job_id", bitwise_not("occurrence_count").alias("complement"))
    deduplicated = batches.groupBy(*COUNT_KEY).agg(
        F.min(sort_key).alias("first"), (F.count("*") - 1).alias("n_dropped")
    )
    return unstaged(deduplicated, stored, COUNT_KEY).select(
        *COUNT_KEY,
        bitwise_not("first.complement").alias("occurrence_count"),
        "first.job_id",
        "n_dropped",
    )


def get_latest_counts(batches: DataFrame) -> DataFrame:
    """Return one row per key, with the maximum count from its latest job."""
    return get_max_per_key(batches, COUNT_KEY, ["job_id", "occurrence_count"])


def compute_current_totals(latest_counts: DataFrame) -> DataFrame:
    """Sum the regional counts from ``get_latest_counts`` by disease and week."""
    return latest_counts.groupBy(
        "disease", col("week_ending").cast("date").alias("week_ending")
    ).agg(
        F.sum("occurrence_count").alias("total_occurrences"),
        F.count("*").alias("n_regions"),
        F.max("job_id").alias("last_job_id"),
    )


def _get_staged_counts(staging: DataFrame, name: str) -> DataFrame:
    return staging.groupBy(*COUNT_KEY).agg(F.max("occurrence_count").alias(name))


def upsert_latest_counts(latest_counts: DataFrame, staging: DataFrame) -> DataFrame:
    """Upsert ``get_latest_counts`` output into the staged counts, returning one row per key."""
    old = col("old_count")
    new = coalesce("occurrence_count", old)
    outcome = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        _get_staged_counts(staging, "old_count")
        .join(latest_counts, list(COUNT_KEY), "full")
        .withColumns({"occurrence_count": new, "outcome": outcome})
    )


def find_count_revisions(batches: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the changes in each key's count from job to job, starting from the staged count."""
    job_counts = batches.groupBy(*COUNT_KEY, "job_id").agg(
        F.max("occurrence_count").alias("new_count")
    )
    pruned_staging = prefilter_by_batch_keys(
        staging.filter(build_batch_date_filter(batches)), batches, COUNT_KEY
    )
    staged_counts = _get_staged_counts(pruned_staging, "new_count")
    history_window = Window.partitionBy(*COUNT_KEY).orderBy(
        col("job_id").asc_nulls_first()
    )
    return (
        job_counts.unionByName(staged_counts, allowMissingColumns=True)
        .withColumn("old_count", lag("new_count").over(history_window))
        .filter(col("old_count") != col("new_count"))
        .select(
            *COUNT_KEY,
            "job_id",
            row_number().over(history_window).cast("bigint").alias("revision_no"),
            "old_count",
            "new_count",
        )
    )


def compute_reporting_delays(batches: DataFrame, staging: DataFrame) -> DataFrame:
    """Summarize by region the days from week end to first arrival, for keys not yet staged.

    The exact median uses little memory, because Spark keeps one counter per distinct delay.
    """
    arrivals = batches.groupBy(*COUNT_KEY).agg(F.min("parsed_at").alias("arrived_at"))
    delay_days = datediff(
        col("arrived_at").cast("date"), col("week_ending").cast("date")
    )
    return (
        unstaged(arrivals, staging, COUNT_KEY)
        .groupBy("region_name")
        .agg(
            F.count("*").alias("n_keys"),
            avg(delay_days).alias("mean_days"),
            median(delay_days).alias("median_days"),
            F.max(delay_days).cast("bigint").alias("max_days"),
        )
    )
