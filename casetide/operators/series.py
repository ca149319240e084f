"""Weekly time series aggregations and derived features.

A series is identified by its ``keys`` and has one point, ``(week_ending, cases)``, per date.
Staging rows are always aggregated to points first. Series length is then bounded by the date range,
so per-series windows and arrays stay small regardless of how many rows a disease or region has.
Regional series have about as many points as input rows, so they scale by adding partitions instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from casetide.functions.dates import add_weeks, iso_date, week_end
from casetide.functions.scores import array_mean
from casetide.operators.frames import materialize, with_columns_evaluated_once
from casetide.operators.joins import build_hot_key_filter, join_lookup

BY_DISEASE = ("disease",)
BY_REGION = ("disease", "region_name")

# Season lengths in weeks: about a month, a quarter and a year.
SEASON_LENGTHS = (4, 12, 52)
YEAR = 52
LAGS = (1, 2, *SEASON_LENGTHS)

# Models are evaluated on the last months of a series, or on the weeks after two fixed cutoffs.
HOLDOUT_MONTHS = 3
TRAIN_END = date(2024, 2, 29)
VALIDATION_END = date(2024, 7, 31)

# Target number of staging rows per task when aggregating and sorting regional series.
ROWS_PER_TASK = 500_000


def filter_valid_dates(staging: DataFrame) -> DataFrame:
    """Keep staging rows with a valid ``week_ending`` and cast it to a date."""
    week_ending = col("week_ending")
    return staging.filter(iso_date(week_ending).isNotNull()).withColumn(
        "week_ending", week_ending.try_cast("date")
    )


def aggregate_across_regions(staging: DataFrame) -> DataFrame:
    """Aggregate staging by disease and date string, with the input row count in ``n_rows``."""
    return staging.groupBy("disease", "week_ending").agg(
        count("*").alias("n_rows"), F.sum("occurrence_count").alias("occurrence_count")
    )


def undated(staging: DataFrame) -> DataFrame:
    """Return the staging rows that ``filter_valid_dates`` drops."""
    return staging.filter(iso_date(col("week_ending")).isNull())


def filter_recent_months(staging: DataFrame, as_of: date, months: int) -> DataFrame:
    """Keep staging rows dated no earlier than ``months`` calendar months before ``as_of``.

    Dates are compared as strings, which orders valid dates correctly and enables file skipping.
    """
    start = add_months(lit(as_of), -months).cast("string")
    return staging.filter(col("week_ending") >= start)


def _sum_weekly_cases(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "week_ending").agg(
        F.sum("occurrence_count").alias("cases")
    )


def _repartition_by_series(staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition large regional inputs by series key, scaling partitions with the row count.

    Per-series aggregations, windows and arrays reuse this partitioning regardless of the session's
    shuffle partition setting. Hot keys are pre-aggregated before repartitioning to reduce skew.
    """
    n_partitions = (
        math.ceil(staging.count() / ROWS_PER_TASK) if "region_name" in keys else 0
    )
    if n_partitions <= staging.sparkSession.sparkContext.defaultParallelism:
        return staging
    counts = staging.select(*keys, "week_ending", "occurrence_count")
    is_hot_key = build_hot_key_filter(
        counts.groupBy(*keys).agg(count("*").alias("n_rows")), keys
    )
    if is_hot_key is not None:
        counts = counts.filter(~is_hot_key).union(
            _sum_weekly_cases(counts.filter(is_hot_key), keys)
        )
    return counts.repartition(n_partitions, *keys)


def aggregate_weekly_points(
    staging: DataFrame, keys: Sequence[str] = BY_DISEASE
) -> DataFrame:
    """Sum staging counts per series and valid date, without deduplicating or filling gaps."""
    # Each date has only one valid string form, so validate after aggregating instead of per row.
    totals = _sum_weekly_cases(_repartition_by_series(staging, keys), keys)
    points = with_columns_evaluated_once(totals, day=iso_date(col("week_ending")))
    return points.dropna(subset="day").select(
        *keys, col("day").alias("week_ending"), "cases"
    )


def weekly_totals(staging: DataFrame) -> DataFrame:
    """Return weekly totals per disease under the published column name ``total_occurrences``."""
    return aggregate_weekly_points(staging).withColumnRenamed(
        "cases", "total_occurrences"
    )


def aggregate_saturday_points(
    staging: DataFrame, keys: Sequence[str] = BY_REGION
) -> DataFrame:
    """Aggregate like ``aggregate_weekly_points``, aligning dates to their week-ending Saturday."""
    valid_rows = filter_valid_dates(_repartition_by_series(staging, keys))
    return _sum_weekly_cases(
        valid_rows.withColumn("week_ending", week_end(col("week_ending"))), keys
    )


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series key and ordered by date."""
    return Window.partitionBy(*keys).orderBy("week_ending")


def pack(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into ``dates`` and ``cases`` arrays, with ``n_points`` and ``last_date``."""
    sorted_points = sort_array(collect_list(struct("week_ending", "cases")))
    return (
        points.groupBy(*keys)
        .agg(
            sorted_points.alias("points"),
            count("*").alias("n_points"),
            F.max("week_ending").alias("last_date"),
        )
        .withColumns({"dates": col("points.week_ending"), "cases": col("points.cases")})
        .drop("points")
    )


def holdout_cutoff(last_date: Column | str = "last_date") -> Column:
    """Return the cutoff date between the training and holdout periods of a series."""
    return add_months(last_date, -HOLDOUT_MONTHS)


def count_points_through(day: Column) -> Column:
    """Count the points in a packed series dated on or before ``day``."""
    return size(F.filter("dates", lambda point_date: point_date <= day))


def split(
    packed: DataFrame, train_end: Column, holdout_end: Column | None = None
) -> DataFrame:
    """Split packed series into ``train`` and ``holdout`` arrays. End dates are inclusive."""
    with_bounds = with_columns_evaluated_once(
        packed,
        _cut=count_points_through(train_end),
        _end=(
            size("cases") if holdout_end is None else count_points_through(holdout_end)
        ),
    )
    n_train = col("_cut")
    n_holdout = col("_end") - col("_cut")
    split_columns = {
        "train": F.slice("cases", 1, n_train),
        "holdout": F.slice("cases", n_train + 1, n_holdout),
        "n_train": n_train.cast("bigint"),
        "n_holdout": n_holdout.cast("bigint"),
    }
    return with_bounds.withColumns(split_columns).drop("_cut", "_end")


def tuning_split(packed: DataFrame) -> DataFrame:
    """Split series for model selection, assigning the cutoff date to the holdout set."""
    return split(packed, date_sub(holdout_cutoff(), 1))


def training_split(packed: DataFrame) -> DataFrame:
    """Split series for training the selected model, assigning the cutoff date to the training set."""
    return split(packed, holdout_cutoff())


def label_splits(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each point with its assignment in the tuning, training and fixed-date splits."""
    week_ending = col("week_ending")
    last_date = F.max(week_ending).over(Window.partitionBy(*keys))
    cutoff = holdout_cutoff()
    fixed_split = (
        when(week_ending <= TRAIN_END, "train")
        .when(week_ending <= VALIDATION_END, "valid")
        .otherwise("test")
    )
    return points.withColumn("last_date", last_date).select(
        *points.columns,
        row_number().over(series_window(keys)).cast("bigint").alias("point_no"),
        cutoff.alias("cutoff"),
        when(week_ending < cutoff, "train").otherwise("valid").alias("tuning_split"),
        when(week_ending <= cutoff, "train").otherwise("test").alias("training_split"),
        fixed_split.alias("fixed_split"),
        (week_ending == col("last_date")).alias("is_last"),
    )


def _weeks_between(start: Column, end: Column) -> Column:
    return (datediff(end, start) / 7).cast("bigint")


def fill_gaps(saturday_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill missing weeks between the first and last Saturday of each series.

    Each point is exploded into the weeks up to the next point, avoiding a calendar table join.
    """
    week_ending = col("week_ending")
    offset = col("offset")
    weeks_to_next = coalesce(
        _weeks_between(week_ending, lead(week_ending).over(series_window(keys))), lit(1)
    )
    return (
        saturday_points.withColumns(
            {
                "span": weeks_to_next,
                "start": first(week_ending).over(series_window(keys)),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *keys,
            add_weeks(week_ending, offset).alias("week_ending"),
            (_weeks_between(col("start"), week_ending) + offset + 1).alias("week_no"),
            when(offset == 0, col("cases")).otherwise(0).alias("cases"),
            (offset > 0).alias("is_filled"),
        )
    )


def find_gaps(saturday_points: DataFrame) -> DataFrame:
    """Find ranges of missing weeks per region, up to the latest week reported for the disease."""
    week_ending = col("week_ending")
    with_next = saturday_points.withColumn(
        "next_week", lead(week_ending).over(series_window(BY_REGION))
    )
    before_gap = with_next.filter(
        ~col("next_week").eqNullSafe(date_add(week_ending, 7))
    )
    # This small subset includes the last point of each series, so the input need not be rescanned.
    before_gap = materialize(before_gap.select(*BY_REGION, week_ending, "next_week"))
    last_weeks = before_gap.groupBy("disease").agg(
        F.max(week_ending).alias("last_week")
    )
    gap_end = coalesce(date_sub("next_week", 7), "last_week")
    return (
        join_lookup(before_gap, last_weeks, ["disease"])
        .filter(gap_end > week_ending)
        .select(
            *BY_REGION,
            date_add(week_ending, 7).alias("gap_start"),
            gap_end.alias("gap_end"),
            _weeks_between(week_ending, gap_end).alias("n_weeks"),
            col("next_week").isNull().alias("is_open"),
        )
    )


def compute_differences(
    points: DataFrame,
    keys: Sequence[str],
    season_lengths: Sequence[int] = SEASON_LENGTHS,
) -> DataFrame:
    """Compute the first, seasonal and combined differences per point and season length."""

    def lag_cases(steps: int) -> Column:
        return F.lag("cases", steps).over(series_window(keys))

    first_diff = col("cases") - lag_cases(1)
    per_season = (
        struct(
            lit(s).alias("s"),
            "cases",
            first_diff.alias("first_diff"),
            (col("cases") - lag_cases(s)).alias("seasonal_diff"),
            (first_diff - (lag_cases(s) - lag_cases(s + 1))).alias("both_diff"),
        )
        for s in season_lengths
    )
    with_diffs = points.withColumn("per_season", array(*per_season))
    return with_diffs.select(*keys, "week_ending", inline("per_season"))


def with_lags(
    points: DataFrame, keys: Sequence[str], lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add each point's row number, lagged case counts and days since the previous point."""
    window = series_window(keys)
    days_since_previous = datediff("week_ending", F.lag("week_ending").over(window))
    return points.select(
        *keys,
        "week_ending",
        row_number().over(window).cast("bigint").alias("point_no"),
        "cases",
        *(F.lag("cases", lag).over(window).alias(f"lag_{lag}") for lag in lags),
        days_since_previous.cast("bigint").alias("days_since_previous"),
    )


def compute_running_totals(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the report measures: current and prior year-to-date totals and the 52-week maximum."""
    cases = col("cases")
    year = F.year("week_ending")
    day_window = Window.partitionBy(*keys).orderBy("day_no")
    is_odd_year = year % 2 == 1

    def sum_prior_year_window(condition: Column) -> Column:
        """Sum matching cases 364 to 730 days back. Two running sums cost less than a sliding window."""
        total = F.sum(when(condition, cases))
        through_end, before_start = (
            day_window.rangeBetween(Window.unboundedPreceding, -days)
            for days in (364, 731)
        )
        return coalesce(total.over(through_end), lit(0)) - coalesce(
            total.over(before_start), lit(0)
        )

    # The range can overlap three calendar years; only the previous year has the opposite parity.
    prior_ytd = when(is_odd_year, sum_prior_year_window(~is_odd_year)).otherwise(
        sum_prior_year_window(is_odd_year)
    )
    previous_52_max = F.max(cases).over(day_window.rangeBetween(-364, -1))
    current_ytd = F.sum(cases).over(Window.partitionBy(*keys, year).orderBy("day_no"))
    return (
        points.withColumn("day_no", unix_date("week_ending"))
        .withColumns({"total_last_year": prior_ytd, "previous_52_max": previous_52_max})
        .select(
            *points.columns,
            current_ytd.alias("total_this_year"),
            "total_last_year",
            "previous_52_max",
            coalesce(cases > col("previous_52_max"), lit(False)).alias("is_new_high"),
        )
    )


def autocorrelation(
    packed: DataFrame, keys: Sequence[str], max_lag: int = YEAR
) -> DataFrame:
    """Compute autocorrelation per series at lags 1 to ``max_lag``. Constant series yield null."""

    def sum_lagged_products(lag: Column) -> Column:
        overlap = size("centred") - lag
        products = zip_with(
            F.slice("centred", 1, overlap),
            F.slice("centred", lag + 1, overlap),
            lambda a, b: a * b,
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    df = with_columns_evaluated_once(
        packed.filter(col("n_points") > 1), mean=array_mean(col("cases"))
    )
    df = with_columns_evaluated_once(
        df, centred=transform("cases", lambda y: y - col("mean"))
    )
    lags = sequence(lit(1), least(lit(max_lag), size("cases") - 1))
    return (
        df.withColumn("spread", sum_lagged_products(lit(0)))
        .withColumn("lag_steps", explode(lags))
        .select(
            *keys,
            "lag_steps",
            "n_points",
            try_divide(sum_lagged_products(col("lag_steps")), "spread").alias(
                "autocorrelation"
            ),
        )
    )


def explode_forecasts(series: DataFrame, origin: str = "last_date") -> DataFrame:
    """Explode each ``forecast`` array into weekly rows, starting one week after ``origin``."""
    horizon = col("horizon") + 1
    return (
        series.select(
            "*", posexplode("forecast").alias("horizon", "predicted_occurrence")
        )
        .withColumns(
            {"horizon": horizon, "target_date": add_weeks(col(origin), horizon)}
        )
        .drop("forecast")
    )
