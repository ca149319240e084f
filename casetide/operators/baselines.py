"""Baseline forecasts written as Spark expressions, used to benchmark fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    regr_avgy,
    regr_count,
    regr_intercept,
    regr_slope,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from casetide.functions import scores
from casetide.functions.dates import add_weeks
from casetide.operators.series import SEASON_LENGTHS, YEAR, series_window, tuning_split

HORIZON_WEEKS = 8


def _with_horizons(series: DataFrame, weeks: int) -> DataFrame:
    exploded = series.withColumn("horizon", explode(sequence(lit(1), lit(weeks))))
    return exploded.withColumn(
        "target_date", add_weeks(col("last_date"), col("horizon"))
    )


def seasonal_naive(
    series: DataFrame,
    keys: Sequence[str],
    weeks: int = HORIZON_WEEKS,
    season: int = YEAR,
) -> DataFrame:
    """Forecast by repeating the last season, or the last value if the series is too short."""
    n_points = size("cases")
    is_seasonal = n_points >= season
    seasonal_idx = n_points - season + (col("horizon") - 1) % season
    source_idx = when(is_seasonal, seasonal_idx).otherwise(n_points - 1)
    return _with_horizons(series, weeks).select(
        *keys,
        "horizon",
        "target_date",
        get("cases", source_idx).alias("predicted_occurrence"),
        get("dates", source_idx).alias("source_date"),
        is_seasonal.alias("is_seasonal"),
    )


def select_best_season(
    series: DataFrame, keys: Sequence[str], seasons: Sequence[int] = SEASON_LENGTHS
) -> DataFrame:
    """Select the season length whose seasonal naive forecast has the lowest holdout MSE."""

    def score_season(s: int) -> Column:
        forecast = transform(
            "holdout", lambda _, i: get("train", size("train") - s + i % s)
        )
        metrics = struct(
            scores.array_mse(col("holdout"), forecast).alias("mse"),
            lit(s).alias("s"),
            scores.array_mae(col("holdout"), forecast).alias("mae"),
        )
        return when(col("n_train") >= s, metrics)

    best = array_min(array(*map(score_season, seasons)))
    return (
        tuning_split(series)
        .select(*keys, "n_train", col("n_holdout").alias("n_valid"), best.alias("best"))
        .select(*keys, "n_train", "n_valid", "best.s", "best.mse", "best.mae")
    )


def rolling_origin_errors(
    points: DataFrame,
    keys: Sequence[str],
    weeks: int = HORIZON_WEEKS,
    season: int = YEAR,
) -> DataFrame:
    """Compute MAE and MSE per disease, baseline and horizon with a rolling-origin backtest."""

    def lead_cases(offset: int) -> Column:
        return lead("cases", offset).over(series_window(keys))

    targets = (
        struct(
            lit(h).alias("horizon"),
            lead_cases(h).alias("actual"),
            lead_cases(h - season).alias("target_last_season"),
        )
        for h in range(1, weeks + 1)
    )
    current = col("cases")
    last_season = col("target_last_season")
    actual = col("actual")
    baselines = {
        "last_value": current,
        "seasonal": last_season,
        "seasonal_change": current + last_season - col("origin_last_season"),
    }
    errors = (
        struct(
            lit(name).alias("baseline"),
            scores.mae(actual, predicted).alias("mae"),
            scores.mse(actual, predicted).alias("mse"),
        )
        for name, predicted in baselines.items()
    )
    return (
        points.withColumns(
            {"origin_last_season": lead_cases(-season), "targets": array(*targets)}
        )
        .filter(col("origin_last_season").isNotNull())
        .select("disease", "cases", "origin_last_season", inline("targets"))
        .filter(actual.isNotNull())
        .groupBy("disease", "horizon")
        .agg(count("*").alias("n_forecasts"), array(*errors).alias("errors"))
        .select("*", inline("errors"))
        .select("disease", "baseline", "horizon", "n_forecasts", "mae", "mse")
    )


def _regress_changes(
    points: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return each series' last state and ``agg_exprs`` over ``change`` and ``previous_change``."""
    lag_1, lag_2 = (lag("cases", offset).over(series_window(keys)) for offset in (1, 2))
    changes = {
        "change": (col("cases") - lag_1).cast("double"),
        "previous_change": (lag_1 - lag_2).cast("double"),
    }
    return (
        points.withColumns(changes)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_points"),
            F.max("week_ending").alias("last_date"),
            max_by("cases", "week_ending").cast("double").alias("last_value"),
            max_by("change", "week_ending").alias("last_change"),
            *agg_exprs,
        )
    )


def _extrapolate_ar1(slope: Column, intercept: Column) -> Column:
    """Forecast ``horizon`` steps ahead by applying the AR(1) recursion to first differences."""

    def step(state: Column, _: Column) -> Column:
        change = intercept + slope * state["last_change"]
        value = state["last_value"] + change
        return struct(value.alias("last_value"), change.alias("last_change"))

    initial_state = struct("last_value", "last_change")
    return aggregate(sequence(lit(1), col("horizon")), initial_state, step)[
        "last_value"
    ]


def ar1_with_drift(
    points: DataFrame, keys: Sequence[str], weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast with a least-squares regression of each weekly change on the previous change."""
    regr_cols = ("change", "previous_change")
    fitted = _regress_changes(
        points,
        keys,
        regr_count(*regr_cols).alias("n_pairs"),
        coalesce(regr_slope(*regr_cols), lit(0.0)).alias("slope"),
        coalesce(regr_intercept(*regr_cols), regr_avgy(*regr_cols)).alias("intercept"),
    )
    return _with_horizons(fitted.filter(col("n_pairs") >= 2), weeks).select(
        *keys,
        "horizon",
        "target_date",
        "n_pairs",
        "slope",
        "intercept",
        _extrapolate_ar1(col("slope"), col("intercept")).alias("predicted_occurrence"),
    )


def ar1_without_drift(
    points: DataFrame, keys: Sequence[str], weeks: int, min_points: int
) -> DataFrame:
    """Forecast with ARIMA(1,1,0), clipping the AR coefficient ``phi`` to [-1, 1]."""
    change = col("change")
    previous = col("previous_change")
    estimate = try_divide(F.sum(change * previous), F.sum(previous * previous))
    phi = greatest(lit(-1.0), least(lit(1.0), coalesce(estimate, lit(0.0))))
    fitted = _regress_changes(points, keys, phi.alias("phi")).filter(
        col("n_points") >= min_points
    )
    return (
        _with_horizons(fitted, weeks)
        .withColumn("forecast", _extrapolate_ar1(col("phi"), lit(0.0)))
        .select(*keys, "horizon", "n_points", "target_date", "phi", "forecast")
    )
