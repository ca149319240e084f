"""Select the seasonal ARIMA orders for each series by holdout error.

The input has one row per series, with ``train`` and ``holdout`` arrays. Each series is shuffled as
a single row. It is exploded to one row per candidate only inside the task that fits the models,
then reduced to the best candidate before the next shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from casetide.functions import scores
from casetide.functions.numbers import finite_or_null
from casetide.operators import sarima
from casetide.operators.frames import materialize
from casetide.operators.sarima import ORDER_FIELDS, ORDERS_TYPE
from casetide.operators.series import (
    SEASON_LENGTHS,
    TRAIN_END,
    VALIDATION_END,
    YEAR,
    split,
)

Orders = tuple[int, ...]

# Candidates as (p, d, q, P, D, Q, s).
FULL_GRID = tuple(
    product((0, 1, 2), (0, 1), (0, 1, 2), (0, 1), (0, 1), (0, 1), SEASON_LENGTHS)
)
YEARLY_GRID = tuple(product((0, 1), (0, 1), (0, 1), (0, 1), (0, 1), (0, 1), (YEAR,)))

# Target number of fits per task (about a minute of work), which keeps task retries cheap.
FITS_PER_TASK = 200_000
# Search time is dominated by the few slowest fits in each slice, so use large slices.
_MAX_VALUES_PER_SLICE = 2**22

# A budgeted search starts with these naive baselines and standard models, in this order.
INITIAL_TRIALS = (
    (0, 1, 0, 0, 0, 0, 4),
    (0, 1, 1, 0, 0, 0, 4),
    (1, 0, 1, 0, 0, 0, 4),
    (2, 1, 2, 0, 0, 0, 4),
    (0, 0, 0, 0, 1, 0, 52),
    (0, 1, 1, 0, 1, 1, 52),
    (1, 0, 1, 1, 1, 0, 52),
    (1, 1, 1, 1, 0, 1, 52),
    (0, 1, 1, 0, 1, 1, 12),
    (1, 0, 0, 1, 1, 0, 12),
    (0, 1, 1, 0, 1, 1, 4),
    (1, 0, 0, 1, 1, 0, 4),
)

# Fields are ordered so that the minimum struct is the best trial for a series.
_TRIAL_TYPE = f"""struct<failed: boolean, mse: double, trial_no: int, orders: {ORDERS_TYPE},
    forecast: array<double>>"""


def _feasible_candidates(grid: Sequence[Orders]) -> Column:
    """Return the distinct candidates that the row's series is long enough to fit.

    Season length has no effect without seasonal terms, so non-seasonal candidates are
    deduplicated on (p, d, q), keeping the first.
    """
    models: dict[Orders, Orders] = {}
    for candidate in grid:
        models.setdefault(
            candidate if any(candidate[3:6]) else candidate[:3], candidate
        )
    grid_json = json.dumps(
        [dict(zip(ORDER_FIELDS, candidate)) for candidate in models.values()]
    )
    candidates = from_json(lit(grid_json), f"array<{ORDERS_TYPE}>")
    return F.filter(
        candidates, lambda c: sarima.min_required_points(c) <= col("n_train")
    )


def _repartition_by_fit_count(series: DataFrame, fits_per_series: int) -> DataFrame:
    """Repartition by fit count, since Spark's size-based partitioning ignores compute cost."""
    cores = series.sparkSession.sparkContext.defaultParallelism
    return series.repartition(
        max(cores, series.count() * fits_per_series // FITS_PER_TASK)
    )


def _evaluate_candidates(
    series: DataFrame, keys: Sequence[str], candidates: Column
) -> DataFrame:
    """Return one row per series and candidate, with its forecast and ``mse`` (null on failure)."""
    trials = series.select("*", posexplode(candidates).alias("position", "orders"))
    keep_cols = [*keys, "position", "orders", "holdout"]
    fitted = sarima.fit(
        trials, keep_cols, "train", size("holdout"), slice_values=_MAX_VALUES_PER_SLICE
    )
    mse = scores.array_mse(col("holdout"), col("forecast"))
    return fitted.withColumn("mse", mse).withColumn("mse", finite_or_null(col("mse")))


def holdout_scores(forecast: Column) -> dict[str, Column]:
    """Return MSE, MAE and R2 expressions for a forecast array against the row's ``holdout``."""
    actual = col("holdout")
    return {
        "mse": scores.array_mse(actual, forecast),
        "mae": scores.array_mae(actual, forecast),
        "r2": scores.array_r2(actual, forecast),
    }


def _with_best_trial(series: DataFrame) -> DataFrame:
    best_trial_cols = {
        "orders": col("best.orders"),
        **holdout_scores(col("best.forecast")),
    }
    return series.withColumns(best_trial_cols).drop("best")


def grid_search(
    series: DataFrame, keys: Sequence[str], grid: Sequence[Orders] = FULL_GRID
) -> DataFrame:
    """Evaluate every feasible candidate for each series, breaking ties by the lowest orders.

    Adds the best candidate's ``orders``, ``mse``, ``mae`` and ``r2`` (all null if none succeeded)
    and a ``failed`` array of the candidates that failed.
    """
    series = materialize(series)
    succeeded = col("mse").isNotNull()
    results = (
        _evaluate_candidates(
            _repartition_by_fit_count(series, len(grid)),
            keys,
            _feasible_candidates(sorted(grid)),
        )
        .groupBy(*keys)
        .agg(
            F.min(when(succeeded, struct("mse", "orders", "forecast"))).alias("best"),
            collect_list(when(~succeeded, col("orders"))).alias("failed"),
        )
    )
    return _with_best_trial(series.join(results, list(keys), "left"))


def _next_candidates(count: int) -> Column:
    """Return the untried candidates nearest the current best, or the initial trials if none."""
    best_orders = col("best.orders")

    def build_sort_key(candidate: Column, position: Column) -> Column:
        l1_distance = sum(
            F.abs(candidate[name] - best_orders[name]) for name in ORDER_FIELDS[:-1]
        )
        distance = l1_distance + 2 * (candidate["s"] != best_orders["s"]).cast("int")
        return struct(
            distance.alias("distance"), position.alias("i"), candidate.alias("orders")
        )

    untried = array_except(
        _feasible_candidates(INITIAL_TRIALS + FULL_GRID), col("trials.orders")
    )
    return F.slice(sort_array(transform(untried, build_sort_key)), 1, count)["orders"]


def budgeted_search(
    series: DataFrame, keys: Sequence[str], batch_sizes: Sequence[int] = (12, 8)
) -> DataFrame:
    """Search within a fixed trial budget: varied initial models, then neighbours of the best.

    Adds a ``trials`` array, ``best_trial_no`` and the same best-candidate columns as
    ``grid_search``. Ties are broken by the earliest trial.
    """
    state = series.withColumn("trials", array().cast(f"array<{_TRIAL_TYPE}>"))
    trial_offset = 0
    for batch_size in batch_sizes:
        state = materialize(state.withColumn("best", array_min("trials")))
        trial_no = col("position") + trial_offset + 1
        trial = struct(col("mse").isNull(), "mse", trial_no, "orders", "forecast")
        batch = (
            _evaluate_candidates(
                _repartition_by_fit_count(state, batch_size),
                keys,
                _next_candidates(batch_size),
            )
            .groupBy(*keys)
            .agg(collect_list(trial.cast(_TRIAL_TYPE)).alias("wave"))
        )
        all_trials = coalesce(concat("trials", "wave"), "trials")
        state = (
            state.join(batch, list(keys), "left")
            .withColumn("trials", all_trials)
            .drop("wave")
        )
        trial_offset += batch_size
    state = state.withColumn("best", array_min("trials"))
    return _with_best_trial(state.withColumn("best_trial_no", col("best.trial_no")))


def backtest(
    packed: DataFrame,
    keys: Sequence[str],
    train_end: date = TRAIN_END,
    validation_end: date = VALIDATION_END,
    min_train: int = 12,
) -> DataFrame:
    """Tune on the validation set, refit on train plus validation, and forecast the test weeks.

    Returns one row per test week with ``original_incidence``, ``predicted_incidence`` (rounded to
    a whole number, or 0 if the forecast failed) and ``best_orders``.
    """
    series = split(packed, lit(train_end), lit(validation_end)).filter(
        (col("n_train") >= min_train)
        & (col("n_holdout") > 0)
        & (col("last_date") > validation_end)
    )
    n_train_val = (col("n_train") + col("n_holdout")).cast("int")
    n_test = size("cases") - n_train_val
    tuned = (
        grid_search(series, keys, YEARLY_GRID)
        .filter(col("orders").isNotNull())
        .withColumn(
            "test", F.slice(arrays_zip("dates", "cases"), n_train_val + 1, n_test)
        )
    )
    refitted = sarima.fit(
        tuned, [*keys, "orders", "test"], F.slice("cases", 1, n_train_val), n_test
    )
    predicted = coalesce(rint(finite_or_null(get("forecast", col("pos")))), lit(0.0))
    return refitted.select("*", posexplode("test").alias("pos", "point")).select(
        *keys,
        col("point.dates").alias("week_ending"),
        col("point.cases").alias("original_incidence"),
        predicted.alias("predicted_incidence"),
        array(*sarima.order_values()[:-1]).alias("best_orders"),
    )


def score_backtest(backtest_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the MSE and R2 of each series over its backtest rows."""
    metric_inputs = col("original_incidence").cast("double"), col("predicted_incidence")
    return backtest_df.groupBy(*keys).agg(
        F.count("*").alias("n_weeks"),
        scores.mse(*metric_inputs).alias("mse"),
        scores.r2(*metric_inputs).alias("r2"),
    )
