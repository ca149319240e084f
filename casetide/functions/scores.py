"""Forecast accuracy metrics, computed per row over array columns or as group aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    count,
    lit,
    size,
    try_divide,
    var_pop,
    when,
    zip_with,
)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))


def array_mse(actual: Column, predicted: Column) -> Column:
    """Mean squared error of two arrays of equal length."""
    return array_mean(zip_with(actual, predicted, lambda a, p: F.pow(a - p, 2)))


def array_mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error of two arrays of equal length."""
    return array_mean(zip_with(actual, predicted, lambda a, p: F.abs(a - p)))


def array_r2(actual: Column, predicted: Column) -> Column:
    """Coefficient of determination of two arrays of equal length."""
    actual_var = array_mse(actual, array_repeat(array_mean(actual), size(actual)))
    return _r2_score(size(actual), array_mse(actual, predicted), actual_var)


def mse(actual: Column, predicted: Column) -> Column:
    """Aggregate function: mean squared error."""
    return avg(F.pow(actual - predicted, 2))


def mae(actual: Column, predicted: Column) -> Column:
    """Aggregate function: mean absolute error."""
    return avg(F.abs(actual - predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Aggregate function: coefficient of determination."""
    return _r2_score(count(actual), mse(actual, predicted), variance(actual))


def variance(value: Column) -> Column:
    """Aggregate function: population variance, exactly 0 for constant input.

    Spark's ``var_pop`` alone may leave a rounding error in that case.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def _r2_score(n_points: Column, mean_sq_error: Column, actual_var: Column) -> Column:
    """Compute R-squared, or null for fewer than two points.

    Constant actuals score 1 if predicted exactly and 0 otherwise.
    """
    exact_match = (mean_sq_error == 0).cast("double")
    return when(
        n_points >= 2,
        when(actual_var == 0, exact_match).otherwise(1 - mean_sq_error / actual_var),
    )
