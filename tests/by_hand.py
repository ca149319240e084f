"""Unoptimised reference implementations of the time-series formulas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from casetide.plans.series_sql import DISEASE_POINTS, REGION_POINTS
from tests.support import run_sql


def load_series(data_dir: str, by_region: bool = False) -> dict:
    """Load date-indexed series, keyed by disease or by (disease, region)."""
    points = defaultdict(dict)
    sql = f"SELECT * FROM {REGION_POINTS if by_region else DISEASE_POINTS} ORDER BY t"
    for row in run_sql(data_dir, sql).to_pylist():
        key = (row["disease"], row["region_name"]) if by_region else row["disease"]
        points[key][row["week_ending"]] = float(row["y"])
    return {key: pd.Series(values) for key, values in points.items()}


def get_cutoff_date(series: pd.Series):
    return (series.index[-1] - pd.DateOffset(months=3)).date()


def _build_lag_polynomial(coeffs: Sequence[float], lag: int, sign: int) -> np.ndarray:
    polynomial = np.zeros(len(coeffs) * lag + 1)
    polynomial[0], polynomial[lag::lag] = 1, sign * np.array(coeffs, float)
    return polynomial


def _build_sarima_polynomials(
    s, d=0, seasonal_d=0, ar=(), ma=(), seasonal_ar=(), seasonal_ma=()
):
    ar_poly = np.convolve(
        _build_lag_polynomial(ar, 1, -1), _build_lag_polynomial(seasonal_ar, s, -1)
    )
    for lag in [1] * d + [s] * seasonal_d:
        ar_poly = np.convolve(ar_poly, _build_lag_polynomial([1], lag, -1))
    return ar_poly, np.convolve(
        _build_lag_polynomial(ma, 1, 1), _build_lag_polynomial(seasonal_ma, s, 1)
    )


def _sum_lagged_terms(polynomial: np.ndarray, history: Sequence[float]) -> float:
    return sum(coeff * value for coeff, value in zip(polynomial[1:], reversed(history)))


def residuals(differenced: Sequence[float], **model_params) -> np.ndarray:
    """Compute one-step-ahead errors of a differenced series, assuming zero pre-sample values."""
    ar_poly, ma_poly = _build_sarima_polynomials(**model_params)
    errors = []
    for value in np.convolve(differenced, ar_poly)[: len(differenced)]:
        errors.append(value - _sum_lagged_terms(ma_poly, errors))
    return np.array(errors)


def forecast(
    steps: int, history: Sequence[float], residuals=(), **model_params
) -> np.ndarray:
    ar_poly, ma_poly = _build_sarima_polynomials(**model_params)
    values, errors = list(history), list(residuals)
    for _ in range(steps):
        values.append(
            _sum_lagged_terms(ma_poly, errors) - _sum_lagged_terms(ar_poly, values)
        )
        errors.append(0.0)
    return np.array(values[len(values) - steps :])


def simulate_sarima(n: int, seed: int, **model_params) -> np.ndarray:
    ar_poly, ma_poly = _build_sarima_polynomials(**model_params)
    values = []
    for shock in np.convolve(np.random.default_rng(seed).normal(size=n), ma_poly)[:n]:
        values.append(shock - _sum_lagged_terms(ar_poly, values))
    return np.array(values)


def mse(actual, predicted) -> float:
    return float(np.mean((np.asarray(actual) - predicted) ** 2))


def mae(actual, predicted) -> float:
    return float(np.mean(np.abs(np.asarray(actual) - predicted)))
