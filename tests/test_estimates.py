"""Lag models, prediction intervals and nowcasts, checked against NumPy and hand-computed values."""

from datetime import date

import numpy as np
import pytest

from casetide import plans, schemas
from casetide.sources.warehouse import Warehouse
from tests.awkward import BASE_TIMESTAMP
from tests.support import assert_same_rows, make_staging_rows

LAG_COLUMNS = ["lag_1", "lag_2", "lag_4", "lag_12", "lag_52"]


def assert_least_squares(spark, data_dir: str, output_dir: str | None = None) -> int:
    """Check each series' fit against NumPy and return the number with a unique solution."""
    fits_by_key = {
        row[:2]: row
        for row in plans.lag_matrix_fit(spark, data_dir, output_dir).collect()
    }
    lag_features = (
        plans.lag_features(spark, data_dir)
        .dropna()
        .toArrow()
        .sort_by("point_no")
        .to_pandas()
    )
    groups = lag_features.groupby(["disease", "region_name"])
    series_by_key = {key: rows for key, rows in groups if len(rows) >= 20}
    assert fits_by_key.keys() == series_by_key.keys()
    n_full_rank = 0
    for key, rows in series_by_key.items():
        fit = fits_by_key[key]
        offset = rows.occurrence_count.iloc[0]
        y = rows.occurrence_count.to_numpy(float) - offset
        ar_design = np.column_stack([np.ones(len(y)), rows[LAG_COLUMNS] - offset])
        residuals = y - ar_design @ np.linalg.lstsq(ar_design, y, rcond=1e-11)[0]
        arma_design = np.column_stack([ar_design[1:], residuals[:-1]])
        expected_coefs, _, rank, _ = np.linalg.lstsq(arma_design, y[1:], rcond=1e-11)
        actual_coefs = np.array(
            [fit.intercept - offset * (1 - sum(fit.ar)), *fit.ar, fit.ma]
        )
        min_sse, actual_sse = (
            ((y[1:] - arma_design @ coefs) ** 2).sum()
            for coefs in (expected_coefs, actual_coefs)
        )
        expected = pytest.approx(
            [residuals @ residuals, min_sse, min_sse], rel=1e-7, abs=1e-7
        )
        assert [fit.sse_first, fit.sse, actual_sse] == expected and fit.n_rows == len(
            y
        ), key
        if rank == len(actual_coefs):
            assert actual_coefs == pytest.approx(
                expected_coefs, rel=1e-5, abs=1e-5
            ), key
            n_full_rank += 1
    return n_full_rank


def test_lag_coefficients_match_numpy(spark, sample_dir):
    assert assert_least_squares(spark, sample_dir) > 100


def test_rank_deficient_series_get_a_least_squares_fit(spark, tables, output_dir):
    noise = np.random.default_rng(0).integers(0, 9, 120)
    counts = {
        "zero": [0] * 72,
        "constant": [7] * 90,
        "line": range(0, 10**7, 10**5),
        "season": [3, 1, 4, 1] * 25,
        "late spike": [0] * 99 + [50],
        "early spike": [0] * 60 + [50] + [0] * 30,
        "high level": 10**9 + noise,
        "too short": noise[:71],
        "no lags": noise[:3],
    }
    rows = [
        row
        for name, values in counts.items()
        for row in make_staging_rows("1", values, name)
    ]
    data_dir = tables({schemas.STAGING: rows})
    assert_least_squares(spark, data_dir, output_dir)
    skipped_series = Warehouse(spark, data_dir, output_dir).read(
        schemas.UNFITTED_LAG_SERIES
    )
    assert_same_rows(skipped_series, [("1", "too short", 19), ("1", "no lags", 0)])


def test_nowcast_scales_recent_weeks_by_historical_development_factors(spark, tables):
    def make_batch_row(
        job_date: str, region: str, count: int, week_ending_day: str
    ) -> tuple:
        return (
            f"{job_date}_job",
            BASE_TIMESTAMP,
            "1",
            region,
            count,
            f"2024-11-{week_ending_day}",
        )

    rows = [
        make_batch_row("20241110", "Ash", 100, "02"),
        make_batch_row("20241110", "Ash", 10, "09"),
        make_batch_row("20241117", "Ash", 12, "09"),
        make_batch_row("20241117", "Ash", 11, "09"),
        make_batch_row("20241117", "Elm", 8, "09"),
        make_batch_row("20241117", "Ash", 110, "02"),
        make_batch_row("20241117", "Ash", 30, "16"),
        make_batch_row("20241117", "Ash", 999, "23"),
        make_batch_row("undated", "Ash", 999, "16"),
    ]
    nowcasts = plans.count_nowcast(
        spark, tables({schemas.PARSED_BATCHES: rows}), settling_weeks=2
    )
    assert_same_rows(
        nowcasts,
        [
            ("1", date(2024, 11, 9), 1, 20, 1.1, 22.0),
            ("1", date(2024, 11, 16), 0, 30, 2.2, 66.0),
        ],
    )
