"""Check the time series jobs against values computed by hand or with plain Python loops."""

from datetime import date, timedelta

import numpy as np
import pytest

from casetide import plans, schemas
from tests.support import LAST_SATURDAY, assert_same_rows, make_staging_rows

Y = [int(n) for n in np.random.default_rng(0).integers(0, 50, 62)]
INVALID_DATE_ROWS = [("1", "Ash", 99, "2024-02-30"), ("1", "Ash", 99, "soon")]


def get_week_ending(offset: int) -> date:
    return LAST_SATURDAY + timedelta(weeks=offset)


def get_lagged_value(t: int, lag: int) -> int | None:
    return Y[t - lag] if t >= lag else None


@pytest.fixture
def run(spark, tables):
    return lambda job, rows: job(
        spark, tables({schemas.STAGING: [*rows, *INVALID_DATE_ROWS]})
    )


def test_split_rules_differ_only_on_cutoff_date(run):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1), date(2024, 5, 31)]
    rows = [("1", region, 2, str(day)) for day in days for region in ("Ash", "Elm")]
    rows += [("2", "Ash", 1, "2024-07-31"), ("2", "Ash", 1, "2024-08-01")]
    assert_same_rows(
        run(plans.series_splits, rows),
        [
            ("1", days[0], 4, 1, days[1], "train", "train", "train", False),
            ("1", days[1], 4, 2, days[1], "valid", "train", "train", False),
            ("1", days[2], 4, 3, days[1], "valid", "test", "valid", False),
            ("1", days[3], 4, 4, days[1], "valid", "test", "valid", True),
            (
                "2",
                date(2024, 7, 31),
                1,
                1,
                date(2024, 5, 1),
                "valid",
                "test",
                "valid",
                False,
            ),
            (
                "2",
                date(2024, 8, 1),
                1,
                2,
                date(2024, 5, 1),
                "valid",
                "test",
                "test",
                True,
            ),
        ],
    )


def test_gaps_are_filled_and_reported(run):
    friday = get_week_ending(-4) - timedelta(1)
    sunday = get_week_ending(-2) + timedelta(1)
    rows = [
        ("1", "Ash", n, str(day))
        for n, day in ((2, friday), (3, get_week_ending(-4)), (0, sunday))
    ]
    rows += make_staging_rows("1", [7], "Elm")
    assert_same_rows(
        run(plans.series_gap_fill, rows),
        [
            ("1", "Ash", get_week_ending(-4), 1, 5, False),
            ("1", "Ash", get_week_ending(-3), 2, 0, True),
            ("1", "Ash", get_week_ending(-2), 3, 0, True),
            ("1", "Ash", get_week_ending(-1), 4, 0, False),
            ("1", "Elm", get_week_ending(0), 1, 7, False),
        ],
    )
    assert_same_rows(
        run(plans.reporting_gaps, rows),
        [
            ("1", "Ash", get_week_ending(-3), get_week_ending(-2), 2, False),
            ("1", "Ash", get_week_ending(0), get_week_ending(0), 1, True),
        ],
    )


def test_lags_and_differences_use_row_offsets(run):
    days = [get_week_ending(-70), *(get_week_ending(t - 61) for t in range(1, 62))]
    rows = [("1", "Ash", y, str(day)) for y, day in zip(Y, days)]
    lags, differences = [], []
    for t, (y, day) in enumerate(zip(Y, days)):
        days_since_prev = (day - days[t - 1]).days if t else None
        lags.append(
            (
                "1",
                "Ash",
                day,
                t + 1,
                y,
                *(get_lagged_value(t, k) for k in (1, 2, 4, 12, 52)),
                days_since_prev,
            )
        )
        for s in (4, 12, 52):
            first_diff, seasonal_diff = (
                y - Y[t - k] if t >= k else None for k in (1, s)
            )
            combined_diff = first_diff - Y[t - s] + Y[t - s - 1] if t > s else None
            differences.append(
                ("1", day, s, y, first_diff, seasonal_diff, combined_diff)
            )
    assert_same_rows(run(plans.lag_features, rows), lags)
    assert_same_rows(run(plans.seasonal_differences, rows), differences)


def test_autocorrelation(run):
    z = np.array(Y) - np.mean(Y)
    expected = [("1", k, 62, float(z[k:] @ z[:-k] / (z @ z))) for k in range(1, 53)]
    result = run(
        plans.series_autocorrelation,
        make_staging_rows("1", Y) + make_staging_rows("flat", [4, 4, 4]),
    )
    assert_same_rows(result, [*expected, ("flat", 1, 3, None), ("flat", 2, 3, None)])


def test_seasonal_naive_falls_back_to_last_value_below_52_observations(run):
    rows = make_staging_rows("1", Y[:52]) + make_staging_rows("1", Y[:51], "Elm")
    assert_same_rows(
        run(plans.seasonal_naive_forecast, rows),
        [
            ("1", "Ash", h, get_week_ending(h), Y[h - 1], get_week_ending(h - 52), True)
            for h in range(1, 9)
        ]
        + [
            ("1", "Elm", h, get_week_ending(h), Y[50], get_week_ending(0), False)
            for h in range(1, 9)
        ],
    )


def test_ar1_is_fitted_on_first_differences(run):
    rows = (
        make_staging_rows("1", [0, 1, 3, 7])
        + make_staging_rows("1", [0, 2, 4, 10], "Elm")
        + make_staging_rows("2", [1, 5, 2])
    )
    assert_same_rows(
        run(plans.ar1_forecast, rows),
        [
            ("1", "Ash", h, get_week_ending(h), 2, 2.0, 0.0, 2.0 ** (h + 3) - 1)
            for h in range(1, 9)
        ]
        + [
            ("1", "Elm", h, get_week_ending(h), 2, 0.0, 4.0, 10.0 + 4 * h)
            for h in range(1, 9)
        ],
    )


def test_season_length_choice_breaks_ties_by_shortest_period(run):
    rows = (
        make_staging_rows("4", [1, 2, 3, 4] * 20)
        + make_staging_rows("12", list(range(12)) * 4)
        + make_staging_rows("x", Y[:17])
    )
    assert_same_rows(
        run(plans.season_length_choice, rows),
        [
            ("4", "Ash", 66, 14, 4, 0.0, 0.0),
            ("12", "Ash", 34, 14, 12, 0.0, 0.0),
            ("x", "Ash", 3, 14, None, None, None),
        ],
    )


def test_rolling_backtest_scores_baselines_at_every_origin(run):
    baselines = {
        "last_value": lambda t, h: Y[t],
        "seasonal": lambda t, h: Y[t + h - 52],
        "seasonal_change": lambda t, h: Y[t] + Y[t + h - 52] - Y[t - 52],
    }
    expected = []
    for name, forecast in baselines.items():
        for h in range(1, 9):
            errors = np.array(
                [forecast(t, h) - Y[t + h] for t in range(52, 62 - h)], float
            )
            expected.append(
                (
                    "1",
                    name,
                    h,
                    2 * len(errors),
                    abs(errors).mean(),
                    (errors * errors).mean(),
                )
            )
    rows = (
        make_staging_rows("1", Y)
        + make_staging_rows("1", Y, "Elm")
        + make_staging_rows("2", Y[:53])
    )
    assert_same_rows(run(plans.rolling_origin_backtest, rows), expected)


def test_running_totals_at_364_day_boundary(run):
    counts = {
        date(2023, 1, 7): 9,
        date(2023, 1, 8): 4,
        date(2024, 1, 6): 9,
        date(2024, 1, 7): 10,
    }
    expected_metrics = [
        (9, 0, None, False),
        (13, 0, 9, False),
        (9, 9, 9, False),
        (19, 13, 9, True),
    ]
    assert_same_rows(
        run(
            plans.year_to_date, [("1", "Ash", n, str(day)) for day, n in counts.items()]
        ),
        [
            ("1", "Ash", *point, *metrics)
            for point, metrics in zip(counts.items(), expected_metrics)
        ],
    )


def test_outbreaks_require_baseline_and_end_at_missing_week(run):
    # The baseline 0, 0, 0, 4 has a mean of 1 and a standard deviation of 2.
    rows = make_staging_rows(
        "1", [0, 0, 0, 4, 0, 0, 7], "On the limit"
    ) + make_staging_rows("1", [0] * 5 + [90], "Young")
    rows += make_staging_rows("1", [0, 0, 0, 4, 0, 0, 8], "Over", get_week_ending(-1))
    rows += make_staging_rows("1", [2] * 9 + [5], "Flat") + make_staging_rows(
        "1", [2] * 9 + [6, 10], "Open"
    )
    rows += make_staging_rows(
        "1", [2] * 9 + [9], "Gap", get_week_ending(-2)
    ) + make_staging_rows("1", [9], "Gap")
    assert_same_rows(
        run(plans.outbreak_episodes, rows),
        [
            ("1", "Over", get_week_ending(-1), get_week_ending(-1), 1, 8, 7.0, False),
            ("1", "Open", get_week_ending(-1), get_week_ending(0), 2, 16, 12.0, True),
            ("1", "Gap", get_week_ending(-2), get_week_ending(-2), 1, 9, 7.0, False),
            ("1", "Gap", get_week_ending(0), get_week_ending(0), 1, 9, 7.0, True),
        ],
    )
