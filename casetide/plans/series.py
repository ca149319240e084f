"""Jobs that build weekly time series, features and baseline forecasts from staged counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetide import schemas, views
from casetide.operators import baselines, lag_models, outbreaks, series
from casetide.operators.frames import materialize, only
from casetide.operators.series import BY_DISEASE, BY_REGION
from casetide.sources.tables import TableWrite
from casetide.sources.warehouse import Warehouse


def _read_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return Warehouse(spark, data_dir, output_dir).read(schemas.STAGING)


def load_disease_points(
    warehouse: Warehouse,
    diseases: list[str] | None = None,
    from_training_sets: bool = False,
) -> DataFrame:
    """Return weekly totals per disease, aggregated from staging or read from the exported CSVs."""
    if from_training_sets:
        training_sets = only(warehouse.read(schemas.TRAINING_SETS), "disease", diseases)
        return training_sets.withColumnRenamed("total_occurrences", "cases")
    return series.aggregate_weekly_points(
        only(warehouse.read(schemas.STAGING), "disease", diseases)
    )


def export_training_sets(
    warehouse: Warehouse, diseases: list[str] | None = None
) -> TableWrite:
    """Publish the weekly totals as a view and as CSV files, and report excluded undated rows."""
    staging = only(warehouse.read(schemas.STAGING), "disease", diseases)
    warehouse.attach(views.WEEKLY_SERIES)
    disease_counts = materialize(series.aggregate_across_regions(staging))
    warehouse.report(schemas.UNDATED_COUNTS, series.undated(disease_counts))
    training_sets = warehouse.table(schemas.TRAINING_SETS)
    totals = series.weekly_totals(disease_counts)
    return (
        training_sets.replace(totals)
        if diseases is None
        else training_sets.append(totals)
    )


def training_set_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
) -> DataFrame:
    """Export each disease's weekly totals as a CSV training set, and return the rows as stored.

    The output is partitioned by disease, with one date-sorted file each, which a later export
    supersedes. The ``weekly_series`` view exposes the same totals; ``undated_counts`` lists the
    excluded rows.
    """
    return export_training_sets(Warehouse(spark, data_dir, output_dir), diseases).read()


def series_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each point of every disease's series for the four splits that model jobs use.

    The tuning and training splits hold out the last three months and differ only for a point
    exactly at the cutoff. Backtests split at two fixed dates, and the one-week holdout is the last
    point.
    """
    points = series.aggregate_weekly_points(_read_staging(spark, data_dir, output_dir))
    return series.label_splits(points, BY_DISEASE).withColumnRenamed(
        "cases", "total_occurrences"
    )


def series_gap_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample each regional series to weeks ending on Saturday, filling missing weeks with 0.

    Counts dated on other days roll forward to the next Saturday, so series totals are preserved.
    ``is_filled`` flags the weeks with no reported data.
    """
    points = series.aggregate_saturday_points(
        _read_staging(spark, data_dir, output_dir)
    )
    return series.fill_gaps(points, BY_REGION).withColumnRenamed(
        "cases", "occurrence_count"
    )


def seasonal_differences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute first and seasonal differences per disease for each season length used in tuning.

    Returns one row per point and season length. A difference is null if its lag falls before the
    start of the series.
    """
    points = series.aggregate_weekly_points(_read_staging(spark, data_dir, output_dir))
    return series.compute_differences(points, BY_DISEASE).withColumnRenamed(
        "cases", "total_occurrences"
    )


def lag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add lags 1, 2, 4, 12 and 52 to each regional series as autoregression features.

    Lags are row offsets, not calendar weeks; ``days_since_previous`` shows where a series has gaps.
    """
    points = series.aggregate_weekly_points(
        _read_staging(spark, data_dir, output_dir), BY_REGION
    )
    return series.with_lags(points, BY_REGION).withColumnRenamed(
        "cases", "occurrence_count"
    )


def lag_matrix_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = lag_models.MIN_ROWS,
) -> DataFrame:
    """Regress each regional series on its lagged counts and previous residual by least squares.

    Overwrites ``lag_coefficients``. A series needs at least ``min_rows`` points with all five lags;
    shorter series are listed in ``unfitted_lag_series``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    points = series.aggregate_weekly_points(warehouse.read(schemas.STAGING), BY_REGION)
    design_matrix = materialize(
        lag_models.build_design_matrix(series.with_lags(points, BY_REGION), BY_REGION)
    )
    short_series = (
        design_matrix.filter(col("n_rows") < min_rows)
        .select(*BY_REGION, "n_rows")
        .distinct()
    )
    warehouse.report(schemas.UNFITTED_LAG_SERIES, short_series)
    coefficients = lag_models.fit_two_stage(design_matrix, BY_REGION, min_rows=min_rows)
    return warehouse.table(schemas.LAG_COEFFICIENTS).replace(coefficients).read()


def year_to_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute current and prior year-to-date totals and the 52-week maximum per regional series.

    The prior-year total ends on the same weekday, 364 days earlier. The maximum covers the 364 days
    before each count, and ``is_new_high`` flags a count that exceeds it.
    """
    points = series.aggregate_weekly_points(
        _read_staging(spark, data_dir, output_dir), BY_REGION
    )
    return series.compute_running_totals(points, BY_REGION).withColumnRenamed(
        "cases", "occurrence_count"
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each disease's autocorrelation to help identify its season length.

    Returns one row per lag from 1 to 52, limited by the series length. The autocorrelation is null
    for a constant series.
    """
    points = series.aggregate_weekly_points(_read_staging(spark, data_dir, output_dir))
    return series.autocorrelation(series.pack(points, BY_DISEASE), BY_DISEASE)


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast eight weeks per disease and region by repeating the values from a year earlier.

    A series with fewer than 52 points falls back to its last value. ``source_date`` is the date of
    the point used.
    """
    points = series.aggregate_weekly_points(
        _read_staging(spark, data_dir, output_dir), BY_REGION
    )
    return baselines.seasonal_naive(series.pack(points, BY_REGION), BY_REGION)


def ar1_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast eight weeks per disease and region with an AR(1) model on first differences.

    A series needs at least four points. The slope is unconstrained, so forecasts may be negative or
    diverge.
    """
    points = series.aggregate_weekly_points(
        _read_staging(spark, data_dir, output_dir), BY_REGION
    )
    return baselines.ar1_with_drift(points, BY_REGION)


def season_length_choice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the season length with the best seasonal naive forecast per disease and region.

    Evaluates 4, 12 and 52 weeks on the last three months, skipping lengths that exceed the training
    history. Selects the lowest mean squared error, breaking ties by the shorter season.
    """
    points = series.aggregate_weekly_points(
        _read_staging(spark, data_dir, output_dir), BY_REGION
    )
    return baselines.select_best_season(series.pack(points, BY_REGION), BY_REGION)


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a rolling-origin backtest of three baselines to get benchmark errors for the models.

    Origins start at the 53rd point of each regional series. ``last_value`` repeats the latest
    count, ``seasonal`` repeats the count from a year earlier, and ``seasonal_change`` adds last
    year's change to the latest count. Errors are aggregated by disease and horizon.
    """
    points = series.aggregate_weekly_points(
        _read_staging(spark, data_dir, output_dir), BY_REGION
    )
    return baselines.rolling_origin_errors(points, BY_REGION)


def outbreak_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_from: int = outbreaks.BASELINE_FROM,
    baseline_to: int = outbreaks.BASELINE_TO,
    factor: float = outbreaks.STDDEV_THRESHOLD,
) -> DataFrame:
    """Detect episodes of consecutive weeks in which a region's cases are well above baseline.

    A week is flagged if it exceeds the baseline mean by more than ``factor`` standard deviations.
    The baseline window spans ``baseline_from`` to ``baseline_to`` weeks earlier and needs at least
    four reported weeks. A missing week is not treated as zero and ends an episode. ``is_open``
    flags the episodes that extend to the disease's latest week.
    """
    points = series.aggregate_saturday_points(
        _read_staging(spark, data_dir, output_dir)
    )
    return outbreaks.find_outbreak_episodes(
        outbreaks.with_excess(points, baseline_from, baseline_to, factor)
    )
