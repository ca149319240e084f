"""Data marts for analysts and the dashboard: monthly totals, rates and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    desc,
    lit,
    month,
    percentile_approx,
    row_number,
    sqrt,
    trunc,
    try_divide,
    year,
)

from casetide.functions.numbers import is_finite
from casetide.functions.scores import variance
from casetide.operators import diseases
from casetide.operators.census import POPULATION_GROUPS, populations
from casetide.operators.evaluation import final_forecasts, finite_forecasts
from casetide.operators.joins import get_max_per_key, join_lookup
from casetide.operators.series import (
    BY_REGION,
    filter_valid_dates,
    aggregate_weekly_points,
)

RATE_POPULATION_BASE = 100_000.0
# The dashboard shows logged forecasts for weeks after this date.
FORECAST_CUTOFF_DATE = date(2024, 11, 1)


def aggregate_monthly_cases(totals: DataFrame, disease_lookup: DataFrame) -> DataFrame:
    """Sum cases by labeled disease and month, and add the total for that month a year earlier."""
    labels = disease_lookup.groupBy(diseases.disease_code_as_string()).agg(
        F.min("disease_label").alias("disease_label")
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("disease").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        totals.groupBy("disease", trunc("week_ending", "month").alias("month_start"))
        .agg(F.sum("cases").alias("cases"), F.count("*").alias("n_weeks"))
        .withColumn("cases_year_before", F.max("cases").over(prior_year_window))
        .join(labels, "disease")
        .select(
            "disease",
            "month_start",
            "disease_label",
            "cases",
            "n_weeks",
            "cases_year_before",
        )
    )


def _incidence_rate(cases: Column, population: Column) -> Column:
    return RATE_POPULATION_BASE * cases / population


def _with_state_rate(regional_cases: DataFrame, census: DataFrame) -> DataFrame:
    """Add the incidence ``rate``, keeping only states with a positive population.

    The result has at most one row per state in any period.
    """
    states = populations(census).filter(col("population") > 0)
    return (
        join_lookup(regional_cases, states, ["region_name"])
        .withColumnRenamed("region_name", "state_name")
        .withColumn("rate", _incidence_rate(col("cases"), col("population")))
    )


def compute_yearly_rates(staging: DataFrame, census: DataFrame) -> DataFrame:
    """Compute each disease's yearly cases per 100,000, by state and across all reporting states."""
    yearly_cases = (
        filter_valid_dates(staging)
        .groupBy(*BY_REGION, year("week_ending").alias("report_year"))
        .agg(F.sum("occurrence_count").alias("cases"))
    )
    year_window = Window.partitionBy("disease", "report_year")
    overall_rate = _incidence_rate(
        F.sum("cases").over(year_window), F.sum("population").over(year_window)
    )
    return _with_state_rate(yearly_cases, census).select(
        "disease",
        "state_name",
        "report_year",
        "cases",
        "population",
        "rate",
        overall_rate.alias("overall_rate"),
    )


def rank_top_states_by_rate(
    staging: DataFrame, census: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` states by incidence rate for each disease and week."""
    weekly_cases = aggregate_weekly_points(staging, BY_REGION).filter(col("cases") > 0)
    rank_window = Window.partitionBy("disease", "week_ending").orderBy(
        desc("rate"), "state_name"
    )
    return (
        _with_state_rate(weekly_cases, census)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("disease", "week_ending", "place", "state_name", "cases", "rate")
    )


def compute_demographic_correlations(
    staging: DataFrame, census: DataFrame
) -> DataFrame:
    """Correlate each disease's rate with income and population group shares across states."""
    census_cols = ["total_population", "income", *POPULATION_GROUPS]
    population = col("total_population")
    factors = (
        get_max_per_key(census, ["state_name"], census_cols)
        .filter(population > 0)
        .select(
            col("state_name").alias("region_name"),
            population,
            col("income").cast("double").alias("income"),
            *((col(group) / population).alias(group) for group in POPULATION_GROUPS),
        )
        .unpivot(["region_name", "total_population"], None, "factor", "value")
        .filter((col("value") >= 0) & is_finite(col("value")))
    )
    regional_totals = staging.groupBy(*BY_REGION).agg(
        F.sum("occurrence_count").alias("cases"),
        F.count("*").cast("double").alias("n_rows"),
    )
    stddev_product = sqrt(variance(col("rate")) * variance(col("value")))
    return (
        join_lookup(regional_totals, factors, ["region_name"])
        .withColumn("rate", col("cases") / (col("n_rows") * population))
        .groupBy("disease", "factor")
        .agg(
            F.count("*").alias("n_states"),
            try_divide(covar_pop("rate", "value"), stddev_product).alias("correlation"),
        )
        .filter(col("n_states") >= 3)
    )


def compute_count_quantiles(staging: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate regional count quantiles by disease and year, with a rank error of 1 / accuracy."""
    count = col("occurrence_count")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(count, list(quantiles.values()), accuracy)
    return (
        filter_valid_dates(staging)
        .groupBy("disease", year("week_ending").alias("report_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(count).alias("min_count"),
            F.max(count).alias("max_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _dashboard_columns(date_col: str, value_col: str, origin: str) -> list[Column]:
    return [
        col("disease"),
        col(date_col).alias("week_ending"),
        col(value_col).cast("double").alias("incidence"),
        lit(origin).alias("origin"),
    ]


def _select_actual_rows(totals: DataFrame) -> DataFrame:
    return totals.select(*_dashboard_columns("week_ending", "cases", "actual"))


def _select_forecast_rows(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    columns = _dashboard_columns("target_date", "predicted_occurrence", "forecast")
    return forecasts.select(*columns, *extra_cols)


def union_actuals_with_all_forecasts(
    totals: DataFrame, predictions: DataFrame, cutoff_date: date = FORECAST_CUTOFF_DATE
) -> DataFrame:
    """Union the weekly totals with all logged forecasts for weeks after ``cutoff_date``."""
    recent_forecasts = predictions.filter(col("target_date") > cutoff_date)
    return _select_actual_rows(totals).unionByName(
        _select_forecast_rows(recent_forecasts)
    )


def extend_actuals_with_latest_forecast(
    totals: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one value per disease and week: actuals, followed by the latest model's forecast."""
    valid_forecasts = finite_forecasts(predictions)
    latest_models = valid_forecasts.groupBy("disease").agg(
        F.max("model_id").alias("model_id")
    )
    last_weeks = totals.groupBy("disease").agg(F.max("week_ending").alias("last_week"))
    future_forecasts = (
        final_forecasts(
            join_lookup(
                valid_forecasts, latest_models, latest_models.columns, "left_semi"
            )
        )
        .join(last_weeks, "disease", "left")
        .filter(col("last_week").isNull() | (col("target_date") > col("last_week")))
    )
    return _select_actual_rows(totals).unionByName(
        _select_forecast_rows(future_forecasts, "model_id"), allowMissingColumns=True
    )
