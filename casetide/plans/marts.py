"""Jobs that build data marts for analysts and the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from casetide import schemas, views
from casetide.operators import marts, series
from casetide.operators.frames import materialize, only
from casetide.plans.series import load_disease_points
from casetide.sources.warehouse import Warehouse

# Lookback window in calendar months, and its default as-of date.
RECENT_MONTHS = 6
AS_OF_DATE = date(2024, 12, 1)


def mega_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join weekly counts with labels, symptom texts and census figures as the view ``mega_table``.

    Using a view avoids storing the texts on every row. It is registered in Spark's catalog, so any
    session can query it by name, and it reflects later loads.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    df = warehouse.relation(views.MEGA_TABLE)
    warehouse.attach(views.MEGA_TABLE)
    return df


def trailing_six_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF_DATE,
    disease: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Return recent staged counts in disease and date order, for one disease or region if given."""
    staging = Warehouse(spark, data_dir, output_dir).read(schemas.STAGING)
    staging = only(only(staging, "disease", disease), "region_name", region)
    recent = series.filter_valid_dates(
        series.filter_recent_months(staging, as_of, RECENT_MONTHS)
    )
    # Break ties by input partition id so that a skewed sort key is spread across many tasks.
    sorted_counts = recent.orderBy("disease", "week_ending", spark_partition_id())
    return sorted_counts.select(
        "disease", "region_name", "week_ending", "occurrence_count"
    )


def monthly_cases_by_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly cases per disease, with its label and a year-over-year comparison.

    A week belongs to the month in which it ends. Diseases without a label are excluded; those with
    several use the first in sort order.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return marts.aggregate_monthly_cases(
        load_disease_points(warehouse), warehouse.read(schemas.DICTIONARY)
    )


def incidence_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly cases per 100,000 by disease and state, and across all reporting states.

    Regions without a positive census population are excluded. A state with several census rows is
    counted once, using its maximum population.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return marts.compute_yearly_rates(
        warehouse.read(schemas.STAGING), warehouse.read(schemas.CENSUS)
    )


def top_states_by_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` states by incidence rate for each disease and week.

    Only states with cases are ranked, and ties are broken by name. Rates are per 100,000.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging = warehouse.read(schemas.STAGING)
    census = warehouse.read(schemas.CENSUS)
    return marts.rank_top_states_by_rate(staging, census, top_n)


def demographic_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate each disease's state-level rates with income and demographics.

    Returns the Pearson correlation, over at least three states, between the mean weekly count per
    capita and income or a group's population share. It is null if either variable is constant.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging = warehouse.read(schemas.STAGING)
    census = warehouse.read(schemas.CENSUS)
    return marts.compute_demographic_correlations(staging, census)


def count_quantiles_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of regional weekly counts per disease and year.

    The median and the 90th and 99th percentiles are observed values close to the true rank. The
    row count, minimum and maximum are exact.
    """
    return marts.compute_count_quantiles(
        Warehouse(spark, data_dir, output_dir).read(schemas.STAGING)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    diseases: list[str] | None = None,
    forecasts_after: date = marts.FORECAST_CUTOFF_DATE,
) -> DataFrame:
    """Rebuild ``dashboard`` from the weekly totals and every recent logged forecast.

    ``diseases`` filters the actual totals only.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    totals = load_disease_points(warehouse, diseases)
    predictions = warehouse.read(schemas.PREDICTIONS)
    dashboard = marts.union_actuals_with_all_forecasts(
        totals, predictions, forecasts_after
    )
    return warehouse.table(schemas.DASHBOARD).replace(dashboard).read()


def dashboard_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one value per disease and week: actual totals, then the latest model's forecasts.

    Forecasts start after the disease's last actual week. There is no fallback to older models, so
    a series never mixes forecasts from different models.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    totals = materialize(load_disease_points(warehouse))
    return marts.extend_actuals_with_latest_forecast(
        totals, warehouse.read(schemas.PREDICTIONS)
    )
