"""Nowcast the final totals of recent weeks, accounting for late reports and revisions.

This uses the actuarial chain-ladder method: track each week's total by age, pool the age-to-age
development factors across a disease's weeks, and apply them to the weeks that are not yet mature.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, floor, lag, lit, when

from casetide.functions.dates import parse_date_prefix
from casetide.operators.frames import with_columns_evaluated_once
from casetide.operators.joins import get_max_per_key
from casetide.schemas import COUNT_KEY

MATURITY_WEEKS = 6


def _age_in_weeks(date_col: str) -> Column:
    return floor(datediff(date_col, "week_ending") / 7).cast("int")


def build_reporting_triangle(batches: DataFrame, max_age: int) -> DataFrame:
    """Compute the ``totals`` known at each age from 0 to ``max_age``, by disease and week.

    Expects valid parsed rows. Each region contributes the maximum count from its latest job.
    ``first_age`` and ``age_weeks`` are the week's ages at the disease's first and last job. Undated
    jobs and rows delivered before their week ended are excluded.
    """
    typed = batches.withColumn("week_ending", col("week_ending").try_cast("date"))
    dated = with_columns_evaluated_once(
        typed, day=parse_date_prefix(col("job_id"))
    ).filter("day >= week_ending")
    # Deduplicate by key and day, so window partitions hold at most one row per calendar day.
    daily_counts = get_max_per_key(
        dated, [*COUNT_KEY, "day"], ["job_id", "occurrence_count"]
    )
    previous_count = lag("occurrence_count", 1, 0).over(
        Window.partitionBy(*COUNT_KEY).orderBy("day")
    )
    totals = (
        F.sum(when(_age_in_weeks("day") <= age, col("change")).otherwise(0))
        for age in range(max_age + 1)
    )
    date_bounds = F.min("day").alias("first"), F.max("day").alias("last")
    disease_window = Window.partitionBy("disease")
    return (
        daily_counts.withColumn("change", col("occurrence_count") - previous_count)
        .groupBy("disease", "week_ending")
        .agg(array(*totals).alias("totals"), *date_bounds)
        .withColumns(
            {
                "first": F.min("first").over(disease_window),
                "last": F.max("last").over(disease_window),
            }
        )
        .withColumns(
            {"first_age": _age_in_weeks("first"), "age_weeks": _age_in_weeks("last")}
        )
        .drop("first", "last")
    )


def nowcast_totals(
    batches: DataFrame, maturity_weeks: int = MATURITY_WEEKS
) -> DataFrame:
    """Return the ``reported`` total and ``nowcast`` for each week younger than ``maturity_weeks``.

    Each age-to-age factor is estimated from the weeks that the disease's jobs observed at both
    ages. It defaults to 1 unless the pooled totals at both ages are positive.
    """
    current_age = col("age_weeks")

    def compute_development_factor(age: int) -> Column:
        observed_at_both_ages = (col("first_age") <= age) & (current_age > age)
        earlier_total, later_total = (
            F.sum(when(observed_at_both_ages, col("totals")[i])).over(
                Window.partitionBy("disease")
            )
            for i in (age, age + 1)
        )
        is_applicable = (current_age <= age) & (earlier_total > 0) & (later_total > 0)
        return when(is_applicable, later_total / earlier_total).otherwise(1.0)

    reported = col("totals")[current_age]
    return (
        build_reporting_triangle(batches, maturity_weeks)
        .withColumn(
            "growth",
            reduce(
                mul, map(compute_development_factor, range(maturity_weeks)), lit(1.0)
            ),
        )
        .filter(current_age < maturity_weeks)
        .withColumns({"reported": reported, "nowcast": reported * col("growth")})
        .select("disease", "week_ending", "age_weeks", "reported", "growth", "nowcast")
    )
