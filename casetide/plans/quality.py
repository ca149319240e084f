"""Jobs that run data quality checks on the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetide import schemas
from casetide.operators import integrity, profiles, series
from casetide.operators.frames import materialize
from casetide.sources.warehouse import Warehouse

AUDITED_TABLES = (
    schemas.STAGING,
    schemas.PARSED_BATCHES,
    schemas.DICTIONARY,
    schemas.CENSUS,
    schemas.PREDICTIONS,
)
JOINED_TABLES = (
    schemas.STAGING,
    schemas.DICTIONARY,
    schemas.DISEASE_SHEETS,
    schemas.CENSUS,
)


def _read_audited_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {spec.name: warehouse.read(spec) for spec in AUDITED_TABLES}


def required_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count nulls and invalid values in every required column. ``strict`` raises on any null."""
    audit = profiles.required_columns(
        _read_audited_tables(Warehouse(spark, data_dir, output_dir))
    )
    if strict:
        audit = materialize(audit)
        columns_with_nulls = audit.filter(col("n_null") > 0).collect()
        if columns_with_nulls:
            names = ", ".join(
                f"{row.table_name}.{row.column_name}" for row in columns_with_nulls
            )
            raise ValueError(f"required columns hold nulls: {names}")
    return audit


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the warehouse's columns with their types, exact counts and ranges.

    Numeric columns report their minimum and maximum finite values; other columns report their
    minimum and maximum as strings.
    """
    return profiles.exact_profile(
        _read_audited_tables(Warehouse(spark, data_dir, output_dir))
    )


def column_profile_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate cardinality per column and per fact key, cheaply enough to run after every load.

    Row and null counts are exact. Distinct counts come from sketches with a standard error under
    1%, so no values are shuffled.
    """
    return profiles.approximate_profile(
        _read_audited_tables(Warehouse(spark, data_dir, output_dir))
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate keys in staging and measure how much they inflate the totals.

    A key consists of a disease, a region and a date string. ``excess_count`` is the sum of its
    counts minus their maximum.
    """
    return integrity.find_duplicate_keys(
        Warehouse(spark, data_dir, output_dir).read(schemas.STAGING)
    )


def unmatched_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report join keys that the wide table drops for a missing label, symptom text or census row.

    Returns one row per gap type and disease or region, with the affected staged row and case
    counts. Keys are compared as exact strings, so ``0370`` does not match the label for 370.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return integrity.find_unmatched_keys(*map(warehouse.read, JOINED_TABLES))


def dimension_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate dimension keys and count the staged rows that would fan out in a join.

    ``n_versions`` distinguishes exact duplicates, caused by a repeated load, from conflicting rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return integrity.find_duplicate_dimension_keys(*map(warehouse.read, JOINED_TABLES))


def reporting_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find consecutive weeks in which a region did not report a disease, and flag open gaps.

    A region is expected to report weekly from its first report to the disease's latest report in
    any region. A count of 0 is treated as a report.
    """
    staging = Warehouse(spark, data_dir, output_dir).read(schemas.STAGING)
    return series.find_gaps(series.aggregate_saturday_points(staging))
