"""Key uniqueness and referential integrity checks for the staging and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from casetide.schemas import COUNT_KEY


def find_duplicate_keys(staging: DataFrame) -> DataFrame:
    """Return duplicate keys in staging, with the excess cases they add to the totals."""
    count = col("occurrence_count")
    copies = col("copies")
    return (
        staging.groupBy(*COUNT_KEY, count)
        .agg(F.count("*").alias("copies"))
        .groupBy(*COUNT_KEY)
        .agg(
            F.sum(copies).alias("n_rows"),
            F.count("*").alias("n_counts"),
            F.min(count).alias("min_count"),
            F.max(count).alias("max_count"),
            (F.sum(count * copies) - F.max(count)).alias("excess_count"),
        )
        .filter(col("n_rows") > 1)
    )


def _aggregate_key_usage(staging: DataFrame) -> DataFrame:
    """Count rows and cases per disease and per region in a single scan of staging."""
    return (
        staging.unpivot(
            "occurrence_count", ["disease", "region_name"], "key_column", "key_value"
        )
        .groupBy("key_column", "key_value")
        .agg(
            F.count("*").alias("n_fact_rows"),
            F.sum("occurrence_count").alias("total_count"),
        )
    )


def _count_dimension_keys(
    dictionary: DataFrame, sheets: DataFrame, census: DataFrame
) -> DataFrame:
    """Count total and distinct rows per key in each of the three dimension tables."""

    def count_keys(table: str, df: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(col(dim_key).cast("string").alias("key_value"))
            .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
            .withColumns({"table_name": lit(table), "key_column": lit(fact_key)})
        )

    return (
        count_keys("disease_dic", dictionary, "disease_code", "disease")
        .unionByName(
            count_keys(
                "disease_sheets", sheets.drop("sheet_id"), "disease_code", "disease"
            )
        )
        .unionByName(count_keys("census_data", census, "state_name", "region_name"))
    )


def find_duplicate_dimension_keys(
    staging: DataFrame, dictionary: DataFrame, sheets: DataFrame, census: DataFrame
) -> DataFrame:
    """Return duplicate dimension keys, with the number of staging rows a join would fan out."""
    return (
        _count_dimension_keys(dictionary, sheets, census)
        .filter(col("n_rows") > 1)
        .join(_aggregate_key_usage(staging), ["key_column", "key_value"], "left")
        .fillna(0, ["n_fact_rows"])
        .select("table_name", "key_value", "n_rows", "n_versions", "n_fact_rows")
    )


def find_unmatched_keys(
    staging: DataFrame, dictionary: DataFrame, sheets: DataFrame, census: DataFrame
) -> DataFrame:
    """Return staged diseases missing a label or symptom sheet, and regions missing a census row."""

    def select_keys(gap_type: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(
            lit(gap_type).alias("gap"), col(key).cast("string").alias("key_value")
        )

    dimension_keys = (
        select_keys("no_label", dictionary, "disease_code")
        .union(select_keys("no_symptoms", sheets, "disease_code"))
        .union(select_keys("no_census", census, "state_name"))
        .distinct()
    )
    disease_gaps = when(
        col("key_column") == "disease", lit(["no_label", "no_symptoms"])
    )
    return (
        _aggregate_key_usage(staging)
        .withColumn("gap", explode(disease_gaps.otherwise(lit(["no_census"]))))
        .join(dimension_keys, ["gap", "key_value"], "left_anti")
        .select("gap", "key_value", col("n_fact_rows").alias("n_rows"), "total_count")
    )
