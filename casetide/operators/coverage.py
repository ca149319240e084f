"""Reconcile the report files expected from each download job with the files that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    regexp_extract,
    sequence,
    weekofyear,
    when,
)

from casetide.functions.dates import parse_date_prefix

# A job fetches every week of the earlier years, and only the completed weeks of the last year.
FIRST_YEAR = 2023
LAST_YEAR = 2024
WEEKS_PER_YEAR = 52

# Report path. Format arguments: job ID, year, week, disease code.
PATH_FORMAT = "%s/%d_week%02d_table%s.txt"
# Source path relative to the publisher's base URL. Format arguments: year, week, disease code.
SOURCE_FORMAT = "%1$d/%2$02d/%1$d-%2$02d-table%3$s.txt"
_PATH_PATTERN = r"^([^/]*)/([0-9]{4})_week([0-9]{2})_table([0-9]+)\.txt\z"


def get_job_diseases(files: DataFrame) -> DataFrame:
    """Infer the diseases each job requested from the file paths that match the naming pattern."""
    return (
        files.filter(col("file_path").rlike(_PATH_PATTERN))
        .select(
            regexp_extract("file_path", _PATH_PATTERN, 1).alias("job_id"),
            regexp_extract("file_path", _PATH_PATTERN, 4).alias("disease"),
        )
        .distinct()
    )


def add_diseases_to_jobs(job_diseases: DataFrame, codes: list[str]) -> DataFrame:
    """Add the given disease codes to every job in the output of ``get_job_diseases``."""
    return job_diseases.union(
        job_diseases.select("job_id", explode(lit(codes)))
    ).distinct()


def build_expected_files(
    job_diseases: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """List the expected files for ``(job_id, disease)`` rows. Job IDs start with the job's date."""
    completed_weeks = weekofyear(parse_date_prefix(col("job_id"))) - 1
    n_weeks = when(col("report_year") < last_year, WEEKS_PER_YEAR).otherwise(
        completed_weeks
    )
    path = format_string(PATH_FORMAT, "job_id", "report_year", "report_week", "disease")
    return (
        job_diseases.filter(completed_weeks.isNotNull())
        .withColumn("report_year", explode(sequence(lit(first_year), lit(last_year))))
        .withColumn(
            "report_week", explode(when(n_weeks > 0, sequence(lit(1), n_weeks)))
        )
        .withColumn("file_path", path)
    )


def with_landed_flag(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``landed`` flag for whether each expected file exists, regardless of its content."""
    landed = files.select("file_path", lit(True).alias("landed"))
    return expected.join(landed, "file_path", "left").select(
        *expected.columns, col("landed").isNotNull().alias("landed")
    )


def find_missing_reports(expected: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the expected reports with no accepted copy from any job, with their source paths."""
    year, week, disease = (
        regexp_extract("file_path", _PATH_PATTERN, i) for i in (2, 3, 4)
    )
    keys = {
        "disease": disease,
        "report_year": year.cast("int"),
        "report_week": week.cast("int"),
    }
    is_accepted = col("verdict") == "accepted"
    verdict_counts = (
        reports.filter(col("file_path").rlike(_PATH_PATTERN))
        .withColumns(keys)
        .groupBy(*keys)
        .agg(
            count_if(~is_accepted).alias("n_rejected"),
            count_if(is_accepted).alias("n_good"),
        )
    )
    source_path = format_string(SOURCE_FORMAT, "report_year", "report_week", "disease")
    return (
        expected.groupBy(*keys)
        .agg(count("*").alias("n_jobs"))
        .join(verdict_counts, list(keys), "left")
        .fillna(0, ["n_rejected", "n_good"])
        .filter(col("n_good") == 0)
        .select(*keys, "n_jobs", "n_rejected", source_path.alias("source_path"))
    )
