"""Extract disease labels and symptom descriptions from the manually maintained sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    max_by,
    nullif,
    size,
    try_element_at,
)

# Codes and labels of the diseases tracked by default in a new installation.
TRACKED_DISEASES = {
    250: "Babesiosis",
    350: "Campylobacteriosis",
    354: "Candida auris",
    370: "Chlamydia trachomatis infection",
    392: "Coccidioidomycosis",
    550: "Giardiasis",
    560: "Gonorrhea",
    1122: "Salmonellosis (excluding Salmonella Typhi infection and Salmonella Paratyphi infection)",
    1130: "Shiga toxin-producing Escherichia coli (STEC)",
    1140: "Shigellosis",
}

# The expected sections of a sheet, and the placeholder authors use for an empty section.
SECTIONS = (
    "Overview",
    "How_it_Spreads",
    "Symptoms_in_Women",
    "Symptoms_in_Men",
    "Symptoms_from_Rectal_Infections",
    "Prevention",
    "Treatment_and_Recovery",
)
NO_TEXT_MARKER = "N/A"


def disease_code_as_string() -> Column:
    """Cast ``disease_code`` to the counts' string key. As strings, ``0370`` and ``370`` differ."""
    return col("disease_code").cast("string").alias("disease")


def labels(dictionary: DataFrame) -> DataFrame:
    """Return the distinct ``(disease, disease_label)`` pairs. A disease may have several labels."""
    return dictionary.select(disease_code_as_string(), "disease_label").distinct()


def get_tracked_labels(spark: SparkSession) -> DataFrame:
    """Return disease dictionary rows for the diseases tracked by default."""
    return spark.createDataFrame(
        list(TRACKED_DISEASES.items()), "disease_code bigint, disease_label string"
    )


def get_sheet_labels(sheets: DataFrame) -> DataFrame:
    """Return the latest non-null label for each disease code."""
    return (
        sheets.filter(col("disease_label").isNotNull())
        .groupBy("disease_code")
        .agg(max_by("disease_label", "sheet_id").alias("disease_label"))
    )


def _get_latest_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.groupBy("disease_code").agg(
        F.max("sheet_id").alias("sheet_id"),
        max_by("sections", "sheet_id").alias("sections"),
    )


def build_symptom_table(sheets: DataFrame, markers_as_null: bool = False) -> DataFrame:
    """Pivot each disease's latest sheet into a single row with one column per section."""

    def get_section_text(name: str) -> Column:
        entries = F.filter("sections", lambda entry: entry["section_name"] == name)
        text = try_element_at(entries, lit(-1))["section_text"]
        return nullif(text, lit(NO_TEXT_MARKER)) if markers_as_null else text

    return _get_latest_sheets(sheets).select(
        disease_code_as_string(),
        *(get_section_text(name).alias(name.lower()) for name in SECTIONS),
    )


def incomplete_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest sheets with missing sections, often caused by a misspelt section name."""
    present = coalesce(col("sections.section_name"), array())
    missing = array_except(lit(list(SECTIONS)), present)
    return (
        _get_latest_sheets(sheets)
        .select("disease_code", "sheet_id", missing.alias("missing_sections"))
        .filter(size("missing_sections") > 0)
    )
