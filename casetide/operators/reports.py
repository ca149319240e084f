"""Parse the weekly text reports.

A report is a Latin-1 file named ``<job_id>/<year>_week<ww>_table<code>.txt``. The first line holds
the report date and the fifth holds the disease name. Data starts on the eighth line, with a region
and four tab-separated measures per line, interleaved with subtotals and footnotes. Parsing does
not require a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    decode,
    element_at,
    get,
    lit,
    min_by,
    posexplode_outer,
    size,
    split,
    split_part,
    substring_index,
    when,
)

from casetide.functions.dates import iso_date, month_name_date_to_iso
from casetide.functions.numbers import count_or_zero, figure_kind, printed_figure
from casetide.functions.text import (
    LINE_END_PATTERN,
    regexp_extract_or_null,
    split_lines,
    strip,
)
from casetide.operators.frames import with_columns_evaluated_once

# Report file layout. Line indexes are zero-based.
ENCODING = "ISO-8859-1"
MIN_LINES = 5
DISEASE_NAME_LINE = 4
FIRST_DATA_LINE = 7
PATH_CODE_PATTERN = r"table([0-9]+)"
HEADER_DATE_PATTERN = (
    r"Non-U\.S\. Residents week ending ([\p{L}\p{N}_]+ [0-9]{1,2}, [0-9]{4})"
)
MEASURE_COLUMNS = (
    "current_week",
    "previous_52_max",
    "total_this_year",
    "total_last_year",
)

# All whitespace characters that can occur within a line of Latin-1 text.
_WHITESPACE_CHARS = " \t\x1f\xa0"

# Subtotal and total rows, excluded to avoid double-counting cases.
AGGREGATE_REGIONS = (
    "U.S. Residents, excluding U.S. Territories",
    "New England",
    "Middle Atlantic",
    "East North Central",
    "West North Central",
    "South Atlantic",
    "East South Central",
    "West South Central",
    "Mountain",
    "Pacific",
    "U.S. Territories",
    "Non-U.S. Residents",
    "Total",
)


def filter_report_files(files: DataFrame) -> DataFrame:
    """Filter to ``.txt`` files and derive ``job_id`` from the file path."""
    reports = files.filter(col("file_path").endswith(".txt"))
    return reports.withColumn("job_id", substring_index("file_path", "/", 1))


def _strip(text: Column) -> Column:
    return strip(text, _WHITESPACE_CHARS)


def decode_reports(files: DataFrame, require_code: bool = True) -> DataFrame:
    """Decode reports and parse their headers, returning one row per file.

    ``verdict`` holds the validation result. Everything after the header is kept as a single
    string in ``data`` and split into lines downstream.
    """
    text = decode("body", ENCODING)
    parts = col("parts")
    parsed = with_columns_evaluated_once(
        filter_report_files(files),
        parts=split(text, LINE_END_PATTERN, FIRST_DATA_LINE + 1),
    )
    parsed = with_columns_evaluated_once(
        parsed,
        disease=regexp_extract_or_null(col("file_path"), PATH_CODE_PATTERN),
        printed_date=regexp_extract_or_null(get(parts, 0), HEADER_DATE_PATTERN),
    )
    parsed = with_columns_evaluated_once(
        parsed, date_text=month_name_date_to_iso(col("printed_date"))
    )
    week_ending = iso_date(col("date_text"))
    is_too_short = size(parts) - (element_at(parts, -1) == "").cast("int") < MIN_LINES
    validation_status = (
        when(col("disease").isNull() & lit(require_code), "no_code")
        .when(is_too_short, "too_short")
        .when(col("week_ending").isNull(), "no_date")
        .otherwise("accepted")
    )
    return with_columns_evaluated_once(parsed, week_ending=week_ending).select(
        "file_path",
        "job_id",
        "disease",
        size(split_lines(text)).cast("bigint").alias("n_lines"),
        "week_ending",
        validation_status.alias("verdict"),
        _strip(substring_index(get(parts, DISEASE_NAME_LINE), ";", 1)).alias(
            "disease_name"
        ),
        get(parts, FIRST_DATA_LINE).alias("data"),
    )


def accepted(reports: DataFrame) -> DataFrame:
    """Return the decoded reports that passed validation."""
    return reports.filter(col("verdict") == "accepted")


def filter_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the decoded reports that failed validation and should be quarantined."""
    return reports.filter(col("verdict") != "accepted")


def _explode_data_lines(
    reports: DataFrame, skip_total_prefix: bool = True
) -> DataFrame:
    """Explode accepted reports into one row per data line, split into fields.

    ``reason`` says why a line should be dropped and is null for valid lines. A file with no data
    lines produces one row with a null ``line_text`` and the reason ``blank``.
    """
    data_lines = split_lines(col("data"))
    lines = accepted(reports).select(
        "*", posexplode_outer(data_lines).alias("offset", "line_text")
    )
    lines = with_columns_evaluated_once(
        lines.drop("data"), fields=split(_strip(col("line_text")), "\t")
    )
    lines = with_columns_evaluated_once(lines, region_name=_strip(get("fields", 0)))
    drop_reason = (
        when(coalesce("region_name", lit("")) == "", "blank")
        .when(col("line_text").startswith("Total") & lit(skip_total_prefix), "total")
        .when(size("fields") < 2, "one_field")
        .when(col("region_name").isin(*AGGREGATE_REGIONS), "aggregate")
    )
    line_no = (col("offset") + FIRST_DATA_LINE).cast("bigint")
    return lines.withColumns({"line_no": line_no, "reason": drop_reason})


def _is_valid_line() -> Column:
    return col("reason").isNull()


def _stored_count() -> Column:
    return count_or_zero(get("fields", 1))


def weekly_counts(reports: DataFrame) -> DataFrame:
    """Return one count per region line, keyed by disease code and ``week_ending`` as a string."""
    return (
        _explode_data_lines(
            reports.withColumn("week_ending", col("week_ending").cast("string"))
        )
        .filter(_is_valid_line())
        .select(
            "file_path",
            "job_id",
            "disease",
            "region_name",
            _stored_count().alias("occurrence_count"),
            "week_ending",
        )
    )


def summarize_ingest(counts: DataFrame) -> DataFrame:
    """Aggregate parsed counts into file, row and case totals per job, disease and week."""
    week = col("week_ending").cast("date").alias("week_ending")
    return counts.groupBy("job_id", "disease", week).agg(
        count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.sum("occurrence_count").alias("total_count"),
    )


def named_counts(reports: DataFrame) -> DataFrame:
    """Return one count per region line, keyed by disease name and ``week_ending`` as a date.

    Unlike ``weekly_counts``, this keeps regions whose names merely start with ``Total``.
    """
    return (
        _explode_data_lines(reports, skip_total_prefix=False)
        .filter(_is_valid_line())
        .select(
            "job_id",
            "disease_name",
            "region_name",
            _stored_count().alias("weekly_incidence"),
            "week_ending",
        )
    )


def find_dropped_lines(reports: DataFrame) -> DataFrame:
    """Return each dropped data line with its line number, drop reason and raw text."""
    dropped = _explode_data_lines(reports).filter(
        ~_is_valid_line() & col("line_text").isNotNull()
    )
    return dropped.select("file_path", "line_no", "reason", "line_text")


def extract_measures(reports: DataFrame) -> DataFrame:
    """Extract all four measures from each region line. Unknown values are null rather than 0."""
    raw_measures = {
        name: _strip(get("fields", i)) for i, name in enumerate(MEASURE_COLUMNS, 1)
    }
    return with_columns_evaluated_once(
        _explode_data_lines(reports).filter(_is_valid_line()), **raw_measures
    ).select(
        "file_path",
        "line_no",
        "disease",
        "region_name",
        "week_ending",
        *(printed_figure(col(name)).alias(name) for name in MEASURE_COLUMNS),
        figure_kind(col("current_week")).alias("count_kind"),
    )


def summarize_zero_count_causes(line_measures: DataFrame) -> DataFrame:
    """Break down counts stored as 0 by cause and sum the lost cases, per disease and region."""
    kind = col("count_kind")
    count = col("current_week")
    return line_measures.groupBy("disease", "region_name").agg(
        F.count("*").alias("n_lines"),
        count_if(count == 0).alias("n_true_zero"),
        count_if(kind == "withheld").alias("n_withheld"),
        count_if(kind == "unreadable").alias("n_unreadable"),
        count_if(kind == "grouped").alias("n_grouped"),
        F.sum(when(kind == "grouped", count).otherwise(0)).alias("lost_cases"),
    )


def reconcile_totals(reports: DataFrame) -> DataFrame:
    """Reconcile the sum of each accepted file's parsed counts against its first ``Total`` line."""
    text = col("line_text")
    total_line_no = when(text.startswith("Total\t"), col("line_no"))
    stated_total = printed_figure(_strip(split_part(text, lit("\t"), lit(2))))
    return (
        _explode_data_lines(reports)
        .withColumn("stated", when(total_line_no.isNotNull(), stated_total))
        .groupBy("file_path")
        .agg(
            count_if(_is_valid_line()).alias("n_rows"),
            F.sum(when(_is_valid_line(), _stored_count()).otherwise(0)).alias(
                "parsed_total"
            ),
            min_by("stated", total_line_no).alias("stated_total"),
        )
        .withColumn("difference", col("stated_total") - col("parsed_total"))
    )


def find_name_variants(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """List each disease code's name variants with their date ranges, flagging those in ``labels``."""
    variants = (
        accepted(reports)
        .groupBy("disease", "disease_name")
        .agg(
            F.count("*").alias("n_files"),
            F.min("week_ending").alias("first_week"),
            F.max("week_ending").alias("last_week"),
        )
    )
    label_lookup = labels.withColumn("disease_name", col("disease_label"))
    return variants.join(label_lookup, ["disease", "disease_name"], "left").select(
        *variants.columns, col("disease_label").isNotNull().alias("in_dictionary")
    )
