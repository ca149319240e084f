"""Jobs that parse and audit the landed report files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetide import schemas
from casetide.operators import coverage, diseases, reports
from casetide.operators.frames import materialize, ensure_min_parallelism
from casetide.operators.loads import filter_by_job_id
from casetide.schemas import TableSpec
from casetide.sources.folders import read_report_folder
from casetide.sources.warehouse import Warehouse


def read_landed_reports(
    warehouse: Warehouse,
    job_id: str | None = None,
    report_dir: str | None = None,
    need_code: bool = True,
) -> DataFrame:
    """Read and decode reports from ``report_dir`` or ``report_files``, optionally for one job."""
    if report_dir:
        files = read_report_folder(warehouse.spark, report_dir, job_id)
    else:
        files = warehouse.read(schemas.REPORT_FILES)
    if job_id is not None:
        # Unlike the exact job ID match, the prefix filter can be pushed down to the scan.
        candidates = files.filter(col("file_path").startswith(job_id))
        files = filter_by_job_id(
            reports.filter_report_files(candidates), job_id, ".txt files"
        )
    return reports.decode_reports(ensure_min_parallelism(files, "file_path"), need_code)


def write_parsed_reports(
    warehouse: Warehouse,
    decoded_reports: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    parsed_spec: TableSpec,
    quarantine_spec: TableSpec,
) -> DataFrame:
    """Write parsed rows and rejected files, overwriting existing rows for the same jobs and files.

    The file bodies are read only once for both outputs. Returns the parsed rows as stored.
    """
    decoded_reports = materialize(decoded_reports.drop("n_lines"))
    warehouse.report(
        quarantine_spec,
        reports.filter_rejected_reports(decoded_reports),
        covers=decoded_reports,
    )
    return (
        warehouse.table(parsed_spec)
        .append(parse(decoded_reports), covers=decoded_reports)
        .read()
    )


def report_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each report file and record the rejected ones in ``rejected_files``.

    A file is rejected if its name has no disease code (``no_code``), it has fewer than five lines
    (``too_short``) or its first line has no valid date (``no_date``).
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    audit = materialize(read_landed_reports(warehouse).drop("disease_name", "data"))
    warehouse.report(
        schemas.REJECTED_FILES, reports.filter_rejected_reports(audit), covers=audit
    )
    return audit


def report_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job_id: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Parse reports into weekly counts per disease and region, and write them partitioned by job.

    Reads one job or all jobs from ``report_files`` or ``report_dir``. Invalid files are quarantined
    in ``rejected_files`` without failing the job. Reprocessing a job overwrites its rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    decoded_reports = read_landed_reports(warehouse, job_id, report_dir)
    target_specs = schemas.PARSED_REPORTS, schemas.REJECTED_FILES
    return write_parsed_reports(
        warehouse, decoded_reports, reports.weekly_counts, *target_specs
    )


def report_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every data line dropped during parsing, along with its rejection reason.

    A line of an accepted file is dropped if it is ``blank``, is a ``total``, has only
    ``one_field`` or is an ``aggregate`` of other regions. Line numbers are zero-based. Overwrites
    ``rejected_lines``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    dropped_lines = reports.find_dropped_lines(read_landed_reports(warehouse))
    return warehouse.table(schemas.REJECTED_LINES).replace(dropped_lines).read()


def report_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all four measures of each report line, distinguishing true zeros from unknown counts.

    A dash parses as 0 and ``1,204`` as 1204. A suppressed or unparseable value is null, whereas
    staging stores 0. ``count_kind`` indicates which case applies to the current week's count.
    """
    return reports.extract_measures(
        read_landed_reports(Warehouse(spark, data_dir, output_dir))
    )


def suppressed_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down stored zeros per disease and region: true zero, suppressed or parse failure.

    Includes lines from all jobs, without deduplication. ``lost_cases`` sums the counts that are
    staged as 0 only because they contain a thousands separator.
    """
    return reports.summarize_zero_count_causes(
        report_measures(spark, data_dir, output_dir)
    )


def report_total_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each report's parsed counts with its Total line to detect lost or duplicate cases.

    Returns one row per accepted file. A positive ``difference`` means that cases were lost; it is
    null if the file has no parseable total.
    """
    return reports.reconcile_totals(
        read_landed_reports(Warehouse(spark, data_dir, output_dir))
    )


def disease_name_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the names used in reports for each disease code and check them against the dictionary.

    Matching is exact, so different casing or a footnote marker counts as a separate variant. Each
    variant includes its file count and its first and last week.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    labels = diseases.labels(warehouse.read(schemas.DICTIONARY))
    return reports.find_name_variants(read_landed_reports(warehouse), labels)


def report_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = coverage.FIRST_YEAR,
    last_year: int = coverage.LAST_YEAR,
) -> DataFrame:
    """List the expected files for each download job and flag whether they landed.

    For each disease with at least one file in a job, expects 52 weeks of every year before
    ``last_year``, plus the ISO weeks of ``last_year`` that ended before the job's date.
    """
    files = Warehouse(spark, data_dir, output_dir).read(schemas.REPORT_FILES)
    expected = coverage.build_expected_files(
        coverage.get_job_diseases(files), first_year, last_year
    )
    return coverage.with_landed_flag(expected, files)


def report_refetch_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = coverage.FIRST_YEAR,
    last_year: int = coverage.LAST_YEAR,
    tracked: bool = False,
) -> DataFrame:
    """List the reports to refetch because they are missing or rejected in every job.

    An accepted copy from any job is sufficient. With ``tracked``, every job is also expected to
    cover the built-in disease list, which detects diseases whose download failed entirely.
    ``source_path`` is relative to the publisher's base URL.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    job_diseases = coverage.get_job_diseases(warehouse.read(schemas.REPORT_FILES))
    if tracked:
        job_diseases = coverage.add_diseases_to_jobs(
            job_diseases, list(map(str, diseases.TRACKED_DISEASES))
        )
    expected = coverage.build_expected_files(job_diseases, first_year, last_year)
    return coverage.find_missing_reports(expected, read_landed_reports(warehouse))
