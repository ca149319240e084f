"""Jobs that load parsed counts into the raw and staging tables, or analyze incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetide import schemas
from casetide.operators import loads, nowcast, reports
from casetide.operators.frames import rebalance_for_write, small_tasks
from casetide.plans.reports import (
    read_landed_reports,
    report_transform,
    write_parsed_reports,
)
from casetide.schemas import COUNT_KEY
from casetide.sources.tables import Table
from casetide.sources.warehouse import Warehouse

_FIRST_MERGE_TAG = "first_merge"


def _quarantine_invalid_rows(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Quarantine invalid rows and return the valid rows."""
    warehouse.report(
        schemas.REJECTED_ROWS, loads.filter_invalid_rows(batches), covers=batches
    )
    return loads.filter_valid_rows(batches)


def _overwrite_raw_table(raw: Table, df: DataFrame) -> DataFrame:
    """Truncate and reload a raw table so that it contains only the current run's rows."""
    raw.clear()
    return raw.append(df).read()


def raw_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job_id: str | None = None,
) -> DataFrame:
    """Load one job's parsed batch, or all batches, into ``raw_counts`` and return a load summary.

    Rows with a null or an invalid date go to ``rejected_rows``. An unknown job id raises an error.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    batches = warehouse.read(schemas.PARSED_BATCHES)
    if job_id is not None:
        batches = loads.filter_by_job_id(batches, job_id, "parsed batch")
    _overwrite_raw_table(
        warehouse.table(schemas.RAW_COUNTS),
        _quarantine_invalid_rows(warehouse, batches),
    )
    return loads.summarize_batches(batches)


def staging_insert_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid parsed rows whose key is not yet in staging, and return the staging table.

    The load is insert-only, so revisions are lost. Rows that share a new key are not deduplicated.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging = warehouse.table(schemas.STAGING)
    batches = _quarantine_invalid_rows(
        warehouse, warehouse.read(schemas.PARSED_BATCHES)
    )
    staging.append(rebalance_for_write(loads.find_new_rows(batches, staging.read())))
    return staging.read()


def staging_insert_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows with new keys, append them to staging, and return the appended rows.

    Keeps the earliest job's row, breaking ties by highest count. ``n_dropped`` is the number of
    valid rows dropped for the key.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging = warehouse.table(schemas.STAGING)
    batches = loads.filter_valid_rows(warehouse.read(schemas.PARSED_BATCHES))
    deduplicated = loads.deduplicate_new_counts(batches, staging.read())
    return staging.append(deduplicated, extra=["job_id", "n_dropped"]).read()


def staging_merge_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert counts into staging, keeping one row per key with the latest job's count.

    Each returned row is marked as inserted, updated or unchanged. ``merged_deliveries`` tracks the
    latest job per key, so a late-arriving older job cannot overwrite newer counts. The first merge
    rewrites every week; later merges rewrite only the weeks in their batch.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging = warehouse.table(schemas.STAGING)
    merge_state = warehouse.table(schemas.MERGED_DELIVERIES)
    batches = loads.filter_valid_rows(warehouse.read(schemas.PARSED_BATCHES)).drop(
        "parsed_at"
    )
    date_filter = loads.build_batch_date_filter(batches)
    candidates = batches.unionByName(merge_state.read().filter(date_filter))
    latest = merge_state.append(loads.get_latest_counts(candidates)).read()
    existing = staging.read()
    audit_columns = ["old_count", "job_id", "outcome"]
    if not staging.find_write(_FIRST_MERGE_TAG):
        all_merged = loads.upsert_latest_counts(merge_state.read(), existing)
        return staging.replace(all_merged, _FIRST_MERGE_TAG, audit_columns).read()
    merged = loads.upsert_latest_counts(latest, existing.filter(date_filter))
    rewritten = staging.append(merged, extra=audit_columns, covers=latest).read()
    unaffected = loads.upsert_latest_counts(
        merge_state.read().filter(~date_filter), existing.filter(~date_filter)
    )
    return rewritten.unionByName(unaffected)


def typed_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``typed_counts`` with parsed rows, casting dates and filling null counts with 0.

    Rows without a disease, a region or a valid date go to ``untyped_rows``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    batches = warehouse.read(schemas.PARSED_BATCHES)
    warehouse.report(
        schemas.UNTYPED_ROWS, loads.filter_invalid_rows(batches, COUNT_KEY)
    )
    return (
        warehouse.table(schemas.TYPED_COUNTS)
        .replace(loads.cast_batch_rows(batches))
        .read()
    )


def count_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List revisions to weekly counts between jobs, which an insert-only load would lose.

    A key's history starts with its staged count and has one value per job that delivers it, using
    the maximum for duplicate keys. Reverting to an earlier value also counts as a revision.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    batches = loads.filter_valid_rows(warehouse.read(schemas.PARSED_BATCHES))
    return loads.find_count_revisions(batches, warehouse.read(schemas.STAGING))


def reporting_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each region's delay in days from a week's end to the first arrival of its counts.

    Only keys not yet in staging are included, once each, using their earliest parse time.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    batches = loads.filter_valid_rows(warehouse.read(schemas.PARSED_BATCHES))
    return loads.compute_reporting_delays(batches, warehouse.read(schemas.STAGING))


def count_nowcast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settling_weeks: int = nowcast.MATURITY_WEEKS,
) -> DataFrame:
    """Estimate the final values of each disease's recent, incomplete weekly totals.

    A week's ``reported`` total is multiplied by a ``growth`` factor: the change from late reports
    and revisions in the disease's earlier weeks, between the same age and ``settling_weeks``.
    """
    batches = loads.filter_valid_rows(
        Warehouse(spark, data_dir, output_dir).read(schemas.PARSED_BATCHES)
    )
    return nowcast.nowcast_totals(batches, settling_weeks)


def weekly_report_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job_id: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Run the weekly load: parse landed reports, reload raw, and insert new keys into staging.

    All jobs are loaded in one pass, with the same result as loading them chronologically: a new
    key gets the rows of the earliest job that delivers it. Returns the staging table. Rerunning
    the job recovers from an interruption at any point.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    raw = warehouse.table(schemas.RAW_COUNTS)
    staging = warehouse.table(schemas.STAGING)
    warehouse.table(schemas.DICTIONARY)
    with small_tasks(spark):
        parsed = report_transform(
            spark, data_dir, warehouse.output_dir, job_id, report_dir
        )
        batches = _overwrite_raw_table(raw, parsed)
    with small_tasks(spark, batches.count()):
        staging.append(
            rebalance_for_write(loads.first_deliveries(batches, staging.read()))
        )
    return staging.read()


def named_report_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job_id: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Load reports into ``named_staging``, keyed by reported disease name, region and typed date.

    File names need no disease code, but each spelling of a name is treated as a separate disease.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    raw = warehouse.table(schemas.NAMED_RAW_COUNTS)
    staging = warehouse.table(schemas.NAMED_STAGING)
    landed_reports = read_landed_reports(warehouse, job_id, report_dir, need_code=False)
    targets = schemas.NAMED_PARSED_REPORTS, schemas.NAMED_REJECTED_FILES
    parsed = write_parsed_reports(
        warehouse, landed_reports, reports.named_counts, *targets
    )
    keys = ("disease_name", "region_name", "week_ending")
    new_rows = loads.first_deliveries(
        _overwrite_raw_table(raw, parsed), staging.read(), keys
    )
    staging.append(rebalance_for_write(new_rows))
    return staging.read()
