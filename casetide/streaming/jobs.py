"""Streaming jobs. Each call processes the data that has arrived since the last call and returns.

Individual events are counted in Spark's state store, which is bounded by a watermark. Counts and
forecasts may be revised years later, so no watermark could safely evict their state: it is kept in
tables, and each micro-batch reads only the affected dates. Once ``merge_after`` writes to a table
are similar in size they are compacted, which keeps reads fast without rewriting the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casetide import schemas
from casetide.operators import evaluation, events, loads, reports, series
from casetide.operators.frames import (
    rebalance_for_write,
    materialize,
    ensure_min_parallelism,
)
from casetide.operators.joins import prefilter_by_batch_keys, anti_join_stored
from casetide.sources.folders import read_report_folder
from casetide.sources.warehouse import Warehouse
from casetide.streaming.feeds import (
    process_available_batches,
    create_file_stream_reader,
    follow,
)

COMPACTION_THRESHOLD = 8


def stream_report_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Parse each newly landed report exactly once into ``streamed_reports``.

    Streams from the report files table or ``report_dir``. Invalid files go to ``rejected_files``.
    Returns the stored rows aggregated by job, disease and week.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed_table = warehouse.table(schemas.STREAMED_REPORTS)
    quarantine_table = warehouse.table(schemas.REJECTED_FILES)

    def ingest_batch(files_df: DataFrame, tag: str) -> None:
        decoded_df = reports.decode_reports(
            ensure_min_parallelism(files_df, "file_path")
        )
        decoded_df = materialize(decoded_df.drop("n_lines"))
        quarantine_table.append(
            rebalance_for_write(reports.filter_rejected_reports(decoded_df)),
            tag,
            covers=decoded_df,
        )
        parsed_table.append(reports.weekly_counts(decoded_df), tag)

    if report_dir:
        stream_df = read_report_folder(
            spark, report_dir, reader=create_file_stream_reader(spark, files_per_batch)
        )
    else:
        stream_df = follow(warehouse, schemas.REPORT_FILES, files_per_batch)
    process_available_batches(warehouse, "report_ingest", stream_df, ingest_batch)
    if report_dir:
        # Streams skip zero-byte files. In the batch listing, these files have a null landed_at.
        empty_files_df = read_report_folder(spark, report_dir).filter(
            "landed_at IS NULL"
        )
        empty_files_df = reports.decode_reports(
            empty_files_df.withColumn("body", lit(b""))
        )
        quarantine_table.append(
            anti_join_stored(empty_files_df, quarantine_table.read(), ["file_path"])
        )
    return reports.summarize_ingest(parsed_table.read())


def stream_insert_absent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    merge_after: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Stream parsed rows into staging, inserting each new key once.

    Invalid rows go to ``streamed_rejected_rows``. Returns all rows that the stream has inserted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    staging_table = warehouse.table(schemas.STAGING)
    quarantine_table = warehouse.table(schemas.STREAMED_REJECTED_ROWS)

    def insert_batch(batch_df: DataFrame, tag: str) -> None:
        quarantine_table.append(
            rebalance_for_write(loads.filter_invalid_rows(batch_df)), tag
        )
        staging_table.append(
            loads.deduplicate_new_counts(
                loads.filter_valid_rows(batch_df), staging_table.read()
            ),
            tag,
        )
        staging_table.merge_newest(merge_after)

    stream_df = follow(warehouse, schemas.PARSED_BATCHES, files_per_batch)
    process_available_batches(warehouse, "insert_absent", stream_df, insert_batch)
    return staging_table.read_tagged("insert_absent")


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    merge_after: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Update ``weekly_totals`` incrementally, handling duplicate, late and revised counts.

    ``delivered_counts`` holds each region's latest count. The weeks affected by a batch are
    rewritten there and re-aggregated, so a revision replaces a count instead of adding to it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts_table = warehouse.table(schemas.DELIVERED_COUNTS)
    totals_table = warehouse.table(schemas.WEEKLY_TOTALS)

    def update_totals(batch_df: DataFrame, tag: str) -> None:
        valid_df = materialize(loads.filter_valid_rows(batch_df).drop("parsed_at"))
        candidates_df = valid_df.unionByName(
            counts_table.read().filter(loads.build_batch_date_filter(valid_df))
        )
        latest_df = counts_table.append(
            loads.get_latest_counts(candidates_df), tag
        ).read()
        totals_table.append(loads.compute_current_totals(latest_df), tag)
        counts_table.merge_newest(merge_after)
        totals_table.merge_newest(merge_after)

    stream_df = follow(warehouse, schemas.PARSED_BATCHES, files_per_batch)
    process_available_batches(warehouse, "weekly_totals", stream_df, update_totals)
    return totals_table.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = evaluation.RETRAIN_THRESHOLD,
    merge_after: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Stream the prediction log, keep each week's latest forecast and flag large errors.

    ``current_forecasts`` stores only the forecasts. Errors are computed at read time, since a
    week's actual total usually arrives long after its forecast.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    forecasts_table = warehouse.table(schemas.CURRENT_FORECASTS)

    def upsert_forecasts(batch_df: DataFrame, tag: str) -> None:
        same_dates_df = forecasts_table.read().filter(
            loads.build_batch_date_filter(batch_df, "target_date")
        )
        existing_df = prefilter_by_batch_keys(
            same_dates_df, batch_df, schemas.CURRENT_FORECASTS.replace_by
        )
        forecasts_table.append(
            evaluation.newest_forecasts(batch_df.unionByName(existing_df)), tag
        )
        forecasts_table.merge_newest(merge_after)

    stream_df = follow(
        warehouse, schemas.PREDICTIONS, files_per_batch, with_appends=True
    )
    process_available_batches(warehouse, "forecast_errors", stream_df, upsert_forecasts)
    totals_df = series.aggregate_weekly_points(warehouse.read(schemas.STAGING))
    return evaluation.with_alerts(forecasts_table.read(), totals_df, threshold).drop(
        "inference_date"
    )


def stream_weekly_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    lateness: str | None = None,
    merge_after: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Update ``weekly_events`` with counts of deduplicated events per type and week.

    ``lateness`` is the watermark delay, such as ``"14 days"``. Events behind the watermark are
    dropped, and state for old events and weeks is evicted. Without it, nothing is dropped and state
    is unbounded. A week's count is written whenever it changes, so the incomplete week is included.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts_table = warehouse.table(schemas.WEEKLY_EVENTS)

    def write_counts(updates_df: DataFrame, tag: str) -> None:
        if counts_table.find_write(tag):
            # Spark commits a batch's state only if it is evaluated, so force evaluation on replay.
            updates_df.write.save(format="noop", mode="append")
        counts_table.append(rebalance_for_write(updates_df), tag)
        counts_table.merge_newest(merge_after)

    stream_df = follow(warehouse, schemas.EVENTS, files_per_batch)
    process_available_batches(
        warehouse,
        "event_windows",
        events.count_weekly_events(stream_df, lateness),
        write_counts,
    )
    return counts_table.read().drop("last_ts")
