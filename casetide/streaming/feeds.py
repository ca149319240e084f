"""Helpers for reading source tables as streams and processing them in micro-batches."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from casetide.schemas import TableSpec
from casetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their age."""
    # By default Spark would ignore a file that is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def follow(
    warehouse: Warehouse,
    spec: TableSpec,
    files_per_batch: int | None = None,
    with_appends: bool = False,
) -> DataFrame:
    """Read the table's source Parquet files as a stream with its declared schema.

    ``with_appends`` also includes rows that jobs append to the table. If an append fails just
    before its commit and is retried, the stream may read some of its rows twice.
    """
    table = warehouse.existing(spec)
    # A glob pattern allows the source path to be either a single file or a folder.
    patterns = [f"{warehouse.data_dir}/{{{spec.name}.parquet}}"]
    if with_appends:
        patterns.append(table.appended_files)
    streams = (
        create_file_stream_reader(warehouse.spark, files_per_batch)
        .schema(spec.schema)
        .parquet(pattern)
        for pattern in patterns
    )
    return reduce(DataFrame.union, streams)


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last call, then stop.

    ``process_batch`` also receives a tag that starts with ``name`` and stays the same if Spark
    replays the batch after a failure. Writes that use this tag have exactly-once semantics.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.output_dir}/_streams/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}_{batch_id}")
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for progress in query.recentProgress:
        if n_late := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.warning(
                "%s: batch %d dropped %d rows as too late",
                name,
                progress.batchId,
                n_late,
            )
