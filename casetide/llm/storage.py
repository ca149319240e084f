"""Materialise DataFrames in the shared folder to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casetide.session import get_shared_folder
from casetide.sources import files

Store = Callable[[DataFrame], DataFrame]

# Applied during a write: clean up shuffle files as soon as it completes rather than at a later
# garbage collection, and send long texts to Python workers in small Arrow batches.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# For steps where each row is a large block of data, so a scan must not buffer thousands of rows.
# These rows compress well and are expensive to process, so input partitions are kept small.
_LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.files.maxPartitionBytes": "16m",
}
# By default, the Parquet writer buffers 100 rows before its first size check.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**24),
}

_RESULTS_FOLDER: ContextVar[str | None] = ContextVar("results_folder", default=None)


def new_folder_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"


def stored(
    rows: DataFrame, parent: str | None = None, large_rows: bool = False
) -> DataFrame:
    """Eagerly write ``rows`` to new Parquet files and return a DataFrame that reads them.

    This gives Spark size statistics, so it broadcasts the result only if it is small. Set
    ``large_rows`` if individual rows in the input or output tables can be megabytes in size.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, parent or _RESULTS_FOLDER.get())
    conf_overrides = _WRITE_SETTINGS | (_LARGE_ROW_SETTINGS if large_rows else {})
    writer = rows.write.options(**(_LARGE_ROW_OPTIONS if large_rows else {}))
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        writer.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, large_rows: bool = False) -> Iterator[Store]:
    """Yield a function like ``stored`` that writes temporary tables, which are deleted on exit."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_folder:
        yield lambda rows: stored(rows, temp_folder, large_rows)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Write operator results in this context to a temporary folder, which is deleted on exit."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_folder:
        token = _RESULTS_FOLDER.set(temp_folder)
        try:
            yield
        finally:
            _RESULTS_FOLDER.reset(token)
