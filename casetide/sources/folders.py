"""Read raw files into the schema of the matching input table, and write rows back as files."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    convert_timezone,
    explode,
    forall,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    substr,
    timestamp_millis,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructType

from casetide.functions.text import split_lines, strip
from casetide.operators.frames import materialize
from casetide.sources import files

# Matches path segments that are empty, that Spark hides or cannot open, or that allow traversal.
_UNSAFE_NAME_PATTERN = r"(?:^|/)(?:[._/]|\z)|[:\\\x00-\x1F]"
_MAX_NAME_BYTES = 255
# Matches names that Spark ignores when listing a directory.
_HIDDEN_NAME_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")
_ENTRY_SCHEMA = "object_path string, is_folder boolean, changed_ms long"
_ENTRIES_PER_BATCH = 10_000
# Directory depth of stored objects. The listing is repartitioned after each of these levels.
_FOLDER_LEVELS = 2


def _get_input_paths(scan_df: DataFrame) -> DataFrame:
    """Return the decoded ``path`` of every file listed for a scan, including files it skips."""
    spark = scan_df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toVector()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
    return uris_df.select(
        url_decode(F.replace("value", lit("+"), lit("%2B"))).alias("path")
    )


def _scan_folder(
    spark: SparkSession,
    root: str,
    subfolder: str | None,
    reader: DataStreamReader | None = None,
) -> tuple[DataFrame, Column]:
    """Return a recursive file scan and a column of paths relative to ``root``."""
    prefix = files.absolute_path(spark, root).rstrip("/") + "/"
    absolute_path = regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    scan_df = (
        (reader or spark.read)
        .format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", "true")
        .load(f"{root}/{subfolder}" if subfolder else root)
    )
    return scan_df, substr(absolute_path, lit(len(prefix) + 1)).alias("path")


def _read_files(
    spark: SparkSession,
    root: str,
    subfolder: str | None = None,
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Return each file's path relative to ``root``, UTC modification time and binary content.

    Scans skip zero-byte files, so batch reads add them from the listing with a null timestamp.
    """
    scan_df, path = _scan_folder(spark, root, subfolder, reader)
    changed_at = convert_timezone(None, lit("UTC"), "modificationTime").alias(
        "changed_at"
    )
    nonempty_files_df = scan_df.select(path, changed_at, "content")
    if reader:
        return nonempty_files_df
    empty_files_df = (
        _get_input_paths(scan_df)
        .select(path)
        .join(nonempty_files_df, "path", "left_anti")
    )
    return nonempty_files_df.unionByName(
        empty_files_df.withColumn("content", lit(b"")), allowMissingColumns=True
    )


def read_report_folder(
    spark: SparkSession,
    root: str,
    job_id: str | None = None,
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read ``<root>/<job_id>/<file>`` as ``report_files`` rows, listing only ``job_id`` if given.

    With a streaming ``reader``, return a streaming DataFrame, which omits zero-byte files.
    """
    if job_id and not files.exists(spark, f"{root}/{job_id}"):
        raise LookupError(f"job {job_id!r} has no folder in {root}")
    return _read_files(spark, root, job_id, reader).toDF(
        "file_path", "landed_at", "body"
    )


def _can_walk(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists on a file system that PyArrow supports."""
    try:
        fs, path = FileSystem.from_uri(files.full_uri(spark, folder))
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_files_distributed(
    spark: SparkSession, root: str, subfolder: str | None
) -> DataFrame:
    """List files on the executors, returning the ``object_path`` and ``changed_ms`` of each.

    A Spark scan would run one task per directory and collect every file status on the driver.
    """
    uri = files.full_uri(spark, root)
    hidden_pattern = _HIDDEN_NAME_PATTERN
    batch_size = _ENTRIES_PER_BATCH

    def expand_dirs(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_dir = FileSystem.from_uri(uri)

            def list_entries(path: str) -> Iterator[dict]:
                for entry in fs.get_file_info(
                    FileSelector(posixpath.join(base_dir, path))
                ):
                    if hidden_pattern.fullmatch(entry.base_name):
                        continue
                    child_path = posixpath.join(path, entry.base_name)
                    is_folder = entry.type == FileType.Directory
                    if is_folder and recursive:
                        yield from list_entries(child_path)
                    else:
                        mtime_ms = entry.mtime_ns // 10**6 if entry.size else None
                        yield {
                            "object_path": child_path,
                            "is_folder": is_folder,
                            "changed_ms": mtime_ms,
                        }

            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                subdirs = batch["object_path"].filter(batch["is_folder"]).to_pylist()
                child_entries = chain.from_iterable(map(list_entries, subdirs))
                while chunk := list(islice(child_entries, batch_size)):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)

        return entries_df.mapInArrow(expand_partition, _ENTRY_SCHEMA)

    entries_df = spark.range(1, numPartitions=1).select(
        lit(subfolder or "").alias("object_path"),
        lit(True).alias("is_folder"),
        lit(None).try_cast("long").alias("changed_ms"),
    )
    for _ in range(_FOLDER_LEVELS - bool(subfolder)):
        entries_df = expand_dirs(entries_df, False).repartition(
            spark.sparkContext.defaultParallelism
        )
    return expand_dirs(entries_df, True).drop("is_folder")


def read_object_folder(
    spark: SparkSession, root: str, subfolder: str | None = None
) -> DataFrame:
    """Read a directory of tuning results, models and model metadata as ``model_store`` rows."""
    if not _can_walk(spark, posixpath.join(root, subfolder or "")):
        objects_df = _read_files(spark, root, subfolder).toDF(
            "object_path", "updated_at", "body"
        )
        return objects_df.withColumn("body", col("body").cast("string"))
    changed_at = convert_timezone(None, lit("UTC"), timestamp_millis("changed_ms"))
    objects_df = _with_bodies(_list_files_distributed(spark, root, subfolder), root)
    return objects_df.select("object_path", changed_at.alias("updated_at"), "body")


def list_object_folder(
    spark: SparkSession, root: str, subfolder: str | None = None
) -> DataFrame:
    """Return a snapshot of the ``object_path`` values that ``read_object_folder`` would read."""
    if _can_walk(spark, posixpath.join(root, subfolder or "")):
        return materialize(
            _list_files_distributed(spark, root, subfolder).select("object_path")
        )
    scan_df, path = _scan_folder(spark, root, subfolder)
    return _get_input_paths(scan_df).select(path.alias("object_path"))


def read_objects(paths_df: DataFrame, root: str) -> DataFrame:
    """Read the ``body`` of each existing ``object_path`` on the executors, without a listing."""
    return _with_bodies(
        paths_df.select("object_path").filter(is_valid_file_path()), root
    )


def _with_bodies(paths_df: DataFrame, root: str) -> DataFrame:
    uri = files.full_uri(paths_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = FileSystem.from_uri(uri)

        def read_body(path: str) -> bytes | None:
            try:
                with fs.open_input_stream(
                    f"{base_dir}/{path}", compression=None
                ) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        for batch in batches:
            bodies = map(read_body, batch["object_path"].to_pylist())
            yield batch.append_column("body", pa.array(bodies, pa.binary()))

    schema = StructType([*paths_df.schema]).add("body", BinaryType())
    objects_df = paths_df.mapInArrow(read_partition, schema).dropna(subset="body")
    return objects_df.withColumn("body", col("body").cast("string"))


def is_valid_file_path() -> Column:
    """Check that ``object_path`` is a file path that stays within its root and Spark can read."""
    valid_length = forall(
        split("object_path", "/"), lambda n: octet_length(n) <= _MAX_NAME_BYTES
    )
    return valid_length & ~col("object_path").rlike(_UNSAFE_NAME_PATTERN)


def with_unwritable_reason(objects_df: DataFrame) -> DataFrame:
    """Add the ``reason`` an object cannot be written as a file: ``is_folder`` or ``bad_name``."""
    path = col("object_path")
    parts = split("object_path", "/")
    depths = sequence(lit(0), size(parts) - 1)
    parents = transform(depths, lambda depth: array_join(F.slice(parts, 1, depth), "/"))
    parent_dirs_df = objects_df.select(explode(parents).alias("folder")).distinct()
    is_folder = col("folder").isNotNull() | path.endswith("/")
    reason = when(is_folder, "is_folder").when(~is_valid_file_path(), "bad_name")
    joined_df = objects_df.join(parent_dirs_df, path == col("folder"), "left")
    return joined_df.select(*objects_df.columns, reason.alias("reason"))


def write_object_folder(objects_df: DataFrame, root: str, replace: bool = True) -> None:
    """Write ``model_store`` rows as files on the executors. Each file is written atomically.

    Writes are idempotent, so a failed task or job can safely be retried.
    If ``replace`` is false, existing files are left unchanged.
    """
    uri = files.full_uri(objects_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = FileSystem.from_uri(uri)
        for batch in batches:
            for path, body in zip(
                batch["object_path"].to_pylist(), batch["body"].to_pylist()
            ):
                target = f"{base_dir}/{path}"
                if not replace and fs.get_file_info(target).type != FileType.NotFound:
                    continue
                parent = posixpath.dirname(target)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.encode())
                fs.move(temp_path, target)
            yield batch.select(["object_path"])

    files.make_folder(objects_df.sparkSession, root)
    objects_df.mapInArrow(write_partition, "object_path string").write.save(
        format="noop", mode="append"
    )


def read_state_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the single pipe-delimited file of states as ``state_lines`` rows."""
    lines = posexplode(split_lines(strip(col("value")))).alias("line_no", "line_text")
    lines_df = spark.read.text(path, wholetext=True).select(lines)
    return lines_df.withColumn("line_no", col("line_no").cast("bigint"))
