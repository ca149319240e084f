"""Tables stored as folders of atomic Spark writes, so a failed job never exposes a partial write.

Each write goes to a new numbered folder, ``<table>/write=00000003-append-<tag>``, and is committed
by its ``_SUCCESS`` marker. A table consists of its last committed ``replace`` plus the committed
appends after it. Nothing is overwritten or deleted, so a job can replace the table it is reading.
A ``merge`` compacts and supersedes the preceding appends, back to the write number in its tag.
Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error
from pyspark.sql.types import StringType, StructField, StructType

from casetide.operators.frames import rebalance_for_write
from casetide.operators.joins import join_lookup
from casetide.schemas import TableSpec
from casetide.sources import files, folder_names

log = logging.getLogger(__name__)

# Partition column that identifies the write a row belongs to.
WRITE_COLUMN = "write"
_WRITE_NAME_PATTERN = re.compile(
    rf"{WRITE_COLUMN}=([0-9]+)-(append|replace|merge)-?(.*)"
)
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}


def conform_to_schema(
    df: DataFrame, spec: TableSpec, extra: Sequence[str] = ()
) -> DataFrame:
    """Cast and order columns to match the schema. A null in a non-nullable column fails the job."""

    def cast_and_validate(field: StructField) -> Column:
        value = col(field.name).cast(field.dataType)
        if field.nullable:
            return value
        error_message = f"required column {spec.name}.{field.name} holds a null"
        return coalesce(value, raise_error(error_message))

    return df.select(
        *(cast_and_validate(field).alias(field.name) for field in spec.schema), *extra
    )


def count_writes_to_compact(sizes: Sequence[int], min_writes: int) -> int:
    """Return how many writes to compact, given their sizes newest first, or 0 if too few qualify.

    Selects the longest prefix in which no write is larger than the others combined. A row is thus
    only copied into a write at least twice as large, which keeps write amplification logarithmic.
    """
    weights = [max(size, 1) for size in sizes]
    lengths = range(len(weights), min_writes - 1, -1)
    return next(
        (n for n in lengths if n and 2 * max(weights[:n]) <= sum(weights[:n])), 0
    )


@dataclass(frozen=True)
class TableWrite:
    """A single write to a table, committed or not."""

    table: Table
    number: int
    mode: str
    tag: str
    extra: tuple[StructField, ...] = ()

    @property
    def label(self) -> str:
        """The partition column value for this write's rows."""
        return f"{self.number:08d}-{self.mode}" + (f"-{self.tag}" if self.tag else "")

    @property
    def name(self) -> str:
        return f"{WRITE_COLUMN}={self.label}"

    @property
    def path(self) -> str:
        return f"{self.table.folder}/{self.name}"

    @property
    def first_number(self) -> int:
        """The number of the earliest write whose rows this write contains."""
        return int(self.tag) if self.mode == "merge" else self.number

    def complete(self, n_rows: int) -> None:
        """Commit the write, making it visible to readers of the table."""
        files.write_text(self.table.spark, f"{self.path}/_SUCCESS", str(n_rows))
        self.table.on_change(self.table)

    def count(self) -> int:
        """Return the row count, using the value recorded at write time to avoid a Spark job."""
        recorded_count = files.read_text(self.table.spark, f"{self.path}/_SUCCESS")
        return int(recorded_count) if recorded_count else self.read().count()

    def is_complete(self) -> bool:
        return files.exists(self.table.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read only this write's rows, as stored."""
        return self.table.scan([self], self.extra).drop(WRITE_COLUMN)


class Table:
    """A table with a declared schema in ``folder``. ``seed`` is a path to its initial Parquet data.

    The seed is not copied: it is read in place until the table is first replaced.
    ``on_change`` is called with the table after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        seed: str | None = None,
        on_change: Callable[[Table], None] = lambda table: None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.seed = seed
        self.on_change = on_change
        self.covered_folder = f"{folder}/covered"
        self.appended_files = f"{folder}/{WRITE_COLUMN}=*-append*/part-*"
        self._schema_file = f"{folder}/_schema.json"
        self.names_folder = f"{folder}/long_names"

    def exists(self) -> bool:
        """Return whether the table has a seed or has been created."""
        return self.seed is not None or files.exists(self.spark, self._schema_file)

    def create(self) -> Table:
        """Create the table if it does not exist. Raise if it exists with a different schema."""
        schema_json = self.spec.schema.json()
        if not files.exists(self.spark, self._schema_file):
            files.write_text(self.spark, self._schema_file, schema_json)
        elif files.read_text(self.spark, self._schema_file) != schema_json:
            raise ValueError(f"{self.folder} holds a table with another schema")
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        writes = self.current_writes()
        was_replaced = any(write.mode == "replace" for write in writes)
        return self._combine(writes, None if was_replaced else self.seed)

    def is_loaded(self) -> bool:
        """Return whether the table has a seed or any committed write."""
        return self.seed is not None or bool(self.current_writes())

    def reads_seed(self) -> bool:
        """Return whether the current snapshot still includes the seed files."""
        return self.seed is not None and all(
            w.mode != "replace" for w in self.current_writes()
        )

    def find_write(self, tag: str) -> TableWrite | None:
        """Return the committed write with this tag, if any."""
        return next(
            (w for w in self._all_writes() if w.tag == tag and w.is_complete()), None
        )

    def read_tagged(self, prefix: str) -> DataFrame:
        """Read the rows of committed writes whose tags start with ``prefix``."""
        tagged_writes = (
            write for write in self._all_writes() if write.tag.startswith(prefix)
        )
        return self._combine([write for write in tagged_writes if write.is_complete()])

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's columns."""
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in self.spec.schema
        )
        return self.spark.range(0).select(*null_columns).filter(lit(False))

    def append(
        self,
        df: DataFrame,
        tag: str = "",
        extra: Sequence[str] = (),
        covers: DataFrame | None = None,
    ) -> TableWrite:
        """Append rows atomically.

        A write whose ``tag`` is already committed is skipped, which makes replays idempotent.
        ``extra`` columns are stored with this write for auditing but are not part of the table.
        Earlier rows with the keys in ``covers`` are superseded, even if no new row has their key.
        """
        return self._write("append", df, tag, extra, covers)

    def replace(
        self, df: DataFrame, tag: str = "", extra: Sequence[str] = ()
    ) -> TableWrite:
        """Replace the table's contents with ``df``."""
        return self._write("replace", df, tag, extra, None)

    def clear(self) -> None:
        """Truncate the table."""
        TableWrite(self, self._next_number(), "replace", "").complete(0)

    def compact(self) -> list[str]:
        """Rewrite the table as a single write and return the folders that are now obsolete."""
        self.replace(self.read())
        return self.unneeded_folders()

    def merge_newest(self, min_writes: int) -> None:
        """Compact the latest appends into one write once at least ``min_writes`` are similar in size.

        This limits the number of writes a read scans. The seed and last replace are never rewritten.
        """
        appends = [write for write in self.current_writes() if write.mode != "replace"]
        if len(appends) < min_writes:
            return
        if to_compact := appends[
            : count_writes_to_compact([write.count() for write in appends], min_writes)
        ]:
            df = rebalance_for_write(self._combine(to_compact))
            self._write(
                "merge",
                df,
                f"{to_compact[-1].first_number:08d}",
                (),
                self._covers(to_compact),
            )

    def unneeded_folders(self) -> list[str]:
        """Return the folders of superseded and abandoned writes."""
        current_numbers = [write.number for write in self.current_writes()]
        earlier_writes = (
            write
            for write in self._all_writes()
            if write.number < max(current_numbers, default=0)
        )
        return [
            write.path
            for write in earlier_writes
            if write.number not in current_numbers
        ]

    def current_writes(self) -> list[TableWrite]:
        """Return the writes in the current snapshot, newest first."""
        writes, upper_bound = [], math.inf
        for write in reversed(self._all_writes()):
            if write.number < upper_bound and write.is_complete():
                writes.append(write)
                upper_bound = 0 if write.mode == "replace" else write.first_number
        return writes

    def covering(self, writes: Sequence[TableWrite]) -> list[TableWrite]:
        """Return the subset of ``writes`` that recorded ``covers`` keys."""
        recorded_names = set(files.list_names(self.spark, self.covered_folder))
        return [write for write in writes if write.name in recorded_names]

    def scan(
        self, writes: Sequence[TableWrite], extra: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read all rows of ``writes``, including the write partition column."""
        spec = self.spec
        schema = StructType(
            [*spec.schema, *extra, StructField(WRITE_COLUMN, StringType())]
        )
        options = {"basePath": self.folder, **FORMAT_OPTIONS[spec.format]}
        df = self._load([write.path for write in writes], spec.format, schema, options)
        return self._with_folder_values(df) if spec.folder_by else df

    def _load(
        self, paths: list[str], file_format: str, schema: StructType, options: dict
    ) -> DataFrame:
        """Read ``paths``, capping the input partition size at the table's ``split_bytes`` if set."""

        def read_files(session: SparkSession) -> DataFrame:
            return session.read.load(paths, file_format, schema, **options).select(
                *schema.fieldNames()
            )

        df = read_files(self.spark)
        max_bytes = self.spec.split_bytes
        jvm_session = self.spark._jsparkSession
        if (
            not max_bytes
            or jvm_session.sessionState().conf().filesMaxPartitionBytes() <= max_bytes
        ):
            return df
        relation = df._jdf.queryExecution().analyzed().collectLeaves().head()
        if relation.stats().sizeInBytes() <= max_bytes:
            return df
        # Split size comes from the session that opens the files, so read them in a cloned session.
        # A union inherits its left side's session, so an empty left side keeps the original one.
        cloned_session = SparkSession(
            self.spark.sparkContext, jvm_session.cloneSession()
        )
        cloned_session.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        return df.limit(0).union(read_files(cloned_session))

    def _with_folder_values(self, df: DataFrame) -> DataFrame:
        column = self.spec.folder_by
        decoded = expr(folder_names.decode(column))
        if not files.exists(self.spark, self.names_folder):
            return df.withColumn(column, decoded)
        lookup_df = self.spark.read.schema(f"{column} string, _text string").parquet(
            self.names_folder
        )
        joined_df = join_lookup(df, lookup_df.distinct(), [column], "left")
        return joined_df.withColumn(column, coalesce("_text", decoded)).select(
            *df.columns
        )

    def _keep_long_names(self, df: DataFrame, write: TableWrite) -> None:
        """Store the original values of any hashed partition folder names, which are rare."""
        column = self.spec.folder_by
        digest_prefix = folder_names.DIGEST_SEPARATOR
        if column and files.glob_exists(
            self.spark, f"{write.path}/{column}={digest_prefix}*"
        ):
            values_df = df.select(col(column).alias("_text")).distinct()
            lookup_df = values_df.withColumn(column, folder_names.encode(col("_text")))
            lookup_df.filter(col(column).startswith(digest_prefix)).write.parquet(
                self.names_folder, "append"
            )

    def _all_writes(self) -> list[TableWrite]:
        matches = map(
            _WRITE_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return [
            TableWrite(self, int(match[1]), match[2], match[3])
            for match in matches
            if match
        ]

    def _next_number(self) -> int:
        return 1 + max((write.number for write in self._all_writes()), default=0)

    def _write(
        self,
        mode: str,
        df: DataFrame,
        tag: str,
        extra: Sequence[str],
        covers: DataFrame | None,
    ) -> TableWrite:
        extra_fields = tuple(df.schema[name] for name in extra)
        if tag and mode != "merge" and (existing_write := self.find_write(tag)):
            self.on_change(self)
            return TableWrite(self, existing_write.number, mode, tag, extra_fields)
        write = TableWrite(self, self._next_number(), mode, tag, extra_fields)
        n_rows = self._save(conform_to_schema(df, self.spec, extra), write.path)
        self._keep_long_names(df, write)
        if covers is not None and self.is_loaded():
            keys_df = covers.select(
                *(self.spec.replace_by or self.spec.patch_by)
            ).distinct()
            keys_df.write.parquet(f"{self.covered_folder}/{write.name}")
        write.complete(n_rows)
        log.info("wrote %d rows to %s", n_rows, write.path)
        return write

    def _save(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to ``path`` and return the number of rows written."""
        spec, observation = self.spec, Observation()
        if spec.folder_by:
            df = df.withColumn(spec.folder_by, folder_names.encode(col(spec.folder_by)))
        if spec.sort_by:
            # File open overhead matters more than data size, so spread the write across all cores.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, spec.folder_by
            )
            df = df.sortWithinPartitions(spec.folder_by, *spec.sort_by)
        elif spec.folder_by:
            # Write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", col(spec.folder_by))
        elif spec.cluster_by:
            df = df.sortWithinPartitions(*spec.cluster_by)
        (
            df.observe(observation, F.count("*").alias("n_rows"))
            .write.options(**FORMAT_OPTIONS[spec.format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .save(path, format=spec.format, partitionBy=spec.folder_by)
        )
        return observation.get["n_rows"]

    def _combine(
        self, writes: Sequence[TableWrite], seed: str | None = None
    ) -> DataFrame:
        seed_df = self._load([seed], "parquet", self.spec.schema, {}) if seed else None
        if not writes:
            return seed_df if seed else self.empty()
        df = self.scan(writes)
        if seed:
            df = df.unionByName(seed_df.withColumn(WRITE_COLUMN, lit("")))
        # Skip the base data (seed or oldest write): it supersedes nothing and is usually the largest.
        later_writes = sorted(writes, key=lambda write: write.number)[
            0 if seed else 1 :
        ]
        keys = self.spec.replace_by or self.spec.patch_by
        if keys and later_writes and (key_dfs := self._claims(later_writes, keys)):
            latest_write_df = (
                reduce(DataFrame.union, key_dfs)
                .groupBy(*keys)
                .agg(F.max(WRITE_COLUMN).alias("by"))
            )
            is_current = coalesce("by", WRITE_COLUMN) <= col(WRITE_COLUMN)
            df = join_lookup(df, latest_write_df, keys, "left").filter(is_current)
        return df.select(*self.spec.columns)

    def _claims(
        self, writes: Sequence[TableWrite], keys: Sequence[str]
    ) -> list[DataFrame]:
        """Return the keys whose earlier rows ``writes`` supersede, each with its write label."""
        key_dfs = [
            self.scan(writes) if self.spec.replace_by else None,
            self._covers(writes),
        ]
        return [df.select(*keys, WRITE_COLUMN) for df in key_dfs if df is not None]

    def _covers(self, writes: Sequence[TableWrite]) -> DataFrame | None:
        """Return the ``covers`` keys recorded for ``writes``, if any."""
        paths = [
            f"{self.covered_folder}/{write.name}" for write in self.covering(writes)
        ]
        if not paths:
            return None
        keys = self.spec.replace_by or self.spec.patch_by
        schema = StructType([self.spec.schema[key] for key in keys]).add(
            WRITE_COLUMN, StringType()
        )
        return self.spark.read.load(
            paths, "parquet", schema, basePath=self.covered_folder
        )
