"""Table and view access for jobs."""

from __future__ import annotations

import logging
import re
import uuid
from contextlib import AbstractContextManager
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casetide.operators.frames import rebalance_for_write
from casetide.schemas import TABLES, TableSpec
from casetide.session import get_shared_folder
from casetide.sources import files
from casetide.sources.catalog import Catalog
from casetide.sources.runs import Run, resumable_run, get_scheduled_run
from casetide.sources.tables import Table
from casetide.views import PUBLIC_NAMES, FALLBACK_VIEWS, VIEWS, View

log = logging.getLogger(__name__)


class Warehouse:
    """The source tables in ``data_dir``, overlaid with the writes in ``output_dir``.

    ``data_dir`` is read-only and contains ``<table>.parquet`` files or folders. Jobs that share
    an ``output_dir`` see each other's results. Without one, a job writes to a new folder under
    ``spark.checkpoint.dir``, which is effectively a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        if self._output_dir:
            return str(self._output_dir).rstrip("/")
        return f"{get_shared_folder(self.spark)}/casetide-{uuid.uuid4().hex}"

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.output_dir)

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it with its declared schema if it does not exist."""
        return self._open(spec).create()

    def existing(self, spec: TableSpec) -> Table:
        """Open a table for reading. Raise if it has no source data and was never created."""
        table = self._open(spec)
        if not table.exists():
            raise FileNotFoundError(
                f"no table {spec.name} in {self.data_dir} or {self.output_dir}"
            )
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of an existing table."""
        return self.existing(spec).read()

    def is_loaded(self, spec: TableSpec) -> bool:
        """Return whether a table has source data or any committed write."""
        return self._open(spec).is_loaded()

    def relation(self, name: str) -> DataFrame:
        """Read a view or table by name. A table that has not been loaded yet returns no rows."""
        view = self._view(name)
        if view is None:
            return self._open(TABLES[name]).read()
        source_dfs = {
            source: (
                self.relation(source)
                if self._view(source)
                else self.read(TABLES[source])
            )
            for source in view.sources
        }
        return self.spark.sql(view.sql, **source_dfs)

    def attach(self, *names: str, database: str = "default") -> None:
        """Register the named tables and views in the SQL catalog, or all public ones by default.

        One call applies to every session of this Spark application, and they all see its later
        loads. Applications that share a metastore also see each other's loads; others must call
        this again to refresh. Existing views with the same names in ``database`` are replaced.
        """
        defined: set[str] = set()
        for name in names or PUBLIC_NAMES:
            self._define(name, defined)
            self.catalog.expose(name, database)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, registering the warehouse tables and views it references."""
        for name in set(re.findall(r"\w+", statement.lower())):
            if self._view(name) or (
                name in TABLES and self._open(TABLES[name]).exists()
            ):
                self.attach(name, database=self.spark.catalog.currentDatabase())
        return self.spark.sql(statement)

    def report(
        self, spec: TableSpec, rejected_df: DataFrame, covers: DataFrame | None = None
    ) -> None:
        """Store a job's rejected records and log their count and location.

        A table with ``replace_by`` accumulates records across runs, superseding earlier ones for
        the reprocessed keys in ``covers``. Other tables keep only the latest run's records.
        """
        table = self.table(spec)
        rejected_df = rebalance_for_write(rejected_df)
        write = (
            table.append(rejected_df, covers=covers)
            if spec.replace_by
            else table.replace(rejected_df)
        )
        if n_rejected := write.count():
            log.warning("%s: %d, listed in %s", spec.name, n_rejected, table.folder)

    def run(self, job: str, *arguments: object) -> AbstractContextManager[Run]:
        """Resume the job's unfinished run if its arguments match, or start a new one."""
        return resumable_run(
            self.spark, f"{self.output_dir}/_runs/{job}", repr(arguments)
        )

    def run_at(self, job: str, run_time: datetime, *arguments: object) -> Run:
        """Return the job's run for this time and these arguments. Retries get the same run."""
        return get_scheduled_run(
            self.spark, f"{self.output_dir}/_runs", job, run_time, repr(arguments)
        )

    def _view(self, name: str) -> View | None:
        if name in FALLBACK_VIEWS and not self.is_loaded(TABLES[name]):
            return FALLBACK_VIEWS[name]
        return VIEWS.get(name)

    def _define(self, name: str, defined: set[str]) -> None:
        if name in defined:
            return
        defined.add(name)
        if view := self._view(name):
            for source in view.sources:
                self._define(source, defined)
            self.catalog.define_view(name, view)
        else:
            self.catalog.define_table(self._open(TABLES[name]))

    def _open(self, spec: TableSpec) -> Table:
        source_path = f"{self.data_dir}/{spec.name}.parquet"
        seed = source_path if files.exists(self.spark, source_path) else None
        return Table(
            self.spark,
            spec,
            f"{self.output_dir}/{spec.name}",
            seed,
            self.catalog.follow,
        )
