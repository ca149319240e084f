"""Register a warehouse's tables and views in the Spark catalog, which all sessions share.

Each warehouse has its own namespace, in which a table ``t`` is a view over external tables:

- ``t__delivered``: the input files that seed the table.
- ``t__writes``: the table directory, partitioned by write and, if set, the ``folder_by`` column.
- ``t__covered``: the keys that each write supersedes, partitioned by write.

A write adds its partitions and then updates the view atomically, so queries never see a partial
write. Spark fetches partitions from the catalog whenever it plans a query, and written files are
immutable, so no session needs a refresh. Views that depend on ``t`` never need updating.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casetide.schemas import TableSpec
from casetide.sources import files, folder_names
from casetide.sources.tables import FORMAT_OPTIONS, WRITE_COLUMN, Table, TableWrite
from casetide.views import View


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_assignments(names: Iterable[str], values: Iterable[str]) -> str:
    return ", ".join(
        f"{name} = {_literal(value)}" for name, value in zip(names, values)
    )


def _format_column_ddl(spec: TableSpec, columns: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {spec.schema[name].dataType.simpleString()}" for name in columns
    )


def _build_select_for_writes(
    writes: Sequence[TableWrite], source: str, columns: Sequence[str]
) -> str:
    labels = ", ".join(_literal(write.label) for write in writes)
    return f"SELECT {', '.join(columns)}, {WRITE_COLUMN} FROM {source} WHERE {WRITE_COLUMN} IN ({labels})"


class Catalog:
    """Manages the catalog entries of the warehouse at ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir

    @cached_property
    def namespace(self) -> str:
        """The warehouse's namespace, stable across equivalent paths and across applications."""
        qualified_dir = files.qualified_path(self._spark, self._output_dir)
        return f"casetide_{hashlib.sha256(qualified_dir.encode()).hexdigest()[:16]}"

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view, ignoring session objects with the same name."""
        return self._spark.table(self._entry(name))

    def define_table(self, table: Table) -> None:
        """Register a table's current state, even if empty. Later writes keep the entry in sync."""
        spec = table.spec
        if not self._spark.catalog.databaseExists(self.namespace):
            location = self._location(f"{self._output_dir}/_catalog")
            self._spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location}"
            )
        if table.reads_seed():
            seed_table = self._entry(f"{spec.name}__delivered")
            location = self._location(table.seed)
            if self._spark.catalog.tableExists(seed_table):
                self._spark.sql(f"ALTER TABLE {seed_table} SET {location}")
            else:
                column_ddl = _format_column_ddl(spec, spec.columns)
                self._spark.sql(
                    f"CREATE TABLE {seed_table} ({column_ddl}) USING parquet {location}"
                )
        self._set_view(spec.name, self._current_rows(table))

    def define_view(self, name: str, view: View) -> None:
        """Register a view. Its source tables must already be registered."""
        self._set_view(
            name, view.sql.format_map({s: self._entry(s) for s in view.sources})
        )

    def expose(self, name: str, database: str) -> None:
        """Expose a registered table or view under the same name in an existing database."""
        target = f"{_quote_identifier(database)}.{name}"
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {self._entry(name)}"
        )

    def follow(self, table: Table) -> None:
        """Update a table's catalog entry after a write, if the table is registered."""
        if self._has(table.spec.name):
            self._set_view(table.spec.name, self._current_rows(table))

    def _entry(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self._entry(name))

    def _location(self, path: str) -> str:
        return f"LOCATION {_literal(files.qualified_path(self._spark, path))}"

    def _set_view(self, name: str, query: str) -> None:
        # Prefer ALTER: replacing a view drops it first, which can fail concurrent queries.
        command = "ALTER" if self._has(name) else "CREATE OR REPLACE"
        self._spark.sql(f"{command} VIEW {self._entry(name)} AS {query}")

    def _current_rows(self, table: Table) -> str:
        """Build the SQL equivalent of ``Table.read`` over the external tables."""
        spec, writes = table.spec, table.current_writes()
        columns, selects = ", ".join(spec.columns), []
        seed_table = f"{spec.name}__delivered"
        has_seed = all(write.mode != "replace" for write in writes) and self._has(
            seed_table
        )
        if has_seed:
            selects.append(
                f"SELECT {columns}, '' AS {WRITE_COLUMN} FROM {self._entry(seed_table)}"
            )
        if writes:
            self._enter_writes(table, writes)
            selects.append(
                _build_select_for_writes(writes, self._written(table), spec.columns)
            )
        if not selects:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in spec.schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"

        base_query = f"SELECT {columns} FROM ({' UNION ALL '.join(selects)}) stored"
        keys = spec.replace_by or spec.patch_by
        # Skip the seed or oldest write: it supersedes nothing and is usually by far the largest.
        later_writes = writes if has_seed else writes[:-1]
        if not (
            keys
            and later_writes
            and (key_queries := self._claims(table, keys, later_writes))
        ):
            return base_query
        join_keys = ", ".join(keys)
        return f"""{base_query}
            LEFT JOIN (
                SELECT {join_keys}, max({WRITE_COLUMN}) AS newest
                FROM ({" UNION ALL ".join(key_queries)}) GROUP BY {join_keys}
            ) claimed USING ({join_keys})
            WHERE coalesce(newest, {WRITE_COLUMN}) <= {WRITE_COLUMN}"""

    def _claims(
        self, table: Table, keys: Sequence[str], writes: Sequence[TableWrite]
    ) -> list[str]:
        spec = table.spec
        key_queries = (
            [_build_select_for_writes(writes, self._written(table), keys)]
            if spec.replace_by
            else []
        )
        if covering_writes := table.covering(writes):
            table_name = self._entry(f"{spec.name}__covered")
            storage = f"USING parquet {self._location(table.covered_folder)}"
            labels = [(write.label,) for write in covering_writes]
            self._add_partitions(
                table_name,
                _format_column_ddl(spec, keys),
                storage,
                [WRITE_COLUMN],
                labels,
            )
            key_queries.append(
                _build_select_for_writes(covering_writes, table_name, keys)
            )
        return key_queries

    def _enter_writes(self, table: Table, writes: Sequence[TableWrite]) -> None:
        spec = table.spec
        partition_cols = [WRITE_COLUMN]
        partitions = [(write.label,) for write in writes]
        if spec.folder_by:
            partition_cols = [WRITE_COLUMN, spec.folder_by]
            prefix = f"{spec.folder_by}="
            partitions = [
                (write.label, name.removeprefix(prefix))
                for write in writes
                for name in files.list_names(self._spark, write.path)
                if name.startswith(prefix)
            ]
        storage = f"USING {spec.format} {self._location(table.folder)}"
        if options := FORMAT_OPTIONS[spec.format]:
            storage += f" OPTIONS ({_format_assignments(options, options.values())})"
        table_name = self._entry(f"{spec.name}__writes")
        self._add_partitions(
            table_name,
            _format_column_ddl(spec, spec.columns),
            storage,
            partition_cols,
            partitions,
        )

    def _add_partitions(
        self,
        table_name: str,
        column_ddl: str,
        storage: str,
        partition_cols: list[str],
        partitions: list[tuple],
    ) -> None:
        """Add partitions (one value per partition column), creating the external table if needed."""
        if not self._spark.catalog.tableExists(table_name):
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({column_ddl}, {WRITE_COLUMN} string)
                {storage} PARTITIONED BY ({", ".join(partition_cols)})"""
            )
        if partitions:
            partition_specs = " ".join(
                f"PARTITION ({_format_assignments(partition_cols, values)})"
                for values in partitions
            )
            self._spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )

    def _written(self, table: Table) -> str:
        """Return the SQL relation for all writes, with ``folder_by`` partition values decoded."""
        source = self._entry(f"{table.spec.name}__writes")
        partition_col = table.spec.folder_by
        if not partition_col:
            return source
        decoded = folder_names.decode(partition_col)
        if files.exists(self._spark, table.names_folder):
            # Read by path, since a session would cache the file listing of an unpartitioned table.
            lookup_path = _quote_identifier(
                files.qualified_path(self._spark, table.names_folder)
            )
            source += f" LEFT JOIN (SELECT DISTINCT * FROM parquet.{lookup_path}) USING ({partition_col})"
            decoded = f"coalesce(_text, {decoded})"
        return f"(SELECT * EXCEPT ({partition_col}), {decoded} AS {partition_col} FROM {source})"
