"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from casetide.schemas import TableSpec
from casetide.sources.tables import Table

LAST_SATURDAY = date(2024, 11, 23)
_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def write_parquet(path: Path, spec: TableSpec, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[TableSpec, Iterable[tuple]]
) -> str:
    for spec, rows in rows_by_table.items():
        write_parquet(data_dir / f"{spec.name}.parquet", spec, rows)
    return str(data_dir)


def make_staging_rows(
    disease: str, counts: Sequence[int], region: str = "Ash", last: date = LAST_SATURDAY
):
    """Build staging rows for one series of consecutive weeks ending on ``last``."""
    return [
        (disease, region, int(count), str(last - timedelta(weeks=len(counts) - 1 - i)))
        for i, count in enumerate(counts)
    ]


def report(
    *lines: str, day: str = "March 9, 2024", name: str = "Pox", end: str = "\r\n"
) -> bytes:
    """Build report file contents from the standard seven-line header and the given data lines."""
    header = [
        f"Cases, Non-U.S. Residents week ending {day}",
        "",
        "",
        "",
        f"{name}; Week",
        "",
        "",
    ]
    return "".join(line + end for line in [*header, *lines]).encode("latin-1")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_float_keys, float_keys


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _tables_equal_fast(actual: pa.Table, expected: pa.Table) -> bool:
    """Quickly check large flat tables for equality; False is inconclusive, so compare row by row."""
    if actual.shape != expected.shape or any(
        map(pa.types.is_nested, actual.schema.types)
    ):
        return False
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    non_float_columns = [
        name for name in actual.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns + float_columns]
    a = actual.sort_by(sort_keys)
    e = expected.sort_by(sort_keys)
    return all(a[name].equals(e[name]) for name in non_float_columns) and all(
        a[name].is_null().equals(e[name].is_null())
        and np.allclose(a[name], e[name], rtol=1e-10, atol=1e-10, equal_nan=True)
        for name in float_columns
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        if actual.column_names == expected.column_names and _tables_equal_fast(
            actual, expected
        ):
            return
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if a != e and not _values_equal(a, e)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_with_injected_failures(
    job: Callable[[], DataFrame],
) -> tuple[DataFrame, Counter]:
    """Inject a failure right after a job's first write to each table, and retry until it succeeds.

    Returns the job's result and the number of write attempts per table.
    """
    write_attempts = Counter()
    original_write = Table._write

    def write_then_fail_once(table, *args):
        result = original_write(table, *args)
        write_attempts[table.spec.name] += 1
        if write_attempts[table.spec.name] == 1:
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)
        return result

    with patch.object(Table, "_write", write_then_fail_once):
        while True:
            try:
                return job(), write_attempts
            except (InterruptedError, StreamingQueryException) as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
