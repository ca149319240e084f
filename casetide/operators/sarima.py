"""Seasonal ARIMA on DataFrames, producing one fitted model or forecast per input row.

Spark prepares, splits and partitions the input, then scores and compares the results. Only fitting
and forecasting run in NumPy, on slices of bounded size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, shiftright, size, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from casetide.functions import arma

# Pickle both modules by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(arma)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER_FIELDS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "s")
ORDERS_TYPE = f"struct<{', '.join(f'{name}: int' for name in ORDER_FIELDS)}>"
COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma")

# Default model for untuned series: (1,1,1)(1,1,1,52).
DEFAULT_ORDERS = (1, 1, 1, 1, 1, 1, 52)
# Minimum number of points required beyond those consumed by the model's lags.
MIN_EXTRA_POINTS = 10
# Approximate number of values processed at a time. Fitting holds about twenty copies in memory.
MAX_VALUES_PER_SLICE = 2**18


def orders(*values: int | Column) -> Column:
    """Build the ``orders`` struct from p, d, q, P, D, Q and s."""
    return F.struct(
        *(lit(v).cast("int").alias(name) for name, v in zip(ORDER_FIELDS, values))
    )


def order_values(model_orders: Column | str = "orders") -> list[Column]:
    """Extract p, d, q, P, D, Q and s from an ``orders`` struct."""
    struct = col(model_orders) if isinstance(model_orders, str) else model_orders
    return [struct[name] for name in ORDER_FIELDS]


def order_lists() -> dict[str, Column]:
    """Return ``orders`` in the model registry format: [p, d, q] and [P, D, Q, s]."""
    values = order_values()
    return {"arima_order": array(*values[:3]), "seasonal_order": array(*values[3:])}


def min_required_points(model_orders: Column | str = "orders") -> Column:
    """Return the minimum series length required to fit a model with the given orders."""
    p, d, q, seasonal_p, seasonal_d, seasonal_q, s = order_values(model_orders)
    return MIN_EXTRA_POINTS + p + d + q + (seasonal_p + seasonal_d + seasonal_q) * s


def feasible_default_orders(n_points: Column) -> Column:
    """Return ``DEFAULT_ORDERS`` without the seasonal terms the series is too short to support.

    Terms are dropped in the order P, D, Q. Q is dropped last because seasonal differencing would
    double the noise without the moving average term to dampen it.
    """
    p, d, q, *_, s = DEFAULT_ORDERS
    n_seasons = floor((n_points - (MIN_EXTRA_POINTS + p + d + q)) / s)
    return orders(p, d, q, n_seasons >= 3, n_seasons >= 2, n_seasons >= 1, s)


def _lists_to_matrix(lists: pa.ListArray, pad_front: bool = True) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one column per list."""
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask[:, ::-1] if pad_front else mask] = lists.flatten().to_numpy()
    return matrix.T.copy()


def _matrix_to_lists(
    matrix: np.ndarray, lengths: np.ndarray, pad_front: bool = False
) -> pa.ListArray:
    """Convert a padded matrix to an Arrow list array (the inverse of ``_lists_to_matrix``)."""
    mask = np.arange(len(matrix)) < lengths[:, None]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.T[mask[:, ::-1] if pad_front else mask]
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], slice_values: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about two slices each, since every slice waits for its slowest fit."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= 2 * 8 * slice_values:
            combined = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_bytes = 0
            yield from combined.to_batches()
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _slice_by_shape(
    batch: pa.RecordBatch, slice_values: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch by shape into slices whose padded matrices fit within ``slice_values``."""
    shape_hashes = batch["_shape"].to_numpy()
    list_fields = [
        field for field in batch["_task"].flatten() if pa.types.is_list(field.type)
    ]
    lengths = np.max(
        [field.value_lengths().fill_null(0).to_numpy() for field in list_fields], axis=0
    )
    for shape_hash in np.unique(shape_hashes):
        row_indices = np.flatnonzero(shape_hashes == shape_hash)
        rows_per_slice = max(1, slice_values // max(1, lengths[row_indices].max()))
        yield from map(
            batch.take,
            np.array_split(row_indices, -(-len(row_indices) // rows_per_slice)),
        )


def _map_slices_by_shape(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column | str],
    shape_keys: Sequence[Column | str],
    slice_fn: Callable[[pa.StructArray], dict],
    outputs: Sequence[str],
    slice_values: int = MAX_VALUES_PER_SLICE,
) -> DataFrame:
    """Apply ``slice_fn`` to slices of rows with equal ``shape_keys`` within each partition."""
    column_names = [*keep, *outputs]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, slice_values):
            for batch_slice in _slice_by_shape(batch, slice_values):
                with np.errstate(all="ignore"):
                    results = slice_fn(batch_slice["_task"])
                columns = [
                    *(batch_slice[name] for name in keep),
                    *(results[name] for name in outputs),
                ]
                yield pa.RecordBatch.from_arrays(columns, column_names)

    output_fields = (
        StructField(
            name, DoubleType() if name.startswith("sse") else ArrayType(DoubleType())
        )
        for name in outputs
    )
    tasks = df.select(
        *keep, F.struct(*inputs).alias("_task"), xxhash64(*shape_keys).alias("_shape")
    )
    return tasks.mapInArrow(
        process_partition, StructType([*df.select(*keep).schema, *output_fields])
    )


def _length_bucket(series: Column | str) -> Column:
    """Bucket series by length so short series are not padded to match much longer ones."""
    return shiftright(size(series), 9)


def fit(
    df: DataFrame,
    keep: Sequence[str],
    train: Column | str,
    steps: Column | int = 0,
    outputs: Sequence[str] = ("forecast",),
    history: str | None = None,
    probe: bool = False,
    slice_values: int = MAX_VALUES_PER_SLICE,
) -> DataFrame:
    """Fit a model with no constant term to each row's ``train`` array, using its ``orders``.

    Returns the ``keep`` columns and the requested ``outputs``:

    ``forecast``: the next ``steps`` values after ``train``. A failed fit returns non-finite
    values instead of raising, so other rows are unaffected.
    ``ar``, ``ma``, ``seasonal_ar``, ``seasonal_ma``: the fitted coefficients.
    ``sse``, ``sse_start``: the sum of squared errors with fitted and all-zero coefficients.
    ``residuals``: the one-step-ahead errors over the ``history`` array.

    ``probe`` ensures that perturbing any single coefficient does not improve the fit.
    ``slice_values`` caps the number of values a task processes at once, bounding its memory use.
    """

    def fit_slice(tasks: pa.StructArray) -> dict:
        p, d, q, seasonal_p, seasonal_d, seasonal_q, season_lengths, n_steps = (
            tasks.field(name).to_numpy() for name in (*ORDER_FIELDS, "steps")
        )
        s = int(season_lengths[0])
        n_terms = (p, q, seasonal_p, seasonal_q)

        def prepare_series(name: str) -> tuple[np.ndarray, ...]:
            y = _lists_to_matrix(tasks.field(name))
            lengths = tasks.field(name).value_lengths().to_numpy()
            return y, arma.difference(y, lengths, d, seasonal_d, s), lengths

        y, y_diff, _ = prepare_series("train")
        coefficients = arma.fit(y_diff, n_terms, s, probe)
        residuals = arma.errors(y_diff, coefficients, s)
        forecast = arma.forecast(
            y, residuals, coefficients, d, seasonal_d, s, n_steps.max()
        )
        results = {
            **dict(zip(COEFFICIENTS, map(_matrix_to_lists, coefficients, n_terms))),
            "forecast": _matrix_to_lists(forecast, n_steps),
            "sse": (residuals * residuals).sum(axis=0),
            "sse_start": (y_diff * y_diff).sum(axis=0),
        }
        if history:
            _, y_diff, lengths = prepare_series("history")
            results["residuals"] = _matrix_to_lists(
                arma.errors(y_diff, coefficients, s), lengths, pad_front=True
            )
        return results

    train = col(train) if isinstance(train, str) else train
    inputs = ["orders.*", train.alias("train"), lit(steps).cast("int").alias("steps")]
    if history:
        inputs.append(col(history).alias("history"))
    p, _, q, seasonal_p, _, seasonal_q, s = order_values()
    shape_keys = [
        s,
        shiftright(p + q + seasonal_p + seasonal_q, 3),
        _length_bucket(train),
    ]
    return _map_slices_by_shape(
        df, keep, inputs, shape_keys, fit_slice, outputs, slice_values
    )


def forecast_from_stored_models(
    models: DataFrame, keep: Sequence[str], steps: int
) -> DataFrame:
    """Compute ``forecast`` from stored coefficients, differencing orders, history and residuals."""

    def forecast_slice(tasks: pa.StructArray) -> dict:
        d, seasonal_d, s = (
            tasks.field(name).to_numpy() for name in ("d", "seasonal_d", "s")
        )
        y = _lists_to_matrix(tasks.field("history"))
        residuals = _lists_to_matrix(tasks.field("residuals"))
        coefficients = [
            _lists_to_matrix(tasks.field(name), pad_front=False)
            for name in COEFFICIENTS
        ]
        forecast = arma.forecast(
            y, residuals, coefficients, d, seasonal_d, int(s[0]), steps
        )
        return {"forecast": _matrix_to_lists(forecast, np.full(len(tasks), steps))}

    inputs = ["d", "seasonal_d", "s", *COEFFICIENTS, "history", "residuals"]
    shape_keys = ["s", *map(_length_bucket, ("history", "residuals", *COEFFICIENTS))]
    return _map_slices_by_shape(
        models, keep, inputs, shape_keys, forecast_slice, ["forecast"]
    )
