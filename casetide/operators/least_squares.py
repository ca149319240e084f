"""Grouped ordinary least squares that runs entirely in the JVM.

Each group's normal equations are built with Spark aggregates, so partial aggregation reduces a
group of any size to a few dozen values before the shuffle. A column expression then solves them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    element_at,
    expr,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from casetide.operators.frames import with_columns_evaluated_once

# Drop a term if the preceding terms explain all but this fraction of its sum of squares.
_COLLINEARITY_TOLERANCE = 1e-11


def fit(
    rows: DataFrame, keys: Sequence[str], terms: Sequence[str], target: str
) -> DataFrame:
    """Fit ``weights`` for each group: the intercept, followed by one coefficient per term.

    The term and target columns must be doubles. If the solution is not unique, terms collinear with
    preceding terms get a weight of 0. Center columns with values far from 0 first, because their
    sums of products lose precision.
    """
    columns = ["1D", *terms, target]
    pairs = combinations_with_replacement(range(len(columns)), 2)
    sums = (expr(f"sum({columns[i]} * {columns[j]}) AS sum_{i}_{j}") for i, j in pairs)
    equations = (
        array(*(f"sum_{min(i, j)}_{max(i, j)}" for j in range(len(columns))))
        for i in range(len(columns) - 1)
    )
    aggregated = with_columns_evaluated_once(
        rows.groupBy(*keys).agg(*sums), equations=array(*equations)
    )
    return aggregated.select(
        *keys, _solve_normal_equations(col("equations")).alias("weights")
    )


def residual(weights_col: str, terms: Sequence[str], target: str) -> Column:
    """Return the target minus its fitted value, using the weights in ``weights_col``."""
    fitted = " + ".join(
        f"{weights_col}[{i}] * {term}" for i, term in enumerate(["1D", *terms])
    )
    return expr(f"{target} - ({fitted})")


def _solve_normal_equations(equations: Column) -> Column:
    """Solve by Gauss-Jordan elimination. A Gram matrix needs no row swaps."""

    def eliminate(matrix: Column, pivot_idx: Column) -> Column:
        pivot_row = matrix[pivot_idx]
        is_independent = (
            pivot_row[pivot_idx]
            > equations[pivot_idx][pivot_idx] * _COLLINEARITY_TOLERANCE
        )

        def reduce_row(row: Column, row_idx: Column) -> Column:
            normalized = transform(
                row,
                lambda x: when(is_independent, x / pivot_row[pivot_idx]).otherwise(0.0),
            )
            eliminated = zip_with(
                row,
                pivot_row,
                lambda x, y: x - row[pivot_idx] * (y / pivot_row[pivot_idx]),
            )
            return (
                when(row_idx == pivot_idx, normalized)
                .when(is_independent, eliminated)
                .otherwise(row)
            )

        return transform(matrix, reduce_row)

    solved = aggregate(sequence(lit(0), size(equations) - 1), equations, eliminate)
    return transform(solved, lambda row: element_at(row, -1))
