"""Parsing of numeric report fields and handling of non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when

from casetide.functions.text import strip

# Placeholders that reports use for zero cases and for withheld values.
NO_CASES_MARKER = "-"
WITHHELD_MARKERS = ("N", "NN", "NP", "U")

_PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]++(?:_[0-9]++)*+\z"
_COMMA_GROUPED_INTEGER_PATTERN = r"^[+-]?(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)\z"


def _parse_integer(text: Column, pattern: str, separator: str) -> Column:
    return when(text.rlike(pattern), replace(text, lit(separator)).try_cast("bigint"))


def count_or_zero(field: Column) -> Column:
    """Parse a count as stored in the warehouse: a plain 64-bit integer, or 0 for anything else.

    This is lossy: withheld values and those with a thousands separator also become 0.
    See ``printed_figure``.
    """
    return coalesce(
        _parse_integer(strip(field, " \xa0"), _PLAIN_INTEGER_PATTERN, "_"), lit(0)
    )


def printed_figure(field: Column) -> Column:
    """Parse a stripped field as reported: 0 for a dash, 1204 for ``1,204``, null if unknown."""
    return when(field == NO_CASES_MARKER, 0).otherwise(
        _parse_integer(field, _COMMA_GROUPED_INTEGER_PATTERN, ",")
    )


def figure_kind(field: Column) -> Column:
    """Classify a stripped field as none, withheld, unreadable, grouped or number."""
    return (
        when(field == NO_CASES_MARKER, "none")
        .when(field.isin(*WITHHELD_MARKERS), "withheld")
        .when(printed_figure(field).isNull(), "unreadable")
        .when(field.contains(","), "grouped")
        .otherwise("number")
    )


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)
