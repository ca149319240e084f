"""Date and week expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    date_add,
    dayofweek,
    get,
    lit,
    lower,
    lpad,
    split,
    when,
)

# English month names, in calendar order.
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string. Return null for other formats and invalid dates."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_name_date_to_iso(text: Column) -> Column:
    """Reformat a date like ``March 9, 2024`` for ``iso_date``.

    Month names are case-insensitive, and an unknown month becomes 00.
    """
    parts = split(text, ",? ")
    month = array_position(lit(MONTH_NAMES), lower(get(parts, 0))).cast("string")
    day, year = get(parts, 1), get(parts, 2)
    return concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the first eight characters as a ``yyyyMMdd`` date, or return null if invalid."""
    return iso_date(
        concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    )


def week_end(day: Column) -> Column:
    """Return the Saturday on or after ``day``. Reporting weeks run from Sunday to Saturday."""
    return date_add(day, 7 - dayofweek(day))


def add_weeks(day: Column, weeks: Column) -> Column:
    """Add a whole number of weeks to a date."""
    return date_add(day, (7 * weeks).cast("int"))


def utc_timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, matching how the tables store timestamps.

    Naive datetimes are assumed to be in UTC.
    """
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")
