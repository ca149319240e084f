"""Aggregate events into weekly counts, for sources that report individual cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    minute,
    second,
    timestamp_seconds,
    unix_date,
    window,
)

from casetide.functions.dates import week_end

# Deduplication key: rows that match on these columns are deliveries of the same event.
EVENT_KEY = ["event_id", "ts", "event_type"]
# Exceeds the supported date range, so a watermark with this delay never advances.
_UNBOUNDED_WATERMARK_DELAY = "4000000 days"
# Days from the Sunday before 0001-01-01 to the Unix epoch.
_EPOCH_OFFSET_DAYS = 719_163


def _to_shifted_event_time(timestamp: Column) -> Column:
    """Shift a timezone-naive timestamp so that the epoch is the Sunday before 0001-01-01.

    Spark aligns windows to the epoch and treats earlier events as late. After the shift, weekly
    windows start on Sunday, no date precedes the epoch, and the session time zone has no effect.
    """
    days = unix_date(timestamp.cast("date")).cast("bigint") + _EPOCH_OFFSET_DAYS
    minutes = (days * 24 + hour(timestamp)) * 60 + minute(timestamp)
    return timestamp_seconds(minutes * 60 + second(timestamp))


def count_weekly_events(
    events: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate an event stream and count events per type and week (Sunday to Saturday, UTC).

    The state store holds a key per event and a counter per week and type. The watermark trails the
    latest event by ``watermark_delay``: older events are dropped and their state is evicted.
    """
    return (
        events.dropna(subset=["ts", "event_type"])
        .withColumn("event_time", _to_shifted_event_time(col("ts")))
        .withWatermark("event_time", watermark_delay or _UNBOUNDED_WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(EVENT_KEY)
        .groupBy(window("event_time", "7 days"), "event_type")
        .agg(count("*").alias("n_events"), F.max("ts").alias("last_ts"))
        .withColumn("week_ending", week_end(col("last_ts").cast("date")))
        .drop("window")
    )
