"""The streaming jobs. They take the same arguments as the batch jobs in ``casetide.plans``."""

from casetide.streaming.jobs import (
    stream_forecast_errors,
    stream_insert_absent,
    stream_report_ingest,
    stream_weekly_events,
    stream_weekly_totals,
)

__all__ = [
    "stream_forecast_errors",
    "stream_insert_absent",
    "stream_report_ingest",
    "stream_weekly_events",
    "stream_weekly_totals",
]
