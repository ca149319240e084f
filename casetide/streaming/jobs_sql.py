"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from casetide.plans.loads_sql import LATEST_ROWS
from casetide.plans.registry_sql import ACTUALS
from casetide.plans.reports_sql import DATA_LINES

STREAM_REPORT_INGEST = f"""
SELECT job_id, disease, week_ending, count(DISTINCT file_path) AS n_files, count(*) AS n_rows,
    sum(occurrence_count)::BIGINT AS total_count
FROM {DATA_LINES} WHERE verdict = 'accepted' AND reason IS NULL GROUP BY ALL
"""

STREAM_WEEKLY_TOTALS = f"""
SELECT disease, day AS week_ending, sum(occurrence_count)::BIGINT AS total_occurrences,
    count(*) AS n_regions, max(job_id) AS last_job_id
FROM {LATEST_ROWS} GROUP BY disease, day
"""

STREAM_FORECAST_ERRORS = f"""
SELECT disease, target_date, model_id, predicted_occurrence, actual,
    pow(predicted_occurrence - actual, 2) AS squared_error,
    coalesce(squared_error > 100, false) AS alert
FROM predictions LEFT JOIN {ACTUALS} USING (disease, target_date)
WHERE isfinite(predicted_occurrence)
QUALIFY row_number() OVER (PARTITION BY disease, target_date
    ORDER BY model_id DESC, inference_date DESC, predicted_occurrence DESC) = 1
"""

STREAM_WEEKLY_EVENTS = """
SELECT event_type, ts::DATE + (6 - dayofweek(ts))::INT AS week_ending, count(*) AS n_events
FROM (SELECT DISTINCT event_id, ts, event_type FROM events)
WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
"""
