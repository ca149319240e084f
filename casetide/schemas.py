"""Schemas and storage layouts for every table that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``ddl``: the schema as a DDL string. Writing a null to a ``not null`` column fails.
    ``replace_by``: upsert key. Appended rows replace existing rows with the same key.
    ``patch_by``: like ``replace_by``, but only for the keys that an append lists in ``covers``.
    ``cluster_by``: columns to sort each file by, enabling data skipping for filters on them.
    ``folder_by``: string column to partition by, with one directory per value.
    ``sort_by``: writes each partition as one file in this order. Only for bounded-size partitions.
    """

    name: str
    ddl: str
    replace_by: tuple[str, ...] = ()
    patch_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    folder_by: str | None = None
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    # Maximum input bytes per task, for tables whose rows compress to a few bytes each.
    split_bytes: int | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Natural key of a weekly count.
COUNT_KEY = ("disease", "region_name", "week_ending")
_WEEK = ("week_ending",)

# Input tables, populated by the downloaders and the front end.

REPORT_FILES = TableSpec(
    "report_files",
    "file_path string not null, landed_at timestamp_ntz not null, body binary not null",
    split_bytes=2**23,
)
PARSED_BATCHES = TableSpec(
    "occurrences_raw",
    """job_id string not null, parsed_at timestamp_ntz not null, disease string,
    region_name string, occurrence_count bigint, week_ending string""",
)
DISEASE_SHEETS = TableSpec(
    "disease_sheets",
    """sheet_id bigint not null, disease_code bigint not null, disease_label string,
    sections array<struct<section_name: string, section_text: string>>""",
)
STATE_LINES = TableSpec(
    "state_lines", "line_no bigint not null, line_text string not null"
)
CENSUS_REPLIES = TableSpec(
    "census_replies",
    """fetch_id bigint not null, state_code string not null, fetched_at timestamp_ntz not null,
    http_status int, body string""",
)
SQL_REPLIES = TableSpec(
    "sql_replies",
    """reply_id bigint not null, asked_at timestamp_ntz not null, question string not null,
    reply_text string""",
)
TRIAL_REPLIES = TableSpec("trial_replies", SQL_REPLIES.ddl)
EVENTS = TableSpec(
    "events", "event_id bigint not null, ts timestamp_ntz, event_type string"
)

# Weekly counts, from parsing through staging.

_COUNT = """disease string not null, region_name string not null,
    occurrence_count bigint not null, week_ending string not null"""
_NAMED_COUNT = """disease_name string not null, region_name string not null,
    weekly_incidence bigint not null, week_ending date not null"""

PARSED_REPORTS = TableSpec(
    "parsed_reports",
    f"job_id string not null, {_COUNT}",
    replace_by=("job_id",),
    folder_by="job_id",
)
RAW_COUNTS = TableSpec("raw_counts", f"job_id string not null, {_COUNT}")
STAGING = TableSpec(
    "occurrences_staging",
    _COUNT,
    patch_by=_WEEK,
    cluster_by=_WEEK,
    split_bytes=2**24,
)
MERGED_DELIVERIES = TableSpec(
    "merged_deliveries",
    f"job_id string not null, {_COUNT}",
    replace_by=_WEEK,
    cluster_by=_WEEK,
)
NAMED_PARSED_REPORTS = TableSpec(
    "named_parsed_reports",
    f"job_id string not null, {_NAMED_COUNT}",
    replace_by=("job_id",),
    folder_by="job_id",
)
NAMED_RAW_COUNTS = TableSpec(
    "named_raw_counts", f"job_id string not null, {_NAMED_COUNT}"
)
NAMED_STAGING = TableSpec("named_staging", _NAMED_COUNT, cluster_by=_WEEK)
TYPED_COUNTS = TableSpec(
    "typed_counts",
    """job_id string not null, disease string not null, region_name string not null,
    week_ending date not null, weekly_incidence double not null, was_filled boolean not null""",
)

# Dimension tables.

DICTIONARY = TableSpec(
    "disease_dic", "disease_code bigint not null, disease_label string not null"
)
SYMPTOMS = TableSpec(
    "symptom",
    """disease string not null, overview string, how_it_spreads string, symptoms_in_women string,
    symptoms_in_men string, symptoms_from_rectal_infections string, prevention string,
    treatment_and_recovery string""",
)
CENSUS = TableSpec(
    "census_data",
    """state_name string not null, white double not null, black double not null,
    native_american double not null, asian double not null, income bigint not null,
    total_population bigint not null""",
)

# Models and the model registry.

TRAINING_SETS = TableSpec(
    "training_sets",
    "disease string not null, week_ending date not null, total_occurrences bigint not null",
    replace_by=("disease",),
    folder_by="disease",
    sort_by=("week_ending",),
    format="csv",
)
TUNING_RESULTS = TableSpec(
    "tuning_results",
    """disease string not null, disease_code string not null, model_id string not null,
    created_at string not null, best_params map<string, int>, MSE double, MAE double,
    R_squared double""",
    replace_by=("disease",),
    folder_by="disease",
    sort_by=("model_id",),
    format="json",
)
MODEL_STORE = TableSpec(
    "model_store",
    "object_path string not null, updated_at timestamp_ntz not null, body string not null",
    replace_by=("object_path",),
)
TRAINING_RESULTS = TableSpec(
    "training_results",
    """model_id string not null, disease string, model_path string, created_at timestamp_ntz,
    arima_order array<int>, seasonal_order array<int>, r2 double, mae double, mse double""",
)
MODEL_RUNS = TableSpec(
    "model_runs",
    """model_id string not null, name string, store_path string, model_path string,
    disease_code string, created_at timestamp_ntz not null""",
)
MODEL_METRICS = TableSpec(
    "model_metrics",
    "model_id string not null, metric_name string not null, metric_value double",
)
MODEL_PARAMETERS = TableSpec(
    "model_parameters",
    "model_id string not null, parameter_name string not null, parameter_value string",
)
SARIMA_COEFFICIENTS = TableSpec(
    "sarima_coefficients",
    """disease string not null, n_points bigint not null, ar double not null, ma double not null,
    seasonal_ar double not null, seasonal_ma double not null, sse_start double not null,
    sse double not null""",
)
LAG_COEFFICIENTS = TableSpec(
    "lag_coefficients",
    """disease string not null, region_name string not null, n_rows bigint not null,
    intercept double not null, ar array<double> not null, ma double not null,
    sse_first double not null, sse double not null""",
)
OUTCOMES_BEFORE_TUNING = TableSpec(
    "outcomes_before_tuning", "disease string not null, outcome string not null"
)
ROUND_SUMMARIES = TableSpec(
    "round_summaries",
    """run_date date not null, disease string not null, n_inserted bigint not null,
    n_points bigint not null, last_date date not null, total_occurrences bigint not null,
    outcome string not null, n_models bigint not null, model_id string, forecasts array<double>""",
)
FOREST_RUNS = TableSpec(
    "forest_runs",
    """model_path string not null, created_at timestamp_ntz not null, n_train bigint not null,
    n_test bigint not null, test_mse double""",
)

# Forecasts and the outputs published from them.

PREDICTIONS = TableSpec(
    "predictions",
    """model_id string not null, inference_date timestamp_ntz not null, target_date date not null,
    predicted_occurrence double not null, disease string not null""",
)
RECENT_FORECASTS = TableSpec(
    "recent_forecasts",
    """as_of date not null, disease string not null, horizon int not null,
    n_points bigint not null, target_date date not null, phi double not null,
    forecast double not null, weekly_incidence bigint""",
    replace_by=("as_of", "disease"),
)
DISEASE_BACKTEST = TableSpec(
    "disease_backtest",
    """disease string not null, week_ending date not null, original_incidence double not null,
    predicted_incidence double not null, best_orders array<int> not null""",
)
REGIONAL_BACKTEST = TableSpec(
    "regional_backtest",
    """disease string not null, region_name string not null, week_ending date not null,
    original_incidence bigint not null, predicted_incidence bigint not null,
    best_orders array<int> not null""",
)
_BACKTEST_SCORES = "n_weeks bigint not null, mse double, r2 double"
DISEASE_BACKTEST_SCORES = TableSpec(
    "disease_backtest_scores", f"disease string not null, {_BACKTEST_SCORES}"
)
REGIONAL_BACKTEST_SCORES = TableSpec(
    "regional_backtest_scores",
    f"disease string not null, region_name string not null, {_BACKTEST_SCORES}",
)
DASHBOARD = TableSpec(
    "dashboard",
    "disease string not null, week_ending date not null, incidence double, origin string not null",
)

# Outputs of the text-to-SQL front end.

PROMPTS = TableSpec("prompts", "reply_id bigint not null, prompt string not null")
_RESULT = (
    "statement string, outcome string not null, row_no int, answer string, error string"
)
STATEMENT_RESULTS = TableSpec("statement_results", _RESULT)
ANSWERS = TableSpec(
    "answers", f"reply_id bigint not null, question string not null, {_RESULT}"
)
TRIAL_ANSWERS = TableSpec("trial_answers", ANSWERS.ddl)

# Tables maintained by the streaming jobs.

STREAMED_REPORTS = TableSpec(
    "streamed_reports", f"file_path string not null, job_id string not null, {_COUNT}"
)
DELIVERED_COUNTS = TableSpec(
    "delivered_counts",
    f"job_id string not null, {_COUNT}",
    replace_by=_WEEK,
    cluster_by=_WEEK,
)
WEEKLY_TOTALS = TableSpec(
    "weekly_totals",
    """disease string not null, week_ending date not null, total_occurrences bigint not null,
    n_regions bigint not null, last_job_id string not null""",
    replace_by=("disease", "week_ending"),
)
WEEKLY_EVENTS = TableSpec(
    "weekly_events",
    """event_type string not null, week_ending date not null, n_events bigint not null,
    last_ts timestamp_ntz not null""",
    replace_by=("event_type", "week_ending"),
)
CURRENT_FORECASTS = TableSpec(
    "current_forecasts",
    """disease string not null, target_date date not null, model_id string not null,
    inference_date timestamp_ntz not null, predicted_occurrence double not null""",
    replace_by=("disease", "target_date"),
    cluster_by=("target_date",),
)

# Quarantine tables and reports of skipped records.

_REJECTED_FILE = (
    "file_path string not null, job_id string not null, verdict string not null"
)
_REJECTED_ROW = f"{PARSED_BATCHES.ddl}, reason string not null"

REJECTED_FILES = TableSpec("rejected_files", _REJECTED_FILE, replace_by=("file_path",))
NAMED_REJECTED_FILES = TableSpec(
    "named_rejected_files", _REJECTED_FILE, replace_by=("file_path",)
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    """file_path string not null, line_no bigint not null, reason string not null,
    line_text string not null""",
)
REJECTED_ROWS = TableSpec("rejected_rows", _REJECTED_ROW, replace_by=("job_id",))
UNTYPED_ROWS = TableSpec("untyped_rows", _REJECTED_ROW)
STREAMED_REJECTED_ROWS = TableSpec("streamed_rejected_rows", _REJECTED_ROW)
UNDATED_COUNTS = TableSpec(
    "undated_counts",
    """disease string not null, week_ending string not null, n_rows bigint not null,
    occurrence_count bigint not null""",
)
INCOMPLETE_SHEETS = TableSpec(
    "incomplete_sheets",
    """disease_code bigint not null, sheet_id bigint not null,
    missing_sections array<string> not null""",
)
UNLOADED_STATES = TableSpec(
    "unloaded_states",
    "state_name string not null, state_code string not null, outcome string not null",
)
FAILED_CANDIDATES = TableSpec(
    "failed_candidates",
    "disease string not null, arima_order array<int>, seasonal_order array<int>",
)
UNTRAINED_DISEASES = TableSpec(
    "untrained_diseases", "disease string not null, outcome string not null"
)
UNUSABLE_MODELS = TableSpec(
    "unusable_models",
    "disease string not null, model_id string not null, reason string not null",
)
SHORT_SERIES = TableSpec(
    "short_series",
    "disease string not null, region_name string not null, n_points bigint not null",
)
UNFITTED_LAG_SERIES = TableSpec(
    "unfitted_lag_series",
    "disease string not null, region_name string not null, n_rows bigint not null",
)
UNFILED_OBJECTS = TableSpec(
    "unfiled_objects", "object_path string not null, reason string not null"
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
