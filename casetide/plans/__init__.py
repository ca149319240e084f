"""Batch job entry points.

Each job takes ``(spark, data_dir, output_dir=None, ...)`` and returns a DataFrame; see
``Warehouse`` for the two directories. Where results can be reproduced exactly in SQL, a companion
``<module>_sql.py`` holds the DuckDB reference queries that the tests compare the jobs against.
"""

from casetide.plans.cycles import quarterly_model_cycle, weekly_catch_up
from casetide.plans.dimensions import (
    census_fetch_audit,
    census_load,
    dictionary_load,
    symptom_load,
)
from casetide.plans.forecasting import (
    latest_model_forecast,
    latest_models,
    model_store_publish,
    recent_history_forecast,
    regional_forecast,
    sarima_fit,
    sarima_training,
    training_plan,
)
from casetide.plans.loads import (
    count_nowcast,
    count_revisions,
    named_report_etl,
    raw_load,
    reporting_delay,
    staging_insert_absent,
    staging_insert_dedup,
    staging_merge_latest,
    typed_reload,
    weekly_report_etl,
)
from casetide.plans.marts import (
    count_quantiles_approx,
    dashboard_latest,
    dashboard_refresh,
    demographic_correlation,
    incidence_rates,
    mega_table,
    monthly_cases_by_label,
    top_states_by_rate,
    trailing_six_months,
)
from casetide.plans.quality import (
    column_profile,
    column_profile_approx,
    dimension_duplicates,
    duplicate_keys,
    reporting_gaps,
    required_audit,
    unmatched_keys,
)
from casetide.plans.registry import (
    model_leaderboard,
    registry_audit,
    registry_write,
)
from casetide.plans.reports import (
    disease_name_variants,
    report_coverage,
    report_file_audit,
    report_line_quarantine,
    report_measures,
    report_refetch_list,
    report_total_check,
    report_transform,
    suppressed_counts,
)
from casetide.plans.series import (
    ar1_forecast,
    lag_features,
    lag_matrix_fit,
    outbreak_episodes,
    rolling_origin_backtest,
    season_length_choice,
    seasonal_differences,
    seasonal_naive_forecast,
    series_autocorrelation,
    series_gap_fill,
    series_splits,
    training_set_export,
    year_to_date,
)
from casetide.plans.tuning import (
    budgeted_tuning,
    fixed_split_backtest,
    regional_backtest,
    sarima_tuning,
)
from casetide.plans.warehouse import warehouse_build
from casetide.plans.weekly import (
    retune_failing_models,
    weekly_refresh,
    weekly_train_and_predict,
)

__all__ = [
    "ar1_forecast",
    "budgeted_tuning",
    "census_fetch_audit",
    "census_load",
    "column_profile",
    "column_profile_approx",
    "count_nowcast",
    "count_quantiles_approx",
    "count_revisions",
    "dashboard_latest",
    "dashboard_refresh",
    "demographic_correlation",
    "dictionary_load",
    "dimension_duplicates",
    "disease_name_variants",
    "duplicate_keys",
    "fixed_split_backtest",
    "incidence_rates",
    "lag_features",
    "lag_matrix_fit",
    "latest_model_forecast",
    "latest_models",
    "mega_table",
    "model_leaderboard",
    "model_store_publish",
    "monthly_cases_by_label",
    "named_report_etl",
    "outbreak_episodes",
    "quarterly_model_cycle",
    "raw_load",
    "recent_history_forecast",
    "regional_backtest",
    "regional_forecast",
    "registry_audit",
    "registry_write",
    "report_coverage",
    "report_file_audit",
    "report_line_quarantine",
    "report_measures",
    "report_refetch_list",
    "report_total_check",
    "report_transform",
    "reporting_delay",
    "reporting_gaps",
    "required_audit",
    "retune_failing_models",
    "rolling_origin_backtest",
    "sarima_fit",
    "sarima_training",
    "sarima_tuning",
    "season_length_choice",
    "seasonal_differences",
    "seasonal_naive_forecast",
    "series_autocorrelation",
    "series_gap_fill",
    "series_splits",
    "staging_insert_absent",
    "staging_insert_dedup",
    "staging_merge_latest",
    "suppressed_counts",
    "symptom_load",
    "top_states_by_rate",
    "trailing_six_months",
    "training_plan",
    "training_set_export",
    "typed_reload",
    "unmatched_keys",
    "warehouse_build",
    "weekly_catch_up",
    "weekly_refresh",
    "weekly_report_etl",
    "weekly_train_and_predict",
    "year_to_date",
]
