"""DuckDB SQL for the results of ``plans.registry``."""

from casetide.plans.series_sql import DISEASE_POINTS


def _format_order(column: str) -> str:
    return f"""CASE WHEN len({column}) = 0 THEN '()' WHEN list_count({column}) = len({column})
        THEN '(' || array_to_string({column}, ', ') || ')' END"""


def _r2(predicted: str) -> str:
    squared_errors = f"sum(pow(actual - {predicted}, 2))"
    return f"""CASE WHEN count(*) < 2 THEN NULL
        WHEN min(actual) = max(actual) THEN if({squared_errors} = 0, 1, 0)
        ELSE 1 - {squared_errors} / sum(pow(actual - mean_actual, 2)) END"""


REGISTRY_WRITE = f"""
WITH models AS (SELECT DISTINCT ON (model_id) * FROM training_results)
SELECT model_id, 'model_runs' AS registry_table, 'model_path' AS entry_name, disease,
    NULL::DOUBLE AS metric_value, model_path AS text_value
FROM models
UNION ALL
SELECT model_id, 'model_metrics', unnest(['r2', 'mae', 'mse']), disease,
    unnest([if(isfinite(score), score, NULL) FOR score IN [r2, mae, mse]]), NULL
FROM models
UNION ALL
SELECT model_id, 'model_parameters', unnest(['order', 'seasonal_order']), disease, NULL,
    unnest([{_format_order("arima_order")}, {_format_order("seasonal_order")}])
FROM models
"""

REGISTRY_AUDIT = r"""
WITH stored AS (
    SELECT regexp_extract(object_path, '(?s)^models/model_for_[0-9]+/(.+)\.model$', 1) AS model,
        regexp_extract(object_path, '(?s)^models/model_for_[0-9]+/(.+)_metadata\.json$', 1) AS meta
    FROM model_store
),
ids AS (
    SELECT model_id FROM training_results UNION SELECT model_id FROM predictions
    UNION SELECT model || meta FROM stored WHERE model || meta <> ''
)
SELECT * FROM (
    SELECT model_id, model_id IN (SELECT model FROM stored WHERE model <> '') AS has_model,
        model_id IN (SELECT meta FROM stored WHERE meta <> '') AS has_metadata,
        (SELECT count(*) FROM training_results t WHERE t.model_id = ids.model_id) AS n_results,
        (SELECT count(*) FROM predictions p WHERE p.model_id = ids.model_id) AS n_predictions
    FROM ids
) WHERE NOT has_model OR NOT has_metadata OR n_results = 0 OR n_predictions = 0
"""

MODEL_LEADERBOARD = """
SELECT *, rank() OVER (PARTITION BY disease ORDER BY mse) AS mse_rank,
    model_id = max(model_id) OVER (PARTITION BY disease) AS is_latest,
    lag(mse) OVER by_age AS previous_mse, mse / nullif(lag(mse) OVER by_age, 0) AS mse_ratio
FROM (SELECT DISTINCT model_id, disease, mse FROM training_results)
WHERE disease IS NOT NULL AND isfinite(mse)
WINDOW by_age AS (PARTITION BY disease ORDER BY model_id)
"""

ACTUALS = (
    f"(SELECT disease, week_ending AS target_date, y AS actual FROM {DISEASE_POINTS})"
)

_FINAL_FORECASTS = """(
    SELECT *, predicted_occurrence AS predicted FROM predictions
    WHERE isfinite(predicted_occurrence)
    QUALIFY row_number() OVER (PARTITION BY disease, model_id, target_date
        ORDER BY inference_date DESC, predicted_occurrence DESC) = 1
)"""

FORECAST_ACCURACY = f"""
SELECT disease, model_id, count(*) AS n_weeks, avg(pow(actual - predicted, 2)) AS mse,
    avg(abs(actual - predicted)) AS mae, {_r2("predicted")} AS r2,
    avg(pow(actual - whole, 2)) AS rounded_mse, {_r2("whole")} AS rounded_r2
FROM (
    SELECT *, round_even(predicted, 0) AS whole,
        avg(actual) OVER (PARTITION BY disease, model_id) AS mean_actual
    FROM {_FINAL_FORECASTS} JOIN {ACTUALS} USING (disease, target_date)
) GROUP BY disease, model_id
"""

RETRAIN_CANDIDATES = f"""
SELECT disease, model_id, n_weeks, mse FROM ({FORECAST_ACCURACY})
QUALIFY model_id = max(model_id) OVER (PARTITION BY disease) AND mse > 100
"""

FORECAST_SKILL_BY_HORIZON = f"""
WITH actuals AS {ACTUALS},
forecasts AS (
    SELECT *, min(target_date) OVER (PARTITION BY disease, model_id) AS first_date
    FROM {_FINAL_FORECASTS}
)
SELECT f.disease, (1 + (f.target_date - first_date) // 7)::INT AS horizon, count(*) AS n_forecasts,
    avg(predicted - a.actual) AS bias, avg(abs(predicted - a.actual)) AS mae,
    avg(abs(naive.actual - a.actual)) AS naive_mae
FROM forecasts f
JOIN actuals a ON a.disease = f.disease AND a.target_date = f.target_date
JOIN actuals naive ON naive.disease = f.disease AND naive.target_date = first_date - 7
GROUP BY ALL
"""

FORECAST_INTERVALS = f"""
WITH forecasts AS (
    SELECT *, (1 + (target_date - first_date) // 7)::INT AS horizon, abs(predicted - actual) AS miss
    FROM (
        SELECT *, min(target_date) OVER (PARTITION BY disease, model_id) AS first_date
        FROM {_FINAL_FORECASTS}
    ) LEFT JOIN {ACTUALS} USING (disease, target_date)
)
SELECT disease, model_id, target_date, horizon, predicted_occurrence, actual,
    coalesce(len(misses), 0) AS n_errors, misses[(4 * (n_errors + 1) + 4) // 5] AS margin,
    miss <= margin AS covered
FROM (
    SELECT *, (
        SELECT list(past.miss ORDER BY past.miss) FROM forecasts past
        WHERE past.disease = f.disease AND past.horizon = f.horizon
            AND past.target_date < f.first_date AND past.miss IS NOT NULL
    ) AS misses
    FROM forecasts f
)
"""

FORECAST_RUN_SUMMARY = """
SELECT *, [f.target_date - forecasts[1].target_date FOR f IN forecasts] = range(0, 56, 7)
    AS is_complete
FROM (
    SELECT disease, model_id, inference_date,
        list_sort(list(DISTINCT struct_pack(target_date, predicted_occurrence))) AS forecasts,
        count(*) AS n_rows, count(DISTINCT target_date) AS n_dates
    FROM predictions GROUP BY ALL
)
"""
