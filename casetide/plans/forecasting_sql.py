"""DuckDB reference queries for the ``plans.forecasting`` jobs that need no iterative fitting."""

from casetide.plans.dimensions_sql import strict_json_or_null
from casetide.plans.series_sql import DISEASE_POINTS, parse_iso_date

_OBJECTS = (
    f"(SELECT object_path, {strict_json_or_null('body')} AS doc FROM model_store)"
)

TRAINING_PLAN = f"""
WITH series AS (
    SELECT disease, min(week_ending) AS first_date, last_date,
        count(*) FILTER (WHERE week_ending <= last_date - INTERVAL 3 MONTH) AS n_train,
        count(*) - n_train AS n_test
    FROM {DISEASE_POINTS} GROUP BY disease, last_date
),
tuned AS (
    SELECT series.*, object_path, [
        try_cast(regexp_extract(json_extract(doc, '$.best_params.' || k), '^[0-9]{{1,3}}$') AS INT)
        FOR k IN ['p', 'd', 'q', 'P', 'D', 'Q', 's']
    ] AS given, if(list_count(given) = 7 AND given[7] >= 2, given, NULL) AS o
    FROM series LEFT JOIN {_OBJECTS}
        ON object_path = 'tuning_results/' || disease || '/' || disease || '_params.json'
)
SELECT disease, first_date, last_date, n_train, n_test,
    CASE WHEN object_path IS NULL THEN 'no_file' WHEN o IS NULL THEN 'bad_params'
        WHEN n_train < 10 + o[1] + o[2] + o[3] + (o[4] + o[5] + o[6]) * o[7] THEN 'too_short'
        ELSE 'ready' END AS outcome,
    o[1] AS p, o[2] AS d, o[3] AS q, o[4] AS seasonal_p, o[5] AS seasonal_d, o[6] AS seasonal_q,
    o[7] AS s
FROM tuned
"""

LATEST_MODELS = rf"""
WITH newest AS (
    SELECT m.disease, count(*) AS n_models, max(m.model_id) AS model_id
    FROM (
        SELECT regexp_extract(object_path, '(?s)^models/model_for_([0-9]+)/(.+)\.model$',
            ['disease', 'model_id']) AS m
        FROM model_store
    ) WHERE m.disease <> '' GROUP BY ALL
)
SELECT newest.*, object_path IS NOT NULL AS has_metadata,
    {parse_iso_date("json_extract_string(doc, '$.last_training_date')")} AS last_training_date
FROM newest LEFT JOIN {_OBJECTS}
    ON object_path = 'models/model_for_' || disease || '/' || model_id || '_metadata.json'
"""

RECENT_HISTORY_FORECAST = f"""
WITH RECURSIVE changes AS (
    SELECT *, (y - lag(y) OVER w)::DOUBLE AS b, (lag(y) OVER w - lag(y, 2) OVER w)::DOUBLE AS a
    FROM {DISEASE_POINTS} WHERE week_ending >= DATE '2024-06-01'
    WINDOW w AS (PARTITION BY disease ORDER BY t)
),
steps AS (
    SELECT disease, 0 AS horizon, count(*) AS n_points, max(week_ending) AS target_date,
        greatest(-1, least(1, coalesce(sum(a * b) / nullif(sum(a * a), 0), 0))) AS phi,
        arg_max(y, t)::DOUBLE AS forecast, arg_max(b, t) AS change
    FROM changes GROUP BY disease HAVING count(*) >= 12
    UNION ALL
    SELECT disease, horizon + 1, n_points, target_date + 7, phi, forecast + phi * change,
        phi * change
    FROM steps WHERE horizon < 4
)
SELECT * EXCLUDE (change), trunc(forecast)::BIGINT AS weekly_incidence FROM steps WHERE horizon > 0
"""
