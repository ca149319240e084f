"""DuckDB SQL equivalents of the jobs in ``plans.series``, plus shared SQL fragments."""


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses ``expr`` strictly as a yyyy-MM-dd date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


DATED_COUNTS = f"""(
    SELECT * FROM (
        SELECT * REPLACE ({parse_iso_date("week_ending")} AS week_ending) FROM occurrences_staging
    ) WHERE week_ending IS NOT NULL
)"""

DISEASE_POINTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY disease ORDER BY week_ending) AS t,
        count(*) OVER (PARTITION BY disease) AS n,
        max(week_ending) OVER (PARTITION BY disease) AS last_date
    FROM (
        SELECT disease, week_ending, sum(occurrence_count)::BIGINT AS y
        FROM {DATED_COUNTS} GROUP BY ALL
    )
)"""

REGION_POINTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY disease, region_name ORDER BY week_ending) AS t,
        count(*) OVER (PARTITION BY disease, region_name) AS n,
        max(week_ending) OVER (PARTITION BY disease, region_name) AS last_date
    FROM (
        SELECT disease, region_name, week_ending, sum(occurrence_count)::BIGINT AS y
        FROM {DATED_COUNTS} GROUP BY ALL
    )
)"""

SATURDAY_POINTS = f"""(
    SELECT disease, region_name, week_ending + (6 - dayofweek(week_ending))::INT AS saturday,
        sum(occurrence_count)::BIGINT AS y
    FROM {DATED_COUNTS} GROUP BY ALL
)"""

TRAINING_SET_EXPORT = (
    f"SELECT disease, week_ending, y AS total_occurrences FROM {DISEASE_POINTS}"
)

SERIES_SPLITS = f"""
SELECT disease, week_ending, y AS total_occurrences, t AS point_no,
    (last_date - INTERVAL 3 MONTH)::DATE AS cutoff,
    if(week_ending < cutoff, 'train', 'valid') AS tuning_split,
    if(week_ending <= cutoff, 'train', 'test') AS training_split,
    CASE WHEN week_ending <= DATE '2024-02-29' THEN 'train'
        WHEN week_ending <= DATE '2024-07-31' THEN 'valid' ELSE 'test' END AS fixed_split,
    t = n AS is_last
FROM {DISEASE_POINTS}
"""

SERIES_GAP_FILL = f"""
WITH points AS {SATURDAY_POINTS},
grid AS (
    SELECT disease, region_name,
        unnest(generate_series(min(saturday), max(saturday), INTERVAL 7 DAY))::DATE AS saturday
    FROM points GROUP BY disease, region_name
)
SELECT disease, region_name, saturday AS week_ending,
    row_number() OVER (PARTITION BY disease, region_name ORDER BY saturday) AS week_no,
    coalesce(y, 0) AS occurrence_count, y IS NULL AS is_filled
FROM grid LEFT JOIN points USING (disease, region_name, saturday)
"""

SEASONAL_DIFFERENCES = f"""
SELECT disease, week_ending, s, y AS total_occurrences, y - lag(y) OVER w AS first_diff,
    y - lag(y, s) OVER w AS seasonal_diff,
    y - lag(y) OVER w - lag(y, s) OVER w + lag(y, s + 1) OVER w AS both_diff
FROM (SELECT *, unnest([4, 12, 52]) AS s FROM {DISEASE_POINTS})
WINDOW w AS (PARTITION BY disease, s ORDER BY t)
"""

LAG_FEATURES = f"""
SELECT disease, region_name, week_ending, t AS point_no, y AS occurrence_count,
    lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 4) OVER w AS lag_4,
    lag(y, 12) OVER w AS lag_12, lag(y, 52) OVER w AS lag_52,
    week_ending - lag(week_ending) OVER w AS days_since_previous
FROM {REGION_POINTS}
WINDOW w AS (PARTITION BY disease, region_name ORDER BY t)
"""

YEAR_TO_DATE = f"""
WITH histories AS (
    SELECT *, list({{'day': week_ending, 'y': y}}) OVER (
        PARTITION BY disease, region_name ORDER BY week_ending RANGE INTERVAL 2 YEAR PRECEDING
    ) AS past
    FROM {REGION_POINTS}
)
SELECT disease, region_name, week_ending, y AS occurrence_count,
    list_sum([p.y FOR p IN past IF year(p.day) = year(week_ending)])::BIGINT AS total_this_year,
    coalesce(list_sum([
        p.y FOR p IN past IF year(p.day) = year(week_ending) - 1 AND week_ending - p.day >= 364
    ]), 0)::BIGINT AS total_last_year,
    list_max([p.y FOR p IN past IF week_ending - p.day BETWEEN 1 AND 364]) AS previous_52_max,
    coalesce(y > previous_52_max, false) AS is_new_high
FROM histories
"""

SERIES_AUTOCORRELATION = f"""
WITH centred AS (SELECT *, y - avg(y) OVER (PARTITION BY disease) AS c FROM {DISEASE_POINTS}),
lagged AS (
    SELECT *, unnest(range(1, 53))::INT AS lag_steps
    FROM (SELECT *, sum(c * c) OVER (PARTITION BY disease) AS spread FROM centred)
)
SELECT a.disease, lag_steps, a.n AS n_points,
    sum(a.c * b.c) / nullif(max(spread), 0) AS autocorrelation
FROM lagged a JOIN centred b ON a.disease = b.disease AND b.t = a.t - lag_steps
GROUP BY ALL
"""

SEASONAL_NAIVE_FORECAST = f"""
SELECT disease, region_name, horizon, last_date + 7 * horizon AS target_date,
    y AS predicted_occurrence, week_ending AS source_date, n >= 52 AS is_seasonal
FROM (SELECT *, unnest(range(1, 9))::INT AS horizon FROM {REGION_POINTS})
WHERE t = if(n >= 52, n + horizon - 52, n)
"""

AR1_FORECAST = f"""
WITH changes AS (
    SELECT *, (y - lag(y) OVER w)::HUGEINT AS b, (lag(y) OVER w - lag(y, 2) OVER w)::HUGEINT AS a
    FROM {REGION_POINTS} WINDOW w AS (PARTITION BY disease, region_name ORDER BY t)
),
fitted AS (
    SELECT disease, region_name, last_date, count(*) AS n_pairs, arg_max(y, t) AS last_y,
        arg_max(b, t) AS last_change, avg(a) AS mean_a, avg(b) AS mean_b,
        coalesce((count(*) * sum(a * b) - sum(a) * sum(b))
            / nullif(count(*) * sum(a * a) - sum(a) * sum(a), 0), 0) AS slope
    FROM changes WHERE n >= 4 AND t >= 3 GROUP BY ALL
),
steps AS (
    SELECT *, mean_b - slope * mean_a AS intercept, unnest(range(1, 9))::INT AS horizon FROM fitted
)
SELECT disease, region_name, horizon, last_date + 7 * horizon AS target_date, n_pairs, slope,
    intercept, last_y + list_sum([
        last_change * pow(slope, k) + intercept * (horizon - k + 1) * pow(slope, k - 1)
        FOR k IN range(1, horizon + 1)
    ]) AS predicted_occurrence
FROM steps
"""

SEASON_LENGTH_CHOICE = f"""
WITH points AS (
    SELECT *, count(*) FILTER (WHERE week_ending < last_date - INTERVAL 3 MONTH)
        OVER (PARTITION BY disease, region_name) AS n_train
    FROM {REGION_POINTS}
),
scored AS (
    SELECT v.disease, v.region_name, s, avg(pow(v.y - p.y, 2)) AS mse, avg(abs(v.y - p.y)) AS mae
    FROM (SELECT *, unnest([4, 12, 52]) AS s FROM points WHERE t > n_train) v
    JOIN points p ON p.disease = v.disease AND p.region_name = v.region_name
        AND p.t = v.n_train - s + 1 + (v.t - v.n_train - 1) % s
    WHERE s <= v.n_train GROUP BY ALL
)
SELECT disease, region_name, n_train, n - n_train AS n_valid, s, mse, mae
FROM (SELECT * FROM points WHERE t = 1) LEFT JOIN scored USING (disease, region_name)
QUALIFY row_number() OVER (PARTITION BY disease, region_name ORDER BY mse, s) = 1
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH origins AS (
    SELECT disease, horizon, t, y, lead(y, horizon) OVER w AS actual,
        lag(y, 52 - horizon) OVER w AS seasonal, lag(y, 52) OVER w AS year_ago
    FROM (SELECT *, unnest(range(1, 9))::INT AS horizon FROM {REGION_POINTS})
    WINDOW w AS (PARTITION BY disease, region_name, horizon ORDER BY t)
),
errors AS (
    SELECT disease, horizon, unnest(['last_value', 'seasonal', 'seasonal_change']) AS baseline,
        actual - unnest([y, seasonal, y + seasonal - year_ago]) AS miss
    FROM origins WHERE t >= 53 AND actual IS NOT NULL
)
SELECT disease, baseline, horizon, count(*) AS n_forecasts, avg(abs(miss)) AS mae,
    avg(pow(miss, 2)) AS mse
FROM errors GROUP BY ALL
"""
