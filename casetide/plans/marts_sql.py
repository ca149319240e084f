"""DuckDB SQL for the results of ``plans.marts``."""

from casetide.plans.dimensions_sql import SYMPTOM_LOAD
from casetide.plans.series_sql import DATED_COUNTS, DISEASE_POINTS

POPULATIONS = "(SELECT state_name, max(total_population) AS population FROM census_data GROUP BY 1)"

MEGA_TABLE = f"""
SELECT o.*, disease_label, s.* EXCLUDE (disease), c.* EXCLUDE (state_name)
FROM occurrences_staging o
JOIN (SELECT DISTINCT * FROM disease_dic) d ON d.disease_code::VARCHAR = o.disease
JOIN ({SYMPTOM_LOAD}) s ON s.disease = o.disease
JOIN (SELECT DISTINCT * FROM census_data) c ON c.state_name = o.region_name
"""

TRAILING_SIX_MONTHS = f"""
SELECT disease, region_name, week_ending, occurrence_count FROM {DATED_COUNTS}
WHERE week_ending >= DATE '2024-06-01' ORDER BY disease, week_ending
"""

MONTHLY_CASES_BY_LABEL = f"""
WITH months AS (
    SELECT disease, date_trunc('month', week_ending)::DATE AS month_start,
        sum(occurrence_count)::BIGINT AS cases, count(DISTINCT week_ending) AS n_weeks
    FROM {DATED_COUNTS} GROUP BY ALL
),
labels AS (SELECT disease_code, min(disease_label) AS disease_label FROM disease_dic GROUP BY 1)
SELECT m.disease, m.month_start, disease_label, m.cases, m.n_weeks, b.cases AS cases_year_before
FROM months m JOIN labels ON disease_code::VARCHAR = m.disease
LEFT JOIN months b ON b.disease = m.disease AND b.month_start = m.month_start - INTERVAL 12 MONTH
"""

INCIDENCE_RATES = f"""
SELECT *, 1e5 * cases / population AS rate,
    1e5 * sum(cases) OVER w / sum(population) OVER w AS overall_rate
FROM (
    SELECT disease, state_name, year(week_ending)::INT AS report_year,
        sum(occurrence_count)::BIGINT AS cases, population
    FROM {DATED_COUNTS} JOIN {POPULATIONS} ON region_name = state_name
    WHERE population > 0 GROUP BY ALL
) WINDOW w AS (PARTITION BY disease, report_year)
"""

TOP_STATES_BY_RATE = f"""
SELECT disease, week_ending,
    (row_number() OVER (PARTITION BY disease, week_ending ORDER BY rate DESC, state_name))::INT
        AS place,
    state_name, cases, rate
FROM (
    SELECT disease, week_ending, state_name, sum(occurrence_count)::BIGINT AS cases,
        1e5 * cases / max(population) AS rate
    FROM {DATED_COUNTS} JOIN {POPULATIONS} ON region_name = state_name
    WHERE population > 0 GROUP BY disease, week_ending, state_name HAVING cases > 0
) QUALIFY place <= 5
"""

DEMOGRAPHIC_CORRELATION = """
WITH states AS (
    SELECT * FROM census_data QUALIFY row_number() OVER (
        PARTITION BY state_name
        ORDER BY (total_population, income, white, black, native_american, asian) DESC) = 1
),
factors AS (
    SELECT state_name, total_population AS people,
        unnest(['income', 'white', 'black', 'native_american', 'asian']) AS factor,
        unnest([income, white / people, black / people, native_american / people, asian / people])
            AS amount
    FROM states WHERE total_population > 0
),
rates AS (
    SELECT disease, factor, amount, mean_count / people AS rate
    FROM (
        SELECT disease, region_name, avg(occurrence_count) AS mean_count
        FROM occurrences_staging GROUP BY ALL
    ) JOIN factors ON region_name = state_name WHERE amount >= 0 AND isfinite(amount)
)
SELECT disease, factor, count(*) AS n_states,
    if(min(rate) < max(rate) AND min(amount) < max(amount), corr(rate, amount), NULL) AS correlation
FROM rates GROUP BY ALL HAVING n_states >= 3
"""

_ACTUALS = f"""
SELECT disease, week_ending, y::DOUBLE AS incidence, 'actual' AS origin FROM {DISEASE_POINTS}
"""

DASHBOARD_REFRESH = f"""
{_ACTUALS} UNION ALL
SELECT disease, target_date, predicted_occurrence, 'forecast' FROM predictions
WHERE target_date > DATE '2024-11-01'
"""

DASHBOARD_LATEST = f"""
WITH actuals AS ({_ACTUALS}),
newest AS (
    SELECT * FROM predictions WHERE isfinite(predicted_occurrence)
    QUALIFY rank() OVER (PARTITION BY disease ORDER BY model_id DESC) = 1
)
SELECT *, NULL::VARCHAR AS model_id FROM actuals
UNION ALL
SELECT disease, target_date, predicted_occurrence, 'forecast', model_id FROM newest n
WHERE NOT EXISTS (
    SELECT 1 FROM actuals a WHERE a.disease = n.disease AND a.week_ending >= n.target_date)
QUALIFY row_number() OVER (
    PARTITION BY disease, target_date ORDER BY inference_date DESC, predicted_occurrence DESC) = 1
"""
