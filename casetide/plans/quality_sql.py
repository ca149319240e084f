"""DuckDB SQL for the results of ``plans.quality``."""

from casetide.plans.series_sql import SATURDAY_POINTS, parse_iso_date

_COUNT_DDL = (
    "disease string, region_name string, occurrence_count bigint, week_ending string"
)
TABLE_COLUMNS = {
    "occurrences_staging": _COUNT_DDL,
    "occurrences_raw": f"job_id string, parsed_at timestamp, {_COUNT_DDL}",
    "disease_dic": "disease_code bigint, disease_label string",
    "predictions": """model_id string, inference_date timestamp, target_date date,
        predicted_occurrence double, disease string""",
    "census_data": """state_name string, white double, black double, native_american double,
        asian double, income bigint, total_population bigint""",
}
COLUMNS = [
    (table, *column.split())
    for table, ddl in TABLE_COLUMNS.items()
    for column in ddl.split(",")
]


def _build_audit_sql(table: str, column: str, data_type: str) -> str:
    is_invalid = {"string": f"{column} = ''", "double": f"NOT isfinite({column})"}.get(
        data_type, "false"
    )
    if column == "week_ending":
        is_invalid = f"{parse_iso_date(column)} IS NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count({column}) FILTER (WHERE {is_invalid}) AS n_invalid
    FROM {table}"""


def _build_profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = "NULL::DOUBLE"
    text_expr = f"{column}::VARCHAR"
    if data_type in ("bigint", "double"):
        numeric_expr = f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"
        text_expr = "NULL::VARCHAR"
    elif data_type == "timestamp":
        text_expr = f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count(DISTINCT {column}) AS n_distinct, min({numeric_expr}) AS min_number,
        max({numeric_expr}) AS max_number, min({text_expr}) AS min_text, max({text_expr}) AS max_text
    FROM {table}"""


REQUIRED_AUDIT = f"""
SELECT *, n_null = 0 AND n_invalid = 0 AS passed
FROM ({" UNION ALL ".join(_build_audit_sql(*column) for column in COLUMNS)})
"""

COLUMN_PROFILE = " UNION ALL ".join(_build_profile_sql(*column) for column in COLUMNS)

DUPLICATE_KEYS = """
SELECT disease, region_name, week_ending, count(*) AS n_rows,
    count(DISTINCT occurrence_count) AS n_counts, min(occurrence_count) AS min_count,
    max(occurrence_count) AS max_count,
    (sum(occurrence_count) - max(occurrence_count))::BIGINT AS excess_count
FROM occurrences_staging GROUP BY ALL HAVING count(*) > 1
"""

UNMATCHED_KEYS = """
SELECT gap, key_value, count(*) AS n_rows, sum(occurrence_count)::BIGINT AS total_count
FROM (
    SELECT 'no_label' AS gap, disease AS key_value, occurrence_count FROM occurrences_staging
    WHERE disease NOT IN (SELECT disease_code::VARCHAR FROM disease_dic)
    UNION ALL
    SELECT 'no_symptoms', disease, occurrence_count FROM occurrences_staging
    WHERE disease NOT IN (SELECT disease_code::VARCHAR FROM disease_sheets)
    UNION ALL
    SELECT 'no_census', region_name, occurrence_count FROM occurrences_staging
    WHERE region_name NOT IN (SELECT state_name FROM census_data)
) GROUP BY ALL
"""

DIMENSION_DUPLICATES = """
WITH versions AS (
    SELECT 'disease_dic' AS table_name, disease_code::VARCHAR AS key_value, count(*) AS copies
    FROM disease_dic GROUP BY disease_code, disease_label
    UNION ALL
    SELECT 'disease_sheets', disease_code::VARCHAR, count(*)
    FROM disease_sheets GROUP BY disease_code, disease_label, sections
    UNION ALL
    SELECT 'census_data', state_name, count(*) FROM census_data
    GROUP BY state_name, white, black, native_american, asian, income, total_population
)
SELECT *, if(table_name = 'census_data',
    (SELECT count(*) FROM occurrences_staging WHERE region_name = key_value),
    (SELECT count(*) FROM occurrences_staging WHERE disease = key_value)) AS n_fact_rows
FROM (
    SELECT table_name, key_value, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions
    FROM versions GROUP BY ALL HAVING n_rows > 1
)
"""

REPORTING_GAPS = f"""
WITH points AS (
    SELECT *, max(saturday) OVER (PARTITION BY disease) AS last_week FROM {SATURDAY_POINTS}
),
expected AS (
    SELECT disease, region_name, last_week,
        unnest(generate_series(min(saturday), last_week, INTERVAL 7 DAY))::DATE AS saturday
    FROM points GROUP BY disease, region_name, last_week
),
missing AS (
    SELECT *, saturday
        - 7 * (row_number() OVER (PARTITION BY disease, region_name ORDER BY saturday))::INT AS run
    FROM expected ANTI JOIN points USING (disease, region_name, saturday)
)
SELECT disease, region_name, min(saturday) AS gap_start, max(saturday) AS gap_end,
    count(*) AS n_weeks, max(saturday) = last_week AS is_open
FROM missing GROUP BY disease, region_name, last_week, run
"""
