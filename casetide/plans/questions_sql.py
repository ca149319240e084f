"""DuckDB SQL for the results of ``plans.questions``."""

from casetide.plans.dimensions_sql import strict_json_or_null
from casetide.plans.marts_sql import MEGA_TABLE
from casetide.plans.quality_sql import COLUMNS
from casetide.plans.reports_sql import strip_whitespace

_SCHEMA_ENTRIES = [
    "|".join(column) for column in COLUMNS if column[0] != "occurrences_raw"
]
_SAMPLE_COLUMNS = """week_ending, disease, region_name, occurrence_count, disease_label, income,
    total_population"""

PROMPT_CONTEXT = f"""
WITH wide AS (
    SELECT concat_ws('|', {_SAMPLE_COLUMNS}) AS entry, row_number() OVER (ORDER BY {_SAMPLE_COLUMNS}) AS place,
        count(*) OVER () AS n
    FROM ({MEGA_TABLE})
)
SELECT 'schema' AS kind, unnest(range(1, {len(_SCHEMA_ENTRIES) + 1}))::INT AS entry_no,
    unnest({_SCHEMA_ENTRIES}) AS entry
UNION ALL SELECT 'size', 1, count(*)::VARCHAR FROM wide
UNION ALL SELECT 'head', place::INT, entry FROM wide WHERE place <= 5
UNION ALL SELECT 'tail', (place - greatest(n - 5, 0))::INT, entry FROM wide WHERE place > n - 5
"""


def _extract_last_sql_field(json_expr: str) -> str:
    return f"""(
        SELECT nullif(arg_max_null(
            if(m.type = 'VARCHAR', json_extract_string(m.value, '$'), NULL), m.id), '')
        FROM json_each({json_expr}) m WHERE m.key = 'SQL'
    )"""


SQL_REPLY_CLEANUP = rf"""
WITH texts AS (
    SELECT reply_id, {strip_whitespace("reply_text")} AS bare,
        if(starts_with(bare, '```json'),
            {strip_whitespace("replace(replace(bare, '```json', ''), '```', '')")}, bare) AS unfenced,
        replace(replace(unfenced, '\', ''), chr(10), '') AS cleaned
    FROM sql_replies
),
documents AS (
    SELECT *, {strict_json_or_null("cleaned")} AS damaged, {strict_json_or_null("unfenced")} AS intact
    FROM texts
),
statements AS (
    SELECT *, {_extract_last_sql_field("damaged")} AS sql_text, {_extract_last_sql_field("intact")} AS sql_intact
    FROM documents
)
SELECT reply_id, cleaned,
    CASE WHEN damaged IS NULL THEN 'bad_json' WHEN sql_text IS NULL THEN 'no_sql' ELSE 'ok' END
        AS outcome,
    sql_text, sql_intact
FROM statements
"""
