"""DuckDB SQL equivalents of the jobs in ``plans.reports``."""

from casetide.operators.reports import AGGREGATE_REGIONS
from casetide.plans.series_sql import parse_iso_date


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def _parse_measure(field: str) -> str:
    return f"""CASE WHEN {strip_whitespace(field)} = '-' THEN 0
        WHEN regexp_full_match({strip_whitespace(field)}, '[+-]?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)')
        THEN try_cast(replace({strip_whitespace(field)}, ',', '') AS BIGINT) END"""


# Decode the body as Latin-1: casting a blob to text escapes each non-ASCII byte as \xNN, and the
# JSON escape \u00NN yields that byte's Latin-1 character.
REPORTS = rf"""(
    WITH pieces AS (
        SELECT file_path, regexp_split_to_array(
            json_extract_string('"' || replace(body::VARCHAR, '\x', '\u00') || '"', '$'),
            '\r\n|[\n\r\x0b\x0c\x1c-\x1e\x85]') AS parts
        FROM report_files WHERE ends_with(file_path, '.txt')
    ),
    headers AS (
        SELECT file_path, if(parts[-1] = '', list_slice(parts, 1, len(parts) - 1), parts) AS lines,
            regexp_extract(parts[1],
                'Non-U\.S\. Residents week ending ([\pL\pN_]+ [0-9]{{1,2}}, [0-9]{{4}})', 1
            ) AS printed,
            try_strptime(printed, '%B %d, %Y')::DATE AS day
        FROM pieces
    )
    SELECT file_path, split_part(file_path, '/', 1) AS job_id,
        nullif(regexp_extract(file_path, 'table([0-9]+)', 1), '') AS disease, len(lines) AS n_lines,
        CASE WHEN lower(monthname(day)) = lower(split_part(printed, ' ', 1)) AND year(day) > 0
            THEN day END AS week_ending,
        CASE WHEN disease IS NULL THEN 'no_code' WHEN n_lines < 5 THEN 'too_short'
            WHEN week_ending IS NULL THEN 'no_date' ELSE 'accepted' END AS verdict,
        {strip_whitespace("split_part(lines[5], ';', 1)")} AS disease_name, lines
    FROM headers
)"""

DATA_LINES = rf"""(
    SELECT *, string_split({strip_whitespace("line_text")}, chr(9)) AS fields,
        {strip_whitespace("fields[1]")} AS region_name,
        list_contains({list(AGGREGATE_REGIONS)}, region_name) AS is_aggregate,
        CASE WHEN fields = [''] THEN 'blank' WHEN starts_with(line_text, 'Total') THEN 'total'
            WHEN len(fields) < 2 THEN 'one_field' WHEN is_aggregate THEN 'aggregate' END AS reason,
        coalesce(try_cast(replace(
            regexp_extract(fields[2], '^[ \xa0]*([+-]?[0-9]+(_[0-9]+)*)[ \xa0]*$', 1), '_', ''
        ) AS BIGINT), 0) AS occurrence_count
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line_text, unnest(range(len(lines))) AS line_no
        FROM {REPORTS}
    ) WHERE line_no >= 7
)"""

REPORT_FILE_AUDIT = f"SELECT * EXCLUDE (disease_name, lines) FROM {REPORTS}"

REPORT_TRANSFORM = f"""
SELECT job_id, disease, region_name, occurrence_count, week_ending::VARCHAR AS week_ending
FROM {DATA_LINES} WHERE verdict = 'accepted' AND reason IS NULL
"""

REPORT_LINE_QUARANTINE = f"""
SELECT file_path, line_no, reason, line_text
FROM {DATA_LINES} WHERE verdict = 'accepted' AND reason IS NOT NULL
"""

REPORT_MEASURES = f"""
SELECT file_path, line_no, disease, region_name, week_ending,
    {_parse_measure("fields[2]")} AS current_week, {_parse_measure("fields[3]")} AS previous_52_max,
    {_parse_measure("fields[4]")} AS total_this_year, {_parse_measure("fields[5]")} AS total_last_year,
    CASE WHEN {strip_whitespace("fields[2]")} = '-' THEN 'none'
        WHEN current_week IS NOT NULL THEN if(contains(fields[2], ','), 'grouped', 'number')
        WHEN {strip_whitespace("fields[2]")} IN ('N', 'NN', 'NP', 'U') THEN 'withheld'
        ELSE 'unreadable' END AS count_kind
FROM {DATA_LINES} WHERE verdict = 'accepted' AND reason IS NULL
"""

SUPPRESSED_COUNTS = f"""
SELECT disease, region_name, count(*) AS n_lines,
    count(*) FILTER (WHERE current_week = 0) AS n_true_zero,
    count(*) FILTER (WHERE count_kind = 'withheld') AS n_withheld,
    count(*) FILTER (WHERE count_kind = 'unreadable') AS n_unreadable,
    count(*) FILTER (WHERE count_kind = 'grouped') AS n_grouped,
    coalesce(sum(current_week) FILTER (WHERE count_kind = 'grouped'), 0)::BIGINT AS lost_cases
FROM ({REPORT_MEASURES}) GROUP BY ALL
"""

REPORT_TOTAL_CHECK = f"""
WITH data_lines AS {DATA_LINES},
parsed AS (
    SELECT file_path, count(*) AS n, sum(occurrence_count)::BIGINT AS total
    FROM data_lines WHERE reason IS NULL GROUP BY ALL
),
stated AS (
    SELECT file_path, {_parse_measure("split_part(line_text, chr(9), 2)")} AS stated_total
    FROM data_lines WHERE starts_with(line_text, 'Total' || chr(9))
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
)
SELECT file_path, coalesce(n, 0) AS n_rows, coalesce(total, 0) AS parsed_total, stated_total,
    stated_total - parsed_total AS difference
FROM {REPORTS} LEFT JOIN parsed USING (file_path) LEFT JOIN stated USING (file_path)
WHERE verdict = 'accepted'
"""

DISEASE_NAME_VARIANTS = f"""
SELECT *, EXISTS (
    SELECT 1 FROM disease_dic WHERE disease_code::VARCHAR = disease AND disease_label = disease_name
) AS in_dictionary
FROM (
    SELECT disease, disease_name, count(*) AS n_files, min(week_ending) AS first_week,
        max(week_ending) AS last_week
    FROM {REPORTS} WHERE verdict = 'accepted' GROUP BY ALL
)
"""

REPORT_COVERAGE = rf"""
WITH pairs AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS job_id,
        regexp_extract(file_path, '([0-9]+)\.txt$', 1) AS disease,
        {parse_iso_date("concat_ws('-', job_id[1:4], job_id[5:6], job_id[7:8])")} AS job_date
    FROM report_files
    WHERE regexp_full_match(file_path, '[^/]*/[0-9]{{4}}_week[0-9]{{2}}_table[0-9]+\.txt')
),
weeks AS (
    SELECT job_id, disease, unnest(range(1, 52 + weekofyear(job_date)))::INT AS k
    FROM pairs WHERE job_date IS NOT NULL
)
SELECT *, file_path IN (SELECT file_path FROM report_files) AS landed
FROM (
    SELECT job_id, disease, if(k <= 52, 2023, 2024) AS report_year,
        if(k <= 52, k, k - 52) AS report_week,
        printf('%s/%d_week%02d_table%s.txt', job_id, report_year, report_week, disease) AS file_path
    FROM weeks
)
"""

REPORT_REFETCH_LIST = f"""
SELECT c.disease, report_year, report_week, count(DISTINCT c.job_id) AS n_jobs,
    count(DISTINCT r.file_path) AS n_rejected,
    format('{{0}}/{{1:02d}}/{{0}}-{{1:02d}}-table{{2}}.txt', report_year, report_week, c.disease)
        AS source_path
FROM ({REPORT_COVERAGE}) c LEFT JOIN {REPORTS} r
    ON r.file_path[len(r.job_id) + 1:] = c.file_path[len(c.job_id) + 1:]
GROUP BY c.disease, report_year, report_week HAVING bool_and(verdict IS DISTINCT FROM 'accepted')
"""
