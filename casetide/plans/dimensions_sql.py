"""DuckDB reference queries for ``plans.dimensions``."""

from casetide.operators.census import VARIABLES
from casetide.operators.diseases import SECTIONS
from casetide.plans.reports_sql import strip_whitespace


def strict_json_or_null(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is strictly valid JSON, otherwise null.

    The extra check is needed because DuckDB also accepts NaN and trailing commas.
    """
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({expr})
        AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {expr} END"""


DICTIONARY_LOAD = """
SELECT *, false AS is_new FROM disease_dic
UNION ALL
SELECT disease_code, arg_max(disease_label, sheet_id), true
FROM disease_sheets ANTI JOIN disease_dic USING (disease_code)
WHERE disease_label IS NOT NULL GROUP BY disease_code
"""

_SECTION_COLUMNS = ", ".join(
    f"([s.section_text FOR s IN sections IF s.section_name = '{name}'])[-1] AS {name.lower()}"
    for name in SECTIONS
)

SYMPTOM_LOAD = f"""
SELECT disease_code::VARCHAR AS disease, {_SECTION_COLUMNS} FROM disease_sheets
QUALIFY row_number() OVER (PARTITION BY disease_code ORDER BY sheet_id DESC) = 1
"""

_STATES = f"""(
    SELECT {strip_whitespace("fields[4]")} AS state_name,
        arg_max({strip_whitespace("fields[2]")}, line_no) AS state_code, count(*) AS n_lines
    FROM (SELECT *, string_split(line_text, '|') AS fields FROM state_lines)
    WHERE len(fields) >= 4 AND line_no > (SELECT min(line_no) FROM state_lines) GROUP BY ALL
)"""

_CENSUS_VALUE_COLUMNS = ", ".join(
    f"max(figure) FILTER (WHERE name = '{variable}') AS {column}"
    for column, variable in VARIABLES.items()
)

_VALID_RESPONSES = f"""(
    WITH cells AS (
        SELECT fetch_id, state_code, unnest(json_extract_string(doc, '$[0][*]')) AS name,
            unnest(json_extract(doc, '$[1][*]'))::VARCHAR AS cell,
            unnest(range(json_array_length(doc, '$[1]')::BIGINT)) AS place
        FROM (SELECT *, {strict_json_or_null("body")} AS doc FROM census_replies WHERE http_status = 200)
    ),
    figures AS (
        SELECT *, try_cast(regexp_extract(cell, '^"(-?[0-9]{{1,18}})"$', 1) AS BIGINT) AS figure
        FROM cells WHERE place IS NOT NULL AND name IN {tuple(VARIABLES.values())}
        QUALIFY row_number() OVER (PARTITION BY fetch_id, name ORDER BY place DESC) = 1
    )
    SELECT fetch_id, state_code, {_CENSUS_VALUE_COLUMNS} FROM figures WHERE state_code <> ''
    GROUP BY ALL HAVING count(figure) = 6
)"""

CENSUS_LOAD = f"""
SELECT state_name, white::DOUBLE AS white, black::DOUBLE AS black,
    native_american::DOUBLE AS native_american, asian::DOUBLE AS asian, income, total_population
FROM {_STATES} JOIN {_VALID_RESPONSES} USING (state_code)
QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY fetch_id DESC) = 1
"""

CENSUS_FETCH_AUDIT = f"""
SELECT state_name, state_code, n_lines, coalesce(fetched, 0) AS n_replies,
    coalesce(usable, 0) AS n_usable,
    CASE WHEN state_code = '' THEN 'no_code' WHEN n_replies = 0 THEN 'no_reply'
        WHEN n_usable = 0 THEN 'no_usable_reply' ELSE 'loaded' END AS outcome
FROM {_STATES}
LEFT JOIN (
    SELECT state_code, count(*) AS fetched FROM census_replies WHERE state_code <> '' GROUP BY ALL
) USING (state_code)
LEFT JOIN (SELECT state_code, count(*) AS usable FROM {_VALID_RESPONSES} GROUP BY ALL)
    USING (state_code)
"""
