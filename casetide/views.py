"""The public tables and non-materialized views that a warehouse exposes to SQL."""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from casetide import schemas
from casetide.operators.diseases import SECTIONS

WEEKLY_SERIES = "weekly_series"
MEGA_TABLE = "mega_table"


@dataclass(frozen=True)
class View:
    """A Spark SQL query that references its source tables as ``{name}`` placeholders."""

    sql: str

    @property
    def sources(self) -> list[str]:
        return [name for _, name, _, _ in Formatter().parse(self.sql) if name]


_WEEKLY_SERIES_SQL = r"""
SELECT disease, try_cast(week_ending AS date) AS week_ending, total_occurrences
FROM (
    SELECT disease, week_ending, sum(occurrence_count) AS total_occurrences
    FROM {occurrences_staging}
    GROUP BY disease, week_ending
)
WHERE week_ending RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'
    AND try_cast(week_ending AS date) IS NOT NULL
"""

# Identical dimension rows are deduplicated. The large text columns are joined last to avoid
# shuffling them with the counts. Join keys are also compared by hash; see join_lookup for why.
_MEGA_TABLE_SQL = """
SELECT counts.*, labels.disease_label, texts.* EXCEPT (disease), states.* EXCEPT (state_name)
FROM {occurrences_staging} counts
JOIN (SELECT DISTINCT * FROM {census_data}) states
    ON xxhash64(region_name) = xxhash64(state_name) AND region_name = state_name
JOIN (SELECT DISTINCT string(disease_code) AS disease, disease_label FROM {disease_dic}) labels
    ON xxhash64(counts.disease) = xxhash64(labels.disease) AND counts.disease = labels.disease
JOIN {symptom} texts
    ON xxhash64(counts.disease) = xxhash64(texts.disease) AND counts.disease = texts.disease
"""

_SECTION_COLUMNS_SQL = ", ".join(
    f"try_element_at(filter(sections, s -> s.section_name = '{name}'), -1).section_text"
    f" AS {name.lower()}"
    for name in SECTIONS
)
_SYMPTOMS_FROM_SHEETS_SQL = f"""
SELECT string(disease_code) AS disease, {_SECTION_COLUMNS_SQL}
FROM (
    SELECT disease_code, max_by(sections, sheet_id) AS sections
    FROM {{disease_sheets}}
    GROUP BY disease_code
)
"""

VIEWS = {WEEKLY_SERIES: View(_WEEKLY_SERIES_SQL), MEGA_TABLE: View(_MEGA_TABLE_SQL)}
# Until one of these tables is first loaded, its name resolves to a view that computes its rows.
FALLBACK_VIEWS = {schemas.SYMPTOMS.name: View(_SYMPTOMS_FROM_SHEETS_SQL)}

PUBLIC_TABLES = (
    schemas.STAGING,
    schemas.DICTIONARY,
    schemas.PREDICTIONS,
    schemas.CENSUS,
    schemas.SYMPTOMS,
    schemas.DASHBOARD,
    schemas.MODEL_RUNS,
    schemas.MODEL_METRICS,
    schemas.MODEL_PARAMETERS,
)
PUBLIC_NAMES = (*(spec.name for spec in PUBLIC_TABLES), *VIEWS)
