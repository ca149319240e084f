"""DuckDB SQL for the results of ``plans.loads``."""

from casetide.plans.reports_sql import DATA_LINES, REPORT_TRANSFORM
from casetide.plans.series_sql import parse_iso_date

KEY = "disease, region_name, week_ending"

FLAGGED_ROWS = f"""(
    SELECT *, disease IS NULL OR region_name IS NULL OR occurrence_count IS NULL
            OR week_ending IS NULL AS has_null,
        {parse_iso_date("week_ending")} AS day, NOT has_null AND day IS NOT NULL AS is_valid
    FROM occurrences_raw
)"""
VALID_ROWS = f"(SELECT * FROM {FLAGGED_ROWS} WHERE is_valid)"
UNSTAGED_ROWS = (
    f"(SELECT * FROM {VALID_ROWS} ANTI JOIN occurrences_staging USING ({KEY}))"
)

RAW_LOAD = f"""
SELECT job_id, count(*) AS n_rows, count(*) FILTER (WHERE is_valid) AS n_loaded,
    count(*) FILTER (WHERE has_null) AS n_null,
    count(*) FILTER (WHERE NOT is_valid AND NOT has_null) AS n_bad_date,
    coalesce(sum(occurrence_count) FILTER (WHERE is_valid), 0)::BIGINT AS total_count,
    min(day) FILTER (WHERE is_valid) AS first_week, max(day) FILTER (WHERE is_valid) AS last_week
FROM {FLAGGED_ROWS} GROUP BY job_id
"""

STAGING_INSERT_ABSENT = f"""
SELECT * FROM occurrences_staging
UNION ALL SELECT disease, region_name, occurrence_count, week_ending FROM {UNSTAGED_ROWS}
"""

STAGING_INSERT_DEDUP = f"""
SELECT disease, region_name, occurrence_count, week_ending, job_id,
    count(*) OVER (PARTITION BY {KEY}) - 1 AS n_dropped
FROM {UNSTAGED_ROWS}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY job_id, occurrence_count DESC) = 1
"""

LATEST_ROWS = f"""(
    SELECT * FROM {VALID_ROWS}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY job_id DESC, occurrence_count DESC) = 1
)"""
_STAGED = f"(SELECT {KEY}, max(occurrence_count) AS staged FROM occurrences_staging GROUP BY ALL)"

STAGING_MERGE_LATEST = f"""
SELECT disease, region_name, coalesce(r.occurrence_count, staged) AS occurrence_count, week_ending,
    staged AS old_count, job_id,
    CASE WHEN staged IS NULL THEN 'inserted' WHEN staged <> r.occurrence_count THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM {_STAGED} s FULL JOIN {LATEST_ROWS} r USING ({KEY})
"""

TYPED_RELOAD = f"""
SELECT job_id, disease, region_name, day AS week_ending,
    coalesce(occurrence_count, 0)::DOUBLE AS weekly_incidence,
    occurrence_count IS NULL AS was_filled
FROM {FLAGGED_ROWS} WHERE disease IS NOT NULL AND region_name IS NOT NULL AND day IS NOT NULL
"""

COUNT_REVISIONS = f"""
WITH history AS (
    SELECT *, coalesce(lag(new_count) OVER (PARTITION BY {KEY} ORDER BY job_id), staged) AS earlier
    FROM (SELECT {KEY}, job_id, max(occurrence_count) AS new_count FROM {VALID_ROWS} GROUP BY ALL)
    LEFT JOIN {_STAGED} USING ({KEY})
)
SELECT {KEY}, job_id, row_number() OVER (PARTITION BY {KEY} ORDER BY job_id) AS revision_no,
    earlier AS old_count, new_count
FROM history WHERE earlier <> new_count
"""

REPORTING_DELAY = f"""
SELECT region_name, count(*) AS n_keys, avg(delay) AS mean_days,
    median(delay::DOUBLE) AS median_days, max(delay) AS max_days
FROM (SELECT {KEY}, min(parsed_at::DATE - day) AS delay FROM {UNSTAGED_ROWS} GROUP BY ALL)
GROUP BY region_name
"""

WEEKLY_REPORT_ETL = f"""
SELECT * FROM occurrences_staging
UNION ALL
SELECT disease, region_name, occurrence_count, week_ending
FROM ({REPORT_TRANSFORM}) ANTI JOIN occurrences_staging USING ({KEY})
QUALIFY rank() OVER (PARTITION BY {KEY} ORDER BY job_id) = 1
"""

NAMED_REPORT_ETL = f"""
SELECT disease_name, region_name, occurrence_count AS weekly_incidence, week_ending
FROM {DATA_LINES} WHERE week_ending IS NOT NULL AND len(fields) >= 2 AND NOT is_aggregate
QUALIFY rank() OVER (PARTITION BY disease_name, region_name, week_ending ORDER BY job_id) = 1
"""

JOB_DATE = parse_iso_date("(job_id[1:4] || '-' || job_id[5:6] || '-' || job_id[7:8])")

COUNT_NOWCAST = f"""
WITH delivered AS (
    SELECT *, (job_date - day) // 7 AS age,
        floor((min(job_date) OVER (PARTITION BY disease) - day) / 7) AS first_age,
        ((max(job_date) OVER (PARTITION BY disease) - day) // 7)::INT AS age_weeks
    FROM (SELECT *, {JOB_DATE} AS job_date FROM {VALID_ROWS}) WHERE job_date >= day
),
totals AS (
    SELECT disease, day, first_age, age_weeks, a, coalesce(sum(latest), 0)::BIGINT AS total
    FROM (
        SELECT disease, day, first_age, age_weeks, a, region_name,
            arg_max(occurrence_count, (job_id, occurrence_count)) FILTER (WHERE age <= a) AS latest
        FROM (SELECT *, unnest(range(7)) AS a FROM delivered) GROUP BY ALL
    ) GROUP BY ALL
),
factors AS (
    SELECT disease, a, if(sum(total) > 0 AND sum(next) > 0, sum(next) / sum(total), 1) AS factor
    FROM (SELECT *, lead(total) OVER (PARTITION BY disease, day ORDER BY a) AS next FROM totals)
    WHERE a < 6 AND first_age <= a AND age_weeks > a GROUP BY ALL
)
SELECT *, reported * growth AS nowcast FROM (
    SELECT disease, day AS week_ending, age_weeks, total AS reported, coalesce((
        SELECT product(factor) FROM factors f WHERE f.disease = t.disease AND f.a >= t.a
    ), 1) AS growth
    FROM totals t WHERE a = age_weeks AND a < 6
)
"""
