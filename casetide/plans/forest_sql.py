"""DuckDB reference query for the training features in ``plans.forest``."""

from casetide.plans.marts_sql import POPULATIONS
from casetide.plans.reports_sql import REPORT_MEASURES

FOREST_FEATURES = f"""
SELECT file_path, line_no, region_name, coalesce(current_week, 0) AS label,
    coalesce(total_this_year, 0) AS total_this_year,
    coalesce(total_last_year, 0) AS total_last_year, coalesce(population, 0) AS population,
    dense_rank() OVER (ORDER BY region_name) - 1 AS region_slot,
    count(DISTINCT region_name) OVER () - 1 AS n_indicators
FROM ({REPORT_MEASURES}) LEFT JOIN {POPULATIONS} ON state_name = region_name
"""
