"""Text-to-SQL question answering. All model replies, including malicious ones, are synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from casetide.operators.deadlines import deadline
from tests.awkward import BASE_TIMESTAMP

FROM_STAGING_SQL = "FROM occurrences_staging"
QUERIES = [
    f"SELECT sum(occurrence_count) AS n, count(*) {FROM_STAGING_SQL} WHERE disease = {{}}",
    f"SELECT count(*) AS n {FROM_STAGING_SQL} WHERE disease = {{}} AND region_name = 'O\\'ak';",
    f"""SELECT region_name, sum(occurrence_count) AS n {FROM_STAGING_SQL}
        WHERE disease = {{}} AND week_ending LIKE "2024%" GROUP BY 1 ORDER BY N DESC, 1 LIMIT 3""",
    f"""SELECT week_ending {FROM_STAGING_SQL} WHERE disease = {{}}
        ORDER BY occurrence_count DESC, week_ending""",
    "SELECT * FROM `occurrences_staging` WHERE disease={} ORDER BY 4 DESC, 3, 2 ASC LIMIT 20",
    f"""SELECT disease_label, max(o.occurrence_count) AS top {FROM_STAGING_SQL} o JOIN disease_dic d
        ON o.disease = CAST(d.disease_code AS STRING)
        WHERE o.disease = {{}} GROUP BY 1 ORDER BY 1""",
    f"SELECT DISTINCT region_name {FROM_STAGING_SQL} WHERE disease = {{}} ORDER BY 1 DESC",
    f"SELECT week_ending {FROM_STAGING_SQL} WHERE disease = {{}}",
    f"SELECT occurrence_count AS n {FROM_STAGING_SQL} WHERE disease = {{}} ORDER BY ALL LIMIT 1",
    "SELECT count(*) AS n FROM mega_table WHERE disease = {} OR disease = '4'",
    f"WITH t AS (SELECT * {FROM_STAGING_SQL} WHERE disease = {{}}) SELECT min(week_ending) AS day FROM t",
]


def to_json_replies(queries):
    return [json.dumps({"SQL": query}) for query in queries]


def sleep_on_all_cores(spark, milliseconds: int, seconds_allowed: float) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    sleep_expr = f"reflect('java.lang.Thread', 'sleep', {milliseconds}L)"
    sleep_df = spark.range(0, n_cores, numPartitions=n_cores).selectExpr(sleep_expr)
    with deadline(spark.sparkContext, seconds_allowed):
        return len(sleep_df.collect())


def test_deadline_excludes_time_waiting_for_cores(spark):
    sleep_on_all_cores(spark, 1, 60)
    with ThreadPoolExecutor() as pool:
        blocking_job = pool.submit(sleep_on_all_cores, spark, 600_000, 7)
        time.sleep(1)
        assert sleep_on_all_cores(spark, 1, 3) == spark.sparkContext.defaultParallelism
        with pytest.raises(TimeoutError):
            blocking_job.result()
