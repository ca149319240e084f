"""Jobs are idempotent: a rerun or a restart after failure gives the same tables as one clean run."""

from datetime import date
from functools import partial

import pytest

from casetide import plans, schemas
from casetide.plans.loads_sql import WEEKLY_REPORT_ETL
from casetide.plans.series_sql import TRAINING_SET_EXPORT
from casetide.sources.warehouse import Warehouse
from tests.awkward import BASE_TIMESTAMP
from tests.support import assert_same_rows, report, make_staging_rows

OUTPUT_TABLES_BY_JOB = {
    plans.report_transform: [schemas.PARSED_REPORTS, schemas.REJECTED_FILES],
    plans.report_line_quarantine: [schemas.REJECTED_LINES],
    plans.staging_insert_absent: [schemas.STAGING, schemas.REJECTED_ROWS],
    plans.staging_insert_dedup: [schemas.STAGING],
    plans.staging_merge_latest: [schemas.STAGING],
    plans.typed_reload: [schemas.TYPED_COUNTS, schemas.UNTYPED_ROWS],
    plans.weekly_report_etl: [
        schemas.STAGING,
        schemas.RAW_COUNTS,
        schemas.PARSED_REPORTS,
    ],
    plans.named_report_etl: [schemas.NAMED_STAGING, schemas.NAMED_RAW_COUNTS],
    plans.dictionary_load: [schemas.DICTIONARY],
    plans.symptom_load: [schemas.SYMPTOMS],
    plans.census_load: [schemas.CENSUS],
    plans.dashboard_refresh: [schemas.DASHBOARD],
    plans.registry_write: [schemas.MODEL_METRICS, schemas.MODEL_PARAMETERS],
}


def test_weekly_refresh_adds_new_keys_to_totals_without_updating_existing_keys(
    spark, tables
):
    late_report = report("Ash\t90", "Elm\t5", "Total\t95", day="November 23, 2024")
    new_report = report("Ash\t7", "Elm\t-", "Fir\t1", day="November 30, 2024")
    data_dir = tables(
        {
            schemas.STAGING: make_staging_rows("1", [2, 3]),
            schemas.REPORT_FILES: [
                (f"job/{name}_table1.txt", BASE_TIMESTAMP, body)
                for name, body in zip("ab", (late_report, new_report))
            ],
        }
    )
    totals = plans.weekly_refresh(spark, data_dir)[["week_ending", "total_occurrences"]]
    assert_same_rows(
        totals, [(date(2024, 11, day), n) for day, n in ((16, 2), (23, 8), (30, 8))]
    )


def test_failed_run_resumes_only_with_same_arguments(spark, output_dir):
    warehouse = Warehouse(spark, "", output_dir)
    loaded_job_ids = []
    for job_id in ("first", "first", "second"):
        with pytest.raises(InterruptedError), warehouse.run("chain", job_id) as run:
            run.stage("load", partial(loaded_job_ids.append, job_id))
            raise InterruptedError
    assert loaded_job_ids == ["first", "second"]
