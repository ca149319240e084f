"""Report parser tests using round trips and synthetic files with randomly corrupted bytes."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from casetide import plans, schemas
from casetide.operators.reports import AGGREGATE_REGIONS
from casetide.plans import loads_sql, reports_sql
from tests.awkward import BASE_TIMESTAMP
from tests.support import assert_same_rows, report, run_sql, write_tables

NOISE_BYTES = b"\r\n\x0b\x1c\x85\t\xa0\x1f 0-,;\0\xe9"


def test_counts_round_trip_through_report_format(spark, tables):
    rng, files, expected = random.Random(0), [], []
    for week in range(60):
        day, code = date(2023, 1, 7) + timedelta(weeks=week), rng.choice(["07", "370"])
        counts_by_region = {
            region: rng.randint(-5, 10**12)
            for region in ("Quené", "O'ak, Upper", "Ash")
        }
        lines = [
            f" {region}\xa0\t{count}\t-\t-"
            for region, count in counts_by_region.items()
        ]
        lines += [
            f"{name}\t{sum(counts_by_region.values())}" for name in AGGREGATE_REGIONS
        ] + ["", "Note"]
        rng.shuffle(lines)
        body = report(
            *lines,
            day=f"{day:%B} {day.day}, {day.year}",
            end=rng.choice(["\n", "\r\n"]),
        )
        files.append((f"job/{week}_table{code}.txt", BASE_TIMESTAMP, body))
        expected += [
            ("job", code, region, count, str(day))
            for region, count in counts_by_region.items()
        ]
    assert_same_rows(
        plans.report_transform(spark, tables({schemas.REPORT_FILES: files})), expected
    )


def test_long_files_and_lines_are_not_truncated(spark, tables):
    district_lines = (f"District {n}\t{n}" for n in range(300_000))
    long_lines = [
        f"Ash\t{'1_' * 200_000}1",
        f"Elm{' ' * 400_000}\t7",
        f"Fir\t1{',000' * 100_000}",
    ]
    files = [
        (
            "job/table370.txt",
            BASE_TIMESTAMP,
            report(*district_lines, *long_lines, "Total\t1"),
        )
    ]
    data_dir = tables({schemas.REPORT_FILES: files})
    total_check = plans.report_total_check(spark, data_dir).first()
    assert total_check[1:4] == (300_003, sum(range(300_000)) + 7, 1)
    assert (
        plans.report_measures(spark, data_dir)
        .filter("count_kind = 'unreadable'")
        .count()
        == 2
    )


@pytest.fixture(scope="module")
def corrupted(spark, tmp_path_factory):
    rng, bodies = random.Random(1), {}
    for n in range(2000):
        body = bytearray(
            report("Ash\t12\t3\t1,204\t-", "Pacific\t9", "Elm\tN\t1", "Total\t12")
        )
        for _ in range(rng.randint(1, 5)):
            offset = rng.randrange(len(body) // 5, len(body))
            body[offset : offset + rng.randint(0, 2)] = rng.choices(NOISE_BYTES)
        bodies[f"job{n % 3}/{n}_table{n % 2}.txt"] = bytes(
            body[: rng.randint(0, 2 * len(body))]
        )
    files = [(path, BASE_TIMESTAMP, body) for path, body in bodies.items()]
    return bodies, write_tables(
        tmp_path_factory.mktemp("corrupted"), {schemas.REPORT_FILES: files}
    )


def test_every_data_line_is_either_parsed_or_quarantined(spark, corrupted):
    bodies, data_dir = corrupted
    lines_by_path = {
        path: body.decode("latin-1").splitlines() for path, body in bodies.items()
    }
    audit_rows = plans.report_file_audit(spark, data_dir).collect()
    assert all(row.n_lines == len(lines_by_path[row.file_path]) for row in audit_rows)
    assert all((row.verdict == "too_short") == (row.n_lines < 5) for row in audit_rows)

    quarantined_lines = plans.report_line_quarantine(spark, data_dir).collect()
    assert all(
        row.line_text == lines_by_path[row.file_path][row.line_no]
        for row in quarantined_lines
    )
    processed_lines = (
        quarantined_lines + plans.report_measures(spark, data_dir).collect()
    )
    accepted_files = [row for row in audit_rows if row.verdict == "accepted"]
    assert len(accepted_files) > 500
    assert Counter((row.file_path, row.line_no) for row in processed_lines) == Counter(
        (row.file_path, line_no)
        for row in accepted_files
        for line_no in range(7, row.n_lines)
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (plans.report_file_audit, reports_sql.REPORT_FILE_AUDIT),
        (plans.report_transform, reports_sql.REPORT_TRANSFORM),
        (plans.report_measures, reports_sql.REPORT_MEASURES),
        (plans.report_total_check, reports_sql.REPORT_TOTAL_CHECK),
        (plans.named_report_etl, loads_sql.NAMED_REPORT_ETL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql_on_corrupted_files(spark, corrupted, job, sql):
    _, data_dir = corrupted
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))
