"""Streams reach the same final state regardless of batching, arrival order or restarts."""

import os
import random
from datetime import date, datetime, timedelta

import pytest

from casetide import schemas, streaming
from casetide.schemas import COUNT_KEY
from casetide.sources.tables import Table
from tests import awkward
from tests.support import (
    assert_same_rows,
    report,
    settings,
    run_with_injected_failures,
    write_parquet,
)

SOURCE_TABLES_BY_JOB = {
    streaming.stream_report_ingest: schemas.REPORT_FILES,
    streaming.stream_weekly_totals: schemas.PARSED_BATCHES,
    streaming.stream_forecast_errors: schemas.PREDICTIONS,
    streaming.stream_weekly_events: schemas.EVENTS,
}


def test_landed_reports_are_parsed_once_regardless_of_file_age(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "job 1").mkdir(parents=True)
    for n, path in enumerate(
        landing_dir / "job 1" / name for name in ("table1.txt", "table1 (1).txt")
    ):
        path.write_bytes(report("Ash\t4"))
        os.utime(path, (0, 1_700_000_000 - n * 100_000_000))
        summary = streaming.stream_report_ingest(
            spark, "", output_dir, report_dir=str(landing_dir)
        )
    assert_same_rows(summary, [("job 1", "1", date(2024, 3, 9), 2, 2, 8)])


@pytest.mark.parametrize("lateness", [None, "14 days"])
def test_events_are_deduplicated_across_batches(spark, tmp_path, output_dir, lateness):
    for n in range(3):
        rows = [
            (event_id, datetime(2024, 3, 30), "case") for event_id in range(n + 1)
        ] * 2
        write_parquet(
            tmp_path / "events.parquet" / f"{n}.parquet", schemas.EVENTS, rows
        )
    counts = streaming.stream_weekly_events(
        spark, str(tmp_path), output_dir, 1, lateness
    )
    assert_same_rows(counts, [("case", date(2024, 3, 30), 3)])


def test_events_older_than_watermark_are_dropped(spark, tmp_path, output_dir):
    for n, days in enumerate([[(3, 30)], [(3, 30)], [(1, 2), (3, 20)]]):
        rows = [(n, datetime(2024, *day), "case") for day in days]
        write_parquet(
            tmp_path / "events.parquet" / f"{n}.parquet", schemas.EVENTS, rows
        )
        counts = streaming.stream_weekly_events(
            spark, str(tmp_path), output_dir, None, "14 days"
        )
    assert_same_rows(
        counts, [("case", date(2024, 3, 23), 1), ("case", date(2024, 3, 30), 2)]
    )


def test_watermark_bounds_state_size_across_restarts(spark, tmp_path, output_dir):
    def make_week_events(n: int) -> list[tuple]:
        return [
            (10 * n + i, datetime(2024, 1, 1, i) + timedelta(weeks=n), "a")
            for i in range(10)
        ]

    def write_events_and_run(weeks: range):
        for n in weeks:
            path = tmp_path / "events.parquet" / f"{n}.parquet"
            write_parquet(
                path,
                schemas.EVENTS,
                make_week_events(n) + make_week_events(max(n - 1, 0)),
            )
            os.utime(path, (0, 1_700_000_000 + n))
        return streaming.stream_weekly_events(
            spark, str(tmp_path), output_dir, 1, "10 days"
        )

    def count_state_rows(batch_id: int) -> list[int]:
        reader = spark.read.format("statestore").option("batchId", batch_id)
        checkpoint = f"{output_dir}/_streams/event_windows"
        return [
            reader.option("operatorId", i).load(checkpoint).count() for i in range(2)
        ]

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_events_and_run(range(10))
        counts, _ = run_with_injected_failures(
            lambda: write_events_and_run(range(10, 20))
        )
    assert_same_rows(
        counts, [("a", date(2024, 1, 6) + timedelta(weeks=n), 10) for n in range(20)]
    )
    assert count_state_rows(8) == count_state_rows(19) == [4, 40]


def test_late_events_are_kept_when_lateness_is_unset(spark, tmp_path, output_dir):
    for n, year in enumerate([9998, 2024, 1900]):
        rows = [(n, datetime(year, 3, 30), "case")]
        write_parquet(
            tmp_path / "events.parquet" / f"{n}.parquet", schemas.EVENTS, rows
        )
        counts = streaming.stream_weekly_events(spark, str(tmp_path), output_dir)
    assert sorted(row.week_ending.year for row in counts.collect()) == [
        1900,
        2024,
        9998,
    ]


def test_writes_scanned_per_batch_stay_bounded(
    spark, tmp_path, output_dir, monkeypatch
):
    spec = schemas.PARSED_BATCHES
    weeks = [date(2024, 1, 6) + timedelta(7 * n) for n in range(21)]
    for n in range(20):
        rows = [
            (f"{n:02d}", awkward.BASE_TIMESTAMP, "1", "Ash", n, str(week))
            for week in weeks[n : n + 2]
        ]
        write_parquet(tmp_path / f"{spec.name}.parquet" / f"{n}.parquet", spec, rows)
    original_scan, write_counts = Table.scan, []

    def scan_spy(table, writes, *args):
        write_counts.append(len(writes))
        return original_scan(table, writes, *args)

    monkeypatch.setattr(Table, "scan", scan_spy)
    totals = streaming.stream_weekly_totals(
        spark, str(tmp_path), output_dir, 1, merge_after=4
    )
    assert max(write_counts) <= 6
    expected = zip(weeks, [*range(20), 19])
    assert_same_rows(totals.select("week_ending", "total_occurrences"), expected)
