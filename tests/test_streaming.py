"""Test that streaming jobs produce correct results regardless of arrival order or restarts."""

import random
from datetime import date, datetime, timedelta

import pytest
from loanflow.streaming import closing_totals
from loanflow.streaming.arrivals import ArrivalMonitor
from loanflow.streaming.category_alerts import CategoryAlerts
from loanflow.streaming.closing_totals import ClosingTotals
from tests.support import (
    JobHarness,
    count_rows_by_value,
    make_snapshot,
    snapshots,
    write_rows,
)


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, CategoryAlerts)

    def ingest_and_get_alerts(*rows):
        return set(
            count_rows_by_value(harness.land(rows).run(), "account", "date", "ctgy_to")
        )

    initial_alerts = ingest_and_get_alerts(
        make_snapshot(1, unit=None), make_snapshot(3, unit=None, stage=2)
    )
    assert initial_alerts == {("1_NA", date(2024, 3, 1), 2)}
    assert ingest_and_get_alerts(make_snapshot(2, stage=2)) == {
        ("1_10", date(2024, 2, 1), 2)
    }
    assert ingest_and_get_alerts(make_snapshot(1, stage=3)) == set()


def test_late_row_merges_two_delivery_sessions_across_dst_change(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, ArrivalMonitor)
    load_times = [
        datetime(2024, 11, 2, 12) + timedelta(hours=hours) for hours in (0, 24, 48)
    ]
    first, middle, last = (
        make_snapshot(10, loaded_at=load_time) for load_time in load_times
    )
    next_session_row = make_snapshot(
        10, loaded_at=load_times[2] + timedelta(hours=24, microseconds=1)
    )
    assert harness.land([first, last, next_session_row]).run().count() == 3
    merged_sessions = count_rows_by_value(
        harness.land([middle]).run(), "first_loaded", "total_rows"
    )
    assert set(merged_sessions) == {
        (load_times[0], 3),
        (next_session_row["loaded_at"], 1),
    }


def test_running_job_processes_new_files(spark, tmp_path):
    job = ClosingTotals(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    streaming_query = job.start(str(input_dir), every="100 milliseconds")
    try:
        for batch_id, (bal, expected_total) in enumerate(
            [(100, 100), (100, 100), (30, 130)]
        ):
            write_rows(
                tmp_path / "next.parquet", "loan_snapshots", [make_snapshot(1, bal)]
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{batch_id}.parquet")
            while not job.totals.has(batch_id):
                streaming_query.processAllAvailable()
            assert count_rows_by_value(job.result(), "gca") == {(expected_total,): 1}
    finally:
        streaming_query.stop()


def test_backlog_is_aggregated_in_batches_sized_by_bucket_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(closing_totals, "BATCH_BYTES_PER_BUCKET", 1)
    harness = JobHarness(spark, tmp_path, ClosingTotals, buckets=2)
    totals_df = (
        harness.land([make_snapshot(1)])
        .land([make_snapshot(1), make_snapshot(1, 30)])
        .run()
    )
    assert count_rows_by_value(totals_df, "snapshots", "gca") == {(2, 130): 1}
    assert harness.job.totals.version() == 1
