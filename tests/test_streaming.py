"""Tests that streams resume, handle late and duplicate rows, and tolerate batch replay."""

import pytest
from tests.support import append_parquet_file, day
from trialmill.operators.cleaning import EtlRules
from trialmill.settings import EtlOptions
from trialmill.sources.study import Study
from trialmill.streaming.deliveries import EventEtlStream
from trialmill.streaming.monitors import OmissionStreakStream

STREAMED_TABLES = {
    "stream_event_etl": "raw_files",
    "stream_run_assembly": "trial_logs",
    "stream_omission_monitor": "task_events",
    "stream_omission_streaks": "task_events",
    "stream_scan_quality": "scan_reports",
    "stream_review_ledger": "scan_reviews",
}


def test_late_rows_create_split_and_retract_alerts(spark, tmp_path):
    job = OmissionStreakStream(spark, tmp_path / "output", block_rows=4)

    def ingest_events(key_press, *row_indices):
        event = {
            "run_id": "a",
            "worker_id": "s1",
            "task": "ANT",
            "key_press": key_press,
        }
        append_parquet_file(
            tmp_path,
            "task_events",
            [event | {"row_idx": row_idx} for row_idx in row_indices],
        )
        alerts_df = job.catch_up(Study(spark, tmp_path).stream("task_events"))
        return sorted(alert[1:] for alert in alerts_df.collect())

    assert ingest_events(-1, 2, 3) == []
    assert ingest_events(-1, 3, 6, 13, 15) == [(2, 15, 5)]
    assert ingest_events(71, 5) == [(6, 15, 3)]
    assert ingest_events(None, 9) == []


def test_streaks_span_slice_boundaries_in_large_run(spark, tmp_path, small_tasks):
    event = {"run_id": "a", "worker_id": "s1", "task": "ANT"}
    rows = [
        event | {"row_idx": n, "key_press": -1 if n % 50 else 71} for n in range(200)
    ]
    append_parquet_file(tmp_path, "task_events", rows)
    job = OmissionStreakStream(spark, tmp_path / "output", block_rows=2)
    alerts = job.catch_up(Study(spark, tmp_path).stream("task_events")).collect()
    assert sorted(alert[1:] for alert in alerts) == [
        (n + 1, n + 49, 49) for n in range(0, 200, 50)
    ]


def test_newer_file_replaces_or_removes_run_and_stale_file_is_ignored(
    spark, odd_study, tmp_path
):
    rules = EtlRules.of(odd_study, EtlOptions(tasks=("ANT",)))
    job = EventEtlStream(spark, tmp_path / "output", rules)
    valid_csv = "trial_id,time_elapsed\nfmri_trigger_wait,0\nstim,5\nstim,9"

    def ingest_file(day_offset, content):
        file = {
            "path": "raw/s1_ANT.csv",
            "received_at": day(day_offset),
            "content": content,
        }
        append_parquet_file(tmp_path, "raw_files", [file])
        events_df = job.catch_up(Study(spark, tmp_path).stream("raw_files"))
        return events_df.count(), [
            row.reason for row in job.quarantine.read().collect()
        ]

    assert ingest_file(2, valid_csv) == (2, [])
    assert ingest_file(4, "trial_id\nstim") == (0, ["no_trigger"])
    assert ingest_file(3, valid_csv) == (0, ["no_trigger"])
    assert ingest_file(5, valid_csv + "\nstim,12") == (3, [])
