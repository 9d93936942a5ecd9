"""Tests for log, file and scan audits on a synthetic study with hand-computed results."""

import json

import pytest

from tests.odd_study import lines, make_run_events, write_study
from tests.support import run_queries

FOLDER = "sub-s1/ses-1/func/"
EVENT_FILES = {
    f"{FOLDER}ANT_events.tsv.bak": "worker_id\ns1",
    "func/ANT_events.tsv": None,
    f"{FOLDER}rest_events.tsv": "worker_id",
    f"{FOLDER}1_ANT_events.tsv": "\n",
    f"{FOLDER}2_ANT_events.tsv": "worker_id\ns1\t2",
    f"{FOLDER}3_ANT_events.tsv": "onset\n1",
    f"{FOLDER}4_ANT_events.tsv": "Worker_ID\ns1\n\nn/a\ns1",
}


@pytest.fixture(scope="module")
def look(spark, data_dir, tmp_path_factory):
    log_columns = "rt key_press correct_response text"
    logs = make_run_events(
        "s1",
        "a",
        lines(log_columns, (-1, 71, 71, None), (-2, 82, 71, None), (-9, 71, 82, "")),
    )
    logs += make_run_events(
        "s1", "b", lines(log_columns, (None, 71, 71, None), (None, 82, 71, None))
    )
    events = [
        event
        for n in range(12)
        for event in make_run_events(
            f"s{n}",
            "stroop",
            lines(
                "trial_type response_time key_press",
                *(
                    ("congruent", 9 if n > 10 else 0.5, -1 if k < n else 71)
                    for k in range(4)
                ),
            ),
        )
    ]
    fd_mean_by_subject = {0: 0.25, 1: 0.75, 2: 0.5, 77: 0.9}
    study_dir = write_study(
        tmp_path_factory.mktemp("audits"),
        data_dir / "sf0.001",
        trial_logs=logs * 2,
        run_repairs=lines("run_id rebuild_clock key_a", ("s1/a/1", True, 71)),
        event_files=lines("path content", *EVENT_FILES.items()),
        task_events=events,
        manual_flags=lines(
            "worker_id task reason", ("s3", "stroop", "tired"), ("s4", "ANT", "tired")
        ),
        scan_reports=[
            {
                "path": f"sub-s{n}/ses-1/func/task-stroop_bold.json",
                "content": json.dumps({"fd_mean": fd_mean}),
            }
            for n, fd_mean in fd_mean_by_subject.items()
        ],
        scan_reviews=lines(
            "subject session task good_on_final_check",
            *((0, 1, "stroop", "yes"), (1, 1, "stroop", "yes"), (1, 1, "stroop", "no")),
            *((2, 2, "stroop", "no"), (77, 1, "stroop", "No")),
        ),
    )
    query_names = """repair_candidates null_column_profile event_file_audit rt_cell_status
        motion_review_agreement motion_omission_correlation"""
    return run_queries(spark, study_dir, query_names)


def test_detects_clock_faults_and_mostly_swapped_keys(look):
    assert look("repair_candidates", "run_id finding n_rows first_row_idx listed") == [
        ("s1/a/1", "clock_fault", 2, 1, True),
        ("s1/a/1", "swapped_keys", 2, 1, False),
    ]


def test_null_profile_treats_empty_string_as_non_null(look):
    assert look("null_column_profile", "n_rows kept_columns") == [
        (2, ["correct_response", "key_press"]),
        (3, ["correct_response", "key_press", "rt", "text"]),
    ]


def test_event_file_audit_assigns_first_matching_status(look):
    audit_by_path = {
        path: values
        for path, *values in look("event_file_audit", "path status n_records n_owned")
    }
    assert [audit_by_path[path] for path in EVENT_FILES] == [
        ["other_file", 1, 1],
        ["wrong_folder", None, None],
        ["no_task", 0, 0],
        ["empty", None, None],
        ["ragged", None, None],
        ["no_rows", 1, 0],
        ["loaded", 3, 2],
    ]


def test_response_time_status_marks_exclusions_and_outliers(look):
    statuses = dict(look("rt_cell_status", "worker_id status", metric="congruent_rt"))
    assert statuses == {f"s{n}": "none" for n in range(12)} | {
        "s3": "excluded",
        "s11": "outlier",
    }


def test_motion_review_agreement_and_omission_correlation(look):
    assert look("motion_review_agreement", "high_motion verdict n_scans") == [
        (False, "none", 1),
        (False, "yes", 1),
        (True, "no", 1),
        (True, "none", 1),
    ]
    columns = "task n_subjects mean_motion mean_missed correlation"
    assert look("motion_omission_correlation", columns) == [
        ("stroop", 3, 0.5, 0.25, 0.5)
    ]
