"""Tests for lineage, change logs, scanner drift and erasure on synthetic studies with hand-computed results."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_study import lines, make_run_events, write_study
from tests.support import day, collect_rows, read_table_rows
from trialmill.cli import main
from trialmill.operators.owners import Subjects, with_owner
from trialmill.plans.erasure import ErasureVerificationError, StudyStore
from trialmill.scale import lookups
from trialmill.sinks.outputs import Output
from trialmill.sources.study import Study


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Provide a function that runs a CLI job on a study with the given tables and returns the output version."""

    def run_job(command, **tables):
        job_name, *options = command.split()
        study_dir = write_study(tmp_path / "study", data_dir / "sf0.001", **tables)
        main([job_name, str(study_dir), str(tmp_path / "out"), *options])
        return Output(spark, tmp_path / "out").current()

    return run_job


def test_lineage_assigns_one_outcome_per_log_row(run):
    def make_log(name, *screens):
        defaults = {
            "condition": "congruent",
            "key_press": 71,
            "correct": "1",
            "block_duration": 1,
        }
        rows = [defaults | row for row in lines("trial_id time_elapsed", *screens)]
        return [
            row | {"run_id": f"raw/{name}.csv"}
            for row in make_run_events(name[:2], "", rows)
        ]

    trigger = ("fmri_trigger_wait", 100)
    logs = [
        *make_log(
            "s1_stroop",
            ("stim", 100),
            trigger,
            ("fixation", 150),
            ("stim", None),
            ("stim", 200),
            ("stim", 300),
        )
        * 2,
        *make_log("s1_motorSelectiveStop", trigger, ("stim", 200)),
        *make_log("s1_twoByTwo", trigger, ("test_start_block", 200)),
        *make_log("s2_CCTHot", trigger, ("stim", 200), ("ITI", 300)),
        *make_log("s2_DPX", ("stim", 200)),
    ]
    version = run("lineage --cascade-tasks 11", trial_logs=logs)
    outcomes_df = version.table("row_fates").orderBy("run_id", "row_idx")
    assert [
        (row.fate, row.event_idxs, row.n_retained)
        for row in outcomes_df.collect()
        if row.fate != "not_a_trial"
    ] == [
        ("no_stop_or_ignore", [], 0),
        ("before_scan", [], 0),
        ("untimed", [], 0),
        ("retained", [0], 1),
        ("retained", [1], 1),
        ("block_marker", [], 0),
        ("excluded", [0], 0),
        ("excluded", [1, 2], 0),
        ("no_trigger", [], 0),
    ]
    counts = {
        row[:2]: tuple(map(int, row[2:4]))
        for row in version.report("fate_counts").collect()
    }
    assert (counts["CCTHot", "excluded"], counts["stroop", "not_a_trial"]) == (
        (2, 3),
        (2, 0),
    )
    assert sum(n_rows for n_rows, _ in counts.values()) == 14


def test_change_log_reports_changed_events_and_cells(run):
    existing_path, new_path, malformed_path = (
        f"sub-s1/ses-1/func/{name}_events.tsv" for name in ("ANT_DPX", "stroop", "WATT")
    )
    stored_rows = lines(
        "onset trial_id key_press",
        (1, "n/a", 71),
        (2, "", 71),
        (3, "a", 71),
        (4, "a", 71),
    )
    events = [
        row | {"run_id": path}
        for path in (existing_path, malformed_path)
        for row in make_run_events("s1", "ANT", stored_rows)
    ]
    header = "KEY_PRESS\tonset\ttrial_id\tworker_id\r\n"
    updated_body = "71.0\t1.0000005\t\ts1\n-1\t2.00001\tn/a\ts1\n71\t3\ta\tn/a\n71\t4\tA\ts1\n71\t5\ta\ts1"
    files = lines(
        "path content",
        (existing_path, header + updated_body),
        (new_path, header + "1\t7\ta\ts1"),
        (malformed_path, "a\nb\tc"),
    )
    version = run("change-log", task_events=events * 2, event_files=files * 2)
    assert sorted(version.table("changed_events").collect()) == [
        (existing_path, 1, "changed", ["key_press", "onset"], 2, 2.00001),
        (existing_path, 2, "removed", [], 3, None),
        (existing_path, 3, "changed", ["trial_id"], 4, 4),
        (existing_path, 4, "added", [], None, 5),
        (new_path, 0, "new_run", [], None, 7),
    ]
    assert sorted(row[1:] for row in version.table("changed_cells").collect()) == [
        (1, "key_press", "71", "-1"),
        (1, "onset", "2.0", "2.00001"),
        (3, "trial_id", "a", "A"),
    ]
    assert sorted(version.table("changes_by_run").collect()) == [
        (existing_path, False, 1, 1, 2, 1),
        (new_path, True, 1, 0, 0, 0),
    ]
    assert version.table("unreadable_files").select("path", "reason").collect() == [
        (malformed_path, "ragged")
    ]


def test_scanner_drift_uses_preceding_days_as_baseline(run):
    def make_report(name, day_offset, cnr):
        return {
            "path": f"{name}_T1w.json",
            "received_at": day(day_offset),
            "content": json.dumps({"cnr": cnr}),
        }

    reports = [
        make_report("a", 0, 1),
        make_report("b", 0.999, 2),
        make_report("c", 0.5, 99),
        make_report("c", 50, 4),
    ]
    reports += [
        make_report("d", 2, 5),
        make_report("e", 2, 4.9),
        make_report("f", 3, 4.95),
        make_report("g", 9, 0),
    ]
    version = run(
        "scanner-drift --baseline-days 2 --drift-limit 2",
        scan_reports=[*reports * 2, {"path": "x"}],
    )
    daily_stats = {
        row.scan_day: row[3:] for row in version.table("daily_figures").collect()
    }
    assert daily_stats == {
        date(2024, 1, 1): (3, 2, 0, None, None, None, None),
        date(2024, 1, 3): (2, 4.95, 3, 2, 1.4826, 1, False),
        date(2024, 1, 4): (1, 4.95, 2, 4.95, pytest.approx(0.07413), 0, False),
        date(2024, 1, 10): (1, 0, 0, None, None, None, None),
    }
    assert version.table("outlying_scans").select(
        "path", "metric", "value"
    ).collect() == [("d_T1w.json", "cnr", 5)]
    assert version.table("unreadable_reports").count() == 1


MODEL_LIST = '\N{BYTE ORDER MARK}\nnote,worker_id\r\n{}"a\ns1",s10\r\n{}\n"",\n{}'
ERASURE_TABLES = {
    "task_events": lines(
        "run_id row_idx worker_id",
        *(
            ("x/sub-s1_a.tsv", 0, None),
            ("x/sub-s10_a.tsv", 0, "s1"),
            *[("s1/sub-s10_a.tsv", 1, "s10")] * 2,
        ),
    ),
    "raw_files": lines(
        "path received_at",
        ("a/s1_ANT.csv", day(0)),
        ("a/s1_ANT.csv", day(1)),
        ("a/S1", day(0)),
    ),
    "scan_reviews": [{"subject": 1}, {"subject": None}],
    "model_files": lines(
        "path content",
        ("a", MODEL_LIST.format('"x\ny",s1\r\n', ',"s1"\n', "z,s1")),
        ("b", 'worker_id\ns1\n"'),
    ),
}


def test_erasure_removes_subject_rows_from_all_versions(spark, run, tmp_path):
    version = run("erase --subjects s1 s77", **ERASURE_TABLES)
    assert sorted(version.table("erasure_report").collect()) == [
        ("model_files", "n/a", 1, 1),
        ("model_files", "s1", 3, 0),
        ("model_files", "s10", 1, 1),
        ("raw_files", "S1", 1, 1),
        ("raw_files", "s1", 2, 0),
        ("scan_reviews", "n/a", 1, 1),
        ("scan_reviews", "s1", 1, 0),
        ("task_events", "s1", 1, 0),
        ("task_events", "s10", 3, 2),
    ]
    content_by_path = dict(
        Study(spark, version.folder.uri)["model_files"]
        .select("path", "content")
        .collect()
    )
    assert content_by_path == {
        "a": MODEL_LIST.format("", "", ""),
        "b": 'worker_id\ns1\n"',
    }
    assert version.table("unreadable_model_files").select(
        "path", "reason"
    ).collect() == [("b", "open_quote")]
    stored_paths = [
        path
        for file in Path(tmp_path, "out").rglob("raw_files.parquet/*.parquet")
        for path in pq.read_table(file)["path"]
    ]
    assert list(map(str, stored_paths)) == ["a/S1"]
    assert len(read_table_rows(tmp_path / "study", "raw_files")) == 3

    # A rerun leaves the earlier version for the directory's owner to delete and names it in the exit message.
    with pytest.raises(SystemExit, match=version.name):
        main(
            [
                "erase",
                str(tmp_path / "study"),
                str(tmp_path / "out"),
                "--subjects",
                "s1",
            ]
        )
    rerun_version = Output(spark, tmp_path / "out").current()
    assert {
        row.n_before - row.n_after
        for row in rerun_version.table("erasure_report").collect()
    } == {0}
    assert version.has("raw_files.parquet")


def test_incomplete_erasure_is_not_published(spark, data_dir, tmp_path, monkeypatch):
    store = StudyStore(spark, tmp_path / "store")
    store.fill(
        Study(
            spark,
            write_study(tmp_path / "study", data_dir / "sf0.001", **ERASURE_TABLES),
        )
    )
    monkeypatch.setattr(Subjects, "removed_from", lambda self, table_name, df: df)
    with pytest.raises(
        ErasureVerificationError,
        match="model_files, raw_files, scan_reviews, task_events",
    ):
        store.erase(spark.sql("SELECT 's1' AS worker_id"))
    assert store.versions.current().number == 1
    assert store.tables()["task_events"].count() == 4


def test_subject_filter_handles_list_over_broadcast_limit(
    spark, odd_study, small_tasks, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 50)
    subjects = Subjects(spark.range(2, 200).selectExpr("concat('s', id) AS worker_id"))
    remaining_df = subjects.not_theirs(
        with_owner("task_events", odd_study["task_events"])
    )
    assert {row["_owner"] for row in collect_rows(remaining_df.select("_owner"))} == {
        "s1",
        "sＡ",
        "s\U0001f31f",
    }
