"""End-to-end tests for jobs and their output files."""

import json
from pathlib import Path

import pandas as pd
import pytest

from tests.support import append_parquet_file, assert_same_rows, run_reference_sql
from trialmill.cli import main
from trialmill.operators.cleaning import EtlRules
from trialmill.plans import whole_study
from trialmill.plans.stores import CohortStore, EventStore
from trialmill.queries.index import discover_queries
from trialmill.settings import EtlOptions
from trialmill.sinks.outputs import Output
from trialmill.sources.study import Study

# The logs below, both valid and malformed, are synthetic test data.
STROOP_LOG = """\
trial_id,time_elapsed,block_duration,stim_duration,rt,condition,Screen_Hz,subject,view_history,text
fmri_trigger_wait,1000,,,,,60,1,x,
stim,4000,2000,1500,640,congruent,60,1,,"say ""red"", now"
fixation,4500,500,,,,60,1,,
stim,6500,2000,1500,-1,incongruent,60,1,,
"""


def write_files(root: Path, contents: dict[str, str]) -> Path:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(content)
    return root


def run(*args) -> None:
    main([str(arg) for arg in args])


def read_report(version, name: str) -> pd.DataFrame:
    part_files = sorted(Path(version.path(name)).glob("*.csv"))
    return pd.concat(map(pd.read_csv, part_files), ignore_index=True)


def test_event_etl_processes_log_directory(spark, odd_folder, tmp_path):
    logs = {
        "day1/s1_stroop.csv": STROOP_LOG,
        "day1/s1_motorSelectiveStop.csv": STROOP_LOG,
        "day1/s1_rest.csv": "trial_id\nscanner_wait",
        "day1/s2_ANT.csv": "trial_id\nstim",
        "day2/s2_DPX.csv": 'trial_id\n"sti',
    }
    raw_dir = write_files(tmp_path / "raw", logs)
    run("event-etl", odd_folder, tmp_path / "out", "--files", f"raw_files={raw_dir}")

    version = Output(spark, tmp_path / "out").current()
    assert Path(
        version.path("cleaned/day1/s1_stroop_cleaned.csv")
    ).read_text().splitlines() == [
        "block_duration,condition,experiment_exp_id,rt,screen_hz,stim_duration,text,time_elapsed,"
        "trial_id,worker_id",
        '2000.0,congruent,stroop,640.0,60,1500.0,"say ""red"", now",3000.0,stim,s1',
        "2000.0,incongruent,stroop,-1.0,60,1500.0,,5500.0,stim,s1",
    ]
    events = Path(version.path("events/day1/s1_stroop_events.tsv")).read_text()
    assert events.replace("\t", " ").splitlines() == [
        "onset duration condition experiment_exp_id response_time screen_hz trial_type worker_id",
        "1.0 1.5 congruent stroop 0.64 60 congruent s1",
        "3.5 1.5 incongruent stroop n/a 60 incongruent s1",
    ]

    def collect_reasons(table_name):
        return sorted(row.reason for row in version.table(table_name).collect())

    assert collect_reasons("unreadable_files") == ["open_quote"]
    assert collect_reasons("rejected_runs") == ["no_stop_or_ignore_trial", "no_trigger"]
    assert collect_reasons("runs_without_events") == [
        "no_stop_or_ignore_trial",
        "no_trigger",
        "rest",
    ]


def test_behavior_qc_writes_reports_with_custom_thresholds(spark, odd_folder, tmp_path):
    run(
        "behavior-qc",
        odd_folder,
        tmp_path,
        "--without",
        "event_files",
        "--cascade-tasks",
        99,
    )

    version = Output(spark, tmp_path).current()
    expected = pd.DataFrame(run_reference_sql(odd_folder, "rt_matrix")).sort_values(
        "row_order"
    )
    rt_sheet = read_report(version, "rt_sheet")
    assert list(rt_sheet.row_label) == list(expected.row_label)
    assert list(rt_sheet.WATT_PA_with_rt) == pytest.approx(
        list(expected.watt_pa_with_rt), nan_ok=True
    )
    assert {"stroop_Congruent_rt", "stroop_congruent_rt_", "stroop_a.b `c`_rt"} <= set(
        rt_sheet
    )

    final_sheet = read_report(version, "final_accuracy_sheet")
    assert {
        "stroop_omission_rate",
        "stroop_overall_omission_rate",
        "DPX_truncation",
    } <= set(final_sheet)
    for name in ("rt_sheet", "accuracy_sheet"):
        n_rows, n_columns = read_report(version, name).shape
        assert version.table(f"{name}_cells").count() == (n_rows - 2) * (n_columns - 2)
    cascade_reason = "missing_more_than_half_the_tasks"
    expected_ledger = [
        row
        for row in run_reference_sql(odd_folder, "exclusion_ledger")
        if row["reason"] != cascade_reason
    ]
    assert_same_rows(version.table("ledger"), expected_ledger)
    matrix = read_report(version, "exclusion_matrix")
    assert matrix.iloc[:, 3:].to_numpy().sum() == len(expected_ledger)
    assert list(read_report(version, "dataset_report").row_order) == list(range(34))


def test_scan_quality_processes_report_directory_and_reruns_with_new_threshold(
    spark, odd_folder, tmp_path
):
    reports = {
        "sub-s1/ses-1/func/task-ANT_bold.json": json.dumps({"fd_mean": 0.25}),
        "sub-s2/ses-1/func/task-ANT_bold.json": json.dumps({"fd_mean": 0.75}),
        "sub-s2/ses-1/func/task-DPX_bold.json": '{"fd_me',
        "sub-s2/ses-1/anat/T1w.json": json.dumps({"cnr": 3}),
    }
    files_arg = f"scan_reports={write_files(tmp_path / 'reports', reports)}"
    output = Output(spark, tmp_path / "out")
    for threshold, n_excluded in ((0.5, 1), (0.1, 2)):
        run(
            "scan-quality",
            odd_folder,
            tmp_path / "out",
            "--files",
            files_arg,
            "--max-fd-mean",
            threshold,
        )
        assert output.current().table("motion_exclusions").count() == n_excluded

    version = output.current()
    assert (
        read_report(version, "task_means").set_index("task").fd_mean_mean["ANT"] == 0.5
    )
    totals = version.table("histograms").groupBy("label").sum("n_scans")
    assert dict(totals.collect()) == {"ANT": 2, "task": 2, "T1w": 1}
    assert version.table("across_tasks").select("metric", "n_tasks").collect() == [
        ("fd_mean", 1)
    ]
    assert [row.reason for row in version.table("unreadable_reports").collect()] == [
        "broken"
    ]


def test_whole_study_resumes_after_interruption_between_stages(
    spark, odd_folder, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(whole_study, "write_decisions", raise_interrupt)
        run("whole-study", odd_folder, tmp_path, "--run-key", "monday")
    run("whole-study", odd_folder, tmp_path, "--run-key", "monday")

    (etl_version,) = Output(spark, tmp_path / "etl").history()
    verdicts = Output(spark, tmp_path / "qc").current().table("verdicts")
    assert_same_rows(verdicts, run_reference_sql(odd_folder, "study_end_to_end"))
    for entry in Study(spark, odd_folder).catalog:
        if entry.task != "rest":
            columns = etl_version.table(f"events/task={entry.task}").columns
            assert columns[:2] == ["onset", "duration"]
            assert not set(columns) & set(entry.event_drop_columns)


def test_event_store_falls_back_when_late_rows_invalidate_latest_run(
    spark, odd_study, tmp_path
):
    store = EventStore(spark, tmp_path / "store")
    rules = EtlRules.of(odd_study, EtlOptions(tasks=("ANT",)))

    def load_batch(name, rows):
        append_parquet_file(
            tmp_path / name, "trial_logs", [{"worker_id": "s1"} | row for row in rows]
        )
        store.load(Study(spark, tmp_path / name)["trial_logs"], rules)
        return sorted(row.run_id for row in store.summary().collect())

    run_ids = ["1/s1_ANT.csv", "2/s1_ANT.csv", "2/s2_ANT.csv"]
    screens = [
        {"trial_id": "fmri_trigger_wait", "time_elapsed": 0},
        {"time_elapsed": 5},
    ]
    initial_rows = [
        {"run_id": r, "row_idx": n} | row
        for r in run_ids
        for n, row in enumerate(screens)
    ]
    late_rows = [
        {"run_id": r, "row_idx": n, "exp_id": "go_nogo"}
        for r in run_ids[1:]
        for n in (2, 3)
    ]
    assert load_batch("first", initial_rows) == run_ids[1:]
    assert load_batch("late", late_rows) == run_ids[:1]
    assert load_batch("first again", initial_rows) == run_ids[:1]


def test_merging_event_files_is_idempotent(spark, odd_study, odd_folder, tmp_path):
    store = CohortStore(spark, tmp_path)
    store.start(odd_study["task_events"])
    for _ in range(2):
        store.merge(odd_study["event_files"], odd_study.catalog)
    expected = run_reference_sql(odd_folder, "merge_event_files")
    expected = [{k: v for k, v in row.items() if k != "source"} for row in expected]
    assert_same_rows(store.summary().drop("source"), expected)
    assert {row.reason for row in store.quarantine.read().collect()} == {
        "empty",
        "ragged",
    }


def test_cli_lists_and_runs_queries(spark, odd_folder, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    run("query", "scan_review_sheet", odd_folder, tmp_path)
    result = Output(spark, tmp_path).current().table("result")
    assert_same_rows(result, run_reference_sql(odd_folder, "scan_review_sheet"))
    assert (
        Output(spark, tmp_path / "files")
        .current()
        .table("unidentified_reviews")
        .count()
        > 0
    )
