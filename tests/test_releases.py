"""Tests for the release directory tree, session inventory, design matrices and persisted ledger."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.odd_study import lines, make_run_events, write_study
from tests.support import (
    assert_same_rows,
    day,
    collect_rows,
    settings,
    run_reference_sql,
    table,
)
from trialmill.cli import main
from trialmill.operators import design
from trialmill.plans.design import write_design_matrices
from trialmill.plans.ledger_store import LedgerStore
from trialmill.queries import exclusions, releases, scans
from trialmill.scale.groups import MAX_GROUP_ROWS
from trialmill.settings import QcRules
from trialmill.sinks.outputs import Output
from trialmill.sources.study import Study

# Synthetic stop-signal log.
STOP_LOG = """\
trial_id,time_elapsed,block_duration,stim_duration,key_press,SS_DELAY,SS_trial_type,Screen_Hz,Subject,action
fmri_trigger_wait,1000,,,,,,60,1,
stim,4000,2000,850,-1,250,stop,60,1,"say ""stop""\tor
go"
stim,6000,2000,850,71,,go,NA,1,
"""


def test_release_output_is_valid_input_for_quality_control(spark, data_dir, tmp_path):
    run_ids = [
        f"{folder}/{subject}_stopSignal.csv"
        for subject in ("s1", "pilot")
        for folder in "bac"
    ]
    session_entries = [(run_id, day(0), 2) for run_id in run_ids[:4]] + [
        (run_ids[2], day(1), None)
    ]
    study = write_study(
        tmp_path / "study",
        data_dir / "sf0.001",
        raw_files=[{"path": run_id, "content": STOP_LOG} for run_id in run_ids[:4]],
        run_sessions=lines("run_id entered_at session", *session_entries),
    )
    main(["release", str(study), str(tmp_path / "release")])

    version = Output(spark, tmp_path / "release").current()
    events_path = (
        "sub-s1/ses-2/func/sub-s1_ses-2_task-stopSignal_run-{}_events.tsv".format
    )
    manifest = dict(version.table("events_manifest").select("path", "run_id").collect())
    assert manifest == {events_path(1): run_ids[1], events_path(2): run_ids[0]}
    withheld_runs = dict(
        version.table("held_back_runs").select("run_id", "reason").collect()
    )
    assert withheld_runs == {run_ids[2]: "no_session", run_ids[3]: "odd_subject"}
    assert Path(version.path("events"), events_path(1)).read_text().replace(
        "\t", "|"
    ).splitlines() == [
        "onset|duration|SS_delay|Screen_Hz|action|experiment_exp_id|key_press|stopped|trial_type|worker_id",
        '1.0|0.85|0.25|60|say "stop" or go|stop_signal|-1|true|stop_success|s1',
        "3.0|0.85|n/a|n/a|n/a|stop_signal|71|false|go|s1",
    ]
    dictionary = {row[1]: row[2:] for row in version.table("data_dictionary").collect()}
    assert (dictionary["SS_delay"], dictionary["onset"], len(dictionary)) == (
        (2, 2, 4),
        (2, 4, 4),
        10,
    )

    Path(version.path("events"), "stray_events.tsv").touch()
    main(
        [
            "behavior-qc",
            str(study),
            str(tmp_path / "qc"),
            "--files",
            f"event_files={version.path('events')}",
        ]
    )
    qc_version = Output(spark, tmp_path / "qc").current()
    assert qc_version.table("verdicts").where("n_events > 0").first()[:3] == (
        "s1",
        "stopSignal",
        4,
    )
    assert qc_version.table("passed_over_files").collect() == [
        ("stray_events.tsv", "wrong_folder")
    ]


def test_inventory_reports_missing_data_per_session(spark, data_dir, tmp_path):
    def make_path(session, suffix):
        return f"sub-s1/ses-{session}/func/sub-s1_task-WATT3_{suffix}"

    study = write_study(
        tmp_path / "study",
        data_dir / "sf0.001",
        raw_files=[
            {"path": path}
            for path in ("a/s1_WATT3.csv", "b/s1_WATT3.csv", "a/s1_WATT.csv")
        ],
        run_sessions=lines("run_id entered_at session", ("a/s1_WATT3.csv", day(0), 1)),
        task_events=[
            {"run_id": make_path(session, "events.tsv")} for session in ("2", "2", "01")
        ],
        scan_reports=[{"path": make_path(session, "bold.json")} for session in "123"],
    )
    assert sorted(
        row[1:]
        for row in releases.session_inventory(spark, study, tmp_path / "out").collect()
    ) == [
        ("01", "WATT", 0, 1, 0, "no_scan"),
        ("1", "WATT", 1, 0, 1, "unreleased"),
        ("2", "WATT", 0, 1, 1, "complete"),
        ("3", "WATT", 0, 0, 1, "no_behavior"),
        ("n/a", "WATT", 1, 0, 0, "no_session"),
    ]
    uncounted_df = Output(spark, tmp_path / "out").current().table("uncounted_paths")
    assert uncounted_df.collect() == [("raw_run", "a/s1_WATT.csv")]


def reference_hrf_convolution(events, n_volumes, step):
    """Convolve events with the double-gamma HRF using numerical integration."""
    grid = np.linspace(0, 32, 640_001)
    density = (grid**5 / math.gamma(6) - grid**15 / math.gamma(16) / 6) * np.exp(-grid)
    integral = np.append(0, np.cumsum((density[1:] + density[:-1]) / 2 * np.diff(grid)))
    times = step * np.arange(n_volumes)
    onset_responses = (
        np.interp(times - event["onset"], grid, integral) for event in events
    )
    offset_responses = (
        np.interp(times - event["onset"] - event["duration"], grid, integral)
        for event in events
    )
    return sum(onset_responses) - sum(offset_responses)


@pytest.mark.parametrize("max_group_rows", ["1000", "20"])
def test_regressor_summary_does_not_read_values_column(
    spark, tmp_path, monkeypatch, capsys, max_group_rows
):
    monkeypatch.setattr(design, "SPAN_VOLUMES", 64)
    onsets = {"go": range(0, 120, 3), "stop": range(1, 40, 7), "late": [110]}
    trials = {
        name: lines("trial_type onset duration", *((name, x, 2) for x in times))
        for name, times in onsets.items()
    }
    events = [
        e | {"run_id": "a_events.tsv"}
        for e in make_run_events("s1", "DPX", sum(trials.values(), []))
    ]
    reports_df = table(
        spark, "scan_reports", lines("path content", ("a_bold.json", '{"size_t": 300}'))
    )
    output = Output(spark, tmp_path)
    with settings(
        spark,
        {
            MAX_GROUP_ROWS: max_group_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ):
        summary_df = write_design_matrices(
            table(spark, "task_events", events), reports_df, output, 1
        )

    values = np.array(
        [
            reference_hrf_convolution(event_rows, 300, 1)
            for event_rows in trials.values()
        ]
    )
    max_correlations = np.abs(np.corrcoef(values) - np.eye(3)).max(axis=1)
    columns = "regressor mean_value sd_value max_correlation"
    expected = lines(
        columns, *zip(trials, values.mean(axis=1), values.std(axis=1), max_correlations)
    )
    assert_same_rows(summary_df.select(columns.split()), expected, 1e-7)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        design.describe_regressors(output.current().table("design_matrices")).explain()
    assert "values#" not in capsys.readouterr().out


def test_regressors_match_reference_hrf_convolution(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(design, "SPAN_VOLUMES", 16)
    columns = "trial_type trial_id onset duration"
    trials = {
        "go": lines(
            columns, ("go", "stim", -5, 2), ("go", None, 10, 0.5), ("go", None, 70, 900)
        ),
        "stim": lines(columns, (None, "stim", 11, 1), (None, "stim", 40, 3)),
        "other": lines(columns, (None, None, 1e300, 1), (None, None, -1e300, 1)),
    }
    rows = sum(
        trials.values(), lines(columns, ("go", None, 3, 0), ("go", None, None, 1))
    )
    events = [
        e | {"run_id": f"{run}_events.tsv"}
        for run in "abc"
        for e in make_run_events("s1", "DPX", rows)
    ]
    reports = lines(
        "path content",
        ("a_bold.json", '{"size_t": 50.0}'),
        ("b_bold.json", '{"size_t": 2.5}'),
    )
    output = Output(spark, tmp_path)
    summary_df = write_design_matrices(
        table(spark, "task_events", events * 2),
        table(spark, "scan_reports", reports),
        output,
        1.5,
    )

    expected = {
        name: reference_hrf_convolution(event_rows, 50, 1.5)
        for name, event_rows in trials.items()
    }
    actual = defaultdict(list)
    for span in collect_rows(
        output.current().table("design_matrices").orderBy("first_volume")
    ):
        actual[span["regressor"]] += span["values"]
    assert actual == {
        name: pytest.approx(values, abs=1e-8) for name, values in expected.items()
    }
    correlation = abs(np.corrcoef(expected["go"], expected["stim"])[0, 1])
    expected_summaries = lines(
        "run_id regressor n_events n_volumes mean_value sd_value max_correlation",
        *(
            (
                "a_events.tsv",
                name,
                len(trials[name]),
                50,
                x.mean(),
                x.std(),
                correlation if x.any() else None,
            )
            for name, x in expected.items()
        ),
    )
    assert_same_rows(summary_df, expected_summaries, 1e-7)
    assert sorted(output.current().table("runs_without_design").collect()) == [
        ("b_events.tsv", "no_volumes"),
        ("c_events.tsv", "no_scan"),
    ]


def test_ledger_refresh_is_idempotent(spark, odd_folder, tmp_path):
    expected = run_reference_sql(odd_folder, "refresh_exclusion_ledger")
    for _ in range(2):
        assert_same_rows(
            exclusions.refresh_exclusion_ledger(spark, odd_folder, tmp_path), expected
        )
    store = LedgerStore(Study(spark, odd_folder), tmp_path)
    changes = [row for row in expected if row["change"] != "standing"]
    assert {row["change"] for row in changes} == {"added", "lifted"}
    assert_same_rows(store.decisions.current().table("changes"), changes)
    assert_same_rows(
        store.frozen().table("ledger"), run_reference_sql(odd_folder, "frozen_ledger")
    )
    with pytest.raises(ValueError, match="other rules"):
        LedgerStore(Study(spark, odd_folder), tmp_path, QcRules(streak_length=4))


def test_scan_metric_profile_filters_by_scan_type_and_metric(spark, sample_folder):
    profile_df = scans.scan_metric_profile(
        spark, sample_folder, scan_types=["T2w"], metrics=["cnr", "x"]
    )
    filters = {"scan_type": "T2w", "metric": "cnr"}.items()
    expected = [
        row
        for row in run_reference_sql(sample_folder, "scan_metric_profile")
        if filters <= row.items()
    ]
    assert expected
    assert_same_rows(profile_df, expected)
