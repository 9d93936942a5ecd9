"""Tests for exclusions and their reasons on a synthetic cohort with hand-computed results.

150 subjects have identical, valid trials for all ten tasks. Twelve more deviate from that baseline in one task each.
"""

import pytest

from tests.odd_study import lines, make_run_events, write_study
from tests.support import day, run_queries
from trialmill.tasks import BEHAVIOR_TASKS

MOTOR = "motorSelectiveStop"
SUBJECTIVE_RATING_REASON = "poor_performance_subjective_rating"
NONRESPONSE_REASON = "greater_than_50_percent_nonresponse_rate"
MISSING_TASKS_REASON = "missing_more_than_half_the_tasks"

STOP_COLUMNS = "trial_type key_press stopped"
VALID_TRIALS = {
    "ANT": lines("cue flanker_type", ("spatial", "congruent"), ("double", "congruent")),
    "CCTHot": lines(
        "action gain_amount gain_probability loss_amount loss_probability",
        ("draw_card", 10, 0.5, -5, 0.5),
    ),
    "discountFix": [{"choice": "larger_later"}],
    "DPX": [{"trial_id": "probe", "trial_type": "AX"}],
    "stopSignal": lines(
        STOP_COLUMNS,
        ("go", 71, None),
        ("stop_success", -1, True),
        ("stop_failure", 89, False),
    ),
    MOTOR: lines(
        STOP_COLUMNS,
        ("crit_go", 71, None),
        ("noncrit_nosignal", 89, None),
        ("crit_stop_success", -1, True),
        ("crit_stop_failure", 71, False),
        ("noncrit_signal", 89, None),
    ),
    "stroop": [{"trial_type": "congruent"}],
    "surveyMedley": [{"coded_response": 3}],
    "twoByTwo": [{"switch_type": "cue_stay"}],
    "WATT": [{"trial_id": "to_board"}, {"planning": 1}, {"trial_id": "feedback"}],
}


def repeat_trial(trial, pattern):
    """Repeat a trial once per character in the pattern, where x is an omission and R is a response."""
    return [trial | {"key_press": -1} if code == "x" else trial for code in pattern]


def make_noncritical_signal_trials(n_omitted):
    return VALID_TRIALS[MOTOR][:4] + repeat_trial(
        VALID_TRIALS[MOTOR][4], ("Rx" * n_omitted).ljust(1000, "R")
    )


EXCLUSION_CASES = {
    "half": ("stroop", repeat_trial(VALID_TRIALS["stroop"][0], "RRRxxx")),
    "most": ("stroop", repeat_trial(VALID_TRIALS["stroop"][0], "RRxxx")),
    "cut_half": ("stroop", repeat_trial(VALID_TRIALS["stroop"][0], "RRRRxxxR")),
    "cut_more": ("stroop", repeat_trial(VALID_TRIALS["stroop"][0], "RRRRxxxxRR")),
    "cards": ("CCTHot", repeat_trial(VALID_TRIALS["CCTHot"][0], "RRRRxxxxRR")),
    "money": (
        "discountFix",
        repeat_trial(VALID_TRIALS["discountFix"][0], "RRRRxxxxRR"),
    ),
    "tower": (
        "WATT",
        VALID_TRIALS["WATT"] + repeat_trial(VALID_TRIALS["WATT"][0], "RRRxxx"),
    ),
    "all_cut": (
        MOTOR,
        repeat_trial(VALID_TRIALS[MOTOR][0], "xxxRRRRR") + [VALID_TRIALS[MOTOR][2]] * 3,
    ),
    "at_limit": (MOTOR, make_noncritical_signal_trials(347)),
    "over_limit": (MOTOR, make_noncritical_signal_trials(348)),
    "absent": ("DPX", []),
    "unknown": (
        "ANT",
        [VALID_TRIALS["ANT"][0] | {"correct": None}, VALID_TRIALS["ANT"][1]],
    ),
}


@pytest.fixture(scope="module")
def look(spark, data_dir, tmp_path_factory):
    defaults = {
        "key_press": 71,
        "correct_response": 71,
        "correct": 1,
        "response_time": 0.5,
        "ss_delay": 0.2,
    }
    trials_by_subject = {f"s{n}": VALID_TRIALS for n in range(150)}
    trials_by_subject |= {
        worker_id: VALID_TRIALS | {task: rows}
        for worker_id, (task, rows) in EXCLUSION_CASES.items()
    }
    events = [
        event
        for worker_id, trials_by_task in trials_by_subject.items()
        for task, rows in trials_by_task.items()
        for event in make_run_events(worker_id, task, [defaults | row for row in rows])
    ]
    late_event_keys = {("most/stroop/1", 3), ("most/stroop/1", 4), ("s1/DPX/1", 0)}
    events = [
        e
        | {
            "received_at": day(
                60 if (e["run_id"], e["row_idx"]) in late_event_keys else 59.9
            )
        }
        for e in events
    ]
    rating_flags = [
        ("s7", task, SUBJECTIVE_RATING_REASON)
        for task in ("ANT", "DPX", "stroop", "WATT")
    ] + [("s999", "ANT", SUBJECTIVE_RATING_REASON)]
    study_dir = write_study(
        tmp_path_factory.mktemp("cohort"),
        data_dir / "sf0.001",
        task_events=events + events[-30:],
        manual_flags=lines("worker_id task reason", *rating_flags),
        scan_reviews=lines(
            "subject task good_on_final_check", (7, "rest", "no"), (8, "ANT", "No")
        ),
        scan_reports=[
            {
                "path": "sub-s999/ses-1/func/task-ANT_bold.json",
                "content": '{"fd_mean": 0.6}',
            }
        ],
        model_files=lines(
            "path content",
            (
                "b/ANT_lev1_output/task_ANT_rtmodel_rt_centered/excluded_subject.csv",
                "worker_id\ns999\ns3",
            ),
        ),
    )
    query_names = """triage_outliers truncation_audit flag_missing exclusion_ledger cell_status
        exclusion_matrix retained_tasks dataset_completeness task_retention dataset_report
        write_qc_state combined_exclusions refresh_exclusion_ledger retained_events
        rescore_after_truncation triage_threshold_sweep exclusion_ledger_corrected"""
    return run_queries(spark, study_dir, query_names)


def test_triage_decisions_at_threshold_boundaries(look):
    columns = "worker_id omission_rate decision truncation n_rows n_kept"
    triage_results = {
        worker_id: values for worker_id, *values in look("triage_outliers", columns)
    }
    assert triage_results["half"] == [0.5, "skipped", None, 6, 6]
    assert triage_results["most"] == [0.6, "unusable", 0, 5, 5]
    assert triage_results["cut_half"] == [0.375, "checked", 0.5, 8, 4]
    assert (
        triage_results["cut_more"]
        == triage_results["cards"]
        == triage_results["money"]
        == [0.4, "checked", 0.6, 10, 4]
    )
    assert triage_results["tower"] == [0.375, "skipped", None, 9, 9]
    assert triage_results["all_cut"] == [0.375, "unusable", 1, 11, 0]
    assert not any(worker_id.startswith("s") for worker_id in triage_results)


def test_audit_reports_truncation_only_where_qc_sheet_does(look):
    def get_audit_rows(worker_id, task):
        columns = (
            "rate_before omission_rate rows_removed overall_omission_rate truncation"
        )
        return look("truncation_audit", columns, worker_id=worker_id, task=task)

    assert get_audit_rows("cut_more", "stroop") == [(0.4, 0, 6, 0.4, 0.6)]
    assert get_audit_rows("cards", "CCTHot") == [(0.4, 0, 6, 0, None)]
    assert get_audit_rows("half", "stroop") == [(0.5, 0.5, 0, None, None)]
    assert get_audit_rows("s1", "twoByTwo") == [(0, 0, 0, 0, None)]
    assert get_audit_rows("all_cut", MOTOR) == [(0.375, None, 11, None, None)]


def test_flags_absent_tasks_and_null_metrics_as_missing(look):
    assert look("flag_missing", "worker_id task task_absent null_metrics") == [
        ("absent", "DPX", True, []),
        ("all_cut", MOTOR, True, []),
        ("unknown", "ANT", False, ["spatial_congruent_acc"]),
    ]


def test_exclusion_ledger_matches_expected_reasons(look):
    assert look("exclusion_ledger", "worker_id task reason", stage="behavior") == [
        ("absent", "DPX", "missing_beh_data"),
        ("all_cut", MOTOR, NONRESPONSE_REASON),
        ("all_cut", MOTOR, "missing_beh_data"),
        ("cut_more", "stroop", "truncated_more_than_half_data"),
        ("most", "stroop", NONRESPONSE_REASON),
        ("over_limit", MOTOR, "greater_than_35_precent_om_noncrit_signal_motorstop"),
        *(
            ("s7", task, SUBJECTIVE_RATING_REASON)
            for task in ("ANT", "DPX", "WATT", "stroop")
        ),
        ("s999", "ANT", SUBJECTIVE_RATING_REASON),
        ("unknown", "ANT", "missing_beh_data"),
    ]
    assert set(
        look("exclusion_ledger", "worker_id task reason", stage="scan_review")
    ) == {
        ("s7", "rest", "MRIQC_fail"),
        *(("s7", task, MISSING_TASKS_REASON) for task in BEHAVIOR_TASKS),
    }


def test_cell_status_uses_first_matching_rule(look):
    stroop_statuses = dict(
        look("cell_status", "worker_id status", task="stroop", metric="omission_rate")
    )
    flagged_statuses = {
        worker_id: status
        for worker_id, status in stroop_statuses.items()
        if status != "none"
    }
    assert flagged_statuses == {
        "half": "outlier",
        "most": "excluded",
        "cut_more": "excluded",
        "s7": "excluded",
    }
    assert look(
        "cell_status", "metric value status", worker_id="absent", task="DPX"
    ) == [
        ("AX_acc", None, "missing"),
        ("omission_rate", None, "missing"),
    ]


def test_exclusion_matrix_is_cumulative_across_stages(look):
    columns = f"stage {SUBJECTIVE_RATING_REASON} {MISSING_TASKS_REASON} mriqc_fail"
    assert look("exclusion_matrix", columns, subject_task="s7_ANT") == [
        ("behavior", 1, 0, 0),
        ("scan_review", 1, 1, 0),
    ]
    assert look("exclusion_matrix", columns, subject_task="s7_rest") == [
        ("scan_review", 0, 0, 1)
    ]


def test_retention_counts_only_subjects_with_events(look):
    retention = {
        worker_id: values
        for worker_id, *values in look("retained_tasks", "worker_id tasks completeness")
    }
    assert retention["half"] == [sorted(BEHAVIOR_TASKS), "complete"]
    assert retention["most"] == [sorted(set(BEHAVIOR_TASKS) - {"stroop"}), "partial"]
    assert retention["s7"] == [[], "empty"] and "s999" not in retention
    assert look("dataset_completeness", "n_complete n_partial n_empty") == [(155, 6, 1)]
    assert look("task_retention", "n_kept n_dropped", task="stroop") == [(159, 3)]
    report = look("dataset_report", "row_order name value")
    assert len(report) == 34
    assert [row[1:] for row in report[:7] + report[-3:]] == [
        ("completed datasets", 155),
        ("fully dropped datasets", 1),
        ("partial datasets", 6),
        ("total", 162),
        ("ANT dropped", 2),
        ("ANT kept", 160),
        ("ANT percentage kept", 0.987654),
        ("surveyMedley dropped", 1),
        ("surveyMedley kept", 161),
        ("surveyMedley percentage kept", 0.993827),
    ]


def test_qc_state_nests_flags_by_task(look):
    def get_qc_state(worker_id):
        return look(
            "write_qc_state", "flags retained", worker_id=worker_id, stage="behavior"
        )

    other_tasks = sorted(set(BEHAVIOR_TASKS) - {MOTOR})
    assert get_qc_state("all_cut") == [
        (
            [{"task": MOTOR, "reasons": [NONRESPONSE_REASON, "missing_beh_data"]}],
            other_tasks,
        )
    ]
    assert get_qc_state("s999") == [
        ([{"task": "ANT", "reasons": [SUBJECTIVE_RATING_REASON]}], None)
    ]
    assert [
        len(retained_tasks)
        for _, retained_tasks in look(
            "write_qc_state", "stage retained", worker_id="s7"
        )
    ] == [6, 0]


def test_combines_exclusions_from_three_sources(look):
    columns = "worker_id in_ledger high_motion model_excluded n_sources"
    assert look("combined_exclusions", columns, task="ANT") == [
        ("s3", False, False, True, 1),
        ("s7", True, False, False, 1),
        ("s999", True, True, True, 3),
        ("unknown", True, False, False, 1),
    ]


def test_events_arriving_after_cutoff_add_and_remove_flags(look):
    columns = "worker_id task reason stage_before stage_after n_new_events"
    assert look("refresh_exclusion_ledger", columns, change="added") == [
        ("most", "stroop", NONRESPONSE_REASON, None, "behavior", 2)
    ]
    assert look("refresh_exclusion_ledger", columns, change="lifted") == [
        ("s1", "DPX", "missing_beh_data", "behavior", None, 1)
    ]
    assert (
        look("refresh_exclusion_ledger", "n_new_events", change="standing")
        == [(0,)] * 22
    )


def test_retained_events_omit_truncated_rows_and_excluded_subject_tasks(look):
    def get_retained_indices(worker_id, task):
        return [
            row_idx
            for (row_idx,) in look(
                "retained_events", "row_idx", worker_id=worker_id, task=task
            )
        ]

    assert (
        get_retained_indices("cut_half", "stroop")
        == get_retained_indices("cards", "CCTHot")
        == [0, 1, 2, 3]
    )
    assert get_retained_indices("half", "stroop") == [0, 1, 2, 3, 4, 5]
    assert get_retained_indices("unknown", "WATT") == [0, 1, 2]
    assert (
        get_retained_indices("cut_more", "stroop")
        == get_retained_indices("unknown", "ANT")
        == get_retained_indices("s7", "CCTHot")
        == []
    )


def test_rescoring_changes_only_truncated_subject_tasks(look):
    columns = "worker_id value value_before"
    assert look(
        "rescore_after_truncation", columns, metric="omission_rate", was_cut=True
    ) == [
        ("cards", 0, 0.4),
        ("cut_half", 0, 0.375),
        ("cut_more", 0, 0.4),
        ("money", 0, 0.4),
    ]
    assert ("most", 0.6, 0.6) in look(
        "rescore_after_truncation", columns, task="stroop"
    )
    assert not look(
        "rescore_after_truncation", columns, worker_id="all_cut", task=MOTOR
    )


def test_higher_streak_threshold_truncates_fewer_rows(look):
    columns = "streak_length n_outlier_pairs n_unusable n_cut rows_removed"
    assert look(
        "triage_threshold_sweep", columns, task="stroop", outlier_threshold=4
    ) == [
        (2, 4, 1, 2, 10),
        (3, 4, 1, 2, 10),
        (5, 4, 1, 0, 0),
    ]
    assert (
        look("triage_threshold_sweep", "n_outlier_pairs", task="twoByTwo") == [(0,)] * 9
    )


def test_corrected_rules_change_four_flags(look):
    assert look(
        "exclusion_ledger_corrected", "worker_id reason", in_corrected=False
    ) == [("all_cut", NONRESPONSE_REASON)]
    assert look(
        "exclusion_ledger_corrected", "worker_id reason", in_original=False
    ) == [
        ("all_cut", "less_than_25_percent_stop_sucess_rate"),
        ("cards", "truncated_more_than_half_data"),
        ("money", "truncated_more_than_half_data"),
    ]
