"""Check scores, QC matrices and summaries of a synthetic study against hand-computed values."""

import json

import pytest

from tests.odd_study import lines, make_run_events, write_study
from tests.support import run_queries

MOTOR = "motorSelectiveStop"
REISSUED_PATH = "sub-s4/ses-1/func/sub-s4_task-ANT_events.tsv"
MODEL_LIST_PATH = "b/WATT3_lev1_output/task_WATT3_rtmodel_{}/excluded_subject.csv"


def make_stroop_trials(congruent_rt, incongruent_rt):
    columns = "trial_type response_time correct"
    return lines(
        columns, ("congruent", congruent_rt, 1), ("incongruent", incongruent_rt, 0)
    )


FIRST_SUBJECT = {
    "stroop": make_stroop_trials(0.4, 0.5)
    + lines("trial_type key_press correct", ("congruent", -1, 0)),
    "ANT": lines(
        "cue flanker_type response_time",
        ("double", "congruent", 0.5),
        ("double", "congruent", -0.1),
        ("double", "incongruent", 0.8),
    ),
    "stopSignal": lines(
        "trial_type key_press ss_delay",
        ("go", -1, 1),
        ("go", None, 0),
        ("stop_success", -1, 1),
        ("stop_success", -1, 0.5),
        ("stop_failure", 71, 0),
    ),
    MOTOR: lines(
        "trial_type key_press ss_delay",
        ("crit_go", 71, 0.1),
        ("noncrit_signal", -1, 0.3),
        ("noncrit_signal", None, None),
        (None, -1, None),
        ("crit_stop_success", -1, None),
    ),
    "CCTHot": lines(
        "action gain_amount gain_probability loss_amount loss_probability",
        ("draw_card", 10, 0.5, -10, 0.5),
        ("end_round", 10, 0.5, -10, 0.5),
        ("end_round", 10, 0.5, -30, 0.5),
        ("draw_card", 30, 0.5, -10, 0.5),
        ("draw_card", None, 0.5, -10, 0.5),
        ("-1", 10, 0.5, -10, 0.5),
    ),
    "discountFix": [
        {"choice": c} for c in ("larger_later", *["smaller_sooner"] * 3, "Larger", None)
    ],
    "surveyMedley": lines(
        "trial_type coded_response",
        ("Q01", 1),
        ("Q02", 4),
        ("Q02", 0),
        ("Q1", 4),
        ("Q03", 9),
    ),
    "WATT": lines(
        "trial_id condition planning key_press response_time",
        ("to_hand", "PA_with_intermediate", 1, 37, 4),
        (None, "PA_with_intermediate", 0, -1, 1),
        ("feedback", "PA_with_intermediate", 0, -1, None),
    ),
}
EVENT_TIMINGS = lines(
    "onset duration", (-1, 3), (1.9996, 1), (None, 1), (2.5, -0.25), (2, 5)
)


def report(path, **metrics):
    return {"path": f"sub-s1/ses-1/{path}.json", "content": json.dumps(metrics)}


@pytest.fixture(scope="module")
def look(spark, data_dir, tmp_path_factory):
    events = [
        event
        for task, rows in FIRST_SUBJECT.items()
        for event in make_run_events("s1", task, rows)
    ]
    events += make_run_events(
        "s10", "stroop", make_stroop_trials(0.5, 0.9)
    ) + make_run_events("s2", "stroop", make_stroop_trials(0.6, 0.7))
    events += make_run_events(None, "DPX", EVENT_TIMINGS)
    events += [
        event | {"run_id": REISSUED_PATH}
        for event in make_run_events("s4", "CCTHot", [{}] * 3)
    ]
    ant_tsv = "worker_id\tcue\tflanker_type\tkey_press\ns4\tdouble\tcongruent\t-1\ns4\tn/a\tcongruent"
    study_dir = write_study(
        tmp_path_factory.mktemp("scores"),
        data_dir / "sf0.001",
        task_events=events + events[:9],
        event_files=[{"path": REISSUED_PATH, "content": ant_tsv}],
        model_files=lines(
            "path content",
            (MODEL_LIST_PATH.format("no_rt"), 'Worker_ID,note\n007," a, b"\n008'),
            (MODEL_LIST_PATH.format("rt_centered"), "worker_id\ns1"),
        ),
        scan_reports=[
            report("func/1_task-ANT_bold", snr=1),
            report("func/2_task-ANT_bold", snr=3),
            report("func/1_task-rest_bold", snr=8, tsnr="9"),
            report("anat/1_T2w", cjv=0.25, CJV=7, flag=True),
            report("anat/2_T2w", cjv=0.75, inner={"cjv": 9}),
            {"path": "sub-s2/ses-1/anat/T2w.json", "content": '{"cjv": 0.9},"x":1'},
        ],
    )
    query_names = """omission_rate mean_rt ssd_stats omission_by_condition card_choice_score
        later_choice_rate response_distribution score_tasks cohort_summary rt_matrix
        condition_contrasts split_half_reliability survey_scale_scores event_timing_audit
        scan_event_files merge_event_files scan_model_exclusions quality_stats quality_across_tasks
        scan_metric_profile distinct_conditions accuracy_matrix"""
    return run_queries(spark, study_dir, query_names)


def test_omission_rate_uses_task_specific_rules(look):
    columns = "task n_eligible n_omitted omission_rate"
    rates = {
        task: values for task, *values in look("omission_rate", columns, worker_id="s1")
    }
    assert rates["stroop"] == [3, 1, 0.333333]
    assert rates["stopSignal"] == rates["WATT"] == [2, 1, 0.5]
    assert rates[MOTOR] == [4, 1, 0.25]
    assert rates["surveyMedley"] == [5, 1, 0.2]
    assert not look("omission_rate", "task", task="DPX")


def test_mean_rt_includes_all_condition_levels(look):
    assert look("mean_rt", "level n_responses mean_rt", task="ANT") == [
        ("double_congruent", 2, 0.2),
        ("double_incongruent", 1, 0.8),
        ("spatial_congruent", 0, None),
        ("spatial_incongruent", 0, None),
    ]
    assert look("mean_rt", "level n_responses mean_rt", task="WATT") == [
        ("PA_with_intermediate", 1, 4)
    ]


def test_ssd_stats_use_only_stop_trials(look):
    assert look(
        "ssd_stats", "task n_stop_trials max_ssd_count min_ssd_count mean_ssd"
    ) == [
        (MOTOR, 1, 0, 0, None),
        ("stopSignal", 3, 1, 1, 0.5),
    ]


def test_omissions_by_condition(look):
    columns = (
        "crit_go_omission noncrit_signal_omission noncrit_nosignal_omission reason"
    )
    reason = "greater_than_35_precent_om_noncrit_signal_motorstop"
    assert look("omission_by_condition", columns) == [(0, 0.5, None, reason)]


def test_choice_and_survey_metrics(look):
    assert look("card_choice_score", "worker_id n_decisions score") == [
        ("s1", 4, 0.75),
        ("s4", 0, None),
    ]
    assert look("later_choice_rate", "n_choices later_choice_rate") == [(4, 0.25)]
    option_columns = " ".join(f"option_{n}_rate" for n in range(1, 6))
    assert look("response_distribution", f"n_items {option_columns}") == [
        (5, 0.2, 0, 0, 0.4, 0)
    ]
    assert look("survey_scale_scores", "n_shown n_answered mean_response") == [
        (4, 2, 2.5)
    ]


def test_score_tasks_uses_task_specific_metrics(look):
    def get_scores(task):
        return dict(look("score_tasks", "metric value", worker_id="s1", task=task))

    assert get_scores("stroop") == {
        "congruent_acc": 0.5,
        "incongruent_acc": 0,
        "omission_rate": 0.333333,
    }
    assert get_scores("CCTHot") == {
        "proportionRewardedTrials": 0.75,
        "omission_rate": 0,
    }
    assert get_scores("discountFix") == {
        "largerlaterpercentage": 0.25,
        "omission_rate": 0,
    }
    assert get_scores("stopSignal") == {
        **dict.fromkeys(("go_acc", "stop_failure_acc", "stop_success_rate"), 0),
        **{
            "max_SSD_count": 1,
            "min_SSD_count": 1,
            "mean_SSD": 0.5,
            "SSRT": None,
            "omission_rate": 0.5,
        },
    }


def test_rt_matrix_lists_cohort_summary_before_subjects(look):
    columns = "sheet n_subjects overall_mean overall_std"
    assert look("cohort_summary", columns, metric="incongruent_rt") == [
        ("rt", 3, 0.7, 0.2)
    ]
    assert look("cohort_summary", columns, metric="largerlaterpercentage") == [
        ("accuracy", 1, 0.25, None)
    ]
    columns = "row_order row_label stroop_congruent_rt watt_pa_with_rt motorselectivestop_mean_ssd"
    assert look("rt_matrix", columns) == [
        (0, "overall_mean", 0.5, 4, 0.2),
        (1, "overall_std", 0.1, None, None),
        (2, "s1", 0.4, 4, 0.2),
        (3, "s10", 0.5, None, None),
        (4, "s2", 0.6, None, None),
    ]


def test_condition_levels_are_predefined_or_derived_from_cohort(look):
    assert look("distinct_conditions", "level", task="stopSignal") == [
        ("go",),
        ("stop_failure",),
    ]
    assert look("distinct_conditions", "level", task="WATT") == [
        ("PA_with_intermediate",)
    ]
    assert len(look("distinct_conditions", "level", task="ANT")) == 4
    assert not look("distinct_conditions", "level", task="DPX")


def test_accuracy_matrix_has_one_row_per_subject(look):
    columns = (
        "row_order row_label stroop_congruent_acc discountfix_largerlaterpercentage"
    )
    assert look("accuracy_matrix", columns) == [
        (0, "overall_mean", 0.833333, 0.25),
        (1, "overall_std", 0.288675, None),
        (2, "s1", 0.5, 0.25),
        (3, "s10", 1, None),
        (4, "s2", 1, None),
        (5, "s4", None, None),
    ]


def test_contrasts_are_differences_of_means(look):
    assert look(
        "condition_contrasts", "contrast mean_first mean_second effect", worker_id="s1"
    ) == [
        ("ant_conflict", 0.8, 0.2, 0.6),
        ("ant_orienting", 0.4, None, None),
        ("stroop_effect", 0.5, 0.4, 0.1),
    ]


def test_split_half_reliability_applies_spearman_brown_correction(look):
    columns = "n_subjects half_correlation reliability"
    assert look("split_half_reliability", columns, task="stroop") == [
        (3, 0.5, 0.666667)
    ]
    assert look("split_half_reliability", columns, task="ANT") == [(1, None, None)]


def test_timing_audit_counts_anomalies(look):
    columns = "n_events n_untimed n_negative_onset n_negative_duration n_out_of_order n_overlapping last_end"
    assert look("event_timing_audit", columns, run_id="None/DPX/1") == [
        (5, 1, 1, 1, 1, 2, 7)
    ]


def test_reissued_file_replaces_stored_run_and_derives_trial_type(look):
    assert look("scan_event_files", "row_idx trial_type") == [
        (0, "double_congruent"),
        (1, None),
    ]
    columns = "task source n_events n_omissions mean_rt"
    assert look("merge_event_files", columns, run_id=REISSUED_PATH) == [
        ("ANT", "replaced", 2, 1, None)
    ]
    assert look("merge_event_files", columns, run_id="s2/stroop/1") == [
        ("stroop", "stored", 2, 0, 0.65)
    ]


def test_model_exclusions_are_read_verbatim_from_task_specific_variant(look):
    assert look("scan_model_exclusions", "task row_idx column_name cell") == [
        ("WATT", 0, "Worker_ID", "007"),
        ("WATT", 0, "note", " a, b"),
        ("WATT", 1, "Worker_ID", "008"),
        ("WATT", 1, "note", None),
    ]


def test_image_quality_by_scan_and_by_task(look):
    stat_columns = "mean_value sd_value min_value max_value"
    assert look("quality_stats", f"label n_scans {stat_columns}") == [
        ("ANT", 2, 2, 1, 1, 3),
        ("rest", 1, 8, 0, 8, 8),
        ("task", 3, 4, 2.94392, 1, 8),
    ]
    assert look("quality_across_tasks", f"metric n_tasks {stat_columns}") == [
        ("snr", 2, 5, 3, 2, 8)
    ]


def test_metric_profile_supports_any_metric_and_scan_type(look):
    columns = "metric n_values n_missing mean_value sd_value bin_counts"
    assert look("scan_metric_profile", columns, scan_type="T2w") == [
        ("CJV", 1, 2, 7, 0, [0] * 15 + [1] + [0] * 14),
        ("cjv", 2, 1, 0.5, 0.25, [1] + [0] * 28 + [1]),
    ]
