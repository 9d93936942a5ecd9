"""Tests for cleaned logs and events on a few synthetic runs with hand-computed results."""

import pytest

from tests.odd_study import lines, write_study
from tests.support import read_table_rows, run_queries

# The scan starts at 10 s. By default, each row is a stimulus screen lasting from 1 s to 3 s after scan start.
TRIGGER_ROW = {"trial_id": "fmri_trigger_wait", "time_elapsed": 10_000}
STIMULUS_ROW = {
    "trial_id": "stim",
    "time_elapsed": 13_000,
    "block_duration": 2000,
    "stim_duration": 1500,
}
TOWER_CONDITION = "PA_with_intermediate"

LOGS = {
    "discountFix": lines(
        "time_elapsed choice rt",
        (10_000, "larger_later", 500),
        (10_500, "smaller_sooner", 400),
        (13_000, None, -1),
    ),
    "DPX": lines(
        "trial_id condition possible_responses correct",
        ("cue", "AX", None, None),
        ("fixation", "AX", "none", None),
        ("probe", "AX", None, "TRUE"),
        ("fixation", "AX", None, None),
        ("probe", "BY", None, "0.0"),
    ),
    "stopSignal": lines(
        "ss_trial_type key_press correct_response ss_delay",
        ("go", 71, 71, 250),
        ("stop", -1, 71, 250),
        ("stop", None, None, 300),
        (None, -1, 89, None),
    ),
    "stroop": lines(
        "exp_stage condition key_press correct_response",
        ("test", "congruent", 82, 71),
        ("test", "congruent", 71, 82),
        ("test", "congruent", 66, 66),
        ("test", "congruent", None, 71),
        ("test", "congruent", -1, 71),
        ("practice", "congruent", 71, 71),
    ),
    "CCTHot": lines(
        "trial_id key_press num_click_in_round",
        ("stim", 89, 1),
        ("stim", 71, 2),
        ("ITI", -1, None),
    ),
    "twoByTwo": lines(
        "trial_id block_duration task_switch cue_switch stim_color",
        ("cue", 100, None, None, None),
        ("cue", 900, None, None, None),
        ("stim", 2000, "stay", "switch", "#1F45FC"),
        ("stim", 2000, "switch", "stay", "#1F45FC "),
        ("cue", 500, None, None, None),
        ("stim", 2000, None, "stay", None),
    ),
    "WATT3": lines(
        "trial_id time_elapsed exp_stage condition problem_id num_moves_made rt",
        ("to_hand", 32_000, "practice", TOWER_CONDITION, 7, 1, 1800),
        ("to_board", 34_000, None, TOWER_CONDITION, 7, 1, 600),
        ("feedback", 36_000, None, None, None, None, -1),
        ("to_hand", 8_000, "practice", "PA_with_intermeidate", 8, 1, 900),
        ("to_hand", 20_000, None, None, None, 2, 700),
        ("feedback", 22_000, None, "lost", 9, None, -1),
    ),
    "rest": [
        {"trial_id": "scanner_wait", "text": "a scanner_wait b"},
        dict.fromkeys(STIMULUS_ROW),
        {},
    ],
}


@pytest.fixture(scope="module")
def look(spark, data_dir, tmp_path_factory):
    rules_dir = data_dir / "sf0.001"
    exp_ids = {
        entry["label"]: entry["exp_id"]
        for entry in read_table_rows(rules_dir, "task_catalog")
    }
    q09_text = next(
        item["item_text"]
        for item in read_table_rows(rules_dir, "survey_codebook")
        if item["item_position"] == 9
    )
    logs = LOGS | {
        "surveyMedley": lines(
            "item_text coded_response", (q09_text, 4), (f"{q09_text} ", 2)
        )
    }
    rows = [
        {
            "run_id": f"raw/s1_{label}.csv",
            "row_idx": n,
            "worker_id": "s1",
            "exp_id": exp_ids[label],
        }
        | row
        for label, screens in logs.items()
        for n, row in enumerate(
            [TRIGGER_ROW, *(STIMULUS_ROW | screen for screen in screens)]
        )
    ]
    study_dir = write_study(
        tmp_path_factory.mktemp("logs"), rules_dir, trial_logs=rows[::-1] + rows[:9]
    )
    query_names = """events_discount events_expectancy events_stop events_survey events_switching
        events_tower clean_logs clean_logs_generic derive_task_columns fixation_flags card_features
        tower_features key_swap_audit movement_times normalise_rest_runs"""
    return run_queries(spark, study_dir, query_names)


def test_keeps_only_screens_ending_after_scan_start(look):
    assert look(
        "events_discount", "row_idx onset duration response_time trial_type"
    ) == [
        (2, -1.5, 1.5, 0.4, "smaller_sooner"),
        (3, 1, 1.5, None, None),
    ]


def test_key_press_time_is_relative_to_scan_start(look):
    columns = "trial_start movement_time responded"
    assert look("movement_times", columns, run_id="raw/s1_discountFix.csv") == [
        (-2000, -1500, True),
        (-1500, -1100, True),
        (1000, 999, False),
    ]


def test_cues_and_probes_become_events_and_fixations_are_only_flagged(look):
    assert look("events_expectancy", "row_idx trial_id trial_type correct") == [
        (1, "cue", "AX", None),
        (3, "probe", "AX", 1),
        (5, "probe", "BY", 0),
    ]
    assert look("fixation_flags", "row_idx fixation") == [(2, None), (4, "none")]


def test_stop_trials_are_labelled_by_outcome(look):
    assert look("events_stop", "row_idx trial_type stopped ss_delay") == [
        (1, "go", False, 0.25),
        (2, "stop_success", True, 0.25),
        (3, "stop_failure", False, 0.3),
        (4, "go", True, None),
    ]
    assert look("clean_logs", "row_idx correct", task="stopSignal") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_survey_question_lookup_requires_exact_text_match(look):
    assert look("events_survey", "trial_type coded_response") == [("Q09", 4), (None, 2)]


def test_switch_types_and_colours(look):
    assert look(
        "events_switching", "row_idx cti switch_type cue_switch stim_color"
    ) == [
        (3, 0.1, "cue_switch", "switch", "blue"),
        (4, 0.9, "task_switch", None, "#1F45FC "),
        (6, 0.5, "task_nan", None, None),
    ]


def test_total_cards_is_computed_before_final_click_increment(look):
    assert look("card_features", "row_idx action total_cards num_click_in_round")[
        1:
    ] == [
        (1, "draw_card", None, 1),
        (2, "end_round", 2, 3),
        (3, "-1", None, None),
    ]


def test_feedback_inherits_problem_from_immediately_preceding_row(look):
    assert look("tower_features", "row_idx exp_stage problem_id condition")[1:] == [
        (1, "test", 7, TOWER_CONDITION),
        (2, "test", 7, TOWER_CONDITION),
        (3, None, 7, TOWER_CONDITION),
        (4, "practice", 8, "PA_with_intermeidate"),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_tower_events_are_ordered_by_onset_not_log_order(look):
    assert look(
        "events_tower", "event_idx row_idx trial_id onset duration planning condition"
    ) == [
        (0, 4, "to_hand", -4, 0.9, 1, TOWER_CONDITION),
        (1, 5, "to_hand", 8, 0, 0, None),
        (2, 6, "feedback", 10, 1.5, 0, None),
        (3, 6, "ITI", 11, 0.5, 0, None),
        (4, 1, "to_hand", 20, 1.8, 1, TOWER_CONDITION),
        (5, 2, "to_board", 22, 0.6, 0, TOWER_CONDITION),
        (6, 3, "feedback", 24, 1.5, 0, TOWER_CONDITION),
    ]


def test_key_swap_audit_uses_only_answered_test_trials(look):
    assert look("key_swap_audit", "n_trials accuracy_logged accuracy_swapped") == [
        (4, 0.25, 0.75)
    ]


def test_rest_run_cleaning_normalises_trigger_and_drops_empty_rows(look):
    assert look("normalise_rest_runs", "trial_id text", row_idx=1) == [
        ("fmri_trigger_wait", "a fmri_trigger_wait b")
    ]
    assert look("clean_logs_generic", "row_idx", run_id="raw/s1_rest.csv") == [
        (0,),
        (1,),
        (3,),
    ]


def test_derives_task_columns_without_clock_alignment(look):
    columns = "row_idx time_elapsed cti switch_type"
    assert look("derive_task_columns", columns, experiment_exp_id="twobytwo") == [
        (0, 10_000, None, "task_nan"),
        (3, 13_000, 100, "cue_switch"),
        (4, 13_000, 900, "task_switch"),
        (6, 13_000, 500, "task_nan"),
    ]
    card_filters = {"experiment_exp_id": "columbia_card_task_fmri", "row_idx": 2}
    assert look(
        "derive_task_columns", "action total_cards stopped", **card_filters
    ) == [("end_round", 2, None)]
