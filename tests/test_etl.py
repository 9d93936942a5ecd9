"""Test run repairs, derived columns and event building against hand-computed values."""

import pytest

from tests.support import column, table
from trialmill.operators import runs
from trialmill.operators.cleaning import EtlRules, clean_any_logs, clean_logs
from trialmill.operators.events import build_events
from trialmill.operators.log_audits import normalise_synonyms
from trialmill.settings import EtlOptions

TRIGGER_ROW = {"trial_id": "fmri_trigger_wait", "time_elapsed": 0}


def make_screen_rows(**columns):
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


@pytest.fixture
def log(spark, odd_study, catalog):
    """Return a factory that builds one run's log, starting with a trigger at time 0, and its ETL rules."""

    def make_log_and_rules(task, rows, repair=None, **options):
        run_id = f"raw/a/s1_{catalog[task].label}.csv"
        defaults = {"run_id": run_id, "worker_id": "s1", "exp_id": catalog[task].exp_id}
        defaults |= {"trial_id": "stim", "time_elapsed": 1000, "block_duration": 1000}
        log_rows = [
            defaults | row | {"row_idx": n}
            for n, row in enumerate([TRIGGER_ROW, *rows])
        ]
        rules = EtlRules(
            catalog,
            table(
                spark,
                "run_repairs",
                [{"run_id": run_id, **repair}] * 2 if repair else [],
            ),
            odd_study["drop_rules"],
            odd_study["survey_codebook"],
            EtlOptions(tasks=(task,), **options),
        )
        return table(spark, "trial_logs", log_rows), rules

    return make_log_and_rules


def test_validate_runs_assigns_expected_statuses(spark, catalog):
    stroop_fields = {"exp_id": "stroop__fmri"}
    logs = {
        "ok": ("s1_stroop.csv", [TRIGGER_ROW | stroop_fields, {"exp_id": "session"}]),
        "unknown_task": ("s1_stroop_redo.csv", [TRIGGER_ROW]),
        "rest": ("s1_rest.csv", [{}]),
        "no_trigger": ("s2_stroop.csv", [{}]),
        "bad_clock": ("s3_stroop.csv", [TRIGGER_ROW | {"rt": -5}]),
        "name_mismatch": ("s1_ANT.csv", [TRIGGER_ROW | stroop_fields, {}]),
        "unpaired_cues": ("s1_twoByTwo.csv", [TRIGGER_ROW, {"trial_id": "cue"}]),
    }
    rows = [
        {"run_id": run_id, "row_idx": n, **row}
        for run_id, run_rows in logs.values()
        for n, row in enumerate(run_rows)
    ]
    repairs = table(
        spark, "run_repairs", [{"run_id": "s3_stroop.csv", "rebuild_clock": True}]
    )
    statuses = runs.validate_runs(table(spark, "trial_logs", rows), repairs, catalog)
    assert {row.status: row.run_id for row in statuses.collect()} == {
        k: v[0] for k, v in logs.items()
    }


def test_onsets_are_relative_to_last_trigger_plus_offset(log):
    rows = [
        TRIGGER_ROW | {"time_elapsed": 5000},
        {
            "time_elapsed": 16925,
            "block_duration": 2000,
            "stim_duration": 1500,
            "rt": 640,
        },
    ]
    events = build_events(*log("ANT", rows, {"offset_ms": 8925}))
    assert events.select("onset", "duration", "response_time").collect() == [
        (1.0, 1.5, 0.64)
    ]


def test_fixed_duration_overrides_stimulus_duration(log):
    events = build_events(
        *log("stroop", [{"stim_duration": 1500}], fixed_duration_ms=800)
    )
    assert column(events, "duration") == [0.8]


def test_clock_is_rebuilt_from_first_fault_until_null_duration(log):
    rows = make_screen_rows(
        time_elapsed=[1000, 2000, 900, 1900, 2900, 3900],
        block_duration=[1000, 1000, 1500, 500, None, 500],
        rt=[400, 500, -700, 450, 450, 450],
    )
    cleaned = clean_logs(*log("ANT", rows, {"rebuild_clock": True}))
    assert column(cleaned, "time_elapsed") == [1000, 2000, 3500, 4000, None, None]


def test_swapped_response_keys_are_repaired_and_rescored(log):
    rows = make_screen_rows(
        key_press=[71, 82, 43, -1, None], correct_response=[82, 82, 43, 71, None]
    )
    cleaned = clean_logs(*log("stroop", rows, {"key_a": 71, "key_b": 82})).orderBy(
        "row_idx"
    )
    expected = [(82, 1), (71, 0), (43, 1), (-1, 0), (None, 0)]
    assert cleaned.select("key_press", "correct").collect() == expected


def test_cleaning_keeps_rows_with_null_trial_id(log):
    cleaned = clean_logs(
        *log("stroop", make_screen_rows(trial_id=["stim", "fixation", None]))
    )
    assert column(cleaned, "trial_id") == ["stim", None]


def test_custom_drop_columns_override_defaults(log):
    logs, rules = log("stroop", [{}])
    cleaned = clean_any_logs(logs, rules.drop_rules, ["rt", "no_such_column"])
    assert set(logs.columns) - set(cleaned.columns) == {"rt"}


def test_cues_pair_with_stimuli_by_ordinal_not_proximity(log):
    rows = make_screen_rows(
        trial_id=["test_start_block", "cue", "cue", "stim", "stim", "test_start_block"],
        block_duration=[1, 100, 900, 1, 1, 1],
    )
    events = build_events(*log("twoByTwo", rows)).orderBy("row_idx")
    assert events.select("cti", "first_trial_of_block").collect() == [
        (0.1, 1),
        (0.9, 0),
    ]


@pytest.mark.parametrize("corrected, risk", [(False, 0.573444), (True, 0.575877)])
def test_expected_value_and_risk_are_mean_centred_per_run(log, corrected, risk):
    deck = {"num_cards": 4, "num_loss_cards": 1, "gain_amount": 10, "loss_amount": -20}
    rows = [deck | {"num_click_in_round": click, "key_press": 89} for click in (1, 2)]
    events = build_events(*log("CCTHot", rows, corrected=corrected)).orderBy("row_idx")
    first, second = events.select("ev", "risk").collect()
    assert (*first, *second) == pytest.approx((1.25, -risk, -1.25, risk), abs=1e-6)


@pytest.mark.parametrize("corrected, omitted", [(False, -0.001), (True, None)])
def test_cct_iti_is_split_into_feedback_and_iti_events(log, corrected, omitted):
    iti_row = {
        "trial_id": "ITI",
        "time_elapsed": 13000,
        "block_duration": 3000,
        "stim_duration": 750,
    }
    events = build_events(*log("CCTHot", [{"rt": -1}, iti_row], corrected=corrected))
    assert events.orderBy("event_idx").select(
        "trial_id", "onset", "duration"
    ).collect() == [
        ("stim", 0.0, omitted),
        ("feedback", 10.0, 0.75),
        ("ITI", 10.75, 2.25),
    ]


@pytest.mark.parametrize(
    "corrected, onsets", [(False, [5, 20, 21]), (True, [5, 6, 20, 21])]
)
def test_first_watt_feedback_emits_iti_only_in_corrected_mode(log, corrected, onsets):
    feedback = {"trial_id": "feedback", "block_duration": 4000, "stim_duration": 1000}
    rows = [feedback | {"time_elapsed": end_ms} for end_ms in (9000, 24000)]
    events = build_events(*log("WATT", rows, corrected=corrected))
    assert column(events, "onset", "event_idx") == onsets


def test_ignore_key_takes_precedence_when_equal_to_critical_key(log):
    rows = make_screen_rows(
        condition=["stop", "ignore", "go"],
        correct_response=[71, 71, 89],
        ss_trial_type=["stop", "go", "go"],
    )
    events = build_events(*log("motorSelectiveStop", rows))
    assert column(events, "trial_type") == ["noncrit_signal", "noncrit_nosignal", None]


@pytest.mark.parametrize(
    "loose, expected",
    [(False, ["1", " Correct", "reaction time"]), (True, ["1", "1", "rt"])],
)
def test_synonyms_match_whole_values(log, loose, expected):
    logs, _ = log(
        "stroop", make_screen_rows(text=["correct", " Correct", "reaction time"])
    )
    assert column(normalise_synonyms(logs, ["text"], loose), "text") == [
        None,
        *expected,
    ]
