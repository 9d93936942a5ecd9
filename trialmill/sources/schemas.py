"""Explicit schemas for the study's tables, as column name -> Spark type. Nothing is inferred."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def analysis_spelling(name: str) -> str:
    """Convert a column name to the casing used by analysis scripts: ``SS_delay``, ``EV``, ``CTI``."""
    if name in ("ev", "cti"):
        return name.upper()
    return "SS_" + name.removeprefix("ss_") if name.startswith("ss_") else name


# Map column holding a parsed file's undeclared columns, as column name -> string value.
EXTRA_COLUMNS = "extra_columns"

LOG_IDENTITY_SCHEMA = _columns("""
    run_id string, row_idx bigint, worker_id string, recorded_at timestamp, received_at timestamp
""")

LOG_PAYLOAD_SCHEMA = _columns("""
    exp_id string, trial_id string, trial_type string, exp_stage string,
    time_elapsed double, block_duration double, stim_duration double, rt double,
    key_press int, correct_response int, correct string,
    condition string, cue string, flanker_type string,
    num_cards int, num_loss_cards int, num_click_in_round int, which_round int,
    gain_amount double, loss_amount double, round_points double, clicked_on_loss_card boolean,
    choice string, small_amount double, large_amount double, later_delay int,
    ss_trial_type string, ss_stimulus string, ss_delay double, ss_duration double,
    item_text string, response string, options string, item_responses string, coded_response int,
    task_switch string, cue_switch string, stim_color string,
    problem_id bigint, num_moves_made int, min_moves int, problem_time double,
    possible_responses string, stimulus string, text string, view_history string,
    internal_node_id string, trial_index int, trial_num int,
    timing_post_trial double, feedback_duration double
""")

EVENT_IDENTITY_SCHEMA = _columns("""
    run_id string, row_idx bigint, worker_id string, task string,
    recorded_at timestamp, received_at timestamp
""")

EVENT_PAYLOAD_SCHEMA = _columns("""
    onset double, duration double, response_time double,
    experiment_exp_id string, trial_id string, trial_type string, exp_stage string,
    key_press int, correct_response int, correct double,
    condition string, cue string, flanker_type string,
    action string, gain_amount double, loss_amount double,
    gain_probability double, loss_probability double,
    choice string, small_amount double, large_amount double, later_delay int,
    stopped boolean, ss_delay double, coded_response int,
    switch_type string, cti double, first_trial_of_block int, planning int, problem_id bigint
""")

EVENT_FILE_SCHEMA = {**EVENT_PAYLOAD_SCHEMA, "worker_id": "string"}

DELIVERY_SCHEMA = _columns("path string, received_at timestamp, content string")

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "trial_logs": {**LOG_IDENTITY_SCHEMA, **LOG_PAYLOAD_SCHEMA},
    "task_events": {**EVENT_IDENTITY_SCHEMA, **EVENT_PAYLOAD_SCHEMA},
    "raw_files": DELIVERY_SCHEMA,
    "event_files": DELIVERY_SCHEMA,
    "scan_reports": DELIVERY_SCHEMA,
    "model_files": DELIVERY_SCHEMA,
    "run_repairs": _columns(
        "run_id string, offset_ms double, rebuild_clock boolean, key_a int, key_b int"
    ),
    "run_sessions": _columns("run_id string, entered_at timestamp, session bigint"),
    "scan_reviews": _columns(
        "subject bigint, session bigint, task string, good_on_final_check string, notes string"
    ),
    "manual_flags": _columns("worker_id string, task string, reason string"),
    "task_catalog": _columns(
        "exp_id string, label string, task string, event_drop_columns array<string>"
    ),
    "drop_rules": _columns("exp_id string, trial_id string"),
    "survey_codebook": _columns(
        "item_position bigint, scale_name string, item_text string"
    ),
}
