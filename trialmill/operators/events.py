"""Second ETL pass: convert cleaned trials to events with an onset and a duration.

Each task defines its overrides of the default rule. The overrides are merged into one
projection, so all tasks are processed together and reuse the shuffle from the first pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import (
    assign,
    assign_by_task,
    is_in,
    literal,
    case_when,
    translate,
)
from trialmill.functions.timing import (
    DURING_SCAN,
    RESPONSE_TIME,
    TRIAL_START,
    to_seconds,
)
from trialmill.operators.cleaning import EtlRules, finalise_columns, select_trials
from trialmill.operators.columns import rewrite_text_columns
from trialmill.scale.groups import transform_per_run
from trialmill.scale.windows import (
    WindowMeasure,
    Lag,
    RunningSum,
    GroupAggregate,
    Windows,
)
from trialmill.settings import EtlOptions
from trialmill.sources.schemas import EXTRA_COLUMNS
from trialmill.tasks import TaskCatalog

LEADING_COLUMNS = ("onset", "duration")
QUESTION_ID = "IF(item_position IS NULL, NULL, format_string('Q%02d', item_position))"

# Known bad values in the logs and their corrections.
COLOUR_NAMES = {"#1F45FC": literal("blue")}
CONDITION_TYPO = ("intermeidate", "intermediate")


@dataclass(frozen=True)
class EventRule:
    """SQL expressions over trial columns that convert a task's trials to events.

    context: window measures computed over the trial's run.
    keep: predicate selecting the trials to keep.
    split: predicate selecting the trials to split into two events, identified by ``part``.
    second_part_after: offset in ms from the first event's onset to the second's.
    columns: task-specific overrides of the default event columns.
    """

    context: Mapping[str, WindowMeasure] = field(default_factory=dict)
    keep: str = DURING_SCAN
    split: str = "false"
    second_part_after: str = "NULL"
    columns: Mapping[str, str] = field(default_factory=dict)


def _response_duration(options: EtlOptions) -> str:
    return RESPONSE_TIME if options.corrected else "rt"


def _card_task_rule(options: EtlOptions) -> EventRule:
    """End each choice at the response, and split the leading feedback from each inter-trial interval (ITI)."""
    is_iti = "trial_id = 'ITI'"
    duration = f"""CASE WHEN part = 1 THEN block_duration - stim_duration
                        WHEN {is_iti} THEN stim_duration
                        ELSE {_response_duration(options)} END"""
    return EventRule(
        split=is_iti,
        second_part_after="stim_duration",
        columns={
            "duration": to_seconds(duration),
            "trial_id": f"IF({is_iti} AND part = 0, 'feedback', trial_id)",
        },
    )


def _stop_signal_rule() -> EventRule:
    outcome = (
        "IF(ss_trial_type = 'stop', IF(stopped, 'stop_success', 'stop_failure'), 'go')"
    )
    return EventRule(
        columns={"trial_type": outcome, "ss_delay": to_seconds("ss_delay")}
    )


def _motor_stop_rule() -> EventRule:
    """Infer the critical key from the run's first stop trial and the non-critical key from its first ignore trial."""

    def first_trial_agg(condition: str) -> GroupAggregate:
        order_key = f"IF(condition = '{condition}' AND {DURING_SCAN}, row_idx, NULL)"
        return GroupAggregate(f"min_by(struct(correct_response), {order_key})")

    noncritical = translate(
        "ss_trial_type", {"go": "noncrit_nosignal", "stop": "noncrit_signal"}
    )
    critical = case_when(
        "ss_trial_type",
        {
            "go": "'crit_go'",
            "stop": "IF(stopped, 'crit_stop_success', 'crit_stop_failure')",
        },
    )
    label = f"""CASE correct_response WHEN _ignore_trial.correct_response THEN {noncritical}
                                      WHEN _stop_trial.correct_response THEN {critical} END"""
    return EventRule(
        context={
            "_stop_trial": first_trial_agg("stop"),
            "_ignore_trial": first_trial_agg("ignore"),
        },
        keep=f"{DURING_SCAN} AND _stop_trial IS NOT NULL AND _ignore_trial IS NOT NULL",
        columns={"trial_type": label, "ss_delay": to_seconds("ss_delay")},
    )


def _switching_rule() -> EventRule:
    """Drop block markers and flag the following trial as the first of its block."""
    is_marker = "(trial_id <=> 'test_start_block')"
    return EventRule(
        context={"_after_marker": Lag(f"{is_marker} AND {DURING_SCAN}")},
        keep=f"{DURING_SCAN} AND NOT {is_marker}",
        columns={
            "first_trial_of_block": "int(_after_marker <=> true)",
            "cti": to_seconds("cti"),
        },
    )


def _tower_rule(options: EtlOptions) -> EventRule:
    """Keep pre-scan practice trials, mark first moves as planning, and add an ITI event after feedback."""
    is_feedback = "trial_id = 'feedback'"
    is_first_move = "(trial_id = 'to_hand' AND num_moves_made = 1)"
    is_practice_or_test = is_in("exp_stage", ("practice", "test"))
    duration = f"""CASE WHEN part = 1 THEN block_duration - stim_duration
                        WHEN {is_feedback} THEN stim_duration
                        WHEN {is_first_move} OR {is_practice_or_test} THEN {_response_duration(options)}
                        ELSE 0 END"""
    return EventRule(
        context={
            "_first_feedback": GroupAggregate(f"min(IF({is_feedback}, row_idx, NULL))")
        },
        keep="true",
        split=(
            is_feedback
            if options.corrected
            else f"{is_feedback} AND row_idx > _first_feedback"
        ),
        second_part_after=literal(options.tower_feedback_ms),
        columns={
            "duration": to_seconds(duration),
            "trial_id": "IF(part = 1, 'ITI', trial_id)",
            "planning": f"IF({is_first_move} AND {is_practice_or_test}, 1, 0)",
            "condition": "replace(condition, '{}', '{}')".format(*CONDITION_TYPO),
        },
    )


def event_rules(options: EtlOptions) -> dict[str, EventRule]:
    """Return the event rule for each task in ``options``."""
    rules = {
        tasks.ATTENTION: EventRule(),
        tasks.CARDS: _card_task_rule(options),
        tasks.DISCOUNT: EventRule(columns={"trial_type": "choice"}),
        tasks.EXPECTANCY: EventRule(columns={"trial_type": "condition"}),
        tasks.MOTOR_STOP: _motor_stop_rule(),
        tasks.STOP: _stop_signal_rule(),
        tasks.STROOP: EventRule(columns={"trial_type": "condition"}),
        tasks.QUESTIONNAIRE: EventRule(columns={"trial_type": QUESTION_ID}),
        tasks.SWITCHING: _switching_rule(),
        tasks.TOWER: _tower_rule(options),
    }
    return {task: rules[task] for task in options.tasks}


def _sequence_events(
    trials: DataFrame, windows: Windows, options: EtlOptions
) -> DataFrame:
    """Filter and split trials into events, then add ``onset`` and ``event_idx``. Requires complete runs."""
    task_rules = event_rules(options)
    context = {
        name: measure
        for rule in task_rules.values()
        for name, measure in rule.context.items()
    }
    should_keep = case_when(
        "task", {task: rule.keep for task, rule in task_rules.items()}, "false"
    )
    should_split = case_when(
        "task", {task: rule.split for task, rule in task_rules.items()}, "false"
    )
    delay = case_when(
        "task", {task: rule.second_part_after for task, rule in task_rules.items()}
    )

    events = windows.annotate(trials, **context).where(should_keep)
    events = assign(events, part=f"explode(IF({should_split}, array(0, 1), array(0)))")
    events = assign(
        events,
        onset=to_seconds(f"IF(part = 1, {TRIAL_START} + {delay}, {TRIAL_START})"),
    )
    # Sort tower events by onset, nulls last. All other tasks keep their log order.
    is_tower = f"task = '{tasks.TOWER}'"
    events = assign(
        events, _when=f"IF({is_tower}, coalesce(onset, double('Infinity')), 0)"
    )
    numbered = windows.ordered_by("_when", "row_idx", "part").annotate(
        events, _nth=RunningSum("1")
    )
    return assign(numbered, event_idx="_nth - 1").drop("_when", "_nth")


def _derive_event_columns(events: DataFrame, rules: EtlRules) -> DataFrame:
    """Derive the remaining event columns, which depend only on the current row."""
    task_rules = event_rules(rules.options)
    fixed_duration = rules.options.fixed_duration_ms
    events = assign(
        events,
        duration=to_seconds(
            "stim_duration"
            if fixed_duration is None
            else literal(float(fixed_duration))
        ),
        response_time=to_seconds(RESPONSE_TIME),
    )
    if tasks.QUESTIONNAIRE in task_rules:
        events = events.join(rules.questions, "item_text", "left")
    events = assign_by_task(
        events, {task: rule.columns for task, rule in task_rules.items()}
    )
    events = events.drop(
        "rt",
        "item_position",
        *(name for rule in task_rules.values() for name in rule.context),
    )
    if tasks.SWITCHING in task_rules:
        colour_fixes = rewrite_text_columns(
            events, lambda value: case_when(value, COLOUR_NAMES, value)
        )
        events = assign_by_task(events, {tasks.SWITCHING: colour_fixes})
    return _nullify_excluded_columns(events, rules.catalog)


def _nullify_excluded_columns(events: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Set each task's excluded columns to null. They cannot be dropped because all tasks share one schema."""
    existing_columns = set(events.columns)
    overrides = {}
    for entry in catalog:
        overrides[entry.task] = {
            name: "NULL"
            for name in entry.event_drop_columns
            if name in existing_columns
        }
        if EXTRA_COLUMNS in existing_columns:
            predicate = (
                f"(name, cell) -> NOT {is_in('lower(name)', entry.event_drop_columns)}"
            )
            overrides[entry.task][
                EXTRA_COLUMNS
            ] = f"map_filter({EXTRA_COLUMNS}, {predicate})"
    return assign_by_task(events, overrides)


def trials_to_events(trials: DataFrame, windows: Windows, rules: EtlRules) -> DataFrame:
    """Convert cleaned trials to events; see ``build_events``."""
    return _derive_event_columns(
        _sequence_events(trials, windows, rules.options), rules
    )


def raw_to_events(rows: DataFrame, windows: Windows, rules: EtlRules) -> DataFrame:
    """Run both ETL passes in one step, applying all window operations before deriving columns."""
    events = _sequence_events(
        select_trials(rows, windows, rules), windows, rules.options
    )
    return _derive_event_columns(finalise_columns(events, rules), rules)


def build_events(logs: DataFrame, rules: EtlRules) -> DataFrame:
    """Build events for all accepted runs, with times in seconds from the scan start.

    ``event_idx`` is the zero-based index within a run. ``row_idx`` and ``part`` trace an event to its log row.
    """
    return transform_per_run(
        rules.candidates(logs), partial(raw_to_events, rules=rules)
    )


def runs_without_events(run_statuses: DataFrame, events: DataFrame) -> DataFrame:
    """Return the runs from ``validate_runs`` that have no rows in ``events``, each with a reason."""
    reason = f"""CASE WHEN status != 'ok' THEN status
                      WHEN task = '{tasks.MOTOR_STOP}' THEN 'no_stop_or_ignore_trial'
                      ELSE 'no_trials' END"""
    empty_runs = run_statuses.join(
        events.select("run_id").distinct(), "run_id", "left_anti"
    )
    return assign(empty_runs, reason=reason).drop("status")


def quarantined_runs(empty_runs: DataFrame) -> DataFrame:
    """Filter the ``runs_without_events`` output to runs with errors that need manual review."""
    return empty_runs.where("reason NOT IN ('rest', 'no_trials')")
