"""Task performance scores for each subject.

Each score is defined once, as a ``ScoreSpec``. It can be computed alone, reading only its own tasks
and columns, or with all others in the single pass of ``trialmill.operators.profiles``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from trialmill import tasks
from trialmill.functions import bits, trials
from trialmill.functions.sql import (
    assign,
    is_in,
    literal,
    aliased_columns,
    case_when,
    translate,
)
from trialmill.operators.cohort import Cohort, explode_segments
from trialmill.scale.repeats import ROWS_PER_SEGMENT, add_preceding_counts
from trialmill.scale.staging import checkpoint
from trialmill.scale.windows import RunningSum, GroupAggregate, Windows
from trialmill.settings import QcRules
from trialmill.tasks import SUBJECT_TASK_KEY

# The stop-signal delay bounds in seconds, the optimal move count for a tower puzzle, and the
# questionnaire's answer options.
MIN_SSD, MAX_SSD = 0, 1
OPTIMAL_MOVES = 3
ANSWER_OPTIONS = range(1, 6)


@dataclass(frozen=True)
class ScoreSpec:
    """A score defined by three layers of SQL expressions, each using the previous layer's columns.

    marks: the columns derived from each event of ``tasks``.
    amounts: what ``n`` events with identical marks contribute to the subject-task pair's sums.
    measures: the final metrics, computed from those sums.
    """

    tasks: Sequence[str]
    marks: Mapping[str, str]
    amounts: Mapping[str, str]
    measures: Mapping[str, str]

    def sums(self) -> list[Column]:
        return aliased_columns(
            **{name: f"sum({expr})" for name, expr in self.amounts.items()}
        )

    def from_tally(self, event_counts: DataFrame) -> DataFrame:
        return (
            event_counts.groupBy(*SUBJECT_TASK_KEY)
            .agg(*self.sums())
            .select(*SUBJECT_TASK_KEY, *aliased_columns(**self.measures))
        )

    def measure(self, cohort: Cohort) -> DataFrame:
        """Compute one row per subject-task pair. The score must not depend on row order."""
        return self.from_tally(cohort.of_tasks(*self.tasks).tally(**self.marks))


def _weighted_count(condition: str) -> str:
    return f"IF({condition}, n, 0)"


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def omissions(rules: QcRules = QcRules()) -> ScoreSpec:
    """Return the spec for the omission rate among trials that require a response."""
    passive_screens = {tasks.TOWER: ("feedback",)}
    if rules.corrected:
        passive_screens = dict.fromkeys((tasks.TOWER, tasks.CARDS), ("feedback", "ITI"))
    eligible_by_task = {
        task: f"NOT {is_in('trial_id', screens)}"
        for task, screens in passive_screens.items()
    }
    is_response_type = is_in("trial_type", trials.MOTOR_RESPONSE_TYPES)
    omitted_by_task = {
        tasks.MOTOR_STOP: f"{trials.OMITTED} AND {is_response_type}",
        tasks.QUESTIONNAIRE: "coded_response <=> 0",
    }
    return ScoreSpec(
        tasks.BEHAVIOR_TASKS,
        marks={
            "eligible": case_when("task", eligible_by_task, trials.RESPONSE_EXPECTED),
            "missed": case_when("task", omitted_by_task, trials.OMITTED),
        },
        amounts={
            "n_eligible": _weighted_count("eligible"),
            "n_omitted": _weighted_count("eligible AND missed"),
        },
        measures={
            **_identity_mapping("n_eligible", "n_omitted"),
            "omission_rate": "try_divide(n_omitted, n_eligible)",
        },
    )


def stop_success(rules: QcRules = QcRules()) -> ScoreSpec:
    """Return the spec for the stop success rate, which is 0 unless exactly the expected keys occur."""
    key_counts = {
        f"n_key_{i}": _weighted_count(f"key = {key}")
        for i, key in enumerate(rules.stop_keys)
    }
    has_expected_keys = " AND ".join(
        ["n_stray_keys = 0", *(f"{name} > 0" for name in key_counts)]
    )
    return ScoreSpec(
        tasks.STOP_TASKS,
        marks={
            "key": "key_press",
            "stop_trial": trials.STOP_TRIAL,
            "success": "endswith(trial_type, '_success')",
        },
        amounts={
            **key_counts,
            "n_stray_keys": _weighted_count(f"NOT {is_in('key', rules.stop_keys)}"),
            "n_stop_trials": _weighted_count("stop_trial"),
            "n_successes": _weighted_count("stop_trial AND success"),
        },
        measures={
            "stop_success_rate": f"IF({has_expected_keys}, try_divide(n_successes, n_stop_trials), 0)"
        },
    )


_DELAY_MARKS = {"stop_trial": trials.STOP_TRIAL, "delay": "ss_delay"}
_DELAY_AMOUNTS = {
    "n_delays": _weighted_count("stop_trial AND delay IS NOT NULL"),
    "delay_sum": "IF(stop_trial, n * delay, NULL)",
}
_MEAN_DELAY = "try_divide(delay_sum, n_delays)"

# A delay that repeatedly hits a bound indicates that it could not adapt to the subject.
STOP_DELAYS = ScoreSpec(
    tasks.STOP_TASKS,
    marks=_DELAY_MARKS,
    amounts={
        **_DELAY_AMOUNTS,
        "n_stop_trials": _weighted_count("stop_trial"),
        "max_ssd_count": _weighted_count(f"stop_trial AND delay = {MAX_SSD}"),
        "min_ssd_count": _weighted_count(f"stop_trial AND delay = {MIN_SSD}"),
    },
    measures={
        **_identity_mapping("n_stop_trials", "max_ssd_count", "min_ssd_count"),
        "mean_ssd": f"IF(n_delays = n_stop_trials, {_MEAN_DELAY}, NULL)",
    },
)

# Omissions after a signal for the non-critical key show that the subject stops for both keys.
MOTOR_OMISSIONS = ScoreSpec(
    (tasks.MOTOR_STOP,),
    marks={"motor_type": "trial_type", "is_omitted": trials.OMITTED},
    amounts={
        f"n_{trial_type}{suffix}": _weighted_count(
            f"motor_type = '{trial_type}' AND {condition}"
        )
        for trial_type in trials.MOTOR_RESPONSE_TYPES
        for suffix, condition in (("", "true"), ("_omitted", "is_omitted"))
    },
    measures={
        f"{trial_type}_omission": f"try_divide(n_{trial_type}_omitted, n_{trial_type})"
        for trial_type in trials.MOTOR_RESPONSE_TYPES
    },
)

_DRAWS = translate("action", {"draw_card": True, "end_round": False})
# The correct decision is to draw when the expected value is at least 0, and otherwise end the round.
CARD_CHOICES = ScoreSpec(
    (tasks.CARDS,),
    marks={"wise": f"{_DRAWS} = ({trials.expected_value()} >= 0)"},
    amounts={
        "n_decisions": _weighted_count("wise IS NOT NULL"),
        "n_wise": _weighted_count("wise"),
    },
    measures={
        **_identity_mapping("n_decisions"),
        "score": "try_divide(n_wise, n_decisions)",
    },
)

LATER_CHOICES = ScoreSpec(
    (tasks.DISCOUNT,),
    marks={
        "later": translate("choice", {"larger_later": True, "smaller_sooner": False})
    },
    amounts={
        "n_choices": _weighted_count("later IS NOT NULL"),
        "n_later": _weighted_count("later"),
    },
    measures={
        **_identity_mapping("n_choices"),
        "later_choice_rate": "try_divide(n_later, n_choices)",
    },
)

ANSWER_SHARES = ScoreSpec(
    (tasks.QUESTIONNAIRE,),
    marks={"answer": "coded_response"},
    amounts={
        "n_items": "n",
        **{f"n_option_{k}": _weighted_count(f"answer = {k}") for k in ANSWER_OPTIONS},
    },
    measures={
        **_identity_mapping("n_items"),
        **{f"option_{k}_rate": f"n_option_{k} / n_items" for k in ANSWER_OPTIONS},
    },
)


def stop_latency(rules: QcRules = QcRules()) -> ScoreSpec:
    """The stop-signal reaction time by the integration method. It needs ``rank_go_times``.

    It is the go response time at the quantile of failed stops, less the mean stop-signal delay.
    Between two ranks their midpoint counts. In ``ssrt`` omitted go trials rank last and have no
    time; in ``ssrt_replaced`` they take the time of the rules.
    """
    target_rank = "(1 - try_divide(all_stopped, all_stops)) * (all_go - 1)"
    variants = {"ssrt": ("timed", "timed_rank"), "ssrt_replaced": ("true", "go_rank")}
    amounts, measures = dict(_DELAY_AMOUNTS), {}
    for name, (condition, rank_col) in variants.items():
        covers_target = f"{rank_col} > floor({target_rank}) AND {rank_col} - n <= ceil({target_rank})"
        amounts[f"{name}_sum"] = (
            f"IF(rt IS NOT NULL AND {condition} AND {covers_target}, rt, 0)"
        )
        amounts[f"{name}_count"] = (
            f"IF(rt IS NOT NULL AND {condition} AND {covers_target}, 1, 0)"
        )
        measures[name] = f"try_divide({name}_sum, {name}_count) - {_MEAN_DELAY}"
    go_rt = f"coalesce(response_time, {literal(rules.omitted_go_rt)})"
    marks = {
        **_DELAY_MARKS,
        "rt": f"IF({trials.GO_TRIAL}, {go_rt}, NULL)",
        "timed": "response_time IS NOT NULL",
        "stopped": "stopped",
    }
    return ScoreSpec(tasks.STOP_TASKS, marks, amounts, measures)


def rank_go_times(event_counts: DataFrame, windows: Windows) -> DataFrame:
    """Add the rank of each aggregated row's last go time, and the subject-task pair's trial counts."""
    # Tie order is arbitrary, but a tie-breaker is needed to split a large pair across tied rows.
    with_tie_breaker = assign(event_counts, tie_break="hash(run_id, stretch)")
    return windows.ordered_by("rt", "tie_break").annotate(
        with_tie_breaker,
        go_rank=RunningSum(_weighted_count("rt IS NOT NULL")),
        timed_rank=RunningSum(_weighted_count("rt IS NOT NULL AND timed")),
        all_go=GroupAggregate(f"sum({_weighted_count('rt IS NOT NULL')})"),
        all_stopped=GroupAggregate(f"sum({_weighted_count('stop_trial AND stopped')})"),
        all_stops=GroupAggregate(
            f"sum({_weighted_count('stop_trial AND stopped IS NOT NULL')})"
        ),
    )


def ssrt(cohort: Cohort, rules: QcRules = QcRules()) -> DataFrame:
    """Compute ``stop_latency`` for each subject and stop task."""
    spec = stop_latency(rules)
    return cohort.pairs.with_windows(
        cohort.of_tasks(*spec.tasks).tally(**spec.marks),
        lambda event_counts, windows: spec.from_tally(
            rank_go_times(event_counts, windows)
        ),
    )


_PLAN = "planning <=> 1"
_FEEDBACK = "trial_id <=> 'feedback'"
_EVENT_POSITION = f"(present_before + {bits.rank('turning_point', among='present')})"
_MEAN_GAP = "try_divide(double(gap_sum), n_planning)"
# A move spans two rows, so a puzzle's move count is half the distance from its planning row to its
# feedback row. The mean distance equals the difference of mean positions, so no pairing is needed.
TOWER_MOVES = ScoreSpec(
    (tasks.TOWER,),
    marks={
        "plan": _PLAN,
        "feedback": _FEEDBACK,
        "turning_point": f"IF({_PLAN} OR {_FEEDBACK}, int(row_idx % {ROWS_PER_SEGMENT}), NULL)",
    },
    amounts={
        "n_planning": _weighted_count("plan"),
        "n_feedback": _weighted_count("feedback"),
        "gap_sum": f"CAST({_EVENT_POSITION} * (int(feedback) - int(plan)) AS decimal(20, 0))",
    },
    measures={
        **_identity_mapping("n_planning", "n_feedback"),
        "extra_moves": f"IF(n_planning = n_feedback, {_MEAN_GAP} / 2 - {OPTIMAL_MOVES}, NULL)",
    },
)


def extra_moves(cohort: Cohort) -> DataFrame:
    """Compute each subject's mean extra moves; null if planning and feedback row counts differ.

    ``reversed_score`` subtracts the result from the cohort maximum, so that higher is better.
    """

    def score_segments(segments: DataFrame, windows: Windows) -> DataFrame:
        return TOWER_MOVES.from_tally(
            explode_segments(add_preceding_counts(segments, windows, "present"))
        )

    moves = checkpoint(
        cohort.of_tasks(tasks.TOWER).in_stretches(score_segments, TOWER_MOVES.marks)
    )
    max_extra_moves = moves.selectExpr("max(extra_moves)").first()[0]
    return assign(moves, reversed_score=f"{literal(max_extra_moves)} - extra_moves")


def unpaired_plans(moves: DataFrame) -> DataFrame:
    """Return the subjects whose tower task cannot be scored because rows are missing."""
    unpaired = moves.where("n_planning != n_feedback")
    return unpaired.select("worker_id", "n_planning", "n_feedback")


def all_scores(rules: QcRules = QcRules()) -> tuple[ScoreSpec, ...]:
    """Return the accuracy sheet's score specs. Shared column names mean the same in every spec."""
    return (
        omissions(rules),
        stop_success(rules),
        stop_latency(rules),
        STOP_DELAYS,
        MOTOR_OMISSIONS,
        CARD_CHOICES,
        LATER_CHOICES,
        ANSWER_SHARES,
        TOWER_MOVES,
    )
