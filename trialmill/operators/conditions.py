"""Response time and accuracy by condition.

A *level* is one condition of a task. Some tasks have a fixed set of levels; the others use the
levels observed in the cohort. Every subject who did a task gets a row for each of its levels,
because a level with no trials is itself a meaningful result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import (
    is_in,
    literals,
    aliased_columns,
    case_when,
    text_array,
)
from trialmill.functions.trials import KEY_IS_CORRECT
from trialmill.operators.cohort import Cohort
from trialmill.operators.scores import ScoreSpec
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint
from trialmill.tasks import SUBJECT_TASK_KEY

# The condition column of each task, and the levels of tasks that have a fixed set.
CONDITION_COLUMNS = {
    tasks.ATTENTION: "flanker_type",
    tasks.DISCOUNT: "choice",
    tasks.EXPECTANCY: "trial_type",
    tasks.MOTOR_STOP: "trial_type",
    tasks.STOP: "trial_type",
    tasks.SWITCHING: "switch_type",
    tasks.STROOP: "trial_type",
    tasks.TOWER: "condition",
}
FIXED_LEVELS = {
    tasks.DISCOUNT: ("smaller_sooner", "larger_later"),
    tasks.MOTOR_STOP: (
        "noncrit_signal",
        "noncrit_nosignal",
        "crit_stop_failure",
        "crit_go",
    ),
    tasks.STOP: ("go", "stop_failure"),
}
# The attention task's levels are the cross product of these cues and the observed flanker types.
ATTENTION_CUES = ("spatial", "double")

RT_TASKS = tuple(CONDITION_COLUMNS)
# Discount choices and tower moves have no correct answer.
ACCURACY_TASKS = tuple(
    task for task in RT_TASKS if task not in (tasks.DISCOUNT, tasks.TOWER)
)

_CUE = f"IF({is_in('cue', ATTENTION_CUES)}, cue, 'other')"
LEVEL = case_when(
    "task", {**CONDITION_COLUMNS, tasks.ATTENTION: f"concat({_CUE}, '_', flanker_type)"}
)

# Accuracy for a level with no trials: null in the attention task, otherwise 0.
EMPTY_LEVEL_ACCURACY = f"IF(task = '{tasks.ATTENTION}', NULL, 0D)"

# Aggregated by level. Accuracy is null if any scored trial in the level has an unknown outcome.
LEVEL_ACCURACY = ScoreSpec(
    ACCURACY_TASKS,
    marks={
        "level": LEVEL,
        "scored": f"task != '{tasks.EXPECTANCY}' OR trial_id <=> 'probe'",
        "correct": f"IF(task IN ({literals(tasks.STOP_TASKS)}), {KEY_IS_CORRECT}, correct)",
    },
    amounts={
        "n_trials": "IF(scored, n, 0)",
        "n_unknown": "IF(scored AND correct IS NULL, n, 0)",
        "n_correct": "IF(scored, n * correct, 0)",
    },
    measures={
        "n_trials": "n_trials",
        "accuracy": f"""CASE WHEN n_trials = 0 THEN {EMPTY_LEVEL_ACCURACY}
                             WHEN n_unknown = 0 THEN n_correct / n_trials END""",
    },
)


def level_map(value_expr: str) -> str:
    """Return SQL that aggregates a subject-task pair's rows into a map from ``level`` to a value."""
    return f"map_from_entries(collect_list(IF(level IS NULL, NULL, struct(level, {value_expr}))))"


def implied_levels(observed_expr: str, task_names: Sequence[str]) -> str:
    """Return SQL for the task levels implied by a row's array of observed levels.

    Tasks not in ``task_names`` get an empty array.
    """
    cue_levels = ", ".join(
        f"concat('{cue}_', split(own, '_', 2)[1])" for cue in ATTENTION_CUES
    )
    levels = {task: text_array(fixed) for task, fixed in FIXED_LEVELS.items()}
    levels[tasks.ATTENTION] = (
        f"flatten(transform({observed_expr}, own -> array({cue_levels})))"
    )
    return case_when(
        "task",
        {task: levels.get(task, observed_expr) for task in task_names},
        text_array([]),
    )


def _task_levels(observed_levels: DataFrame, task_names: Sequence[str]) -> DataFrame:
    """Return one row per task and level, given rows with an observed or null ``level``."""
    levels = implied_levels("array_compact(array(level))", task_names)
    return observed_levels.selectExpr("task", f"explode({levels}) AS level").distinct()


def fill_missing_levels(per_level: DataFrame, task_names: Sequence[str]) -> DataFrame:
    """Add null rows for each subject-task pair's missing levels. ``per_level`` should be materialised."""
    levels = broadcast_if_small(_task_levels(per_level, task_names))
    grid = per_level.select(*SUBJECT_TASK_KEY).distinct().join(levels, "task")
    return grid.join(per_level, [*SUBJECT_TASK_KEY, "level"], "left")


def condition_levels(cohort: Cohort) -> DataFrame:
    """Return the condition levels of each task in the cohort."""
    observed_levels = (
        cohort.of_tasks(*RT_TASKS)
        .events.select("task", *aliased_columns(level=LEVEL))
        .distinct()
    )
    return _task_levels(observed_levels, RT_TASKS)


def rt_stats_by_level(cohort: Cohort) -> DataFrame:
    """Compute ``n_responses``, ``mean_rt``, ``n_delays`` and ``delay_sum`` per subject, task and observed level.

    Incorrect responses are included. The tower task uses response times from planning moves only.
    """
    rt_expr = f"IF(task != '{tasks.TOWER}' OR planning = 1, response_time, NULL)"
    aggregates = aliased_columns(
        n_responses="count(rt)",
        mean_rt="avg(rt)",
        n_delays="count(delay)",
        delay_sum="sum(delay)",
    )
    response_times = cohort.of_tasks(*RT_TASKS).values(
        level=LEVEL, rt=rt_expr, delay="ss_delay"
    )
    return checkpoint(
        response_times.groupBy(*SUBJECT_TASK_KEY, "level").agg(*aggregates)
    )


def mean_rt(cohort: Cohort) -> DataFrame:
    """Compute the mean response time per subject, task and level."""
    return fill_missing_levels(rt_stats_by_level(cohort), RT_TASKS).selectExpr(
        *SUBJECT_TASK_KEY, "level", "coalesce(n_responses, 0) AS n_responses", "mean_rt"
    )


def condition_accuracy(cohort: Cohort) -> DataFrame:
    """Compute accuracy per subject, task and level. The expectancy task counts probe trials only."""
    trial_counts = cohort.of_tasks(*ACCURACY_TASKS).tally(**LEVEL_ACCURACY.marks)
    sums = trial_counts.groupBy(*SUBJECT_TASK_KEY, "level").agg(*LEVEL_ACCURACY.sums())
    per_level = checkpoint(
        sums.select(
            *SUBJECT_TASK_KEY, "level", *aliased_columns(**LEVEL_ACCURACY.measures)
        )
    )
    return fill_missing_levels(per_level, ACCURACY_TASKS).selectExpr(
        *SUBJECT_TASK_KEY,
        "level",
        "coalesce(n_trials, 0) AS n_trials",
        f"IF(n_trials IS NULL, {EMPTY_LEVEL_ACCURACY}, accuracy) AS accuracy",
    )
