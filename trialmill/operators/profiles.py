"""Compute the scores for all tasks in a single pass over the events.

A *profile* holds the scores of a subject-task pair that do not depend on other subjects.
Truncation points are also independent of other subjects, so the same pass can plan the truncation
and score the remaining rows. Downstream quality control then works on one row per pair and never
rereads the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.bits import ALL_ROWS
from trialmill.functions.sql import (
    assign,
    literal,
    literals,
    aliased_columns,
    named_struct,
    case_when,
)
from trialmill.operators import conditions, scores, truncation
from trialmill.operators.cohort import Cohort, explode_segments
from trialmill.operators.conditions import ACCURACY_TASKS
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.repeats import add_preceding_counts
from trialmill.scale.windows import Windows
from trialmill.settings import QcRules
from trialmill.tasks import SUBJECT_TASK_KEY

OMISSION_RATE = "omission_rate"
# Subtracted from the cohort maximum so that higher is better, as with the other metrics.
REVERSED_METRIC = "extraMoves"


def task_metrics(rules: QcRules = QcRules()) -> dict[str, dict[str, str]]:
    """Map each task's metric names to their source measures, excluding per-level accuracy."""
    stop_metrics = {
        "max_SSD_count": "max_ssd_count",
        "min_SSD_count": "min_ssd_count",
        "mean_SSD": "mean_ssd",
        "SSRT": "ssrt_replaced" if rules.corrected else "ssrt",
        "stop_success_rate": "stop_success_rate",
    }
    metrics_by_task = {
        tasks.STOP: stop_metrics,
        tasks.MOTOR_STOP: stop_metrics
        | {name: name for name in scores.MOTOR_OMISSIONS.measures},
        tasks.DISCOUNT: {"largerlaterpercentage": "later_choice_rate"},
        tasks.CARDS: {"proportionRewardedTrials": "score"},
        tasks.TOWER: {REVERSED_METRIC: "extra_moves"},
        tasks.QUESTIONNAIRE: {
            f"{n}_option_rate": f"option_{n}_rate" for n in scores.ANSWER_OPTIONS
        },
    }
    common_metrics = {OMISSION_RATE: "omission_rate"}
    return {
        task: common_metrics | metrics_by_task.get(task, {})
        for task in tasks.BEHAVIOR_TASKS
    }


def metric(name: str, profile_col: str = "profile") -> str:
    """Return SQL that looks up a metric in a profile."""
    return f"{profile_col}.metrics[{literal(name)}]"


def _combine_scores(rules: QcRules) -> scores.ScoreSpec:
    """Merge all score specs. ``marks`` are null for unrelated tasks to avoid creating extra groups."""
    marks = dict(truncation.RESPONSE_MARKS)
    amounts = {"n_rows": "n"}
    measures = {}
    for spec in (conditions.LEVEL_ACCURACY, *scores.all_scores(rules)):
        task_filter = f"task IN ({literals(spec.tasks)})"
        covers_all_tasks = set(spec.tasks) == set(tasks.BEHAVIOR_TASKS)
        for name, sql in spec.marks.items():
            marks.setdefault(
                name, sql if covers_all_tasks else f"IF({task_filter}, {sql}, NULL)"
            )
        amounts.update(spec.amounts)
        measures.update(spec.measures)
    return scores.ScoreSpec(tasks.BEHAVIOR_TASKS, marks, amounts, measures)


def _compute_profiles(
    counts: DataFrame, windows: Windows, rules: QcRules, *passthrough_cols: str
) -> DataFrame:
    """Aggregate row counts keyed by the ``_combine_scores`` marks into one ``profile`` per group."""
    spec = _combine_scores(rules)

    def build_map(metrics: dict[str, str]) -> str:
        entries = (
            f"'{name}', double({spec.measures[measure]})"
            for name, measure in metrics.items()
        )
        return f"map({', '.join(entries)})"

    profile = named_struct(
        n_rows="n_rows",
        n_planning="n_planning",
        n_feedback="n_feedback",
        metrics=case_when(
            "task",
            {task: build_map(metrics) for task, metrics in task_metrics(rules).items()},
        ),
        levels="levels",
    )
    totals = {name: f"sum({name})" for name in spec.amounts}
    group_keys = [*windows.keys, *passthrough_cols]
    return (
        scores.rank_go_times(counts, windows)
        .groupBy(*group_keys, "level")
        .agg(*spec.sums())
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                **totals, levels=conditions.level_map(spec.measures["accuracy"])
            )
        )
        .select(*group_keys, *aliased_columns(profile=profile))
    )


def pair_profiles(
    cohort: Cohort, rules: QcRules = QcRules(), with_cuts: bool = False
) -> DataFrame:
    """Return one row per subject-task pair with its ``profile``.

    ``with_cuts`` adds the ``plan_truncations`` columns and ``cut_profile``, the profile after
    truncation. ``cut_profile`` is null if the plan removes no rows or all rows.
    """

    def score_full(segments: DataFrame, windows: Windows) -> DataFrame:
        return _compute_profiles(
            explode_segments(add_preceding_counts(segments, windows, "present")),
            windows,
            rules,
        )

    def score_full_and_truncated(segments: DataFrame, windows: Windows) -> DataFrame:
        variants = assign(
            truncation.mark_truncations(segments, windows, rules),
            is_cut=f"explode(IF({truncation.IS_TRUNCATED}, array(false, true), array(false)))",
            cut_plan=f"struct({', '.join(truncation.PLAN_COLUMNS)})",
        )
        counts = explode_segments(variants, kept=f"IF(is_cut, ~removed, {ALL_ROWS})")
        pivoted_profiles = aliased_columns(
            profile="first(IF(is_cut, NULL, profile), true)",
            cut_profile="first(IF(is_cut, profile, NULL), true)",
        )
        return (
            _compute_profiles(counts, windows.split_by("is_cut"), rules, "cut_plan")
            .groupBy(*SUBJECT_TASK_KEY, "cut_plan")
            .agg(*pivoted_profiles)
            .select(*SUBJECT_TASK_KEY, "profile", "cut_plan.*", "cut_profile")
        )

    transform = score_full_and_truncated if with_cuts else score_full
    return cohort.in_stretches(
        transform, _combine_scores(rules).marks, truncation.RESPONSE_BITSETS
    )


def explode_profiles(profiles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode non-null profiles into one row per subject, task and ``metric``, with its ``value``.

    This step depends on the whole cohort, which determines each task's levels and the maximum
    number of extra moves. ``profiles`` is read twice, so materialise it first.
    """
    profiles = profiles.where("profile IS NOT NULL")
    levels = conditions.implied_levels("map_keys(profile.levels)", ACCURACY_TASKS)
    metric_entry = named_struct(metric="name", level="string(NULL)")
    accuracy_entry = named_struct(metric="concat(level, '_acc')", level="level")
    entries = f"""transform(map_keys(profile.metrics), name -> {metric_entry})
                 || transform({levels}, level -> {accuracy_entry})"""
    metrics = (
        # The arrays are never empty, but with plain inline Spark would rebuild each one to check.
        profiles.selectExpr(
            "task", f"{metric(REVERSED_METRIC)} AS moves", f"inline_outer({entries})"
        )
        .groupBy("task", "metric", "level")
        .agg(*aliased_columns(worst="max(moves)"))
    )
    value = f"""CASE WHEN metric = '{REVERSED_METRIC}' THEN worst - profile.metrics[metric]
                     WHEN level IS NULL THEN profile.metrics[metric]
                     WHEN map_contains_key(profile.levels, level) THEN profile.levels[level]
                     ELSE {conditions.EMPTY_LEVEL_ACCURACY} END"""
    joined_df = profiles.join(broadcast_if_small(metrics), "task")
    return joined_df.select(
        *SUBJECT_TASK_KEY, "metric", *aliased_columns(value=value), *passthrough_cols
    )
