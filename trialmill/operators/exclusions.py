"""Criteria for excluding a subject from a task, and the ledger that records the exclusions.

A *flag* is a row of ``worker_id``, ``task`` and ``reason``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import (
    assign,
    is_in,
    literal,
    aliased_columns,
    named_struct,
    text_array,
)
from trialmill.operators.profiles import OMISSION_RATE, metric
from trialmill.settings import QcRules
from trialmill.sources.review_sheet import SCAN_FAILED
from trialmill.tasks import SUBJECT_TASK_KEY

# Exclusion reasons. The spelling matches the column names in the released exclusion tables.
POOR_RATING = "poor_performance_subjective_rating"
SIGNAL_OMISSION = "greater_than_35_precent_om_noncrit_signal_motorstop"
NONRESPONSE = "greater_than_50_percent_nonresponse_rate"
LOW_STOP_RATE = "less_than_25_percent_stop_sucess_rate"
HIGH_STOP_RATE = "more_than_75_percent_stop_sucess_rate"
MISSING_DATA = "missing_beh_data"
TRUNCATED = "truncated_more_than_half_data"
MOST_TASKS_MISSING = "missing_more_than_half_the_tasks"
REASONS = (
    POOR_RATING,
    SIGNAL_OMISSION,
    NONRESPONSE,
    LOW_STOP_RATE,
    HIGH_STOP_RATE,
    MISSING_DATA,
    TRUNCATED,
    MOST_TASKS_MISSING,
    SCAN_FAILED,
)

BEHAVIOR, SCAN_REVIEW = STAGES = ("behavior", "scan_review")
FLAG_KEYS = [*SUBJECT_TASK_KEY, "reason"]

# The released accuracy sheet reports no truncation for these tasks, so they are exempt from the threshold.
UNREPORTED_TRUNCATION = (tasks.CARDS, tasks.DISCOUNT, tasks.TOWER, tasks.QUESTIONNAIRE)


def stop_rate_reason(rules: QcRules = QcRules()) -> str:
    """Return SQL for the exclusion reason when stop success is far from the adaptive delay's 50% target."""
    return f"""CASE WHEN stop_success_rate < {literal(rules.min_stop_rate)} THEN '{LOW_STOP_RATE}'
                    WHEN stop_success_rate > {literal(rules.max_stop_rate)} THEN '{HIGH_STOP_RATE}'
               END"""


def signal_omission_reason(rules: QcRules = QcRules()) -> str:
    exceeds_threshold = (
        f"noncrit_signal_omission > {literal(rules.max_signal_omission)}"
    )
    return f"IF({exceeds_threshold}, '{SIGNAL_OMISSION}', NULL)"


def _explode_flags(df: DataFrame, *reason_exprs: str) -> DataFrame:
    exploded = df.selectExpr(
        *SUBJECT_TASK_KEY, f"explode(array({', '.join(reason_exprs)})) AS reason"
    )
    return exploded.where("reason IS NOT NULL")


def stop_task_flags(profiles: DataFrame, rules: QcRules = QcRules()) -> DataFrame:
    rates = {
        name: metric(name) for name in ("stop_success_rate", "noncrit_signal_omission")
    }
    return _explode_flags(
        assign(profiles, **rates),
        stop_rate_reason(rules),
        signal_omission_reason(rules),
    )


def triage_flags(triaged: DataFrame, rules: QcRules = QcRules()) -> DataFrame:
    """Flag subject-task pairs that are unusable or exceed the truncation threshold."""
    is_exempt = is_in("task", () if rules.corrected else UNREPORTED_TRUNCATION)
    exceeds_threshold = f"truncation > {literal(rules.max_truncation)} AND truncation < 1 AND NOT {is_exempt}"
    return _explode_flags(
        triaged,
        f"IF(outcome = 'unusable', '{NONRESPONSE}', NULL)",
        f"IF({exceeds_threshold}, '{TRUNCATED}', NULL)",
    )


def missing_data_flags(
    scores: DataFrame, subjects: DataFrame, all_tasks: Sequence[str]
) -> DataFrame:
    """Flag subject-task pairs that have no scores (``task_absent``) or have ``null_metrics``.

    Only the omission rate may be null without triggering a flag.
    """
    expected = subjects.selectExpr(
        "worker_id", f"explode({text_array(all_tasks)}) AS task"
    )
    null_metric = f"IF(value IS NULL AND metric != '{OMISSION_RATE}', metric, NULL)"
    return (
        scores.where(is_in("task", all_tasks))
        .unionByName(expected, allowMissingColumns=True)
        .groupBy(*SUBJECT_TASK_KEY)
        .agg(
            *aliased_columns(
                reason=literal(MISSING_DATA),
                task_absent="count(metric) = 0",
                null_metrics=f"sort_array(collect_list({null_metric}))",
            )
        )
        .where("task_absent OR size(null_metrics) > 0")
    )


def _apply_cascades(
    stages: Sequence[DataFrame], all_tasks: Sequence[str], rules: QcRules
) -> DataFrame:
    """Return distinct flags, including cascaded ones, with the index of their earliest stage as ``turn``.

    A single shuffle collects each subject's distinct tasks and reasons. These sets stay small
    regardless of how many duplicates the input has.
    """
    indexed_stages = (
        assign(flags.select(*FLAG_KEYS), turn=str(i)) for i, flags in enumerate(stages)
    )
    subject_flags = (
        reduce(DataFrame.unionByName, indexed_stages)
        .groupBy("worker_id")
        .agg(*aliased_columns(flags="collect_set(struct(task, reason, turn))"))
    )
    n_tasks = "size(array_distinct(filter(flags, flag -> flag.turn <= turn).task))"
    cascade_stages = f"filter(sequence(0, {len(stages) - 1}), turn -> {n_tasks} >= {rules.cascade_tasks})"
    cascade_flag = named_struct(
        task="task", reason=literal(MOST_TASKS_MISSING), turn="turn"
    )
    cascades = f"transform({cascade_stages}, turn -> transform({text_array(all_tasks)}, task -> {cascade_flag}))"
    return (
        assign(
            subject_flags, n_flagged_tasks="bigint(size(array_distinct(flags.task)))"
        )
        .selectExpr(
            "worker_id", "n_flagged_tasks", f"inline(flags || flatten({cascades}))"
        )
        .groupBy(*FLAG_KEYS, "n_flagged_tasks")
        .agg(*aliased_columns(turn="min(turn)"))
    )


def build_ledger(
    stages: Mapping[str, DataFrame],
    all_tasks: Sequence[str],
    rules: QcRules = QcRules(),
) -> DataFrame:
    """Union the flags of successive stages, recording the ``stage`` in which each first appears.

    The cascade runs after each stage: a subject flagged on too many tasks so far, including tasks
    outside ``all_tasks``, is flagged on every task in ``all_tasks``.
    """
    ledger = _apply_cascades(list(stages.values()), all_tasks, rules)
    return ledger.selectExpr(*FLAG_KEYS, f"{text_array(stages)}[turn] AS stage")


def cascade_exclusions(
    flags: DataFrame, all_tasks: Sequence[str], rules: QcRules = QcRules()
) -> DataFrame:
    """Apply one cascade and return distinct flags with each subject's pre-cascade ``n_flagged_tasks``."""
    return _apply_cascades([flags], all_tasks, rules).drop("turn")


def ledger_snapshots(ledger: DataFrame) -> DataFrame:
    """Return a cumulative ledger snapshot per stage: each flag appears in its own and all later stages."""
    stages = text_array(STAGES)
    active_stages = (
        f"slice({stages}, int(array_position({stages}, stage)), {len(STAGES)})"
    )
    return ledger.selectExpr(f"explode({active_stages}) AS stage", *FLAG_KEYS)


def reasons_per_pair(flags: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect the distinct ``reasons`` for each flagged subject-task pair, sorted in byte order."""
    return flags.groupBy(*extra_keys, *SUBJECT_TASK_KEY).agg(
        *aliased_columns(reasons="sort_array(collect_set(reason))")
    )


def flag_keys_by_source(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a boolean column per source indicating whether it has the key."""
    tagged = (
        assign(df.select(*keys), source=f"'{name}'") for name, df in sources.items()
    )
    indicators = {name: f"any(source = '{name}')" for name in sources}
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*keys)
        .agg(*aliased_columns(**indicators))
    )
