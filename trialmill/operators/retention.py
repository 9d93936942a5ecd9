"""Report the subjects and tasks retained after exclusions.

``subjects`` has one row per ``worker_id`` with events. The ledger may also include other subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, aliased_columns, text_array
from trialmill.operators.exclusions import STAGES, ledger_snapshots, reasons_per_pair
from trialmill.tasks import BEHAVIOR_TASKS, SUBJECT_TASK_KEY


def retention_decisions(
    profiles: DataFrame, ledger: DataFrame, all_tasks: Sequence[str]
) -> DataFrame:
    """Return the event count, exclusion reasons and ``kept`` flag for each subject and task."""
    event_counts = "map_from_entries(collect_list(struct(task, profile.n_rows)))"
    subject_tasks = (
        profiles.groupBy("worker_id")
        .agg(*aliased_columns(counts=event_counts))
        .selectExpr("*", f"explode({text_array(all_tasks)}) AS task")
        .selectExpr(
            *SUBJECT_TASK_KEY, "coalesce(try_element_at(counts, task), 0) AS n_events"
        )
    )
    return assign(
        subject_tasks.join(reasons_per_pair(ledger), SUBJECT_TASK_KEY, "left"),
        reasons="coalesce(reasons, array())",
        kept="reasons IS NULL",
    )


def retained_tasks(
    subjects: DataFrame, ledger: DataFrame, all_tasks: Sequence[str]
) -> DataFrame:
    """Return each subject's retained ``tasks``, classified as complete, partial or empty."""
    task_array = text_array(sorted(all_tasks))
    excluded_df = (
        ledger.where(f"array_contains({task_array}, task)")
        .groupBy("worker_id")
        .agg(*aliased_columns(lost="collect_set(task)"))
    )
    retained_df = subjects.join(excluded_df, "worker_id", "left").selectExpr(
        "worker_id", f"array_except({task_array}, coalesce(lost, array())) AS tasks"
    )
    return assign(
        retained_df,
        n_tasks="size(tasks)",
        completeness=f"""CASE size(tasks) WHEN {len(all_tasks)} THEN 'complete'
                                          WHEN 0 THEN 'empty' ELSE 'partial' END""",
    )


def dataset_completeness(retained_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``retained_tasks`` into one row of subject counts by completeness."""
    return retained_df.select(
        *aliased_columns(
            n_subjects="count(*)",
            n_complete="count_if(completeness = 'complete')",
            n_partial="count_if(completeness = 'partial')",
            n_empty="count_if(completeness = 'empty')",
            n_not_empty="count_if(completeness != 'empty')",
            n_not_complete="count_if(completeness != 'complete')",
        )
    )


def _count_retained(task: str) -> str:
    return f"count_if(array_contains(tasks, {literal(task)}))"


def task_retention(
    retained_df: DataFrame, all_tasks: Sequence[str] = BEHAVIOR_TASKS
) -> DataFrame:
    """Count retained and excluded subjects per task from the output of ``retained_tasks``."""
    task_stats = ", ".join(
        f"""struct({literal(task)} AS task, {_count_retained(task)} AS n_kept,
                   count(*) - {_count_retained(task)} AS n_dropped,
                   try_divide({_count_retained(task)}, count(*)) AS share_kept)"""
        for task in all_tasks
    )
    return retained_df.selectExpr(f"array({task_stats}) AS figures").selectExpr(
        "inline(figures)"
    )


def dataset_report(
    retained_df: DataFrame, all_tasks: Sequence[str] = BEHAVIOR_TASKS
) -> DataFrame:
    """Return retention metrics as rows of ``name`` and ``value``. Percentages are given as fractions."""
    metrics = {
        "completed datasets": "count_if(completeness = 'complete')",
        "fully dropped datasets": "count_if(completeness = 'empty')",
        "partial datasets": "count_if(completeness = 'partial')",
        "total": "count(*)",
    }
    for task in all_tasks:
        metrics[f"{task} dropped"] = f"count(*) - {_count_retained(task)}"
        metrics[f"{task} kept"] = _count_retained(task)
        metrics[f"{task} percentage kept"] = (
            f"try_divide({_count_retained(task)}, count(*))"
        )
    values = ", ".join(f"double({sql})" for sql in metrics.values())
    return (
        retained_df.selectExpr(f"array({values}) AS figures")
        .selectExpr("posexplode(figures) AS (row_order, value)")
        .selectExpr(f"{text_array(metrics)}[row_order] AS name", "row_order", "value")
    )


def subject_states(
    subjects: DataFrame, ledger: DataFrame, all_tasks: Sequence[str]
) -> DataFrame:
    """Return the nested ``flags`` and the ``retained`` tasks for each stage and subject.

    ``retained`` is null for subjects who are flagged but have no events.
    """
    flags = (
        reasons_per_pair(ledger_snapshots(ledger), "stage")
        .groupBy("stage", "worker_id")
        .agg(*aliased_columns(flags="sort_array(collect_list(struct(task, reasons)))"))
    )
    subject_stages = subjects.selectExpr(
        f"explode({text_array(STAGES)}) AS stage",
        "worker_id",
        f"{text_array(sorted(all_tasks))} AS tasks",
    )
    states = subject_stages.join(flags, ["stage", "worker_id"], "full")
    return assign(states, flags="coalesce(flags, array())").selectExpr(
        "stage", "worker_id", "flags", "array_except(tasks, flags.task) AS retained"
    )
