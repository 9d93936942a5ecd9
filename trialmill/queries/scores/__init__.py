"""Queries for per-subject scores and score sheets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from trialmill import tasks
from trialmill.functions.sql import assign
from trialmill.operators import (
    conditions,
    exclusions,
    outliers,
    profiles,
    scores,
    sheets,
)
from trialmill.plans import screening
from trialmill.plans.behavior_qc import write_sheet
from trialmill.queries.common import load_cohort, create_output
from trialmill.scale.staging import run_concurrently
from trialmill.sources.study import Study

# Condition levels from the study design, which define the sheets' fixed columns.
DESIGN_LEVELS = {
    tasks.ATTENTION: (
        "spatial_congruent",
        "double_congruent",
        "spatial_incongruent",
        "double_incongruent",
    ),
    tasks.EXPECTANCY: ("AX", "AY", "BX", "BY"),
    tasks.SWITCHING: ("cue_stay", "cue_switch", "task_switch"),
    tasks.STROOP: ("congruent", "incongruent"),
    tasks.TOWER: tuple(sheets.SHORT_LEVELS),
    **conditions.FIXED_LEVELS,
}


def distinct_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the condition levels used to score each task."""
    return conditions.condition_levels(load_cohort(spark, folder))


def mean_rt(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean response time per subject, task and condition level."""
    return conditions.mean_rt(load_cohort(spark, folder))


def condition_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy per subject, task and condition level."""
    return conditions.condition_accuracy(load_cohort(spark, folder))


def omission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of trials without a response, per subject and task."""
    return scores.omissions().measure(load_cohort(spark, folder))


def ssd_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean stop-signal delay and how often delays hit a bound, per subject and stop task."""
    return scores.STOP_DELAYS.measure(load_cohort(spark, folder))


def ssrt(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-signal reaction time per subject and stop task."""
    return scores.ssrt(load_cohort(spark, folder))


def stop_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stop success rate per subject and stop task, flagging out-of-range values."""
    rates_df = scores.stop_success().measure(load_cohort(spark, folder))
    return assign(rates_df, reason=exclusions.stop_rate_reason())


def omission_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute selective stop task omission rates, flagging subjects who stop for both response keys."""
    rates_df = scores.MOTOR_OMISSIONS.measure(load_cohort(spark, folder)).drop("task")
    return assign(rates_df, reason=exclusions.signal_omission_reason())


def card_choice_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's proportion of card decisions consistent with the expected value."""
    return scores.CARD_CHOICES.measure(load_cohort(spark, folder)).drop("task")


def extra_moves(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each subject's extra tower moves, raw and reverse-scored. Writes ``unpaired_plans``."""
    moves_df = scores.extra_moves(load_cohort(spark, folder)).drop("task")
    with create_output(spark, output).publish() as version:
        version.write_table("unpaired_plans", scores.unpaired_plans(moves_df))
    return moves_df


def later_choice_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate at which each subject chose the larger, later reward."""
    return scores.LATER_CHOICES.measure(load_cohort(spark, folder)).drop("task")


def response_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's distribution of questionnaire responses."""
    return scores.ANSWER_SHARES.measure(load_cohort(spark, folder)).drop("task")


def score_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all accuracy metrics for all ten tasks, before truncation."""
    return screening.score_tasks(load_cohort(spark, folder))


def _build_heading_aliases(metrics: Mapping[str, Iterable[str]]) -> dict[str, str]:
    headings = (
        f"{task}_{metric}"
        for task in tasks.BEHAVIOR_TASKS
        for metric in metrics.get(task, ())
    )
    return {
        heading: sheets.SHORT_HEADINGS.get(heading, heading).lower()
        for heading in headings
    }


def rt_matrix(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the response-time sheet. The written ``rt_sheet`` also includes any unexpected levels."""
    with create_output(spark, output).publish() as version:
        sheet = write_sheet(
            version, "rt_sheet", sheets.rt_sheet_scores(load_cohort(spark, folder))
        )
    metrics = {
        task: [f"{level}_rt" for level in levels]
        for task, levels in DESIGN_LEVELS.items()
    }
    ssd_metrics = {tasks.MOTOR_STOP: ["mean_SSD"]}
    return sheet.with_columns(
        _build_heading_aliases(metrics) | _build_heading_aliases(ssd_metrics)
    )


def rt_cell_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each response-time sheet cell, based on manual flags and outliers."""
    rt_scores_df = sheets.rt_sheet_scores(load_cohort(spark, folder))
    return sheets.cell_status(rt_scores_df, Study(spark, folder)["manual_flags"])


def accuracy_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the accuracy sheet. The written ``accuracy_sheet`` also includes any unexpected levels."""
    with create_output(spark, output).publish() as version:
        sheet = write_sheet(version, "accuracy_sheet", score_tasks(spark, folder))
    metrics = {}
    for task, extra_metrics in profiles.task_metrics().items():
        levels = DESIGN_LEVELS[task] if task in conditions.ACCURACY_TASKS else ()
        metrics[task] = [*(f"{level}_acc" for level in levels), *extra_metrics]
    return sheet.with_columns(_build_heading_aliases(metrics))


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cohort mean and spread of every accuracy and response-time metric."""
    cohort = load_cohort(spark, folder)
    accuracy_df, rt_df = run_concurrently(
        spark, lambda: screening.score_tasks(cohort), lambda: sheets.rt_scores(cohort)
    )
    accuracy_df = outliers.cohort_summary(accuracy_df).selectExpr(
        "'accuracy' AS sheet", "*"
    )
    return accuracy_df.unionByName(
        outliers.cohort_summary(rt_df).selectExpr("'rt' AS sheet", "*")
    )
