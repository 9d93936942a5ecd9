"""Queries for outlier detection, truncation and rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators import truncation
from trialmill.plans.screening import (
    ScreeningPipeline,
    find_outliers,
    screen_until_stable,
    sweep_thresholds,
)
from trialmill.queries.common import load_cohort, create_output
from trialmill.scale.repeats import deduplicate_rows
from trialmill.settings import QcRules
from trialmill.tasks import SUBJECT_TASK_KEY


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find accuracy metrics more than three standard deviations from the cohort mean."""
    return find_outliers(load_cohort(spark, folder))


def _run_truncation(
    spark: SparkSession, folder: str, output: str | None, rules: QcRules
) -> DataFrame:
    cohort = load_cohort(spark, folder)
    with create_output(spark, output).publish() as version:
        truncations_df = version.write_table(
            "cuts", truncation.plan_truncations(cohort, rules)
        )
        truncated_cohort = truncation.apply_truncations(cohort, truncations_df)
        version.write_table("kept_events", deduplicate_rows(truncated_cohort.events))
    return truncations_df


def truncate_runs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: QcRules = QcRules(),
) -> DataFrame:
    """Truncate each subject-task pair at its first omission streak. Writes ``cuts`` and ``kept_events``."""
    truncations_df = _run_truncation(spark, folder, output, rules)
    return truncations_df.select(
        *SUBJECT_TASK_KEY, "decision", "streak_start", "n_rows", "n_kept", "truncation"
    )


def truncate_runs_corrected(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Like ``truncate_runs``, but use the streak's actual row and count only trials requiring a response."""
    truncations_df = _run_truncation(spark, folder, output, QcRules(corrected=True))
    return truncations_df.select(
        *SUBJECT_TASK_KEY, "decision", "n_rows", "n_kept", "truncation"
    )


def triage_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether each outlier subject-task pair is truncated, excluded or left unchanged."""
    triage_df = ScreeningPipeline(load_cohort(spark, folder)).triage
    return triage_df.selectExpr(
        *SUBJECT_TASK_KEY,
        "omission_rate",
        "outcome AS decision",
        "truncation",
        "n_rows",
        "n_kept",
    )


def rescore_after_truncation(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accuracy metrics before and after the truncations applied by triage."""
    return ScreeningPipeline(load_cohort(spark, folder)).score_changes()


def truncation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report omission rates before and after truncation, and how the accuracy sheet records it."""
    return ScreeningPipeline(load_cohort(spark, folder)).truncation_audit()


def triage_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much data is truncated or excluded across a range of thresholds."""
    cohort = load_cohort(spark, folder)
    return sweep_thresholds(cohort, outlier_limits=(2, 3, 4), streak_lengths=(2, 3, 5))


def qc_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat screening until no more rows are removed and return the affected subject-task pairs."""
    return screen_until_stable(load_cohort(spark, folder))
