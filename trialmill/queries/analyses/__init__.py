"""Queries for effects, reliability, estimates and models based on the released events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.models import components
from trialmill.models.clusters import cluster_subjects
from trialmill.models.diffusion import fit_diffusion_models
from trialmill.models.discounting import fit_choice_models
from trialmill.operators import behavior, estimates
from trialmill.plans.behavior_qc import QualityControl
from trialmill.plans.effects import report_effects
from trialmill.queries.common import load_cohort, create_output
from trialmill.sources.scan_reports import read_scans
from trialmill.sources.study import Study
from trialmill.tasks import SUBJECT_TASK_KEY


def condition_contrasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's interference, orienting and expectancy effects and switch costs."""
    return behavior.condition_contrasts(load_cohort(spark, folder))


def task_effect_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report cohort-level effect sizes and their uncertainty, before and after quality control."""
    return report_effects(
        QualityControl.of(Study(spark, folder)), create_output(spark, output)
    )


def survey_scale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's mean response on each survey scale."""
    return behavior.scale_scores(
        load_cohort(spark, folder), Study(spark, folder)["survey_codebook"]
    )


def event_timing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report event timing errors for each run."""
    return behavior.event_timing_audit(Study(spark, folder)["task_events"])


def split_half_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the split-half reliability of subjects' mean response times for each task."""
    return behavior.split_half_reliability(load_cohort(spark, folder))


def iterative_rt_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject-task pair's mean response time after trimming outliers until none remain."""
    return behavior.trim_response_times(load_cohort(spark, folder))


def approx_rt_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate response time percentiles per task and trial type."""
    return estimates.approx_rt_percentiles(load_cohort(spark, folder))


def approx_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of subjects and runs per task and month, with totals."""
    return estimates.approx_cohort_counts(load_cohort(spark, folder))


def bootstrap_rt_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each task's mean response time."""
    return estimates.bootstrap_rt_intervals(load_cohort(spark, folder))


def discount_choice_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model each subject's choices as a function of reward amount and delay."""
    return fit_choice_models(load_cohort(spark, folder))


def diffusion_model_fit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate drift rate, boundary separation and non-decision time per subject and task.

    Writes the ``parameters`` table.
    """
    with create_output(spark, output).publish() as version:
        return version.write_table(
            "parameters", fit_diffusion_models(load_cohort(spark, folder))
        )


def behavior_components(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_components: int = components.N_COMPONENTS,
) -> DataFrame:
    """Run PCA on the retained measures, write the subject scores and weights, and return the scores."""
    retained_cohort = QualityControl.of(Study(spark, folder)).retained_cohort()
    pca_result = components.principal_components(
        components.all_measures(retained_cohort), n_components
    )
    with create_output(spark, output).publish() as version:
        return version.write_tables(
            {"scores": pca_result.scores, "measures": pca_result.measures}
        )["scores"]


def subject_profile_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign subjects to four clusters by speed and omissions across tasks, and write the ``centres``."""
    clustering = cluster_subjects(load_cohort(spark, folder))
    with create_output(spark, output).publish() as version:
        version.write_table("centres", clustering.centres)
    return clustering.members
