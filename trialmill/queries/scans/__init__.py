"""Queries for image quality and head motion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialmill.models.motion_effects import fit_motion_effects
from trialmill.operators import scan_quality as quality
from trialmill.operators.estimates import approx_percentiles
from trialmill.plans.scan_quality import report_drift, run_scan_quality
from trialmill.queries.common import load_cohort, create_output
from trialmill.scale.staging import checkpoint, stage
from trialmill.settings import DriftRules
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.scan_reports import (
    ALL_METRICS,
    MOTION_METRICS,
    read_all_metrics,
    read_scans,
)
from trialmill.sources.study import Study
from trialmill.tasks import TaskCatalog


def _load_scans_and_catalog(
    spark: SparkSession, folder: str, metrics: Sequence[str] = ALL_METRICS
) -> tuple[DataFrame, TaskCatalog]:
    study = Study(spark, folder)
    return read_scans(study["scan_reports"], metrics), study.catalog


def scan_quality_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """The whole scan-quality summary. Returns the written means per task."""
    study = Study(spark, folder)
    return run_scan_quality(
        study["scan_reports"], study.catalog, create_output(spark, output)
    )


def scan_quality_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the metrics for all scans in long format. Writes ``unreadable_reports``."""
    scans_df, catalog = _load_scans_and_catalog(spark, folder)
    scans_df = checkpoint(scans_df)
    with create_output(spark, output).publish() as version:
        version.write_table("unreadable_reports", get_unreadable_files(scans_df))
    return quality.quality_values(scans_df, catalog)


def quality_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, spread and range of each metric per scan type."""
    return quality.quality_stats(
        quality.quality_values(*_load_scans_and_catalog(spark, folder))
    )


def quality_task_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-task means of the six functional metrics without writing any output."""
    return quality.task_summary(*_load_scans_and_catalog(spark, folder)).drop(
        "n_scans", "n_motion_excluded"
    )


def quality_across_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each metric's per-task means across tasks."""
    return quality.across_tasks(
        quality.quality_stats(
            quality.task_values(*_load_scans_and_catalog(spark, folder))
        )
    )


def quality_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of each metric per scan type."""
    scans_df, catalog = _load_scans_and_catalog(spark, folder)
    return quality.quality_histogram(
        quality.quality_values(checkpoint(scans_df), catalog)
    )


def approx_quality_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of each functional scan metric per task."""
    metrics_df = quality.task_values(*_load_scans_and_catalog(spark, folder))
    return approx_percentiles(metrics_df, ["label", "metric"], (5, 50, 95))


def scan_metric_profile(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    scan_types: Sequence[str] = ("T1w", "T2w", "bold"),
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Compute statistics and histograms for any scan types and metrics. Writes ``unreadable_reports``."""
    scans_df = stage(read_all_metrics(Study(spark, folder)["scan_reports"]))
    with create_output(spark, output).publish() as version:
        version.write_table("unreadable_reports", get_unreadable_files(scans_df))
    return quality.metric_profile(scans_df, scan_types, metrics)


def scanner_drift_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compare daily image quality with a trailing four-week baseline. Writes ``outlying_scans``."""
    study = Study(spark, folder)
    return report_drift(
        study["scan_reports"], study.catalog, create_output(spark, output), rules
    )


def motion_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the functional scans with excessive head motion."""
    high_motion_df = quality.high_motion_scans(
        *_load_scans_and_catalog(spark, folder, MOTION_METRICS)
    )
    return quality.with_label_counts(checkpoint(high_motion_df))


def motion_review_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate automatic motion flags against visual review results, per task."""
    scans_df, catalog = _load_scans_and_catalog(spark, folder, MOTION_METRICS)
    return quality.motion_review_agreement(
        scans_df, Study(spark, folder)["scan_reviews"], catalog
    )


def motion_omission_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between subjects' head motion and omission rates, per task."""
    scans_df, catalog = _load_scans_and_catalog(spark, folder, MOTION_METRICS)
    return quality.motion_omission_correlation(
        scans_df, load_cohort(spark, folder), catalog
    )


def motion_subject_task_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Fit subject and task effects and return observed and fitted motion per subject and task."""
    return fit_motion_effects(*_load_scans_and_catalog(spark, folder, MOTION_METRICS))
