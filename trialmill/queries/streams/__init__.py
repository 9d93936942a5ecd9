"""Streaming jobs that run until all available data in their source table is processed.

When rerun with the same ``output``, each job reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.cleaning import EtlRules
from trialmill.queries.common import resolve_output_folder
from trialmill.queries.events import COMMON_COLUMNS
from trialmill.sources.study import Study
from trialmill.streaming import deliveries, monitors, reviews


def stream_event_etl(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build events incrementally from new and redelivered raw log files."""
    study = Study(spark, folder)
    job = deliveries.EventEtlStream(
        spark, resolve_output_folder(spark, output), EtlRules.of(study)
    )
    return job.catch_up(study.stream("raw_files")).select(*COMMON_COLUMNS)


def stream_run_assembly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track which runs are complete and ready for processing."""
    job = monitors.RunAssemblyStream(spark, resolve_output_folder(spark, output))
    return job.catch_up(Study(spark, folder).stream("trial_logs"))


def stream_omission_monitor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate omissions and response times per recording day and task."""
    job = monitors.OmissionMonitorStream(spark, resolve_output_folder(spark, output))
    return job.catch_up(Study(spark, folder).stream("task_events"))


def stream_omission_streaks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each streak of three or more omissions."""
    job = monitors.OmissionStreakStream(spark, resolve_output_folder(spark, output))
    return job.catch_up(Study(spark, folder).stream("task_events"))


def stream_scan_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update per-task motion statistics from new and reprocessed scan reports."""
    study = Study(spark, folder)
    job = deliveries.ScanQualityStream(
        spark, resolve_output_folder(spark, output), study.catalog
    )
    return job.catch_up(study.stream("scan_reports"))


def stream_review_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the exclusion ledger as scan reviews arrive."""
    study = Study(spark, folder)
    job = reviews.ReviewLedgerStream(
        spark,
        resolve_output_folder(spark, output),
        study["manual_flags"],
        study.catalog.behavior_tasks,
    )
    return job.catch_up(study.stream("scan_reviews"))
