"""Queries that release event files by subject and session and prepare them for fMRI models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.cleaning import EtlRules
from trialmill.operators.design import REPETITION_TIME
from trialmill.plans import release
from trialmill.plans.design import write_design_matrices
from trialmill.queries.common import create_output
from trialmill.sinks.outputs import OutputVersion
from trialmill.sources.study import Study


def _run_release(spark: SparkSession, folder: str, output: str | None) -> OutputVersion:
    study = Study(spark, folder)
    return release.release_events(
        study["raw_files"],
        study["run_sessions"],
        EtlRules.of(study),
        create_output(spark, output),
    )


def release_event_tree(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each run's events to its subject/session directory and read the release back."""
    return release.read_release(_run_release(spark, folder, output)).select(
        *("path", "row_idx", "run_id", "worker_id", "session", "task"),
        *("onset", "duration", "response_time", "key_press", "trial_id", "trial_type"),
        *("stopped", "ss_delay", "cti"),
    )


def event_data_dictionary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List each task's columns as named in the released files, with their completeness."""
    return _run_release(spark, folder, output).table("data_dictionary")


def session_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report available and missing raw runs, event tables and scans per subject, session and task."""
    return release.write_inventory(Study(spark, folder), create_output(spark, output))


def event_release_diff(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List events the delivered files would insert, delete or update, with the changed columns."""
    return release.write_change_log(Study(spark, folder), create_output(spark, output))


def build_design_matrices(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    repetition_time: float = REPETITION_TIME,
) -> DataFrame:
    """Write each run's fMRI model regressors and report their collinearity."""
    study = Study(spark, folder)
    target = create_output(spark, output)
    return write_design_matrices(
        study["task_events"], study["scan_reports"], target, repetition_time
    )
