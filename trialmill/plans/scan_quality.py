"""Compute quality statistics, motion exclusions and scanner drift from per-scan JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import is_in
from trialmill.operators import drift
from trialmill.operators import scan_quality as quality
from trialmill.scale.staging import run_concurrently, stage
from trialmill.settings import DriftRules, ScanRules
from trialmill.sinks.outputs import Output
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.scan_reports import read_scans
from trialmill.tasks import TaskCatalog


def run_scan_quality(
    reports: DataFrame,
    catalog: TaskCatalog,
    output: Output,
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Parse the reports once, write all summaries, and return the stored ``task_means``.

    The other outputs are ``statistics`` and ``histograms`` (for anatomical scans, each task and all
    functional scans), ``across_tasks``, ``motion_exclusions`` and ``unreadable_reports``.
    """
    scans = stage(read_scans(reports))
    metrics = quality.quality_values(scans, catalog)

    with output.publish() as version:

        def write_task_means() -> DataFrame:
            summary = quality.task_summary(scans, catalog, rules)
            return version.write_report("task_means", summary, order=["task"])

        def write_statistics() -> None:
            stats = version.write_table("statistics", quality.quality_stats(metrics))
            task_stats = stats.where(is_in("label", catalog.labels))
            version.write_table("across_tasks", quality.across_tasks(task_stats))

        def write_histograms() -> None:
            version.write_table(
                "histograms", quality.quality_histogram(metrics, rules.n_bins)
            )

        def write_exclusions_and_errors() -> None:
            motion_exclusions = quality.with_label_counts(
                quality.high_motion_scans(scans, catalog, rules)
            )
            tables = {
                "motion_exclusions": motion_exclusions,
                "unreadable_reports": get_unreadable_files(scans),
            }
            version.write_tables(tables)

        task_means, *_ = run_concurrently(
            reports.sparkSession,
            write_task_means,
            write_statistics,
            write_histograms,
            write_exclusions_and_errors,
        )
    return task_means


def report_drift(
    reports: DataFrame,
    catalog: TaskCatalog,
    output: Output,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Write and return ``daily_figures``. Also write ``outlying_scans`` and ``unreadable_reports``."""
    scans = stage(read_scans(reports))
    metrics = stage(
        quality.quality_values(
            drift.with_scan_days(scans, reports), catalog, "scan_day"
        )
    )
    baselines = drift.compute_baselines(metrics, rules)
    tables = {
        "outlying_scans": drift.outlying_scans(metrics, baselines, rules),
        "unreadable_reports": get_unreadable_files(scans),
    }
    with output.publish() as version:
        outliers = version.write_tables(tables)["outlying_scans"]
        return version.write_table(
            "daily_figures", drift.daily_figures(baselines, outliers, rules)
        )
