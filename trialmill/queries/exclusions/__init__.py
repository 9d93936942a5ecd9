"""Queries for subject exclusions per task, exclusion reasons and retained data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions.sql import assign, aliased_columns
from trialmill.operators import exclusions, retention, scan_quality
from trialmill.plans import behavior_qc
from trialmill.plans.behavior_qc import QualityControl
from trialmill.plans.erasure import StudyStore
from trialmill.plans.ledger_store import LedgerStore, compare_ledgers
from trialmill.plans.lineage import trace_row_lineage
from trialmill.plans.whole_study import run_study
from trialmill.queries.common import resolve_output_folder, create_output
from trialmill.scale.staging import run_concurrently
from trialmill.settings import QcRules
from trialmill.sources import model_files, review_sheet
from trialmill.sources.scan_reports import MOTION_METRICS, read_scans
from trialmill.sources.study import Study
from trialmill.tasks import SUBJECT_TASK_KEY


def _load_quality_control(
    spark: SparkSession, folder: str, rules: QcRules = QcRules()
) -> QualityControl:
    return QualityControl.of(Study(spark, folder), rules)


def behavior_qc_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: QcRules = QcRules(),
) -> DataFrame:
    """Run the full behavioural quality control pipeline and write all its sheets and reports."""
    return behavior_qc.run_behavior_qc(
        Study(spark, folder), create_output(spark, output), rules
    )


def study_end_to_end(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process parsed logs into stored events and a QC decision for each subject and task."""
    return run_study(Study(spark, folder), resolve_output_folder(spark, output))


def trial_lineage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Trace each log row's lineage through the pipeline. Writes counts per task and outcome."""
    return trace_row_lineage(Study(spark, folder), create_output(spark, output))


def scan_review_sheet(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build exclusion flags from the visual scan reviews. Writes ``unidentified_reviews``."""
    reviews_df = Study(spark, folder)["scan_reviews"]
    with create_output(spark, output).publish() as version:
        version.write_table(
            "unidentified_reviews", review_sheet.find_unidentified_failures(reviews_df)
        )
    flags_df = review_sheet.build_failed_scan_flags(reviews_df)
    return flags_df.groupBy(*exclusions.FLAG_KEYS).agg(
        *aliased_columns(n_entries="count(*)")
    )


def scan_model_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Read every cell of each task's list of subjects excluded from the fMRI model."""
    study = Study(spark, folder)
    return model_files.read_model_exclusion_cells(study["model_files"], study.catalog)


def flag_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Flag subject-task pairs that are missing or whose metrics cannot be computed."""
    return _load_quality_control(spark, folder).missing_data()


def cascade_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Combine manual and failed-scan flags, fully excluding subjects flagged on half the tasks."""
    study = Study(spark, folder)
    flags_df = study["manual_flags"].unionByName(
        review_sheet.build_failed_scan_flags(study["scan_reviews"])
    )
    return exclusions.cascade_exclusions(flags_df, study.catalog.behavior_tasks)


def erase_subjects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy the study, erase subjects fully excluded by manual review, and count the remaining rows."""
    store = StudyStore(spark, resolve_output_folder(spark, output))
    if not store.versions.exists():
        store.fill(Study(spark, folder))
    flags_df = cascade_exclusions(spark, folder)
    return store.erase(flags_df.where(f"reason = '{exclusions.MOST_TASKS_MISSING}'"))


def exclusion_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: QcRules = QcRules(),
) -> DataFrame:
    """Return all exclusion reasons per subject and task. Writes ``ledger``."""
    with create_output(spark, output).publish() as version:
        return version.write_table(
            "ledger", _load_quality_control(spark, folder, rules).ledger
        )


def refresh_exclusion_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    freeze_at: str = "2024-03-01",
) -> DataFrame:
    """Snapshot the ledger as of a UTC date, load later events, and report which flags changed."""
    study = Study(spark, folder)
    store = LedgerStore(study, resolve_output_folder(spark, output))
    before_cutoff = f"received_at < TIMESTAMP_LTZ '{freeze_at} 00:00:00Z'"
    if not store.frozen():
        store.load(study["task_events"].where(before_cutoff))
        store.freeze()
    store.load(study["task_events"].where(f"NOT {before_cutoff}"))
    return compare_ledgers(store.frozen(), store.decisions.current())


def exclusion_ledger_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger with known errors corrected and compare it with the released ledger."""
    original_qc = _load_quality_control(spark, folder)
    corrected_qc = original_qc.under(QcRules(corrected=True))
    corrected_df, original_df = run_concurrently(
        spark, lambda: corrected_qc.ledger, lambda: original_qc.ledger
    )
    return exclusions.flag_keys_by_source(
        exclusions.FLAG_KEYS, in_corrected=corrected_df, in_original=original_df
    )


def combined_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Combine behavioural, head-motion and fMRI model exclusions, with a flag column per source."""
    study = Study(spark, folder)
    scans_df = read_scans(study["scan_reports"], MOTION_METRICS)
    high_motion_df = scan_quality.high_motion_scans(scans_df, study.catalog)
    model_exclusions_df = model_files.read_model_exclusion_cells(
        study["model_files"], study.catalog
    )
    sources = {
        "in_ledger": QualityControl.of(study).ledger,
        "high_motion": scan_quality.with_task(high_motion_df, study.catalog),
        "model_excluded": model_files.get_model_excluded_pairs(model_exclusions_df),
    }
    combined_df = exclusions.flag_keys_by_source(SUBJECT_TASK_KEY, **sources)
    return assign(combined_df, n_sources=" + ".join(f"int({name})" for name in sources))


def cell_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review status of every cell in the final accuracy sheet."""
    return _load_quality_control(spark, folder).final_cells()


def exclusion_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the binary reason matrix before and after scan review. Writes the final one as CSV."""
    with create_output(spark, output).publish() as version:
        matrix = behavior_qc.write_exclusion_matrix(
            version, _load_quality_control(spark, folder).ledger
        )
    return matrix.with_columns(
        {reason: reason.lower() for reason in exclusions.REASONS}
    )


def retained_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tasks retained for each subject."""
    return _load_quality_control(spark, folder).retained_tasks()


def dataset_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count subjects with all, some or none of their tasks retained."""
    return retention.dataset_completeness(retained_tasks(spark, folder))


def task_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count retained and excluded subjects per task."""
    return retention.task_retention(retained_tasks(spark, folder))


def dataset_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the retention report and write it as CSV."""
    with create_output(spark, output).publish() as version:
        return behavior_qc.write_dataset_report(version, retained_tasks(spark, folder))


def retained_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the analysis-ready events. Writes them with all columns, partitioned by task."""
    with create_output(spark, output).publish() as version:
        retained_df = version.write_table(
            "events", _load_quality_control(spark, folder).retained_events(), "task"
        )
    return retained_df.select(
        "run_id",
        "row_idx",
        *SUBJECT_TASK_KEY,
        "onset",
        "duration",
        "response_time",
        "trial_type",
        "key_press",
    )


def write_qc_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each subject's nested flags and retained tasks at both QC stages, and read them back."""
    with create_output(spark, output).publish() as version:
        return version.write_table(
            "subject_states", _load_quality_control(spark, folder).subject_states()
        )
