"""Map raw runs to sessions, and inventory each session's logs, event tables and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import (
    assign,
    literal,
    aliased_columns,
    text_array,
    translate,
)
from trialmill.tasks import REST, TaskCatalog

NO_SESSION = "n/a"

_SUBJECT = literal(r"\As[0-9]+\z")
_SESSION_FILE = literal(r"\Asub-([^/]*)/ses-([^/]*)/func/([^/]*)\z")


def current_sessions(session_log: DataFrame) -> DataFrame:
    """Return the ``session`` from each run's latest entry, even if it is null."""
    return session_log.groupBy("run_id").agg(
        *aliased_columns(session="max_by(session, entered_at)")
    )


def assign_release_paths(
    runs: DataFrame, session_log: DataFrame, catalog: TaskCatalog
) -> DataFrame:
    """Assign each run (``run_id``, ``task``) a release ``path`` or a rejection ``reason``.

    A run is rejected for ``no_session``, or ``odd_subject`` if its subject ID is not ``s`` followed
    by digits. Valid runs are numbered from 1 in ID order, within a subject, session and task.
    """
    runs_with_sessions = assign(
        runs.join(current_sessions(session_log), "run_id", "left"),
        worker_id=paths.subject_part(paths.file_name("run_id")),
    )
    reason = f"""CASE WHEN session IS NULL THEN 'no_session'
                      WHEN NOT worker_id RLIKE {_SUBJECT} THEN 'odd_subject' END"""
    # Rejected runs need no number, so each gets its own window partition to avoid skew.
    partition_keys = "worker_id, session, task, IF(reason IS NULL, NULL, run_id)"
    label = translate("task", {entry.task: entry.label for entry in catalog})
    path = f"""format_string('sub-%1$s/ses-%2$d/func/sub-%1$s_ses-%2$d_task-%3$s_run-%4$d%5$s',
        worker_id, session, {label}, row_number() OVER (PARTITION BY {partition_keys} ORDER BY run_id),
        '{paths.EVENTS_SUFFIX}')"""
    return assign(
        assign(runs_with_sessions, reason=reason),
        path=f"IF(reason IS NULL, {path}, NULL)",
    )


def locate_raw_runs(
    file_listing: DataFrame, session_log: DataFrame, catalog: TaskCatalog
) -> DataFrame:
    """Map each raw log's ``path`` to its ``worker_id``, ``session`` and ``task`` (null if unknown)."""
    sessions = current_sessions(session_log).withColumnRenamed("run_id", "path")
    key_columns = aliased_columns(
        worker_id=paths.subject_part(paths.file_name("path")),
        session=f"coalesce(string(session), '{NO_SESSION}')",
        task=translate(paths.log_label("path"), _tasks_by_label(catalog)),
    )
    return file_listing.join(sessions, "path", "left").select("path", *key_columns)


def locate_session_files(file_listing: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Map event tables and scans to subject, session and task, one row per task in the file name."""
    subject, session, file_name = (
        f"regexp_extract(path, {_SESSION_FILE}, {group})" for group in (1, 2, 3)
    )
    tasks = _tasks_by_label(catalog)
    labels = f"filter({text_array(tasks)}, label -> contains({file_name}, concat('_task-', label, '_')))"
    key_columns = aliased_columns(
        worker_id=subject, session=session, task=translate("label", tasks)
    )
    return assign(file_listing, label=f"explode_outer({labels})").select(
        "path", *key_columns
    )


def _tasks_by_label(catalog: TaskCatalog) -> dict[str, str]:
    return {entry.label: entry.task for entry in catalog if entry.task != REST}


def build_inventory(files: DataFrame) -> DataFrame:
    """Count files by ``kind`` and assign a completeness status to each subject, session and task.

    Statuses in order of precedence: ``no_session``, ``no_scan``, ``complete`` (has an event
    table), ``unreleased`` (has only a raw run), and ``no_behavior``.
    """
    count_exprs = {
        f"n_{kind}s": f"count_if(kind = '{kind}')"
        for kind in ("raw_run", "event_table", "scan")
    }
    status = f"""CASE WHEN session = '{NO_SESSION}' THEN 'no_session'
                      WHEN n_scans = 0 THEN 'no_scan'
                      WHEN n_event_tables > 0 THEN 'complete'
                      WHEN n_raw_runs > 0 THEN 'unreleased'
                      ELSE 'no_behavior' END"""
    grouped = files.where("task IS NOT NULL").groupBy("worker_id", "session", "task")
    return assign(grouped.agg(*aliased_columns(**count_exprs)), status=status)
