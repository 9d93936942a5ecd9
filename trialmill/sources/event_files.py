"""Parse released event tables, stored as one TSV file per run under ``sub-*/ses-*/func``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import (
    assign_by_task,
    assign_once,
    literal,
    aliased_columns,
    text_array,
)
from trialmill.functions.trials import KEY_IS_CORRECT
from trialmill.sources.delimited import Dialect, Quoting, read_records, split_files
from trialmill.sources.deliveries import get_latest_files
from trialmill.sources.schemas import EVENT_FILE_SCHEMA, EVENT_PAYLOAD_SCHEMA
from trialmill.tasks import ATTENTION, STOP_TASKS, TaskCatalog

EVENT_TSV = Dialect("\t", Quoting.NOWHERE, null_texts=("n/a", ""))

_EVENT_FOLDER_PATTERN = literal(r"\Asub-s[^/]*/ses-[^/]*/func/[^/]*\z")


def _tasks_in_filename_sql(catalog: TaskCatalog) -> str:
    file_name = paths.file_name("path")
    return f"filter({text_array(catalog.behavior_tasks)}, task -> contains({file_name}, task))"


def _skip_reason_sql(catalog: TaskCatalog) -> str:
    return f"""CASE WHEN NOT endswith(path, '{paths.EVENTS_SUFFIX}') THEN 'other_file'
                    WHEN NOT path RLIKE {_EVENT_FOLDER_PATTERN} THEN 'wrong_folder'
                    WHEN size({_tasks_in_filename_sql(catalog)}) = 0 THEN 'no_task' END"""


def parse_event_files(deliveries: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Parse the latest version of each event file, once per task in its file name.

    Other files are skipped; see ``get_skipped_files``. Pass the result to ``extract_event_rows``
    and ``get_unreadable_files``.
    """
    files = get_latest_files(
        deliveries.where(f"{_skip_reason_sql(catalog)} IS NULL"), EVENT_TSV
    )
    files = files.selectExpr("*", f"explode({_tasks_in_filename_sql(catalog)}) AS task")
    return read_records(
        files, EVENT_TSV, EVENT_FILE_SCHEMA, ["path", "received_at", "task"]
    )


def get_skipped_files(deliveries: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Return the path and reason for each skipped file, such as backups and rest-task files."""
    classified = deliveries.select(
        "path", *aliased_columns(reason=_skip_reason_sql(catalog))
    )
    return classified.where("reason IS NOT NULL").distinct()


def audit_event_files(deliveries: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Return each path's ``status``, ``n_records`` and ``n_owned`` (records with a subject ID).

    The status is the first match among ``other_file``, ``wrong_folder``, ``no_task``, ``empty``,
    ``ragged``, ``no_rows`` (no record has a subject ID) and ``loaded``.
    """
    files = assign_once(
        split_files(get_latest_files(deliveries, EVENT_TSV), EVENT_TSV),
        owner="int(array_position(transform(header, name -> lower(name)), 'worker_id')) - 1",
    )
    records_with_subject = (
        f"filter(records, cells -> {EVENT_TSV.text('get(cells, owner)')} IS NOT NULL)"
    )
    agg_exprs = aliased_columns(
        status="max(status)",
        n_records="sum(IF(status = 'ok', size(records), NULL))",
        n_owned=f"sum(IF(status = 'ok', size({records_with_subject}), NULL))",
    )
    file_stats = files.groupBy("path").agg(*agg_exprs)
    load_status = "IF(n_owned = 0, 'no_rows', 'loaded')"
    status = aliased_columns(
        status=f"coalesce({_skip_reason_sql(catalog)}, nullif(status, 'ok'), {load_status})"
    )
    return file_stats.select("path", *status, "n_records", "n_owned")


def extract_event_rows(parsed: DataFrame) -> DataFrame:
    """Return events that have a subject ID, with ``restore_derived_columns`` applied."""
    events = parsed.where("worker_id IS NOT NULL").selectExpr(
        "path AS run_id",
        "row_idx",
        "worker_id",
        "task",
        "received_at",
        *EVENT_PAYLOAD_SCHEMA,
    )
    return restore_derived_columns(events)


def extract_raw_records(parsed: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Return records with a subject ID, deduplicated across tasks, without restoring derived columns."""
    deduplicated = parsed.where(
        f"worker_id IS NOT NULL AND task = {_tasks_in_filename_sql(catalog)}[0]"
    )
    return deduplicated.selectExpr("path AS run_id", "row_idx", *EVENT_FILE_SCHEMA)


def restore_derived_columns(events: DataFrame) -> DataFrame:
    """Recompute the values that event files omit: stop-task outcomes and attention conditions."""
    exprs_by_task = {task: {"correct": KEY_IS_CORRECT} for task in STOP_TASKS}
    exprs_by_task[ATTENTION] = {"trial_type": "concat(cue, '_', flanker_type)"}
    return assign_by_task(events, exprs_by_task)
