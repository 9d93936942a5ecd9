"""ETL jobs that transform raw logs into cleaned logs and events.

Each job publishes one version of its output folder. Unreadable files and invalid runs are reported
with a reason and do not fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.operators import cleaning, events, runs
from trialmill.operators.cleaning import EtlRules
from trialmill.scale.groups import GroupTransform, per_parsed_file, group_by_run
from trialmill.scale.staging import cached, checkpoint, run_concurrently
from trialmill.sinks.outputs import Output, OutputVersion
from trialmill.sinks.run_files import (
    FileLayout,
    read_run_files,
    render_run_files,
    write_run_files,
)
from trialmill.sinks.task_tables import write_task_tables
from trialmill.sources.delimited import Dialect, Quoting, is_split_into_blocks
from trialmill.sources.deliveries import get_latest_files, get_unreadable_files
from trialmill.sources.raw_logs import RAW_CSV, extract_log_rows, parse_latest_logs
from trialmill.sources.schemas import EVENT_FILE_SCHEMA
from trialmill.sources.study import create_empty_dataframe

# Quote only fields that contain a tab or line break, or start with a quote. All other fields parse
# the same whether or not the reader supports quoting.
_TSV = Dialect("\t", Quoting.AT_FIELD_START, null_texts=("n/a", ""))

CLEANED_FILE_LAYOUT = FileLayout(RAW_CSV, ".csv", paths.CLEANED_SUFFIX)
EVENT_FILE_LAYOUT = FileLayout(
    replace(_TSV, null_texts=("n/a",)),
    ".csv",
    paths.EVENTS_SUFFIX,
    leading=events.LEADING_COLUMNS,
)
EXPORT_FILE_LAYOUT = FileLayout(_TSV, ".tsv", ".tsv", leading=tuple(EVENT_FILE_SCHEMA))

_EVENT_TABLE_SCHEMA = {
    "run_id": "string",
    "event_idx": "bigint",
    "task": "string",
    **EVENT_FILE_SCHEMA,
}


def add_missing_event_columns(df: DataFrame) -> DataFrame:
    """Add null columns for schema fields that are missing because their tasks were not processed."""
    return df.unionByName(
        create_empty_dataframe(df.sparkSession, _EVENT_TABLE_SCHEMA),
        allowMissingColumns=True,
    )


def write_run_reports(
    version: OutputVersion, run_statuses: DataFrame, runs_with_events: DataFrame
) -> None:
    """Write ``runs_without_events``, and its subset of invalid runs as ``rejected_runs``."""
    empty_runs = events.runs_without_events(run_statuses, runs_with_events)
    empty_runs = version.write_table("runs_without_events", empty_runs)
    version.write_table("rejected_runs", events.quarantined_runs(empty_runs))


def write_cleaned_tables(logs: DataFrame, rules: EtlRules, output: Output) -> DataFrame:
    """Write ``cleaned/task=<task>`` and ``rejected_runs``, and return the stored rows of all tasks.

    Each task's table omits all-null columns and sorts the remaining columns by name.
    """
    spark = logs.sparkSession
    run_groups = group_by_run(logs)
    packed = cleaning.pack_columns(rules.candidates(logs))
    cleaned = run_groups.in_order(packed, partial(cleaning.clean, rules=rules))
    rejected = runs.rejected_runs(rules.verdicts_of(logs, run_groups.with_windows))
    with output.publish() as version:
        stored_logs, _ = run_concurrently(
            spark,
            lambda: write_task_tables(version, "cleaned", cleaned, rules.options.tasks),
            lambda: version.write_table("rejected_runs", rejected),
        )
    return stored_logs


def write_event_tables(logs: DataFrame, rules: EtlRules, output: Output) -> DataFrame:
    """Write ``events/task=<task>`` and the run reports, and return the stored events of all tasks.

    A task's table starts with onset and duration. It lacks the catalog's ``event_drop_columns``
    and any other column that is null throughout.
    """
    with output.publish() as version:
        return store_event_tables(version, logs, rules)


def store_event_tables(
    version: OutputVersion, logs: DataFrame, rules: EtlRules
) -> DataFrame:
    """Write the same tables as ``write_event_tables`` to an already open output version."""
    spark = logs.sparkSession
    tasks = rules.options.tasks
    run_groups = group_by_run(logs)
    packed = cleaning.pack_columns(rules.candidates(logs), rules.catalog.never_released)
    events_df = run_groups.in_order(packed, partial(events.raw_to_events, rules=rules))
    stored_events, run_statuses = run_concurrently(
        spark,
        lambda: write_task_tables(
            version, "events", events_df, tasks, events.LEADING_COLUMNS
        ),
        lambda: checkpoint(rules.verdicts_of(logs, run_groups.with_windows)),
    )
    write_run_reports(version, run_statuses, stored_events)
    return add_missing_event_columns(stored_events)


def read_event_tables(version: OutputVersion) -> DataFrame:
    """Read the events written by ``write_event_tables`` for all tasks."""
    return add_missing_event_columns(version.table("events"))


@contextmanager
def parsed_logs(
    version: OutputVersion, raw_files: DataFrame, rules: EtlRules
) -> Iterator[tuple[DataFrame, Callable[[DataFrame, GroupTransform], DataFrame]]]:
    """Write ``unreadable_files``, then yield the parsed log rows and a per-run transform executor.

    Whole files are shuffled once, as one row each, and their rows stay in the partition that parsed
    them. Rows parsed from blocks are grouped by run, or sliced if a run is too large.
    """
    files = get_latest_files(raw_files, RAW_CSV)
    if not is_split_into_blocks(files):
        repairs = runs.build_repair_lookup(rules.repairs).withColumnRenamed(
            "run_id", "path"
        )
        files = files.join(repairs, "path", "left")
    with cached(parse_latest_logs(files)) as parsed:
        version.write_table("unreadable_files", get_unreadable_files(parsed))
        logs = extract_log_rows(parsed).drop("received_at")
        yield logs, make_per_run_executor(files, logs)


def make_per_run_executor(
    files: DataFrame, logs: DataFrame
) -> Callable[[DataFrame, GroupTransform], DataFrame]:
    """Return a function that applies a transform per run. Only files split into blocks may need slicing."""
    return (
        group_by_run(logs).with_windows
        if is_split_into_blocks(files)
        else per_parsed_file
    )


def run_event_etl(raw_files: DataFrame, rules: EtlRules, output: Output) -> DataFrame:
    """Convert raw CSV logs into a cleaned CSV and an event TSV for each run.

    Files are written under ``cleaned`` and ``events``, mirroring the input folders; ``release``
    produces the layout for quality control. The job also writes ``unreadable_files`` and the run
    reports, and returns the contents of the event files.
    """
    with output.publish() as version, parsed_logs(version, raw_files, rules) as (
        logs,
        apply_per_run,
    ):

        def write_files(
            name: str, df: DataFrame, layout: FileLayout, order_column: str
        ) -> DataFrame:
            layout = replace(layout, spelt_for_analysis=rules.options.analysis_spelling)
            fragments = render_run_files(df, layout, ["run_id", "task"], order_column)
            return write_run_files(version, name, fragments)

        def write_events() -> DataFrame:
            packed = cleaning.pack_columns(logs, rules.catalog.never_released)
            events_df = apply_per_run(
                packed, partial(events.raw_to_events, rules=rules)
            )
            return write_files(
                "events",
                events_df.drop("row_idx", "part"),
                EVENT_FILE_LAYOUT,
                "event_idx",
            )

        def write_cleaned() -> DataFrame:
            cleaned = apply_per_run(
                cleaning.pack_columns(logs), partial(cleaning.clean, rules=rules)
            )
            return write_files("cleaned", cleaned, CLEANED_FILE_LAYOUT, "row_idx")

        event_manifest, _, run_statuses = run_concurrently(
            version.spark,
            write_events,
            write_cleaned,
            lambda: checkpoint(rules.verdicts_of(logs, apply_per_run)),
        )
        write_run_reports(version, run_statuses, event_manifest)
    return read_run_files(
        version, "events", EVENT_FILE_LAYOUT.dialect, EVENT_FILE_SCHEMA, "event_idx"
    )


def export_event_files(stored_events: DataFrame, output: Output) -> DataFrame:
    """Publish stored events as one TSV file per run under ``events``, and read them back."""
    events_df = stored_events.select("run_id", "row_idx", *EVENT_FILE_SCHEMA)
    with output.publish() as version:
        fragments = render_run_files(
            events_df, EXPORT_FILE_LAYOUT, ["run_id"], "row_idx"
        )
        write_run_files(version, "events", fragments)
    return read_run_files(
        version, "events", EXPORT_FILE_LAYOUT.dialect, EVENT_FILE_SCHEMA, "event_idx"
    )
