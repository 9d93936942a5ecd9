"""Publish events in the subject/session directory layout used by quality control and analyses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import assign, literal, aliased_columns, named_struct
from trialmill.operators import changes, events, sessions
from trialmill.operators.cleaning import EtlRules
from trialmill.plans.event_etl import parsed_logs, write_run_reports
from trialmill.scale.groups import spread
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint, run_concurrently, stage
from trialmill.sinks.outputs import Output, OutputVersion
from trialmill.sinks.run_files import (
    FileLayout,
    load_file_fragments,
    read_run_files,
    render_run_files,
    write_run_files,
)
from trialmill.sources.delimited import split_files
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.event_files import (
    EVENT_TSV,
    audit_event_files,
    parse_event_files,
    extract_raw_records,
    restore_derived_columns,
)
from trialmill.sources.schemas import EVENT_FILE_SCHEMA
from trialmill.sources.study import Study

RELEASE_FILE_LAYOUT = FileLayout(
    EVENT_TSV,
    ".csv",
    paths.EVENTS_SUFFIX,
    events.LEADING_COLUMNS,
    spelt_for_analysis=True,
)
# Intermediate ETL columns that are excluded from the release.
_INTERNAL_COLUMNS = ("row_idx", "part", "cards_left", "fixation")


def release_events(
    raw_files: DataFrame, run_sessions: DataFrame, rules: EtlRules, output: Output
) -> OutputVersion:
    """Convert raw CSV logs into one unquoted TSV file per run under ``events/sub-*/ses-*/func``.

    Quality control can read the ``events`` folder directly. The job also writes ``data_dictionary``,
    ``held_back_runs``, ``unreadable_files`` and the run reports.
    """
    with output.publish() as version:
        with parsed_logs(version, raw_files, rules) as (logs, apply_per_run):
            events_df = apply_per_run(logs, partial(events.raw_to_events, rules=rules))
            events_df = events_df.drop(*_INTERNAL_COLUMNS)
            fragments, run_statuses = run_concurrently(
                version.spark,
                lambda: stage(
                    render_run_files(
                        events_df, RELEASE_FILE_LAYOUT, ["run_id", "task"], "event_idx"
                    )
                ),
                lambda: checkpoint(rules.verdicts_of(logs, apply_per_run)),
            )
        runs_with_events = fragments.where("first_row = 0").select("run_id", "task")
        release_paths = stage(
            sessions.assign_release_paths(runs_with_events, run_sessions, rules.catalog)
        )

        def write_release_files() -> None:
            released_runs = release_paths.where("reason IS NULL").select(
                "run_id", "session", "path"
            )
            release_fragments = fragments.drop("path", "renamed").join(
                released_runs, "run_id"
            )
            write_run_files(version, "events", spread(release_fragments, "run_id"))
            version.write_table("data_dictionary", _build_data_dictionary(version))

        held_back_runs = release_paths.where("reason IS NOT NULL").drop("path")
        run_concurrently(
            version.spark,
            write_release_files,
            lambda: version.write_table("held_back_runs", held_back_runs),
            lambda: write_run_reports(version, run_statuses, runs_with_events),
        )
    return version


def read_release(version: OutputVersion) -> DataFrame:
    """Read the released events as quality control does, adding each file's source run and session."""
    return restore_derived_columns(
        read_run_files(version, "events", EVENT_TSV, EVENT_FILE_SCHEMA, "row_idx")
    )


def _build_data_dictionary(version: OutputVersion) -> DataFrame:
    """Count non-null values, and the released files containing them, per task and column."""
    non_null_count_sql = f"size(filter(records, cells -> {EVENT_TSV.text('get(cells, place)')} IS NOT NULL))"
    column_counts_sql = f"transform(header, (name, place) -> {named_struct(column_name='name', n=non_null_count_sql)})"
    event_counts = (
        version.table("events_manifest")
        .groupBy("task")
        .agg(*aliased_columns(n_events="sum(n_rows)"))
    )
    return (
        split_files(load_file_fragments(version, "events"), EVENT_TSV)
        .selectExpr("task", "path", f"inline_outer({column_counts_sql})")
        .where("n > 0")
        .groupBy("task", "column_name")
        .agg(*aliased_columns(n_files="count(DISTINCT path)", n_values="sum(n)"))
        .join(broadcast_if_small(event_counts), "task")
    )


def write_change_log(study: Study, output: Output) -> DataFrame:
    """Diff the incoming event files against the stored events, then write and return ``changed_events``.

    Also writes ``changed_cells``, ``changes_by_run`` and ``unreadable_files``. The stored events
    are not modified.
    """
    parsed = stage(parse_event_files(study["event_files"], study.catalog))
    incoming_records = extract_raw_records(parsed, study.catalog)
    comparison = stage(changes.compare_events(study["task_events"], incoming_records))
    tables = {
        "changes_by_run": changes.changes_by_run(comparison),
        "changed_cells": changes.changed_cells(comparison),
        "unreadable_files": get_unreadable_files(parsed).distinct(),
    }
    with output.publish() as version:
        run_changes = version.write_tables(tables)["changes_by_run"]
        return version.write_table(
            "changed_events", changes.changed_events(comparison, run_changes)
        )


def write_inventory(study: Study, output: Output) -> DataFrame:
    """Write and return the ``inventory`` of a study's sessions. Also write ``uncounted_paths``."""
    catalog = study.catalog

    def get_distinct_paths(table_name: str, files: DataFrame) -> DataFrame:
        return (
            study[table_name]
            .selectExpr("run_id AS path")
            .union(files.select("path"))
            .distinct()
        )

    loaded_files = audit_event_files(study["event_files"], catalog).where(
        "status = 'loaded'"
    )
    raw_runs = get_distinct_paths("trial_logs", study["raw_files"])
    locations_by_kind = {
        "raw_run": sessions.locate_raw_runs(raw_runs, study["run_sessions"], catalog),
        "event_table": sessions.locate_session_files(
            get_distinct_paths("task_events", loaded_files), catalog
        ),
        "scan": sessions.locate_session_files(
            study["scan_reports"].select("path").distinct(), catalog
        ),
    }
    tagged_dfs = (
        assign(df, kind=literal(kind)) for kind, df in locations_by_kind.items()
    )
    locations = stage(reduce(DataFrame.unionByName, tagged_dfs))
    tables = {
        "inventory": sessions.build_inventory(locations),
        "uncounted_paths": locations.where("task IS NULL").select("kind", "path"),
    }
    with output.publish() as version:
        return version.write_tables(tables)["inventory"]
