"""Change detection between the stored events and a new release."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, aliased_columns, named_struct
from trialmill.scale.groups import group_by_run
from trialmill.scale.repeats import deduplicate_rows
from trialmill.sources.event_files import EVENT_TSV
from trialmill.sources.schemas import EVENT_FILE_SCHEMA

# Numeric differences within this tolerance come from formatting and do not count as changes.
TOLERANCE = 1e-6
CHANGE_TYPES = ("added", "removed", "changed", "unchanged")

_EVENT_KEYS = ["run_id", "row_idx"]


def _cell_diff(name: str) -> str:
    old, new = f"old.{name}", f"new.{name}"
    if EVENT_FILE_SCHEMA[name] == "double":
        is_changed = (
            f"coalesce(abs({old} - {new}) > {literal(TOLERANCE)}, NOT {old} <=> {new})"
        )
    else:
        # In a file, a stored string that matches a null marker is indistinguishable from null.
        is_changed = f"NOT {EVENT_TSV.text(old) if EVENT_FILE_SCHEMA[name] == 'string' else old} <=> {new}"
    diff_struct = named_struct(
        column_name=literal(name),
        old_value=f"string({old})",
        new_value=f"string({new})",
    )
    return f"IF({is_changed}, {diff_struct}, NULL)"


def compare_events(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Diff incoming events against the same runs' stored events that have a non-null ``worker_id``.

    Each row has one of the ``CHANGE_TYPES``, both onsets, and its changed ``cells`` sorted by column name.
    """
    stored_df = stored_df.where("worker_id IS NOT NULL")
    matched_df = group_by_run(stored_df).join(
        stored_df, incoming_df.select("run_id").distinct(), "left_semi"
    )
    row_struct = f"struct({', '.join(EVENT_FILE_SCHEMA)})"
    old_df = deduplicate_rows(matched_df, list(EVENT_FILE_SCHEMA)).select(
        *_EVENT_KEYS, *aliased_columns(old=row_struct)
    )
    joined_df = old_df.join(
        incoming_df.select(*_EVENT_KEYS, *aliased_columns(new=row_struct)),
        _EVENT_KEYS,
        "full",
    )
    cell_diffs = (
        f"array_compact(array({', '.join(map(_cell_diff, sorted(EVENT_FILE_SCHEMA)))}))"
    )
    diff_df = assign(
        joined_df, cells=f"IF(old IS NULL OR new IS NULL, array(), {cell_diffs})"
    )
    change_type = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN size(cells) > 0 THEN 'changed' ELSE 'unchanged' END"""
    output_columns = aliased_columns(
        change=change_type, onset_before="old.onset", onset_after="new.onset"
    )
    return diff_df.select(*_EVENT_KEYS, *output_columns, "cells")


def changes_by_run(diff_df: DataFrame) -> DataFrame:
    """Count each run's events by change type, and flag entirely new runs with ``is_new``."""
    counts = {
        f"n_{change_type}": f"count_if(change = '{change_type}')"
        for change_type in CHANGE_TYPES
    }
    return diff_df.groupBy("run_id").agg(
        *aliased_columns(is_new="every(change = 'added')", **counts)
    )


def changed_events(diff_df: DataFrame, run_summary_df: DataFrame) -> DataFrame:
    """Build the change log of added, removed and changed events. Events of new runs get ``new_run``."""
    changed_df = diff_df.where("change != 'unchanged'")
    return (
        group_by_run(changed_df)
        .join(changed_df, run_summary_df.select("run_id", "is_new"), "left")
        .select(
            *_EVENT_KEYS,
            *aliased_columns(
                change="IF(is_new, 'new_run', change)",
                changed_columns="cells.column_name",
            ),
            *("onset_before", "onset_after"),
        )
    )


def changed_cells(diff_df: DataFrame) -> DataFrame:
    """Return one row per changed cell, with its old and new values as strings."""
    return diff_df.selectExpr(*_EVENT_KEYS, "inline(cells)")
