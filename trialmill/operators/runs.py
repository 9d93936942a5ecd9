"""Task identification, validation and clock repair for raw runs.

Functions that take ``windows`` are steps for ``transform_per_run``. When chained within one call,
they share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from trialmill.functions import bits, paths
from trialmill.functions.sql import (
    assign,
    assign_once,
    literal,
    aliased_columns,
    translate,
)
from trialmill.functions.text import to_score
from trialmill.functions.trials import KEY_IS_CORRECT, swap_keys
from trialmill.scale.groups import transform_per_run, group_by_run
from trialmill.scale.repeats import ROWS_PER_SEGMENT, build_row_bitmaps
from trialmill.scale.windows import (
    WindowMeasure,
    Lag,
    RunningSum,
    GroupAggregate,
    Windows,
)
from trialmill.tasks import REST, SWITCHING, TaskCatalog

TRIGGER = "fmri_trigger_wait"
CLOCK_FAULT = "rt < -1"

_IS_TRIGGER = f"trial_id = {literal(TRIGGER)}"
N_TRIGGERS = GroupAggregate(f"count_if({_IS_TRIGGER})")
# The scanner sends triggers while it calibrates; the last one starts the scan.
SCAN_START = GroupAggregate(f"max_by(time_elapsed, IF({_IS_TRIGGER}, row_idx, NULL))")


def _from_scan_start(time_col: str) -> str:
    return f"({time_col} - _scan_start - coalesce(_repair.offset_ms, 0))"


_IS_REBUILT = "_repair.rebuild_clock AND row_idx >= _first_fault"
_CLOCK_INCREMENT = f"IF(row_idx = _first_fault, {_from_scan_start('_previous_time')}, 0) + block_duration"

# Per-run window measures, followed by those that depend on them. Spark prunes any that are unused.
_CONTEXT = {
    "_scan_start": SCAN_START,
    "_n_triggers": N_TRIGGERS,
    "_first_row": GroupAggregate("min(row_idx)"),
    "_first_fault": GroupAggregate(f"min(IF({CLOCK_FAULT}, row_idx, NULL))"),
    "_spare_cues": GroupAggregate(
        "sum(CASE trial_id WHEN 'cue' THEN 1 WHEN 'stim' THEN -1 ELSE 0 END)"
    ),
    "_previous_time": Lag("time_elapsed"),
    "_previous_id": Lag("exp_id"),
}
_LATER_CONTEXT = {
    # Read the task ID from the second-to-last row; the last row may belong to the session itself.
    "_logged_id": GroupAggregate("max_by(_previous_id, row_idx)"),
    "_clock": RunningSum(f"IF({_IS_REBUILT}, {_CLOCK_INCREMENT}, NULL)"),
    "_lost_ticks": RunningSum(
        f"IF({_IS_REBUILT} AND {_CLOCK_INCREMENT} IS NULL, 1, 0)"
    ),
}
_LOGGED_ID = "replace(_logged_id, '__fmri')"
CONTEXT_INPUT_COLUMNS = (
    "run_id row_idx exp_id trial_id time_elapsed block_duration rt".split()
)
WORKING_COLUMNS = (*_CONTEXT, *_LATER_CONTEXT, "_repair")


def build_repair_lookup(repairs: DataFrame) -> DataFrame:
    """Build a deduplicated lookup from ``run_id`` to its ``_repair`` struct."""
    repair_struct = "struct(offset_ms, rebuild_clock, key_a, key_b) AS _repair"
    return repairs.selectExpr("run_id", repair_struct).distinct()


def attach_repairs(df: DataFrame, windows: Windows, repairs: DataFrame) -> DataFrame:
    """Add ``_repair`` if missing. The list grows with the study, so join on the existing grouping."""
    return (
        df
        if "_repair" in df.columns
        else windows.attach(df, build_repair_lookup(repairs))
    )


def add_run_context(
    df: DataFrame,
    windows: Windows,
    context: Mapping[str, WindowMeasure] | None = None,
    later_context: Mapping[str, WindowMeasure] | None = None,
) -> DataFrame:
    """Add the window columns used by ``add_run_status`` and ``repair_clock``.

    Repairs must already be attached. Any extra measures are computed in the same two windows.
    """
    df = windows.annotate(df, **_CONTEXT, **(context or {}))
    return windows.annotate(df, **_LATER_CONTEXT, **(later_context or {}))


def read_exp_id(
    df: DataFrame,
    windows: Windows,
    context: Mapping[str, WindowMeasure] | None = None,
    later_context: Mapping[str, WindowMeasure] | None = None,
) -> DataFrame:
    """Add the logged ``experiment_exp_id``, without validation, and any extra window measures."""
    df = windows.annotate(df, _previous_id=_CONTEXT["_previous_id"], **(context or {}))
    df = windows.annotate(
        df, _logged_id=_LATER_CONTEXT["_logged_id"], **(later_context or {})
    )
    return assign(df, experiment_exp_id=_LOGGED_ID).drop("_previous_id", "_logged_id")


def add_run_status(df: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Add the run's ``experiment_exp_id``, ``task`` and ``status``; see ``validate_runs``."""
    id_from_path = translate(
        paths.log_label("run_id"), {e.label: e.exp_id for e in catalog}
    )
    df = assign_once(df, experiment_exp_id=f"coalesce({_LOGGED_ID}, {id_from_path})")
    df = assign(
        df, task=translate("experiment_exp_id", {e.exp_id: e.task for e in catalog})
    )
    label = translate("task", {entry.task: entry.label for entry in catalog})
    status = f"""CASE WHEN task IS NULL THEN 'unknown_task'
                      WHEN task = '{REST}' THEN 'rest'
                      WHEN _n_triggers = 0 THEN 'no_trigger'
                      WHEN _repair.rebuild_clock AND _first_fault = _first_row THEN 'bad_clock'
                      WHEN NOT contains(run_id, {label}) THEN 'name_mismatch'
                      WHEN task = '{SWITCHING}' AND _spare_cues != 0 THEN 'unpaired_cues'
                      ELSE 'ok' END"""
    return assign_once(df, status=status)


def summarise_runs(
    logs: DataFrame, apply_windows: Callable[..., DataFrame] | None = None
) -> DataFrame:
    """Return one row per run with the inputs to ``add_run_status`` and the logged ``experiment_exp_id``.

    Rows are compressed into bitmaps before the shuffle. ``apply_windows`` runs the window steps
    on them and defaults to ``group_by_run(logs).with_windows``.
    """
    bitmaps = build_row_bitmaps(
        logs,
        "exp_id",
        triggers=_IS_TRIGGER,
        cues="trial_id = 'cue'",
        stims="trial_id = 'stim'",
        faults=CLOCK_FAULT,
    )

    def last_row_idx(bitmap: str) -> str:
        return f"IF({bitmap} = 0, NULL, stretch * {ROWS_PER_SEGMENT} + {bits.highest_set_bit(bitmap)})"

    def first_row_idx(bitmap: str) -> str:
        return f"IF({bitmap} = 0, NULL, stretch * {ROWS_PER_SEGMENT} + {bits.lowest_set_bit(bitmap)})"

    def aggregate_bitmaps(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows.ordered_by("stretch").annotate(
            df, _last=GroupAggregate(f"max({last_row_idx('rows')})")
        )
        last_bit = f"shiftleft(1L, {bits.highest_set_bit('rows')})"
        df = assign(
            df, earlier=f"IF({last_row_idx('rows')} = _last, rows ^ {last_bit}, rows)"
        )
        aggregates = aliased_columns(
            _n_rows="sum(bit_count(rows))",
            _n_triggers="sum(bit_count(triggers))",
            _spare_cues="sum(bit_count(cues) - bit_count(stims))",
            _first_row=f"min({first_row_idx('rows')})",
            _first_fault=f"min({first_row_idx('faults')})",
            _logged_id=f"max_by(exp_id, {last_row_idx('earlier')})",
        )
        return df.groupBy("run_id").agg(*aggregates)

    summaries = (apply_windows or group_by_run(logs).with_windows)(
        bitmaps, aggregate_bitmaps
    )
    return assign(summaries, experiment_exp_id=_LOGGED_ID)


def repair_clock(df: DataFrame) -> DataFrame:
    """Align times to the scan start and, if ``rebuild_clock`` is set, rebuild them from the first fault.

    Rebuilt times are a running sum of screen durations, so a null propagates to all later rows.
    """
    rebuilt_time = "IF(_lost_ticks = 0, _clock, NULL)"
    logged_time = _from_scan_start("time_elapsed")
    return assign(df, time_elapsed=f"IF({_IS_REBUILT}, {rebuilt_time}, {logged_time})")


def repair_keys(df: DataFrame) -> DataFrame:
    """Convert ``correct`` to a number. For runs with a key repair, undo the swap and rescore."""
    has_key_swap = "_repair.key_a IS NOT NULL AND _repair.key_b IS NOT NULL"
    swapped_key = swap_keys("key_press", "_repair.key_a", "_repair.key_b")
    df = assign(df, key_press=f"IF({has_key_swap}, {swapped_key}, key_press)")
    return assign(
        df, correct=f"IF({has_key_swap}, {KEY_IS_CORRECT}, {to_score('correct')})"
    )


def validate_runs(
    logs: DataFrame,
    repairs: DataFrame,
    catalog: TaskCatalog,
    apply_windows: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Return each run's task and ``status``, so that an invalid run does not have to fail the job.

    The task is read from the log, falling back to the file name. The status is the first match
    among: ``unknown_task``; ``rest``; ``no_trigger``; ``bad_clock`` (the clock would be rebuilt
    from the very first row); ``name_mismatch`` (the path lacks the task's label);
    ``unpaired_cues`` (task switching only); ``ok``. See ``summarise_runs`` for ``apply_windows``.
    """
    summaries = summarise_runs(logs, apply_windows).join(
        build_repair_lookup(repairs), "run_id", "left"
    )
    return add_run_status(summaries.drop("experiment_exp_id"), catalog).selectExpr(
        "run_id", "experiment_exp_id AS exp_id", "task", "status", "_n_rows AS n_rows"
    )


def rejected_runs(run_statuses: DataFrame) -> DataFrame:
    """Return the runs to quarantine. Rest runs have no trials but are still valid."""
    return run_statuses.where("status NOT IN ('ok', 'rest')").withColumnRenamed(
        "status", "reason"
    )


def repair_runs(logs: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the rows of all runs that have a trigger, with clocks aligned and repairs applied."""

    def apply_repairs(df: DataFrame, windows: Windows) -> DataFrame:
        df = add_run_context(repair_keys(attach_repairs(df, windows, repairs)), windows)
        return repair_clock(df.where("_n_triggers > 0")).drop(*WORKING_COLUMNS)

    return transform_per_run(logs, apply_repairs)
