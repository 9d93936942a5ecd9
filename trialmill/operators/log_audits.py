"""Standalone audits and small transformations of raw logs, outside the main ETL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import assign, identifier, is_in, literal, aliased_columns
from trialmill.functions.text import normalize_value
from trialmill.functions.timing import MOVEMENT_TIME, TRIAL_START
from trialmill.functions.trials import OMITTED, swap_keys
from trialmill.operators import runs
from trialmill.operators.columns import rewrite_text_columns
from trialmill.operators.features import FIXATION
from trialmill.scale.groups import transform_per_run, group_by_run
from trialmill.scale.repeats import count_where, deduplicate_rows, share_where, tally
from trialmill.scale.windows import Windows
from trialmill.tasks import EXPECTANCY, REST, STROOP

# The two response keys that are known to be swapped in some runs.
SWAPPED_KEYS = (71, 82)


def _filter_by_label(logs: DataFrame, label: str) -> DataFrame:
    return logs.where(f"endswith(run_id, {literal(f'_{label}.csv')})")


def repair_candidates(
    logs: DataFrame, repairs: DataFrame, keys: tuple[int, int] = SWAPPED_KEYS
) -> DataFrame:
    """Find runs that may need a repair, and flag those already covered by the repair list.

    A response time below -1 is reported as ``clock_fault``. More incorrect than correct responses
    on trials involving only the two ``keys`` is reported as ``swapped_keys``.
    """
    in_key_pair = f"{is_in('key_press', keys)} AND {is_in('correct_response', keys)}"
    counts = tally(
        logs.where(f"{runs.CLOCK_FAULT} OR {in_key_pair}"),
        fault=runs.CLOCK_FAULT,
        crossed=f"IF({in_key_pair}, key_press != correct_response, NULL)",
    )

    def build_finding(name: str, evidence: str, counterevidence: str) -> str:
        return f"""struct('{name}' AS finding, {count_where(evidence)} AS n_rows,
                          min(IF({evidence}, first_row_idx, NULL)) AS first_row_idx,
                          {count_where(counterevidence)} AS n_against)"""

    clock_finding = build_finding("clock_fault", "fault", "false")
    swap_finding = build_finding("swapped_keys", "crossed", "NOT crossed")
    findings = (
        counts.groupBy("run_id")
        .agg(*aliased_columns(findings=f"array({clock_finding}, {swap_finding})"))
        .selectExpr("run_id", "inline(findings)")
        .where("n_rows > n_against")
    )
    has_repair = """IF(finding = 'clock_fault', _repair.rebuild_clock <=> true,
                   _repair.key_a IS NOT NULL AND _repair.key_b IS NOT NULL)"""
    findings = findings.join(runs.build_repair_lookup(repairs), "run_id", "left")
    return assign(findings, listed=has_repair).drop("n_against", "_repair")


def key_swap_audit(logs: DataFrame, keys: tuple[int, int] = SWAPPED_KEYS) -> DataFrame:
    """Compute accuracy on answered Stroop test trials, as logged and with ``keys`` swapped."""
    answered_trials = _filter_by_label(logs, STROOP).where(
        f"exp_stage = 'test' AND condition IN ('congruent', 'incongruent') AND NOT {OMITTED}"
    )
    counts = tally(
        answered_trials,
        "condition",
        logged="key_press = correct_response",
        swapped=f"{swap_keys('key_press', *map(literal, keys))} = correct_response",
    )
    return counts.groupBy("run_id", "condition").agg(
        *aliased_columns(
            n_trials="sum(n)",
            accuracy_logged=share_where("logged"),
            accuracy_swapped=share_where("swapped"),
        )
    )


def movement_times(logs: DataFrame) -> DataFrame:
    """Compute each screen's onset and key press time, in ms from the unrepaired scan start."""

    def compute_times(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows.annotate(
            df, _scan_start=runs.SCAN_START, _n_triggers=runs.N_TRIGGERS
        )
        df = df.where("_n_triggers > 0 AND rt IS NOT NULL")
        return assign(df, time_elapsed="time_elapsed - _scan_start").select(
            "run_id",
            "row_idx",
            *aliased_columns(
                trial_start=TRIAL_START,
                movement_time=MOVEMENT_TIME,
                responded="rt >= 0",
            ),
        )

    timing_df = logs.where(f"rt IS NOT NULL OR trial_id = '{runs.TRIGGER}'")
    return transform_per_run(
        timing_df.select(*runs.CONTEXT_INPUT_COLUMNS), compute_times
    )


def normalise_synonyms(
    logs: DataFrame, columns: Sequence[str], loose: bool = False
) -> DataFrame:
    """Replace synonyms in text ``columns`` with their canonical values, and count the changes."""
    values = {name: normalize_value(identifier(name), loose) for name in columns}
    change_flags = (
        f"int(NOT {identifier(name)} <=> {value})" for name, value in values.items()
    )
    return deduplicate_rows(logs, columns).select(
        "run_id",
        "row_idx",
        *aliased_columns(**values, n_changed=" + ".join(change_flags)),
    )


def normalise_rest_runs(logs: DataFrame) -> DataFrame:
    """Return the rows of rest runs, with ``scanner_wait`` replaced by the standard trigger ID."""
    is_rest = f"coalesce(experiment_exp_id, {paths.log_label('run_id')}) = '{REST}'"
    groups = group_by_run(logs)
    rest_run_ids = (
        runs.summarise_runs(logs, groups.with_windows).where(is_rest).select("run_id")
    )
    rest_logs = groups.in_order(
        groups.join(logs, rest_run_ids, "left_semi"), lambda df, _: df
    )
    replacements = rewrite_text_columns(
        rest_logs, lambda col: f"replace({col}, 'scanner_wait', '{runs.TRIGGER}')"
    )
    return assign(rest_logs, **replacements)


def fixation_flags(logs: DataFrame) -> DataFrame:
    """Return the expectancy task's fixation screens, flagged where a response was possible."""
    screens = _filter_by_label(logs, EXPECTANCY).where("trial_id = 'fixation'")
    return deduplicate_rows(
        assign(screens, fixation=FIXATION), ["possible_responses", "fixation"]
    )
