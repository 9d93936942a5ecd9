"""Row-level lineage from the logs through the event ETL and quality control."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trialmill.functions.sql import is_in, aliased_columns
from trialmill.functions.timing import DURING_SCAN
from trialmill.operators import cleaning, events, runs
from trialmill.operators.cleaning import EtlRules
from trialmill.operators.truncation import flag_removed_events
from trialmill.plans.behavior_qc import QualityControl
from trialmill.plans.event_etl import add_missing_event_columns
from trialmill.scale.groups import group_by_run
from trialmill.scale.staging import stage
from trialmill.settings import EtlOptions, QcRules
from trialmill.sinks.outputs import Output
from trialmill.sources.schemas import EVENT_FILE_SCHEMA
from trialmill.sources.study import Study
from trialmill.tasks import SWITCHING, TOWER

_ROW_KEY = ["run_id", "row_idx"]


def trace_row_lineage(
    study: Study,
    output: Output,
    options: EtlOptions = EtlOptions(),
    rules: QcRules = QcRules(),
) -> DataFrame:
    """Write and return ``row_fates``, the outcome of each distinct log row. Also write ``fate_counts``.

    Each row lists the ``event_idxs`` derived from it and counts the truncated and retained events.
    Its ``fate`` is the first match, in order: its run's status, unless that is ``ok``;
    ``task_not_processed``; ``not_a_trial``; ``untimed``; ``before_scan``; ``block_marker``;
    ``no_stop_or_ignore``, for a selective stop run without such trials; ``truncated``, if truncation
    removed all its events; ``excluded``; ``retained``.
    """
    logs = study["trial_logs"]
    etl_rules = EtlRules.of(study, options)
    run_groups = group_by_run(logs)
    events_df = run_groups.in_order(
        etl_rules.candidates(logs), partial(events.raw_to_events, rules=etl_rules)
    )
    cohort = add_missing_event_columns(events_df).selectExpr(
        "run_id",
        "event_idx AS row_idx",
        "row_idx AS log_row",
        "task",
        *EVENT_FILE_SCHEMA,
    )
    event_outcomes = _get_event_qc_outcomes(
        QualityControl.of(study, rules, stage(cohort))
    )
    projected_logs = logs.select("worker_id", "trial_type", *runs.CONTEXT_INPUT_COLUMNS)
    flagged_logs = run_groups.in_order(
        projected_logs, partial(cleaning.mark_trials, rules=etl_rules)
    )
    lineage_columns = aliased_columns(
        fate=_row_outcome_sql(options),
        event_idxs="coalesce(event_idxs, array())",
        n_cut="coalesce(n_cut, 0)",
        n_retained="coalesce(n_retained, 0)",
    )
    flagged_logs, event_outcomes = run_groups.row_by_row(flagged_logs, event_outcomes)
    lineage = flagged_logs.join(
        _aggregate_outcomes_by_row(event_outcomes), _ROW_KEY, "left"
    ).select(*_ROW_KEY, "worker_id", "task", *lineage_columns)
    with output.publish() as version:
        row_outcomes = version.write_table("row_fates", lineage)
        version.write_report(
            "fate_counts", count_row_outcomes(row_outcomes), ["task", "fate"]
        )
    return row_outcomes


def count_row_outcomes(row_outcomes: DataFrame) -> DataFrame:
    """Count log rows and their events by task and outcome."""
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_events="sum(size(event_idxs))",
        n_cut="sum(n_cut)",
        n_retained="sum(n_retained)",
    )
    return row_outcomes.groupBy("task", "fate").agg(*aggregations)


def _get_event_qc_outcomes(qc: QualityControl) -> DataFrame:
    """Return each event's quality control outcome. ``row_idx`` identifies its source log row."""
    flagged_events = flag_removed_events(
        qc.screening.cohort, qc.screening.triage, qc.ledger
    )
    return flagged_events.selectExpr(
        "run_id", "log_row AS row_idx", "row_idx AS event_idx", "is_cut", "is_dropped"
    )


def _aggregate_outcomes_by_row(event_outcomes: DataFrame) -> DataFrame:
    """Collect each log row's event indices (one or two) and count its truncated and retained events."""
    aggregations = aliased_columns(
        event_idxs="sort_array(collect_list(event_idx))",
        n_cut="count_if(is_cut)",
        n_retained="count_if(NOT is_cut AND NOT is_dropped)",
    )
    return event_outcomes.groupBy(*_ROW_KEY).agg(*aggregations)


def _row_outcome_sql(options: EtlOptions) -> str:
    return f"""CASE WHEN status != 'ok' THEN status
                    WHEN NOT {is_in("task", options.tasks)} THEN 'task_not_processed'
                    WHEN NOT is_trial THEN 'not_a_trial'
                    WHEN task != '{TOWER}' AND time_elapsed IS NULL THEN 'untimed'
                    WHEN task != '{TOWER}' AND NOT {DURING_SCAN} THEN 'before_scan'
                    WHEN event_idxs IS NULL AND task = '{SWITCHING}' THEN 'block_marker'
                    WHEN event_idxs IS NULL THEN 'no_stop_or_ignore'
                    WHEN n_cut = size(event_idxs) THEN 'truncated'
                    WHEN n_retained = 0 THEN 'excluded'
                    ELSE 'retained' END"""
