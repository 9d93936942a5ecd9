"""Queries that build, store, export and load event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill import tasks
from trialmill.operators import events
from trialmill.operators.cleaning import EtlRules
from trialmill.plans import event_etl
from trialmill.plans.stores import CohortStore, EventStore
from trialmill.queries.common import (
    resolve_output_folder,
    load_logs_and_rules,
    create_output,
)
from trialmill.scale.staging import stage
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.event_files import (
    audit_event_files,
    extract_event_rows,
    parse_event_files,
)
from trialmill.sources.study import Study

_TIME_COLUMNS = ("onset", "duration", "response_time")
_TRIAL_COLUMNS = ("run_id", "row_idx", *_TIME_COLUMNS, "worker_id", "key_press")
_STOP_TRIAL_COLUMNS = (
    *_TRIAL_COLUMNS,
    "trial_type",
    "correct_response",
    "stopped",
    "ss_delay",
)
COMMON_COLUMNS = (
    *("run_id", "event_idx", "worker_id", "task", "experiment_exp_id"),
    *(*_TIME_COLUMNS, "key_press", "trial_id", "trial_type"),
)


def event_etl_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the full ETL, from raw CSV logs to cleaned logs and event files for each run."""
    study = Study(spark, folder)
    rules = EtlRules.of(study)
    target = create_output(spark, output)
    return event_etl.run_event_etl(study["raw_files"], rules, target).select(
        *COMMON_COLUMNS
    )


def build_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build events for all ten tasks from parsed logs. Writes a table per task and run reports."""
    events_df = event_etl.write_event_tables(
        *load_logs_and_rules(spark, folder), create_output(spark, output)
    )
    return events_df.select(*COMMON_COLUMNS)


def build_events_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for all ten tasks, correcting the known errors in card and tower events."""
    events_df = events.build_events(*load_logs_and_rules(spark, folder, corrected=True))
    return events_df.select(*COMMON_COLUMNS, "risk")


def runs_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run that produces no events, with the reason."""
    logs_df, rules = load_logs_and_rules(spark, folder)
    events_df = events.build_events(logs_df, rules)
    return events.runs_without_events(rules.verdicts_of(logs_df), events_df)


def _build_task_events(spark: SparkSession, folder: str, task: str) -> DataFrame:
    return events.build_events(*load_logs_and_rules(spark, folder, tasks=(task,)))


def events_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for the attention task."""
    events_df = _build_task_events(spark, folder, tasks.ATTENTION)
    return events_df.select(
        *_TRIAL_COLUMNS, "correct_response", "correct", "cue", "flanker_type"
    )


def events_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for the card task, splitting each pause into feedback and inter-trial interval."""
    return _build_task_events(spark, folder, tasks.CARDS).select(
        *(
            "run_id",
            "row_idx",
            "part",
            *_TIME_COLUMNS,
            "worker_id",
            "key_press",
            "trial_id",
        ),
        *("action", "total_cards", "gain_amount", "loss_amount"),
        *("gain_probability", "loss_probability", "ev", "risk", "clicked_on_loss_card"),
    )


def events_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for the delay-discounting task."""
    return _build_task_events(spark, folder, tasks.DISCOUNT).select(
        *_TRIAL_COLUMNS,
        "trial_type",
        "choice",
        "small_amount",
        "large_amount",
        "later_delay",
    )


def events_expectancy(spark: SparkSession, folder: str) -> DataFrame:
    """Build cue and probe events for the expectancy task."""
    events_df = _build_task_events(spark, folder, tasks.EXPECTANCY)
    return events_df.select(
        *_TRIAL_COLUMNS, "trial_id", "trial_type", "correct_response", "correct"
    )


def events_motor_stop(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build events for the selective stop task, labelled by each run's critical response key.

    Writes the events and the run reports, which list runs whose response keys cannot be determined.
    """
    logs_df, rules = load_logs_and_rules(spark, folder, tasks=(tasks.MOTOR_STOP,))
    validation_df = rules.verdicts_of(rules.candidates(logs_df))
    with create_output(spark, output).publish() as version:
        events_df = version.write_table(
            "events", events.build_events(logs_df, rules).select(*_STOP_TRIAL_COLUMNS)
        )
        event_etl.write_run_reports(version, validation_df, events_df)
    return events_df


def events_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for the stop-signal task."""
    return _build_task_events(spark, folder, tasks.STOP).select(*_STOP_TRIAL_COLUMNS)


def events_stroop(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for the Stroop task."""
    events_df = _build_task_events(spark, folder, tasks.STROOP)
    return events_df.select(
        *_TRIAL_COLUMNS, "trial_type", "correct_response", "correct", "stim_color"
    )


def events_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Build events for the questionnaire, with question IDs from the codebook."""
    events_df = _build_task_events(spark, folder, tasks.QUESTIONNAIRE)
    return events_df.select(
        *_TRIAL_COLUMNS, "trial_type", "exp_stage", "item_text", "coded_response"
    )


def events_switching(spark: SparkSession, folder: str) -> DataFrame:
    """Build task-switching events, with cue-target intervals, switch types and block start flags."""
    return _build_task_events(spark, folder, tasks.SWITCHING).select(
        *(
            *_TRIAL_COLUMNS,
            "correct",
            "cti",
            "task_switch",
            "cue_switch",
            "switch_type",
        ),
        *("first_trial_of_block", "stim_color"),
    )


def events_tower(spark: SparkSession, folder: str) -> DataFrame:
    """Build tower task events, indexed by onset, with planning moves and inserted pauses."""
    return _build_task_events(spark, folder, tasks.TOWER).select(
        *("run_id", "event_idx", "row_idx", *_TIME_COLUMNS, "worker_id", "key_press"),
        *("trial_id", "exp_stage", "condition", "problem_id", "planning"),
    )


def refresh_event_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split_at: str = "2024-03-01",
) -> DataFrame:
    """Load logs into an event store in two batches, split at a UTC date, and return its summary."""
    logs_df, rules = load_logs_and_rules(spark, folder)
    store = EventStore(spark, resolve_output_folder(spark, output))
    before_cutoff = f"received_at < TIMESTAMP_LTZ '{split_at} 00:00:00Z'"
    store.load(logs_df.where(before_cutoff), rules)
    store.load(logs_df.where(f"NOT {before_cutoff}"), rules)
    return store.summary()


def merge_event_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialise the cohort store, upsert new and redelivered event files, and summarise its runs."""
    study = Study(spark, folder)
    store = CohortStore(spark, resolve_output_folder(spark, output))
    store.start(study["task_events"])
    store.merge(study["event_files"], study.catalog)
    return store.summary()


def scan_event_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered event files for all tasks into one table. Writes ``unreadable_files``."""
    study = Study(spark, folder)
    parsed_df = stage(parse_event_files(study["event_files"], study.catalog))
    with create_output(spark, output).publish() as version:
        version.write_table(
            "unreadable_files", get_unreadable_files(parsed_df).distinct()
        )
    return extract_event_rows(parsed_df).select(
        *(
            "run_id",
            "task",
            "row_idx",
            "worker_id",
            *_TIME_COLUMNS,
            "trial_id",
            "trial_type",
        ),
        *("key_press", "correct_response", "correct", "stopped", "ss_delay", "cti"),
    )


def event_file_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each event file is loaded or why it is skipped. Writes ``files_not_loaded``."""
    study = Study(spark, folder)
    with create_output(spark, output).publish() as version:
        audit_df = version.write_table(
            "files", audit_event_files(study["event_files"], study.catalog)
        )
        not_loaded_df = audit_df.where("status != 'loaded'").selectExpr(
            "path", "status AS reason"
        )
        version.write_table("files_not_loaded", not_loaded_df)
    return audit_df


def export_event_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the stored events as one TSV file per run and return the exported rows."""
    events_df = Study(spark, folder)["task_events"]
    return event_etl.export_event_files(events_df, create_output(spark, output)).select(
        *("run_id", "event_idx", *_TIME_COLUMNS, "worker_id", "trial_id", "trial_type"),
        *("key_press", "correct", "stopped", "ss_delay", "gain_probability"),
    )
