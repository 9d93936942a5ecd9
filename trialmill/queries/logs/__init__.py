"""Queries that read, validate, repair and clean raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill import tasks
from trialmill.operators import cleaning, columns, log_audits, runs
from trialmill.plans.event_etl import write_cleaned_tables
from trialmill.queries.common import load_logs_and_rules, create_output
from trialmill.scale.staging import stage
from trialmill.sources import raw_logs
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.study import Study

_ROW_KEY = ("run_id", "row_idx")


def scan_raw_logs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the raw CSV logs into typed, indexed rows. Writes ``unreadable_files``."""
    output_columns = (
        *("exp_id", "trial_id", "trial_type", "exp_stage"),
        *("time_elapsed", "block_duration", "stim_duration", "rt"),
        *("key_press", "correct_response", "correct", "condition", "ss_delay"),
        *("item_text", "response", "text"),
    )
    parsed_df = raw_logs.parse_raw_files(Study(spark, folder)["raw_files"])
    parsed_df = stage(
        parsed_df.select("path", "received_at", "status", "row_idx", *output_columns)
    )
    with create_output(spark, output).publish() as version:
        version.write_table("unreadable_files", get_unreadable_files(parsed_df))
    return raw_logs.extract_log_rows(parsed_df).select(
        *_ROW_KEY, "worker_id", *output_columns
    )


def raw_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw log file's versions, output names, validity and missing columns."""
    return raw_logs.build_file_manifest(Study(spark, folder)["raw_files"])


def validate_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each run's task and validation result. Writes ``runs`` and ``rejected_runs``."""
    study = Study(spark, folder)
    validation_df = runs.validate_runs(
        study["trial_logs"], study["run_repairs"], study.catalog
    )
    with create_output(spark, output).publish() as version:
        validation_df = version.write_table("runs", validation_df)
        version.write_table("rejected_runs", runs.rejected_runs(validation_df))
    return validation_df


def repair_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return log rows with times relative to the scan start and the configured repairs applied."""
    study = Study(spark, folder)
    repaired_df = runs.repair_runs(study["trial_logs"], study["run_repairs"])
    return repaired_df.select(*_ROW_KEY, "time_elapsed", "rt", "key_press", "correct")


def repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that may need a timing or response key repair, and whether one is configured."""
    study = Study(spark, folder)
    return log_audits.repair_candidates(study["trial_logs"], study["run_repairs"])


def key_swap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each Stroop run's accuracy as logged and with its response keys swapped."""
    return log_audits.key_swap_audit(Study(spark, folder)["trial_logs"])


def clean_logs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the trials of accepted runs. Writes a ``cleaned`` table per task and ``rejected_runs``."""
    return write_cleaned_tables(
        *load_logs_and_rules(spark, folder), create_output(spark, output)
    ).select(
        *_ROW_KEY,
        *("worker_id", "task", "experiment_exp_id", "trial_id"),
        *("time_elapsed", "block_duration", "rt", "key_press", "correct", "stopped"),
    )


def clean_logs_generic(spark: SparkSession, folder: str) -> DataFrame:
    """Clean logs from any task using only the default row and column drop rules."""
    study = Study(spark, folder)
    return cleaning.clean_any_logs(study["trial_logs"], study["drop_rules"]).select(
        *_ROW_KEY,
        "experiment_exp_id",
        "trial_id",
        "trial_type",
        "time_elapsed",
        "rt",
        "key_press",
    )


def derive_task_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean logs from any task and add derived columns, without validating or repairing runs."""
    study = Study(spark, folder)
    return cleaning.clean_any_logs(
        study["trial_logs"], study["drop_rules"], derive=True
    ).select(
        *(
            *_ROW_KEY,
            "experiment_exp_id",
            "trial_id",
            "time_elapsed",
            "key_press",
            "correct",
            "stopped",
        ),
        *(
            "action",
            "total_cards",
            "num_click_in_round",
            "loss_probability",
            "gain_probability",
        ),
        *(
            "ev",
            "risk",
            "cti",
            "switch_type",
            "cue_switch",
            "exp_stage",
            "problem_id",
            "condition",
        ),
    )


def null_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns would be dropped from or retained in each run's cleaned file."""
    return columns.null_column_profile(Study(spark, folder)["trial_logs"])


def movement_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time of each key press relative to the scan start."""
    return log_audits.movement_times(Study(spark, folder)["trial_logs"])


def normalise_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Replace synonyms in trial IDs, texts and responses with their canonical values."""
    logs_df = Study(spark, folder)["trial_logs"]
    return log_audits.normalise_synonyms(logs_df, ["trial_id", "text", "response"])


def normalise_rest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return rest runs with the scanner wait relabelled to match the trigger in other runs."""
    rest_df = log_audits.normalise_rest_runs(Study(spark, folder)["trial_logs"])
    return rest_df.select(*_ROW_KEY, "trial_id", "trial_type", "text", "response")


def fixation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expectancy task's fixation screens, flagging those that allowed a response."""
    return log_audits.fixation_flags(Study(spark, folder)["trial_logs"])


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the action, probabilities, expected value and risk for each card task screen."""
    return cleaning.task_features(
        *load_logs_and_rules(spark, folder, tasks=(tasks.CARDS,))
    ).select(
        *_ROW_KEY,
        *("action", "total_cards", "num_click_in_round"),
        *("loss_probability", "gain_probability", "ev", "risk"),
    )


def tower_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tower task screen with its corrected stage, problem ID and condition."""
    features_df = cleaning.task_features(
        *load_logs_and_rules(spark, folder, tasks=(tasks.TOWER,))
    )
    return features_df.select(
        *_ROW_KEY, "trial_id", "exp_stage", "problem_id", "condition"
    )
