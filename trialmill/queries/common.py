"""Input and output helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.cleaning import EtlRules
from trialmill.operators.cohort import Cohort
from trialmill.scale.staging import create_scratch_folder
from trialmill.settings import EtlOptions
from trialmill.sinks.outputs import Output
from trialmill.sources.study import Study


def load_cohort(spark: SparkSession, folder: str) -> Cohort:
    return Cohort.of(Study(spark, folder)["task_events"])


def load_logs_and_rules(
    spark: SparkSession, folder: str, **options
) -> tuple[DataFrame, EtlRules]:
    """Load a study's parsed logs and build its ETL rules from the given ``EtlOptions`` arguments."""
    study = Study(spark, folder)
    return study["trial_logs"], EtlRules.of(study, EtlOptions(**options))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return str(output) if output else create_scratch_folder(spark)


def create_output(spark: SparkSession, output: str | None) -> Output:
    return Output(spark, resolve_output_folder(spark, output))
