"""End-to-end pipeline that runs the event ETL followed by quality control."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from trialmill.operators.cleaning import EtlRules
from trialmill.plans.behavior_qc import QualityControl, write_decisions
from trialmill.plans.event_etl import read_event_tables, store_event_tables
from trialmill.settings import EtlOptions, QcRules
from trialmill.sinks.outputs import Output
from trialmill.sources.study import Study


def run_study(
    study: Study,
    folder: str,
    options: EtlOptions = EtlOptions(),
    rules: QcRules = QcRules(),
    run_key: str | None = None,
) -> DataFrame:
    """Process parsed logs into a QC decision per subject and task, writing to ``etl`` and ``qc``.

    ``run_key`` identifies an input snapshot, like a scheduler's run ID. If the current events were
    built with the same key and options, a restart skips the ETL and resumes at quality control.
    """
    etl_output = Output(study.spark, f"{folder}/etl")
    marker = "_RUN_" + hashlib.sha256(repr((run_key, options)).encode()).hexdigest()
    if run_key is not None and etl_output.exists() and etl_output.current().has(marker):
        events = read_event_tables(etl_output.current())
    else:
        with etl_output.publish() as version:
            events = store_event_tables(
                version, study["trial_logs"], EtlRules.of(study, options)
            )
            version.mark(marker)

    cohort = events.drop("row_idx").withColumnRenamed("event_idx", "row_idx")
    with Output(study.spark, f"{folder}/qc").publish() as version:
        return write_decisions(version, QualityControl.of(study, rules, cohort))
