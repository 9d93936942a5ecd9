"""Build design matrices for fMRI models from released events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.operators import design
from trialmill.scale.staging import stage
from trialmill.sinks.outputs import Output
from trialmill.sources.scan_reports import read_scans


def write_design_matrices(
    events: DataFrame,
    scan_reports: DataFrame,
    output: Output,
    repetition_time: float = design.REPETITION_TIME,
) -> DataFrame:
    """Write ``design_matrices`` and ``runs_without_design``, and write and return ``regressors``.

    ``repetition_time`` is the time between consecutive volumes, in seconds.
    """
    modelled_events = stage(design.modelled_events(events))
    regressors = stage(
        design.list_regressors(modelled_events, read_scans(scan_reports, ["size_t"]))
    )
    valid_regressors = regressors.where("reason IS NULL").drop("reason")
    tables = {
        "design_matrices": design.design_matrices(
            modelled_events, valid_regressors, repetition_time
        ),
        "runs_without_design": regressors.select("run_id", "reason")
        .dropna()
        .distinct(),
    }
    with output.publish() as version:
        regressor_stats = design.describe_regressors(
            version.write_tables(tables)["design_matrices"]
        )
        return version.write_table(
            "regressors",
            valid_regressors.join(regressor_stats, ["run_id", "regressor"]),
        )
