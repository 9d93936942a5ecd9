"""Behavioural quality control: derive exclusions and retention reports from events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from trialmill.functions.sql import translate
from trialmill.operators import exclusions, retention, sheets
from trialmill.operators.cohort import Cohort, upsert_runs
from trialmill.operators.exclusions import BEHAVIOR, FLAG_KEYS, SCAN_REVIEW
from trialmill.operators.scores import unpaired_plans
from trialmill.operators.truncation import apply_truncations
from trialmill.plans.screening import ScreeningPipeline
from trialmill.scale.groups import add_row_numbers
from trialmill.scale.repeats import deduplicate_rows
from trialmill.scale.staging import checkpoint, run_concurrently, stage
from trialmill.settings import QcRules
from trialmill.sinks.outputs import Output, OutputVersion
from trialmill.sinks.wide_csv import write_wide_csv
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.event_files import (
    extract_event_rows,
    parse_event_files,
    get_skipped_files,
)
from trialmill.sources.review_sheet import (
    build_failed_scan_flags,
    find_unidentified_failures,
)
from trialmill.sources.study import Study
from trialmill.tasks import SUBJECT_TASK_KEY


@dataclass(frozen=True)
class QualityControl:
    """A screened cohort together with its manual behaviour flags and scan reviews."""

    screening: ScreeningPipeline
    manual_flags: DataFrame
    scan_reviews: DataFrame
    tasks: Sequence[str]

    @classmethod
    def of(
        cls, study: Study, rules: QcRules = QcRules(), events: DataFrame | None = None
    ) -> QualityControl:
        """Create an instance from a study's stored events, or from ``events`` if provided."""
        cohort = Cohort.of(study["task_events"] if events is None else events)
        tasks = study.catalog.behavior_tasks
        return cls(
            ScreeningPipeline(cohort, rules),
            study["manual_flags"],
            study["scan_reviews"],
            tasks,
        )

    def under(self, rules: QcRules) -> QualityControl:
        """Return a copy with the same cohort and ratings but different rules."""
        return replace(self, screening=ScreeningPipeline(self.screening.cohort, rules))

    def missing_data(self) -> DataFrame:
        screening = self.screening
        return exclusions.missing_data_flags(
            screening.final_scores, screening.subjects, self.tasks
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """All exclusion reasons per subject and task, with the stage that first reported each."""
        rules = self.screening.rules
        behavior_flags = (
            self.manual_flags,
            self.missing_data(),
            exclusions.stop_task_flags(self.screening.final, rules),
            exclusions.triage_flags(self.screening.triage, rules),
        )
        flags_by_stage = {
            BEHAVIOR: reduce(
                DataFrame.unionByName,
                (flags.select(*FLAG_KEYS) for flags in behavior_flags),
            ),
            SCAN_REVIEW: build_failed_scan_flags(self.scan_reviews),
        }
        return checkpoint(exclusions.build_ledger(flags_by_stage, self.tasks, rules))

    def final_cells(self) -> DataFrame:
        """Return the cells of the accuracy sheet after truncation, with their status."""
        flags = self.ledger.where(f"stage = '{BEHAVIOR}'")
        screening = self.screening
        return sheets.cell_status(
            screening.final_scores, flags, screening.rules, screening.subjects
        )

    def verdicts(self) -> DataFrame:
        return retention.retention_decisions(
            self.screening.profiles, self.ledger, self.tasks
        )

    def retained_tasks(self) -> DataFrame:
        return retention.retained_tasks(
            self.screening.subjects, self.ledger, self.tasks
        )

    def subject_states(self) -> DataFrame:
        return retention.subject_states(
            self.screening.subjects, self.ledger, self.tasks
        )

    def retained_cohort(self) -> Cohort:
        """Return the analysis-ready cohort, with truncations and exclusions applied."""
        return apply_truncations(
            self.screening.cohort, self.screening.triage, dropped=self.ledger
        )

    def retained_events(self) -> DataFrame:
        """Return the deduplicated events of ``retained_cohort``."""
        return deduplicate_rows(self.retained_cohort().events)


def write_sheet(version: OutputVersion, name: str, scores: DataFrame) -> sheets.Sheet:
    """Write long-format scores as a CSV sheet with one column per metric."""
    sheet = sheets.metric_sheet(scores)
    header_expr = translate("heading", sheets.SHORT_HEADINGS, "heading")
    write_wide_csv(
        sheet.lines, version.path(name), sheet.keys, "row_order", title=header_expr
    )
    return sheet


def write_exclusion_matrix(version: OutputVersion, ledger: DataFrame) -> sheets.Sheet:
    """Write the final matrix as CSV, and return the matrices of both stages."""
    matrix = sheets.exclusion_matrix(ledger)
    final_rows = add_row_numbers(
        matrix.lines.where(f"stage = '{SCAN_REVIEW}'"), SUBJECT_TASK_KEY, "row_order"
    )
    keys = [key for key in matrix.keys if key != "stage"]
    write_wide_csv(
        final_rows,
        version.path("exclusion_matrix"),
        keys,
        "row_order",
        matrix.empty_cell,
    )
    return matrix


def write_dataset_report(
    version: OutputVersion, retained_tasks: DataFrame
) -> DataFrame:
    report = retention.dataset_report(retained_tasks).sortWithinPartitions("row_order")
    return version.write_report("dataset_report", report)


def write_decisions(version: OutputVersion, qc: QualityControl) -> DataFrame:
    """Write the exclusion tables that downstream analyses need, and return the stored ``verdicts``."""
    tables = {
        "verdicts": qc.verdicts(),
        "ledger": qc.ledger,
        "retained_tasks": qc.retained_tasks(),
        "subject_states": qc.subject_states(),
    }
    return version.write_tables(tables)["verdicts"]


def run_behavior_qc(
    study: Study, output: Output, rules: QcRules = QcRules()
) -> DataFrame:
    """Run the full QC job on the stored events, with runs from delivered event files upserted.

    Writes the ``write_decisions`` tables, three sheets (each with its score statuses in
    ``<sheet>_cells``), the exclusion matrix, the dataset report, and lists of inputs that were
    skipped or could not be read or scored. Returns a verdict for each subject and task.
    """
    parsed_files = stage(parse_event_files(study["event_files"], study.catalog))
    events = upsert_runs(study["task_events"], extract_event_rows(parsed_files))
    qc = QualityControl.of(study, rules, events)
    screening = qc.screening

    with output.publish() as version:

        def write_initial_sheet(name: str, scores: DataFrame) -> None:
            write_sheet(version, name, scores)
            cells = sheets.cell_status(scores, qc.manual_flags, rules)
            version.write_table(f"{name}_cells", cells)

        def write_rt_sheet() -> None:
            write_initial_sheet(
                "rt_sheet", sheets.rt_sheet_scores(screening.cohort, rules)
            )

        def write_final_sheet() -> None:
            audit = version.write_table(
                "truncation_audit", screening.truncation_audit()
            )
            audit_metrics = audit.unpivot(
                SUBJECT_TASK_KEY,
                ["overall_omission_rate", "truncation"],
                "metric",
                "value",
            )
            write_sheet(
                version,
                "final_accuracy_sheet",
                screening.final_scores.unionByName(audit_metrics),
            )

        def write_diagnostics() -> None:
            diagnostics = {
                "final_accuracy_sheet_cells": qc.final_cells(),
                "unpaired_plans": unpaired_plans(
                    screening.profiles.select(*SUBJECT_TASK_KEY, "profile.*")
                ),
                "unidentified_reviews": find_unidentified_failures(qc.scan_reviews),
                "unreadable_files": get_unreadable_files(parsed_files).distinct(),
                "passed_over_files": get_skipped_files(
                    study["event_files"], study.catalog
                ),
            }
            version.write_tables(diagnostics)

        ledger, _ = run_concurrently(study.spark, lambda: qc.ledger, write_rt_sheet)
        verdicts, *_ = run_concurrently(
            study.spark,
            lambda: write_decisions(version, qc),
            lambda: write_initial_sheet("accuracy_sheet", screening.scores),
            write_final_sheet,
            lambda: write_exclusion_matrix(version, ledger),
            lambda: write_dataset_report(version, qc.retained_tasks()),
            write_diagnostics,
        )
    return verdicts
