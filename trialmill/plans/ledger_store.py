"""Incremental updates to the exclusion ledger as the cohort grows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign
from trialmill.operators.cohort import Cohort
from trialmill.operators.exclusions import FLAG_KEYS
from trialmill.operators.profiles import pair_profiles
from trialmill.plans.behavior_qc import QualityControl
from trialmill.plans.screening import ScreeningPipeline
from trialmill.scale.staging import stage
from trialmill.settings import QcRules
from trialmill.sinks.archive import Archive
from trialmill.sinks.keyed import KeyedTable
from trialmill.sinks.outputs import Output, OutputVersion
from trialmill.sources.study import Study
from trialmill.tasks import SUBJECT_TASK_KEY

_FROZEN_MARKER = "_FROZEN"


class LedgerStore:
    """Exclusion ledger for all events ingested so far, using the study's current ratings.

    A subject-task pair's profile and truncation plan are independent of other subjects, so each
    batch rescores only the affected pairs. Outliers, truncation decisions and flags depend on the
    whole cohort, so they are recomputed on every load from one stored row per pair.

    Each load publishes a version of ``decisions`` containing ``ledger``, ``retained_tasks`` and,
    if a version has been frozen, the ``changes`` since that version.
    """

    def __init__(self, study: Study, folder: str, rules: QcRules = QcRules()):
        self._study = study
        self._rules = rules
        self._events = Archive(study.spark, f"{folder}/events", SUBJECT_TASK_KEY)
        self._profiles = KeyedTable(study.spark, f"{folder}/profiles", SUBJECT_TASK_KEY)
        self.decisions = Output(study.spark, f"{folder}/decisions")
        self._marker = "_RULES_" + hashlib.sha256(repr(rules).encode()).hexdigest()
        if self.decisions.exists() and not self.decisions.current().has(self._marker):
            raise ValueError(f"the profiles in {folder} were scored under other rules")

    def load(self, batch: DataFrame) -> None:
        """Ingest a batch of events and update the decisions. This operation is idempotent."""
        added = self._events.add(batch.where("worker_id IS NOT NULL"))
        affected_pairs = stage(added.select(*SUBJECT_TASK_KEY).distinct())
        affected_cohort = Cohort.of(self._events.read(among=affected_pairs)).of_pairs(
            affected_pairs
        )
        self._profiles.replace(
            pair_profiles(affected_cohort, self._rules, with_cuts=True)
        )

        study = self._study
        profiles = stage(self._profiles.read())
        # Decisions depend only on the profiles, so the other event files are never listed or read.
        screening = ScreeningPipeline(affected_cohort, self._rules, profiles)
        qc = QualityControl(
            screening,
            study["manual_flags"],
            study["scan_reviews"],
            study.catalog.behavior_tasks,
        )
        tables = {
            "ledger": qc.ledger,
            "retained_tasks": qc.retained_tasks(),
            "pair_sizes": profiles.selectExpr(*SUBJECT_TASK_KEY, "n_rows AS n_events"),
        }
        with self.decisions.publish() as version:
            version.mark(self._marker)
            version.write_tables(tables)
            if baseline := self.frozen():
                version.write_table(
                    "changes",
                    compare_ledgers(baseline, version).where("change != 'standing'"),
                )

    def freeze(self) -> None:
        """Mark the current decisions as the baseline for later comparisons."""
        if not self.decisions.current().has(_FROZEN_MARKER):
            self.decisions.current().mark(_FROZEN_MARKER)

    def frozen(self) -> OutputVersion | None:
        """Return the latest frozen version of the decisions, or ``None`` if there is none."""
        return next(
            (
                version
                for version in self.decisions.history()
                if version.has(_FROZEN_MARKER)
            ),
            None,
        )


def compare_ledgers(before: OutputVersion, after: OutputVersion) -> DataFrame:
    """Classify each flag in either ledger as ``added``, ``lifted`` or ``standing``.

    Each row includes the flag's stage in both versions. ``n_new_events`` counts the distinct events
    added for its subject and task between the two versions.
    """

    def join_versions(table: str, join_keys: list[str], column: str) -> DataFrame:
        before_df = before.table(table).withColumnRenamed(column, f"{column}_before")
        after_df = after.table(table).withColumnRenamed(column, f"{column}_after")
        return before_df.join(after_df, join_keys, "full")

    flags = assign(
        join_versions("ledger", FLAG_KEYS, "stage").join(
            join_versions("pair_sizes", SUBJECT_TASK_KEY, "n_events"),
            SUBJECT_TASK_KEY,
            "left",
        ),
        change="""CASE WHEN stage_before IS NULL THEN 'added'
                       WHEN stage_after IS NULL THEN 'lifted' ELSE 'standing' END""",
        n_new_events="coalesce(n_events_after, 0) - coalesce(n_events_before, 0)",
    )
    return flags.drop("n_events_before", "n_events_after")
