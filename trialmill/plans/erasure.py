"""A versioned copy of a study that supports erasing subjects' data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions.sql import literal, aliased_columns
from trialmill.operators.owners import (
    MODEL_FILES,
    OWNER_EXPRESSIONS,
    Subjects,
    with_owner,
)
from trialmill.scale.staging import stage, workspace
from trialmill.sinks.outputs import Output, OutputVersion
from trialmill.sources.delimited import split_files
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.model_files import MODEL_CSV
from trialmill.sources.study import Study

Tables = Mapping[str, DataFrame]


class ErasureVerificationError(Exception):
    """Raised when the tables read back do not match the originals minus the erased subjects' rows."""


class StudyStore:
    """A store of all study tables that hold subject data. Each version uses the study folder layout.

    An erasure writes a new version, which becomes current only once it is read back and verified. An
    interrupted erasure therefore changes nothing and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.versions = Output(spark, folder)

    def fill(self, study: Study) -> None:
        """Store a copy of the study's tables, with all their rows and columns."""
        with self.versions.publish() as version:
            _write(
                version,
                {name: study.with_all_columns(name) for name in OWNER_EXPRESSIONS},
            )

    def tables(self) -> Tables:
        version = self.versions.current()
        return {name: version.table(f"{name}.parquet") for name in OWNER_EXPRESSIONS}

    def erase(self, subjects: DataFrame) -> DataFrame:
        """Delete all rows for each given ``worker_id``, including superseded deliveries and duplicates.

        Lists ``unreadable_model_files``, which are left unchanged, and writes and returns the
        ``erasure_report``: row counts per table and owner, before erasure and as read back. Older
        versions written by this instance are then deleted; see ``left_to_clear`` for any others.
        """
        before = self.tables()
        with workspace(), self.versions.publish() as version:
            erased_subjects = Subjects(stage(subjects))
            remaining = {
                name: erased_subjects.removed_from(name, df)
                for name, df in before.items()
            }
            after = _write(version, remaining)
            reports = {
                "erasure_report": _verify_erasure_counts(
                    _assign_row_owners(before),
                    _assign_row_owners(after),
                    erased_subjects,
                ),
                "unreadable_model_files": get_unreadable_files(
                    split_files(after[MODEL_FILES], MODEL_CSV)
                ),
            }
            written = version.write_tables(reports)
        self.versions.withdraw_own_superseded()
        return written["erasure_report"]

    def left_to_clear(self) -> list[str]:
        """List earlier runs' folders, which may hold erased subjects. Only their owner may delete them."""
        return [version.folder.uri for version in self.versions.superseded()]


def _write(version: OutputVersion, tables: Tables) -> Tables:
    written = version.write_tables(
        {f"{name}.parquet": df for name, df in tables.items()}
    )
    return dict(zip(tables, written.values()))


def _assign_row_owners(tables: Tables) -> Tables:
    return {name: with_owner(name, df) for name, df in tables.items()}


def _count_by_owner(**table_sets: Tables) -> DataFrame:
    """Count rows per ``table_name`` and ``owner``, with one count column per named set of tables."""
    labelled_dfs = (
        df.select(
            *aliased_columns(
                table_name=literal(name), owner="_owner", side=literal(label)
            )
        )
        for label, tables in table_sets.items()
        for name, df in tables.items()
    )
    count_exprs = {label: f"count_if(side = {literal(label)})" for label in table_sets}
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name", "owner")
        .agg(*aliased_columns(**count_exprs))
    )


def _verify_erasure_counts(
    before: Tables, after: Tables, erased_subjects: Subjects
) -> DataFrame:
    """Verify from per-owner counts that all of the erased subjects' rows, and no others, were removed."""

    def exclude_erased(tables: Tables) -> Tables:
        return {name: erased_subjects.not_theirs(df) for name, df in tables.items()}

    counts = stage(
        _count_by_owner(
            n_before=before,
            n_after=after,
            n_due=exclude_erased(before),
            n_clean=exclude_erased(after),
        )
    )
    mismatched_tables = (
        counts.where("n_after != n_due OR n_after != n_clean")
        .select("table_name")
        .distinct()
    )
    if table_names := sorted(name for (name,) in mismatched_tables.collect()):
        raise ErasureVerificationError(", ".join(table_names))
    return counts.drop("n_due", "n_clean")
