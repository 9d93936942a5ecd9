"""The study's task catalog: experiment IDs, path labels and quality control names."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

ATTENTION = "ANT"
CARDS = "CCTHot"
DISCOUNT = "discountFix"
EXPECTANCY = "DPX"
MOTOR_STOP = "motorSelectiveStop"
STOP = "stopSignal"
STROOP = "stroop"
QUESTIONNAIRE = "surveyMedley"
SWITCHING = "twoByTwo"
TOWER = "WATT"
REST = "rest"

STOP_TASKS = (STOP, MOTOR_STOP)

# Tasks that have events, in report order.
BEHAVIOR_TASKS = (
    ATTENTION,
    DISCOUNT,
    EXPECTANCY,
    MOTOR_STOP,
    STOP,
    SWITCHING,
    STROOP,
    TOWER,
    CARDS,
    QUESTIONNAIRE,
)

# Quality control is evaluated per subject and task, across all runs.
SUBJECT_TASK_KEY = ["worker_id", "task"]


@dataclass(frozen=True)
class TaskCatalogEntry:
    """A task's ID in logs, its label in paths and its name in quality control."""

    exp_id: str
    label: str
    task: str
    event_drop_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class TaskCatalog:
    """A study's task configuration, which determines the outputs a job produces."""

    entries: tuple[TaskCatalogEntry, ...]

    @classmethod
    def from_table(cls, catalog_df: DataFrame) -> TaskCatalog:
        entries = (
            TaskCatalogEntry(
                row.exp_id, row.label, row.task, tuple(row.event_drop_columns)
            )
            for row in catalog_df.collect()
        )
        return cls(tuple(sorted(entries, key=lambda entry: entry.task)))

    def __iter__(self) -> Iterator[TaskCatalogEntry]:
        return iter(self.entries)

    def __getitem__(self, task: str) -> TaskCatalogEntry:
        return {entry.task: entry for entry in self}[task]

    @property
    def labels(self) -> list[str]:
        return [entry.label for entry in self]

    @property
    def never_released(self) -> list[str]:
        """Log columns dropped from the events of every behavioral task."""
        drop_column_sets = [
            set(entry.event_drop_columns) for entry in self if entry.task != REST
        ]
        return sorted(set.intersection(*drop_column_sets)) if drop_column_sets else []

    @property
    def behavior_tasks(self) -> list[str]:
        """All task names except ``REST``, sorted in byte order."""
        return sorted(entry.task for entry in self if entry.task != REST)
