"""Parse the lists of subjects excluded from each task's first-level fMRI model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, translate
from trialmill.sources.delimited import Dialect, Quoting, split_files
from trialmill.tasks import CARDS, QUESTIONNAIRE, REST, TOWER, TaskCatalog

MODEL_CSV = Dialect(",", Quoting.ANYWHERE, null_texts=("",))

# The model variant used for each task. Self-paced tasks have no response-time term.
DEFAULT_VARIANT = "rt_centered"
VARIANTS = {CARDS: "no_rt", TOWER: "no_rt"}
UNMODELLED_TASKS = (QUESTIONNAIRE, REST)


def _exclusion_list_path(label: str, variant: str) -> str:
    return f"{label}_lev1_output/task_{label}_rtmodel_{variant}/excluded_subject.csv"


def read_model_exclusion_cells(files: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Unpivot the exclusion lists to one string cell per row, since their schemas vary by model."""
    task_by_path = {
        _exclusion_list_path(
            entry.label, VARIANTS.get(entry.task, DEFAULT_VARIANT)
        ): entry.task
        for entry in catalog
        if entry.task not in UNMODELLED_TASKS
    }
    files_with_task = assign(
        files, task=translate("substring_index(path, '/', -3)", task_by_path)
    )
    return (
        split_files(files_with_task.where("task IS NOT NULL"), MODEL_CSV)
        .selectExpr(
            "*", "posexplode(IF(status = 'ok', records, NULL)) AS (row_idx, cells)"
        )
        .selectExpr("*", "posexplode(header) AS (place, column_name)")
        .selectExpr(
            "path",
            "bigint(row_idx) AS row_idx",
            "column_name",
            "task",
            f"{MODEL_CSV.text('get(cells, place)')} AS cell",
        )
    )


def get_model_excluded_pairs(cells: DataFrame) -> DataFrame:
    """Return the (subject, task) pairs in the exclusion lists, preserving duplicates."""
    subject_cells = cells.where("column_name = 'worker_id' AND cell IS NOT NULL")
    return subject_cells.selectExpr("cell AS worker_id", "task")
