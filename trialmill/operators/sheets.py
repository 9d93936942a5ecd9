"""Wide-format tables for human review. All other processing uses long-format tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import (
    is_in,
    literal,
    aliased_columns,
    text_array,
    translate,
)
from trialmill.operators import exclusions
from trialmill.operators.cohort import Cohort
from trialmill.operators.conditions import (
    RT_TASKS,
    fill_missing_levels,
    rt_stats_by_level,
)
from trialmill.operators.outliers import (
    cohort_summary,
    is_outlier,
    reference_stats,
    z_score,
)
from trialmill.scale.groups import add_row_numbers
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint
from trialmill.settings import QcRules
from trialmill.tasks import SUBJECT_TASK_KEY

SUMMARY_ROWS = ("overall_mean", "overall_std")

# Abbreviated tower level names used in the response-time sheet.
SHORT_LEVELS = {
    "PA_with_intermediate": "PA_with",
    "PA_without_intermediate": "PA_without",
}
SHORT_HEADINGS = {
    f"{tasks.TOWER}_{full}_rt": f"{tasks.TOWER}_{short}_rt"
    for full, short in SHORT_LEVELS.items()
}


@dataclass(frozen=True)
class Sheet:
    """Rows with ``keys`` and a ``cells`` map column, which is only expanded to columns on output."""

    lines: DataFrame
    keys: Sequence[str]
    empty_cell: str = "NULL"

    def with_columns(self, aliases: Mapping[str, str]) -> DataFrame:
        """Expand ``cells`` to a fixed schema, with ``aliases`` mapping headings to column names."""
        cell_exprs = (
            f"coalesce(cells[{literal(heading)}], {self.empty_cell})"
            for heading in aliases
        )
        return self.lines.selectExpr(*self.keys, *cell_exprs).toDF(
            *self.keys, *aliases.values()
        )


def _collect_cells(cells: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate to one row per group, with a ``cells`` map from ``heading`` to ``value``."""
    entry = "IF(heading IS NULL, NULL, struct(heading, value))"
    return cells.groupBy(*group_keys).agg(
        *aliased_columns(cells=f"map_from_entries(collect_list({entry}))")
    )


def metric_sheet(scores: DataFrame) -> Sheet:
    """Pivot scores on ``<task>_<metric>``: cohort mean and SD rows, then subjects in byte order."""
    heading = "concat(task, '_', metric) AS heading"
    stack_args = ", ".join(
        f"{rank}, '{name}', {name}" for rank, name in enumerate(SUMMARY_ROWS)
    )
    stack_expr = f"stack({len(SUMMARY_ROWS)}, {stack_args}) AS (rank, row_label, value)"
    # The placeholder row ensures that summary rows exist even when there are no subjects.
    placeholder = scores.sparkSession.range(1, numPartitions=1).drop("id")
    summary = cohort_summary(scores).unionByName(placeholder, allowMissingColumns=True)
    cells = scores.selectExpr(
        heading, f"{len(SUMMARY_ROWS)} AS rank", "worker_id AS row_label", "value"
    ).unionByName(summary.selectExpr(heading, stack_expr))
    sort_keys = ["rank", "row_label"]
    rows = add_row_numbers(_collect_cells(cells, *sort_keys), sort_keys, "row_order")
    return Sheet(rows, ["row_order", "row_label"])


def _as_rt_scores(rt_stats: DataFrame) -> DataFrame:
    score_columns = aliased_columns(metric="concat(level, '_rt')", value="mean_rt")
    return fill_missing_levels(rt_stats, RT_TASKS).select(
        *SUBJECT_TASK_KEY, *score_columns
    )


def rt_scores(cohort: Cohort) -> DataFrame:
    """Return ``mean_rt`` as long-format scores with metrics named ``<level>_rt``."""
    return _as_rt_scores(rt_stats_by_level(cohort))


def rt_sheet_scores(cohort: Cohort, rules: QcRules = QcRules()) -> DataFrame:
    """Return ``rt_scores`` and the mean stop-signal delay, which was only released for one stop task."""
    rt_stats = rt_stats_by_level(cohort)
    is_delay_task = is_in(
        "task", tasks.STOP_TASKS if rules.corrected else (tasks.MOTOR_STOP,)
    )
    delay_aggs = aliased_columns(
        metric="'mean_SSD'", value="try_divide(sum(delay_sum), sum(n_delays))"
    )
    delays = rt_stats.where(is_delay_task).groupBy(*SUBJECT_TASK_KEY).agg(*delay_aggs)
    return checkpoint(_as_rt_scores(rt_stats).unionByName(delays))


def cell_status(
    scores: DataFrame,
    flags: DataFrame,
    rules: QcRules = QcRules(),
    subjects: DataFrame | None = None,
) -> DataFrame:
    """Return the value and review ``status`` of every cell in a sheet, including empty cells.

    Statuses in order of precedence: ``missing``, ``most_tasks_missing``, ``excluded`` (for any
    other reason), ``outlier`` (among the subjects), and ``none``. The sheet has a row for each of
    the ``subjects``, which defaults to those who have a score.
    """
    if subjects is None:
        subjects = scores.select("worker_id").distinct()
    reason_ranks = {exclusions.MISSING_DATA: 0, exclusions.MOST_TASKS_MISSING: 1}
    statuses = text_array(("missing", "most_tasks_missing", "excluded"))
    flagged_pairs = flags.groupBy(*SUBJECT_TASK_KEY).agg(
        *aliased_columns(rank=f"min({translate('reason', reason_ranks, '2')})")
    )
    cells = (
        subjects.selectExpr(
            "worker_id", f"explode({text_array(tasks.BEHAVIOR_TASKS)}) AS task"
        )
        .join(flagged_pairs, SUBJECT_TASK_KEY, "left")
        .join(broadcast_if_small(reference_stats(scores)), "task")
        .join(scores, [*SUBJECT_TASK_KEY, "metric"], "left")
    )
    outlier_condition = is_outlier(rules.outlier_z, z_score())
    status = f"coalesce({statuses}[rank], IF({outlier_condition}, 'outlier', 'none'))"
    return cells.selectExpr(*SUBJECT_TASK_KEY, "metric", "value", f"{status} AS status")


def exclusion_matrix(ledger: DataFrame) -> Sheet:
    """Pivot the ledger to one row per stage and flagged pair, with a 0/1 column for each reason."""
    cells = exclusions.ledger_snapshots(ledger).selectExpr(
        "stage",
        *SUBJECT_TASK_KEY,
        "concat(worker_id, '_', task) AS subject_task",
        "reason AS heading",
        "1 AS value",
    )
    keys = ["stage", *SUBJECT_TASK_KEY, "subject_task"]
    return Sheet(_collect_cells(cells, *keys), keys, empty_cell="0")
