"""Two-way fixed-effects model that decomposes head motion into subject and task effects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, aliased_columns, translate
from trialmill.operators.scan_quality import label_scans
from trialmill.scale.staging import checkpoint
from trialmill.tasks import TaskCatalog

_SUBJECT_WINDOW = "OVER (PARTITION BY worker_id)"


def fit_motion_effects(scans: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Fit ``fd_mean`` as a subject effect plus a label effect by least squares.

    Subjects are missing some tasks, so the marginal means cannot simply be added. Eliminating the
    subject effects leaves one equation per label, regardless of the number of subjects, which gives
    the exact fit without iterating. Each subject's window partition holds one row per label.
    """
    cell_means = (
        label_scans(scans, catalog.labels)
        .where("worker_id IS NOT NULL AND fd_mean IS NOT NULL")
        .groupBy("worker_id", "label")
        .agg(*aliased_columns(n_scans="count(*)", mean_fd="avg(fd_mean)"))
    )
    cell_means = checkpoint(cell_means)
    label_effects = dict(
        zip(catalog.labels, _fit_label_effects(cell_means, catalog.labels))
    )
    cell_means = assign(cell_means, effect=translate("label", label_effects))
    return assign(
        cell_means, fitted_fd=f"effect + {_subject_mean('mean_fd - effect')}"
    ).drop("effect")


def _subject_mean(expr: str) -> str:
    return f"sum(n_scans * ({expr})) {_SUBJECT_WINDOW} / sum(n_scans) {_SUBJECT_WINDOW}"


def _fit_label_effects(cell_means: DataFrame, labels: list[str]) -> list[float]:
    """Regress motion on label indicators, demeaning both within each subject."""
    columns = [f"int(label = {literal(label)})" for label in labels] + ["mean_fd"]
    deviations = {
        f"d{i}": f"{sql} - {_subject_mean(sql)}" for i, sql in enumerate(columns)
    }
    sums = ", ".join(f"sum(n_scans * {name})" for name in deviations)
    sums_df = (
        assign(cell_means, **deviations)
        .groupBy("label")
        .agg(*aliased_columns(sums=f"array({sums})"))
    )
    sums_by_label = dict(sums_df.collect())
    normal_equations = np.array(
        [sums_by_label.get(label, [0.0] * len(columns)) for label in labels]
    )
    # Effects are only identified up to a constant. Every solution gives the same fitted values.
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
    )[0].tolist()
