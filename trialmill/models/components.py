"""Principal component analysis (PCA) of the behavioural measures across all tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, literals, aliased_columns
from trialmill.operators.cohort import Cohort
from trialmill.operators.outliers import METRIC_KEYS
from trialmill.operators.profiles import pair_profiles, explode_profiles
from trialmill.operators.sheets import rt_scores
from trialmill.scale.groups import add_row_numbers
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint, run_concurrently
from trialmill.settings import QcRules

N_COMPONENTS = 5
# Measures whose standard deviation, and components whose variance, is at or below this are dropped.
NEGLIGIBLE = 1e-6
# The covariance matrix is decomposed on the driver. A valid study has about a hundred measures.
MAX_MEASURES = 4096


@dataclass(frozen=True)
class Components:
    """PCA result: per-subject ``scores``, and ``measures`` with their mean, sd and ``weights``."""

    scores: DataFrame
    measures: DataFrame


def all_measures(cohort: Cohort, rules: QcRules = QcRules()) -> DataFrame:
    """Union each subject's accuracy metrics and mean response times into one table of scores."""
    accuracy_df, rt_df = run_concurrently(
        cohort.events.sparkSession,
        lambda: explode_profiles(checkpoint(pair_profiles(cohort, rules))),
        lambda: rt_scores(cohort),
    )
    return accuracy_df.unionByName(rt_df)


def principal_components(
    scores: DataFrame, n_components: int = N_COMPONENTS
) -> Components:
    """Compute the top principal components of the standardised scores, imputing missing ones as 0.

    Components are numbered from 1 by descending variance, and signed so that their largest weight is
    positive. ``n_measures`` is the subject's number of non-null scores among the retained measures.
    """
    scores = checkpoint(scores)
    agg_exprs = aliased_columns(
        n="count(value)", mean="avg(value)", sd="stddev_pop(value)"
    )
    varying_measures = (
        scores.groupBy(*METRIC_KEYS)
        .agg(*agg_exprs)
        .where(f"sd > {literal(NEGLIGIBLE)}")
    )
    measure_stats = add_row_numbers(varying_measures, METRIC_KEYS, "place")
    n_features, n_values = measure_stats.selectExpr("count(*)", "sum(n)").first()
    if n_features > MAX_MEASURES:
        raise ValueError(
            f"{n_features} measures vary, which points to free text in condition labels"
        )
    profiles = checkpoint(_profiles(scores, measure_stats, n_features))
    axes, variance_ratios = _principal_axes(
        profiles, min(n_components, n_features), n_values
    )

    axes_expr = f"CAST(array({', '.join(map(_numbers, axes))}) AS array<array<double>>)"
    terms = "zip_with(profile, axis, (z, weight) -> z * weight)"
    columns = aliased_columns(
        component="rank + 1",
        score=f"aggregate({terms}, 0D, (sum, term) -> sum + term)",
        explained_share=f"{_numbers(variance_ratios)}[rank]",
    )
    exploded_df = profiles.selectExpr("*", f"posexplode({axes_expr}) AS (rank, axis)")
    weights_df = assign(
        measure_stats, weights=f"transform({axes_expr}, axis -> axis[int(place)])"
    )
    return Components(
        exploded_df.select("worker_id", *columns, "n_measures"),
        weights_df.drop("place"),
    )


def _profiles(
    scores: DataFrame, measure_stats: DataFrame, n_features: int
) -> DataFrame:
    z_score_entry = "IF(value IS NULL OR place IS NULL, NULL, struct(int(place), (value - mean) / sd))"
    profile_expr = f"transform(array_repeat(0D, {n_features}), (zero, place) -> coalesce(known[place], zero))"
    return (
        scores.join(broadcast_if_small(measure_stats), METRIC_KEYS, "left")
        .groupBy("worker_id")
        .agg(*aliased_columns(known=f"map_from_entries(collect_list({z_score_entry}))"))
        .select(
            "worker_id",
            *aliased_columns(n_measures="bigint(size(known))", profile=profile_expr),
        )
    )


def _principal_axes(
    profiles: DataFrame, k: int, n_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` axes as rows and their explained variance ratios, dropping negligible axes."""
    if k == 0:
        return np.zeros((0, 0)), np.zeros(0)
    vectors = profiles.select(array_to_vector("profile").alias("profile"))
    model = PCA(k=k, inputCol="profile", outputCol="scores").fit(vectors)
    axes = model.pc.toArray().T
    variance_ratios = model.explainedVariance.toArray()
    # The standardised scores of a measure have a mean square of 1.
    has_variance = variance_ratios * n_values / profiles.count() > NEGLIGIBLE
    signs = np.sign(axes[np.arange(k), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[has_variance], variance_ratios[has_variance]


def _numbers(values: np.ndarray) -> str:
    return f"CAST(array({literals(values.tolist())}) AS array<double>)"
