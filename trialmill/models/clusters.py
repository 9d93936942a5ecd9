"""K-means clustering of subjects by response time and omission rate across tasks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from trialmill.functions.sql import (
    assign,
    literal,
    literals,
    aliased_columns,
    translate,
)
from trialmill.functions.trials import OMITTED
from trialmill.operators.cohort import Cohort
from trialmill.operators.outliers import z_scores
from trialmill.scale.staging import checkpoint
from trialmill.tasks import BEHAVIOR_TASKS, SUBJECT_TASK_KEY

MEASURES = {"mean_rt": "avg(rt)", "omission_share": "avg(omitted)"}
DIMENSIONS = [(task, measure) for task in BEHAVIOR_TASKS for measure in MEASURES]

# Maximum fraction of subjects that may be closer to another cluster's centroid than to their own.
MAX_MISPLACED_SHARE = 0.01
# Profiles are rounded to this many decimals, so that equal ones match despite floating-point noise.
_DECIMALS = 11

Point = list[float]


@dataclass(frozen=True)
class Clustering:
    """Each subject's ``cluster`` and ``distance`` to its centroid, plus the centroids in long format."""

    members: DataFrame
    centres: DataFrame


def subject_profiles(cohort: Cohort) -> DataFrame:
    """Return each subject's z-scores on all ``DIMENSIONS`` as ``profile``, filling missing scores with 0."""
    metrics = (
        cohort.values(rt="response_time", omitted=f"int({OMITTED})")
        .groupBy(*SUBJECT_TASK_KEY)
        .agg(*aliased_columns(**MEASURES))
        .unpivot(SUBJECT_TASK_KEY, list(MEASURES), "metric", "value")
    )
    score_map_expr = (
        "map_from_entries(collect_list(struct(concat(task, ' ', metric), z)))"
    )
    coordinates = ", ".join(
        f"bround(coalesce(try_element_at(scores, {literal(' '.join(dimension))}), 0), {_DECIMALS})"
        for dimension in DIMENSIONS
    )
    return (
        z_scores(checkpoint(metrics))
        .groupBy("worker_id")
        .agg(
            *aliased_columns(
                n_tasks=f"int(count(*) div {len(MEASURES)})", scores=score_map_expr
            )
        )
        .selectExpr("worker_id", "n_tasks", f"array({coordinates}) AS profile")
    )


def _squared_distances(centroids: list[Point]) -> str:
    centroids_sql = ", ".join(f"array({literals(centroid)})" for centroid in centroids)
    return f"""transform(CAST(array({centroids_sql}) AS array<array<double>>), centre ->
                   aggregate(zip_with(profile, centre, (x, c) -> (x - c) * (x - c)),
                             0D, (total, square) -> total + square))"""


def _assign_nearest(subjects: DataFrame, centroids: list[Point]) -> DataFrame:
    subjects = assign(subjects, squares=_squared_distances(centroids))
    return assign(
        subjects, cluster="int(array_position(squares, array_min(squares))) - 1"
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, Point]:
    mean_exprs = ", ".join(f"avg(profile[{i}])" for i in range(len(DIMENSIONS)))
    centroids = assignments.groupBy("cluster").agg(
        *aliased_columns(mean=f"array({mean_exprs})")
    )
    return dict(sorted(centroids.collect()))


def _settle(
    subjects: DataFrame, centroids: list[Point], k: int
) -> tuple[DataFrame, list[Point]]:
    """Run Lloyd iterations until no cluster is empty and at most ``MAX_MISPLACED_SHARE`` would be reassigned."""
    while True:
        assignments = _assign_nearest(subjects, centroids)
        centroid_by_cluster = _compute_centroids(assignments)
        centroids = list(centroid_by_cluster.values())
        # Empty clusters have no centroid, so renumber the remaining clusters consecutively.
        cluster_expr = translate(
            "cluster", {old: new for new, old in enumerate(centroid_by_cluster)}
        )
        assignments = assign(
            assignments, cluster=cluster_expr, squares=_squared_distances(centroids)
        )
        misassigned_fraction, max_squared_distance, farthest_profile = (
            assignments.selectExpr(
                "avg(int(squares[cluster] > array_min(squares)))",
                "max(array_min(squares))",
                "max(struct(array_min(squares), profile)).profile",
            ).first()
        )
        if len(centroids) < k and max_squared_distance > 10.0 ** (-2 * _DECIMALS + 2):
            centroids.append(farthest_profile)
        elif misassigned_fraction <= MAX_MISPLACED_SHARE:
            return assignments, centroids


def cluster_subjects(cohort: Cohort, k: int = 4, seed: int = 0) -> Clustering:
    """Cluster subject profiles with k-means, using all ``k`` clusters if there are enough distinct profiles."""
    subjects = checkpoint(subject_profiles(cohort))
    min_profile, max_profile = subjects.selectExpr(
        "min(profile)", "max(profile)"
    ).first()
    if min_profile == max_profile:
        centroids = [min_profile] if min_profile else []
        assignments = _assign_nearest(subjects, centroids)
    else:
        vectors = subjects.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(vectors)
        assignments, centroids = _settle(
            subjects, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    centroid_rows = [
        (cluster, task, measure, value)
        for cluster, centroid in enumerate(centroids)
        for (task, measure), value in zip(DIMENSIONS, centroid)
    ]
    return Clustering(
        assignments.selectExpr(
            "worker_id", "n_tasks", "cluster", "sqrt(squares[cluster]) AS distance"
        ),
        subjects.sparkSession.createDataFrame(
            centroid_rows, "cluster int, task string, measure string, z double"
        ).coalesce(1),
    )
