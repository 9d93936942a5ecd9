"""Test queries with no SQL equivalent against reference implementations or expected properties."""

import json
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    column,
    collect_rows,
    settings,
    run_reference_sql,
    table,
)
from trialmill.models import clusters
from trialmill.models.clusters import cluster_subjects
from trialmill.models.motion_effects import fit_motion_effects
from trialmill.operators.behavior import trim_response_times
from trialmill.operators.cohort import Cohort
from trialmill.queries import analyses, scans
from trialmill.sinks.outputs import Output
from trialmill.sources.scan_reports import read_scans

WORKER_TASK_KEYS = ["worker_id", "task"]


@pytest.fixture(scope="module")
def sample_events(sample_folder):
    return pd.DataFrame(run_reference_sql(sample_folder, "cohort_events"))


def make_cohort(spark, rts_by_subject):
    rows = [
        {
            "worker_id": subject,
            "task": "ANT",
            "run_id": subject,
            "row_idx": n,
            "response_time": rt,
        }
        for subject, rts in rts_by_subject.items()
        for n, rt in enumerate(rts)
    ]
    return Cohort.of(table(spark, "task_events", rows))


def reference_trim_outliers(worker_id, task, rts):
    remaining_rts, n_rounds = [Fraction(str(rt)) for rt in rts], 0
    while True:
        mean = sum(remaining_rts) / len(remaining_rts)
        variance = sum((rt - mean) ** 2 for rt in remaining_rts) / len(remaining_rts)
        inliers = [rt for rt in remaining_rts if (rt - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining_rts):
            counts = {
                "n_values": len(rts),
                "n_kept": len(remaining_rts),
                "n_rounds": n_rounds,
            }
            return {
                "worker_id": worker_id,
                "task": task,
                **counts,
                "mean_rt": float(mean),
            }
        remaining_rts, n_rounds = inliers, n_rounds + 1


def test_rt_trimming_matches_reference_for_small_and_large_groups(
    spark, odd_folder, small_tasks
):
    rts_by_key = defaultdict(list)
    for event in run_reference_sql(odd_folder, "cohort_events"):
        if event["response_time"] is not None:
            rts_by_key[event["worker_id"], event["task"]].append(event["response_time"])
    expected = [reference_trim_outliers(*key, rts) for key, rts in rts_by_key.items()]
    assert_same_rows(analyses.iterative_rt_trimming(spark, odd_folder), expected)


def test_rt_trimming_handles_ties_constants_and_extreme_values(spark):
    rts_by_subject = {
        "on the limit": [0.1] * 9 + [0.7],
        "constant": [0.1] * 13,
        "single": [0.0],
        "zeros and one more": [0.0] * 20 + [1e9],
        "far from zero": [1e6 + n / 8 for n in range(20)] + [1e6 + 100],
        "one per pass": [0.5, 0.6] * 10 + [10.0**n for n in range(1, 100)],
    }
    expected = [
        reference_trim_outliers(subject, "ANT", rts)
        for subject, rts in rts_by_subject.items()
    ]
    assert expected[-1]["n_rounds"] > 90
    assert_same_rows(trim_response_times(make_cohort(spark, rts_by_subject)), expected)


def test_choice_models_minimise_regularised_log_loss(spark, odd_folder, small_tasks):
    events = pd.DataFrame(run_reference_sql(odd_folder, "cohort_events")).query(
        "task == 'discountFix' and choice in ('larger_later', 'smaller_sooner')"
        " and small_amount > 0 and large_amount > 0 and later_delay >= 0"
    )
    models = analyses.discount_choice_model(spark, odd_folder).collect()
    assert {
        m.worker_id: m.n_choices for m in models
    } == events.worker_id.value_counts().to_dict()
    for model in models:
        subject_events = events[events.worker_id == model.worker_id]
        ratio = subject_events.large_amount / subject_events.small_amount
        x = np.column_stack(
            [
                np.ones(len(subject_events)),
                np.log(ratio),
                np.log1p(subject_events.later_delay),
            ]
        )
        y = (subject_events.choice == "larger_later").to_numpy(float)
        w = np.array([model.intercept, model.amount_weight, model.delay_weight])
        assert np.abs(x.T @ (1 / (1 + np.exp(-x @ w)) - y) + w).max() < 1e-8
        objective = np.sum(np.logaddexp(0, x @ w) - y * (x @ w)) + w @ w / 2
        assert model.objective == pytest.approx(objective, abs=1e-9)


def test_motion_effects_match_a_dense_least_squares_fit(spark, odd_folder):
    task_scans = pd.DataFrame(run_reference_sql(odd_folder, "task_scans")).dropna(
        subset=["worker_id", "fd_mean"]
    )
    design = pd.get_dummies(task_scans[["worker_id", "label"]]).to_numpy(float)
    task_scans["fitted"] = (
        design @ np.linalg.lstsq(design, task_scans.fd_mean, rcond=None)[0]
    )
    expected = task_scans.groupby(["worker_id", "label"], as_index=False).agg(
        n_scans=("path", "size"),
        mean_fd=("fd_mean", "mean"),
        fitted_fd=("fitted", "mean"),
    )
    actual = scans.motion_subject_task_effects(spark, odd_folder)
    assert_same_rows(actual, expected.to_dict("records"))


def test_motion_effects_handle_subjects_with_disjoint_tasks(spark, catalog):
    fd_by_path = {
        "sub-a/ANT": 0.1,
        "sub-a/DPX": 0.3,
        "sub-b/stroop": 0.9,
        "sub-c/rest": 0.7,
    }
    reports = [
        {"path": p, "content": json.dumps({"fd_mean": v})}
        for p, v in fd_by_path.items()
    ]
    fitted = fit_motion_effects(
        read_scans(table(spark, "scan_reports", reports)), catalog
    )
    assert all(row.fitted_fd == pytest.approx(row.mean_fd) for row in fitted.collect())


def assert_close_in_rank(estimates, groups, keys):
    assert {tuple(row[key] for key in keys) for row in estimates} == set(groups.groups)
    for row in estimates:
        values = groups.get_group(tuple(row[key] for key in keys))
        n, quantile = len(values), row["percentile"] / 100
        assert row["n_values"] == n and (values == row["estimate"]).any()
        assert (values < row["estimate"]).sum() <= (quantile + 0.001) * n + 1
        assert (values <= row["estimate"]).sum() >= (quantile - 0.001) * n - 1


def test_approx_rt_quantiles_are_within_rank_tolerance(
    spark, sample_folder, sample_events
):
    keys = ["task", "trial_type"]
    events_with_rt = sample_events.dropna(subset="response_time").fillna(
        {"trial_type": "n/a"}
    )
    estimates = collect_rows(analyses.approx_rt_quantiles(spark, sample_folder))
    assert_close_in_rank(estimates, events_with_rt.groupby(keys).response_time, keys)


def test_approx_quality_percentiles_are_within_rank_tolerance(spark, odd_folder):
    keys = ["label", "metric"]
    metrics = pd.DataFrame(run_reference_sql(odd_folder, "scan_quality_metrics"))
    metrics = metrics[~metrics.label.isin(["T1w", "task"])]
    estimates = collect_rows(scans.approx_quality_percentiles(spark, odd_folder))
    assert_close_in_rank(estimates, metrics.groupby(keys).value, keys)


def test_approx_cohort_counts_are_within_tolerance(spark, odd_folder):
    events_by_group = defaultdict(list)
    for event in run_reference_sql(odd_folder, "cohort_events"):
        month = pd.Timestamp(event["recorded_at"]).tz_convert("UTC").strftime("%Y-%m")
        for group_key in product((event["task"], "all"), (month, "all")):
            events_by_group[group_key].append(event)
    counts = analyses.approx_cohort_counts(spark, odd_folder).collect()
    assert sorted(row[:2] for row in counts) == sorted(events_by_group)
    for row in counts:
        exact_counts = [
            len({event[name] for event in events_by_group[row[:2]]})
            for name in ("worker_id", "run_id")
        ]
        assert [row.n_subjects, row.n_runs] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_bootstrap_matches_numpy_resampling(spark, sample_folder, sample_events):
    means = sample_events.groupby(["task", "worker_id"]).response_time.mean().dropna()
    intervals = analyses.bootstrap_rt_intervals(spark, sample_folder).collect()
    assert len(intervals) == 10
    for row in intervals:
        values = means[row.task].to_numpy()
        resampled_means = (
            np.random.default_rng(0).choice(values, (20_000, len(values))).mean(axis=1)
        )
        p1, p5, p95, p99 = np.percentile(resampled_means, [1, 5, 95, 99])
        assert (row.n_subjects, row.overall_mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert row.standard_error == pytest.approx(
            values.std() / len(values) ** 0.5, rel=0.15
        )
        assert p1 < row.ci_low < p5 and p95 < row.ci_high < p99


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_folder):
    baseline = collect_rows(analyses.bootstrap_rt_intervals(spark, odd_folder))
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_same_rows(
            analyses.bootstrap_rt_intervals(spark, odd_folder), baseline, tolerance=0
        )


def area_under_roc(is_positive, scores):
    is_positive = is_positive.astype(bool)
    n = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n * (n + 1) / 2) / (
        n * (len(is_positive) - n)
    )


def test_subjects_are_assigned_to_nearest_centroid(
    spark, sample_folder, sample_events, tmp_path
):
    measures = sample_events.assign(omitted=sample_events.key_press == -1)
    profiles = (
        measures.groupby(WORKER_TASK_KEYS)[["response_time", "omitted"]]
        .mean()
        .unstack()
    )
    profiles = ((profiles - profiles.mean()) / profiles.std(ddof=0)).fillna(0)
    assignments = analyses.subject_profile_clusters(
        spark, sample_folder, tmp_path
    ).toPandas()
    assignments = assignments.set_index("worker_id").loc[profiles.index]

    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        distances[np.arange(len(assignments)), assignments.cluster],
        assignments.distance,
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.98
    assert (
        assignments.n_tasks == sample_events.groupby("worker_id").task.nunique()
    ).all()
    assert Output(spark, tmp_path).current().table("centres").count() == 4 * 20


@pytest.mark.parametrize("times", [[0.1], [0.1, 0.2, 0.3], [0.1, 0.1001, 0.1002, 9.0]])
def test_few_distinct_profiles_yield_one_cluster_per_profile(spark, times):
    rts_by_subject = {
        f"{rt} {copy_idx}": [rt] * (copy_idx + 1)
        for rt in times
        for copy_idx in range(7)
    }
    assignments = cluster_subjects(make_cohort(spark, rts_by_subject)).members.collect()
    assert len({(row.worker_id.split()[0], row.cluster) for row in assignments}) == len(
        times
    )
    assert {row.cluster for row in assignments} == set(range(len(times)))


def test_empty_middle_cluster_is_reseeded(spark):
    def make_vector(x):
        return [float(x)] * len(clusters.DIMENSIONS)

    subjects = spark.createDataFrame(
        [(x, make_vector(x)) for x in (0, 1, 10, 30)], "x int, profile array<double>"
    )
    assignments, centroids = clusters._settle(
        subjects.coalesce(1), [make_vector(0), make_vector(999), make_vector(15)], 3
    )
    assert sorted(centroid[0] for centroid in centroids) == [0.5, 10, 30]
    assert [
        centroids[cluster][0] for cluster in column(assignments, "cluster", "x")
    ] == [0.5, 0.5, 10, 30]
