"""Test diffusion models, PCA, effect sizes and medians against NumPy and standard library references."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.odd_study import make_run_events
from tests.support import assert_same_rows, collect_rows, run_reference_sql, table
from trialmill.cli import main
from trialmill.functions.stats import t_critical
from trialmill.models.components import principal_components
from trialmill.models.diffusion import fit_diffusion_models
from trialmill.operators.cohort import Cohort
from trialmill.plans.effects import summarise_effects
from trialmill.queries import analyses
from trialmill.scale import medians
from trialmill.sinks.outputs import Output


def first_passage_density(times, boundary):
    """Return the zero-drift log density at either boundary, using the small-time and large-time series."""
    u = (times / boundary**2)[..., None]
    k = np.arange(-6, 7)
    small_time = ((0.5 + 2 * k) * np.exp(-((0.5 + 2 * k) ** 2 - 0.25) / (2 * u))).sum(
        axis=-1
    )
    k = np.arange(1, 8)
    large_time = (
        k * np.sin(k * np.pi / 2) * np.exp(-(k**2 - 1) * np.pi**2 * u / 2)
    ).sum(axis=-1)
    u = u[..., 0]
    log_scale = np.where(
        u < 0.5,
        -1 / (8 * u) - np.log(2 * np.pi * u**3) / 2,
        np.log(np.pi) - np.pi**2 * u / 2,
    )
    return (
        log_scale
        + np.log(np.where(u < 0.5, small_time, large_time))
        - 2 * np.log(boundary)
    )


def log_likelihood(trials_by_level, boundary, non_decision_time, drifts=None):
    total = 0
    for level, trials in trials_by_level.items():
        times, signs = np.array(trials).T
        times = times - non_decision_time
        mle_drift = np.clip(
            boundary * signs.sum() / (2 * times.sum(axis=-1, keepdims=True)), -10, 10
        )
        drift = drifts[level] if drifts else mle_drift
        total += (
            first_passage_density(times, boundary)
            + signs * drift * boundary / 2
            - drift**2 * times / 2
        ).sum(-1)
    return total


def load_speeded_trials(folder):
    trials_by_pair = defaultdict(lambda: defaultdict(list))
    for row in run_reference_sql(folder, "cohort_events"):
        is_cued = (
            row["cue"] in ("spatial", "double") and row["flanker_type"] is not None
        )
        level = {
            "ANT": f"{row['cue']}_{row['flanker_type']}" if is_cued else None,
            "DPX": row["trial_type"] if row["trial_id"] == "probe" else None,
            "stroop": row["trial_type"],
            "twoByTwo": row["switch_type"],
        }.get(row["task"])
        if (
            level is not None
            and row["correct"] in (0, 1)
            and (row["response_time"] or 0) >= 0.1
        ):
            trials_by_pair[row["worker_id"], row["task"]][level].append(
                (row["response_time"], 2 * row["correct"] - 1)
            )
    return trials_by_pair


def test_diffusion_fit_maximises_likelihood(spark, odd_folder):
    fitted = defaultdict(list)
    trials_by_pair = load_speeded_trials(odd_folder)
    for row in collect_rows(analyses.diffusion_model_fit(spark, odd_folder)):
        fitted[row["worker_id"], row["task"]].append(row)
    assert set(fitted) == set(trials_by_pair)
    for pair, levels in trials_by_pair.items():
        assert {row["level"]: row["n_trials"] for row in fitted[pair]} == {
            k: len(v) for k, v in levels.items()
        }
        ((boundary, t0, fitted_loglik),) = {
            tuple(row.values())[-3:] for row in fitted[pair]
        }
        drifts = {row["level"]: row["drift"] for row in fitted[pair]}
        min_rt = min(min(trials)[0] for trials in levels.values())
        assert (
            0.1 <= boundary <= 10
            and 0 <= t0 < min_rt
            and max(map(abs, drifts.values())) <= 10
        )
        assert fitted_loglik == pytest.approx(
            log_likelihood(levels, boundary, t0, drifts), abs=1e-8
        )

        scale_factors = np.geomspace(0.9, 1.1, 9)
        boundary_grid = np.append(
            np.geomspace(0.1, 10, 40), np.clip(boundary * scale_factors, 0.1, 10)
        )
        offset_grid = np.append(
            np.geomspace(1e-4, min_rt, 40),
            np.minimum((min_rt - t0) * scale_factors, min_rt),
        )
        best_loglik = log_likelihood(
            levels, boundary_grid[:, None, None], min_rt - offset_grid[:, None]
        ).max()
        assert best_loglik - fitted_loglik < 1e-4 * sum(map(len, levels.values()))


def test_diffusion_fit_recovers_simulated_parameters(spark, small_tasks):
    rng = np.random.default_rng(0)
    dt = 1e-4
    drifts = np.repeat([0.5, 2.5], 2000)
    evidence = np.zeros(len(drifts))
    times = np.full(len(drifts), 0.3)
    while (active := np.flatnonzero(np.abs(evidence) < 0.7)).size:
        evidence[active] += rng.normal(drifts[active] * dt, math.sqrt(dt))
        times[active] += dt
    trials = [
        {
            "trial_type": str(drift),
            "correct": float(final_evidence > 0),
            "response_time": time,
        }
        for drift, final_evidence, time in zip(drifts, evidence, times)
    ]
    fitted = collect_rows(
        fit_diffusion_models(
            Cohort.of(
                table(spark, "task_events", make_run_events("s1", "stroop", trials))
            )
        )
    )
    assert len(fitted) == 2
    for row in fitted:
        assert row["drift"] == pytest.approx(float(row["level"]), abs=0.12)
        assert (row["boundary"], row["non_decision_time"]) == pytest.approx(
            (1.4, 0.3), rel=0.03
        )


def test_pca_matches_numpy_svd(spark, odd_folder, tmp_path):
    measures = run_reference_sql(odd_folder, "retained_measures")
    subjects = sorted({row["worker_id"] for row in measures})
    columns = defaultdict(lambda: np.full(len(subjects), np.nan))
    for row in measures:
        if row["value"] is not None:
            columns[row["task"], row["metric"]][subjects.index(row["worker_id"])] = row[
                "value"
            ]
    feature_names = sorted(
        name for name, values in columns.items() if np.nanstd(values) > 1e-6
    )
    raw = np.column_stack([columns[name] for name in feature_names])
    standardised = np.nan_to_num(
        (raw - np.nanmean(raw, axis=0)) / np.nanstd(raw, axis=0)
    )
    _, singular_values, axes = np.linalg.svd(standardised)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:4]])
    expected = [
        {
            "worker_id": subject,
            "component": n + 1,
            "score": z_scores @ axis,
            "explained_share": singular_values[n] ** 2 / (singular_values**2).sum(),
            "n_measures": np.isfinite(raw_values).sum(),
        }
        for subject, z_scores, raw_values in zip(subjects, standardised, raw)
        for n, axis in enumerate(axes)
    ]
    assert_same_rows(
        analyses.behavior_components(spark, odd_folder, tmp_path, n_components=4),
        expected,
    )
    stored = collect_rows(
        Output(spark, tmp_path).current().table("measures").orderBy("task", "metric")
    )
    assert np.array([row["weights"] for row in stored]) == pytest.approx(axes.T)
    assert [row["sd"] for row in stored] == pytest.approx(np.nanstd(raw, axis=0))


def test_pca_drops_zero_variance_measures_and_components(spark):
    metrics = {"a": (1, 3, None), "b": (10, 30, None), "flat": (5, 5, 5)}
    rows = [
        (f"s{n}", "ANT", name, x and float(x))
        for name, values in metrics.items()
        for n, x in enumerate(values)
    ]
    scores_df = spark.createDataFrame(
        rows, "worker_id string, task string, metric string, value double"
    ).coalesce(2)
    actual = (
        principal_components(scores_df)
        .scores.orderBy("worker_id")
        .drop("worker_id")
        .collect()
    )
    assert np.array(actual) == pytest.approx(
        np.array([(1, -(2**0.5), 1, 2), (1, 2**0.5, 1, 2), (1, 0, 1, 0)])
    )


@pytest.mark.parametrize("confidence", [0.95, 0.99])
def test_t_critical_values_match_confidence_level(spark, confidence):
    dof_df = spark.sql(
        "SELECT explode(array(-1, 0, 1, 2, 3, 10, 119, 120, 121, 5000)) AS n"
    )
    critical_values = dict(
        dof_df.selectExpr("n", t_critical("n", confidence)).collect()
    )
    assert (critical_values.pop(-1), critical_values.pop(0)) == (None, None)
    for dof, critical_value in critical_values.items():
        points, weights = np.polynomial.legendre.leggauss(300)
        norm_constant = math.exp(
            math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        ) / math.sqrt(dof * math.pi)
        density = norm_constant * (
            1 + (critical_value * (points + 1) / 2) ** 2 / dof
        ) ** (-(dof + 1) / 2)
        assert critical_value * weights @ density == pytest.approx(
            confidence, abs=1e-10
        )


def test_effects_are_summarised_over_subjects(spark):
    effects = {
        "stroop_effect": (0.1, 0.2, 0.3, None),
        "ant_conflict": (0.1, 0.1),
        "ant_orienting": (0.4,),
    }
    rows = [
        ("all", name, 9.0 if x is None else 1 + x, x and 1.0, x)
        for name, values in effects.items()
        for x in values
    ]
    schema = "cohort string, contrast string, mean_first double, mean_second double, effect double"
    report = {
        row[:2]: row[2:]
        for row in summarise_effects(spark.createDataFrame(rows, schema)).collect()
    }
    assert len(report) == 12
    assert report["all", "stroop_effect"] == pytest.approx(
        (3, 1.2, 1, 0.2, 0.1, 2, 3.464102, -0.04841377, 0.4484138)
    )
    assert report["all", "ant_conflict"] == (2, 1.1, 1, 0.1, 0, None, None, None, None)
    assert report["all", "ant_orienting"] == (1, 1.4, 1, 0.4, *[None] * 5)
    assert report["retained", "stroop_effect"] == (0, *[None] * 8)


def test_effect_report_covers_all_and_retained_cohorts(spark, odd_folder, tmp_path):
    main(["task-effects", odd_folder, str(tmp_path)])
    version = Output(spark, tmp_path).current()
    expected = run_reference_sql(odd_folder, "subject_effects")
    assert_same_rows(version.table("subject_effects"), expected)
    for row in version.report("report").collect():
        effects = [
            x["effect"]
            for x in expected
            if (x["cohort"], x["contrast"]) == row[:2] and x["effect"] is not None
        ]
        effect_size = statistics.mean(effects) / statistics.stdev(effects)
        assert (int(row.n_subjects), float(row.cohens_d)) == (
            len(effects),
            pytest.approx(effect_size),
        )


@pytest.mark.parametrize("accuracy", [20, medians.ACCURACY])
def test_medians_are_exact_regardless_of_sketch_accuracy(
    spark, small_tasks, monkeypatch, accuracy
):
    monkeypatch.setattr(medians, "ACCURACY", accuracy)
    rng = random.Random(2)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (*range(1, 40), 3000, 3001)
    }
    groups |= {
        -1: [0.0, 1.0] * 500,
        -2: [2.5] * 99,
        -3: [1.7e308, 1.7e308, -1e308, 1.7e308],
    }
    df = spark.createDataFrame(
        [(k, x) for k, values in groups.items() for x in values],
        "key int, value double",
    )
    actual = {
        key: (n, median)
        for key, n, median in medians.compute_exact_medians(
            df.checkpoint(), ["key"]
        ).collect()
    }
    assert actual == {
        k: (len(values), 2 * statistics.median(x / 2 for x in values))
        for k, values in groups.items()
    }
