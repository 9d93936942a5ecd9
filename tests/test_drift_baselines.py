"""Test drift baselines for series that are too large for a single Spark task."""

import random
from datetime import date, timedelta
from statistics import median

import pytest

from tests.support import assert_same_rows
from trialmill.operators import drift
from trialmill.scale import medians
from trialmill.settings import DriftRules


@pytest.mark.parametrize("n_points", [8, medians.OUTLINE_POINTS])
def test_large_baselines_are_exact_from_one_sketch_per_day(
    spark, small_tasks, monkeypatch, capsys, n_points
):
    monkeypatch.setattr(medians, "OUTLINE_POINTS", n_points)
    rng = random.Random(3)
    sizes = {0: 1, 1: 2500, 2: 2, 3: 499, 5: 1200, 6: 1200, 7: 30, 20: 4, 21: 3}
    values_by_day = {
        date(2024, 1, 1 + n): [
            round(rng.lognormvariate(n % 3, 1), n % 4 * 3) for _ in range(size)
        ]
        for n, size in sizes.items()
    }
    rows = [
        ("task", "snr", day, value)
        for day, values in values_by_day.items()
        for value in values
    ]
    values_df = spark.createDataFrame(
        rows, "label string, metric string, scan_day date, value double"
    ).checkpoint()
    for name in ("checkpoint", "toArrow"):
        action = getattr(type(values_df), name)
        monkeypatch.setattr(
            type(values_df), name, lambda df, action=action: df.explain() or action(df)
        )

    expected = []
    for day, values in values_by_day.items():
        baseline = [
            value
            for lag in (1, 2, 3)
            for value in values_by_day.get(day - timedelta(lag), [])
        ]
        baseline_median = median(baseline) if baseline else None
        expected.append(
            {
                "scan_day": day,
                "n_scans": len(values),
                "median_value": median(values),
                "n_baseline": len(baseline),
                "baseline_median": baseline_median,
                "baseline_spread": (
                    1.4826 * median(abs(x - baseline_median) for x in baseline)
                    if baseline
                    else None
                ),
            }
        )
    assert_same_rows(
        drift.compute_baselines(values_df, DriftRules(baseline_days=3)).drop(
            *drift.SERIES_KEYS
        ),
        expected,
    )
    (sketch_plan,) = [
        plan
        for plan in capsys.readouterr().out.split("Physical Plan")
        if "approx_percentile" in plan
    ]
    assert "Generate" not in sketch_plan
