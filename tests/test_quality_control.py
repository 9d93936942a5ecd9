"""Tests for scores, truncation and exclusion rules, using hand-computed expected values."""

import random

import pytest

from tests.support import assert_same_rows, column, connect_duckdb, collect_rows, table
from trialmill.functions.sql import assign, literals
from trialmill.operators import exclusions, scan_quality, scores, truncation
from trialmill.operators.cohort import Cohort
from trialmill.operators.conditions import condition_accuracy
from trialmill.operators.outliers import is_outlier, z_scores
from trialmill.plans.screening import screen_until_stable
from trialmill.queries.index import build_statement
from trialmill.queries.screening import qc_until_stable
from trialmill.settings import QcRules
from trialmill.tasks import BEHAVIOR_TASKS

# Trial codes: R = response, x = omission, S = successful stop, F = failed stop.
TRIALS_BY_CODE = {
    "R": {"trial_type": "go", "key_press": 71},
    "x": {"trial_type": "go", "key_press": -1},
    "S": {
        "trial_type": "stop_success",
        "key_press": -1,
        "stopped": True,
        "ss_delay": 0.2,
    },
    "F": {
        "trial_type": "stop_failure",
        "key_press": 89,
        "stopped": False,
        "ss_delay": 0.2,
    },
}


def make_trials(codes):
    return [TRIALS_BY_CODE[code] for code in codes]


def cohort(spark, task, trials_by_subject, run_length=1000):
    rows = [
        {
            **row,
            "worker_id": subject,
            "task": task,
            "run_id": f"{subject}/{n // run_length:03d}",
            "row_idx": n % run_length,
            "onset": n,
        }
        for subject, trials in trials_by_subject.items()
        for n, row in enumerate(trials)
    ]
    return Cohort.of(table(spark, "task_events", rows))


def test_accuracy_of_mixed_unknown_and_absent_levels(spark):
    outcomes = {"a": [("mixed", 1), ("mixed", 0), ("unknown", 1), ("unknown", None)]}
    outcomes["b"] = [("absent", 1)]
    rows = {
        s: [{"trial_type": t, "correct": c} for t, c in trials]
        for s, trials in outcomes.items()
    }
    accuracy_df = condition_accuracy(cohort(spark, "stroop", rows)).where(
        "worker_id = 'a'"
    )
    expected = {"mixed": 0.5, "unknown": None, "absent": 0}
    assert dict(accuracy_df.select("level", "accuracy").collect()) == expected


def test_ssrt_uses_midpoint_and_ranks_omissions_last(spark):
    go_trials = [
        TRIALS_BY_CODE["R"] | {"response_time": rt} for rt in (0.6, None, 0.3, 0.5, 0.4)
    ]
    subjects = {
        "a": go_trials + make_trials("SFF"),
        "b": go_trials + make_trials("SFFFF"),
        "c": go_trials,
    }
    actual = (
        scores.ssrt(cohort(spark, "stopSignal", subjects))
        .orderBy("worker_id")
        .collect()
    )
    assert [row.ssrt for row in actual] == pytest.approx([0.35, 0.4, None])
    assert [row.ssrt_replaced for row in actual] == pytest.approx([0.35, 1.225, None])


def test_stop_rate_bounds_are_inclusive_and_unexpected_key_press_fails(spark):
    subjects = {
        "a": make_trials("RSFFF"),
        "b": make_trials("RSSSF"),
        "c": make_trials("RSSSSF"),
    }
    subjects["d"] = make_trials("RSF") + [{"key_press": 82}]
    rates_df = scores.stop_success().measure(cohort(spark, "stopSignal", subjects))
    flagged_df = assign(rates_df, reason=exclusions.stop_rate_reason()).orderBy(
        "worker_id"
    )
    assert flagged_df.select("stop_success_rate", "reason").collect() == [
        (0.25, None),
        (0.75, None),
        (0.8, exclusions.HIGH_STOP_RATE),
        (0.0, exclusions.LOW_STOP_RATE),
    ]


def test_extra_moves_counts_rows_across_runs(spark):
    markers = {0: {"planning": 1}, 7: {"planning": 1}}
    markers |= {6: {"trial_id": "feedback"}, 17: {"trial_id": "feedback"}}
    rows = [markers.get(idx, {}) for idx in range(18)]
    subjects = {"a": rows, "b": rows[:7], "c": rows[:9]}
    moves_df = scores.extra_moves(
        cohort(spark, "WATT", subjects, run_length=5)
    ).orderBy("worker_id")
    assert moves_df.select("extra_moves", "reversed_score").collect() == [
        (1, 0),
        (0, 1),
        (None, None),
    ]
    assert scores.unpaired_plans(moves_df).collect() == [("c", 2, 1)]


def test_shared_names_have_same_definition_across_scores():
    for layer in ("marks", "amounts", "measures"):
        definitions = {
            item
            for score in scores.all_scores()
            for item in getattr(score, layer).items()
        }
        assert len(definitions) == len(dict(definitions))


@pytest.mark.parametrize(
    "corrected, after_stops",
    [(False, ("cut_tail", 2, 3 / 7)), (True, ("cut_tail", 4, 3 / 5))],
)
def test_truncation_decisions(spark, corrected, after_stops):
    expected = {
        "RRRRRRxxxx": ("cut_tail", 6, 0.4),
        "xxxRRRRRRR": ("trim_head", 7, 0.3),
        "RRxxxRRRRR": ("unchanged", 10, 0),
        "RRRRxxxRRR": ("unchanged", 10, 0),
        "RxxSRxx": ("no_streak", 7, 0),
        "RSRSxxx": after_stops,
    }
    subjects = cohort(
        spark, "stopSignal", {codes: make_trials(codes) for codes in expected}
    )
    plans = truncation.plan_truncations(
        subjects, QcRules(corrected=corrected)
    ).collect()
    assert {
        p.worker_id: (p.decision, p.n_kept, p.truncation) for p in plans
    } == expected


def reference_retained_indices(codes, rules):
    go_indices = [idx for idx, code in enumerate(codes) if code in "Rx"]
    responses = "".join(codes[idx] for idx in go_indices)
    streak_start = responses.find("x" * rules.streak_length)
    tail = responses[streak_start:]
    if streak_start >= 0 and tail.count("x") / len(tail) > rules.tail_omission_share:
        return range(go_indices[streak_start] if rules.corrected else streak_start)
    if streak_start == 0:
        remaining = codes.lstrip("xSF" if rules.corrected else "xS")
        return range(len(codes) - len(remaining), len(codes))
    return range(len(codes))


@pytest.mark.parametrize(
    "rules, run_length",
    [
        (QcRules(), 1000),
        (QcRules(streak_length=5, tail_omission_share=0.3), 2),
        (QcRules(streak_length=70, corrected=True), 100),
        (QcRules(streak_length=1, tail_omission_share=1.0, corrected=True), 1000),
    ],
)
def test_detects_streaks_across_chunk_and_run_boundaries(spark, rules, run_length):
    rng = random.Random(0)
    patterns = {"x" * 64, "R" * 63 + "x" * 66, "x" * 128 + "R" * 200}
    while len(patterns) < 60:
        phases = rng.choices(["R", "RRRSF", "x", "xxxxS", "RRx"], k=rng.randint(1, 4))
        patterns.add(
            "".join("".join(rng.choices(p, k=rng.randint(1, 120))) for p in phases)
        )
    patterns = dict(enumerate(sorted(patterns)))
    subjects = {str(n): make_trials(codes) for n, codes in patterns.items()}
    full_cohort = cohort(spark, "stopSignal", subjects, run_length)
    retained_df = truncation.apply_truncations(
        full_cohort, truncation.plan_truncations(full_cohort, rules)
    ).events
    actual = {
        (int(r["worker_id"]), r["onset"])
        for r in collect_rows(retained_df.select("worker_id", "onset"))
    }
    assert actual == {
        (n, k)
        for n, codes in patterns.items()
        for k in reference_retained_indices(codes, rules)
    }


def make_metric_df(spark, values):
    explode_expr = f"explode(array({literals(map(float, values))}))"
    return spark.sql(f"SELECT 't' AS task, 'm' AS metric, {explode_expr} AS value")


def test_including_summary_rows_in_z_scores_can_mask_outlier(spark):
    metric_df = make_metric_df(spark, [1.0] * 11 + [0.5])
    assert column(z_scores(metric_df, True), "z", "value")[0] == pytest.approx(
        -1.629, abs=1e-3
    )
    assert column(z_scores(metric_df), "z", "value")[0] == pytest.approx(
        -3.317, abs=1e-3
    )


@pytest.mark.parametrize(
    "values", [[0.1] * 30, [0.1] * 9 + [0.7], [0.3] * 29 + [0.1 + 0.2]]
)
def test_rounding_errors_and_values_at_threshold_are_not_outliers(spark, values):
    assert (
        z_scores(make_metric_df(spark, values).repartition(3))
        .where(is_outlier(3))
        .isEmpty()
    )


def test_failed_scan_on_fifth_task_excludes_all_ten_tasks(spark):
    def make_flags(*tasks):
        rows = [{"worker_id": "s1", "task": task, "reason": "rated"} for task in tasks]
        return table(spark, "manual_flags", rows)

    stages = {
        "behavior": make_flags(*BEHAVIOR_TASKS[:4] * 2),
        "scan_review": make_flags("ANT", "rest"),
    }
    ledger_df = exclusions.build_ledger(stages, BEHAVIOR_TASKS)
    assert sorted(ledger_df.groupBy("stage", "reason").count().collect()) == [
        ("behavior", "rated", 4),
        ("scan_review", exclusions.MOST_TASKS_MISSING, 10),
        ("scan_review", "rated", 1),
    ]


def test_iterative_screening_matches_iterated_reference_sql(spark, sample_folder):
    connection = connect_duckdb(sample_folder)
    history = {}
    for iteration in range(1, 100):
        truncated = connection.sql(build_statement("triage_outliers")).filter(
            "n_kept < n_rows"
        )
        truncated = (
            truncated.select("worker_id, task, n_rows, n_kept")
            .to_arrow_table()
            .to_pylist()
        )
        if not truncated:
            break
        for row in truncated:
            entry = history.setdefault(
                (row["worker_id"], row["task"]), row | {"first_round": iteration}
            )
            entry.update(n_kept=row["n_kept"], last_round=iteration)
        remaining = connection.sql(build_statement("truncated_events")).to_arrow_table()
        connection.register("task_events", remaining)
    assert iteration > 2
    assert_same_rows(qc_until_stable(spark, sample_folder), list(history.values()))


def test_leading_and_trailing_omissions_are_truncated_in_two_iterations(spark):
    subjects = {f"s{n}": make_trials("R" * 30) for n in range(40)}
    subjects["late"] = make_trials("xxx" + "R" * 22 + "xxxxx")
    actual = screen_until_stable(cohort(spark, "stroop", subjects)).collect()
    assert actual == [("late", "stroop", 30, 22, 1, 2)]


def test_motion_at_thresholds_is_not_flagged(spark):
    scans_df = spark.sql(
        "FROM VALUES (0.5D, 1.2D), (0.51D, NULL), (NULL, 1.3D), (NULL, NULL) t(fd_mean, dvars_std)"
    )
    assert scans_df.selectExpr(scan_quality.is_high_motion()).collect() == [
        (0,),
        (1,),
        (1,),
        (0,),
    ]


@pytest.mark.parametrize(
    "values, bins", [((0, 15, 30), {1: 1, 16: 1, 30: 1}), ((7, 7), {16: 2})]
)
def test_histogram_edges(spark, values, bins):
    histogram_df = scan_quality.quality_histogram(
        assign(make_metric_df(spark, values), label="'x'")
    )
    counts = dict(histogram_df.select("bin", "n_scans").collect())
    assert counts == dict.fromkeys(range(1, 31), 0) | bins
