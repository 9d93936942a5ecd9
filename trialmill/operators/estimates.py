"""Approximate cohort statistics from sketches and resampling, with state independent of the data size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from trialmill.functions.sql import literals, aliased_columns
from trialmill.functions.timing import utc_month
from trialmill.operators.cohort import Cohort
from trialmill.scale.groups import spread
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint
from trialmill.tasks import SUBJECT_TASK_KEY

# Percentile rank error is at most 1 / accuracy. Distinct counts have about 0.8 percent relative error.
PERCENTILE_ACCURACY = 10_000
COUNT_SKETCH_BITS = 14


def approx_percentiles(
    values: DataFrame, group_keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and percentile of ``value``. Each ``estimate`` is an observed value."""
    quantiles = literals(percentile / 100 for percentile in percentiles)
    percentile_expr = (
        f"percentile_approx(value, array({quantiles}), {PERCENTILE_ACCURACY})"
    )
    return (
        values.groupBy(*group_keys)
        .agg(*aliased_columns(n_values="count(value)", estimates=percentile_expr))
        .selectExpr("*", "posexplode(estimates) AS (n, estimate)")
        .selectExpr(
            *group_keys,
            f"array({literals(percentiles)})[n] AS percentile",
            "n_values",
            "estimate",
        )
    )


def approx_rt_percentiles(
    cohort: Cohort, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate response time percentiles per task and trial type. Null trial types become ``n/a``."""
    response_times = cohort.where("response_time IS NOT NULL").values(
        trial_type="coalesce(trial_type, 'n/a')", value="response_time"
    )
    return approx_percentiles(response_times, ["task", "trial_type"], percentiles)


def approx_cohort_counts(cohort: Cohort) -> DataFrame:
    """Estimate distinct subjects and runs per task and recording month, with totals labelled ``all``.

    Totals merge the per-group HyperLogLog sketches, so events are read once and never shuffled.
    """
    id_columns = {"n_subjects": "worker_id", "n_runs": "run_id"}
    sketches = {
        name: f"hll_sketch_agg(xxhash64({column}), {COUNT_SKETCH_BITS})"
        for name, column in id_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_columns
    }
    dimensions = ["task", "recording_month"]
    # The placeholder row ensures an empty cohort still gets a grand total, and affects no other row.
    placeholder = cohort.events.sparkSession.range(1, numPartitions=1).drop("id")
    counts = (
        cohort.events.groupBy(
            "task", *aliased_columns(recording_month=utc_month("recorded_at"))
        )
        .agg(*aliased_columns(**sketches))
        .unionByName(placeholder, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            *aliased_columns(
                **estimates, shown="count(n_runs) > 0 OR grouping_id() = 3"
            )
        )
    )
    return counts.where("shown").drop("shown").fillna("all", dimensions)


def _poisson_weight(uniform: str) -> str:
    """Return SQL that maps a uniform 32-bit integer to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    thresholds = (int(probability * 2**32) - 2**31 for probability in cdf)
    branches = " ".join(
        f"WHEN {uniform} < {threshold} THEN {k}"
        for k, threshold in enumerate(thresholds)
    )
    return f"CASE {branches} ELSE 12 END"


def bootstrap_rt_intervals(
    cohort: Cohort, n_resamples: int = 2000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute a confidence interval for each task's mean response time by resampling subjects.

    Uses the Poisson bootstrap: a subject's weight in each resample is derived from a hash, so
    subjects need no index and only one sum per task and resample is shuffled. All sums use
    decimals or integers, which makes the result deterministic under any partitioning.
    """
    exact_mean = "avg(CAST({} AS decimal(38, 15)))".format
    subject_means = checkpoint(
        cohort.where("response_time IS NOT NULL")
        .rows("response_time")
        .groupBy(*SUBJECT_TASK_KEY)
        .agg(*aliased_columns(value=f"double({exact_mean('response_time')})"))
    )
    task_stats = subject_means.groupBy("task").agg(
        *aliased_columns(
            n_subjects="count(*)",
            overall_mean=f"double({exact_mean('value')})",
            unit=f"(max(value) - min(value)) / {2**30}",
        )
    )
    task_stats = broadcast_if_small(task_stats)
    weighted_samples = (
        spread(subject_means, *SUBJECT_TASK_KEY)
        .join(task_stats, "task")
        .select(
            "task",
            *aliased_columns(
                token=f"xxhash64({seed}, worker_id, task)",
                offset="coalesce(bigint(rint(try_divide(value - overall_mean, unit))), 0)",
            ),
        )
        .selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample")
        .selectExpr("*", "shiftright(xxhash64(token, resample), 32) AS uniform")
        .selectExpr(
            "task", "resample", "offset", f"{_poisson_weight('uniform')} AS weight"
        )
    )
    resampled = (
        weighted_samples.groupBy("task", "resample")
        .agg(*aliased_columns(shift="try_divide(sum(weight * offset), sum(weight))"))
        .groupBy("task")
        .agg(*aliased_columns(shifts="sort_array(collect_list(shift))"))
    )

    def moment_sql(power: int) -> str:
        return f"aggregate(shifts, 0D, (total, x) -> total + pow(x, {power})) / size(shifts)"

    def quantile_sql(quantile: float) -> str:
        return f"overall_mean + unit * get(shifts, int(rint({quantile} * (size(shifts) - 1))))"

    return resampled.join(task_stats, "task").select(
        "task",
        "n_subjects",
        "overall_mean",
        *aliased_columns(
            standard_error=f"unit * sqrt(greatest({moment_sql(2)} - pow({moment_sql(1)}, 2), 0))",
            ci_low=quantile_sql((1 - confidence) / 2),
            ci_high=quantile_sql((1 + confidence) / 2),
        ),
    )
