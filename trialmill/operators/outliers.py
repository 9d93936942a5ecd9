"""Cohort statistics and outlier detection. Inputs have ``task``, ``metric`` and ``value`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, aliased_columns
from trialmill.functions.stats import population_sd, sample_sd, strict_limit
from trialmill.scale.lookups import broadcast_if_small

METRIC_KEYS = ["task", "metric"]


def cohort_summary(scores: DataFrame) -> DataFrame:
    """Compute each metric's mean and sample standard deviation, weighting subjects equally."""
    return scores.groupBy(*METRIC_KEYS).agg(
        *aliased_columns(
            n_subjects="count(value)",
            overall_mean="avg(value)",
            overall_std=sample_sd("value"),
        )
    )


def reference_stats(scores: DataFrame, with_summary_rows: bool = False) -> DataFrame:
    """Compute each metric's reference mean and population standard deviation as a ``pool`` struct.

    The released exclusions were computed from a spreadsheet whose two summary rows were counted
    as subjects. ``with_summary_rows`` reproduces that behaviour.
    """
    stats = scores.groupBy(*METRIC_KEYS).agg(
        *aliased_columns(
            n="count(value)",
            mean="avg(value)",
            sd=population_sd("value"),
            s=sample_sd("value"),
        )
    )
    if with_summary_rows:
        # The mean row changes neither the mean nor the sum of squares. The SD row is one Welford update.
        sum_squares = "n * pow(sd, 2) + pow(s - mean, 2) * (n + 1) / (n + 2)"
        stats = assign(
            stats,
            mean="mean + (s - mean) / (n + 2)",
            sd=f"sqrt(({sum_squares}) / (n + 2))",
        )
    return stats.selectExpr(*METRIC_KEYS, "struct(mean, sd) AS pool")


def z_score(value: str = "value", stats_col: str = "pool") -> str:
    """Return SQL for a value's z-score, which is null if the standard deviation is zero."""
    return f"try_divide({value} - {stats_col}.mean, {stats_col}.sd)"


def z_scores(scores: DataFrame, with_summary_rows: bool = False) -> DataFrame:
    """Add a ``z`` column using a join; a window would shuffle each metric into one partition."""
    stats = broadcast_if_small(reference_stats(scores, with_summary_rows))
    return scores.join(stats, METRIC_KEYS).selectExpr(
        *scores.columns, f"{z_score()} AS z"
    )


def is_outlier(threshold: float | str, z: str = "z") -> str:
    """Return a SQL predicate for ``abs(z)`` exceeding ``threshold``, a number or column name."""
    return f"abs({z}) > {strict_limit(threshold if isinstance(threshold, str) else literal(float(threshold)))}"
