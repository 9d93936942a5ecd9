"""Image quality drift detection: compare each day's scans with a rolling baseline of preceding days.

A *series* is one label and metric. The median and median absolute deviation (MAD) replace the mean
and standard deviation, so that a few bad scans neither mask drift nor cause a false positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, assign_once, literal, aliased_columns
from trialmill.functions.timing import utc_day
from trialmill.scale.groups import Groups, spread
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.medians import (
    compute_exact_medians,
    median_bounds_sql,
    median_of_sorted,
    build_quantile_sketches,
)
from trialmill.scale.staging import checkpoint
from trialmill.settings import DriftRules

# For normally distributed values: the ratio of standard deviation to MAD, and the ratio of the
# median's standard error to the mean's.
SD_PER_MAD, MEDIAN_ERROR = 1.4826, 1.2533

SERIES_KEYS = ["label", "metric"]
DAY_KEYS = [*SERIES_KEYS, "scan_day"]

# Halve both operands so that the subtraction cannot overflow.
_HALF_ABS_DEVIATION = "abs(value / 2 - baseline_median / 2)"


def with_scan_days(values: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``scan_day``, the UTC date of each path's first report, which is stable across reprocessing."""
    scan_days = reports.groupBy("path").agg(
        *aliased_columns(scan_day=utc_day("min(received_at)"))
    )
    return values.join(scan_days, "path")


def compute_baselines(values: DataFrame, rules: DriftRules = DriftRules()) -> DataFrame:
    """Compute the median, baseline median and baseline spread per series and day of materialised ``values``."""
    baselines = Groups(values, SERIES_KEYS).route(
        values.select(*DAY_KEYS, "value"),
        lambda series: _baselines_from_arrays(series, rules.baseline_days),
        lambda series: _baselines_from_sketches(series, rules.baseline_days),
    )
    with_spread = assign(
        baselines, baseline_spread=f"{literal(SD_PER_MAD)} * (2 * half_distance)"
    )
    return checkpoint(with_spread.drop("half_distance"))


def _collect_over_baseline(column: str, n_days: int) -> str:
    """Return SQL that collects a column over the baseline window. Expects one row per series and day."""
    return f"""collect_list({column}) OVER (PARTITION BY {", ".join(SERIES_KEYS)} ORDER BY unix_date(scan_day)
        RANGE BETWEEN {n_days} PRECEDING AND 1 PRECEDING)"""


def _baselines_from_arrays(values: DataFrame, n_days: int) -> DataFrame:
    """Compute baselines from sorted arrays with a single shuffle, for series that fit in one Spark task."""
    daily = (
        spread(values, *SERIES_KEYS)
        .groupBy(*DAY_KEYS)
        .agg(*aliased_columns(own="sort_array(collect_list(value))"))
    )
    daily = assign(
        daily, earlier=f"sort_array(flatten({_collect_over_baseline('own', n_days)}))"
    )
    daily = assign_once(daily, baseline_median=median_of_sorted("earlier"))
    daily = assign_once(
        daily,
        distances=f"sort_array(transform(earlier, value -> {_HALF_ABS_DEVIATION}))",
    )
    return daily.select(
        *DAY_KEYS,
        *aliased_columns(
            n_scans="bigint(size(own))",
            median_value=median_of_sorted("own"),
            n_baseline="bigint(size(earlier))",
            baseline_median="baseline_median",
            half_distance=median_of_sorted("distances"),
        ),
    )


def _baselines_from_sketches(values: DataFrame, n_days: int) -> DataFrame:
    """Compute baselines using quantile sketches, without shuffling a value for each window it falls in.

    Each value is sketched for its own day only, because Spark sorts and spills rows when building many sketches.
    """
    sketches = spread(
        checkpoint(build_quantile_sketches(values, DAY_KEYS)), *SERIES_KEYS
    )
    sketches = assign(sketches, earlier=_collect_over_baseline("outline", n_days))
    periods = assign(sketches, is_earlier="explode(array(false, true))")
    bounds = assign(
        periods, bracket=median_bounds_sql("IF(is_earlier, earlier, array(outline))")
    )
    with_lags = assign(values, lag=f"explode(sequence(0, {n_days}))")
    shifted = assign(
        with_lags, scan_day="date_add(scan_day, lag)", is_earlier="lag > 0"
    )
    aggregates = aliased_columns(
        n_scans="sum(IF(is_earlier, 0, n))",
        median_value="max(IF(is_earlier, NULL, median))",
        n_baseline="sum(IF(is_earlier, n, 0))",
        baseline_median="max(IF(is_earlier, median, NULL))",
    )
    medians = compute_exact_medians(shifted, [*DAY_KEYS, "is_earlier"], bounds)
    daily = checkpoint(medians.groupBy(*DAY_KEYS).agg(*aggregates))
    baseline_medians = broadcast_if_small(daily.select(*DAY_KEYS, "baseline_median"))
    deviations = assign(
        shifted.where("is_earlier").join(baseline_medians, DAY_KEYS),
        value=_HALF_ABS_DEVIATION,
    )
    bounds = assign(
        sketches.join(baseline_medians, DAY_KEYS),
        bracket=median_bounds_sql("earlier", _HALF_ABS_DEVIATION),
    )
    half_mads = compute_exact_medians(deviations, DAY_KEYS, bounds).selectExpr(
        *DAY_KEYS, "median AS half_distance"
    )
    return daily.join(half_mads, DAY_KEYS, "left")


def outlying_scans(
    values: DataFrame, baselines: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Return values more than ``drift_limit`` times the baseline spread from their day's baseline median."""
    valid_baselines = baselines.where("baseline_spread > 0").select(
        *DAY_KEYS, "baseline_median", "baseline_spread"
    )
    is_outlier = f"abs(value - baseline_median) > {literal(float(rules.drift_limit))} * baseline_spread"
    return values.join(broadcast_if_small(valid_baselines), DAY_KEYS).where(is_outlier)


def daily_figures(
    baselines: DataFrame, outliers: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Add each day's ``n_outliers`` and a ``drifted`` flag for its median to the ``compute_baselines`` output.

    Both are null when the baseline spread is zero or null.
    """
    std_error = f"{literal(MEDIAN_ERROR)} * baseline_spread * sqrt(1 / n_scans + 1 / n_baseline)"
    has_drifted = f"abs(median_value - baseline_median) > {literal(float(rules.drift_limit))} * ({std_error})"
    drift_columns = aliased_columns(
        n_outliers="IF(baseline_spread > 0, coalesce(count, 0), NULL)",
        drifted=f"IF(baseline_spread > 0, {has_drifted}, NULL)",
    )
    return baselines.join(outliers.groupBy(*DAY_KEYS).count(), DAY_KEYS, "left").select(
        *baselines.columns, *drift_columns
    )
