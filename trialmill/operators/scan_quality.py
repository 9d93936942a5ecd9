"""Summaries of image quality. ``scans`` is the result of ``read_scans``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import (
    assign,
    is_in,
    literal,
    aliased_columns,
    case_when,
    text_array,
    translate,
)
from trialmill.functions.stats import pearson, population_sd
from trialmill.functions.trials import OMITTED
from trialmill.operators.cohort import Cohort
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.repeats import share_where
from trialmill.settings import ScanRules
from trialmill.sources.scan_reports import ANATOMICAL_METRICS, FUNCTIONAL_METRICS
from trialmill.tasks import SUBJECT_TASK_KEY, TaskCatalog

# File name labels that match all anatomical scans and all functional scans, respectively.
ANATOMICAL, ALL_FUNCTIONAL = "T1w", "task"

_SERIES_KEYS = ["label", "metric"]


def label_scans(scans: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per scan and ``label`` found in its file name, with its ``worker_id``."""
    matched_labels = f"filter({text_array(labels)}, label -> contains(_name, label))"
    scans = assign(
        scans, _name=paths.file_name("path"), worker_id=paths.scan_subject("path")
    )
    return assign(scans, label=f"explode({matched_labels})").drop("_name")


def _unpivot_metrics(
    scans: DataFrame, metrics: Mapping[str, Sequence[str]], *passthrough_cols: str
) -> DataFrame:
    def build_array(names: Sequence[str]) -> str:
        entries = (f"struct('{name}' AS metric, {name} AS value)" for name in names)
        return f"array({', '.join(entries)})"

    metric_array = case_when(
        "label", {label: build_array(names) for label, names in metrics.items()}
    )
    df = label_scans(scans, list(metrics))
    return df.selectExpr(
        "path", "label", f"inline({metric_array})", *passthrough_cols
    ).where("value IS NOT NULL")


def task_values(scans: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Return one row per functional scan, task label and metric with a non-null ``value``."""
    return _unpivot_metrics(scans, dict.fromkeys(catalog.labels, FUNCTIONAL_METRICS))


def quality_values(
    scans: DataFrame, catalog: TaskCatalog, *passthrough_cols: str
) -> DataFrame:
    """Return the ``task_values`` rows plus rows for the all-functional and anatomical labels."""
    functional = dict.fromkeys([*catalog.labels, ALL_FUNCTIONAL], FUNCTIONAL_METRICS)
    return _unpivot_metrics(
        scans, {ANATOMICAL: ANATOMICAL_METRICS, **functional}, *passthrough_cols
    )


def _describe(
    values: DataFrame, group_keys: Sequence[str], count_alias: str
) -> DataFrame:
    return values.groupBy(*group_keys).agg(
        *aliased_columns(
            **{count_alias: "count(value)"},
            mean_value="avg(value)",
            sd_value=population_sd("value"),
            min_value="min(value)",
            max_value="max(value)",
        )
    )


def quality_stats(values: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation and range per label and metric."""
    return _describe(values, _SERIES_KEYS, "n_scans")


def across_tasks(stats: DataFrame) -> DataFrame:
    """Summarise the means from ``quality_stats`` per metric, weighting labels equally."""
    return _describe(
        stats.selectExpr("metric", "mean_value AS value"), ["metric"], "n_tasks"
    )


def quality_histogram(values: DataFrame, n_bins: int = ScanRules.n_bins) -> DataFrame:
    """Count scans in equal-width bins for each label and metric, including empty bins.

    The last bin includes its upper edge, and a constant series is given a range of 1.
    """
    margin = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = values.groupBy(*_SERIES_KEYS).agg(
        *aliased_columns(lo=f"min(value) - {margin}", hi=f"max(value) + {margin}")
    )
    bin_index = (
        f"int(least({n_bins}, floor(try_divide({n_bins} * (value - lo), hi - lo)) + 1))"
    )
    histograms = (
        values.join(broadcast_if_small(ranges), _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, "lo", "hi", *aliased_columns(bin=bin_index))
        .count()
        .groupBy(*_SERIES_KEYS, "lo", "hi")
        .agg(
            *aliased_columns(
                counts="map_from_entries(collect_list(struct(bin, count)))"
            )
        )
    )
    return assign(histograms, bin=f"explode(sequence(1, {n_bins}))").select(
        *_SERIES_KEYS,
        "bin",
        *aliased_columns(
            bin_low=f"lo + (bin - 1) * (hi - lo) / {n_bins}",
            bin_high=f"IF(bin = {n_bins}, hi, lo + bin * (hi - lo) / {n_bins})",
            n_scans="coalesce(try_element_at(counts, bin), 0)",
        ),
    )


def metric_profile(
    scans: DataFrame,
    scan_types: Sequence[str],
    metrics: Sequence[str] | None = None,
    n_bins: int = ScanRules.n_bins,
) -> DataFrame:
    """Compute statistics and ``bin_counts`` per scan type for the given metrics (default: all).

    ``scans`` is the result of ``read_all_metrics``. A scan matches every type found in its file
    name, and ``n_missing`` counts the scans of that type that lack the metric.
    """
    labelled_df = label_scans(scans, list(dict.fromkeys(scan_types)))
    values = labelled_df.selectExpr("label", "explode(metrics) AS (metric, value)")
    if metrics is not None:
        values = values.where(is_in("metric", metrics))
    bin_counts = "sort_array(collect_list(struct(bin, n_scans))).n_scans"
    bins = (
        quality_histogram(values, n_bins)
        .groupBy(*_SERIES_KEYS)
        .agg(*aliased_columns(bin_counts=bin_counts))
    )
    scan_counts = labelled_df.groupBy("label").agg(
        *aliased_columns(n_of_type="count(*)")
    )
    return (
        quality_stats(values)
        .join(bins, _SERIES_KEYS)
        .join(broadcast_if_small(scan_counts), "label")
        .selectExpr(
            *("label AS scan_type", "metric", "n_scans AS n_values"),
            "n_of_type - n_scans AS n_missing",
            *("mean_value", "sd_value", "min_value", "max_value", "bin_counts"),
        )
    )


def is_high_motion(rules: ScanRules = ScanRules()) -> str:
    """Return a SQL predicate for excessive head motion. Null values never exceed a threshold."""
    max_fd = literal(rules.max_fd_mean)
    max_dvars = literal(rules.max_dvars_std)
    return f"((fd_mean > {max_fd} OR dvars_std > {max_dvars}) <=> true)"


def high_motion_scans(
    scans: DataFrame, catalog: TaskCatalog, rules: ScanRules = ScanRules()
) -> DataFrame:
    """Return functional scans with excessive head motion, one row per scan and label."""
    high_motion_df = label_scans(scans.where(is_high_motion(rules)), catalog.labels)
    return high_motion_df.select("path", "label", "worker_id", "fd_mean", "dvars_std")


def with_label_counts(labelled_df: DataFrame) -> DataFrame:
    """Add ``n_in_label`` using a join; a window would shuffle each label into one partition."""
    counts = labelled_df.groupBy("label").agg(*aliased_columns(n_in_label="count(*)"))
    joined_df = labelled_df.join(broadcast_if_small(counts), "label")
    return joined_df.select(*labelled_df.columns, "n_in_label")


def with_task(labelled_df: DataFrame, catalog: TaskCatalog) -> DataFrame:
    """Filter to scans that have a subject, and add the ``task`` for each label."""
    task = translate("label", {entry.label: entry.task for entry in catalog})
    return assign(labelled_df.where("worker_id IS NOT NULL"), task=task)


def task_summary(
    scans: DataFrame, catalog: TaskCatalog, rules: ScanRules = ScanRules()
) -> DataFrame:
    """Return scan counts, motion exclusions and metric means per label, including empty labels."""
    labels = scans.sparkSession.sql(
        f"SELECT explode({text_array(catalog.labels)}) AS label"
    )
    means = {f"{name}_mean": f"avg({name})" for name in sorted(FUNCTIONAL_METRICS)}
    return (
        label_scans(scans, catalog.labels)
        .unionByName(labels, allowMissingColumns=True)
        .groupBy(*aliased_columns(task="label"))
        .agg(
            *aliased_columns(
                n_scans="count(path)",
                n_motion_excluded=f"count_if({is_high_motion(rules)})",
                **means,
            )
        )
    )


def motion_summary(
    scans: DataFrame, catalog: TaskCatalog, rules: ScanRules = ScanRules()
) -> DataFrame:
    """Compute head motion statistics for each label that has scans."""
    return (
        label_scans(scans, catalog.labels)
        .groupBy("label")
        .agg(
            *aliased_columns(
                n_scans="count(*)",
                n_motion_excluded=f"count_if({is_high_motion(rules)})",
                mean_fd="avg(fd_mean)",
                max_fd="max(fd_mean)",
            )
        )
    )


def with_review_results(labelled_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``failed``: true if any review failed the scan, else false if any passed it, else null."""
    review_results = (
        reviews.where("good_on_final_check IN ('yes', 'no')")
        .groupBy(
            *aliased_columns(
                _folder="concat('sub-s', subject, '/ses-', session, '/')", label="task"
            )
        )
        .agg(*aliased_columns(failed="any(good_on_final_check = 'no')"))
    )
    keyed_df = assign(labelled_df, _folder=paths.session_folder("path"))
    return keyed_df.join(review_results, ["_folder", "label"], "left").drop("_folder")


def motion_review_agreement(
    scans: DataFrame,
    reviews: DataFrame,
    catalog: TaskCatalog,
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Count scans by label, automatic motion flag and visual review result."""
    verdict = translate("failed", {True: "no", False: "yes"}, "'none'")
    return (
        with_review_results(label_scans(scans, catalog.labels), reviews)
        .groupBy(
            "label",
            *aliased_columns(high_motion=is_high_motion(rules), verdict=verdict),
        )
        .agg(*aliased_columns(n_scans="count(*)"))
    )


def motion_omission_correlation(
    scans: DataFrame, cohort: Cohort, catalog: TaskCatalog
) -> DataFrame:
    """Compute the Pearson correlation between subjects' mean head motion and omission rate per task."""
    fd_scans = with_task(
        label_scans(scans.where("fd_mean IS NOT NULL"), catalog.labels), catalog
    )
    motion = fd_scans.groupBy(*SUBJECT_TASK_KEY).agg(
        *aliased_columns(motion="avg(fd_mean)")
    )
    omission_rates = (
        cohort.tally(omitted=OMITTED)
        .groupBy(*SUBJECT_TASK_KEY)
        .agg(*aliased_columns(missed=share_where("omitted")))
    )
    return (
        motion.join(omission_rates, SUBJECT_TASK_KEY)
        .groupBy("task")
        .agg(
            *aliased_columns(
                n_subjects="count(*)",
                mean_motion="avg(motion)",
                mean_missed="avg(missed)",
                correlation=pearson("motion", "missed"),
            )
        )
    )
