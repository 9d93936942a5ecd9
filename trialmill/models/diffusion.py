"""Drift-diffusion models, which decompose responses into processing speed, caution and non-decision time.

Evidence is a unit-variance Wiener process that starts midway between two boundaries. A level's
``drift`` is its evidence accumulation rate, ``boundary`` is the boundary separation, and
``non_decision_time`` is added to every response. All are fitted by maximum likelihood.

Given the boundary and non-decision time, each level's optimal drift follows from three sums. Beyond
those, the likelihood only needs a fine-grained histogram of response times. Spark therefore aggregates
a subject-task pair of any size into one row of bounded size, which feeds a two-dimensional grid search.
A final pass over the trials computes the drifts and the exact likelihood.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import assign, is_in, literal, aliased_columns
from trialmill.operators.cohort import Cohort
from trialmill.operators.conditions import ATTENTION_CUES, LEVEL, LEVEL_ACCURACY
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage
from trialmill.tasks import SUBJECT_TASK_KEY

SPEEDED_TASKS = (tasks.ATTENTION, tasks.EXPECTANCY, tasks.STROOP, tasks.SWITCHING)
# In seconds. Faster responses are anticipatory: they began before the stimulus could be seen.
MIN_RESPONSE_TIME = 0.1
MAX_DRIFT = 10.0
BOUNDARIES = (0.1, 10.0)

# Relative (log-scale) histogram bin width for the lag behind the pair's minimum response time.
_BIN_WIDTH = 0.02
# Lower search bound, in seconds, for the decision time of the fastest trial.
_MIN_DECISION_TIME = 1e-6
# Crossover between the small-time and large-time series for the first-passage time density. Both
# converge equally fast here, reaching double precision in three terms (Navarro and Fuss, 2009).
_LARGE_TIME_THRESHOLD = 1 / (2 * math.pi)
_ZOOMS, _ZOOM_POINTS = 4, 9
_PARAMETERS = ("boundary", "non_decision_time")

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_diffusion_models(cohort: Cohort) -> DataFrame:
    """Fit a model per subject-task pair and return one row for each of its levels that has trials.

    Pair-level parameters are repeated on each row. A trial is included if it is scored for accuracy,
    has ``correct`` equal to 0 or 1, and is no faster than ``MIN_RESPONSE_TIME``.
    """
    valid_cohort = cohort.of_tasks(*SPEEDED_TASKS).where(
        f"""({LEVEL_ACCURACY.marks["scored"]}) AND {LEVEL} IS NOT NULL
            AND (task != '{tasks.ATTENTION}' OR {is_in("cue", ATTENTION_CUES)})
            AND correct IN (0, 1) AND response_time >= {literal(MIN_RESPONSE_TIME)}"""
    )
    trials = valid_cohort.values(
        level=LEVEL, rt="response_time", side="int(2 * correct - 1)"
    )
    trials = stage(trials.drop("run_id", "row_idx"))

    min_rt_df = trials.groupBy(*SUBJECT_TASK_KEY).agg(
        *aliased_columns(fastest="min(rt)")
    )
    lags = assign(cohort.pairs.join(trials, min_rt_df, "left"), lag="rt - fastest")
    by_bin = lags.groupBy(
        *SUBJECT_TASK_KEY,
        "fastest",
        *aliased_columns(bin=f"floor(log(lag) / {literal(_BIN_WIDTH)})"),
    )
    by_level = lags.groupBy(*SUBJECT_TASK_KEY, "fastest", "level")
    agg_exprs = aliased_columns(figures="array(double(count(*)), avg(lag), avg(side))")
    stats_df = by_bin.agg(*agg_exprs).unionByName(
        by_level.agg(*agg_exprs), allowMissingColumns=True
    )
    summaries = (
        spread(stats_df, *SUBJECT_TASK_KEY)
        .groupBy(*SUBJECT_TASK_KEY, "fastest")
        .agg(
            *aliased_columns(
                bins="sort_array(collect_list(IF(level IS NULL, figures, NULL)))",
                levels="sort_array(collect_list(IF(level IS NULL, NULL, figures)))",
            )
        )
    )
    schema = "worker_id string, task string, boundary double, non_decision_time double"
    return _evaluate_fit(
        cohort.pairs.join(trials, summaries.mapInArrow(_fit_pairs, schema), "left")
    )


def _evaluate_fit(trials: DataFrame) -> DataFrame:
    """Compute each level's optimal drift and each pair's log-likelihood from the fitted parameters."""
    trials = assign(trials, time="rt - non_decision_time")
    trials = assign(trials, u="time / (boundary * boundary)")
    is_small_time = f"u < {literal(_LARGE_TIME_THRESHOLD)}"
    trials = assign(trials, q=f"exp(-IF({is_small_time}, 1 / u, 4 * pi() * pi() * u))")
    small_time_term = "-log(8 * pi() * u * u * u) / 2 - 1 / (8 * u)"
    large_time_term = "log(pi()) - pi() * pi() * u / 2"
    log_density = f"IF({is_small_time}, {small_time_term}, {large_time_term}) + log1p(5 * q * q * q - 3 * q) - 2 * log(boundary)"
    agg_exprs = aliased_columns(
        n_trials="count(*)",
        distance="sum(side) * boundary / 2",
        time="sum(time)",
        driftless=f"sum({log_density})",
    )
    level_stats = trials.groupBy(*SUBJECT_TASK_KEY, "level", *_PARAMETERS).agg(
        *agg_exprs
    )
    level_stats = assign(
        level_stats,
        drift=f"greatest(least(distance / time, {MAX_DRIFT}), -{MAX_DRIFT})",
    )
    level_loglik = "driftless + drift * (distance - drift * time / 2)"
    pair_loglik = aliased_columns(
        log_likelihood=f"sum({level_loglik}) OVER (PARTITION BY {', '.join(SUBJECT_TASK_KEY)})"
    )
    return level_stats.select(
        *SUBJECT_TASK_KEY, "level", "n_trials", "drift", *_PARAMETERS, *pair_loglik
    )


def _fit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = zip(batch["fastest"], batch["bins"], batch["levels"])
        fitted_params = np.array(
            [fit_parameters(*(scalar.as_py() for scalar in row)) for row in summaries]
        )
        columns = dict(zip(_PARAMETERS, fitted_params.reshape(-1, 2).T))
        yield pa.record_batch(
            {name: batch[name] for name in SUBJECT_TASK_KEY} | columns
        )


def fit_parameters(min_rt: float, bins: list, levels: list) -> tuple[float, float]:
    """Estimate the boundary separation and non-decision time of one subject-task pair.

    Each entry of ``bins`` and ``levels`` holds a trial count, the mean lag behind ``min_rt``, and the
    mean outcome, coded as 1 for a correct response and -1 for an incorrect one.
    """
    (bin_counts, bin_lags, _), (n_trials, level_lags, mean_outcomes) = np.transpose(
        bins
    ), np.transpose(levels)

    def log_likelihood(
        min_decision_time: np.ndarray, boundary: np.ndarray
    ) -> np.ndarray:
        min_decision_time = min_decision_time[..., None]
        boundary = boundary[..., None]
        u = (min_decision_time + bin_lags) / boundary**2
        q = np.exp(-np.clip(1 / u, 4 * math.pi**2 * u, 50))
        small_time_term = -np.log(8 * math.pi * u * u * u) / 2 - 1 / (8 * u)
        log_density = (
            np.where(
                u < _LARGE_TIME_THRESHOLD,
                small_time_term,
                math.log(math.pi) - math.pi**2 * u / 2,
            )
            - 3 * q
        )
        distance = mean_outcomes * boundary / 2
        decision_time = min_decision_time + level_lags
        drift = np.clip(distance / decision_time, -MAX_DRIFT, MAX_DRIFT)
        zero_drift_loglik = (log_density - 2 * np.log(boundary)) @ bin_counts
        return (
            zero_drift_loglik
            + (drift * (distance - drift * decision_time / 2)) @ n_trials
        )

    def optimise_boundary(
        min_decision_time: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        grid = np.broadcast_to(
            np.geomspace(*BOUNDARIES, 13), (*min_decision_time.shape, 13)
        )
        return _maximise(
            lambda boundary: log_likelihood(min_decision_time[..., None], boundary),
            grid,
        )

    # The likelihood can have several local maxima over the minimum decision time, so refine each one.
    grid = np.geomspace(_MIN_DECISION_TIME, min_rt, 33)
    logliks = np.pad(optimise_boundary(grid)[1], 1, constant_values=-np.inf)
    peaks = np.flatnonzero(
        (logliks[1:-1] >= logliks[:-2]) & (logliks[1:-1] >= logliks[2:])
    )
    peak_brackets = grid.take(peaks[:, None] + [-1, 0, 1], mode="clip")
    candidates, logliks = _maximise(
        lambda min_decision_time: optimise_boundary(min_decision_time)[1], peak_brackets
    )
    min_decision_time = candidates[[logliks.argmax()]]
    boundary = np.clip(optimise_boundary(min_decision_time)[0], *BOUNDARIES)
    return (
        boundary.item(),
        np.clip(min_rt - min_decision_time, 0, np.nextafter(min_rt, 0)).item(),
    )


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray], grids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmax and maximum of ``objective`` for each row of ``grids``, by grid refinement."""

    def take_at_offset(indices: np.ndarray, offset: int) -> np.ndarray:
        return np.take_along_axis(
            grids, np.clip(indices + offset, 0, grids.shape[-1] - 1), axis=-1
        )

    values = objective(grids)
    for _ in range(_ZOOMS):
        low, high = (
            take_at_offset(values.argmax(axis=-1, keepdims=True), offset)
            for offset in (-1, 1)
        )
        grids = low * (high / low) ** np.linspace(0, 1, _ZOOM_POINTS)
        values = objective(grids)
    return take_at_offset(values.argmax(axis=-1, keepdims=True), 0)[..., 0], values.max(
        axis=-1
    )
