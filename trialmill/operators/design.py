"""fMRI regressors: events convolved with the canonical double-gamma haemodynamic response function (HRF).

Each run is split into *spans* of volumes. Spark co-locates the events whose responses overlap a span,
and NumPy sums those responses. The resulting values are much larger than the events, so they are never
shuffled: each span carries its moments, which are sufficient to compute the regressor statistics.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialmill.functions import paths
from trialmill.functions.sql import assign, literal, aliased_columns
from trialmill.scale.groups import group_by_run, spread
from trialmill.scale.repeats import deduplicate_rows
from trialmill.tasks import QUESTIONNAIRE

REPETITION_TIME = 0.68
HRF_DURATION_SECONDS = 32
# Maximum number of volumes per stored row of a regressor's values.
SPAN_VOLUMES = 1024
# A regressor with a lower standard deviation is treated as constant and excluded from correlations.
MIN_SD = 1e-6

_REGRESSOR_KEYS = ["run_id", "regressor"]
_SPAN_KEYS = ["run_id", "first_volume"]
_DESIGN_MATRIX_SCHEMA = """run_id string, regressor string, first_volume bigint, values array<double>, width int,
    span_mean double, moments array<struct<partner string, mean double, squares double, products double>>"""
_HRF_COEFFICIENTS = [((n < 6) - 1 / 6) / factorial(n) for n in range(16)]
# Evaluate events in small batches so that their responses fit in the CPU cache.
_BATCH_ROWS = 512

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cumulative_hrf(seconds: np.ndarray) -> np.ndarray:
    """Return the integral of the HRF: a gamma CDF of shape 6 minus one sixth of a gamma CDF of shape 16.

    For an integer shape k, the CDF is 1 - exp(-x) times the first k terms of the Taylor series
    of exp(x). Inputs are clipped to [0, ``HRF_DURATION_SECONDS``]; NaN maps to the upper bound.
    """
    seconds = np.fmin(np.maximum(seconds, 0), HRF_DURATION_SECONDS)
    series = np.zeros_like(seconds)
    for coefficient in reversed(_HRF_COEFFICIENTS):
        series *= seconds
        series += coefficient
    return _HRF_COEFFICIENTS[0] - np.exp(-seconds) * series


def modelled_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events with a subject, onset and positive duration, labelled by ``regressor``."""
    label = "coalesce(trial_type, switch_type, flanker_type, trial_id, 'other')"
    valid_events = events.where(
        "worker_id IS NOT NULL AND onset IS NOT NULL AND duration > 0"
    )
    labelled = assign(
        valid_events, regressor=f"IF(task = '{QUESTIONNAIRE}', 'question', {label})"
    )
    return deduplicate_rows(labelled, ["regressor", "onset", "duration"])


def list_regressors(events: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each regressor's ``n_events`` and its scan's ``n_volumes``, or the ``reason`` that is missing.

    The volume count is read from the ``size_t`` metric of ``scans``.
    """
    suffix = "_bold.json"
    run_id = (
        f"concat(left(path, length(path) - {len(suffix)}), '{paths.EVENTS_SUFFIX}')"
    )
    volume_counts = scans.where(f"endswith(path, '{suffix}')").select(
        "path",
        *aliased_columns(
            run_id=run_id,
            n_volumes="IF(size_t > 0 AND size_t % 1 = 0, try_cast(size_t AS bigint), NULL)",
        ),
    )
    event_counts = events.groupBy(*_REGRESSOR_KEYS).agg(
        *aliased_columns(n_events="count(*)")
    )
    reason = "CASE WHEN path IS NULL THEN 'no_scan' WHEN n_volumes IS NULL THEN 'no_volumes' END"
    return assign(
        event_counts.join(volume_counts, "run_id", "left"), reason=reason
    ).drop("path")


def design_matrices(
    events: DataFrame, regressors: DataFrame, repetition_time: float = REPETITION_TIME
) -> DataFrame:
    """Compute each regressor's ``values`` in spans of up to ``SPAN_VOLUMES`` volumes from ``first_volume``.

    An event is replicated only to the spans its response overlaps, and evaluated only at the affected
    volumes. The cost therefore scales with the number of events plus volumes, not with their product.

    Each row also holds the ``width`` and ``span_mean`` of its values, and ``moments`` for each ``partner``
    regressor in the run: its ``mean`` in the span, and the centred sums of ``squares`` and cross ``products``.
    """
    step = float(repetition_time)
    runs = group_by_run(events)
    run_lengths = regressors.select("run_id", "n_volumes").distinct()
    schema = StructType.fromDDL(_DESIGN_MATRIX_SCHEMA)

    def convolve_spans(event_spans: DataFrame) -> DataFrame:
        convolve = partial(_convolve, step=step, schema=to_arrow_schema(schema))
        return event_spans.sortWithinPartitions(*_SPAN_KEYS, "regressor").mapInArrow(
            convolve, schema
        )

    def convolve_by_run(df: DataFrame) -> DataFrame:
        return convolve_spans(
            _explode_event_spans(runs.together(df).join(run_lengths, "run_id"), step)
        )

    def convolve_by_span(df: DataFrame) -> DataFrame:
        with_volumes = runs.join(df, run_lengths, "left").where("n_volumes IS NOT NULL")
        return convolve_spans(
            spread(_explode_event_spans(with_volumes, step), *_SPAN_KEYS)
        )

    # Zero-duration placeholder events ensure every volume gets a value without affecting the sums.
    placeholders = regressors.select(
        *_REGRESSOR_KEYS, *aliased_columns(row_idx="0L", onset="0D", duration="0D")
    )
    return runs.route(
        events.select(*placeholders.columns).union(placeholders),
        convolve_by_run,
        convolve_by_span,
    )


def _explode_event_spans(events: DataFrame, repetition_time: float) -> DataFrame:
    """Return one row per event and overlapping span, covering ``n`` of its ``width`` volumes from ``start``."""
    step = literal(repetition_time)
    response_end = f"greatest((onset + duration + {HRF_DURATION_SECONDS}) / {step}, -1)"
    with_bounds = assign(
        events,
        low=f"floor(greatest(least(onset / {step}, n_volumes), 0))",
        high=f"IF(duration = 0, n_volumes - 1, ceil(least({response_end}, n_volumes - 1)))",
    )
    span_starts = f"sequence(low - low % {SPAN_VOLUMES}, high, {SPAN_VOLUMES})"
    first = "greatest(low, first_volume)"
    last = f"least(high, first_volume + {SPAN_VOLUMES - 1})"
    overlap_columns = aliased_columns(
        width=f"least(n_volumes - first_volume, {SPAN_VOLUMES})",
        start=f"{first} - first_volume",
        n=f"IF(duration = 0, 0, {last} - {first} + 1)",
    )
    event_spans = assign(
        with_bounds.where("low <= high"), first_volume=f"explode({span_starts})"
    )
    return event_spans.select(
        *_SPAN_KEYS, "regressor", "onset", "duration", *overlap_columns
    )


def _convolve(
    batches: Iterable[pa.RecordBatch], step: float, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream sorted ``_explode_event_spans`` rows into ``design_matrices`` rows, buffering only the sums."""
    sums = (
        partial_sum
        for batch in batches
        for start in range(0, batch.num_rows, _BATCH_ROWS)
        for partial_sum in _sum_responses(batch.slice(start, _BATCH_ROWS), step)
    )
    rows = (
        row
        for key, group in groupby(sums, lambda x: x[:2])
        for row in _build_span_rows(*key, group)
    )
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(
            [pa.array(col, dtype) for col, dtype in zip(zip(*chunk), schema.types)],
            schema=schema,
        )


def _sum_responses(events: pa.RecordBatch, step: float) -> Iterator[tuple]:
    """Sum a batch's event responses into ``(run_id, first_volume, regressor, values)`` tuples."""
    keys = events.select([*_SPAN_KEYS, "regressor"])
    codes = np.array(
        [
            column.dictionary_encode(null_encoding="encode").indices.to_numpy()
            for column in keys.columns
        ]
    )
    is_group_start = np.append(True, np.diff(codes).any(axis=0))
    first_volume, onset, duration, width, start, n = (
        events[name].to_numpy()
        for name in ("first_volume", "onset", "duration", "width", "start", "n")
    )
    group_ends = np.cumsum(width * is_group_start)
    offsets = np.arange(n.sum()) + np.repeat(start + n - np.cumsum(n), n)
    since_onset = (offsets + np.repeat(first_volume, n)) * step - np.repeat(onset, n)
    responses = cumulative_hrf(since_onset) - cumulative_hrf(
        since_onset - np.repeat(duration, n)
    )
    values = np.bincount(
        offsets + np.repeat(group_ends - width, n), responses, group_ends[-1]
    ).astype(float, copy=False)
    return zip(
        *keys.filter(is_group_start).to_pydict().values(),
        np.split(values, group_ends[is_group_start][:-1]),
    )


def _build_span_rows(
    run_id: str, first_volume: int, sums: Iterable[tuple]
) -> Iterator[tuple]:
    """Merge a span's partial sums from ``_sum_responses`` and yield one row per regressor, with moments."""
    totals: dict[str, np.ndarray] = {}
    for *_, regressor, values in sums:
        totals[regressor] = totals.get(regressor, 0) + values
    matrix = np.array(list(totals.values()))
    means = matrix.mean(axis=1)
    centred = matrix - means[:, None]
    partners = (
        list(totals),
        means.tolist(),
        np.einsum("ij,ij->i", centred, centred).tolist(),
    )
    for i, regressor in enumerate(totals):
        products = np.einsum("ij,j->i", centred, centred[i]).tolist()
        yield run_id, regressor, first_volume, matrix[i], matrix.shape[1], means[
            i
        ], list(zip(*partners, products))


def describe_regressors(matrices: DataFrame) -> DataFrame:
    """Compute each regressor's mean, standard deviation and maximum absolute correlation with others in its run."""

    def weighted_mean_sql(column: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(_REGRESSOR_KEYS)}, partner)"
        return f"sum(width * {column}) {window} / sum(width) {window}"

    spans = (
        matrices.drop("values")
        .repartition(*_REGRESSOR_KEYS)
        .selectExpr("* EXCEPT (moments)", "inline(moments)")
    )
    spans = assign(
        spans,
        mean_value=weighted_mean_sql("span_mean"),
        partner_mean=weighted_mean_sql("mean"),
    )
    pair_aggs = aliased_columns(
        mean_value="max(mean_value)",
        partner_sd="sqrt(sum(squares + width * pow(mean - partner_mean, 2)) / sum(width))",
        covariance="sum(products + width * (span_mean - mean_value) * (mean - partner_mean)) / sum(width)",
    )
    is_comparable = f"partner != regressor AND partner_sd > {literal(MIN_SD)}"
    regressor_aggs = aliased_columns(
        mean_value="max(mean_value)",
        sd_value="max(IF(partner = regressor, partner_sd, NULL))",
        shared_sd=f"max(IF({is_comparable}, abs(covariance) / partner_sd, NULL))",
    )
    stats = (
        spans.groupBy(*_REGRESSOR_KEYS, "partner")
        .agg(*pair_aggs)
        .groupBy(*_REGRESSOR_KEYS)
        .agg(*regressor_aggs)
    )
    has_correlation = f"shared_sd IS NOT NULL AND sd_value > {literal(MIN_SD)}"
    correlation = f"IF({has_correlation}, least(shared_sd / sd_value, 1), NULL)"
    return assign(stats, max_correlation=correlation).drop("shared_sd")
