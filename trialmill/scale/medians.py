"""Exact medians for groups of any size.

Spark's exact ``percentile`` holds a group's values in one task, and sorting would shuffle them all.
Instead, a quantile sketch first bounds each median. A second pass only counts the values on either
side of the bounds, and ranks the few that lie between them.

A sketch is stored in the ``outline`` column as evenly spaced quantiles, each representing the same
number of values. Sketches of several subsets can be merged to bound the median of their union, so
each value is sketched only once even when groups overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill.functions.sql import (
    assign,
    literal,
    literals,
    aliased_columns,
    named_struct,
)
from trialmill.functions.text import finite_or_null
from trialmill.scale.groups import Groups
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint
from trialmill.scale.windows import RunningSum, GroupAggregate, Windows

# The relative rank error of approx_percentile is at most 1 / ACCURACY.
ACCURACY = 2000
# Maximum quantiles per sketch. Fewer quantiles widen the bounds, but the medians stay exact.
OUTLINE_POINTS = 500


def median_of_sorted(values: str) -> str:
    """Return SQL for the median of a sorted array, which is null if the array is empty."""
    lower, upper = (
        f"get({values}, shiftright(size({values}) - {n}, 1))" for n in (1, 0)
    )
    return f"({lower} / 2 + {upper} / 2)"


def build_quantile_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a quantile sketch (``outline``) of the finite doubles in ``value``, grouped by ``keys``."""
    probabilities = literals(
        [(n + 0.5) / OUTLINE_POINTS for n in range(OUTLINE_POINTS)]
    )
    sketch = aliased_columns(
        n="count(*)",
        grid=f"approx_percentile(value, array({probabilities}), {ACCURACY})",
    )
    size = f"least(n, {OUTLINE_POINTS})"
    points = f"transform(sequence(1, {size}), place -> grid[int((place - 0.5D) * {OUTLINE_POINTS} / {size})])"
    return (
        rows.groupBy(*keys)
        .agg(*sketch)
        .select(*keys, *aliased_columns(outline=named_struct(n="n", points=points)))
    )


def median_bounds_sql(parts: str, measure: str = "value") -> str:
    """Return SQL for lower and upper bounds on the median of ``measure`` over the sketch array ``parts``.

    The measure must be ``value`` or its distance from a fixed point. In both cases the values up to a
    bound form a contiguous range, so sketch error arises only at the two ends of that range.
    """
    margin = 2 * (0.5 / OUTLINE_POINTS + 3 / ACCURACY)
    point = named_struct(value=measure, weight="part.n / size(part.points)")
    points = f"sort_array(flatten(transform({parts}, part -> transform(part.points, value -> {point}))))"
    total = f"aggregate({parts}, 0D, (sum, part) -> sum + part.n)"
    initial_state = named_struct(
        total=total, seen="0D", low="double('-Infinity')", high="double('Infinity')"
    )
    next_state = named_struct(
        total="so.total",
        seen="so.seen + point.weight",
        low=f"IF(so.seen < {literal(0.5 - margin)} * so.total, point.value, so.low)",
        high=f"least(so.high, IF(so.seen + point.weight >= {literal(0.5 + margin)} * so.total, point.value, NULL))",
    )
    return f"aggregate({points}, {initial_state}, (so, point) -> {next_state}, so -> array(so.low, so.high))"


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], bounds: DataFrame | None = None
) -> DataFrame:
    """Compute ``n`` and ``median`` of the finite doubles in ``value``, grouped by non-null ``keys``.

    The median of an even number of values is the mean of the middle two. ``rows`` is scanned twice,
    unless ``bounds`` lists the groups to compute, each with a ``bracket`` from ``median_bounds_sql``.
    """
    keys = list(keys)
    if bounds is None:
        bounds = assign(
            build_quantile_sketches(rows, keys),
            bracket=median_bounds_sql("array(outline)"),
        )
    bounds = broadcast_if_small(checkpoint(bounds.select(*keys, "bracket")))
    clamped = """CASE WHEN value < bracket[0] THEN double('-Infinity')
                      WHEN value > bracket[1] THEN double('Infinity') ELSE value END"""
    value_counts = checkpoint(
        rows.join(bounds, keys).groupBy(*keys, *aliased_columns(value=clamped)).count()
    )

    def value_at_rank(rank: str) -> str:
        value_sql = f"min(IF(n_so_far >= {rank}, value, NULL))"
        return f"coalesce({finite_or_null(value_sql)}, raise_error('a median left its bracket'))"

    def select_median(counts: DataFrame, windows: Windows) -> DataFrame:
        ranked = windows.annotate(
            counts, n_so_far=RunningSum("count"), n=GroupAggregate("sum(count)")
        )
        median = (
            f"{value_at_rank('(n + 1) DIV 2')} / 2 + {value_at_rank('n DIV 2 + 1')} / 2"
        )
        return ranked.groupBy(*keys, "n").agg(*aliased_columns(median=median))

    return Groups(value_counts, keys, ["value"]).with_windows(
        value_counts, select_median
    )
