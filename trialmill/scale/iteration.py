"""Per-group iteration until convergence.

A recurrence is defined once and executed in one of two ways. A regular group is collected into an
array and iterated within a single row, so all iterations share one shuffle. A group too large for
that stays distributed, and each iteration runs as an aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, aliased_columns, named_struct
from trialmill.scale.groups import Groups, spread
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint

# SQL to merge a value into each aggregate's accumulator, which starts as null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + {1}",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}
# SQL has no unbounded loop, so emulate one with nested folds that each skip a converged state.
# This allows up to 16 ** 8 iterations at the cost of 128 checks.
_LOOP_TURNS, _LOOP_DEPTH = 16, 8


@dataclass(frozen=True)
class Recurrence:
    """An iterative calculation over a group's items, as SQL expressions.

    start: the initial ``state``, a struct with a boolean field ``done``.
    view: a projection of each ``item`` given the current ``state``.
    totals: maps each name to ``sum``, ``min`` or ``max`` and a double expression over ``view``.
    advance: the next state, computed from ``state`` and the ``totals`` struct.
    """

    start: str
    view: str
    totals: Mapping[str, tuple[str, str]]
    advance: str


def build_iteration_groups(df: DataFrame, keys: Sequence[str]) -> Groups:
    """Group the items' source table, with a lower size limit to allow for multiple passes."""
    return Groups(df, keys, cost=4)


def iterate_until_converged(
    items: DataFrame, groups: Groups, recurrence: Recurrence
) -> DataFrame:
    """Return each group's ``n_items`` and final ``state``, given the group keys and an ``item`` column."""
    return groups.route(
        items,
        lambda df: _iterate_in_arrays(df, groups.keys, recurrence),
        lambda df: _iterate_distributed(df, groups.keys, recurrence),
    )


def _iterate_in_arrays(
    items: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    initial_totals = named_struct(**dict.fromkeys(recurrence.totals, "double(NULL)"))
    merged_totals = named_struct(
        **{
            name: _MERGE_TEMPLATES[agg_func].format(f"seen.{name}", f"({sql})")
            for name, (agg_func, sql) in recurrence.totals.items()
        }
    )
    step = f"""aggregate(transform(items, item -> {recurrence.view}), {initial_totals},
                         (seen, view) -> {merged_totals}, totals -> {recurrence.advance})"""
    for _ in range(_LOOP_DEPTH):
        step = f"""aggregate(sequence(1, {_LOOP_TURNS}), state,
                             (state, turn) -> IF(state.done, state, {step}))"""
    final_state = f"transform(array({recurrence.start}), state -> {step})[0]"
    groups = spread(items, *keys).groupBy(*keys)
    collected = groups.agg(
        *aliased_columns(n_items="count(*)", items="collect_list(item)")
    )
    return assign(collected, state=final_state).drop("items")


def _iterate_distributed(
    items: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    keys = list(keys)
    items = checkpoint(items.select(*keys, "item"))
    totals = named_struct(
        **{
            name: f"{agg_func}({sql})"
            for name, (agg_func, sql) in recurrence.totals.items()
        }
    )
    sizes = items.groupBy(*keys).agg(*aliased_columns(n_items="count(*)"))
    states = checkpoint(assign(sizes, state=recurrence.start))
    while not (unconverged := states.where("NOT state.done")).isEmpty():
        group_totals = (
            assign(
                items.join(broadcast_if_small(unconverged), keys), view=recurrence.view
            )
            .groupBy(*keys)
            .agg(*aliased_columns(totals=totals))
        )
        next_states = assign(
            states.join(group_totals, keys, "left"),
            state=f"IF(state.done, state, {recurrence.advance})",
        )
        states = checkpoint(next_states.drop("totals"))
    return states
