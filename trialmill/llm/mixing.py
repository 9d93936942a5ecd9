"""Data mixing with a curriculum: source weights that change over the course of training.

Training runs from time 0 to time 1. A source's *schedule* lists its weight at evenly spaced times,
with linear interpolation between them. The integral of the schedule sets the source's target size.
The integral up to a given time is the cumulative demand for that source, and its inverse gives each
sampled document its training time, or *position*. Sorting by position interleaves the sources in
the scheduled proportions.

Sizes are word counts, and documents are never split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from trialmill.functions.sql import (
    assign,
    literal,
    literals,
    aliased_columns,
    case_when,
)
from trialmill.llm.text import let, prefix_scan, split_on_whitespace
from trialmill.scale.groups import add_row_numbers
from trialmill.scale.staging import stage

Schedule = Sequence[float]
Scheduler = Callable[[DataFrame], DataFrame]

# Non-null join key that sorts sources by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"
_SEGMENT_AREAS = """transform(sequence(1, size(schedule) - 1), n ->
    (schedule[n - 1] + schedule[n]) / 2 / (size(schedule) - 1))"""


def _knots(schedule: Schedule) -> str:
    if len(schedule) < 2 or min(schedule) < 0:
        raise ValueError(
            "a schedule needs at least two weights, and none may be negative"
        )
    return f"array({literals(map(float, schedule))})"


def schedule_by_name(
    schedules: Mapping[str, Schedule], default: Schedule = (0, 0)
) -> Scheduler:
    """Assign schedules by source name. By default, unlisted sources are not sampled."""
    expr = case_when(
        "source",
        {name: _knots(weights) for name, weights in schedules.items()},
        _knots(default),
    )
    return lambda sources: assign(sources, schedule=expr)


def schedule_round_robin(*schedules: Schedule) -> Scheduler:
    """Assign schedules round-robin to the sources, ordered by code point with null last."""
    expr = f"array({', '.join(map(_knots, schedules))})[int(turn % {len(schedules)})]"
    return lambda sources: assign(
        add_row_numbers(sources, ["source_key"], "turn"), schedule=expr
    )


@dataclass(frozen=True)
class Curriculum:
    """A training mix sampled from ``docs``, sized at ``budget`` times their total word count.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its
    size, and any excess is redistributed to the others. A source is read repeatedly, in an order
    determined by ``seed``, up to the document boundary nearest to its target.

    The null source is treated like any other. Null texts have zero words, and documents with zero
    words are never sampled. Duplicate rows count as separate documents. For empty input,
    ``sources``, ``plan`` and ``draws`` are all empty.
    """

    docs: DataFrame
    scheduler: Scheduler
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    @cached_property
    def _sizes(self) -> DataFrame:
        return stage(_select_with_sizes(self.docs))

    @cached_property
    def sources(self) -> DataFrame:
        """One row per ``source``, with ``source_size``, ``schedule``, ``weight`` and ``target``."""
        sizes = self._sizes.groupBy("source_key", "source").agg(
            *aliased_columns(source_size="sum(size)")
        )
        with_demand = assign(self.scheduler(sizes), demand=prefix_scan(_SEGMENT_AREAS))
        sources = stage(assign(with_demand, weight="element_at(demand, -1)"))
        cap = f"double({self.max_epochs} * source_size)"
        words_per_weight = _solve_words_per_weight(sources, self.budget, cap)
        return assign(
            sources, target=f"least({cap}, {literal(words_per_weight)} * weight)"
        )

    def plan(self) -> DataFrame:
        """Return each row's ``size``, sampled ``positions`` and total words sampled (``taken``)."""
        return self._positioned(self._sizes).selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "positions",
        )

    def draws(self) -> DataFrame:
        """Return one row per sample, range-sorted by ``position``, with the input row as ``document``."""
        with_positions = self._positioned(
            _select_with_sizes(self.docs, struct("*").alias("document"))
        )
        samples = with_positions.selectExpr(
            "posexplode(positions) AS (epoch, position)", "document"
        )
        return samples.orderBy("position", "document.doc_id")

    def _positioned(self, df: DataFrame) -> DataFrame:
        """Add ``positions`` to each row, based on its cumulative word offset within its source.

        The running total is computed within hash buckets and then across them. The bucket count is
        about the square root of the row count, so no window partition is much larger than that.
        """
        n_buckets = math.isqrt(self._sizes.count()) + 1
        sort_key = f"xxhash64({self.seed}, doc_id)"
        bucket = f"pmod({sort_key}, {n_buckets})"
        bucket_offsets = (
            self._sizes.groupBy("source_key", *aliased_columns(bucket=bucket))
            .agg(*aliased_columns(size="sum(size)"))
            .select(
                "source_key",
                "bucket",
                *aliased_columns(start=_words_before("source_key", "bucket")),
            )
            .join(self.sources.drop("source"), "source_key")
        )
        offset_in_bucket = _words_before(
            "source_key, bucket", f"{sort_key}, doc_id, size"
        )
        with_midpoints = assign(
            assign(df, bucket=bucket).join(bucket_offsets, ["source_key", "bucket"]),
            middle=f"start + {offset_in_bucket} + size / 2",
        )
        offsets = f"""filter(
            transform(sequence(0, {self.max_epochs - 1}), epoch -> epoch * source_size + middle),
            read -> size > 0 AND read < target)"""
        return assign(
            with_midpoints,
            positions=f"transform({offsets}, read -> {_time_at_share('read / target')})",
        )


def _select_with_sizes(docs: DataFrame, *extra_cols) -> DataFrame:
    derived_cols = aliased_columns(
        source_key=_SOURCE_KEY, size=f"bigint(size({split_on_whitespace('text')}))"
    )
    return docs.select("doc_id", "source", *derived_cols, *extra_cols)


def _words_before(partition_by: str, order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"(sum(size) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame}) - size)"


def _solve_words_per_weight(sources: DataFrame, budget: float, cap: str) -> float:
    """Solve for words per unit weight by water-filling, redistributing capped sources' excess."""
    rate = 0.0
    while True:
        is_capped = f"{cap} <= {literal(rate)} * weight"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate * (1 + 1e-12):
            return rate
        rate = next_rate


def _time_at_share(share: str) -> str:
    """Build SQL for the time at which cumulative demand reaches ``share`` of the source's target.

    Demand is quadratic between knots. This form of the quadratic formula also handles constant weights.
    """
    return let(
        """(n + 2 * area / (low + sqrt(greatest(low * low + 2 * (schedule[n + 1] - low) * area, 0))))
            / size(demand)""",
        wanted=f"{share} * weight",
        n="size(filter(demand, reached -> reached < wanted))",
        area="(wanted - coalesce(get(demand, n - 1), 0)) * size(demand)",
        low="schedule[n]",
    )
