"""Window calculations over groups of any size.

A window function sends each group to one task. That works for nearly all runs and subjects, but not
for a skewed key that holds a large share of the data. Operators therefore declare the measures they
need (an aggregate, a running sum, a lag or lead), and one of two strategies computes them:
``WholeGroups`` uses native windows, and ``SlicedGroups`` distributes each group over many tasks. Both
return the same rows. ``trialmill.scale.groups`` selects the strategy by group size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from trialmill.functions.sql import identifier, aliased_columns
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import stage

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
_SLICE_PREFIX = "_slice_by_"


@dataclass(frozen=True)
class GroupAggregate:
    """A single SQL aggregate call evaluated over all rows of the group."""

    sql: str

    def within(self, window: WindowSpec) -> Column:
        return expr(self.sql).over(window.rowsBetween(_FIRST, _LAST))


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a SQL expression, including the current row.

    Like the other order-dependent measures, it defines how to evaluate over a window (``within``),
    compute a partial aggregate per slice (``summary``), derive a carry-over value from the other
    slices (``carry``), and combine that value with the slice's local result (``resume``).
    """

    sql: str

    def within(self, window: WindowSpec) -> Column:
        return expr(f"sum({self.sql})").over(window.rowsBetween(_FIRST, 0))

    def summary(self, sort_key: str) -> Column:
        return expr(f"sum({self.sql})")

    def carry(self, summary: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(_FIRST, -1))

    def resume(self, window: WindowSpec, carried: Column) -> Column:
        local_sum = self.within(window)
        return coalesce(carried + local_sum, local_sum, carried)


@dataclass(frozen=True)
class PrecedingMax:
    """The maximum of a SQL expression over all preceding rows, excluding the current row."""

    sql: str

    def within(self, window: WindowSpec) -> Column:
        return expr(f"max({self.sql})").over(window.rowsBetween(_FIRST, -1))

    def summary(self, sort_key: str) -> Column:
        return expr(f"max({self.sql})")

    def carry(self, summary: str, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(summary_window.rowsBetween(_FIRST, -1))

    def resume(self, window: WindowSpec, carried: Column) -> Column:
        return greatest(carried, self.within(window))


@dataclass(frozen=True)
class Lag:
    """A SQL expression's value on the previous row, respecting nulls; null on the first row."""

    sql: str

    def within(self, window: WindowSpec) -> Column:
        return expr(f"lag({self.sql})").over(window)

    def summary(self, sort_key: str) -> Column:
        return expr(f"max_by({self.sql}, {sort_key})")

    def carry(self, summary: str, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def resume(self, window: WindowSpec, carried: Column) -> Column:
        return when(expr("lag(true)").over(window), self.within(window)).otherwise(
            carried
        )


@dataclass(frozen=True)
class Lead:
    """A SQL expression's value on the next row, respecting nulls; null on the last row."""

    sql: str

    def within(self, window: WindowSpec) -> Column:
        return expr(f"lead({self.sql})").over(window)

    def summary(self, sort_key: str) -> Column:
        return expr(f"min_by({self.sql}, {sort_key})")

    def carry(self, summary: str, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def resume(self, window: WindowSpec, carried: Column) -> Column:
        return when(expr("lead(true)").over(window), self.within(window)).otherwise(
            carried
        )


WindowMeasure = GroupAggregate | RunningSum | PrecedingMax | Lag | Lead


@dataclass(frozen=True)
class Windows(ABC):
    """Window operations partitioned by the non-null columns ``keys`` and sorted ascending by ``order``."""

    keys: Sequence[str]
    order: Sequence[str]

    def ordered_by(self, *order: str) -> Windows:
        return replace(self, order=order)

    def split_by(self, *keys: str) -> Windows:
        """Return a copy with additional partition keys. Results are undefined for rows with a null key."""
        return replace(self, keys=[*self.keys, *keys])

    @abstractmethod
    def gather(self, rows: DataFrame, *exprs: str) -> DataFrame:
        """Co-locate a group's rows that have equal values for the SQL expressions ``exprs``."""

    @abstractmethod
    def thin(self, rows: DataFrame) -> DataFrame:
        """Partially deduplicate, keeping at least one copy of each row and no more than fit in one task."""

    @abstractmethod
    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns. Rows that match on these must be identical."""

    @abstractmethod
    def annotate(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        """Add a column for each measure."""

    @abstractmethod
    def attach(self, rows: DataFrame, per_group: DataFrame) -> DataFrame:
        """Left-join a table with at most one row per group."""


@dataclass(frozen=True)
class WholeGroups(Windows):
    """Native Spark windows. Any number of calls share one shuffle."""

    def gather(self, rows: DataFrame, *exprs: str) -> DataFrame:
        return rows

    def thin(self, rows: DataFrame) -> DataFrame:
        return rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        lags = {f"_previous_{name}": Lag(name) for name in self.order}
        is_duplicate = " AND ".join(
            f"{name} <=> _previous_{name}" for name in self.order
        )
        return self.annotate(rows, **lags).where(f"NOT ({is_duplicate})").drop(*lags)

    def annotate(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    def attach(self, rows: DataFrame, per_group: DataFrame) -> DataFrame:
        return rows.join(per_group, list(self.keys), "left")


@dataclass(frozen=True)
class SlicedGroups(Windows):
    """Windows over range-partitioned slices of each group, combined using one summary row per slice.

    Rows are sliced once per sort order and keep their slice ID in a column, so all later calls with
    that order share one shuffle. ``drop_slice_columns`` removes these columns at the end. Rows are
    shuffled into ``n_partitions`` partitions; by default Spark chooses the count.
    """

    n_slices: int
    n_partitions: int | None = None

    def gather(self, rows: DataFrame, *exprs: str) -> DataFrame:
        key = [*self.keys, *map(expr, exprs)]
        return (
            rows.repartition(self.n_partitions, *key)
            if self.n_partitions
            else rows.repartition(*key)
        )

    def thin(self, rows: DataFrame) -> DataFrame:
        # Deduplicate per input partition, so a heavily duplicated row does not overload one task.
        with_partition_id = rows.withColumn("_split", spark_partition_id())
        return _deduplicate(self.gather(with_partition_id, *self.order, "_split")).drop(
            "_split"
        )

    def distinct(self, rows: DataFrame) -> DataFrame:
        return _deduplicate(self.gather(self.thin(rows), *self.order))

    def annotate(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        if not measures:
            return rows
        sliced = self._sliced(rows)
        slice_keys = [*self.keys, self._slice]
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)

        def build_column(name: str, measure: WindowMeasure) -> Column:
            carried = col(f"_carried.{name}")
            return (
                carried
                if isinstance(measure, GroupAggregate)
                else measure.resume(window, carried)
            )

        joined = sliced.join(
            broadcast_if_small(self._carried(sliced, measures)), slice_keys, "left"
        )
        return (
            self.gather(joined, self._slice)
            .withColumns(
                {
                    name: build_column(name, measure)
                    for name, measure in measures.items()
                }
            )
            .drop("_carried")
        )

    def attach(self, rows: DataFrame, per_group: DataFrame) -> DataFrame:
        sliced = self._sliced(rows)
        slice_keys = [*self.keys, self._slice]
        per_slice = (
            sliced.select(*slice_keys).distinct().join(per_group, list(self.keys))
        )
        return sliced.join(broadcast_if_small(per_slice), slice_keys, "left")

    @property
    def _slice(self) -> str:
        return _SLICE_PREFIX + "_".join(self.order)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if self._slice in rows.columns:
            return rows
        # Range bounds are sampled, so stage the result to give every consumer the same slices.
        range_partitioned = rows.repartitionByRange(
            self.n_slices, *self.keys, *self.order
        )
        return stage(range_partitioned.withColumn(self._slice, spark_partition_id()))

    def _carried(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Return one row per group and slice, with the carry-over values from the rest of the group."""
        aggregates = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, GroupAggregate)
        }
        ordered = {
            name: measure
            for name, measure in measures.items()
            if name not in aggregates
        }
        sort_key = f"struct({', '.join(self.order)})"
        slice_keys = [*self.keys, self._slice]
        # Group aggregates come from the row with a null slice ID, which sorts first in its group.
        summaries = sliced.groupingSets(
            [slice_keys, list(self.keys)] if aggregates else [slice_keys], *slice_keys
        ).agg(
            *(expr(measure.sql).alias(name) for name, measure in aggregates.items()),
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in ordered.items()
            ),
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(self._slice)
        carried = struct(
            *(first(name).over(summary_window).alias(name) for name in aggregates),
            *(
                measure.carry(name, summary_window).alias(name)
                for name, measure in ordered.items()
            ),
        )
        slice_summaries = {
            name: when(col(self._slice).isNotNull(), col(name)) for name in ordered
        }
        return summaries.withColumns(slice_summaries).select(
            *slice_keys, carried.alias("_carried")
        )


def _deduplicate(rows: DataFrame) -> DataFrame:
    # Grouping by all columns uses a hash aggregate, whereas keeping the first row per key would sort.
    counts = rows.groupBy(*map(identifier, rows.columns)).agg(
        *aliased_columns(_copies="count(*)")
    )
    return counts.drop("_copies")


def drop_slice_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*(name for name in rows.columns if name.startswith(_SLICE_PREFIX)))
