"""Skew handling for the few groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from trialmill.functions.sql import assign, identifier, literals
from trialmill.scale.lookups import broadcast_if_small, fetch_if_small
from trialmill.scale.staging import checkpoint, stage
from trialmill.scale.windows import (
    SlicedGroups,
    WholeGroups,
    Windows,
    drop_slice_columns,
)

MAX_GROUP_ROWS = "spark.trialmill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
TASK_BYTES = "spark.trialmill.taskBytes"
DEFAULT_TASK_BYTES = 256 << 20
# Estimated in-memory size of any field (even a null), and the extra size of a string label or ID.
_CELL_BYTES, _TEXT_BYTES = 8, 32
# Slices are hash-partitioned, so averaging only one per task would leave the load unbalanced.
_SLICES_PER_TASK = 4
# An unsliced group adds to its task's normal load, so it may use only part of the memory budget.
_LARGE_GROUP_FRACTION = 0.5
# Slicing takes several jobs, which never pays off for a group this small, however wide its rows.
_SMALL_ROW_COUNT = 10_000

GroupTransform = Callable[[DataFrame, Windows], DataFrame]


@dataclass(frozen=True)
class _LargeGroups:
    """The large groups. If ``keys`` is None, there are too many to collect and all groups count as large."""

    keys: DataFrame | None
    n_rows: int
    n_slices: int


class Groups:
    """Skew-aware operations on a table grouped by non-null ``keys`` and sorted by ``order``.

    Group sizes are computed once, on first use, from the key columns only. They include duplicates,
    so heavy duplication also makes a group large. Methods accept the table itself or any DataFrame
    derived from it. A ``cost`` above 1 lowers the size limit for work more expensive than a window.

    Spark sizes tasks by shuffle bytes. ``sparse`` rows, such as logs and events, consist mostly of
    nulls and repeated labels, and take many times their shuffle size in every sort. Their tasks are
    sized by row count and width instead, and a group is large once it would fill half a task.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        cost: int = 1,
        sparse: bool = False,
    ):
        self._table = df
        self._cost = cost
        self._sparse = sparse
        self.keys = list(keys)
        self.order = list(order)

    def _max_rows(self) -> int:
        """Return the maximum row count of a group processed by a single task."""
        spark = self._table.sparkSession
        limit = int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))
        if self._sparse:
            row_budget = (
                _LARGE_GROUP_FRACTION
                * _get_task_bytes(spark)
                / _estimate_type_bytes(self._table.schema)
            )
            limit = min(limit, max(row_budget, _SMALL_ROW_COUNT))
        return math.ceil(limit / self._cost)

    @cached_property
    def _large(self) -> _LargeGroups | None:
        spark = self._table.sparkSession
        limit = self._max_rows()
        sizes = self._table.groupBy(*self.keys).count().where(f"count > {limit}")
        collected_sizes = fetch_if_small(sizes)
        if collected_sizes is None:
            keys, n_rows = None, self._table.count()
        elif collected_sizes.num_rows == 0:
            return None
        else:
            keys = broadcast(
                spark.createDataFrame(collected_sizes, sizes.schema).drop("count")
            )
            n_rows = sum(collected_sizes["count"].to_pylist())
        return _LargeGroups(
            keys,
            n_rows,
            _SLICES_PER_TASK * max(math.ceil(n_rows / limit), n_tasks(spark)),
        )

    @cached_property
    def _n_rows(self) -> int:
        return self._table.count()

    def _n_partitions(self, *dfs: DataFrame, n_rows: int | None = None) -> int | None:
        """Return the partition count for sparse ``dfs``, rounded up to a multiple of the core count.

        Returns None if one task per core is enough. ``n_rows`` defaults to the full table's row count.
        """
        if not self._sparse:
            return None
        spark = dfs[0].sparkSession
        n_bytes = (n_rows or self._n_rows) * sum(
            _estimate_type_bytes(df.schema) for df in dfs
        )
        required_tasks = n_bytes / _get_task_bytes(spark)
        cores = spark.sparkContext.defaultParallelism
        return (
            cores * math.ceil(required_tasks / cores)
            if required_tasks > min(cores, n_tasks(spark))
            else None
        )

    def together(self, rows: DataFrame) -> DataFrame:
        """Repartition by the group keys. Use ``route`` to handle large groups separately."""
        n_partitions = self._n_partitions(rows)
        return (
            rows.repartition(n_partitions, *self.keys)
            if n_partitions
            else rows.repartition(*self.keys)
        )

    def row_by_row(self, *dfs: DataFrame) -> Sequence[DataFrame]:
        """Co-partition DataFrames by the key and order columns, so joining on them needs no shuffle."""
        if not (n_partitions := self._n_partitions(*dfs)):
            return dfs
        return [df.repartition(n_partitions, *self.keys, *self.order) for df in dfs]

    def route(
        self,
        rows: DataFrame,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_large: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply separate transforms to regular and large groups, and union the results."""
        if self._large is None:
            return transform_regular(rows)
        if self._large.keys is None:
            return transform_large(rows)
        regular_df = transform_regular(
            rows.join(self._large.keys, self.keys, "left_anti")
        )
        return regular_df.unionByName(
            transform_large(rows.join(self._large.keys, self.keys, "left_semi"))
        )

    def with_windows(self, rows: DataFrame, steps: GroupTransform) -> DataFrame:
        """Apply ``steps`` using the window strategy suited to each group's size.

        Regular groups are repartitioned by key first, so all windows and aggregations within a
        group share one shuffle. Slices are staged with all their columns, so drop any that
        ``steps`` does not need beforehand.
        """

        def transform_whole(df: DataFrame) -> DataFrame:
            return steps(self.together(df), WholeGroups(self.keys, self.order))

        def transform_sliced(df: DataFrame) -> DataFrame:
            n_partitions = self._n_partitions(df, n_rows=self._large.n_rows)
            windows = SlicedGroups(
                self.keys, self.order, self._large.n_slices, n_partitions
            )
            return drop_slice_columns(steps(df, windows))

        return self.route(rows, transform_whole, transform_sliced)

    def in_order(self, rows: DataFrame, steps: GroupTransform) -> DataFrame:
        """Like ``with_windows``, but deduplicate the rows before applying ``steps``."""
        return self.with_windows(
            rows, lambda df, windows: steps(windows.distinct(df), windows)
        )

    def join(self, rows: DataFrame, per_group: DataFrame, how: str) -> DataFrame:
        """Join a table with at most one row per group, using any left join type.

        The table is staged first, so Spark picks the join strategy from its actual size. Large
        groups use a broadcast join, or a salted join if their lookup is too large to broadcast.
        """
        per_group = stage(per_group)

        def join_regular(df: DataFrame) -> DataFrame:
            if not (n_partitions := self._n_partitions(df)):
                return df.join(per_group, self.keys, how)
            # Unless Spark broadcasts this table, it repartitions the left side to match.
            repartitioned = per_group.repartition(
                max(n_partitions, n_tasks(df.sparkSession)), *self.keys
            )
            return df.join(repartitioned, self.keys, how)

        def join_salted(df: DataFrame) -> DataFrame:
            hash_columns = ", ".join(map(identifier, self.order or df.columns))
            salted = assign(
                df, _salt=f"pmod(xxhash64({hash_columns}), {self._large.n_slices})"
            )
            salted_lookup = (
                salted.select(*self.keys, "_salt").distinct().join(per_group, self.keys)
            )
            return salted.join(salted_lookup, [*self.keys, "_salt"], how).drop("_salt")

        def join_large(df: DataFrame) -> DataFrame:
            if self._large.keys is None:
                return join_salted(df)
            per_large_group = per_group.join(self._large.keys, self.keys, "left_semi")
            lookup = broadcast_if_small(per_large_group)
            return (
                join_salted(df)
                if lookup is per_large_group
                else df.join(lookup, self.keys, how)
            )

        return self.route(rows, join_regular, join_large)


def _estimate_type_bytes(data_type: DataType) -> int:
    """Estimate the in-memory size of a value in a sparse row, assuming one element per array."""
    if isinstance(data_type, StructType):
        return sum(_estimate_type_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _CELL_BYTES + _estimate_type_bytes(data_type.elementType)
    return _CELL_BYTES + _TEXT_BYTES * isinstance(data_type, StringType)


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES, str(DEFAULT_TASK_BYTES)))


def n_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_by_run(rows: DataFrame) -> Groups:
    return Groups(rows, ["run_id"], ["row_idx"], sparse=True)


def transform_per_run(rows: DataFrame, steps: GroupTransform) -> DataFrame:
    """Apply ``steps`` to the deduplicated rows of each run, ordered by ``row_idx``."""
    return group_by_run(rows).in_order(rows, steps)


def per_parsed_file(rows: DataFrame, steps: GroupTransform) -> DataFrame:
    """Like ``transform_per_run``, for parsed files: rows are unique and each run fit in a single field."""
    return steps(rows, WholeGroups(["run_id"], ["row_idx"]))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data to a fixed count, so Spark does not coalesce it by size."""
    return rows.repartition(n_tasks(rows.sparkSession), *keys)


def add_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive global row numbers from 0, using a range sort and per-partition offsets."""
    indexed = rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    indexed = checkpoint(indexed)
    # The ID holds the partition ID in its upper bits and the index within the partition in the lower 33.
    partition_id = "int(shiftright(_id, 33))"
    local_index = f"(_id & {(1 << 33) - 1})"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    row_number = f"get(array({literals(offsets)}), {partition_id}) + {local_index}"
    return assign(indexed, **{name: row_number}).drop("_id")
