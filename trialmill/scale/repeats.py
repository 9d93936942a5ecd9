"""Deduplication and distinct counts for rows that may be delivered more than once.

Rows with the same ``run_id`` and ``row_idx`` are duplicates. The helpers group by run and a
fixed-size range of ``row_idx``. This removes duplicates before the shuffle, shuffles the long run ID
once per range instead of once per row, and bounds each group's size by its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, identifier, aliased_columns
from trialmill.scale.windows import RunningSum, Windows

ROWS_PER_SEGMENT = 64
SEGMENT_INDEX = f"row_idx div {ROWS_PER_SEGMENT}"
_ROW_BITMASK = f"shiftleft(1L, int(row_idx % {ROWS_PER_SEGMENT}))"
_ROWS_PER_BATCH = 1024
_RUN_LEVEL_COLUMNS = ("run_id", "worker_id", "task")


def deduplicate_rows(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct rows with ``run_id``, ``row_idx`` and the given columns (default: all)."""
    output_columns = [
        "run_id",
        "row_idx",
        *(rows.columns if columns is None else columns),
    ]
    output_columns = list(dict.fromkeys(output_columns))
    run_columns = [name for name in output_columns if name in _RUN_LEVEL_COLUMNS]
    row_fields = ", ".join(
        identifier(name) for name in output_columns if name not in run_columns
    )
    return (
        rows.select(
            *run_columns,
            *aliased_columns(
                span=f"row_idx div {_ROWS_PER_BATCH}", row=f"struct({row_fields})"
            ),
        )
        .groupBy(*run_columns, "span")
        .agg(*aliased_columns(bundle="collect_set(row)"))
        .selectExpr(*run_columns, "inline(bundle)")
        .selectExpr(*map(identifier, output_columns))
    )


def tally(rows: DataFrame, /, *columns: str, **marks: str) -> DataFrame:
    """Count distinct rows, grouped by ``columns`` and the SQL expressions in ``marks``.

    Each run is split into segments (``stretch``) of 64 row indices. An output row represents the
    ``n`` rows of one segment that share the same values, so sum ``n`` to get totals. The ``rows``
    column is a bitmap of those rows, and ``first_row_idx`` is their lowest index. Shuffling bitmaps
    is far cheaper than ``deduplicate_rows`` when ``marks`` have low cardinality.
    """
    bitmap = f"bit_or({_ROW_BITMASK})"
    keys = list(dict.fromkeys(["run_id", *columns]))
    return (
        rows.select(*keys, "row_idx", *aliased_columns(stretch=SEGMENT_INDEX, **marks))
        .groupBy(*keys, "stretch", *marks)
        .agg(
            *aliased_columns(
                rows=bitmap,
                n=f"bigint(bit_count({bitmap}))",
                first_row_idx="min(row_idx)",
            )
        )
    )


def build_row_bitmaps(
    rows: DataFrame, /, *columns: str, **conditions: str
) -> DataFrame:
    """Build a bitmap of all ``rows`` and one per condition, grouped by run, segment and ``columns``."""
    bitmaps = {
        name: f"bit_or(IF({sql}, {_ROW_BITMASK}, 0L))"
        for name, sql in conditions.items()
    }
    segments = rows.groupBy("run_id", *columns, *aliased_columns(stretch=SEGMENT_INDEX))
    return segments.agg(*aliased_columns(rows=f"bit_or({_ROW_BITMASK})", **bitmaps))


def add_preceding_counts(
    segments: DataFrame, windows: Windows, *bitmap_columns: str
) -> DataFrame:
    """Add ``<bitmap>_before`` for each bitmap column: its row count over all preceding segments."""
    running_sums = {
        f"{name}_before": RunningSum(f"bit_count({name})") for name in bitmap_columns
    }
    preceding_counts = {
        name: f"{name} - {running_sum.sql}"
        for name, running_sum in running_sums.items()
    }
    return assign(windows.annotate(segments, **running_sums), **preceding_counts)


def count_where(condition: str) -> str:
    """Return a SQL aggregate over ``tally`` output: the number of rows matching ``condition``."""
    return f"sum(IF({condition}, n, 0))"


def share_where(condition: str, among: str = "true") -> str:
    """Return a SQL aggregate over ``tally`` output: the fraction of ``among`` rows matching ``condition``."""
    return f"try_divide({count_where(f'({among}) AND ({condition})')}, {count_where(among)})"


def mean_of(value: str) -> str:
    """Return a SQL aggregate over ``tally`` output: the mean of the non-null values."""
    return f"try_divide(sum(n * {value}), {count_where(f'{value} IS NOT NULL')})"
