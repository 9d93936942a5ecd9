"""Choosing, ordering and rewriting whole sets of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation

from trialmill.functions.sql import (
    assign,
    identifier,
    is_in,
    literal,
    aliased_columns,
    text_array,
)
from trialmill.scale.repeats import tally
from trialmill.sources.schemas import EXTRA_COLUMNS, LOG_IDENTITY_SCHEMA

_BITS_PER_MASK = 63


def payload_columns(logs: DataFrame) -> list[str]:
    """The columns that a log recorded, as opposed to those that say where a row is from."""
    return [
        name
        for name in logs.columns
        if name not in (*LOG_IDENTITY_SCHEMA, EXTRA_COLUMNS)
    ]


def any_not_null(columns: Iterable[str]) -> str:
    return " OR ".join(f"{identifier(name)} IS NOT NULL" for name in columns) or "false"


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, declared or not. Names that the table lacks are ignored."""
    if EXTRA_COLUMNS in rows.columns:
        others = f"(name, cell) -> NOT {is_in('lower(name)', map(str.lower, names))}"
        rows = assign(rows, **{EXTRA_COLUMNS: f"map_filter({EXTRA_COLUMNS}, {others})"})
    return rows.drop(*names)


def rewrite_text_columns(
    rows: DataFrame, rewrite: Callable[[str], str]
) -> dict[str, str]:
    """Assignments that apply a SQL rewrite to every text cell of the payload."""
    kinds = dict(rows.dtypes)
    texts = (
        name
        for name in payload_columns(rows)
        if kinds[name] == "string" and name != "task"
    )
    columns = {name: rewrite(identifier(name)) for name in texts}
    if EXTRA_COLUMNS in kinds:
        each = f"(name, cell) -> {rewrite('cell')}"
        columns[EXTRA_COLUMNS] = f"transform_values({EXTRA_COLUMNS}, {each})"
    return columns


def _non_null_bitmasks(columns: Sequence[str]) -> dict[str, str]:
    """Bit sets that tell which of a row's columns have a value."""
    return {
        f"_present_{start}": " | ".join(
            f"IF({identifier(name)} IS NULL, 0L, {1 << bit}L)"
            for bit, name in enumerate(columns[start : start + _BITS_PER_MASK])
        )
        for start in range(0, len(columns), _BITS_PER_MASK)
    }


def _non_null_column_names(columns: Sequence[str], sets: Iterable[str]) -> str:
    """The names of the columns whose bit is set."""
    word = f"array({', '.join(sets) or '0L'})[int(place div {_BITS_PER_MASK})]"
    return f"filter({text_array(columns)}, (name, place) -> getbit({word}, place % {_BITS_PER_MASK}) = 1)"


def null_column_profile(logs: DataFrame) -> DataFrame:
    """For each run, the payload columns that are null throughout and those that are not."""
    columns = sorted(payload_columns(logs))
    sets = _non_null_bitmasks(columns)
    per_run = (
        tally(logs, **sets)
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                n_rows="sum(n)", **{name: f"bit_or({name})" for name in sets}
            )
        )
    )
    return assign(
        per_run, kept_columns=_non_null_column_names(columns, sets)
    ).selectExpr(
        "run_id",
        "n_rows",
        f"array_except({text_array(columns)}, kept_columns) AS null_columns",
        "kept_columns",
    )


class NonNullColumnTracker:
    """Notes in which columns each of some ``tasks`` has a value, while ``rows`` are being written.

    That takes no pass of its own. The notes are bit sets, to which a repeated task adds nothing.
    """

    def __init__(self, rows: DataFrame, tasks: Sequence[str]):
        self._columns = rows.columns
        self._tasks = list(tasks)
        self._observation = Observation()
        sets = _non_null_bitmasks(self._columns)

        def seen(task: str) -> str:
            words = (f"bit_or(IF(task = {literal(task)}, {name}, 0L))" for name in sets)
            return f"array({', '.join(words)})"

        notes = aliased_columns(
            n_rows="count(*)", sets=f"array({', '.join(map(seen, tasks))})"
        )
        self.rows = assign(rows, **sets).observe(self._observation, *notes).drop(*sets)

    def of(self, task: str) -> list[str]:
        """The filled columns of a task that has rows. Waits for the first action on ``rows``."""
        words = self._observation.get["sets"][self._tasks.index(task)]
        return [
            name
            for n, name in enumerate(self._columns)
            if words[n // _BITS_PER_MASK] >> n % _BITS_PER_MASK & 1
        ]
