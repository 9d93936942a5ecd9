"""Streaming aggregations over log rows and events.

Duplicates can arrive at any time, so the streaming state must track every row. State is keyed by
fixed-size blocks of each run's rows, using a bitmask, or a set when the row values are needed.
This deduplicates rows before the shuffle and bounds each state entry regardless of run length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions import bits
from trialmill.functions.sql import assign, assign_once, aliased_columns, named_struct
from trialmill.functions.timing import utc_day
from trialmill.functions.trials import OMITTED, RESPONSE_EXPECTED
from trialmill.operators.runs import TRIGGER
from trialmill.scale.groups import Groups
from trialmill.scale.windows import RunningSum, Windows
from trialmill.settings import QcRules
from trialmill.sinks.keyed import KeyedTable
from trialmill.streaming.base import StreamJob

BLOCK_ROWS = 64


class _BlockAggregateStream(StreamJob):
    """Base stream that upserts block aggregates and recomputes totals for the affected ``keys``.

    ``per_block`` defines the streaming aggregates; ``per_key`` rolls up the stored blocks.
    """

    keys: Sequence[str]
    per_block: Mapping[str, str]
    per_key: Mapping[str, str]

    def __init__(
        self, spark: SparkSession, base_dir: str, block_rows: int = BLOCK_ROWS
    ):
        super().__init__(spark, base_dir)
        if block_rows > BLOCK_ROWS:
            raise ValueError(f"a block has at most {BLOCK_ROWS} rows")
        self._block_rows = block_rows
        self._block = list(dict.fromkeys([*self.keys, "run_id", "block"]))
        self.blocks = KeyedTable(
            spark, f"{base_dir}/blocks", self._block, found_by=self.keys
        )
        self.totals = KeyedTable(spark, f"{base_dir}/totals", self.keys)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        indexed_df = assign(
            stream_df,
            block=f"row_idx div {self._block_rows}",
            bit=f"shiftleft(1L, int(row_idx % {self._block_rows}))",
        )
        return indexed_df.groupBy(*self._block).agg(*aliased_columns(**self.per_block))

    def sum_up(self, blocks_df: DataFrame) -> DataFrame:
        return blocks_df.groupBy(*self.keys).agg(*aliased_columns(**self.per_key))

    def store(self, batch_df: DataFrame) -> None:
        changed_keys = self.blocks.replace(batch_df).select(*self.keys).distinct()
        self.totals.replace(
            self.sum_up(self.blocks.read(among=changed_keys)), touched=changed_keys
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class RunAssemblyStream(_BlockAggregateStream):
    """Tracks uploads of log rows. A run is ``complete`` once it has ended and has no gaps."""

    keys = ("run_id",)
    per_block = {
        "n": "bit_count(bit_or(bit))",
        "last_row": "max(struct(row_idx, trial_id <=> 'end' AS is_end))",
        "last_trigger": f"max(IF(trial_id = '{TRIGGER}', struct(row_idx, time_elapsed), NULL))",
        "earliest": "min(received_at)",
        "latest": "max(received_at)",
    }
    per_key = {
        "n_rows": "sum(n)",
        "n_missing": "max(last_row).row_idx + 1 - sum(n)",
        "trigger_time": "max(last_trigger).time_elapsed",
        "ended": "max(last_row).is_end",
        "complete": "max(last_row).is_end AND max(last_row).row_idx + 1 = sum(n)",
        "first_received": "min(earliest)",
        "last_received": "max(latest)",
    }


class OmissionMonitorStream(_BlockAggregateStream):
    """Aggregates omissions and response times by recording day and task, including late data."""

    keys = ("recording_day", "task")
    per_block = {
        "n": "size(collect_set(event))",
        "n_omitted": "size(filter(collect_set(event), each -> each.omitted))",
        "n_timed": "size(array_compact(collect_set(event).rt))",
        "rt_sum": "aggregate(collect_set(event).rt, 0D, (total, rt) -> total + coalesce(rt, 0))",
    }
    per_key = {
        "n_events": "sum(n)",
        "n_omissions": "sum(n_omitted)",
        "omission_share": "sum(n_omitted) / sum(n)",
        "mean_rt": "try_divide(sum(rt_sum), sum(n_timed))",
    }

    def updates(self, stream_df: DataFrame) -> DataFrame:
        events_df = assign(
            stream_df.where("worker_id IS NOT NULL"),
            recording_day=utc_day("recorded_at"),
            event=f"struct(row_idx, {OMITTED} AS omitted, response_time AS rt)",
        )
        return super().updates(events_df)


class OmissionStreakStream(_BlockAggregateStream):
    """Alerts on omission streaks. Late-arriving rows can extend, split or retract a streak.

    Omissions are grouped into streaks by the number of preceding responses in their run.
    """

    keys = ("run_id",)
    per_block = {
        "responses": f"bit_or(IF({OMITTED}, 0, bit))",
        "omissions": f"bit_or(IF({OMITTED}, bit, 0))",
    }
    per_key = {
        "first_row_idx": "min(first)",
        "last_row_idx": "max(last)",
        "n_omissions": "sum(n)",
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        block_rows: int = BLOCK_ROWS,
        streak_length: int = QcRules.streak_length,
    ):
        super().__init__(spark, base_dir, block_rows)
        self._streak_length = streak_length

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return super().updates(
            stream_df.where(f"worker_id IS NOT NULL AND {RESPONSE_EXPECTED}")
        )

    def store(self, batch_df: DataFrame) -> None:
        """Store each block's qualifying streaks, plus short boundary ones that may span blocks."""
        omission_expr = named_struct(
            responses_before=bits.rank("bit", among="responses"),
            row_idx=f"block * {self._block_rows} + bit",
        )
        blocks_df = assign_once(
            batch_df,
            n_responses="bit_count(responses)",
            missed=f"transform({bits.members('omissions')}, bit -> {omission_expr})",
        )
        streaks_expr = """transform(array_distinct(missed.responses_before),
                               n -> filter(missed, each -> each.responses_before = n))"""
        segment_expr = named_struct(
            responses_before="streak[0].responses_before",
            first="array_min(streak.row_idx)",
            last="array_max(streak.row_idx)",
            n="size(streak)",
        )
        keep_condition = f"own.n >= {self._streak_length} OR own.responses_before IN (0, n_responses)"
        segments_expr = f"filter(transform({streaks_expr}, streak -> {segment_expr}), own -> {keep_condition})"
        super().store(
            blocks_df.select(
                "run_id", "block", "n_responses", *aliased_columns(pieces=segments_expr)
            )
        )

    def sum_up(self, blocks_df: DataFrame) -> DataFrame:
        def add_cumulative_responses(df: DataFrame, windows: Windows) -> DataFrame:
            return windows.annotate(df, so_far=RunningSum("n_responses"))

        return (
            Groups(blocks_df, ["run_id"], ["block"])
            .with_windows(blocks_df, add_cumulative_responses)
            .selectExpr(
                "run_id", "so_far - n_responses AS earlier_responses", "inline(pieces)"
            )
            .groupBy(
                "run_id",
                *aliased_columns(streak="earlier_responses + responses_before"),
            )
            .agg(*aliased_columns(**self.per_key))
            .where(f"n_omissions >= {self._streak_length}")
            .drop("streak")
        )
