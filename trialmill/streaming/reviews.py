"""Incremental updates to the exclusion list from a stream of scan reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialmill.operators.exclusions import cascade_exclusions, reasons_per_pair
from trialmill.scale.staging import cached
from trialmill.settings import QcRules
from trialmill.sinks.keyed import KeyedTable
from trialmill.sources.review_sheet import build_failed_scan_flags
from trialmill.streaming.base import StreamJob
from trialmill.tasks import SUBJECT_TASK_KEY


class ReviewLedgerStream(StreamJob):
    """Seeds the ledger with manual flags and merges failed scans, rewriting only affected subjects.

    Flags are append-only, so previously cascaded exclusions remain valid when merged again.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        manual_flags: DataFrame,
        tasks: Sequence[str],
        rules: QcRules = QcRules(),
    ):
        super().__init__(spark, base_dir)
        self._manual_flags = manual_flags
        self._tasks = tasks
        self._rules = rules
        self.ledger = KeyedTable(
            spark, f"{base_dir}/ledger", ["worker_id"], found_by=["worker_id"]
        )

    def _entries(self, flags_df: DataFrame) -> DataFrame:
        return reasons_per_pair(cascade_exclusions(flags_df, self._tasks, self._rules))

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.ledger.exists():
            self.ledger.reset(self._entries(self._manual_flags))
        return super().start(stream_df, trigger_interval)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return build_failed_scan_flags(stream_df)

    def store(self, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as new_flags_df:
            existing_df = self.ledger.read(
                among=new_flags_df.select("worker_id").distinct()
            )
            flags_df = existing_df.selectExpr(
                *SUBJECT_TASK_KEY, "explode(reasons) AS reason"
            ).unionByName(new_flags_df)
            self.ledger.replace(self._entries(flags_df))

    def result(self) -> DataFrame:
        return self.ledger.read()
