"""Streaming jobs for delivered files, where a path's latest version supersedes all earlier ones.

The output tables order versions by ``received_at``, so batches are append-only and need no
lookups. A late-arriving older version does not affect the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.cleaning import EtlRules
from trialmill.operators.events import (
    quarantined_runs,
    raw_to_events,
    runs_without_events,
)
from trialmill.operators.scan_quality import motion_summary
from trialmill.plans.event_etl import make_per_run_executor
from trialmill.scale.staging import cached
from trialmill.settings import ScanRules
from trialmill.sinks.keyed import KeyedTable
from trialmill.sources.deliveries import get_latest_files, get_unreadable_files
from trialmill.sources.raw_logs import RAW_CSV, extract_log_rows, parse_latest_logs
from trialmill.sources.scan_reports import read_scans
from trialmill.streaming.base import StreamJob
from trialmill.tasks import TaskCatalog


class EventEtlStream(StreamJob):
    """Builds events from raw log files. An invalid newer version removes the run's events."""

    def __init__(self, spark: SparkSession, folder: str, rules: EtlRules):
        super().__init__(spark, folder)
        self._rules = rules
        self.events = KeyedTable(spark, f"{folder}/events", ["run_id"], "received_at")
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["run_id"], "received_at"
        )

    def store(self, batch: DataFrame) -> None:
        latest_files = get_latest_files(batch, RAW_CSV)
        with cached(parse_latest_logs(latest_files)) as parsed:
            files = parsed.where("coalesce(row_idx, 0) = 0")
            versions = files.selectExpr("path AS run_id", "received_at")
            logs = extract_log_rows(parsed)
            per_run_executor = make_per_run_executor(latest_files, logs)
            events = per_run_executor(logs, partial(raw_to_events, rules=self._rules))
            stored_events = self.events.replace(events, touched=versions)

            empty_runs = runs_without_events(
                self._rules.verdicts_of(logs, per_run_executor), stored_events
            )
            rejected_runs = (
                quarantined_runs(empty_runs)
                .select("run_id", "reason")
                .join(versions, "run_id")
            )
            invalid_runs = (
                get_unreadable_files(files)
                .withColumnRenamed("path", "run_id")
                .unionByName(rejected_runs)
            )
            self.quarantine.replace(invalid_runs, touched=versions)

    def result(self) -> DataFrame:
        return self.events.read()


class ScanQualityStream(StreamJob):
    """Maintains each scan's latest metrics and derives per-task motion statistics from them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: TaskCatalog,
        rules: ScanRules = ScanRules(),
    ):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._rules = rules
        self.scans = KeyedTable(spark, f"{folder}/scans", ["path"], "received_at")
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["path"], "received_at"
        )

    def store(self, batch: DataFrame) -> None:
        scans = self.scans.replace(read_scans(batch))
        self.quarantine.replace(get_unreadable_files(scans), touched=scans)

    def result(self) -> DataFrame:
        return motion_summary(self.scans.read(), self._catalog, self._rules)
