"""Event stores that are updated incrementally as new data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions import paths
from trialmill.functions.sql import assign, aliased_columns
from trialmill.functions.trials import OMITTED
from trialmill.operators.cleaning import BOOKKEEPING_COLUMNS, EtlRules
from trialmill.operators.events import build_events
from trialmill.scale.groups import Groups, group_by_run
from trialmill.scale.repeats import deduplicate_rows
from trialmill.scale.staging import run_concurrently, stage
from trialmill.sinks.archive import Archive
from trialmill.sinks.keyed import KeyedTable
from trialmill.sources.deliveries import get_unreadable_files
from trialmill.sources.event_files import extract_event_rows, parse_event_files
from trialmill.tasks import TaskCatalog


class EventStore:
    """Events keyed by log file name, for logs that arrive in parts or are re-recorded.

    Input rows are archived because a late-arriving row can change every event in its run.
    When several runs with events share a file name, the one with the greatest ID is kept. Folders
    are named by date, so that run is the latest recording.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.logs = Archive(spark, f"{folder}/logs", ["file_name"], sparse=True)
        self.events = KeyedTable(spark, f"{folder}/events", ["file_name"])

    def load(self, batch: DataFrame, rules: EtlRules) -> None:
        """Ingest log rows and rebuild events for the affected file names. This operation is idempotent."""
        unused_columns = set(BOOKKEEPING_COLUMNS) - {"exp_id"}
        file_name = paths.file_name("run_id")
        added = self.logs.add(assign(batch.drop(*unused_columns), file_name=file_name))
        affected_files = stage(added.select("file_name").distinct())
        candidate_logs = self.logs.read(among=affected_files)
        file_groups = Groups(
            candidate_logs, ["file_name"], ["run_id", "row_idx"], sparse=True
        )
        logs = file_groups.join(candidate_logs, affected_files, "left_semi").drop(
            "file_name"
        )
        events_df = stage(assign(build_events(logs, rules), file_name=file_name))
        latest_runs = events_df.groupBy("file_name").agg(
            *aliased_columns(run_id="max(run_id)")
        )
        self.events.replace(
            group_by_run(events_df).join(
                events_df, latest_runs.select("run_id"), "left_semi"
            ),
            affected_files,
        )

    def summary(self) -> DataFrame:
        """Return one row per file name with its source run, event count and onset range."""
        aggregations = aliased_columns(
            n_events="count(*)", first_onset="min(onset)", last_onset="max(onset)"
        )
        output_name = aliased_columns(
            output_name=paths.output_name("file_name", paths.EVENTS_SUFFIX)
        )
        file_stats = (
            self.events.read().groupBy("file_name", "run_id", "task").agg(*aggregations)
        )
        return file_stats.select("file_name", *output_name, *file_stats.columns[1:])


class CohortStore:
    """The cohort table used by quality control, upserted by run from event files.

    Each row's ``source`` is ``stored`` for the initial load, or ``added`` or ``replaced`` for a merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.events = KeyedTable(
            spark, f"{folder}/events", ["run_id"], found_by=["run_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/unreadable_files", ["path"], "received_at"
        )

    def start(self, events: DataFrame) -> None:
        """Overwrite the table with the deduplicated events that have a non-null ``worker_id``."""
        deduplicated = deduplicate_rows(events.where("worker_id IS NOT NULL"))
        self.events.reset(assign(deduplicated, source="'stored'"))

    def merge(self, event_files: DataFrame, catalog: TaskCatalog) -> None:
        """Upsert each file that has events, replacing the run whose ID matches its path.

        This operation is idempotent. Only stored files that contain an incoming run are opened.
        """
        parsed = stage(parse_event_files(event_files, catalog))
        stored_events = self.events.read(
            among=parsed.selectExpr("path AS run_id").distinct()
        )
        existing_runs = assign(
            stored_events.select("run_id").distinct(), source="'replaced'"
        )
        updates = (
            extract_event_rows(parsed)
            .join(existing_runs, "run_id", "left")
            .fillna({"source": "added"})
        )
        updates = stored_events.limit(0).unionByName(updates, allowMissingColumns=True)
        processed_files = parsed.where("coalesce(row_idx, 0) = 0")
        run_concurrently(
            self._spark,
            lambda: self.events.replace(updates),
            lambda: self.quarantine.replace(
                get_unreadable_files(parsed).distinct(), touched=processed_files
            ),
        )

    def summary(self) -> DataFrame:
        """Return the event count, omission count and mean response time per stored run and task."""
        aggregations = aliased_columns(
            n_events="count(*)",
            n_omissions=f"count_if({OMITTED})",
            mean_rt="avg(response_time)",
        )
        return self.events.read().groupBy("run_id", "task", "source").agg(*aggregations)
