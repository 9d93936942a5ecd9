"""The events of all subjects, as quality control sees them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from trialmill.functions.bits import ALL_ROWS
from trialmill.functions.sql import assign, literals, aliased_columns
from trialmill.scale.groups import Groups, GroupTransform
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.repeats import SEGMENT_INDEX, deduplicate_rows, tally
from trialmill.scale.staging import stage
from trialmill.scale.windows import Windows
from trialmill.tasks import SUBJECT_TASK_KEY


@dataclass(frozen=True)
class Cohort:
    """Events that name a subject. They may hold repeats, which each way of reading them removes.

    A *pair* is a subject and a task, with its events in the order of ``run_id`` and ``row_idx``.
    A volunteer who is scanned again and again makes pairs of any size, so whatever needs that
    order goes through ``pairs``.
    """

    events: DataFrame
    pairs: Groups

    @classmethod
    def of(cls, events: DataFrame) -> Cohort:
        events = events.where("worker_id IS NOT NULL")
        return cls(
            events, Groups(events, SUBJECT_TASK_KEY, ["run_id", "row_idx"], sparse=True)
        )

    def with_events(self, events: DataFrame) -> Cohort:
        """A part of this cohort. What is known about large pairs still holds for it."""
        return replace(self, events=events)

    def where(self, condition: str) -> Cohort:
        return self.with_events(self.events.where(condition))

    def of_tasks(self, *tasks: str) -> Cohort:
        return self.where(f"task IN ({literals(tasks)})")

    def of_pairs(self, pairs: DataFrame) -> Cohort:
        return self.with_events(
            self.pairs.join(self.events, pairs.select(*SUBJECT_TASK_KEY), "left_semi")
        )

    def rows(self, *columns: str) -> DataFrame:
        """Distinct events with the given columns."""
        return deduplicate_rows(self.events, [*SUBJECT_TASK_KEY, *columns])

    def values(self, **marks: str) -> DataFrame:
        """Distinct events, of which only the SQL expressions ``marks`` are shuffled."""
        return deduplicate_rows(self._marked(marks))

    def tally(self, **marks: str) -> DataFrame:
        """Numbers of distinct events by pair and ``marks``; see ``trialmill.scale.repeats``."""
        return tally(self.events, *SUBJECT_TASK_KEY, **marks)

    def in_order(self, steps: GroupTransform, /, **marks: str) -> DataFrame:
        """Run window ``steps`` on the ``marks`` of every pair's distinct events."""
        return self.pairs.in_order(self._marked(marks), steps)

    def in_stretches(
        self,
        steps: GroupTransform,
        marks: Mapping[str, str],
        sets: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Run window ``steps`` on every pair's stretches, each of which stands for up to 64 events.

        A stretch has the bit set of the rows that are ``present``, a bit set for each condition of
        ``sets``, and its tally of ``marks`` as ``entries``.
        """
        conditions = {"present": "true", **(sets or {})}
        summary = {
            name: f"bit_or(IF({sql}, rows, 0))" for name, sql in conditions.items()
        }
        summary["entries"] = "collect_list(entry)"

        def gathered(marked: DataFrame, windows: Windows) -> DataFrame:
            # Counted before the pairs meet, the tally would be held by tasks that grow with the cohort.
            counted = tally(
                windows.gather(windows.thin(marked), "run_id", SEGMENT_INDEX),
                *SUBJECT_TASK_KEY,
                *marks,
            )
            entries = assign(counted, entry=f"struct({', '.join(marks)}, rows)")
            stretches = entries.groupBy(*SUBJECT_TASK_KEY, "run_id", "stretch").agg(
                *aliased_columns(**summary)
            )
            return steps(stretches, windows.ordered_by("run_id", "stretch"))

        return self.pairs.with_windows(self._marked(marks), gathered)

    def _marked(self, marks: Mapping[str, str]) -> DataFrame:
        return self.events.select(
            *SUBJECT_TASK_KEY, "run_id", "row_idx", *aliased_columns(**marks)
        )


def explode_segments(stretches: DataFrame, kept: str = ALL_ROWS) -> DataFrame:
    """Unfold stretches into a tally again, counting only the rows in the bit set ``kept``."""
    entries = stretches.selectExpr("*", "inline_outer(entries)").drop("entries")
    return assign(entries, n=f"bigint(bit_count(rows & {kept}))").where("n > 0")


def upsert_runs(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Let the delivered runs take the place of stored ones or join them. Columns unite by name.

    If they are too many to broadcast, the result is stored, so that only one reader shuffles it.
    """
    runs = delivered.select("run_id").distinct()
    lookup = broadcast_if_small(runs)
    merged = stored.join(lookup, "run_id", "left_anti")
    merged = merged.unionByName(delivered, allowMissingColumns=True)
    return stage(merged) if lookup is runs else merged
