"""Merge-on-read Parquet tables in which an upsert replaces all rows of a key.

An upsert appends the new rows of the affected keys, so its cost depends on the size of the change
rather than the size of the table. Reads return the latest rows for each key. Upserts are idempotent,
so an interrupted merge or a replayed micro-batch can safely run again.

Changes are stored in an ``Archive``, whose compaction drops superseded rows. Small changes are
compacted with each other, and a large table is rewritten only once they outgrow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions.sql import assign, aliased_columns
from trialmill.sinks.archive import Archive, ArchivePart


class KeyedTable:
    """A table in ``folder`` that is upserted on the non-null ``keys`` columns.

    The last write wins, unless ``newest_by`` names an ordering column: then the change with the
    highest value wins, regardless of arrival order. ``found_by`` names the key columns that ``read``
    uses for lookups. The table's files are sorted and indexed by them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: str | None = None,
        found_by: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._newest_by = [newest_by] if newest_by else []
        self._changes = Archive(
            spark, folder, found_by, thin=self._still_needed, stamp="_change"
        )

    def exists(self) -> bool:
        return self._changes.exists()

    def reset(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._changes.add(assign(rows, _is_row="true"), anew=True)

    def replace(self, rows: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same keys, and return the stored rows.

        Keys that occur only in ``touched`` are deleted.
        """
        entries = assign(rows, _is_row="true")
        if touched is not None:
            tombstones = assign(
                touched.select(*self._keys, *self._newest_by), _is_row="false"
            )
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        return _rows(self._changes.add(entries))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the returned rows.

        ``among`` holds a subset of the key columns, including all ``found_by`` columns. It filters
        rows before any ranking or shuffle.
        """
        entries, parts = self._changes.read_with_parts(among)
        if among is not None:
            entries = entries.join(among, among.columns, "left_semi").select(
                *entries.columns
            )
        if len(parts) <= 1:
            return _rows(entries)
        # With last-write-wins, the oldest (and usually largest) part can be left out of the aggregation.
        candidates = (
            entries
            if self._newest_by
            else entries.where(f"_change > {parts[0].version}")
        )
        return _rows(self._winners(entries, candidates))

    def compact(self) -> None:
        """Compact all changes into one part, after which no earlier version is read again."""
        self._changes.compact()

    def parts(self) -> list[ArchivePart]:
        """Return the active parts, oldest first. Superseded parts are never read again."""
        return self._changes.parts()

    def _still_needed(self, entries: DataFrame, has_older: bool) -> DataFrame:
        """Drop superseded entries. Keep tombstones while an older or late-arriving row could restore the key."""
        latest_entries = self._winners(entries, entries)
        return (
            latest_entries
            if has_older or self._newest_by
            else latest_entries.where("_is_row")
        )

    def _winners(self, entries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the ``entries`` that are not superseded by a change in ``candidates``."""
        ordering = ", ".join([*self._newest_by, "_change"])
        latest = candidates.groupBy(*self._keys).agg(
            *aliased_columns(_winner=f"max(struct({ordering}))._change")
        )
        return (
            entries.join(latest, self._keys, "left")
            .where("_winner IS NULL OR _change = _winner")
            .select(*entries.columns)
        )


def _rows(entries: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the change-tracking columns."""
    return entries.where("_is_row").drop("_is_row", "_change")
