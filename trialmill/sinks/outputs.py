"""Versioned output folders whose contents are replaced atomically.

Each job run writes a new ``version-<n>`` folder and marks it complete as its last step.
Readers use the latest complete version. A rerun therefore replaces all outputs at once, and an
interrupted run is invisible to readers. Older versions are retained until the owner of the
folder deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialmill.folders import Location, NewFolder, escape_glob
from trialmill.scale.staging import run_concurrently

_VERSION_PATTERN = re.compile(r"version-(\d+)")
_STARTED, _COMPLETE = "_STARTED", "_COMPLETE"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def version_number(name: str) -> int:
    """Parse the version number from a version folder name."""
    return int(_VERSION_PATTERN.fullmatch(name)[1])


class OutputVersion:
    """The named outputs of one job run."""

    def __init__(self, root: Location, number: int):
        self.number = number
        self.name = f"version-{number:06d}"
        self.folder = root / self.name
        self.spark = root.spark

    def path(self, name: str) -> str:
        return (self.folder / name).uri

    def mark(self, marker: str) -> None:
        (self.folder / marker).touch()

    def has(self, name: str) -> bool:
        return (self.folder / name).exists()

    def write_table(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write rows as Parquet and return the stored table."""
        rows.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(escape_glob(self.path(name)))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``write_table`` for several tables concurrently."""
        writes = (
            partial(self.write_table, name, rows) for name, rows in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_report(
        self, name: str, rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Write rows as CSV with a header and return the stored report.

        A large report spans several part files. Reading them in file name order preserves ``order``.
        """
        sorted_rows = rows.orderBy(*order) if order else rows
        sorted_rows.write.options(**_CSV_OPTIONS).csv(self.path(name))
        reader = self.spark.read.schema(rows.schema).options(
            multiLine=True, **_CSV_OPTIONS
        )
        return reader.csv(escape_glob(self.path(name)))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path(name)))

    def report(self, name: str) -> DataFrame:
        """Read a stored report with all columns as strings."""
        reader = self.spark.read.options(multiLine=True, **_CSV_OPTIONS)
        return reader.csv(escape_glob(self.path(name)))


class Output:
    """A job's versioned output folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = Location(spark, str(folder))
        self._own: dict[int, NewFolder] = {}

    def _numbers(self) -> list[int]:
        return sorted(
            map(version_number, filter(_VERSION_PATTERN.fullmatch, self._root.names()))
        )

    def history(self) -> Iterator[OutputVersion]:
        """Iterate over the complete versions, newest first."""
        versions = (
            OutputVersion(self._root, number) for number in reversed(self._numbers())
        )
        return (version for version in versions if version.has(_COMPLETE))

    def exists(self) -> bool:
        return next(self.history(), None) is not None

    def current(self) -> OutputVersion:
        version = next(self.history(), None)
        if version is None:
            raise FileNotFoundError(f"no complete version in {self._root.uri}")
        return version

    @contextmanager
    def publish(self) -> Iterator[OutputVersion]:
        """Open a new version and commit it if the block exits without an error."""
        version = OutputVersion(self._root, max(self._numbers(), default=0) + 1)
        folder = NewFolder(version.folder)
        version.mark(_STARTED)
        self._own[version.number] = folder
        yield version
        version.mark(_COMPLETE)

    def superseded(self) -> list[OutputVersion]:
        """Return all versions older than the current one, including incomplete ones."""
        current_number = self.current().number
        return [
            OutputVersion(self._root, number)
            for number in self._numbers()
            if number < current_number
        ]

    def withdraw_own_superseded(self) -> None:
        """Delete only the superseded versions that this instance created."""
        for version in self.superseded():
            if version.number in self._own:
                self._own.pop(version.number).remove()
