"""Load a study's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trialmill.folders import escape_glob
from trialmill.functions.sql import aliased_columns
from trialmill.scale.splits import read_sparse
from trialmill.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl
from trialmill.tasks import TaskCatalog

DEFAULT_BATCH_BYTES = 8 << 30
_SPARSE_TABLES = ("trial_logs", "task_events")


class Study:
    """A study directory with one Parquet file or directory, ``<name>.parquet``, per table.

    ``overrides`` supplies tables from other sources, such as a directory tree of delivered files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._path = str(folder).rstrip("/")
        self._folder = escape_glob(self._path)
        self._overrides = overrides or {}
        self._tables = dict(self._overrides)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its file listing is cached, so all steps of a job see the same rows."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def _read(self, name: str) -> DataFrame:
        schema = to_ddl(TABLE_SCHEMAS[name])
        if name in _SPARSE_TABLES:
            return read_sparse(self.spark, f"{self._path}/{name}.parquet", schema)
        return self.spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")

    def with_all_columns(self, name: str) -> DataFrame:
        """Read a table for copying, including columns outside its declared schema."""
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.option("mergeSchema", True).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        # A glob pattern lets the path match either a single file or a directory.
        glob_pattern = f"{self._folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(glob_pattern)

    @cached_property
    def catalog(self) -> TaskCatalog:
        return TaskCatalog.from_table(self["task_catalog"])


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty placeholder for a table that the study lacks, such as ``run_repairs``."""
    return create_empty_dataframe(spark, TABLE_SCHEMAS[name])


def create_empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    null_exprs = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in columns.items()
    }
    return spark.range(0).select(*aliased_columns(**null_exprs)).limit(0)
