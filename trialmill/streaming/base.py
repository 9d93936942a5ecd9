"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing. All state
# stores on an executor share one memory limit, regardless of the number of partitions.
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state store preallocates 4 MB of disk, even when empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming job that updates tables in ``folder`` and resumes from its checkpoint there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def updates(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Updated rows are passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``5 minutes``.

        Without an interval, process all available input and stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: self.store(batch))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _use_default_settings(stream.sparkSession, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
