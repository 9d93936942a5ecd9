"""Input split sizing for tables that are many times larger in memory than on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.folders import Location, escape_glob

SPLIT_BYTES = "spark.trialmill.splitBytes"
DEFAULT_SPLIT_BYTES = 8 << 20

_MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"


def read_sparse(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, limiting each task to about ``SPLIT_BYTES`` or one row group.

    Spark's default 128 MB split holds millions of log or event rows, or gigabytes once decompressed. A
    task buffers its whole input when it counts rows by key or shuffles to more than 200 partitions.
    """
    df = spark.read.schema(schema).parquet(escape_glob(path))
    limit = int(spark.conf.get(SPLIT_BYTES, str(DEFAULT_SPLIT_BYTES)))
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if (
        min(
            as_bytes(spark.conf.get(_MAX_PARTITION_BYTES)), Location(spark, path).size()
        )
        <= limit
    ):
        return df
    # Split size comes from the session that opens the files. Use a new one to leave the caller's unchanged.
    read_session = spark.newSession()
    settings = {**spark.conf.getAll, _MAX_PARTITION_BYTES: str(limit)}
    for key, value in settings.items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    # A union inherits the session of its left side, so the result stays in the caller's session.
    return df.limit(0).union(
        read_session.read.schema(schema).parquet(escape_glob(path))
    )
