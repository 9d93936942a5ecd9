"""Apply Python functions to DataFrame rows in size-limited Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch after the row that exceeds the limit, so leave headroom for that row.
_ARROW_BATCH_BYTES = BATCH_BYTES * 3 // 4

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit.

    By default a batch can reach 64 MB. The executor stores it in off-heap buffers that grow by
    doubling, and the Python worker holds another copy before ``bounded`` can split it. Spark reads
    the limit only at execution time, so the setting is left in place.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, _ARROW_BATCH_BYTES)


def bounded(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to fit ``max_bytes`` and drop empty ones. A single row may exceed the limit."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from bounded([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def map_columns(
    rows: DataFrame,
    func: Callable[..., Iterable],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch. It takes one list per column and returns the output columns.

    Batches are never empty and exceed ``max_bytes`` only if they contain a single row.
    """
    limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, max_bytes):
            columns = func(*(column.to_pylist() for column in batch.columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            if arrays:
                yield pa.record_batch(arrays, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform_batches(batches)
        _release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, as Spark's idle workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_predicate(
    column: str,
    predicate: Callable[[list], Iterable[bool]],
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Build a boolean column by applying ``predicate`` to size-limited lists of column values."""

    def evaluate_batch(values: pa.Array) -> pa.Array:
        chunks = bounded([pa.record_batch([values], [column])], max_bytes)
        return pa.array(
            [bool(x) for chunk in chunks for x in predicate(chunk[0].to_pylist())],
            "bool",
        )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(evaluate_batch, batches)
        _release_memory()

    return arrow_udf(process_partition, "boolean")(column)


def map_rows(rows: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``func`` to each row. It takes the column values and returns one output row tuple."""
    return map_columns(rows, lambda *columns: zip(*map(func, *columns)), schema)
