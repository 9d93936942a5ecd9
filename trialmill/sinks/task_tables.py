"""Write one table per task, each with its own schema, in a single pass over the data.

Spark writes the rows once, partitioned by task, while tracking which columns each task populates.
Each partition folder then gets a Parquet ``_common_metadata`` summary file, from which Spark
infers the folder's schema. Columns that a task does not use take only a few bytes in its data files.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from trialmill.folders import Location
from trialmill.functions.sql import identifier
from trialmill.operators.columns import NonNullColumnTracker
from trialmill.sinks.outputs import OutputVersion

_TASK_PARTITION_PREFIX = "task="


def write_task_tables(
    version: OutputVersion,
    name: str,
    rows: DataFrame,
    tasks: Sequence[str],
    leading_columns: Sequence[str] = (),
) -> DataFrame:
    """Write ``<name>/task=<task>`` for each of the ``tasks`` that has rows, and return all stored rows.

    Each task's schema has the ``leading_columns``, then the columns with any non-null value, sorted
    by name. The folder ``name`` can be read as one table with the columns of all tasks.
    """
    column_order = list(
        dict.fromkeys([*leading_columns, *sorted(rows.drop("task").columns)])
    )
    tracker = NonNullColumnTracker(
        rows.select(*map(identifier, column_order), "task"), tasks
    )
    stored_rows = version.write_table(name, tracker.rows, "task")

    root = version.folder / name
    schema = stored_rows.schema
    for folder in root.names():
        if folder.startswith(_TASK_PARTITION_PREFIX):
            task_columns = {
                *leading_columns,
                *tracker.of(unquote(folder.removeprefix(_TASK_PARTITION_PREFIX))),
            }
            _write_common_metadata(
                root / folder,
                [schema[column] for column in column_order if column in task_columns],
            )
    _write_common_metadata(root, [schema[column] for column in column_order])
    return stored_rows


def _write_common_metadata(folder: Location, fields: list[StructField]) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_metadata(to_arrow_schema(StructType(fields)), buffer)
    (folder / "_common_metadata").write_bytes(buffer.getvalue().to_pybytes())
