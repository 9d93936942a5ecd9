"""Size-checked broadcasts for lookup tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DataType, NumericType, StructType

from trialmill.functions.sql import identifier, aliased_columns

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


def _estimated_bytes_sql(sql: str, kind: DataType) -> str:
    """Return SQL that estimates the size of a value in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _estimated_bytes_sql(f"{sql}.{identifier(f.name)}", f.dataType)
            for f in kind
        )
    return (
        "8L"
        if isinstance(kind, NumericType)
        else f"8L + coalesce(octet_length(string({sql})), 0)"
    )


def fetch_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds the broadcast limits.

    The size check runs on an executor, which sends nulls instead of rows if either limit is exceeded.
    """
    row_struct = f"struct({', '.join(map(identifier, df.columns))})"
    # Spark optimizes away an unreachable limit, so the limit alone does not guarantee one partition.
    limited = df.limit(MAX_BROADCAST_ROWS + 1).coalesce(1)
    rows = limited.select(*aliased_columns(row=row_struct, task="spark_partition_id()"))
    within_limits = f"""count(*) OVER (PARTITION BY task) <= {MAX_BROADCAST_ROWS}
        AND sum({_estimated_bytes_sql("row", df.schema)}) OVER (PARTITION BY task) <= {MAX_BROADCAST_BYTES}"""
    (collected,) = (
        rows.selectExpr(f"IF({within_limits}, array(row), NULL) AS row")
        .toArrow()
        .columns
    )
    if collected.null_count or len(collected) > MAX_BROADCAST_ROWS:
        return None
    return pa.table(pc.list_flatten(collected).flatten(), df.columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the lookup side of a join, such as a rule table or per-metric statistics, if it is small.

    A DataFrame within the limits is computed once and broadcast. A larger one is returned unchanged
    for Spark to shuffle.
    """
    rows = fetch_if_small(df)
    if rows is None:
        return df
    if rows.num_rows == 0:
        return df.limit(0)
    return broadcast(df.sparkSession.createDataFrame(rows, df.schema))
