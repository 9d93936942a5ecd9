"""Represent text files of any size as *chunks*: rows with a bounded number of complete lines.

Spark's text reader splits a large file across many tasks. Each chunk has the ``path`` of its file,
its ``text``, and a ``chunk`` sort key that orders the chunks within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, aliased_columns
from trialmill.scale.groups import Groups, spread
from trialmill.scale.windows import RunningSum, Windows

CHUNK_LINES = 4096
CHUNK_KEY = ["path", "chunk"]

# Byte ranges are matched to overlapping chunks with an equi-join on pages of this size.
_PAGE_BYTES = 1 << 16


def in_order(text: str, place: str) -> str:
    """Return a SQL aggregate that concatenates ``text`` values ordered by ``place``."""
    return f"array_join(sort_array(collect_list(struct({place} AS place, {text} AS text))).text, '')"


def group_lines_into_chunks(lines: DataFrame, /, **file_exprs: str) -> DataFrame:
    """Group the rows of a text scan into chunks. The scan's line separator must be a line feed.

    ``file_exprs`` holds SQL expressions for ``path`` and any other file-level columns to include in
    each chunk. A trailing line feed is added to files that lack one.
    """
    # Each task reads its file split in order and assigns consecutive row IDs.
    position_cols = aliased_columns(
        start="_metadata.file_block_start", line="monotonically_increasing_id()"
    )
    numbered = lines.select("value", *aliased_columns(**file_exprs), *position_cols)
    grouped = numbered.groupBy(
        *file_exprs, "start", *aliased_columns(part=f"line DIV {CHUNK_LINES}")
    )
    chunks = grouped.agg(*aliased_columns(text=in_order(r"value || '\n'", "line")))
    return chunks.selectExpr(*file_exprs, "struct(start, part) AS chunk", "text")


def split_texts_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's full ``text`` into chunks and repartition them across tasks."""
    chunk_pattern = literal(rf"(?:[^\n]*+\n){{1,{CHUNK_LINES}}}+")
    explode_expr = rf"posexplode(regexp_extract_all(text || '\n', {chunk_pattern}, 0)) AS (chunk, text)"
    return spread(files.selectExpr("* EXCEPT (text)", explode_expr), *CHUNK_KEY)


def group_by_file(chunks: DataFrame) -> Groups:
    return Groups(chunks, ["path"], ["chunk"])


def add_byte_offsets(chunks: DataFrame) -> DataFrame:
    """Add each materialized chunk's starting byte ``offset`` within its file."""

    def compute_offsets(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.annotate(df, end=RunningSum("size")).selectExpr(
            *CHUNK_KEY, "end - size AS offset"
        )

    sizes = chunks.selectExpr(*CHUNK_KEY, "octet_length(text) AS size")
    return chunks.join(
        group_by_file(chunks).with_windows(sizes, compute_offsets), CHUNK_KEY
    )


def extract_byte_ranges(chunks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract the ``text`` of distinct byte ranges given by ``path``, ``offset`` and ``n_bytes``.

    ``chunks`` must come from ``add_byte_offsets``. Ranges not fully within their file are dropped.
    """

    def explode_pages_sql(size: str) -> str:
        return f"explode(sequence(offset DIV {_PAGE_BYTES}, (offset + {size} - 1) DIV {_PAGE_BYTES}))"

    def byte_slice_sql(base_offset: str, start: str, end: str) -> str:
        return f"string(substr(binary(text), int({start} - {base_offset}) + 1, int({end} - {start})))"

    slices = assign(
        assign(chunks, page=explode_pages_sql("octet_length(text)")),
        low=f"greatest(offset, page * {_PAGE_BYTES})",
        high=f"least(offset + octet_length(text), (page + 1) * {_PAGE_BYTES})",
    ).select(
        "path",
        "page",
        "low",
        "high",
        *aliased_columns(text=byte_slice_sql("offset", "low", "high")),
    )
    overlap = byte_slice_sql(
        "low", "greatest(low, offset)", "least(high, offset + n_bytes)"
    )
    return (
        assign(ranges, page=explode_pages_sql("n_bytes"))
        .join(slices, ["path", "page"])
        .where("low < offset + n_bytes AND high > offset")
        .groupBy("path", "offset", "n_bytes")
        .agg(*aliased_columns(text=in_order(overlap, "low")))
        .where("octet_length(text) = n_bytes")
    )
