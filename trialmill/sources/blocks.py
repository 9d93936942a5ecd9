"""Split large CSV and TSV files into *blocks* that can be parsed in parallel.

Each block is self-contained: its ``content`` is the header followed by complete records, starting
at record ``first_row`` of the file at ``path``. All file-level context that a chunk of lines needs
comes from running sums over one small summary row per chunk: whether it starts inside a quoted
field, how many records precede it, and whether any of them is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import (
    assign,
    assign_once,
    literal,
    aliased_columns,
    named_struct,
)
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage
from trialmill.scale.windows import PrecedingMax, RunningSum, GroupAggregate, Windows
from trialmill.sources.chunks import CHUNK_KEY, group_by_file, in_order
from trialmill.sources.delimited import BYTE_ORDER_MARK, Dialect, Quoting

_FIRST_RECORD_PATTERN = literal(r'\A(?:[^"\n]++|"[^"]*+"?)*+\n?')


def build_record_blocks(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Convert chunks with ``received_at`` into blocks that parse to the same rows as the original files.

    A malformed file is reduced to a single block that fails to parse for the same reason.
    """
    if dialect.quoting is Quoting.AT_FIELD_START:
        raise ValueError(
            "quotes that are plain text within a field cannot be paired by counting"
        )
    chunks = stage(assign(chunks, text="make_valid_utf8(text)"))
    if dialect.quoting is Quoting.ANYWHERE:
        chunks = stage(_align_to_record_boundaries(chunks, dialect))

    def compute_block_metadata(rows: DataFrame, windows: Windows) -> DataFrame:
        header = GroupAggregate("min_by(opening, IF(n > 0, chunk, NULL))")
        rows = windows.annotate(
            rows,
            n_so_far=RunningSum("n"),
            n_all=GroupAggregate("sum(n)"),
            header=header,
        )
        is_malformed = (
            f"open_quote OR header IS NULL OR width > size({dialect.fields('header')})"
        )
        first_malformed_chunk = GroupAggregate(f"min(IF({is_malformed}, chunk, NULL))")
        keep_condition = (
            "coalesce(chunk = fault, n > 0 AND (n_so_far > 1 OR n_all = 1))"
        )
        rows = windows.annotate(rows, fault=first_malformed_chunk).where(keep_condition)
        header_prefix = r"IF(n_so_far > n, header || '\r\n', '')"
        return rows.select(
            *CHUNK_KEY,
            *aliased_columns(
                lead=header_prefix, first_row="greatest(n_so_far - n - 1, 0)"
            ),
        )

    chunk_stats = assign_once(chunks, lines=dialect.lines("text")).select(
        *CHUNK_KEY,
        *aliased_columns(
            n="size(lines)",
            opening="get(lines, 0)",
            open_quote=dialect.has_open_quote("text"),
        ),
        *aliased_columns(
            width=f"array_max(transform(lines, line -> size({dialect.fields('line')})))"
        ),
    )
    blocks = chunks.join(
        stage(group_by_file(chunks).with_windows(chunk_stats, compute_block_metadata)),
        CHUNK_KEY,
    )
    # Prepend a byte-order mark: the text reader already stripped the file's, and the parser would strip another.
    content = aliased_columns(content=f"concat({BYTE_ORDER_MARK}, lead, text)")
    return blocks.select("path", "received_at", *content, "first_row")


def _align_to_record_boundaries(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Move the partial record (``head``) of each chunk that starts inside quotes to the record's first chunk.

    A chunk with an odd number of quotes (``turns``) toggles the quote state for all later chunks. A file
    with an unclosed quote would collapse into one record, so only its last toggling chunk is kept.
    """

    def propagate_quote_state(rows: DataFrame, windows: Windows) -> DataFrame:
        rows = windows.annotate(
            rows,
            n_turns=RunningSum("int(turns)"),
            all_turns=GroupAggregate("count_if(turns)"),
            last_turn=GroupAggregate("max(IF(turns, chunk, NULL))"),
        )
        rows = assign(rows, head="IF((n_turns - int(turns)) % 2 = 1, head, 0)")
        rows = windows.annotate(
            rows, begun_in=PrecedingMax("IF(head < size, chunk, NULL)")
        )
        return rows.where("all_turns % 2 = 0 OR chunk = last_turn").select(
            *CHUNK_KEY, "head", "begun_in"
        )

    head_length = (
        f"""length(regexp_extract('"' || text, {_FIRST_RECORD_PATTERN}, 0)) - 1"""
    )
    odd_quotes = dialect.has_open_quote("text")
    chunk_stats = chunks.select(
        *CHUNK_KEY,
        *aliased_columns(turns=odd_quotes, head=head_length, size="length(text)"),
    )
    head_fragment = named_struct(to="begun_in", piece="left(text, head)")
    tail_fragment = named_struct(to="chunk", piece="substr(text, head + 1)")
    fragments = (
        chunks.join(
            group_by_file(chunks).with_windows(chunk_stats, propagate_quote_state),
            CHUNK_KEY,
        )
        .selectExpr(
            *CHUNK_KEY,
            "received_at",
            f"inline(array({head_fragment}, {tail_fragment}))",
        )
        .where("piece != ''")
    )
    blocks = spread(fragments, "path", "to").groupBy("path", "received_at", "to")
    return blocks.agg(
        *aliased_columns(text=in_order("piece", "chunk"))
    ).withColumnRenamed("to", "chunk")
