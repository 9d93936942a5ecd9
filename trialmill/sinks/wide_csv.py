"""Write arbitrarily wide CSV files with one column per distinct heading.

Rows stay sparse until they are written: each cell is joined to its column position, and the gaps
between cells are padded with separators. The query plan therefore needs no column per heading. The
header is rendered like any other row, so no task ever holds more than one line in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from trialmill.folders import Location
from trialmill.functions.sql import (
    assign,
    identifier,
    is_in,
    literal,
    aliased_columns,
    named_struct,
)
from trialmill.scale.groups import Groups
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.staging import checkpoint
from trialmill.sources.delimited import Dialect, Quoting

# Target cell count per part file, and a minimum line count that keeps the header overhead small.
PART_CELLS, MIN_PART_LINES = 20_000_000, 1000

_CSV = Dialect(",", Quoting.ANYWHERE, null_texts=("",))


def write_wide_csv(
    lines: DataFrame,
    folder: str,
    keys: Sequence[str],
    position: str,
    empty_cell: str = "NULL",
    title: str = "heading",
) -> None:
    """Write materialized ``lines`` with ``keys`` columns and a heading-to-value map ``cells`` as CSV.

    ``position`` is a contiguous, zero-based line index. Part file names sort in that order, and each
    file has a header. Headings are sorted in byte order. ``empty_cell`` is the SQL expression for a
    missing or null value, and ``title`` is the SQL expression for the header name of a ``heading``.
    """
    header = checkpoint(_build_header(lines, keys, title))
    width = header.selectExpr("size(columns)").first()[0]
    n_lines = lines.count()
    lines_per_part = max(PART_CELLS // (len(keys) + width), MIN_PART_LINES)
    n_parts = max(math.ceil(n_lines / lines_per_part), 1)

    cells = lines.selectExpr(
        f"{position} AS line",
        f"{_joined(map(identifier, keys))} AS lead",
        "explode_outer(cells) AS (heading, value)",
    )
    value_cell = f"IF(value IS NULL, NULL, {named_struct(place='place', text=_csv_field_sql('value'))})"
    body = (
        _join_column_positions(
            cells, header.selectExpr("posexplode(columns.heading) AS (place, heading)")
        )
        .groupBy("line", "lead")
        .agg(
            *aliased_columns(
                cells=f"sort_array(collect_list({value_cell}))",
                part=f"int(line DIV {lines_per_part})",
            )
        )
    )
    header_cell = named_struct(place="place", text=_csv_field_sql("column.title"))
    headers = header.selectExpr(
        "-1L AS line",
        f"{_joined(map(literal, keys))} AS lead",
        f"transform(columns, (column, place) -> {header_cell}) AS cells",
        f"explode(sequence(0, {n_parts - 1})) AS part",
    )
    partitioned_lines = (
        body.union(headers)
        .repartitionById(n_parts, "part")
        .sortWithinPartitions("line")
    )
    partitioned_lines.selectExpr(_csv_line_sql(width, empty_cell)).write.text(folder)
    # Spark's CSV writer would quote the rendered lines, and its text writer always uses the .txt extension.
    output_folder = Location(lines.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            (output_folder / name).rename(name.removesuffix(".txt") + ".csv")


def _build_header(lines: DataFrame, keys: Sequence[str], title: str) -> DataFrame:
    """Return a single row whose ``columns`` array pairs each ``heading`` with a unique ``title``.

    Many readers treat column names as case-insensitive, so later duplicates get trailing underscores.
    """
    headings = lines.selectExpr("explode(map_keys(cells)) AS heading").distinct()
    is_reserved = is_in("lower(stem)", ["", *map(str.lower, keys)])
    stems = assign(headings, stem=f"trim(TRAILING '_' FROM {title})")
    stems = assign(
        stems, least=f"greatest(length({title}) - length(stem), int({is_reserved}))"
    )
    stem_window = "PARTITION BY lower(stem) ORDER BY least, heading"
    ranked = assign(stems, rank=f"row_number() OVER ({stem_window})")
    unique_titles = assign(
        ranked,
        title=f"stem || repeat('_', rank + max(least - rank) OVER ({stem_window}))",
    )
    return unique_titles.selectExpr(
        "sort_array(collect_list(struct(heading, title))) AS columns"
    )


def _join_column_positions(cells: DataFrame, places: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(places)
    if lookup is places:
        # The join key is skewed because some headings occur on every line.
        return Groups(cells, ["heading"], ["line"]).join(cells, places, "left")
    return cells.join(lookup, "heading", "left")


def _csv_field_sql(value: str) -> str:
    """Return SQL that formats a CSV field. Empty strings are quoted to distinguish them from nulls."""
    text = f"string({value})"
    return f"""IF({text} = '', '""', coalesce({_CSV.field(text)}, ''))"""


def _joined(values: Iterable[str]) -> str:
    return f"concat_ws(',', {', '.join(map(_csv_field_sql, values))})"


def _csv_line_sql(width: int, empty_cell: str) -> str:
    def padding_sql(prev_position: str, next_position: str) -> str:
        return f"repeat(',' || {_csv_field_sql(empty_cell)}, {next_position} - coalesce({prev_position}, -1) - 1)"

    padded_cell = f"concat({padding_sql('get(cells, n - 1).place', 'cell.place')}, ',', cell.text)"
    trailing_padding = padding_sql("array_max(cells.place)", str(width))
    return f"concat(lead, array_join(transform(cells, (cell, n) -> {padded_cell}), ''), {trailing_padding})"
