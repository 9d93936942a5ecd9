"""Write and read one named text file per run, as imaging tools expect.

Spark's built-in writers generate their own file names and use one header for all files. Here Spark
sorts and renders each run's table into size-bounded fragments, and a task streams the fragments into
the run's file. A manifest records each fragment's location, so that a file of any size can be read
back in parallel without listing the directory tree.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import (
    assign,
    assign_once,
    identifier,
    literal,
    literals,
    aliased_columns,
    named_struct,
    text_array,
)
from trialmill.sinks.outputs import OutputVersion
from trialmill.sinks.text_trees import create_file_tree, open_file_tree
from trialmill.sources.delimited import Dialect, read_records
from trialmill.sources.schemas import EXTRA_COLUMNS, Columns, analysis_spelling

PIECE_ROWS = 4096

# File system limits in bytes. The path limit leaves room for the output folder prefix.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 3072
_LOCATION_COLUMNS = (
    "renamed",
    "first_row",
    "n_rows",
    "offset",
    "n_bytes",
    "header_bytes",
)


@dataclass(frozen=True)
class FileLayout:
    """File naming and column layout for run files.

    The file path is the run ID with its trailing ``run_suffix`` replaced by ``file_suffix``.
    The ``leading`` columns come first in every file. The rest are sorted by name and omitted
    from files in which they are entirely null. Headers are lowercase unless
    ``spelt_for_analysis`` is set.
    """

    dialect: Dialect
    run_suffix: str
    file_suffix: str
    leading: Sequence[str] = ()
    spelt_for_analysis: bool = False

    def naming(self) -> dict[str, str]:
        """Return SQL expressions for a run file's ``path`` and ``renamed`` flag.

        An ID without the run suffix gets a checksum to avoid name collisions. A path that would
        escape the folder or is invalid is redirected to ``renamed.runs``, under its base name.
        """
        suffix = literal(self.file_suffix)
        has_run_suffix = f"endswith(run_id, {literal(self.run_suffix)})"
        stem = f"""IF({has_run_suffix}, left(run_id, length(run_id) - {len(self.run_suffix)}),
                      concat(run_id, '.', left(sha2(run_id, 256), 16)))"""
        path = f"concat({stem}, {suffix})"
        unsafe_pattern = (
            rf"(?:\A|/)\.{{0,2}}/|\x00|\Arenamed\.runs/|{re.escape(self.file_suffix)}/"
        )
        is_valid = f"""NOT {path} RLIKE {literal(unsafe_pattern)} AND octet_length({path}) <= {_MAX_PATH_BYTES}
            AND forall(split({path}, '/'), name -> octet_length(name) <= {_MAX_NAME_BYTES})"""
        base_name = f"left(replace({paths.file_name(stem)}, char(0)), 60)"
        fallback_path = (
            f"concat('renamed.runs/', sha2(run_id, 256), '/', {base_name}, {suffix})"
        )
        return {
            "path": f"IF({is_valid}, {path}, {fallback_path})",
            "renamed": f"NOT ({has_run_suffix} AND {is_valid})",
        }

    def joined(self, cells: str) -> str:
        return f"array_join({cells}, {literals([self.dialect.separator, self.dialect.null_texts[0]])})"


def render_run_files(
    rows: DataFrame, layout: FileLayout, keys: Sequence[str], position: str
) -> DataFrame:
    """Render each run as file fragments (see ``text_trees``) that carry the run's ``keys``.

    Lines are deduplicated and sorted by ``position``. All other columns are written to the file,
    including undeclared ones. Input that is already partitioned by run is not shuffled.
    """
    dtypes = dict(rows.dtypes)
    format_field = layout.dialect.field
    optional_columns = sorted(
        set(dtypes) - {*keys, position, EXTRA_COLUMNS, *layout.leading}
    )

    def format_cells(columns: Sequence[str]) -> str:
        cells = (
            format_field(identifier(c)) if dtypes[c] == "string" else identifier(c)
            for c in columns
        )
        return "CAST(array({}) AS array<string>)".format(
            ", ".join(map("string({})".format, cells))
        )

    cells, extra_names = format_cells(optional_columns), text_array([])
    if EXTRA_COLUMNS in dtypes:
        cells += f" || transform(map_values({EXTRA_COLUMNS}), cell -> {format_field('cell')})"
        extra_names = f"map_keys({EXTRA_COLUMNS})"
    line = named_struct(
        position=position,
        start=layout.joined(format_cells(layout.leading)),
        cells=cells,
    )
    fragment_id = f"{position} div {PIECE_ROWS}"
    grouped_lines = (
        rows.select(
            *keys,
            *aliased_columns(piece=fragment_id, extra_names=extra_names, line=line),
        )
        .groupBy(*keys, "piece", "extra_names")
        .agg(*aliased_columns(lines="sort_array(collect_set(line))"))
    )
    run_window = f"PARTITION BY {', '.join(keys)} ORDER BY piece"
    fragments = assign(
        _add_header_and_body(grouped_lines, layout, optional_columns, run_window),
        first_row=f"sum(n_rows) OVER ({run_window}) - n_rows",
        earlier=f"sum(octet_length(body)) OVER ({run_window}) - octet_length(body)",
    )
    return assign(fragments, content="IF(first_row = 0, header || body, body)").select(
        *keys,
        *aliased_columns(
            **layout.naming(),
            offset="earlier + IF(first_row = 0, 0, octet_length(header))",
            n_bytes="octet_length(content)",
            header_bytes="octet_length(header)",
        ),
        "first_row",
        "n_rows",
        "content",
    )


def _add_header_and_body(
    fragments: DataFrame,
    layout: FileLayout,
    optional_columns: Sequence[str],
    run_window: str,
) -> DataFrame:
    """Select and sort each run's optional columns, and add each fragment's ``header`` and ``body``.

    If two populated columns have names that differ only in case, the declared one is written.
    """
    declared_headers = (
        map(analysis_spelling, optional_columns)
        if layout.spelt_for_analysis
        else optional_columns
    )
    extra_header = layout.dialect.field(
        "name" if layout.spelt_for_analysis else "lower(name)"
    )
    headers = f"{text_array(declared_headers)} || transform(extra_names, name -> {extra_header})"
    populated_columns = f"""filter(transform({headers}, (name, place) -> struct(name, place)),
                        each -> exists(lines, line -> line.cells[each.place] IS NOT NULL))"""
    fragments = assign(fragments, filled=populated_columns)
    if optional_columns:
        full_run_window = (
            f"{run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        fragments = assign(
            fragments,
            filled=f"array_distinct(flatten(collect_set(filled) OVER ({full_run_window})))",
        )
    output_columns = f"""sort_array(filter(filled, each ->
        NOT array_contains({text_array(layout.leading)}, lower(each.name))
        AND (each.place < {len(optional_columns)} OR NOT exists(filled, other ->
            other.place < each.place AND lower(other.name) = lower(each.name)))))"""
    cells = "transform(shown, each -> line.cells[each.place])"
    line = layout.joined(f"array(line.start) || {cells}" if layout.leading else cells)
    return assign_once(
        assign_once(fragments, shown=output_columns),
        n_rows="bigint(size(lines))",
        header=layout.joined(f"{text_array(layout.leading)} || shown.name")
        + r" || '\n'",
        body=rf"array_join(transform(lines, line -> {line}), '\n') || '\n'",
    )


def write_run_files(version: OutputVersion, name: str, pieces: DataFrame) -> DataFrame:
    """Write the rendered files under ``name`` and return their stored manifest."""
    return version.write_table(
        f"{name}_manifest", create_file_tree(version.folder, name).store(pieces)
    )


def load_file_fragments(version: OutputVersion, name: str) -> DataFrame:
    """Load the file manifest, adding each fragment's ``content`` as a standalone table with a header."""
    return open_file_tree(version.folder, name).load(version.table(f"{name}_manifest"))


def read_run_files(
    version: OutputVersion, name: str, dialect: Dialect, columns: Columns, position: str
) -> DataFrame:
    """Parse stored run files into rows with the run keys, ``path``, ``position`` and ``columns``."""
    fragments = load_file_fragments(version, name)
    keys = fragments.drop("content", *_LOCATION_COLUMNS).columns
    rows = read_records(fragments, dialect, columns, keys)
    position_expr = "coalesce(row_idx, raise_error(concat('damaged file: ', path)))"
    return rows.selectExpr(*keys, f"{position_expr} AS {position}", *columns)
