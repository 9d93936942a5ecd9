"""Parse CSV and TSV files that each have their own header.

Spark's CSV reader resolves columns by position, so files with different column orders would
silently swap values, and it does not guarantee row order. Here each file is a single row, split
with string functions. Columns resolve by name, row indexes follow file order, and one query plan
handles any number of layouts. A large file may span several rows, each including the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, assign_once, is_in, literal, aliased_columns
from trialmill.functions.text import to_type
from trialmill.sources.schemas import EXTRA_COLUMNS, Columns

BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")


class Quoting(Enum):
    """Where a double quote can open a quoted section."""

    NOWHERE = auto()
    ANYWHERE = auto()
    AT_FIELD_START = auto()


@dataclass(frozen=True)
class Dialect:
    """A file's delimiter, quoting mode and null markers. Writers use the first null marker."""

    separator: str
    quoting: Quoting
    null_texts: tuple[str, ...]

    @property
    def _record(self) -> str:
        token_pattern = {
            Quoting.NOWHERE: r"[^\r\n]++",
            Quoting.ANYWHERE: r'[^"\r\n]++|"[^"]*+"',
            Quoting.AT_FIELD_START: rf'"[^"]*+"|[^{self.separator}\r\n]++|{self.separator}',
        }[self.quoting]
        return literal(rf"(?:{token_pattern}|\r(?!\n|\z))++")

    def lines(self, text: str) -> str:
        """Return SQL for the non-empty records in ``text``, preserving mid-line carriage returns."""
        return f"regexp_extract_all({text}, {self._record}, 0)"

    def without_records(self, content: str, row_indexes: str) -> str:
        """Return SQL that removes records and their line endings from a readable file.

        ``row_indexes`` is a SQL array identifying the records to remove.
        """
        text = strip_bom(content)
        line_end = literal(r"\A\r?\n?")
        # Pair each record with its trailing line breaks. Those before the header get an empty record.
        segments = f"arrays_zip(array('') || {self.lines(text)}, split({text}, {self._record}))"
        retained_text = f"""IF(array_contains({row_indexes}, n - 2),
                      regexp_replace(piece['1'], {line_end}, ''), piece['0'] || piece['1'])"""
        bom = f"IF(startswith({content}, {BYTE_ORDER_MARK}), {BYTE_ORDER_MARK}, '')"
        return f"{bom} || array_join(transform({segments}, (piece, n) -> {retained_text}), '')"

    def has_open_quote(self, text: str) -> str:
        """Return a SQL predicate for an unclosed quote, where the quote count can detect one."""
        n_quotes = f"""octet_length({text}) - octet_length(replace({text}, '"'))"""
        return f"({n_quotes}) % 2 = 1" if self.quoting is Quoting.ANYWHERE else "false"

    def fields(self, line: str) -> str:
        separator = literal(self.separator)
        simple_split = f"split({line}, {separator}, -1)"
        if self.quoting is Quoting.NOWHERE:
            return simple_split
        stop_chars = self.separator + ('"' if self.quoting is Quoting.ANYWHERE else "")
        field_pattern = literal(f'{self.separator}((?:"[^"]*+"|[^{stop_chars}]++)*+)')
        unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
        return f"""IF(contains({line}, '"'),
                      transform(regexp_extract_all(concat({separator}, {line}), {field_pattern}, 1),
                                field -> IF(field LIKE '"%"', {unquoted}, field)),
                      {simple_split})"""

    def field(self, text: str) -> str:
        """Return SQL that escapes a field. Without quoting, separators and line breaks become spaces."""
        special_chars = self.separator + "\r\n"
        has_special_char = " OR ".join(
            f"contains({text}, {literal(c)})" for c in special_chars
        )
        if self.quoting is Quoting.NOWHERE:
            return f"IF({has_special_char}, translate({text}, {literal(special_chars)}, '   '), {text})"
        quote_check = "contains" if self.quoting is Quoting.ANYWHERE else "startswith"
        return f"""IF({has_special_char} OR {quote_check}({text}, '"'),
                      concat('"', replace({text}, '"', '""'), '"'), {text})"""

    def text(self, cell: str) -> str:
        return f"IF({is_in(cell, self.null_texts)}, NULL, {cell})"


def strip_bom(content: str) -> str:
    """Return SQL that strips a leading byte-order mark from ``content``."""
    return f"IF(startswith({content}, {BYTE_ORDER_MARK}), substring({content}, 2), {content})"


def is_split_into_blocks(files: DataFrame) -> bool:
    """Return whether a file may span multiple rows; see ``trialmill.sources.blocks``."""
    return "first_row" in files.columns


def split_files(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Replace each file's ``content`` with its ``status``, ``header`` and ``records``.

    The status is ``empty`` if there is no header, ``open_quote`` if the file has an unclosed quote,
    ``ragged`` if a record has more fields than the header, and ``ok`` otherwise.
    """
    tokenized = assign_once(
        files,
        lines=f"transform({dialect.lines(strip_bom('content'))}, line -> {dialect.fields('line')})",
        open_quote=dialect.has_open_quote("content"),
    )
    return assign_once(
        tokenized,
        status="""CASE WHEN open_quote THEN 'open_quote'
                       WHEN get(lines, 0) IS NULL THEN 'empty'
                       WHEN exists(lines, line -> size(line) > size(lines[0])) THEN 'ragged'
                       ELSE 'ok' END""",
        header="get(lines, 0)",
        records="slice(lines, 2, greatest(size(lines) - 1, 0))",
    ).drop("content", "lines", "open_quote")


def read_records(
    files: DataFrame,
    dialect: Dialect,
    columns: Columns,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Parse files into typed rows with ``status``, ``row_idx`` and the files' ``passthrough_cols``.

    Columns resolve by lowercase name. Missing columns, missing trailing fields and values that fail
    to cast are null. Undeclared columns are collected in a map keyed by their original header names.
    A file with no parsed records yields one row with a null ``row_idx``, so a single pass produces
    both the data and the quarantine list. Row indexes in a block start at its ``first_row``.
    """
    tokenized = assign(
        split_files(files, dialect), names="transform(header, name -> lower(name))"
    )
    positions = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in columns
    )
    extra_cols = f"""filter(transform(header, (name, place) -> struct(name, place)),
                       (extra, place) -> NOT {is_in("names[place]", columns)}
                                         AND array_position(names, names[place]) = place + 1)"""
    indexed = assign(
        tokenized,
        places=f"array({positions})",
        extra=f"IF(status = 'ok', {extra_cols}, NULL)",
    )
    rows = indexed.selectExpr(
        *passthrough_cols,
        "status",
        "places",
        "extra",
        f"{'first_row' if is_split_into_blocks(files) else '0L'} AS n_earlier",
        "posexplode_outer(IF(status = 'ok', records, NULL)) AS (row_idx, cells)",
    )
    column_exprs = {"row_idx": "n_earlier + row_idx"}
    for i, (name, data_type) in enumerate(columns.items()):
        cell = f"get(cells, get(places, {i}))"
        column_exprs[name] = (
            dialect.text(cell) if data_type == "string" else to_type(cell, data_type)
        )
    map_entry = f"struct(each.name, {dialect.text('get(cells, each.place)')})"
    column_exprs[EXTRA_COLUMNS] = (
        f"map_from_entries(transform(extra, each -> {map_entry}))"
    )
    return rows.select(*passthrough_cols, "status", *aliased_columns(**column_exprs))
