"""Registry of built-in queries and their SQL statements, keyed by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from trialmill.queries import (
    analyses,
    events,
    exclusions,
    logs,
    releases,
    scans,
    scores,
    screening,
    streams,
)

_QUERY_MODULES = (
    logs,
    events,
    releases,
    scores,
    screening,
    exclusions,
    scans,
    analyses,
    streams,
)
_DIRECTIVE_PATTERN = re.compile(r"^-- (uses|variant): (.*)\n", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)(?: over (\w+) = (\w+))?\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    resources = (file for module in _QUERY_MODULES for file in files(module).iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build the full DuckDB statement for ``<name>.sql``, over views named after the study's tables.

    A SQL file can reference other files in three ways:

    - The directive ``-- uses: a, b`` includes files ``a`` and ``b`` as CTEs.
    - The directive ``-- variant: a = b`` substitutes file ``b`` for dependency ``a`` throughout.
    - ``{a}`` inlines file ``a`` as a subquery. ``{a over b = c}`` also replaces its table ``b`` with ``c``.
    """
    return _assemble_statement({}, name)


def _listed(name: str, directive: str) -> list[str]:
    directives = _DIRECTIVE_PATTERN.findall(_load_sql_files()[name])
    return [
        item
        for kind, items in directives
        if kind == directive
        for item in items.split(", ")
    ]


def _assemble_statement(
    variants: dict[str, str],
    name: str,
    original_table: str = "",
    replacement_table: str = "",
) -> str:
    variants = variants | dict(item.split(" = ") for item in _listed(name, "variant"))
    ctes = {original_table: f"FROM {replacement_table}\n"} if original_table else {}

    def render_sql(file_name: str) -> str:
        for dependency in _listed(file_name, "uses"):
            if dependency not in ctes:
                ctes[dependency] = render_sql(variants.get(dependency, dependency))
        sql = _DIRECTIVE_PATTERN.sub("", _load_sql_files()[file_name])
        return _SUBQUERY_PATTERN.sub(
            lambda match: f"({_assemble_statement(variants, *match.groups())})", sql
        )

    ctes["result"] = render_sql(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"


def build_all_statements() -> dict[str, str]:
    """Build the statement for every query that has an exact SQL equivalent."""
    return {
        name: build_statement(name)
        for name in discover_queries()
        if name in _load_sql_files()
    }
