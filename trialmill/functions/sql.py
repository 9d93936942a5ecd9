"""Helpers for defining rules as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Value = str | bool | int | float | None

# Escape ``$`` so Spark does not replace ``${name}`` with a config value or environment variable.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    return ", ".join(map(literal, values))


def text_array(values: Iterable[str]) -> str:
    return f"CAST(array({literals(values)}) AS array<string>)"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_in(expr: str, values: Iterable[Value]) -> str:
    """Build a null-safe IN predicate: false for null, so its negation keeps rows with nulls."""
    return f"(({expr} IN ({literals(values) or 'NULL'})) <=> true)"


def case_when(expr: str, cases: Mapping[Value, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects from ``cases`` by the value of ``expr``."""
    keys_by_result: dict[str, list[Value]] = {}
    for key, result in cases.items():
        if result != default:
            keys_by_result.setdefault(result, []).append(key)
    branches = (
        f"WHEN {expr} IN ({literals(keys)}) THEN {result}"
        for result, keys in keys_by_result.items()
    )
    return (
        f"CASE {' '.join(branches)} ELSE {default} END" if keys_by_result else default
    )


def translate(expr: str, mapping: Mapping[Value, Value], default: str = "NULL") -> str:
    """Look up ``expr`` in a small map literal, falling back to ``default``."""
    if not mapping:
        return default
    lookup_expr = f"map({literals(chain.from_iterable(mapping.items()))})[{expr}]"
    return lookup_expr if default == "NULL" else f"coalesce({lookup_expr}, {default})"


def named_struct(**fields: str) -> str:
    return "named_struct({})".format(
        ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    )


def aliased_columns(**columns: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {identifier(name)}") for name, expr in columns.items()]


def assign(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def assign_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a regular column's expression into every filter that references it, even into a
    lambda that runs per array element. Generator output columns are not inlined.
    """
    return rows.selectExpr("*", f"inline(array({named_struct(**columns)}))")


def assign_by_task(
    rows: DataFrame, columns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Set ``columns[task]`` on each task's rows. Other rows keep their value (null if new)."""
    cases_by_column: dict[str, dict[Value, str]] = {}
    for task, task_columns in columns.items():
        for name, expr in task_columns.items():
            cases_by_column.setdefault(name, {})[task] = expr
    existing_columns = {name: identifier(name) for name in rows.columns}
    return assign(
        rows,
        **{
            name: case_when("task", cases, existing_columns.get(name, "NULL"))
            for name, cases in cases_by_column.items()
        },
    )
