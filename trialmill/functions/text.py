"""Parse strings into typed values and normalize synonyms.

Each function takes and returns a SQL expression. Strings that cannot be parsed become null.
"""

from __future__ import annotations

from trialmill.functions.sql import literal, translate

_DECIMAL = literal(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z")

# Variants found in logs, mapped to their canonical values.
SYNONYMS = {"instructions": "instruction", "correct": "1", "incorrect": "0"}
LOOSE_SYNONYMS = {**SYNONYMS, "reaction time": "rt"}


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null, as they would otherwise compare as extreme values."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def to_double(expr: str) -> str:
    """Strictly parse a string as a finite double.

    A plain cast would also accept ``1d``, ``0x1p3``, ``Infinity`` and surrounding whitespace.
    """
    return f"IF({expr} RLIKE {_DECIMAL}, {finite_or_null(f'double({expr})')}, NULL)"


def to_integer(expr: str, data_type: str = "int") -> str:
    """Parse an integer. Accepts ``71.0``, as tools write integer columns with nulls that way."""
    intermediate_type = "double" if data_type == "int" else "decimal(38, 18)"
    number = f"try_cast({expr} AS {intermediate_type})"
    return f"IF({expr} RLIKE {_DECIMAL} AND {number} % 1 = 0, try_cast({number} AS {data_type}), NULL)"


def to_boolean(expr: str) -> str:
    return translate(f"lower({expr})", {"true": True, "false": False})


def to_score(expr: str) -> str:
    """Parse a case-insensitive boolean as 1 or 0, and any other string as a double."""
    return f"coalesce(double({to_boolean(expr)}), {to_double(expr)})"


def to_type(expr: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        return to_integer(expr, data_type)
    if data_type == "double":
        return to_double(expr)
    if data_type == "boolean":
        return to_boolean(expr)
    return f"try_cast({expr} AS {data_type})"


def normalize_value(expr: str, loose: bool = False) -> str:
    """Map a synonym to its canonical value. ``loose`` ignores case and surrounding spaces."""
    if loose:
        return translate(f"lower(trim({expr}))", LOOSE_SYNONYMS, expr)
    return translate(expr, SYNONYMS, expr)
