"""Helpers for building Spark SQL expression strings.

This library repeats expressions for every feature and every center. A SQL string reaches the JVM
in a single Py4J call, whereas the equivalent ``Column`` expression tree needs one call per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from numbers import Integral


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | date | None) -> str:
    """Format a Python value as a SQL literal. Floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Integral):
        return f"({value})"
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND. Evaluates to true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` branches."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def first_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a string expression that returns the first label whose condition is true."""
    branches = ((condition, literal(label)) for label, condition in conditions.items())
    return case(branches, f"string({literal(otherwise)})")


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from field names and their expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def names(columns: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated argument list."""
    return ", ".join(map(quote, columns))
