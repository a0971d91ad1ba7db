"""Quoting helpers for SQL expressions generated from a schema.

Source tables have hundreds of columns whose names may contain any character. Expressions that span all of them are
built as SQL strings, which need a single JVM call instead of one call per operator.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names containing spaces, dots or quotes."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def identifier_list(names: Iterable[str]) -> str:
    return ", ".join(quote_identifiers(names))


def literal(value: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped to prevent Spark's `${...}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal_list(values: Iterable[str]) -> str:
    return ", ".join(literal(value) for value in values)
