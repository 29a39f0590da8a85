"""Helpers for quoting identifiers and literals in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql.types import DataType, TimestampType

Names = str | Iterable[str]


def normalize_names(names: Names) -> tuple[str, ...]:
    """Convert a single name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def quote(name: str) -> str:
    """Quote an identifier with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Names) -> list[str]:
    """Quote each name as an identifier."""
    return [quote(name) for name in normalize_names(names)]


def column_list(names: Names) -> str:
    """Return the names as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_all(names))


def all_not_null_sql(names: Names) -> str:
    """Return a predicate that is true when all of the named columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in quote_all(names))


def evaluate_once_sql(expr: str) -> str:
    """Wrap ``expr`` in a generator so that the optimizer does not inline it at every reference."""
    return f"explode(array({expr}))"


def text_literal(text: str | None) -> str:
    """Return a SQL string literal. Dollar signs are escaped because Spark substitutes ``${...}`` variables."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def time_literal(value: datetime, type_name: str = "timestamp_ntz") -> str:
    """Return a SQL literal for a naive datetime. For the ``timestamp`` type, it is interpreted as UTC."""
    zone_suffix = "Z" if type_name == "timestamp" else ""
    return f"{type_name} '{value.isoformat(' ')}{zone_suffix}'"


def value_literal(value: object, data_type: DataType) -> str:
    """Return a SQL literal for a scalar collected from a column of ``data_type``."""
    if value is not None and isinstance(data_type, TimestampType):
        value = value.astimezone(UTC)
    text = None if value is None else str(value)
    return f"CAST({text_literal(text)} AS {data_type.simpleString()})"
