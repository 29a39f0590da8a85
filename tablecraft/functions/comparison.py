"""Comparison helpers for any data type. Spark cannot natively compare, group by or hash maps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tablecraft.functions.sqltext import quote


def contains_map_type(data_type: DataType) -> bool:
    """Return whether the type is a map or contains one at any nesting level."""
    if isinstance(data_type, ArrayType):
        return contains_map_type(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(contains_map_type(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def comparable_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that recursively replaces each map in ``expr`` with its entries sorted by key."""
    if not contains_map_type(data_type):
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, _item -> {comparable_sql('_item', data_type.elementType)})"
    if isinstance(data_type, MapType):
        entry_expr = (
            f"struct(_entry.key, {comparable_sql('_entry.value', data_type.valueType)})"
        )
        return f"sort_array(transform(map_entries({expr}), _entry -> {entry_expr}))"
    field_exprs = (
        comparable_sql(f"{expr}.{quote(field.name)}", field.dataType)
        for field in data_type
    )
    return f"if({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"


def comparable_columns_sql(fields: Iterable[StructField]) -> str:
    """Return the columns as a comma-separated list of comparable SQL expressions."""
    return ", ".join(
        comparable_sql(quote(field.name), field.dataType) for field in fields
    )


def is_distinct_from_sql(left: str, right: str, data_type: DataType) -> str:
    """Return an inequality predicate that is null-safe at any nesting level and ignores map entry order."""
    return f"NOT ({comparable_sql(left, data_type)} <=> {comparable_sql(right, data_type)})"
