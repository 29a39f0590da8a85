"""Helpers for identifying partitions and filtering rows by partition.

A partition is represented as a tuple of string values, as in the catalog. Null is a valid partition
value, and empty strings are stored as null. Partition lists are catalog metadata: their size scales
with the partition count, not the row count.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tablecraft.functions.sqltext import quote, quote_all, text_literal
from tablecraft.tables.definition import ColumnDef

Partition = tuple[str | None, ...]

# The directory name that Spark uses for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition(path: str) -> Partition:
    """Parse a row of ``SHOW PARTITIONS`` output, such as ``ds=20240101/site=west%2Fannex``."""
    values = (unquote(segment.split("=", 1)[1]) for segment in path.split("/"))
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else value for value in values
    )


def partition_sql(column_names: Sequence[str]) -> str:
    """Return a SQL expression for a row's partition values as an array of strings."""
    value_exprs = (f"nullif(string({name}), '')" for name in quote_all(column_names))
    return f"array({', '.join(value_exprs)})"


def distinct_partitions(df: DataFrame, column_names: Sequence[str]) -> set[Partition]:
    """Return the distinct partitions present in ``df``."""
    partitions_df = (
        df.select(*quote_all(column_names))
        .distinct()
        .selectExpr(partition_sql(column_names))
    )
    return {tuple(values) for (values,) in partitions_df.collect()}


def partition_filter_sql(
    columns: Sequence[ColumnDef], partitions: Collection[Partition]
) -> str:
    """Return a SQL predicate that selects the given partitions of a table and enables partition pruning."""
    if not partitions:
        return "false"
    # Per-column IN lists can be pushed down to the metastore; the final predicate matches the exact combinations.
    predicates = [
        _in_values_sql(column, {partition[index] for partition in partitions})
        for index, column in enumerate(columns)
    ]
    if len(columns) > 1:
        in_list = ", ".join(
            f"array({', '.join(map(text_literal, partition))})"
            for partition in partitions
        )
        predicates.append(
            f"{partition_sql([column.name for column in columns])} IN ({in_list})"
        )
    return " AND ".join(predicates)


def partition_clause(column_names: Sequence[str], partition: Partition) -> str:
    """Return a ``PARTITION (...)`` clause for use in DDL statements."""
    pairs = zip(quote_all(column_names), map(text_literal, partition), strict=True)
    return f"PARTITION ({', '.join(f'{name} = {value}' for name, value in pairs)})"


def _in_values_sql(column: ColumnDef, values: set[str | None]) -> str:
    quoted_name = quote(column.name)
    predicates = [f"{quoted_name} IS NULL"] if None in values else []
    if non_null_values := sorted(values - {None}):
        in_list = ", ".join(
            f"CAST({text_literal(value)} AS {column.data_type})"
            for value in non_null_values
        )
        predicates.append(f"{quoted_name} IN ({in_list})")
    return f"({' OR '.join(predicates)})"
