"""Schema evolution: adding and widening columns to accept new data without losing existing data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tablecraft.errors import SchemaError
from tablecraft.functions.datatypes import common_type_sql
from tablecraft.session import create_report_df
from tablecraft.tables.definition import ColumnDef
from tablecraft.tables.publishing import swap_in, write_staging
from tablecraft.tables.table import Table

# The type of an untyped NULL. It is compatible with any column but cannot define a new one.
_VOID_TYPE = "void"


def evolve(table: Table, incoming_columns: Sequence[ColumnDef]) -> Table:
    """Widen and add columns so that the table accepts ``incoming_columns``. Columns are never dropped."""
    table = widen_columns(table, incoming_columns)
    return add_columns(table, find_missing_columns(table, incoming_columns))


def find_missing_columns(
    table: Table, incoming_columns: Iterable[ColumnDef]
) -> list[ColumnDef]:
    """Return the incoming columns that are missing from the table, ignoring void columns."""
    return [
        c
        for c in incoming_columns
        if c.data_type != _VOID_TYPE and not table.definition.column(c.name)
    ]


def add_columns(table: Table, columns: Sequence[ColumnDef]) -> Table:
    """Add columns with their types and comments. Existing rows are not rewritten and read as null in them."""
    if not columns:
        return table
    columns_ddl = ", ".join(column.ddl() for column in columns)
    table.relation.spark.sql(
        f"ALTER TABLE {table.relation} ADD COLUMNS ({columns_ddl})"
    )
    return Table(table.relation, table.relation.describe())


def widen_columns(table: Table, incoming_columns: Iterable[ColumnDef]) -> Table:
    """Widen each column to the narrowest type that fits both its existing and incoming values.

    Parquet tables do not support in-place type changes, so the table is rewritten, but only if a
    type actually changes. Partition columns keep their declared type.

    Raises:
        SchemaError: If there is no lossless common type. The table is left unchanged.
    """
    widened_types = _resolve_widened_types(table, incoming_columns)
    if not widened_types:
        return table
    old_definition = table.definition
    if not old_definition.reproducible:
        raise SchemaError(
            f"{table.relation} must be rebuilt from its source to widen {widened_types}"
        )
    columns = tuple(
        replace(c, data_type=widened_types.get(c.name, c.data_type))
        for c in old_definition.columns
    )
    new_definition = replace(old_definition, columns=columns)
    write_staging(table.read(), table.relation, new_definition)
    swap_in(table.relation, new_definition, old_definition)
    return Table(table.relation, new_definition)


def find_type_changes(
    table: Table, incoming_columns: Iterable[ColumnDef]
) -> list[tuple[ColumnDef, str]]:
    """Return an (existing column, incoming type) pair for each non-partition column whose type differs."""
    partition_names = {name.lower() for name in table.layout.partition_names}
    return [
        (existing_column, column.data_type)
        for column in incoming_columns
        if (existing_column := table.definition.column(column.name))
        and column.name.lower() not in partition_names
        and column.data_type.lower()
        not in (existing_column.data_type.lower(), _VOID_TYPE)
    ]


def _resolve_widened_types(
    table: Table, incoming_columns: Iterable[ColumnDef]
) -> dict[str, str]:
    type_changes = find_type_changes(table, incoming_columns)
    type_pairs = [
        (existing_column.data_type, incoming_type)
        for existing_column, incoming_type in type_changes
    ]
    common_types = (
        _resolve_common_types(table.relation.spark, type_pairs) if type_pairs else []
    )
    widened_types = {}
    for (existing_column, incoming_type), common_type in zip(
        type_changes, common_types, strict=True
    ):
        if common_type is None:
            raise SchemaError(
                f"{table.relation}.{existing_column.name} is {existing_column.data_type} and cannot be widened to "
                f"take {incoming_type} without loss; cast the new values or rebuild the table"
            )
        if common_type != existing_column.data_type:
            widened_types[existing_column.name] = common_type
    return widened_types


def _resolve_common_types(
    spark: SparkSession, type_pairs: list[tuple[str, str]]
) -> list[str | None]:
    types_df = create_report_df(spark, type_pairs, "stored string, arriving string")
    return [
        type_name
        for (type_name,) in types_df.selectExpr(
            common_type_sql("stored", "arriving")
        ).collect()
    ]
