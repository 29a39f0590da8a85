"""Creating an empty table from a template, and inserting rows by column name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tablecraft.errors import RelationKindError, SchemaError
from tablecraft.tables.definition import EMPTY_SPEC, VIEW, TableSpec
from tablecraft.tables.publishing import open_table, replace_rows, require_table
from tablecraft.tables.relation import Relation
from tablecraft.tables.table import Table


def create_table_like(
    template: Relation | DataFrame, target: Relation, spec: TableSpec = EMPTY_SPEC
) -> Table:
    """Create an empty table with the template's columns, types and comments, if it does not exist.

    Layout, properties and lifecycle come from ``spec``, not from the template.
    """
    if isinstance(template, Relation):
        if template.kind() == VIEW:
            raise RelationKindError(
                f"{template} is a view and cannot be a table's template"
            )
        template = template.read()
    return open_table(target) or Table.create(target, spec.define(template))


def insert_into(rows: DataFrame, target: Relation, now: datetime | None = None) -> None:
    """Append rows to the target table using dynamic partitioning.

    Columns are matched by name, never by position. Columns that are not in the table are ignored.
    """
    _open_insert_target(rows, target).append(rows, now)


def insert_overwrite(
    rows: DataFrame, target: Relation, now: datetime | None = None
) -> None:
    """Like :func:`insert_into`, but overwrite the affected partitions, or the whole table if unpartitioned.

    ``rows`` may be derived from the target table itself.
    """
    overwrite(_open_insert_target(rows, target), rows, now)


def overwrite(table: Table, rows: DataFrame, now: datetime | None = None) -> None:
    """Overwrite the affected partitions of an open table, or the whole table if unpartitioned."""
    if table.layout.partition_by:
        table.overwrite_partitions(rows, now)
    else:
        replace_rows(table, rows, now)


def _open_insert_target(rows: DataFrame, target: Relation) -> Table:
    table = require_table(target)
    input_columns = {name.lower() for name in rows.columns}
    if missing_columns := [
        name for name in table.definition.names if name.lower() not in input_columns
    ]:
        raise SchemaError(f"the rows lack columns of {target}: {missing_columns}")
    return table
