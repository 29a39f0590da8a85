"""Crash-safe replacement of tables and views.

New data is first written in full to a staging table. The existing relation is then renamed to a
backup, the staging table is renamed to the target, and the backup is dropped. Every job opens its
target through :func:`open_table` or :func:`recover`, which clean up after any interrupted run.
These steps are not atomic, so a relation must have only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tablecraft.errors import (
    MissingRelationError,
    RelationKindError,
    NonDeterministicQueryError,
)
from tablecraft.session import resolve_run_time
from tablecraft.tables.definition import VIEW, Definition, TableSpec
from tablecraft.tables.partitions import Partition
from tablecraft.tables.relation import Relation
from tablecraft.tables.table import STAGING_SUFFIX, WRITTEN_AT_PROPERTY, Table

log = logging.getLogger(__name__)

# Suffixes of the work tables created in the target's schema while the target is being modified.
BACKUP_SUFFIX = "__tc_backup"
CHANGES_SUFFIX = "__tc_changes"
WORK_SUFFIXES = (STAGING_SUFFIX, BACKUP_SUFFIX, CHANGES_SUFFIX)

# Set on a fully written staging table while its rows are being copied into the target.
_COPY_IN_PROGRESS_PROPERTY = "tablecraft.copying"

AuditCallback = Callable[[DataFrame], None]
StepCallback = Callable[[str], None]


def log_step(step: str) -> None:
    """Log a completed step. This is the default progress callback for multi-step jobs."""
    log.debug("step done: %s", step)


def recover(target: Relation) -> None:
    """Roll back or complete an interrupted write to ``target``, and drop its work tables."""
    staging, backup, changes = map(target.with_suffix, WORK_SUFFIXES)
    work_tables = [
        relation for relation in (backup, staging, changes) if relation.exists()
    ]
    if not work_tables:
        return
    log.warning("recovering %s from an interrupted run", target)
    if backup in work_tables and not target.exists():
        backup.rename_to(target)
    definition = target.describe()
    if definition and definition.layout.partition_by:
        target.sync_partitions()
    if (
        definition
        and staging in work_tables
        and _COPY_IN_PROGRESS_PROPERTY in (staged := staging.describe()).properties
    ):
        staged = Table(staging, staged)
        _overwrite_from_staging(
            staged, Table(target, definition), _find_empty_partitions(staged)
        )
    for relation in work_tables:
        relation.drop()


def open_table(target: Relation) -> Table | None:
    """Recover and open a table for writing. Return ``None`` if it does not exist; raise if it is a view."""
    recover(target)
    definition = target.describe()
    if definition is None:
        return None
    if definition.kind == VIEW:
        raise RelationKindError(f"{target} is a view, but a table is needed")
    return Table(target, definition)


def require_table(target: Relation) -> Table:
    """Like :func:`open_table`, but raise if the table does not exist."""
    table = open_table(target)
    if table is None:
        raise MissingRelationError(f"{target} does not exist")
    return table


def stage_changes(df: DataFrame, target: Relation) -> Table:
    """Write incoming rows for an already opened ``target`` to a temporary table in the same schema.

    The caller must drop the table when done. If the run is interrupted, the table is dropped by the
    next run or when it expires.
    """
    definition = TableSpec(temporary=True).define(df)
    definition = definition.with_properties(
        {WRITTEN_AT_PROPERTY: resolve_run_time().isoformat()}
    )
    staged = Table.create(target.with_suffix(CHANGES_SUFFIX), definition)
    staged.write(df)
    return staged


def rebuild(
    df: DataFrame,
    target: Relation,
    definition: Definition,
    now: datetime | None = None,
    *,
    audit: AuditCallback | None = None,
) -> None:
    """Replace an already recovered ``target`` with a new table built from ``df`` and ``definition``.

    ``audit`` is called with the staged rows before they are published, and may raise to reject them.
    """
    staged = write_staging(df, target, definition, audit=audit)
    _record_full_write(staged, now)
    swap_in(target, definition, target.describe())


def replace_rows(
    table: Table,
    df: DataFrame,
    now: datetime | None = None,
    *,
    distributed: bool = False,
) -> None:
    """Overwrite all rows of a table, preserving its definition. ``df`` may read from the same table."""
    old_definition = table.definition
    if old_definition.reproducible:
        properties = {
            k: v
            for k, v in old_definition.properties.items()
            if k != WRITTEN_AT_PROPERTY
        }
        new_definition = replace(old_definition, properties=properties)
        _record_full_write(
            write_staging(df, table.relation, new_definition, distributed=distributed),
            now,
        )
        swap_in(table.relation, new_definition, old_definition)
    else:
        replace_in_place(table, df, None, now)


def replace_in_place(
    table: Table,
    df: DataFrame,
    partitions: Collection[Partition] | None,
    now: datetime | None = None,
    *,
    distributed: bool = False,
) -> set[Partition]:
    """Overwrite the given partitions (all if ``None``) with ``df`` and return the non-empty ones.

    A direct overwrite is half the work, but can lose a partition if the application crashes during
    the commit. The rows are therefore staged first, so recovery can retry the copy until it succeeds.
    A row in an unlisted partition fails the write, since it would overwrite that entire partition.
    """
    definition = Definition(table.definition.columns, table.layout)
    staged = write_staging(df, table.relation, definition, distributed=distributed)
    written_partitions = set()
    empty_partitions = set()
    if table.layout.partition_by:
        written_partitions = staged.partitions()
        if partitions is not None and not written_partitions.issubset(partitions):
            staged.relation.drop()
            raise NonDeterministicQueryError(
                "the rows changed while they were being written"
            )
        empty_partitions = (
            set(table.partitions() if partitions is None else partitions)
            - written_partitions
        )
    staged.add_partitions(empty_partitions)
    table.record_write(written_partitions, now)
    staged.relation.set_properties({_COPY_IN_PROGRESS_PROPERTY: "true"})
    _overwrite_from_staging(staged, table, empty_partitions)
    staged.relation.drop()
    return written_partitions


def write_staging(
    df: DataFrame,
    target: Relation,
    definition: Definition,
    *,
    audit: AuditCallback | None = None,
    distributed: bool = False,
) -> Table:
    """Write ``df`` to a staging table for ``target``. The table is dropped if the write or audit fails."""
    staged = Table.create(target.with_suffix(STAGING_SUFFIX), definition)
    try:
        staged.write(df, distributed=distributed)
        if audit:
            audit(staged.read())
    except Exception:
        staged.relation.drop()
        raise
    return staged


def swap_in(
    target: Relation, new_definition: Definition, old_definition: Definition | None
) -> None:
    """Rename the staged table or view to ``target``, replacing any existing table or view."""
    backup = target.with_suffix(BACKUP_SUFFIX)
    try:
        if old_definition:
            target.rename_to(backup, old_definition)
        target.with_suffix(STAGING_SUFFIX).rename_to(target, new_definition)
    except Exception:
        recover(target)
        raise
    if old_definition:
        target.spark.sql(f"DROP {old_definition.kind} {backup}")


def _record_full_write(table: Table, now: datetime | None) -> None:
    table.record_write(table.partitions() if table.expires_by_partition else (), now)


def _find_empty_partitions(table: Table) -> set[Partition]:
    return (
        table.partitions() - table.partitions_of(table.read())
        if table.layout.partition_by
        else set()
    )


def _overwrite_from_staging(
    staged: Table, table: Table, empty_partitions: Collection[Partition]
) -> None:
    """Overwrite the table with the staged rows, and drop the partitions that are empty in staging."""
    table.write(staged.read(), overwrite=True, distributed=True)
    table.drop_partitions(empty_partitions)
    staged.relation.unset_properties([_COPY_IN_PROGRESS_PROPERTY])
