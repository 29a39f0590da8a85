"""Retention: dropping tables and partitions whose last write is older than their lifecycle."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from tablecraft.session import resolve_run_time
from tablecraft.tables.definition import TABLE
from tablecraft.tables.partitions import Partition
from tablecraft.tables.publishing import BACKUP_SUFFIX, open_table, replace_rows
from tablecraft.tables.relation import Schema
from tablecraft.tables.table import STAGING_SUFFIX, WRITTEN_EVENT, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpiredTable:
    """A table past its retention period. If ``partitions`` is set, only those partitions have expired."""

    table: Table
    partitions: frozenset[Partition] | None = None


def find_overdue(schema: Schema, now: datetime | None = None) -> list[ExpiredTable]:
    """Return the tables and partitions that :func:`expire` would drop, using only the catalog and ledgers.

    A table or partition expires once the time since its last write strictly exceeds its lifecycle.
    Views never expire, nor does anything without a lifecycle or a recorded write. For a partitioned
    table, only the partitions expire and the table itself is kept.
    """
    now = resolve_run_time(now)
    expired_tables = []
    for relation in schema.relations():
        # Backup and staging tables may hold the only copy of the data after an interrupted table swap.
        if relation.name.endswith((BACKUP_SUFFIX, STAGING_SUFFIX)):
            continue
        definition = relation.describe()
        if (
            not definition
            or definition.kind != TABLE
            or definition.lifecycle_days is None
        ):
            continue
        table = Table(relation, definition)
        if not table.expires_by_partition:
            if _is_expired(table, table.written_at(), now):
                expired_tables.append(ExpiredTable(table))
            continue
        last_write_times = table.ledger().latest(WRITTEN_EVENT)
        if expired_partitions := frozenset(
            p
            for p in table.partitions()
            if _is_expired(table, last_write_times.get(p), now)
        ):
            expired_tables.append(ExpiredTable(table, expired_partitions))
    return expired_tables


def expire(schema: Schema, now: datetime | None = None) -> list[ExpiredTable]:
    """Drop the schema's expired tables and partitions through the catalog, and return what was dropped.

    When partitions are dropped, the table's ledger is also compacted to its latest entries.
    """
    expired_tables = find_overdue(schema, now)
    for expired in expired_tables:
        if expired.partitions is None:
            expired.table.relation.drop()
            log.info("expired %s", expired.table.relation)
        else:
            expired.table.drop_partitions(expired.partitions)
            ledger = expired.table.ledger()
            replace_rows(open_table(ledger.relation), ledger.latest_entries())
            log.info(
                "expired %d partitions of %s",
                len(expired.partitions),
                expired.table.relation,
            )
    return expired_tables


def _is_expired(table: Table, last_write_time: datetime | None, now: datetime) -> bool:
    return last_write_time is not None and now - last_write_time > timedelta(
        days=table.definition.lifecycle_days
    )
