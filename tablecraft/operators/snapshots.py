"""The snapshot job: merge source changes into an SCD Type 2 history table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tablecraft.errors import SchemaError
from tablecraft.operators.models import model_rows
from tablecraft.operators.sql_models import Query
from tablecraft.operators.versioning import (
    CHANGE_TYPE,
    HISTORY_COLUMNS,
    Snapshot,
    SourceKeys,
    compute_change_set,
    close_versions,
    get_versions_to_close,
    build_initial_versions,
    get_new_versions,
)
from tablecraft.session import reused, resolve_run_time
from tablecraft.tables.definition import EMPTY_SPEC, TableSpec
from tablecraft.tables.docs import persist_metadata
from tablecraft.tables.evolution import evolve
from tablecraft.tables.layout import Layout
from tablecraft.tables.publishing import (
    StepCallback,
    log_step,
    open_table,
    rebuild,
    replace_in_place,
    replace_rows,
    stage_changes,
)
from tablecraft.tables.relation import Relation
from tablecraft.tables.table import Table

log = logging.getLogger(__name__)

# Set on a history table that was created from unique keys, and so has at most one open version per key.
UNIQUE_KEYS_PROPERTY = "tablecraft.unique_keys"

# Set on a history table in which every key still has an open version that is later than all its closed ones.
# A new version starts even later, so its id cannot collide with an existing one.
NO_CLOSED_KEYS_PROPERTY = "tablecraft.no_closed_keys"

# Optional partition column for a history table: the date of the run that closed the version.
CLOSED_ON_COLUMN = "scd_closed_on"
PARTITION_BY_CLOSED_ON_SPEC = TableSpec(Layout(partition_by=CLOSED_ON_COLUMN))


@dataclass(frozen=True)
class ChangeCounts:
    """The number of changes of each type staged by a run."""

    insert: int
    update: int
    delete: int


def run_snapshot(
    source: DataFrame | Query,
    target: Relation,
    snapshot: Snapshot,
    spec: TableSpec = EMPTY_SPEC,
    *,
    now: datetime | None = None,
    on_step: StepCallback = log_step,
) -> ChangeCounts | None:
    """Record the current state of the source in the history table ``target``.

    The first run creates the table. Later runs write the change set to a staging table, evolve the
    schema by adding and widening columns, merge the changes by version id and drop the staging table.
    A column dropped from the source is retained, and is null in new versions. Runs are idempotent,
    including retries after an interruption. ``on_step`` is called with ``staged`` and ``merged``.

    Closing a version rewrites its partition, or the whole table if it is unpartitioned. Partitioning a long
    history by ``CLOSED_ON_COLUMN``, as ``PARTITION_BY_CLOSED_ON_SPEC`` does, moves closed versions to
    separate partitions. Runs on later days then rewrite only open versions, and do not read the closed
    partitions until a deleted key has been closed.

    Returns:
        The staged change counts by type, or ``None`` if this run created the table.
    """
    now = resolve_run_time(now)
    table = _open_history(target)
    with model_rows(target.spark, source) as source_df:
        snapshot.validate_columns(source_df)
        if table is None:
            _create_history(source_df, target, snapshot, spec, now)
            return None
        has_unique_keys = UNIQUE_KEYS_PROPERTY in table.definition.properties
        with _validate_and_cache_source(source_df, snapshot):
            changes_df = compute_change_set(
                source_df,
                _read_open_partitions(table),
                snapshot,
                now,
                one_open_per_key=has_unique_keys,
            )
            staging_table, counts = _stage_and_count_changes(changes_df, target)
    on_step("staged")
    table = persist_metadata(evolve(table, spec.columns_for(source_df.schema)), spec)
    if not snapshot.keeps_one_open:
        table = _unset_invalidated_properties(
            table, UNIQUE_KEYS_PROPERTY, NO_CLOSED_KEYS_PROPERTY
        )
    elif counts.delete:
        table = _unset_invalidated_properties(table, NO_CLOSED_KEYS_PROPERTY)
    _merge_changes(table, staging_table.read(), counts, now)
    on_step("merged")
    staging_table.relation.drop()
    log.info("snapshot %s: %s", target, counts)
    return counts


@contextmanager
def _validate_and_cache_source(source: DataFrame, snapshot: Snapshot) -> Iterator[None]:
    """If key validation is enabled, validate the source keys and cache the source for the duration of the block."""
    with (
        reused(source) if snapshot.source_keys == SourceKeys.VALIDATE else nullcontext()
    ):
        snapshot.validate_keys(source)
        yield


def _open_history(target: Relation) -> Table | None:
    table = open_table(target)
    if table and (
        missing_cols := [c for c in HISTORY_COLUMNS if not table.definition.column(c)]
    ):
        raise SchemaError(f"{target} is not a history: it lacks {missing_cols}")
    return table


def _create_history(
    source: DataFrame,
    target: Relation,
    snapshot: Snapshot,
    spec: TableSpec,
    now: datetime,
) -> None:
    versions_df = build_initial_versions(source, snapshot, now)
    if CLOSED_ON_COLUMN in spec.layout.partition_names:
        versions_df = versions_df.selectExpr("*", f"date(NULL) AS {CLOSED_ON_COLUMN}")
    properties = (
        dict.fromkeys((UNIQUE_KEYS_PROPERTY, NO_CLOSED_KEYS_PROPERTY), "true")
        if snapshot.keeps_one_open
        else {}
    )
    definition = spec.define(versions_df).with_properties(properties)
    if set(spec.layout.partition_names) <= {CLOSED_ON_COLUMN}:
        rebuild(versions_df, target, definition, now, audit=snapshot.validate_keys)
        return
    # Validate before writing: an empty partition value is read back from the staged files as null.
    with _validate_and_cache_source(versions_df, snapshot):
        rebuild(versions_df, target, definition, now)


def _unset_invalidated_properties(table: Table, *property_names: str) -> Table:
    """Unset the table properties that the upcoming merge will invalidate."""
    if table.definition.properties.keys().isdisjoint(property_names):
        return table
    table.relation.unset_properties(property_names)
    return Table(table.relation, table.relation.describe())


def _stage_and_count_changes(
    changes_df: DataFrame, target: Relation
) -> tuple[Table, ChangeCounts]:
    """Write the change set to a staging table, counting rows by change type during the write."""
    observation = Observation()
    change_types = ("insert", "update", "delete")
    count_exprs = (
        expr(f"count_if({CHANGE_TYPE} = '{change_type}') AS `{change_type}`")
        for change_type in change_types
    )
    staging_table = stage_changes(changes_df.observe(observation, *count_exprs), target)
    return staging_table, ChangeCounts(**observation.get)


def _merge_changes(
    table: Table, changes_df: DataFrame, counts: ChangeCounts, now: datetime
) -> None:
    """Apply the changes with the smallest possible write: no-op, append, partition overwrite or full overwrite."""
    new_versions_df = get_new_versions(
        table.read(),
        changes_df,
        ids_are_new=NO_CLOSED_KEYS_PROPERTY in table.definition.properties,
    )
    if not (counts.update or counts.delete):
        if counts.insert:
            table.append(new_versions_df, now)
    elif not table.layout.partition_by:
        replace_rows(
            table,
            close_versions(table.read(), changes_df).unionByName(
                table.align(new_versions_df)
            ),
            now,
        )
    else:
        _merge_partitions(table, changes_df, table.align(new_versions_df), now)


def _merge_partitions(
    table: Table, changes_df: DataFrame, new_versions_df: DataFrame, now: datetime
) -> None:
    """Rewrite the partitions that contain versions being closed or that receive new or newly closed versions."""
    closed_on_exprs = {}
    if CLOSED_ON_COLUMN in table.layout.partition_names:
        closed_on_exprs[CLOSED_ON_COLUMN] = expr(
            f"if(valid_to IS NULL, NULL, DATE '{now.date()}')"
        )
    if table.layout.partition_names == (CLOSED_ON_COLUMN,):
        affected_partitions = {(None,), (str(now.date()),)}
    else:
        # Emit each closing version in both its open and closed state to find its old and new partitions.
        closing_df = (
            _read_open_partitions(table)
            .filter("valid_to IS NULL")
            .join(get_versions_to_close(changes_df), "scd_id")
        )
        closing_df = closing_df.withColumn(
            "valid_to", expr("explode(array(NULL, _closed_at))")
        ).drop("_closed_at")
        affected_partitions = table.partitions_of(
            new_versions_df.unionByName(closing_df.withColumns(closed_on_exprs))
        )
    existing_df = close_versions(
        table.read(affected_partitions), changes_df
    ).withColumns(closed_on_exprs)
    skip_shuffle = table.layout == PARTITION_BY_CLOSED_ON_SPEC.layout
    replace_in_place(
        table,
        existing_df.unionByName(new_versions_df),
        affected_partitions,
        now,
        distributed=skip_shuffle,
    )


def _read_open_partitions(table: Table) -> DataFrame:
    """Read the history table, pruning the partitions that contain only closed versions."""
    return (
        table.read().filter(f"{CLOSED_ON_COLUMN} IS NULL")
        if CLOSED_ON_COLUMN in table.layout.partition_names
        else table.read()
    )
