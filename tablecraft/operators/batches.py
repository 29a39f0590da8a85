"""Load patterns built on incremental loads: exactly-once appends, validated loads and summary refreshes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tablecraft.errors import ConfigError
from tablecraft.functions.sqltext import Names
from tablecraft.operators.incremental import load_incremental
from tablecraft.operators.models import build_table
from tablecraft.operators.strategies import AppendNew, Merge, Strategy
from tablecraft.session import reused, resolve_run_time
from tablecraft.sources.deliveries import split_deliveries
from tablecraft.tables.definition import EMPTY_SPEC, TableSpec
from tablecraft.tables.inserts import create_table_like
from tablecraft.tables.layout import Layout
from tablecraft.tables.publishing import (
    StepCallback,
    log_step,
    open_table,
    stage_changes,
)
from tablecraft.tables.relation import Relation

LANDED_EVENT = "landed"
_STALE_SUMMARY_PROPERTY = "tablecraft.behind_detail"


def append_batches(
    source_df: DataFrame,
    target: Relation,
    batch_column: str,
    spec: TableSpec = EMPTY_SPEC,
    *,
    on_step: StepCallback = log_step,
) -> list:
    """Append each source batch exactly once, even if the load is interrupted and restarted.

    Each batch is staged, published as its own partition, and then recorded in the table's ledger.
    A restart skips the recorded batches. A batch that was published but not recorded overwrites
    its own partition, so no rows are duplicated. ``on_step`` is called with ``staged``,
    ``published`` and ``recorded`` for each batch.

    Returns:
        The ``batch_column`` values of the batches loaded by this call.
    """
    if batch_column not in spec.layout.partition_names:
        layout = replace(
            spec.layout, partition_by=(batch_column, *spec.layout.partition_by)
        )
        spec = replace(spec, layout=layout)
    table = create_table_like(source_df, target, spec)
    if batch_column not in table.layout.partition_names:
        raise ConfigError(
            f"{target} must be partitioned by {batch_column} to take whole batches"
        )
    needs_no_shuffle = table.layout == Layout(partition_by=batch_column)
    ledger = table.ledger(for_writing=True)
    loaded_batches = []
    recorded_batches = ledger.latest(LANDED_EVENT)
    for batch in split_deliveries(source_df, batch_column):
        ledger_key = (None if batch.value is None else str(batch.value),)
        if ledger_key in recorded_batches:
            continue
        staged = stage_changes(batch.rows, target)
        on_step("staged")
        table.overwrite_partitions(staged.read(), distributed=needs_no_shuffle)
        on_step("published")
        ledger.record(LANDED_EVENT, [ledger_key], resolve_run_time())
        staged.relation.drop()
        on_step("recorded")
        loaded_batches.append(batch.value)
    return loaded_batches


def load_checked(
    checked_df: DataFrame,
    target: Relation,
    strategy: Strategy,
    spec: TableSpec = EMPTY_SPEC,
    *,
    quarantine: Relation,
    row_key: Names,
) -> None:
    """Load the rows whose ``reason`` is null, and append the rest to a quarantine table.

    ``checked_df`` is the output of :func:`tablecraft.operators.checks.add_failure_reason`. ``row_key``
    uniquely identifies a source row, so replaying a batch does not quarantine its rows twice.
    """
    with reused(checked_df):
        load_incremental(
            checked_df.filter("reason IS NOT NULL"), quarantine, AppendNew(row_key)
        )
        load_incremental(
            checked_df.filter("reason IS NULL").drop("reason"), target, strategy, spec
        )


def merge_and_summarise(
    batch_df: DataFrame,
    detail: Relation,
    merge: Merge,
    *,
    partition_by: Names,
    summary: Relation,
    summarise: Callable[[DataFrame], DataFrame],
    now: datetime | None = None,
) -> None:
    """Merge a batch into a detail table, and refresh the changed partitions of its summary table.

    Both tables use the same partitioning, and ``summarise`` must group by the partition columns.
    Changed partitions are recomputed from the detail table, so measures such as distinct counts
    stay exact. The summary is flagged as stale until the refresh completes. If an interrupted run
    leaves the flag set, the next run rebuilds the entire summary.
    """
    spec = TableSpec(Layout(partition_by=partition_by))
    table = open_table(summary)
    if table:
        summary.set_properties({_STALE_SUMMARY_PROPERTY: "true"})
    changes = load_incremental(batch_df, detail, merge, spec, now=now)
    if (
        table is None
        or changes is None
        or _STALE_SUMMARY_PROPERTY in table.definition.properties
    ):
        build_table(summarise(detail.read()), summary, spec, now=now)
        return
    if changes.rewritten:
        summary_df = summarise(open_table(detail).read(changes.rewritten))
        table.overwrite_partitions(summary_df, now, partitions=changes.rewritten)
    table.drop_partitions(changes.dropped)
    summary.unset_properties([_STALE_SUMMARY_PROPERTY])
