"""Incremental models: the first run creates the table, and each later run loads a batch into it."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame

from tablecraft.errors import SchemaError
from tablecraft.functions.sqltext import quote, text_literal, value_literal
from tablecraft.operators.contracts import Contract
from tablecraft.operators.models import model_rows
from tablecraft.operators.sql_models import Query
from tablecraft.operators.strategies import Strategy
from tablecraft.session import reused, resolve_run_time
from tablecraft.tables.definition import EMPTY_SPEC, VIEW, Definition, TableSpec
from tablecraft.tables.docs import persist_metadata
from tablecraft.tables.evolution import evolve, find_type_changes, widen_columns
from tablecraft.tables.publishing import rebuild, recover
from tablecraft.tables.relation import Relation
from tablecraft.tables.table import Table
from tablecraft.tables.upserts import PartitionChanges

WATERMARK_PROPERTY = "tablecraft.last_mark"


class SchemaChange(StrEnum):
    """Policy for a batch whose schema differs from the table's.

    ``EVOLVE`` adds new columns and ``IGNORE`` drops them. Both widen types as needed and fill
    missing columns with null. ``FAIL`` raises an error on any difference.
    """

    EVOLVE = "evolve"
    IGNORE = "ignore"
    FAIL = "fail"


@dataclass(frozen=True)
class Cursor:
    """Filter a batch to the rows past the table's high watermark, its maximum value in ``column``.

    Without ``lookback``, a row must be strictly after the watermark. With it, a row must be at or after
    the watermark minus the lookback. That picks up late-arriving rows, so use it with a merge strategy.
    """

    column: str
    lookback: timedelta | int | None = None

    def admit(self, df: DataFrame, target: Relation) -> DataFrame:
        """Filter ``df`` by the watermark, inlined as a literal so that Spark can push the predicate down."""
        column = quote(self.column)
        watermark = self._mark(target)
        if watermark is None:
            return df.filter(f"{column} IS NOT NULL")
        if self.lookback is None:
            return df.filter(f"{column} > {watermark}")
        lookback = self.lookback
        if isinstance(lookback, timedelta):
            lookback = f"INTERVAL '{lookback.total_seconds():.6f}' SECOND"
        return df.filter(f"{column} >= {watermark} - {lookback}")

    def _mark(self, target: Relation) -> str | None:
        """Save the table's watermark and return it as a SQL literal, or ``None`` if the column has no values.

        The scan starts at the previous run's watermark, so Parquet statistics can skip older files. The
        saved watermark is only a hint: if no row is at or above it any more, the whole column is scanned.
        """
        column = quote(self.column)
        hint = target.describe().properties.get(WATERMARK_PROPERTY)
        target_df = target.read().select(column)
        data_type = target_df.schema[0].dataType
        scans = [target_df]
        if hint is not None:
            scans.insert(
                0,
                target_df.filter(
                    f"{column} >= try_cast({text_literal(hint)} AS {data_type.simpleString()})"
                ),
            )
        for scan_df in scans:
            [(watermark,)] = scan_df.selectExpr(f"max({column})").collect()
            if watermark is not None:
                target.set_properties({WATERMARK_PROPERTY: str(watermark)})
                return value_literal(watermark, data_type)
        return None


def load_incremental(
    model: DataFrame | Query,
    target: Relation,
    strategy: Strategy,
    spec: TableSpec = EMPTY_SPEC,
    *,
    cursor: Cursor | None = None,
    on_schema_change: SchemaChange | str = SchemaChange.EVOLVE,
    contract: Contract | None = None,
    full_refresh: bool = False,
    now: datetime | None = None,
) -> PartitionChanges | None:
    """Load a model's rows into a table using ``strategy``.

    The table is built from scratch if it does not exist, if the target is currently a view, or on a
    full refresh. Otherwise it keeps its layout and metadata, even if ``spec`` omits them.

    Returns:
        The changed partitions after a merge into a partitioned table, otherwise ``None``.
    """
    now = resolve_run_time(now)
    on_schema_change = SchemaChange(on_schema_change)
    table = get_existing_table(target, full_refresh=full_refresh)
    with model_rows(target.spark, model) as df:
        if contract:
            df, spec = contract.shape(df, spec)
        if table is None:
            _create_table_from_batch(
                strategy.prepare(df, None),
                target,
                spec.define(df),
                strategy,
                contract,
                now,
            )
            return None
        if cursor:
            df = cursor.admit(df, target)
            table = Table(target, target.describe())
        batch_df = strategy.prepare(df, table)
        with (
            reused(batch_df)
            if strategy.rereads_batch or _needs_validation_scan(strategy, contract)
            else nullcontext()
        ):
            _validate_batch(batch_df, strategy, contract)
            table = _apply_schema_changes(table, batch_df, spec, on_schema_change)
            return strategy.apply(batch_df, persist_metadata(table, spec), now)


def get_existing_table(target: Relation, *, full_refresh: bool = False) -> Table | None:
    """Return the table that an incremental run would load into, or ``None`` if it would build a new one."""
    recover(target)
    definition = None if full_refresh else target.describe()
    return Table(target, definition) if definition and definition.kind != VIEW else None


def _needs_validation_scan(strategy: Strategy, contract: Contract | None) -> bool:
    """Return whether validating a batch requires scanning its rows."""
    return strategy.checks_batch or bool(contract and contract.not_null)


def _validate_batch(
    batch_df: DataFrame, strategy: Strategy, contract: Contract | None
) -> None:
    strategy.validate(batch_df)
    if contract:
        contract.check_values(strategy.rows_to_store(batch_df))


def _create_table_from_batch(
    batch_df: DataFrame,
    target: Relation,
    definition: Definition,
    strategy: Strategy,
    contract: Contract | None,
    now: datetime,
) -> None:
    """Create a table from a batch, computing the batch only once.

    Validation runs on the staged files instead of the batch, unless the two could differ: staged files
    exclude delete records, and read an empty partition value back as null.
    """
    output_df = strategy.rows_to_store(batch_df)
    if output_df is batch_df and not definition.layout.partition_by:
        rebuild(
            batch_df,
            target,
            definition,
            now,
            audit=lambda df: _validate_batch(df, strategy, contract),
        )
        return
    with (
        reused(batch_df)
        if _needs_validation_scan(strategy, contract)
        else nullcontext()
    ):
        _validate_batch(batch_df, strategy, contract)
        rebuild(output_df, target, definition, now)


def _apply_schema_changes(
    table: Table, batch_df: DataFrame, spec: TableSpec, policy: SchemaChange
) -> Table:
    incoming_columns = spec.columns_for(batch_df.schema)
    batch_names = set(map(str.lower, batch_df.columns))
    if missing_columns := [
        name for name in table.layout.partition_names if name.lower() not in batch_names
    ]:
        raise SchemaError(
            f"the batch lacks the partition columns {missing_columns} of {table.relation}"
        )
    if policy is SchemaChange.EVOLVE:
        return evolve(table, incoming_columns)
    if policy is SchemaChange.IGNORE:
        return widen_columns(table, incoming_columns)
    mismatched_columns = batch_names ^ set(map(str.lower, table.definition.names))
    mismatched_columns |= {
        existing.name for existing, _ in find_type_changes(table, incoming_columns)
    }
    if mismatched_columns:
        raise SchemaError(
            f"the batch and {table.relation} differ in {sorted(mismatched_columns)}"
        )
    return table
