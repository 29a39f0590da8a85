"""``foreachBatch`` sinks that apply each micro-batch to a target table.

Spark may replay the last micro-batch after a restart, so every sink here is idempotent. All state
is stored in tables, so there is no need for a watermark that drops late rows to bound the size of
a state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tablecraft.errors import ConfigError, LateArrivingDataError
from tablecraft.functions.sqltext import Names, normalize_names, quote, quote_all
from tablecraft.operators.incremental import load_incremental
from tablecraft.operators.snapshots import run_snapshot
from tablecraft.operators.strategies import Append, Overwrite, Strategy
from tablecraft.operators.versioning import Snapshot
from tablecraft.session import resolve_run_time
from tablecraft.sources.deliveries import Delivery, split_deliveries
from tablecraft.tables.definition import EMPTY_SPEC, TableSpec
from tablecraft.tables.layout import Layout
from tablecraft.tables.publishing import open_table, rebuild, require_table
from tablecraft.tables.relation import Relation
from tablecraft.tables.table import Table

LAST_EXTRACT_PROPERTY = "tablecraft.last_extract"
LAST_MICRO_BATCH_PROPERTY = "tablecraft.last_micro_batch"

_MICRO_BATCH_COLUMN = "tc_micro_batch"
_PARTITION_BY_MICRO_BATCH_SPEC = TableSpec(Layout(partition_by=_MICRO_BATCH_COLUMN))


@dataclass(frozen=True)
class Sink(ABC):
    """Base class for ``foreachBatch`` callables that apply micro-batches to ``target``."""

    target: Relation

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write(batch_df, batch_id, self.target.in_session(batch_df.sparkSession))

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int, target: Relation) -> None:
        """Apply one micro-batch. ``target`` is bound to the stream's session."""


@dataclass(frozen=True)
class IncrementalSink(Sink):
    """Loads each micro-batch using an incremental strategy.

    ``AppendNew`` writes each row exactly once, and ``Merge`` with ``only_newer`` keeps the latest row
    per key. In both cases, the result is independent of arrival order and micro-batch boundaries.
    """

    strategy: Strategy
    spec: TableSpec = EMPTY_SPEC

    def __post_init__(self) -> None:
        if isinstance(self.strategy, Append):
            raise ConfigError(
                "Append would double a repeated micro-batch; use AppendNew"
            )

    def write(self, batch_df: DataFrame, batch_id: int, target: Relation) -> None:
        load_incremental(batch_df, target, self.strategy, self.spec)


@dataclass(frozen=True)
class SnapshotSink(Sink):
    """Runs a snapshot for each extract in a micro-batch, oldest first.

    Extracts must arrive complete and in chronological order. The ``extracted_at`` column identifies each
    extract and provides its run time, and ``source`` transforms an extract's rows into the snapshot source.
    The history table records the last processed extract and the micro-batch that contained it. Only a replay
    of that micro-batch may contain the same or earlier extracts. In any other micro-batch, they indicate a split
    or out-of-order extract and fail the stream with :class:`LateArrivingDataError`. If extracts can span
    micro-batches, use :class:`BufferedSnapshotSink`.
    """

    snapshot: Snapshot
    extracted_at: str
    source: Callable[[DataFrame], DataFrame]
    spec: TableSpec = EMPTY_SPEC

    def write(self, batch_df: DataFrame, batch_id: int, target: Relation) -> None:
        table = open_table(target)
        properties = table.definition.properties if table else {}
        last_extract_time = properties.get(LAST_EXTRACT_PROPERTY, "")
        batch_key = f"{_get_stream_id(target)}/{batch_id}"
        extracts = self._extracts(batch_df)
        if not extracts and table is None:
            # Only run this to create the history table: on an existing one, an empty source could close every version.
            run_snapshot(
                self.source(batch_df.filter("false")), target, self.snapshot, self.spec
            )
        for extract in extracts:
            run_time = resolve_run_time(extract.value)
            if run_time.isoformat() > last_extract_time:
                run_snapshot(
                    self.source(extract.rows),
                    target,
                    self.snapshot,
                    self.spec,
                    now=run_time,
                )
                target.set_properties(
                    {
                        LAST_EXTRACT_PROPERTY: run_time.isoformat(),
                        LAST_MICRO_BATCH_PROPERTY: batch_key,
                    }
                )
            elif properties.get(LAST_MICRO_BATCH_PROPERTY) != batch_key:
                raise LateArrivingDataError(
                    f"{target} has taken in the extracts up to {last_extract_time}, but gets more rows of {run_time}"
                )

    def _extracts(self, df: DataFrame) -> list[Delivery]:
        return [
            extract
            for extract in split_deliveries(df, self.extracted_at)
            if extract.value is not None
        ]


@dataclass(frozen=True)
class BufferedSnapshotSink(SnapshotSink):
    """A :class:`SnapshotSink` for extracts that span any number of micro-batches.

    Snapshotting a partial extract would treat all missing keys as deleted. Rows are therefore buffered in the
    ``waiting`` table until their extract is complete, that is, until a later extract starts or :meth:`finish` is
    called. Extracts must still arrive in chronological order. Rows for a superseded or finished extract fail the
    stream with :class:`LateArrivingDataError` before any part of their micro-batch is written.
    """

    waiting: Relation = field(kw_only=True)

    def write(self, batch_df: DataFrame, batch_id: int, target: Relation) -> None:
        extracts = self._extracts(batch_df)
        if not extracts:
            super().write(batch_df, batch_id, target)
            return
        batch_key = f"{_get_stream_id(target)}-{batch_id}"
        buffer_relation = self.waiting.in_session(target.spark)
        buffer_table = self._open_waiting(target)
        if not (buffer_table and (batch_key,) in buffer_table.partitions()):
            self._require_in_order(extracts[0], buffer_table, target)
        valid_df = batch_df.filter(f"{quote(self.extracted_at)} IS NOT NULL")
        load_incremental(
            valid_df.withColumn(_MICRO_BATCH_COLUMN, lit(batch_key)),
            buffer_relation,
            Overwrite(),
            _PARTITION_BY_MICRO_BATCH_SPEC,
        )
        buffer_table = require_table(buffer_relation)
        *complete_extracts, latest_extract = self._extracts(buffer_table.read())
        self._take_in(complete_extracts, target)
        buffer_table.drop_partitions(
            buffer_table.partitions() - buffer_table.partitions_of(latest_extract.rows)
        )

    def finish(self) -> None:
        """Flush the latest buffered extract. Call this only once it has fully arrived and the stream is stopped."""
        if buffer_table := self._open_waiting(self.target):
            self._take_in(self._extracts(buffer_table.read()), self.target)

    def _open_waiting(self, target: Relation) -> Table | None:
        """Open the buffer table, if it exists, and refresh it to pick up writes from other sessions."""
        buffer_table = open_table(self.waiting.in_session(target.spark))
        if buffer_table:
            target.spark.catalog.refreshTable(str(self.waiting))
        return buffer_table

    def _require_in_order(
        self, oldest_extract: Delivery, buffer_table: Table | None, target: Relation
    ) -> None:
        is_superseded = buffer_table and any(
            extract.value > oldest_extract.value
            for extract in self._extracts(buffer_table.read())
        )
        if is_superseded or resolve_run_time(
            oldest_extract.value
        ).isoformat() <= _get_last_extract_time(target):
            raise LateArrivingDataError(
                f"{target} has moved past the extract of {oldest_extract.value}, but gets more rows of it"
            )

    def _take_in(self, extracts: list[Delivery], target: Relation) -> None:
        for extract in extracts:
            run_time = resolve_run_time(extract.value)
            if run_time.isoformat() > _get_last_extract_time(target):
                run_snapshot(
                    self.source(extract.rows.drop(_MICRO_BATCH_COLUMN)),
                    target,
                    self.snapshot,
                    self.spec,
                    now=run_time,
                )
                target.set_properties({LAST_EXTRACT_PROPERTY: run_time.isoformat()})


@dataclass(frozen=True)
class TotalsSink(Sink):
    """Adds each micro-batch's counts to the running totals per ``key``.

    ``count`` transforms a micro-batch into the key columns and the measures to sum. The updated totals
    and the batch ID are committed together, so a replayed micro-batch is detected and skipped. Batch IDs
    are tracked per stream, so a stream started from a new checkpoint is not mistaken for a replay.
    """

    key: Names
    count: Callable[[DataFrame], DataFrame]

    def write(self, batch_df: DataFrame, batch_id: int, target: Relation) -> None:
        last_batch_property = f"{LAST_MICRO_BATCH_PROPERTY}.{_get_stream_id(target)}"
        table = open_table(target)
        if (
            table
            and int(table.definition.properties.get(last_batch_property, -1))
            >= batch_id
        ):
            return
        counts_df = self.count(batch_df)
        if table:
            counts_df = counts_df.unionByName(table.read())
        measures = quote_all(
            name for name in counts_df.columns if name not in normalize_names(self.key)
        )
        totals_df = counts_df.groupBy(*quote_all(self.key)).agg(
            *(expr(f"sum({name}) AS {name}") for name in measures)
        )
        definition = table.definition if table else EMPTY_SPEC.define(totals_df)
        rebuild(
            totals_df,
            target,
            definition.with_properties({last_batch_property: str(batch_id)}),
        )


def _get_last_extract_time(target: Relation) -> str:
    """Return the timestamp of the last extract applied to a history table, or an empty string if none."""
    table = open_table(target)
    return table.definition.properties.get(LAST_EXTRACT_PROPERTY, "") if table else ""


def _get_stream_id(target: Relation) -> str | None:
    """Return the streaming query ID, which is stable across restarts from the same checkpoint."""
    return target.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
