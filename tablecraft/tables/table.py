"""Reads and in-place writes for catalog tables."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.errors import ConfigError
from tablecraft.functions.datatypes import is_string_type
from tablecraft.functions.sqltext import quote
from tablecraft.session import reused, resolve_run_time, settings, make_unique_name
from tablecraft.tables.definition import (
    LIFECYCLE_PROPERTY,
    OVERWRITE_MODE_OPTION,
    TEMPORARY_PROPERTY,
    Definition,
)
from tablecraft.tables.layout import Layout
from tablecraft.tables.ledger import LEDGER_TABLE, Ledger
from tablecraft.tables.partitions import (
    Partition,
    distinct_partitions,
    partition_filter_sql,
    parse_partition,
    partition_clause,
)
from tablecraft.tables.relation import Relation

WRITTEN_AT_PROPERTY = "tablecraft.written_at"
LEDGER_ID_PROPERTY = "tablecraft.ledger_id"
WRITTEN_EVENT = "written"

# Suffix of the staging table that holds new data before it is published.
STAGING_SUFFIX = "__tc_staging"

# Without this, AQE skips skew join optimization whenever it would introduce an extra shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class Table:
    """A table reference and a snapshot of its definition, taken when the table was opened."""

    relation: Relation
    definition: Definition

    @classmethod
    def create(cls, relation: Relation, definition: Definition) -> Table:
        """Create an empty table."""
        relation.spark.sql(definition.create_sql(str(relation)))
        return cls(relation, definition)

    @property
    def layout(self) -> Layout:
        return self.definition.layout

    @property
    def expires_by_partition(self) -> bool:
        """Whether the table has a lifecycle that applies per partition. Temporary tables expire as a whole."""
        properties = self.definition.properties
        has_lifecycle = (
            LIFECYCLE_PROPERTY in properties and TEMPORARY_PROPERTY not in properties
        )
        return has_lifecycle and bool(self.layout.partition_by)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.relation.spark.table(str(self.relation))
        return (
            df if partitions is None else df.filter(self._in_partitions_sql(partitions))
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.relation.spark.sql(
            f"SHOW PARTITIONS {self.relation}"
        ).collect()
        return {parse_partition(path) for (path,) in partition_rows}

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that ``rows`` would be written to."""
        return distinct_partitions(self.align(rows), self.layout.partition_names)

    def written_at(self, partition: Partition = ()) -> datetime | None:
        """Return the last write time of the table, or of a partition if the table has a lifecycle."""
        if partition:
            return self.ledger().latest(WRITTEN_EVENT).get(partition)
        timestamp = self.definition.properties.get(WRITTEN_AT_PROPERTY)
        return datetime.fromisoformat(timestamp) if timestamp else None

    def ledger(self, *, for_writing: bool = False) -> Ledger:
        """Return the table's ledger. A staging table uses the ledger table of its target."""
        table_id = self.definition.properties.get(
            LEDGER_ID_PROPERTY
        ) or self.relation.describe().properties.get(LEDGER_ID_PROPERTY)
        if for_writing and not table_id:
            table_id = make_unique_name("table")
            self.relation.set_properties({LEDGER_ID_PROPERTY: table_id})
        return Ledger(
            self.relation.schema[
                self.relation.name.removesuffix(STAGING_SUFFIX) + LEDGER_TABLE
            ],
            table_id,
        )

    def align(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table schema by column name, filling missing columns with null.

        Partition and clustering columns are cast to their stored types, and empty partition strings
        become null. Other columns are left to Spark's insert, which rejects unsafe casts.
        """
        input_columns = set(map(str.lower, rows.columns))
        partition_columns = set(map(str.lower, self.layout.partition_names))
        layout_columns = partition_columns.union(map(str.lower, self.layout.cluster_by))
        select_exprs = []
        for column in self.definition.columns:
            expr = name = quote(column.name)
            if column.name.lower() not in input_columns:
                expr = f"CAST(NULL AS {column.data_type})"
            elif column.name.lower() in partition_columns and is_string_type(
                column.data_type
            ):
                expr = f"nullif(string({name}), '')"
            elif column.name.lower() in layout_columns:
                expr = f"CAST({name} AS {column.data_type})"
            select_exprs.append(f"{expr} AS {name}")
        return rows.selectExpr(*select_exprs)

    def append(self, rows: DataFrame, now: datetime | None = None) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        with reused(rows) if self.expires_by_partition else nullcontext():
            self.record_write(rows, now)
            self.write(rows)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        now: datetime | None = None,
        *,
        partitions: Collection[Partition] | None = None,
        distributed: bool = False,
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``, which may read from this table.

        If ``partitions`` is given, a row in any other partition fails the write instead of
        overwriting that partition. Such rows can appear when a non-deterministic query is
        recomputed.
        """
        if partitions is not None:
            partition_column = self.layout.partition_names[0]
            raise_error_sql = (
                "raise_error('the rows changed while they were being written')"
            )
            guard_expr = F.expr(
                f"if({self._in_partitions_sql(partitions)}, {quote(partition_column)}, {raise_error_sql})"
            )
            rows = self.align(rows).withColumn(partition_column, guard_expr)
        self.record_write(rows if partitions is None else partitions, now)
        self.write(rows, overwrite=True, distributed=distributed)

    def add_partitions(self, partitions: Collection[Partition]) -> None:
        """Register partitions in the catalog. New partitions are created empty."""
        if clauses := " ".join(
            partition_clause(self.layout.partition_names, p) for p in partitions
        ):
            self.relation.spark.sql(
                f"ALTER TABLE {self.relation} ADD IF NOT EXISTS {clauses}"
            )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the catalog, along with their rows."""
        if not partitions:
            return
        clauses = ", ".join(
            partition_clause(self.layout.partition_names, p) for p in partitions
        )
        self.relation.spark.sql(f"ALTER TABLE {self.relation} DROP IF EXISTS {clauses}")

    def record_write(
        self,
        rows_or_partitions: DataFrame | Collection[Partition],
        now: datetime | None,
    ) -> None:
        """Record the write time for the table and, if they expire individually, the affected partitions.

        Call this before the write, so a crash cannot leave new rows with a stale timestamp and cause
        them to expire early. For the same reason, a backdated load never moves a timestamp backwards.
        """
        now = resolve_run_time(now)
        self.relation.set_properties(
            {WRITTEN_AT_PROPERTY: max(now, self.written_at() or now).isoformat()}
        )
        if self.expires_by_partition:
            partitions = (
                self.partitions_of(rows_or_partitions)
                if isinstance(rows_or_partitions, DataFrame)
                else rows_or_partitions
            )
            self.ledger(for_writing=True).record(WRITTEN_EVENT, partitions, now)

    def write(
        self, rows: DataFrame, *, overwrite: bool = False, distributed: bool = False
    ) -> None:
        """Insert rows using the table's layout. Set ``distributed`` to skip the shuffle if none is needed."""
        rows = self.align(rows)
        if not distributed:
            rows = self.layout.distribute(rows)
        write_conf = _SKEW_JOIN_CONF | self.layout.writer_settings()
        if overwrite and self.layout.partition_by:
            write_conf |= self._keep_other_partitions()
        # Each session caches table metadata independently, so refresh both when they differ.
        table_name = str(self.relation)
        writer_session = rows.sparkSession
        table_session = self.relation.spark
        if writer_session is not table_session:
            writer_session.catalog.refreshTable(table_name)
        with settings(writer_session, write_conf):
            self.layout.sort(rows).write.insertInto(table_name, overwrite=overwrite)
        if writer_session is not table_session:
            table_session.catalog.refreshTable(table_name)

    def _in_partitions_sql(self, partitions: Collection[Partition]) -> str:
        return partition_filter_sql(
            [self.definition.column(name) for name in self.layout.partition_names],
            partitions,
        )

    def _keep_other_partitions(self) -> dict[str, str]:
        """Return the session config needed for dynamic partition overwrite.

        Inserts take the overwrite mode from the table or the session, never from writer options.
        """
        options = {
            name.lower(): value.lower()
            for name, value in self.definition.options.items()
        }
        mode = options.get(OVERWRITE_MODE_OPTION.lower())
        if mode == "static":
            raise ConfigError(
                f"{self.relation} is set to lose all its partitions on any overwrite"
            )
        return {} if mode else {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
