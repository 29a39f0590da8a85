"""Incremental strategies for writing a batch to a target table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablecraft.errors import ConfigError
from tablecraft.functions.sqltext import (
    Names,
    normalize_names,
    column_list,
    quote,
    quote_all,
)
from tablecraft.operators.keys import latest_per_key, require_unique_keys
from tablecraft.tables.inserts import overwrite
from tablecraft.tables.table import Table
from tablecraft.tables.upserts import PartitionChanges, key_range_sql, upsert_by_key


class Strategy(ABC):
    """Base class for incremental write strategies.

    ``rereads_batch`` indicates that :meth:`apply` reads the batch more than once, and ``checks_batch``
    that :meth:`validate` scans it. Either makes the batch worth caching.
    """

    rereads_batch = False
    checks_batch = False

    def prepare(self, df: DataFrame, table: Table | None) -> DataFrame:
        """Build the batch to load from the input rows. ``table`` is ``None`` for a new table."""
        return df

    def validate(self, batch_df: DataFrame) -> None:
        """Raise if the strategy cannot load the batch. Called before the table is modified."""

    def rows_to_store(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch rows to write to the table."""
        return batch_df

    @abstractmethod
    def apply(
        self, batch_df: DataFrame, table: Table, now: datetime
    ) -> PartitionChanges | None:
        """Write the batch to an existing table."""


@dataclass(frozen=True)
class Append(Strategy):
    """Append all rows, including duplicates. If ``columns`` is set, all other columns are left null."""

    columns: Names = ()

    def prepare(self, df: DataFrame, table: Table | None) -> DataFrame:
        return df.select(*quote_all(self.columns)) if self.columns and table else df

    def apply(self, batch_df: DataFrame, table: Table, now: datetime) -> None:
        table.append(batch_df, now)


@dataclass(frozen=True)
class AppendNew(Strategy):
    """Append only rows whose key is not already in the table, making the load idempotent.

    Rows with the same key are assumed to be exact duplicates and therefore in the same partition, so
    the lookup of existing keys is pruned to the batch's partitions and key range.
    """

    key: Names
    rereads_batch = True

    def prepare(self, df: DataFrame, table: Table | None) -> DataFrame:
        return df.dropDuplicates(list(normalize_names(self.key)))

    def apply(self, batch_df: DataFrame, table: Table, now: datetime) -> None:
        partitions = (
            table.partitions_of(batch_df) if table.layout.partition_by else None
        )
        aliases = {
            quote(name): f"_landed{i}"
            for i, name in enumerate(normalize_names(self.key))
        }
        pruned_df = table.read(partitions).filter(
            key_range_sql(batch_df.select(*aliases))
        )
        existing_keys_df = pruned_df.selectExpr(
            *(f"{k} AS {v}" for k, v in aliases.items())
        )
        join_condition = " AND ".join(
            f"{name} <=> {alias}" for name, alias in aliases.items()
        )
        table.append(
            batch_df.join(existing_keys_df, expr(join_condition), "left_anti"), now
        )


@dataclass(frozen=True)
class Overwrite(Strategy):
    """Overwrite the partitions present in the batch, or the whole table if it is unpartitioned."""

    def apply(self, batch_df: DataFrame, table: Table, now: datetime) -> None:
        overwrite(table, batch_df, now)


@dataclass(frozen=True)
class Merge(Strategy):
    """Upsert by key: replace matching rows in full and insert the rest.

    A merge rewrites every partition that gains or loses a row, or the whole table if it is
    unpartitioned. If a table has no natural partition column, consider partitioning by load batch.

    Attributes:
        key: The columns that uniquely identify a row.
        latest_by: Deduplicate the batch by keeping the row with the greatest values in these columns
            per key, and drop null keys. If unset, duplicate or null keys raise before any write.
        only_newer: Replace an existing row only if the incoming row is greater in ``latest_by``, so
            that batches can arrive out of order.
        delete_when: A SQL condition marking batch rows that delete their key instead of being upserted.
    """

    key: Names
    latest_by: Names = ()
    only_newer: bool = False
    delete_when: str | None = None
    rereads_batch = True

    def __post_init__(self) -> None:
        if not self.key:
            raise ConfigError("a merge needs a key")
        if self.only_newer and (not self.latest_by or self.delete_when):
            raise ConfigError(
                "only_newer needs latest_by, and stored rows to compare: no deletes"
            )

    def prepare(self, df: DataFrame, table: Table | None) -> DataFrame:
        if not self.latest_by:
            return df
        latest_df = latest_per_key(df, self.key, self.latest_by)
        if not (self.only_newer and table):
            return latest_df
        rank_sql = f"struct({column_list(self.latest_by)})"
        pruned_df = table.read().filter(key_range_sql(df.select(*quote_all(self.key))))
        existing_df = pruned_df.selectExpr(
            *quote_all(self.key), f"{rank_sql} AS _stored_rank"
        )
        joined_df = latest_df.join(existing_df, list(normalize_names(self.key)), "left")
        return joined_df.filter(
            f"_stored_rank IS NULL OR {rank_sql} > _stored_rank"
        ).drop("_stored_rank")

    @property
    def checks_batch(self) -> bool:
        return not self.latest_by

    def validate(self, batch_df: DataFrame) -> None:
        if self.checks_batch:
            require_unique_keys(batch_df, self.key, "the batch")

    def rows_to_store(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.filter(f"({self.delete_when}) IS NOT TRUE")
            if self.delete_when
            else batch_df
        )

    def apply(
        self, batch_df: DataFrame, table: Table, now: datetime
    ) -> PartitionChanges | None:
        return upsert_by_key(
            table,
            batch_df.select(*quote_all(self.key)),
            self.rows_to_store(batch_df),
            now,
        )
