"""Copy-on-write upserts for Parquet tables that rewrite as few files as possible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablecraft.functions.datatypes import INTEGER_TYPES
from tablecraft.functions.sqltext import quote, quote_all, value_literal
from tablecraft.tables.partitions import Partition, distinct_partitions
from tablecraft.tables.publishing import replace_in_place, replace_rows
from tablecraft.tables.table import Table

ALWAYS_FALSE_SQL = "false"

# Up to this many partitions, let each task write one file per partition to avoid a shuffle.
_FEW_PARTITIONS_THRESHOLD = 4


@dataclass(frozen=True)
class PartitionChanges:
    """The partitions that an upsert rewrote, and those it dropped because they became empty."""

    rewritten: frozenset[Partition] = frozenset()
    dropped: frozenset[Partition] = frozenset()


def upsert_by_key(
    table: Table, keys_df: DataFrame, source_df: DataFrame, now: datetime
) -> PartitionChanges | None:
    """Delete existing rows that match the unique, non-null keys in ``keys_df``, and insert ``source_df``.

    Row groups outside the key range are skipped unless their partition changes, so with increasing ids
    the cost scales with the batch size. The remaining row groups are not shuffled if the keys are small
    enough to broadcast, or if the table is hash-clustered on them. New data is staged before it replaces
    the old, so an interrupted upsert loses no rows and can be completed by retrying the call.

    Returns:
        The partitions that changed, or ``None`` for an unpartitioned table.
    """
    layout = table.layout
    key_match = _KeyMatch.of(table, keys_df)
    if key_match is None:
        return PartitionChanges() if layout.partition_by else None
    aligned_df = table.align(source_df)
    colocated = layout.cluster_by == tuple(keys_df.columns)
    insert_df = layout.distribute(aligned_df) if colocated else aligned_df
    if not layout.partition_by:
        replace_rows(
            table,
            key_match.survivors(table.read()).unionByName(insert_df),
            now,
            distributed=colocated,
        )
        return None
    matched_df = key_match.join(table.read(), "left_semi")
    affected_partitions = frozenset(
        distinct_partitions(matched_df.unionByName(aligned_df), layout.partition_names)
    )
    if not affected_partitions:
        return PartitionChanges()
    skip_shuffle = len(affected_partitions) <= _FEW_PARTITIONS_THRESHOLD and not (
        layout.cluster_by or layout.range_by
    )
    merged_df = key_match.survivors(table.read(affected_partitions)).unionByName(
        insert_df
    )
    rewritten = frozenset(
        replace_in_place(
            table,
            merged_df,
            affected_partitions,
            now,
            distributed=colocated or skip_shuffle,
        )
    )
    return PartitionChanges(rewritten, affected_partitions - rewritten)


def key_range_sql(keys_df: DataFrame) -> str:
    """Build a SQL predicate that matches a superset of the rows with these keys and is never null.

    It applies min/max bounds to integer and date columns, so Parquet can skip row groups of older keys.
    """
    range_fields = [
        field
        for field in keys_df.schema
        if field.dataType.simpleString() in (*INTEGER_TYPES, "date")
    ]
    min_max_exprs = (
        f"array(min({quote(field.name)}), max({quote(field.name)}))"
        for field in range_fields
    )
    [(count, *ranges)] = keys_df.selectExpr("count(*)", *min_max_exprs).collect()
    predicates = ["true"]
    for field, bounds in zip(range_fields, ranges, strict=True):
        name, (low, high) = quote(field.name), (
            value_literal(bound, field.dataType) for bound in bounds
        )
        predicates.append(
            f"{name} IS NULL"
            if None in bounds
            else f"({name} IS NULL OR {name} BETWEEN {low} AND {high})"
        )
    return " AND ".join(predicates) if count else ALWAYS_FALSE_SQL


@dataclass(frozen=True)
class _KeyMatch:
    """Aliased join keys, with the SQL range predicate and join condition for matching target rows."""

    keys: DataFrame
    in_range: str
    equal: str

    @classmethod
    def of(cls, table: Table, keys_df: DataFrame) -> _KeyMatch | None:
        """Compute the key range and join condition. Return ``None`` if there are no keys."""
        keys_df = table.align(keys_df).select(*quote_all(keys_df.columns))
        in_range = key_range_sql(keys_df)
        if in_range == ALWAYS_FALSE_SQL:
            return None
        aliases = [f"_key{index}" for index in range(len(keys_df.columns))]
        # Empty partition strings are stored as null, so only partition columns need null-safe equality.
        partition_columns = set(map(str.lower, table.layout.partition_names))
        join_conditions = (
            f"{quote(name)} {'<=>' if name.lower() in partition_columns else '='} {alias}"
            for name, alias in zip(keys_df.columns, aliases, strict=True)
        )
        return cls(keys_df.toDF(*aliases), in_range, " AND ".join(join_conditions))

    def join(self, target_df: DataFrame, how: str) -> DataFrame:
        return target_df.filter(self.in_range).join(self.keys, expr(self.equal), how)

    def survivors(self, target_df: DataFrame) -> DataFrame:
        return target_df.filter(f"NOT ({self.in_range})").union(
            self.join(target_df, "left_anti")
        )
