"""Physical table layout: how rows are distributed across partitions, buckets and files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from tablecraft.errors import ConfigError
from tablecraft.functions.comparison import comparable_columns_sql
from tablecraft.functions.sqltext import (
    Names,
    normalize_names,
    column_list,
    quote,
    quote_all,
)

_FILES_PER_TASK = 32
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class PartitionColumn:
    """A declared partition column. Values are cast to ``data_type``; ``None`` keeps the source type."""

    name: str
    data_type: str | None = "string"
    comment: str | None = None


@dataclass(frozen=True)
class SortKey:
    """A column to sort by within each file. Nulls sort as the lowest value."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        return desc(quote(self.name)) if self.descending else asc(quote(self.name))


@dataclass
class Layout:
    """Partitioning, clustering and sort order of a table.

    Attributes:
        partition_by: Partition columns. A column given by name only keeps its source type.
        cluster_by: Bucketing keys. Rows with equal keys share a bucket, so joins on them avoid a shuffle.
        buckets: The number of hash buckets. Defaults to the session's shuffle partition count.
        range_by: Range clustering keys. Files cover separate ranges, so filters on these keys skip most files.
            Ignored if ``cluster_by`` is set.
        sort_by: The sort order within each file. Ignored unless ``cluster_by`` or ``range_by`` is set.
    """

    partition_by: str | Sequence[PartitionColumn | str] = ()
    cluster_by: Names = ()
    buckets: int | None = None
    range_by: Names = ()
    sort_by: str | Sequence[SortKey | str] = ()

    def __post_init__(self) -> None:
        self.partition_by = tuple(
            PartitionColumn(column, None) if isinstance(column, str) else column
            for column in normalize_names(self.partition_by)
        )
        self.cluster_by = normalize_names(self.cluster_by)
        self.buckets = self.buckets if self.cluster_by else None
        self.range_by = () if self.cluster_by else normalize_names(self.range_by)
        sort_keys = (
            normalize_names(self.sort_by) if self.cluster_by or self.range_by else ()
        )
        self.sort_by = tuple(
            SortKey(key) if isinstance(key, str) else key for key in sort_keys
        )
        if self.buckets is not None and self.buckets < 1:
            raise ConfigError("a clustered table needs at least one bucket")

    @property
    def partition_names(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.partition_by)

    @property
    def catalog_sorted(self) -> bool:
        """Whether the sort order can be declared with ``SORTED BY``, which requires buckets and ascending keys."""
        return bool(self.cluster_by and self.sort_by) and not any(
            k.descending for k in self.sort_by
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition rows to co-locate those that belong in the same file, while avoiding task skew.

        Adaptive query execution splits large partitions across tasks and coalesces small ones.
        Clustered rows are instead range-partitioned evenly by their storage order. A row hash is added
        to that order as a salt, so that even a single hot key is spread across adjacent files.
        """
        if self.cluster_by or self.range_by:
            salt = F.expr(f"xxhash64({comparable_columns_sql(df.schema)})")
            sort_order = [
                *quote_all(self.range_by),
                *(key.order() for key in self.sort_by),
            ]
            if self._sorts_itself and (num_tasks := self._tasks_for_open_files(df)):
                return df.repartitionByRange(
                    num_tasks, *self._file_groups(), *sort_order, salt
                )
            return df.repartitionByRange(*self._file_groups(), *sort_order, salt)
        return (
            df.hint("rebalance", *quote_all(self.partition_names))
            if self.partition_by
            else df
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort rows within each task, unless Spark's writer already does so based on the table definition."""
        if not self._sorts_itself:
            return df
        sort_keys = self.sort_by or map(SortKey, self.range_by)
        return df.sortWithinPartitions(
            *self._file_groups(), *(key.order() for key in sort_keys)
        )

    def writer_settings(self) -> dict[str, str | int]:
        """Return the Spark session settings required to write this layout."""
        conf = {}
        if self._sorts_itself:
            # At the open file limit, the writer falls back to sorting by partition and bucket, losing our sort order.
            conf["spark.sql.maxConcurrentOutputFileWriters"] = _MAX_INT
        if self.partition_by and not (self.cluster_by or self.range_by):
            # Each small partition produces one file regardless of coalescing, so write them in parallel.
            conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
        return conf

    @property
    def _sorts_itself(self) -> bool:
        return bool(self.range_by or self.sort_by) and not self.catalog_sorted

    def _tasks_for_open_files(self, df: DataFrame) -> int | None:
        """Return a task count that limits open files per task, or ``None`` if a single task is within the limit."""
        num_partitions = (
            df.select(*quote_all(self.partition_names)).distinct().count()
            if self.partition_by
            else 1
        )
        num_files = num_partitions * (self.buckets or 1)
        if num_files <= _FILES_PER_TASK:
            return None
        return max(
            -(-num_files // _FILES_PER_TASK),
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

    def _file_groups(self) -> list[Column]:
        """Return the partition and bucket ID expressions that define file boundaries. IDs match Spark's writer."""
        bucket_exprs = (
            [f"pmod(hash({column_list(self.cluster_by)}), {self.buckets})"]
            if self.cluster_by
            else []
        )
        return [
            F.expr(expr) for expr in (*quote_all(self.partition_names), *bucket_exprs)
        ]
