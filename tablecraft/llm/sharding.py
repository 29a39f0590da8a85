"""Split a corpus into shards of equal row count, stratified by source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.frames import column, stored
from tablecraft.session import make_unique_name

ROWS_PER_BUCKET = 50_000
_BUCKETS_PER_PARTITION = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 within each shard) using proportional stratified interleaving.

    Rows are ranked within each source by a seeded hash of their id. The row with rank r out of n is assigned
    the fraction (r + phase) / n, where phase is a seeded offset per source. All rows are then sorted by that
    fraction and split into shards whose row counts differ by at most one. As a result, every shard, and every
    contiguous range within a shard, preserves the source proportions up to rounding.

    Both rankings use only ids and sources, and run in buckets of about ``rows_per_bucket`` rows regardless of source
    size. The result is independent of the bucket size and the partitioning, unless a single id has more rows than a
    bucket: then rows are shuffled by their input position. ``docs`` must return the same rows on every evaluation.

    Null is treated as a regular source. Rows with duplicate or null ids each get a slot, in arbitrary order within
    the same source and id. Text content is not used. If there are fewer rows than shards, some shards are empty.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    if n_shards < 1:
        raise ConfigError("there must be at least one shard")
    row_id = column(id_column)
    join_key = make_unique_name("_key")
    id_counts_df = docs.groupBy(row_id.alias("id")).count()
    [(total_rows, max_rows_per_id)] = id_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).collect()
    if max_rows_per_id > 1:
        docs = stored(
            docs.withColumn(join_key, monotonically_increasing_id()), "numbered"
        )
    else:
        docs = docs.withColumn(join_key, struct(row_id))
    shuffle_id = col(join_key) if max_rows_per_id > rows_per_bucket else row_id
    keys_df = docs.select(
        col(join_key).alias("key"),
        shuffle_id.alias("id"),
        column(source_column).alias("source"),
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        total_rows // rows_per_bucket, n_partitions * _BUCKETS_PER_PARTITION
    )

    shuffled_df = keys_df.withColumns(
        {
            "group": col("source"),
            "fraction": _hash_to_uniform(seed, "row", "id", "source"),
        }
    )
    fraction = (col("rank") + _hash_to_uniform(seed, "phase", "source")) / col("rows")
    interleaved_df = (
        _ranked(shuffled_df, n_buckets)
        .withColumns({"group": lit(0), "fraction": fraction})
        .drop("rank", "rows")
    )
    assignments_df = (
        _ranked(interleaved_df, n_buckets)
        .withColumn("shard", expr(f"int(rank * {n_shards} div rows)"))
        .selectExpr(
            f"key AS {join_key}",
            "shard",
            f"rank - (shard * rows + {n_shards - 1}) div {n_shards} AS slot",
        )
    )
    return (
        docs.drop("shard", "slot")
        .join(stored(assignments_df, "places"), join_key)
        .drop(join_key)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned as ``shard=<n>``.

    Each file holds a sorted range of consecutive slots, and the files of a shard are ordered by part number.
    """
    partitioned_df = sharded_df.repartitionByRange(
        sharded_df.count() // rows_per_file + 1, "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _hash_to_uniform(seed: int, salt: str, *columns: str) -> Column:
    """Hash the arguments to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *columns), 11) / float(
        1 << 53
    )


def _ranked(rows: DataFrame, buckets: int) -> DataFrame:
    """Add each row's ``rank`` within its ``group``, ordered by ``fraction`` in [0, 1], and the group size as ``rows``.

    Rows are numbered within equal-width buckets of the fraction, then offset by the row count of all earlier buckets.
    """
    rows = rows.withColumn(
        "cell", struct("group", floor(col("fraction") * buckets).alias("bucket"))
    )
    group_window = Window.partitionBy("cell.group")
    bucket_offset = F.sum("count").over(group_window.orderBy("cell.bucket")) - col(
        "count"
    )
    bucket_stats_df = rows.groupBy("cell").count()
    bucket_stats_df = bucket_stats_df.select(
        "cell",
        bucket_offset.alias("rank"),
        F.sum("count").over(group_window).alias("rows"),
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("cell").orderBy("fraction", "source", "id", "key")
        )
        - 1
    )
    return (
        rows.join(bucket_stats_df, "cell")
        .withColumn("rank", col("rank") + rank_in_bucket)
        .drop("cell")
    )
