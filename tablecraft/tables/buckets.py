"""Helpers for reading bucketed tables: row file positions and skew-aware bucketed scans."""

from __future__ import annotations

from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract

from tablecraft.session import settings


def with_file_positions(table_df: DataFrame) -> DataFrame:
    """Add each row's physical location: ``bucket`` (if any), ``file_name`` and zero-based row index ``pos``."""
    return table_df.select(
        "*",
        _bucket_id_from_file_name(),
        "_metadata.file_name",
        expr("_metadata.row_index AS pos"),
    )


def bucketed_scan_if_balanced(
    *table_dfs: DataFrame, cores: int | None = None, small_bytes: int = 64 << 20
) -> AbstractContextManager[None]:
    """Return a context manager that disables bucketed scans if the given tables have an oversized bucket.

    A bucketed scan avoids a shuffle but reads each bucket in a single task. That is not worthwhile when a
    bucket exceeds both ``small_bytes`` and twice the average bytes per core, whether because of key skew
    or too few buckets. In that case, Spark splits the files as usual and shuffles where needed.
    """
    spark = table_dfs[0].sparkSession
    directories = {
        unquote(path.rpartition("/")[0]) for df in table_dfs for path in df.inputFiles()
    }
    is_balanced = True
    if directories:
        files_df = spark.read.format("binaryFile").load(
            sorted(directories), recursiveFileLookup=True
        )
        bucket_sizes_df = files_df.groupBy(_bucket_id_from_file_name()).agg(
            F.sum("length").alias("n")
        )
        [(max_bucket_bytes, total_bytes)] = bucket_sizes_df.selectExpr(
            "max(n)", "sum(n)"
        ).collect()
        is_balanced = max_bucket_bytes <= max(
            small_bytes,
            2 * total_bytes / (cores or spark.sparkContext.defaultParallelism),
        )
    return settings(
        spark, {} if is_balanced else {"spark.sql.sources.bucketing.enabled": "false"}
    )


def _bucket_id_from_file_name() -> Column:
    # Spark suffixes bucket file names with an underscore and the bucket ID, before the extension.
    return (
        regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
        .try_cast("int")
        .alias("bucket")
    )
