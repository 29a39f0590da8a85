"""Jobs that compute approximate profiles of the usage batches, to help choose keys, tests and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import profiling
from tablecraft.sources.parquet import read_input

KEY_COLUMNS = ("usage_id", "org_id", "member_id", "lease_id")
PROFILED_COLUMNS = (*KEY_COLUMNS, "meter", "status", "occurred_at", "amount", "note")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts per batch and column. A null batch marks the overall total."""
    usage_df = read_input(spark, data_dir, "usage_batches")
    return profiling.profile_columns(usage_df, PROFILED_COLUMNS, by="batch_no").drop(
        "is_total"
    )


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the timestamp boundaries that split usage into 16 ranges with equal row counts."""
    return profiling.compute_range_bounds(
        read_input(spark, data_dir, "usage_batches"), "occurred_at", 16
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that account for about 1% or more of the usage rows and would cause data skew."""
    return profiling.find_heavy_hitters(
        read_input(spark, data_dir, "usage_batches"), KEY_COLUMNS, 0.01
    )
