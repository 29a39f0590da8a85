"""Jobs that query, audit and transform the legacy SCD2 lease history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import history
from tablecraft.operators.models import build_table
from tablecraft.operators.point_in_time import point_in_time_join
from tablecraft.sources.parquet import read_input
from tablecraft.tables.relation import Schema

LEASE_TERM_COLUMNS = ("plan_code", "seats", "monthly_fee")
REPORTING_TIMES = (
    datetime(2023, 1, 1),
    datetime(2023, 7, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 1),
)
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 3, 4)


def history_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current terms of each open lease, with its count of open versions."""
    current_df = history.get_current_versions(
        _read_lease_versions(spark, data_dir, *LEASE_TERM_COLUMNS), "lease_id"
    )
    return current_df.select(
        "lease_id", "scd_id", *LEASE_TERM_COLUMNS, "valid_from", "n_open"
    )


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the lease table as of each reporting time."""
    as_of_df = history.as_of(
        _read_lease_versions(spark, data_dir, *LEASE_TERM_COLUMNS),
        "lease_id",
        REPORTING_TIMES,
    )
    return as_of_df.select("as_of", "lease_id", "scd_id", *LEASE_TERM_COLUMNS)


def history_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usage row to the lease plan and fee in effect when the usage occurred."""
    usage_df = read_input(spark, data_dir, "usage_batches").select(
        "row_id", "lease_id", "occurred_at"
    )
    leases_df = _read_lease_versions(spark, data_dir, "plan_code", "monthly_fee")
    columns = ("scd_id", "plan_code", "monthly_fee")
    return point_in_time_join(
        usage_df, leases_df, "lease_id", "occurred_at", columns, distinct=True
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease versions that have gaps, overlaps, invalid intervals or incorrect ids, or were left unclosed."""
    return history.find_integrity_issues(
        _read_lease_versions(spark, data_dir), "lease_id"
    )


def history_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of active leases, seats and recurring fees per plan, as of midnight."""
    sum_columns = {"total_seats": "seats", "total_fee": "monthly_fee"}
    totals_df = history.compute_daily_totals(
        _read_lease_versions(spark, data_dir, *LEASE_TERM_COLUMNS),
        "plan_code",
        sum_columns,
        FIRST_DAY,
        LAST_DAY,
    )
    return totals_df.withColumn(
        "total_fee", totals_df["total_fee"].cast("decimal(22,2)")
    )


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of lease term changes, with the column, change time, and old and new values."""
    return history.get_column_changes(
        _read_lease_versions(spark, data_dir, *LEASE_TERM_COLUMNS),
        "lease_id",
        LEASE_TERM_COLUMNS,
    )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lease history by merging consecutive versions with identical terms."""
    tracked_columns = ("org_id", *LEASE_TERM_COLUMNS)
    target = Schema.scratch(spark, "history")["compact_lease_history"]
    build_table(
        history.compact_history(
            _read_lease_versions(spark, data_dir, *tracked_columns),
            "lease_id",
            tracked_columns,
        ),
        target,
    )
    return target.read()


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full status and amount history of each usage id in a single pass over all batches."""
    usage_df = read_input(spark, data_dir, "usage_batches")
    usage_df = usage_df.select("usage_id", "status", "amount", "loaded_at", "row_id")
    target = Schema.scratch(spark, "history")["usage_history"]
    build_table(
        history.backfill_history(usage_df, "usage_id", "loaded_at", "row_id").drop(
            "row_id"
        ),
        target,
    )
    return target.read().select(
        "scd_id", "usage_id", "status", "amount", "valid_from", "valid_to"
    )


def _read_lease_versions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    versions_df = read_input(spark, data_dir, "lease_history")
    return versions_df.select("scd_id", "lease_id", *columns, "valid_from", "valid_to")
