"""Raw warehouse inputs and staging steps shared by several jobs.

``usage_batches`` is metered usage as the loader receives it; a correction repeats a ``usage_id``
with a new ``row_id``. ``daily_readings`` arrives in deliveries that replace whole day and site partitions.
``member_extracts`` holds weekly full extracts of a member table. ``lease_history`` is a legacy
SCD Type 2 history of ``lease_source``. ``csv_records`` is an archive of CSV files with one row per record.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.keys import latest_per_key
from tablecraft.sources.deliveries import Delivery, split_deliveries
from tablecraft.sources.parquet import read_input
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.layout import Layout

# Run time of the nightly jobs, and capture time of the warehouse listing.
NIGHTLY_RUN_TIME = datetime(2024, 3, 5, 2)
LISTING_TIME = datetime(2024, 3, 5)

STATUSES = ("pending", "posted", "voided", "refunded")
CHANNELS = ("api", "console", "agent")

ARRIVAL_ORDER = ("batch_no", "row_id")
READING_KEY = ("ds", "site", "org_id", "meter")
USAGE_DAY = "date(occurred_at) AS usage_day"

# Corrections affect recent rows, so partitioning by batch lets a merge avoid rewriting older batches' files.
BATCH_PARTITIONED_SPEC = TableSpec(Layout(partition_by="batch_no"))


def usage_loads(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Return the usage batches in arrival order."""
    return split_deliveries(read_input(spark, data_dir, "usage_batches"), "batch_no")


def load_reading_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Return the deliveries of daily readings, oldest first."""
    return split_deliveries(
        read_input(spark, data_dir, "daily_readings"),
        "delivered_at",
        rising_id="row_id",
    )


def member_extracts(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Return the raw member extracts, oldest first."""
    return split_deliveries(
        read_input(spark, data_dir, "member_extracts"),
        "extracted_at",
        rising_id="row_id",
    )


def posted_usage(usage_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest row per usage ID, if that row is posted."""
    required_columns = dict.fromkeys(["usage_id", *ARRIVAL_ORDER, "status", *columns])
    latest_df = latest_per_key(
        usage_df.select(*required_columns), "usage_id", ARRIVAL_ORDER
    )
    return latest_df.filter("status = 'posted'").select(*columns)


def deduplicate_members(extract_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``member_id`` and the given columns of the latest row per member in one extract."""
    members_df = extract_df.select("member_id", "row_id", *columns)
    return latest_per_key(members_df, "member_id", "row_id").drop("row_id")


def load_member_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[Delivery]:
    """Return the member extracts, oldest first, each deduplicated to one row per member."""
    return [
        replace(extract, rows=deduplicate_members(extract.rows, *columns))
        for extract in member_extracts(spark, data_dir)
    ]


def ensure_string_column(df: DataFrame, column: str) -> DataFrame:
    """Add a null string column if it is missing, as when a table's last load predates the source column."""
    return (
        df if column in df.columns else df.selectExpr("*", f"string(NULL) AS {column}")
    )
