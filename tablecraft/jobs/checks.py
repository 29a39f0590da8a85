"""Jobs that run data quality checks on the warehouse's raw data."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablecraft.jobs.inputs import CHANNELS, STATUSES, member_extracts, posted_usage
from tablecraft.operators import checks, volumes
from tablecraft.operators.suite import (
    AcceptedValues,
    FailsWhen,
    NotNull,
    Relationship,
    Singular,
    Unique,
    run_checks,
    store_failures,
)
from tablecraft.sources.parquet import read_input
from tablecraft.tables.relation import Schema

FRESHNESS_CHECK_TIME = datetime(2024, 3, 4, 2)


def check_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the test suite on the usage batches and return each test's status and failure count."""
    suite = {
        "row_id_not_null": NotNull("row_id"),
        "usage_id_not_null": NotNull("usage_id"),
        "occurred_at_not_null": NotNull("occurred_at"),
        "row_id_unique": Unique("row_id"),
        "usage_id_unique": Unique("usage_id"),
        "status_accepted": AcceptedValues("status", STATUSES),
        "org_id_known": Relationship("org_id", read_input(spark, data_dir, "orgs")),
        "meter_known": Relationship(
            "meter", read_input(spark, data_dir, "meter_types")
        ),
        "not_after_load": FailsWhen("occurred_at > loaded_at"),
    }
    return run_checks(read_input(spark, data_dir, "usage_batches"), suite).to_frame(
        spark
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage rows with nulls in required columns, one row per null value."""
    required_columns = ("usage_id", "org_id", "meter", "occurred_at", "amount")
    failures_df = checks.not_null(
        read_input(spark, data_dir, "usage_batches"), required_columns
    )
    return failures_df.select("column_name", "row_id", "batch_no")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (order key, line number) pairs in ``lineitem``."""
    return checks.unique(
        read_input(spark, data_dir, "lineitem"), ("l_orderkey", "l_linenumber")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses and channels outside the accepted values, with their row counts."""
    usage_df = read_input(spark, data_dir, "usage_batches")
    return checks.accepted_values(usage_df, {"status": STATUSES, "channel": CHANNELS})


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned usage rows that reference a nonexistent organisation, member or lease."""
    usage_df = read_input(spark, data_dir, "usage_batches")
    parent_tables = {
        "org_id": "orgs",
        "member_id": "member_extracts",
        "lease_id": "lease_history",
    }
    orphan_dfs = (
        checks.relationships(
            usage_df, column, read_input(spark, data_dir, parent_table)
        ).selectExpr(f"'{column}' AS column_name", "row_id", f"{column} AS missing_id")
        for column, parent_table in parent_tables.items()
    )
    return reduce(DataFrame.union, orphan_dfs)


def check_singular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posted usage that violates a business rule. Only the failures are materialized, not the model."""
    usage_df = read_input(spark, data_dir, "usage_batches")
    org_closures_df = read_input(spark, data_dir, "orgs").select("org_id", "closed_at")
    posted_df = posted_usage(
        usage_df, "usage_id", "row_id", "org_id", "occurred_at", "quantity", "amount"
    )
    suite = {
        "negative_amount": FailsWhen("amount < 0"),
        "negative_quantity": FailsWhen("quantity < 0"),
        "after_closing": Singular(
            lambda df: df.join(org_closures_df, "org_id").filter(
                "occurred_at > closed_at"
            )
        ),
    }
    target = Schema.scratch(spark, "checks")["failures"]
    store_failures(posted_df, suite, target)
    return target.read().select("test_name", "usage_id", "row_id")


def check_relations_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member rows that differ between the latest extract and the previous one."""
    columns = ("member_id", "full_name", "tier", "balance", "tags")
    *earlier_extracts, latest_extract = member_extracts(spark, data_dir)
    previous_df = (
        earlier_extracts[-1].rows
        if earlier_extracts
        else latest_extract.rows.filter("false")
    )
    return checks.differences(
        previous_df.select(*columns), latest_extract.rows.select(*columns)
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count of each restated day and site with its previous delivery."""
    readings_df = read_input(spark, data_dir, "daily_readings")
    return checks.compare_restated_row_counts(
        readings_df, ("ds", "site"), "delivered_at"
    )


def check_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate member ids that would make a snapshot reject a raw extract."""
    extracts_df = read_input(spark, data_dir, "member_extracts")
    compare_columns = ("org_id", "full_name", "tier", "balance", "updated_at")
    return checks.find_key_violations(
        extracts_df, "member_id", compare_columns, by="extracted_at"
    )


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check usage freshness per active organisation: warn after 24 hours, error after 72."""
    return checks.source_freshness(
        read_input(spark, data_dir, "orgs")
        .filter("closed_at IS NULL")
        .select("org_id"),
        read_input(spark, data_dir, "usage_batches"),
        "org_id",
        "loaded_at",
        warn_after=timedelta(hours=24),
        error_after=timedelta(hours=72),
        now=FRESHNESS_CHECK_TIME,
    )


def learned_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the last week's daily row counts per meter against bounds learned from all earlier days."""
    usage_df = read_input(spark, data_dir, "usage_batches")
    meters_df = read_input(spark, data_dir, "meter_types")
    daily_counts_df = volumes.compute_daily_counts(
        usage_df, meters_df, "meter", at="loaded_at", row_key="row_id"
    )
    return volumes.detect_volume_anomalies(daily_counts_df, "meter", checked_days=7)
