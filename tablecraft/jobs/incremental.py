"""Jobs that incrementally load usage batches and reading deliveries into tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tablecraft.jobs.inputs import (
    BATCH_PARTITIONED_SPEC,
    READING_KEY,
    STATUSES,
    USAGE_DAY,
    load_reading_deliveries,
    usage_loads,
    ensure_string_column,
)
from tablecraft.operators import checks
from tablecraft.operators.batches import load_checked, merge_and_summarise
from tablecraft.operators.incremental import Cursor, load_incremental
from tablecraft.operators.keys import latest_per_key
from tablecraft.operators.strategies import Append, Merge, Overwrite
from tablecraft.session import checkpoint_rows
from tablecraft.sources.deliveries import split_deliveries
from tablecraft.sources.parquet import read_input
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.layout import Layout
from tablecraft.tables.relation import Relation, Schema

USAGE_COLUMNS = (
    "usage_id",
    "row_id",
    "batch_no",
    "org_id",
    "status",
    "occurred_at",
    "amount",
)
MERGE_LATEST_USAGE = Merge("usage_id", latest_by="row_id")
OCCURRED_AT_CURSOR = Cursor("occurred_at")


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all usage rows batch by batch, omitting ``note`` from run 4 onward."""
    columns = ("row_id", "batch_no", "usage_id", "org_id", "occurred_at", "amount")
    target = _create_scratch_target(spark, "usage_log")
    for batch in usage_loads(spark, data_dir):
        strategy = Append() if batch.number < 4 else Append(columns)
        load_incremental(batch.rows.select(*columns, "note"), target, strategy)
    return target.read()


def incremental_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings, overwriting only the day and site partitions present in each delivery."""
    spec = TableSpec(Layout(partition_by=["ds", "site"]))
    target = _create_scratch_target(spark, "readings")
    for delivery in load_reading_deliveries(spark, data_dir):
        load_incremental(delivery.rows, target, Overwrite(), spec)
    return target.read()


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per usage ID from each batch. The merge validates the keys."""
    columns = (*USAGE_COLUMNS, "meter", "quantity", "note")
    target = _create_scratch_target(spark, "latest_usage")
    for batch in usage_loads(spark, data_dir):
        latest_df = latest_per_key(batch.rows.select(*columns), "usage_id", "row_id")
        load_incremental(latest_df, target, Merge("usage_id"), BATCH_PARTITIONED_SPEC)
    return target.read().select(*columns)


def incremental_merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch as a change feed in which a voided row deletes its usage ID."""
    strategy = replace(MERGE_LATEST_USAGE, delete_when="status = 'voided'")
    target = _create_scratch_target(spark, "standing_usage")
    for batch in usage_loads(spark, data_dir):
        load_incremental(
            batch.rows.select(*USAGE_COLUMNS), target, strategy, BATCH_PARTITIONED_SPEC
        )
    return target.read().select(*USAGE_COLUMNS)


def incremental_merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per day, site, organisation and meter from each delivery."""
    columns = (*READING_KEY, "row_id", "delivered_at", "units")
    spec = TableSpec(Layout(partition_by="delivery_day"))
    target = _create_scratch_target(spark, "latest_readings")
    for delivery in load_reading_deliveries(spark, data_dir):
        source_df = delivery.rows.selectExpr(
            *columns, "date(delivered_at) AS delivery_day"
        )
        load_incremental(
            source_df, target, Merge(READING_KEY, latest_by="row_id"), spec
        )
    return target.read().select(*columns)


def incremental_merge_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert usage by day, rewriting only affected partitions. A correction may move a row between partitions."""
    spec = TableSpec(Layout(partition_by="usage_day"))
    target = _create_scratch_target(spark, "usage_by_day")
    for batch in usage_loads(spark, data_dir):
        source_df = batch.rows.selectExpr(
            "usage_id", "row_id", "org_id", "occurred_at", "amount", USAGE_DAY
        )
        load_incremental(source_df, target, MERGE_LATEST_USAGE, spec)
    return target.read()


def incremental_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only usage newer than the target's high-water mark. Late-arriving rows are skipped."""
    target = _create_scratch_target(spark, "usage_log")
    for batch in usage_loads(spark, data_dir):
        source_df = batch.rows.select(
            "row_id", "batch_no", "usage_id", "occurred_at", "amount"
        )
        load_incremental(source_df, target, Append(), cursor=OCCURRED_AT_CURSOR)
    return target.read()


def incremental_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest usage with a 72-hour lookback window from the target's high-water mark."""
    cursor = Cursor("occurred_at", lookback=timedelta(hours=72))
    target = _create_scratch_target(spark, "latest_usage")
    for batch in usage_loads(spark, data_dir):
        load_incremental(
            batch.rows.select(*USAGE_COLUMNS),
            target,
            MERGE_LATEST_USAGE,
            BATCH_PARTITIONED_SPEC,
            cursor=cursor,
        )
    return target.read().select(*USAGE_COLUMNS)


def incremental_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts before and after a full refresh to show what the high-water mark skipped."""
    usage_df = read_input(spark, data_dir, "usage_batches").select(
        "row_id", "batch_no", "occurred_at"
    )
    target = _create_scratch_target(spark, "usage_log")

    def count_rows_per_day(count_column: str) -> DataFrame:
        return (
            target.read().groupBy(expr(USAGE_DAY)).agg(count("*").alias(count_column))
        )

    for batch in split_deliveries(usage_df, "batch_no"):
        load_incremental(batch.rows, target, Append(), cursor=OCCURRED_AT_CURSOR)
    counts_before_df = checkpoint_rows(
        count_rows_per_day("rows_before")
    ).withColumnRenamed("usage_day", "day")
    load_incremental(
        usage_df, target, Append(), cursor=OCCURRED_AT_CURSOR, full_refresh=True
    )
    return (
        count_rows_per_day("rows_after")
        .join(counts_before_df, expr("usage_day <=> day"), "left")
        .selectExpr(
            "usage_day", "coalesce(rows_before, 0) AS rows_before", "rows_after"
        )
    )


def incremental_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest usage with schema evolution: the source adds ``channel`` in batch 4."""
    columns = ("usage_id", "row_id", "batch_no", "amount")
    spec = replace(
        BATCH_PARTITIONED_SPEC,
        column_comments={"channel": "How the usage was reported"},
    )
    target = _create_scratch_target(spark, "latest_usage")
    for batch in usage_loads(spark, data_dir):
        source_columns = (*columns, "channel") if (batch.value or 0) >= 4 else columns
        load_incremental(
            batch.rows.select(*source_columns), target, MERGE_LATEST_USAGE, spec
        )
    return ensure_string_column(target.read(), "channel").select(*columns, "channel")


def incremental_daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posted usage per day and organisation, handling late-arriving rows and corrections.

    The detail table holds only posted rows, so a batch refreshes only the days that gain or lose a posted row.
    """
    schema = Schema.scratch(spark, "incremental")
    merge_posted = Merge(
        "usage_id", latest_by="row_id", delete_when="NOT (status <=> 'posted')"
    )

    def aggregate_by_day_and_org(usage_df: DataFrame) -> DataFrame:
        return usage_df.groupBy("usage_day", "org_id").agg(
            count("*").alias("n_rows"),
            count_distinct("member_id").alias("n_members"),
            F.sum("amount").alias("total_amount"),
        )

    columns = (
        "usage_id",
        "row_id",
        "status",
        "org_id",
        "member_id",
        "amount",
        USAGE_DAY,
    )
    for batch in usage_loads(spark, data_dir):
        merge_and_summarise(
            batch.rows.selectExpr(*columns),
            schema["posted_usage"],
            merge_posted,
            partition_by="usage_day",
            summary=schema["daily_usage"],
            summarise=aggregate_by_day_and_org,
        )
    return (
        schema["daily_usage"]
        .read()
        .select("usage_day", "org_id", "n_rows", "n_members", "total_amount")
    )


def checked_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each batch before merging it, and return the outcome of each input row.

    ``outcome`` is ``loaded``, ``superseded`` or, for a quarantined row, the name of the failed check.
    """
    schema = Schema.scratch(spark, "incremental")
    target = schema["latest_usage"]
    quarantine = schema["quarantined_usage"]
    id_columns = ("row_id", "batch_no", "usage_id")
    usage_df = read_input(spark, data_dir, "usage_batches")
    usage_df = usage_df.select(*id_columns, "org_id", "status", "occurred_at", "amount")
    orgs_df = read_input(spark, data_dir, "orgs")
    failure_conditions = {
        "null_key": "usage_id IS NULL",
        "null_time": "occurred_at IS NULL",
        "bad_status": checks.is_not_accepted("status", STATUSES),
        "unknown_org": "org_is_unknown",
    }
    for batch in split_deliveries(usage_df, "batch_no"):
        flagged_df = checks.flag_orphans(
            batch.rows, "org_id", orgs_df, "org_is_unknown"
        )
        checked_df = checks.add_failure_reason(flagged_df, failure_conditions).drop(
            "org_is_unknown"
        )
        load_checked(
            checked_df,
            target,
            MERGE_LATEST_USAGE,
            BATCH_PARTITIONED_SPEC,
            quarantine=quarantine,
            row_key="row_id",
        )
    outcomes_df = (
        usage_df.selectExpr(*id_columns, "NULL AS outcome")
        .union(quarantine.read().select(*id_columns, "reason"))
        .union(target.read().selectExpr(*id_columns, "'loaded'"))
    )
    return outcomes_df.groupBy(*id_columns).agg(
        expr("coalesce(max(outcome), 'superseded') AS outcome")
    )


def _create_scratch_target(spark: SparkSession, table_name: str) -> Relation:
    return Schema.scratch(spark, "incremental")[table_name]
