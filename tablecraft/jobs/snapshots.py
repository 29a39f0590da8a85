"""Jobs that maintain SCD Type 2 history for members, readings, leases and user activity."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array

from tablecraft.functions.temporal import date_part
from tablecraft.jobs.inputs import (
    NIGHTLY_RUN_TIME,
    READING_KEY,
    member_extracts,
    load_member_deliveries,
    load_reading_deliveries,
    ensure_string_column,
)
from tablecraft.operators.history import find_missed_changes
from tablecraft.operators.keys import latest_per_key
from tablecraft.operators.models import build_table
from tablecraft.operators.snapshots import PARTITION_BY_CLOSED_ON_SPEC, run_snapshot
from tablecraft.operators.versioning import (
    ALL_COLUMNS,
    Snapshot,
    SourceKeys,
    compute_change_set,
)
from tablecraft.sources.deliveries import Delivery, split_deliveries
from tablecraft.sources.parquet import read_input
from tablecraft.tables.definition import EMPTY_SPEC, TableSpec
from tablecraft.tables.layout import Layout, PartitionColumn
from tablecraft.tables.relation import Schema

VALIDITY_COLUMNS = ("valid_from", "valid_to")
MEMBER_TIMESTAMP_SNAPSHOT = Snapshot(
    "member_id", updated_at="updated_at", source_keys=SourceKeys.UNIQUE
)
LEASE_SNAPSHOT = Snapshot("lease_id", updated_at="updated_at", close_deleted=True)

# Convert the prefs array to a map. Deduplicate keys by stable-sorting on setting and keeping the last entry for each.
_SORTED_PREFS = """array_sort(
    filter(prefs, entry -> entry.setting IS NOT NULL),
    (one, other) -> CASE WHEN one.setting < other.setting THEN -1 ELSE int(one.setting > other.setting) END
)"""
_PREFS_MAP = """map_from_entries(
    filter(_sorted, (entry, place) -> NOT (entry.setting <=> get(_sorted, place + 1).setting))
)"""


def snapshot_timestamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history from all extracts, creating a new version whenever ``updated_at`` increases."""
    columns = ("org_id", "full_name", "tier", "balance", "updated_at")
    history_df = _build_snapshot_history(
        spark,
        load_member_deliveries(spark, data_dir, *columns),
        MEMBER_TIMESTAMP_SNAPSHOT,
    )
    return history_df.select(
        "scd_id", "member_id", *columns, "scd_updated_at", *VALIDITY_COLUMNS
    )


def snapshot_check_columns_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history with a new version for each name or tier change, ignoring ``updated_at``."""
    columns = ("full_name", "tier", "balance")
    snapshot = Snapshot(
        "member_id", check=("full_name", "tier"), source_keys=SourceKeys.UNIQUE
    )
    history_df = _build_snapshot_history(
        spark, load_member_deliveries(spark, data_dir, *columns), snapshot
    )
    return history_df.select("scd_id", "member_id", *columns, *VALIDITY_COLUMNS)


def snapshot_check_with_update_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history with a new version for each name or tier change, effective from ``updated_at``."""
    columns = ("full_name", "tier", "balance")
    snapshot = replace(
        MEMBER_TIMESTAMP_SNAPSHOT, check=("full_name", "tier"), trust_updated_at=True
    )
    history_df = _build_snapshot_history(
        spark, load_member_deliveries(spark, data_dir, *columns, "updated_at"), snapshot
    )
    return history_df.select("member_id", *columns, *VALIDITY_COLUMNS)


def snapshot_check_all_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history that tracks changes in all columns, including ``last_initial``, added in run 3."""
    columns = ("org_id", "full_name", "tier", "balance", "updated_at", "last_initial")
    snapshot = Snapshot("member_id", check=ALL_COLUMNS, source_keys=SourceKeys.UNIQUE)
    loads = _drop_column_outside_runs(
        load_member_deliveries(spark, data_dir, *columns), "last_initial", first_run=3
    )
    history_df = ensure_string_column(
        _build_snapshot_history(spark, loads, snapshot), "last_initial"
    )
    return history_df.select("member_id", *columns, *VALIDITY_COLUMNS)


def snapshot_hard_deletes_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history with hard deletes, closing the open version of any member missing from an extract.

    A deleted member that reappears gets a new version only if it has a new ``updated_at``.
    """
    columns = ("full_name", "tier", "balance")
    loads = load_member_deliveries(spark, data_dir, *columns, "updated_at")
    history_df = _build_snapshot_history(
        spark, loads, replace(MEMBER_TIMESTAMP_SNAPSHOT, close_deleted=True)
    )
    return history_df.select("member_id", *columns, *VALIDITY_COLUMNS)


def snapshot_partitioned_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history partitioned by update year, so each run rewrites only the affected partitions."""
    spec = TableSpec(
        Layout(
            partition_by=[
                PartitionColumn("updated_year", "int", "Year of the update time")
            ],
            range_by="member_id",
            sort_by=["member_id", "valid_from"],
        ),
        properties={"subject": "members"},
        lifecycle_days=3650,
    )
    loads = (
        replace(
            load,
            rows=load.rows.withColumn("updated_year", date_part("updated_at", "yyyy")),
        )
        for load in load_member_deliveries(
            spark, data_dir, "full_name", "tier", "updated_at"
        )
    )
    history_df = _build_snapshot_history(spark, loads, MEMBER_TIMESTAMP_SNAPSHOT, spec)
    return history_df.select(
        "member_id", "full_name", "tier", *VALIDITY_COLUMNS, "updated_year"
    )


def snapshot_schema_change_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history with schema evolution: the source adds ``last_initial`` in run 3 and drops ``tier`` in run 5."""
    loads = load_member_deliveries(
        spark, data_dir, "full_name", "updated_at", "tier", "last_initial"
    )
    loads = _drop_column_outside_runs(
        _drop_column_outside_runs(loads, "last_initial", first_run=3),
        "tier",
        last_run=4,
    )
    history_df = ensure_string_column(
        _build_snapshot_history(spark, loads, MEMBER_TIMESTAMP_SNAPSHOT, EMPTY_SPEC),
        "last_initial",
    )
    return history_df.select(
        "member_id", "full_name", "tier", "last_initial", *VALIDITY_COLUMNS
    )


def snapshot_composite_key_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of restated readings using a composite key of day, site, organisation and meter."""

    def deduplicate_readings(delivery_df: DataFrame) -> DataFrame:
        readings_df = delivery_df.select(*READING_KEY, "units", "row_id")
        return latest_per_key(readings_df, READING_KEY, "row_id").drop("row_id")

    loads = (
        replace(load, rows=deduplicate_readings(load.rows))
        for load in load_reading_deliveries(spark, data_dir)
    )
    snapshot = Snapshot(READING_KEY, check="units", source_keys=SourceKeys.UNIQUE)
    return _build_snapshot_history(spark, loads, snapshot).select(
        *READING_KEY, "units", *VALIDITY_COLUMNS, "scd_id"
    )


def snapshot_nested_columns_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history for nested columns: tags (array), address (struct) and preferences (stored as a map).

    Preferences are returned as an array of map entries sorted by setting.
    """
    columns = ("tags", "address", "prefs")

    def convert_prefs_to_map(members_df: DataFrame) -> DataFrame:
        sorted_prefs_df = members_df.selectExpr("*", f"{_SORTED_PREFS} AS _sorted")
        return sorted_prefs_df.selectExpr(
            "member_id", "tags", "address", f"{_PREFS_MAP} AS prefs"
        )

    loads = (
        replace(load, rows=convert_prefs_to_map(load.rows))
        for load in load_member_deliveries(spark, data_dir, *columns)
    )
    snapshot = Snapshot("member_id", check=columns, source_keys=SourceKeys.UNIQUE)
    pref_entries = sort_array(map_entries("prefs")).cast(
        "array<struct<setting:string,choice:string>>"
    )
    history_df = _build_snapshot_history(spark, loads, snapshot).withColumn(
        "prefs", pref_entries
    )
    return history_df.select("member_id", *columns, *VALIDITY_COLUMNS)


def snapshot_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one nightly snapshot run to the existing lease history, which also adds the ``auto_renew`` column."""
    target = Schema.scratch(spark, "snapshots")["lease_history"]
    source_df = read_input(spark, data_dir, "lease_source")
    build_table(read_input(spark, data_dir, "lease_history"), target)
    run_snapshot(source_df, target, LEASE_SNAPSHOT, now=NIGHTLY_RUN_TIME)
    return target.read().select(
        "scd_id", *source_df.columns, "scd_updated_at", *VALIDITY_COLUMNS
    )


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that the nightly lease snapshot would stage, without applying them."""
    source_df = read_input(spark, data_dir, "lease_source")
    source_df = source_df.select("lease_id", "plan_code", "seats", "updated_at")
    changes_df = compute_change_set(
        source_df,
        read_input(spark, data_dir, "lease_history"),
        LEASE_SNAPSHOT,
        NIGHTLY_RUN_TIME,
    )
    return changes_df.select(
        "change_type",
        "scd_id",
        "lease_id",
        "plan_code",
        "seats",
        "scd_updated_at",
        *VALIDITY_COLUMNS,
    )


def snapshot_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise member history from the first extract without deduplication, keyed by a two-column expression."""
    first_extract = member_extracts(spark, data_dir)[0]
    first_extract = replace(
        first_extract,
        rows=first_extract.rows.select(
            "org_id", "member_id", "full_name", "updated_at"
        ),
    )
    snapshot = Snapshot(
        "concat(org_id, '-', member_id)", "updated_at", source_keys=SourceKeys.ANY
    )
    return _build_snapshot_history(spark, [first_extract], snapshot, EMPTY_SPEC)


def snapshot_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member changes that a timestamp snapshot would miss because ``updated_at`` did not increase."""
    columns = ("org_id", "full_name", "tier", "balance")
    extracts_df = read_input(spark, data_dir, "member_extracts")
    extracts_df = extracts_df.select(
        "member_id", "extracted_at", "row_id", "updated_at", *columns
    )
    members_df = latest_per_key(extracts_df, ("member_id", "extracted_at"), "row_id")
    return find_missed_changes(
        members_df, "member_id", "extracted_at", "updated_at", columns
    )


def snapshot_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each user's latest event at the end of every week, including when it was superseded.

    Events are scanned once to materialise each user's last event per week. Each run reads only that
    week's partition rather than a full extract, so users without events keep their open version.
    """
    events_df = read_input(spark, data_dir, "events").filter("ts IS NOT NULL")
    order_columns = ("ts", "event_id", "event_type", "value")
    events_df = events_df.selectExpr(
        "user_id",
        *order_columns,
        "CAST(next_day(date(ts), 'MON') AS timestamp_ntz) AS week_end",
    )
    weekly_table = Schema.scratch(spark, "snapshots")["weekly_activity"]
    build_table(
        latest_per_key(events_df, ("user_id", "week_end"), order_columns),
        weekly_table,
        TableSpec(Layout("week_end")),
    )
    loads = (
        replace(week, rows=week.rows.drop("week_end"))
        for week in split_deliveries(weekly_table.read(), "week_end")
    )
    history_df = _build_snapshot_history(
        spark,
        loads,
        Snapshot("user_id", updated_at="ts", source_keys=SourceKeys.UNIQUE),
    )
    return history_df.select(
        "scd_id", "user_id", "event_id", "event_type", "value", *VALIDITY_COLUMNS
    )


def _build_snapshot_history(
    spark: SparkSession,
    loads: Iterable[Delivery],
    snapshot: Snapshot,
    spec: TableSpec = PARTITION_BY_CLOSED_ON_SPEC,
) -> DataFrame:
    """Snapshot the loads in order into a new history table, using each load's timestamp as the run time."""
    target = Schema.scratch(spark, "snapshots")["history"]
    for load in loads:
        run_snapshot(load.rows, target, snapshot, spec, now=load.value)
    return target.read()


def _drop_column_outside_runs(
    loads: list[Delivery], column: str, first_run: int = 1, last_run: int | None = None
) -> list[Delivery]:
    """Drop ``column`` from loads before ``first_run`` or after ``last_run`` to simulate a source schema change."""
    runs_with_column = range(first_run, (last_run or len(loads)) + 1)
    return [
        (
            load
            if load.number in runs_with_column
            else replace(load, rows=load.rows.drop(column))
        )
        for load in loads
    ]
