"""Jobs for table inserts, physical layout, metadata and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablecraft.functions.temporal import date_part
from tablecraft.jobs.inputs import ARRIVAL_ORDER, LISTING_TIME, load_reading_deliveries
from tablecraft.operators.incremental import load_incremental
from tablecraft.operators.models import build_table, build_view, create_table
from tablecraft.operators.profiling import with_range_number
from tablecraft.operators.sql_models import SqlModel
from tablecraft.operators.strategies import Merge, Overwrite
from tablecraft.session import create_report_df
from tablecraft.sources.parquet import read_input
from tablecraft.tables.buckets import bucketed_scan_if_balanced, with_file_positions
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.docs import data_dictionary, persist_metadata
from tablecraft.tables.inserts import create_table_like, insert_into, insert_overwrite
from tablecraft.tables.layout import Layout, PartitionColumn, SortKey
from tablecraft.tables.lifecycle import expire
from tablecraft.tables.publishing import require_table
from tablecraft.tables.relation import Schema
from tablecraft.tables.table import WRITTEN_EVENT

ROWS_PER_ORG = SqlModel(
    "SELECT org_id, count(*) AS n_rows FROM {{ usage }} GROUP BY org_id"
)


def create_like_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an archive table from a template table and insert all member extracts by column name."""
    columns = (
        "row_id",
        "member_id",
        "org_id",
        "full_name",
        "tier",
        "balance",
        "tags",
        "address",
    )
    extracts = read_input(spark, data_dir, "member_extracts")
    schema = Schema.scratch(spark, "tables")
    template = schema["member_template"]
    archive = schema["member_archive"]
    spec = TableSpec(column_comments={"balance": "Prepaid credit that is left"})
    create_table_like(extracts.select(*columns), template, spec)
    create_table_like(template, archive)
    is_first_extract = (
        col("extracted_at") == extracts.agg(F.min("extracted_at")).scalar()
    )
    insert_into(extracts.filter(is_first_extract).select(*reversed(columns)), archive)
    insert_into(extracts.filter(~is_first_extract), archive)
    return archive.read()


def insert_overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a usage table in place, removing duplicates, voided rows and closed organisations."""
    columns = ("row_id", "usage_id", "org_id", "status", "occurred_at", "amount")
    closed_orgs = read_input(spark, data_dir, "orgs").filter("closed_at IS NOT NULL")
    target = Schema.scratch(spark, "tables")["usage"]
    build_table(read_input(spark, data_dir, "usage_batches").select(*columns), target)
    active_usage = (
        target.read()
        .filter("NOT (status <=> 'voided')")
        .join(closed_orgs, "org_id", "left_anti")
    )
    insert_overwrite(active_usage.dropDuplicates(["row_id"]), target)
    return target.read()


def insert_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append twice to a table partitioned by year, month and meter, and return per-partition counts and totals."""
    usage = read_input(spark, data_dir, "usage_batches").withColumns(
        {
            "usage_year": date_part("occurred_at", "yyyy"),
            "usage_month": date_part("occurred_at", "mm"),
        }
    )
    layout = Layout(
        [PartitionColumn("usage_year", "int"), PartitionColumn("usage_month"), "meter"]
    )
    target = Schema.scratch(spark, "tables")["usage_by_month_and_meter"]
    template = usage.select("row_id", "amount", *layout.partition_names)
    create_table_like(template, target, TableSpec(layout))
    insert_into(usage.filter("batch_no <= 3"), target)
    insert_into(usage.filter("batch_no > 3"), target)
    per_partition = target.read().groupBy(*layout.partition_names)
    return per_partition.agg(
        count("*").alias("n_rows"), F.sum("amount").alias("total_amount")
    )


def layout_hash_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket usage by organisation, sorted newest first within each, and return each row's file position."""
    usage = read_input(spark, data_dir, "usage_batches").select(
        "row_id", "org_id", "occurred_at"
    )
    sort_keys = ["org_id", SortKey("occurred_at", descending=True)]
    target = Schema.scratch(spark, "tables")["usage_by_org"]
    spec = TableSpec(Layout(cluster_by="org_id", buckets=10, sort_by=sort_keys))
    build_table(usage.distinct(), target, spec)
    return with_file_positions(target.read())


def layout_range_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition usage into 16 time ranges and return each row with its range number.

    Each range is a directory of sorted, non-overlapping files, so many tasks can write it in parallel.
    """
    usage = read_input(spark, data_dir, "usage_batches").select(
        "row_id", "occurred_at", "amount"
    )
    usage_with_range = with_range_number(
        usage.distinct(), "occurred_at", 16, "cluster_no"
    )
    layout = Layout(
        partition_by="cluster_no", range_by="occurred_at", sort_by="occurred_at"
    )
    target = Schema.scratch(spark, "tables")["usage_by_time"]
    build_table(usage_with_range, target, TableSpec(layout))
    return target.read()


def clustered_join_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, revenue and last ship date per order from two tables bucketed on the order key.

    The bucketed join avoids a shuffle, unless a bucket is too large for a single task.
    """
    schema = Schema.scratch(spark, "tables")

    def build_bucketed_table(name: str, key: str, *columns: str) -> DataFrame:
        spec = TableSpec(Layout(cluster_by=key, buckets=10, sort_by=key))
        build_table(
            read_input(spark, data_dir, name).select(key, *columns), schema[name], spec
        )
        return schema[name].read()

    orders = build_bucketed_table("orders", "o_orderkey", "o_custkey")
    line_items = build_bucketed_table(
        "lineitem", "l_orderkey", "l_extendedprice", "l_discount", "l_shipdate"
    )
    per_order = line_items.groupBy("l_orderkey").agg(
        count("*").alias("n_lines"),
        expr("sum(l_extendedprice * (1 - l_discount)) AS revenue"),
        F.max("l_shipdate").alias("last_shipped"),
    )
    totals = orders.join(per_order, expr("o_orderkey = l_orderkey"), "left").selectExpr(
        "o_orderkey",
        "o_custkey",
        "coalesce(n_lines, 0) AS n_lines",
        "revenue",
        "last_shipped",
    )
    with bucketed_scan_if_balanced(orders, line_items):
        build_table(totals, schema["order_totals"])
    return schema["order_totals"].read()


def table_metadata_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a table's properties, lifecycle, comments and row count after two merges that pass no table spec."""
    usage = read_input(spark, data_dir, "usage_batches")
    spec = TableSpec(
        properties={"grade": "gold", "steward": "billing's desk"},
        lifecycle_days=3,
        comment="Usage, as billed",
        column_comments={"amount": "Net; may be negative"},
    )
    columns = ("usage_id", "org_id", "amount")
    target = Schema.scratch(spark, "tables")["billed_usage"]
    create_table_like(usage.select(*columns), target, spec)
    merge = Merge("usage_id", latest_by=ARRIVAL_ORDER)
    for batch_filter in ("batch_no <= 3", "batch_no > 3"):
        batch_df = usage.filter(batch_filter).select(*columns, *ARRIVAL_ORDER)
        load_incremental(batch_df, target, merge, on_schema_change="ignore")
    metadata = target.describe()
    items = {
        "property:grade": metadata.properties.get("grade"),
        "property:steward": metadata.properties.get("steward"),
        "lifecycle": str(metadata.lifecycle_days),
        "comment": metadata.comment,
        "comment:amount": metadata.column("amount").comment,
        "comment:org_id": metadata.column("org_id").comment,
        "rows": str(target.read().count()),
    }
    return create_report_df(spark, items.items(), "item string, item_value string")


def docs_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension table, a fact table and a view, persist comments and return the data dictionary."""
    orgs = read_input(spark, data_dir, "orgs").select("org_id", "org_name", "segment")
    usage = read_input(spark, data_dir, "usage_batches").select(
        "row_id", "org_id", "amount", "batch_no"
    )
    schema = Schema.scratch(spark, "docs")
    dim_orgs = schema["dim_orgs"]
    fct_usage = schema["fct_usage"]
    build_table(orgs, dim_orgs)
    build_table(usage, fct_usage, TableSpec(Layout(partition_by="batch_no")))
    build_view(ROWS_PER_ORG.bind({"usage": fct_usage}), schema["org_rows"])
    persist_metadata(require_table(dim_orgs), TableSpec(comment="Each customer's org"))
    persist_metadata(
        require_table(fct_usage),
        TableSpec(column_comments={"amount": "Net, in credits"}),
    )
    return data_dictionary(schema)


def lifecycle_expire_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which per-batch tables an expiry run drops, using each batch's latest load time as its write time.

    Batch 1 never expires, batch 2 is a temporary table, and the others are retained for three days.
    """
    usage = read_input(spark, data_dir, "usage_batches")
    schema = Schema.scratch(spark, "retention")
    specs = {1: TableSpec(), 2: TableSpec(temporary=True)}
    tables = {}
    for batch_no, loaded_at in (
        usage.groupBy("batch_no").agg(F.max("loaded_at")).collect()
    ):
        target = schema[f"batch_{batch_no}".replace("-", "minus_")]
        spec = specs.get(batch_no, TableSpec(lifecycle_days=3))
        create_table(
            usage.filter(f"batch_no = {batch_no}"), target, spec, now=loaded_at
        )
        tables[batch_no] = require_table(target)
    expire(schema, LISTING_TIME)
    report_rows = []
    for batch_no, table in tables.items():
        remaining_df = table.relation.read_if_exists()
        expiry_status = (
            (True, 0) if remaining_df is None else (False, remaining_df.count())
        )
        report_rows.append(
            (
                batch_no,
                table.definition.lifecycle_days,
                table.written_at(),
                *expiry_status,
            )
        )
    columns_ddl = "lifecycle_days int, last_written_at timestamp_ntz, dropped boolean, rows_left bigint"
    return create_report_df(spark, report_rows, f"batch_no int, {columns_ddl}")


def lifecycle_expire_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily partitions of readings an expiry run drops, retaining each for 14 days after its last load."""
    schema = Schema.scratch(spark, "retention")
    target = schema["readings"]
    spec = TableSpec(Layout(partition_by="ds"), lifecycle_days=14)
    for delivery in load_reading_deliveries(spark, data_dir):
        load_incremental(delivery.rows, target, Overwrite(), spec, now=delivery.value)
    table = require_table(target)
    partitions_before = table.partitions()
    expire(schema, LISTING_TIME)
    partitions_after = table.partitions()
    write_times = table.ledger().latest(WRITTEN_EVENT)
    report_rows = (
        (*partition, write_times[partition], partition not in partitions_after)
        for partition in partitions_before
    )
    remaining_counts = target.read().groupBy(expr("ds AS stored_ds")).count()
    return (
        create_report_df(
            spark,
            report_rows,
            "ds string, last_written_at timestamp_ntz, dropped boolean",
        )
        .join(remaining_counts, expr("ds <=> stored_ds"), "left")
        .selectExpr(
            "ds", "last_written_at", "dropped", "coalesce(count, 0) AS rows_left"
        )
    )
