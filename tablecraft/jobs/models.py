"""Jobs that materialise usage and order models as tables and views."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tablecraft.functions.sqltext import time_literal
from tablecraft.functions.temporal import date_part, shift_time
from tablecraft.jobs.inputs import (
    NIGHTLY_RUN_TIME,
    load_member_deliveries,
    posted_usage,
)
from tablecraft.operators.incremental import load_incremental
from tablecraft.operators.models import build_table, build_view, create_table
from tablecraft.operators.sql_models import SqlModel
from tablecraft.operators.strategies import Append
from tablecraft.session import checkpoint_rows, resolve_run_time
from tablecraft.sources.parquet import get_input_source, read_input
from tablecraft.tables.inserts import insert_into
from tablecraft.tables.relation import Schema

# The sign bit and bit 4 of the usage flags.
FLAG_MASK = -9223372036854775792

ROWS_PER_STATUS = SqlModel(
    "SELECT status, count(*) AS n_rows FROM {{ usage }} GROUP BY status"
)
USAGE_PER_METER_AND_STATUS = SqlModel("""
    SELECT meter, status, count(*) AS n_rows, sum(amount) AS total_amount
    FROM {{ usage }}
    GROUP BY meter, status
""")
ROWS_PER_METER = SqlModel(
    """
    SELECT meter, count(*) AS n_rows
    FROM {{ usage }}
    WHERE :last_batch IS NULL OR batch_no <= :last_batch
    GROUP BY meter
    """,
    defaults={"last_batch": None},
)
ORDERS_PER_NATION_AND_YEAR = SqlModel(
    """
    WITH per_customer AS (
        SELECT o_custkey, year(o_orderdate) AS order_year,
               count(*) AS n_orders, sum(o_totalprice) AS total_price
        FROM {{ orders }}
        WHERE o_orderdate >= :start AND o_orderdate < :stop AND o_orderstatus = :status
        GROUP BY ALL
    )
    SELECT n_name, order_year, sum(n_orders) AS n_orders, count(*) AS n_customers,
           sum(total_price) AS total_price
    FROM per_customer
    JOIN {{ customer }} ON o_custkey = c_custkey
    JOIN {{ nation }} ON c_nationkey = n_nationkey
    GROUP BY n_name, order_year
    """,
    defaults={"start": date(1990, 1, 1), "stop": date(2100, 1, 1), "status": "O"},
    settings={"spark.sql.crossJoin.enabled": "false"},
)


def table_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of billed usage per organisation, month and meter group.

    Organisations are joined after aggregation to avoid skew, since by then even the largest has only a few rows.
    """
    usage_df, orgs_df, meters_df = (
        read_input(spark, data_dir, name)
        for name in ("usage_batches", "orgs", "meter_types")
    )
    monthly_df = (
        posted_usage(
            usage_df,
            "org_id",
            "member_id",
            "meter",
            "occurred_at",
            "quantity",
            "amount",
        )
        .join(meters_df.select("meter", "meter_group"), "meter", "left")
        .groupBy(
            "org_id",
            expr("trunc(date(occurred_at), 'MONTH') AS usage_month"),
            "meter_group",
        )
        .agg(
            count("*").alias("n_rows"),
            count_distinct("member_id").alias("n_members"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("amount").alias("total_amount"),
        )
    )
    enriched_df = monthly_df.join(orgs_df.select("org_id", "segment"), "org_id", "left")
    target = Schema.scratch(spark, "models")["monthly_usage"]
    create_table(
        enriched_df.select(*monthly_df.columns[:3], "segment", *monthly_df.columns[3:]),
        target,
    )
    return target.read()


def view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per meter and status from a view created before most rows were loaded."""
    usage_df = read_input(spark, data_dir, "usage_batches").select(
        "batch_no", "meter", "status", "amount"
    )
    schema = Schema.scratch(spark, "models")
    table = schema["usage"]
    view = schema["usage_summary"]
    build_table(usage_df.filter("batch_no <= 2"), table)
    build_view(ROWS_PER_STATUS.bind({"usage": table}), view)
    build_view(USAGE_PER_METER_AND_STATUS.bind({"usage": table}), view)
    insert_into(usage_df.filter("batch_no > 2"), table)
    return view.read()


def ephemeral_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of posted spend per current member without materialising its upstream models."""
    member_spend_df = (
        posted_usage(
            read_input(spark, data_dir, "usage_batches"), "member_id", "amount"
        )
        .groupBy("member_id")
        .agg(count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
    )
    current_members_df = load_member_deliveries(spark, data_dir, "tier")[-1].rows
    spend_df = current_members_df.join(member_spend_df, "member_id", "left").selectExpr(
        "member_id",
        "tier",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(total_amount, 0) AS total_amount",
    )
    target = Schema.scratch(spark, "models")["current_member_spend"]
    build_table(spend_df, target)
    return target.read()


def relation_kind_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one relation as a table, a view and an incremental table, returning its rows at each stage."""
    inputs = {"usage": get_input_source(spark, data_dir, "usage_batches")}
    target = Schema.scratch(spark, "models")["rows_per_meter"]
    build_steps = [
        (build_table, 1),
        (build_view, 3),
        (partial(load_incremental, strategy=Append()), None),
    ]
    stage_dfs = []
    for stage, (build, last_batch) in enumerate(build_steps, start=1):
        build(ROWS_PER_METER.bind(inputs, {"last_batch": last_batch}), target)
        select_exprs = [
            f"{stage} AS stage",
            "meter",
            f"'{target.kind()}' AS table_type",
            "n_rows",
        ]
        stage_dfs.append(checkpoint_rows(target.read().selectExpr(*select_exprs)))
    return reduce(DataFrame.union, stage_dfs)


def sql_model_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fulfilled orders from 1996 to 1998 per nation and year using a parameterised SQL model."""
    inputs = {
        name: get_input_source(spark, data_dir, name)
        for name in ("orders", "customer", "nation")
    }
    variables = {"start": date(1996, 1, 1), "stop": date(1999, 1, 1), "status": "F"}
    target = Schema.scratch(spark, "models")["orders_per_nation"]
    build_table(ORDERS_PER_NATION_AND_YEAR.bind(inputs, variables), target)
    return target.read()


def timestamp_shift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each usage row's timestamp by an offset in each calendar unit."""
    timestamps_df = (
        read_input(spark, data_dir, "usage_batches")
        .select("row_id", "occurred_at")
        .distinct()
    )
    return timestamps_df.select(
        "row_id",
        shift_time("occurred_at").alias("next_hour"),
        shift_time("occurred_at", -1, "yyyy").alias("last_year"),
        shift_time("occurred_at", 1, "mm").alias("next_month"),
        shift_time("occurred_at", -7, "dd").alias("last_week"),
        shift_time("occurred_at", 90, "mi").alias("plus_90_minutes"),
        shift_time("occurred_at", -30, "ss").alias("minus_30_seconds"),
    )


def calendar_parts_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posted usage by year, month, day and hour, the grain of hourly partitions."""
    units = {
        "usage_year": "yyyy",
        "usage_month": "mm",
        "usage_day": "dd",
        "usage_hour": "hh",
    }
    return (
        posted_usage(
            read_input(spark, data_dir, "usage_batches"), "occurred_at", "amount"
        )
        .groupBy(
            *(
                date_part("occurred_at", unit).alias(name)
                for name, unit in units.items()
            )
        )
        .agg(count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
    )


def staging_expressions_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged usage for the nightly run."""
    return staged_usage(read_input(spark, data_dir, "usage_batches"), NIGHTLY_RUN_TIME)


def staged_usage(usage_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Stage active usage rows: fill nulls, cast amounts and masked flags to strings, and add the run time."""
    active_df = usage_df.filter(
        "usage_id IS NOT NULL AND (status IS NULL OR status IN ('pending', 'posted'))"
    )
    return (
        active_df.select("row_id", "status", "quantity", "amount", "flags")
        .distinct()
        .selectExpr(
            "row_id",
            "coalesce(status, 'unknown') AS status",
            "bigint(coalesce(quantity, 0)) AS units",
            "coalesce(string(amount), '') AS amount_text",
            f"string(flags & {FLAG_MASK}L) AS masked_flags",
            f"{time_literal(resolve_run_time(now))} AS run_at",
        )
    )
