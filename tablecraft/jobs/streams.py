"""Jobs that replay the warehouse inputs as file streams.

Files arrive in a few groups. The stream is stopped after each group and resumed from its checkpoint.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tablecraft.jobs.inputs import (
    ARRIVAL_ORDER,
    BATCH_PARTITIONED_SPEC,
    STATUSES,
    USAGE_DAY,
    member_extracts,
    deduplicate_members,
    usage_loads,
)
from tablecraft.jobs.snapshots import MEMBER_TIMESTAMP_SNAPSHOT, VALIDITY_COLUMNS
from tablecraft.operators import checks
from tablecraft.operators.snapshots import PARTITION_BY_CLOSED_ON_SPEC
from tablecraft.operators.strategies import AppendNew, Merge
from tablecraft.sources.deliveries import Delivery
from tablecraft.sources.parquet import read_input
from tablecraft.streaming.files import replay
from tablecraft.streaming.sinks import (
    IncrementalSink,
    BufferedSnapshotSink,
    SnapshotSink,
    TotalsSink,
)
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.layout import Layout
from tablecraft.tables.relation import Schema

MAX_LOAD_GROUPS = 3

_HALVES_PER_LOAD_GROUP = 3
_MEMBER_COLUMNS = ("full_name", "tier", "balance")
_MEMBER_EXTRACT_SCHEMA = """
    row_id bigint, extracted_at timestamp_ntz, member_id bigint,
    full_name string, tier string, balance decimal(12,2), updated_at timestamp_ntz
"""


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each usage row exactly once to a table partitioned by day, no matter how late duplicates arrive."""
    source_schema = """
        row_id bigint, usage_id bigint, org_id bigint, occurred_at timestamp_ntz, amount decimal(12,2)
    """
    target = Schema.scratch(spark, "streams")["usage_by_day"]
    sink = IncrementalSink(
        target, AppendNew("row_id"), TableSpec(Layout(partition_by="usage_day"))
    )
    replay(
        _group_loads(usage_loads(spark, data_dir)),
        source_schema,
        sink,
        lambda df: df.selectExpr("*", USAGE_DAY),
    )
    return target.read()


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row for each ``usage_id``, even if inserts and corrections arrive out of order."""
    source_schema = """
        usage_id bigint, row_id bigint, batch_no int, org_id bigint, status string, amount decimal(12,2)
    """
    target = Schema.scratch(spark, "streams")["latest_usage"]
    sink = IncrementalSink(
        target,
        Merge("usage_id", latest_by=ARRIVAL_ORDER, only_newer=True),
        BATCH_PARTITIONED_SPEC,
    )
    replay(_group_loads(usage_loads(spark, data_dir)), source_schema, sink)
    return target.read().select(
        "usage_id", "row_id", "batch_no", "org_id", "status", "amount"
    )


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history from a stream whose micro-batches each contain one or more complete extracts."""
    target = Schema.scratch(spark, "streams")["member_history"]
    sink = SnapshotSink(
        target,
        MEMBER_TIMESTAMP_SNAPSHOT,
        "extracted_at",
        _members,
        PARTITION_BY_CLOSED_ON_SPEC,
    )
    replay(_group_loads(member_extracts(spark, data_dir)), _MEMBER_EXTRACT_SCHEMA, sink)
    return target.read().select("member_id", *_MEMBER_COLUMNS, *VALIDITY_COLUMNS)


def stream_snapshot_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same member history as ``stream_snapshot`` when extracts are split across micro-batches."""
    schema = Schema.scratch(spark, "streams")
    target = schema["member_history"]
    buffer_table = schema["waiting_members"]
    sink = BufferedSnapshotSink(
        target,
        MEMBER_TIMESTAMP_SNAPSHOT,
        "extracted_at",
        _members,
        PARTITION_BY_CLOSED_ON_SPEC,
        waiting=buffer_table,
    )
    is_first_half = F.hash("row_id") < 0
    half_dfs = (
        extract.rows.filter(condition)
        for extract in member_extracts(spark, data_dir)
        for condition in (is_first_half, ~is_first_half)
    )
    replay(
        (
            reduce(DataFrame.union, group)
            for group in batched(half_dfs, _HALVES_PER_LOAD_GROUP)
        ),
        _MEMBER_EXTRACT_SCHEMA,
        sink,
    )
    sink.finish()
    return target.read().select("member_id", *_MEMBER_COLUMNS, *VALIDITY_COLUMNS)


def stream_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of usage rows and data quality check failures per load hour."""
    source_schema = """
        loaded_at timestamp_ntz, usage_id bigint, org_id bigint, status string, occurred_at timestamp_ntz
    """
    orgs_df = read_input(spark, data_dir, "orgs")
    load_hour_sql = (
        "timestampadd(HOUR, hour(loaded_at), CAST(date(loaded_at) AS timestamp_ntz))"
    )

    def count_hourly_failures(usage_df: DataFrame) -> DataFrame:
        return (
            checks.flag_orphans(usage_df, "org_id", orgs_df, "org_is_unknown")
            .groupBy(expr(f"{load_hour_sql} AS load_hour"))
            .agg(
                expr("count(*) AS n_rows"),
                expr("count_if(usage_id IS NULL) AS n_null_key"),
                count_if(checks.is_not_accepted("status", STATUSES)).alias(
                    "n_bad_status"
                ),
                expr("count_if(org_is_unknown) AS n_unknown_org"),
                expr("count_if(occurred_at < loaded_at - INTERVAL 24 HOURS) AS n_late"),
            )
        )

    target = Schema.scratch(spark, "streams")["hourly_failures"]
    replay(
        _group_loads(usage_loads(spark, data_dir)),
        source_schema,
        TotalsSink(target, "load_hour", count_hourly_failures),
    )
    return target.read()


def _members(extract: DataFrame) -> DataFrame:
    return deduplicate_members(extract, *_MEMBER_COLUMNS, "updated_at")


def _group_loads(loads: list[Delivery]) -> list[DataFrame]:
    """Union consecutive loads into at most ``MAX_LOAD_GROUPS`` DataFrames, without splitting any load."""
    groups = batched(
        (load.rows for load in loads), math.ceil(len(loads) / MAX_LOAD_GROUPS)
    )
    return [reduce(DataFrame.union, group) for group in groups]
