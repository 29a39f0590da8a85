"""Warehouse-wide metadata reports, computed from an exported listing rather than the live catalog.

A listing has one row per relation: ``relation_id``, its names, ``is_view``, ``is_temporary``, its
comment and owner, ``lifecycle_days``, ``last_written_at``, and the arrays ``data_columns`` and
``partition_columns`` of ``(column_name, column_type, column_comment)``. Declarations have one row
per declared column: ``declaration_id`` (higher is more recent), ``relation_id``, ``column_name``,
``data_type`` and ``description``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by

from tablecraft.functions.datatypes import common_type_sql
from tablecraft.functions.sqltext import time_literal
from tablecraft.functions.temporal import MICROS_PER_DAY, to_ordinal_sql
from tablecraft.session import resolve_run_time
from tablecraft.tables.definition import TABLE, TEMPORARY_LIFECYCLE_DAYS, VIEW

_EXPLODE_COLUMNS_SQL = """posexplode(
    coalesce(concat(data_columns, partition_columns), data_columns, partition_columns)
) AS (column_index, entry)"""


def dictionary(listing_df: DataFrame) -> DataFrame:
    """One row per column of every relation, numbered from 0 with partition columns last."""
    return listing_df.selectExpr("*", _EXPLODE_COLUMNS_SQL).selectExpr(
        "relation_id",
        "table_database",
        "coalesce(table_schema, 'default') AS table_schema",
        "table_name",
        f"if(is_view, '{VIEW}', '{TABLE}') AS table_type",
        "table_comment",
        "table_owner",
        "entry.column_name",
        "column_index",
        "entry.column_type",
        "entry.column_comment",
    )


def find_expired_tables(
    listing_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the tables past their retention period, with ``effective_days`` and ``idle_days`` (rounded down)."""
    time_type = listing_df.schema["last_written_at"].dataType
    now_sql = time_literal(resolve_run_time(now), time_type.simpleString())
    idle_micros_sql = f"{to_ordinal_sql(now_sql, time_type)} - {to_ordinal_sql('last_written_at', time_type)}"
    retention_days_sql = (
        f"coalesce(lifecycle_days, if(is_temporary, {TEMPORARY_LIFECYCLE_DAYS}, NULL))"
    )
    return (
        listing_df.filter("NOT is_view")
        .selectExpr(
            "*",
            f"{retention_days_sql} AS effective_days",
            f"{idle_micros_sql} AS _idle",
        )
        .selectExpr("*", f"pmod(_idle, {MICROS_PER_DAY}) AS _rest")
        .selectExpr("*", f"(_idle - _rest) DIV {MICROS_PER_DAY} AS idle_days")
        .filter(
            "idle_days > effective_days OR (idle_days = effective_days AND _rest > 0)"
        )
        .drop("_idle", "_rest")
    )


def find_contract_drift(listing_df: DataFrame, declarations_df: DataFrame) -> DataFrame:
    """Return the ``missing``, ``extra`` and ``mistyped`` columns of every relation that has declarations."""
    problem_sql = """CASE
        WHEN actual IS NULL THEN 'missing'
        WHEN declared IS NULL THEN 'extra'
        WHEN declared.type != actual.type THEN 'mistyped'
    END"""
    return (
        _join_actual_and_declared_columns(listing_df, declarations_df)
        .selectExpr(
            "relation_id",
            "column_name",
            f"{problem_sql} AS problem",
            "declared.type AS declared_type",
            "actual.type AS actual_type",
        )
        .filter("problem IS NOT NULL")
    )


def plan_schema_evolution(
    listing_df: DataFrame, declarations_df: DataFrame
) -> DataFrame:
    """Return the columns to ``add`` or ``widen`` to ``new_type`` so that tables match their declarations.

    A type mismatch that widening cannot resolve is reported as a ``conflict``.
    """
    widened_type_sql = common_type_sql("declared.type", "actual.type")
    action_sql = """CASE
        WHEN actual IS NULL THEN 'add'
        WHEN new_type IS NULL THEN 'conflict'
        WHEN new_type != actual.type THEN 'widen'
    END"""
    return (
        _join_actual_and_declared_columns(
            listing_df.filter("NOT is_view"), declarations_df
        )
        .filter("declared.type IS NOT NULL")
        .selectExpr(
            "*", f"if(actual IS NULL, declared.type, {widened_type_sql}) AS new_type"
        )
        .selectExpr("relation_id", "column_name", f"{action_sql} AS action", "new_type")
        .filter("action IS NOT NULL")
    )


def plan_comment_updates(
    listing_df: DataFrame, declarations_df: DataFrame
) -> DataFrame:
    """Return the column comment updates needed to match the non-empty declared descriptions."""
    return (
        _join_actual_and_declared_columns(listing_df, declarations_df)
        .filter("actual IS NOT NULL AND declared.comment != ''")
        .filter("NOT (declared.comment <=> actual.comment)")
        .selectExpr(
            "relation_id",
            "column_name",
            "actual.comment AS old_comment",
            "declared.comment AS new_comment",
        )
    )


def _join_actual_and_declared_columns(
    listing_df: DataFrame, declarations_df: DataFrame
) -> DataFrame:
    """Return ``actual`` and ``declared`` metadata per lowercased column name, for relations in both inputs.

    Each is a struct of ``type`` and ``comment``, or null. For a duplicate column name, the first actual
    entry and the latest declaration are used. A single aggregation replaces two plus a full outer join.
    """

    def column_metadata_sql(data_type: str, comment: str) -> str:
        return f"struct(replace(lower({data_type}), ' ', '') AS type, {comment} AS comment)"

    actual_df = (
        listing_df.join(
            declarations_df.select("relation_id").distinct(), "relation_id", "left_semi"
        )
        .selectExpr("relation_id", _EXPLODE_COLUMNS_SQL)
        .filter("entry.column_name IS NOT NULL")
        .selectExpr(
            "relation_id",
            "lower(entry.column_name) AS column_name",
            "column_index",
            f"{column_metadata_sql('entry.column_type', 'entry.column_comment')} AS described",
        )
    )
    declared_df = declarations_df.join(
        listing_df.select("relation_id"), "relation_id", "left_semi"
    ).selectExpr(
        "relation_id",
        "lower(column_name) AS column_name",
        "declaration_id",
        f"{column_metadata_sql('data_type', 'description')} AS described",
    )
    return (
        actual_df.unionByName(declared_df, allowMissingColumns=True)
        .groupBy("relation_id", "column_name")
        .agg(
            min_by("described", "column_index").alias("actual"),
            max_by("described", "declaration_id").alias("declared"),
        )
    )
