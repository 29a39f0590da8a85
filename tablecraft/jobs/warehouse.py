"""Jobs that audit the warehouse using its catalog listing, declared columns and model refs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.jobs.inputs import LISTING_TIME
from tablecraft.operators import lineage, listings
from tablecraft.operators.models import build_table
from tablecraft.sources.parquet import read_input
from tablecraft.tables.relation import Schema


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse data dictionary table, with one row per column of every relation."""
    target = Schema.scratch(spark, "warehouse")["data_dictionary"]
    build_table(listings.dictionary(_read_catalog_relations(spark, data_dir)), target)
    return target.read()


def contract_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between built models and their declarations: missing, extra and mistyped columns."""
    return listings.find_contract_drift(
        _read_catalog_relations(spark, data_dir),
        _read_declared_columns(spark, data_dir),
    )


def schema_evolution_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns to add or widen to make each table compatible with its declared schema."""
    return listings.plan_schema_evolution(
        _read_catalog_relations(spark, data_dir),
        _read_declared_columns(spark, data_dir),
    )


def persist_docs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column comment updates needed to sync the catalog with the declared descriptions."""
    return listings.plan_comment_updates(
        _read_catalog_relations(spark, data_dir),
        _read_declared_columns(spark, data_dir),
    )


def lifecycle_overdue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables past their retention period, including leftover staging tables."""
    return listings.find_expired_tables(
        _read_catalog_relations(spark, data_dir), LISTING_TIME
    ).select(
        "relation_id",
        "table_database",
        "table_name",
        "table_owner",
        "effective_days",
        "idle_days",
    )


def lineage_expiry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream models that would break, directly or transitively, if the expired tables were dropped."""
    expired_tables = listings.find_expired_tables(
        _read_catalog_relations(spark, data_dir), LISTING_TIME
    )
    affected_models = lineage.find_downstream_relations(
        _read_model_refs(spark, data_dir), expired_tables
    )
    return affected_models.withColumnRenamed("n_reached", "n_overdue")


def lineage_view_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each view to its base tables, flagging any that have been dropped."""
    return lineage.resolve_view_bases(
        _read_catalog_relations(spark, data_dir), _read_model_refs(spark, data_dir)
    )


def lineage_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topological build levels for a full rebuild, flagging models blocked by a dependency cycle."""
    return lineage.compute_build_levels(
        _read_catalog_relations(spark, data_dir), _read_model_refs(spark, data_dir)
    )


def _read_catalog_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_relations")


def _read_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "declared_columns")


def _read_model_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_refs")
