"""Build and maintain analytics tables with Spark: seeds, models, incremental loads, SCD2 history and data tests."""

from tablecraft.functions.temporal import date_part, shift_time
from tablecraft.operators.batches import (
    append_batches,
    load_checked,
    merge_and_summarise,
)
from tablecraft.operators.contracts import Contract
from tablecraft.operators.incremental import Cursor, SchemaChange, load_incremental
from tablecraft.operators.keys import latest_per_key
from tablecraft.operators.models import build_table, build_view, create_table
from tablecraft.operators.point_in_time import point_in_time_join
from tablecraft.operators.seeds import BadValue, Seed, load_seed
from tablecraft.operators.snapshots import run_snapshot
from tablecraft.operators.sql_models import SqlModel
from tablecraft.operators.strategies import Append, AppendNew, Merge, Overwrite
from tablecraft.operators.suite import (
    AcceptedValues,
    Equals,
    FailsWhen,
    NotNull,
    Relationship,
    RowCount,
    Singular,
    Unique,
    run_checks,
)
from tablecraft.operators.versioning import ALL_COLUMNS, Snapshot, SourceKeys
from tablecraft.plans.loader import load_project
from tablecraft.plans.project import Project
from tablecraft.sources.parquet import ParquetSource
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.docs import data_dictionary
from tablecraft.tables.inserts import create_table_like, insert_into, insert_overwrite
from tablecraft.tables.layout import Layout, PartitionColumn, SortKey
from tablecraft.tables.lifecycle import expire
from tablecraft.tables.relation import Relation, Schema

__all__ = [
    "ALL_COLUMNS",
    "AcceptedValues",
    "Append",
    "AppendNew",
    "BadValue",
    "Contract",
    "Cursor",
    "Equals",
    "FailsWhen",
    "Layout",
    "Merge",
    "NotNull",
    "Overwrite",
    "ParquetSource",
    "PartitionColumn",
    "Project",
    "Relation",
    "Relationship",
    "RowCount",
    "Schema",
    "SchemaChange",
    "Seed",
    "Singular",
    "Snapshot",
    "SortKey",
    "SourceKeys",
    "SqlModel",
    "TableSpec",
    "Unique",
    "append_batches",
    "build_table",
    "build_view",
    "create_table",
    "create_table_like",
    "data_dictionary",
    "date_part",
    "expire",
    "insert_into",
    "insert_overwrite",
    "latest_per_key",
    "load_checked",
    "load_incremental",
    "load_project",
    "load_seed",
    "merge_and_summarise",
    "point_in_time_join",
    "run_checks",
    "run_snapshot",
    "shift_time",
]
