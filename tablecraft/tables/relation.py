"""Identifiers for schemas, tables and views, and catalog operations shared by tables and views."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tablecraft.errors import MissingRelationError
from tablecraft.functions.sqltext import quote, text_literal
from tablecraft.session import make_unique_name, make_work_path
from tablecraft.tables.definition import TABLE, VIEW, Definition, format_properties


@dataclass(frozen=True)
class Schema:
    """A database in the session's catalog. ``schema["orders"]`` returns a reference to a relation in it."""

    spark: SparkSession
    name: str = "default"
    catalog: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Schema:
        """Create an empty, uniquely named schema located in the cluster's shared directory."""
        return cls(spark, make_unique_name(label)).create(make_work_path(spark, label))

    def create(self, location: str | None = None) -> Schema:
        """Create the schema if it is missing. No CREATE privilege is required if it already exists."""
        if not self.spark.catalog.databaseExists(str(self)):
            location_clause = f" LOCATION {text_literal(location)}" if location else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self}{location_clause}")
        return self

    def relations(self) -> list[Relation]:
        """Return the schema's tables and views, sorted by name."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self}").collect()
        return [
            self[name]
            for name in sorted(r.tableName for r in table_rows if not r.isTemporary)
        ]

    def __getitem__(self, name: str) -> Relation:
        return Relation(self, name)

    def __str__(self) -> str:
        return ".".join(quote(part) for part in (self.catalog, self.name) if part)


@dataclass(frozen=True)
class Relation:
    """A reference to a table or view that may not exist yet. ``str()`` returns its qualified SQL name."""

    schema: Schema
    name: str

    @property
    def spark(self) -> SparkSession:
        return self.schema.spark

    def in_session(self, spark: SparkSession) -> Relation:
        """Return the same relation bound to another Spark session."""
        return replace(self.schema, spark=spark)[self.name]

    def with_suffix(self, suffix: str) -> Relation:
        return self.schema[self.name + suffix]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def kind(self) -> str | None:
        """Return ``'TABLE'`` or ``'VIEW'``, or ``None`` if the relation does not exist."""
        if not self.exists():
            return None
        return (
            VIEW
            if self.spark.catalog.getTable(str(self)).tableType == "VIEW"
            else TABLE
        )

    def describe(self) -> Definition | None:
        """Return the relation's definition from the catalog, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self} AS JSON"
        ).collect()
        return Definition.from_catalog(
            json.loads(metadata_json), self.spark.table(str(self)).schema
        )

    def read_if_exists(self) -> DataFrame | None:
        return self.spark.table(str(self)) if self.exists() else None

    def read(self) -> DataFrame:
        df = self.read_if_exists()
        if df is None:
            raise MissingRelationError(f"{self} does not exist")
        return df

    def drop(self) -> None:
        """Drop the table or view if it exists."""
        if kind := self.kind():
            self.spark.sql(f"DROP {kind} {self}")

    def rename_to(self, target: Relation, definition: Definition | None = None) -> None:
        """Rename the table or view within its catalog. Passing its definition saves a catalog lookup."""
        definition = definition or self.describe()
        if definition is None:
            raise MissingRelationError(f"{self} does not exist")
        self.spark.sql(
            f"ALTER {definition.kind} {self} RENAME TO {quote(target.schema.name)}.{quote(target.name)}"
        )
        if definition.layout.partition_by:
            target.sync_partitions()

    def sync_partitions(self) -> None:
        """Sync partition metadata with storage. A rename moves the directories without updating the catalog."""
        self.spark.sql(f"REPAIR TABLE {self} SYNC PARTITIONS")

    def set_properties(self, properties: Mapping[str, str]) -> None:
        if properties:
            self.spark.sql(
                f"ALTER TABLE {self} SET TBLPROPERTIES ({format_properties(properties)})"
            )

    def unset_properties(self, names: Iterable[str]) -> None:
        if names_sql := ", ".join(map(text_literal, names)):
            self.spark.sql(
                f"ALTER TABLE {self} UNSET TBLPROPERTIES IF EXISTS ({names_sql})"
            )

    def __str__(self) -> str:
        return f"{self.schema}.{quote(self.name)}"
