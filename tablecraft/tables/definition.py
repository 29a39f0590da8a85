"""User-declared table specs and the table definitions stored in the catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tablecraft.errors import ConfigError, SchemaError
from tablecraft.functions.datatypes import canonical_type, field_type_name
from tablecraft.functions.sqltext import column_list, quote, text_literal
from tablecraft.tables.layout import Layout, SortKey

TABLE = "TABLE"
VIEW = "VIEW"

LIFECYCLE_PROPERTY = "tablecraft.lifecycle_days"
TEMPORARY_PROPERTY = "tablecraft.temporary"
RANGE_BY_PROPERTY = "tablecraft.range_by"
SORT_BY_PROPERTY = "tablecraft.sort_by"
OVERWRITE_MODE_OPTION = "partitionOverwriteMode"

TEMPORARY_LIFECYCLE_DAYS = 1

# Spark's placeholder for a property whose name or value looks sensitive.
_REDACTED = "*********(redacted)"


@dataclass(frozen=True)
class ColumnDef:
    """A column's name, data type and comment."""

    name: str
    data_type: str
    comment: str | None = None

    @classmethod
    def of(cls, struct_field: StructField) -> ColumnDef:
        return cls(
            struct_field.name,
            field_type_name(struct_field),
            struct_field.metadata.get("comment"),
        )

    def ddl(self) -> str:
        return f"{quote(self.name)} {self.data_type}{comment_clause(self.comment)}"


@dataclass(frozen=True)
class TableSpec:
    """User-declared table configuration, separate from the query that populates the table.

    Attributes:
        layout: Partitioning, clustering and sort order. Applied when the table is (re)built.
        properties: Arbitrary key-value metadata.
        lifecycle_days: Retention period in days since the last write, applied to the table or to
            each of its partitions.
        temporary: Whether the table is short-lived. If so, its lifecycle defaults to one day.
        comment: The table comment.
        column_comments: Comments by column name.
        column_types: Storage types by column name, such as ``varchar(16)``.
    """

    layout: Layout = field(default_factory=Layout)
    properties: Mapping[str, str] = field(default_factory=dict)
    lifecycle_days: int | None = None
    temporary: bool = False
    comment: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)
    column_types: Mapping[str, str] = field(default_factory=dict)

    def columns_for(self, schema: StructType) -> tuple[ColumnDef, ...]:
        """Return the columns of ``schema`` with the declared types and comments applied."""
        partition_columns = self.layout.partition_by
        types = _merge_by_lowercase_name(
            self.column_types, {p.name: p.data_type for p in partition_columns}
        )
        comments = _merge_by_lowercase_name(
            {p.name: p.comment for p in partition_columns}, self.column_comments
        )
        columns = []
        for column in map(ColumnDef.of, schema):
            name = column.name.lower()
            data_type = (
                canonical_type(types[name]) if name in types else column.data_type
            )
            columns.append(
                ColumnDef(column.name, data_type, comments.get(name, column.comment))
            )
        return tuple(columns)

    def stored_properties(self) -> dict[str, str]:
        """Return the declared table properties, including the effective lifecycle."""
        properties = {name: str(value) for name, value in self.properties.items()}
        if self.temporary:
            properties |= {
                TEMPORARY_PROPERTY: "true",
                LIFECYCLE_PROPERTY: str(TEMPORARY_LIFECYCLE_DAYS),
            }
        if self.lifecycle_days is not None:
            properties[LIFECYCLE_PROPERTY] = str(int(self.lifecycle_days))
        return properties

    def define(self, df: DataFrame) -> Definition:
        """The definition of a new table for ``rows``, with the partition columns last."""
        columns = {
            column.name.lower(): column for column in self.columns_for(df.schema)
        }
        if len(columns) < len(df.columns):
            raise SchemaError(f"a table cannot repeat a column name: {df.columns}")
        layout = self.layout
        sort_names = [key.name for key in layout.sort_by]
        layout_columns = [
            *layout.partition_names,
            *layout.cluster_by,
            *layout.range_by,
            *sort_names,
        ]
        if unknown_columns := [
            name for name in layout_columns if name.lower() not in columns
        ]:
            raise ConfigError(
                f"the layout names columns that the table lacks: {unknown_columns}"
            )
        if layout.cluster_by and layout.buckets is None:
            num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            layout = replace(layout, buckets=num_buckets)
        partition_columns = [
            columns.pop(name.lower()) for name in layout.partition_names
        ]
        return Definition(
            columns=(*columns.values(), *partition_columns),
            layout=layout,
            properties=self.stored_properties() | _layout_properties(layout),
            comment=self.comment,
            options={OVERWRITE_MODE_OPTION: "dynamic"} if partition_columns else {},
        )


EMPTY_SPEC = TableSpec()


@dataclass(frozen=True)
class Definition:
    """Catalog metadata for a table or view.

    ``reproducible`` indicates whether :meth:`create_sql` creates an equivalent table that can replace
    this one. It is false for external tables, tables with redacted property values, and tables that
    use a Hive format or column defaults.
    """

    columns: tuple[ColumnDef, ...]
    layout: Layout = field(default_factory=Layout)
    properties: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    kind: str = TABLE
    provider: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    reproducible: bool = True
    owner: str | None = None

    @classmethod
    def from_catalog(cls, metadata: Mapping, schema: StructType) -> Definition:
        """Build a definition from the output of ``DESCRIBE EXTENDED ... AS JSON`` and the read schema."""
        properties = metadata.get("table_properties", {})
        unredacted_properties = {
            name: value for name, value in properties.items() if value != _REDACTED
        }
        sort_keys = [
            SortKey(**key)
            for key in json.loads(unredacted_properties.get(SORT_BY_PROPERTY, "[]"))
        ]
        return cls(
            columns=tuple(map(ColumnDef.of, schema)),
            layout=Layout(
                partition_by=metadata.get("partition_columns", ()),
                cluster_by=metadata.get("bucket_columns", ()),
                buckets=metadata.get("num_buckets"),
                range_by=json.loads(unredacted_properties.get(RANGE_BY_PROPERTY, "[]")),
                sort_by=sort_keys or metadata.get("sort_columns", ()),
            ),
            properties=properties,
            comment=metadata.get("comment"),
            kind=VIEW if metadata["type"] == "VIEW" else TABLE,
            provider=metadata.get("provider", "parquet"),
            options=metadata.get("storage_properties", {}),
            reproducible=_is_reproducible(metadata),
            owner=metadata.get("owner"),
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def lifecycle_days(self) -> int | None:
        return (
            int(self.properties[LIFECYCLE_PROPERTY])
            if LIFECYCLE_PROPERTY in self.properties
            else None
        )

    def column(self, name: str) -> ColumnDef | None:
        """Look up a column by name, case-insensitively as Spark does."""
        return next((c for c in self.columns if c.name.lower() == name.lower()), None)

    def with_properties(self, properties: Mapping[str, str]) -> Definition:
        return replace(self, properties={**self.properties, **properties})

    def create_sql(self, table_name: str) -> str:
        """Return the ``CREATE TABLE`` statement for an empty table with this definition."""
        layout = self.layout
        columns_ddl = ", ".join(column.ddl() for column in self.columns)
        clauses = [f"CREATE TABLE {table_name} ({columns_ddl}) USING {self.provider}"]
        if self.options:
            clauses.append(f"OPTIONS ({format_properties(self.options)})")
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({column_list(layout.partition_names)})")
        if layout.cluster_by:
            clauses.append(f"CLUSTERED BY ({column_list(layout.cluster_by)})")
            if layout.catalog_sorted:
                clauses.append(
                    f"SORTED BY ({column_list(key.name for key in layout.sort_by)})"
                )
            clauses.append(f"INTO {layout.buckets} BUCKETS")
        if self.properties:
            clauses.append(f"TBLPROPERTIES ({format_properties(self.properties)})")
        return " ".join(clauses) + comment_clause(self.comment)


def comment_clause(comment: str | None) -> str:
    """Return a ``COMMENT`` clause with a leading space, or an empty string if ``comment`` is ``None``."""
    return "" if comment is None else f" COMMENT {text_literal(comment)}"


def format_properties(properties: Mapping[str, str]) -> str:
    """Format key-value pairs for a ``TBLPROPERTIES`` or ``OPTIONS`` clause."""
    return ", ".join(
        f"{text_literal(k)} = {text_literal(v)}" for k, v in properties.items()
    )


def _is_reproducible(metadata: Mapping) -> bool:
    property_values = [
        *metadata.get("table_properties", {}).values(),
        *metadata.get("storage_properties", {}).values(),
    ]
    return (
        metadata["type"] == "MANAGED"
        and metadata.get("provider") != "hive"
        and _REDACTED not in property_values
        and not any("default" in column for column in metadata["columns"])
    )


def _layout_properties(layout: Layout) -> dict[str, str]:
    """Serialize the layout settings that Spark DDL cannot express as table properties."""
    properties = {
        RANGE_BY_PROPERTY: layout.range_by,
        SORT_BY_PROPERTY: [asdict(key) for key in layout.sort_by],
    }
    return {name: json.dumps(value) for name, value in properties.items() if value}


def _merge_by_lowercase_name(*mappings: Mapping[str, str | None]) -> dict[str, str]:
    """Merge mappings by lowercase column name. Later values take precedence, unless they are ``None``."""
    pairs = (pair for mapping in mappings for pair in mapping.items())
    return {name.lower(): value for name, value in pairs if value is not None}
