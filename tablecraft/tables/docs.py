"""Persisting comments and properties to the catalog, and generating a data dictionary from it."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from tablecraft.functions.sqltext import quote, text_literal
from tablecraft.session import create_report_df
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.ledger import LEDGER_TABLE
from tablecraft.tables.publishing import WORK_SUFFIXES
from tablecraft.tables.relation import Relation, Schema
from tablecraft.tables.table import Table

DATA_DICTIONARY_SCHEMA = """
    table_database string, table_schema string, table_name string, table_type string,
    table_comment string, table_owner string,
    column_name string, column_index int, column_type string, column_comment string
"""


def persist_metadata(table: Table, spec: TableSpec) -> Table:
    """Write any new or changed comments, properties and lifecycle from ``spec`` to the catalog.

    Metadata omitted from the spec is left unchanged, as are the table's data and layout.
    """
    relation = table.relation
    definition = table.definition
    statements = [
        f"ALTER TABLE {relation} ALTER COLUMN {quote(column.name)} COMMENT {text_literal(comment)}"
        for name, comment in spec.column_comments.items()
        if (column := definition.column(name)) and column.comment != comment
    ]
    if spec.comment not in (None, definition.comment):
        statements.append(
            f"COMMENT ON TABLE {relation} IS {text_literal(spec.comment)}"
        )
    changed_properties = dict(
        spec.stored_properties().items() - definition.properties.items()
    )
    if not statements and not changed_properties:
        return table
    for statement in statements:
        relation.spark.sql(statement)
    relation.set_properties(changed_properties)
    return Table(relation, relation.describe())


def data_dictionary(schema: Schema, *other_schemas: Schema) -> DataFrame:
    """Return one row per column of every table and view in the given schemas, read from the live catalog."""
    relations = (
        relation
        for db_schema in (schema, *other_schemas)
        for relation in db_schema.relations()
    )
    public_relations = (
        relation
        for relation in relations
        if not relation.name.endswith((*WORK_SUFFIXES, LEDGER_TABLE))
    )
    return create_report_df(
        schema.spark,
        chain.from_iterable(map(dictionary_entries, public_relations)),
        DATA_DICTIONARY_SCHEMA,
    )


def dictionary_entries(relation: Relation) -> list[tuple]:
    """Return the data dictionary rows for a relation, or an empty list if it does not exist."""
    if not (definition := relation.describe()):
        return []
    catalog = relation.schema.catalog or relation.spark.catalog.currentCatalog()
    table_fields = (
        catalog,
        relation.schema.name,
        relation.name,
        definition.kind,
        definition.comment,
        definition.owner,
    )
    return [
        (*table_fields, column.name, index, column.data_type, column.comment)
        for index, column in enumerate(definition.columns)
    ]
