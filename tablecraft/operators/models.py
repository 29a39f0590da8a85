"""Materialize a model as a table or a view.

A model is a DataFrame or a :class:`Query`. A model that is only passed to downstream models is
ephemeral: Spark inlines it into their query plans and nothing is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablecraft.errors import ConfigError
from tablecraft.functions.sqltext import quote
from tablecraft.operators.contracts import Contract
from tablecraft.operators.sql_models import Query
from tablecraft.session import settings
from tablecraft.tables.definition import (
    EMPTY_SPEC,
    VIEW,
    Definition,
    TableSpec,
    comment_clause,
    format_properties,
)
from tablecraft.tables.publishing import (
    STAGING_SUFFIX,
    AuditCallback,
    rebuild,
    recover,
    swap_in,
)
from tablecraft.tables.relation import Relation


@contextmanager
def model_rows(spark: SparkSession, model: DataFrame | Query) -> Iterator[DataFrame]:
    """Yield the model's DataFrame, with its Spark settings applied for the duration of the block."""
    if isinstance(model, DataFrame):
        yield model
    else:
        with settings(spark, model.settings):
            yield model.run(spark)


def build_table(
    model: DataFrame | Query,
    target: Relation,
    spec: TableSpec = EMPTY_SPEC,
    *,
    contract: Contract | None = None,
    audit: AuditCallback | None = None,
    now: datetime | None = None,
) -> None:
    """Materialize a model as a table, replacing any table or view with the same name.

    The existing relation is kept until the new rows are fully written and have passed the contract
    and ``audit``, a callback that receives the written rows and may raise to reject them.
    """

    def validate_staged(staged_df: DataFrame) -> None:
        if contract:
            contract.check_values(staged_df)
        if audit:
            audit(staged_df)

    recover(target)
    with model_rows(target.spark, model) as df:
        if contract:
            df, spec = contract.shape(df, spec)
        rebuild(df, target, spec.define(df), now, audit=validate_staged)


def create_table(
    model: DataFrame | Query,
    target: Relation,
    spec: TableSpec = EMPTY_SPEC,
    *,
    contract: Contract | None = None,
    now: datetime | None = None,
) -> bool:
    """Materialize a model as a table if the target does not exist, and return whether it was written.

    A temporary table is always written: any relation with its name is left over from an earlier run.
    """
    recover(target)
    if target.exists() and not spec.temporary:
        return False
    build_table(model, target, spec, contract=contract, now=now)
    return True


def build_view(
    model: Query | str,
    target: Relation,
    spec: TableSpec = EMPTY_SPEC,
    *,
    contract: Contract | None = None,
) -> None:
    """Create a view from a SQL model, replacing any table or view with the same name.

    Only the descriptions and properties in ``spec`` apply. A contract is validated against the
    query's current result and does not reorder its columns.
    """
    query = Query(model) if isinstance(model, str) else model
    if not isinstance(query, Query) or query.frames:
        raise ConfigError(
            f"{target} is a view: it must be SQL that reads only stored inputs"
        )
    if str(target).lower() in query.text.lower():
        raise ConfigError(
            f"{target} cannot become a view of itself, which would drop the rows that it reads"
        )
    recover(target)
    with model_rows(target.spark, query) as df:
        if contract:
            contract.check_columns(df)
            contract.check_values(df)
    properties = {name: str(value) for name, value in spec.properties.items()}
    columns = spec.columns_for(df.schema)
    new_definition = Definition(
        columns, properties=properties, comment=spec.comment, kind=VIEW
    )
    old_definition = target.describe()
    if old_definition is None or old_definition.kind == VIEW:
        query.run(target.spark, _create_view_sql(target, new_definition))
    else:
        query.run(
            target.spark,
            _create_view_sql(target.with_suffix(STAGING_SUFFIX), new_definition),
        )
        swap_in(target, new_definition, old_definition)


def _create_view_sql(view: Relation, definition: Definition) -> str:
    columns = ", ".join(
        quote(c.name) + comment_clause(c.comment) for c in definition.columns
    )
    properties = definition.properties
    return (
        f"CREATE OR REPLACE VIEW {view} ({columns}){comment_clause(definition.comment)}"
        + (f" TBLPROPERTIES ({format_properties(properties)})" if properties else "")
        + " AS\n"
    )
