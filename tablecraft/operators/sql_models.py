"""Spark SQL models with named inputs.

``{{ name }}`` references an input, and ``:name`` references a variable. Variables are passed to Spark
as query parameters, so their values need no quoting and cannot inject SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablecraft.errors import ConfigError, MissingRelationError
from tablecraft.functions.sqltext import time_literal
from tablecraft.session import settings, make_unique_name
from tablecraft.sources.parquet import ParquetSource
from tablecraft.tables.relation import Relation

_INPUT_PATTERN = re.compile(r"\{\{\s*([A-Za-z_]\w*)\s*\}\}")
_VARIABLE_PATTERN = re.compile(r":(\w+)")


@dataclass(frozen=True)
class Query:
    """A SQL query with its inputs and variables bound.

    When used as another model's input, it acts as an ephemeral model: its SQL is inlined and never
    materialized. ``frames`` maps the temp view names in the SQL to their DataFrames.
    """

    text: str
    variables: Mapping[str, Any] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    def run(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        """Run the SQL with the query's Spark settings, prepending ``prefix`` if given."""
        used_variables = set(_VARIABLE_PATTERN.findall(self.text))
        args = {
            name: _to_sql_parameter(value)
            for name, value in self.variables.items()
            if name in used_variables
        }
        try:
            for name, df in self.frames.items():
                # Dropping a view uncaches its plan, so add a no-op filter to preserve the caller's cache.
                df.filter("true").createGlobalTempView(name)
            with settings(spark, self.settings):
                return spark.sql(prefix + self.text, args=args or None)
        finally:
            for name in self.frames:
                spark.catalog.dropGlobalTempView(name)


Input = Relation | ParquetSource | Query | DataFrame


@dataclass(frozen=True)
class SqlModel:
    """A SQL template with default variable values and the Spark settings to run it with."""

    text: str
    defaults: Mapping[str, Any] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def input_names(self) -> tuple[str, ...]:
        """The distinct input names referenced in the SQL, in order of appearance."""
        return tuple(dict.fromkeys(_INPUT_PATTERN.findall(self.text)))

    def bind(
        self, inputs: Mapping[str, Input], variables: Mapping[str, Any] | None = None
    ) -> Query:
        """Bind inputs and variables into a :class:`Query`. ``variables`` overrides the defaults.

        The variables and settings of inlined queries are merged in. Conflicting values raise ``ConfigError``.
        """
        if missing := [name for name in self.input_names if name not in inputs]:
            raise MissingRelationError(
                f"the model reads inputs that were not given: {missing}"
            )
        merged_vars = {**self.defaults, **(variables or {})}
        frames = {}
        input_sql = {}
        merged_settings = dict(self.settings)
        for name in self.input_names:
            source = inputs[name]
            if isinstance(source, Query):
                if conflicts := [
                    k
                    for k, v in source.variables.items()
                    if merged_vars.setdefault(k, v) != v
                ]:
                    raise ConfigError(
                        f"{name} and its reader disagree on the variables {conflicts}"
                    )
                if conflicts := [
                    k
                    for k, v in source.settings.items()
                    if not _setting_values_equal(merged_settings.setdefault(k, v), v)
                ]:
                    raise ConfigError(
                        f"{name} and its reader disagree on the settings {conflicts}"
                    )
                frames.update(source.frames)
                input_sql[name] = f"(\n{source.text}\n)"
            elif isinstance(source, DataFrame):
                # A global temp view resolves even if the DataFrame belongs to another session, as a micro-batch does.
                view_name = make_unique_name(name)
                frames[view_name] = source
                input_sql[name] = (
                    f"{source.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                )
            else:
                input_sql[name] = str(source)
        text = _INPUT_PATTERN.sub(
            lambda match: input_sql[match[1]], self.text.strip().removesuffix(";")
        )
        return Query(text, merged_vars, merged_settings, frames)


def _setting_values_equal(left: object, right: object) -> bool:
    """Compare settings as case-insensitive strings, since Spark treats ``False`` and ``"false"`` as equal."""
    return str(left).lower() == str(right).lower()


def _to_sql_parameter(value: Any) -> Any:
    """Convert a naive datetime to a SQL literal so that Spark does not interpret it as local time."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(time_literal(value))
    return value
