"""Load a project from a directory.

The directory contains ``seeds/*.csv``, ``models/*.sql``, ``snapshots/*.sql`` and ``tests/*.sql``, plus
a ``project.toml`` with their options. Each file defines a node with the same name. Option names match
the fields of the corresponding dataclasses, and unknown options raise an error. Variables are
referenced as ``$name`` in TOML strings and as ``{{ $name }}`` in SQL. A table such as
``[defaults.models]`` sets default options for every node in that section.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Callable, Mapping
from copy import deepcopy
from dataclasses import fields
from datetime import timedelta
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from tablecraft.errors import ConfigError
from tablecraft.operators import checks, suite
from tablecraft.operators.contracts import Contract
from tablecraft.operators.incremental import Cursor
from tablecraft.operators.seeds import Seed
from tablecraft.operators.sql_models import Input, SqlModel
from tablecraft.operators.strategies import Append, AppendNew, Merge, Overwrite
from tablecraft.operators.versioning import Snapshot
from tablecraft.plans.nodes import (
    CheckNode,
    EphemeralNode,
    IncrementalNode,
    Node,
    PythonModel,
    SeedNode,
    SnapshotNode,
    TableNode,
    ViewNode,
)
from tablecraft.plans.project import Project
from tablecraft.sources.parquet import ParquetSource
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.layout import Layout, PartitionColumn, SortKey
from tablecraft.tables.relation import Schema

Options = dict[str, Any]

MATERIALIZATIONS = {
    node_cls.kind: node_cls
    for node_cls in (ViewNode, TableNode, IncrementalNode, EphemeralNode)
}
STRATEGIES = {
    "append": Append,
    "append_new": AppendNew,
    "insert_overwrite": Overwrite,
    "merge": Merge,
}

_VARIABLE_INPUT_PATTERN = re.compile(r"\{\{\s*\$\w+\s*\}\}")


def load_project(
    spark: SparkSession, folder: str | Path, variables: Mapping[str, Any] | None = None
) -> Project:
    """Load the project in ``folder``. ``variables`` overrides the values in its ``[vars]`` table."""
    folder = Path(folder).resolve()
    try:
        config = tomllib.loads((folder / "project.toml").read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read project.toml in {folder}: {error}") from error
    variables = {**config.pop("vars", {}), **(variables or {})}
    config = _substitute_variables(config, variables)
    sections: dict[str, tuple[str, Callable[[str, Options], Node]]] = {
        "seeds": ("*.csv", _seed),
        "models": ("*.sql", _model),
        "snapshots": ("*.sql", _snapshot),
        "tests": ("*.sql", _test),
    }
    nodes, defaults = [], config.pop("defaults", {})
    for section, (pattern, parse_node) in sections.items():
        node_configs = config.pop(section, {})
        section_defaults = defaults.pop(section, {})
        for file in sorted((folder / section).rglob(pattern)):
            _add_file_options(node_configs.setdefault(file.stem, {}), file, variables)
        for name, node_config in node_configs.items():
            options = deepcopy(section_defaults) | node_config
            nodes.append(parse_node(name, options))
            _require_no_unknown_options(options, f"{section}.{name}")
    _require_no_unknown_options(defaults, "defaults")
    sources = {
        name: _parse_source(spark, name, source_config)
        for name, source_config in config.pop("sources", {}).items()
    }
    project = _build_from_options(
        Project, config, nodes=nodes, sources=sources, variables=variables
    )
    _require_no_unknown_options(config, "project.toml")
    return project


def _seed(name: str, options: Options) -> Node:
    seed = _build_from_options(Seed, options)
    return _build_from_options(
        SeedNode, options, name=name, seed=seed, spec=_parse_table_spec(options)
    )


def _model(name: str, options: Options) -> Node:
    if "materialized" not in options and {"strategy", "cursor"} & options.keys():
        raise ConfigError(
            f"models.{name} has incremental options, but does not say how it is materialized"
        )
    node_cls = _lookup_class(MATERIALIZATIONS, options.pop("materialized", "view"))
    if isinstance(options.get("lookback"), dict):
        options["lookback"] = timedelta(**options["lookback"])
    node_kwargs = {
        "model": _parse_sql_model(name, options),
        "spec": _parse_table_spec(options),
        "contract": _build_nested(Contract, options.pop("contract", None)),
        "strategy": _build_from_options(
            _lookup_class(STRATEGIES, options.pop("strategy", "append")), options
        ),
        "cursor": (
            _build_from_options(Cursor, options, column=options.pop("cursor"))
            if "cursor" in options
            else None
        ),
    }
    # A model whose materialization is set by a variable may have options that only some materializations use.
    field_names = {field.name for field in fields(node_cls)}
    return _build_from_options(
        node_cls,
        options,
        name=name,
        **{k: v for k, v in node_kwargs.items() if k in field_names},
    )


def _snapshot(name: str, options: Options) -> Node:
    node_kwargs = {
        "model": _parse_sql_model(name, options),
        "snapshot": _build_from_options(Snapshot, options),
        "spec": _parse_table_spec(options),
    }
    return _build_from_options(SnapshotNode, options, name=name, **node_kwargs)


def _test(name: str, options: Options) -> Node:
    if model_name := options.pop("model", None):
        options.setdefault("guards", model_name)
    model = (
        _parse_generic_test(name, model_name, options)
        if model_name and "sql" not in options
        else _parse_sql_model(name, options)
    )
    return _build_from_options(CheckNode, options, name=name, model=model)


def _parse_generic_test(name: str, model_name: str, options: Options) -> PythonModel:
    test_type = options.pop("test", None)
    if test_type == "relationships" and {"column", "to"} <= options.keys():
        column = options.pop("column")
        parent_field = options.pop("field", None)
        return PythonModel(
            (model_name, options.pop("to")),
            lambda df, parent_df: checks.relationships(
                df, column, parent_df, parent_field
            ),
        )
    if test_type == "equals" and "to" in options:
        return PythonModel((model_name, options.pop("to")), checks.differences)
    single_input_checks = {
        "not_null": suite.NotNull,
        "unique": suite.Unique,
        "accepted_values": suite.AcceptedValues,
        "row_count": suite.RowCount,
        "fails_when": suite.FailsWhen,
    }
    if test_type not in single_input_checks:
        raise ConfigError(
            f"tests.{name} names no known test, or lacks its `column` or `to`"
        )
    return PythonModel(
        (model_name,),
        _build_from_options(single_input_checks[test_type], options).failures,
    )


def _parse_source(spark: SparkSession, name: str, options: Options) -> Input:
    if options.keys() == {"path"}:
        return ParquetSource(spark, options["path"])
    if "schema" in options and options.keys() <= {"catalog", "schema", "table"}:
        return Schema(spark, options["schema"], options.get("catalog"))[
            options.get("table", name)
        ]
    raise ConfigError(
        f"sources.{name} needs either a path, or a schema with optional table and catalog"
    )


def _parse_sql_model(name: str, options: Options) -> SqlModel:
    if "sql" not in options:
        raise ConfigError(
            f"project.toml has options for {name}, but there is no {name}.sql"
        )
    return _build_from_options(SqlModel, options, text=options.pop("sql"))


def _parse_table_spec(options: Options) -> TableSpec:
    for option, item_cls in {
        "partition_by": PartitionColumn,
        "sort_by": SortKey,
    }.items():
        if isinstance(options.get(option), list):
            options[option] = [
                _build_nested(item_cls, item) for item in options[option]
            ]
    return _build_from_options(
        TableSpec, options, layout=_build_from_options(Layout, options)
    )


def _add_file_options(
    options: Options, file: Path, variables: Mapping[str, Any]
) -> None:
    if {"sql", "path"} & options.keys():
        raise ConfigError(f"{file.stem} is defined twice, the second time by {file}")
    if file.suffix == ".csv":
        options["path"] = file
    else:
        text = file.read_text(encoding="utf-8")
        options["sql"] = _VARIABLE_INPUT_PATTERN.sub(
            lambda m: _substitute_variables(m[0], variables), text
        )


def _substitute_variables(value: Any, variables: Mapping[str, Any]) -> Any:
    """Substitute variables recursively. A string that is exactly ``$name`` keeps the variable's type."""
    if isinstance(value, dict):
        return {
            name: _substitute_variables(item, variables) for name, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    if value.startswith("$") and value[1:] in variables:
        return variables[value[1:]]
    return Template(value).safe_substitute(variables)


def _build_from_options(kind: type, options: Options, **kwargs: Any) -> Any:
    """Instantiate a dataclass from ``kwargs``, popping its remaining fields from ``options``."""
    field_names = [field.name for field in fields(kind) if field.name not in kwargs]
    try:
        return kind(
            **kwargs,
            **{name: options.pop(name) for name in field_names if name in options},
        )
    except TypeError as error:
        raise ConfigError(str(error)) from error


def _build_nested(kind: type, value: Any) -> Any:
    if not isinstance(value, dict):
        return value
    instance = _build_from_options(kind, value)
    _require_no_unknown_options(value, kind.__name__)
    return instance


def _lookup_class(choices: Mapping[str, type], name: str) -> type:
    if name not in choices:
        raise ConfigError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]


def _require_no_unknown_options(options: Options, location: str) -> None:
    if options:
        raise ConfigError(f"{location} has unknown options: {sorted(options)}")
