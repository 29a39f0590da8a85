"""Node types for a project's DAG. Each type delegates its work to one operator."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from datetime import datetime
from pathlib import Path
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from tablecraft.errors import ConfigError
from tablecraft.functions.sqltext import Names, normalize_names
from tablecraft.operators.contracts import Contract
from tablecraft.operators.incremental import (
    Cursor,
    SchemaChange,
    get_existing_table,
    load_incremental,
)
from tablecraft.operators.models import build_table, build_view, model_rows
from tablecraft.operators.seeds import DEFAULT_SEED, Seed, SeedReport, load_seed
from tablecraft.operators.snapshots import run_snapshot
from tablecraft.operators.sql_models import Input, Query, SqlModel
from tablecraft.operators.strategies import Strategy
from tablecraft.operators.versioning import Snapshot
from tablecraft.session import checkpoint_rows
from tablecraft.sources.csv_files import distribute_file
from tablecraft.sources.deliveries import split_deliveries
from tablecraft.tables.definition import EMPTY_SPEC, TableSpec
from tablecraft.tables.relation import Relation, Schema

# The input name that hooks and incremental filters use to reference their own node's relation.
THIS = "this"


@dataclass(frozen=True)
class PythonModel:
    """A model defined by a function that takes one DataFrame per named input and returns a DataFrame."""

    input_names: Sequence[str]
    rows: Callable[..., DataFrame]


@dataclass
class RunContext:
    """State shared by all nodes in a run. Each node's output is added to ``inputs`` as the node is processed."""

    schema: Schema
    variables: Mapping[str, Any]
    full_refresh: bool
    now: datetime
    inputs: dict[str, Input] = field(default_factory=dict)

    def bind(self, model: SqlModel | PythonModel, **more: Input) -> Query | DataFrame:
        """Bind the model to this run's inputs and variables."""
        if isinstance(model, SqlModel):
            return model.bind(self.inputs | more, self.variables)
        return model.rows(*map(self.read, normalize_names(model.input_names)))

    def read(self, name: str) -> DataFrame:
        source = self.inputs[name]
        if isinstance(source, Query):
            return source.run(self.schema.spark)
        return source if isinstance(source, DataFrame) else source.read()

    def execute(self, statements: Names, **more: Input) -> None:
        """Run SQL hooks. Queries are fully evaluated so that they can be used as assertions."""
        for statement in normalize_names(statements):
            result = self.bind(SqlModel(statement), **more).run(self.schema.spark)
            if result.columns:
                result.write.format("noop").mode("overwrite").save()


@dataclass(frozen=True)
class Node(ABC):
    """A named node in a project's DAG, with optional SQL pre-hooks and post-hooks.

    It is materialized under its name in the run's schema, unless overridden by ``alias``, ``schema`` or ``catalog``.
    """

    kind: ClassVar[str]

    name: str
    _: KW_ONLY
    alias: str | None = None
    schema: str | None = None
    catalog: str | None = None
    tags: Names = ()
    pre_hooks: Names = ()
    post_hooks: Names = ()

    @property
    def input_names(self) -> tuple[str, ...]:
        """The names of the sources and nodes that this node depends on."""
        hooks_sql = "\n".join(
            [*normalize_names(self.pre_hooks), *normalize_names(self.post_hooks)]
        )
        return tuple(name for name in SqlModel(hooks_sql).input_names if name != THIS)

    def stored_as(self, default_schema: Schema) -> Relation:
        """Return the node's target relation when its project is built into ``default_schema``."""
        schema = replace(
            default_schema,
            name=self.schema or default_schema.name,
            catalog=self.catalog or default_schema.catalog,
        )
        return schema[self.alias or self.name]

    def target(self, context: RunContext) -> Relation:
        return self.stored_as(context.schema)

    def output(self, context: RunContext) -> Input:
        """Return the input that downstream nodes read when they reference this node."""
        return self.target(context)

    @abstractmethod
    def build(self, context: RunContext) -> int | SeedReport | None:
        """Build the node and return its row count, if known, or the load report for a seed."""


@dataclass(frozen=True)
class SeedNode(Node):
    """A table loaded from the CSV files at ``path``, either a Spark-readable location or a local ``Path``.

    Rejected records fail the load unless a ``quarantine`` table or ``drop_rejected`` is set.
    """

    kind = "seed"

    path: str | Path
    seed: Seed = DEFAULT_SEED
    spec: TableSpec = EMPTY_SPEC
    quarantine: str | None = None
    drop_rejected: bool = False

    def build(self, context: RunContext) -> SeedReport:
        return load_seed(
            (
                distribute_file(context.schema.spark, self.path)
                if isinstance(self.path, Path)
                else self.path
            ),
            self.target(context),
            self.seed,
            self.spec,
            full_refresh=context.full_refresh,
            quarantine=(
                self.target(context).schema[self.quarantine]
                if self.quarantine
                else None
            ),
            drop_rejected=self.drop_rejected,
            now=context.now,
        )


@dataclass(frozen=True)
class ModelNode(Node):
    """A node defined by a query over other nodes and sources."""

    model: SqlModel | PythonModel

    @property
    def input_names(self) -> tuple[str, ...]:
        return (*normalize_names(self.model.input_names), *super().input_names)


@dataclass(frozen=True)
class EphemeralNode(ModelNode):
    """A model that is inlined into downstream queries instead of being materialized."""

    kind = "ephemeral"

    def output(self, context: RunContext) -> Input:
        return context.bind(self.model)

    def build(self, context: RunContext) -> None:
        return None


@dataclass(frozen=True)
class ViewNode(ModelNode):
    """A view. Counting its rows executes the query, so this is opt-in through ``count_rows``."""

    kind = "view"

    spec: TableSpec = EMPTY_SPEC
    contract: Contract | None = None
    count_rows: bool = False

    def build(self, context: RunContext) -> int | None:
        target = self.target(context)
        build_view(context.bind(self.model), target, self.spec, contract=self.contract)
        return target.read().count() if self.count_rows else None


@dataclass(frozen=True)
class TableNode(ModelNode):
    """A table that is rebuilt on every run."""

    kind = "table"

    spec: TableSpec = EMPTY_SPEC
    contract: Contract | None = None

    def build(self, context: RunContext) -> int:
        target = self.target(context)
        build_table(
            context.bind(self.model),
            target,
            self.spec,
            contract=self.contract,
            now=context.now,
        )
        return target.read().count()


@dataclass(frozen=True)
class IncrementalNode(ModelNode):
    """A table that is loaded incrementally on each run.

    ``incremental_filter`` is a SQL predicate on the model's rows. It applies only when loading into
    an existing table, which it can reference as ``{{ this }}``. If ``batches`` names a column, one
    batch is loaded per distinct value, so that an interrupted backfill keeps its progress.
    """

    kind = "incremental"

    strategy: Strategy
    spec: TableSpec = EMPTY_SPEC
    contract: Contract | None = None
    cursor: Cursor | None = None
    incremental_filter: str | None = None
    batches: str | None = None
    on_schema_change: SchemaChange | str = SchemaChange.EVOLVE

    def build(self, context: RunContext) -> int:
        target = self.target(context)
        with model_rows(target.spark, context.bind(self.model)) as source_df:
            existing_table = get_existing_table(
                target, full_refresh=context.full_refresh
            )
            df = (
                self._admitted(source_df, target, context)
                if existing_table
                else source_df
            )
            batches = (
                [delivery.rows for delivery in split_deliveries(df, self.batches)]
                if self.batches
                else [df]
            )
            for index, batch_df in enumerate(batches):
                load_incremental(
                    batch_df,
                    target,
                    self.strategy,
                    self.spec,
                    on_schema_change=self.on_schema_change,
                    contract=self.contract,
                    full_refresh=context.full_refresh and index == 0,
                    now=context.now,
                )
        return target.read().count()

    def _admitted(
        self, df: DataFrame, target: Relation, context: RunContext
    ) -> DataFrame:
        if self.cursor:
            df = self.cursor.admit(df, target)
        if not self.incremental_filter:
            return df
        filter_model = SqlModel(
            "SELECT * FROM {{ _model }} WHERE " + self.incremental_filter
        )
        df = context.bind(filter_model, _model=df, **{THIS: target}).run(target.spark)
        # Checkpoint so that the filter is evaluated against the target before any batch modifies it.
        return checkpoint_rows(df) if self.batches else df


@dataclass(frozen=True)
class SnapshotNode(ModelNode):
    """An SCD Type 2 history of the model's rows. It ignores full refresh because history cannot be rebuilt."""

    kind = "snapshot"

    snapshot: Snapshot
    spec: TableSpec = EMPTY_SPEC

    def build(self, context: RunContext) -> int:
        target = self.target(context)
        run_snapshot(
            context.bind(self.model), target, self.snapshot, self.spec, now=context.now
        )
        return target.read().count()


@dataclass(frozen=True)
class CheckNode(ModelNode):
    """A data test whose model returns the failing rows. It covers all its inputs, or only those in ``guards``.

    On failure, nodes downstream of the tested inputs are skipped unless ``warn_only`` is set. With
    ``store_failures``, the failing rows are written to a table named after the test.
    """

    kind = "test"

    warn_only: bool = False
    store_failures: bool = False
    guards: Names = ()

    def __post_init__(self) -> None:
        if unknown_guards := self.tested.difference(self.input_names):
            raise ConfigError(
                f"{self.name} guards {sorted(unknown_guards)}, which it does not read"
            )

    @property
    def tested(self) -> set[str]:
        return set(normalize_names(self.guards) or self.input_names)

    def build(self, context: RunContext) -> int:
        target = self.target(context)
        with model_rows(target.spark, context.bind(self.model)) as failures_df:
            if not self.store_failures:
                return failures_df.count()
            build_table(failures_df, target, now=context.now)
        return target.read().count()
