"""Dependency resolution, node selection and execution for a project's DAG."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime
from fnmatch import fnmatchcase
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablecraft.errors import (
    QUERY_ERRORS,
    BuildError,
    ConfigError,
    RejectedRecordsError,
)
from tablecraft.functions.sqltext import Names, normalize_names
from tablecraft.operators.seeds import SeedReport
from tablecraft.operators.sql_models import Input
from tablecraft.plans.nodes import THIS, CheckNode, EphemeralNode, Node, RunContext
from tablecraft.session import create_report_df, resolve_run_time, settings
from tablecraft.sources.parquet import ParquetSource
from tablecraft.tables.docs import DATA_DICTIONARY_SCHEMA, dictionary_entries
from tablecraft.tables.relation import Relation, Schema

log = logging.getLogger(__name__)

# Statuses that cause downstream nodes to be skipped.
_BLOCKING_STATUSES = ("fail", "error", "skipped")


@dataclass(frozen=True)
class NodeResult:
    """The result of running one node.

    ``status`` is ``success``, ``error`` or ``skipped``, or ``pass``, ``warn`` or ``fail`` for a test
    that ran. For tests, ``n_rows`` is the number of failing rows. Seeds also report ``n_rejected``.
    """

    node: str
    kind: str
    status: str
    n_rows: int | None = None
    message: str | None = None
    n_rejected: int | None = None


@dataclass(frozen=True)
class RunReport:
    """The node results of a run, in execution order."""

    outcomes: Sequence[NodeResult]

    @property
    def succeeded(self) -> bool:
        return not any(
            outcome.status in _BLOCKING_STATUSES for outcome in self.outcomes
        )

    def require_success(self) -> None:
        """Raise :class:`BuildError` for the first failed node, if any."""
        for outcome in self.outcomes:
            if outcome.status in _BLOCKING_STATUSES:
                raise BuildError(
                    f"{outcome.node} ended in {outcome.status}: {outcome.message or outcome.n_rows}"
                )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema_ddl = "node string, kind string, status string, n_rows bigint, message string, n_rejected bigint"
        return create_report_df(spark, map(astuple, self.outcomes), schema_ddl)


def log_outcome(outcome: NodeResult) -> None:
    """Log a node's result. This is the default progress callback for a build."""
    log.info(
        "%s %s: %s %s",
        outcome.kind,
        outcome.node,
        outcome.status,
        outcome.message or "",
    )


@dataclass(frozen=True)
class Project:
    """A DAG of nodes, with its external sources, default variables and Spark settings."""

    nodes: Sequence[Node]
    sources: Mapping[str, Input] = field(default_factory=dict)
    variables: Mapping[str, Any] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)
    on_run_start: Names = ()
    on_run_end: Names = ()

    def __post_init__(self) -> None:
        names = [*self.sources, *(node.name for node in self.nodes)]
        if len({name.lower() for name in [*names, THIS]}) <= len(names):
            raise ConfigError(
                f"every node and source needs a name of its own, other than {THIS!r}"
            )
        for node in self.nodes:
            if unknown_inputs := set(node.input_names).difference(names):
                raise ConfigError(
                    f"{node.name} reads {sorted(unknown_inputs)}, which the project lacks"
                )

    def select(
        self, selectors: Names = (), exclude: Names = (), kinds: Names = ()
    ) -> set[str]:
        """Return the names of the nodes matching the selectors, or of all nodes if none are given.

        A selector is a name, with optional ``*`` wildcards, or ``tag:NAME``. A leading ``+`` adds all
        upstream nodes and a trailing ``+`` adds all downstream nodes. Selecting a node includes its tests.
        """
        selected = (
            self._picked(selectors) if selectors else {node.name for node in self.nodes}
        )
        selected -= self._picked(exclude)
        kinds = normalize_names(kinds)
        return {
            n.name
            for n in self.nodes
            if n.name in selected and (not kinds or n.kind in kinds)
        }

    def build(
        self,
        schema: Schema,
        *,
        only: Iterable[str] | None = None,
        variables: Mapping[str, Any] | None = None,
        full_refresh: bool = False,
        now: datetime | None = None,
        on_node: Callable[[NodeResult], None] = log_outcome,
    ) -> RunReport:
        """Build all nodes, or those named in ``only``, in dependency order.

        A node runs after the tests on its inputs. An error or a failed test skips only downstream
        nodes. Unselected nodes are read in their current state. The run timestamp is resolved once
        and shared by all nodes.
        """
        selected = self.select() if only is None else set(only)
        run_variables = {**self.variables, **(variables or {})}
        context = RunContext(
            schema,
            run_variables,
            full_refresh,
            resolve_run_time(now),
            dict(self.sources),
        )
        dependencies = self._prerequisites()
        nodes_by_name = {node.name: node for node in self.nodes}
        sorted_nodes = [
            nodes_by_name[name]
            for name in _topological_sort(dependencies)
            if name in nodes_by_name
        ]
        outcomes, blocked = [], set()
        schema.create()
        with settings(schema.spark, self.settings):
            context.execute(self.on_run_start)
            for node in sorted_nodes:
                should_build = node.name in selected and not isinstance(
                    node, EphemeralNode
                )
                if blocked.isdisjoint(dependencies[node.name]):
                    outcome = _run_node(node, context, build=should_build)
                else:
                    outcome = NodeResult(node.name, node.kind, "skipped")
                if outcome.status in _BLOCKING_STATUSES:
                    blocked.add(node.name)
                if should_build or outcome.status == "error":
                    outcomes.append(outcome)
                    on_node(outcome)
            context.execute(self.on_run_end)
        return RunReport(tuple(outcomes))

    def document(self, schema: Schema, *, count_rows: bool = False) -> DataFrame:
        """Return the data dictionary for the project's sources and materialized nodes, across all their schemas.

        Each row starts with the ``name`` in the project and its ``role`` (``source`` or ``node``). Other metadata comes
        from the catalog, or from the files of a Parquet source. ``n_rows`` is null unless ``count_rows`` is set.
        """
        datasets = [(name, "source", source) for name, source in self.sources.items()]
        datasets += [
            (n.name, "node", n.stored_as(schema))
            for n in self.nodes
            if _is_materialized(n)
        ]
        entries = []
        for name, role, dataset in datasets:
            dataset_entries = _get_dictionary_entries(dataset)
            n_rows = dataset.read().count() if dataset_entries and count_rows else None
            entries += [(name, role, *entry, n_rows) for entry in dataset_entries]
        return create_report_df(
            schema.spark,
            entries,
            f"name string, role string, {DATA_DICTIONARY_SCHEMA}, n_rows bigint",
        )

    def _reads(self) -> dict[str, set[str]]:
        return {node.name: set(node.input_names) for node in self.nodes}

    def _tests(self) -> list[CheckNode]:
        return [node for node in self.nodes if isinstance(node, CheckNode)]

    def _prerequisites(self) -> dict[str, set[str]]:
        """Map each node to its dependencies: its inputs and their tests, except tests that would create a cycle."""
        dependencies = self._reads()
        for test in self._tests():
            test_ancestors = _find_reachable({test.name}, dependencies)
            for node in self.nodes:
                reads_tested_input = not test.tested.isdisjoint(
                    node.input_names
                ) and not isinstance(node, CheckNode)
                if reads_tested_input and node.name not in test_ancestors:
                    dependencies[node.name].add(test.name)
        return dependencies

    def _picked(self, selectors: Names) -> set[str]:
        parents = self._reads()
        children = {
            name: {child for child in parents if name in parents[child]}
            for name in parents
        }
        selected = set()
        for selector in normalize_names(selectors):
            pattern = selector.strip("+")
            matched = {
                node.name
                for node in self.nodes
                if fnmatchcase(node.name, pattern)
                or any(pattern == f"tag:{tag}" for tag in normalize_names(node.tags))
            }
            if not matched:
                raise ConfigError(f"the selector {selector!r} matches no node")
            selected |= (
                _find_reachable(matched, parents)
                if selector.startswith("+")
                else matched
            )
            selected |= (
                _find_reachable(matched, children)
                if selector.endswith("+")
                else matched
            )
        return selected | {
            test.name for test in self._tests() if test.tested & selected
        }


def _run_node(node: Node, context: RunContext, *, build: bool) -> NodeResult:
    hook_inputs = {THIS: node.target(context)}
    build_result = None
    try:
        context.inputs[node.name] = node.output(context)
        if build:
            node.target(context).schema.create()
            context.execute(node.pre_hooks, **hook_inputs)
            build_result = node.build(context)
            context.execute(node.post_hooks, **hook_inputs)
    except RejectedRecordsError as error:
        return NodeResult(
            node.name, node.kind, "error", message=str(error), n_rejected=error.count
        )
    except QUERY_ERRORS as error:
        return NodeResult(node.name, node.kind, "error", message=str(error))
    if isinstance(build_result, SeedReport):
        return NodeResult(
            node.name,
            node.kind,
            "success",
            build_result.loaded,
            build_result.status,
            build_result.rejected,
        )
    if not isinstance(node, CheckNode):
        return NodeResult(node.name, node.kind, "success", build_result)
    failure_status = "warn" if node.warn_only else "fail"
    return NodeResult(
        node.name, node.kind, failure_status if build_result else "pass", build_result
    )


def _is_materialized(node: Node) -> bool:
    return (
        node.store_failures
        if isinstance(node, CheckNode)
        else not isinstance(node, EphemeralNode)
    )


def _get_dictionary_entries(dataset: Input) -> list[tuple]:
    if isinstance(dataset, ParquetSource):
        metadata = (None, None, dataset.path, "FILES", None, None)
        return [
            (*metadata, name, index, dtype, None)
            for index, (name, dtype) in enumerate(dataset.read().dtypes)
        ]
    return dictionary_entries(dataset) if isinstance(dataset, Relation) else []


def _topological_sort(dependencies: Mapping[str, set[str]]) -> list[str]:
    graph = {name: sorted(parents) for name, parents in dependencies.items()}
    try:
        return list(TopologicalSorter(graph).static_order())
    except CycleError as error:
        raise ConfigError(
            f"these nodes depend on each other: {error.args[1]}"
        ) from error


def _find_reachable(start_nodes: set[str], graph: Mapping[str, set[str]]) -> set[str]:
    visited, frontier = set(), start_nodes
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for name in frontier for neighbour in graph.get(name, ())
        } - visited
    return visited
