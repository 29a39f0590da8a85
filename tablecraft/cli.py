"""Command-line interface to build or document a project, describe a schema or enforce its retention policy."""

from __future__ import annotations

import argparse
import logging
import sys
import tomllib
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tablecraft.errors import TablecraftError
from tablecraft.plans.loader import load_project
from tablecraft.plans.project import NodeResult
from tablecraft.tables.docs import data_dictionary
from tablecraft.tables.lifecycle import expire, find_overdue
from tablecraft.tables.relation import Schema

# Maps each build command to the node kinds it runs. An empty tuple selects all kinds.
_BUILD_COMMANDS = {
    "build": (),
    "seed": ("seed",),
    "run": ("view", "table", "incremental"),
    "snapshot": ("snapshot",),
    "test": ("test",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a node failed, 2 on a ``TablecraftError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.builder.appName("tablecraft").getOrCreate()
    try:
        return arguments.action(
            Schema(spark, arguments.schema, arguments.catalog), arguments
        )
    except TablecraftError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _run_build(schema: Schema, arguments: argparse.Namespace) -> int:
    project = load_project(schema.spark, arguments.project, dict(arguments.var))
    selected_nodes = project.select(
        arguments.select, arguments.exclude, _BUILD_COMMANDS[arguments.command]
    )
    report = project.build(
        schema.create(arguments.location),
        only=selected_nodes,
        full_refresh=arguments.full_refresh,
        now=arguments.now,
        on_node=_print_outcome,
    )
    return 0 if report.succeeded else 1


def _run_docs(schema: Schema, arguments: argparse.Namespace) -> int:
    if arguments.project:
        dictionary_df = load_project(
            schema.spark, arguments.project, dict(arguments.var)
        ).document(schema)
    else:
        dictionary_df = data_dictionary(schema)
    for (entry,) in dictionary_df.selectExpr("to_json(struct(*))").collect():
        print(entry)
    return 0


def _run_expire(schema: Schema, arguments: argparse.Namespace) -> int:
    action, status = (
        (find_overdue, "overdue") if arguments.dry_run else (expire, "dropped")
    )
    for expired in action(schema, arguments.now):
        partitions_text = (
            ""
            if expired.partitions is None
            else f"{len(expired.partitions)} partitions of "
        )
        print(f"{status}: {partitions_text}{expired.table.relation}")
    return 0


def _print_outcome(outcome: NodeResult) -> None:
    rows_text = "" if outcome.n_rows is None else f"{outcome.n_rows} rows"
    rejected_text = f" ({outcome.n_rejected} rejected)" if outcome.n_rejected else ""
    print(
        f"{outcome.status:<8} {outcome.kind:<12} {outcome.node:<32} {outcome.message or rows_text}{rejected_text}"
    )


def _parse_variable(argument: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``. The value is parsed as TOML, falling back to a plain string."""
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--schema", required=True, help="the schema to work in")
    common_parser.add_argument("--catalog", help="its catalog, if not the session's")
    common_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the run time, if not the clock's"
    )

    parser = argparse.ArgumentParser(prog="tablecraft", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, kinds in _BUILD_COMMANDS.items():
        help_text = (
            f"build a project's {', '.join(kinds)} nodes"
            if kinds
            else "build a whole project"
        )
        command_parser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text
        )
        command_parser.add_argument(
            "project", help="the folder that holds project.toml"
        )
        command_parser.add_argument(
            "--select", nargs="+", default=(), help="NAME, +NAME, NAME+ or tag:TAG"
        )
        command_parser.add_argument(
            "--exclude", nargs="+", default=(), help="selectors to leave out"
        )
        command_parser.add_argument(
            "--var",
            action="append",
            type=_parse_variable,
            default=[],
            help="NAME=VALUE",
        )
        command_parser.add_argument(
            "--full-refresh", action="store_true", help="rebuild from scratch"
        )
        command_parser.add_argument(
            "--location", help="where a new schema keeps its files"
        )
        command_parser.set_defaults(action=_run_build)
    docs_parser = subparsers.add_parser(
        "docs", parents=[common_parser], help="print the data dictionary as JSON"
    )
    docs_parser.add_argument(
        "project",
        nargs="?",
        help="document this project's nodes and sources, not the whole schema",
    )
    docs_parser.add_argument(
        "--var", action="append", type=_parse_variable, default=[], help="NAME=VALUE"
    )
    docs_parser.set_defaults(action=_run_docs)
    expire_parser = subparsers.add_parser(
        "expire", parents=[common_parser], help="drop what is past retention"
    )
    expire_parser.add_argument("--dry-run", action="store_true", help="only list it")
    expire_parser.set_defaults(action=_run_expire)
    return parser
