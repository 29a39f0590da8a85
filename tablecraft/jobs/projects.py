"""Jobs that build whole projects, either declared in Python or loaded from a project directory."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from tablecraft.jobs.inputs import (
    BATCH_PARTITIONED_SPEC,
    NIGHTLY_RUN_TIME,
    member_extracts,
)
from tablecraft.jobs.seeds import CONTACTS_SEED, write_contact_csvs, write_dataset_csvs
from tablecraft.operators import checks
from tablecraft.operators.incremental import Cursor
from tablecraft.operators.models import build_table
from tablecraft.operators.sql_models import SqlModel
from tablecraft.operators.strategies import Merge
from tablecraft.operators.versioning import Snapshot, SourceKeys
from tablecraft.plans.loader import load_project
from tablecraft.plans.nodes import (
    CheckNode,
    EphemeralNode,
    IncrementalNode,
    PythonModel,
    SeedNode,
    SnapshotNode,
    TableNode,
    ViewNode,
)
from tablecraft.plans.project import Project
from tablecraft.session import checkpoint_rows, create_report_df
from tablecraft.sources.parquet import get_input_source, read_input
from tablecraft.tables.definition import TableSpec
from tablecraft.tables.relation import Schema

BILLING_PROJECT = Path(__file__).with_name("billing_project")
WEEKLY_PROJECT = Path(__file__).with_name("weekly_project")


def usage_project(spark: SparkSession, data_dir: str) -> Project:
    """Define a project with a contacts seed, its snapshot, and a per-organisation report gated on upstream tests."""
    contacts_dir = write_contact_csvs(
        read_input(spark, data_dir, "csv_records"), revision=1
    )
    totals_sql = "SELECT org_id, sum(amount) AS total_amount FROM {{ posted_usage }} GROUP BY org_id"
    report_sql = """
        SELECT totals.*, orgs.org_name
        FROM {{ org_totals }} AS totals
        LEFT JOIN {{ orgs }} AS orgs ON totals.org_id = orgs.org_id
    """
    nodes = [
        SeedNode("contacts", contacts_dir, CONTACTS_SEED, drop_rejected=True),
        SnapshotNode(
            "contact_history",
            SqlModel("SELECT * FROM {{ contacts }}"),
            Snapshot("id", updated_at="some_date", source_keys=SourceKeys.ANY),
        ),
        IncrementalNode(
            "latest_usage",
            SqlModel(
                "SELECT usage_id, row_id, batch_no, org_id, status, amount FROM {{ usage_batches }}"
            ),
            Merge("usage_id", latest_by="row_id"),
            BATCH_PARTITIONED_SPEC,
            cursor=Cursor("batch_no", lookback=0),
            batches="batch_no",
        ),
        ViewNode(
            "posted_usage",
            SqlModel("SELECT * FROM {{ latest_usage }} WHERE status = 'posted'"),
            count_rows=True,
        ),
        TableNode("org_totals", SqlModel(totals_sql)),
        CheckNode(
            "usage_id_unique",
            PythonModel(
                ["latest_usage"], lambda usage_df: checks.unique(usage_df, "usage_id")
            ),
        ),
        CheckNode(
            "org_known",
            PythonModel(
                ["org_totals", "orgs"],
                lambda totals_df, orgs_df: checks.relationships(
                    totals_df, "org_id", orgs_df
                ),
            ),
            guards="org_totals",
        ),
        TableNode("org_report", SqlModel(report_sql)),
    ]
    return Project(
        nodes,
        {
            name: get_input_source(spark, data_dir, name)
            for name in ("usage_batches", "orgs")
        },
    )


def project_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build :func:`usage_project` in a new schema and return the outcome of each node."""
    report = usage_project(spark, data_dir).build(Schema.scratch(spark, "project"))
    return report.to_frame(spark).drop("message", "n_rejected")


def user_project_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of three typical runs of the billing project, loaded from its directory."""
    return run_billing_project(Schema.scratch(spark, "billing"), data_dir)


def run_billing_project(schema: Schema, data_dir: str) -> DataFrame:
    """Build the billing project three times and return the outcomes.

    The first run builds all nodes from the first member extract and batches up to 3. The second updates the nodes
    tagged ``nightly``. The third fully refreshes the usage model and its downstream nodes, switching one view to a table.
    """
    spark = schema.spark
    contacts_dir = write_contact_csvs(
        read_input(spark, data_dir, "csv_records"), revision=3
    )
    path_variables = {"data_dir": data_dir, "contacts_dir": contacts_dir}

    def run_build(
        run_name: str, *selectors: str, full_refresh: bool = False, **variables: object
    ) -> DataFrame:
        project = load_project(spark, BILLING_PROJECT, path_variables | variables)
        selected_nodes = project.select(selectors)
        report = project.build(
            schema, only=selected_nodes, full_refresh=full_refresh, now=NIGHTLY_RUN_TIME
        )
        return report.to_frame(spark).selectExpr(f"'{run_name}' AS run", "*")

    return (
        run_build(
            "first_build",
            last_batch=3,
            extracted_by=member_extracts(spark, data_dir)[0].value,
        )
        .union(run_build("nightly", "tag:nightly"))
        .union(
            run_build(
                "full_refresh", "latest_usage+", full_refresh=True, spend_kind="table"
            )
        )
    )


def project_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly project's mart of daily spend by point-in-time tier, captured after each run."""
    schema = Schema.scratch(spark, "weekly")
    mart_dfs = []
    project = load_project(spark, WEEKLY_PROJECT, {"data_dir": data_dir})
    for extract in member_extracts(spark, data_dir):
        project.build(
            schema, variables={"run_at": extract.value}, now=extract.value
        ).require_success()
        mart_dfs.append(checkpoint_rows(schema["spend_by_tier"].read()))
    return reduce(DataFrame.union, mart_dfs)


def project_seed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of seeding each archived dataset without a quarantine, with one, and on a full refresh."""
    archive_df = read_input(spark, data_dir, "csv_records")
    headers_df = (
        archive_df.filter("record_no = 0")
        .groupBy("dataset", "revision")
        .agg(min_by("csv_text", "record_id"))
    )
    datasets = {
        f"seed_{index}": row for index, row in enumerate(sorted(headers_df.collect()))
    }
    strict_seeds = [
        SeedNode(
            name,
            write_dataset_csvs(
                archive_df, dataset, revision, _resolve_column_names(header)
            ),
        )
        for name, (dataset, revision, header) in datasets.items()
    ]
    seeds_with_quarantine = [
        replace(seed, quarantine=f"{seed.name}_rejected") for seed in strict_seeds
    ]
    schema = Schema.scratch(spark, "seeds")
    report_rows = []
    for run_no, seeds in enumerate(
        (strict_seeds, seeds_with_quarantine, seeds_with_quarantine), start=1
    ):
        for outcome in Project(seeds).build(schema, full_refresh=run_no == 3).outcomes:
            dataset, revision, _ = datasets[outcome.node]
            is_loaded = outcome.status == "success"
            load_details = (
                (outcome.message, schema[outcome.node].read().count())
                if is_loaded
                else (None, None)
            )
            report_rows.append(
                (
                    run_no,
                    dataset,
                    revision,
                    outcome.status,
                    *load_details,
                    outcome.n_rejected,
                )
            )
    outcome_ddl = "status string, message string, n_rows bigint, n_rejected bigint"
    return create_report_df(
        spark, report_rows, f"run_no int, dataset string, revision int, {outcome_ddl}"
    )


def project_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the data dictionary of a project whose sources and nodes span three schemas, alongside unrelated tables."""
    raw, marts, reports = (
        Schema.scratch(spark, name) for name in ("raw", "marts", "reports")
    )
    build_table(
        read_input(spark, data_dir, "orgs").select("org_id", "segment"), raw["orgs"]
    )
    build_table(
        read_input(spark, data_dir, "orgs").select("org_id", "org_name"),
        raw["org_names"],
    )
    build_table(
        read_input(spark, data_dir, "usage_batches").select(
            "org_id", "amount", "batch_no"
        ),
        raw["usage"],
    )
    nodes = [
        EphemeralNode(
            "known_usage",
            SqlModel(
                "SELECT * FROM {{ usage }} LEFT SEMI JOIN {{ orgs }} USING (org_id)"
            ),
        ),
        TableNode(
            "org_spend",
            SqlModel(
                "SELECT org_id, sum(amount) AS total FROM {{ known_usage }} GROUP BY org_id"
            ),
            TableSpec(column_comments={"total": "Net, in credits"}),
            alias="fct_spend",
            schema=marts.name,
        ),
        ViewNode(
            "segments",
            SqlModel(
                "SELECT segment, count(*) AS n_orgs FROM {{ orgs }} GROUP BY segment"
            ),
        ),
    ]
    project = Project(nodes, {name: raw[name] for name in ("orgs", "usage")})
    project.build(reports).require_success()
    return project.document(reports, count_rows=True).drop(
        "table_comment", "table_owner"
    )


def _resolve_column_names(header: str) -> list[str]:
    """Return a CSV header's column names, or positional names if any are invalid or duplicated."""
    names = header.split(",")
    is_valid = all(map(str.isidentifier, names)) and len(
        set(map(str.lower, names))
    ) == len(names)
    return names if is_valid else [f"column_{index}" for index in range(len(names))]
