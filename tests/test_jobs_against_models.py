"""Test jobs that are awkward to express in SQL against Python reference logic, on generated and edge-case inputs."""

import csv
import math
import re
from collections import defaultdict
from datetime import datetime

import pytest

from tablecraft.jobs import incremental, projects, seeds, snapshots
from tests.helpers import data_dir, connect_duckdb, sort_rows, collect_sorted
from tests.odd_inputs import write_edge_case_inputs

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
BOOLEAN_LITERALS = dict.fromkeys(["true", "t", "yes", "y", "1"], True) | dict.fromkeys(
    ["false", "f", "no", "n", "0"], False
)


@pytest.fixture(scope="module", params=["generated", "odd"])
def folder(request, tmp_path_factory):
    return (
        data_dir("sf0.001")
        if request.param == "generated"
        else write_edge_case_inputs(tmp_path_factory.mktemp("odd"), 2)
    )


def read(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def read_deduplicated_extracts(folder, columns):
    """Return the last row per member in each extract, keyed by extract time in ascending order."""
    extracts = {
        extracted_at: {}
        for (extracted_at,) in read(
            folder, "SELECT DISTINCT extracted_at FROM member_extracts ORDER BY 1"
        )
    }
    query = f"SELECT extracted_at, member_id, {columns} FROM member_extracts WHERE member_id IS NOT NULL ORDER BY row_id"
    for extracted_at, member_id, *values in read(folder, query):
        extracts[extracted_at][member_id] = values
    return extracts


def parse_csv_record(record):
    return (
        (next(csv.reader([record])) or [""])
        if re.fullmatch(f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*", record)
        else []
    )


def test_merge_with_deletes_removes_voided_usage(spark, folder):
    changes_sql = f"SELECT {', '.join(incremental.USAGE_COLUMNS)} FROM usage_batches WHERE usage_id IS NOT NULL"
    latest_by_id = {
        row[0]: row for row in read(folder, f"{changes_sql} ORDER BY batch_no, row_id")
    }
    expected = sort_rows(row for row in latest_by_id.values() if row[4] != "voided")
    assert (
        collect_sorted(incremental.incremental_merge_with_deletes(spark, folder))
        == expected
    )


def test_check_strategy_snapshot_uses_source_update_time(spark, folder):
    history = defaultdict(dict)
    for members in read_deduplicated_extracts(
        folder, "full_name, tier, balance, updated_at"
    ).values():
        for member_id, (name, tier, balance, updated_at) in members.items():
            open_versions = [
                version
                for version in history[member_id].values()
                if version[-1] is None
            ]
            outdated_versions = [
                version for version in open_versions if version[:2] != [name, tier]
            ]
            for version in outdated_versions:
                version[-1] = updated_at
            if outdated_versions or not open_versions:
                history[member_id].setdefault(
                    updated_at, [name, tier, balance, updated_at, None]
                )
    expected = sort_rows(
        (member_id, *version)
        for member_id in history
        for version in history[member_id].values()
    )
    assert (
        collect_sorted(snapshots.snapshot_check_with_update_time(spark, folder))
        == expected
    )


def test_scheduled_runs_aggregate_spend_by_point_in_time_tier(spark, folder):
    tier_history = defaultdict(list)
    amounts = defaultdict(list)
    usage = "SELECT usage_id, loaded_at, member_id, status, occurred_at, amount FROM usage_batches"
    usage = read(
        folder, f"{usage} WHERE usage_id IS NOT NULL ORDER BY batch_no, row_id"
    )
    for run_at, members in read_deduplicated_extracts(folder, "tier").items():
        for member_id, (tier,) in members.items():
            tier_history[member_id].append((run_at, tier))
        for _, _, member_id, status, occurred_at, amount in {
            row[0]: row for row in usage if row[1] <= run_at
        }.values():
            if status == "posted":
                tiers_to_date = [
                    None,
                    *(
                        tier
                        for valid_from, tier in tier_history[member_id]
                        if occurred_at and valid_from <= occurred_at
                    ),
                ]
                amounts[
                    run_at, occurred_at and occurred_at.date(), tiers_to_date[-1]
                ].append(amount)
    non_null_amounts = {
        group: [amount for amount in values if amount is not None]
        for group, values in amounts.items()
    }
    expected = sort_rows(
        (*group, len(amounts[group]), sum(values) if values else None)
        for group, values in non_null_amounts.items()
    )
    assert collect_sorted(projects.project_scheduled_runs(spark, folder)) == expected


def test_seed_casts_loosely_formatted_values_and_rejects_invalid_records(spark, folder):
    def parse_value(text, pattern, cast):
        if not text:
            return None
        if not re.fullmatch(pattern, text := text.strip(" ").lower(), re.ASCII) or cast(
            text
        ) in (math.inf, -math.inf):
            raise ValueError(text)
        return cast(text)

    number_format = (r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", float)
    timestamp_format = (
        r"\d{4}-\d\d-\d\d([ t]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
        datetime.fromisoformat,
    )
    records_sql = "SELECT csv_text FROM csv_records WHERE dataset = 'depots' AND revision = 1 AND record_no != 0"
    expected = []
    for (record,) in read(folder, records_sql):
        try:
            depot_id, town, docks, capacity, _, staffed, _, _, audited_at, _ = (
                parse_csv_record(record)
            )
            values = [parse_value(depot_id, r"[+-]?\d+", int), town or None]
            values += [
                parse_value(docks, *number_format),
                parse_value(capacity, *number_format),
            ]
            values += [
                parse_value(staffed, "|".join(BOOLEAN_LITERALS), BOOLEAN_LITERALS.get),
                parse_value(audited_at, *timestamp_format),
            ]
        except ValueError:
            continue
        if -(2**63) <= (values[0] or 0) < 2**63:
            expected.append(values)
    assert collect_sorted(seeds.seed_cast_types(spark, folder)) == sort_rows(expected)


def test_seed_run_reports_loaded_and_rejected_counts_for_every_seed(spark, folder):
    records = read(
        folder,
        "SELECT dataset, revision, record_no, csv_text FROM csv_records ORDER BY record_id DESC",
    )
    column_counts = {
        (dataset, revision): text.count(",") + 1
        for dataset, revision, record_no, text in records
        if record_no == 0
    }
    expected = []
    for seed, n_columns in column_counts.items():
        valid_flags = [
            len(parse_csv_record(record[3])) == n_columns
            for record in records
            if record[:2] == seed and record[2]
        ]
        n_loaded = valid_flags.count(True)
        n_rejected = valid_flags.count(False)
        for run_no, operation in enumerate(["INSERT", "INSERT", "CREATE"], start=1):
            outcome = (
                ("error", None, None)
                if n_rejected and run_no == 1
                else ("success", f"{operation} {n_loaded}", n_loaded)
            )
            expected.append((run_no, *seed, *outcome, n_rejected))
    assert collect_sorted(projects.project_seed_run(spark, folder)) == sort_rows(
        expected
    )


def test_project_docs_cover_sources_and_materialized_nodes(spark, folder):
    [(n_orgs, n_segments)] = read(
        folder, "SELECT count(*), count(DISTINCT [segment]) FROM orgs"
    )
    [(n_usage_rows, n_orgs_with_usage)] = read(
        folder,
        "SELECT count(*), count(DISTINCT orgs.org_id) FROM usage_batches LEFT JOIN orgs USING (org_id)",
    )
    docs_df = projects.project_docs(spark, folder)
    assert docs_df.select("table_schema").distinct().count() == 3
    assert collect_sorted(docs_df.drop("table_database", "table_schema")) == [
        (
            "org_spend",
            "node",
            "fct_spend",
            "TABLE",
            "org_id",
            0,
            "bigint",
            None,
            n_orgs_with_usage,
        ),
        (
            "org_spend",
            "node",
            "fct_spend",
            "TABLE",
            "total",
            1,
            "decimal(22,2)",
            "Net, in credits",
            n_orgs_with_usage,
        ),
        ("orgs", "source", "orgs", "TABLE", "org_id", 0, "bigint", None, n_orgs),
        ("orgs", "source", "orgs", "TABLE", "segment", 1, "string", None, n_orgs),
        (
            "segments",
            "node",
            "segments",
            "VIEW",
            "n_orgs",
            1,
            "bigint",
            None,
            n_segments,
        ),
        (
            "segments",
            "node",
            "segments",
            "VIEW",
            "segment",
            0,
            "string",
            None,
            n_segments,
        ),
        (
            "usage",
            "source",
            "usage",
            "TABLE",
            "amount",
            1,
            "decimal(12,2)",
            None,
            n_usage_rows,
        ),
        ("usage", "source", "usage", "TABLE", "batch_no", 2, "int", None, n_usage_rows),
        (
            "usage",
            "source",
            "usage",
            "TABLE",
            "org_id",
            0,
            "bigint",
            None,
            n_usage_rows,
        ),
    ]
