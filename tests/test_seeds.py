"""Tests for seeds: CSV record parsing, type inference and enforcement, and reloads.

All CSV data here, including the malformed records, is synthetic.
"""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tablecraft import BadValue, Project, Seed, TableSpec, build_view, load_seed
from tablecraft.errors import RelationKindError, SeedError
from tablecraft.operators.seeds import infer_types
from tablecraft.plans.nodes import SeedNode
from tablecraft.session import settings, get_shared_folder
from tablecraft.sources.csv_fields import parse_fields_sql
from tablecraft.sources.csv_files import read_records, distribute_file, write_records
from tests.helpers import (
    make_df,
    list_relation_names,
    get_physical_plan,
    collect_sorted,
)


@pytest.fixture
def files(tmp_path):
    """Return a function that writes each string to its own CSV file in one folder and returns the folder path."""

    def write_files(*texts):
        for index, text in enumerate(texts):
            (tmp_path / f"part {index}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


@pytest.mark.parametrize("block_size", ["37", "400", "1m"])
def test_records_match_stdlib_csv_for_any_split_size(spark, files, block_size):
    rng = random.Random(block_size)
    tokens = ["a", ",", '"', "\n", "\r\n", " ", "\\", "é", "\n" * 50]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(60)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        actual = collect_sorted(
            read_records(spark, files(buffer.getvalue())).selectExpr(
                "record_no", parse_fields_sql("csv_text")
            )
        )
    assert actual == [
        (record_no, [field or None for field in record])
        for record_no, record in enumerate(records)
    ]


def test_compressed_file_is_not_split_by_block_size(spark, target, tmp_path):
    text = "id,note\n" + "".join(f'{i},"line\nbreak"\n' for i in range(200))
    (tmp_path / "notes.csv.gz").write_bytes(gzip.compress(text.encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        load_seed(str(tmp_path), target)
    assert collect_sorted(target) == [(i, "line\nbreak") for i in range(200)]


def test_malformed_quote_rejects_only_its_own_record(schema, target, files):
    text = '\ufeffid,name\n1,5" pipe\n2,"half"way\n\n3,"two\nlines"\n4,too,many\nx,bad\n5,"never closed\n6,lost'
    report = load_seed(
        files(text), target, Seed({"id": "int"}), quarantine=schema["rejected"]
    )
    assert (report.loaded, report.rejected, collect_sorted(target)) == (
        1,
        6,
        [(3, "two\nlines")],
    )
    assert collect_sorted(
        schema["rejected"], "record_no", "reason", "column_name", "csv_text"
    ) == [
        (1, "quoting", None, '1,5" pipe'),
        (2, "quoting", None, '2,"half"way'),
        (3, "field_count", None, ""),
        (5, "field_count", None, "4,too,many"),
        (6, "value", "id", "x,bad"),
        (7, "quoting", None, '5,"never closed\n6,lost'),
    ]


def test_records_round_trip_in_order_across_multiple_files(spark, tmp_path):
    records_df = spark.range(300).selectExpr(
        "id", """concat(id, ',"a\\r\\nb"') AS csv_text"""
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_records(
            records_df.repartition(3), "id,text", str(tmp_path / "out"), order_by="id"
        )
    actual = collect_sorted(read_records(spark, str(tmp_path / "out")))
    assert [text for _, record_no, text in actual if record_no == 0] == ["id,text"] * 8
    assert [text for _, record_no, text in actual if record_no > 0] == [
        text for _, text in collect_sorted(records_df)
    ]


def test_single_nonconforming_value_widens_inferred_type():
    cases = [
        ("bigint", ["007", "-3.00", "", '"9223372036854775807"']),
        ("bigint", [""]),
        ("double", ["1", "0.5"]),
        ("double", ["9223372036854775808"]),
        ("boolean", ["TRUE", "false"]),
        ("date", ["2024-02-29"]),
        ("datetime", ["2024-02-29", "2024-03-01T23:59:59"]),
        *(
            ("string", ["1", value])
            for value in (
                "true",
                "1e3",
                " 1",
                "+1",
                "1.",
                '"1\n"',
                "\u0661",
                "2024-01-01",
            )
        ),
        *(
            ("string", [value])
            for value in (
                "08:15:00",
                "2023-02-29",
                "2024-01-01T24:00:00",
                "2024-01-01 10:00:00",
            )
        ),
    ]
    headers_df = make_df(
        "case int, names array<string>",
        *((case_id, ["only"]) for case_id in range(len(cases))),
    )
    records_df = make_df(
        "case int, csv_text string",
        *(
            (case_id, text)
            for case_id, (_, texts) in enumerate(cases)
            for text in texts
        ),
    )
    assert collect_sorted(
        infer_types(headers_df, records_df, "case"), "case", "inferred_type"
    ) == [(case_id, expected) for case_id, (expected, _) in enumerate(cases)]


def test_declared_types_are_cast_from_raw_field_text(target, files):
    seed = Seed({"CODE": "varchar(3)", "price": "DECIMAL(4, 2)", "at": "timestamp_ntz"})
    text = "code,price,at,n\n007,-2.675,2024-01-01 10:00:00.5,1\n008,99.995,,x\n0009,1,,x\n"
    report = load_seed(files(text), target, seed)
    assert collect_sorted(target) == [
        ("007", Decimal("-2.68"), datetime(2024, 1, 1, 10, 0, 0, 500000), 1)
    ]
    assert (report.rejected, target.describe().columns[0].data_type) == (
        2,
        "varchar(3)",
    )


def test_bad_value_policy_sets_null_or_fails_load(target, files):
    folder = files("id\n1\nx\n")
    with pytest.raises(SeedError, match="1 records"):
        load_seed(folder, target, Seed({"id": "int"}, BadValue.FAIL))
    assert list_relation_names(target.schema) == []
    load_seed(folder, target, Seed({"id": "int"}, BadValue.NULL))
    assert collect_sorted(target) == [(None,), (1,)]


def test_reload_replaces_rows_and_schema_change_requires_full_refresh(target, files):
    assert (
        load_seed(
            files("id\n1.5\n", "id\n2\n"), target, spec=TableSpec(comment="Ids")
        ).status
        == "INSERT 2"
    )
    assert load_seed(files("id\n3\n", '"id"\n'), target).status == "INSERT 1"
    assert (
        collect_sorted(target),
        target.read().dtypes,
        target.describe().comment,
    ) == ([(3.0,)], [("id", "double")], "Ids")
    folder = files("id,name\n4,a\n", "id,name\n")
    with pytest.raises(SeedError, match="full refresh"):
        load_seed(folder, target)
    assert load_seed(folder, target, full_refresh=True).status == "CREATE 1"
    assert target.read().dtypes == [("id", "bigint"), ("name", "string")]


@pytest.mark.parametrize(
    "texts", [[""], ["a,b\n", "b,a\n"], ["a,A\n"], ["a,\n"], ['"a"b\n']]
)
def test_rejects_invalid_headers(target, files, texts):
    with pytest.raises(SeedError, match="header"):
        load_seed(files(*texts), target)


def test_rejects_view_as_target(target, files):
    build_view("SELECT 1 AS id", target)
    with pytest.raises(RelationKindError):
        load_seed(files("id\n1\n"), target, full_refresh=True)


@pytest.mark.parametrize(
    "text", ['id,at\n1,\n2,"open\n3,\n', "id,at\n1,\n2,2020-01-01 10:00:00\n"]
)
def test_seed_node_fails_on_rejected_records_unless_dropped_or_quarantined(
    schema, files, text
):
    def run_seed_node(**options):
        [outcome] = (
            Project(
                [SeedNode("seed", files(text), Seed({"at": "datetime"}), **options)]
            )
            .build(schema)
            .outcomes
        )
        return (
            outcome.status,
            outcome.n_rows,
            outcome.n_rejected,
            outcome.message == "INSERT 1",
        )

    assert (run_seed_node(), list_relation_names(schema)) == (
        ("error", None, 1, False),
        [],
    )
    assert (
        run_seed_node(drop_rejected=True)
        == run_seed_node(quarantine="rejected")
        == ("success", 1, 1, True)
    )
    assert schema["rejected"].read().count() == 1


@pytest.mark.parametrize(
    ("first", "later"), [("2020-01-01T06:00:00", "2021"), ("10", "10.5")]
)
def test_reload_fails_when_values_no_longer_fit_inferred_type(
    target, files, first, later
):
    load_seed(files(f"value\n{first}\n"), target)
    original_rows = collect_sorted(target)
    folder = files(f"value\n{first}\n{later}\n")
    with pytest.raises(SeedError, match="outgrown"):
        load_seed(folder, target)
    assert collect_sorted(target) == original_rows
    assert load_seed(folder, target, full_refresh=True).status == "CREATE 2"


def test_loose_mode_casts_nonstandard_formats_to_declared_types(target, files):
    seed = Seed(
        {"n": "bigint", "x": "double", "ok": "boolean", "at": "datetime"}, loose=True
    )
    valid_records = [
        " +7 ,.5,Yes,2020-01-01 10:00:00.25",
        "-0,1E3, 0 ,2020-01-01t10:00:00",
        ",5.,,2020-01-01",
    ]
    invalid_records = [
        "1.0,,,",
        " ,,,",
        "\t1,,,",
        ",1e999,,",
        ",nan,,",
        ",1d,,",
        ",,2,",
        ",,,2020",
        ",,,2020-02-30",
    ]
    assert load_seed(
        files("\n".join(["n,x,ok,at", *valid_records, *invalid_records])), target, seed
    ).rejected == len(invalid_records)
    assert collect_sorted(target) == [
        (None, 5.0, None, datetime(2020, 1, 1)),
        (0, 1000.0, False, datetime(2020, 1, 1, 10)),
        (7, 0.5, True, datetime(2020, 1, 1, 10, 0, 0, 250000)),
    ]


def test_records_within_one_block_are_not_shuffled(spark, files):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_records(
            spark, files("".join(f'{i},"quoted"\n' for i in range(300)))
        )
        assert collect_sorted(records_df, "record_no", "csv_text") == [
            (i, f'{i},"quoted"') for i in range(300)
        ]
        assert (
            "Exchange"
            not in get_physical_plan(records_df).split("BroadcastExchange")[0]
        )


def test_multi_block_record_is_reassembled_only_if_well_formed(spark, files):
    body = "line\r\n" * 2000
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with settings(spark, small_split_conf):
        folder = files(f'0,"{body}"\r\n1,"{body}"spoilt\n2,fine\n3,"{body}')
        valid_long, malformed, valid_short, unclosed = (
            text for _, _, text in collect_sorted(read_records(spark, folder))
        )
    assert (valid_long, valid_short) == (f'0,"{body}"', "2,fine")
    assert (
        malformed.startswith('1,"line')
        and unclosed.startswith('3,"line')
        and len(malformed + unclosed) < 8000
    )


def test_local_file_is_distributed_to_cluster_via_shared_folder(
    spark, target, tmp_path, monkeypatch
):
    (tmp_path / "ids.csv").write_text("id\n1\n")
    shared_folder = get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    path = distribute_file(spark, tmp_path / "ids.csv")
    assert path.startswith(shared_folder) and load_seed(path, target).loaded == 1
