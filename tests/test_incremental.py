"""Tests for incremental loads: strategies, cursors, schema evolution and crash recovery."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tablecraft import (
    Append,
    AppendNew,
    Contract,
    Cursor,
    Layout,
    Merge,
    Overwrite,
    PartitionColumn,
    TableSpec,
    append_batches,
    load_checked,
    load_incremental,
    merge_and_summarise,
)
from tablecraft.errors import ConfigError, InvalidKeyError, SchemaError
from tablecraft.jobs.drills import SimulatedCrash, crash_at_step
from tablecraft.operators.checks import add_failure_reason
from tablecraft.operators.contracts import ContractError
from tablecraft.session import settings
from tablecraft.tables.definition import ColumnDef
from tablecraft.tables.publishing import require_table
from tablecraft.tables.table import Table
from tests.helpers import (
    day,
    list_data_files,
    make_df,
    list_relation_names,
    get_physical_plan,
    collect_sorted,
)

ROW_SCHEMA = "id bigint, value int, part string"
PARTITIONED_SPEC = TableSpec(Layout(partition_by="part"))


def test_append_keeps_duplicates_and_existing_files_and_matches_columns_by_name(target):
    load_incremental(make_df(ROW_SCHEMA, (1, 1, "a"), (1, 1, "a")), target, Append())
    files_before = list_data_files(target)
    load_incremental(
        make_df("part string, value int, id bigint", ("b", 2, 1)),
        target,
        Append(["part", "id"]),
    )
    assert collect_sorted(target) == [(1, None, "b"), (1, 1, "a"), (1, 1, "a")]
    assert files_before < list_data_files(target)


def test_append_new_inserts_each_key_once(target):
    load_incremental(
        make_df(ROW_SCHEMA, (1, 1, "a"), (1, 1, "a"), (None, 0, None)),
        target,
        AppendNew("id"),
        PARTITIONED_SPEC,
    )
    load_incremental(
        make_df(ROW_SCHEMA, (1, 1, "a"), (None, 0, None), (2, 2, "")),
        target,
        AppendNew("id"),
    )
    assert collect_sorted(target) == [(None, 0, None), (1, 1, "a"), (2, 2, None)]


def test_overwrite_replaces_only_partitions_in_batch(target):
    load_incremental(
        make_df(ROW_SCHEMA, (1, 1, "x/y=z"), (2, 1, None), (3, 1, "kept")),
        target,
        Overwrite(),
        PARTITIONED_SPEC,
    )
    files_before = list_data_files(target, "part=kept")
    for _ in range(2):
        load_incremental(
            make_df(ROW_SCHEMA, (4, 2, "x/y=z"), (5, 2, "")), target, Overwrite()
        )
        assert collect_sorted(target) == [(3, 1, "kept"), (4, 2, "x/y=z"), (5, 2, None)]
    assert list_data_files(target, "part=kept") == files_before


def test_overwrite_preserves_other_partitions_of_externally_created_table(
    spark, target
):
    make_df(ROW_SCHEMA, (1, 1, "a"), (2, 1, "b")).write.partitionBy("part").saveAsTable(
        str(target)
    )
    load_incremental(make_df(ROW_SCHEMA, (3, 2, "b")), target, Overwrite())
    assert collect_sorted(target) == [(1, 1, "a"), (3, 2, "b")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_overwrite_replaces_entire_unpartitioned_table(target):
    load_incremental(make_df(ROW_SCHEMA, (1, 1, "a")), target, Overwrite())
    load_incremental(make_df(ROW_SCHEMA, (2, 2, "b")), target, Overwrite())
    assert collect_sorted(target) == [(2, 2, "b")]


def test_merge_upserts_full_rows_and_is_idempotent(target):
    load_incremental(make_df(ROW_SCHEMA, (1, 1, "a"), (2, 1, "a")), target, Merge("id"))
    for _ in range(2):
        load_incremental(
            make_df(ROW_SCHEMA, (2, None, None), (3, 2, "b")), target, Merge("id")
        )
        assert collect_sorted(target) == [(1, 1, "a"), (2, None, None), (3, 2, "b")]
    assert list_relation_names(target.schema) == ["target"]


@pytest.mark.parametrize("other_key", [2, None])
def test_merge_rejects_null_and_duplicate_keys_before_writing(target, other_key):
    invalid_df = make_df(
        f"{ROW_SCHEMA}, extra int", (2, 2, "b", 0), (other_key, 3, "b", 0)
    )
    with pytest.raises(InvalidKeyError):
        load_incremental(invalid_df, target, Merge("id"))
    assert list_relation_names(target.schema) == []
    load_incremental(make_df(ROW_SCHEMA, (1, 1, "a")), target, Merge("id"))
    with pytest.raises(InvalidKeyError):
        load_incremental(invalid_df, target, Merge("id"))
    assert collect_sorted(target) == [(1, 1, "a")]


def test_merge_moves_keys_between_partitions_and_drops_empty_partitions(target):
    initial_df = make_df(
        ROW_SCHEMA, (1, 1, None), (2, 1, "shrinks"), (3, 1, "shrinks"), (4, 1, "kept")
    )
    load_incremental(initial_df, target, Merge("id"), PARTITIONED_SPEC)
    files_before = list_data_files(target, "part=kept")
    changes = load_incremental(
        make_df(ROW_SCHEMA, (1, 2, "new"), (2, 2, "new")), target, Merge("id")
    )
    assert (changes.rewritten, changes.dropped) == ({("new",), ("shrinks",)}, {(None,)})
    assert collect_sorted(target) == [
        (1, 2, "new"),
        (2, 2, "new"),
        (3, 1, "shrinks"),
        (4, 1, "kept"),
    ]
    assert require_table(target).partitions() == {("new",), ("shrinks",), ("kept",)}
    assert list_data_files(target, "part=kept") == files_before


def test_merge_rewrites_only_matching_multi_column_partitions(target):
    spec = TableSpec(Layout([PartitionColumn("value"), "part"]))
    load_incremental(
        make_df(ROW_SCHEMA, (1, 1, "a"), (2, 2, None), (3, 1, None), (4, 2, "a")),
        target,
        Merge("id"),
        spec,
    )
    changes = load_incremental(
        make_df(ROW_SCHEMA, (5, 1, "a"), (6, 2, "")), target, Merge("id")
    )
    assert changes.rewritten == {("1", "a"), ("2", None)}
    assert collect_sorted(target, "id") == [(key,) for key in range(1, 7)]


def test_merge_matches_key_with_empty_partition_value_stored_as_null(target):
    for value in (1, 2):
        load_incremental(
            make_df(ROW_SCHEMA, (1, value, ""), (1, value, "a")),
            target,
            Merge(["id", "part"]),
            PARTITIONED_SPEC,
        )
    assert collect_sorted(target) == [(1, 2, None), (1, 2, "a")]


def test_merge_preserves_existing_rows_outside_batch_key_range(target):
    load_incremental(
        make_df(ROW_SCHEMA, *((key, 0, "a") for key in (None, 1, 4, 5, 6, 9))),
        target,
        Append(),
    )
    load_incremental(make_df(ROW_SCHEMA, (4, 1, "a"), (6, 1, "a")), target, Merge("id"))
    assert collect_sorted(target, "id", "value") == [
        (None, 0),
        (1, 0),
        (4, 1),
        (5, 0),
        (6, 1),
        (9, 0),
    ]
    files_before = list_data_files(target)
    load_incremental(make_df(ROW_SCHEMA), target, Merge("id"))
    assert list_data_files(target) == files_before


def test_merge_deletes_rows_matching_delete_condition(target):
    merge = Merge("id", delete_when="value < 0")
    load_incremental(
        make_df(ROW_SCHEMA, (1, 1, "a"), (2, None, "a"), (3, -1, "a")), target, merge
    )
    load_incremental(make_df(ROW_SCHEMA, (1, -1, "a")), target, merge)
    assert collect_sorted(target) == [(2, None, "a")]


def test_merge_only_newer_ignores_out_of_order_rows(target):
    merge = Merge("id", latest_by="value", only_newer=True)
    load_incremental(
        make_df(ROW_SCHEMA, (1, 5, "first"), (2, 5, "first"), (3, 5, "first")),
        target,
        merge,
    )
    load_incremental(
        make_df(
            ROW_SCHEMA, (1, 4, "old"), (2, 5, "same"), (3, 6, "new"), (None, 9, "")
        ),
        target,
        merge,
    )
    assert collect_sorted(target) == [(1, 5, "first"), (2, 5, "first"), (3, 6, "new")]
    with pytest.raises(ConfigError):
        Merge("id", only_newer=True)


def test_merge_avoids_shuffling_target_bucketed_on_merge_key(
    spark, target, monkeypatch
):
    spec = TableSpec(Layout(cluster_by="id", buckets=4))
    load_incremental(
        spark.range(100).selectExpr("id", "0 AS payload"), target, Merge("id"), spec
    )
    write_calls, original_write = [], Table.write

    def spy_write(table, rows, **options):
        write_calls.append((get_physical_plan(rows), options))
        original_write(table, rows, **options)

    monkeypatch.setattr(Table, "write", spy_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_incremental(
            spark.range(90, 110).selectExpr("id", "1 AS payload"), target, Merge("id")
        )
    [(plan, options)] = write_calls
    assert "Bucketed: true" in plan and options["distributed"]
    assert collect_sorted(target.read().groupBy("payload").count()) == [
        (0, 90),
        (1, 20),
    ]
    assert collect_sorted(target.read().filter("id IN (5, 95)")) == [(5, 0), (95, 1)]


def test_cursor_loads_only_rows_after_high_water_mark(target):
    ddl = "id bigint, at timestamp_ntz"
    cursor = Cursor("at")
    last_batch_df = make_df(ddl, (4, day(4)), (5, day(5)), (6, day(6)), (7, None))
    for batch_df in (
        make_df(ddl, (1, None)),
        make_df(ddl, (2, day(5)), (3, None)),
        last_batch_df,
        last_batch_df,
    ):
        load_incremental(batch_df, target, Append(), cursor=cursor)
    assert collect_sorted(target, "id") == [(1,), (2,), (6,)]
    load_incremental(last_batch_df, target, Append(), cursor=cursor, full_refresh=True)
    assert collect_sorted(target) == collect_sorted(last_batch_df)


def test_lookback_boundary_is_inclusive_in_non_utc_session(spark, target):
    ddl = "id bigint, at timestamp"
    noon = datetime(2024, 1, 5, 12, tzinfo=UTC)
    cursor = Cursor("at", lookback=timedelta(hours=1))
    late_df = make_df(
        ddl,
        (2, noon - timedelta(hours=1)),
        (3, noon - timedelta(hours=1, microseconds=1)),
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for batch_df in (make_df(ddl, (1, noon)), late_df):
            load_incremental(batch_df, target, Merge("id"), cursor=cursor)
    assert collect_sorted(target, "id") == [(1,), (2,)]


def test_new_column_is_added_with_comment_only_when_present_in_batch(target):
    spec = TableSpec(column_comments={"note": "Free text, it's optional"})
    for _ in range(2):
        load_incremental(make_df("id bigint", (1,)), target, Merge("id"), spec)
        assert target.describe().columns == (ColumnDef("id", "bigint"),)
    load_incremental(
        make_df("note string, ID bigint", ("x", 2)), target, Merge("id"), spec
    )
    assert target.describe().columns[1] == ColumnDef(
        "note", "string", "Free text, it's optional"
    )
    assert collect_sorted(target) == [(1, None), (2, "x")]


def test_on_schema_change_rejects_or_ignores_new_columns(target):
    load_incremental(make_df("id bigint", (1,)), target, Append())
    with pytest.raises(SchemaError, match="part"):
        load_incremental(
            make_df(ROW_SCHEMA, (2, 2, "b")), target, Append(), on_schema_change="fail"
        )
    load_incremental(
        make_df(ROW_SCHEMA, (2, 2, "b")), target, Append(), on_schema_change="ignore"
    )
    assert collect_sorted(target) == [(1,), (2,)]


def test_batch_without_partition_columns_is_rejected(target):
    load_incremental(
        make_df(ROW_SCHEMA, (1, 1, "a")), target, Append(), PARTITIONED_SPEC
    )
    with pytest.raises(SchemaError, match="partition columns"):
        load_incremental(make_df("id bigint", (2,)), target, Append())


def test_schema_evolution_allows_only_lossless_type_widening(target):
    narrow_df = make_df(
        "n int, d decimal(12,2), t string", (1, Decimal("9999999999.99"), "abcd")
    )
    wide_df = make_df(
        "n bigint, d decimal(6,4), t string", (2**40, Decimal("0.0001"), "abcdefgh")
    )
    for batch_df, length in ((narrow_df, 4), (wide_df, 16), (narrow_df, 4)):
        load_incremental(
            batch_df,
            target,
            Append(),
            TableSpec(column_types={"t": f"varchar({length})"}, comment="kept"),
        )
    with pytest.raises(SchemaError, match="without loss"):
        load_incremental(make_df("n double", (0.5,)), target, Append())
    table_def = target.describe()
    assert [column.data_type for column in table_def.columns] == [
        "bigint",
        "decimal(14,4)",
        "varchar(16)",
    ]
    assert (collect_sorted(target), table_def.comment) == (
        collect_sorted(narrow_df) * 2 + collect_sorted(wide_df),
        "kept",
    )


def test_contract_is_enforced_on_every_batch(target):
    contract = Contract({"id": "bigint"}, not_null="id")
    load_incremental(make_df("id bigint", (1,)), target, Append(), contract=contract)
    with pytest.raises(ContractError):
        load_incremental(
            make_df("id bigint", (2,), (None,)), target, Append(), contract=contract
        )
    assert collect_sorted(target) == [(1,)]


@pytest.mark.parametrize(("step", "rows_at_stop"), [("staged", 2), ("published", 3)])
def test_batches_are_appended_exactly_once_after_crash(target, step, rows_at_stop):
    source_df = make_df("id bigint, batch int", (1, 1), (1, 1), (2, 2), (3, 3))
    with pytest.raises(SimulatedCrash):
        append_batches(source_df, target, "batch", on_step=crash_at_step(step, 2))
    assert target.read().count() == rows_at_stop
    assert append_batches(source_df, target, "batch") == [2, 3]
    assert append_batches(source_df, target, "batch") == []
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        collect_sorted(source_df),
        ["target", "target__tc_ledger"],
    )


def test_load_checked_quarantines_invalid_rows_idempotently(schema, target):
    batch_df = make_df(ROW_SCHEMA, (1, 1, "a"), (2, -1, None), (3, 1, None))
    checked_df = add_failure_reason(
        batch_df, {"negative": "value < 0", "no_part": isnull("part")}
    )
    for _ in range(2):
        load_checked(
            checked_df, target, Merge("id"), quarantine=schema["bad"], row_key="id"
        )
    assert collect_sorted(target) == [(1, 1, "a")]
    assert collect_sorted(schema["bad"], "id", "reason") == [
        (2, "negative"),
        (3, "no_part"),
    ]


def totals(detail):
    return detail.groupBy("part").agg(F.sum("value").alias("total"))


def load_totals(schema, *rows, summarise=totals):
    merge_and_summarise(
        make_df(ROW_SCHEMA, *rows),
        schema["detail"],
        Merge("id"),
        partition_by="part",
        summary=schema["summary"],
        summarise=summarise,
    )


def test_summary_refreshes_only_changed_partitions(schema):
    load_totals(schema, (1, 1, "emptied"), (2, 2, "grows"), (3, 3, "kept"))
    files_before = list_data_files(schema["summary"], "part=kept")
    for _ in range(2):
        load_totals(schema, (1, 10, "grows"))
    assert collect_sorted(schema["summary"], "part", "total") == [
        ("grows", 12),
        ("kept", 3),
    ]
    assert require_table(schema["summary"]).partitions() == {("grows",), ("kept",)}
    assert list_data_files(schema["summary"], "part=kept") == files_before


def test_stale_summary_is_refreshed_on_retry_after_crash(schema):
    def simulate_crash(detail):
        raise SimulatedCrash

    load_totals(schema, (1, 1, "old"))
    with pytest.raises(SimulatedCrash):
        load_totals(schema, (1, 1, "new"), summarise=simulate_crash)
    load_totals(schema, (1, 1, "new"))
    assert collect_sorted(schema["summary"], "part", "total") == [("new", 1)]
