"""Tests for special characters in column names, and for key, timestamp and partition types the jobs do not use."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tablecraft import (
    ALL_COLUMNS,
    AcceptedValues,
    AppendNew,
    Cursor,
    Equals,
    Layout,
    Merge,
    NotNull,
    Relationship,
    Schema,
    Snapshot,
    SortKey,
    TableSpec,
    Unique,
    build_table,
    build_view,
    latest_per_key,
    load_incremental,
    load_seed,
    point_in_time_join,
    run_checks,
    run_snapshot,
)
from tablecraft.operators import history, profiling
from tablecraft.session import settings
from tablecraft.tables.publishing import require_table
from tests.helpers import day, make_df, list_relation_names, collect_sorted

KEY = "the.Key"
VALUE = "it's `odd`"
TIME = "select time"
SPECIAL_CHARS_SCHEMA = (
    "`the.Key` bigint, `it's ``odd``` int, `select time` timestamp_ntz"
)


@pytest.mark.parametrize(
    "strategy", [Merge(KEY), Merge(KEY.upper(), TIME, only_newer=True), AppendNew(KEY)]
)
def test_incremental_loads_support_special_column_names(target, strategy):
    spec = TableSpec(
        Layout(
            partition_by=TIME, range_by=KEY, sort_by=[SortKey(VALUE, descending=True)]
        )
    )
    for day_number in (1, 2, 2):
        batch_df = make_df(SPECIAL_CHARS_SCHEMA, (day_number, 0, day(day_number)))
        load_incremental(
            batch_df, target, strategy, spec, cursor=Cursor(TIME, timedelta(days=1))
        )
    assert collect_sorted(target) == [(1, 0, day(1)), (2, 0, day(2))]


def test_history_operators_support_special_column_names(target):
    for day_number, value in enumerate((5, 5, 6), start=1):
        run_snapshot(
            make_df(SPECIAL_CHARS_SCHEMA, (1, value, day(day_number))),
            target,
            Snapshot(KEY, TIME, check=ALL_COLUMNS),
        )
    history_df = target.read()
    assert collect_sorted(
        history.get_current_versions(history_df, KEY), "valid_from"
    ) == [(day(3),)]
    assert collect_sorted(history.as_of(history_df, KEY, [day(2)]), "valid_to") == [
        (day(3),)
    ]
    assert collect_sorted(
        history.compact_history(history_df, KEY, VALUE), "n_versions"
    ) == [(1,), (2,)]
    assert collect_sorted(
        history.get_column_changes(history_df, KEY, VALUE), "column_name", "new_value"
    ) == [(VALUE, "6")]
    assert collect_sorted(history.find_integrity_issues(history_df, KEY)) == []
    facts_df = make_df("`the.Key` bigint, `a day` date", (1, date(2024, 1, 9)))
    assert collect_sorted(
        point_in_time_join(facts_df, history_df, KEY, "a day", VALUE)
    ) == [(1, date(2024, 1, 9), 6)]


def test_checks_and_profiling_support_special_column_names():
    df = make_df(SPECIAL_CHARS_SCHEMA, (1, 5, day(1)))
    checks = [
        NotNull(VALUE),
        Unique(KEY),
        AcceptedValues(KEY, [1]),
        Relationship(KEY, df),
        Equals(df),
    ]
    assert run_checks(
        df, {f"`test` {index}.": check for index, check in enumerate(checks)}
    ).passed
    assert profiling.profile_columns(df, [KEY, VALUE], TIME).count() == 4
    assert collect_sorted(profiling.find_heavy_hitters(df, [KEY, VALUE])) == [
        (VALUE, 5, 1),
        (KEY, 1, 1),
    ]
    assert collect_sorted(latest_per_key(df.drop(VALUE, TIME), KEY, KEY)) == [(1,)]


def test_seeds_support_special_column_names(target, tmp_path):
    (tmp_path / "odd.csv").write_text('fields,reason,csv_text,"a, b.c"\n1,x,,true\n')
    load_seed(str(tmp_path), target)
    assert target.read().columns == ["fields", "reason", "csv_text", "a, b.c"]
    assert collect_sorted(target) == [(1, "x", None, True)]


@pytest.mark.parametrize(
    ("data_type", "old", "new"),
    [
        ("boolean", False, True),
        ("decimal(4,2)", Decimal("-1.50"), Decimal("0.00")),
        ("string", "zürich ", "東京"),
        ("timestamp_ntz", datetime(2024, 1, 1, 0, 0, 0, 120000), day(2)),
        (
            "timestamp",
            datetime(2024, 1, 1, tzinfo=UTC),
            datetime(2024, 1, 2, 0, 0, 0, 5, tzinfo=UTC),
        ),
    ],
)
def test_merge_moves_rows_between_partitions_of_any_type(target, data_type, old, new):
    for value in (old, new):
        batch_df = make_df(f"id int, part {data_type}", (1, value))
        load_incremental(
            batch_df,
            target,
            Merge("id"),
            TableSpec(Layout(partition_by="PART"), lifecycle_days=1),
        )
    table = require_table(target)
    [partition] = table.partitions()
    assert collect_sorted(target) == collect_sorted(batch_df) and table.written_at(
        partition
    )


def test_timestamp_history_is_correct_across_dst_transition(spark, target):
    # Both timestamps are 01:30 local time in New York, before and after DST ends.
    first_ts, second_ts = (
        datetime(2023, 11, 5, hour, 30, tzinfo=UTC) for hour in (5, 6)
    )
    schema_ddl = "id int, value int, at timestamp"
    snapshot = Snapshot("id", "at", close_deleted=True)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for rows in ([(1, 1, first_ts)], [(1, 2, second_ts)], []):
            run_snapshot(
                make_df(schema_ddl, *rows),
                target,
                snapshot,
                now=second_ts + timedelta(hours=1),
            )
        facts_df = make_df(
            "id int, at timestamp",
            *((1, first_ts + timedelta(minutes=m)) for m in (59, 60, 119, 120)),
        )
        joined_df = point_in_time_join(
            facts_df, target.read(), "id", "at", "value"
        ).orderBy("at")
        assert [row.value for row in joined_df.collect()] == [1, 2, 2, None]
        assert collect_sorted(history.find_integrity_issues(target.read(), "id")) == []


def test_supports_catalog_qualified_and_mixed_case_relation_names(spark, schema):
    target = Schema(spark, schema.name, catalog="spark_catalog")["Orders"]
    assert str(target) == f"`spark_catalog`.`{schema.name}`.`Orders`"
    for _ in range(2):
        build_view("SELECT 1 AS id", target)
        build_table(make_df("id int", (2,)), target)
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        [(2,)],
        ["orders"],
    )
