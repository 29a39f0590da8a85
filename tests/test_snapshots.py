"""Tests for SCD Type 2 snapshots: change detection, idempotency and history table integrity."""

import hashlib
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from tablecraft import (
    ALL_COLUMNS,
    Layout,
    PartitionColumn,
    Snapshot,
    SourceKeys,
    TableSpec,
    build_table,
    build_view,
    date_part,
    run_snapshot,
)
from tablecraft.errors import (
    ConfigError,
    InvalidKeyError,
    RelationKindError,
    SchemaError,
)
from tablecraft.jobs.drills import SimulatedCrash, crash_at_step
from tablecraft.operators.history import backfill_history, find_integrity_issues
from tablecraft.operators.snapshots import CLOSED_ON_COLUMN, ChangeCounts
from tablecraft.operators.versioning import (
    HISTORY_COLUMNS,
    apply_changes,
    compute_change_set,
    build_initial_versions,
)
from tablecraft.session import settings
from tablecraft.tables.publishing import CHANGES_SUFFIX
from tests.helpers import (
    day,
    list_data_files,
    make_df,
    list_relation_names,
    get_physical_plan,
    collect_sorted,
)

ITEM_SCHEMA = "id bigint, name string, changed timestamp_ntz"
TIMESTAMP_SNAPSHOT = Snapshot("id", updated_at="changed")
CLOSE_DELETED_SNAPSHOT = replace(TIMESTAMP_SNAPSHOT, close_deleted=True)
CHECK_NAME_SNAPSHOT = Snapshot("id", check="name")
CHECK_DATE_SNAPSHOT = Snapshot("id", check="changed")
CHECK_ALL_SNAPSHOT = Snapshot("id", check=ALL_COLUMNS)
OLD, NEW = range(1, 11), range(11, 21)


def items(count=10, shifted=(), renamed=(), wide=False):
    """Build a DataFrame of items, two per year starting in 2000.

    IDs in `shifted` get a timestamp one hour later. IDs in `renamed` get a new name but keep their timestamp.
    """
    df = make_df(
        ITEM_SCHEMA,
        *(
            (
                i,
                f"item_{i}_v2" if i in renamed else f"item_{i}",
                datetime(2000 + (i - 1) // 2, 1, i, 6) + timedelta(hours=i in shifted),
            )
            for i in range(1, count + 1)
        ),
    )
    return df.selectExpr("*", "char(64 + id) AS initial") if wide else df


def growing():
    return [items(), items(20), items(20, NEW), items(20, NEW, OLD)]


def run_snapshots_and_count_rows(sources, target, snapshot):
    row_counts = []
    for day_number, source_df in enumerate(sources, start=1):
        run_snapshot(source_df, target, snapshot, now=day(day_number))
        row_counts.append(target.read().count())
    return row_counts


def collect_versions(target):
    return collect_sorted(target, "id", "name", "valid_from", "valid_to")


@pytest.mark.parametrize(
    ("snapshot", "sizes"),
    [
        (TIMESTAMP_SNAPSHOT, [10, 20, 30, 30]),
        (CHECK_ALL_SNAPSHOT, [10, 20, 30, 40]),
        (CHECK_NAME_SNAPSHOT, [10, 20, 20, 30]),
        (CHECK_DATE_SNAPSHOT, [10, 20, 30, 30]),
    ],
)
def test_detects_inserts_and_updates_per_strategy(target, snapshot, sizes):
    assert run_snapshots_and_count_rows(growing(), target, snapshot) == sizes
    assert collect_sorted(find_integrity_issues(target.read(), "id")) == []
    assert list_relation_names(target.schema) == ["target"]


@pytest.mark.parametrize(
    ("snapshot", "last", "sizes"),
    [
        (TIMESTAMP_SNAPSHOT, {"shifted": OLD}, [10, 10, 20]),
        (CHECK_ALL_SNAPSHOT, {"renamed": OLD}, [10, 20, 30]),
        (CHECK_NAME_SNAPSHOT, {"renamed": OLD}, [10, 10, 20]),
        (CHECK_DATE_SNAPSHOT, {"renamed": OLD}, [10, 10, 10]),
    ],
)
def test_schema_evolution_adds_new_column_without_helper_columns(
    target, snapshot, last, sizes
):
    assert (
        run_snapshots_and_count_rows(
            [items(), items(wide=True), items(wide=True, **last)], target, snapshot
        )
        == sizes
    )
    assert target.read().columns == [
        "id",
        "name",
        "changed",
        *HISTORY_COLUMNS,
        "initial",
    ]


def test_new_version_requires_strictly_later_timestamp(target):
    initial_rows = [
        (1, "a", day(2)),
        (2, "a", day(2)),
        (3, "a", day(2)),
        (4, "a", day(2)),
        (5, "a", None),
    ]
    updated_rows = [
        (1, "b", day(3)),
        (2, "b", day(2)),
        (3, "b", day(1)),
        (4, "b", None),
        (5, "b", day(3)),
    ]
    run_snapshot(
        make_df(ITEM_SCHEMA, *initial_rows, (6, "a", day(2))),
        target,
        TIMESTAMP_SNAPSHOT,
    )
    assert run_snapshot(
        make_df(ITEM_SCHEMA, *updated_rows), target, TIMESTAMP_SNAPSHOT
    ) == ChangeCounts(1, 1, 0)
    assert collect_sorted(target, "id", "name", "scd_updated_at", "valid_to") == [
        (1, "a", day(2), day(3)),
        (1, "b", day(3), None),
        *((key, "a", updated_at, None) for key, _, updated_at in initial_rows[1:]),
        (6, "a", day(2), None),
    ]


@pytest.mark.parametrize(
    "snapshot",
    [
        TIMESTAMP_SNAPSHOT,
        CLOSE_DELETED_SNAPSHOT,
        CHECK_NAME_SNAPSHOT,
        CHECK_ALL_SNAPSHOT,
        Snapshot(["id", "name"], "changed"),
    ],
)
def test_rerun_with_same_source_writes_nothing(target, snapshot):
    run_snapshots_and_count_rows([items(12), items(10, OLD, OLD)], target, snapshot)
    files_before = list_data_files(target)
    assert run_snapshot(
        items(10, OLD, OLD), target, snapshot, now=day(9)
    ) == ChangeCounts(0, 0, 0)
    assert list_data_files(target) == files_before


def test_deleted_keys_are_closed_and_reinserted_only_with_new_timestamp(target):
    source_df = make_df(ITEM_SCHEMA, (1, "a", day(1)), (2, "a", day(1)))
    run_snapshot(source_df, target, CLOSE_DELETED_SNAPSHOT, now=day(4))
    run_snapshot(source_df.filter("false"), target, CLOSE_DELETED_SNAPSHOT, now=day(5))
    assert collect_versions(target) == [
        (1, "a", day(1), day(5)),
        (2, "a", day(1), day(5)),
    ]
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, "b", day(1)), (2, "b", day(3))),
        target,
        CLOSE_DELETED_SNAPSHOT,
        now=day(6),
    )
    assert collect_versions(target) == [
        (1, "a", day(1), day(5)),
        (2, "a", day(1), day(5)),
        (2, "b", day(3), None),
    ]


def test_check_strategy_uses_updated_at_only_when_it_advances(target):
    snapshot = Snapshot("id", updated_at="changed", check="name")
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, "a", day(1)), (2, "a", day(1))),
        target,
        snapshot,
        now=day(5),
    )
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, "b", day(2)), (2, "b", day(1))),
        target,
        snapshot,
        now=day(6),
    )
    assert collect_versions(target) == [
        (1, "a", day(1), day(2)),
        (1, "b", day(2), None),
        (2, "a", day(1), day(6)),
        (2, "b", day(6), None),
    ]


def test_check_strategy_ignores_replay_of_older_run(target):
    run_snapshots_and_count_rows(
        [items(), items(renamed=OLD)], target, CHECK_NAME_SNAPSHOT
    )
    assert run_snapshot(
        items(), target, CHECK_NAME_SNAPSHOT, now=day(1)
    ) == ChangeCounts(0, 0, 0)


def test_nested_map_comparison_ignores_key_order(target):
    schema_ddl = "id bigint, deep array<struct<settings:map<string,map<string,int>>>>"
    entry_a = ("a", [("x", 1), ("y", None)])
    entry_b = ("b", None)
    initial_df = make_df(
        schema_ddl, (1, [([entry_a, entry_b],)]), (2, [([],)]), (3, [None])
    )
    updated_df = make_df(
        schema_ddl,
        (1, [([entry_b, ("a", [("y", None), ("x", 1)])],)]),
        (2, [(None,)]),
        (3, [(None,)]),
    )
    run_snapshots_and_count_rows([initial_df, updated_df], target, CHECK_ALL_SNAPSHOT)
    assert collect_sorted(target.read().filter("valid_to IS NOT NULL"), "id") == [
        (2,),
        (3,),
    ]


def test_schema_evolution_keeps_dropped_column_and_widens_types(target):
    run_snapshot(
        make_df("id int, name string, changed timestamp_ntz", (1, "a", day(1))),
        target,
        TIMESTAMP_SNAPSHOT,
    )
    run_snapshot(
        make_df("id bigint, changed timestamp_ntz", (1, day(2)), (2**40, day(2))),
        target,
        TIMESTAMP_SNAPSHOT,
    )
    assert collect_versions(target) == [
        (1, None, day(2), None),
        (1, "a", day(1), day(2)),
        (2**40, None, day(2), None),
    ]


def test_partitioned_history_rewrites_only_changed_partitions(target):
    layout = Layout(
        [PartitionColumn("year", "int")], cluster_by="id", buckets=2, sort_by="id"
    )
    spec = TableSpec(layout, properties={"grade": "gold"}, lifecycle_days=30)
    initial_df, *later_dfs = (
        df.withColumn("year", date_part("changed", "yyyy")) for df in growing()[:3]
    )
    run_snapshot(initial_df, target, TIMESTAMP_SNAPSHOT, spec)
    initial_files = list_data_files(target)
    row_counts = []
    for source_df in later_dfs:
        run_snapshot(source_df, target, TIMESTAMP_SNAPSHOT)
        row_counts.append(
            [target.read().filter(f"year = {year}").count() for year in (2000, 2005)]
        )
    assert row_counts == [[2, 2], [2, 4]]
    assert initial_files < list_data_files(target)
    definition = target.describe()
    assert (
        definition.layout.cluster_by,
        definition.properties["grade"],
        definition.lifecycle_days,
    ) == (("id",), "gold", 30)


def test_closed_version_stays_in_original_partition(target):
    spec = TableSpec(Layout(partition_by="name"))
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, None, day(1)), (2, "gone", day(1))),
        target,
        CLOSE_DELETED_SNAPSHOT,
        spec,
    )
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, "moved", day(2))),
        target,
        CLOSE_DELETED_SNAPSHOT,
        now=day(3),
    )
    assert collect_versions(target) == [
        (1, None, day(1), day(2)),
        (1, "moved", day(2), None),
        (2, "gone", day(1), day(3)),
    ]


def test_closed_on_partitions_are_not_rewritten(target):
    spec = TableSpec(Layout(partition_by=CLOSED_ON_COLUMN))
    for day_number, name in ((1, "a"), (2, "b")):
        run_snapshot(
            make_df(ITEM_SCHEMA, (1, name, day(day_number))),
            target,
            CLOSE_DELETED_SNAPSHOT,
            spec,
            now=day(day_number),
        )
    closed_files = list_data_files(target, "2024-01-02")
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, "c", day(3))),
        target,
        CLOSE_DELETED_SNAPSHOT,
        now=day(4),
    )
    run_snapshot(make_df(ITEM_SCHEMA), target, CLOSE_DELETED_SNAPSHOT, now=day(4))
    assert collect_sorted(target, "name", "valid_to", CLOSED_ON_COLUMN) == [
        ("a", day(2), day(2).date()),
        ("b", day(3), day(4).date()),
        ("c", day(4), day(4).date()),
    ]
    assert closed_files and list_data_files(target, "2024-01-02") == closed_files


@pytest.mark.parametrize(("step", "size_at_stop"), [("staged", 10), ("merged", 20)])
def test_rerun_recovers_from_crash(target, step, size_at_stop):
    run_snapshot(items(), target, TIMESTAMP_SNAPSHOT)
    with pytest.raises(SimulatedCrash):
        run_snapshot(
            items(shifted=OLD), target, TIMESTAMP_SNAPSHOT, on_step=crash_at_step(step)
        )
    assert target.read().count() == size_at_stop
    assert target.with_suffix(CHANGES_SUFFIX).describe().lifecycle_days == 1
    run_snapshot(items(shifted=OLD), target, TIMESTAMP_SNAPSHOT)
    assert (target.read().count(), list_relation_names(target.schema)) == (
        20,
        ["target"],
    )


@pytest.mark.parametrize("other_key", [1, None])
def test_rejects_null_and_duplicate_keys_before_writing(target, other_key):
    with pytest.raises(InvalidKeyError):
        run_snapshot(
            make_df(ITEM_SCHEMA, (1, "a", day(1)), (other_key, "b", day(2))),
            target,
            TIMESTAMP_SNAPSHOT,
        )
    assert list_relation_names(target.schema) == []


def test_source_keys_any_keeps_all_rows_and_is_idempotent(target):
    raw_df = make_df(
        ITEM_SCHEMA,
        (1, "a", day(1)),
        (1, "a", day(1)),
        (1, "b", day(2)),
        (None, "c", None),
    )
    snapshot = replace(CLOSE_DELETED_SNAPSHOT, source_keys=SourceKeys.ANY)
    run_snapshots_and_count_rows([raw_df, raw_df], target, snapshot)
    assert collect_versions(target) == [(*row, None) for row in collect_sorted(raw_df)]


def test_rejects_views_and_non_history_tables_as_targets(schema):
    build_table(items(), schema["plain"])
    build_view(f"SELECT * FROM {schema['plain']}", schema["view"])
    with pytest.raises(SchemaError, match="not a history"):
        run_snapshot(items(), schema["plain"], TIMESTAMP_SNAPSHOT)
    with pytest.raises(RelationKindError):
        run_snapshot(items(), schema["view"], TIMESTAMP_SNAPSHOT)


def test_rejects_invalid_config_and_source_schema(target):
    with pytest.raises(ConfigError):
        Snapshot("id")
    with pytest.raises(SchemaError, match="valid_to"):
        run_snapshot(
            items().withColumnRenamed("name", "valid_to"), target, TIMESTAMP_SNAPSHOT
        )
    with pytest.raises(SchemaError, match="nickname"):
        run_snapshot(items(), target, Snapshot("id", check="nickname"))


@pytest.mark.parametrize(
    ("time_type", "time", "hashed"),
    [
        ("timestamp_ntz", datetime(2000, 1, 1, 6), "1|2000-01-01 06:00:00"),
        (
            "timestamp_ntz",
            datetime(2000, 1, 1, 6, 0, 0, 120000),
            "1|2000-01-01 06:00:00.12",
        ),
        ("timestamp", datetime(2000, 1, 1, 6, tzinfo=UTC), "1|2000-01-01 06:00:00"),
        ("date", date(2000, 1, 1), "1|2000-01-01"),
        ("timestamp_ntz", None, "1|"),
    ],
)
def test_scd_id_is_independent_of_session_time_zone(spark, time_type, time, hashed):
    source_df = make_df(f"id bigint, changed {time_type}", (1, time))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert collect_sorted(
            build_initial_versions(source_df, TIMESTAMP_SNAPSHOT), "scd_id"
        ) == [(hashlib.md5(hashed.encode()).hexdigest(),)]


def test_scd_ids_do_not_collide_when_keys_contain_separator():
    keys_df = make_df(
        "a string, b string", ("x|y", "z"), ("x", "y|z"), ("x\\", "|z"), ("x|\\", "z")
    )
    assert (
        len(
            set(
                collect_sorted(
                    build_initial_versions(keys_df, Snapshot(["a", "b"], check="a")),
                    "scd_id",
                )
            )
        )
        == 4
    )


@pytest.mark.parametrize("one_open_per_key", [True, False])
def test_multiple_open_versions_per_key_are_compared_independently(one_open_per_key):
    rows = [
        (1, "a", day(1)),
        (1, "a", day(1)),
        (1, "b", day(2)),
        (1, "c", day(9)),
        (2, "d", None),
    ]
    history_df = build_initial_versions(make_df(ITEM_SCHEMA, *rows), TIMESTAMP_SNAPSHOT)
    source_df = make_df(ITEM_SCHEMA, (1, "e", day(5)))
    changes_df = compute_change_set(
        source_df,
        history_df,
        CLOSE_DELETED_SNAPSHOT,
        day(20),
        one_open_per_key=one_open_per_key,
    )
    assert collect_sorted(changes_df, "change_type", "id") == [
        ("delete", None),
        ("insert", 1),
        ("update", 1),
        ("update", 1),
    ]
    assert collect_sorted(
        apply_changes(history_df, changes_df), "name", "valid_to"
    ) == [
        ("a", day(5)),
        ("a", day(5)),
        ("b", day(5)),
        ("c", None),
        ("d", day(20)),
        ("e", None),
    ]


def test_change_set_scan_filters_open_versions_and_prunes_columns(target):
    run_snapshot(items(), target, TIMESTAMP_SNAPSHOT)
    plan = get_physical_plan(
        compute_change_set(
            items(), target.read(), CLOSE_DELETED_SNAPSHOT, one_open_per_key=True
        )
    )
    [scan] = [line for line in plan.splitlines() if "FileScan" in line]
    assert "IsNull(valid_to)" in scan
    assert "name" not in scan


def test_snapshot_extends_backfilled_history(target):
    states_df = make_df(ITEM_SCHEMA, (1, "a", day(1)), (1, "b", day(2)))
    build_table(backfill_history(states_df, "id", "changed", tie_break="name"), target)
    run_snapshot(make_df(ITEM_SCHEMA, (1, "c", day(3))), target, TIMESTAMP_SNAPSHOT)
    assert collect_versions(target) == [
        (1, "a", day(1), day(2)),
        (1, "b", day(2), day(3)),
        (1, "c", day(3), None),
    ]
    assert collect_sorted(find_integrity_issues(target.read(), "id")) == []
