"""Tests for table inserts, layouts, catalog metadata and retention."""

from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from tablecraft import (
    Layout,
    PartitionColumn,
    SortKey,
    TableSpec,
    build_table,
    build_view,
    create_table_like,
    data_dictionary,
    expire,
    insert_into,
    insert_overwrite,
)
from tablecraft.errors import ConfigError, RelationKindError, SchemaError
from tablecraft.jobs import tables
from tablecraft.session import settings
from tablecraft.tables.buckets import bucketed_scan_if_balanced, with_file_positions
from tablecraft.tables.definition import ColumnDef
from tablecraft.tables.lifecycle import find_overdue
from tablecraft.tables.publishing import require_table
from tests.helpers import (
    data_dir,
    day,
    connect_duckdb,
    list_data_files,
    make_df,
    sort_rows,
    list_relation_names,
    get_physical_plan,
    collect_sorted,
)
from tests.odd_inputs import write_edge_case_inputs

ROW_SCHEMA = "id bigint, part string"
SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}


@pytest.fixture(params=["generated", "odd"])
def inputs(request, tmp_path):
    return (
        data_dir("sf0.01")
        if request.param == "generated"
        else write_edge_case_inputs(tmp_path, seed=2)
    )


def group_rows_by_file(positions_df):
    rows = positions_df.orderBy("file_name", "pos").collect()
    return [list(group) for _, group in groupby(rows, key=lambda row: row.file_name)]


def test_create_table_like_copies_types_and_comments_without_rows(schema, target):
    spec = TableSpec(
        column_types={"code": "varchar(8)"},
        column_comments={"code": "Line one\nit's ${two} \\"},
    )
    build_table(
        make_df("part int, code string, `odd name` struct<`a b`:int>", (1, "x", (2,))),
        schema["t"],
        spec,
    )
    create_table_like(
        schema["t"],
        target,
        TableSpec(Layout([PartitionColumn("part", comment="Shard")])),
    )
    assert target.read().isEmpty()
    assert target.describe().columns == (
        ColumnDef("code", "varchar(8)", "Line one\nit's ${two} \\"),
        ColumnDef("odd name", "struct<`a b`:int>"),
        ColumnDef("part", "string", "Shard"),
    )


def test_rejects_view_as_template_or_target(schema, target):
    build_view("SELECT 1L AS id, 'a' AS part", target)
    for write_fn in (insert_into, insert_overwrite, create_table_like):
        with pytest.raises(RelationKindError):
            write_fn(make_df(ROW_SCHEMA), target)
    with pytest.raises(RelationKindError):
        create_table_like(target, schema["copy"])


def test_insert_rejects_missing_columns(target):
    create_table_like(make_df(ROW_SCHEMA), target)
    with pytest.raises(SchemaError, match="part"):
        insert_into(make_df("id bigint", (1,)), target)


def test_overwrite_from_same_table_preserves_definition(target):
    spec = TableSpec(
        Layout(cluster_by="id", buckets=2), {"grade": "gold"}, 3, comment="Pairs"
    )
    build_table(
        make_df(ROW_SCHEMA, (1, "a"), (1, "a"), (2, "b")), target, spec, now=day(1)
    )
    original_definition = target.describe()
    for _ in range(2):
        insert_overwrite(target.read().distinct().filter("id = 1"), target, now=day(1))
    assert (collect_sorted(target), target.describe()) == (
        [(1, "a")],
        original_definition,
    )


def test_catalog_partitions_match_inserted_partition_values(target):
    values = ["a", "A", "a ", "x/y=z%41", "007", None]
    create_table_like(
        make_df(ROW_SCHEMA), target, TableSpec(Layout(partition_by="part"))
    )
    insert_into(make_df(ROW_SCHEMA, *enumerate([*values, ""])), target)
    assert require_table(target).partitions() == {(value,) for value in values}
    assert collect_sorted(target) == list(enumerate([*values, None]))


def test_reading_selected_partitions_uses_partition_pruning(target):
    build_table(
        make_df(ROW_SCHEMA, (1, "a"), (2, "b"), (3, None)),
        target,
        TableSpec(Layout(partition_by="part")),
    )
    pruned_df = require_table(target).read({("a",), (None,)})
    assert collect_sorted(pruned_df, "id") == [(1,), (3,)]
    assert "PartitionFilters: [(isnull(part" in get_physical_plan(pruned_df)


@pytest.mark.parametrize(
    ("declared", "in_force"),
    [
        ({"sort_by": "id", "buckets": 10}, Layout()),
        ({"cluster_by": "id"}, Layout(cluster_by="id", buckets=8)),
        (
            {"cluster_by": "id", "range_by": "part", "buckets": 3},
            Layout(cluster_by="id", buckets=3),
        ),
        ({"range_by": ["id", "part"], "buckets": 3}, Layout(range_by=["id", "part"])),
        (
            {
                "cluster_by": ["id", "part"],
                "buckets": 3,
                "sort_by": ["id", SortKey("part", descending=True)],
            },
            Layout(
                cluster_by=["id", "part"],
                buckets=3,
                sort_by=[SortKey("id"), SortKey("part", True)],
            ),
        ),
    ],
)
def test_definition_records_effective_layout(target, declared, in_force):
    create_table_like(make_df(ROW_SCHEMA), target, TableSpec(Layout(**declared)))
    assert target.describe().layout == in_force


def test_rejects_layout_with_unknown_column(target):
    with pytest.raises(ConfigError, match="nope"):
        build_table(make_df(ROW_SCHEMA), target, TableSpec(Layout(range_by="nope")))


@pytest.mark.parametrize(
    "layout",
    [
        Layout(partition_by="hot"),
        Layout(
            cluster_by="hot", buckets=4, sort_by=[SortKey("value", descending=True)]
        ),
        Layout(range_by="hot", sort_by=[SortKey("value", descending=True)]),
    ],
)
def test_skewed_key_is_written_by_multiple_tasks(spark, target, layout):
    skewed_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "xxhash64(id) AS value", "if(id % 2 = 0, 0, id % 8) AS hot"
    )
    with settings(
        spark,
        SMALL_PARTITION_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        build_table(skewed_df, target, TableSpec(layout))
    rows_by_file = group_rows_by_file(
        with_file_positions(target.read().filter("hot = 0"))
    )
    assert (
        sum(map(len, rows_by_file)) == 20_000 and max(map(len, rows_by_file)) < 10_000
    )
    if layout.sort_by:
        assert all(
            a.value >= b.value
            for file_rows in rows_by_file
            for a, b in pairwise(file_rows)
        )


def test_sort_order_is_preserved_within_string_partitions(spark, target):
    df = spark.range(2000).selectExpr("xxhash64(id) AS value", "string(id % 3) AS part")
    layout = Layout(
        "part",
        cluster_by="value",
        buckets=2,
        sort_by=[SortKey("value", descending=True)],
    )
    build_table(df, target, TableSpec(layout))
    rows_by_file = group_rows_by_file(
        with_file_positions(target.read().filter("part = '1'"))
    )
    assert all(
        a.value >= b.value for file_rows in rows_by_file for a, b in pairwise(file_rows)
    )


def test_identically_bucketed_tables_join_without_shuffle(spark, schema):
    for name in ("left", "right"):
        build_table(
            spark.range(100),
            schema[name],
            TableSpec(Layout(cluster_by="id", buckets=4, sort_by="id")),
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(
            schema["left"].read().join(schema["right"].read(), "id")
        )


@pytest.mark.parametrize(
    ("key", "by_bucket"), [("id", True), ("if(id % 2 = 0, 0, id)", False)]
)
def test_bucketed_scan_is_disabled_for_skewed_buckets(spark, target, key, by_bucket):
    layout = Layout(cluster_by="key", buckets=8)
    build_table(
        spark.range(20_000).selectExpr(f"{key} AS key", "md5(string(id)) AS text"),
        target,
        TableSpec(layout),
    )
    with bucketed_scan_if_balanced(target.read(), cores=8, small_bytes=1000):
        assert (
            "Bucketed: true" in get_physical_plan(target.read().groupBy("key").count())
        ) == by_bucket


def test_hash_clustering_preserves_rows_in_sorted_buckets(spark, inputs):
    clustered_df = tables.layout_hash_clustered(spark, inputs)
    expected = (
        connect_duckdb(inputs)
        .sql("SELECT DISTINCT row_id, org_id, occurred_at FROM usage_batches")
        .fetchall()
    )
    assert collect_sorted(clustered_df, "row_id", "org_id", "occurred_at") == sort_rows(
        expected
    )
    org_buckets = set(collect_sorted(clustered_df, "org_id", "bucket"))
    assert len(org_buckets) == len(dict(org_buckets))
    assert len(org_buckets) < 200 or {bucket for _, bucket in org_buckets} == set(
        range(10)
    )
    for file_rows in group_rows_by_file(clustered_df):
        assert [row.pos for row in file_rows] == list(range(len(file_rows)))
        assert [(row.org_id,) for row in file_rows] == sort_rows(
            (row.org_id,) for row in file_rows
        )
        for _, org_rows in groupby(file_rows, key=lambda row: row.org_id):
            timestamps = [(row.occurred_at,) for row in org_rows]
            assert timestamps[::-1] == sort_rows(timestamps)


def test_range_clustering_preserves_rows_in_balanced_sorted_ranges(spark, inputs):
    clustered_df = tables.layout_range_clustered(spark, inputs)
    expected = (
        connect_duckdb(inputs)
        .sql("SELECT DISTINCT row_id, occurred_at, amount FROM usage_batches")
        .fetchall()
    )
    assert collect_sorted(clustered_df, "row_id", "occurred_at", "amount") == sort_rows(
        expected
    )
    counts = collect_sorted(clustered_df.groupBy("occurred_at", "cluster_no").count())
    clusters = [cluster for _, cluster, _ in counts]
    assert len(counts) == len({timestamp for timestamp, _, _ in counts})
    assert clusters == sorted(clusters) and set(clusters) <= set(range(16))
    max_cluster_size = max(
        size for _, size in collect_sorted(clustered_df.groupBy("cluster_no").count())
    )
    assert max_cluster_size <= len(expected) / 8 + max(size for _, _, size in counts)
    for file_rows in group_rows_by_file(
        with_file_positions(clustered_df.filter("cluster_no = 0"))
    ):
        assert [(row.occurred_at,) for row in file_rows] == sort_rows(
            (row.occurred_at,) for row in file_rows
        )


def test_data_dictionary_reflects_catalog_metadata(spark):
    dictionary_df = tables.docs_generate(spark, data_dir("sf0.001")).drop(
        "table_database", "table_schema", "table_owner"
    )
    assert [tuple(row) for row in dictionary_df.collect()] == [
        ("dim_orgs", "TABLE", "Each customer's org", "org_id", 0, "bigint", None),
        ("dim_orgs", "TABLE", "Each customer's org", "org_name", 1, "string", None),
        ("dim_orgs", "TABLE", "Each customer's org", "segment", 2, "string", None),
        ("fct_usage", "TABLE", None, "row_id", 0, "bigint", None),
        ("fct_usage", "TABLE", None, "org_id", 1, "bigint", None),
        ("fct_usage", "TABLE", None, "amount", 2, "decimal(12,2)", "Net, in credits"),
        ("fct_usage", "TABLE", None, "batch_no", 3, "int", None),
        ("org_rows", "VIEW", None, "org_id", 0, "bigint", None),
        ("org_rows", "VIEW", None, "n_rows", 1, "bigint", None),
    ]


def test_data_dictionary_is_empty_for_empty_schema(schema):
    assert collect_sorted(data_dictionary(schema)) == []


def test_tables_expire_strictly_after_retention_period_since_last_write(spark, schema):
    df = make_df(ROW_SCHEMA, (1, "a"))
    two_day_spec = TableSpec(lifecycle_days=2)
    specs = {"idle": two_day_spec, "active": two_day_spec, "lasting": TableSpec()}
    specs["scratch"] = TableSpec(Layout(partition_by="part"), temporary=True)
    for name, spec in specs.items():
        build_table(df, schema[name], spec, now=day(1))
    build_view("SELECT 1 AS one", schema["view"], two_day_spec)
    insert_into(df, schema["active"], now=day(3))
    insert_into(df, schema["active"], now=day(1))
    [idle_file] = list_data_files(schema["idle"])
    assert [item.table.relation.name for item in find_overdue(schema, day(3))] == [
        "scratch"
    ]
    expire(schema, day(3) + timedelta(microseconds=1))
    assert list_relation_names(schema) == ["active", "lasting", "view"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(idle_file)


def test_partitions_expire_individually_without_dropping_table(spark, target):
    spec = TableSpec(Layout(partition_by="part"), lifecycle_days=2)
    build_table(
        make_df(ROW_SCHEMA, (1, "old/url"), (2, None), (3, "renewed")),
        target,
        spec,
        now=day(1),
    )
    insert_into(make_df(ROW_SCHEMA, (4, "renewed")), target, now=day(5))
    spark.sql(f"INSERT INTO {target} VALUES (5, 'written elsewhere')")
    renewed_files = list_data_files(target, "part=renewed")
    expire(target.schema, day(6))
    assert collect_sorted(target, "id") == [(3,), (4,), (5,)]
    assert list_data_files(target, "part=renewed") == renewed_files
