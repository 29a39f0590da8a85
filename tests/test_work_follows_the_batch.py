"""Tests that a load's reads, rewrites and metadata scale with the batch rather than the target table."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tablecraft import (
    Layout,
    Merge,
    Overwrite,
    Snapshot,
    TableSpec,
    create_table_like,
    expire,
    load_incremental,
)
from tablecraft.jobs import snapshots as snapshot_jobs
from tablecraft.operators.batches import append_batches
from tablecraft.operators.contracts import Contract
from tablecraft.operators.incremental import WATERMARK_PROPERTY, Cursor
from tablecraft.operators.snapshots import PARTITION_BY_CLOSED_ON_SPEC, run_snapshot
from tablecraft.operators.strategies import Append
from tablecraft.session import settings
from tablecraft.tables.layout import SortKey
from tablecraft.tables.publishing import require_table
from tests.helpers import data_dir, day, list_data_files, make_df, collect_sorted

ITEM_SCHEMA = "id bigint, name string, changed timestamp_ntz"
TIMESTAMP_SNAPSHOT = Snapshot("id", updated_at="changed")
ID_DESC_LAYOUT = Layout(
    cluster_by="key", buckets=400, sort_by=[SortKey("id", descending=True)]
)


def by(partition_column):
    return TableSpec(Layout(partition_by=partition_column))


def get_local_file_paths(relation, containing=""):
    return [
        Path(unquote(urlparse(file_uri).path))
        for file_uri in list_data_files(relation, containing)
    ]


@pytest.fixture
def spilling_sorts(spark):
    """Force sorts to spill to disk, which makes them unstable for rows with equal sort keys."""
    spark_conf = spark.sparkContext._conf
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf.set(conf_key, "500")
    yield
    spark_conf.set(conf_key, str(2**31 - 1))


def test_sorted_writes_limit_open_files_per_task(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        distributed_df = ID_DESC_LAYOUT.distribute(
            spark.range(20_000).selectExpr("id", "id % 2000 AS key")
        )
    task_buckets_df = distributed_df.selectExpr(
        "spark_partition_id() AS task", "pmod(hash(key), 400)"
    ).distinct()
    assert (
        max(
            count
            for _, count in collect_sorted(task_buckets_df.groupBy("task").count())
        )
        < 64
    )


def test_files_stay_sorted_when_one_task_writes_many_buckets(
    spark, target, spilling_sorts
):
    df = spark.range(0, 20_000, 1, 1).selectExpr("id", "id % 2000 AS key")
    create_table_like(df, target, TableSpec(ID_DESC_LAYOUT)).write(df, distributed=True)
    assert len(get_local_file_paths(target)) > 350
    for path in get_local_file_paths(target):
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids, reverse=True)


def test_merge_skips_data_outside_batch_key_range(spark, target):
    load_incremental(
        spark.range(40_000).selectExpr("id", "id div 20000 AS load"),
        target,
        Merge("id"),
        by("load"),
    )
    for path in get_local_file_paths(target, "load=0"):
        # Deliberately corrupt the first page so that only the footer with the key's min/max statistics is readable.
        path.write_bytes(b"PAR1" + bytes(100) + path.read_bytes()[104:])
    changes = load_incremental(
        make_df("id bigint, load bigint", (30_000, 2)), target, Merge("id")
    )
    assert (
        changes.rewritten == {("1",), ("2",)}
        and target.read().filter("load > 0").count() == 20_000
    )


def test_snapshot_does_not_read_or_rewrite_closed_on_partitions(target):
    def run_snapshot_for_day(day_number):
        run_snapshot(
            make_df(ITEM_SCHEMA, (1, f"v{day_number}", day(day_number))),
            target,
            TIMESTAMP_SNAPSHOT,
            PARTITION_BY_CLOSED_ON_SPEC,
            now=day(day_number),
        )

    run_snapshot_for_day(1)
    run_snapshot_for_day(2)
    [closed_file] = get_local_file_paths(target, "=2024-01-02")
    original_bytes = closed_file.read_bytes()
    closed_file.write_bytes(bytes(len(original_bytes)))
    run_snapshot_for_day(3)
    closed_file.write_bytes(original_bytes)
    assert get_local_file_paths(target, "=2024-01-02") == [closed_file]
    assert collect_sorted(target, "name", "valid_to") == [
        ("v1", day(2)),
        ("v2", day(3)),
        ("v3", None),
    ]


def test_snapshot_checks_closed_scd_ids_after_key_deletion(target):
    full_df = make_df(ITEM_SCHEMA, (1, "a", day(1)), (2, "b", day(1)))
    snapshot = replace(TIMESTAMP_SNAPSHOT, close_deleted=True)
    for day_number, source_df in enumerate(
        [full_df, full_df.filter("id = 1"), full_df], start=1
    ):
        run_snapshot(
            source_df,
            target,
            snapshot,
            PARTITION_BY_CLOSED_ON_SPEC,
            now=day(day_number),
        )
    assert collect_sorted(target, "id", "valid_to") == [(1, None), (2, day(2))]


def test_weekly_snapshots_do_not_rescan_raw_events(spark, monkeypatch):
    input_files = []

    def run_snapshot_spy(source, *args, **kwargs):
        input_files.extend(source.inputFiles())
        run_snapshot(source, *args, **kwargs)

    monkeypatch.setattr(snapshot_jobs, "run_snapshot", run_snapshot_spy)
    snapshot_jobs.snapshot_user_activity(spark, data_dir("sf0.001"))
    assert input_files and all(
        "weekly_activity" in file_uri for file_uri in input_files
    )


def test_partition_write_times_do_not_add_table_properties(target):
    spec = replace(by("part"), lifecycle_days=2)
    for day_number in (1, 5):
        load_incremental(
            make_df("id int, part int", (0, day_number)),
            target,
            Overwrite(),
            spec,
            now=day(day_number),
        )
    property_keys = target.describe().properties.keys()
    require_table(target).record_write(
        {(str(part),) for part in range(10, 5000)}, day(3)
    )
    assert target.describe().properties.keys() == property_keys
    expire(target.schema, day(6))
    assert collect_sorted(target) == [(0, 5)]
    assert [require_table(target).written_at((part,)) for part in ("5", "4999")] == [
        day(5),
        day(3),
    ]


def test_recreated_table_does_not_inherit_loaded_batch_state(target):
    source_df = make_df("id int, batch int", (1, 1), (2, 2))
    assert [append_batches(source_df, target, "batch") for _ in range(2)] == [
        [1, 2],
        [],
    ]
    target.drop()
    assert append_batches(source_df, target, "batch") == [1, 2]


NOT_NULL_ID_CONTRACT = Contract(
    {"id": "bigint", "name": "string", "changed": "timestamp_ntz"}, not_null="id"
)
VALIDATED_LOADERS = {
    "snapshot": lambda df, target: run_snapshot(df, target, TIMESTAMP_SNAPSHOT),
    "merge": lambda df, target: load_incremental(df, target, Merge("id")),
    "deletes": lambda df, target: load_incremental(
        df, target, Merge("id", delete_when="name IS NULL")
    ),
    "contract": lambda df, target: load_incremental(
        df, target, Append(), contract=NOT_NULL_ID_CONTRACT
    ),
    "expiring": lambda df, target: load_incremental(
        df, target, Append(), replace(by("id"), lifecycle_days=2)
    ),
}


@pytest.mark.parametrize("load", VALIDATED_LOADERS)
def test_source_is_evaluated_once_for_validation_and_write(spark, target, load):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: evaluation_count.add(1) or value, "bigint", useArrow=False
    ).asNondeterministic()
    for run_number in (1, 2):
        VALIDATED_LOADERS[load](
            make_df(ITEM_SCHEMA, (run_number, "a", day(1))).withColumn(
                "id", counting_udf("id")
            ),
            target,
        )
        assert evaluation_count.value == run_number
    assert collect_sorted(target, "id") == [(1,), (2,)]


def test_cursor_skips_data_below_watermark(spark, target):
    def load_up_to(end):
        load_incremental(spark.range(end), target, Append(), cursor=Cursor("id"))

    load_up_to(10_000)
    oldest_files = get_local_file_paths(target)
    load_up_to(20_000)
    load_up_to(30_000)
    for path in oldest_files:
        # Deliberately corrupt the first page so that only the footer with the min/max statistics is readable.
        path.write_bytes(b"PAR1" + bytes(100) + path.read_bytes()[104:])
    load_up_to(40_000)
    assert target.read().filter("id >= 10000").count() == 30_000


@pytest.mark.parametrize("hint", ["0", "99", "no number"])
def test_stale_or_invalid_watermark_does_not_affect_result(spark, target, hint):
    load_incremental(spark.range(3), target, Append())
    target.set_properties({WATERMARK_PROPERTY: hint})
    load_incremental(spark.range(5), target, Append(), cursor=Cursor("id"))
    assert collect_sorted(target) == collect_sorted(spark.range(5))


def test_initial_snapshot_does_not_treat_empty_partition_value_as_null_key(target):
    run_snapshot(
        make_df(ITEM_SCHEMA, (1, "", day(1))),
        target,
        Snapshot(["id", "name"], updated_at="changed"),
        by("name"),
    )
    assert collect_sorted(target, "id", "valid_to") == [(1, None)]
