"""Tests that task retries, such as after executor loss, do not duplicate rows or inflate metrics."""

from pyspark import TaskContext

from tablecraft import (
    Append,
    Layout,
    Merge,
    Snapshot,
    TableSpec,
    load_incremental,
    run_snapshot,
)
from tablecraft.operators.snapshots import ChangeCounts
from tablecraft.session import checkpoint_with_metrics
from tests.helpers import day, collect_sorted


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(fail_once, df.schema)


def batch(spark, start_id, value):
    return spark.range(start_id, start_id + 100, 1, 2).selectExpr(
        "id", f"{value} AS value", "id % 2 AS part"
    )


def test_retries_do_not_duplicate_appended_or_merged_rows(spark, target):
    load_incremental(
        fail_first_task_attempt(batch(spark, 0, 1)),
        target,
        Append(),
        TableSpec(Layout(partition_by="part")),
    )
    load_incremental(fail_first_task_attempt(batch(spark, 100, 2)), target, Append())
    load_incremental(fail_first_task_attempt(batch(spark, 150, 3)), target, Merge("id"))
    assert collect_sorted(target.read().groupBy("value").count()) == [
        (1, 100),
        (2, 50),
        (3, 100),
    ]


def test_retries_do_not_duplicate_snapshot_changes(spark, target):
    snapshot = Snapshot("id", check="value", close_deleted=True)
    run_snapshot(
        fail_first_task_attempt(batch(spark, 0, 1)), target, snapshot, now=day(1)
    )
    assert run_snapshot(
        fail_first_task_attempt(batch(spark, 30, 2)), target, snapshot, now=day(2)
    ) == ChangeCounts(100, 70, 30)
    assert target.read().count() == 200


def test_retries_do_not_inflate_checkpoint_metrics(spark):
    checkpointed_df, metrics = checkpoint_with_metrics(
        fail_first_task_attempt(batch(spark, 0, 1)), rows="count(*)"
    )
    assert (checkpointed_df.count(), metrics) == (100, {"rows": 100})
