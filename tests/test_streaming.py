"""Tests that streaming sinks produce the same tables regardless of batching, ordering, restarts or replays."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tablecraft import Append, AppendNew, Layout, Merge, Snapshot, TableSpec
from tablecraft.errors import ConfigError, LateArrivingDataError
from tablecraft.streaming.files import (
    read_file_stream,
    run_available_now,
    replay,
    start,
)
from tablecraft.streaming.sinks import (
    IncrementalSink,
    BufferedSnapshotSink,
    SnapshotSink,
    TotalsSink,
)
from tests.helpers import day, make_df, collect_sorted

EVENT_SCHEMA = "key int, version int, at timestamp_ntz"
FILES = [
    [(1, 5, day(1)), (1, 5, day(1)), (2, 1, day(1))],
    [(1, 3, day(2)), (2, 2, day(2)), (1, 4, day(3))],
    [(1, 4, day(4))],
]
EXPECTED_HISTORY = [
    (1, 3, day(2), day(3)),
    (1, 4, day(3), None),
    (1, 5, day(1), day(2)),
    (2, 1, day(1), day(2)),
    (2, 2, day(2), day(3)),
]


def make_snapshot_sink(target):
    snapshot = Snapshot("key", check="version", close_deleted=True)
    return SnapshotSink(
        target, snapshot, "at", lambda extract_df: extract_df.drop("at").distinct()
    )


def make_piecewise_sink(target):
    snapshot_sink = make_snapshot_sink(target)
    return BufferedSnapshotSink(
        target,
        snapshot_sink.snapshot,
        "at",
        snapshot_sink.source,
        waiting=target.schema["waiting"],
    )


def make_totals_sink(target):
    return TotalsSink(target, "key", lambda batch_df: batch_df.groupBy("key").count())


@pytest.fixture
def crash_and_resume(spark, tmp_path):
    """Return a function that streams one file per micro-batch into a sink, crashes and resumes from the checkpoint.

    The crash happens after the second micro-batch is written but before it is committed.
    """

    def run_stream(sink):
        seen_batch_ids = []

        def write_and_crash_once(batch_df, batch_id):
            seen_batch_ids.append(batch_id)
            sink(batch_df, batch_id)
            if seen_batch_ids == [0, 1]:
                raise OSError("crash")

        landing_dir = str(tmp_path / "landing")
        checkpoint_dir = str(tmp_path / "checkpoint")
        for rows in FILES:
            make_df(EVENT_SCHEMA, *rows).coalesce(1).write.mode("append").parquet(
                landing_dir
            )
        stream_df = read_file_stream(
            spark, landing_dir, EVENT_SCHEMA, files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="crash"):
            start(stream_df, write_and_crash_once, checkpoint_dir).awaitTermination()
        assert not sink.target.read().isEmpty()
        run_available_now(stream_df, sink, checkpoint_dir)

    return run_stream


def test_append_new_writes_rows_exactly_once_after_restart(target, crash_and_resume):
    crash_and_resume(
        IncrementalSink(
            target, AppendNew(["key", "at"]), TableSpec(Layout(partition_by="at"))
        )
    )
    assert collect_sorted(target) == sorted({row for rows in FILES for row in rows})


def test_merge_keeps_highest_version_after_restart(target, crash_and_resume):
    crash_and_resume(
        IncrementalSink(target, Merge("key", latest_by="version", only_newer=True))
    )
    assert collect_sorted(target) == [(1, 5, day(1)), (2, 2, day(2))]


def test_totals_sink_does_not_double_count_after_restart(target, crash_and_resume):
    crash_and_resume(make_totals_sink(target))
    assert collect_sorted(target) == [(1, 5), (2, 2)]


def test_snapshot_sink_applies_each_extract_once_after_restart(
    target, crash_and_resume
):
    crash_and_resume(make_snapshot_sink(target))
    assert (
        collect_sorted(target, "key", "version", "valid_from", "valid_to")
        == EXPECTED_HISTORY
    )


def test_snapshot_sink_history_is_independent_of_extract_batching(target):
    all_events_df = make_df(EVENT_SCHEMA, *(row for rows in FILES for row in rows))
    replay(
        [all_events_df, make_df(EVENT_SCHEMA)], EVENT_SCHEMA, make_snapshot_sink(target)
    )
    assert (
        collect_sorted(target, "key", "version", "valid_from", "valid_to")
        == EXPECTED_HISTORY
    )


def test_totals_sink_distinguishes_new_stream_from_retried_batch(target):
    for _ in range(2):
        replay(
            [make_df(EVENT_SCHEMA, *FILES[2])], EVENT_SCHEMA, make_totals_sink(target)
        )
    assert collect_sorted(target) == [(1, 2)]


def test_incremental_sink_rejects_non_idempotent_strategy(target):
    with pytest.raises(ConfigError):
        replace(IncrementalSink(target, AppendNew("key")), strategy=Append())


def test_snapshot_sink_fails_on_extract_split_across_micro_batches(target):
    partial_extracts = [make_df(EVENT_SCHEMA, (key, 1, day(1))) for key in (1, 2)]
    with pytest.raises(StreamingQueryException, match="gets more rows of 2024-01-01"):
        replay(partial_extracts, EVENT_SCHEMA, make_snapshot_sink(target))


def test_buffered_sink_builds_same_history_from_partial_extracts(target):
    sink = make_piecewise_sink(target)
    for batch_id, row in enumerate(row for rows in FILES for row in rows):
        sink(make_df(EVENT_SCHEMA, row, (9, 9, None)), batch_id)
    assert collect_sorted(sink.waiting, "at") == [(day(4),)]
    for _ in range(2):
        sink.finish()
        assert (
            collect_sorted(target, "key", "version", "valid_from", "valid_to")
            == EXPECTED_HISTORY
        )


def test_buffered_sink_does_not_duplicate_rows_on_batch_retry(target, crash_and_resume):
    sink = make_piecewise_sink(target)
    crash_and_resume(sink)
    sink.finish()
    assert (
        collect_sorted(target, "key", "version", "valid_from", "valid_to")
        == EXPECTED_HISTORY
    )
    assert collect_sorted(sink.waiting, "key", "version", "at") == FILES[2]


def test_buffered_sink_rejects_late_rows_without_storing_them(target):
    sink = make_piecewise_sink(target)
    sink(make_df(EVENT_SCHEMA, (1, 1, day(2))), 0)
    with pytest.raises(LateArrivingDataError):
        sink(make_df(EVENT_SCHEMA, (2, 1, day(1)), (2, 1, day(3))), 1)
    assert not target.exists()
    sink.finish()
    sink(make_df(EVENT_SCHEMA, (1, 1, day(2))), 0)
    with pytest.raises(LateArrivingDataError):
        sink(make_df(EVENT_SCHEMA, (2, 1, day(2))), 1)
    assert (
        collect_sorted(sink.waiting, "key") == collect_sorted(target, "key") == [(1,)]
    )
