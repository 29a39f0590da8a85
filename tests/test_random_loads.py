"""Randomized load sequences checked against pure-Python reference implementations. Each key is an independent trial."""

import random

import pytest

from tablecraft import (
    Layout,
    Merge,
    Snapshot,
    SourceKeys,
    TableSpec,
    load_incremental,
    run_snapshot,
)
from tablecraft.operators.snapshots import CLOSED_ON_COLUMN
from tests.helpers import day, make_df, sort_rows, collect_sorted

ROW_SCHEMA = "id int, value int, part string"


def generate_random_batches(num_batches):
    rng = random.Random(num_batches)
    for batch_no in range(1, num_batches + 1):
        keys = rng.sample(range(batch_no * 10, batch_no * 10 + 80), 55)
        partition_values = [None, "a", f"only_in_{batch_no}"]
        yield batch_no, [
            (key, rng.choice([None, -1, 1, 1]), rng.choice(partition_values))
            for key in keys
        ]


@pytest.mark.parametrize(
    "layout",
    [
        Layout(range_by="id"),
        Layout(partition_by="part", cluster_by="id", buckets=2, sort_by="id"),
    ],
)
def test_merge_matches_dict_upsert_semantics(target, layout):
    expected = {}
    for _, rows in generate_random_batches(4):
        load_incremental(
            make_df(ROW_SCHEMA, *rows),
            target,
            Merge("id", delete_when="value < 0"),
            TableSpec(layout),
        )
        expected |= {row[0]: row for row in rows}
        assert collect_sorted(target) == sort_rows(
            row for row in expected.values() if row[1] != -1
        )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(partition_by=[CLOSED_ON_COLUMN, "part"])]
)
def test_check_snapshot_with_deletes_matches_scd2_reference(target, layout):
    snapshot = Snapshot(
        "id", check="value", close_deleted=True, source_keys=SourceKeys.UNIQUE
    )
    open_versions, closed_versions = {}, []
    for batch_no, rows in generate_random_batches(4):
        run_snapshot(
            make_df(ROW_SCHEMA, *rows),
            target,
            snapshot,
            TableSpec(layout),
            now=day(batch_no),
        )
        values_by_key = {key: value for key, value, _ in rows}
        keys_to_close = [
            key
            for key, version in open_versions.items()
            if key not in values_by_key or values_by_key[key] != version[1]
        ]
        closed_versions += [
            (*open_versions.pop(key), day(batch_no)) for key in keys_to_close
        ]
        open_versions = {row[0]: (*row, day(batch_no)) for row in rows} | open_versions
    expected = [
        *closed_versions,
        *((*version, None) for version in open_versions.values()),
    ]
    assert collect_sorted(
        target, "id", "value", "part", "valid_from", "valid_to"
    ) == sort_rows(expected)
