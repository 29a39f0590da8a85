"""Tests for stratified sharding: shard sizes, source distribution and determinism across partitionings."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablecraft.errors import ConfigError
from tablecraft.llm import sharding
from tablecraft.llm.sharding import assign_shards, write_shards
from tests.helpers import make_df, collect_sorted

SOURCES = ["hot"] * 700 + ["middling"] * 230 + [None] * 66 + ["rare"] * 7


def corpus():
    return make_df("doc_id long, source string", *enumerate(SOURCES))


@pytest.fixture(scope="module")
def places():
    return collect_sorted(
        assign_shards(corpus(), 7), "shard", "slot", "doc_id", "source"
    )


def test_shard_sizes_differ_by_at_most_one_and_slots_are_contiguous(places):
    counts = Counter(shard for shard, *_ in places)
    assert sorted(doc_id for _, _, doc_id, _ in places) == list(range(len(SOURCES)))
    assert set(counts) == set(range(7)) and set(counts.values()) == {143, 144}
    assert [row[:2] for row in places] == [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]


def test_shards_and_sliding_windows_preserve_source_distribution(places):
    shards = [[row for row in places if row[0] == shard] for shard in range(7)]
    for window in [
        *shards,
        *(places[start : start + 50] for start in range(0, 950, 13)),
    ]:
        for source, total in Counter(SOURCES).items():
            assert (
                abs(
                    sum(row[3] == source for row in window)
                    - len(window) * total / len(SOURCES)
                )
                < 3
            )


def test_order_depends_only_on_seed(places):
    columns = ("shard", "slot", "doc_id", "source")
    assert (
        collect_sorted(
            assign_shards(corpus().repartition(5), 7, rows_per_bucket=3), *columns
        )
        == places
    )
    reseeded = collect_sorted(assign_shards(corpus(), 7, seed=1), *columns)
    assert (
        sum(
            row == reseeded_row
            for row, reseeded_row in zip(places, reseeded, strict=True)
        )
        < 20
    )


@pytest.mark.parametrize("ids", ["id", "bigint(NULL)"])
def test_single_source_is_ranked_without_bucket_skew_even_with_null_ids(
    spark, monkeypatch, ids
):
    captured_dfs = []
    original_ranked = sharding._ranked
    monkeypatch.setattr(
        sharding,
        "_ranked",
        lambda df, buckets: captured_dfs.append(df) or original_ranked(df, buckets),
    )
    sharded_df = assign_shards(
        spark.range(4000).selectExpr(f"{ids} AS doc_id", "'only' AS source"),
        4,
        rows_per_bucket=40,
    )
    assert collect_sorted(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(1000)
    ]
    for df in captured_dfs:
        assert (
            max(
                Counter(collect_sorted(df.selectExpr("floor(fraction * 100)"))).values()
            )
            < 80
        )


def test_edge_case_rows_get_unique_slots_and_colliding_columns_are_replaced():
    rows = [(1, "a", "x" * 300_000, "old", 0)] * 2 + [
        (None, None, None, "old", 1),
        (None, "a", "", "old", 2),
    ]
    sharded_df = assign_shards(
        make_df(
            "doc_id long, source string, text string, shard string, count int", *rows
        ),
        2,
    )
    assert sharded_df.columns == ["doc_id", "source", "text", "count", "shard", "slot"]
    assert collect_sorted(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_handles_fewer_rows_than_shards_and_rejects_zero_shards():
    assert collect_sorted(
        assign_shards(corpus().filter("doc_id < 2"), 40), "shard", "slot"
    ) == [(0, 0), (20, 0)]
    assert assign_shards(corpus().limit(0), 40).count() == 0
    with pytest.raises(ConfigError):
        assign_shards(corpus(), 0)


def test_shard_files_are_sorted_by_slot(tmp_path):
    write_shards(
        assign_shards(corpus(), 2), str(tmp_path / "shards"), rows_per_file=200
    )
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(501))
