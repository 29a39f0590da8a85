"""Test that operators distribute the work for skewed keys across tasks and still return exact results."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from tablecraft import Snapshot, latest_per_key, point_in_time_join
from tablecraft.operators import checks, history
from tablecraft.operators.ordering import MIN_SLICE_ROWS_SETTING, KeyOrder
from tablecraft.operators.versioning import compute_change_set, build_initial_versions
from tablecraft.session import settings
from tests.helpers import day, make_df, get_physical_plan, collect_sorted

VERSION_SCHEMA = (
    "key int, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower the Spark and library thresholds so that small test inputs trigger skew handling."""
    conf_overrides = {
        MIN_SLICE_ROWS_SETTING: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    timestamp_sql = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01')"
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", f"{timestamp_sql} AS at"
    )


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_only_hot_key_is_split_across_partitions(skewed):
    order = KeyOrder.plan(skewed, "key", "id")
    assert collect_sorted(order.cuts, "key") == [(0,)]
    task_df = order.previous(skewed, "before", "id").selectExpr(
        "spark_partition_id() AS task", "before.id"
    )
    rows_per_task = [
        count
        for _, count in collect_sorted(
            task_df.filter("id IS NOT NULL").groupBy("task").count()
        )
    ]
    assert sum(rows_per_task) == 9_999 and max(rows_per_task) < 2_500
    assert KeyOrder.plan(skewed, "id", "at").cuts is None


def test_physical_plan_stays_small_with_large_max_cuts(skewed):
    order = replace(KeyOrder.plan(skewed, "key", "id"), max_cuts=1 << 16)
    lagged_df = order.previous(skewed, "before", "id").filter("before IS NOT NULL")
    assert len(get_physical_plan(lagged_df)) < 30_000
    assert lagged_df.count() == 9_999


def test_sliced_windows_match_native_window_functions(spark):
    df = spark.range(2000).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE -1 END AS key",
        "nullif(id % 7, 0) AS rank",
        "id",
        "if(id % 500 = 6, id, NULL) AS rare",
    )
    order = KeyOrder.plan(df, "key", ["rank", "id"])
    window = "OVER (PARTITION BY key ORDER BY rank, id)"
    cases = {
        "lag(struct(id, rare))": order.previous(df, "seen", ["id", "rare"]),
        "lead(struct(id, rare))": order.following(df, "seen", ["id", "rare"]),
        "last(rare, true)": order.carry_forward(df, seen="rare"),
    }
    for native_sql, sliced_df in cases.items():
        assert collect_sorted(sliced_df) == collect_sorted(
            df.selectExpr("*", f"{native_sql} {window}")
        )


def test_compact_history_merges_consecutive_versions_across_slices(skewed):
    states_df = skewed.filter("key = 0").selectExpr("key", "at", "id >= 24000 AS late")
    compacted_df = history.compact_history(
        history.backfill_history(states_df, "key", "at", "late").checkpoint(),
        "key",
        "late",
    )
    assert collect_sorted(compacted_df, "late", "n_versions") == [
        (False, 8000),
        (True, 2000),
    ]


@pytest.mark.parametrize("unit", [timedelta(days=1), timedelta(microseconds=7)])
def test_point_in_time_join_matches_brute_force_with_overlapping_versions(unit):
    rng = random.Random(4)

    def random_timestamp(null_probability):
        return (
            None
            if rng.random() < null_probability
            else day(1) + unit * rng.randrange(-150, 150)
        )

    versions = [
        (
            rng.choice([0, 0, 0, 1, 2]),
            f"v{n}",
            random_timestamp(0.05),
            random_timestamp(0.01),
        )
        for n in range(300)
    ]
    facts = [
        (n, rng.choice([0, 0, 1, 2, 3, None]), random_timestamp(0.1))
        for n in range(1500)
    ]

    def get_expected_scd_id(key, at):
        valid_versions = [
            (start, scd_id)
            for version_key, scd_id, start, end in versions
            if version_key == key
            and at
            and start
            and start <= at
            and (end is None or at < end)
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = point_in_time_join(
        make_df("id int, key int, at timestamp_ntz", *facts, facts[-1]),
        make_df(VERSION_SCHEMA, *versions, *versions[:50]),
        "key",
        "at",
        "scd_id",
    )
    assert collect_sorted(joined_df) == [
        (n, key, at, get_expected_scd_id(key, at)) for n, key, at in [*facts, facts[-1]]
    ]


def test_point_in_time_join_avoids_many_to_many_join_on_key(skewed):
    versions_df = (
        history.backfill_history(skewed, "key", "at", "id")
        .withColumnRenamed("id", "version")
        .checkpoint()
    )
    joined_df = point_in_time_join(skewed, versions_df, "key", "at", "version")
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert joined_df.filter("id = version").count() == 30_000


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = get_physical_plan(latest_per_key(skewed, "key", "id"))
    assert (
        plan.index("Exchange") < plan.index("partial_max_by") and "Window" not in plan
    )


def test_relationships_check_uses_skew_join_for_hot_foreign_key(skewed):
    assert "skew=true" in get_final_plan(checks.relationships(skewed, "key", skewed))


def test_change_set_uses_skew_join_for_key_with_many_open_versions(skewed):
    snapshot = Snapshot("key", "at", close_deleted=True)
    source_df = skewed.filter("key != 0")
    assert "skew=true" in get_final_plan(
        compute_change_set(
            source_df, build_initial_versions(skewed, snapshot), snapshot
        )
    )


def test_change_set_uses_skew_join_for_hot_key_in_unvalidated_source(skewed):
    snapshot = Snapshot("key", "at", source_keys="any")
    plan = get_final_plan(
        compute_change_set(
            skewed,
            build_initial_versions(skewed.filter("key != 0"), snapshot),
            snapshot,
        )
    )
    assert any("skew=true" in line and "LeftAnti" in line for line in plan.splitlines())
