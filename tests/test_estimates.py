"""Test approximate statistics against exact results, and row count forecasts against held-out days."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from math import pi, sqrt
from statistics import mean

import pytest

from tablecraft.jobs import profiles
from tablecraft.jobs.checks import learned_row_count_check
from tablecraft.operators import profiling
from tablecraft.operators.volumes import detect_volume_anomalies
from tests.helpers import data_dir, connect_duckdb, make_df, collect_sorted
from tests.odd_inputs import write_edge_case_inputs

COUNTS_SCHEMA = "series string, load_day date, n_rows bigint"


@pytest.fixture(params=["generated", "odd"])
def inputs(request, tmp_path):
    return (
        data_dir("sf0.1")
        if request.param == "generated"
        else write_edge_case_inputs(tmp_path, seed=3)
    )


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, inputs):
    profile = {
        (batch, column): stats
        for batch, column, *stats in collect_sorted(
            profiles.approx_column_profile(spark, inputs)
        )
    }
    connection = connect_duckdb(inputs)
    for column in profiles.PROFILED_COLUMNS:
        exact_stats = connection.sql(f"""
            SELECT batch_no, count(*), count(*) - count({column}), count(DISTINCT {column})
            FROM usage_batches GROUP BY ROLLUP (batch_no)
        """)
        for batch, n_rows, n_nulls, n_distinct in exact_stats.fetchall():
            approx_distinct = pytest.approx(
                n_distinct, rel=0.05, abs=2 if n_distinct else 0
            )
            assert profile.pop((batch, column)) == [n_rows, n_nulls, approx_distinct]
    assert profile == {}


def test_range_bounds_are_input_values_near_exact_quantiles(spark, inputs):
    result = connect_duckdb(inputs).sql(
        "SELECT occurred_at FROM usage_batches WHERE occurred_at IS NOT NULL ORDER BY 1"
    )
    timestamps = [ts for (ts,) in result.fetchall()]
    bounds = collect_sorted(profiles.approx_range_bounds(spark, inputs))
    assert [range_no for range_no, _ in bounds] == list(range(1, 16))
    tolerance = len(timestamps) / 1000 + 1
    for range_no, bound in bounds:
        min_rank = bisect_left(timestamps, bound) + 1
        max_rank = bisect_right(timestamps, bound)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(timestamps) * range_no / 16
            <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, inputs):
    heavy_hitters = collect_sorted(profiles.approx_heavy_keys(spark, inputs))
    connection = connect_duckdb(inputs)
    for key_column in profiles.KEY_COLUMNS:
        exact_counts = dict(
            connection.sql(
                f"SELECT {key_column}, count(*) FROM usage_batches GROUP BY 1"
            ).fetchall()
        )
        total = sum(exact_counts.values())
        estimates = {
            value: estimate
            for column, value, estimate in heavy_hitters
            if column == key_column
        }
        assert {
            value for value, count in exact_counts.items() if count >= total / 100
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                exact_counts[value] >= total / 200
                and abs(estimate - exact_counts[value]) <= total / 200
            )


def test_sketches_merge_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 40).selectExpr(
        "id + 4611686018427387904 AS huge",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 3 != 0 THEN id END AS key",
    )
    assert collect_sorted(profiling.find_heavy_hitters(df, "key"), "key_value") == [
        (None,),
        (-1,),
    ]
    [(median,)] = collect_sorted(
        profiling.compute_range_bounds(df, "huge", 2), "upper_bound"
    )
    assert median - 2**62 == pytest.approx(200_000, abs=400)


def test_estimates_handle_all_null_and_empty_input():
    nulls_df = make_df("batch int, value bigint", (1, None))
    assert collect_sorted(profiling.compute_range_bounds(nulls_df, "value", 4)) == []
    assert (
        collect_sorted(profiling.find_heavy_hitters(nulls_df.filter("false"), "value"))
        == []
    )
    assert collect_sorted(
        profiling.profile_columns(nulls_df, "value", "batch"), "approx_distinct"
    ) == [(0,), (0,)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_row_count_forecast_beats_mean_baseline_on_held_out_days(spark, scale):
    counts = connect_duckdb(data_dir(scale)).sql("""
        SELECT meter, loaded_at::DATE, count(DISTINCT row_id) FROM usage_batches GROUP BY ALL
    """)
    counts = {
        (meter, load_day): n_rows for meter, load_day, n_rows in counts.fetchall()
    }
    training_days = sorted({load_day for _, load_day in counts})[:-7]
    results = learned_row_count_check(spark, data_dir(scale)).collect()
    assert len(results) == 24 * 7
    for row in results:
        assert row.n_rows == counts.get((row.meter, row.load_day), 0)
        assert 0 <= row.low <= row.expected_rows <= row.high
        assert row.failed == (not row.low <= row.n_rows <= row.high)
    means = {
        row.meter: mean(
            counts.get((row.meter, load_day), 0) for load_day in training_days
        )
        for row in results
    }
    high_volume_rows = [row for row in results if means[row.meter] >= 20]
    model_error = sum(abs(row.n_rows - row.expected_rows) for row in high_volume_rows)
    baseline_error = sum(abs(row.n_rows - means[row.meter]) for row in high_volume_rows)
    # Poisson noise causes this much error even with the true rates. The model must at least halve the error above it.
    noise_floor = sum(sqrt(2 * row.n_rows / pi) for row in high_volume_rows)
    assert model_error - noise_floor < (baseline_error - noise_floor) / 2
    assert mean(row.failed for row in high_volume_rows) <= 0.1
    assert mean(row.high - row.low for row in high_volume_rows) <= mean(
        row.expected_rows for row in high_volume_rows
    )


def make_seasonal_series(days):
    """Return daily counts that halve on weekends and grow by 1% of their initial level per day."""
    dates = (date(2024, 1, 1) + timedelta(days=offset) for offset in range(days))
    return [
        ("a", load_day, (10 if load_day.weekday() < 5 else 5) * (100 + offset))
        for offset, load_day in enumerate(dates)
    ]


def test_outage_is_flagged_without_changing_expected_range():
    normal = make_seasonal_series(35)
    outage = [*normal[:-1], (*normal[-1][:2], 0)]
    normal_df, outage_df = (
        detect_volume_anomalies(make_df(COUNTS_SCHEMA, *counts), "series")
        for counts in (normal, outage)
    )
    assert collect_sorted(normal_df.filter("failed")) == []
    assert collect_sorted(outage_df.filter("failed"), "load_day") == [(normal[-1][1],)]
    assert collect_sorted(normal_df, "load_day", "low", "high") == collect_sorted(
        outage_df, "load_day", "low", "high"
    )


@pytest.mark.parametrize(("days", "checked"), [(7, 0), (8, 7)])
def test_anomaly_detection_requires_at_least_one_training_day(days, checked):
    assert (
        detect_volume_anomalies(
            make_df(COUNTS_SCHEMA, *make_seasonal_series(days)), "series"
        )
        .dropna()
        .count()
        == checked
    )
