"""Tests for data quality checks and check suites."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from tablecraft import (
    AcceptedValues,
    Equals,
    FailsWhen,
    NotNull,
    Relationship,
    RowCount,
    Singular,
    Unique,
    run_checks,
)
from tablecraft.errors import SchemaError
from tablecraft.operators import checks
from tablecraft.operators.suite import store_failures
from tests.helpers import day, make_df, list_relation_names, collect_sorted

ORDER = "id bigint, customer bigint, status string"


def clean():
    return make_df(ORDER, (1, 10, "open"), (2, None, None), (3, 10, "done"))


def build_check_suite():
    return {
        "id.not_null": NotNull("id"),
        "unique": Unique("id"),
        "accepted": AcceptedValues("status", ["open", "done", None]),
        "known": Relationship(
            "customer", make_df("id bigint", (10,), (10,), (None,)), "id"
        ),
        "small": FailsWhen("id > 1000"),
        "size": RowCount(2, where="customer = 10"),
        "same": Equals(clean()),
        "singular": Singular(
            lambda df: df.groupBy("customer").count().filter("count > 2")
        ),
    }


def test_valid_rows_pass_all_check_types():
    report = run_checks(clean(), build_check_suite())
    assert report.passed
    assert [result.test_name for result in report.verdicts] == list(build_check_suite())


def test_failure_counts_match_failing_rows_for_all_check_types():
    invalid_df = make_df(
        ORDER,
        (None, 11, "Open"),
        (None, 11, "Open"),
        (2000, 11, ""),
        (2000, None, None),
    )
    report = run_checks(invalid_df, build_check_suite())
    assert not report.passed
    assert [result.n_failures for result in report.verdicts] == [2, 1, 2, 3, 2, 1, 6, 1]
    assert [
        check.failures(invalid_df).count() for check in build_check_suite().values()
    ] == [2, 1, 2, 3, 2, 1, 6, 1]


def test_value_checks_share_a_single_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: rows_scanned.add(1) or value, "bigint"
    ).asNondeterministic()
    df = (
        spark.range(12)
        .select(counting_udf("id").alias("id"))
        .selectExpr("id", "nullif(id % 4, 0) AS `a.b`", "1 n_rows")
    )
    suite = {
        "id": Unique("id"),
        "pair": Unique(["a.b", "n_rows"]),
        "accepted": AcceptedValues("a.b", [1]),
        "known": Relationship("a.b", spark.range(3), "id"),
        "known.id": Relationship("id", spark.range(5)),
    }
    assert [result.n_failures for result in run_checks(df, suite).verdicts] == [
        0,
        3,
        2,
        3,
        7,
    ]
    assert rows_scanned.value == 12


def test_check_error_does_not_abort_suite():
    suite = {
        "typo": NotNull("nope"),
        "crash": FailsWhen("1 / (id - 2) > 0"),
        "fine": Unique("id"),
    }
    report = run_checks(clean(), suite)
    assert [result.status for result in report.verdicts] == ["error", "error", "pass"]
    assert not report.passed


def test_stores_only_failing_rows_for_ephemeral_model(target):
    suite = {"passes": FailsWhen("id > 1000"), "fails": FailsWhen("id < 1000")}
    report = store_failures(clean().filter("customer IS NOT NULL"), suite, target)
    assert [(result.status, result.n_failures) for result in report.verdicts] == [
        ("pass", 0),
        ("fail", 2),
    ]
    assert collect_sorted(target, "test_name", "id") == [("fails", 1), ("fails", 3)]
    assert list_relation_names(target.schema) == ["target"]


def test_relationships_supports_self_referencing_foreign_key():
    hierarchy_df = make_df("id bigint, parent bigint", (1, None), (2, 1), (3, 9))
    assert collect_sorted(
        checks.relationships(hierarchy_df, "parent", hierarchy_df, "id")
    ) == [(3, 9)]


def test_relations_compare_as_multisets_by_column_name_even_with_maps():
    entries = [("a", 1), ("b", None)]
    left_df = make_df(
        "id int, tags map<string,int>", (1, entries), (2, None), (2, None)
    )
    right_df = make_df(
        "tags map<string,int>, id int", (entries[::-1], 1), (None, 2), ([], 2)
    )
    assert collect_sorted(checks.differences(left_df, right_df)) == [
        (2, None, 2, 1),
        (2, {}, 0, 1),
    ]
    with pytest.raises(SchemaError):
        checks.differences(left_df, right_df.drop("id"))


def test_freshness_thresholds_trigger_only_when_exceeded():
    microsecond = timedelta(microseconds=1)
    loads_df = make_df(
        "feed int, at timestamp_ntz",
        *enumerate([day(9), day(9) - microsecond, day(7), day(7) - microsecond])
    )
    feeds_df = make_df("feed int", *((feed,) for feed in range(5)))
    thresholds = {"warn_after": timedelta(days=1), "error_after": timedelta(days=3)}
    freshness_df = checks.source_freshness(
        feeds_df, loads_df, "feed", "at", now=day(10), **thresholds
    )
    assert collect_sorted(freshness_df, "feed", "status") == list(
        enumerate(["pass", "warn", "warn", "error", "error"])
    )
