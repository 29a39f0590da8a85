"""Tests for scalar functions and session helpers."""

from datetime import UTC, datetime, timedelta, timezone
from types import SimpleNamespace

import pytest

from tablecraft import date_part, shift_time
from tablecraft.errors import ConfigError
from tablecraft.functions.datatypes import canonical_type, common_type_sql
from tablecraft.functions.sqltext import text_literal
from tablecraft.jobs.models import staged_usage
from tablecraft.operators.keys import drop_duplicate_rows
from tablecraft.session import reused, resolve_run_time, get_shared_folder
from tests.helpers import make_df, sort_rows, collect_sorted

SAMPLE_TIMESTAMP = datetime(2024, 1, 31, 23, 58, 59, 500000)


@pytest.mark.parametrize(
    ("units", "shifted", "part"),
    [
        (["yyyy", "year", "YEAR"], SAMPLE_TIMESTAMP.replace(year=2025), 2024),
        (["mm", "mon", "month"], SAMPLE_TIMESTAMP.replace(month=2, day=29), 1),
        (["dd", "day"], SAMPLE_TIMESTAMP + timedelta(days=1), 31),
        (["hh", "hour"], SAMPLE_TIMESTAMP + timedelta(hours=1), 23),
        (["mi"], SAMPLE_TIMESTAMP + timedelta(minutes=1), 58),
        (["ss"], SAMPLE_TIMESTAMP + timedelta(seconds=1), 59),
    ],
)
def test_shift_time_and_date_part_support_all_units(units, shifted, part):
    df = make_df("at timestamp_ntz", (SAMPLE_TIMESTAMP,), (None,))
    for unit in units:
        result_df = df.select(shift_time("at", 1, unit), date_part("at", unit))
        assert collect_sorted(result_df) == [(None, None), (shifted, part)]


def test_shift_time_rejects_unknown_unit():
    with pytest.raises(ConfigError, match="fortnight"):
        shift_time("at", 1, "fortnight")


def test_canonical_type_normalizes_valid_types_and_rejects_invalid_types():
    assert canonical_type("DECIMAL(12, 2)") == "decimal(12,2)"
    assert (
        canonical_type("struct<datetime: DateTime, decimal: INT>")
        == "struct<datetime:timestamp_ntz,decimal:int>"
    )
    for invalid_type in ("decimal", "decimal(10)", "no such type"):
        with pytest.raises(ConfigError):
            canonical_type(invalid_type)


def test_common_type_widens_only_within_type_family():
    cases = [
        ("tinyint", "int", "int"),
        ("varchar(9)", "varchar(10)", "varchar(10)"),
        ("varchar(9)", "string", "string"),
        ("decimal(12,2)", "decimal(12,4)", "decimal(14,4)"),
        ("decimal(38,0)", "decimal(2,1)", None),
        ("array<int>", "array<int>", "array<int>"),
        ("bigint", "double", None),
        ("int", "decimal(20,0)", None),
        ("int", "string", None),
        ("int", None, None),
    ]
    cases += [(right, left, common) for left, right, common in cases]
    pairs_df = make_df("a string, b string", *(case[:2] for case in cases))
    assert collect_sorted(
        pairs_df.selectExpr("*", common_type_sql("a", "b"))
    ) == sort_rows(cases)


def test_text_literal_round_trips_special_characters(spark):
    text = "it's \\' ${env:HOME} \\u0041 %_ \n𝔘"
    assert collect_sorted(spark.sql(f"SELECT {text_literal(text)}")) == [(text,)]


def test_drop_duplicate_rows_ignores_map_entry_order():
    df = make_df(
        "tags map<string,int>",
        ([("a", 1), ("b", 2)],),
        ([("b", 2), ("a", 1)],),
        (None,),
    )
    assert collect_sorted(drop_duplicate_rows(df)) == [(None,), ({"a": 1, "b": 2},)]


def test_staged_usage_preserves_sign_bit_and_uses_constant_run_time():
    ddl = "row_id bigint, usage_id bigint, status string, quantity int, amount decimal(12,2), flags bigint"
    start_time = resolve_run_time()
    staged_df = staged_usage(
        make_df(ddl, *((n, n, None, None, None, -(2**63) + 1) for n in range(8)))
    )
    [(flags, run_at)] = set(
        collect_sorted(staged_df, "masked_flags", "run_at")
        + collect_sorted(staged_df, "masked_flags", "run_at")
    )
    assert flags == "-9223372036854775808"
    assert start_time <= run_at <= datetime.now(UTC).replace(tzinfo=None)


def test_timezone_aware_run_time_is_converted_to_utc():
    assert resolve_run_time(
        datetime(2024, 1, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    ) == datetime(2024, 1, 1)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_reused_unpersists_on_exit_unless_already_cached(spark):
    with reused(spark.range(77)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
    cached_df = spark.range(78).cache()
    with reused(spark.range(78)):
        pass
    assert cached_df.storageLevel.useDisk
