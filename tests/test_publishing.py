"""Tests that replacing a table loses no data, regardless of where the replacement fails or crashes."""

from itertools import count

import pytest

from tablecraft import (
    Layout,
    Merge,
    Relation,
    TableSpec,
    build_table,
    expire,
    insert_overwrite,
    load_incremental,
)
from tablecraft.errors import QUERY_ERRORS, NonDeterministicQueryError
from tablecraft.jobs.drills import SimulatedCrash
from tablecraft.tables.publishing import (
    STAGING_SUFFIX,
    recover,
    replace_in_place,
    require_table,
)
from tablecraft.tables.table import Table
from tests.helpers import day, make_df, list_relation_names, collect_sorted

ROW_SCHEMA = "id bigint, part string"
OLD = [(1, "a"), (2, "b")]
NEW = [(3, "b"), (4, None)]
PARTITIONED = TableSpec(Layout(partition_by="part"))


def inject_failure(monkeypatch, cls, method_name, fail_on_call, error=SimulatedCrash):
    """Patch a method so that call number `fail_on_call` (1-based) raises `error` instead of running."""
    original = getattr(cls, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == fail_on_call:
            raise error
        return original(*args, **kwargs)

    monkeypatch.setattr(cls, method_name, wrapper)


def test_failed_write_preserves_old_rows_and_cleans_up_staging(spark, target):
    build_table(make_df(ROW_SCHEMA, *OLD), target)
    with pytest.raises(QUERY_ERRORS, match="DIVIDE_BY_ZERO"):
        build_table(spark.range(100).selectExpr("1 / (id - 70) AS ratio"), target)
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        OLD,
        ["target"],
    )


@pytest.mark.parametrize(
    ("method", "call", "survivor"),
    [
        ("rename_to", 1, OLD),
        ("sync_partitions", 1, OLD),
        ("rename_to", 2, OLD),
        ("sync_partitions", 2, NEW),
    ],
)
def test_recovers_from_crash_at_any_swap_step(
    target, monkeypatch, method, call, survivor
):
    build_table(make_df(ROW_SCHEMA, *OLD), target, PARTITIONED)
    inject_failure(monkeypatch, Relation, method, call)
    with pytest.raises(SimulatedCrash):
        build_table(make_df(ROW_SCHEMA, *NEW), target, PARTITIONED)
    assert len(list_relation_names(target.schema)) == 2
    recover(target)
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        survivor,
        ["target"],
    )


def test_failed_swap_rolls_back_immediately(target, monkeypatch):
    build_table(make_df(ROW_SCHEMA, *OLD), target)
    inject_failure(monkeypatch, Relation, "rename_to", 2, OSError)
    with pytest.raises(OSError):
        build_table(make_df(ROW_SCHEMA, *NEW), target)
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        OLD,
        ["target"],
    )


def test_expire_skips_backup_of_interrupted_swap(target, monkeypatch):
    build_table(
        make_df(ROW_SCHEMA, *OLD), target, TableSpec(lifecycle_days=1), now=day(1)
    )
    inject_failure(monkeypatch, Relation, "rename_to", 2)
    with pytest.raises(SimulatedCrash):
        build_table(make_df(ROW_SCHEMA, *NEW), target)
    assert expire(target.schema, day(20)) == []


def test_external_table_is_overwritten_in_place(spark, target, tmp_path, monkeypatch):
    make_df(ROW_SCHEMA, *OLD).write.option("path", str(tmp_path / "files")).saveAsTable(
        str(target), format="orc"
    )
    inject_failure(monkeypatch, Table, "write", 2)
    with pytest.raises(SimulatedCrash):
        insert_overwrite(target.read().filter("id = 2"), target)
    assert target.with_suffix(STAGING_SUFFIX).exists()
    recover(target)
    assert (
        collect_sorted(spark.read.orc(str(tmp_path / "files"))),
        list_relation_names(target.schema),
    ) == (OLD[1:], ["target"])


def test_recover_restores_partition_lost_in_interrupted_copy(target, monkeypatch):
    build_table(make_df(ROW_SCHEMA, *OLD, (5, "kept")), target, PARTITIONED)
    table = require_table(target)
    inject_failure(monkeypatch, Table, "write", 2)
    with pytest.raises(SimulatedCrash):
        replace_in_place(table, make_df(ROW_SCHEMA, *NEW), {("a",), ("b",), (None,)})
    table.drop_partitions({("b",)})
    recover(target)
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        [*NEW, (5, "kept")],
        ["target"],
    )


def test_overwrite_fails_on_row_in_unexpected_partition(target):
    build_table(make_df(ROW_SCHEMA, *OLD), target, PARTITIONED)
    with pytest.raises(QUERY_ERRORS, match="rows changed"):
        require_table(target).overwrite_partitions(
            make_df(ROW_SCHEMA, (3, "a"), (4, "b")), partitions={("a",)}
        )
    with pytest.raises(NonDeterministicQueryError):
        replace_in_place(
            require_table(target), make_df(ROW_SCHEMA, (3, "a"), (4, "b")), {("a",)}
        )
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        OLD,
        ["target"],
    )


def test_merge_crash_during_partition_overwrite_loses_no_rows(target, monkeypatch):
    load_incremental(
        make_df(ROW_SCHEMA, *OLD, (5, "b")), target, Merge("id"), PARTITIONED
    )
    batch_df = make_df(ROW_SCHEMA, (1, "b"), (2, "c"))
    original_write = Table.write

    def crash_during_commit(table, df, **options):
        if table.relation == target:
            table.drop_partitions({("b",)})
            raise SimulatedCrash
        original_write(table, df, **options)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Table, "write", crash_during_commit)
        load_incremental(batch_df, target, Merge("id"))
    load_incremental(batch_df, target, Merge("id"))
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        [(1, "b"), (2, "c"), (5, "b")],
        ["target"],
    )


def test_merge_preserves_column_default(spark, target):
    spark.sql(
        f"CREATE TABLE {target} (id bigint, part string DEFAULT 'usual') USING parquet"
    )
    load_incremental(make_df(ROW_SCHEMA, *OLD), target, Merge("id"))
    spark.sql(f"INSERT INTO {target} (id) VALUES (3)")
    assert collect_sorted(target) == [*OLD, (3, "usual")]


def test_merge_preserves_redacted_table_property(spark, target):
    # Spark redacts any value containing "url", which "hourly" does.
    load_incremental(
        make_df(ROW_SCHEMA, *OLD),
        target,
        Merge("id"),
        TableSpec(properties={"refresh": "hourly"}),
    )
    load_incremental(make_df(ROW_SCHEMA, *NEW), target, Merge("id"))
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.redaction.options.regex", "jdbc:")
    assert (
        target.in_session(reader_session).describe().properties["refresh"] == "hourly"
    )
    assert (collect_sorted(target), list_relation_names(target.schema)) == (
        OLD + NEW,
        ["target"],
    )
