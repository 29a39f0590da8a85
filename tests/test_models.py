"""Tests for table, view and ephemeral models, including variables, Spark settings and contracts."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tablecraft import (
    Append,
    Contract,
    Layout,
    SqlModel,
    TableSpec,
    build_table,
    build_view,
    create_table,
    insert_into,
    load_incremental,
)
from tablecraft.errors import QUERY_ERRORS, ConfigError, MissingRelationError
from tablecraft.jobs.models import table_model
from tablecraft.operators.contracts import ContractError
from tests.helpers import make_df, list_relation_names, collect_sorted

ROW_SCHEMA = "id bigint, name string"
PASSTHROUGH_MODEL = SqlModel("SELECT * FROM {{ base }}")
CONTRACT = Contract({"id": "BIGINT", "name": "varchar(3)"}, not_null="id")


@pytest.fixture
def base(schema):
    build_table(make_df(ROW_SCHEMA, (1, "a"), (2, "it's")), schema["base"])
    return schema["base"]


def test_missing_relation_returns_none_or_raises_with_its_name(target):
    assert (target.read_if_exists(), target.kind(), target.describe()) == (
        None,
        None,
        None,
    )
    target.drop()
    with pytest.raises(MissingRelationError, match="target"):
        target.read()


def test_missing_input_fails_before_any_write(spark, tmp_path):
    schema_count = spark.sql("SHOW DATABASES").count()
    with pytest.raises(MissingRelationError, match="usage_batches"):
        table_model(spark, str(tmp_path))
    with pytest.raises(MissingRelationError, match="base"):
        PASSTHROUGH_MODEL.bind({})
    assert spark.sql("SHOW DATABASES").count() == schema_count


def test_create_table_skips_existing_table_unless_temporary(base):
    assert not create_table(make_df(ROW_SCHEMA), base)
    assert base.read().count() == 2
    assert create_table(make_df(ROW_SCHEMA), base, TableSpec(temporary=True))
    assert (base.read().count(), base.describe().lifecycle_days) == (0, 1)


def test_relation_can_switch_between_materializations(base, target):
    model = PASSTHROUGH_MODEL.bind({"base": base})
    builds = [
        (
            lambda: build_table(model, target, TableSpec(Layout(partition_by="name"))),
            "TABLE",
        ),
        (lambda: build_view(model, target), "VIEW"),
        (lambda: load_incremental(model, target, Append()), "TABLE"),
        (lambda: build_view(model, target), "VIEW"),
        (lambda: build_table(model, target), "TABLE"),
    ]
    for build, kind in builds:
        build()
        assert (
            target.kind(),
            collect_sorted(target),
            list_relation_names(base.schema),
        ) == (kind, collect_sorted(base), ["base", "target"])


def test_rejects_replacing_table_with_self_referencing_view(base):
    with pytest.raises(ConfigError, match="itself"):
        build_view(PASSTHROUGH_MODEL.bind({"base": base}), base)


def test_view_persists_variables_and_metadata_and_reflects_new_rows(base, target):
    model = SqlModel(
        "SELECT id FROM {{base}} WHERE name = :name;", defaults={"name": "a"}
    )
    spec = TableSpec(
        comment="Chosen ids",
        column_comments={"id": "The key"},
        properties={"grade": "gold"},
    )
    build_view(model.bind({"base": base}, {"name": "it's"}), target, spec)
    insert_into(make_df(ROW_SCHEMA, (3, "it's")), base)
    metadata = target.describe()
    assert collect_sorted(target) == [(2,), (3,)]
    assert (
        metadata.comment,
        metadata.columns[0].comment,
        metadata.properties["grade"],
    ) == ("Chosen ids", "The key", "gold")


def test_nested_ephemeral_models_are_not_materialized(base, target):
    inner = SqlModel(
        "WITH r AS (SELECT * FROM {{ base }}) SELECT id * :by AS id FROM r -- scaled",
        {"by": 10},
    )
    outer = SqlModel("SELECT s.id + 1 AS id FROM {{ scaled }} AS s").bind(
        {"scaled": inner.bind({"base": base})}
    )
    build_view(PASSTHROUGH_MODEL.bind({"base": outer}), target)
    assert (collect_sorted(target), list_relation_names(base.schema)) == (
        [(11,), (21,)],
        ["base", "target"],
    )


def test_dataframe_inputs_are_supported_for_tables_but_not_views(spark, target):
    cached_df = make_df(ROW_SCHEMA, (1, "aa"), (2, "b")).cache()
    model = SqlModel("SELECT id FROM {{ base }} WHERE name RLIKE 'a{2}'").bind(
        {"base": cached_df}
    )
    build_table(model, target)
    assert collect_sorted(target) == [(1,)]
    assert cached_df.storageLevel.useMemory
    assert spark.sql("SHOW VIEWS IN global_temp").filter("isTemporary").isEmpty()
    with pytest.raises(ConfigError):
        build_view(model, target)


def test_accepts_dataframes_from_another_session(spark, base, target):
    other_session = spark.newSession()
    for columns in ("3L AS id", "3L AS id, 'c' AS name"):
        df = other_session.sql(f"SELECT {columns}")
        build_table(df, target)
    assert base.read().count() == 2
    insert_into(df, base)
    assert base.read().count() == 3
    assert (
        collect_sorted(PASSTHROUGH_MODEL.bind({"base": df}).run(spark))
        == collect_sorted(target)
        == [(3, "c")]
    )


def test_variables_are_bound_as_literals(spark):
    # Synthetic SQL injection payload.
    values = {
        "text": "x' OR '1' = '1",
        "time": datetime(2024, 1, 1, 2),
        "nothing": None,
    }
    assert collect_sorted(
        SqlModel("SELECT :text, :time, :nothing").bind({}, values).run(spark)
    ) == [tuple(values.values())]


def test_spark_settings_are_applied_and_restored_even_on_failure(spark, base, target):
    conf_key = "spark.sql.crossJoin.enabled"
    cross_join_sql = "SELECT a.id FROM {{ base }} a, {{ base }} b"
    with pytest.raises(AnalysisException, match="cartesian"):
        build_table(
            SqlModel(cross_join_sql, settings={conf_key: "false"}).bind({"base": base}),
            target,
        )
    assert spark.conf.get(conf_key, None) is None
    non_ansi_model = SqlModel(
        "SELECT int(name) AS n FROM {{ base }}",
        settings={"spark.sql.ansi.enabled": "false"},
    )
    build_table(non_ansi_model.bind({"base": base}), target)
    assert (collect_sorted(target), spark.conf.get("spark.sql.ansi.enabled")) == (
        [(None,), (None,)],
        "true",
    )


@pytest.mark.parametrize("build", [build_table, build_view])
@pytest.mark.parametrize(
    ("columns", "faults"),
    [
        ("1L AS id", [("missing", "name")]),
        ("1 AS id, 'a' AS name, 0 AS more", [("mistyped", "id"), ("extra", "more")]),
        ("bigint(NULL) AS id, 'a' AS name", [("null_values", "id")]),
    ],
)
def test_contract_violation_creates_no_relation(target, build, columns, faults):
    with pytest.raises(ContractError) as exc_info:
        build(SqlModel(f"SELECT {columns}").bind({}), target, contract=CONTRACT)
    assert [
        (violation.problem, violation.column) for violation in exc_info.value.violations
    ] == faults
    assert list_relation_names(target.schema) == []


def test_contract_reorders_columns_for_tables_but_not_views(schema):
    model = SqlModel("SELECT 'a' AS name, 1L AS id").bind({})
    build_table(model, schema["table"], contract=CONTRACT)
    build_view(model, schema["view"], contract=CONTRACT)
    assert (collect_sorted(schema["table"]), collect_sorted(schema["view"])) == (
        [(1, "a")],
        [("a", 1)],
    )
    with pytest.raises(QUERY_ERRORS, match="EXCEED_LIMIT_LENGTH"):
        build_table(
            make_df(ROW_SCHEMA, (1, "too long")), schema["table"], contract=CONTRACT
        )
