"""Tests for project build order, node selection, failure propagation, restarts, project loading and the CLI."""

import json

import pytest

from tablecraft import Project, Schema, SqlModel, load_project
from tablecraft.cli import main
from tablecraft.errors import ConfigError
from tablecraft.jobs import projects_sql
from tablecraft.jobs.drills import SimulatedCrash
from tablecraft.jobs.inputs import member_extracts
from tablecraft.jobs.projects import WEEKLY_PROJECT, run_billing_project, usage_project
from tablecraft.plans.nodes import (
    CheckNode,
    EphemeralNode,
    PythonModel,
    TableNode,
    ViewNode,
)
from tests.helpers import (
    assert_matches_sql,
    data_dir,
    make_df,
    list_relation_names,
    collect_sorted,
)
from tests.odd_inputs import write_edge_case_inputs

ANSI_ENABLED_KEY = "spark.sql.ansi.enabled"
SHOP_PROJECT_FILES = {
    "seeds/first.csv": "id,name,changed\n1,a,2020-01-01T06:00:00\n2,b,2021-01-01T06:00:00\n",
    "seeds/second.csv": "id,name,changed\n2,B,2022-01-01T06:00:00\n3,c,2019-01-01T06:00:00\n",
    "models/staging/chosen.sql": "SELECT * FROM {{ $seed }}",
    "models/swappable.sql": "SELECT id FROM {{ chosen }} WHERE id >= :lowest",
    "models/growing.sql": "SELECT id, changed FROM {{ chosen }}",
    "snapshots/history.sql": "SELECT *, year(changed) AS year FROM {{ chosen }}",
    "tests/ids_are_small.sql": "SELECT * FROM {{ chosen }} WHERE id > :highest",
    "project.toml": """
        vars = { seed = "first", kind = "table", lowest = 0, highest = 1000 }
        models.chosen = { materialized = "ephemeral" }
        models.swappable = { materialized = "$kind", comment = "Ids of $seed", lifecycle_days = 1 }
        tests.ids_are_small = { store_failures = true }
        tests.id_given = { model = "growing", test = "not_null", column = "id" }

        [models.growing]
        materialized = "incremental"
        incremental_filter = "changed > (SELECT max(changed) FROM {{ this }})"
        post_hooks = ["ALTER TABLE {{ this }} SET TBLPROPERTIES ('source' = '$seed')"]

        [snapshots.history]
        key = "id"
        updated_at = "changed"
        partition_by = [{ name = "year", data_type = "int" }]
    """,
}


def write_project(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def view(name, *inputs, **options):
    return ViewNode(
        name,
        SqlModel(" UNION ALL ".join(f"SELECT id FROM {{{{ {i} }}}}" for i in inputs)),
        **options,
    )


def build_diamond_dag(base_sql="SELECT 1 AS id", **test_options):
    """Return a diamond DAG: a base table, two branches with a failing test on the left, and a view over both."""
    return Project(
        [
            view("top", "inlined", "right"),
            EphemeralNode("inlined", SqlModel("SELECT * FROM {{ left }}")),
            CheckNode(
                "left_empty", SqlModel("SELECT * FROM {{ left }}"), **test_options
            ),
            view("left", "base", tags=["branch"]),
            view("right", "base", tags=["branch"]),
            TableNode("base", SqlModel(base_sql)),
        ]
    )


def get_node_statuses(report):
    return {outcome.node: outcome.status for outcome in report.outcomes}


def test_failed_test_skips_only_nodes_downstream_of_its_model(schema):
    report = build_diamond_dag().build(schema)
    built_nodes = ["base", "left", "right"]
    assert get_node_statuses(report) == dict.fromkeys(built_nodes, "success") | {
        "left_empty": "fail",
        "top": "skipped",
    }
    assert (report.succeeded, list_relation_names(schema)) == (False, built_nodes)


def test_warning_does_not_skip_downstream_nodes(schema):
    report = build_diamond_dag(warn_only=True).build(schema)
    assert (
        report.succeeded,
        get_node_statuses(report)["left_empty"],
        collect_sorted(schema["top"]),
    ) == (True, "warn", [(1,), (1,)])


def test_node_error_is_reported_and_skips_downstream_nodes(schema):
    first, *rest = build_diamond_dag("SELECT nope").build(schema).outcomes
    assert (
        first.status,
        "nope" in first.message,
        {outcome.status for outcome in rest},
    ) == ("error", True, {"skipped"})


def test_data_test_can_depend_on_nodes_downstream_of_its_model(schema):
    doubled = TableNode(
        "doubled", PythonModel(["base"], lambda df: df.selectExpr("id * 2 AS id"))
    )
    nodes = [
        CheckNode(
            "disjoint",
            PythonModel(
                ["base", "doubled"],
                lambda base_df, doubled_df: base_df.intersect(doubled_df),
            ),
        ),
        TableNode("base", SqlModel("SELECT * FROM {{ raw }}")),
        doubled,
    ]
    report = Project(nodes, {"raw": make_df("id int", (1,))}).build(schema)
    assert list(get_node_statuses(report).items()) == [
        ("base", "success"),
        ("doubled", "success"),
        ("disjoint", "pass"),
    ]


def test_node_supports_alias_and_custom_schema(spark, schema):
    other_schema = Schema.scratch(spark, "test")
    base = TableNode(
        "base",
        SqlModel("SELECT 1 AS id"),
        alias="renamed",
        schema=other_schema.name,
        catalog="spark_catalog",
    )
    assert (
        Project([base, view("top", "base")], variables={"unused": {"any": "value"}})
        .build(schema)
        .succeeded
    )
    assert (
        list_relation_names(other_schema),
        list_relation_names(schema),
        collect_sorted(schema["top"]),
    ) == (["renamed"], ["top"], [(1,)])


@pytest.mark.parametrize(
    ("selection", "names"),
    [
        ({"selectors": "right"}, {"right"}),
        ({"selectors": "+right"}, {"base", "right"}),
        ({"selectors": "left+"}, {"left", "left_empty", "inlined", "top"}),
        ({"selectors": "tag:branch", "exclude": "*_empty"}, {"left", "right"}),
        ({"kinds": ["table", "test"]}, {"base", "left_empty"}),
    ],
)
def test_selectors(selection, names):
    assert build_diamond_dag().select(**selection) == names


def test_invalid_projects_are_rejected_before_any_build(schema):
    for nodes in (
        [view("a", "nope")],
        [view("a", "b"), view("b", "a")],
        [*build_diamond_dag().nodes, view("TOP", "base")],
    ):
        with pytest.raises(ConfigError):
            Project(nodes).build(schema)
    with pytest.raises(ConfigError, match="nope"):
        build_diamond_dag().select("nope")
    assert Project([]).build(schema).succeeded and list_relation_names(schema) == []


def test_restart_after_crash_at_any_node_produces_same_tables(spark, schema, tmp_path):
    project = usage_project(spark, write_edge_case_inputs(tmp_path, seed=5))
    baseline_schema = Schema.scratch(spark, "test")
    expected = project.build(baseline_schema)
    crashed_nodes = set()

    def crash_once_per_node(outcome):
        if outcome.node not in crashed_nodes:
            crashed_nodes.add(outcome.node)
            raise SimulatedCrash

    for _ in project.nodes:
        with pytest.raises(SimulatedCrash):
            project.build(schema, on_node=crash_once_per_node)
    assert project.build(schema) == expected
    assert list_relation_names(schema) == list_relation_names(baseline_schema)
    for name in list_relation_names(schema):
        assert collect_sorted(schema[name]) == collect_sorted(baseline_schema[name])


def test_billing_project_initial_incremental_and_full_refresh_runs(spark, schema):
    outcomes = {
        (row.run, row.node): row
        for row in run_billing_project(schema, data_dir("sf0.001")).collect()
    }
    usage_df = spark.read.parquet(f"{data_dir('sf0.001')}/usage_batches.parquet")
    initial_count, total_count = (
        df.select("usage_id").dropna().distinct().count()
        for df in (usage_df.filter("batch_no <= 3"), usage_df)
    )
    runs = ("first_build", "nightly", "full_refresh")
    assert {row.status for row in outcomes.values()} <= {"success", "pass", "warn"}
    assert [outcomes[run, "latest_usage"].n_rows for run in runs] == [
        initial_count,
        total_count,
        total_count,
    ]
    assert [run for run in runs if (run, "contacts") in outcomes] == ["first_build"]
    assert [outcomes[run, "tier_spend"].kind for run in runs[::2]] == ["view", "table"]
    history_df = (
        schema["member_history"]
        .read()
        .select("member_id", "tier", "valid_from", "valid_to")
    )
    assert not history_df.filter("valid_to IS NOT NULL").isEmpty()
    assert_matches_sql(
        history_df, projects_sql.BILLING_MEMBER_HISTORY, data_dir("sf0.001")
    )
    assert_matches_sql(
        schema["org_invoices"].read(),
        projects_sql.BILLING_INVOICES,
        data_dir("sf0.001"),
    )
    assert_matches_sql(
        schema["tier_spend"].read(),
        projects_sql.BILLING_TIER_SPEND,
        data_dir("sf0.001"),
    )


@pytest.mark.parametrize("inputs", [("limits", "fact"), ("fact", "limits")])
def test_custom_test_guards_all_inputs_unless_guards_is_set(schema, inputs):
    def make_project(**options):
        check = CheckNode(
            "in_limits",
            SqlModel("SELECT * FROM {{ %s }} JOIN {{ %s }} USING (id)" % inputs),
            **options,
        )
        return Project(
            [
                *(ViewNode(name, SqlModel("SELECT 1 AS id")) for name in inputs),
                check,
                view("mart", "fact"),
            ]
        )

    assert (
        get_node_statuses(make_project().build(schema))["mart"],
        make_project().select("fact"),
    ) == ("skipped", {"fact", "in_limits"})
    scoped_project = make_project(guards="limits")
    assert (
        get_node_statuses(scoped_project.build(schema))["mart"],
        scoped_project.select("fact"),
    ) == ("success", {"fact"})


def test_ephemeral_model_settings_propagate_and_conflicts_are_rejected(schema):
    non_ansi_model = SqlModel(
        "SELECT CAST(concat('x', id) AS int) AS id FROM range(1)",
        settings={ANSI_ENABLED_KEY: "false"},
    )
    downstream_nodes = [
        TableNode("reader", SqlModel("SELECT * FROM {{ lenient }}")),
        TableNode(
            "strict",
            SqlModel(
                "SELECT * FROM {{ lenient }}", settings={ANSI_ENABLED_KEY: "true"}
            ),
        ),
    ]
    report = Project(
        [EphemeralNode("lenient", non_ansi_model), *downstream_nodes]
    ).build(schema)
    assert (get_node_statuses(report), collect_sorted(schema["reader"])) == (
        {"reader": "success", "strict": "error"},
        [(None,)],
    )


def test_cli_runs_project_folder(schema, tmp_path, capsys):
    folder = write_project(tmp_path / "my shop", SHOP_PROJECT_FILES)

    def run_cli(command, *options):
        return main(
            [command, folder, "--schema", schema.name, "--now", "2024-01-01", *options]
        )

    assert (run_cli("seed"), list_relation_names(schema)) == (0, ["first", "second"])
    assert (run_cli("run"), run_cli("snapshot"), run_cli("test")) == (0, 0, 0)
    assert (
        run_cli("build", "--select", "growing", "history", "--var", "seed=second") == 0
    )
    assert collect_sorted(schema["history"], "id", "year") == [
        (1, 2020),
        (2, 2021),
        (2, 2022),
        (3, 2019),
    ]
    assert collect_sorted(schema["growing"], "id") == [(1,), (2,), (2,)]
    assert schema["growing"].describe().properties["source"] == "second"
    assert (
        run_cli("run", "--select", "growing", "--var", "seed=second", "--full-refresh")
        == 0
    )
    assert collect_sorted(schema["growing"], "id") == [(2,), (3,)]
    assert (
        run_cli("test", "--var", "highest=1"),
        collect_sorted(schema["ids_are_small"], "id"),
    ) == (1, [(2,)])

    capsys.readouterr()
    assert main(["docs", "--schema", schema.name]) == 0
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["table_comment"]
        == "Ids of first"
    )
    assert run_cli("docs") == 0
    documented_names = {
        json.loads(line)["name"] for line in capsys.readouterr().out.splitlines()
    }
    assert documented_names == {
        "first",
        "second",
        "swappable",
        "growing",
        "history",
        "ids_are_small",
    }
    assert main(["expire", "--schema", schema.name, "--dry-run"]) == 0
    assert (
        "swappable" in capsys.readouterr().out and schema["swappable"].kind() == "TABLE"
    )
    assert (
        run_cli(
            "run", "--select", "swappable", "--var", "kind=view", "--var", "lowest=2"
        )
        == 0
    )
    assert (schema["swappable"].kind(), collect_sorted(schema["swappable"])) == (
        "VIEW",
        [(2,)],
    )
    assert run_cli("run", "--select", "nope") == 2


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        ("models.a = { materialised = 'table' }", "materialised"),
        ("models.a = { materialized = 'cube' }", "cube"),
        ("models.a = { materialized = 'incremental', strategy = 'merge' }", "key"),
        ("models.a = { strategy = 'merge', key = 'id' }", "incremental options"),
        ("defaults.model = { materialized = 'table' }", "defaults"),
        ("models.b = { materialized = 'table' }", "b.sql"),
        ("tests.t = { model = 'a', test = 'pretty' }", "tests.t"),
        ("sources.s = { folder = 'x' }", "sources.s"),
        ("model = {}", "model"),
        ("models = [", "project.toml"),
    ],
)
def test_invalid_project_config_raises_descriptive_error(
    spark, tmp_path, config, complaint
):
    folder = write_project(
        tmp_path, {"models/a.sql": "SELECT 1 AS id", "project.toml": config}
    )
    with pytest.raises(ConfigError, match=complaint):
        load_project(spark, folder)


def test_weekly_project_rerun_is_idempotent(spark, schema):
    project = load_project(spark, WEEKLY_PROJECT, {"data_dir": data_dir("sf0.001")})
    first_run_at, second_run_at, *_ = (
        extract.value for extract in member_extracts(spark, data_dir("sf0.001"))
    )
    states = []
    for run_at in (first_run_at, second_run_at, second_run_at):
        project.build(
            schema, variables={"run_at": run_at}, now=run_at
        ).require_success()
        states.append(
            {name: collect_sorted(schema[name]) for name in list_relation_names(schema)}
        )
    assert states[0] != states[1] == states[2] and list(states[2]) == [
        "latest_usage",
        "spend_by_tier",
        "tier_history",
    ]
