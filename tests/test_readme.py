"""Tests that the README examples work as written."""

import re
import runpy
from datetime import timedelta
from pathlib import Path

from tablecraft import Cursor, Merge, load_project
from tests.helpers import day, collect_sorted

README = Path(__file__).parent.parent / "README.md"


def extract_code_block(language):
    return re.search(rf"```{language}\n(.*?)```", README.read_text(), re.DOTALL)[1]


def test_quickstart_example_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tablecraft.session.local_session", lambda: spark)
    (tmp_path / "first_run.py").write_text(extract_code_block("python"))
    history = runpy.run_path(str(tmp_path / "first_run.py"))["shop"]["account_history"]
    assert collect_sorted(history, "id", "plan", "valid_to") == [
        (1, "basic", None),
        (2, "basic", day(2)),
        (2, "pro", None),
    ]


def test_project_config_example_loads(spark, tmp_path):
    (tmp_path / "project.toml").write_text(extract_code_block("toml"))
    for name in ("models/orders.sql", "snapshots/order_history.sql"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(
            "SELECT * FROM {{ raw_orders }} WHERE region = :region"
        )
    orders, history, test = load_project(spark, tmp_path).nodes
    assert (orders.strategy, orders.cursor) == (
        Merge("order_id"),
        Cursor("updated_at", timedelta(days=3)),
    )
    assert (history.snapshot.updated_at, history.spec.properties) == (
        "updated_at",
        {"steward": "finance"},
    )
    assert test.tested == {"orders"}
