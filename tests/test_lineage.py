"""Tests for traversing dependency graphs with long chains, transitive edges and cycles."""

import pytest

from tablecraft.operators import lineage
from tests.helpers import make_df, collect_sorted

REFS_SCHEMA = "relation_id bigint, upstream_id bigint"


@pytest.fixture(autouse=True, params=["broadcast", "shuffled"])
def join_strategy(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(lineage, "_BROADCAST_ROWS", 0)


def relations(tables, views=()):
    return make_df(
        "relation_id bigint, is_view boolean",
        *((n, n in views) for n in (*tables, *views))
    )


def test_build_levels_use_longest_path_and_cycles_block_downstream_relations():
    chain_edges = [(n + 1, n) for n in range(12)]
    refs_df = make_df(
        REFS_SCHEMA,
        *chain_edges,
        (12, 0),
        (5, 5),
        (3, 999),
        (20, 21),
        (21, 20),
        (20, 12),
        (22, 21),
        (22, 0)
    )
    assert collect_sorted(
        lineage.compute_build_levels(relations([*range(13), 20, 21, 22]), refs_df)
    ) == [
        *((n, n, False) for n in range(13)),
        *((n, None, True) for n in (20, 21, 22)),
    ]


def test_downstream_relations_count_distinct_origins_and_use_shortest_path():
    origin_ids = [-1, 63, 64]
    refs_df = make_df(
        REFS_SCHEMA,
        (1, -1),
        (1, -1),
        (1, 63),
        (2, 1),
        (2, 64),
        (3, 2),
        (3, 1),
        (64, 3),
        (7, 8),
    )
    assert collect_sorted(
        lineage.find_downstream_relations(refs_df, relations(origin_ids))
    ) == [(1, 2, 1), (2, 3, 1), (3, 3, 2), (64, 3, 3)]


def test_downstream_traversal_visits_each_node_of_long_cycle_once():
    cycle_df = make_df(REFS_SCHEMA, *(((n + 1) % 14, n) for n in range(14)))
    assert collect_sorted(
        lineage.find_downstream_relations(cycle_df, relations([0]))
    ) == [(n, 1, n or 14) for n in range(14)]


def test_resolve_view_bases_traverses_only_views():
    min_bigint, max_bigint = -(2**63), 2**63 - 1
    refs_df = make_df(
        REFS_SCHEMA,
        (1, 2),
        (2, 1),
        (2, min_bigint),
        (2, max_bigint),
        (max_bigint, 5),
        (3, 3),
    )
    assert collect_sorted(
        lineage.resolve_view_bases(relations([5, max_bigint], views=[1, 2, 3]), refs_df)
    ) == [
        (1, min_bigint, 2, True),
        (1, max_bigint, 2, False),
        (2, min_bigint, 1, True),
        (2, max_bigint, 1, False),
    ]
