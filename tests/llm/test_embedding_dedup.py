"""Tests for embedding deduplication with the subspace pigeonhole join, checked against brute force."""

import math

import numpy as np
import pytest

from tablecraft.llm import embedding_dedup, subspaces
from tablecraft.llm.embedding_dedup import cluster_by_cosine
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.texts import brute_force_components


def make_clustered_vectors(dimension):
    """Generate clusters with similarities near the threshold, including one large cluster and exact duplicates."""
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(60, dimension))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    members = centroids[np.append(np.zeros(150, int), rng.integers(0, 60, 300))]
    noise = (
        rng.normal(size=members.shape)
        * rng.uniform(0.08, 0.4, (450, 1))
        / math.sqrt(dimension)
    )
    vectors = (members + noise) * rng.uniform(1, 9, (450, 1))
    return (
        rng.permutation(np.concatenate([vectors, vectors[::15]]))
        .astype(np.float32)
        .astype(float)
    )


@pytest.mark.parametrize(
    ("dimension", "options"),
    [
        (64, {"cell_rows": 40}),
        (13, {"cell_rows": 8, "block_dims": 3}),
        (16, {"cell_rows": 30, "sample_values": 0}),
    ],
)
def test_clusters_match_brute_force(dimension, options):
    vectors = make_clustered_vectors(dimension)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    assert 1000 < adjacency.sum() < 150**2
    result_df = cluster_by_cosine(
        make_df("vec_id long, embedding array<float>", *enumerate(vectors.tolist())),
        **options
    )
    assert collect_sorted(result_df) == [
        (*row, row[0] == row[2])
        for row in brute_force_components(len(vectors), lambda a, b: adjacency[a, b])
    ]


@pytest.mark.parametrize(
    ("dimension", "spread", "budget"), [(1, 50, 4), (3, 9, 9), (8, 3, 12), (2, 0, 0)]
)
def test_range_join_returns_each_matching_pair_once_including_ties(
    dimension, spread, budget
):
    points = (
        np.random.default_rng(spread)
        .integers(-spread, spread + 1, (1500, dimension))
        .astype(np.float32)
    )
    query_ids = np.arange(700)
    candidate_ids = np.arange(400, 1500)
    match_counts = np.zeros((1500, 1500), int)
    for query_batch, candidate_batch, in_range in subspaces.range_join(
        points, query_ids, candidate_ids, budget
    ):
        match_counts[np.ix_(query_batch, candidate_batch)] += in_range
    expected = ((points[query_ids, None] - points[candidate_ids]) ** 2).sum(
        axis=2
    ) <= budget
    assert (
        match_counts[np.ix_(query_ids, candidate_ids)] == expected
    ).all() and match_counts.sum() == expected.sum() > 0


def test_box_partitioning_prunes_most_pairs_in_full_cell():
    point_ids = np.arange(1 << 15)
    coordinates = np.random.default_rng(0).normal(size=(8, len(point_ids))) / 8
    num_comparisons = sum(
        len(nearby_ids) * len(box_ids)
        for nearby_ids, box_ids in subspaces._partition_into_boxes(
            coordinates, point_ids, point_ids, 0.1 / 8
        )
    )
    assert num_comparisons < len(point_ids) ** 2 / 7


def test_high_dimensional_vectors_use_smaller_cells_with_same_clusters(monkeypatch):
    df = make_df(
        "vec_id long, embedding array<float>",
        *enumerate(make_clustered_vectors(16).tolist())
    )
    single_cell_result = collect_sorted(cluster_by_cosine(df))
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    monkeypatch.setattr(embedding_dedup, "_VALUES_PER_CELL", 16 * 20)
    assert collect_sorted(cluster_by_cosine(df)) == single_cell_result
    assert (
        tile_dfs[0]
        .groupBy(*embedding_dedup._TILE_KEY, "tile")
        .count()
        .filter("count > 160")
        .isEmpty()
    )


def test_duplicates_differing_by_signed_zero_both_appear_in_output():
    df = make_df(
        "vec_id long, embedding array<float>",
        (0, [0.0, 1.0]),
        (1, [-0.0, 1.0]),
        (2, [1.0, -0.0]),
    )
    assert collect_sorted(cluster_by_cosine(df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_clusters_large_near_duplicate_group_without_generating_pairs(monkeypatch):
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    vectors = 1 + np.random.default_rng(0).normal(size=(5000, 16)) / 20
    result_df = cluster_by_cosine(
        make_df("vec_id long, embedding array<float>", *enumerate(vectors.tolist())),
        cell_rows=50,
    )
    assert collect_sorted(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 4999, 5000)
    ]
    assert tile_dfs[0].count() == 0


def test_many_small_near_duplicate_groups_do_not_inflate_shuffle(monkeypatch):
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    vectors = (
        np.repeat(np.eye(16), 20, axis=0)
        + np.random.default_rng(0).normal(size=(320, 16)) / 100
    )
    result_df = cluster_by_cosine(
        make_df("vec_id long, embedding array<float>", *enumerate(vectors.tolist())),
        block_dims=8,
    )
    assert collect_sorted(result_df.groupBy("component_id", "n_links").count()) == [
        (component_id, 19, 20) for component_id in range(0, 320, 20)
    ]
    assert tile_dfs[0].count() == 2 * len(vectors)


def test_handles_edge_case_vectors_and_ids():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    duplicate_rows = [
        (20, [1e200, 1e200]),
        (None, [1e-200, 1e-200]),
        (21, [3.0, 3.0]),
        (21, [3.0, 3.0]),
    ]
    singleton_rows = [(22, [3.0, 3.0, 0.0]), (23, [-3.0, -3.0]), (24, [3.0])]
    df = make_df(
        "vec_id long, embedding array<double>",
        *enumerate(invalid_vectors),
        *duplicate_rows,
        *singleton_rows
    )
    assert collect_sorted(
        cluster_by_cosine(df.selectExpr("*", "1 AS node", "2 AS vector", "3 AS kept"))
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, 24)]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows]
    )


def test_similarity_threshold_is_inclusive():
    df = make_df(
        "vec_id long, embedding array<float>",
        (0, [1.0, 0.0]),
        (1, [3.0, 4.0]),
        (2, [3.0, -4.001]),
    )
    assert collect_sorted(
        cluster_by_cosine(df, min_cosine=0.6), "vec_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]


def test_handles_empty_input():
    assert (
        cluster_by_cosine(make_df("vec_id long, embedding array<float>")).count() == 0
    )
