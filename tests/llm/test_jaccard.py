"""Tests for the Jaccard similarity join and signature trees against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.errors import ConfigError
from tablecraft.llm import jaccard, signature_tree
from tablecraft.llm.components import connected_components
from tablecraft.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tablecraft.llm.signature_tree import SignatureTree, build_shared_token_bitmaps
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    random_text,
    random_words,
    tokenize_words,
)


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def make_shingles(text, size):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_pairs_with_tree(sets, threshold, split=None):
    bitmaps = build_shared_token_bitmaps(pa.array([sorted(tokens) for tokens in sets]))
    sizes = np.array([len(tokens) for tokens in sets])
    indices = np.arange(len(sets))
    trees = [
        SignatureTree(bitmaps, sizes, members)
        for members in (np.split(indices, [split]) if split else [indices])
    ]
    return sorted(
        tuple(sorted(pair))
        for batch in trees[0].join(trees[-1], threshold)
        for pair in np.transpose(batch)
    )


def make_near_duplicate_texts():
    """Generate chains of incremental edits, a near-duplicate cluster, boilerplate-heavy and small-vocabulary texts."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS * 2)
    for seed, length in enumerate((8, 20, 45, 90, 200)):
        words = random_words(length, seed)
        for _ in range(25):
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng.randint(0, 2), rng.random()
            )
            texts.append(" ".join(words))
    original = random_words(100, 9)
    for pos in range(70):
        texts.append(
            " ".join([*original[:pos], rng.choice(["the", "of"]), *original[pos + 1 :]])
        )
    texts += [
        f"{random_text(60, 10)} {random_text(rng.randint(0, 25), 100 + seed)}"
        for seed in range(50)
    ]
    texts += [" ".join(rng.choices("aB", k=rng.randint(1, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=70),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.integers(1, 69),
)
def test_dual_traversal_finds_exactly_the_similar_pairs(sets, threshold, split):
    split = min(split, len(sets) - 1)
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], threshold)
    ]
    assert find_pairs_with_tree(sets, threshold) == expected
    assert find_pairs_with_tree(sets, threshold, split) == [
        (a, b) for a, b in expected if a < split <= b
    ]


def test_inner_nodes_prune_most_pairs(monkeypatch):
    batch_sizes = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: batch_sizes.append(len(args[1])) or original_may_link(*args),
    )
    sets = [set(range(100 * (i % 256), 100 * (i % 256) + 100)) for i in range(512)]
    assert len(find_pairs_with_tree(sets, Fraction(4, 5))) == 256
    assert sum(batch_sizes) < 512 * 511 / 2 / 20


@pytest.mark.parametrize(
    ("size", "threshold", "tile"),
    [(4, "0.85", 1500), (5, "0.8", 1 << 19), (2, "0.4", 2000)],
)
def test_clusters_match_brute_force(size, threshold, tile):
    texts = make_near_duplicate_texts()
    sets = [make_shingles(text, size) for text in texts]
    expected = brute_force_components(
        len(texts), lambda a, b: is_similar(sets[a], sets[b], Fraction(threshold))
    )
    clusters_df = cluster_by_jaccard(
        documents(*texts),
        shingle_words=size,
        threshold=float(threshold),
        tile_shingles=tile,
    )
    assert collect_sorted(
        clusters_df, "doc_id", "n_links", "component_id", "n_shingles", "kept"
    ) == [
        (doc_id, n_links, root, len(sets[doc_id]), doc_id == root)
        for doc_id, n_links, root in expected
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    words = random_words(20)
    long_text = random_text(60_000, 1)
    texts = [
        *map(" ".join, (words, words[:17], words[4:])),
        long_text,
        f"{long_text} more",
        f"{long_text} {random_text(30_000, 2)}",
    ]
    clusters_df = cluster_by_jaccard(documents(*texts), shingle_words=1, threshold=0.85)
    assert collect_sorted(clusters_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]


def test_large_near_duplicate_group_is_clustered_without_generating_all_pairs(
    monkeypatch,
):
    tile_pair_dfs = []
    original_tile_pairs = jaccard._tile_pairs
    monkeypatch.setattr(
        jaccard,
        "_tile_pairs",
        lambda *args: tile_pair_dfs.append(original_tile_pairs(*args))
        or tile_pair_dfs[0],
    )
    words = random_words(200)
    near_duplicates = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(3000)
    ]
    clusters_df = cluster_by_jaccard(
        documents(*near_duplicates, " ".join(words[:180])), tile_shingles=10_000
    )
    assert collect_sorted(clusters_df.groupBy("component_id", "n_links").count()) == [
        (0, 3000, 3001)
    ]
    assert tile_pair_dfs[0].count() < 5 * 3000


def test_handles_null_and_duplicate_ids_and_column_name_collisions():
    rows = [
        (None, "a b", 0),
        *[(5, "A  b", 1)] * 2,
        (5, "other", 2),
        (7, "a b", 3),
        (None, None, 4),
        (8, "", 5),
    ]
    docs = make_df("doc_id long, text string, key int", *rows).selectExpr(
        "*", "key AS kept", "key AS count"
    )
    assert collect_sorted(
        cluster_by_jaccard(docs), "doc_id", "component_id", "n_links"
    ) == sort_rows(
        [
            (None, 5, 3),
            (5, 5, 3),
            (5, 5, 3),
            (5, 5, 0),
            (7, 5, 3),
            (None, None, 0),
            (8, 8, 0),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted(
        deduplicated_df, "key"
    ) == [(1,), (2,), (4,), (5,)]


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert cluster_by_jaccard(documents()).count() == 0
    with pytest.raises(ConfigError):
        cluster_by_jaccard(documents("a"), threshold=0)


def test_connected_components_on_shuffled_chain_and_star_graphs():
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 150), 200)
    ]
    assert (
        collect_sorted(connected_components(make_df("a long, b long", *edges)))
        == expected
    )
