"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing near its root, where every bit is set. Spark therefore first
splits the corpus, without losing any match, into blocks that are small unless they really contain many
near-duplicates. The trees are built and traversed per block:

1. Filter out documents that share too few shingles with the rest of the corpus to match anything.
2. Assign each remaining set to the blocks of its rarest shingles, one of which matching sets must share.
3. Split the blocks into tiles of bounded size, and join each pair of tiles with one dual-tree traversal.

The trees prune pairs by an upper bound on their overlap. Blocks that span many tiles also accept pairs by a lower
bound: sets close enough to the block's common core form a clique, whose links are counted but never materialized.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.arrays import (
    EncodedWords,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    records,
)
from tablecraft.llm.components import (
    LinkAccumulator,
    get_clique_link_results,
    link_results_schema,
    assign_duplicate_clusters,
)
from tablecraft.llm.frames import (
    broadcast_if_small,
    apply_in_chunks,
    row_key,
    stored,
    text_or_empty,
)
from tablecraft.llm.signature_tree import SignatureTree, build_shared_token_bitmaps
from tablecraft.operators.keys import prepare_skew_join_lookup
from tablecraft.session import make_unique_name

TILE_SHINGLES = 1 << 19
_MAX_SETS_PER_TILE = 1024
_EXTRA_PROBE_FRACTION = Fraction(1, 8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking all pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash.
    ``tile_shingles`` bounds per-task memory and does not affect the result.

    Returns one row per input row: its id, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows it matches) and ``kept`` (whether it represents its component).
    Other columns are ignored. A text shorter than ``shingle_words`` is a single shingle; a null or blank text has
    no shingles and matches nothing. Duplicate rows match each other. Rows with null or duplicate ids are processed
    like any other, and a null id represents a component only if the component has no non-null id.
    """
    clusters = _compute_clusters(
        docs, shingle_words, threshold, id_column, text_column, tile_shingles
    )
    return clusters.select(
        col("key.id").alias(id_column), "n_shingles", "component_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_jaccard` cluster, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        _compute_clusters(
            docs, shingle_words, threshold, id_column, text_column, TILE_SHINGLES
        )
        .groupBy("key", "kept")
        .count()
    )
    key_counts = stored(key_counts.filter("NOT kept OR count > 1"), "duplicates")
    key_column = make_unique_name("_key")
    keys_to_drop = broadcast_if_small(
        key_counts.filter("NOT kept").select(col("key").alias(key_column))
    )
    retained = docs.withColumn(
        key_column, row_key(id_column, text_or_empty(text_column))
    ).join(keys_to_drop, key_column, "left_anti")
    has_duplicate_rows = not key_counts.filter("kept").isEmpty()
    return (
        retained.dropDuplicates([key_column]) if has_duplicate_rows else retained
    ).drop(key_column)


def _compute_clusters(
    docs: DataFrame,
    shingle_words: int,
    min_similarity: float,
    id_column: str,
    text_column: str,
    tile_shingles: int,
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    text = text_or_empty(text_column)
    texts = docs.select(row_key(id_column, text).alias("key"), text.alias("text"))

    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, threshold=threshold
    )
    signatures = texts.select(
        "key",
        monotonically_increasing_id().alias("row"),
        apply_in_chunks(
            signature_fn,
            col("text"),
            "n_shingles long, digest binary, probes array<long>",
        ).alias("outline"),
    )
    signatures = stored(signatures.select("key", "row", "outline.*"), "outlines")
    nodes = signatures.groupBy("digest").agg(
        F.min("key").alias("node"),
        F.count("*").alias("copies"),
        F.min("row").alias("row"),
    )
    nodes = stored(nodes, "nodes")
    sets = _get_candidate_sets(texts, signatures, nodes, shingle_words, threshold)
    members = signatures.join(nodes, "digest").selectExpr(
        "key",
        "n_shingles",
        "if(n_shingles > 0, node, key) AS node",
        "if(n_shingles > 0, copies, 1) AS copies",
    )
    return assign_duplicate_clusters(
        members, _find_links(sets, threshold, tile_shingles)
    )


def _get_candidate_sets(
    texts: DataFrame,
    signatures: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return ``row``, ``node``, ``copies`` and all ``shingles`` for each node that passes the prefix filter."""
    distinct_signatures = signatures.join(
        broadcast_if_small(nodes.select("row")), "row", "left_semi"
    )
    candidates = stored(
        nodes.join(_find_candidate_rows(distinct_signatures, threshold), "row").drop(
            "digest"
        ),
        "suspects",
    )
    shingles = apply_in_chunks(
        partial(_hash_shingles, shingle_words=shingle_words), col("text"), "array<long>"
    )
    sets = texts.join(broadcast_if_small(candidates), col("key") == col("node"))
    sets = stored(
        sets.select("row", "node", "copies", shingles.alias("shingles")), "sets"
    )
    # Rows with the same id and text share a join key, so their node is matched more than once.
    return sets.dropDuplicates(["row"]) if sets.count() > candidates.count() else sets


def _find_links(sets: DataFrame, threshold: Fraction, tile_shingles: int) -> DataFrame:
    """Return the combined link results of the tile joins and the cliques."""
    blocking_keys = stored(_assign_blocking_keys(sets, threshold), "neighbourhoods")
    # Fraction of a tile that each set occupies, quantized to a power-of-two step so that sums are exact in any order.
    load = (
        least(
            ceil(col("size") * _MAX_SETS_PER_TILE / tile_shingles),
            lit(_MAX_SETS_PER_TILE),
        )
        / _MAX_SETS_PER_TILE
    )
    block_assignments = blocking_keys.select(
        "row", "hubs", load.alias("load"), explode("hubs").alias("hub")
    )
    cliques = _find_cliques(sets, block_assignments, threshold)
    return (
        _tile_pairs(
            sets, block_assignments.join(cliques.select("row", "clique"), "row", "left")
        )
        .groupBy("hub", "first_tile", "second_tile")
        .applyInArrow(
            lambda pair: _join_tiles(pair, threshold),
            link_results_schema(sets.schema["node"].dataType),
        )
        .unionByName(get_clique_link_results(cliques))
    )


def _ceil_fraction(
    size: Column | np.ndarray, fraction: Fraction
) -> Column | np.ndarray:
    """Compute ``ceil(size * fraction)`` using integer arithmetic."""
    scaled = size * fraction.numerator + (fraction.denominator - 1)
    if isinstance(size, Column):
        return call_function("div", scaled, lit(fraction.denominator))
    return scaled // fraction.denominator


def _hash_shingles(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = EncodedWords.of(texts)
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded, offsets = words.padded(word_hashes, shingle_words)
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for position in range(shingle_words):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + padded[
            position : position + len(hashes)
        ]
    counts = np.diff(words.offsets)
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    sets = []
    for start, count in zip(offsets[:-1].tolist(), counts.tolist(), strict=True):
        sorted_hashes = np.sort(hashes[start : start + count].view(np.int64))
        is_first = np.ones(count, bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        sets.append(sorted_hashes[is_first])
    return build_list_array(
        np.concatenate(sets),
        lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
    )


def _compute_signatures(
    texts: pa.Array, shingle_words: int, threshold: Fraction
) -> pa.StructArray:
    """Return each shingle set's size, digest and probes (its smallest hashes, for :func:`_find_candidate_rows`)."""
    sets = _hash_shingles(texts, shingle_words)
    hashes = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    min_overlap = _ceil_fraction(sizes, threshold)
    n_probes = sizes - min_overlap + _ceil_fraction(min_overlap, _EXTRA_PROBE_FRACTION)
    is_probe = np.arange(len(hashes)) < np.repeat(offsets[:-1] + n_probes, sizes)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return records(
        n_shingles=sizes,
        digest=pa.array(digests),
        probes=build_list_array(hashes[is_probe], lengths_to_offsets(n_probes)),
    )


def _find_candidate_rows(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply a prefix filter to the signatures of distinct sets, and return the rows that may have a match.

    A set's probes are its smallest hashes: as many as a matching set may lack, plus some extra probes. Two matching
    sets therefore share at least as many probes as the smaller set has extra probes. A set that shares fewer
    probes than that with all other sets combined cannot have a match.
    """
    unique_probe_counts = (
        signatures.select("row", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.count("*").alias("holders"), F.min("row").alias("row"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    size = col("n_shingles")
    min_overlap = _ceil_fraction(size, threshold)
    n_shared = (
        size
        - min_overlap
        + _ceil_fraction(min_overlap, _EXTRA_PROBE_FRACTION)
        - coalesce("private", lit(0))
    )
    min_shared = _ceil_fraction(
        _ceil_fraction(min_overlap, threshold), _EXTRA_PROBE_FRACTION
    )
    return (
        signatures.join(unique_probe_counts, "row", "left")
        .filter((size > 0) & (n_shared >= min_shared))
        .select("row")
    )


def _assign_blocking_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign blocking keys (``hubs``) to each set, such that matching sets share at least one.

    With shingles ordered from rare to frequent, the rarest shingle that two matching sets share is followed, in
    each, by the rest of their overlap. A shingle's key is the smallest ``row`` that contains it, so the many shingles
    shared by near-duplicates map to few blocks, and boilerplate maps to none unless it makes up most of a text.
    """
    exploded = sets.select(
        "row",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("row").alias("hub"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("row").orderBy(desc("holders"), desc("hub"))
    return (
        exploded.join(stored(shared_shingles, "shingles"), "shingle")
        .groupBy("row", "size", "holders", "hub")
        .count()
        .withColumn("following", F.sum("count").over(frequency_window))
        .filter(col("following") >= _ceil_fraction(col("size"), threshold))
        .groupBy("row", "size")
        .agg(collect_set("hub").alias("hubs"))
    )


def _find_cliques(sets: DataFrame, places: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that are guaranteed to match every other set in their ``clique``.

    ``places`` has one row per set and block. A set can only join the clique of its largest block, whose core is the
    shingles found in a majority of that clique's candidates. Two sets with a and b of the c core shingles share at
    least a + b - c, so each must contribute its half of the overlap that a match requires:
    (a - c / 2) * (1 + threshold) >= threshold * size.
    """
    large_blocks = (
        places.groupBy("hub").agg(F.sum("load").alias("crowd")).filter("crowd > 1")
    )
    clique_assignments = (
        places.join(prepare_skew_join_lookup(large_blocks), "hub")
        .groupBy("row")
        .agg(expr("max_by(hub, crowd) AS clique"))
    )
    clique_assignments = stored(clique_assignments, "crowds")
    candidates = sets.join(broadcast_if_small(clique_assignments), "row")
    cores = (
        candidates.select("clique", explode("shingles").alias("shingle"))
        .groupBy("clique", "shingle")
        .agg(F.count("*").alias("holders"))
        .join(
            prepare_skew_join_lookup(clique_assignments.groupBy("clique").count()),
            "clique",
        )
        .filter("2 * holders > count")
        .groupBy("clique")
        .agg(collect_list("shingle").alias("core"))
    )
    core_margin = (
        2 * F.size(array_intersect("shingles", "core")) - F.size("core")
    ).cast("long")
    min_scaled_margin = 2 * threshold.numerator * F.size("shingles").cast("long")
    is_member = (
        core_margin * (threshold.numerator + threshold.denominator) >= min_scaled_margin
    )
    members = candidates.join(prepare_skew_join_lookup(cores), "clique").filter(
        is_member
    )
    return stored(members.select("row", "node", "copies", "clique"), "cliques")


def _tile_pairs(sets: DataFrame, places: DataFrame) -> DataFrame:
    """Replicate each set to every tile pair that includes its own tile, in each of its blocks.

    ``places`` has one row per set and block. A block's last tiles are reserved for its largest clique, and are
    paired only with the ``open`` tiles before them.
    """
    block_stats = (
        places.groupBy("hub", "clique")
        .agg(F.count("*").alias("members"), F.sum("load").alias("load"))
        .withColumn("clique_load", expr("if(clique IS NULL, 0, load)"))
        .groupBy("hub")
        .agg(
            expr("sum(members) AS members"),
            expr("max(struct(clique_load, clique)).clique AS largest"),
            expr("ceil(sum(load) - max(clique_load)) AS open"),
            expr("ceil(max(clique_load)) AS closed"),
        )
        .filter("members > 1 AND open > 0")
    )
    tile_assignments = places.join(
        prepare_skew_join_lookup(block_stats), "hub"
    ).selectExpr(
        *("row", "hub", "if(clique = largest, open, open + closed) AS partners"),
        "if(clique = largest, open + pmod(xxhash64(row), closed), pmod(xxhash64(row), open)) AS tile",
        "array_compact(array_append(filter(hubs, other -> other < hub), -1 - clique)) AS met_in",
    )
    return (
        sets.join(stored(tile_assignments, "tiles"), "row")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            *(
                "hub",
                "least(tile, partner) AS first_tile",
                "greatest(tile, partner) AS second_tile",
                "tile",
            ),
            *("node", "copies", "shingles", "met_in"),
        )
    )


def _join_tiles(pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Find the links between two tiles, or within one, skipping pairs that share a clique or an earlier block."""
    sets = pair["shingles"].combine_chunks()
    bitmaps = build_shared_token_bitmaps(sets)
    sizes = get_lengths(sets)
    prior_group_bitmaps = build_shared_token_bitmaps(pair["met_in"].combine_chunks())
    tile_ids = pair["tile"].to_numpy()
    first_tile = pair["first_tile"][0].as_py()
    second_tile = pair["second_tile"][0].as_py()
    trees = {
        tile: SignatureTree(bitmaps, sizes, np.flatnonzero(tile_ids == tile))
        for tile in {first_tile, second_tile}
    }
    accumulator = LinkAccumulator(pair["node"], pair["copies"].to_numpy())
    for left, right in trees[first_tile].join(trees[second_tile], threshold):
        is_new = ~(prior_group_bitmaps[left] & prior_group_bitmaps[right]).any(axis=1)
        accumulator.add(left[is_new], right[is_new])
    return accumulator.findings()
