"""Cluster near-duplicate embeddings with an exact cosine self-join based on the subspace pigeonhole principle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    exists,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.arrays import (
    from_byte_buffer,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    to_byte_buffer,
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
    column,
    apply_in_chunks,
    row_key,
    stored,
)
from tablecraft.llm.subspaces import NO_CLIQUE, SubspaceIndex
from tablecraft.operators.keys import prepare_skew_join_lookup

_CELL_KEY = ("dimension", "block", "leaf")
_TILE_KEY = (*_CELL_KEY, "visiting", "residing")
_ROUTE_SCHEMA = "dimension int, packed binary, clique int, cells array<struct<block int, leaf int, is_home boolean>>"
_QUERY_TO_INDEX_RATIO = 4
_VALUES_PER_CELL = 1 << 21


def cluster_by_cosine(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_dims: int = 8,
    cell_rows: int = 1 << 15,
    sample_values: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster all vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Identical vectors are deduplicated before the join. The distinct vectors are rotated and split into blocks of
    ``block_dims`` coordinates. Each block is range-joined in cells of about ``cell_rows`` vectors, or fewer if a
    cell would otherwise exceed two million values. Each task searches its cell with a k-d tree and verifies every
    candidate pair on the full vectors. Cell boundaries and the centers of large near-duplicate groups are fitted
    on a sample of at most ``sample_values`` values, and skewed cells are split across multiple tasks. These
    settings and the seed only affect how the work is partitioned: no link is ever missed.

    Returns one row per input row, with its id, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it is the component's
    representative). Other columns are ignored. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked, and neither are vectors of different dimensions. Rows with null or
    duplicate ids are processed normally, but a null id represents a component only if it has no non-null id.
    """
    if not -1 <= min_cosine <= 1 or min(block_dims, cell_rows) < 1:
        raise ConfigError(
            "the cosine must lie in [-1, 1], and blocks and cells cannot be empty"
        )
    vector = column(vector_column)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    rows = embeddings.select(
        row_key(id_column, vector).alias("key"), when(is_valid, vector).alias("vector")
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    nodes = stored(
        valid_rows.groupBy("vector").agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        ),
        "vectors",
    )

    spaces = {
        sample.shape[1]: SubspaceIndex(
            sample,
            count * _cell_load_per_vector(sample.shape[1], cell_rows),
            min_cosine,
            block_dims,
            seed,
        )
        for count, sample in _sample_by_dimension(nodes, sample_values)
    }
    route = apply_in_chunks(
        partial(_route_vectors, spaces=spaces), col("vector"), _ROUTE_SCHEMA, 1 << 17
    ).alias("route")
    routed = nodes.select(
        "node", "copies", monotonically_increasing_id().alias("number"), route
    )
    routed = stored(routed.select("node", "copies", "number", "route.*"), "routes")
    tiles = _tiles(routed, cell_rows).groupBy(*_TILE_KEY, "tile")
    link_results = tiles.applyInArrow(
        lambda tile: _join_tile(tile, spaces),
        link_results_schema(rows.schema["key"].dataType),
    )
    clique_members = routed.filter(col("clique") != NO_CLIQUE).withColumn(
        "clique", struct("dimension", "clique")
    )
    link_results = link_results.unionByName(get_clique_link_results(clique_members))
    clusters = assign_duplicate_clusters(_members(rows, nodes), link_results)
    return clusters.select(
        col("key.id").alias(id_column), "n_links", "component_id", "kept"
    )


def _members(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``node`` and ``copies``. A unique vector is its own node and skips the join."""
    duplicates = nodes.filter("copies > 1")
    duplicate_hashes = broadcast_if_small(
        duplicates.select(col("node.content").alias("repeated"))
    )
    return (
        rows.join(duplicate_hashes, col("key.content") == col("repeated"), "left_semi")
        .join(prepare_skew_join_lookup(duplicates), "vector")
        .select("key", "node", "copies")
        .union(nodes.filter("copies = 1").select("node", "node", "copies"))
        .union(rows.filter("vector IS NULL").selectExpr("key", "key", "1"))
    )


def _cell_load_per_vector(dimension: int, cell_rows: int) -> float:
    """Return the fraction of a cell's capacity that one vector uses."""
    return max(1 / cell_rows, dimension / _VALUES_PER_CELL)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def _sample_by_dimension(
    nodes: DataFrame, sample_values: int
) -> list[tuple[int, np.ndarray]]:
    """Return the vector count and a sample matrix for each distinct dimension."""
    counts = dict(nodes.groupBy(F.size("vector")).count().collect())
    fraction = min(
        1.0,
        sample_values
        / max(1, sum(dimension * count for dimension, count in counts.items())),
    )
    is_sampled = pmod(xxhash64("node"), lit(1 << 40)) < fraction * (1 << 40)
    sample = (
        nodes.filter(is_sampled)
        .select("vector")
        .limit(sample_values // max(counts, default=1))
    )
    vectors = sample.toArrow()["vector"].combine_chunks()
    return [
        (count, _to_matrix(vectors.filter(get_lengths(vectors) == size), size))
        for size, count in counts.items()
    ]


def _route_vectors(
    vectors: pa.Array, spaces: Mapping[int, SubspaceIndex]
) -> pa.StructArray:
    """Assign each vector its clique and cells, and pack it as binary, which Spark copies faster than an array."""
    dimensions = get_lengths(vectors)
    cliques = np.empty(len(vectors), np.int32)
    assignments = []
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        matrix = _to_matrix(vectors.take(indices), dimension)
        cliques[indices] = spaces[dimension].cliques(matrix)
        for block, rows, leaves, is_home in spaces[dimension].cells(matrix):
            assignments.append(
                (indices[rows], np.full(len(rows), block, np.int32), leaves, is_home)
            )
    rows, blocks, leaves, is_home = map(np.concatenate, zip(*assignments, strict=True))
    cells = records(block=blocks, leaf=leaves, is_home=is_home).take(
        np.argsort(rows, kind="stable")
    )
    values = vectors.flatten().to_numpy()
    return records(
        dimension=dimensions,
        packed=from_byte_buffer(
            values, lengths_to_offsets(dimensions) * values.itemsize
        ).cast(pa.binary()),
        clique=cliques,
        cells=build_list_array(cells, lengths_to_offsets(np.bincount(rows))),
    )


def _tiles(routed: DataFrame, cell_rows: int) -> DataFrame:
    """Partition each cell into grids of tiles for a fragment-and-replicate join.

    Each query vector (``is_visitor``) is replicated across one grid row, and each indexed vector (``is_resident``)
    across one grid column. A clique that exceeds a cell's capacity forms its own join side in that cell, and all
    other vectors share one side. A cell has one grid per pair of query (``visiting``) and index (``residing``)
    sides, except where a clique would only be joined with itself.
    """
    assignments = routed.selectExpr("* EXCEPT (cells)", "inline(cells)")
    load = greatest(lit(1 / cell_rows), col("dimension") / _VALUES_PER_CELL)
    sides = (
        assignments.groupBy(*_CELL_KEY, "clique")
        .agg(F.count("*").alias("visitors"), count_if("is_home").alias("residents"))
        .groupBy(
            *_CELL_KEY,
            when(col("visitors") * load > 1, col("clique"))
            .otherwise(NO_CLIQUE)
            .alias("side"),
        )
        .agg(
            ceil(F.sum("visitors") * load / _QUERY_TO_INDEX_RATIO).alias("height"),
            ceil(F.sum("residents") * load / 2).alias("width"),
            collect_list("clique").alias("cliques"),
        )
    )
    index_sides = sides.selectExpr(
        *_CELL_KEY, "side AS residing", "width", "cliques AS hosts"
    ).filter("width > 0")
    grids = (
        sides.selectExpr(*_CELL_KEY, "side AS visiting", "height", "cliques AS guests")
        .join(index_sides, list(_CELL_KEY))
        .filter(f"visiting != residing OR visiting = {NO_CLIQUE}")
        .selectExpr("*", "explode(array_union(guests, hosts)) AS clique")
        .selectExpr(
            *(*_TILE_KEY, "height", "width", "clique"),
            *(
                "array_contains(guests, clique) AS is_guest",
                "array_contains(hosts, clique) AS is_host",
            ),
        )
    )
    row_tiles = "if(own_row IS NULL, array(), transform(sequence(0, width - 1), other -> own_row * width + other))"
    column_tiles = "if(own_column IS NULL, array(), sequence(own_column, height * width - 1, width))"
    return (
        assignments.join(
            broadcast_if_small(stored(grids, "grids")), [*_CELL_KEY, "clique"]
        )
        .withColumn(
            "own_row", expr("if(is_guest, pmod(xxhash64(number), height), NULL)")
        )
        .withColumn(
            "own_column",
            expr("if(is_host AND is_home, pmod(xxhash64(number), width), NULL)"),
        )
        .selectExpr("*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile")
        .selectExpr(
            *(
                *_TILE_KEY,
                "tile",
                "number",
                "node",
                "copies",
                "packed",
                "clique",
                "is_home",
            ),
            "tile div width <=> own_row AS is_visitor",
            "tile % width <=> own_column AS is_resident",
        )
    )


def _join_tile(tile: pa.Table, spaces: Mapping[int, SubspaceIndex]) -> pa.Table:
    """Return the link results for one tile.

    Two vectors with the same home cell match in both directions, so only the match whose query has the smaller
    ``number`` is counted.
    """
    dimension = tile["dimension"][0].as_py()
    block = tile["block"][0].as_py()
    vector_ids = tile["number"].to_numpy()
    packed, offsets = to_byte_buffer(tile["packed"].combine_chunks())
    vectors = packed.view(f"f{offsets[1] // dimension}").reshape(-1, dimension)
    is_replica = ~tile["is_home"].to_numpy()
    query_rows, index_rows = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("is_visitor", "is_resident")
    )
    accumulator = LinkAccumulator(tile["node"], tile["copies"].to_numpy())
    for left, right in spaces[dimension].links(
        block, vectors, tile["clique"].to_numpy(), query_rows, index_rows
    ):
        keep_mask = is_replica[left] | (vector_ids[left] < vector_ids[right])
        accumulator.add(left[keep_mask], right[keep_mask])
    return accumulator.findings()
