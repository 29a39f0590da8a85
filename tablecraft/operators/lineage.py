"""Lineage queries over a warehouse's dependency graph, supporting any depth and cycles.

``refs_df`` has one row per reference: ``relation_id`` reads from ``upstream_id``. The graph is traversed one
hop at a time with joins. Each hop is checkpointed to shared storage, which keeps query plans short and means
that losing an executor never restarts the traversal. Only a row count per hop is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, expr, lit

from tablecraft.operators.keys import prepare_skew_join_lookup
from tablecraft.session import checkpoint_with_metrics

# Broadcast up to this many rows (about 30 MB with at most three numeric columns); shuffle larger inputs.
_BROADCAST_ROWS = 500_000
# Compact the visited set at this interval, so that a deep traversal does not reread ever more checkpoints.
_HOPS_PER_COMPACTION = 12


def compute_build_levels(relations_df: DataFrame, refs_df: DataFrame) -> DataFrame:
    """Return each relation's topological ``build_level`` and whether it is ``blocked``.

    A relation with no dependencies has level 0. Any other is one level above its highest upstream
    relation. A relation in or downstream of a cycle is blocked and has a null level. References to
    unknown relations are ignored, as are self-references such as those of incremental models.
    """
    ids_df = relations_df.select("relation_id")
    pending_df, pending_count = _checkpoint_and_count(
        refs_df.filter("relation_id != upstream_id")
        .distinct()
        .join(ids_df, "relation_id", "left_semi")
        .join(ids_df.toDF("upstream_id"), "upstream_id", "left_semi")
    )
    # Each iteration resolves the edges whose upstream has no pending dependencies. Edges that never resolve are blocked.
    level_dfs = [ids_df.selectExpr("relation_id", "0 AS level", "false AS blocked")]
    while pending_count:
        unbuilt_df = pending_df.selectExpr("relation_id AS upstream_id")
        unbuilt_df = _broadcast_if_small(
            unbuilt_df, pending_count
        ) or prepare_skew_join_lookup(unbuilt_df.distinct())
        remaining_df, remaining_count = _checkpoint_and_count(
            pending_df.join(unbuilt_df, "upstream_id", "left_semi")
        )
        is_blocked = remaining_count == pending_count
        level_dfs.append(
            pending_df.select("relation_id", lit(len(level_dfs)), lit(is_blocked))
        )
        pending_df = remaining_df
        pending_count = 0 if is_blocked else remaining_count
    return (
        reduce(DataFrame.union, level_dfs)
        .groupBy("relation_id")
        .agg(F.max("level").alias("level"), bool_or("blocked").alias("blocked"))
        .selectExpr("relation_id", "if(blocked, NULL, level) AS build_level", "blocked")
    )


def find_downstream_relations(refs_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return every relation that depends, directly or transitively, on a relation in ``origins_df``.

    The output has ``relation_id``, ``n_reached`` (the number of distinct origins it depends on) and ``min_hops``.
    """
    direct_refs_df = refs_df.join(
        origins_df.selectExpr("relation_id AS upstream_id"), "upstream_id", "left_semi"
    )
    return (
        _spread(direct_refs_df, refs_df)
        .groupBy("relation_id")
        .agg(expr("sum(bit_count(bits)) AS n_reached"), F.min("hops").alias("min_hops"))
    )


def resolve_view_bases(relations_df: DataFrame, refs_df: DataFrame) -> DataFrame:
    """Resolve each view to its base tables, following references through nested views.

    The output has ``view_id``, ``base_id``, the minimum number of ``hops``, and ``is_missing``,
    which is true for a base table that is not in ``relations_df``.
    """
    views_df = relations_df.filter("is_view").select("relation_id")
    upstream_df = relations_df.selectExpr(
        "relation_id AS upstream_id", "is_view AS reads_view"
    )
    view_refs_df = refs_df.join(views_df, "relation_id", "left_semi").join(
        upstream_df, "upstream_id", "left"
    )
    reachable_df = _spread(
        view_refs_df.filter("reads_view IS NOT TRUE"), view_refs_df.filter("reads_view")
    )
    set_bits_sql = "filter(sequence(0, 63), place -> bit_get(bits, place) = 1)"
    return (
        reachable_df.selectExpr(
            "relation_id AS view_id",
            "word",
            "hops",
            f"explode({set_bits_sql}) AS place",
        )
        .selectExpr("view_id", "shiftleft(word, 6) + place AS upstream_id", "hops")
        .join(upstream_df, "upstream_id", "left")
        .selectExpr(
            "view_id",
            "upstream_id AS base_id",
            "hops",
            "reads_view IS NULL AS is_missing",
        )
    )


def _spread(direct_refs_df: DataFrame, refs_df: DataFrame) -> DataFrame:
    """Propagate the upstream ids in ``direct_refs_df`` downstream along ``refs_df``, breadth first.

    Ids are packed into bitsets of 64 consecutive ids per row: id ``n`` is bit ``n & 63`` of ``bits``
    for ``word`` ``n >> 6``. Each id appears once per relation, in the row with its minimum ``hops``.
    """
    edges_df, edge_count = _checkpoint_and_count(
        refs_df.selectExpr("relation_id AS reader", "upstream_id").distinct()
    )
    frontier_df, frontier_count = _checkpoint_and_count(
        direct_refs_df.groupBy(
            "relation_id", expr("shiftright(upstream_id, 6) AS word")
        ).agg(expr("bit_or(shiftleft(1L, int(upstream_id & 63))) AS bits"))
    )
    frontiers, visited_df = [frontier_df], frontier_df
    while frontier_count and edge_count:
        upstream_df = frontier_df.toDF("upstream_id", "word", "bits")
        candidates_df = edges_df.join(
            _broadcast_if_small(upstream_df, frontier_count) or upstream_df,
            "upstream_id",
        )
        frontier_df, frontier_count = _checkpoint_and_count(
            candidates_df.selectExpr(
                "reader AS relation_id", "word", "bits AS offered", "0L AS known"
            )
            .union(visited_df.selectExpr("relation_id", "word", "0L", "bits"))
            .groupBy("relation_id", "word")
            .agg(expr("bit_or(offered) & ~bit_or(known) AS bits"))
            .filter("bits != 0")
        )
        frontiers.append(frontier_df)
        visited_df = visited_df.union(frontier_df)
        if len(frontiers) % _HOPS_PER_COMPACTION == 0:
            visited_df, _ = _checkpoint_and_count(
                visited_df.groupBy("relation_id", "word").agg(
                    expr("bit_or(bits) AS bits")
                )
            )
    hop_dfs = (
        df.selectExpr("*", f"{hop} AS hops") for hop, df in enumerate(frontiers, 1)
    )
    return reduce(DataFrame.union, hop_dfs)


def _checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, count="count(*)")
    return checkpointed_df, metrics["count"]


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame | None:
    return broadcast(rows) if count <= _BROADCAST_ROWS else None
