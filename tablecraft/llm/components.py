"""Group linked rows into duplicate clusters using connected components, the final step of both similarity joins.

A join operates on *nodes*, each representing all rows with identical content. Tasks do not return individual
links, whose number is quadratic in the size of a near-duplicate group. They return *link results*: for each
linked node, the root of its task-local component and the number of rows it links to within that task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import DataType, LongType, StructType

from tablecraft.llm.frames import stored
from tablecraft.operators.keys import prepare_skew_join_lookup


def link_results_schema(node_type: DataType) -> StructType:
    """Return the output schema of :meth:`LinkAccumulator.findings` for the given node type."""
    return (
        StructType()
        .add("node", node_type.toNullable())
        .add("root", node_type.toNullable())
        .add("links", LongType())
    )


class LinkAccumulator:
    """Accumulates the links found by one task into a union-find forest and per-node link counts."""

    def __init__(self, nodes: pa.ChunkedArray, copies: np.ndarray):
        self._nodes = nodes
        self._copies = copies
        self._roots = np.arange(len(copies))
        self._links = np.zeros(len(copies), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at the given indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def findings(self) -> pa.Table:
        linked_indices = np.flatnonzero(self._links)
        nodes = self._nodes.take(linked_indices)
        roots = self._nodes.take(self._roots[linked_indices])
        return pa.table(
            {"node": nodes, "root": roots, "links": self._links[linked_indices]}
        )


def get_clique_link_results(members: DataFrame) -> DataFrame:
    """Return link results for nodes known to be fully connected within their ``clique``, without generating pairs."""
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return members.join(prepare_skew_join_lookup(totals), "clique").selectExpr(
        "node", "root", "total - copies AS links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected two-column edge list with the minimum node of its component as ``root``.

    Root nodes are omitted. Iterations alternate the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", so a chain of n nodes converges in about log n iterations.
    Each step is an aggregation and a splittable join, so no task has to collect all of a node's neighbours.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        edges = stored(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def assign_duplicate_clusters(members: DataFrame, link_results: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to the rows of a similarity join.

    ``members`` holds each row's ``key``, its representative ``node`` and that node's number of ``copies``.
    """
    link_results = stored(link_results, "findings")
    nodes = (
        link_results.drop("root")
        .unionByName(
            connected_components(link_results.select("node", "root")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    root = coalesce("root", "node")
    cluster_columns = {
        "n_links": col("copies") - 1 + coalesce("links", lit(0)),
        "component_id": root["id"],
        "kept": root == col("key"),
    }
    return (
        members.join(prepare_skew_join_lookup(nodes), "node", "left")
        .withColumns(cluster_columns)
        .drop("node", "copies", "links", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS has_root), struct(root AS node, false AS has_root)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return prepare_skew_join_lookup(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return edges.join(_get_min_roots(edges), "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
