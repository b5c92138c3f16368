"""Aggregate task-local links into per-row link counts and connected components.

Rows with identical content form one *node*, keyed by a hash of that content. A task that compares
nodes never emits node pairs. It emits one row per linked node, with the number of rows linked to it
in that task and the *root* of its task-local component. The local components are then merged by
alternating large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, 2014), which converge in a polylogarithmic number of passes even on a chain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize

LINK_COUNTS_SCHEMA = "node binary, links long, root binary"


class LinkCounter:
    """Tracks link counts and a union-find over a table with ``node`` and ``copies`` columns."""

    def __init__(self, nodes: pa.Table) -> None:
        self._names = nodes["node"]
        self._copies = nodes["copies"].to_numpy()
        self._links = np.zeros(len(nodes), np.int64)
        self._parents = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between row indices. Each link must be added only once across all tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            needs_merge = left != right
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def rows(self) -> pa.Table:
        """Return the nodes that have links, as a table matching :data:`LINK_COUNTS_SCHEMA`."""
        linked = np.flatnonzero(self._links)
        nodes = self._names.take(linked)
        roots = self._names.take(self._roots(linked))
        return pa.table({"node": nodes, "links": self._links[linked], "root": roots})

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents[indices]
        while (parents != (grandparents := self._parents[parents])).any():
            parents = self._parents[indices] = grandparents
        return parents


def with_components(
    members: DataFrame, link_counts: DataFrame, id_column: str
) -> DataFrame:
    """Replace the ``node`` column of ``members`` with ``n_links`` and ``component_id``.

    Rows that share a node are linked to each other, and rows with a null node have no links. A
    component's id is its smallest ``id_column`` value. ``members`` is scanned several times.
    """
    link_counts = materialize(link_counts)
    member_links = members.where("node IS NOT NULL").select(
        "node", F.lit(1).alias("links"), id_column
    )
    nodes = materialize(
        member_links.unionByName(
            link_counts.select("node", "links"), allowMissingColumns=True
        )
        .unionByName(
            find_component_roots(link_counts.select("node", "root")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            (F.sum("links") - 1).alias("n_links"),
            F.min(id_column).alias("first_id"),
            F.coalesce(F.min("root"), F.col("node")).alias("root"),
        )
        .where("n_links > 0")
    )
    component_ids = materialize(
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    linked_nodes = join_lookup(nodes, component_ids, ["root"]).select(
        "node", "n_links", "component_id"
    )
    labelled = join_lookup(members, materialize(linked_nodes), ["node"]).drop("node")
    return labelled.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", id_column),
        }
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, map each non-root node to the smallest node in its component."""
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        next_hops = _get_min_roots(edges).withColumnRenamed("node", "root")
        rewired = join_lookup(edges, next_hops, ["root"]).withColumn(
            "root", F.coalesce("least", "root")
        )
        edges = _orient_edges(rewired)
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        with_min_roots = join_lookup(edges, _get_min_roots(edges), ["node"])
        source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = _orient_edges(
            with_min_roots.select(
                source_node.alias("node"), F.col("least").alias("root")
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return materialize(edges.where("node != root").select(*endpoints).distinct())


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return degrees.where("is_leaf = 1 AND edges > 1").isEmpty()
