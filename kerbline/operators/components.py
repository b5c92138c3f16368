"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration reseeds the hash and merges every node into the lowest-hash node in its
neighbourhood. The graph shrinks by a constant factor, so even a chain needs only a logarithmic
number of iterations.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize

# Number of merge pointers followed from each node per iteration.
_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as ``component``."""
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in itertools.count():
        mapping = materialize(_find_merge_targets(edges, seed))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).where(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("first"),
    )
    one_hop = materialize(
        endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))
    )
    targets = one_hop
    for _ in range(_HOPS - 1):
        targets = _relabel_nodes(targets, "component", one_hop)
    return targets


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one.

    Most nodes of a large component end up with the same target, which becomes a hot join key.
    """
    joined = join_lookup(
        df, mapping.select("node", "component").toDF(column, "_into"), [column]
    )
    return joined.withColumn(column, F.coalesce("_into", column)).select(*df.columns)
