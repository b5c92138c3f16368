"""Route each set in a similarity join to the other shards it must be compared against.

``residents`` has the columns ``node``, ``size``, ``prefix`` and the assigned ``shard``, whose upper
bits encode the length partition. Each routing function returns one row per routed ``node`` with its
``size`` and target shards (``hosts``).

Counting links requires comparing all sets that share a prefix token. Finding connected components
takes fewer comparisons: a sampling pass connects the shards of a large cluster through a few
representatives, after which only sets from different components are compared. Sampling affects how
much work remains, but never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize

PARTITION_SHIFT = 40


def route_all_candidates(residents: DataFrame) -> DataFrame:
    """Route sets so that every cross-shard candidate pair is compared exactly once."""
    postings = _postings(residents)
    routes = postings.groupBy("token").agg(F.collect_set("shard").alias("hosts"))
    return _route_postings(
        postings, routes.where(F.size("hosts") > 1), _filter_later_shards("hosts")
    )


def route_sample_candidates(residents: DataFrame) -> DataFrame:
    """Route one set per token and shard to that token's last shard in each length partition."""
    representatives = materialize(
        _postings(residents)
        .groupBy("token", "shard")
        .agg(F.min(F.struct("node", "size")).alias("scout"))
        .select("token", "shard", "scout.*")
    )
    routes = (
        representatives.groupBy("token", _get_length_partition("shard"))
        .agg(F.max("shard").alias("host"), F.count("*").alias("shards"))
        .groupBy("token")
        .agg(F.collect_set("host").alias("hosts"), F.sum("shards").alias("shards"))
    )
    return _route_postings(
        representatives,
        routes.where("shards > 1").drop("shards"),
        _filter_later_shards("hosts"),
    )


def route_cross_component_candidates(
    residents: DataFrame, roots: DataFrame
) -> DataFrame:
    """Route sets so that every cross-shard candidate pair with different roots is compared.

    ``roots`` maps ``node`` to ``root``; a missing node is its own root. For each token, the
    component with the most sets containing it is not routed, so the other sets are also routed to
    that component's earlier shards.
    """
    with_roots = residents.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    postings = _postings(with_roots, "root")
    largest_component = F.max(F.struct("count", "root"))["root"]
    cross_component_tokens = materialize(
        postings.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(largest_component.alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
        .drop("components")
    )
    candidates = join_lookup(
        postings,
        cross_component_tokens,
        ["token"],
        "inner",
        drawn_from=_postings(residents),
    )
    in_largest_component = F.col("root") == F.col("largest")
    routes = candidates.groupBy("token").agg(
        F.collect_set("shard").alias("hosts"),
        F.collect_set(F.when(in_largest_component, F.col("shard"))).alias("staying"),
    )
    target_shards = F.concat(
        F.filter("staying", lambda target: target < F.col("shard")),
        _filter_later_shards("hosts"),
    )
    return _route_postings(
        candidates.where(~in_largest_component),
        routes.where(F.size("hosts") > 1),
        target_shards,
    )


def _postings(residents: DataFrame, *extra_cols: str) -> DataFrame:
    return residents.select(
        "node", "size", "shard", *extra_cols, F.explode("prefix").alias("token")
    )


def _get_length_partition(shard: Column | str) -> Column:
    return F.shiftright(shard, PARTITION_SHIFT)


def _filter_later_shards(shards_col: str) -> Column:
    return F.filter(shards_col, lambda target: target > F.col("shard"))


def _route_postings(
    postings: DataFrame, routes: DataFrame, target_shards: Column
) -> DataFrame:
    """Route each posting to its token's ``target_shards`` in the same or an adjacent length partition."""
    joined = join_lookup(postings, materialize(routes), ["token"], "inner")
    eligible_shards = F.filter(
        target_shards,
        lambda target: F.abs(
            _get_length_partition(target) - _get_length_partition("shard")
        )
        <= 1,
    )
    distinct_shards = F.array_distinct(
        F.flatten(F.collect_set(F.sort_array(eligible_shards)))
    )
    return (
        joined.groupBy("node", "size")
        .agg(distinct_shards.alias("hosts"))
        .where(F.size("hosts") > 0)
    )
