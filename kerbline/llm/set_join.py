"""Distributed execution of an exact Jaccard self-join over sets of 64-bit tokens.

1. Each pool of documents counts its tokens and receives the global counts of those that occur at
   least twice. With this pre-aggregation, a frequent token costs one entry per pool rather than
   one per document.
2. Identical sets are deduplicated into one node. Sets with too few shared tokens to reach the
   threshold are pruned.
3. Each remaining set is assigned to a *shard* of bounded size within its length partition, and is
   called a *resident* of that shard. Similar sets usually have the same minimum token, which
   colocates them.
4. Two sets can reach the threshold only if they are in the same or adjacent length partitions and
   share one of their rarest tokens, their *prefix*. A set is routed as a query (a *visit*) to each
   later shard with a resident that passes both filters, in batches of bounded size (*waves*).
5. Each task indexes one shard and queries it with its own residents or one wave of routed sets.

Nothing is capped or sampled, and pairs are never emitted. A large cluster of near duplicates is
spread across many tasks. Counting all its links is quadratic, but finding the cluster is not, as
sets already known to be connected need not be compared (see :mod:`kerbline.llm.shard_visits`).
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm import shard_visits
from kerbline.llm.columns import quote_identifier, unique_column_name
from kerbline.llm.inverted_lists import InvertedIndex, SearchFunction, least_overlap
from kerbline.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    find_component_roots,
    with_components,
)
from kerbline.llm.texts import (
    POOL_BYTES,
    lengths_to_offsets,
    pack_binary,
    assign_pools,
    find_run_offsets,
    text_or_empty,
    unpack_binary,
)
from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize
from kerbline.session import session_defaults

SHARD_TOKENS = 2**16

# Maps texts to a flat array of each text's sorted, distinct tokens and the per-set offsets.
SetBuilder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNTS_SCHEMA = "pool long, bucket long, keys binary, counts binary"
_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, size long, node binary, shared binary, prefix array<long>,"
    " locality long"
)
# Delete a step's shuffle files once it is materialized, without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def link_similar_sets(
    docs: DataFrame,
    build_sets: SetBuilder,
    search: SearchFunction,
    threshold: float,
    pool_bytes: int = POOL_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, set ``size``, ``n_links`` and ``component_id`` for each row of ``docs``.

    ``pool_bytes`` and ``shard_tokens`` limit per-task memory and do not affect the result.
    """
    profiles, residents = _profile_and_shard(
        docs, build_sets, threshold, pool_bytes, shard_tokens
    )
    tiles = _tiles(
        residents, shard_visits.route_all_candidates(residents), shard_tokens
    )
    members = profiles.select("doc_id", "size", "node")
    return with_components(members, _count_links(tiles, search, threshold), "doc_id")


def deduplicate_similar_sets(
    docs: DataFrame,
    build_sets: SetBuilder,
    search: SearchFunction,
    threshold: float,
    pool_bytes: int = POOL_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Keep the first row of ``docs`` in each :func:`link_similar_sets` component.

    Rows are ordered by ``doc_id`` with nulls last, then by text hash, then by their other values.
    """
    profiles, residents = _profile_and_shard(
        docs, build_sets, threshold, pool_bytes, shard_tokens
    )
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sample_tiles = _tiles(
            residents, shard_visits.route_sample_candidates(residents), shard_tokens
        )
        sample_links = materialize(_count_links(sample_tiles, search, threshold))
        roots = find_component_roots(sample_links.select("node", "root"))
        remaining_tiles = _tiles(
            residents,
            shard_visits.route_cross_component_candidates(residents, roots),
            shard_tokens,
        )
        link_counts = (
            _count_links(remaining_tiles.where("wave > 0"), search, threshold)
            .unionByName(sample_links.drop("root"), allowMissingColumns=True)
            .unionByName(roots, allowMissingColumns=True)
        )
        members = profiles.select("node", _row_key(F.col("text_hash")).alias("row"))
        representatives = with_components(members, link_counts, "row").where(
            "row = component_id"
        )
    return _deduplicate_by_key(docs, representatives.select("row").distinct())


def _row_key(text_hash: Column) -> Column:
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), text_hash.alias("hash")
    )


def _deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` for each row key in ``keys``.

    Spark drops duplicates within each task before the window's shuffle, which the join then reuses.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    tiebreaker = F.struct(
        *(quote_identifier(name) for name in docs.columns if name != "text")
    )
    dedup_window = Window.partitionBy(key_col).orderBy(F.to_json(tiebreaker))
    return (
        docs.withColumn(key_col, _row_key(F.xxhash64(text_or_empty("text"))))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .where(F.col(rank_col) == 1)
        .join(keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _profile_and_shard(
    docs: DataFrame,
    build_sets: SetBuilder,
    threshold: float,
    pool_bytes: int,
    shard_tokens: int,
) -> tuple[DataFrame, DataFrame]:
    """Return every row's profile, and the candidate nodes with their assigned shards."""
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        profiles = materialize(
            _build_profiles(docs, build_sets, _to_fraction(threshold), pool_bytes)
        )
        return profiles, materialize(_assign_shards(profiles, threshold, shard_tokens))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _build_profiles(
    docs: DataFrame, build_sets: SetBuilder, threshold: Fraction, pool_bytes: int
) -> DataFrame:
    texts, num_pools = assign_pools(docs, pool_bytes)
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    num_buckets = np.uint64(num_pools // 2 + 1)

    def compute_keys(tokens: np.ndarray) -> np.ndarray:
        # A key is a bucket ID plus 32 token bits. Collisions only inflate counts, so no link is lost.
        return ((tokens >> 32) % num_buckets << 32 | tokens & 0xFFFFFFFF).view(np.int64)

    def count_tokens(pool: pa.Table) -> pa.Table:
        keys = np.sort(compute_keys(build_sets(pool["text"])[0]))
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.minimum(np.diff(run_offsets), 255).astype(np.uint8)
        offsets = find_run_offsets(keys >> 32)
        pool_ids = np.full(len(offsets) - 1, pool["pool"][0].as_py())
        return _build_count_rows(
            pool_ids, keys[offsets[:-1]] >> 32, keys, counts, offsets
        )

    def profile_pool(pool: pa.Table, count_rows: pa.Table) -> pa.Table:
        tokens, offsets = build_sets(pool["text"])
        return _build_profile_rows(
            pool,
            tokens,
            _lookup_counts(compute_keys(tokens), count_rows),
            offsets,
            threshold,
        )

    pool_counts = texts.groupBy("pool").applyInArrow(count_tokens, _COUNTS_SCHEMA)
    global_counts = pool_counts.groupBy("bucket").applyInArrow(
        _sum_shared_key_counts, _COUNTS_SCHEMA
    )
    return (
        texts.groupBy("pool")
        .cogroup(global_counts.groupBy("pool"))
        .applyInArrow(profile_pool, _PROFILE_SCHEMA)
    )


def _build_count_rows(
    pool_ids: ArrayLike,
    bucket_ids: ArrayLike,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Build one row per pool and bucket, packing the keys' low 32 bits and counts as binary."""
    packed = {
        "keys": pack_binary(keys.astype(np.uint32), offsets),
        "counts": pack_binary(counts, offsets),
    }
    return pa.table({"pool": pool_ids, "bucket": bucket_ids, **packed}).filter(
        np.diff(offsets) > 0
    )


def _sum_shared_key_counts(bucket: pa.Table) -> pa.Table:
    """Return a bucket's per-pool rows with global counts, keeping only keys seen at least twice."""
    keys, offsets = unpack_binary(bucket["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, unpack_binary(bucket["counts"])[0]).astype(
        np.float32
    )[key_indices]
    shared_idx = np.flatnonzero(totals > 1)
    return _build_count_rows(
        bucket["pool"],
        bucket["bucket"],
        keys[shared_idx],
        totals[shared_idx],
        shared_idx.searchsorted(offsets),
    )


def _lookup_counts(keys: np.ndarray, count_rows: pa.Table) -> np.ndarray:
    count_rows = count_rows.sort_by("bucket")
    low_bits, offsets = unpack_binary(count_rows["keys"], np.uint32)
    if not len(low_bits):
        return np.ones(len(keys))
    shared_keys = (
        np.repeat(count_rows["bucket"].to_numpy(), np.diff(offsets)) << 32 | low_bits
    )
    indices = np.minimum(shared_keys.searchsorted(keys), len(shared_keys) - 1)
    return np.where(
        shared_keys[indices] == keys,
        unpack_binary(count_rows["counts"], np.float32)[0][indices],
        1,
    )


def _build_profile_rows(
    pool: pa.Table,
    tokens: np.ndarray,
    global_counts: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Map each document to its node, storing tokens only on each candidate node's first row."""
    rows, seen_nodes = [], set()
    shared_counts = np.diff(lengths_to_offsets(global_counts > 1)[offsets])
    for (start, end), shared_count in zip(
        pairwise(offsets.tolist()), shared_counts.tolist()
    ):
        doc_tokens = tokens[start:end]
        row = {"node": xxhash.xxh3_128_digest(doc_tokens)} if len(doc_tokens) else {}
        overlap_slack = shared_count - least_overlap(len(doc_tokens), threshold)
        if row and overlap_slack >= 0 and row["node"] not in seen_nodes:
            seen_nodes.add(row["node"])
            is_shared = global_counts[start:end] > 1
            shared = doc_tokens[is_shared]
            rarest_first = global_counts[start:end][is_shared].argsort(stable=True)
            prefix = shared[rarest_first[: overlap_slack + 1]].view(np.int64)
            row |= {
                "shared": shared.tobytes(),
                "prefix": prefix,
                "locality": shared.item(0) >> 1,
            }
        rows.append(row)
    col_types = {
        "node": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "locality": pa.int64(),
    }
    profile_cols = {
        name: pa.array([row.get(name) for row in rows], dtype)
        for name, dtype in col_types.items()
    }
    key_cols = {name: pool[name] for name in ("doc_id", "text_hash")}
    return pa.table({**key_cols, "size": np.diff(offsets), **profile_cols})


def _assign_shards(
    profiles: DataFrame, threshold: float, shard_tokens: int
) -> DataFrame:
    profile_cols = ("size", "shared", "prefix", "locality")
    # Sets whose size ratio meets the threshold are at most one length partition apart.
    partition = F.floor(F.log("size") / math.log(1.001 / threshold))
    nodes = materialize(
        profiles.groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            *(F.any_value(c, True).alias(c) for c in profile_cols),
        )
        .where("shared IS NOT NULL")
        .withColumn("partition", partition)
    )
    shards_needed = F.ceil(F.sum("size") / shard_tokens)
    shard_counts = nodes.groupBy("partition").agg(shards_needed.alias("shards"))
    skewed_keys = (
        nodes.groupBy("locality").agg(shards_needed.alias("ways")).where("ways > 1")
    )
    joined = join_lookup(nodes, materialize(skewed_keys), ["locality"])
    # Safe to broadcast: the number of length partitions is logarithmic in the largest set size.
    joined = joined.join(F.broadcast(shard_counts), "partition")
    salt = F.pmod(F.xxhash64("node"), F.coalesce("ways", F.lit(1)))
    shard_idx = F.pmod(F.pmod(F.xxhash64("locality"), "shards") + salt, "shards")
    shard = F.shiftleft("partition", shard_visits.PARTITION_SHIFT) + shard_idx
    return joined.select(
        "node", "copies", "size", "shared", "prefix", shard.alias("shard")
    )


def _tiles(residents: DataFrame, visits: DataFrame, shard_tokens: int) -> DataFrame:
    """Replicate each shard's residents per ``wave`` and assign each query one wave per target shard."""
    visits = materialize(visits)
    wave_counts = materialize(
        visits.select(F.explode("hosts").alias("shard"), "size")
        .groupBy("shard")
        .agg(F.ceil(F.sum("size") / shard_tokens).alias("waves"))
    )
    sets = residents.drop("prefix")
    routed_sets = sets.join(visits.drop("size"), "node").withColumn(
        "shard", F.explode("hosts")
    )
    all_sets = sets.withColumn("resident", F.lit(True)).unionByName(
        routed_sets.drop("hosts").withColumn("resident", F.lit(False))
    )
    # Wave 0 is the self-join of the shard's residents.
    all_waves = F.sequence(F.lit(0), F.coalesce("waves", F.lit(0)))
    query_wave = F.array(1 + F.pmod(F.xxhash64("node", "shard"), "waves"))
    wave = F.explode(F.when(F.col("resident"), all_waves).otherwise(query_wave))
    return (
        join_lookup(all_sets, wave_counts, ["shard"])
        .withColumn("wave", wave)
        .drop("waves")
    )


def _count_links(
    tiles: DataFrame, search: SearchFunction, threshold: float
) -> DataFrame:
    exact_threshold = _to_fraction(threshold)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, search, exact_threshold)

    return tiles.groupBy("shard", "wave").applyInArrow(search_tile, LINK_COUNTS_SCHEMA)


def _search_tile(
    tile: pa.Table, search: SearchFunction, threshold: Fraction
) -> pa.Table:
    tile = tile.sort_by("node")
    tokens, offsets = unpack_binary(tile["shared"], np.uint64)
    sizes = tile["size"].to_numpy()
    is_resident = tile["resident"].to_numpy()
    resident_rows = np.flatnonzero(is_resident)
    resident_rows = resident_rows[sizes[resident_rows].argsort(stable=True)]
    index = InvertedIndex(
        *unpack_binary(tile["shared"].take(resident_rows), np.uint64),
        sizes[resident_rows],
    )
    if tile["wave"][0].as_py() == 0:
        queries = [(row, pos + 1) for pos, row in enumerate(resident_rows)]
    else:
        queries = [(row, 0) for row in np.flatnonzero(~is_resident)]

    link_counter = LinkCounter(tile)
    for row, first_candidate in queries:
        query_tokens = tokens[offsets[row] : offsets[row + 1]]
        if query := index.query(
            query_tokens, sizes.item(row), threshold, first_candidate
        ):
            matched_rows = resident_rows[search(index, query)]
            link_counter.add(np.full(len(matched_rows), row), matched_rows)
    return link_counter.rows()
