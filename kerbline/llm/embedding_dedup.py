"""Near-duplicate vector detection using small-world graph search over pairs of shards.

Identical vectors are collapsed into one node, and each group's nodes are hash-partitioned into
shards of bounded size. Each shard's graph is built once and materialized. A task then searches one
graph with one shard of queries, so every vector is paired with every shard in its group, either as
a query or as an indexed point. The task increases its beam width until a recall check against
brute-force search passes, and verifies every link in double precision.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, with_components
from kerbline.llm.small_world import SmallWorld
from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize

COSINE_THRESHOLD = 0.93

# The search also traverses points whose similarity is up to this far below the threshold.
_MARGIN = 0.03
_QUERY_BATCH_SIZE = 256
_GRAPH_SCHEMA = (
    "group binary, shard long, shards long, node array<binary>, copies array<long>,"
    " vectors binary, layers array<binary>"
)


class GraphSettings(NamedTuple):
    """Parameters for sharding, graph construction and search.

    Each shard has about ``shard_rows`` vectors, and a task holds two shards. The beam width starts
    at ``beam`` and doubles until the search reaches the target ``recall`` on up to ``audited`` real
    queries plus ``audited`` synthetic queries placed right at the threshold.
    """

    shard_rows: int = 20_000
    degree: int = 16
    build_beam: int = 48
    beam: int = 32
    audited: int = 128
    recall: float = 0.99


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    group: Column | str = "label",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows in the same ``group`` whose ``embedding`` cosine similarity meets ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). There are no false positives, but a few links may be missed, within the recall target.

    A row has no links if its group is null, or if its vector is null, empty, zero, or contains a
    null or non-finite value. Vectors of different lengths never link, and identical ones always do,
    including duplicate rows. A row with a null id can link but is never kept. Other columns are
    ignored.
    """
    keyed = _with_node_ids(vectors, group)
    nodes = materialize(
        keyed.where("node IS NOT NULL")
        .groupBy("group", "node")
        .agg(F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    )
    shard_counts = nodes.groupBy("group").agg(
        F.ceil(F.count("*") / settings.shard_rows).alias("shards")
    )
    sharded = join_lookup(nodes, materialize(shard_counts), ["group"])
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    def build_graph(shard: pa.Table) -> pa.Table:
        return _build_graph_row(shard, settings)

    def search_pair(pair: pa.Table) -> pa.Table:
        return _search_shard_pair(pair, threshold, settings)

    graphs = materialize(
        sharded.groupBy("group", "shard").applyInArrow(build_graph, _GRAPH_SCHEMA)
    )
    replicated = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shard_pairs = replicated.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    link_counts = shard_pairs.groupBy("group", "low", "high").applyInArrow(
        search_pair, LINK_COUNTS_SCHEMA
    )
    components = with_components(
        materialize(keyed.select("vec_id", "node")), link_counts, "vec_id"
    )
    is_representative = F.col("vec_id") == F.col("component_id")
    return components.withColumn("kept", F.ifnull(is_representative, F.lit(False)))


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, threshold: float, settings: GraphSettings
) -> int:
    """Double the beam width until mean per-query recall meets the target or search is exhaustive.

    Most real queries have no matches and so say nothing about recall. The check therefore adds
    worst-case queries: indexed points rotated in a random direction to just above the threshold.
    """
    rng = np.random.default_rng(0)
    targets = graph.points[rng.integers(len(graph.points), size=settings.audited)]
    orthogonal = rng.normal(size=targets.shape)
    orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30)
    angle = 0.999 * np.arccos(threshold)
    rotated = np.cos(angle) * targets + np.sin(angle) * orthogonal
    probes = np.vstack([queries[-settings.audited :], rotated])
    ground_truth = probes @ graph.points.T >= threshold
    probes = probes[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]

    beam_width = settings.beam
    while len(probes) and beam_width < len(graph.points):
        true_positives = (
            graph.near(probes, threshold - _MARGIN, beam_width) & ground_truth
        )
        if (
            true_positives.sum(axis=1) / ground_truth.sum(axis=1)
        ).mean() >= settings.recall:
            break
        beam_width *= 2
    return beam_width


def _with_node_ids(vectors: DataFrame, group: Column | str) -> DataFrame:
    def hash_columns(*columns: Column | str) -> Column:
        hex_hashes = (
            F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (0, 1)
        )
        return F.unhex(F.concat(*hex_hashes))

    df = vectors.select("vec_id", "embedding", group).toDF(
        "vec_id", "embedding", "label"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.select(
        "vec_id",
        "embedding",
        hash_columns("label", F.size("embedding")).alias("group"),
        F.when(is_valid, hash_columns("label", "embedding")).alias("node"),
    )


def _build_graph_row(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("node").combine_chunks()
    flat_values = shard["embedding"].chunk(0).flatten().to_numpy().astype(np.float64)
    vectors = flat_values.reshape(len(shard), -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    graph = SmallWorld.build(
        _l2_normalize(vectors), settings.degree, settings.build_beam
    )
    return pa.table(
        {name: shard[name][:1] for name in ("group", "shard", "shards")}
        | {
            name: pa.ListArray.from_arrays([0, len(shard)], shard[name].chunk(0))
            for name in ("node", "copies")
        }
        | {
            "vectors": [vectors.tobytes()],
            "layers": [[layer.tobytes() for layer in graph.layers]],
        }
    )


def _search_shard_pair(
    pair: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Query the first shard's graph with the second shard's vectors, or its own in a self-join."""
    pair = pair.sort_by("shard").combine_chunks()
    nodes = pa.table(
        {name: pair[name].chunk(0).flatten() for name in ("node", "copies")}
    )
    vectors = np.frombuffer(b"".join(pair["vectors"].to_pylist())).reshape(
        len(nodes), -1
    )
    norms = np.linalg.norm(vectors, axis=1)
    num_indexed = len(pair["node"][0])
    is_self_join = len(pair) == 1
    layers = [np.frombuffer(layer, np.int32) for layer in pair["layers"][0].as_py()]
    unit_vectors = _l2_normalize(vectors)
    graph = SmallWorld(
        unit_vectors[:num_indexed],
        [layer.reshape(-1, 2 * settings.degree) for layer in layers],
    )
    queries = np.arange(0 if is_self_join else num_indexed, len(nodes))
    beam_width = tune_beam_width(graph, unit_vectors[queries], threshold, settings)

    link_counter = LinkCounter(nodes)
    for batch in np.split(
        queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    ):
        masks = graph.near(
            unit_vectors[batch],
            threshold - _MARGIN,
            beam_width,
            batch if is_self_join else None,
        )
        for query, candidate_mask in zip(batch, masks):
            # Within a shard, count each link once, from the vector with the higher index.
            if len(candidates := np.flatnonzero(candidate_mask[:query])):
                similarities = (
                    vectors[candidates]
                    @ vectors[query]
                    / (norms[candidates] * norms[query])
                )
                matches = candidates[similarities >= threshold]
                link_counter.add(np.full(len(matches), query), matches)
    return link_counter.rows()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
