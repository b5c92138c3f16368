"""Test the Jaccard join against a brute-force comparison of all pairs."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs, set_join, shard_visits
from kerbline.llm.links import find_component_roots
from kerbline.llm.ngram_join import drop_near_duplicates, jaccard_join, merge_skip
from tests.llm.support import (
    documents,
    mutate_text,
    make_near_duplicate_texts,
    compute_degrees_and_components,
    generate_text,
)
from tests.support import table_rows, collect_sorted_values

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force(texts, width=5, threshold_pct=75):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles.append({tuple(words[start : start + width]) for start in starts})

    def are_linked(a, b):
        return shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b])

    degrees_and_components = compute_degrees_and_components(len(texts), are_linked)
    return [
        (n, len(shingles[n]), *degrees_and_components[n]) for n in range(len(texts))
    ]


@pytest.mark.parametrize("times", [1, 2, 5, 9])
def test_merge_skip_matches_naive_counting(times):
    rng = random.Random(times)
    postings = []
    spans = []
    for _ in range(12):
        values = sorted(rng.sample(range(60), rng.randrange(1, 55)))
        spans.append((len(postings), len(postings) + len(values)))
        postings += values
    counts = sorted(collections.Counter(postings).items())
    assert merge_skip(postings, spans, times) == [
        pair for pair in counts if pair[1] >= times
    ]


def test_matches_brute_force_on_sample_data(spark, small_dir):
    texts = [row["text"] for row in table_rows(small_dir, "documents")]
    assert collect_sorted_values(
        jobs.shingle_components(spark, small_dir), *RESULT_COLUMNS
    ) == brute_force(texts)


@pytest.mark.parametrize(
    "session, width, percent", [("spark", 5, 75), ("huge_spark", 2, 50)]
)
def test_matches_brute_force_with_small_pools_and_shards(
    request, session, width, percent
):
    texts = make_near_duplicate_texts()
    docs = documents(request.getfixturevalue(session), texts)
    result = jaccard_join(docs, width, percent / 100, pool_bytes=5000, shard_tokens=600)
    expected = brute_force(texts, width, percent)
    assert collect_sorted_values(result, *RESULT_COLUMNS) == expected
    deduplicated = drop_near_duplicates(
        docs, width, percent / 100, pool_bytes=5000, shard_tokens=600
    )
    assert collect_sorted_values(deduplicated, "doc_id") == sorted(
        {component for *_, component in expected}
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(0, 400_000)
    words = [f"w{n}" for n in range(13)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\vTWO",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    # These have 6, 8 and 9 shingles: similarity is exactly 75% for the first two, 67% for the outer two.
    texts += [" ".join(words[:count]) for count in (10, 12, 13)]
    texts += ["la " * 50, "la " * 5, long_text, mutate_text(long_text, 0, 1000)]
    assert collect_sorted_values(
        jaccard_join(documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(
        spark, ["same", "same", "same", "other", None], ids=[4, 4, None, None, 7]
    )
    assert collect_sorted_values(jaccard_join(docs), *RESULT_COLUMNS) == [
        (None, 1, 0, None),
        (None, 1, 2, 4),
        (4, 1, 2, 4),
        (4, 1, 2, 4),
        (7, 0, 0, 7),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_values(
        deduplicated, "doc_id"
    ) == [None, 4, 7]
    assert jaccard_join(documents(spark, [])).collect() == []


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    rows = [(1, "a", "z"), (1, "a", "y"), (1, "b", "x"), (2, "b", "x"), (2, "c", "x")]
    rows += [(3, "d", "x"), (3, "D", "x"), (4, "", "x"), (4, "", "x"), (5, "", "x")]
    ids, texts, sources = zip(*rows)
    edge_case_columns = {
        "KEY": F.create_map(F.lit(1), F.lit(2)),
        "rank": F.lit(9),
        "a.`b": F.lit(0),
    }
    docs = documents(spark, texts, ids, sources).withColumns(edge_case_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_values(deduplicated, "doc_id", F.lower("text"), "source") == [
        (1, "a", "y"),
        (1, "b", "x"),
        (2, "c", "x"),
        (3, "d", "x"),
        (4, "", "x"),
        (5, "", "x"),
    ]


def test_large_near_duplicate_cluster_is_split_into_bounded_tasks(spark, monkeypatch):
    def tiles_spy(*args):
        tiles = make_tiles(*args)
        task_sizes.extend(
            collect_sorted_values(
                tiles.groupBy("shard", "wave").agg(F.sum("size").alias("n")), "n"
            )
        )
        return tiles

    task_sizes, make_tiles = [], set_join._tiles
    monkeypatch.setattr(set_join, "_tiles", tiles_spy)
    docs = documents(spark, [f"{generate_text(0, 103)} x{n}" for n in range(300)])
    result = jaccard_join(docs, shard_tokens=3000)
    assert set(collect_sorted_values(result, "n_links", "component_id")) == {(299, 0)}
    assert max(task_sizes) < 3 * 3000


def test_deduplicating_large_cluster_needs_fewer_shard_probes_than_rows(
    spark, monkeypatch
):
    def tiles_spy(indexed_sets, probes, shard_tokens):
        probe_counts.extend(collect_sorted_values(probes, F.size("hosts")))
        return make_tiles(indexed_sets, probes, shard_tokens)

    probe_counts, make_tiles = [], set_join._tiles
    monkeypatch.setattr(set_join, "_tiles", tiles_spy)
    docs = documents(spark, [f"{generate_text(0, 103)} x{n}" for n in range(1000)])
    assert collect_sorted_values(
        drop_near_duplicates(docs, shard_tokens=3000), "doc_id"
    ) == [0]
    assert 0 < sum(probe_counts) < 100


def test_routing_covers_all_cross_component_candidate_pairs(spark):
    rng = random.Random(0)
    shift = shard_visits.PARTITION_SHIFT
    shards = [rng.randrange(4) << shift | rng.randrange(5) for _ in range(120)]
    prefixes = [rng.sample(range(40), 2) for _ in shards]
    roots = [
        rng.choice([0, 0, 1, node]) if node > 1 else node for node in range(len(shards))
    ]
    indexed_sets = spark.createDataFrame(
        zip(itertools.count(), itertools.repeat(9), shards, prefixes),
        "node long, size long, shard long, prefix array<long>",
    )
    known_roots = spark.createDataFrame(enumerate(roots), "node long, root long").where(
        "node != root"
    )
    target_shards = dict(
        collect_sorted_values(
            shard_visits.route_cross_component_candidates(indexed_sets, known_roots),
            "node",
            "hosts",
        )
    )
    for i, j in itertools.combinations(range(len(shards)), 2):
        root_and_shard_differ = roots[i] != roots[j] and shards[i] != shards[j]
        same_or_adjacent_partition = (
            abs((shards[i] >> shift) - (shards[j] >> shift)) <= 1
        )
        if (
            root_and_shard_differ
            and same_or_adjacent_partition
            and set(prefixes[i]) & set(prefixes[j])
        ):
            assert shards[j] in target_shards.get(i, ()) or shards[
                i
            ] in target_shards.get(j, ())


def test_long_chain_in_random_order_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 501)], "node long, root long"
    )
    expected = [(node, 0) for node in range(1, 300)] + [(501, 500)]
    assert (
        collect_sorted_values(find_component_roots(edges), "node", "root") == expected
    )
