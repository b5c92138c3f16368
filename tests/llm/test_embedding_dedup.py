"""Test graph-based similarity search against brute force. Vectors built here are synthetic."""

import math

import numpy as np
import pytest

from kerbline.llm import jobs
from kerbline.llm.embedding_dedup import (
    GraphSettings,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from kerbline.llm.small_world import SmallWorld
from tests.llm.support import compute_degrees_and_components, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def make_clustered_vectors(cluster_sizes, noise, dimensions=32):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(len(cluster_sizes), dimensions)).repeat(
        cluster_sizes, axis=0
    )
    points = rng.permutation(points + noise * rng.normal(size=points.shape))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("shard_rows", [20_000, 250])
def test_high_recall_and_no_false_positives_near_threshold(spark, shard_rows):
    points = make_clustered_vectors([400, 60, *[6] * 50, *[1] * 700], noise=0.27)
    labels = np.arange(len(points)) % 5 // 4
    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    expected = np.array(
        compute_degrees_and_components(len(points), lambda a, b: adjacency[a, b])
    )
    rows = [(n, point.tolist(), int(labels[n])) for n, point in enumerate(points)]
    result = find_near_duplicate_vectors(
        vectors(spark, rows), settings=GraphSettings(shard_rows)
    )
    actual = np.array(
        collect_sorted_values(result, "vec_id", "n_links", "component_id")
    )[:, 1:]
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert actual[:, 0].sum() >= 0.99 * expected[:, 0].sum() > 10_000
    assert (actual[:, 1] == expected[:, 1]).mean() >= 0.99


def test_beam_width_increases_until_recall_target_is_met():
    points = make_clustered_vectors([2] * 2000, noise=0.2)
    indexed, queries = points[:2000], points[2000:]
    low_degree_index = SmallWorld.build(indexed, degree=4, beam=8)
    ground_truth = queries @ indexed.T >= 0.93

    def recall(beam_width):
        return (
            low_degree_index.near(queries, 0.9, beam_width) & ground_truth
        ).sum() / ground_truth.sum()

    beam_width = tune_beam_width(low_degree_index, queries, 0.93, GraphSettings(beam=1))
    assert recall(1) < 0.9 < 0.97 < recall(beam_width)


def test_handles_edge_case_vectors(spark):
    def make_unit_vector(cosine):
        return [cosine, 0.0, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(120, [1.0, 0.0], None), (121, [1.0, 0.0], None), (122, [1.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1e300, 0.0], 0),
        (2, [1e-300, 0.0], 0),
        (2, [1e-300, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [
        (5, make_unit_vector(1.0), 0),
        (6, make_unit_vector(0.93 + 1e-12), 0),
        (7, make_unit_vector(0.93 - 1e-12), 0),
    ]
    assert collect_sorted_values(
        find_near_duplicate_vectors(vectors(spark, rows)), *RESULT_COLUMNS
    ) == [
        *[(None, 3, 1, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False)],
        *[(5, 1, 5, True), (6, 2, 5, False), (7, 1, 5, False)],
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).collect() == []


def test_returns_one_row_per_embedding_on_sample_data(spark, small_dir):
    rows = collect_rows(jobs.embedding_components(spark, small_dir))
    assert tuple(rows[0]) == RESULT_COLUMNS
    assert len(rows) == jobs.read_corpus(spark, small_dir, "embeddings").count()
