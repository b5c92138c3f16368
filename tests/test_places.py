"""Test neighbour search and grouping against all-pairs SQL on edge cases for a naive grid index."""

import random

import pytest

from kerbline.catalog import load_expected_sql
from kerbline.operators.components import connected_components
from kerbline.operators.nearby import CANDIDATES_PER_CELL
from kerbline.plans import places
from kerbline.schemas import LONG, columns
from tests.support import (
    assert_same_rows,
    event,
    make_df,
    group_rows,
    collect_rows,
    query_duckdb,
    write_tables,
)

METRES_PER_DEGREE = 111_194.93


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write lots that are co-located, densely clustered or near the walking distance limit."""
    rng = random.Random(3)
    cluster_size = CANDIDATES_PER_CELL + 20
    points = [(0, 0)] * cluster_size
    points += [(rng.uniform(290, 330), rng.uniform(0, 40)) for _ in range(cluster_size)]
    points += [(north, 0) for north in (-300.4, -600.8, -901.4, -1901.8, -2902.4)]
    rng.shuffle(points)
    lots = [
        {
            "lot_id": f"L{number}",
            "latitude": north / METRES_PER_DEGREE,
            "longitude": 20 + east / METRES_PER_DEGREE,
        }
        for number, (north, east) in enumerate(points)
    ]
    events = [
        event(n, "EXIT" if n % 9 else "ENTRY", lot=f"L{n}") for n in range(len(lots))
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), lots=lots, slot_events=events
    )


@pytest.mark.parametrize(
    "report", [places.nearest_free_lots, places.walkable_lot_groups]
)
def test_search_is_exact_when_cells_exceed_candidate_limit(spark, crowded_dir, report):
    expected = query_duckdb(crowded_dir, load_expected_sql()[report.__name__])
    assert_same_rows(collect_rows(report(spark, crowded_dir)), expected)


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges = [{"a": n, "b": n + 1} for n in range(300)]
    star_edges = [{"a": 1000, "b": n} for n in range(1001, 1100)]
    labels_df = connected_components(
        make_df(spark, chain_edges + star_edges, columns(a=LONG, b=LONG))
    )
    components = group_rows(
        collect_rows(labels_df), lambda row: row["component"]
    ).values()
    actual = sorted(sorted(row["node"] for row in rows) for rows in components)
    assert actual == [list(range(301)), list(range(1000, 1100))]


def test_skewed_star_graph_forms_one_component(huge_spark):
    star_edges_df = make_df(
        huge_spark, [{"a": 0, "b": n} for n in range(1, 200)], columns(a=LONG, b=LONG)
    )
    labels = collect_rows(connected_components(star_edges_df))
    assert sorted(row["node"] for row in labels) == list(range(200))
    assert len({row["component"] for row in labels}) == 1
