"""Exact nearest-neighbour search over lots that avoids an all-pairs join in dense areas.

Lots are bucketed into grid cells. Each iteration joins the queries to a limited number of
candidates per cell, chosen by lowest id. The remaining lots are rebucketed into cells of half the
size, and each query is pruned to the cells that could still improve its results. Typical densities
need one iteration; a million lots at the same point need two.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    AXES,
    grid_cell_key,
    grid_cell_indices,
    great_circle_distance_m,
)
from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize

CANDIDATES_PER_CELL = 64


def find_nearest_lots(
    origins: DataFrame, targets: DataFrame, k: int, radius_m: int
) -> DataFrame:
    """Return the ``k`` nearest targets within the radius of each origin, excluding itself.

    Both inputs have ``lot_id`` and point coordinates. The result has ``lot_id``, ``other_lot_id``,
    ``distance_m`` and the 1-based rank ``place``. Ties are broken by ``other_lot_id``.
    """
    # With cells as wide as the search diameter, a query overlaps at most two cells per axis.
    cell_size = 2 * (radius_m + 1)
    corner_cells = [
        grid_cell_key(
            [
                F.floor(F.col(axis) / cell_size + offset)
                for axis, offset in zip(AXES, offsets)
            ]
        )
        for offsets in itertools.product((-0.5, 0.5), repeat=len(AXES))
    ]
    queries = origins.select(
        "lot_id", *AXES, F.explode(F.array(*corner_cells)).alias("cell")
    )
    matches = _search(queries, ["lot_id"], targets, cell_size, k + 1, radius_m)
    return _keep_top_k(
        matches.where(F.col("lot_id") != F.col("other_lot_id")), ["lot_id"], k
    )


def build_cell_graph(lots: DataFrame, radius_m: int) -> tuple[DataFrame, DataFrame]:
    """Build a sparse graph of grid cells connected by lots at most ``radius_m`` apart.

    Cells are small enough that all lots in the same cell are connected. Returns the lots with their
    ``cell``, and the edges ``(a, b)`` between cells with at least one connected pair of lots.
    """
    cell_size = radius_m / math.sqrt(len(AXES))
    max_offset = math.ceil((radius_m + 1) / cell_size)
    lots_with_cell = lots.withColumn(
        "cell", grid_cell_key(grid_cell_indices(cell_size))
    )

    cells = lots.select(
        *[n.alias(axis) for axis, n in zip(AXES, grid_cell_indices(cell_size))]
    ).distinct()
    cell_pairs = cells
    for axis in AXES:
        neighbour_indices = F.sequence(
            F.col(axis) - max_offset, F.col(axis) + max_offset
        )
        cell_pairs = cell_pairs.withColumn(f"near_{axis}", F.explode(neighbour_indices))
    neighbours = materialize(
        cell_pairs.select(
            grid_cell_key(AXES).alias("a"),
            grid_cell_key([f"near_{axis}" for axis in AXES]).alias("b"),
        )
        .where(F.col("a") < F.col("b"))
        .join(cells.select(grid_cell_key(AXES).alias("b")), "b", "left_semi")
    )
    queries = join_lookup(
        lots_with_cell.withColumnRenamed("cell", "a"), neighbours, ["a"], "inner"
    )
    queries = queries.select("lot_id", "a", "b", *AXES, F.col("b").alias("cell"))
    matches = _search(queries, ["lot_id", "a", "b"], lots, cell_size, 1, radius_m)
    return lots_with_cell, matches.select("a", "b").distinct()


def _search(
    queries: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    cell_size: float,
    k: int,
    radius_m: int,
) -> DataFrame:
    """Return the ``k`` nearest targets for each key in ``queries``, within that key's cells."""
    targets = targets.select(F.col("lot_id").alias("other_lot_id"), *AXES)
    top_k = None
    while True:
        cell = grid_cell_key(grid_cell_indices(cell_size)).alias("cell")
        rank_in_cell = F.row_number().over(
            Window.partitionBy("cell").orderBy("other_lot_id")
        )
        candidates = materialize(
            targets.select(
                cell, "other_lot_id", *[F.col(a).alias(f"other_{a}") for a in AXES]
            )
            .withColumn("turn", rank_in_cell)
            .where(F.col("turn") <= CANDIDATES_PER_CELL)
        )
        distance = great_circle_distance_m(
            [F.col(a) - F.col(f"other_{a}") for a in AXES]
        )
        matches = (
            join_lookup(queries, candidates, ["cell"], "inner")
            .select(*keys, "other_lot_id", distance.alias("distance_m"))
            .where(F.col("distance_m") <= radius_m)
        )
        if top_k is not None:
            matches = matches.unionByName(top_k.drop("place"))
        top_k = materialize(_keep_top_k(matches, keys, k))

        targets = materialize(targets.join(candidates, "other_lot_id", "left_anti"))
        if targets.isEmpty():
            return top_k
        kth_nearest = top_k.where(F.col("place") == k)
        queries = materialize(
            _descend(queries, keys, targets, cell_size, kth_nearest, radius_m)
        )
        if queries.isEmpty():
            return top_k
        cell_size /= 2


def _descend(
    queries: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    cell_size: float,
    kth_nearest: DataFrame,
    radius_m: int,
) -> DataFrame:
    """Narrow each query to the half-size cells whose targets could outrank its k-th match."""
    bounding_boxes = materialize(
        targets.groupBy(
            grid_cell_key(grid_cell_indices(cell_size)).alias("cell"),
            grid_cell_key(grid_cell_indices(cell_size / 2)).alias("part"),
        ).agg(
            F.min("other_lot_id").alias("least_id"),
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        )
    )
    min_distance = great_circle_distance_m(
        [_axis_distance_to_box(axis) for axis in AXES]
    )
    kth_distance = F.col("distance_m")
    can_improve = (min_distance < kth_distance) | (
        (min_distance == kth_distance) & (F.col("least_id") < F.col("other_lot_id"))
    )
    return (
        join_lookup(
            queries.join(kth_nearest, list(keys), "left"),
            bounding_boxes,
            ["cell"],
            "inner",
        )
        .where(F.coalesce(can_improve, min_distance <= radius_m))
        .select(*keys, *AXES, F.col("part").alias("cell"))
    )


def _axis_distance_to_box(axis: str) -> Column:
    coord = F.col(axis)
    return F.greatest(
        F.col(f"low_{axis}") - coord, coord - F.col(f"high_{axis}"), F.lit(0.0)
    )


def _keep_top_k(matches: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("distance_m", "other_lot_id")
    )
    return matches.withColumn("place", rank).where(F.col("place") <= k)
