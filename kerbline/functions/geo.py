"""Distances between lots on a spherical Earth.

Locations are Earth-centred Cartesian coordinates ``x``, ``y``, ``z`` in metres. A 3D grid over these
coordinates avoids the discontinuity at the antimeridian and the singularities at the poles.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both non-null and in range."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def to_cartesian() -> list[Column]:
    """Convert ``latitude`` and ``longitude`` to Cartesian ``x``, ``y`` and ``z`` columns."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return [
        (coord * EARTH_RADIUS_M).alias(axis)
        for axis, coord in zip(AXES, unit_vector, strict=True)
    ]


def great_circle_distance_m(deltas: Sequence[Column]) -> Column:
    """Compute the great-circle distance from per-axis deltas, rounded half up to whole metres."""
    dx, dy, dz = deltas
    half_angle = F.asin(F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M))
    return F.floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5)


def grid_cell_indices(cell_size_m: float) -> list[Column]:
    """Return the point's grid cell index on each axis, for cells ``cell_size_m`` metres wide."""
    return [F.floor(F.col(axis) / cell_size_m) for axis in AXES]


def grid_cell_key(indices: Sequence[Column]) -> Column:
    """Combine a cell's three indices into a single join key."""
    return F.concat_ws(" ", *indices)
