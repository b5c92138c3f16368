"""Shared helpers for the MLlib jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 100_000


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by a unique key, deriving the partition count from ``row_count``.

    MLlib generates random numbers per partition, so a seeded fit is reproducible only with the same
    partitioning and row order.
    """
    return df.repartition(row_count // _ROWS_PER_TASK + 1, *keys).sortWithinPartitions(
        *keys
    )
