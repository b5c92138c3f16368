"""Exact percentiles for groups of any size. Spark's built-ins hold a group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ordering import OrderedRows, key_total, position
from kerbline.scratch import materialize


def with_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add a 1-based ``rank`` by a non-null column within each key, and the key's row count ``size``."""
    # The tie-breaker allows even a run of equal values to be split into chunks.
    materialized_df = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id())
    )
    ordered = OrderedRows.of(materialized_df, keys, [value_col, "_tie"])
    return (
        ordered.scan(rank=position(), size=key_total(F.lit(1))).to_frame().drop("_tie")
    )


def nearest_rank_percentile(value: Column | str, percent: int) -> Column:
    """Aggregate ranked rows to the value at rank ``ceil(percent / 100 * size)``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(F.when(F.col("rank") * 100 >= F.col("size") * percent, value))
