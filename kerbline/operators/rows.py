"""General DataFrame helpers for deduplication, filter pushdown barriers and forward filling."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.skew import key_hash


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can recognise as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order. Map-side aggregation makes hot keys safe."""
    return _select_row_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order; see :func:`first_per_key`."""
    return _select_row_per_key(rows, keys, order_by, F.max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    # This aggregate sorts by key, which is fastest if the first column alone distinguishes keys.
    grouped = (
        rows.groupBy(key_hash(keys), *keys) if len(keys) > 1 else rows.groupBy(*keys)
    )
    selected_df = grouped.agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    )
    return selected_df.select(*keys, "_picked.*").select(*rows.columns)


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that must be evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each payload once per condition. The generator used here blocks that pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(values)))


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last_period: int,
    output_col: str,
) -> DataFrame:
    """Repeat each row for every period until its key's next row, or through ``last_period``.

    ``rows`` has at most one row per key and period, so the number of periods bounds each window.
    The period of each output row is added as ``output_col``.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return (
        rows.where(F.col(period_col) <= last_period)
        .withColumn("_until", F.coalesce(next_period - 1, F.lit(last_period)))
        .withColumn(output_col, F.explode(F.sequence(period_col, "_until")))
        .drop("_until")
    )


class TimeRange(NamedTuple):
    """The minimum and maximum of a timestamp column, in microseconds since the epoch."""

    first: int
    last: int

    def periods(self, period_us: int) -> range:
        """Return the indices of the periods that overlap this range."""
        return range(self.first // period_us, self.last // period_us + 1)

    def boundaries(self, period_us: int) -> range:
        """Return the indices of the periods that start within this range, both ends inclusive."""
        return range(-(-self.first // period_us), self.last // period_us + 1)


def get_time_range(rows: DataFrame, time_col: str = "event_time") -> TimeRange:
    """Return the range of a timestamp column. Both bounds are the epoch for an empty DataFrame."""
    min_us, max_us = rows.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return TimeRange(min_us or 0, max_us or 0)
