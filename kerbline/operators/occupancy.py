"""Compute the occupancy of each lot from slot events.

A lot's occupancy at a point in time is the number of its slots whose latest event as of that time
is an ``ENTRY``. It is computed as a running sum of +1 and -1 deltas, which avoids range joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, ceil_period_index
from kerbline.operators.joins import join_lookup
from kerbline.operators.ordering import OrderedRows, running_sum
from kerbline.operators.rows import forward_fill
from kerbline.operators.slots import order_slot_events, find_run_starts


def compute_occupancy_deltas(events: DataFrame) -> DataFrame:
    """Return the events that change a slot's state, with a ``delta`` of 1 (occupied) or -1 (freed).

    If a slot's first event marks it as free, its delta is 0, so every lot has at least one row.
    """
    delta = F.when(F.col("occupied"), 1).when(F.col("was_occupied"), -1).otherwise(0)
    return (
        find_run_starts(order_slot_events(events)).to_frame().withColumn("delta", delta)
    )


def build_occupancy_timeline(
    events: DataFrame, lots: DataFrame | None = None
) -> OrderedRows:
    """Return ``occupied_slots`` and ``delta`` at each ``event_time`` a lot's occupancy changes.

    If ``lots`` (one row per lot) is given, only those lots are kept and their columns are added.
    """
    changes = (
        compute_occupancy_deltas(events)
        .groupBy("event_time", "lot_id")
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )
    if lots is not None:
        changes = join_lookup(changes, lots, ["lot_id"], "inner", drawn_from=events)
    ordered = OrderedRows.of(changes, ["lot_id"], ["event_time"], drawn_from=events)
    return ordered.scan(occupied_slots=running_sum("delta"))


def occupancy_by_period(
    events: DataFrame, period: Column, periods: range, **metrics: Column
) -> DataFrame:
    """Return one row per lot for each of ``periods``, including periods with no activity.

    ``period`` maps each delta row to a period. ``opening`` and ``closing`` are the occupancy
    before and after the period's deltas, and each of ``metrics`` is summed over those delta rows.
    Deltas are pre-aggregated, so even the largest lot's window has at most one row per period.
    """
    active_periods = _aggregate_active_periods(events, period, periods.start, **metrics)
    is_inactive = F.col("period") > F.col("_active")
    sum_cols = ["_net", *metrics]
    return (
        forward_fill(active_periods, ["lot_id"], "_active", periods.stop - 1, "period")
        .withColumns(
            {name: F.when(is_inactive, 0).otherwise(F.col(name)) for name in sum_cols}
        )
        .withColumn("opening", F.col("closing") - F.col("_net"))
        .drop("_active", "_net")
    )


def build_hourly_intervals(events: DataFrame, hours: range) -> DataFrame:
    """Return each lot's ``occupied`` slot count at the start of each UTC hour index in ``hours``.

    A row covers the hours from ``start`` (inclusive) to ``stop`` (exclusive). Hours without a delta
    get no row of their own, so the output size depends on the number of events, even when a faulty
    clock dates one far in the past.
    """
    stop = F.lead("start", 1, hours.stop).over(
        Window.partitionBy("lot_id").orderBy("start")
    )
    return (
        _aggregate_active_periods(
            events, ceil_period_index("event_time", HOUR), hours.start
        )
        .select(
            "lot_id",
            F.col("closing").alias("occupied"),
            F.col("_active").alias("start"),
        )
        .where(F.col("start") < hours.stop)
        .withColumn("stop", stop)
    )


def _aggregate_active_periods(
    events: DataFrame, period: Column, first_period: int, **metrics: Column
) -> DataFrame:
    """Compute per-lot sums and ``closing`` occupancy for ``first_period`` and periods with deltas."""
    sum_exprs = {"_net": F.col("delta"), **metrics}
    in_own_period = F.col("_active") == period
    # Copy each slot's first delta row into the first period, where the copy contributes zero.
    is_first_event = F.col("was_occupied").isNull()
    periods = F.when(
        is_first_event, F.array_distinct(F.array(F.lit(first_period), period))
    )
    return (
        compute_occupancy_deltas(events)
        .withColumn("_active", F.explode(periods.otherwise(F.array(period))))
        .groupBy("lot_id", "_active")
        .agg(
            *[
                F.sum(F.when(in_own_period, sum_exprs[name]).otherwise(0)).alias(name)
                for name in sum_exprs
            ]
        )
        .withColumn(
            "closing",
            F.sum("_net").over(Window.partitionBy("lot_id").orderBy("_active")),
        )
    )
