"""Lot occupancy over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    epoch_day_to_date,
    micros_between,
    ceil_period_index,
    to_period_index,
    period_start,
)
from kerbline.operators.occupancy import occupancy_by_period, build_occupancy_timeline
from kerbline.operators.ordering import following
from kerbline.operators.register import get_lot_capacities
from kerbline.operators.rows import forward_fill, get_time_range
from kerbline.schemas import EVENT_ORDER, SLOT_KEY
from kerbline.sources.tables import read_table


def lot_occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's occupied slot count at every timestamp where it changes."""
    timeline = build_occupancy_timeline(
        read_table(spark, data_dir, "slot_events")
    ).to_frame()
    return timeline.select(
        "lot_id", F.col("event_time").alias("changed_at"), "occupied_slots", "delta"
    )


def lot_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted occupancy and occupancy rate per lot for every hour of the history.

    The first and last hours are clipped to the time range of the event table.
    """
    events = read_table(spark, data_dir, "slot_events")
    time_range = get_time_range(events)

    def clipped_hour_end(hour: Column) -> Column:
        return F.least((hour + 1) * HOUR, F.lit(time_range.last))

    event_hour = to_period_index("event_time", HOUR)
    # Each delta adds or removes one vehicle for the remainder of its hour.
    weighted_delta = F.col("delta") * (
        clipped_hour_end(event_hour) - F.unix_micros("event_time")
    )
    hourly = occupancy_by_period(
        events, event_hour, time_range.periods(HOUR), stepped_us=weighted_delta
    )

    hour = F.col("period")
    overlap_us = clipped_hour_end(hour) - F.greatest(
        hour * HOUR, F.lit(time_range.first)
    )
    occupied_us = F.col("opening") * overlap_us + F.col("stepped_us")
    return (
        hourly.where(overlap_us > 0)
        .join(
            get_lot_capacities(read_table(spark, data_dir, "slots")), "lot_id", "left"
        )
        .select(
            "lot_id",
            period_start(hour, HOUR).alias("hour_start"),
            occupied_us.alias("occupied_us"),
            (occupied_us / overlap_us).alias("mean_occupied"),
            "capacity",
            (occupied_us / overlap_us / F.col("capacity")).alias("occupancy_rate"),
        )
    )


def lot_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's maximum and minimum occupancy per UTC day, and when it first peaked.

    Overnight occupancy carries forward from midnight, including on days without events.
    """
    events = read_table(spark, data_dir, "slot_events")
    days = get_time_range(events).periods(DAY)
    zero_baseline = events.select(
        "lot_id",
        timestamp_literal(days.start * DAY - 1).alias("event_time"),
        F.lit(0).cast("long").alias("occupied_slots"),
    ).distinct()
    timeline = build_occupancy_timeline(events).to_frame().drop("delta")
    lot_window = Window.partitionBy("lot_id").orderBy("active_day")

    def peak_sort_key(occupancy: Column, timestamp: Column) -> Column:
        """Build a struct that sorts by occupancy descending, then timestamp ascending."""
        return F.struct((-occupancy).alias("negated"), timestamp.alias("at"))

    occupied_slots = F.col("occupied_slots")
    active_days = (
        timeline.unionByName(zero_baseline)
        .groupBy("lot_id", to_period_index("event_time", DAY).alias("active_day"))
        .agg(
            F.min(peak_sort_key(occupied_slots, F.col("event_time"))).alias("peak"),
            F.min(occupied_slots).alias("low"),
            F.max_by(occupied_slots, "event_time").alias("closing"),
            F.min("event_time").alias("first_change"),
        )
        .withColumn("opening", F.lag("closing").over(lot_window))
    )

    midnight = period_start(F.col("day"), DAY)
    is_filled_day = F.col("day") > F.col("active_day")
    # A change at exactly midnight overrides the occupancy carried over from the previous day.
    changed_at_midnight = F.col("first_change") == midnight
    peak = (
        F.when(is_filled_day, peak_sort_key(F.col("closing"), midnight))
        .when(changed_at_midnight, F.col("peak"))
        .otherwise(F.least("peak", peak_sort_key(F.col("opening"), midnight)))
    )
    min_occupancy = (
        F.when(is_filled_day, F.col("closing"))
        .when(changed_at_midnight, F.col("low"))
        .otherwise(F.least("low", "opening"))
    )
    return (
        forward_fill(active_days, ["lot_id"], "active_day", days[-1], "day")
        .where(F.col("day") >= days.start)
        .select(
            "lot_id",
            epoch_day_to_date(F.col("day")).alias("event_date"),
            (-peak["negated"]).alias("peak_occupied"),
            min_occupancy.alias("low_occupied"),
            peak["at"].alias("peak_at"),
        )
    )


def lot_full_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each lot was full; ongoing intervals have a null end."""
    events, slots = (
        read_table(spark, data_dir, name) for name in ("slot_events", "slots")
    )
    is_full = F.col("occupied_slots") >= F.col("capacity")
    was_full = F.col("occupied_slots") - F.col("delta") >= F.col("capacity")
    return (
        build_occupancy_timeline(events, get_lot_capacities(slots))
        .where(is_full != was_full)
        .scan(full_until=following("event_time"))
        .to_frame()
        .where(is_full)
        .select(
            "lot_id",
            F.col("event_time").alias("full_from"),
            "full_until",
            micros_between("event_time", "full_until").alias("duration_us"),
            "capacity",
        )
    )


def occupancy_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's midnight occupancy as known at the time with what is known now.

    Returns only the midnight snapshots in which late-arriving events changed a slot's state.
    """
    events = read_table(spark, data_dir, "slot_events")
    last_midnight = get_time_range(events).last // DAY
    metric_cols = ("known_occupied", "final_occupied", "restated_slots")

    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("midnight")
    known_occupied, final_occupied = (
        F.max(view).over(slot_window)["occupied"].eqNullSafe(True)
        for view in ("known", "final")
    )
    flags = dict(
        zip(
            metric_cols,
            (known_occupied, final_occupied, known_occupied != final_occupied),
            strict=True,
        )
    )
    slot_deltas = (
        _get_latest_events_by_midnight(events)
        .withColumns({name: flag.cast("long") for name, flag in flags.items()})
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(slot_window)
                for name in metric_cols
            }
        )
    )

    lot_window = Window.partitionBy("lot_id").orderBy("midnight")
    lot_totals = (
        slot_deltas.groupBy("lot_id", "midnight")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
        .withColumns({name: F.sum(name).over(lot_window) for name in metric_cols})
    )
    return (
        forward_fill(lot_totals, ["lot_id"], "midnight", last_midnight, "day")
        .where(F.col("restated_slots") > 0)
        .select("lot_id", period_start(F.col("day"), DAY).alias("as_of"), *metric_cols)
    )


def _get_latest_events_by_midnight(events: DataFrame) -> DataFrame:
    """Return the latest newly visible event in each view, per slot and midnight.

    The ``final`` view uses event time alone; the ``known`` view also requires the event to have
    been ingested. One row per midnight bounds each slot's window by the number of days.
    """
    reading = F.struct(*EVENT_ORDER, is_entry().alias("occupied"))
    with_visibility = events.withColumns(
        {
            "final_from": ceil_period_index("event_time", DAY),
            "known_from": ceil_period_index(
                F.greatest("event_time", "created_at"), DAY
            ),
        }
    )
    visible_from = F.array_distinct(F.array("final_from", "known_from"))
    midnight = F.col("midnight")
    return (
        with_visibility.withColumn("midnight", F.explode(visible_from))
        .groupBy(*SLOT_KEY, "midnight")
        .agg(
            F.max(F.when(midnight == F.col("known_from"), reading)).alias("known"),
            F.max(F.when(midnight == F.col("final_from"), reading)).alias("final"),
        )
    )
