"""Demand analytics: arrival patterns, traffic rollups and per-lot anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.times import (
    DAY,
    HOUR,
    epoch_day_to_date,
    floor_div,
    to_period_index,
    period_start,
    utc_date,
)
from kerbline.operators.register import UNKNOWN_DISTRICT, get_local_arrivals
from kerbline.operators.rows import forward_fill, get_time_range
from kerbline.schemas import SLOT_KEY
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

BASELINE_DAYS = 7
# A Poisson process with this expected count produces no events with probability 1 in 22,000.
SILENCE_EVENTS = 10

_HOURS_PER_WEEK = 7 * 24


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lot's arrivals by weekday and hour in the lot's local time zone.

    Weekdays start at 1 for Monday. Lots without a known time zone fall back to UTC.
    """
    events, lots = (
        read_table(spark, data_dir, name) for name in ("slot_events", "lots")
    )
    lot_entries = F.sum("entries").over(Window.partitionBy("lot_id"))
    return (
        get_local_arrivals(events, lots)
        .groupBy("lot_id", "weekday", "local_hour")
        .agg(F.count("*").alias("entries"))
        .withColumn("entry_share", F.col("entries") / lot_entries)
    )


def district_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events, entries and active slots at the lot-day, lot, district and total grains.

    Distinct slots are counted once, per lot. Coarser grains just sum the per-lot counts.
    """
    sums = [F.sum(name).alias(name) for name in ("events", "entries")]
    date = F.col("event_date")
    slot_days = (
        read_table(spark, data_dir, "slot_events")
        .groupBy(*SLOT_KEY, utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("events"), F.count_if(is_entry()).alias("entries"))
    )
    # A null date marks the subtotal across all days.
    per_slot = slot_days.groupingSets(
        [[*SLOT_KEY, date], SLOT_KEY], *SLOT_KEY, date
    ).agg(*sums)
    per_lot = (
        per_slot.groupBy("lot_id", date)
        .agg(*sums, F.count("*").alias("active_slots"))
        .join(
            read_table(spark, data_dir, "lots").select("lot_id", "district"),
            "lot_id",
            "left",
        )
        .fillna({"district": UNKNOWN_DISTRICT})
    )
    grain = F.col("grain")
    grains = F.nvl2(date, F.lit(["lot_day"]), F.lit(["lot", "district", "total"]))
    return (
        per_lot.withColumn("grain", F.explode(grains))
        .groupBy(
            grain,
            F.when(grain != "total", F.col("district")).alias("district"),
            F.when(grain.isin("lot", "lot_day"), F.col("lot_id")).alias("lot_id"),
            date,
        )
        .agg(*sums, F.sum("active_slots").alias("active_slots"))
    )


def arrival_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each lot's daily arrivals against its previous seven days.

    Surges score above 0 and closures below. The standard deviation (``spread``) has a floor of 1,
    so that one extra vehicle does not trigger an alert for a lot with very low variance.
    """
    events = read_table(spark, data_dir, "slot_events")
    days = get_time_range(events).periods(DAY)
    baseline_window = (
        Window.partitionBy("lot_id").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    return (
        _count_by_period(events, is_entry(), days, DAY)
        .withColumnsRenamed({"period": "day", "events": "entries"})
        .withColumn("baseline", F.avg("entries").over(baseline_window))
        .withColumn(
            "spread",
            F.greatest(F.stddev_pop("entries").over(baseline_window), F.lit(1.0)),
        )
        .where(F.col("day") >= days.start + BASELINE_DAYS)
        .select(
            "lot_id",
            epoch_day_to_date(F.col("day")).alias("event_date"),
            "entries",
            "baseline",
            "spread",
            ((F.col("entries") - F.col("baseline")) / F.col("spread")).alias("score"),
        )
    )


def lot_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of hours in which a lot has no events although ten or more are expected.

    Either the lot was closed or its events are permanently lost, so its occupancy is unreliable.
    The baseline is the lot's mean for that UTC hour on weekdays or weekends, over the days on which
    it has any events. A lot counts as in service from its tenth event to the table's last event, so
    neither the time before it opened nor an isolated old row is reported as a gap.
    """
    events = read_table(spark, data_dir, "slot_events")
    hourly_counts = materialize(
        events.groupBy(
            "lot_id", to_period_index("event_time", HOUR).alias("hour")
        ).count()
    )
    lot_window = Window.partitionBy("lot_id").orderBy("hour")
    gaps = hourly_counts.select(
        "lot_id",
        (F.col("hour") + 1).alias("start"),
        F.lead("hour", 1, get_time_range(events).periods(HOUR).stop)
        .over(lot_window)
        .alias("end"),
        F.sum("count").over(lot_window).alias("events_before"),
    ).where(
        (F.col("start") < F.col("end")) & (F.col("events_before") >= SILENCE_EVENTS)
    )

    def sum_expected_before(hour: Column) -> Column:
        weeks = floor_div(hour - 1, _HOURS_PER_WEEK)
        idx = F.pmod(hour - 1, F.lit(_HOURS_PER_WEEK))
        return weeks * F.element_at("usual_so_far", -1) + F.get(
            "usual_so_far", idx.cast("int")
        )

    # Measure from the week in which the gap starts, to keep both cumulative sums small.
    start = F.pmod("start", F.lit(_HOURS_PER_WEEK))
    expected = sum_expected_before(
        start + F.col("end") - F.col("start")
    ) - sum_expected_before(start)
    return (
        gaps.join(_build_weekly_baselines(hourly_counts), "lot_id")
        .select(
            "lot_id",
            period_start(F.col("start"), HOUR).alias("silent_from"),
            period_start(F.col("end"), HOUR).alias("silent_until"),
            F.round(expected, 6).alias("usual_events"),
        )
        .where(F.col("usual_events") >= SILENCE_EVENTS)
    )


def _build_weekly_baselines(hourly_counts: DataFrame) -> DataFrame:
    """Return each lot's cumulative expected events through each hour of week (``usual_so_far``)."""
    hour = F.col("hour")
    bucket_cols = {
        "is_weekend": F.weekday(utc_date(period_start(hour, HOUR))) >= 5,
        "hour_of_day": F.pmod(hour, F.lit(24)),
    }
    hourly_counts = hourly_counts.withColumns(bucket_cols)
    totals = hourly_counts.groupBy("lot_id", *bucket_cols).agg(
        F.sum("count").alias("events")
    )
    active_days = hourly_counts.groupBy("lot_id", "is_weekend").agg(
        F.count_distinct(floor_div(hour, 24)).alias("days")
    )
    hour_of_week = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    expected = F.zeroifnull(F.col("events") / F.col("days"))
    return (
        hourly_counts.select("lot_id")
        .distinct()
        .withColumn("hour", hour_of_week)
        .withColumns(bucket_cols)
        .join(
            totals.join(active_days, ["lot_id", "is_weekend"]),
            ["lot_id", *bucket_cols],
            "left",
        )
        .withColumn(
            "so_far", F.sum(expected).over(Window.partitionBy("lot_id").orderBy(hour))
        )
        .groupBy("lot_id")
        .agg(F.sort_array(F.collect_list("so_far")).alias("usual_so_far"))
    )


def _count_by_period(
    events: DataFrame, condition: Column, periods: range, period_us: int
) -> DataFrame:
    """Count events matching ``condition`` per lot and ``period`` index, filling gaps with 0."""
    # Also emit each event in the first period, so that every lot's time series starts there.
    sparse_counts = (
        events.withColumn("own", to_period_index("event_time", period_us))
        .withColumn(
            "active", F.explode(F.array_distinct(F.array("own", F.lit(periods.start))))
        )
        .groupBy("lot_id", "active")
        .agg(F.count_if(condition & (F.col("active") == F.col("own"))).alias("events"))
    )
    count = F.when(F.col("period") == F.col("active"), F.col("events")).otherwise(0)
    filled = forward_fill(sparse_counts, ["lot_id"], "active", periods[-1], "period")
    return filled.select("lot_id", "period", count.alias("events"))
