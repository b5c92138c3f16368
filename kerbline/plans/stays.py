"""Parking stays and dwell time metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.times import MINUTE, micros_between
from kerbline.operators.ordering import OrderedRows, running_sum
from kerbline.operators.ranks import nearest_rank_percentile, with_ranks
from kerbline.operators.register import get_slot_kinds
from kerbline.operators.rows import get_time_range
from kerbline.operators.slots import stays
from kerbline.schemas import SLOT_KEY
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

TOP_SLOTS = 3
SURVIVAL_MINUTES = (15, 30, 60, 120, 240, 480, 1440)


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stay by pairing each arrival with the event that frees its slot.

    Open stays have a null end time and duration. ``repeated_entries`` counts additional ``ENTRY``
    events within a stay, each indicating a resend or a missed exit.
    """
    return stays(read_table(spark, data_dir, "slot_events"))


def dwell_time_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the durations of each lot's closed stays, with exact percentiles.

    Percentiles use the nearest-rank method, without interpolation.
    """
    durations = parking_stays(spark, data_dir).select(
        "lot_id",
        F.col("duration_us").isNotNull().alias("closed"),
        F.coalesce("duration_us", F.lit(0)).alias("length"),
    )
    closed_duration = F.when(F.col("closed"), F.col("length"))
    return (
        with_ranks(durations, ["lot_id", "closed"], "length")
        .groupBy("lot_id")
        .agg(
            F.count(closed_duration).alias("closed_stays"),
            F.count_if(~F.col("closed")).alias("open_stays"),
            F.avg(closed_duration).alias("mean_us"),
            *[
                nearest_rank_percentile(closed_duration, p).alias(f"p{p}_us")
                for p in (50, 90)
            ],
            F.max(closed_duration).alias("max_us"),
        )
    )


def top_slots_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three slots per lot by number of stays.

    Ties are broken by longest total occupied time, with open stays measured up to the latest event.
    """
    slot_stats = materialize(
        _get_stay_durations(spark, data_dir)
        .groupBy(*SLOT_KEY)
        .agg(F.count("*").alias("stays"), F.sum("length").alias("occupied_us"))
    )
    # Spark keeps only each task's top three rows per lot before shuffling for this window.
    rank_window = Window.partitionBy("lot_id").orderBy(
        F.desc("stays"), F.desc("occupied_us"), "slot_id"
    )
    ranked = slot_stats.withColumn("place", F.row_number().over(rank_window))
    return (
        ranked.where(F.col("place") <= TOP_SLOTS)
        .join(
            slot_stats.groupBy("lot_id").agg(F.sum("stays").alias("lot_stays")),
            "lot_id",
        )
        .withColumn("stay_share", F.col("stays") / F.col("lot_stays"))
        .select("lot_id", "place", "slot_id", "stays", "occupied_us", "stay_share")
    )


def slot_kind_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation per lot and slot kind to identify shortages and idle capacity.

    Only registered slots with events are counted, once per kind. ``utilisation`` is the mean
    fraction of the full event time range for which they were occupied.
    """
    events = read_table(spark, data_dir, "slot_events")
    time_range = get_time_range(events)
    durations = _get_stay_durations(spark, data_dir).select(*SLOT_KEY, "length")
    slot_stats = (
        durations.unionByName(events.select(*SLOT_KEY), allowMissingColumns=True)
        .groupBy(*SLOT_KEY)
        .agg(F.count("length").alias("stays"), F.sum("length").alias("occupied_us"))
    )
    slot_utilisation = F.try_divide(
        F.coalesce("occupied_us", F.lit(0)), F.lit(time_range.last - time_range.first)
    )
    return (
        slot_stats.join(get_slot_kinds(read_table(spark, data_dir, "slots")), SLOT_KEY)
        .groupBy("lot_id", "slot_kind")
        .agg(
            F.count("*").alias("reporting_slots"),
            F.sum("stays").alias("stays"),
            F.avg(slot_utilisation).alias("utilisation"),
        )
    )


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a vehicle is still parked after a given duration, per lot.

    Uses the Kaplan-Meier estimator. Open stays are right-censored: they remain at risk for their
    observed duration and never count as departures.
    """
    duration_counts = materialize(
        _get_stay_durations(spark, data_dir)
        .groupBy("lot_id", "length")
        .agg(F.count("*").alias("stays"), F.count("ended_at").alias("departures"))
    ).withColumn("longest_first", -F.col("length"))
    risk_table = OrderedRows.of(duration_counts, ["lot_id"], ["longest_first"]).scan(
        at_risk=running_sum("stays")
    )

    conditional_survival = 1 - F.col("departures") / F.col("at_risk")
    curve_points = []
    for minutes in SURVIVAL_MINUTES:
        exceeds_threshold = F.col("length") > minutes * MINUTE
        curve_points.append(
            F.struct(
                F.lit(minutes).alias("after_minutes"),
                F.product(
                    F.when(exceeds_threshold, 1.0).otherwise(conditional_survival)
                ).alias("survival"),
                F.sum(F.when(exceeds_threshold, F.col("stays")).otherwise(0)).alias(
                    "longer_stays"
                ),
            )
        )
    curves = (
        risk_table.to_frame()
        .groupBy("lot_id")
        .agg(F.array(*curve_points).alias("curve"))
    )
    return curves.select("lot_id", F.inline("curve"))


def _get_stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with ``length`` in microseconds, measuring open stays up to the latest event."""
    events = read_table(spark, data_dir, "slot_events")
    end_time = F.coalesce("ended_at", events.agg(F.max("event_time")).scalar())
    return stays(events).withColumn("length", micros_between("started_at", end_time))
