"""Current and historical slot state, and sensor quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.times import SECOND, micros_between
from kerbline.operators.joins import join_lookup
from kerbline.operators.ordering import OrderedRows, previous, running_max
from kerbline.operators.register import get_slot_kinds
from kerbline.operators.skew import key_hash
from kerbline.operators.slots import (
    order_slot_events,
    get_latest_events,
    build_slot_runs,
    is_run_start,
)
from kerbline.schemas import EVENT_ORDER, SLOT_KEY
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

BURST_GAP = 60 * SECOND
BURST_EVENTS = 5

_NORMAL_QUANTILE_95 = 1.96


def slot_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's current occupancy state and the time it entered that state.

    Both passes use map-side aggregation: the first finds each slot's latest event per ``occupied``
    value, and the second finds its first event after the earlier of those two.
    """
    events = read_table(spark, data_dir, "slot_events").withColumn(
        "occupied", is_entry()
    )
    event_struct = F.struct(*EVENT_ORDER, "event_type", "occupied")
    prev_run_end = F.when(
        F.count("*") > 1, F.min("last").dropFields("event_type", "occupied")
    )
    slots = materialize(
        events.groupBy(key_hash(SLOT_KEY), *SLOT_KEY, "occupied")
        .agg(F.max(event_struct).alias("last"), F.count("*").alias("events"))
        .groupBy(*SLOT_KEY)
        .agg(
            F.max("last").alias("last"),
            prev_run_end.alias("other"),
            F.sum("events").alias("events"),
        )
    )
    prev_run_ends = slots.select(*SLOT_KEY, "other.*").toDF(
        *SLOT_KEY, "other_time", "other_id"
    )
    in_current_run = F.struct(*EVENT_ORDER) > F.struct("other_time", "other_id")
    state_starts = (
        join_lookup(
            events.select(*SLOT_KEY, *EVENT_ORDER), prev_run_ends, SLOT_KEY, "inner"
        )
        .where(F.col("other_id").isNull() | in_current_run)
        .groupBy(*SLOT_KEY)
        .agg(F.min("event_time").alias("state_since"))
    )
    latest_cols = [
        f"last.{name}" for name in ("event_id", "event_type", "event_time", "occupied")
    ]
    return slots.join(state_starts, SLOT_KEY).select(
        *SLOT_KEY, *latest_cols, "state_since", "events"
    )


def slot_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each slot's occupied flag; ``valid_to`` is exclusive.

    A slot's intervals are contiguous, alternate in state, and are numbered by ``version``. Events
    with equal timestamps can produce zero-length intervals, and the last interval is open-ended.
    """
    return build_slot_runs(read_table(spark, data_dir, "slot_events")).select(
        *SLOT_KEY,
        "version",
        "occupied",
        F.col("event_id").alias("first_event_id"),
        F.col("event_time").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        "events",
    )


def slot_state_at_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor state as of each attendant check, and whether the two agree.

    The as-of join unions checks with their slot's events and sorts by time, with events first on
    ties, so each check is only ever paired with the latest event at or before it.
    """
    checks = read_table(spark, data_dir, "slot_checks").distinct()
    has_join_keys = F.expr(
        "lot_id IS NOT NULL AND slot_id IS NOT NULL AND checked_at IS NOT NULL"
    )
    readings = read_table(spark, data_dir, "slot_events").select(
        *SLOT_KEY,
        F.col("event_time").alias("at"),
        F.lit(False).alias("is_check"),
        F.xxhash64("event_id").alias("tie"),
        F.struct(*EVENT_ORDER, is_entry().alias("occupied")).alias("reading"),
    )
    valid_checks = checks.where(has_join_keys).select(
        *SLOT_KEY,
        F.col("checked_at").alias("at"),
        F.lit(True).alias("is_check"),
        F.col("check_id").alias("tie"),
        "seen_occupied",
    )
    timeline = readings.unionByName(valid_checks, allowMissingColumns=True)
    checks_with_state = (
        OrderedRows.of(timeline, SLOT_KEY, ["at", "is_check", "tie"])
        .scan(sensor=running_max("reading"))
        .to_frame()
        .where("is_check")
        .select(
            F.col("tie").alias("check_id"),
            "sensor.event_id",
            micros_between("sensor.event_time", "at").alias("age_us"),
            "sensor.occupied",
            (F.col("sensor.occupied") == F.col("seen_occupied")).alias("agrees"),
        )
    )
    invalid_checks = checks.where(~has_join_keys).select("check_id")
    return checks_with_state.unionByName(invalid_checks, allowMissingColumns=True)


def lot_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied, free and unknown slots per lot and slot kind.

    Only registered slots are counted, once for each kind they are registered under. A slot's state
    is unknown until its first event.
    """
    states = get_latest_events(read_table(spark, data_dir, "slot_events"))
    occupied = F.col("occupied")
    return (
        get_slot_kinds(read_table(spark, data_dir, "slots"))
        .join(states, SLOT_KEY, "left")
        .groupBy("lot_id", "slot_kind")
        .agg(
            F.count("*").alias("listed_slots"),
            F.count_if(occupied).alias("occupied_slots"),
            F.count_if(~occupied).alias("free_slots"),
            F.count_if(occupied.isNull()).alias("unknown_slots"),
        )
    )


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event type transitions per lot to reveal duplicate and missing events.

    A transition is a pair of consecutive events for one slot. ``tied_pairs`` counts pairs with
    equal timestamps, which are ordered only by event ID.
    """
    transitions = (
        order_slot_events(read_table(spark, data_dir, "slot_events"))
        .scan(from_type=previous("event_type"), time_before=previous("event_time"))
        .to_frame()
        .where(F.col("time_before").isNotNull())
    )
    slot_counts = transitions.groupBy(
        *SLOT_KEY, "from_type", F.col("event_type").alias("to_type")
    ).agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("event_time") == F.col("time_before")).alias("tied_pairs"),
    )
    return (
        slot_counts.groupBy("lot_id", "from_type", "to_type")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("*").alias("slots"),
            F.sum("tied_pairs").alias("tied_pairs"),
        )
        .withColumn("changes_state", is_entry("from_type") != is_entry("to_type"))
    )


def slot_flapping_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more events for a slot, each within a minute of the previous one.

    Real vehicle turnover is not that fast, so a burst indicates a faulty sensor. ``flips`` counts
    changes of the occupied flag within the burst.
    """
    within_gap = F.coalesce(
        micros_between("time_before", "event_time") <= BURST_GAP, F.lit(False)
    )
    return (
        order_slot_events(read_table(spark, data_dir, "slot_events"))
        .scan(time_before=previous("event_time"), was_occupied=previous("occupied"))
        .scan(started_at=running_max(F.when(~within_gap, F.col("event_time"))))
        .to_frame()
        .groupBy(*SLOT_KEY, "started_at")
        .agg(
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_if(within_gap & is_run_start()).alias("flips"),
        )
        .where(F.col("events") >= BURST_EVENTS)
    )


def sensor_accuracy_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor accuracy and false positives and negatives per lot from attendant checks.

    Only checks with both an observation and a sensor reading are counted. ``least_accuracy`` is the
    lower bound of the 95% Wilson score interval, so lots with few checks can be compared fairly.
    """
    check_lots = (
        read_table(spark, data_dir, "slot_checks")
        .select("check_id", "lot_id")
        .distinct()
    )
    agrees = F.col("agrees")
    occupied = F.col("occupied")
    n = F.col("checks")
    accuracy = F.col("accuracy")
    z = _NORMAL_QUANTILE_95
    margin = z * F.sqrt(n * accuracy * (1 - accuracy) + z * z / 4)
    return (
        slot_state_at_checks(spark, data_dir)
        .where(agrees.isNotNull())
        .join(check_lots, "check_id")
        .groupBy("lot_id")
        .agg(
            F.count("*").alias("checks"),
            F.count_if(~agrees & occupied).alias("falsely_occupied"),
            F.count_if(~agrees & ~occupied).alias("falsely_free"),
            (F.count_if(agrees) / F.count("*")).alias("accuracy"),
        )
        .withColumn("least_accuracy", (n * accuracy + z * z / 2 - margin) / (n + z * z))
    )
