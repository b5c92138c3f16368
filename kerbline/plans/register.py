"""Reconcile the manually maintained slot register with the slots that report events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, micros_between
from kerbline.operators.joins import join_lookup
from kerbline.schemas import SLOT_KEY
from kerbline.scratch import materialize
from kerbline.sources.tables import read_table

SILENCE_THRESHOLD = 72 * HOUR


def slot_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reporting or registered slot as unlisted, never reported, silent or active.

    A registered slot is ``silent`` if its last event is more than 72 hours older than the latest
    event across all slots.
    """
    slots = _get_all_slots(spark, data_dir)
    lots = read_table(spark, data_dir, "lots").select(
        "lot_id", F.lit(True).alias("lot_listed")
    )
    inactive_us = micros_between(
        "last_event_time", slots.agg(F.max("last_event_time")).scalar()
    )
    finding = (
        F.when(~F.col("listed"), "unlisted")
        .when(F.col("events") == 0, "never_reported")
        .when(inactive_us > SILENCE_THRESHOLD, "silent")
        .otherwise("active")
    )
    return (
        join_lookup(slots, lots, ["lot_id"])
        .select(
            *SLOT_KEY,
            "events",
            "last_event_time",
            finding.alias("finding"),
            "lot_listed",
        )
        .fillna({"lot_listed": False})
    )


def slot_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered slots whose key matches a registered one after trimming and lowercasing.

    Events from these sensors are missing from lot availability. ``candidates`` counts the matching
    registered slots; if several match, the one with the smallest key is suggested.
    """
    slots = _get_all_slots(spark, data_dir).withColumns(
        {f"plain_{name}": _normalize_text(name) for name in SLOT_KEY}
    )
    join_keys = [f"plain_{name}" for name in SLOT_KEY]
    candidates = (
        slots.where("listed")
        .groupBy(*join_keys)
        .agg(
            F.min(F.struct(*SLOT_KEY)).alias("least"), F.count("*").alias("candidates")
        )
        .withColumns({f"listed_{name}": F.col("least")[name] for name in SLOT_KEY})
        .drop("least")
    )
    return join_lookup(
        slots.where("NOT listed"), candidates, join_keys, "inner"
    ).select(*SLOT_KEY, "events", "listed_lot_id", "listed_slot_id", "candidates")


def _get_all_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reporting or registered slot with its event count and last event time."""
    events = read_table(spark, data_dir, "slot_events").select(*SLOT_KEY, "event_time")
    registered_slots = read_table(spark, data_dir, "slots").select(*SLOT_KEY)
    return materialize(
        events.unionByName(registered_slots, allowMissingColumns=True)
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("event_time").alias("events"),
            F.max("event_time").alias("last_event_time"),
            F.bool_or(F.col("event_time").isNull()).alias("listed"),
        )
    )


def _normalize_text(col_name: str) -> Column:
    return F.lower(F.trim(col_name))
