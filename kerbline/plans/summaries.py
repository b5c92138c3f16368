"""Derived tables maintained incrementally by merging new events instead of rebuilding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.times import utc_date
from kerbline.operators.slots import get_latest_events
from kerbline.operators.validation import deduplicate_records, valid_records
from kerbline.schemas import (
    DATE,
    EVENT_ORDER,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    SLOT_KEY,
    STRING,
    columns,
)
from kerbline.scratch import cached, materialize, scratch_path
from kerbline.sources.tables import read_log, read_table
from kerbline.storage.keyed import DailyTable
from kerbline.storage.revised import UpsertTable

LOT_DAY_KEY = ["lot_id", "event_date"]

SLOT_STATE_SCHEMA = columns(
    lot_id=STRING,
    slot_id=STRING,
    event_id=STRING,
    event_time=TIMESTAMP,
    occupied=BOOLEAN,
    change=STRING,
)
DAILY_COUNTS_SCHEMA = columns(
    lot_id=STRING,
    event_date=DATE,
    events=LONG,
    entries=LONG,
    added_events=LONG,
    added_entries=LONG,
)
MERGED_EVENT_SCHEMA = columns(
    event_id=STRING, lot_id=STRING, event_type=STRING, event_time=TIMESTAMP
)


class SlotStates:
    """Table of the latest event per slot. ``change`` is relative to the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, SLOT_STATE_SCHEMA, SLOT_KEY)

    def create(self, history: DataFrame) -> None:
        """Load the initial states from historical events, unless the table already exists."""
        if not self.table.next_revision():
            self.table.upsert(
                get_latest_events(history).withColumn("change", F.lit("unchanged"))
            )

    def merge(self, events: DataFrame) -> None:
        """Upsert events newer than their slot's stored state. Idempotent and order-independent."""
        with cached(get_latest_events(events)) as latest_events:
            stored_states = self.table.lookup(latest_events).select(
                *SLOT_KEY, F.struct(*EVENT_ORDER).alias("stored"), "change"
            )
            is_new = F.col("stored").isNull()
            change_type = F.when(is_new | (F.col("change") == "inserted"), "inserted")
            self.table.upsert(
                latest_events.join(stored_states, SLOT_KEY, "left")
                .where(is_new | (F.struct(*EVENT_ORDER) > F.col("stored")))
                .withColumn("change", change_type.otherwise("updated"))
            )

    def read(self) -> DataFrame:
        """Return one row per slot."""
        return self.table.read()


class DailyCounts:
    """Event and entry counts per lot and UTC day.

    Incrementing counts is not idempotent, so merged events are recorded in a ledger. Each merge
    recomputes the affected days from the ledger, which also recovers from an interrupted merge.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark, f"{path}/counts", DAILY_COUNTS_SCHEMA, LOT_DAY_KEY
        )
        self.ledger = DailyTable(
            spark,
            f"{path}/merged",
            MERGED_EVENT_SCHEMA,
            ["event_id"],
            "event_time",
            "event_date",
        )

    def create(self, history: DataFrame) -> None:
        """Load the initial counts from historical events, unless the table already exists."""
        if not self.table.next_revision():
            counts = _count_by_day(history, "events", "entries")
            zero_deltas = {"added_events": F.lit(0), "added_entries": F.lit(0)}
            self.table.upsert(counts.withColumns(zero_deltas))

    def merge(self, events: DataFrame) -> None:
        """Merge events ingested since the initial load, upserting only the rows that changed."""
        self.ledger.insert_absent(events)
        ledger_counts = _count_by_day(
            self.ledger.candidates_for(events), "new_events", "new_entries"
        )
        with cached(ledger_counts):
            self.table.upsert(
                ledger_counts.join(
                    self.table.lookup(ledger_counts), LOT_DAY_KEY, "left"
                )
                .fillna(0)
                .where("new_events != added_events")
                .selectExpr(
                    *LOT_DAY_KEY,
                    "events - added_events + new_events AS events",
                    "entries - added_entries + new_entries AS entries",
                    "new_events AS added_events",
                    "new_entries AS added_entries",
                )
            )

    def read(self) -> DataFrame:
        """Return one row per lot and day. ``change`` is relative to the initial load."""
        change_type = (
            F.when(F.col("added_events") == 0, "unchanged")
            .when(F.col("added_events") == F.col("events"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().drop("added_entries").withColumn("change", change_type)


def slot_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table from stored events, then merge new events from the log."""
    states = SlotStates(spark, scratch_path(spark, "states"))
    states.create(read_table(spark, data_dir, "slot_events"))
    states.merge(_get_new_events(spark, data_dir))
    return states.read()


def daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from stored events, then merge new events from the log."""
    counts = DailyCounts(spark, scratch_path(spark, "daily"))
    counts.create(read_table(spark, data_dir, "slot_events"))
    counts.merge(materialize(_get_new_events(spark, data_dir)))
    return counts.read()


def _get_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated log events that are not yet in the event table."""
    log_events = deduplicate_records(
        valid_records(read_log(spark, data_dir)).drop("log_time")
    )
    stored_events = read_table(spark, data_dir, "slot_events")
    return log_events.join(stored_events, "event_id", "left_anti")


def _count_by_day(
    events: DataFrame, events_alias: str, entries_alias: str
) -> DataFrame:
    return events.groupBy("lot_id", utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias(events_alias), F.count_if(is_entry()).alias(entries_alias)
    )
